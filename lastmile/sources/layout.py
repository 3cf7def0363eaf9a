"""Clustered table layout for status and time-range reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.functions.timecols import ntz_literal


def write_clustered(df: DataFrame, path: str, partition_cols: dict[str, F.Column],
                    sort_cols: list[str], num_ranges: int | None = None) -> None:
    """Write ``df`` partitioned by derived columns and sorted inside each file.

    Rows are range-partitioned on (partition values, sort columns), so a
    folder holding most of the rows (one status, one busy month) is split
    over many tasks, and each task's file covers a narrow slice of the sort
    order; sorting within partitions then makes Parquet row-group min/max
    statistics skip groups on range filters. NULL partition values land in
    Spark's default NULL folder and read back as NULL.
    """
    out = df
    for name, expr in partition_cols.items():
        out = out.withColumn(name, expr)
    keys = list(partition_cols)
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (out.repartitionByRange(n, *keys, *sort_cols).sortWithinPartitions(*keys, *sort_cols)
     .write.mode("overwrite").partitionBy(*keys).parquet(path))


def write_clustered_deliveries(deliveries: DataFrame, path: str) -> None:
    """Deliveries laid out by status and scheduled month, ordered by scheduled time."""
    write_clustered(deliveries, path,
                    {"_status": F.col("delivery_status"),
                     "_month": F.date_format("scheduled_datetime", "yyyy-MM")},
                    ["scheduled_datetime"])


def read_clustered_deliveries(spark: SparkSession, path: str, schema, status: str | None = None,
                              since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Read the clustered table back with the original columns and types.

    With a status, or a span of scheduled times (``since`` included, ``until``
    not), only the folders and row groups that may hold such rows are read.
    """
    df = spark.read.parquet(path)
    if status is not None:
        df = df.where((F.col("_status") == status) & (F.col("delivery_status") == status))
    if since is not None:
        df = df.where((F.col("_month") >= f"{since:%Y-%m}") & (F.col("scheduled_datetime") >= ntz_literal(since)))
    if until is not None:
        df = df.where((F.col("_month") <= f"{until:%Y-%m}") & (F.col("scheduled_datetime") < ntz_literal(until)))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# Reference SQL (DuckDB dialect): the rows read back equal the input as a multiset.
WRITE_CLUSTERED_DELIVERIES_SQL = """
SELECT delivery_id, trip_id, tracking_number, customer_name, delivery_address, package_weight_kg,
       scheduled_datetime, delivered_datetime, delivery_status, recipient_signature
FROM deliveries
"""
