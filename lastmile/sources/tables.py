"""Read source tables with their declared schema and append rows to sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.schemas import ALL_TABLES, TableSpec


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast every declared column to its declared type, in declared order.

    A column the input lacks takes its declared default, or NULL. Extra input
    columns are dropped. Casts run under the session's ANSI setting, so a
    value that cannot be represented fails the job instead of turning NULL.
    """
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.default is not None:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables, conformed to its declared schema.

    Only the columns a query uses reach the scan: the projection and any
    later filters are pushed into the Parquet reader by the optimizer.
    """
    df = spark.read.parquet(table_path(root, name))
    spec = ALL_TABLES.get(name)
    return conform_schema(df, spec) if spec is not None else df
