"""Proof-of-delivery scans against deliveries, while both arrive as streams in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.schemas import DELIVERIES, DELIVERY_LANDING
from lastmile.sources.landing import land_raw, parse_scans
from lastmile.streaming.sinks import file_stream, read_latest, write_epoch

WEIGHT = T.StructField("package_weight_kg", T.DecimalType(10, 2))
SCAN = T.StructType([T.StructField("load_id", T.LongType()), T.StructField("event_ts", T.TimestampNTZType()), WEIGHT])
DELIVERY = T.StructType([T.StructField("delivered_datetime", T.TimestampNTZType()), WEIGHT])
MATCHES = T.StructType([T.StructField("delivery_id", T.LongType()), T.StructField("scan", SCAN), T.StructField("delivery", DELIVERY)])


def matched(deliveries: DataFrame, scans: DataFrame) -> DataFrame:
    """Each delivery id with its first proof-of-delivery scan and its delivery, as far as they are known.

    Works on streams: what has come is kept by id, however long the other side
    takes, and later rows complete it. Repeated rows change nothing.
    """
    proof = scans.where("is_valid and event = 'delivered' and delivery_id is not null").select(
        "delivery_id", F.struct("load_id", "event_ts", "package_weight_kg").cast(SCAN).alias("scan"), F.lit(None).cast(DELIVERY).alias("delivery"))
    known = deliveries.select("delivery_id", F.lit(None).cast(SCAN).alias("scan"),
                              F.struct("delivered_datetime", "package_weight_kg").cast(DELIVERY).alias("delivery"))
    return proof.unionByName(known).groupBy("delivery_id").agg(F.min("scan").alias("scan"), F.max("delivery").alias("delivery"))


def run_reconciliation(spark: SparkSession, deliveries: tuple[str, str], landing: tuple[str, str], changes: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    """Match all files that have arrived in two folders, each given with a pattern of file names, then stop."""
    parts = matched(file_stream(spark, deliveries[0], DELIVERIES.schema, max_files, deliveries[1]),
                    parse_scans(land_raw(file_stream(spark, landing[0], DELIVERY_LANDING.schema, max_files, landing[1]))))
    query = (parts.writeStream.outputMode("update").foreachBatch(lambda df, epoch: write_epoch(df, changes, epoch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_reconciliation(spark: SparkSession, changes: str) -> DataFrame:
    """Whether scan and delivery agree, for every delivery id with a scan or a time of delivery."""
    both = read_latest(spark, changes, MATCHES, ["delivery_id"])
    outcome = (F.when(F.col("delivery").isNull(), "unknown_delivery")
               .when(F.col("delivery.delivered_datetime").isNull(), "not_recorded")
               .when(F.col("scan").isNull(), "no_scan")
               .when(F.col("scan.event_ts").isNull(), "no_time")
               .when(F.col("scan.event_ts") != F.col("delivery.delivered_datetime"), "time_differs")
               .when(~F.col("scan.package_weight_kg").eqNullSafe(F.col("delivery.package_weight_kg")), "weight_differs")
               .otherwise("agrees"))
    return (both.where("scan is not null or delivery.delivered_datetime is not null")
            .select("delivery_id", "scan.load_id", outcome.alias("outcome")))
