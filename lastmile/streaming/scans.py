"""Handheld scan streams: hourly counts, validation against deliveries, latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.schemas import DELIVERY_LANDING
from lastmile.session import complete_folders
from lastmile.sources.landing import land_raw, parse_scans
from lastmile.streaming.sinks import file_stream, read_epochs, read_latest, write_epoch

COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("event", T.StringType()),
    T.StructField("scans", T.LongType()),
])

STATUS_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _landing_stream(spark: SparkSession, landing_folder: str, max_files: int | None,
                    file_glob: str | None) -> DataFrame:
    return file_stream(spark, landing_folder, DELIVERY_LANDING.schema, max_files, file_glob)


def hourly_counts(scans: DataFrame) -> DataFrame:
    """Distinct scans per one-hour event-time window and event (batch or stream).

    Re-sent copies (equal delivery id, event and event time) count once. No
    watermark is set, so a scan loaded days late still updates its window.
    """
    s = (scans.where(F.col("event").isNotNull() & F.col("event_ts").isNotNull())
         .dropDuplicates(["delivery_id", "event", "event_ts"]))
    return (s.groupBy(F.window("event_ts", "1 hour").alias("w"), "event")
            .agg(F.count(F.lit(1)).alias("scans"))
            .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "event", "scans"))


def run_hourly_counts(spark: SparkSession, landing_folder: str, changes: str, checkpoint: str,
                      max_files: int | None = None, file_glob: str | None = None) -> None:
    """Stream window counts in update mode; each epoch's changed windows go to its own folder."""
    scans = parse_scans(land_raw(_landing_stream(spark, landing_folder, max_files, file_glob)))
    counts = hourly_counts(scans.where(F.col("is_valid")))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda df, epoch: write_epoch(df, changes, epoch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_hourly_counts(spark: SparkSession, changes: str) -> DataFrame:
    return read_latest(spark, changes, COUNT_SCHEMA, ["window_start", "event"]).select(
        *COUNT_SCHEMA.fieldNames())


def scan_status(scans: DataFrame, known: DataFrame) -> DataFrame:
    """Status of each parsed landing record against known deliveries (first failing check)."""
    k = known.select(F.col("delivery_id").alias("_kid"), F.col("tracking_number").alias("_ktn"))
    j = scans.join(k, scans["delivery_id"] == k["_kid"], "left")
    status = (F.when(~F.col("is_valid"), F.lit("invalid_json"))
              .when(F.col("delivery_id").isNull(), F.lit("missing_id"))
              .when(F.col("_kid").isNull(), F.lit("unknown_delivery"))
              .when(~F.col("tracking_number").eqNullSafe(F.col("_ktn")), F.lit("tracking_mismatch"))
              .when(F.col("event_ts").isNull(), F.lit("bad_time"))
              .otherwise(F.lit("ok")))
    return j.select("load_id", "delivery_id", status.alias("status"))


def run_scan_validation(spark: SparkSession, landing_folder: str, known: DataFrame,
                        accepted: str, quarantine: str, checkpoint: str,
                        max_files: int | None = None, file_glob: str | None = None) -> None:
    """Stream scans against known deliveries; good scans and the rest go to separate sinks."""
    scans = parse_scans(land_raw(_landing_stream(spark, landing_folder, max_files, file_glob)))
    checked = scan_status(scans, known)

    def route(df: DataFrame, epoch: int) -> None:
        df.persist()
        write_epoch(df.where(F.col("status") == "ok"), accepted, epoch)
        write_epoch(df.where(F.col("status") != "ok"), quarantine, epoch)
        df.unpersist()

    query = (checked.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_scan_status(spark: SparkSession, accepted: str, quarantine: str) -> DataFrame:
    cols = STATUS_SCHEMA.fieldNames()
    return (read_epochs(spark, accepted, STATUS_SCHEMA).select(*cols)
            .unionByName(read_epochs(spark, quarantine, STATUS_SCHEMA).select(*cols)))


# ------------------------------------------------------------ latest scan state

PAIR_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("last_load", T.StructType([
        T.StructField("load_timestamp", T.TimestampNTZType()),
        T.StructField("load_id", T.LongType())])),
    T.StructField("first_load_timestamp", T.TimestampNTZType()),
])


def scan_pairs(scans: DataFrame) -> DataFrame:
    """Fold scans to one row per (delivery, event, event time): latest and first load."""
    s = scans.where(F.col("delivery_id").isNotNull() & F.col("event_ts").isNotNull())
    return s.groupBy("delivery_id", "event", "event_ts").agg(
        F.max(F.struct("load_timestamp", "load_id")).alias("last_load"),
        F.min("load_timestamp").alias("first_load_timestamp"))


def merge_scan_state(state: DataFrame | None, scans: DataFrame) -> DataFrame:
    """New state = old state merged with new scans; max and min make it order-free and idempotent."""
    new = scan_pairs(scans)
    if state is None:
        return new
    both = state.select(*PAIR_SCHEMA.fieldNames()).unionByName(new)
    return both.groupBy("delivery_id", "event", "event_ts").agg(
        F.max("last_load").alias("last_load"),
        F.min("first_load_timestamp").alias("first_load_timestamp"))


def _state_version(spark: SparkSession, folder: str) -> int:
    """The newest complete version of the stored state, 0 if there is none."""
    return max(complete_folders(spark, folder, "version"), default=0)


def read_scan_state(spark: SparkSession, folder: str) -> DataFrame:
    """The stored state; empty before the first update."""
    version = _state_version(spark, folder)
    if not version:
        return spark.createDataFrame([], PAIR_SCHEMA)
    return spark.read.schema(PAIR_SCHEMA).parquet(f"{folder}/version={version}")


def update_scan_state(spark: SparkSession, folder: str, scans: DataFrame) -> None:
    """Merge new scans into the stored state and write it as the next version.

    Readers see a version once it is complete, so an update that stops midway
    changes nothing and can run again; its files are then written over.
    """
    merged = merge_scan_state(read_scan_state(spark, folder), scans)
    merged.write.mode("overwrite").parquet(f"{folder}/version={_state_version(spark, folder) + 1}")


def latest_scan_table(state: DataFrame) -> DataFrame:
    """Per delivery: the winning scan (latest event time, then load time, then load id)."""
    win = F.max(F.struct(F.col("event_ts"), F.col("last_load.load_timestamp").alias("lt"),
                         F.col("last_load.load_id").alias("lid"), F.col("event")))
    agg = state.groupBy("delivery_id").agg(
        win.alias("w"), F.count(F.lit(1)).alias("scan_count"),
        F.min("first_load_timestamp").alias("first_load_timestamp"))
    return agg.select("delivery_id", F.col("w.event").alias("last_event"),
                      F.col("w.event_ts").alias("last_event_ts"), F.col("w.lid").alias("last_load_id"),
                      "scan_count", "first_load_timestamp")
