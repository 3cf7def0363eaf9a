"""Later changes to deliveries, brought into the facts that are already loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions.numeric import round_half_up_int
from lastmile.functions.timecols import minute_time_key
from lastmile.operators.extract import distinct_deliveries
from lastmile.operators.facts import FACT_LOAD_SQL
from lastmile.operators.kpis import delivery_punctuality

CHANGED = ("delivery_status", "delivered_time_key", "delivery_time_minutes", "delay_minutes", "is_on_time")


def latest_updates(updates: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The update that counts for each delivery, with the fact columns that follow from it."""
    last = (updates.groupBy("delivery_id")
            .agg(F.max(F.struct("updated_at", "update_id", "delivery_status", "delivered_datetime")).alias("u"))
            .select("delivery_id", "u.*"))
    schedule = distinct_deliveries(deliveries.select("delivery_id", "scheduled_datetime"))
    return (last.join(schedule, "delivery_id").transform(delivery_punctuality)
            .withColumn("delivered_time_key", minute_time_key(F.col("delivered_datetime")))
            .withColumn("delivery_time_minutes", round_half_up_int(F.col("delivery_time_minutes")))
            .withColumn("delay_minutes", round_half_up_int(F.col("delay_minutes"))))


def correct_facts(facts: DataFrame, updates: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Facts with the newest known state of each delivery, and the update it came from.

    Facts that were corrected before keep their ``update_id`` and
    ``updated_at``, and only a newer update replaces them. So updates may come
    in any order, in parts or repeatedly. A fact without an update stays.
    """
    if "update_id" not in facts.columns:
        facts = facts.withColumns({"update_id": F.lit(None).cast("long"), "updated_at": F.lit(None).cast("timestamp_ntz")})
    new = latest_updates(updates, deliveries).select("delivery_id", F.struct(*CHANGED, "update_id", "updated_at").alias("new"))
    newer = F.col("new").isNotNull() & (F.col("update_id").isNull() | (
        F.struct("new.updated_at", "new.update_id") > F.struct("updated_at", "update_id")))
    replaced = {*CHANGED, "update_id", "updated_at"}
    return facts.join(new, "delivery_id", "left").select(*[
        F.when(newer, F.col(f"new.{f.name}").cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
        if f.name in replaced else F.col(f.name) for f in facts.schema.fields])


# Reference SQL (DuckDB dialect) over tables registered under their own names.
FACT_CORRECTION_SQL = """
WITH f AS (""" + FACT_LOAD_SQL + """),
u AS (
  SELECT * FROM delivery_updates
  QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY updated_at DESC, update_id DESC) = 1
),
m AS (
  SELECT u.*, round_even(date_diff('microsecond', s.scheduled_datetime, u.delivered_datetime)
                         / 1000000.0 / 60.0 * 100, 0) / 100 AS minutes
  FROM u JOIN (SELECT DISTINCT delivery_id, scheduled_datetime FROM deliveries) s USING (delivery_id)
)
SELECT f.delivery_id,
  CASE WHEN m.update_id IS NULL THEN f.delivery_status ELSE m.delivery_status END AS delivery_status,
  CASE WHEN m.update_id IS NULL THEN f.delivered_time_key
       ELSE CAST(coalesce(hour(m.delivered_datetime) * 10000 + minute(m.delivered_datetime) * 100, 0) AS INTEGER)
  END AS delivered_time_key,
  CASE WHEN m.update_id IS NULL THEN f.delivery_time_minutes ELSE CAST(round(m.minutes) AS INTEGER) END
    AS delivery_time_minutes,
  CASE WHEN m.update_id IS NULL THEN f.delay_minutes
       ELSE CAST(round(coalesce(greatest(m.minutes, 0.0), 0.0)) AS INTEGER) END AS delay_minutes,
  CASE WHEN m.update_id IS NULL THEN f.is_on_time ELSE coalesce(greatest(m.minutes, 0.0), 0.0) <= 30 END AS is_on_time,
  m.update_id, m.updated_at
FROM f LEFT JOIN m USING (delivery_id)
"""
