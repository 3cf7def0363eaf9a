"""Deliveries from old spreadsheets, whose times are text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.operators.kpis import (TIME_COLUMNS, delivery_punctuality, delivery_revenue, smart_keys, trip_duration,
                                     valid_weight)

EXACT_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):([0-5]\d):([0-5]\d)\z"


def exact_time(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` as a time; NULL for other text and for times that don't exist."""
    parts = [F.regexp_extract(text, EXACT_TIME, i).cast("int") for i in range(1, 7)]
    return F.when(text.rlike(EXACT_TIME), F.try_make_timestamp_ntz(*parts))


def import_legacy_deliveries(rows: DataFrame) -> DataFrame:
    """Typed rows of plausible weight with their punctuality, trip duration, revenue and date keys."""
    typed = rows.withColumns({name: exact_time(F.col(name)) for name in TIME_COLUMNS})
    derived = (typed.transform(valid_weight).transform(delivery_punctuality).transform(trip_duration)
               .withColumn("revenue_per_delivery", delivery_revenue()).transform(smart_keys))
    return derived.select(
        "row_id", "customer_name", "package_weight_kg", *TIME_COLUMNS, "delivery_time_minutes", "delay_minutes",
        "is_on_time", "trip_duration_hours", "revenue_per_delivery", "date_key", "scheduled_time_key")


# Reference SQL (DuckDB dialect) over the table registered under its own name.
_TIMES_SQL = ", ".join(
    rf"CASE WHEN regexp_full_match({name}, '\d{{4}}-\d{{2}}-\d{{2}} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') "
    f"THEN TRY_CAST({name} AS TIMESTAMP) END AS {name}" for name in TIME_COLUMNS)

LEGACY_DELIVERIES_SQL = f"""
WITH t AS (SELECT row_id, customer_name, package_weight_kg, {_TIMES_SQL} FROM legacy_deliveries
           WHERE package_weight_kg > 0 AND package_weight_kg < 10000),
m AS (
  SELECT *, round_even(date_diff('microsecond', scheduled_datetime, delivered_datetime) / 60000000.0 * 100, 0) / 100 AS dtm,
         round_even(date_diff('microsecond', departure_datetime, arrival_datetime) / 3600000000.0 * 100, 0) / 100 AS hrs
  FROM t
)
SELECT row_id, customer_name, package_weight_kg, scheduled_datetime, delivered_datetime, departure_datetime,
       arrival_datetime, dtm AS delivery_time_minutes, coalesce(greatest(dtm, 0.0), 0.0) AS delay_minutes,
       coalesce(greatest(dtm, 0.0), 0.0) <= 30 AS is_on_time, CASE WHEN hrs > 0 THEN hrs END AS trip_duration_hours,
       round_even((20000.0 + CAST(package_weight_kg AS DOUBLE) * 500.0) * 100, 0) / 100 AS revenue_per_delivery,
       CAST(coalesce(year(scheduled_datetime) * 10000 + month(scheduled_datetime) * 100 + day(scheduled_datetime), 0)
            AS INTEGER) AS date_key,
       CAST(coalesce(hour(scheduled_datetime) * 10000 + minute(scheduled_datetime) * 100, 0) AS INTEGER)
         AS scheduled_time_key
FROM m
"""
