"""Fact rows: member key resolution, stored types and the batch summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import schemas as S
from lastmile.functions.numeric import exact_mean, exact_sum, round_half_up_int
from lastmile.functions.timecols import minute_time_key, ntz_literal
from lastmile.operators.dimensions import UNKNOWN_KEY
from lastmile.operators.kpis import KPI_WIDE_SQL


def _lookup(dim: DataFrame, natural: str, key: str, current_only: bool) -> DataFrame:
    d = dim.where(F.col(key) != UNKNOWN_KEY)
    if current_only:
        d = d.where(F.col("is_current"))
    return d.select(F.col(natural).alias(f"_{natural}"), F.col(key)).where(
        F.col(f"_{natural}").isNotNull())


def resolve_keys(kpis: DataFrame, dim_vehicle: DataFrame, dim_driver: DataFrame,
                 dim_route: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Attach vehicle, driver, route and customer keys; -1 when the member is unknown.

    Lookups go to the current dimension rows. Small dimensions are broadcast
    after a size check; a large customer dimension is shuffle-joined, where
    adaptive execution splits the partition of a very busy customer.
    """
    specs = ((dim_vehicle, "vehicle_id", "vehicle_key", True),
             (dim_driver, "driver_id", "driver_key", True),
             (dim_route, "route_id", "route_key", False),
             (dim_customer, "customer_name", "customer_key", False))
    lookups = [_lookup(d, n, k, c) for d, n, k, c in specs]
    out = kpis
    for (_, natural, key, _), lk in zip(specs, lookups):
        out = (out.join(lk, out[natural] == lk[f"_{natural}"], "left")
               .withColumn(key, F.coalesce(F.col(key), F.lit(UNKNOWN_KEY)).cast("long"))
               .drop(f"_{natural}"))
    return out


def stored_measures(kpis: DataFrame) -> DataFrame:
    """KPI rows with their measures in stored types, which take less room than doubles when rows are moved."""
    types = {f.name: f.dataType for f in S.FACT_DELIVERIES.fields}
    minutes = {c: round_half_up_int(F.col(c)) for c in ("delivery_time_minutes", "delay_minutes")}
    rates = {c: F.col(c).cast(types[c]) for c in ("deliveries_per_hour", "fuel_efficiency_km_per_liter",
                                                  "cost_per_delivery", "revenue_per_delivery")}
    return kpis.withColumns({**minutes, **rates, "delivered_time_key": minute_time_key(F.col("delivered_datetime"))})


def fact_rows(resolved: DataFrame, batch_id: int, load_ts: dt.datetime) -> DataFrame:
    """Fact columns in stored types (with the delivery key when ``resolved`` has one).

    Minutes are rounded half away from zero into ints; rates and money are
    cast to their declared decimals, and a value that does not fit fails the
    job (ANSI casts). Rows with a ``loaded_at`` keep it as their load time.
    """
    c = F.col
    if "delivered_time_key" not in resolved.columns:
        resolved = stored_measures(resolved)
    loaded = F.coalesce("loaded_at", ntz_literal(load_ts)) if "loaded_at" in resolved.columns else ntz_literal(load_ts)
    cols = {
        "date_key": c("date_key"), "scheduled_time_key": c("scheduled_time_key"),
        "delivered_time_key": c("delivered_time_key"),
        "vehicle_key": c("vehicle_key"), "driver_key": c("driver_key"),
        "route_key": c("route_key"), "customer_key": c("customer_key"),
        "delivery_id": c("delivery_id"), "trip_id": c("trip_id"),
        "tracking_number": c("tracking_number"), "package_weight_kg": c("package_weight_kg"),
        "distance_km": c("distance_km"), "fuel_consumed_liters": c("fuel_consumed_liters"),
        "delivery_time_minutes": c("delivery_time_minutes"),
        "delay_minutes": c("delay_minutes"),
        "deliveries_per_hour": c("deliveries_per_hour"),
        "fuel_efficiency_km_per_liter": c("fuel_efficiency_km_per_liter"),
        "cost_per_delivery": c("cost_per_delivery"),
        "revenue_per_delivery": c("revenue_per_delivery"),
        "is_on_time": c("is_on_time"), "is_damaged": F.lit(None),
        "has_signature": c("recipient_signature"), "delivery_status": c("delivery_status"),
        "etl_batch_id": F.lit(batch_id), "etl_timestamp": loaded,
    }
    if "delivery_key" in resolved.columns:
        cols["delivery_key"] = c("delivery_key")
        fields = list(S.FACT_DELIVERIES.fields)
    else:
        fields = [f for f in S.FACT_DELIVERIES.fields if f.name != "delivery_key"]
    return resolved.select(*[cols[f.name].cast(f.dataType).alias(f.name) for f in fields])


def batch_summary(facts: DataFrame, batch_id: int, report_date: dt.date) -> DataFrame:
    """One row for a batch: count, exact mean delay, revenue and mean efficiency.

    A global aggregate always returns one row, so an empty batch gives count
    0 and NULL measures.
    """
    b = facts.where(F.col("etl_batch_id") == batch_id)
    return b.agg(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.lit(report_date).cast("date").alias("report_date"),
        F.count(F.lit(1)).cast("long").alias("total_deliveries"),
        exact_mean(F.col("delay_minutes")).alias("avg_delay_minutes"),
        exact_sum(F.col("revenue_per_delivery"), 15).alias("total_revenue"),
        exact_mean(F.col("fuel_efficiency_km_per_liter")).alias("fuel_efficiency_avg"))


# Reference SQL (DuckDB dialect) over tables registered under their own
# names: stored fact measures of the kept KPI rows, then exact means rounded
# half away from zero (integer arithmetic on hundredths).
_STORED_FACTS_SQL = """,
facts AS (
  SELECT date_key, is_on_time,
         CAST(round(delay_minutes) AS BIGINT) AS delay_minutes,
         CAST(revenue_per_delivery AS DECIMAL(10,2)) AS revenue_per_delivery,
         CAST(round(fuel_efficiency_km_per_liter * 100) AS BIGINT) AS fe_cents
  FROM kept
)
"""

BATCH_SUMMARY_SQL = "WITH " + KPI_WIDE_SQL + _STORED_FACTS_SQL + """
SELECT CAST(1 AS BIGINT) AS batch_id, DATE '2026-01-01' AS report_date, count(*) AS total_deliveries,
       CAST(((200 * sum(delay_minutes) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2))
         AS avg_delay_minutes,
       CAST(sum(revenue_per_delivery) AS DECIMAL(15,2)) AS total_revenue,
       CAST(((2 * sum(fe_cents) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2))
         AS fuel_efficiency_avg
FROM facts
"""

DAILY_DELIVERY_PERFORMANCE_SQL = "WITH " + KPI_WIDE_SQL + _STORED_FACTS_SQL + """
SELECT date_key, count(*) AS total_deliveries, count(*) FILTER (WHERE is_on_time) AS on_time_deliveries,
       CAST(((200 * sum(delay_minutes) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2))
         AS avg_delay_minutes,
       CAST(sum(revenue_per_delivery) AS DECIMAL(15,2)) AS total_revenue,
       CAST(((2 * sum(fe_cents) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2))
         AS fuel_efficiency_avg
FROM facts GROUP BY date_key
"""

FACT_LOAD_SQL = "WITH " + KPI_WIDE_SQL + """
SELECT date_key, scheduled_time_key,
       CAST(coalesce(hour(delivered_datetime) * 10000 + minute(delivered_datetime) * 100, 0) AS INTEGER)
         AS delivered_time_key,
       delivery_id, trip_id, tracking_number, package_weight_kg, distance_km, fuel_consumed_liters,
       CAST(round(delivery_time_minutes) AS INTEGER) AS delivery_time_minutes,
       CAST(round(delay_minutes) AS INTEGER) AS delay_minutes,
       CAST(deliveries_per_hour AS DECIMAL(5,2)) AS deliveries_per_hour,
       CAST(fuel_efficiency_km_per_liter AS DECIMAL(5,2)) AS fuel_efficiency_km_per_liter,
       CAST(cost_per_delivery AS DECIMAL(10,2)) AS cost_per_delivery,
       CAST(revenue_per_delivery AS DECIMAL(10,2)) AS revenue_per_delivery,
       is_on_time, CAST(NULL AS BOOLEAN) AS is_damaged, recipient_signature AS has_signature,
       delivery_status, CAST(1 AS BIGINT) AS etl_batch_id
FROM kept
"""
