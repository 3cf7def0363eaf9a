"""Per-delivery KPIs: punctuality, trip duration, rate, fuel, cost, revenue, keys.

The steps run in a fixed order: timestamps are coerced, punctuality and
trip duration are derived, the per-trip row count is attached, rates and
money are computed, and only then are implausible package weights dropped,
so dropped rows still count toward their trip's share of cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.numeric import r2
from lastmile.functions.timecols import date_key, hours_between, minute_time_key, minutes_between

# Business constants of the KPI rules.
FUEL_PRICE_PER_LITER = 5000.0
BASE_REVENUE = 20000.0
REVENUE_PER_KG = 500.0
ON_TIME_LIMIT_MINUTES = 30.0
MIN_WEIGHT_KG = 0.0
MAX_WEIGHT_KG = 10000.0

TIME_COLUMNS = ("scheduled_datetime", "delivered_datetime", "departure_datetime", "arrival_datetime")

KPI_COLUMNS = [
    "delivery_id", "trip_id", "deliveries_in_trip", "delivery_time_minutes", "delay_minutes",
    "is_on_time", "trip_duration_hours", "deliveries_per_hour", "fuel_efficiency_km_per_liter",
    "cost_per_delivery", "revenue_per_delivery", "date_key", "scheduled_time_key",
]


def coerce_timestamps(df: DataFrame, cols=TIME_COLUMNS) -> DataFrame:
    """Parse time columns to ``timestamp_ntz``; text that does not parse becomes NULL."""
    out = df
    for c in cols:
        if c in df.columns and dict(df.dtypes)[c] == "string":
            out = out.withColumn(c, F.try_to_timestamp(F.col(c)).cast("timestamp_ntz"))
        elif c in df.columns:
            out = out.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return out


def delivery_punctuality(df: DataFrame, limit_minutes: float = ON_TIME_LIMIT_MINUTES) -> DataFrame:
    """Signed minutes past schedule, delay floored at 0 (0 when unknown), on-time flag."""
    minutes = r2(minutes_between(F.col("scheduled_datetime"), F.col("delivered_datetime")))
    return (df.withColumn("delivery_time_minutes", minutes)
            .withColumn("delay_minutes",
                        F.coalesce(F.greatest(F.col("delivery_time_minutes"), F.lit(0.0)),
                                   F.lit(0.0)))
            .withColumn("is_on_time", F.col("delay_minutes") <= F.lit(limit_minutes)))


def trip_duration(df: DataFrame) -> DataFrame:
    """Trip hours to two places; NULL when unknown or not positive after rounding."""
    hours = r2(hours_between(F.col("departure_datetime"), F.col("arrival_datetime")))
    return df.withColumn("trip_duration_hours", F.when(hours > 0, hours))


def deliveries_in_trip(df: DataFrame) -> DataFrame:
    """Attach each trip's row count to all of its rows (a per-trip window)."""
    return df.withColumn("deliveries_in_trip",
                         F.count(F.lit(1)).over(Window.partitionBy("trip_id")))


def _double(c: str) -> Column:
    return F.col(c).cast("double")


def delivery_revenue(base_revenue: float = BASE_REVENUE, revenue_per_kg: float = REVENUE_PER_KG) -> Column:
    """A fixed fee and a price for each kilogram of ``package_weight_kg``."""
    return r2(F.lit(base_revenue) + _double("package_weight_kg") * F.lit(revenue_per_kg))


def delivery_money(df: DataFrame, fuel_price: float = FUEL_PRICE_PER_LITER,
                   base_revenue: float = BASE_REVENUE,
                   revenue_per_kg: float = REVENUE_PER_KG) -> DataFrame:
    """Delivery rate, fuel efficiency, cost share and revenue per delivery."""
    n = _double("deliveries_in_trip")
    litres = _double("fuel_consumed_liters")
    rate = F.coalesce(r2(F.try_divide(n, F.col("trip_duration_hours"))), F.lit(0.0))
    efficiency = r2(F.coalesce(F.try_divide(_double("distance_km"), litres), F.lit(0.0)))
    cost = r2((F.coalesce(litres, F.lit(0.0)) * F.lit(fuel_price)
               + F.coalesce(_double("toll_cost"), F.lit(0.0))) / n)
    revenue = delivery_revenue(base_revenue, revenue_per_kg)
    return (df.withColumn("deliveries_per_hour", rate)
            .withColumn("fuel_efficiency_km_per_liter", efficiency)
            .withColumn("cost_per_delivery", cost)
            .withColumn("revenue_per_delivery", revenue))


def valid_weight(df: DataFrame, low: float = MIN_WEIGHT_KG, high: float = MAX_WEIGHT_KG) -> DataFrame:
    """Keep packages strictly between ``low`` and ``high`` kg; NULL weight is dropped."""
    w = F.col("package_weight_kg")
    return df.where((w > F.lit(low)) & (w < F.lit(high)))


def weight_flag(df: DataFrame, low: float = MIN_WEIGHT_KG, high: float = MAX_WEIGHT_KG) -> DataFrame:
    """Mark rows the weight filter keeps (``weight_ok``) instead of dropping the others."""
    w = F.col("package_weight_kg")
    return df.withColumn("weight_ok", F.coalesce((w > F.lit(low)) & (w < F.lit(high)), F.lit(False)))


def smart_keys(df: DataFrame) -> DataFrame:
    """Date key ``yyyyMMdd`` and time key ``HHmm00`` of the schedule; 0 and 0 when NULL."""
    return (df.withColumn("date_key", date_key(F.col("scheduled_datetime")))
            .withColumn("scheduled_time_key", minute_time_key(F.col("scheduled_datetime"))))


def delivery_kpis(extract: DataFrame, counts: DataFrame | None = None,
                  flag_weight: bool = False) -> DataFrame:
    """The whole transform: the extract's columns plus the KPI columns, after the weight filter.

    ``counts`` (trip_id, deliveries_in_trip) comes from a pre-aggregated
    count (see ``extract_trip_counts``), so a trip holding a large share of
    the rows is never gathered into one window partition. The join that
    attaches it is sized at run time: adaptive execution broadcasts the
    count table when its measured size is small and otherwise shuffles,
    splitting a hot trip. It also lets a
    part of a table (one micro-batch) use counts over the whole table.
    Without ``counts`` a per-trip window is used, which suits small inputs.
    With ``flag_weight`` the rows the weight filter would drop are kept and
    marked by ``weight_ok`` = false.
    """
    with_counts = deliveries_in_trip
    if counts is not None:
        lookup = counts.select("trip_id", "deliveries_in_trip")

        def with_counts(df: DataFrame) -> DataFrame:
            return df.join(lookup, "trip_id", "left")
    return (extract
            .transform(coerce_timestamps)
            .transform(delivery_punctuality)
            .transform(trip_duration)
            .transform(with_counts)
            .transform(delivery_money)
            .transform(weight_flag if flag_weight else valid_weight)
            .transform(smart_keys))


# Reference SQL (DuckDB dialect) over tables registered under their own
# names: the extract with its KPI columns (before the weight filter), used as
# a common table expression by the KPI-based reference queries.
KPI_WIDE_SQL = """
d AS (SELECT DISTINCT * FROM deliveries),
e AS (
  SELECT d.delivery_id, d.tracking_number, d.customer_name, d.package_weight_kg,
         d.scheduled_datetime, d.delivered_datetime, d.delivery_status, d.recipient_signature,
         t.trip_id, t.fuel_consumed_liters, t.departure_datetime, t.arrival_datetime,
         v.vehicle_id, v.license_plate, v.vehicle_type, v.capacity_kg, v.fuel_type,
         dr.driver_id, r.route_id, r.origin_city, r.destination_city, r.distance_km, r.toll_cost
  FROM d
  JOIN trips t ON d.trip_id = t.trip_id
  JOIN vehicles v ON t.vehicle_id = v.vehicle_id
  JOIN drivers dr ON t.driver_id = dr.driver_id
  JOIN routes r ON t.route_id = r.route_id
),
k AS (
  SELECT *,
    count(*) OVER (PARTITION BY trip_id) AS n,
    round_even(date_diff('microsecond', scheduled_datetime, delivered_datetime)
               / 1000000.0 / 60.0 * 100, 0) / 100 AS dtm,
    round_even(date_diff('microsecond', departure_datetime, arrival_datetime)
               / 1000000.0 / 3600.0 * 100, 0) / 100 AS hrs
  FROM e
),
kw AS (
  SELECT *, n AS deliveries_in_trip,
    dtm AS delivery_time_minutes,
    coalesce(greatest(dtm, 0.0), 0.0) AS delay_minutes,
    coalesce(greatest(dtm, 0.0), 0.0) <= 30 AS is_on_time,
    CASE WHEN hrs > 0 THEN hrs END AS trip_duration_hours,
    coalesce(round_even(n / CASE WHEN hrs > 0 THEN hrs END * 100, 0) / 100, 0.0) AS deliveries_per_hour,
    round_even(coalesce(CAST(distance_km AS DOUBLE) / nullif(CAST(fuel_consumed_liters AS DOUBLE), 0), 0.0)
               * 100, 0) / 100 AS fuel_efficiency_km_per_liter,
    round_even((coalesce(CAST(fuel_consumed_liters AS DOUBLE), 0.0) * 5000.0
                + coalesce(CAST(toll_cost AS DOUBLE), 0.0)) / n * 100, 0) / 100 AS cost_per_delivery,
    round_even((20000.0 + CAST(package_weight_kg AS DOUBLE) * 500.0) * 100, 0) / 100 AS revenue_per_delivery,
    CAST(coalesce(year(scheduled_datetime) * 10000 + month(scheduled_datetime) * 100
         + day(scheduled_datetime), 0) AS INTEGER) AS date_key,
    CAST(coalesce(hour(scheduled_datetime) * 10000 + minute(scheduled_datetime) * 100, 0) AS INTEGER)
      AS scheduled_time_key
  FROM k
),
kept AS (SELECT * FROM kw WHERE package_weight_kg > 0 AND package_weight_kg < 10000)
"""

DELIVERY_KPIS_SQL = "WITH " + KPI_WIDE_SQL + """
SELECT delivery_id, trip_id, deliveries_in_trip, delivery_time_minutes, delay_minutes, is_on_time,
       trip_duration_hours, deliveries_per_hour, fuel_efficiency_km_per_liter, cost_per_delivery,
       revenue_per_delivery, date_key, scheduled_time_key
FROM kept
"""
