"""How vehicles are used: time on the road and kilometres driven empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.numeric import exact_sum
from lastmile.functions.timecols import hours_between
from lastmile.operators.extract import eligible_rows
from lastmile.operators.reports import pair_lookup


def merged_periods(periods: DataFrame, owner: list[str]) -> DataFrame:
    """Periods (``start``, ``end``, ``trips``) of each owner, with those that overlap or touch made one."""
    in_order = Window.partitionBy(*owner).orderBy("start", "end")
    ended = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (periods.withColumn("_opens", F.coalesce(F.col("start") > ended, F.lit(True)).cast("int"))
            .withColumn("_number", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*owner, "_number").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("trips").alias("trips"))
            .drop("_number"))


def vehicle_time_in_use(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Per vehicle: time with at least one trip under way, its separate periods and the longest gap between them.

    Trips are merged within a month first, and the months' periods after that,
    so the trips of a very busy vehicle are spread over many tasks.
    """
    counted = trips.where(F.col("arrival_datetime") > F.col("departure_datetime")).select(
        "vehicle_id", F.trunc("departure_datetime", "month").alias("month"),
        F.col("departure_datetime").alias("start"), F.col("arrival_datetime").alias("end"), F.lit(1).alias("trips"))
    periods = merged_periods(merged_periods(counted, ["vehicle_id", "month"]).drop("month"), ["vehicle_id"])
    last_end = F.lag("end").over(Window.partitionBy("vehicle_id").orderBy("start"))
    used = periods.withColumn("idle", hours_between(last_end, F.col("start"))).groupBy("vehicle_id").agg(
        F.sum("trips").alias("trips"), F.count(F.lit(1)).alias("periods"),
        F.sum(F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end"))).alias("used"), F.max("idle").alias("longest_idle_hours"),
        F.min("start").alias("first_departure"), F.max("end").alias("last_arrival"))
    return vehicles.select("vehicle_id").join(used, "vehicle_id", "left").select(
        "vehicle_id", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce("periods", F.lit(0)).cast("long").alias("periods"),
        (F.coalesce("used", F.lit(0)) / F.lit(3.6e9)).alias("hours_in_use"), "longest_idle_hours", "first_departure", "last_arrival")


def vehicle_empty_kilometres(vehicles: DataFrame, trips: DataFrame, routes: DataFrame, distances: DataFrame) -> DataFrame:
    """Per vehicle: kilometres under load, and those between one trip's end and another city where the next begins.

    The trip before is looked up within the day, and for a day's first trip in
    a list with one row per vehicle and day, so no task sorts all trips of a
    busy vehicle.
    """
    driven = (eligible_rows(trips, "completed").join(vehicles.select("vehicle_id"), "vehicle_id", "left_semi")
              .join(routes.select("route_id", "origin_city", "destination_city", "distance_km"), "route_id")
              .withColumn("day", F.to_date("departure_datetime")))
    order = F.struct("departure_datetime", "trip_id")
    days = driven.groupBy("vehicle_id", "day").agg(F.max_by("destination_city", order).alias("city"))
    days = days.select("vehicle_id", "day", F.lag("city").over(Window.partitionBy("vehicle_id").orderBy("day")).alias("_left_in"))
    in_day = Window.partitionBy("vehicle_id", "day").orderBy("departure_datetime", "trip_id")
    placed = (driven.withColumn("_before", F.lag("destination_city").over(in_day)).join(days, ["vehicle_id", "day"])
              .withColumn("standing_in", F.coalesce("_before", "_left_in")))
    moved = F.col("standing_in") != F.col("origin_city")
    per_vehicle = pair_lookup(placed, distances, a="standing_in", b="origin_city").groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("trips"), exact_sum(F.coalesce("distance_km", F.lit(0))).alias("loaded_km"),
        F.count_if(moved).alias("empty_moves"),
        F.sum(F.when(moved, F.col("pair_distance_km")).otherwise(0)).cast("long").alias("empty_km"))
    all_km = F.col("empty_km") + F.col("loaded_km").cast("double")
    return per_vehicle.withColumn("empty_share", F.try_divide(F.col("empty_km").cast("double"), all_km))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
VEHICLE_TIME_IN_USE_SQL = """
WITH t AS (
  SELECT vehicle_id, departure_datetime AS s, arrival_datetime AS e,
         max(arrival_datetime) OVER (PARTITION BY vehicle_id ORDER BY departure_datetime, arrival_datetime
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM trips WHERE arrival_datetime > departure_datetime
),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR s > before THEN 1 ELSE 0 END)
                  OVER (PARTITION BY vehicle_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS number FROM t),
p AS (SELECT vehicle_id, number, min(s) AS s, max(e) AS e, count(*) AS trips FROM n GROUP BY vehicle_id, number),
g AS (SELECT *, date_diff('microsecond', lag(e) OVER (PARTITION BY vehicle_id ORDER BY number), s) / 3.6e9 AS idle FROM p)
SELECT v.vehicle_id, CAST(coalesce(sum(trips), 0) AS BIGINT) AS trips, count(g.s) AS periods,
       coalesce(sum(date_diff('microsecond', s, e)), 0) / 3.6e9 AS hours_in_use, max(idle) AS longest_idle_hours,
       min(s) AS first_departure, max(e) AS last_arrival
FROM vehicles v LEFT JOIN g USING (vehicle_id) GROUP BY v.vehicle_id
"""

VEHICLE_EMPTY_KILOMETRES_SQL = """
WITH t AS (
  SELECT t.vehicle_id, r.origin_city, coalesce(r.distance_km, 0) AS km,
         lag(r.destination_city) OVER (PARTITION BY t.vehicle_id ORDER BY t.departure_datetime, t.trip_id) AS city
  FROM trips t JOIN vehicles USING (vehicle_id) JOIN routes r USING (route_id) WHERE t.status = 'completed'
),
d AS (
  SELECT least(origin_city, destination_city) AS a, greatest(origin_city, destination_city) AS b, min(distance_km) AS km
  FROM city_distances GROUP BY ALL
),
m AS (
  SELECT vehicle_id, t.km, CASE WHEN city <> origin_city THEN coalesce(d.km, 500) END AS empty
  FROM t LEFT JOIN d ON a = least(city, origin_city) AND b = greatest(city, origin_city) AND city IS NOT NULL
)
SELECT vehicle_id, count(*) AS trips, CAST(sum(km) AS DECIMAL(20,2)) AS loaded_km, count(empty) AS empty_moves,
       CAST(coalesce(sum(empty), 0) AS BIGINT) AS empty_km,
       coalesce(sum(empty), 0) / nullif(CAST(coalesce(sum(empty), 0) + sum(km) AS DOUBLE), 0) AS empty_share
FROM m GROUP BY vehicle_id
"""
