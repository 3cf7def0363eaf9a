"""Trips whose vehicle or driver was on another trip at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def double_booked_trips(trips: DataFrame) -> DataFrame:
    """Trips with at least one conflict, and how many other trips overlap them by vehicle and by driver.

    Of all trips of a vehicle, those that overlap a given one started before
    its end, less those that ended by its start, less itself. Departures and
    arrivals are therefore counted in time order, and trips are never compared
    in pairs. The running counts work within one day of one vehicle or driver
    and start from daily totals, so a busy one is spread over many tasks.
    """
    valid = trips.where(F.col("arrival_datetime") > F.col("departure_datetime"))
    marks = F.array(
        F.struct(F.col("departure_datetime").alias("at"), F.lit(1).alias("starts")),
        F.struct(F.col("arrival_datetime").alias("at"), F.lit(0).alias("starts")))
    owners = F.array(F.struct(F.lit("vehicle").alias("kind"), F.col("vehicle_id").alias("id")),
                     F.struct(F.lit("driver").alias("kind"), F.col("driver_id").alias("id")))
    events = (valid.select("trip_id", marks.alias("marks"), F.explode(owners).alias("owner"))
              .where("owner.id is not null").select("trip_id", "owner.*", F.inline("marks"))
              .withColumn("day", F.to_date("at")))
    daily = events.groupBy("kind", "id", "day").agg(
        F.sum("starts").alias("day_starts"), F.sum(1 - F.col("starts")).alias("day_ends"))
    earlier = Window.partitionBy("kind", "id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = daily.select("kind", "id", "day", *[
        F.coalesce(F.sum(f"day_{side}").over(earlier), F.lit(0)).alias(f"{side}_before") for side in ("starts", "ends")])
    # At equal times arrivals come first: a trip may start when the last one ends.
    so_far = Window.partitionBy("kind", "id", "day").orderBy("at", "starts")
    counted = (events.withColumns({"n_starts": F.sum("starts").over(so_far), "n_ends": F.sum(1 - F.col("starts")).over(so_far)})
               .join(before, ["kind", "id", "day"]))
    # The start row takes off the trips that ended by then and the trip itself; the end row adds those begun before it.
    share = F.when(F.col("starts") == 1, -1 - F.col("n_ends") - F.col("ends_before")).otherwise(
        F.col("n_starts") + F.col("starts_before"))
    conflicts = counted.groupBy("trip_id").agg(*[
        F.sum(F.when(F.col("kind") == kind, share).otherwise(0)).alias(f"{kind}_conflicts") for kind in ("vehicle", "driver")])
    return (valid.select("trip_id", "vehicle_id", "driver_id")
            .join(conflicts.where("vehicle_conflicts > 0 or driver_conflicts > 0"), "trip_id"))


# Reference SQL (DuckDB dialect): every pair of overlapping trips, counted.
DOUBLE_BOOKED_TRIPS_SQL = """
WITH t AS (SELECT * FROM trips WHERE arrival_datetime > departure_datetime),
p AS (
  SELECT a.trip_id, a.vehicle_id, a.driver_id,
         count(*) FILTER (WHERE a.vehicle_id = b.vehicle_id) AS vehicle_conflicts,
         count(*) FILTER (WHERE a.driver_id = b.driver_id) AS driver_conflicts
  FROM t a JOIN t b ON a.trip_id <> b.trip_id AND a.departure_datetime < b.arrival_datetime
                   AND b.departure_datetime < a.arrival_datetime
  GROUP BY ALL
)
SELECT * FROM p WHERE vehicle_conflicts > 0 OR driver_conflicts > 0
"""
