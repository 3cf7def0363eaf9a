"""Trip duration model: a route's planned hours times factors learned from past trips.

The planned hours are the route's estimate (or follow from its distance). How
far trips depart from them is learned for the departure hour, the weekday, the
vehicle class and the route, one after the other. Trips are read once and
folded into sums by those four features; each factor comes from the sums that
the earlier ones leave. A factor seen in few trips is pulled towards 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.timecols import hours_between, ntz_literal
from lastmile.session import run_folder

ETA_CUTOFF = dt.date(2025, 7, 1)
FEATURES = ("hour", "weekday", "vehicle_type", "route_id")
#: Typical speed on routes that have a distance but no estimate.
KM_PER_HOUR = 60.0
#: Trips that a factor needs before it counts half.
THIN_TRIPS = 5
#: Log ratios beyond this are recording errors, such as trips of a few seconds.
MAX_LOG_RATIO = 1.5


def _features(trips: DataFrame, routes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Finished trips with their features, actual hours and the route's planned hours."""
    planned = F.coalesce(F.nullif(F.col("estimated_duration_hours").cast("double"), F.lit(0.0)),
                         F.nullif(F.col("distance_km").cast("double"), F.lit(0.0)) / KM_PER_HOUR)
    return (trips.where((F.col("status") == "completed") & (F.col("arrival_datetime") > F.col("departure_datetime")))
            .join(routes.select("route_id", planned.alias("planned")), "route_id", "left")
            .join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "left")
            .select("trip_id", "route_id", "vehicle_type", "departure_datetime",
                    F.hour("departure_datetime").alias("hour"), F.dayofweek("departure_datetime").alias("weekday"),
                    hours_between(F.col("departure_datetime"), F.col("arrival_datetime")).alias("hours"),
                    F.coalesce("planned", F.lit(1.0)).alias("planned")))


def _bounded(log_ratio: Column) -> Column:
    return F.greatest(F.least(log_ratio, F.lit(MAX_LOG_RATIO)), F.lit(-MAX_LOG_RATIO))


def train_eta(train: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Learn one small table of log factors for each feature, written to ``folder``.

    Their file sizes let Spark broadcast the small ones when predicting.
    """
    spark = train.sparkSession
    (train.groupBy(*FEATURES)
     .agg(F.count(F.lit(1)).alias("n"), F.sum(_bounded(F.log(F.col("hours") / F.col("planned")))).alias("rest"))
     .write.parquet(f"{folder}/sums"))
    left = spark.read.parquet(f"{folder}/sums")
    model = {}
    for name in FEATURES:
        (left.where(F.col(name).isNotNull()).groupBy(name)
         .agg((F.sum("rest") / (F.sum("n") + THIN_TRIPS)).alias(f"{name}_factor"))
         .write.parquet(f"{folder}/{name}"))
        model[name] = spark.read.parquet(f"{folder}/{name}")
        left = (left.join(model[name], name, "left")
                .withColumn("rest", F.col("rest") - F.col("n") * F.coalesce(f"{name}_factor", F.lit(0.0)))
                .drop(f"{name}_factor"))
    return model


def predict_eta(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Predicted hours and arrival for each row (uses no arrival of the predicted trip)."""
    log_ratio = F.lit(0.0)
    for name, factors in model.items():
        rows = rows.join(factors, name, "left")
        log_ratio = log_ratio + F.coalesce(f"{name}_factor", F.lit(0.0))
    out = rows.select("trip_id", "departure_datetime", (F.col("planned") * F.exp(log_ratio)).alias("predicted_hours"))
    arrival = F.timestamp_add("MICROSECOND", (F.col("predicted_hours") * 3_600_000_000).cast("long"),
                              F.col("departure_datetime"))
    return out.select("trip_id", "predicted_hours", arrival.alias("predicted_arrival"))


def trip_eta_model(trips: DataFrame, routes: DataFrame, vehicles: DataFrame,
                   cutoff: dt.date = ETA_CUTOFF) -> DataFrame:
    """Train on trips departing before ``cutoff``; predict every trip departing on or after it."""
    rows = _features(trips, routes, vehicles)
    cut = ntz_literal(dt.datetime.combine(cutoff, dt.time()))
    model = train_eta(rows.where(F.col("departure_datetime") < cut), run_folder(trips.sparkSession, "trip_eta"))
    return predict_eta(model, rows.where(F.col("departure_datetime") >= cut))
