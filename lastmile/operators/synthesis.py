"""Fleet data synthesis as table operators.

Every draw is a hash of (seed, draw name, row key) mapped into (0, 1), so
the same seed gives the same rows on any partitioning. Row counts grow from
``spark.range`` and ``explode(sequence(...))`` inside tasks; ids, plates,
codes and names are derived from row ids, so they are unique at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile import schemas as S
from lastmile.functions.draws import uniform, uniform_between, weighted_choice
from lastmile.operators.extract import eligible_rows

SEED = 42

# Vehicle classes: name, capacity in kg, fuel, draw weight.
VEHICLE_CLASSES = [
    ("Camión Grande", 5000, "diesel", 0.3),
    ("Camión Mediano", 3000, "diesel", 0.3),
    ("Van", 1500, "gasolina", 0.3),
    ("Motocicleta", 50, "gasolina", 0.1),
]
# Departure hour weights: 8 for 8-11, 7 for 14-17, 6 for 6, 7, 12, 13, 18, 19, else 2.
# Stops per completed trip and their weights.
STOP_WEIGHTS = [(2, 0.1), (3, 0.2), (4, 0.4), (5, 0.2), (6, 0.1)]
# Services: type, base cost, days to the next service (equally likely).
SERVICE_TYPES = [
    ("Cambio de aceite", 150000, 30),
    ("Revisión de frenos", 250000, 60),
    ("Cambio de llantas", 450000, 90),
    ("Mantenimiento general", 350000, 45),
    ("Revisión de motor", 500000, 60),
    ("Alineación y balanceo", 180000, 30),
]
TOLL_PER_100_KM = 15000


def _pick(index: Column, values: list) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def weighted_assign(rows: DataFrame, key: str, choices, seed: int = SEED,
                    salt: str = "category", name: str = "category") -> DataFrame:
    """Add a category drawn per row from weighted ``choices`` [(value, weight)]."""
    return rows.withColumn(name, weighted_choice(uniform(seed, salt, F.col(key)), choices))


def vehicle_class_assignment(vehicles: DataFrame, seed: int = SEED) -> DataFrame:
    choices = [(name, w) for name, _, _, w in VEHICLE_CLASSES]
    return weighted_assign(vehicles.select("vehicle_id"), "vehicle_id", choices, seed, "vehicle_class")


# ------------------------------------------------------------------ entities

# -------------------------------------------------------------------- routes

# --------------------------------------------------------------------- trips

# ---------------------------------------------------------------- deliveries

def expand_deliveries(trips: DataFrame, seed: int = SEED) -> DataFrame:
    """2-6 stops per completed trip; stop i of n is due at departure + run x (i + 0.5) / n.

    The due time is computed in whole microseconds with integer arithmetic,
    truncated, so it is exact.
    """
    t = eligible_rows(trips, "completed").where(F.col("arrival_datetime") > F.col("departure_datetime"))
    n = weighted_choice(uniform(seed, "stops", F.col("trip_id")), STOP_WEIGHTS)
    stops = t.select("trip_id", "departure_datetime", "arrival_datetime", n.alias("stop_count"))
    stops = stops.select("*", F.explode(F.sequence(F.lit(0), F.col("stop_count") - 1)).alias("stop_index"))
    run_us = F.timestamp_diff("MICROSECOND", F.col("departure_datetime"), F.col("arrival_datetime"))
    offset = (run_us * (F.col("stop_index") * 2 + 1)).cast("decimal(38,0)")
    den = (F.col("stop_count") * 2).cast("decimal(38,0)")
    offset_us = ((offset - offset % den) / den).cast("long")
    return stops.select("trip_id", F.col("stop_index").cast("int"), F.col("stop_count").cast("int"),
                        F.timestamp_add("MICROSECOND", offset_us, F.col("departure_datetime"))
                        .alias("scheduled_datetime"))


def clamp_to_trip(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Pull delivery times inside the trip window; deliveries of unfinished trips are pending."""
    from lastmile.operators.extract import distinct_deliveries
    d = distinct_deliveries(deliveries.select("delivery_id", "trip_id", "delivered_datetime",
                                              "delivery_status", "recipient_signature"))
    t = trips.select("trip_id", "departure_datetime", "arrival_datetime")
    j = d.join(t, "trip_id")
    arr, dep, dl = F.col("arrival_datetime"), F.col("departure_datetime"), F.col("delivered_datetime")
    after = F.when(dl > arr, F.timestamp_add("MINUTE", F.lit(-5), arr)).otherwise(dl)
    before = F.when(after < dep, F.timestamp_add("MINUTE", F.lit(30), dep)).otherwise(after)
    finished = arr.isNotNull()
    return j.select(
        "delivery_id", "trip_id", F.when(finished, before).alias("delivered_datetime"),
        F.when(finished, F.col("delivery_status")).otherwise(F.lit("pending")).alias("delivery_status"),
        F.when(finished, F.col("recipient_signature")).otherwise(F.lit(False)).alias("recipient_signature"))


def allocate_weight(rows: DataFrame, group: str, share: str, total: str,
                    fraction: float = 0.95, floor_kg: float = 0.5) -> DataFrame:
    """``max(floor, fraction x total x share / group's share sum)``, not rescaled after the floor.

    The share sums are a partial (map-side) aggregate joined back on the
    group, so a group holding a large share of the rows is never gathered
    into one task; adaptive execution splits it in the join.
    """
    sums = rows.groupBy(group).agg(F.sum(F.col(share).cast("double")).alias("_share_sum"))
    kg = F.lit(fraction) * F.col(total).cast("double") * F.col(share).cast("double") / F.col("_share_sum")
    return (rows.join(sums, group).withColumn("allocated_kg", F.greatest(F.lit(floor_kg), kg))
            .drop("_share_sum"))


def allocate_package_weights(deliveries: DataFrame, trips: DataFrame) -> DataFrame:
    """Trip loads split over distinct packages with a positive weight, by weight share."""
    from lastmile.operators.extract import distinct_deliveries
    d = distinct_deliveries(deliveries.select("delivery_id", "trip_id", "package_weight_kg")
                            .where(F.col("package_weight_kg") > 0))
    t = trips.select("trip_id", "total_weight_kg").where(F.col("total_weight_kg").isNotNull())
    return (allocate_weight(d.join(t, "trip_id"), "trip_id", "package_weight_kg", "total_weight_kg")
            .select("delivery_id", "trip_id", "allocated_kg"))


# --------------------------------------------------------------- maintenance

def schedule_maintenance(vehicles: DataFrame, trips: DataFrame, seed: int = SEED,
                         per_trips: int = 20, chunk: int = 10_000) -> DataFrame:
    """max(1, trips div 20) services per used vehicle, evenly spread over its active span."""
    used = (trips.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
            .agg(F.count(F.lit(1)).alias("_c"), F.min("departure_datetime").alias("_first"),
                 F.max("departure_datetime").alias("_last"))
            .join(vehicles.select("vehicle_id").distinct(), "vehicle_id"))
    n = F.greatest(F.lit(1), (F.col("_c") / per_trips).cast("long"))
    days = F.timestamp_diff("DAY", F.col("_first"), F.col("_last"))
    s = used.select("vehicle_id", n.alias("_n"), days.alias("_days"), F.to_date("_first").alias("_d0"))
    # Services are generated in chunks that are spread over tasks before they
    # are expanded, so a vehicle with a huge trip count does not expand in one task.
    s = s.select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(chunk).cast("long")))
                 .alias("_chunk"))
    s = s.repartition("vehicle_id", "_chunk")
    s = s.select("*", F.explode(F.sequence(F.col("_chunk"), F.least(F.col("_n"), F.col("_chunk") + chunk - 1)))
                 .alias("service_index"))
    offset = F.floor(F.col("_days") * F.col("service_index") / (F.col("_n") + 1)).cast("int")
    u_type = uniform(seed, "service_type", F.col("vehicle_id"), F.col("service_index"))
    idx = F.floor(u_type * len(SERVICE_TYPES))
    names = _pick(idx, [t[0] for t in SERVICE_TYPES])
    base = _pick(idx, [t[1] for t in SERVICE_TYPES])
    interval = _pick(idx, [t[2] for t in SERVICE_TYPES])
    cost = F.round(base * uniform_between(0.8, 1.2, uniform(seed, "service_cost", F.col("vehicle_id"),
                                                              F.col("service_index"))), 2)
    date = F.date_add(F.col("_d0"), offset)
    return s.select("vehicle_id", F.col("service_index").cast("int"), date.alias("maintenance_date"),
                    names.alias("maintenance_type"), cost.cast(S.DEC).alias("cost"),
                    F.date_add(date, interval).alias("next_maintenance_date"))


# Reference SQL (DuckDB dialect) over tables registered under their own names.
CLAMP_TO_TRIP_SQL = """
WITH j AS (
  SELECT d.delivery_id, d.trip_id, d.delivered_datetime AS dl, d.delivery_status, d.recipient_signature,
         t.departure_datetime AS dep, t.arrival_datetime AS arr
  FROM (SELECT DISTINCT * FROM deliveries) d JOIN trips t ON d.trip_id = t.trip_id
),
a AS (SELECT *, CASE WHEN dl > arr THEN arr - INTERVAL 5 MINUTE ELSE dl END AS dl1 FROM j)
SELECT delivery_id, trip_id,
       CASE WHEN arr IS NULL THEN NULL
            WHEN dl1 < dep THEN dep + INTERVAL 30 MINUTE ELSE dl1 END AS delivered_datetime,
       CASE WHEN arr IS NULL THEN 'pending' ELSE delivery_status END AS delivery_status,
       CASE WHEN arr IS NULL THEN false ELSE recipient_signature END AS recipient_signature
FROM a
"""

ALLOCATE_WEIGHT_SQL = """
WITH j AS (
  SELECT d.delivery_id, d.trip_id, CAST(d.package_weight_kg AS DOUBLE) AS share,
         CAST(t.total_weight_kg AS DOUBLE) AS total
  FROM (SELECT DISTINCT * FROM deliveries) d JOIN trips t ON d.trip_id = t.trip_id
  WHERE d.package_weight_kg > 0 AND t.total_weight_kg IS NOT NULL
)
SELECT delivery_id, trip_id,
       greatest(0.5, 0.95 * total * share / sum(share) OVER (PARTITION BY trip_id)) AS allocated_kg
FROM j
"""
