"""Versions of vehicles by their services, and the one valid when a trip departed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastmile.operators.facts import FACT_LOAD_SQL
from lastmile.operators.keys import assign_keys


def service_versions(vehicles: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Vehicles with one row before their first service (``valid_from`` NULL) and one from each day of service."""
    described = vehicles.select("vehicle_id", "license_plate", "vehicle_type", "capacity_kg", "fuel_type", "acquisition_date", "status")
    days = (vehicles.select("vehicle_id", F.lit(None).cast("date").alias("valid_from"))
            .unionByName(maintenance.where("maintenance_date is not null")
                         .select("vehicle_id", F.col("maintenance_date").cast("date").alias("valid_from")).distinct()))
    until = F.lead("valid_from").over(Window.partitionBy("vehicle_id").orderBy(F.col("valid_from").asc_nulls_first()))
    versions = (days.withColumn("valid_to", until).join(described, "vehicle_id")
                .withColumns({"last_maintenance_date": F.col("valid_from"), "is_current": F.col("valid_to").isNull()}))
    return assign_keys(versions, ["vehicle_id", "valid_from"], "vehicle_key")


def version_on_day(days: DataFrame, versions: DataFrame) -> DataFrame:
    """For distinct (``vehicle_id``, ``day``) rows, the ``version`` that was valid on that day.

    Days and versions are put in one order for each vehicle, and the last
    version is carried on.
    """
    version = F.struct("vehicle_key", "valid_from", "valid_to")
    both = (versions.select("vehicle_id", F.col("valid_from").alias("day"), version.alias("version"))
            .unionByName(days.select("vehicle_id", "day", F.lit(None).cast(
                "struct<vehicle_key:long,valid_from:date,valid_to:date>").alias("version"))))
    so_far = (Window.partitionBy("vehicle_id").orderBy(F.col("day").asc_nulls_first(), F.col("version").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("valid", F.last("version", ignorenulls=True).over(so_far)).where("version is null")
            .select("vehicle_id", "day", F.col("valid").alias("version")))


def facts_by_vehicle_version(facts: DataFrame, trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Each fact with the version of its vehicle that was valid on the day of departure.

    Versions are looked up once for each vehicle and day, so the work for a
    vehicle grows with its days and not with its deliveries.
    """
    departed = trips.select("trip_id", "vehicle_id", F.to_date("departure_datetime").alias("day"))
    known = version_on_day(departed.select("vehicle_id", "day").distinct(), versions)
    return (facts.select("delivery_id", "trip_id").join(departed, "trip_id").join(known, ["vehicle_id", "day"])
            .select("delivery_id", "vehicle_id", "version.*", F.date_diff("day", "version.valid_from").alias("days_since_service"))
            .select("delivery_id", "vehicle_id", "vehicle_key", "valid_from", "valid_to", "days_since_service"))


# Reference SQL (DuckDB dialect) over tables registered under their own names; keys are left out.
FACTS_BY_VEHICLE_VERSION_SQL = """
WITH f AS (""" + FACT_LOAD_SQL + """),
m AS (SELECT DISTINCT vehicle_id, CAST(maintenance_date AS DATE) AS d FROM maintenance)
SELECT f.delivery_id, t.vehicle_id, NULL AS vehicle_key,
       max(m.d) FILTER (WHERE m.d <= CAST(t.departure_datetime AS DATE)) AS valid_from,
       min(m.d) FILTER (WHERE m.d > CAST(t.departure_datetime AS DATE)) AS valid_to,
       CAST(CAST(t.departure_datetime AS DATE) - valid_from AS INTEGER) AS days_since_service
FROM f JOIN trips t USING (trip_id) LEFT JOIN m ON m.vehicle_id = t.vehicle_id
GROUP BY f.delivery_id, t.vehicle_id, t.departure_datetime
"""
