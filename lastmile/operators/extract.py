"""Delivery extract: each delivery with its trip, vehicle, driver and route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


EXTRACT_COLUMNS = [
    "delivery_id", "tracking_number", "customer_name", "delivery_address", "package_weight_kg",
    "scheduled_datetime", "delivered_datetime", "delivery_status", "recipient_signature",
    "trip_id", "fuel_consumed_liters", "departure_datetime", "arrival_datetime",
    "vehicle_id", "license_plate", "vehicle_type", "capacity_kg", "fuel_type",
    "driver_id", "employee_code", "full_name",
    "route_id", "route_code", "origin_city", "destination_city", "distance_km", "toll_cost",
]


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with exact repeated rows counted once.

    Repeated rows share their ``delivery_id``, so deduplicating on that one
    never-NULL key is exact. The deduplication is an aggregate with a
    map-side partial step, so even a delivery repeated across a third of the
    table collapses inside each task before anything is shuffled. They share
    their ``trip_id`` too; with it among the keys, a filter on trips is applied
    to the rows read and not only after the shuffle.
    """
    keys = ["delivery_id", "trip_id"] if "trip_id" in deliveries.columns else ["delivery_id"]
    return deliveries.dropDuplicates(keys)


def trip_attributes(trips: DataFrame, vehicles: DataFrame, drivers: DataFrame,
                    routes: DataFrame) -> DataFrame:
    """Trips joined to their vehicle, driver and route (inner joins)."""
    v = vehicles.select("vehicle_id", "license_plate", "vehicle_type", "capacity_kg", "fuel_type")
    d = drivers.select(
        "driver_id", "employee_code",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"))
    r = routes.select("route_id", "route_code", "origin_city", "destination_city",
                      "distance_km", "toll_cost")
    t = trips.select("trip_id", "vehicle_id", "driver_id", "route_id", "fuel_consumed_liters",
                     "departure_datetime", "arrival_datetime")
    v, d, r = [v, d, r]
    return t.join(v, "vehicle_id").join(d, "driver_id").join(r, "route_id")


def delivery_extract(deliveries: DataFrame, trips: DataFrame, vehicles: DataFrame,
                     drivers: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per distinct delivery whose trip, vehicle, driver and route all exist.

    No status, date or weight filter; values are carried unchanged, and
    ``full_name`` is first name, one space, last name, untrimmed.
    """
    d = distinct_deliveries(deliveries.where(F.col("trip_id").isNotNull()))
    return with_trip_attributes(d, trips, vehicles, drivers, routes)


def with_trip_attributes(deliveries: DataFrame, trips: DataFrame, vehicles: DataFrame,
                         drivers: DataFrame, routes: DataFrame) -> DataFrame:
    """The extract of deliveries that hold no repeated rows."""
    t = trip_attributes(trips, vehicles, drivers, routes)
    return deliveries.join(t, "trip_id").select(*EXTRACT_COLUMNS)


def extract_trip_counts(deliveries: DataFrame, trips: DataFrame, vehicles: DataFrame,
                        drivers: DataFrame, routes: DataFrame) -> DataFrame:
    """Extract rows per trip (``trip_id``, ``deliveries_in_trip``) without building the extract.

    Distinct deliveries are counted per trip with partial aggregation (a
    trip with a huge share of the rows is pre-counted in every task), and
    only trips that pass the extract's joins are kept.
    """
    d = distinct_deliveries(deliveries.select("delivery_id", "trip_id")
                            .where(F.col("trip_id").isNotNull()))
    valid = trip_attributes(trips, vehicles, drivers, routes).select("trip_id")
    return (d.groupBy("trip_id").agg(F.count(F.lit(1)).alias("deliveries_in_trip"))
            .join(valid, "trip_id", "left_semi"))


def completed_trip_destinations(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Completed trips (status exactly 'completed') with the route's destination city."""
    r = routes.select("route_id", "destination_city")
    return (eligible_rows(trips, "completed")
            .join(r, "route_id")
            .select("trip_id", "departure_datetime", "arrival_datetime", "total_weight_kg",
                    "destination_city"))


ELIGIBILITY = {
    "active": lambda: F.col("status") == "active",
    "completed": lambda: F.col("status") == "completed",
    "current": lambda: F.col("is_current"),
}


def eligible_rows(table: DataFrame, flag: str) -> DataFrame:
    """Rows that take part in a step: active vehicles or drivers, completed trips,
    or current dimension rows. Status text is compared exactly."""
    return table.where(ELIGIBILITY[flag]())
