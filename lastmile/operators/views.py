"""Role views over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.operators.kpis import KPI_WIDE_SQL


def sales_view(fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Date, customer, customer type, weight, status and revenue; hides 'Gobierno' and untyped customers."""
    cust = (dim_customer.where(F.col("customer_type").isNotNull()
                               & (F.col("customer_type") != "Gobierno"))
            .select("customer_key", "customer_name", "customer_type"))
    dates = dim_date.select("date_key", "full_date")
    return (fact.select("date_key", "customer_key", "package_weight_kg", "delivery_status",
                        "revenue_per_delivery")
            .join(cust, "customer_key")
            .join(dates, "date_key", "left")
            .select("full_date", "customer_name", "customer_type", "package_weight_kg",
                    "delivery_status", "revenue_per_delivery"))


def operations_view(fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                    dim_vehicle: DataFrame, dim_driver: DataFrame, dim_route: DataFrame,
                    dim_customer: DataFrame) -> DataFrame:
    """One row per fact with date, hour, plate, driver, route, customer and punctuality.

    Left joins on surrogate keys keep every fact; unknown members (key -1,
    date key 0) have rows of their own and join like any other member.
    """
    f = fact.select("date_key", "scheduled_time_key", "vehicle_key", "driver_key", "route_key",
                    "customer_key", "delivery_time_minutes", "delay_minutes", "is_on_time",
                    "fuel_consumed_liters")
    lookups = [
        (dim_date.select("date_key", "full_date"), "date_key"),
        (dim_time.select(F.col("time_key").alias("scheduled_time_key"), F.col("hour_24").alias("hora")),
         "scheduled_time_key"),
        (dim_vehicle.select("vehicle_key", "license_plate"), "vehicle_key"),
        (dim_driver.select("driver_key", F.col("full_name").alias("conductor")), "driver_key"),
        (dim_route.select("route_key", "route_code"), "route_key"),
        (dim_customer.select("customer_key", "customer_name"), "customer_key"),
    ]
    for dim, (_, key) in zip([d for d, _ in lookups], lookups):
        f = f.join(dim, key, "left")
    return f.select("full_date", "hora", "license_plate", "conductor", "route_code", "customer_name",
                    "delivery_time_minutes", "delay_minutes", "is_on_time", "fuel_consumed_liters")


# Reference SQL (DuckDB dialect) of both views after a single-batch load,
# where every member of the batch has a dimension row: the view columns
# follow from the kept KPI rows directly.
SALES_VIEW_SQL = "WITH " + KPI_WIDE_SQL + """
SELECT coalesce(CAST(scheduled_datetime AS DATE), DATE '1900-01-01') AS full_date, customer_name,
       'Individual' AS customer_type, package_weight_kg, delivery_status,
       CAST(revenue_per_delivery AS DECIMAL(10,2)) AS revenue_per_delivery
FROM kept
"""

OPERATIONS_VIEW_SQL = "WITH " + KPI_WIDE_SQL + """,
named AS (
  SELECT k.*, dr.first_name || ' ' || dr.last_name AS conductor, r.route_code
  FROM kept k JOIN drivers dr ON k.driver_id = dr.driver_id JOIN routes r ON k.route_id = r.route_id
)
SELECT coalesce(CAST(scheduled_datetime AS DATE), DATE '1900-01-01') AS full_date,
       coalesce(strftime(scheduled_datetime, '%H:%M'), '00:00') AS hora, license_plate, conductor,
       route_code, customer_name, CAST(round(delivery_time_minutes) AS INTEGER) AS delivery_time_minutes,
       CAST(round(delay_minutes) AS INTEGER) AS delay_minutes, is_on_time, fuel_consumed_liters
FROM named
"""
