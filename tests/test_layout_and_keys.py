"""Clustered layout round trip and member-key resolution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.operators.facts import resolve_keys
from lastmile.plans.warehouse import Warehouse
from lastmile.schemas import DELIVERIES
from lastmile.session import run_folder
from lastmile.sources import layout
from lastmile.sources.tables import read_source


def test_clustered_round_trip_and_filtered_reads(spark, odd):
    original = read_source(spark, odd, "deliveries")
    path = run_folder(spark, "test-clustered") + "/deliveries"
    layout.write_clustered_deliveries(original, path)
    back = layout.read_clustered_deliveries(spark, path, DELIVERIES.schema)
    assert back.schema == original.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))
    lo, hi = dt.datetime(2024, 3, 1), dt.datetime(2024, 6, 1)

    def window(df):
        return df.where((F.col("delivery_status") == "delivered")
                        & (F.col("scheduled_datetime") >= lo) & (F.col("scheduled_datetime") < hi))

    assert sorted(map(tuple, window(back).collect())) == sorted(map(tuple, window(original).collect()))


def test_resolved_keys_point_at_current_members(spark, sf0001):
    root = run_folder(spark, "test-resolve") + "/wh"
    from lastmile.plans.etl import run_etl
    run_etl(spark, {n: read_source(spark, sf0001, n) for n in jobs.EXTRACT_SOURCES}, root, 1,
            dt.date(2026, 1, 1))
    wh = Warehouse(spark, root)
    dims = {t: wh.read(t).collect() for t in ("dim_vehicle", "dim_driver", "dim_route", "dim_customer")}
    # A delivery whose vehicle, driver, route and customer have no dimension row.
    kpis = jobs._kpis(spark, sf0001)
    stranger = kpis.limit(1).withColumn("delivery_id", F.lit(-7)).withColumn("vehicle_id", F.lit(999999)) \
        .withColumn("driver_id", F.lit(999999)).withColumn("route_id", F.lit(999999)) \
        .withColumn("customer_name", F.lit("Nadie Conocido"))
    out = resolve_keys(kpis.unionByName(stranger), wh.read("dim_vehicle"), wh.read("dim_driver"),
                       wh.read("dim_route"), wh.read("dim_customer")).collect()
    vehicle = {r["vehicle_id"]: r["vehicle_key"] for r in dims["dim_vehicle"] if r["is_current"]}
    driver = {r["driver_id"]: r["driver_key"] for r in dims["dim_driver"] if r["is_current"]}
    route = {r["route_id"]: r["route_key"] for r in dims["dim_route"]}
    customer = {r["customer_name"]: r["customer_key"] for r in dims["dim_customer"]}
    for r in out:
        assert r["vehicle_key"] == vehicle.get(r["vehicle_id"], -1)
        assert r["driver_key"] == driver.get(r["driver_id"], -1)
        assert r["route_key"] == route.get(r["route_id"], -1)
        assert r["customer_key"] == customer.get(r["customer_name"], -1)
    odd_one = next(r for r in out if r["delivery_id"] == -7)
    assert (odd_one["vehicle_key"], odd_one["driver_key"], odd_one["route_key"], odd_one["customer_key"]) == \
        (-1, -1, -1, -1)
