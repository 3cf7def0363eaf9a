"""Surrogate keys, dimensions, type 2 history and the clock dimension."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lastmile.operators import dimensions as dims
from lastmile.operators.keys import assign_keys, first_positions, issue_new_keys
from lastmile.schemas import VEHICLES


def test_assign_keys_dense_and_partition_independent(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"))
    a = {r["k"]: r["key"] for r in assign_keys(ids.repartition(1), ["k"], "key", 10).collect()}
    b = {r["k"]: r["key"] for r in assign_keys(ids.repartition(13), ["k"], "key", 10).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(11, 5011))


def test_issue_new_keys_never_reissues(spark):
    first = issue_new_keys(None, spark.range(1, 101).withColumnRenamed("id", "d"), ["d"], "key")
    first = spark.createDataFrame(first.collect())
    both = spark.range(50, 151).withColumnRenamed("id", "d")
    second = issue_new_keys(first, both, ["d"], "key").collect()
    assert sorted(r["d"] for r in second) == list(range(101, 151))
    assert sorted(r["key"] for r in second) == list(range(101, 151))
    again = issue_new_keys(first.unionByName(spark.createDataFrame(second)), both, ["d"], "key")
    assert again.count() == 0


def test_first_positions(spark):
    rows = spark.createDataFrame([(t, d) for t in (3, 1, 2) for d in (9, 8)], "trip_id long, delivery_id long")
    got = [(r["trip_id"], r["delivery_id"], r["position"])
           for r in first_positions(rows, ["trip_id", "delivery_id"], 4).orderBy("position").collect()]
    assert got == [(1, 8, 1), (1, 9, 2), (2, 8, 3), (2, 9, 4)]


def test_time_dimension(spark):
    t = dims.time_dimension(spark)
    assert t.count() == 86400 and t.select("time_key").distinct().count() == 86400
    rows = {r["time_key"]: r for r in t.where(F.col("time_key").isin(75959, 80000, 185959, 190000, 0, 133000)).collect()}
    assert [rows[k]["is_business_hour"] for k in (75959, 80000, 185959, 190000)] == [False, True, True, False]
    assert (rows[0]["hour_24"], rows[0]["hour_12"], rows[0]["am_pm"], rows[0]["time_of_day"]) == \
        ("00:00", "12:00 AM", "AM", "Madrugada")
    assert (rows[133000]["hour_12"], rows[133000]["shift"], rows[133000]["time_of_day"]) == \
        ("01:30 PM", "Turno 1", "Tarde")


def test_performance_band_is_exact(spark):
    df = spark.createDataFrame([(9, 10), (3, 4), (74, 100), (0, 0), (493, 548), (532, 590), (2, 3)],
                               "nt long, nd long")
    got = [r[0] for r in df.select(dims.performance_band(F.col("nt"), F.col("nd"))).collect()]
    assert got == ["Alto", "Medio", "Bajo", None, "Medio", "Alto", "Bajo"]


def test_merge_customers_inserts_new_names_only(spark):
    # Customer names and cities are made up for the test.
    b1 = spark.createDataFrame([("Ana", "Zeta"), ("Ana", "Alfa"), ("Luis", "Beta")],
                               "customer_name string, destination_city string")
    d1 = spark.createDataFrame(dims.merge_customers(None, b1, dt.date(2026, 1, 1)).collect(),
                               dims.S.DIM_CUSTOMER)
    assert {r["customer_name"]: r["city"] for r in d1.collect()} == {"Ana": "Alfa", "Luis": "Beta"}
    b2 = spark.createDataFrame([("ana", "Gama"), ("Luis", "Gama")], b1.schema)
    d2 = dims.merge_customers(d1, b2, dt.date(2026, 1, 2), 2).collect()
    assert [(r["customer_name"], r["customer_key"], r["first_delivery_date"]) for r in d2] == \
        [("ana", 3, dt.date(2026, 1, 2))]
    assert dims.merge_customers(d1, b1, dt.date(2026, 1, 3), 2).count() == 0


def test_version_dimension(spark):
    snap1 = spark.createDataFrame([
        (1, "AAA100", "Van", Decimal("1500"), "diesel", None, "active"),
        (2, "AAA101", "Van", Decimal("1500"), None, None, None),
        (3, "AAA102", "Van", Decimal("1500"), "diesel", None, "active")], VEHICLES.schema)
    first = dims.initial_versions(snap1, "vehicle_id", "vehicle_key", dims.VEHICLE_TRACKED,
                                  dt.date(2026, 1, 1))
    first = spark.createDataFrame(first.collect(), first.schema)
    snap2 = spark.createDataFrame([
        (1, "AAA100", "Van", Decimal("1500"), "diesel", None, "maintenance"),
        (2, "AAA101", "Van", Decimal("1500"), None, None, None),
        (4, "AAA103", "Moto", Decimal("50"), "gasolina", None, "active")], VEHICLES.schema)
    out = dims.version_dimension(first, snap2, "vehicle_id", "vehicle_key", dims.VEHICLE_TRACKED,
                                 dt.date(2026, 2, 1), 3).collect()
    rows = sorted((r["vehicle_id"], r["valid_from"], r["valid_to"], r["is_current"], r["status"])
                  for r in out)
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert rows == [(1, d1, d2, False, "active"), (1, d2, None, True, "maintenance"),
                    (2, d1, None, True, None), (3, d1, None, True, "active"),
                    (4, d2, None, True, "active")]
    keys = [r["vehicle_key"] for r in out]
    assert len(set(keys)) == len(keys)
    old = {r["vehicle_id"]: r["vehicle_key"] for r in first.collect()}
    assert all(r["vehicle_key"] == old[r["vehicle_id"]] for r in out if r["valid_from"] == d1)


def test_date_dimension_iso_parts(spark):
    d = spark.createDataFrame([(dt.datetime(2024, 12, 29, 10),), (dt.datetime(2025, 1, 1, 1),)],
                              "scheduled_datetime timestamp_ntz")
    rows = {r["date_key"]: r for r in dims.date_dimension(spark, d).collect()}
    assert sorted(rows) == [0, 20241229, 20241230, 20241231, 20250101]
    sun, wed = rows[20241229], rows[20250101]
    assert (sun["day_of_week"], sun["day_name"], sun["is_weekend"], sun["week_of_year"]) == (7, "Sunday", True, 52)
    assert (wed["day_of_week"], wed["week_of_year"], wed["month_name"], wed["quarter"]) == (3, 1, "January", 1)
    assert rows[0]["full_date"] == dt.date(1900, 1, 1) and rows[0]["day_name"] is None
