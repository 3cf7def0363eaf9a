"""Synthesis: repeatable draws, distributions within tolerance, exact schedules."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from lastmile.operators import synthesis as sy
from lastmile.schemas import TRIPS


def _shares_ok(counts: dict, weights: dict, n: int):
    for value, w in weights.items():
        share = counts.get(value, 0) / n
        assert abs(share - w) <= 4 * math.sqrt(w * (1 - w) / n), (value, share, w)


def test_weighted_assign_is_repeatable_and_weighted(spark):
    rows = spark.range(1, 40001).withColumnRenamed("id", "vehicle_id")
    a = sy.vehicle_class_assignment(rows.repartition(3)).collect()
    b = sy.vehicle_class_assignment(rows.repartition(11).orderBy(F.desc("vehicle_id"))).collect()
    assert sorted(a) == sorted(b)
    counts = {}
    for r in a:
        counts[r["category"]] = counts.get(r["category"], 0) + 1
    _shares_ok(counts, {name: w for name, _, _, w in sy.VEHICLE_CLASSES}, len(a))


def _trip(trip_id, dep, arr, status="completed"):
    return (trip_id, 1, 1, 1, dep, arr, Decimal("10"), Decimal("100"), status)


def test_expand_deliveries_exact_due_times(spark):
    dep, arr = dt.datetime(2024, 1, 1, 8), dt.datetime(2024, 1, 1, 12)
    trips = spark.createDataFrame([_trip(i, dep, arr) for i in range(1, 3001)] +
                                  [_trip(5000, dep, None, "in_progress"), _trip(5001, arr, dep)],
                                  TRIPS.schema)
    stops = sy.expand_deliveries(trips).collect()
    assert {r["trip_id"] for r in stops} == set(range(1, 3001))
    by_trip = {}
    for r in stops:
        by_trip.setdefault(r["trip_id"], []).append(r)
    for rows in by_trip.values():
        n = rows[0]["stop_count"]
        assert sorted(r["stop_index"] for r in rows) == list(range(n))
        for r in rows:
            assert r["scheduled_datetime"] == dep + (arr - dep) * (2 * r["stop_index"] + 1) / (2 * n)
    four = next(rows for rows in by_trip.values() if rows[0]["stop_count"] == 4)
    assert sorted(r["scheduled_datetime"].strftime("%H:%M") for r in four) == ["08:30", "09:30", "10:30", "11:30"]
    counts = {}
    for rows in by_trip.values():
        counts[rows[0]["stop_count"]] = counts.get(rows[0]["stop_count"], 0) + 1
    _shares_ok(counts, dict(sy.STOP_WEIGHTS), len(by_trip))


def test_schedule_maintenance_spacing(spark):
    start = dt.datetime(2024, 1, 1, 9)
    trips = spark.createDataFrame(
        [(i, 1, 1, 1, start + dt.timedelta(days=90) * (i / 44), None, None, None, "completed")
         for i in range(45)], TRIPS.schema)
    vehicles = spark.createDataFrame([(1,), (2,)], "vehicle_id long")
    rows = sy.schedule_maintenance(vehicles, trips).orderBy("service_index").collect()
    assert [(r["vehicle_id"], r["maintenance_date"]) for r in rows] == \
        [(1, dt.date(2024, 1, 31)), (1, dt.date(2024, 3, 1))]
    kinds = {t[0]: (t[1], t[2]) for t in sy.SERVICE_TYPES}
    for r in rows:
        base, days = kinds[r["maintenance_type"]]
        assert base * Decimal("0.8") <= r["cost"] <= base * Decimal("1.2")
        assert r["next_maintenance_date"] == r["maintenance_date"] + dt.timedelta(days=days)


def test_allocate_weight_floor(spark):
    rows = spark.createDataFrame([(1, 1, 1.0, 100.0), (2, 1, 999.0, 100.0)],
                                 "delivery_id long, trip_id long, share double, total double")
    got = {r["delivery_id"]: r["allocated_kg"] for r in
           sy.allocate_weight(rows, "trip_id", "share", "total").collect()}
    assert got[1] == 0.5 and math.isclose(got[2], 0.95 * 100 * 999 / 1000)
