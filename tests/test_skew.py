"""Hot keys: one trip, one customer and one repeated delivery each hold a third of the rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lastmile.operators import extract as ex
from lastmile.operators.kpis import delivery_kpis
from lastmile.schemas import DELIVERIES, DRIVERS, ROUTES, TRIPS, VEHICLES
from tests.test_plans import plan_text

T0 = dt.datetime(2024, 5, 1, 8, 0, 0)


def skewed_tables(spark, n=3000):
    """Made-up fleet rows with three hot keys."""
    trips = spark.createDataFrame(
        [(t, 1, 1, 1, T0, T0 + dt.timedelta(hours=3), Decimal("40"), Decimal("900"), "completed")
         for t in range(1, 401)], TRIPS.schema)
    vehicles = spark.createDataFrame([(1, "AAA100", "Van", Decimal("1500"), "diesel", None, "active")],
                                     VEHICLES.schema)
    drivers = spark.createDataFrame([(1, "EMP1", "Ana", "Rojas", "L1", None, None, None, "active")],
                                    DRIVERS.schema)
    routes = spark.createDataFrame([(1, "R001", "X", "Y", Decimal("300"), Decimal("4"), Decimal("45000"))],
                                   ROUTES.schema)
    rows = []
    for i in range(1, n + 1):
        trip = 1 if i % 3 == 0 else 2 + i % 399          # a third on trip 1
        name = "Hot Customer" if i % 3 == 1 else f"C{i % 50}"  # a third to one customer
        rows.append((i, trip, f"T{i}", name, "Calle", Decimal(i % 40 + 1), T0 + dt.timedelta(minutes=i % 90),
                     T0 + dt.timedelta(minutes=i % 120), "delivered", True))
    copies = [rows[4]] * (n // 2)                           # one delivery repeated across a third of all rows
    deliveries = spark.createDataFrame(rows + copies, DELIVERIES.schema)
    return deliveries, trips, vehicles, drivers, routes


def test_kpis_on_hot_keys(spark):
    d, t, v, dr, r = skewed_tables(spark)
    kpis = delivery_kpis(ex.delivery_extract(d, t, v, dr, r), ex.extract_trip_counts(d, t, v, dr, r))
    got = {row["delivery_id"]: row for row in kpis.collect()}
    assert len(got) == 3000
    assert got[3]["deliveries_in_trip"] == 1000
    assert got[3]["cost_per_delivery"] == round((40 * 5000 + 45000) / 1000, 2)
    assert got[5]["deliveries_in_trip"] == sum(1 for i in range(1, 3001) if i % 3 and 2 + i % 399 == 2 + 5 % 399)
    text = plan_text(kpis)
    assert "Window" not in text
