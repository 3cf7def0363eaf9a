"""Hand-worked KPI cases: punctuality, duration, rates, cost, revenue and keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lastmile.operators.extract import EXTRACT_COLUMNS
from lastmile.operators.kpis import delivery_kpis
from lastmile.operators.facts import fact_rows
from lastmile.schemas import DEC
from pyspark.sql import types as T

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)

EXTRACT_SCHEMA = T.StructType([
    T.StructField(c, t) for c, t in [
        ("delivery_id", T.LongType()), ("tracking_number", T.StringType()),
        ("customer_name", T.StringType()), ("delivery_address", T.StringType()),
        ("package_weight_kg", DEC), ("scheduled_datetime", T.TimestampNTZType()),
        ("delivered_datetime", T.TimestampNTZType()), ("delivery_status", T.StringType()),
        ("recipient_signature", T.BooleanType()), ("trip_id", T.LongType()),
        ("fuel_consumed_liters", DEC), ("departure_datetime", T.TimestampNTZType()),
        ("arrival_datetime", T.TimestampNTZType()), ("vehicle_id", T.LongType()),
        ("license_plate", T.StringType()), ("vehicle_type", T.StringType()), ("capacity_kg", DEC),
        ("fuel_type", T.StringType()), ("driver_id", T.LongType()), ("employee_code", T.StringType()),
        ("full_name", T.StringType()), ("route_id", T.LongType()), ("route_code", T.StringType()),
        ("origin_city", T.StringType()), ("destination_city", T.StringType()), ("distance_km", DEC),
        ("toll_cost", DEC)]])
assert EXTRACT_SCHEMA.fieldNames() == EXTRACT_COLUMNS


# Rows below are made up for the test: names, plates and codes are placeholders.
def row(delivery_id, trip_id, kg, scheduled, delivered, departure=T0,
        arrival=T0 + dt.timedelta(hours=2), litres="50", km="400", toll="60000"):
    dec = lambda v: None if v is None else Decimal(v)
    return (delivery_id, f"TRK{delivery_id}", "Cliente", "Calle 1", dec(kg), scheduled, delivered,
            "delivered", True, trip_id, dec(litres), departure, arrival, 1, "AAA100", "Van",
            Decimal("1500"), "diesel", 1, "EMP1", "A B", 1, "R001", "X", "Y", dec(km), dec(toll))


def kpis_of(spark, rows):
    return {r["delivery_id"]: r for r in
            delivery_kpis(spark.createDataFrame(rows, EXTRACT_SCHEMA)).collect()}


def test_punctuality_cases(spark):
    s = dt.datetime(2024, 3, 1, 9, 0, 0)
    out = kpis_of(spark, [
        row(1, 10, "5", s, s - dt.timedelta(minutes=10)),
        row(2, 10, "5", s, s + dt.timedelta(minutes=30)),
        row(3, 10, "5", s, s + dt.timedelta(minutes=30, seconds=24)),
        row(4, 10, "5", s, None),
    ])
    assert (out[1]["delivery_time_minutes"], out[1]["delay_minutes"], out[1]["is_on_time"]) == (-10.0, 0.0, True)
    assert out[2]["is_on_time"] is True
    assert out[3]["delay_minutes"] == 30.4 and out[3]["is_on_time"] is False
    assert out[4]["delivery_time_minutes"] is None
    assert (out[4]["delay_minutes"], out[4]["is_on_time"]) == (0.0, True)


def test_stored_delay_rounds_but_flag_keeps_fraction(spark):
    s = dt.datetime(2024, 3, 1, 9, 0, 0)
    df = delivery_kpis(spark.createDataFrame([row(3, 10, "5", s, s + dt.timedelta(minutes=30, seconds=24))],
                                              EXTRACT_SCHEMA))
    for key in ("vehicle_key", "driver_key", "route_key", "customer_key"):
        df = df.withColumn(key, df["delivery_id"] * 0 - 1)
    fact = fact_rows(df, 1, dt.datetime(2026, 1, 1)).collect()[0]
    assert fact["delay_minutes"] == 30 and fact["is_on_time"] is False


@pytest.mark.parametrize("departure,arrival", [
    (T0, T0 + dt.timedelta(seconds=10)),
    (T0, T0 - dt.timedelta(hours=1)),
    (T0, None),
])
def test_short_reversed_or_open_trip_has_no_duration(spark, departure, arrival):
    out = kpis_of(spark, [row(1, 10, "5", T0, T0, departure, arrival)])
    assert out[1]["trip_duration_hours"] is None and out[1]["deliveries_per_hour"] == 0.0


@pytest.mark.parametrize("litres", ["0", None])
def test_no_fuel_gives_zero_efficiency_and_toll_share(spark, litres):
    out = kpis_of(spark, [row(1, 10, "5", T0, T0, litres=litres), row(2, 10, "5", T0, T0, litres=litres)])
    assert out[1]["fuel_efficiency_km_per_liter"] == 0.0
    assert out[1]["cost_per_delivery"] == 30000.0


def test_trip_of_four_packages_two_kept(spark):
    out = kpis_of(spark, [row(i, 10, kg, T0, T0) for i, kg in enumerate(["10", "20", "0", "10000"], 1)])
    assert sorted(out) == [1, 2]
    for r in out.values():
        assert r["deliveries_in_trip"] == 4
        assert r["deliveries_per_hour"] == 2.0
        assert r["fuel_efficiency_km_per_liter"] == 8.0
        assert r["cost_per_delivery"] == 77500.0
    assert out[1]["revenue_per_delivery"] == 25000.0 and out[2]["revenue_per_delivery"] == 30000.0


def test_smart_keys(spark):
    out = kpis_of(spark, [row(1, 10, "5", dt.datetime(2024, 2, 29, 14, 30, 59), None),
                          row(2, 10, "5", None, None)])
    assert (out[1]["date_key"], out[1]["scheduled_time_key"]) == (20240229, 143000)
    assert (out[2]["date_key"], out[2]["scheduled_time_key"]) == (0, 0)


def test_weight_filter_drops_null_negative_and_heavy(spark):
    out = kpis_of(spark, [row(1, 10, None, T0, T0), row(2, 10, "-1", T0, T0), row(3, 10, "9999.99", T0, T0)])
    assert sorted(out) == [3]
    assert out[3]["deliveries_in_trip"] == 3
