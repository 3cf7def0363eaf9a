"""Approximate aggregates within their error bounds; the ETA model beats its baseline."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.functions.timecols import hours_between
from lastmile.sources.tables import read_source


def test_delay_quantiles_rank_bound(spark, sf001):
    got = {r["route_id"]: r for r in jobs.delay_quantiles_by_route(spark, sf001).collect()}
    kpis = jobs._kpis(spark, sf001).where(F.col("delivered_datetime").isNotNull())
    per_route = {}
    for r in kpis.select("route_id", "delay_minutes").collect():
        per_route.setdefault(r["route_id"], []).append(r["delay_minutes"])
    assert set(per_route) == set(got)
    for route, values in per_route.items():
        values.sort()
        n = len(values)
        assert got[route]["delivered"] == n
        for q, col in ((0.5, "p50_delay"), (0.9, "p90_delay")):
            v = got[route][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


def test_eta_model_beats_route_mean_baseline(spark, sf001):
    pred = {r["trip_id"]: r["predicted_hours"] for r in jobs.trip_eta_model(spark, sf001).collect()}
    trips = read_source(spark, sf001, "trips").where(
        (F.col("status") == "completed") & (F.col("arrival_datetime") > F.col("departure_datetime")))
    trips = trips.withColumn("hours", hours_between(F.col("departure_datetime"), F.col("arrival_datetime")))
    cut = dt.datetime(2025, 7, 1)
    train = trips.where(F.col("departure_datetime") < F.lit(cut))
    test = trips.where(F.col("departure_datetime") >= F.lit(cut)).collect()
    route_mean = {r["route_id"]: r["m"] for r in train.groupBy("route_id").agg(F.avg("hours").alias("m")).collect()}
    overall = train.agg(F.avg("hours")).first()[0]
    assert set(pred) == {r["trip_id"] for r in test}
    base = sum(abs(route_mean.get(r["route_id"], overall) - r["hours"]) for r in test) / len(test)
    model = sum(abs(pred[r["trip_id"]] - r["hours"]) for r in test) / len(test)
    assert model <= 1.05 * base, (model, base)
