"""Batch loads: idempotent reruns, skipped repeats, as-of reads and the summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.operators.facts import batch_summary
from lastmile.plans.etl import load_batch, load_facts, run_etl, stage_kpis
from lastmile.plans.warehouse import Warehouse
from lastmile.schemas import FACT_DELIVERIES
from lastmile.session import run_folder
from lastmile.sources.tables import read_source

RUN = dt.date(2026, 1, 1)


def _sources(spark, root):
    return {n: read_source(spark, root, n) for n in jobs.EXTRACT_SOURCES}


def _snapshot(wh: Warehouse):
    tables = ["dim_customer", "dim_vehicle", "dim_driver", "dim_route", "dim_date", "fact_deliveries"]
    out = {}
    for t in tables:
        out[t] = sorted(map(repr, wh.read(t).collect()))
    return out


def test_rerun_of_a_batch_changes_nothing(spark, sf0001):
    root = run_folder(spark, "test-rerun") + "/wh"
    m1 = run_etl(spark, _sources(spark, sf0001), root, 1, RUN).collect()
    before = _snapshot(Warehouse(spark, root))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        m2 = run_etl(spark, _sources(spark, sf0001), root, 1, RUN).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert m1 == m2 and m1[0]["errors"] == 0
    assert m1[0]["records_loaded"] == m1[0]["records_transformed"]
    assert _snapshot(Warehouse(spark, root)) == before
    facts = Warehouse(spark, root).read("fact_deliveries")
    assert facts.count() == facts.select("delivery_id").distinct().count()
    keys = sorted(r[0] for r in facts.select("delivery_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_second_batch_loads_only_new_deliveries(spark, sf0001):
    wh = Warehouse(spark, run_folder(spark, "test-two-batches") + "/wh")
    kpis = jobs._kpis(spark, sf0001)
    drivers, routes = read_source(spark, sf0001, "drivers"), read_source(spark, sf0001, "routes")
    even = kpis.where(F.col("trip_id") % 2 == 0)
    load_batch(spark, wh, stage_kpis(wh, even, 1), drivers, routes, 1, RUN)
    first_keys = {r["delivery_id"]: r["delivery_key"] for r in wh.read("fact_deliveries").collect()}
    result = load_batch(spark, wh, stage_kpis(wh, kpis, 2), drivers, routes, 2, dt.date(2026, 1, 2))
    assert result.records_loaded == kpis.count() - even.count()
    as_of_1 = wh.read("fact_deliveries", as_of=1)
    assert {r["delivery_id"] for r in as_of_1.collect()} == set(first_keys)
    every = wh.read("fact_deliveries")
    assert every.count() == kpis.count() == every.select("delivery_id").distinct().count()
    assert {r["delivery_id"]: r["delivery_key"] for r in every.where("etl_batch_id = 1").collect()} == first_keys
    current = wh.read("dim_vehicle").where("is_current")
    assert current.count() == current.select("vehicle_id").distinct().count()


def test_incomplete_batch_is_not_read(spark, sf0001):
    wh = Warehouse(spark, run_folder(spark, "test-incomplete") + "/wh")
    kpis = jobs._kpis(spark, sf0001)
    drivers, routes = read_source(spark, sf0001, "drivers"), read_source(spark, sf0001, "routes")
    load_batch(spark, wh, stage_kpis(wh, kpis, 1), drivers, routes, 1, RUN)
    # A batch whose fact partition exists but whose summary row was never written.
    wh.write_batch("fact_deliveries", wh.read("fact_deliveries").withColumn("etl_batch_id", F.lit(2)), 2)
    assert wh.read("fact_deliveries").select("etl_batch_id").distinct().collect() == [(1,)]


def test_stopped_rerun_leaves_the_last_complete_attempt(spark, sf0001):
    wh = Warehouse(spark, run_folder(spark, "test-stopped") + "/wh")
    kpis = jobs._kpis(spark, sf0001)
    drivers, routes = read_source(spark, sf0001, "drivers"), read_source(spark, sf0001, "routes")
    load_batch(spark, wh, stage_kpis(wh, kpis, 1), drivers, routes, 1, RUN)
    before = _snapshot(wh)
    # The rerun writes half the facts and stops before its summary.
    load_facts(wh, stage_kpis(wh, kpis.where("delivery_id % 2 = 0"), 1), 1, dt.datetime(2026, 1, 2))
    assert _snapshot(Warehouse(spark, wh.root)) == before


def test_rerun_of_an_earlier_batch_skips_what_later_ones_hold(spark, sf0001):
    wh = Warehouse(spark, run_folder(spark, "test-early-rerun") + "/wh")
    kpis = jobs._kpis(spark, sf0001)
    drivers, routes = read_source(spark, sf0001, "drivers"), read_source(spark, sf0001, "routes")
    half = kpis.where("trip_id % 2 = 0")
    for batch_id, rows in ((1, half), (2, kpis)):
        load_batch(spark, wh, stage_kpis(wh, rows, batch_id), drivers, routes, batch_id, RUN)
    before = _snapshot(wh)
    load_batch(spark, wh, stage_kpis(wh, kpis, 1), drivers, routes, 1, RUN)
    assert _snapshot(wh) == before


def test_summary_of_empty_batch(spark):
    empty = spark.createDataFrame([], FACT_DELIVERIES)
    row = batch_summary(empty, 5, RUN).collect()
    assert len(row) == 1
    assert (row[0]["batch_id"], row[0]["total_deliveries"], row[0]["avg_delay_minutes"],
            row[0]["total_revenue"], row[0]["fuel_efficiency_avg"]) == (5, 0, None, None, None)


def test_views_keep_every_fact(spark, sf0001):
    facts = jobs.fact_load(spark, sf0001)
    ops = jobs.operations_view(spark, sf0001)
    assert ops.count() == facts.count()
    assert ops.where(F.col("full_date").isNull() | F.col("hora").isNull()).count() == 0
    sales = jobs.sales_view(spark, sf0001)
    assert sales.where(F.col("customer_type").isNull() | (F.col("customer_type") == "Gobierno")).count() == 0
