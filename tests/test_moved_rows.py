"""Loads move few rows and columns: filters come before shuffles, keys need none, unread columns stay out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.operators.extract import delivery_extract, distinct_deliveries
from lastmile.plans import etl, restatement
from lastmile.plans.changes import with_changes
from lastmile.plans.etl import batch_extract, number_staged_rows
from lastmile.plans.warehouse import Warehouse
from lastmile.sources.tables import read_source
from tests.test_plans import plan_text


def test_trips_are_filtered_before_deliveries_are_shuffled(spark):
    deliveries = spark.createDataFrame([(1, 4, "a"), (1, 4, "a"), (2, 5, "b")], "delivery_id long, trip_id long, customer_name string")
    even = distinct_deliveries(deliveries).where("trip_id % 2 = 0")
    assert [tuple(r) for r in even.collect()] == [(1, 4, "a")]
    plan = plan_text(even)
    assert plan.index("Exchange") < plan.index("% 2")


def test_staged_rows_get_dense_keys_where_they_are(spark, tmp_path):
    path = str(tmp_path / "staged")
    spark.range(0, 100_000, 1, 2).write.parquet(path)
    rows = (spark.read.parquet(path).withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
            .where("id % 7 != 3"))
    keyed = number_staged_rows(rows, "key", 10)
    keys = [r["key"] for r in keyed.orderBy("id").collect()]
    assert sorted(keys) == list(range(11, 11 + len(keys))) and len(keys) == rows.count()
    assert keyed.columns == ["id", "key"]


def test_changes_leave_out_columns_that_nobody_reads(spark, tmp_path):
    for name, rows in (("rows", [(1, 1, "x"), (2, 2, "x")]), ("changes", [(1, 5, "y", 1), (1, None, "z", 2)])):
        schema = "id long, n long, note string" + (", change long" if name == "changes" else "")
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
    now = with_changes(spark.read.parquet(str(tmp_path / "rows")), spark.read.parquet(str(tmp_path / "changes")), "id")
    assert sorted(map(tuple, now.collect())) == [(1, None, "z"), (2, 2, "x")]
    assert "note" not in plan_text(now.select("id", "n"))


def test_a_load_gathers_only_repeated_deliveries(spark, sf0001, tmp_path):
    deliveries, *others = (read_source(spark, sf0001, n) for n in jobs.EXTRACT_SOURCES)
    twice = deliveries.unionByName(deliveries.where("delivery_id % 10 = 0"))
    loaded = batch_extract(Warehouse(spark, str(tmp_path)), 1, twice, *others)
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, delivery_extract(deliveries, *others).collect()))
    repeated = {r[0] for r in spark.read.parquet(f"{tmp_path}/_repeated_ids/etl_batch_id=1").collect()}
    assert repeated == {r[0] for r in twice.where("trip_id is not null").groupBy("delivery_id").count().where("count > 1").collect()}


def test_updates_in_parts_read_the_whole_table_once(spark, sf0001, tmp_path, monkeypatch):
    facts, deliveries = jobs.fact_load(spark, sf0001), read_source(spark, sf0001, "deliveries")
    updates = read_source(spark, sf0001, "delivery_updates")
    parts = [updates.where(F.col("update_id") % 3 == n) for n in range(3)]
    single, together = (restatement.corrected_table(spark, str(tmp_path / name), facts) for name in ("single", "together"))
    for number, part in enumerate(parts, 1):
        restatement.apply_updates(single, number, part, deliveries)
    reads, read = [], together.read
    monkeypatch.setattr(together, "read", lambda as_of=None: reads.append(as_of) or read(as_of))
    restatement.apply_parts(together, 1, parts, deliveries)
    assert reads == [0]
    for number in (1, 2, 3):
        assert sorted(map(repr, read(number).collect())) == sorted(map(repr, single.read(number).collect()))


def test_deliveries_of_busy_customers_are_looked_up_where_they_are(spark, sf0001, tmp_path, monkeypatch):
    kpis = jobs._kpis(spark, sf0001)
    nameless = kpis.limit(1).withColumns({"delivery_id": F.lit(10**9), "customer_name": F.lit(None).cast("string")})
    drivers, routes = read_source(spark, sf0001, "drivers"), read_source(spark, sf0001, "routes")
    looked_up, resolve_keys = [], etl.fx.resolve_keys
    monkeypatch.setattr(etl.fx, "resolve_keys", lambda rows, *dims: looked_up.append(rows) or resolve_keys(rows, *dims))

    def load(name):
        wh = Warehouse(spark, str(tmp_path / name))
        for _ in range(2):
            staged = etl.stage_kpis(wh, kpis.unionByName(nameless), 1)
            etl.load_batch(spark, wh, staged, drivers, routes, 1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1))
            names = wh.read("dim_customer").select("customer_key", "customer_name")
            yield sorted(map(repr, wh.read("fact_deliveries").drop("delivery_key").join(names, "customer_key").collect()))

    first, again = load("moved")
    assert first == again and len(first) == kpis.count() + 1
    monkeypatch.setattr(etl, "BUSY_CUSTOMERS", 5)
    looked_up.clear()
    loads = load("busy")
    assert next(loads) == first
    moved, kept = ({r[0]: r[1] for r in rows.groupBy("customer_name").count().collect()} for rows in looked_up)
    assert 0 < len(kept) <= 5 and min(kept.values()) > max(moved.values()) and None in moved
    assert sum(kept.values()) + sum(moved.values()) == len(first)
    assert next(loads) == first
