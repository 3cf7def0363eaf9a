"""Streams over several arriving files with restarts equal the batch results."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.schemas import DELIVERIES
from lastmile.sources.tables import read_source
from lastmile.streaming import alerts, scans


def _split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` files, one per arrival, ordered by ``key``."""
    os.makedirs(folder, exist_ok=True)
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(key) <= edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def _arrive(src, dst, i):
    """Move arrival ``i`` into the watched folder."""
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(os.path.join(src, f"part{i}")):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, f"part{i}", name), os.path.join(dst, f"{i}-{name}"))


def test_alerts_exactly_once_across_restarts(spark, sf0001):
    work = tempfile.mkdtemp(prefix="lastmile-alerts-")
    deliveries = read_source(spark, sf0001, "deliveries")
    repeated = deliveries.unionByName(deliveries)
    _split_into_files(repeated.withColumn("_o", F.rand(7)), work + "/src", 4, "_o")
    for i in range(4):
        _arrive(work + "/src", work + "/in", i)
        alerts.run_alerts(spark, work + "/in", DELIVERIES.schema, work + "/out", work + "/ckpt",
                          max_files_per_trigger=1)
    got = alerts.read_alerts(spark, work + "/out")
    assert got.count() == got.select("delivery_id").distinct().count()
    expected = alerts.late_deliveries(deliveries).distinct()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_hourly_counts_and_validation_cover_every_scan(spark, sf0001):
    work = tempfile.mkdtemp(prefix="lastmile-scans-")
    landing = read_source(spark, sf0001, "delivery_landing")
    _split_into_files(landing, work + "/src", 3, "load_id")
    known = read_source(spark, sf0001, "deliveries").select("delivery_id", "tracking_number").distinct()
    for i in range(3):
        _arrive(work + "/src", work + "/in", i)
        scans.run_hourly_counts(spark, work + "/in", work + "/changes", work + "/ckpt1", max_files=1)
        scans.run_scan_validation(spark, work + "/in", known, work + "/ok", work + "/bad",
                                  work + "/ckpt2", max_files=1)
    from lastmile.sources.landing import land_raw, parse_scans
    parsed = parse_scans(land_raw(landing))
    expected = sorted(tuple(r) for r in scans.hourly_counts(parsed.where("is_valid")).collect())
    assert sorted(tuple(r) for r in scans.read_hourly_counts(spark, work + "/changes").collect()) == expected
    status = scans.read_scan_status(spark, work + "/ok", work + "/bad")
    assert status.count() == landing.count() == status.select("load_id").distinct().count()
    batch = sorted(tuple(r) for r in scans.scan_status(parsed, known).collect())
    assert sorted(tuple(r) for r in status.collect()) == batch


@pytest.mark.parametrize("name, table", [("late_delivery_alerts", "deliveries"), ("hourly_scan_counts", "delivery_landing"),
                                         ("stream_scan_validation", "delivery_landing")])
def test_streams_read_tables_stored_as_folders(spark, sf0001, name, table):
    root = tempfile.mkdtemp(prefix="lastmile-folders-")
    for file in os.listdir(sf0001):
        if file != f"{table}.parquet":
            os.symlink(os.path.join(sf0001, file), os.path.join(root, file))
    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    one, parts = (sorted(map(repr, getattr(jobs, name)(spark, r).collect())) for r in (sf0001, root))
    assert one and one == parts
