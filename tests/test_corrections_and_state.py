"""Corrections and scan state give the same tables however their input is split; clustered reads skip folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lastmile.functions.timecols import ntz_literal
from lastmile.operators.bookings import double_booked_trips
from lastmile.operators.corrections import correct_facts
from lastmile.operators.legacy import exact_time
from lastmile.schemas import DELIVERIES
from lastmile.sources.landing import split_landing
from lastmile.sources.layout import read_clustered_deliveries, write_clustered_deliveries
from lastmile.sources.tables import read_source
from lastmile.streaming.scans import latest_scan_table, read_scan_state, update_scan_state


def rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_updates_may_come_in_parts_and_again(spark, sf0001):
    deliveries, updates = (read_source(spark, sf0001, n) for n in ("deliveries", "delivery_updates"))
    facts = deliveries.distinct().select(
        "delivery_id", "delivery_status", F.lit(0).alias("delivered_time_key"), F.lit(0).alias("delivery_time_minutes"),
        F.lit(0).alias("delay_minutes"), F.lit(True).alias("is_on_time"))
    whole = correct_facts(facts, updates, deliveries)
    odd, even = (updates.where(F.col("update_id") % 2 == k) for k in (1, 0))
    split = facts
    for part in (odd, even, odd):
        split = correct_facts(split, part, deliveries)
    assert rows(split) == rows(whole)
    assert whole.where("update_id is not null").count() > 0 and whole.count() == facts.count()


def test_stored_scan_state_does_not_depend_on_runs(spark, sf0001, tmp_path):
    scans, _ = split_landing(read_source(spark, sf0001, "delivery_landing"))
    late, early = (scans.where(F.col("load_id") % 2 == k) for k in (1, 0))
    update_scan_state(spark, f"{tmp_path}/whole", scans)
    whole = rows(latest_scan_table(read_scan_state(spark, f"{tmp_path}/whole")))
    for part in (late, early):
        update_scan_state(spark, f"{tmp_path}/parts", part)
    assert rows(latest_scan_table(read_scan_state(spark, f"{tmp_path}/parts"))) == whole
    update_scan_state(spark, f"{tmp_path}/parts", early)
    assert rows(latest_scan_table(read_scan_state(spark, f"{tmp_path}/parts"))) == whole


def test_clustered_reads_skip_folders(spark, sf0001, tmp_path):
    deliveries = read_source(spark, sf0001, "deliveries")
    write_clustered_deliveries(deliveries, f"{tmp_path}/d")
    since, until = dt.datetime(2025, 3, 1), dt.datetime(2025, 4, 10)
    got = read_clustered_deliveries(spark, f"{tmp_path}/d", DELIVERIES.schema, "delivered", since, until)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "_month" in plan.split("PartitionFilters")[1]
    expected = deliveries.where((F.col("delivery_status") == "delivered") & (F.col("scheduled_datetime") >= ntz_literal(since))
                                & (F.col("scheduled_datetime") < ntz_literal(until)))
    assert rows(got) == rows(expected) and got.count() > 0


def test_trips_that_touch_do_not_conflict(spark):
    day = dt.datetime(2025, 1, 1)
    at = [day + dt.timedelta(hours=h) for h in range(72)]
    trips = spark.createDataFrame(
        [(1, 7, 1, at[0], at[2]), (2, 7, 2, at[2], at[4]), (3, 7, 2, at[3], at[50]), (4, 7, None, at[49], at[51]),
         (5, None, 1, at[0], at[2]), (6, 7, 3, at[5], at[5]), (7, 7, 3, at[5], None)],
        "trip_id long, vehicle_id long, driver_id long, departure_datetime timestamp_ntz, arrival_datetime timestamp_ntz")
    assert rows(double_booked_trips(trips)) == [
        (1, 7, 1, 0, 1), (2, 7, 2, 1, 1), (3, 7, 2, 2, 1), (4, 7, None, 1, 0), (5, None, 1, 0, 1)]


def test_only_exact_times_are_read(spark):
    # Made-up texts, most of them damaged on purpose.
    texts = ["2023-05-06 07:08:09", "2023-02-30 00:00:00", "2023-05-06 24:00:00", "2023-05-06 07:08:60", " 2023-05-06 07:08:09",
             "2023-05-06 07:08:09\n", "2023-05-06T07:08:09", "2023-05-06", "", "N/A", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(exact_time(F.col("t"))).collect()
    assert [r[0] for r in got] == [dt.datetime(2023, 5, 6, 7, 8, 9)] + [None] * 10
