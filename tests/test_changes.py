"""Changing tables, corrections in parts, sketches, name matches and streams that meet, on small rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from lastmile import jobs
from lastmile.operators import name_matches, usage
from lastmile.plans import restatement
from lastmile.plans.changes import VersionedTable
from lastmile.plans.etl import held_ids, without_held_ids
from lastmile.session import run_folder
from lastmile.sources.landing import split_landing
from lastmile.sources.tables import read_source
from lastmile.streaming import reconciliation


def test_versions_stay_readable_until_given_up(spark):
    schema = spark.createDataFrame([], "id long, value string").schema

    def rows(*values):
        return spark.createDataFrame(list(values), schema)

    def state(table, version=None):
        return sorted(map(tuple, table.read(version).collect()))

    table = VersionedTable(spark, run_folder(spark, "versions") + "/t", "id", schema)
    table.write_full(0, rows((1, "a"), (2, "b")))
    table.write_changes(1, rows((2, "c"), (3, None)))
    table.write_changes(2, rows((3, "d")))
    table.write_changes(2, rows((3, "e")))  # the same load again
    states = {n: state(table, n) for n in table.versions()}
    assert states == {0: [(1, "a"), (2, "b")], 1: [(1, "a"), (2, "c"), (3, None)], 2: [(1, "a"), (2, "c"), (3, "e")]}
    assert table.keep_since(1) == []
    assert table.versions() == [1, 2] and state(table) == states[2] and state(table, 1) == states[1]
    assert not os.path.exists(table.root + "/full=0") and not os.path.exists(table.root + "/changes/change=1")
    with pytest.raises(ValueError):
        table.read(0)
    # Folders of another run are named, not removed.
    other = VersionedTable(spark, table.root, "id", schema)
    assert other.keep_since(2) == [table.root + "/changes/change=2", table.root + "/full=1"]
    assert os.path.exists(table.root + "/full=1") and state(other) == states[2]


def test_report_is_the_same_for_any_split_of_the_updates(spark, sf0001):
    facts = jobs.fact_load(spark, sf0001).where("delivery_id % 5 = 0")
    updates, deliveries = read_source(spark, sf0001, "delivery_updates"), read_source(spark, sf0001, "deliveries")
    whole, late = updates.where("delivery_id % 5 = 0"), F.xxhash64("update_id") % 2 == 0
    reports = []
    for parts in ([whole], [whole.where(late), whole.where(~late), whole.where(late)]):
        out = run_folder(spark, "split_updates")
        table = restatement.corrected_table(spark, out + "/facts", facts)
        restatement.add_to_report(table, out + "/report", 0)
        for number, part in enumerate(parts, 1):
            restatement.apply_updates(table, number, part, deliveries)
            restatement.add_to_report(table, out + "/report", number)
        reports.append(sorted(map(tuple, restatement.restated_days(spark.read.parquet(out + "/report")).collect())))
    assert reports[0] == reports[1] and any(r[2] for r in reports[0])


def test_bit_sets_tell_held_ids(spark):
    held = [1, 8, 9, 32768, 32769, 70_000, 5_000_000_000]
    sets = held_ids(spark.createDataFrame([(i, i) for i in held], "delivery_id long, delivery_key long"))
    asked = spark.createDataFrame([(i,) for i in [*held, 2, 7, 10, 32767, 32770, 69_999, 5_000_000_001]], "delivery_id long")
    assert sorted(r[0] for r in without_held_ids(asked, sets).collect()) == [2, 7, 10, 32767, 32770, 69_999, 5_000_000_001]


def test_similar_names_match_brute_force(spark):
    draw = random.Random(2)
    names = ["", "ab", "abc", "ñandú s.a.", "aaaaaaaa", "ana maría"]
    for _ in range(40):
        name = "".join(draw.choices("abcd ", k=draw.randint(3, 14)))
        names += [name, name[:-1], name + "x", name[: len(name) // 2] + "zz" + name[len(name) // 2:]]
    left, right = sorted(set(names[::2])), sorted(set(names[1::2]))

    def parts(name):
        return {name[i:i + 3] for i in range(len(name) - 2)}

    expected = {(a, b): len(parts(a) & parts(b)) / len(parts(a) | parts(b)) for a in left for b in right if parts(a) | parts(b)}
    tables = [spark.createDataFrame([(n,) for n in side], "name string") for side in (left, right)]
    found = {(r[0], r[1]): r[2] for r in name_matches.similar_names(*tables).collect()}
    assert found == {pair: score for pair, score in expected.items() if score >= 0.5}


def test_time_in_use_of_nested_and_touching_trips(spark):
    day = dt.datetime(2025, 1, 31)
    hours = [(1, 0, 10), (1, 2, 3), (1, 10, 12), (1, 20, 30), (1, 29, 40), (1, 5, 5), (9, 0, 1), (None, 0, 1)]
    trips = spark.createDataFrame([(v, day + dt.timedelta(hours=a), day + dt.timedelta(hours=b)) for v, a, b in hours],
                                  "vehicle_id long, departure_datetime timestamp_ntz, arrival_datetime timestamp_ntz")
    rows = usage.vehicle_time_in_use(spark.createDataFrame([(1,), (2,)], "vehicle_id long"), trips).collect()
    assert {tuple(r)[:5] for r in rows} == {(1, 5, 2, 32.0, 8.0), (2, 0, 0, 0.0, None)}


@pytest.mark.parametrize("order", [("scans", "deliveries"), ("deliveries", "scans")])
def test_scans_meet_deliveries_in_any_order(spark, odd, order):
    out = run_folder(spark, "reconciliation")
    tables = {"scans": read_source(spark, odd, "delivery_landing"), "deliveries": read_source(spark, odd, "deliveries")}
    for name, table in tables.items():
        table.limit(0).write.parquet(f"{out}/{name}")
    for name in (*order, order[0]):  # the first side comes again at the end
        tables[name].write.mode("append").parquet(f"{out}/{name}")
        reconciliation.run_reconciliation(spark, (out + "/deliveries", "*.parquet"), (out + "/scans", "*.parquet"),
                                          out + "/changes", out + "/checkpoint")
    found = {r.delivery_id: (r.load_id, r.outcome) for r in reconciliation.read_reconciliation(spark, out + "/changes").collect()}

    deliveries = {r.delivery_id: r for r in tables["deliveries"].collect()}
    scans: dict = {}
    for r in split_landing(tables["scans"])[0].where("event = 'delivered' and delivery_id is not null").orderBy("load_id").collect():
        scans.setdefault(r.delivery_id, r)

    def outcome(scan, delivery):
        if delivery is None:
            return "unknown_delivery"
        if delivery.delivered_datetime is None:
            return "not_recorded"
        if scan is None:
            return "no_scan"
        if scan.event_ts is None:
            return "no_time"
        if scan.event_ts != delivery.delivered_datetime:
            return "time_differs"
        return "agrees" if scan.package_weight_kg == delivery.package_weight_kg else "weight_differs"

    wanted = {*scans, *(i for i, d in deliveries.items() if d.delivered_datetime is not None)}
    assert found == {i: (scans[i].load_id if i in scans else None, outcome(scans.get(i), deliveries.get(i))) for i in wanted}
