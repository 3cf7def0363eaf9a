"""Raw scan parsing, quarantine and the order-free latest-scan state."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lastmile.schemas import DELIVERY_LANDING
from lastmile.sources.landing import split_landing
from lastmile.streaming.scans import latest_scan_table, merge_scan_state

LOAD = dt.datetime(2024, 1, 1, 12, 0, 0)

# Scan payloads made up for the test, including deliberately broken ones.
RAW = [
    (1, '{"delivery_id":7,"tracking_number":"TRK7","event":"delivered","event_ts":"2024-01-01 08:51:16",'
        '"package_weight_kg":12.345,"signature":true,"device":{"id":"HH-1","battery":5}}'),
    (2, '{"delivery_id":7,"event":"delivered","event_ts":"2024-01-01T08:51:16Z",'
        '"package_weight_kg":"3.455","signature":"true"}'),
    (3, '{"delivery_id":7,"event":"failed","event_ts":"01/02/2024 10:00"}'),
    (4, '{"delivery_id":8,"event":"failed","event_ts":"N/A"}'),
    (5, '{"delivery_id":9,"event":"out_for_delivery","event_ts":"2024-01-01 07:00'),
    (6, '{"tracking_number":"TRK10","event":"delivered","event_ts":"2024-01-01 09:00:00"}'),
    (7, '[1, 2]'),
    (8, '{"delivery_id":"11","event":"delivered","event_ts":"2024-01-01T09:00:00","package_weight_kg":"x"}'),
]


def landing(spark, rows):
    return spark.createDataFrame([(i, raw, LOAD + dt.timedelta(minutes=i)) for i, raw in rows],
                                 DELIVERY_LANDING.schema)


def test_parse_and_quarantine(spark):
    scans, quarantine = split_landing(landing(spark, RAW))
    s = {r["load_id"]: r for r in scans.collect()}
    assert sorted(r["load_id"] for r in quarantine.collect()) == [5, 7]
    assert sorted(s) == [1, 2, 3, 4, 6, 8]
    assert s[1]["package_weight_kg"] == Decimal("12.35") and s[1]["signature"] is True
    assert s[1]["device_id"] == "HH-1" and s[1]["tracking_number"] == "TRK7"
    assert s[2]["event_ts"] == dt.datetime(2024, 1, 1, 8, 51, 16)
    assert s[2]["package_weight_kg"] == Decimal("3.46") and s[2]["signature"] is None
    assert s[3]["event_ts"] is None and s[4]["event_ts"] is None
    assert s[6]["delivery_id"] is None
    assert s[8]["delivery_id"] is None and s[8]["package_weight_kg"] is None
    assert s[8]["event_ts"] == dt.datetime(2024, 1, 1, 9, 0, 0)
    assert s[1]["raw_data"] == RAW[0][1]


def test_latest_scan_is_order_free_and_idempotent(spark, sf001):
    from lastmile.sources.tables import read_source
    scans, _ = split_landing(read_source(spark, sf001, "delivery_landing"))
    odd, even = scans.where("load_id % 2 = 1"), scans.where("load_id % 2 = 0")

    def run(first, second):
        state = merge_scan_state(None, first)
        state = spark.createDataFrame(state.collect(), state.schema)
        state = merge_scan_state(state, second)
        return sorted(tuple(r) for r in latest_scan_table(state).collect())

    whole = sorted(tuple(r) for r in latest_scan_table(merge_scan_state(None, scans)).collect())
    assert run(odd, even) == whole == run(even, odd)
    assert run(scans, scans) == whole


def _brute_scans(spark, root):
    from lastmile.sources.tables import read_source
    scans, _ = split_landing(read_source(spark, root, "delivery_landing"))
    return scans.collect()


def test_latest_scan_matches_brute_force(spark, odd):
    from lastmile import jobs
    rows = [r for r in _brute_scans(spark, odd) if r["delivery_id"] is not None and r["event_ts"] is not None]
    expected = {}
    for d in {r["delivery_id"] for r in rows}:
        mine = [r for r in rows if r["delivery_id"] == d]
        win = max(mine, key=lambda r: (r["event_ts"], r["load_timestamp"], r["load_id"]))
        expected[d] = (win["event"], win["event_ts"], win["load_id"],
                       len({(r["event"], r["event_ts"]) for r in mine}),
                       min(r["load_timestamp"] for r in mine))
    got = {r["delivery_id"]: (r["last_event"], r["last_event_ts"], r["last_load_id"], r["scan_count"],
                              r["first_load_timestamp"]) for r in jobs.latest_delivery_scan(spark, odd).collect()}
    assert got == expected


def test_hourly_counts_and_status_match_brute_force(spark, odd):
    from lastmile import jobs
    from lastmile.sources.tables import read_source
    scans = _brute_scans(spark, odd)
    distinct = {(r["delivery_id"], r["event"], r["event_ts"]) for r in scans
                if r["event"] is not None and r["event_ts"] is not None}
    counts = {}
    for _, event, ts in distinct:
        key = (ts.replace(minute=0, second=0, microsecond=0), event)
        counts[key] = counts.get(key, 0) + 1
    got = {(r["window_start"], r["event"]): (r["scans"], r["window_end"])
           for r in jobs.hourly_scan_counts(spark, odd).collect()}
    assert got == {k: (v, k[0] + dt.timedelta(hours=1)) for k, v in counts.items()}

    known = {}
    for r in read_source(spark, odd, "deliveries").collect():
        known[r["delivery_id"]] = r["tracking_number"]
    by_load = {r["load_id"]: r for r in scans}
    expected = {}
    for r in read_source(spark, odd, "delivery_landing").collect():
        s = by_load.get(r["load_id"])
        if s is None:
            expected[r["load_id"]] = (None, "invalid_json")
        elif s["delivery_id"] is None:
            expected[r["load_id"]] = (None, "missing_id")
        elif s["delivery_id"] not in known:
            expected[r["load_id"]] = (s["delivery_id"], "unknown_delivery")
        elif s["tracking_number"] != known[s["delivery_id"]]:
            expected[r["load_id"]] = (s["delivery_id"], "tracking_mismatch")
        elif s["event_ts"] is None:
            expected[r["load_id"]] = (s["delivery_id"], "bad_time")
        else:
            expected[r["load_id"]] = (s["delivery_id"], "ok")
    got = {r["load_id"]: (r["delivery_id"], r["status"]) for r in jobs.stream_scan_validation(spark, odd).collect()}
    assert got == expected


def test_only_one_whole_object_is_a_scan(spark):
    """Text after or between objects is made up to tell a lenient parser from a strict one."""
    from lastmile.sources.landing import land_raw, parse_event_ts, parse_scans, parse_weight
    samples = {"{}": True, ' {"a":1} ': True, "{} x": False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
               '{"a":1},"b":{}': False, "[{}]": False, "": False}
    rows = spark.createDataFrame([(i, s, None) for i, s in enumerate(samples)],
                                 "load_id long, raw_data string, load_timestamp timestamp_ntz")
    got = {r.raw_data: r.is_valid for r in parse_scans(land_raw(rows)).collect()}
    assert {k: bool(v) for k, v in got.items()} == samples
    row = spark.sql("select '2025-01-01 10:00:60' t, '0.00499999999999' w, '0.005' h").select(
        parse_event_ts(F.col("t")), parse_weight(F.col("w")), parse_weight(F.col("h"))).first()
    assert row[0] is None and [str(v) for v in row[1:]] == ["0.00", "0.01"]
