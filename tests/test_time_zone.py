"""Results do not depend on the session time zone (all fleet times are zone-less)."""

from __future__ import annotations

import pytest

from lastmile import jobs

QUERIES = ["delivery_kpis", "dataset_summary", "expand_deliveries", 
           "deliveries_by_schedule_hour", "trip_eta_model", "batch_performance"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_another_zone(spark, sf0001, name):
    query = getattr(jobs, name)
    utc = sorted(tuple(r) for r in query(spark, sf0001).drop("etl_timestamp").collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(tuple(r) for r in query(spark, sf0001).drop("etl_timestamp").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_scan_parse_in_another_zone(spark, sf0001):
    from lastmile.sources.landing import split_landing
    from lastmile.sources.tables import read_source
    rows = read_source(spark, sf0001, "delivery_landing")
    utc = sorted(tuple(r) for r in split_landing(rows)[0].collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted(tuple(r) for r in split_landing(rows)[0].collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
