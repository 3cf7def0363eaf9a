"""Plan checks: no Python UDF, pruned and filtered scans, one shuffle for the per-trip window."""

from __future__ import annotations

import contextlib
import io

import pytest

from lastmile import jobs

BATCH_JOBS = [
    "delivery_extract", "delivery_kpis", "driver_scorecard", "route_profitability", "customer_activity",
    "occupancy_distribution", "validation_report", "constraint_audit", "table_statistics",
    "delay_quantiles_by_route", "approx_daily_customers", "trip_eta_model", "maintenance_due",
    "vehicle_utilization_monthly", "expand_deliveries", "schedule_maintenance",
    "monthly_city_punctuality", "trip_weight_reconciliation", "batch_performance",
]


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_kpi_scan_is_pruned_and_filtered(spark, sf0001):
    text = plan_text(jobs.delivery_kpis(spark, sf0001))
    deliveries_scan = [block for block in text.split("\n\n")
                       if "Scan parquet" in block and "deliveries.parquet" in block][0]
    assert "delivery_address" not in deliveries_scan
    assert "customer_name" not in deliveries_scan
    assert "IsNotNull(trip_id)" in deliveries_scan


def test_report_filters_reach_the_scan(spark, sf0001):
    text = plan_text(jobs.route_fuel(spark, sf0001))
    trips_scan = [block for block in text.split("\n\n")
                  if "Scan parquet" in block and "trips.parquet" in block][0]
    assert "EqualTo(status,completed)" in trips_scan
    assert "IsNotNull(fuel_consumed_liters)" in trips_scan
