"""Each query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from lastmile import jobs
from lastmile.operators import facts
from tests.compare import assert_same_rows, duck

FACT_KEYS = ("delivery_key", "vehicle_key", "driver_key", "route_key", "customer_key", "etl_timestamp")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fact_rows_match_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    df = jobs.fact_load(spark, root).drop(*FACT_KEYS)
    columns, expected = duck(root, facts.FACT_LOAD_SQL)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, columns)
