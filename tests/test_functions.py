"""Shared column functions against independent Python computations."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from lastmile.functions.draws import uniform, weighted_choice
from lastmile.functions.numeric import exact_mean, r2, ratio_percent_2dp


def test_r2_matches_array_rounding(spark):
    rng = random.Random(7)
    values = [rng.uniform(-1000, 1000) for _ in range(5000)] + [0.125, 0.135, 2.675, -0.125, 1.005, 0.0]
    values += [k / 3600 * 100 for k in range(0, 400)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(r2(F.col("x"))).collect()]
    assert got == [float(np.round(v, 2)) for v in values]


def test_exact_mean_rounds_half_away_from_zero(spark):
    rng = random.Random(11)
    groups = {g: [Decimal(rng.randint(-50000, 50000)) / 100 for _ in range(rng.randint(1, 9))] for g in range(300)}
    groups[300] = [Decimal("0.01"), Decimal("0.02")]          # mean 0.015 -> 0.02
    groups[301] = [Decimal("-0.01"), Decimal("-0.02")]        # mean -0.015 -> -0.02
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [(302, None)]
    df = spark.createDataFrame(rows, "g int, v decimal(10,2)")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean(F.col("v")).alias("m")).collect()}
    for g, vs in groups.items():
        expected = (sum(vs) / len(vs)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[g] == expected, g
    assert got[302] is None


def test_ratio_percent(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(ratio_percent_2dp(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("12.50"), Decimal("0.00")]


def test_uniform_draws_in_range_and_repeatable(spark):
    df = spark.range(0, 20000)
    a = df.select("id", uniform(42, "x", F.col("id")).alias("u")).collect()
    b = df.repartition(5).select("id", uniform(42, "x", F.col("id")).alias("u")).collect()
    assert sorted(a) == sorted(b)
    us = [r["u"] for r in a]
    assert 0 < min(us) and max(us) < 1
    assert abs(sum(us) / len(us) - 0.5) < 0.01
    other = df.select(uniform(43, "x", F.col("id")).alias("u")).collect()
    assert [r["u"] for r in other] != us


def test_weighted_choice_edges(spark):
    df = spark.createDataFrame([(0.0001,), (0.2999,), (0.3,), (0.9999,)], "u double")
    got = [r[0] for r in df.select(weighted_choice(F.col("u"), [("a", 3), ("b", 6), ("c", 1)])).collect()]
    assert got == ["a", "a", "b", "c"]
