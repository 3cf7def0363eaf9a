"""Similar names: all pairs with enough common pieces, compared only once they are likely."""

from __future__ import annotations

import itertools

from lastmile.operators.name_matches import similar_names
from tests.test_plans import plan_text


def _names(spark, names):
    return spark.createDataFrame([(n,) for n in names], "name string")


def test_finds_every_pair_with_the_least_score(spark):
    # Made-up names of few syllables, so that many pairs lie at or near the limit.
    words = ["".join(w) for w in itertools.product(["la", "mi", "gue"], repeat=3)]
    left, right = words[::2] + ["ab", "abc"], [f"{a} {b}" for a, b in zip(words, words[5:])] + words[1::2] + ["abc"]

    def cut(name):
        return {name[i:i + 3] for i in range(len(name) - 2)}

    for least in (0.5, 0.7):
        got = {(r["left"], r["right"]): r["score"] for r in similar_names(_names(spark, left), _names(spark, right), least).collect()}
        scores = {(a, b): len(cut(a) & cut(b)) / len(cut(a) | cut(b)) for a in left for b in right if cut(a) and cut(b)}
        assert got == {pair: score for pair, score in scores.items() if score >= least}


def test_scores_are_not_computed_within_the_join(spark):
    plan = plan_text(similar_names(_names(spark, ["abcd"]), _names(spark, ["abce"])))
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("array_intersect" in line for line in joins)
