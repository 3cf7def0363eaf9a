"""Repeatable pseudo-random draws keyed by row identity.

``rand(seed)`` depends on how rows are partitioned, so draws here hash the
seed, a salt naming the draw and the row key instead. The same inputs give
the same value on any partitioning, task count or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2 ** 32)


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A draw in (0, 1): the first 32 bits of md5(seed:salt:key...) centred in its bin."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [k.cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_POW_32)


def uniform_between(low: float, high: float, u: Column) -> Column:
    return F.lit(low) + (F.lit(high) - F.lit(low)) * u


def weighted_choice(u: Column, choices: Sequence[tuple[object, float]]) -> Column:
    """Map a uniform draw to a category by cumulative weights (normalised)."""
    total = float(sum(w for _, w in choices))
    expr = None
    acc = 0.0
    for i, (value, weight) in enumerate(choices):
        acc += weight / total
        if i == len(choices) - 1:
            expr = F.lit(value) if expr is None else expr.otherwise(F.lit(value))
        else:
            cond = u < F.lit(acc)
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr
