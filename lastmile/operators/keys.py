"""Surrogate keys and ordered positions without a single-task global sort.

``assign_keys`` issues dense keys ``offset+1 .. offset+n`` to distinct natural
keys. Rows are hashed into a fixed number of buckets, ranked inside each
bucket, and each bucket's rank is shifted by the sizes of the buckets before
it. Only the per-bucket counts (one row per bucket) are combined in one
place; the ranking itself runs in parallel, one bucket per task group. The
assignment is a pure function of the key set, so it does not depend on
partitioning, task count or input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fixed, so that the same key set gets the same keys under any Spark setting.
KEY_BUCKETS = 4096


def assign_keys(rows: DataFrame, natural_key: list[str], key_name: str, offset: int = 0,
                buckets: int = KEY_BUCKETS) -> DataFrame:
    """Add ``key_name`` = dense keys from ``offset + 1``, one per distinct ``natural_key``.

    ``rows`` must hold each natural key once.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in natural_key]), F.lit(buckets))
    tagged = rows.withColumn("_bucket", bucket)
    ranked = tagged.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*natural_key)))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    # ``offsets`` has at most ``buckets`` rows, so shipping it to every task is bounded.
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .withColumn(key_name, (F.lit(offset) + F.col("_start") + F.col("_rank")).cast("long"))
            .drop("_bucket", "_rank", "_start"))


def max_key(existing: DataFrame | None, key_name: str) -> int:
    """Largest issued key (0 when none); a single scalar aggregate."""
    if existing is None:
        return 0
    value = existing.agg(F.max(key_name)).first()[0]
    return int(value) if value is not None and value > 0 else 0


def first_positions(rows: DataFrame, order: list[str], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with positions 1..n.

    Spark sorts, keeps ``n`` rows and numbers only those.
    """
    top = rows.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    return top.withColumn(name, F.row_number().over(
        Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])).cast("int"))


def issue_new_keys(existing: DataFrame | None, ids: DataFrame, natural_key: list[str],
                   key_name: str) -> DataFrame:
    """Keys for natural keys not issued before, continuing after the largest issued key.

    Issued keys are never recomputed: ids already in ``existing`` are
    dropped by an anti join, so re-running a load issues nothing.
    """
    new = ids.select(*natural_key).where(
        F.lit(True) if not natural_key else F.col(natural_key[0]).isNotNull()).distinct()
    offset = 0
    if existing is not None:
        new = new.join(existing.select(*natural_key), natural_key, "left_anti")
        offset = max_key(existing, key_name)
    return assign_keys(new, natural_key, key_name, offset)
