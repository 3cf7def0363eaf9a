"""Near-duplicate vectors by cross-polytope hashing with fast Hadamard rotations.

A rotation (random signs and a Hadamard transform, three times) spreads a unit
vector over all axes; the axis it then lies nearest to, with its sign, is one
hash value. Several such values make a bucket, and each vector also goes into
the buckets that it narrowly missed. Vectors sharing a bucket are compared by
their exact cosine in double precision.

Equal vectors are compared once for all of them. A bucket with many vectors is
split into blocks, and each pair of blocks is a group of its own, so no task
gets a bucket whole. Links are counted where they are found and not listed; a
pair that meets in several buckets counts in the first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.components import connected_components
from lastmile.llm.tables import staged

TABLES = 10
POLYTOPES = 3
BLOCK = 1000
BATCH_ROWS = 10_000
ROWS_AT_ONCE = 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length must be a power of two."""
    rows, width = rows.copy(), 1
    while width < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, width)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(rows.shape)
        width *= 2
    return rows / np.sqrt(rows.shape[1])


def bucket_numbers(units: np.ndarray, tables: int = TABLES, polytopes: int = POLYTOPES) -> np.ndarray:
    """Bucket numbers of each unit vector: for each table its own, and one near miss for each polytope."""
    size = 1 << max(1, (units.shape[1] - 1).bit_length())
    padded = np.zeros((len(units), size))
    padded[:, :units.shape[1]] = units
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (tables, polytopes, 3, size))
    numbers = np.empty((len(units), tables, polytopes + 1), dtype=np.int64)
    every = np.arange(len(units))
    for t in range(tables):
        best = np.empty((len(units), polytopes), dtype=np.int64)
        second, gap = best.copy(), np.empty(best.shape)
        for p in range(polytopes):
            turned = padded
            for flips in signs[t, p]:
                turned = hadamard(turned * flips)
            near = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            first = np.abs(turned[every, near[:, 0]]) >= np.abs(turned[every, near[:, 1]])
            near = np.where(first[:, None], near, near[:, ::-1])
            for out, axis in ((best, near[:, 0]), (second, near[:, 1])):
                out[:, p] = 2 * axis + (turned[every, axis] > 0)
        for probe in range(polytopes + 1):
            number = np.full(len(units), t, dtype=np.int64)
            for p in range(polytopes):
                number = number * 2 * size + (second if p == probe - 1 else best)[:, p]
            numbers[:, t, probe] = number
    return numbers.reshape(len(units), -1)


def _hashed(vector: Column) -> Column:
    """Struct ``(unit, buckets)``; null for vectors that can't be compared."""
    @F.arrow_udf("struct<unit:binary,buckets:array<long>>")
    def compute(vectors: pa.Array) -> pa.Array:
        out: list[dict | None] = [None] * len(vectors)
        by_size: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        for i, v in enumerate(vectors.to_pylist()):
            if v and None not in v:
                row = np.array(v, dtype=np.float64)
                peak = np.abs(row).max()
                if 0 < peak < np.inf:
                    places, rows = by_size.setdefault(len(row), ([], []))
                    places.append(i)
                    rows.append(row / peak)
        for size, (places, rows) in by_size.items():
            for k in range(0, len(rows), ROWS_AT_ONCE):
                units = np.stack(rows[k:k + ROWS_AT_ONCE])
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                for i, unit, numbers in zip(places[k:k + ROWS_AT_ONCE], units, bucket_numbers(units)):
                    out[i] = {"unit": unit.tobytes(), "buckets": numbers.tolist()}
        return pa.array(out, pa.struct([("unit", pa.binary()), ("buckets", pa.list_(pa.int64()))]))

    return compute(vector)


def cell_links(bucket: int, ids: np.ndarray, copies: np.ndarray, units: np.ndarray, places: np.ndarray,
               blocks: np.ndarray, across: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector within a block of one bucket, or ``across`` two of them, and the smallest one reachable."""
    near = units @ units.T >= least
    np.fill_diagonal(near, False)
    links, low = np.zeros(len(ids), dtype=np.int64), ids
    if not near.any():
        return links, low
    for i in np.flatnonzero(near.any(axis=1)):
        js = np.flatnonzero(near[i])
        if across:
            js = js[blocks[js] != blocks[i]]
        shared = (places[js][:, :, :, None] == places[i][None, :, None, :]) & (places[js] < bucket)[:, :, :, None]
        links[i] = copies[js[~shared.any(axis=(1, 2, 3))]].sum()
    while True:
        reach = np.minimum(low, np.where(near, low[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reach == low).all():
            return links, low
        low = reach


def _compare(least: float, polytopes: int):
    """Links within every cell of a batch; vectors without any are left out."""
    def compare(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([(name, "ascending") for name in ("bucket", "size", "low_block", "high_block")]).combine_chunks()
        keys = np.stack([batch[name].to_numpy() for name in ("bucket", "size", "low_block", "high_block")])
        ids, copies, blocks = (batch[name].to_numpy() for name in ("vector", "copies", "block"))
        places = pa.compute.list_flatten(batch["buckets"]).to_numpy().reshape(len(ids), -1, polytopes + 1)
        units = batch["unit"].to_pylist()
        edges = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0), [True])))
        links, low = np.zeros(len(ids), dtype=np.int64), ids.copy()
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if end - start > 1:
                cell, rows = slice(start, end), np.frombuffer(b"".join(units[start:end])).reshape(end - start, -1)
                links[cell], low[cell] = cell_links(keys[0, start], ids[cell], copies[cell], rows, places[cell],
                                                    blocks[cell], keys[2, start] != keys[3, start], least)
        found = (links > 0) | (low != ids)
        return pa.table({"vector": ids[found], "links": links[found], "low": low[found]})

    return compare


def near_duplicate_vectors(rows: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``rows`` has ``vec_id`` and ``embedding``. ``n_links`` counts the other
    rows found at ``least_cosine`` or more; ``component_id`` is the smallest
    ``vec_id`` that links lead to. Vectors that are null, empty or zero, or hold
    a null or non-finite number, link with nothing, and neither do vectors of
    different lengths. Repeated rows are copies of each other and link.
    """
    hashed = staged(rows.select("vec_id", _hashed(F.col("embedding")).alias("h"))
                    .select("vec_id", F.xxhash64("h.unit").alias("vector"), "h.unit", "h.buckets"), "vectors")
    valid = hashed.where("unit is not null")
    vectors = staged(valid.groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
        F.any_value("unit").alias("unit"), F.any_value("buckets").alias("buckets")), "distinct_vectors")
    placed = vectors.select("vector", F.explode(F.array_distinct("buckets")).alias("bucket"), F.octet_length("unit").alias("size"))
    crowded = placed.groupBy("bucket", "size").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    cells = (placed.join(crowded, ["bucket", "size"])
             .withColumn("block", F.pmod(F.xxhash64("vector", "bucket"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("vector", "bucket", "size", "block", F.least("block", "other").alias("low_block"),
                     F.greatest("block", "other").alias("high_block")))
    # A cell has at most about two blocks of rows; many small ones share a batch, which saves calls.
    cells = staged(cells, "vector_cells")
    batches = 1 + cells.count() // BATCH_ROWS
    batch = F.pmod(F.xxhash64("bucket", "size", "low_block", "high_block"), F.lit(batches))
    found = staged(cells.join(vectors.select("vector", "copies", "unit", "buckets"), "vector").groupBy(batch.alias("batch"))
                   .applyInArrow(_compare(least_cosine, POLYTOPES), "vector long, links long, low long"), "vector_links")
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    members = connected_components(found, "vector", "low").toDF("vector", "component")
    rooted = (vectors.select("vector", "first_id", "copies").join(links, "vector", "left").join(members, "vector", "left")
              .withColumn("root", F.coalesce("component", "vector")))
    roots = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = (rooted.join(roots, "root")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    joined = (hashed.select("vec_id", F.when(F.col("unit").isNotNull(), F.col("vector")).alias("vector"))
              .join(labels, "vector", "left"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"),
                         F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"))
