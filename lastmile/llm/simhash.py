"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes
of a text's word shingles. Documents link when their fingerprints differ in
few bits.

Candidates come from covering locality-sensitive hashing: every bit position
gets a non-zero code of ``distance + 1`` bits, and table ``v`` keeps the
positions whose code has odd overlap with ``v``. The positions in which two
fingerprints differ span too small a space to have odd overlap with every
``v``, so each pair within the distance shares a bucket in some table: no pair
can be missed.

Candidates are then linked through midpoints instead of being compared in
pairs: two fingerprints differ in at most two bits exactly when some value is
at most one bit away from both. A midpoint can have at most 65 neighbours, so
the work stays linear even where a third of the corpus are near copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.components import connected_components
from lastmile.llm.tables import keyed_rows, staged, text_key

BITS = 64
SHINGLES_AT_ONCE = 65_536


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()  # both treat ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == ord(" "))
    width = min(words_per_shingle, len(words))
    starts = [0, *(gaps[:len(words) - width] + 1).tolist()]
    ends = [*gaps[width - 1:].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[part], ends[part])], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """Column of :func:`fingerprint` over a string column."""
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), words_per_shingle) for t in texts], pa.int64())

    return compute(text.cast("binary"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def covering_masks(distance: int) -> list[int]:
    """Bit masks of the covering tables, as signed 64-bit numbers."""
    codes = (1 << (distance + 1)) - 1
    return [_signed(sum(1 << i for i in range(BITS) if ((1 + i % codes) & v).bit_count() % 2))
            for v in range(1, codes + 1)]


def _midpoint_steps(distance: int) -> list[int]:
    """Differences that lead from a fingerprint to every value within half the distance."""
    return [_signed(sum(1 << i for i in bits))
            for k in range(distance // 2 + 1) for bits in combinations(range(BITS), k)]


def fingerprint_links(values: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` joining distinct ``fingerprint`` values within ``distance`` bits.

    The links span every component of the "within distance" relation, and
    each one is a true pair. ``distance`` must be even.
    """
    if distance % 2:
        raise ValueError("distance must be even: links go through midpoints")
    buckets = values.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(distance)])).alias("table", "bucket"))
    shared = buckets.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = staged(buckets.join(shared, ["table", "bucket"], "left_semi")
                        .select("fingerprint").distinct(), "fingerprint_candidates")
    steps = F.array(*[F.lit(s) for s in _midpoint_steps(distance)])
    near = (candidates.select("fingerprint", F.explode(steps).alias("step"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("midpoint"))
            .groupBy("midpoint").agg(F.collect_list("fingerprint").alias("around"))
            .where(F.size("around") > 1))
    return near.select(F.array_min("around").alias("a"), F.explode("around").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, distance: int = 2) -> DataFrame:
    """Return ``(doc_id, text_key, fingerprint, root, component_id)``, one row per document row.

    ``root`` is a fingerprint that names the near-duplicate group.
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Null, empty and wordless texts have fingerprint 0
    and link like any other. Rows with a null ``doc_id`` take part but never
    give a component its id unless it has no other. Repeated rows are returned
    as often as they occur. An empty table gives an empty result.
    """
    prints = staged(docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                                fingerprints(F.col("text"), words_per_shingle).alias("fingerprint")),
                    "fingerprints")
    values = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    members = connected_components(fingerprint_links(values.select("fingerprint"), distance), "a", "b")
    rooted = (values.join(members, values.fingerprint == members.node, "left")
              .select("fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("root")))
    roots = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    labels = rooted.join(roots, "root").select("fingerprint", "root", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, distance: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Exact repetitions of a row collapse to one. Where one id has several
    texts in a group, the text with the smallest hash stays. A null id counts
    as the largest; unrelated texts stay even if they share an id.
    """
    found = near_duplicates(docs, words_per_shingle, distance)
    kept = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*"))
    rows = keyed_rows(docs)
    chosen = rows.join(kept, rows.doc_id.eqNullSafe(kept.doc_id) & (rows.text_key == kept.text_key), "left_semi")
    return chosen.dropDuplicates(["doc_id", "text_key"]).select("row.*")
