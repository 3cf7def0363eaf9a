"""Best-fit packing of documents into training sequences, under conflict rules.

A sequence has room for a fixed number of characters. No two documents of one
duplicate cluster, and no more than a few of one source, may share it. Longer
documents are cut into pieces first. Each task packs an even, bounded share of
the pieces, the longest first: open sequences are ordered by the room left,
and the search goes up from the tightest one that holds the piece until no
source or cluster bit stands against it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.tables import staged, text_key


def pack(pieces: list[tuple[int, object, object]], capacity: int, per_source: int) -> list[tuple[int, int]]:
    """Sequence number and offset of each ``(length, source, cluster)`` piece.

    A null source or cluster conflicts with nothing. Every length must be from
    1 to ``capacity``.
    """
    bits: dict[object, int] = {}
    order: list[tuple[int, int]] = []  # (room left, sequence)
    clusters: list[int] = []
    sources: list[list[int]] = []  # one bitmap for each further document of a source
    places = [(0, 0)] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i][0], i)):
        length, source, cluster = pieces[i]
        source_bit = 0 if source is None else 1 << bits.setdefault(("source", source), len(bits))
        cluster_bit = 0 if cluster is None else 1 << bits.setdefault(("cluster", cluster), len(bits))
        at = bisect_left(order, (length, -1))
        while at < len(order):
            bin_ = order[at][1]
            if not clusters[bin_] & cluster_bit and not sources[bin_][-1] & source_bit:
                room = order.pop(at)[0]
                break
            at += 1
        else:
            bin_, room = len(clusters), capacity
            clusters.append(0)
            sources.append([0] * per_source)
        clusters[bin_] |= cluster_bit
        for k, taken in enumerate(sources[bin_]):
            if not taken & source_bit:
                sources[bin_][k] = taken | source_bit
                break
        places[i] = (bin_, capacity - room)
        if room > length:
            insort(order, (room - length, bin_))
    return places


def same_words(text: Column) -> Column:
    """Cluster of texts that differ only in case and white space."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))


def pack_documents(docs: DataFrame, capacity: int = 16_384, per_source: int = 6,
                   pieces_per_task: int = 10_000, clusters: DataFrame | None = None) -> DataFrame:
    """Assign every piece of every document to a sequence.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``cluster``; the last may
    come from ``clusters`` instead, by ``doc_id`` and ``text_key``. Returns
    ``doc_id``, ``text_key``, ``piece_start`` and ``piece_length`` (code
    points), ``sequence_id`` and ``sequence_offset``. A null or empty text
    needs no room: it returns one piece of length 0 without a sequence.
    Repeated rows are packed as often as they occur.
    """
    length = F.coalesce(F.length("text"), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(capacity))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "source",
                       *(["cluster"] if clusters is None else []), length.alias("length"), starts.alias("starts"))
    if clusters is not None:  # texts stay out of this join
        of_text = clusters.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "cluster").distinct()
        rows = rows.join(of_text, rows.doc_id.eqNullSafe(F.col("_doc")) & (rows.text_key == F.col("_key")), "left")
    pieces = staged(
        rows.select("doc_id", "text_key", "source", "cluster", "length", F.explode("starts").alias("piece_start"))
        .withColumn("piece_length", F.least(F.col("length") - F.col("piece_start"), F.lit(capacity)))
        .drop("length"), "pieces")
    schema = ("doc_id long, text_key long, piece_start int, piece_length int, sequence_id long, sequence_offset int")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None:
            return
        lengths = rows["piece_length"].to_pylist()
        full = [i for i, n in enumerate(lengths) if n]
        names = rows["source"].to_pylist(), rows["cluster"].to_pylist()
        found = pack([(lengths[i], names[0][i], names[1][i]) for i in full], capacity, per_source)
        sequence, offset = [None] * len(lengths), [None] * len(lengths)
        for i, (bin_, start) in zip(full, found):
            sequence[i], offset[i] = first + bin_, start
        out = rows.select(["doc_id", "text_key", "piece_start", "piece_length"])
        out = (out.append_column("sequence_id", pa.array(sequence, pa.int64()))
               .append_column("sequence_offset", pa.array(offset, pa.int32())))
        yield from out.to_batches()

    tasks = -(-pieces.count() // pieces_per_task) or 1
    # Dealing rows out in turn keeps tasks even whatever the keys are.
    return pieces.repartition(tasks).mapInArrow(place, schema)
