"""Removal of passages that repeat across a corpus, by hashing lines and sentences.

Each text is cut into lines, and lines into sentences. A unit's words are
lower-cased and joined by single spaces, so spacing and case don't hide a
repetition, and hashed to 128 bits. Length counts in words or in letters, as
some scripts put no spaces between words. The occurrence that comes first by
document id and position stays; every other one is removed. Sentences catch
passages that were pasted into the middle of a line.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from lastmile.llm.tables import keyed_rows, text_key

SENTENCE_END = re.compile(r"[.!?]\s+|[。！？｡．]+[」』”’）]*\s*")
WORD_LETTERS = 4  # so many letters count as a word
DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")  # kana and ideographs count twice
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def long_enough(words: list[str], least: int) -> bool:
    """Whether a unit has ``least`` words, or as many letters as so many short words."""
    if len(words) >= least:
        return True
    joined = "".join(words)
    if len(joined) * 2 < least * WORD_LETTERS:
        return False
    letters = sum(map(str.isalpha, joined)) + (0 if joined.isascii() else len(DENSE.findall(joined)))
    return letters >= least * WORD_LETTERS


def text_units(text: str, line_words: int, sentence_words: int) -> list[tuple[bytes, int, int]]:
    """``(digest, start, end)`` of each line and sentence with enough words or letters.

    Offsets count code points; a unit includes the white space that ends it.
    """
    found = []

    def add(start: int, end: int, least: int) -> None:
        words = text[start:end].lower().split()
        if long_enough(words, least):
            found.append((xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass")), start, end))

    start = 0
    while start < len(text):
        end = text.find("\n", start) + 1 or len(text)
        add(start, end, line_words)
        cuts = [m.end() for m in SENTENCE_END.finditer(text, start, end) if m.end() < end]
        if cuts:
            for a, b in zip([start, *cuts], [*cuts, end]):
                add(a, b, sentence_words)
        start = end
    return found


def _units(text: Column, line_words: int, sentence_words: int) -> Column:
    @F.arrow_udf("array<struct<digest:binary,start:int,end:int>>")
    def compute(texts: pa.Array) -> pa.Array:
        offsets, units = [0], []
        for t in texts:
            units += text_units(t.as_py() or "", line_words, sentence_words)
            offsets.append(len(units))
        digest, start, end = zip(*units) if units else ((), (), ())
        rows = pa.StructArray.from_arrays(
            [pa.array(digest, pa.binary()), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
            ["digest", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)

    return compute(text)


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("removed", SPANS)]))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans):
        text, gone = text.as_py(), merged(found.as_py() or [])
        if gone:
            kept = zip([0, *(end for _, end in gone)], [*(start for start, _ in gone), len(text)])
            text = "".join(text[a:b] for a, b in kept)
        rows.append({"text": text, "removed": [{"start": a, "end": b} for a, b in gone]})
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.array(rows, pa.struct([("text", pa.string()), ("removed", pa.list_(span))]))


def repeated_spans(docs: DataFrame, line_words: int = 4, sentence_words: int = 6) -> DataFrame:
    """``(doc_id, text_key, spans)`` of documents that repeat earlier lines or sentences.

    Earlier means a smaller ``doc_id`` (nulls first), then a smaller text hash
    where texts share an id, then a smaller offset. Units with fewer words
    than the two limits, and fewer than four letters for each of those, are
    never removed.
    """
    found = docs.select("doc_id", text_key(F.col("text")).alias("text_key"),
                        F.explode(_units(F.col("text"), line_words, sentence_words)).alias("unit"))
    units = found.select("unit.digest", F.struct("doc_id", "text_key", F.col("unit.start").alias("start")).alias("at"),
                         F.col("unit.end").alias("end"))
    # Only repeated digests go into the join; their first place stays.
    firsts = (units.groupBy("digest").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "first"))
    again = units.join(firsts, "digest").where(~F.col("at").eqNullSafe(F.col("first")))
    return (again.groupBy("at.doc_id", "at.text_key")
            .agg(F.collect_set(F.struct("at.start", "end")).alias("spans")))


def drop_repeated_passages(docs: DataFrame, line_words: int = 4, sentence_words: int = 6) -> DataFrame:
    """Cut repeated lines and sentences out of ``text``; keep every row and column.

    The added column ``removed`` lists what was cut, as code-point offsets
    into the original text; an input column of that name is replaced. Null
    texts stay null, a text that only repeats others becomes empty, and rows
    that repeat both ``doc_id`` and ``text`` are treated as one document, so
    they get the same result.
    """
    rows = keyed_rows(docs)
    spans = repeated_spans(docs, line_words, sentence_words).toDF("_doc", "_key", "spans")
    joined = rows.join(spans, rows.doc_id.eqNullSafe(F.col("_doc")) & (rows.text_key == F.col("_key")), "left")
    done = joined.select("row", _cut(F.col("row.text"), F.col("spans").cast(SPANS)).alias("done"))
    kept = [F.col("done.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed"]
    return done.select(*kept, "done.removed")
