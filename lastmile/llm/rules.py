"""Quality rules whose cutoffs limit the risk of rejecting good documents.

Every rule compares one ratio of a text with a cutoff. Cutoffs are chosen for
each language from labelled good documents: the strictest one for which an
exact binomial bound shows, at the given confidence, that at most the given
share of good documents would be rejected. The confidence is divided by the
number of cutoffs tried in all languages and the share by the number of rules,
so the promise holds for all of them together. A language with too few labels
for that gets no cutoffs.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.tables import staged

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Ratios that rules limit, by name: numerator and denominator.
RATIOS = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
CUTOFFS = [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9]


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in an 8-word window found twice or more."""
    if len(words) < 9:
        return 0
    numbers: dict[bytes, int] = {}
    ranks = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    for width in (1, 2, 4):  # rank windows of 2, 4 and then 8 words by their halves
        pairs = ranks[:-width] * (len(words) + 1) + ranks[width:]
        distinct, ranks, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(distinct) == len(pairs):
            return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(counts[ranks] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + 8, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_stats(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``STATS`` for a whole UTF-8 text; a null counts as empty."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    solid = text.translate(None, WHITE_SPACE)
    return (len(words), len(solid.decode("utf-8", "replace")), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            len(text) - len(text.translate(None, CAPITALS)))


def stats_column(text: Column) -> Column:
    @F.arrow_udf("struct<" + ",".join(f"{name}:long" for name in STATS) + ">")
    def compute(texts: pa.Array) -> pa.Array:
        rows = [text_stats(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(STATS))], STATS)

    return compute(text.cast("binary"))


def tail_below(successes: int, trials: int, chance: float) -> float:
    """Probability of at most ``successes`` in ``trials`` with the given chance each."""
    if successes >= trials * chance:
        return 1.0
    log_term = (math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(trials - successes + 1)
                + successes * math.log(chance) + (trials - successes) * math.log1p(-chance))
    term = total = 1.0
    for k in range(successes, 0, -1):  # terms shrink below the mean
        term *= k / (trials - k + 1) * (1 - chance) / chance
        total += term
        if term < total * 1e-17:
            break
    return min(1.0, math.exp(log_term) * total)


def _ratio(name: str) -> Column:
    top, bottom = RATIOS[name]
    return F.coalesce(F.col(top) / F.nullif(F.col(bottom), F.lit(0)), F.lit(0.0))


def choose_cutoffs(good: DataFrame, stratum: str, risk: float, confidence: float) -> dict[str | None, list[float | None]]:
    """A cutoff (or None) for each rule in each stratum with enough good documents, and in a pool of all others.

    The pool, under None, takes the smallest strata and the documents without
    one. If they are too few, the next larger strata join them. Nothing comes
    back if even all good documents are too few.
    """
    over = [F.sum((_ratio(name) > cut).cast("long")).alias(f"{name}_{i}")
            for name in RATIOS for i, cut in enumerate(CUTOFFS)]
    counts = good.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"), *over).collect()
    # The level allows for every cutoff tried in every stratum; fewer documents could not meet it even without a rejection.
    level = (1 - confidence) / max(1, len(counts) * len(RATIOS) * len(CUTOFFS))
    least = math.log(level) / math.log1p(-risk / len(RATIOS))
    groups, pool = {}, None
    for row in sorted(counts, key=lambda r: (r[stratum] is not None, r["n"], r[stratum] or "")):
        numbers = [*row][1:]
        if pool is None or row[stratum] is None or row["n"] < least or pool[0] < least:
            pool = numbers if pool is None else [a + b for a, b in zip(pool, numbers)]
        else:
            groups[row[stratum]] = numbers
    if pool is None or pool[0] < least:
        return {}
    groups[None] = pool
    size = len(CUTOFFS)
    return {group: [next((cut for cut, rejected in zip(CUTOFFS, numbers[1 + r * size:1 + (r + 1) * size])
                          if tail_below(rejected, numbers[0], risk / len(RATIOS)) <= level), None) for r in range(len(RATIOS))]
            for group, numbers in groups.items()}


def apply_rules(docs: DataFrame, labels: DataFrame, risk: float = 0.02, confidence: float = 0.95) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id``, ``lang``, the counts in ``STATS``, ``base_failed``
    (under 20 words, or over 30 % of them in repeated windows) and ``kept``.
    ``labels`` has ``doc_id`` and ``quality``; documents with quality 1 guard
    the cutoffs. Each language has its own, as far as it has enough of them; the
    others and documents without a language share theirs, and the limit on
    false rejections holds for them together. With too few labels altogether
    only the base counts. Null and empty texts fail; repeated rows each get a row.
    """
    rows = staged(docs.select("doc_id", "lang", stats_column(F.col("text")).alias("stats"))
                  .select("doc_id", "lang", "stats.*"), "text_stats")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    chosen = choose_cutoffs(rows.where(~failed).join(good, "doc_id", "left_semi"), "lang", risk, confidence)
    # One row for each language with hundreds of labelled documents, and one for all others.
    limits = docs.sparkSession.createDataFrame([(lang, *cuts) for lang, cuts in chosen.items()],
                                               "_lang string, " + ", ".join(f"_{name} double" for name in RATIOS))
    own = F.when(F.col("lang").isin([lang for lang in chosen if lang is not None]), F.col("lang"))
    within = reduce(lambda a, b: a & b, [F.coalesce(_ratio(name) <= F.col(f"_{name}"), F.lit(True)) for name in RATIOS])
    return (rows.join(F.broadcast(limits), own.eqNullSafe(F.col("_lang")), "left")
            .select("doc_id", "lang", *STATS, failed.alias("base_failed"), (~failed & within).alias("kept")))
