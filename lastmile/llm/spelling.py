"""Spelling variants: words one edit apart, found through pivotal grams.

Bigrams are ordered from rare to frequent. The three rarest of a word are its
gram prefix; two of them that don't overlap, chosen by dynamic programming for
the least total frequency, are its pivots. One edit harms at most one pivot, so
of two near words, the one whose prefix ends at the rarer gram has a pivot that
the other has in its prefix. Pivots are looked up among the prefixes of other
words by position: beside an unharmed gram the edit lies on one side, and there
in one half, so all other letters must agree and stand at the same distance
from the word's start or end. What agrees is joined on, then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.grams import code_points
from lastmile.llm.tables import staged

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_CLASSES = 1 << 16  # bigrams are told apart by hash, so the table of their ranks has a fixed size
KEYS_AT_ONCE = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that its powers have inverses
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
LINKS = "key long, last int, word string"


def long_words(text: Column, shortest: int) -> Column:
    """Runs of at least ``shortest`` Latin letters, A-Z in lower case; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.regexp_extract_all(lowered, F.lit(f"([a-z\\u00C0-\\u00FF]{{{shortest},}})"))


def gram_classes(letters: np.ndarray) -> np.ndarray:
    """Class of each bigram in a matrix of code points, one word a row."""
    left, right = letters[:, :-1].astype(np.uint32), letters[:, 1:].astype(np.uint32)
    mixed = (left * np.uint32(0x9E3779B1)) ^ (right * np.uint32(0x85EBCA6B))
    return (mixed ^ mixed >> np.uint32(15)) % np.uint32(GRAM_CLASSES)


def equally_long(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of one length, and their code points as a matrix; long words in smaller groups."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes[sizes > 1]).tolist():
        found = np.flatnonzero(sizes == size)
        step = max(1, KEYS_AT_ONCE * 16 // size)
        for i in range(0, len(found), step):
            at = found[i:i + step]
            yield at, code_points("".join([words[k] for k in at])).reshape(len(at), size)


def gram_ranks(words: DataFrame) -> np.ndarray:
    """Rank of each bigram class by the number of times it occurs in ``words``, the rarest first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAM_CLASSES, dtype=np.int64)
        for batch in batches:
            for _, letters in equally_long(batch.column(0).to_pylist()):
                total += np.bincount(gram_classes(letters).ravel(), minlength=GRAM_CLASSES)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = np.zeros(GRAM_CLASSES, dtype=np.int64)
    # At most one row for each class.
    for gram, n in words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    ranks = np.empty(GRAM_CLASSES, dtype=np.int32)
    ranks[np.lexsort((np.arange(GRAM_CLASSES), counts))] = np.arange(GRAM_CLASSES)
    return ranks


def gram_prefix(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which grams of each word are among its three rarest (with all that equal the third), and the third's rank."""
    third = np.sort(ranks, axis=1)[:, min(2, ranks.shape[1] - 1)]
    return ranks <= third[:, None], third


def pivots(ranks: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the two grams of the prefix that don't overlap and have the least total rank.

    The best pair that ends at a gram takes the best gram ending before it.
    """
    words, size = ranks.shape
    cost = np.where(prefix, ranks, 1 << 30).astype(np.int64)
    best, best_at = np.full(words, 1 << 31), np.zeros(words, dtype=np.int64)
    total, first, second = np.full(words, 1 << 40), np.zeros(words, dtype=np.int64), np.zeros(words, dtype=np.int64)
    for i in range(2, size):
        better = cost[:, i - 2] < best
        best, best_at = np.where(better, cost[:, i - 2], best), np.where(better, i - 2, best_at)
        better = best + cost[:, i] < total
        total = np.where(better, best + cost[:, i], total)
        first, second = np.where(better, best_at, first), np.where(better, i, second)
    return first, second


def unharmed_parts(at: np.ndarray, size: int, probe: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Lengths of the start and end that a word shares with a near word of length ``probe``.

    The word has ``size`` letters and an unharmed gram at ``at``. The edit is
    right or left of the gram, and there in the first or second half, as the
    near word's letters are halved.
    """
    right, left = probe - at - 2, probe - size + at
    near_right, near_left = right // 2, left // 2
    zero = np.zeros_like(at)
    return [(at + 2 + near_right, zero), (at + 2, right - near_right),
            (zero, size - at + left - near_left), (near_left, size - at)]


class PartHashes:
    """Hashes of the starts and ends of equally long words."""

    def __init__(self, letters: np.ndarray) -> None:
        words, self.size = letters.shape
        self.powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(self.size, INVERSE))), dtype=np.uint64)
        forward = np.cumprod(np.concatenate(([np.uint64(1)], np.full(self.size - 1, BASE))), dtype=np.uint64)
        self.sums = np.zeros((words, self.size + 1), dtype=np.uint64)
        np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * forward, axis=1, out=self.sums[:, 1:])

    def keys(self, word: np.ndarray, start: np.ndarray, end: np.ndarray, probe: int) -> np.ndarray:
        """One number for a word's first ``start`` and last ``end`` letters and the length looked for."""
        sums, cut = self.sums[word], self.size - end
        rows = np.arange(len(word))
        head = sums[rows, start]
        tail = (sums[:, -1] - sums[rows, cut]) * self.powers[cut]
        shape = (start * 4099 + end).astype(np.uint64) * BASE + np.uint64(probe)
        mixed = (head ^ head >> np.uint64(29)) * BASE + tail
        mixed = (mixed ^ mixed >> np.uint64(31)) * INVERSE + shape
        return (mixed ^ mixed >> np.uint64(30)).view(np.int64)


def links(words: list[str], ranks: np.ndarray, as_pivots: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys under which words are found (their pivots) or look for others (their gram prefix).

    Gives keys, the last rank of the prefix, and the word's place in ``words``.
    """
    for places, letters in equally_long(words):
        size, hashes = letters.shape[1], PartHashes(letters)
        if size < 4:
            continue
        rank = ranks[gram_classes(letters)]
        prefix, last = gram_prefix(rank)
        if as_pivots:
            word, at = np.tile(np.arange(len(letters)), 2), np.concatenate(pivots(rank, prefix))
        else:
            word, at = np.nonzero(prefix)
        for probe in (size - 1, size, size + 1) if as_pivots else (size,):
            for start, end in unharmed_parts(at, size, probe):
                fits = (start >= 0) & (end >= 0) & (start + end <= size)
                owner = word[fits]
                yield hashes.keys(owner, start[fits], end[fits], probe), last[owner], places[owner]


def keyed_words(counted: DataFrame, ranks: np.ndarray, as_pivots: bool) -> DataFrame:
    """``(key, last, word, n)``: every word under each of its keys."""
    shared = counted.sparkSession.sparkContext.broadcast(ranks)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column("word"), batch.column("n")
            for key, last, place in links(words.to_pylist(), shared.value, as_pivots):
                at = pa.array(place)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(last), words.take(at), n.take(at)],
                                                 ["key", "last", "word", "n"])

    return counted.select("word", "n").mapInArrow(compute, "key long, last int, word string, n long")


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: all pairs of distinct words one edit apart, in both directions.

    ``counted`` has each ``word`` once, with its count ``n``. An edit inserts,
    deletes or replaces one code point. Words of fewer than four letters find
    nothing.
    """
    ranks = gram_ranks(counted)
    found, looking = keyed_words(counted, ranks, True).alias("a"), keyed_words(counted, ranks, False).alias("b")
    verified = (found.join(looking, F.col("a.key") == F.col("b.key"))
                .where("a.last <= b.last").where(F.levenshtein("a.word", "b.word", 1) == 1))
    ends = [F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n"),
                     F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n")) for x, y in ("ab", "ba")]
    # A pair may meet under several keys.
    return verified.select(F.explode(F.array(*ends)).alias("pair")).select("pair.*").distinct()


def spelling_groups(occurrences: DataFrame, shortest: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Every frequent enough word with the form it is probably a variant of.

    ``occurrences`` has one row for each occurrence of a ``word``; other
    columns are ignored, and so are null words, those with fewer than
    ``shortest`` code points and those that occur fewer than ``least`` times.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``. The
    form is the most frequent near word (ties: the first in code-point order)
    if it occurs at least ``times`` as often, else null; the root is where the
    forms lead in the end, the word itself if it has none.
    """
    counted = staged(occurrences.select("word").where(F.char_length("word") >= shortest)
                     .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    around = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    linked = (-F.col("best.order") >= times * F.col("n"))
    found = staged(counted.join(around, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(linked, F.col("best.near")).alias("form"), F.when(linked, -F.col("best.order")).alias("form_n")), "forms")
    roots = follow(found.where("form is not null").select("word", F.col("form").alias("root")), _longest_chain(found, times))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _longest_chain(found: DataFrame, times: int) -> int:
    """Most forms that can follow each other, as each occurs ``times`` as often as the last."""
    least, most = found.agg(F.min("n"), F.max("n")).first()
    steps = 0
    while least and least * times ** (steps + 1) <= most:
        steps += 1
    return steps


def follow(steps: DataFrame, longest: int) -> DataFrame:
    """Where a chain of ``(word, root)`` steps ends; each join doubles the steps taken."""
    taken = 1
    while taken < longest:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("_end"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("_end", "root").alias("root"))
        taken *= 2
    return steps
