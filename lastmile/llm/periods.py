"""Periodic runs: stretches of words that repeat the same words over and over.

Short periods are found by comparing a text with itself at each lag. Longer
ones are found at several scales by minimizers: word sequences whose hash is the
least in some window. Inside a run the same sequences are least one period
later, and none of them, being as long as a period, occurs in between. So two
successive minimizers with equal hashes and a distance of the scale's size are
a seed, which is extended word by word as far as the period holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT_PERIODS = 16
LEAST_WORDS, LEAST_TIMES = 24, 3
WORDS_AT_ONCE, TEXTS_AT_ONCE = 1 << 20, 1000
BASE, INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
RUNS = "array<struct<start:long,length:long,period:long>>"


def _over_windows(values: np.ndarray, window: int, least) -> np.ndarray:
    """The minimum (or what ``least`` gives) of every ``window`` successive values."""
    span = 1
    while span * 2 <= window:
        values = least(values[:-span], values[span:])
        span *= 2
    rest = window - span
    return least(values[:-rest], values[rest:]) if rest else values


class SequenceHashes:
    """Hashes of all sequences of a given length."""

    def __init__(self, words: np.ndarray) -> None:
        size = len(words) + 1
        powers = np.full(size, BASE)
        powers[0] = 1
        spread = (words.astype(np.uint64) + np.uint64(1)) * INVERSE
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((spread ^ spread >> np.uint64(32)) * np.cumprod(powers)[:-1])))
        powers[1:] = INVERSE
        self.back = np.cumprod(powers)

    def of_length(self, length: int) -> np.ndarray:
        found = (self.sums[length:] - self.sums[:-length]) * self.back[:len(self.sums) - length]
        found = (found ^ found >> np.uint64(32)) * BASE
        return found ^ found >> np.uint64(29)


def _lag_stretches(words: np.ndarray, lag: int, least: int) -> np.ndarray:
    """``(start, end)`` of stretches of at least ``least`` words that repeat at ``lag``."""
    other = np.concatenate(([-1], np.flatnonzero(words[lag:] != words[:-lag]), [len(words) - lag]))
    wide = np.flatnonzero(np.diff(other) > least - lag)
    return np.stack((other[wide] + 1, other[wide + 1] + lag), axis=1)


def _seeds(hashes: SequenceHashes, scale: int) -> Iterator[tuple[int, int]]:
    """``(place, period)`` of successive equal minimizers, for periods above ``scale`` and up to half as much again."""
    found, window = hashes.of_length(scale * 3 // 2), scale // 2
    least = _over_windows(found, window, np.minimum)
    # The greatest of the minima of all windows around a sequence is its own hash if it is least in one of them.
    around = _over_windows(np.concatenate((np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64))), window, np.maximum)
    at = np.flatnonzero(found == around)
    at = at[np.argsort(found[at], kind="stable")]
    gap = np.diff(at)
    seed = np.flatnonzero((found[at[1:]] == found[at[:-1]]) & (gap > scale) & (gap <= scale * 3 // 2))
    order = np.lexsort((at[seed], gap[seed]))
    return zip(at[seed][order].tolist(), gap[seed][order].tolist())


def _extent(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The whole stretch around ``at`` that repeats at ``lag``."""
    end, step = at, 64
    while end + lag < len(words):
        part = words[end + lag:end + lag + step]
        other = np.flatnonzero(part != words[end:end + len(part)])
        if len(other):
            end += int(other[0])
            break
        end, step = end + len(part), step * 2
    start, step = at, 64
    while start:
        step = min(step, start)
        other = np.flatnonzero(words[start - step:start] != words[start - step + lag:start + lag])
        if len(other):
            start += int(other[-1]) + 1 - step
            break
        start, step = start - step, step * 2
    return start, end + lag


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs in a sequence of numbers, as rows ``(start, length, period)`` by start, then period.

    A run has a smallest period, at least ``LEAST_TIMES`` of it and at least
    ``LEAST_WORDS`` words, and can't be extended. ``longest`` is an upper bound
    for the length of a run, if one is known.
    """
    longest = min(longest or len(words), len(words))
    found = []
    for lag in range(1, min(SHORT_PERIODS, longest // LEAST_TIMES) + 1):
        stretches = _lag_stretches(words, lag, max(LEAST_WORDS, LEAST_TIMES * lag))
        found += [(start, end, lag) for start, end in stretches.tolist()]
    scale = SHORT_PERIODS
    hashes = SequenceHashes(words) if scale * LEAST_TIMES < longest else None
    while scale * LEAST_TIMES < longest:
        lag, end = 0, 0
        for at, period in _seeds(hashes, scale):
            if period != lag or at + period >= end:
                lag, (start, end) = period, _extent(words, at, period)
                if end - start >= max(LEAST_WORDS, LEAST_TIMES * period):
                    found.append((start, end, period))
        scale = scale * 3 // 2
    # A stretch that repeats at a multiple of its period has been found at the period too.
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in found:
        smallest[start, end] = min(period, smallest.get((start, end), period))
    runs = sorted((start, period, end - start) for (start, end), period in smallest.items())
    return np.array([(start, length, period) for start, period, length in runs], dtype=np.int64).reshape(-1, 3)


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """Runs of each text, given as its words; texts of similar length are searched together."""
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    order = [i for i in sorted(range(len(texts)), key=lambda i: len(texts[i])) if len(texts[i]) >= LEAST_WORDS]
    while order:
        group, size = [], 0
        while order and (not group or size + len(texts[order[-1]]) <= WORDS_AT_ONCE) and \
                (not group or 2 * len(texts[order[-1]]) >= len(texts[group[0]])):
            group.append(order.pop())
            size += len(texts[group[-1]]) + 1
        words: list = []
        for i in group:
            words += texts[i]
            words.append(i)  # equals no word, so no run goes on into the next text
        numbers = {word: k for k, word in enumerate(dict.fromkeys(words))}
        runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), len(texts[group[0]]))
        starts = np.cumsum([0, *(len(texts[i]) + 1 for i in group)])
        owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
        cuts = np.searchsorted(owner, np.arange(len(group) + 1))
        for k, i in enumerate(group):
            found[i] = runs[cuts[k]:cuts[k + 1]] - [starts[k], 0, 0]
    return found


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, (np.cumsum(change) == 0).tolist()))


def periodic_runs(text: Column) -> Column:
    """Struct ``(runs, text)``: all runs of a text's words, and its words without the repeats.

    Words lie between ASCII white space and are counted from 0. Of every run
    the first period stays. The text comes back with single spaces; a null text
    is an empty one.
    """
    @F.arrow_udf(f"struct<runs:{RUNS},text:string>")
    def compute(texts: pa.Array) -> pa.Array:
        runs, kept = [], []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            words = [(t or b"").split() for t in texts[i:i + TEXTS_AT_ONCE].cast(pa.binary()).to_pylist()]
            runs += runs_of_texts(words)
            kept += map(_without_repeats, words, runs[i:])
        flat = np.concatenate([np.zeros((0, 3), np.int64), *runs])
        rows = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), rows)
        return pa.StructArray.from_arrays([lists, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "text"])

    return compute(text)


def strongest(runs: Column) -> Column:
    """The run that repeats most often by exact length over period, the first one of equals; null without runs."""
    return F.reduce(runs, F.lit(None).cast(RUNS[len("array<"):-1]), lambda best, run: F.when(
        best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """How repetitive each document is: its runs, the strongest one, and digests of all runs and of the text without repeats.

    One row per row of ``docs``; other columns than ``doc_id`` and ``text`` are
    ignored. Null texts, and those without runs, have null ``start``,
    ``length``, ``period`` and ``exponent_milli`` (a thousand times length over
    period, rounded down).
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found"))
    best = found.select("doc_id", "found", strongest(F.col("found.runs")).alias("best"))
    lines = F.transform("found.runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return best.select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("found.text").cast("binary"), 256).alias("collapsed_sha256"))
