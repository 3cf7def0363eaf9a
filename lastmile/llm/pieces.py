"""SentencePiece encoding with repeatable merge-dropout, and lossless decoding.

A byte-pair model joins neighbouring symbols in the order of its merges. With
dropout, each candidate merge that comes up in a word's agenda is skipped with
a given chance, so one word is cut in different ways in different places. The
draws are a keyed hash of seed, document and word position, not a random
stream: a task that runs again gives the same pieces.

How a word is cut depends only on which of its candidates are skipped, so each
word and set of skips that a task has seen is looked up. New ones are merged
all at once: in each step every word takes the best candidate of its own
agenda.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lastmile.llm.grams import code_points, gathered

SPACE = "▁"  # stands for a space inside pieces
NO_MERGE = 1 << 30
STEP = np.uint64(0x9E3779B97F4A7C15)  # an odd number that sets draws far apart
SYMBOLS = 1 << 21  # more than there are code points and pieces together
LONG_WORD = 22  # such a word has at most 63 candidates: each merge brings up two new ones at most
CACHED_CUTS, CACHED_IDS = 400_000, 1 << 24
TEXTS_AT_ONCE = 500


def mixed(values: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class PieceCodec:
    """Encoder and decoder for a byte-pair model with byte fallback.

    ``dropout`` is the chance to skip a merge, drawn anew for every candidate
    of every word; with 0 the result is that of the model itself.
    """

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0) -> None:
        self.model, self.dropout, self.seed = model, dropout, seed
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.ids: dict[str, int] = {}
        raw = [b""] * self.size
        self.bytes = [0] * 256
        for i in range(self.size):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                raw[i] = bytes([int(piece[3:5], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)):
                self.ids[piece] = i
                raw[i] = piece.replace(SPACE, " ").encode()
        # The bytes of all pieces in one array, and where each piece ends.
        self.raw, self.raw_ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
        scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        order = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in scores.items()}
        self.chars = np.arange(0x110000) + self.size  # characters that are no pieces keep numbers of their own
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
        merges = {self._symbol(piece[:k]) * SYMBOLS + self._symbol(piece[k:]): (self.ranks[piece], i)
                  for piece, i in self.ids.items() for k in range(1, len(piece))
                  if self._symbol(piece[:k]) is not None and self._symbol(piece[k:]) is not None}
        self.pairs = np.array([*sorted(merges), 1 << 62])
        self.merges = np.array([*(merges[k] for k in sorted(merges)), (NO_MERGE, 0)])
        # Merges stay inside words if no piece has a space after another character.
        inside = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.word = re.compile(r"(?s).+" if inside else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._forget()

    def __reduce__(self):
        return PieceCodec, (self.model, self.dropout, self.seed)

    def _forget(self) -> None:
        """Start the lookup afresh. Its first cut stands for a literal U+2581, which goes into byte pieces."""
        self.flat, self.ends = array("i", [self.bytes[b] for b in SPACE.encode()]), array("q", [0, 3])  # ids of all cuts
        self.origins, self.steps = [("", 0)], bytearray(1)  # word and skips of each cut; its number of candidates
        self.whole = {"": 0}  # words to their cuts without a skip
        self.further: dict[int, int] = {}  # a cut and the next skip, as one number, to the cut with that skip

    def _symbol(self, text: str) -> int | None:
        return int(self.chars[ord(text)]) if len(text) == 1 else self.ids.get(text)

    def _pieces(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols as piece ids, and where each word ends; characters without a piece become bytes."""
        odd = symbols >= self.size
        if not odd.any():
            return symbols, ends
        written = [[self.bytes[b] for b in chr(s - self.size).encode("utf-8", "surrogatepass")] for s in symbols[odd].tolist()]
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[odd] = [len(ids) for ids in written]
        ids = np.repeat(symbols, sizes)
        ids[np.repeat(odd, sizes)] = [*chain.from_iterable(written)]
        return ids, np.concatenate(([0], np.cumsum(sizes)))[ends]

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair of symbols."""
        wanted = left * SYMBOLS + right
        at = np.searchsorted(self.pairs, wanted)
        rank, merged = self.merges[at].T
        return np.where(self.pairs[at] == wanted, rank, NO_MERGE), merged

    def merge_words(self, words: list[str], skips: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of all words in one array, where each word ends, and how many candidates came up.

        In every step each word's best candidate is merged, or skipped if the
        step's bit is set in the word's ``skips`` (64 bits).
        """
        symbols = self.chars[code_points("".join(words))]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        skip, steps, step = np.array(skips, dtype=np.uint64), np.zeros(len(words), dtype=np.int64), 0
        rank, merged = np.full(len(symbols), NO_MERGE), np.zeros(len(symbols), dtype=np.int64)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner], merged[inner] = self._candidates(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), starts)
            live = best >> 32 < NO_MERGE
            if not live.all():
                stay = np.repeat(live, np.diff(np.append(starts, len(symbols))))
                done.append((owner[~stay], symbols[~stay]))
                best = (np.cumsum(stay) - 1)[best[live] & 0xFFFFFFFF]
                symbols, owner, rank, merged = symbols[stay], owner[stay], rank[stay], merged[stay]
            at = best & 0xFFFFFFFF
            steps[owner[at]] += 1
            if step < 64:
                skipped = (skip[owner[at]] >> np.uint64(step) & np.uint64(1)).astype(bool)
                rank[at[skipped]] = NO_MERGE
                at = at[~skipped]
            step += 1
            symbols[at] = merged[at]
            stay = np.ones(len(symbols), dtype=bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))  # one symbol has gone before each later merge
            symbols, owner, rank, merged = symbols[stay], owner[stay], rank[stay], merged[stay]
            rank[at] = NO_MERGE
            near = np.concatenate((at, at[at > 0] - 1))
            near = near[near < len(symbols) - 1]
            near = near[owner[near] == owner[near + 1]]
            rank[near], merged[near] = self._candidates(symbols[near], symbols[near + 1])
        owner, symbols = (np.concatenate(part) for part in zip(*done)) if done else (np.zeros(0, int),) * 2
        ids, ends = self._pieces(symbols[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(words))))
        return ids, ends, steps

    def merge_long(self, word: str, skips: int) -> np.ndarray:
        """The pieces of one word with any number of bits, by a heap for its agenda, as suits texts without spaces."""
        skip, step = skips.to_bytes(3 * len(word) // 8 + 9, "little"), 0
        rank, size, symbols = self.ranks.get, len(word), list(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(rank(a + b, NO_MERGE), i, i + 1, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
        heapify(agenda)
        while agenda and agenda[0][0] != NO_MERGE:
            _, left, right, a, b = heappop(agenda)
            if symbols[left] != a or after[left] != right or symbols[right] != b:
                continue  # one of the two has been merged otherwise
            step += 1
            if skip[step - 1 >> 3] >> (step - 1 & 7) & 1:
                continue
            symbols[left], symbols[right] = a + b, ""
            after[left] = right = after[right]
            if right < size:
                before[right] = left
                heappush(agenda, (rank(a + b + symbols[right], NO_MERGE), left, right, a + b, symbols[right]))
            if left:
                other = before[left]
                heappush(agenda, (rank(symbols[other] + a + b, NO_MERGE), other, left, symbols[other], a + b))
        found = np.array([self._symbol(s) for s in symbols if s], dtype=np.int64)
        return self._pieces(found, np.array([len(found)]))[0]

    def _add(self, words: list[str], skips: list[int]) -> range:
        """Add cuts of short words to the lookup; returns their numbers."""
        first = len(self.steps)
        ids, ends, steps = self.merge_words(words, skips)
        self.ends.frombytes((ends + len(self.flat)).astype(np.int64).tobytes())
        self.flat.frombytes(ids.astype(np.int32).tobytes())
        self.steps += np.minimum(steps, 255).astype(np.uint8).tobytes()
        self.origins += zip(words, skips)
        return range(first, len(self.steps))

    def _add_long(self, word: str, skips: int) -> int:
        """Add the cut of a long word, which further skips can't change."""
        self.flat.frombytes(self.merge_long(word, skips).astype(np.int32).tobytes())
        self.ends.append(len(self.flat))
        self.steps.append(0)
        self.origins.append(("", 0))
        return len(self.steps) - 1

    def _next_skips(self, draws: np.ndarray) -> np.ndarray:
        """How many candidates are merged before the next skip."""
        if self.dropout >= 1:
            return np.zeros(len(draws), dtype=np.int64)
        chance = ((draws >> np.uint64(11)) + np.uint64(1)) / (1 << 53)
        return np.minimum(np.log(chance) / math.log1p(-self.dropout), 1 << 30).astype(np.int64)

    def _drop(self, cuts: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """The cuts that words have after their skips, from those without."""
        live, skip = np.arange(len(cuts)), np.full(len(cuts), -1)
        while True:
            draws = draws + STEP
            skip = skip + 1 + self._next_skips(mixed(draws))
            due = skip < np.frombuffer(self.steps, dtype=np.uint8)[cuts[live]]
            live, skip, draws = live[due], skip[due], draws[due]
            if not len(live):
                return cuts
            wanted, place = np.unique(cuts[live] << 6 | skip, return_inverse=True)
            wanted = wanted.tolist()
            new = [k for k in wanted if k not in self.further]
            origins = [self.origins[k >> 6] for k in new]
            self.further.update(zip(new, self._add([w for w, _ in origins],
                                                   [s | 1 << (k & 63) for k, (_, s) in zip(new, origins)])))
            cuts[live] = np.array([self.further[k] for k in wanted])[place]

    def _long_skips(self, word: str, draw: np.uint64) -> int:
        """A bit for each candidate that may come up in a long word: set if it is skipped."""
        draws = mixed(draw + STEP * np.arange(1, 3 * len(word) + 1, dtype=np.uint64))
        bits = (draws >> np.uint64(11)) / (1 << 53) < self.dropout
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def encode(self, texts: list[str], keys: list[int] | None = None) -> list[np.ndarray]:
        """Piece ids of whole texts; the draws for each word follow from its text's key and its position."""
        if len(self.steps) > CACHED_CUTS or len(self.flat) > CACHED_IDS:
            self._forget()
        words, ends = [], []
        for text in texts:
            # A literal U+2581 is set apart, so it can't be taken for a space.
            for k, part in enumerate(text.split(SPACE) if text else []):
                part = part.replace(" ", SPACE)
                words += ["", *self.word.findall(part)] if k else self.word.findall(SPACE + part)
            ends.append(len(words))
        unknown = set(words) - self.whole.keys()
        new = [w for w in unknown if len(w) <= LONG_WORD]
        self.whole.update(zip(new, self._add(new, [0] * len(new))))
        if not self.dropout:  # with it hardly two long words are cut alike, so they are not looked up
            self.whole.update((w, self._add_long(w, 0)) for w in unknown if len(w) > LONG_WORD)
        cuts = np.fromiter(map(self.whole.get, words, repeat(0)), dtype=np.int64, count=len(words))
        if self.dropout:
            starts, sizes = [0, *ends[:-1]], np.diff([0, *ends])
            of_text = mixed(np.array(keys or [0] * len(texts), dtype=np.int64).view(np.uint64) ^ mixed(np.array([self.seed], dtype=np.uint64)))
            position = np.arange(len(words)) - np.repeat(starts[:len(texts)], sizes)
            draws = mixed(np.repeat(of_text, sizes) + position.astype(np.uint64))
            long = [i for i in np.flatnonzero(cuts == 0).tolist() if words[i]]
            cuts = self._drop(cuts, draws)
            cuts[long] = [self._add_long(words[i], self._long_skips(words[i], draws[i])) for i in long]
        ids, done = gathered(np.frombuffer(self.flat, dtype=np.int32), np.frombuffer(self.ends, dtype=np.int64), cuts)
        return np.split(ids, done[ends[:-1]]) if texts else []

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded, without the space put before its first word."""
        return gathered(self.raw, self.raw_ends, ids)[0].tobytes()[1:].decode("utf-8", "surrogatepass")


def load_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Read a model file; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_pieces(text: Column, key: Column, codec: PieceCodec, spark: SparkSession) -> Column:
    """Struct column ``(ids, lossless)``: the pieces, and whether decoding them gives the text back.

    ``key`` (a number; null counts as 0) tells documents apart: the same words
    are cut otherwise under another key. A null text gives null ids; an empty
    one gives none.
    """
    shared = spark.sparkContext.broadcast(codec)

    @F.arrow_udf("struct<ids:array<int>,lossless:boolean>")
    def compute(texts: pa.Array, keys: pa.Array) -> pa.Array:
        codec, found, lossless = shared.value, [np.zeros(0, np.int32)], []
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts[i:i + TEXTS_AT_ONCE].to_pylist()
            coded = codec.encode([t or "" for t in part], [k or 0 for k in keys[i:i + TEXTS_AT_ONCE].to_pylist()])
            found += coded
            lossless += [None if t is None else codec.decode(ids) == t for t, ids in zip(part, coded)]
        offsets = pa.array(np.cumsum([len(ids) for ids in found]), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found), pa.int32()), mask=texts.is_null())
        return pa.StructArray.from_arrays([lists, pa.array(lossless, pa.bool_())], ["ids", "lossless"])

    return compute(text, key)
