"""Token ids of a corpus in files that can be searched without unpacking.

Documents go through a byte-level tokenizer and, in the order of their ids,
into files with a wavelet matrix each. A table of the files says in which order
they follow each other. Readers get the ids back, count a token or find all
its places from the same files.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lastmile.llm.grams import gathered
from lastmile.llm.tables import staged
from lastmile.llm.wavelets import WaveletFile, pack

FILE_IDS = 1 << 24
TEXTS_AT_ONCE = 2000
CACHED_WORDS = 1_000_000
READ_TASKS = 10_000
END = 0  # put after each document
NO_ID = -(1 << 63)  # stands for a null document id in files


# How byte-level tokenizers cut a text before merging, and the characters by which they write bytes.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: chr(b) for b in PRINTED} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - PRINTED))}


class Numbered:
    """Ids of strings seen before, in one array."""

    def __init__(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.ends = array("i"), array("q", [0])

    def look_up(self, strings: list[str], merge) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings in turn, and where each ends; ``merge`` gives the same for new ones."""
        known = len(self.numbers)
        at = np.fromiter(map(self.numbers.__getitem__, strings), dtype=np.int64, count=len(strings))
        if known < len(self.numbers):
            ids, ends = merge([*islice(self.numbers, known, None)])
            self.ends.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
            self.ids.frombytes(ids.tobytes())
        ids, ends = gathered(np.frombuffer(self.ids, dtype=np.int32), np.frombuffer(self.ends, dtype=np.int64), at)
        return ids, ends[1:]


class TextEncoder:
    """Ids of whole texts, equal to the tokenizer's own, with each word merged only once.

    A byte-level tokenizer always cuts before a space between two other
    characters, so what lies between such spaces is looked up. Tokenizers that
    are built otherwise encode every text as it is.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merger = Tokenizer(self.tokenizer.model)
        self.widths = np.array([len(self.merger.id_to_token(i) or "") for i in range(self.merger.get_vocab_size())])
        parts = json.loads(definition)
        cut = parts.get("pre_tokenizer") or {}
        self.by_word = (parts.get("normalizer") is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
                        and not cut.get("add_prefix_space"))
        self.space = re.compile(r"(?<=\S) (?=\S)")
        self.cuts = regex.compile(CUTS)
        self.latin = re.compile("[\x01-\u024f]*")  # letters and digits that every edition of Unicode knows
        self._forget()

    def __reduce__(self):
        return TextEncoder, (self.definition,)

    def _forget(self) -> None:
        self.words, self.parts = Numbered(), Numbered()

    def _split(self, text: str) -> list[str]:
        """What lies between single spaces; the first word has a space put before it, to tell it apart."""
        single = len(text.split()) == text.count(" ") + text.count("\n") + 1
        words = text.split(" ") if single else self.space.split(text)
        words[0] = " " + words[0]
        return words

    def _merge_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts that the tokenizer doesn't cut further, all merged in one call."""
        written = "\0".join(parts).encode().decode("latin-1").translate(BYTE_CHARS).split(BYTE_CHARS[0])
        code = self.merger.encode_batch_fast([written], is_pretokenized=True, add_special_tokens=False)[0]
        ids = np.array(code.ids, dtype=np.int32)
        # A part ends with the id that completes its characters.
        return ids, np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum([*map(len, written)]), side="right")

    def _merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words: Latin ones from their parts, each of which is merged only once, others by the tokenizer."""
        latin = np.fromiter((self.latin.fullmatch(w) is not None for w in words), dtype=bool, count=len(words))
        words = [w[1:] if w[:1] == " " else " " + w for w in words]
        cut = [[w] if w[1:].isalpha() and w[0] == " " else self.cuts.findall(w) for w in compress(words, latin)]
        ids, ends = self.parts.look_up([part for parts in cut for part in parts], self._merge_parts)
        whole = self.tokenizer.encode_batch_fast([*compress(words, ~latin)], add_special_tokens=False)
        done = np.concatenate((np.concatenate(([0], ends))[np.cumsum([0, *map(len, cut)])],
                               len(ids) + np.cumsum([len(code.ids) for code in whole], dtype=np.int64)))
        ids = np.concatenate((ids, np.array([i for code in whole for i in code.ids], dtype=np.int32)))
        ids, ends = gathered(ids, done, np.argsort(np.argsort(~latin, kind="stable")))
        return ids, ends[1:]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text ends."""
        if not self.by_word:
            found = [code.ids for code in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], dtype=np.int32), np.cumsum([len(ids) for ids in found], dtype=np.int64)
        if len(self.words.numbers) > CACHED_WORDS:
            self._forget()
        words, ends = [], []
        for text in texts:
            words += self._split(text)
            ends.append(len(words))
        ids, done = self.words.look_up(words, self._merge_words)
        return ids, np.concatenate(([0], done))[ends]


def load_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's definition; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write the ids of all texts in order of ``doc_id``, each document with an end id; return the table of files.

    The table has ``path``, ``part`` and ``number`` (files follow each other in
    the order of these two) and ``n_ids``. A null text is empty; null ids come
    first, and rows with equal ids follow each other in the order of their
    texts. Every file holds whole documents, up to about ``FILE_IDS`` ids.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def close() -> pa.RecordBatch:
            # The name is new for each attempt, so a task that runs again can't touch a finished file.
            path = f"{root}/{uuid.uuid4().hex}.wavelet"
            documents, ids, sizes = (np.concatenate(x) for x in zip(*held))
            with store.open_output_stream(path) as file:
                file.write(pack(ids, documents, np.cumsum(sizes)))
            return pa.RecordBatch.from_pydict({"path": [path], "part": [part], "number": [number], "n_ids": [len(ids)]})

        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.slice(i, TEXTS_AT_ONCE)
                ids, ends = encoder.value.encode(rows.column(1).to_pylist())
                ids = np.insert(ids, ends, END)
                held.append((rows.column(0).to_numpy(zero_copy_only=False), ids, np.diff([0, *ends]) + 1))
                size += len(ids)
                if size >= FILE_IDS:
                    yield close()
                    number, held, size = number + 1, [], 0
        if held:
            yield close()

    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return staged(ordered.mapInArrow(write, "path string, part long, number long, n_ids long"), "token_files")


def _read_files(files: DataFrame, folder: str, extract, schema: str) -> DataFrame:
    """Rows that ``extract(file, start)`` gives for each file; ``start`` counts the ids of all files before it."""
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    starts = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
            with store.open_input_file(path) as file:
                yield pa.RecordBatch.from_pydict(extract(WaveletFile(lambda at, length: file.read_at(length, at)), start))

    return starts.repartition(max(1, min(files.count(), READ_TASKS))).mapInArrow(read, schema)


def _document_ids(file: WaveletFile) -> pa.Array:
    return pa.array(file.documents, mask=file.documents == NO_ID)


def read_documents(files: DataFrame, folder: str, with_ids: bool = False) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the files, and if asked its ``ids``.

    ``start`` counts the ids of all documents before it; the checksum is that
    of the ids as little-endian 32-bit numbers. All include the end id.
    """
    def extract(file: WaveletFile, start: int) -> dict:
        ids, starts = file.ids().astype("<u4"), np.concatenate(([0], file.ends[:-1]))
        found = {"doc_id": _document_ids(file), "start": starts + start, "n_tokens": file.ends - starts,
                 "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), file.ends.tolist())]}
        if with_ids:
            found["ids"] = pa.ListArray.from_arrays(pa.array([0, *file.ends], pa.int32()), pa.array(ids, pa.int32()))
        return found

    return _read_files(files, folder, extract, "doc_id long, start long, n_tokens long, ids_crc32 long"
                       + (", ids array<int>" if with_ids else ""))


def find_token(files: DataFrame, folder: str, token: int) -> DataFrame:
    """``doc_id`` and ``place`` in the document for every occurrence of a token, found without unpacking the files."""
    def extract(file: WaveletFile, start: int) -> dict:
        places = file.places(token)
        document = np.searchsorted(file.ends, places, side="right")
        return {"doc_id": _document_ids(file).take(pa.array(document)),
                "place": places - np.concatenate(([0], file.ends))[document]}

    return _read_files(files, folder, extract, "doc_id long, place long")
