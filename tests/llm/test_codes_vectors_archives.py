"""Codec, vector and archive operators: exact round trips and brute force."""

from __future__ import annotations

import io
import os
import zipfile
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lastmile.llm import archives, pieces, vectors, zip_reader
from lastmile.session import run_folder

TEXTS = ["", " ", "  two  spaces ", "The quick brown fox jumps.", "日本語のテキスト\n漢字", "é😀▁x", "\x00<s></s>", "ab" * 5000]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.load_model()


def cut(codec, words, skips):
    """Each word's pieces under the given skips."""
    ids, ends, _ = codec.merge_words(words, skips)
    return [tuple(part.tolist()) for part in np.split(ids, ends[:-1])]


def test_codes_equal_the_model_and_decode_losslessly(model):
    plain, varied = pieces.PieceCodec(model), pieces.PieceCodec(model, dropout=0.3, seed=5)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, ids in zip(TEXTS, plain.encode(TEXTS)):
        assert plain.decode(ids) == text
        assert "▁" in text or ids.tolist() == processor.encode(text)
    first, again = varied.encode(TEXTS), pieces.PieceCodec(model, dropout=0.3, seed=5).encode(TEXTS)
    assert [a.tolist() for a in first] == [b.tolist() for b in again]
    assert [varied.decode(ids) for ids in first] == TEXTS
    assert first[3].tolist() != plain.encode(TEXTS)[3].tolist()
    words = ["▁another", "thousands", "x", "▁▁b", "日本"]
    assert cut(varied, words, [9] * 5) == [tuple(varied.merge_long(w, 9).tolist()) for w in words]


def test_every_occurrence_of_a_word_is_cut_anew(model):
    codec, word = pieces.PieceCodec(model, dropout=0.1, seed=5), "▁another"
    whole = cut(codec, [word], [0])[0]

    def cuts(key):
        ids, found = codec.encode([" ".join(["another"] * 4000)], [key])[0].tolist(), [[]]
        for i in ids:
            if codec.raw[codec.raw_ends[i]] == ord(" ") and found[-1]:
                found.append([])
            found[-1].append(i)
        return [tuple(ids) for ids in found]

    first, other = cuts(1), cuts(2)
    assert len(first) == 4000 and len(set(first)) > 5 and first != other
    bits = np.packbits(np.random.default_rng(4).random((4000, 64)) < 0.1, axis=1).view(np.uint64).ravel().tolist()
    free = cut(codec, [word] * 4000, bits)
    assert all(abs(first.count(ids) - free.count(ids)) < 150 for ids in {*first, *free})
    assert first.count(whole) < 3500
    long = codec.encode(["thousands" * 5 + " " + "thousands" * 5])[0].tolist()
    assert codec.decode(np.array(long)) == "thousands" * 5 + " " + "thousands" * 5


def test_codes_of_a_table(spark, model):
    rows = spark.createDataFrame([*enumerate(TEXTS), (None, None)], "doc_id long, text string")
    codec = pieces.PieceCodec(model, dropout=0.1)
    got = rows.select("text", pieces.encode_pieces(F.col("text"), F.col("doc_id"), codec, spark).alias("c")).collect()
    assert all(r.c.lossless is (None if r.text is None else True) and (r.c.ids is None) == (r.text is None) for r in got)


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 20)  # so that one bucket is split
    draw = np.random.default_rng(2)
    base = draw.normal(size=(60, 48))
    near = np.concatenate([base[:1] + 0.12 * draw.normal(size=(70, 48)), base[1:5] + 0.1 * draw.normal(size=(4, 48))])
    rows = [v.tolist() for v in np.concatenate((base, near, base[7:8], 3 * base[8:9]))]
    valid = np.array(rows)
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [float("inf")] + [1.0] * 47, [None] + [1.0] * 47, [1.0, 2.0]]
    unit = valid / np.linalg.norm(valid, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    low = np.arange(len(rows))
    for _ in rows:
        low = np.where(linked, low[None, :], len(rows)).min(axis=1)
    table = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(table).collect()}
    found = sum(got[i].n_links for i in range(len(rows)))
    assert all(got[i].n_links <= linked[i].sum() - 1 for i in range(len(rows)))
    assert found >= 0.98 * (linked.sum() - len(rows))
    assert [got[i].component_id for i in range(len(rows))] == low.tolist()
    assert all((got[i].n_links, got[i].kept) == (0, True) for i in range(len(rows), len(rows) + len(odd)))
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_pages_survive_an_archive(spark):
    page = "<p>é</p>" * 30
    rows = [(5, "http://a.example/\r\nx y", page), (3, None, page), (4, "u", page), (6, "u", "short"), (7, "u", "short"),
            (8, "u", None), (9, "u", "\r\n\r\n" * 40), (10, "u", "x" * 6_000_000), (None, "u", "z" * 200)]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")
    folder = run_folder(spark, "test-archives")
    got = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages, folder), folder, True).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        data, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), sha256(data).hexdigest())
        revisit = page_id in (4, 5)
        assert (row.record_type, row.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert row.payload == (None if revisit else data)
    assert archives.read_archives(archives.write_archives(pages.limit(0), folder), folder).count() == 0


def test_zip_directories_are_read_by_ranges(monkeypatch):
    def packed(limit):
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2 if limit < 1000 else 65535)
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as archive:
            for i in range(5):
                with archive.open(f"é{i}", "w", force_zip64=True) as member:
                    member.write(bytes([i]) * (100 + i))
            archive.comment = b"made for the test"
        return file.getvalue()

    for data in (packed(10), packed(1 << 31)):
        def read(offset, length, data=data):
            return data[offset:offset + length]

        found = zip_reader.members(read, len(data))
        assert list(found) == [f"é{i}" for i in range(5)]
        for i, member in enumerate(found.values()):
            assert read(zip_reader.data_start(read, member), member.size) == bytes([i]) * (100 + i)
    with pytest.raises(ValueError):
        zip_reader.members(lambda offset, length: b"x" * length, 100)
