"""Spelling variants, periodic runs and searchable token files against brute force and round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lastmile.llm import periods, spelling, token_files, wavelets

DOCS = "doc_id long, text string, ids string, word string, found string, path string"


def table(spark, texts, ids=None):
    """Documents with extra columns whose names also occur inside the operators."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in zip(ids, texts)], DOCS)


ODD = [None, "", " \n\t", "word", "a  b \n c\t\r\n", "naïve 😀 " * 9, "x" * 70_000, "a b " * 20_000, "don't 12３    ok", "end  "]


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_near_words_are_all_pairs_one_edit_apart(spark):
    draw, words = random.Random(5), {"abababab", "babababa", "ababababa", "aaaaaaaa", "aaaaaaa", "éclairs", "eclairs", "é" * 40}
    for _ in range(60):
        word = "".join(draw.choices("abcdefgh", k=draw.randint(7, 12)))
        at = draw.randrange(len(word))
        words |= {word, word[:at] + word[at + 1:], word[:at] + "z" + word[at:], word[:at] + "q" + word[at + 1:]}
    words = sorted(w for w in words if len(w) >= 4)
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    counted = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = [(r.word, r.near) for r in spelling.near_words(counted).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_spelling_forms_lead_to_the_most_frequent_word(spark):
    times = {"delivery": 200, "delivry": 15, "dellivry": 1, "delivrys": 2, "receives": 30, "recieves": 3, "receivez": 3, "short": 99, None: 5}
    rows = spark.createDataFrame([(w, 0) for w, n in times.items() for _ in range(n)], "word string, n long")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_groups(rows, least=1).collect()}
    assert found == {
        "delivery": (None, "delivery", 200, 1, None), "delivry": ("delivery", "delivery", 15, 3, 200),
        "dellivry": ("delivry", "delivery", 1, 1, 15), "delivrys": (None, "delivrys", 2, 1, None),
        "receives": (None, "receives", 30, 1, None), "recieves": (None, "recieves", 3, 0, None),
        "receivez": ("receives", "receives", 3, 1, 30)}
    assert spelling.spelling_groups(rows.limit(0)).count() == 0


def test_long_words_keep_accents_and_lower_only_plain_letters(spark):
    docs = table(spark, ["Straße ÉCLAIRS Word-Smithing 12345678", None, ""])
    found = [r[0] for r in docs.select(spelling.long_words(F.col("text"), 7)).collect()]
    assert found == [["Éclairs", "smithing"], [], []]


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((start, length, p) for (start, length), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force_at_every_scale():
    draw = random.Random(3)
    for _ in range(150):
        size, kinds = draw.choice([23, 24, 60, 150, 400, 900]), draw.choice([1, 2, 3, 50, 1000])
        words = [b"%d" % draw.randrange(kinds) for _ in range(size)]
        for _ in range(draw.randrange(4) if size > 30 else 0):
            at = draw.randrange(size)
            period = draw.randrange(1, max(2, (size - at) // 2))
            for i in range(at + period, min(size, at + draw.randrange(1, size))):
                words[i] = words[i - period]
        found = periods.runs_of_texts([words, [b"1"] * 30, []])
        assert [tuple(r) for r in found[0].tolist()] == all_runs(words)
        assert found[1].tolist() == [[0, 30, 1]] and not len(found[2])


def test_run_report_of_odd_texts(spark):
    looping = "start " + "one two three " * 10 + "end"
    rows = {r.doc_id: r for r in periods.run_report(table(spark, ODD + [looping])).collect()}
    assert len(rows) == len(ODD) + 1
    assert rows[len(ODD)][1:6] == (1, 1, 30, 3, 10_000)
    assert rows[7][1:6] == (1, 0, 40_000, 2, 20_000_000)
    assert rows[0][1:6] == rows[3][1:6] == (0, None, None, None, None)
    kept = table(spark, [looping]).select(periods.periodic_runs(F.col("text")).text).first()[0]
    assert kept == "start one two three end"
    assert periods.run_report(table(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("size, top", [(0, 1), (1, 1), (999, 50_000), (600_000, 70_000)])
def test_wavelet_file_answers_like_the_ids_themselves(size, top):
    draw = np.random.default_rng(size)
    ids = np.minimum(draw.zipf(1.3, size), top)
    data, reads = wavelets.pack(ids, np.array([7]), np.array([size])), []

    def read(at, length):
        reads.append(length)
        return data[at:at + length]

    file = wavelets.WaveletFile(read)
    for place in draw.integers(0, size, 20) if size else ():
        token = int(ids[place])
        start, end = sorted(draw.integers(0, size + 1, 2).tolist())
        assert file.access(int(place)) == token
        assert file.count(token, start, end) == (ids[start:end] == token).sum()
        assert (file.places(token) == np.flatnonzero(ids == token)).all()
    assert file.count(top + 1) == file.count(1 << 40) == 0 and len(file.places(top + 1)) == 0
    assert (file.ids() == ids).all()
    assert not size or max(reads) < max(len(data), 1000)


def test_token_files_hold_every_document_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 500)
    definition = token_files.load_tokenizer()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ODD + ["same id", "other text", "<|endoftext|> as text"]
    ids = [None, *range(20, 9, -1), 10]
    docs = table(spark, texts, ids).repartition(5)
    files = token_files.write_token_files(docs, str(tmp_path), definition)
    rows = sorted(token_files.read_documents(files, str(tmp_path), with_ids=True).collect(), key=lambda r: r.start)
    order = sorted(zip(ids, texts), key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    plain.encode_special_tokens = True
    expected = [plain.encode(text or "", add_special_tokens=False).ids + [0] for _, text in order]
    assert [r.doc_id for r in rows] == [i for i, _ in order]
    assert [r.ids for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected[:-1])]).tolist()
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(i, dtype="<u4").tobytes()) for i in expected]
    token = expected[-2][0]
    places = [(i, at) for (i, _), of_text in zip(order, expected) for at, x in enumerate(of_text) if x == token]
    assert sorted(map(tuple, token_files.find_token(files, str(tmp_path), token).collect())) == sorted(places)
    empty = token_files.write_token_files(docs.limit(0), str(tmp_path), definition)
    assert token_files.read_documents(empty, str(tmp_path)).count() == 0
