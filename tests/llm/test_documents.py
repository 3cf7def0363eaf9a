"""Document operators on small tables with odd rows, against brute force or known answers."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lastmile.llm import language, packing, passages, personal_data, quality, queries, rules, simhash

DOCS = "doc_id long, text string, lang string, source string, n_chars long, removed string, row string"
PROSE = ("The river rose above the old stone bridge during the night. Nobody in the village had expected so much "
         "rain before the harvest. By noon the lower fields were under water and the road was closed.")


def table(spark, texts, ids=None):
    """Documents with extra columns whose names also occur inside the operators."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", "a", None, "x", "y") for i, t in zip(ids, texts)], DOCS)


ODD = [None, "", " \n\t", "word", PROSE, PROSE, "naïve 😀 " * 3, "x" * 70_000, "a b " * 20_000]


def test_fingerprints_and_groups_match_brute_force(spark):
    words = PROSE.split()
    texts = ODD + [" ".join(words[:k] + ["changed"] + words[k + 1:]) * 6 for k in range(0, 30, 3)] + [PROSE * 6]

    def expected(text):
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [expected(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == group


def test_every_near_pair_shares_a_covering_bucket():
    draw, masks = np.random.default_rng(1), simhash.covering_masks(2)
    assert len(masks) == 7
    for _ in range(2000):
        change = sum({1 << int(b) for b in draw.integers(0, 64, 2)})
        assert any(not change & (m % (1 << 64)) for m in masks)


def test_one_document_of_a_group_stays(spark):
    docs = table(spark, [PROSE, PROSE, "other words entirely here", PROSE, None], [4, 2, 7, 2, None])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.row) for r in kept.collect() if r.doc_id) == [(2, "y"), (7, "y")]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_unrelated_texts_that_share_an_id_stay(spark):
    texts = [PROSE, "other words entirely here", "a third text about bread", "one more about distant stars", PROSE]
    kept = simhash.drop_near_duplicates(table(spark, texts, [None, None, 3, 3, None])).collect()
    assert sorted(r.text for r in kept) == sorted(texts[:4])


def test_repeated_passages_are_cut_with_offsets(spark):
    passage = PROSE.split(". ")[1] + ". "
    texts = [PROSE, "New opening words for this page here. " + passage + "Then it ends in its own way.", None, "",
             "Short line.\nShort line.\n", PROSE]
    rows = {r.doc_id: r for r in passages.drop_repeated_passages(table(spark, texts)).collect()}
    assert rows[0].text == PROSE and rows[0].removed == []
    assert rows[1].text == texts[1].replace(passage, "")
    assert [texts[1][s.start:s.end] for s in rows[1].removed] == [passage]
    assert (rows[2].text, rows[3].text, rows[4].text, rows[5].text) == (None, "", texts[4], "")
    assert rows[0].row == "y" and passages.drop_repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_passages_without_spaces_and_short_notices_are_cut(spark):
    line, sentence = "昨夜河水漫过了古老的石桥。", "村里没有人料到收获前会下这么大的雨。"
    thai = "แม่น้ำสูงขึ้นเหนือสะพานหินเก่า"
    texts = [f"{line}{sentence}\n{thai}\nall rights reserved.\nyes, so\n--------------------\n",
             f"新的开头在这里写着别的话。{sentence}结尾也不同。\n{thai}\nAll rights reserved.\nyes, so\n--------------------\n"]
    first, second = passages.drop_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert first.text == texts[0]
    assert second.text == "新的开头在这里写着别的话。结尾也不同。\nyes, so\n--------------------\n"


@pytest.mark.parametrize("text", [
    # Made-up contact details, good and bad.
    "mail a.b@c.example.org, x_y@d.ef_g%h@i.jk.l or no@host; 1.2.3.4.5.6.7.8 999.1.1.1 007.0.0.1",
    "card 4111 1111-1111 1111 and 4111 1111 1111 1112, call +1 (555) 010-9999. or +12 or 0" * 3,
    "1" * 5000 + " " + "1-" * 3000 + "a" * 40_000 + "@" + "b." * 3000 + "c", "", None])
def test_fixed_patterns_match_a_plain_search(spark, text):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    checks = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    expected = []
    for k, (kind, pattern, valid) in enumerate(checks):
        # A plain search from every letter of a very long run would take minutes.
        short = (text or "").replace("a" * 40_000, "a" * 40)
        shift = len(text or "") - len(short)
        expected += [(m.start() + shift * (m.start() > 11_001), k, m.end() + shift * (m.end() > 11_001), kind)
                     for m in re.finditer(pattern, short) if valid(m[0])]
    found = personal_data.find_personal_data(table(spark, [text]), ["doc_id"])
    spans = found.select(personal_data.span_list(F.filter("spans", lambda s: s.kind < 4)).alias("s")).first().s
    assert spans == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(expected))


def test_personal_data_is_masked(spark):
    # Invented address and key.
    texts = ["Write to ann@mail.example.com today", "password=7602ad27cf5550de1c ok", None, "nothing here"]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, texts)).collect()}
    assert masked == {0: "Write to [EMAIL] today", 1: "password=[SECRET] ok", 2: None, 3: "nothing here"}


def test_a_value_counts_once(spark):
    # Invented key.
    found = personal_data.find_personal_data(table(spark, ["password=7602ad27cf5550de1c ok"]), ["doc_id"]).first()
    assert [(s.start, personal_data.KINDS[s.kind], s.end) for s in found.spans] == [(9, "secret", 27)]


def test_proposed_forms_are_masked(spark):
    # Invented numbers, account and password.
    texts = ["phone 030 1234567 today", "ssn 123-45-6789 on file", "iban DE89 3704 0044 0532 0130 00 please",
             "password: hunter2! ok", "from 1990-1995 and on 2024-01-10 it rained", "call (555) 010-9999 now"]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table(spark, texts)).collect()}
    assert masked == {0: "phone [NUMBER] today", 1: "ssn [NUMBER] on file", 2: "iban [IBAN] please",
                      3: "password: [PASSWORD] ok", 4: texts[4], 5: "call [NUMBER] now"}


def test_quality_and_language_on_held_out_texts(spark):
    draw = np.random.default_rng(3)
    vocabulary = {"en": "the river and stone with night under from house", "de": "der fluss und das haus unter nacht mit zwischen",
                  "fr": "le fleuve et la maison sous nuit avec pierre", "es": "el puente y la casa bajo noche con piedra"}
    rows, labels = [], []
    for i in range(400):
        lang = list(vocabulary)[i % 4]
        good = i % 5 != 0
        words = draw.choice(vocabulary[lang].split(), 60).tolist()
        rows.append((i, " ".join(words if good else [w.upper() + "###" for w in words]), lang, "a", None, "x", "y"))
        labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    test = docs.where("doc_id >= 300").unionByName(table(spark, ODD, range(1000, 1000 + len(ODD))))
    model = quality.fit(docs.where("doc_id < 300"), known)
    scores = {r.doc_id: r.s for r in test.select("doc_id", quality.quality_score(F.col("text"), model, spark).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(labels[i][1]) for i in range(300, 400)]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001] == 0
    found = test.select("doc_id", language.identify(F.col("text"), language.fit(docs.where("doc_id < 300")), spark).alias("f"))
    langs = {r.doc_id: r.f.lang for r in found.collect()}
    assert np.mean([langs[i] == rows[i][2] for i in range(300, 400)]) > 0.97
    assert langs[1000] == langs[1001] == langs[1002] == "und"
    untaught = quality.fit(docs.limit(0), known)
    assert docs.limit(1).select(quality.quality_score(F.col("text"), untaught, spark)).first()[0] == 1.0
    assert language.fit(docs.limit(0)).predict(language.letter_vector("word")) == ("und", 0.0)


def test_packing_respects_room_and_conflicts(spark):
    draw = np.random.default_rng(5)
    pieces = [(int(n), s, c) for n, s, c in zip(draw.integers(1, 100, 600), ["hot"] * 300 + list(range(300)),
                                                [None] * 100 + [7] * 100 + list(range(400)))]
    places = packing.pack(pieces, 100, 2)
    bins: dict[int, list] = {}
    for piece, (bin_, offset) in zip(pieces, places):
        bins.setdefault(bin_, []).append((offset, *piece))
    for rows in bins.values():
        rows.sort(key=lambda r: r[0])
        assert all(a[0] + a[1] == b[0] for a, b in zip(rows, rows[1:])) and rows[-1][0] + rows[-1][1] <= 100
        assert sum(r[2] == "hot" for r in rows) <= 2 and sum(r[3] == 7 for r in rows) <= 1
    docs = table(spark, ODD).withColumn("cluster", F.xxhash64("text"))
    packed = packing.pack_documents(docs, capacity=1000).collect()
    lengths = {}
    for r in packed:
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.piece_length
    assert lengths == {i: len(t or "") for i, t in enumerate(ODD)}
    assert all((r.sequence_id is None) == (r.piece_length == 0) for r in packed)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    long = " ".join(f"{w}{i}" for i in range(12) for w in PROSE.split())
    texts = [long, long + " end", long.replace("river0 ", "river0  "), "other words entirely here"]
    table(spark, texts, [1, 2, None, None]).write.parquet(str(tmp_path / "documents.parquet"))
    prints = {r.text_key: r.root for r in simhash.near_duplicates(table(spark, texts)).collect()}
    assert len(set(prints.values())) == 2
    packed = queries.packed_sequences(spark, str(tmp_path)).where("piece_length > 100").collect()
    assert len(packed) == len({r.sequence_id for r in packed}) == 3


def test_rule_statistics_and_risk(spark):
    text = " ".join(f"w{i}" for i in range(12)) + "\n" + " ".join(f"w{i}" for i in range(12)) + "\n\n#a\n#a\n"
    assert rules.text_stats(text.encode()) == (26, 56, 2, 2, 24, 4, 0)
    assert rules.text_stats(None) == rules.text_stats(b"") == (0,) * 7
    exact = sum(0.01 ** k * 0.99 ** (500 - k) * c for k, c in ((0, 1), (1, 500), (2, 124750)))
    assert rules.tail_below(2, 500, 0.01) == pytest.approx(exact)
    clean = [" ".join(f"w{i}n{k}" for k in range(30)) for i in range(3000)]
    noisy = [t.replace(" ", "### ") for t in clean[:50]]
    docs = table(spark, clean + noisy + ODD)
    labels = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    kept = {r.doc_id: r.kept for r in rules.apply_rules(docs, labels).collect()}
    assert all(kept[i] for i in range(3000)) and not any(kept[i] for i in range(3000, 3050))
    assert not kept[3050] and rules.apply_rules(docs.limit(0), labels).count() == 0


def test_personal_data_keeps_pace_with_many_numbers_in_one_text(spark):
    # Made-up phone numbers; every proposed one must come back once, in order.
    numbers = [f"555 {i % 900 + 100} {i % 9000 + 1000}" for i in range(3000)]
    found = personal_data.find_personal_data(table(spark, ["Call " + ", ".join(numbers) + " or mail a@b.co"]), ["doc_id"]).first().spans
    assert [s.start for s in found] == sorted(s.start for s in found)
    assert len(found) in (1, 3001)  # the classifier judges all numbers alike


def test_small_languages_share_cutoffs(spark):
    columns = sorted({c for pair in rules.RATIOS.values() for c in pair})
    langs = ["en"] * 5000 + ["fr"] * 1500 + ["de"] * 1500 + [None] * 100
    rows = spark.createDataFrame([(lang, *[100 if c == "n_words" else 1 for c in columns]) for lang in langs],
                                 "lang string, " + ", ".join(f"{c} long" for c in columns))
    assert set(rules.choose_cutoffs(rows, "lang", 0.02, 0.95)) == {"en", None}
    assert rules.choose_cutoffs(rows.limit(50), "lang", 0.02, 0.95) == {}


def test_number_forms_are_not_letters():
    assert not language.letter_vector("½² ① 12").any() and language.letter_vector("½ a").any()
