"""Language identification in two steps: the family, then the language within it.

Texts are vectors of hashed character pairs and triples over letters. One
linear support vector machine for each family against the rest picks the
family; machines for each pair of its languages then vote. Related languages
are thereby told apart by features that differ between just those two.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lastmile.llm.grams import code_points, gram_counts
from lastmile.llm.tables import hashed_sample

#: Families of common languages; others form a family of their own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
PAIR_TERMS = 512
TRIPLE_TERMS = 1536
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letter_vector(text: str | None) -> np.ndarray:
    """Unit vector of a whole text's letter sequences; all zero without letters."""
    if not text or not any(map(str.isalpha, text)):
        return np.zeros(PAIR_TERMS + TRIPLE_TERMS, np.float32)
    points = code_points(f" {NOT_LETTERS.sub(' ', text.lower()).strip()} ")
    counts = np.sqrt(np.concatenate((gram_counts(points, 2, PAIR_TERMS), gram_counts(points, 3, TRIPLE_TERMS))))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def linear_svm(rows: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 12) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent.

    The last weight belongs to a constant feature. Both classes get the same
    total cost, so a rare language is not outvoted.
    """
    x = np.hstack((rows, np.ones((len(rows), 1), rows.dtype))).astype(np.float64)
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, max(1, positive.sum()), max(1, (~positive).sum()))
    ridge = share / (cost * len(rows))
    norms = (x * x).sum(axis=1) + ridge
    alpha, weights, draw = np.zeros(len(x)), np.zeros(x.shape[1]), np.random.default_rng(11)
    for _ in range(passes):
        for i in draw.permutation(len(x)):
            step = max(alpha[i] - (y[i] * (weights @ x[i]) - 1 + ridge[i] * alpha[i]) / norms[i], 0) - alpha[i]
            if step:
                alpha[i] += step
                weights += step * y[i] * x[i]
    return weights


@dataclass
class LanguageModel:
    """Family machines and, within each family, one machine for each pair of languages."""

    families: dict[str, list[str]] = field(default_factory=dict)
    by_family: dict[str, np.ndarray] = field(default_factory=dict)
    by_pair: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, vector: np.ndarray) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; ``und`` and 0 without letters."""
        if not self.families or not vector.any():
            return "und", 0.0
        x = np.append(vector, 1.0)
        margins = {name: float(weights @ x) for name, weights in self.by_family.items()}
        family = max(margins, key=margins.get) if margins else next(iter(self.families))
        sure = 1 / (1 + np.exp(-4 * margins[family])) if margins else 1.0
        languages = self.families[family]
        support = {name: [0, 0.0] for name in languages}
        for a, b in combinations(languages, 2):
            margin = float(self.by_pair[a, b] @ x)
            for name, value in ((a, margin), (b, -margin)):
                support[name][0] += value > 0
                support[name][1] += value
        best = max(languages, key=lambda name: support[name])
        if len(languages) > 1:
            sure *= 1 / (1 + np.exp(-4 * support[best][1] / (len(languages) - 1)))
        return best, float(sure)


@F.arrow_udf(BinaryType())
def _letter_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([letter_vector(t.as_py()).tobytes() for t in texts], pa.binary())


def fit(docs: DataFrame, per_language: int = 600, families: dict[str, list[str]] | None = None) -> LanguageModel:
    """Learn from about ``per_language`` documents of each ``lang`` value.

    Rows whose text or ``lang`` is null, or whose text has no letters, teach nothing.
    """
    family_of = {lang: name for name, langs in (families or FAMILIES).items() for lang in langs}
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").count().count()
    rows = (hashed_sample(known, "lang", F.struct("doc_id", F.length("text")), per_language)
            .select("lang", _letter_bytes(F.col("text")).alias("terms")).limit(4 * per_language * sizes).collect())
    rows = [r for r in rows if any(r.terms)]
    if not rows:
        return LanguageModel()
    vectors = np.stack([np.frombuffer(r.terms, np.float32) for r in rows])
    langs = np.array([r.lang for r in rows])
    model = LanguageModel()
    for lang in sorted(set(langs.tolist())):
        model.families.setdefault(family_of.get(lang, "other"), []).append(lang)
    home = np.array([family_of.get(lang, "other") for lang in langs.tolist()])
    if len(model.families) > 1:
        model.by_family = {name: linear_svm(vectors, home == name) for name in model.families}
    for members in model.families.values():
        for a, b in combinations(members, 2):
            both = (langs == a) | (langs == b)
            model.by_pair[a, b] = linear_svm(vectors[both], langs[both] == a)
    return model


def identify(text: Column, model: LanguageModel, spark) -> Column:
    """Struct column ``(lang, score)``; texts that are null or have no letters give ``und``."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def compute(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(letter_vector(t.as_py())) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            ["lang", "score"])

    return compute(text)
