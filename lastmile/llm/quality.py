"""Text quality by a vote among the nearest labelled documents.

A text becomes a vector of term counts: hashed character triples, triples of
character classes (which tell prose from symbol noise, tables and shouting),
and immediately repeated words. A singular value decomposition of a labelled
sample gives the latent-semantic space. The sample's vectors, whose number is
a parameter and does not follow the data, are broadcast; every document is
compared with all of them in blocks of exact cosine products, and the nearest
ones vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lastmile.llm.grams import code_points, gram_counts
from lastmile.llm.tables import hashed_sample

LETTER_TERMS = 1024
CLASS_TERMS = 1024
TERMS = LETTER_TERMS + CLASS_TERMS + 1
ROWS_AT_ONCE = 512


def _classes() -> np.ndarray:
    """Class of each code point below 128: letters and digits by kind, others their own."""
    table = np.arange(128, dtype=np.uint32)
    table[ord("a"):ord("z") + 1] = ord("a")
    table[ord("A"):ord("Z") + 1] = ord("A")
    table[ord("0"):ord("9") + 1] = ord("0")
    return table


CLASSES = _classes()


def term_vector(text: str | None) -> np.ndarray:
    """Damped term counts of a whole text; all zero for a null or empty one."""
    text = text or ""
    classes = np.minimum(code_points(text), 127)
    classes = np.where(classes == 127, np.uint32(ord("a")), CLASSES[classes])
    words = text.split()
    repeats = sum(map(str.__eq__, words, words[1:]))
    return np.log1p(np.concatenate((
        gram_counts(code_points(text.lower()), 3, LETTER_TERMS),
        gram_counts(classes, 3, CLASS_TERMS),
        [repeats * 8]))).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class NeighbourModel:
    """Term weights, latent axes and the labelled vectors in latent space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, terms: np.ndarray) -> np.ndarray:
        return _unit(_unit(terms * self.weights) @ self.axes)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest labelled vectors."""
        if not len(self.labels):
            return np.where(terms.any(axis=1), 1.0, 0.0)
        cosines = self.latent(terms) @ self.vectors.T
        count = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(np.float64) ** 8
        total = weight.sum(axis=1)
        share = (weight * self.labels[near]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.clip(np.where(terms.any(axis=1), share, 0.0), 0.0, 1.0)


@F.arrow_udf(BinaryType())
def _term_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([term_vector(t.as_py()).tobytes() for t in texts], pa.binary())


def latent_axes(rows: np.ndarray, size: int) -> np.ndarray:
    """Leading right singular vectors, by subspace iteration from a fixed start."""
    size = min(size, *rows.shape)
    basis = np.random.default_rng(7).normal(size=(rows.shape[1], size)).astype(rows.dtype)
    for _ in range(6):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return basis


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1500, dimensions: int = 96,
        neighbours: int = 15) -> NeighbourModel:
    """Learn from about ``per_label`` documents of each label.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in
    either, or with another value, are ignored. Without any labelled document
    the model accepts all texts but empty ones.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    # The sample is bounded by the parameter, so sending it to every task is safe.
    sample = F.broadcast(hashed_sample(known, "quality", F.col("doc_id"), per_label))
    rows = (docs.select("doc_id", "text").where("text is not null").join(sample, "doc_id")
            .select("quality", _term_bytes(F.col("text")).alias("terms")).limit(4 * per_label).collect())
    if not rows:
        empty = np.zeros((0, 0), np.float32)
        return NeighbourModel(np.ones(TERMS, np.float32), empty, empty, np.zeros(0), neighbours)
    terms = np.stack([np.frombuffer(r.terms, np.float32) for r in rows])
    weights = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 0.1
    axes = latent_axes(_unit(terms * weights), dimensions)
    model = NeighbourModel(weights, axes, np.zeros(0), np.array([r.quality for r in rows], np.float64), neighbours)
    model.vectors = model.latent(terms)
    return model


def quality_score(text: Column, model: NeighbourModel, spark) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def compute(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for i in range(0, len(texts), ROWS_AT_ONCE):
            block = np.stack([term_vector(t.as_py()) for t in texts[i:i + ROWS_AT_ONCE]])
            parts.append(shared.value.scores(block))
        return pa.array(np.concatenate(parts), pa.float64())

    return compute(text)
