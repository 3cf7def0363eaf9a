"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns the documents it leaves,
with the same columns; the last one returns the pieces of text by sequence.
``root`` is the folder of Parquet tables that also holds ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm import packing, passages, personal_data, quality, simhash
from lastmile.llm.tables import keyed_rows, read_table, staged


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that resemble those labelled as bad."""
    model = quality.fit(docs, read_table(spark, root, "labels"))
    rows = docs.select(F.struct("*").alias("row"), quality.quality_score(F.col("text"), model, spark).alias("score"))
    return rows.where("score >= 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines and sentences that earlier documents hold."""
    return _measured(passages.drop_repeated_passages(docs).select(*docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return _measured(personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Fill training sequences; one row for each piece of a document, with its text."""
    packed = packing.pack_documents(docs.withColumn("cluster", packing.same_words(F.col("text"))))
    rows = keyed_rows(docs).dropDuplicates(["doc_id", "text_key"]).toDF("row", "_doc", "_key")
    joined = packed.join(rows, packed.doc_id.eqNullSafe(F.col("_doc")) & (packed.text_key == F.col("_key")))
    return joined.select("sequence_id", "sequence_offset", "doc_id", "piece_start",
                         F.substring("row.text", F.col("piece_start") + 1, F.col("piece_length")).alias("text"))


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each one reads what the last has written."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name)
    return docs
