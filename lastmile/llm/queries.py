"""Named corpus jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder with one Parquet table per name (``documents.parquet``,
``labels.parquet``, ``embeddings.parquet``, ``pages.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.llm import language as languages
from lastmile.llm import archives, packing, passages, pieces, quality, rules, simhash, token_files, vectors
from lastmile.llm import personal_data as personal
from lastmile.session import run_folder
from lastmile.llm.tables import in_holdout, read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, and what was cut."""
    return passages.drop_repeated_passages(read_table(spark, root, "documents"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fold."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = quality.fit(docs, labels.where(~in_holdout(F.col("doc_id"))))
    scored = docs.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"),
                         quality.quality_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = languages.fit(docs.where(~in_holdout(F.col("doc_id"))))
    found = docs.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"),
                        languages.identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    found = personal.find_personal_data(read_table(spark, root, "documents"), ["doc_id"])
    fixed = F.filter("spans", lambda s: s.kind < len(personal.BASE_KINDS))
    counts = [F.size(personal.of_kind(F.col("spans"), name)).cast("long").alias(f"n_{name}")
              for name in personal.BASE_KINDS]
    return found.select("row.doc_id", *counts, F.sha2(personal.span_list(fixed).cast("binary"), 256).alias("base_sha256"),
                        personal.span_list(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequence and offset of every piece of every document.

    Near copies form one duplicate cluster.
    """
    docs = read_table(spark, root, "documents")
    clusters = simhash.near_duplicates(docs).withColumnRenamed("root", "cluster")
    return packing.pack_documents(docs, clusters=clusters)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = rules.apply_rules(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def subword_codes(spark: SparkSession, root: str) -> DataFrame:
    """Subword ids of every document under merge-dropout, and whether they decode to its text."""
    codec = pieces.PieceCodec(pieces.load_model(), dropout=0.1, seed=17)
    coded = read_table(spark, root, "documents").select(
        "doc_id", pieces.encode_pieces(F.col("text"), F.xxhash64("doc_id", "text"), codec, spark).alias("coded"))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").alias("n_ids"), "coded.lossless")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Number of near copies and group of every embedding."""
    return vectors.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every web page, then read the archives back."""
    folder = run_folder(spark, "page_archives")
    written = archives.write_archives(read_table(spark, root, "pages"), folder)
    return archives.read_archives(written, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to searchable files, and read length, place and checksum of each back."""
    folder = run_folder(spark, "stored_tokens")
    files = token_files.write_token_files(read_table(spark, root, "documents"), folder, token_files.load_tokenizer())
    return token_files.read_documents(files, folder)
