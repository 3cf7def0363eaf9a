"""Helpers shared by the corpus operators: table reads, staging and row identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.session import run_folder

#: Columns of a document table; corpus stages keep them.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

BROADCAST_GROUPS = 10_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later jobs read the written rows, so a lost executor costs no
    recomputation, and the file sizes let Spark pick join strategies.
    """
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A number telling apart the texts of rows that share an id (0 for a null text)."""
    return F.when(text.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(text))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, text_key)``: whole rows in one struct, so no column of theirs can clash."""
    return docs.select(F.struct("*").alias("row"), "doc_id", text_key(F.col("text")).alias("text_key"))


def in_holdout(doc_id: Column, folds: int = 3, fold: int = 1) -> Column:
    """True for rows whose id hashes into the held-out fold (null ids: false)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def hashed_sample(rows: DataFrame, group: str, key: Column, per_group: int) -> DataFrame:
    """About ``per_group`` rows of each value of ``group``, chosen by a hash of ``key``.

    Every group's share is derived from its size, so small groups come whole.
    The sample is for fitting models, whose size must not follow the data.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    # With few groups the rows stay where they are; a shuffle would gather each group's texts in one task.
    if sizes.count() <= BROADCAST_GROUPS:
        sizes = F.broadcast(sizes)
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return (rows.join(sizes, group)
            .where(draw < F.lit(float(per_group)) / F.col("_size"))
            .drop("_size"))
