"""Warehouse layout on plain Parquet folders.

Every table is a folder partitioned by ``etl_batch_id`` and ``attempt``. Each
run of a batch writes a new attempt, dimensions first, facts next and the
summary row last. Readers see, for each batch, the latest attempt that has a
summary row: a half-written attempt is never read, and what a rerun replaces
stays readable until the rerun is complete. Facts that change later are not
rewritten: the changed rows are kept beside the batches, and readers take the
newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile import schemas as S
from lastmile.plans.changes import ChangeLog, with_changes
from lastmile.session import path_exists, remove_folder

TABLE_SCHEMAS = {
    "dim_customer": S.DIM_CUSTOMER,
    "dim_vehicle": S.DIM_VEHICLE,
    "dim_driver": S.DIM_DRIVER,
    "dim_route": S.DIM_ROUTE,
    "dim_date": S.DIM_DATE,
    "fact_deliveries": S.FACT_DELIVERIES,
    "fact_ids": S.FACT_IDS,
    "daily_performance_summary": S.DAILY_PERFORMANCE_SUMMARY,
}

SUMMARY = "daily_performance_summary"


class Warehouse:
    """A folder of batch-partitioned tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._attempts: dict[int, int] = {}
        stored = T.StructType([*S.FACT_DELIVERIES.fields, T.StructField("attempt", T.LongType())])
        self.fact_changes = ChangeLog(spark, self.path("fact_changes"), stored)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def _schema(self, table: str) -> T.StructType:
        if table == "dim_time":
            return S.DIM_TIME
        base = TABLE_SCHEMAS[table]
        if "etl_batch_id" in base.fieldNames():
            return base
        return T.StructType(list(base.fields) + [T.StructField("etl_batch_id", T.LongType())])

    def _stored(self, table: str) -> DataFrame:
        """All stored rows with their ``attempt``, complete or not."""
        schema = T.StructType(list(self._schema(table).fields) + [T.StructField("attempt", T.LongType())])
        if "etl_batch_id" not in schema.fieldNames():
            schema = schema.add("etl_batch_id", T.LongType())
        if not self._exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def completed_attempts(self) -> DataFrame:
        """The attempt that counts for each complete batch."""
        return (self._stored(SUMMARY).groupBy(F.col("batch_id").alias("etl_batch_id"))
                .agg(F.max("attempt").alias("attempt")))

    def last_batch_id(self) -> int:
        """Largest complete batch id, 0 for an empty warehouse (one scalar)."""
        value = self._stored(SUMMARY).agg(F.max("batch_id")).first()[0]
        return int(value) if value is not None else 0

    def last_number(self) -> int:
        """The largest number given to a complete batch or set of fact changes."""
        return max([self.last_batch_id(), *self.fact_changes.numbers()])

    def read(self, table: str, as_of: int | None = None) -> DataFrame:
        """Rows of complete batches, optionally as they stood after batch ``as_of``.

        The batch filter prunes partitions.
        """
        def complete(df: DataFrame) -> DataFrame:
            if as_of is not None:
                df = df.where(F.col("etl_batch_id") <= as_of)
            return df.join(self.completed_attempts(), ["etl_batch_id", "attempt"], "left_semi")

        columns = self._schema(table).fieldNames()
        df = complete(self._stored(table)).select(*[c for c in columns if table != SUMMARY or c != "etl_batch_id"])
        if table == "fact_deliveries":
            changes = self.fact_changes.rows(until=as_of)
            # A change made to an earlier attempt of a batch is void once the batch has run again.
            df = with_changes(df, complete(changes) if changes is not None else None, "delivery_id")
        return df

    def change_facts(self, facts: DataFrame) -> int | None:
        """Keep changed rows of loaded facts; return the number under which they are stored, None without any."""
        number = self.last_number() + 1
        path = self.fact_changes.write(number, facts.join(self.completed_attempts(), "etl_batch_id"))
        if self.spark.read.schema(self.fact_changes.schema).parquet(path).isEmpty():
            remove_folder(self.spark, path)
            return None
        return number

    def is_empty(self, table: str) -> bool:
        """No rows of complete batches; no job when the table was never written."""
        if not self._exists(table) or not self._exists(SUMMARY):
            return True
        return self.read(table).limit(1).count() == 0

    def attempt(self, batch_id: int) -> int:
        """The attempt that this run of the batch writes: one above the last complete one.

        Files of a stopped attempt with the same number are overwritten.
        """
        if batch_id not in self._attempts:
            last = self._stored(SUMMARY).where(F.col("batch_id") == batch_id).agg(F.max("attempt")).first()[0]
            self._attempts[batch_id] = int(last or 0) + 1
        return self._attempts[batch_id]

    def read_attempt(self, table: str, batch_id: int) -> DataFrame:
        """What this run of the batch has written so far."""
        own = (F.col("etl_batch_id") == batch_id) & (F.col("attempt") == self.attempt(batch_id))
        return self._stored(table).where(own).select(*self._schema(table).fieldNames())

    def read_for_batch(self, table: str, batch_id: int) -> DataFrame:
        """The rows a batch sees while it loads: those of other complete batches and its own new ones."""
        others = self.read(table).where(F.col("etl_batch_id") != batch_id)
        return others.unionByName(self.read_attempt(table, batch_id))

    def write_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as this run's rows of ``table``; the summary ends the attempt."""
        out = df.drop("etl_batch_id", "attempt")
        target = f"{self.path(table)}/etl_batch_id={batch_id}/attempt={self.attempt(batch_id)}"
        if table == SUMMARY:
            out = out.coalesce(1)
        out.write.mode("overwrite").parquet(target, compression="zstd")
        if table == SUMMARY:
            del self._attempts[batch_id]

    def has_time_dimension(self) -> bool:
        return path_exists(self.spark, self.path("dim_time") + "/_SUCCESS")

    def write_time_dimension(self, df: DataFrame) -> None:
        df.coalesce(1).write.mode("overwrite").parquet(self.path("dim_time"))

    def read_time_dimension(self) -> DataFrame:
        return self.spark.read.schema(S.DIM_TIME).parquet(self.path("dim_time"))
