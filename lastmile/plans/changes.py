"""Tables whose rows change: a full copy and small sets of later changes.

Writers add only the rows that changed, under a number that rises. Readers take
the newest row of each key up to the number they ask for, so the table can be
read as it stood after every set of changes. Once nobody needs the oldest
states any more, they are folded into a new full copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.session import complete_folders, remove_folder


class ChangeLog:
    """Numbered sets of changed rows in one folder. A set counts once it is written completely."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def numbers(self) -> list[int]:
        return complete_folders(self.spark, self.root, "change")

    def write(self, number: int, rows: DataFrame) -> str:
        path = f"{self.root}/change={number}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path, compression="zstd")
        return path

    def rows(self, after: int = 0, until: int | None = None) -> DataFrame | None:
        """All rows of the sets numbered above ``after`` and up to ``until``, with their ``change``; None without any."""
        wanted = [n for n in self.numbers() if n > after and (until is None or n <= until)]
        if not wanted:
            return None
        schema = T.StructType([*self.schema.fields, T.StructField("change", T.LongType())])
        return (self.spark.read.schema(schema).option("basePath", self.root)
                .parquet(*[f"{self.root}/change={n}" for n in wanted]))


def with_changes(rows: DataFrame, changes: DataFrame | None, key: str) -> DataFrame:
    """``rows`` with the newest change of each key in place of the row itself.

    Only the changes are grouped, each column by itself, so that columns nobody
    reads are left out. Unchanged rows are not shuffled as long as
    the changes are small enough to be broadcast, which Spark sees by their
    file sizes.
    """
    if changes is None:
        return rows
    newest = changes.groupBy(key).agg(*[F.max_by(c, "change").alias(c) for c in rows.columns if c != key])
    return rows.join(changes.select(key), key, "left_anti").select(*rows.columns).unionByName(newest)


class VersionedTable:
    """A keyed table that can be read as of every change since its oldest full copy."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType) -> None:
        self.spark, self.root, self.key, self.schema = spark, root.rstrip("/"), key, schema
        self.log = ChangeLog(spark, f"{self.root}/changes", schema)
        self._written: set[str] = set()

    def _full_copies(self) -> list[int]:
        return complete_folders(self.spark, self.root, "full")

    def write_full(self, number: int, rows: DataFrame) -> None:
        path = f"{self.root}/full={number}"
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        self._written.add(path)

    def write_changes(self, number: int, rows: DataFrame) -> None:
        self._written.add(self.log.write(number, rows))

    def versions(self) -> list[int]:
        """Numbers of all states that can be read."""
        full = self._full_copies()
        return sorted({*full, *(n for n in self.log.numbers() if n > min(full))}) if full else []

    def read(self, as_of: int | None = None) -> DataFrame:
        full = [n for n in self._full_copies() if as_of is None or n <= as_of]
        if not full:
            raise ValueError(f"{self.root} can't be read as of {as_of}")
        rows = self.spark.read.schema(self.schema).parquet(f"{self.root}/full={full[-1]}")
        return with_changes(rows, self.log.rows(full[-1], as_of), self.key)

    def keep_since(self, number: int) -> list[str]:
        """Give up all states before ``number``, which becomes the oldest full copy.

        Folders that only those states need are removed if this object has
        written them; the paths of others are returned, for their owner to
        remove.
        """
        if number not in self._full_copies():
            self.write_full(number, self.read(number))
        unneeded = [f"{self.root}/full={n}" for n in self._full_copies() if n < number]
        unneeded += [f"{self.log.root}/change={n}" for n in self.log.numbers() if n <= number]
        for folder in self._written.intersection(unneeded):
            remove_folder(self.spark, folder)
        left = sorted(set(unneeded) - self._written)
        self._written.difference_update(unneeded)
        return left
