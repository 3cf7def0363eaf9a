"""Corrections of facts over time: states that can be read again, and daily figures that follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.functions.numeric import mean_of_sum
from lastmile.operators.corrections import CHANGED, FACT_CORRECTION_SQL, correct_facts
from lastmile.operators.facts import FACT_LOAD_SQL
from lastmile.plans.changes import VersionedTable, with_changes
from lastmile.session import run_folder


def corrected_table(spark, root: str, facts: DataFrame) -> VersionedTable:
    """A table of facts as first loaded (version 0), ready for corrections."""
    schema = T.StructType([*facts.schema.fields, T.StructField("update_id", T.LongType()), T.StructField("updated_at", T.TimestampNTZType())])
    table = VersionedTable(spark, root, "delivery_id", schema)
    table.write_full(0, facts.withColumns({f.name: F.lit(None).cast(f.dataType) for f in schema.fields[-2:]}))
    return table


def apply_updates(table: VersionedTable, number: int, updates: DataFrame, deliveries: DataFrame) -> None:
    """Store the facts that these updates are about, corrected, as version ``number``."""
    apply_parts(table, number, [updates], deliveries)


def apply_parts(table: VersionedTable, number: int, parts: list[DataFrame], deliveries: DataFrame) -> None:
    """Apply updates that come in parts, as versions ``number``, ``number + 1`` and so on.

    The facts and deliveries of all parts are looked up once, so that the whole
    tables are read once, however many parts there are.
    """
    last, out = number - 1, run_folder(table.spark, "corrections")
    ids = reduce(DataFrame.unionByName, [part.select("delivery_id") for part in parts])

    def looked_up(name: str, rows: DataFrame) -> DataFrame:
        rows.join(ids, "delivery_id", "left_semi").write.parquet(f"{out}/{name}", compression="zstd")
        return table.spark.read.parquet(f"{out}/{name}")

    facts = looked_up("facts", table.read(last))
    schedule = looked_up("deliveries", deliveries.select("delivery_id", "scheduled_datetime"))
    for version, part in enumerate(parts, number):
        touched = with_changes(facts, table.log.rows(last, version - 1), table.key).join(part, "delivery_id", "left_semi")
        table.write_changes(version, correct_facts(touched, part, schedule.join(part, "delivery_id", "left_semi")))


def _figures(side: str) -> dict[str, Column]:
    """What a fact adds to its day's figures."""
    def value(name: str) -> Column:
        return F.col(f"{side}.{name}")

    return {"deliveries": F.lit(1), "delivered": F.coalesce(value("delivery_status") == "delivered", F.lit(False)).cast("int"),
            "on_time": F.coalesce(value("is_on_time"), F.lit(False)).cast("int"),
            "delay": F.coalesce(value("delay_minutes"), F.lit(0)), "delays": value("delay_minutes").isNotNull().cast("int")}


def _restated(side: str) -> Column:
    return F.coalesce(~F.struct(*[f"{side}.{c}" for c in CHANGED]).eqNullSafe(F.struct(*[f"first.{c}" for c in CHANGED])), F.lit(False)).cast("int")


def add_to_report(table: VersionedTable, report: str, number: int) -> None:
    """Store what version ``number`` adds to each day's figures, or takes from them.

    Only the facts changed by it are read, as they are now, were before and were
    first. Version 0 gives the first figures.
    """
    if number == 0:
        sums = table.read(0).alias("now").groupBy("date_key").agg(
            F.lit(0).cast("long").alias("restated"), *[F.sum(v).alias(n) for n, v in _figures("now").items()])
    else:
        changed = table.log.rows(number - 1, number)
        now, before, first = (rows.join(changed.select("delivery_id"), "delivery_id", "left_semi").alias(side)
                              for side, rows in (("now", changed), ("before", table.read(number - 1)), ("first", table.read(0))))
        old, new = _figures("before"), _figures("now")
        sums = now.join(before, "delivery_id").join(first, "delivery_id").groupBy(F.col("now.date_key").alias("date_key")).agg(
            F.sum(_restated("now") - _restated("before")).alias("restated"), *[F.sum(new[n] - old[n]).alias(n) for n in new])
    sums.write.mode("overwrite").parquet(f"{report}/version={number}")


def restated_days(stored: DataFrame) -> DataFrame:
    """The daily report from its stored parts: figures as first loaded and as they are now."""
    def total(name: str, first: bool) -> Column:
        return F.sum(F.when(F.col("version") == 0, F.col(name)) if first else F.col(name)).cast("long")

    sides = (("first", True), ("now", False))
    return stored.groupBy("date_key").agg(
        total("deliveries", True).alias("deliveries"), total("restated", False).alias("restated"),
        *[total(n, first).alias(f"{n}_{side}") for n in ("delivered", "on_time") for side, first in sides],
        *[mean_of_sum(total("delay", first), total("delays", first)).alias(f"avg_delay_{side}") for side, first in sides])


def version_figures(table: VersionedTable, versions: list[int]) -> DataFrame:
    """Facts, delivered and late ones in each of the given states."""
    parts = [table.read(n).agg(F.lit(n).alias("version"), F.count(F.lit(1)).alias("facts"),
                               F.count_if(F.col("delivery_status") == "delivered").alias("delivered"),
                               F.count_if(~F.col("is_on_time")).alias("late")) for n in versions]
    figures = parts[0]
    for part in parts[1:]:
        figures = figures.unionByName(part)
    return figures


# Reference SQL (DuckDB dialect) over tables registered under their own names.
DAILY_PERFORMANCE_RESTATEMENT_SQL = """
WITH a AS (""" + FACT_LOAD_SQL + """), b AS (""" + FACT_CORRECTION_SQL + """)
SELECT date_key, count(*) AS deliveries,
       count(*) FILTER ((""" + ", ".join(f"a.{c}" for c in CHANGED) + """) IS DISTINCT FROM (""" + ", ".join(f"b.{c}" for c in CHANGED) + """)) AS restated,
       count(*) FILTER (a.delivery_status = 'delivered') AS delivered_first,
       count(*) FILTER (b.delivery_status = 'delivered') AS delivered_now,
       count(*) FILTER (a.is_on_time) AS on_time_first, count(*) FILTER (b.is_on_time) AS on_time_now,
       CAST(((200 * sum(a.delay_minutes) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2)) AS avg_delay_first,
       CAST(((200 * sum(b.delay_minutes) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2)) AS avg_delay_now
FROM a JOIN b USING (delivery_id) GROUP BY date_key
"""

_WEEK_SQL = """
SELECT DATE '{day}' AS load_date, true AS is_readable, count(*) AS facts,
       count(*) FILTER (delivery_status = 'delivered') AS delivered, count(*) FILTER (NOT is_on_time) AS late
FROM ({facts})
"""

FACT_HISTORY_RETENTION_SQL = """
SELECT CAST(d AS DATE) AS load_date, false AS is_readable, NULL AS facts, NULL AS delivered, NULL AS late
FROM range(DATE '2025-11-03', DATE '2025-12-08', INTERVAL 7 DAY) t(d)
UNION ALL """ + " UNION ALL ".join(_WEEK_SQL.format(day=day, facts=FACT_CORRECTION_SQL.replace(
    "FROM delivery_updates", f"FROM delivery_updates WHERE updated_at < DATE '{until}'")) for day, until in (
        ("2025-12-08", "2025-12-08"), ("2025-12-15", "2025-12-15"), ("2025-12-22", "2025-12-22"), ("2025-12-29", "2025-12-29"),
        ("2026-01-05", "2026-01-05"), ("2026-01-12", "9999-01-01")))
