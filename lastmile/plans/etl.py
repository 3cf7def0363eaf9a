"""Batch ETL: extract, KPIs, dimensions, facts and the batch summary.

One run loads one batch. The KPI rows are staged once (a written table, so
later stages read files instead of recomputing the joins) and feed the
dimension merges and the fact load. The run writes, in order: the member
dimensions, the date and time dimensions, the batch's fact partition and
finally its summary row, which marks the batch complete. A rerun keeps every
key and load time that the batch has issued, numbers new members after the
largest key of any batch, and loads no delivery that another batch holds. Any
stage error fails the run.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.operators import dimensions as dims
from lastmile.operators import facts as fx
from lastmile.operators.extract import distinct_deliveries, extract_trip_counts, with_trip_attributes
from lastmile.operators.keys import max_key
from lastmile.operators.kpis import KPI_WIDE_SQL, delivery_kpis
from lastmile.plans.warehouse import SUMMARY, Warehouse

METRICS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("records_extracted", T.LongType()),
    T.StructField("records_transformed", T.LongType()),
    T.StructField("records_loaded", T.LongType()),
    T.StructField("errors", T.IntegerType()),
])


# So many customers are sent to every task; only the deliveries of others are moved to look their customer up.
BUSY_CUSTOMERS = 200_000


@dataclass
class BatchResult:
    batch_id: int
    records_loaded: int


# Columns of the KPI rows that the dimension merges and the fact load read.
STAGED_COLUMNS = [
    "delivery_id", "trip_id", "tracking_number", "customer_name", "package_weight_kg",
    "scheduled_datetime", "delivered_datetime", "delivery_status", "recipient_signature",
    "fuel_consumed_liters", "vehicle_id", "license_plate", "vehicle_type", "capacity_kg",
    "fuel_type", "driver_id", "route_id", "destination_city", "distance_km",
    "deliveries_in_trip", "delivery_time_minutes", "delay_minutes", "is_on_time",
    "trip_duration_hours", "deliveries_per_hour", "fuel_efficiency_km_per_liter",
    "cost_per_delivery", "revenue_per_delivery", "date_key", "scheduled_time_key",
]


def stage_kpis(wh: Warehouse, kpis: DataFrame, batch_id: int, extra: list[str] | None = None) -> DataFrame:
    """Write a batch's KPI rows (the columns later stages read) to staging; read them back.

    The staged files cut the lineage: later stages and retries read them
    instead of recomputing the five-table join.
    """
    path = f"{wh.root}/_staging/etl_batch_id={batch_id}"
    kpis.select(*STAGED_COLUMNS, *(extra or [])).write.mode("overwrite").parquet(path, compression="zstd")
    return wh.spark.read.parquet(path)


def batch_extract(wh: Warehouse, batch_id: int, deliveries: DataFrame, trips: DataFrame, vehicles: DataFrame,
                  drivers: DataFrame, routes: DataFrame) -> DataFrame:
    """The delivery extract for a load, which moves whole rows only to their trips.

    Few deliveries come more than once. Their ids are found and written first,
    so that only their rows are gathered to leave one of each.
    """
    path = f"{wh.root}/_repeated_ids/etl_batch_id={batch_id}"
    rows = deliveries.where(F.col("trip_id").isNotNull())
    (rows.groupBy(F.col("delivery_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
     .where((F.col("_n") > 1) | F.col("_id").isNull()).select("_id").write.mode("overwrite").parquet(path))
    repeated = wh.spark.read.parquet(path)
    known = F.col("delivery_id").eqNullSafe(F.col("_id"))
    once = rows.join(repeated, known, "left_anti").unionByName(distinct_deliveries(rows.join(repeated, known, "left_semi")))
    return with_trip_attributes(once, trips, vehicles, drivers, routes)


def not_yet_loaded(wh: Warehouse, deliveries: DataFrame, batch_id: int) -> DataFrame:
    """Deliveries that no other complete batch holds."""
    if wh.is_empty("fact_ids"):
        return deliveries
    others = wh.read("fact_ids").where(F.col("etl_batch_id") != batch_id)
    return without_held_ids(deliveries, others.groupBy("id_range").agg(F.bitmap_or_agg("ids").alias("ids")))


def load_dimensions(spark: SparkSession, wh: Warehouse, kpis: DataFrame, drivers: DataFrame,
                    routes: DataFrame, deliveries: DataFrame | None, batch_id: int,
                    run_date: dt.date, performance_bands=dims.PERFORMANCE_BANDS) -> None:
    """Append this batch's new members to every dimension (dimensions first).

    The six dimension writes are independent, so they run as concurrent
    Spark jobs; the first failure is raised and fails the run.
    """
    def issued(existing):
        """Members that an earlier run of this batch has added."""
        return existing.where(F.col("etl_batch_id") == batch_id).drop("etl_batch_id")

    def merge(table, key, build, unknown):
        first = wh.is_empty(table)
        existing = None if first else wh.read(table)
        new_rows = build(existing, 0 if first else max_key(existing, key))
        if first:
            new_rows = new_rows.unionByName(unknown(spark))
        else:
            new_rows = new_rows.drop("etl_batch_id").unionByName(issued(existing))
        wh.write_batch(table, new_rows, batch_id)

    def dates():
        no_dates = wh.is_empty("dim_date")
        span_source = deliveries if deliveries is not None else kpis
        new_dates = dims.date_dimension(spark, span_source, with_unknown=no_dates)
        if not no_dates:
            existing = wh.read("dim_date")
            new_dates = (new_dates.join(existing.select("date_key"), "date_key", "left_anti")
                         .unionByName(issued(existing)))
        wh.write_batch("dim_date", new_dates, batch_id)

    def clock():
        if not wh.has_time_dimension():
            wh.write_time_dimension(dims.time_dimension(spark))

    steps = [
        lambda: merge("dim_customer", "customer_key",
                      lambda ex, off: dims.merge_customers(ex, kpis, run_date, off),
                      dims.unknown_customer),
        lambda: merge("dim_vehicle", "vehicle_key",
                      lambda ex, off: dims.merge_vehicles(ex, kpis, run_date, off),
                      dims.unknown_vehicle),
        lambda: merge("dim_driver", "driver_key",
                      lambda ex, off: dims.driver_dimension(drivers, kpis, run_date, ex, off,
                                                            performance_bands),
                      dims.unknown_driver),
        lambda: merge("dim_route", "route_key",
                      lambda ex, off: dims.route_dimension(routes, ex, off), dims.unknown_route),
        dates,
        clock,
    ]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def held_ids(facts: DataFrame) -> DataFrame:
    """The delivery ids of a batch as bit sets, one for each range of ids, with the range's largest fact key."""
    return facts.groupBy(F.bitmap_bucket_number("delivery_id").alias("id_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("delivery_id")).alias("ids"), F.max("delivery_key").alias("last_key"))


def without_held_ids(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Rows whose ``delivery_id`` is in none of the bit sets."""
    sets = held.select(F.col("id_range").alias("_range"), F.col("ids").alias("_ids"))
    place = F.bitmap_bit_position("delivery_id")
    byte = F.conv(F.hex(F.substring("_ids", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    bit = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2
    return (rows.join(sets, F.bitmap_bucket_number("delivery_id") == F.col("_range"), "left")
            .where(F.coalesce(bit == 0, F.lit(True))).select(*rows.columns))


def number_staged_rows(rows: DataFrame, key_name: str, offset: int) -> DataFrame:
    """Add dense keys from ``offset + 1`` in the order of the staged files, without moving any rows.

    ``rows`` are some of the rows of written files, with ``_file`` and their
    place in it, ``_row``. Which places are taken is kept in bit sets, one bit a
    row, and sent to every task; a row's key is the number of bits up to its own.
    """
    sets = rows.groupBy("_file", F.bitmap_bucket_number(F.col("_row") + 1).alias("_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("_row") + 1)).alias("_taken"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sets.select("_file", "_range", "_taken", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    bit = F.bitmap_bit_position(F.col("_row") + 1)
    whole = F.floor(bit / 8).cast("int")
    last = F.conv(F.hex(F.substring("_taken", whole + 1, F.lit(1))), 16, 10).cast("long")
    upto = F.bitmap_count(F.substring("_taken", F.lit(1), whole)) + F.bit_count(last % F.pow(F.lit(2), bit % 8 + 1).cast("long"))
    return (rows.withColumn("_range", F.bitmap_bucket_number(F.col("_row") + 1)).join(F.broadcast(starts), ["_file", "_range"])
            .withColumn(key_name, (F.lit(offset) + F.col("_start") + upto).cast("long"))
            .drop("_file", "_row", "_range", "_taken", "_start"))


def busy_customers(wh: Warehouse, kpis: DataFrame, customers: DataFrame, batch_id: int) -> DataFrame | None:
    """Dimension rows of the customers with the most deliveries in a batch, about ``BUSY_CUSTOMERS`` at most.

    None when there are no more customers than that. The counts and the rows
    are written, so that every step sees the same ones.
    """
    total = customers.count()
    if total <= BUSY_CUSTOMERS:
        return None
    path = f"{wh.root}/_busy_customers/etl_batch_id={batch_id}"
    (kpis.where(F.col("customer_name").isNotNull()).groupBy("customer_name").agg(F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").parquet(path + "/counts", compression="zstd"))
    counts = wh.spark.read.parquet(path + "/counts")
    others = counts.agg(F.percentile_approx("n", 1 - BUSY_CUSTOMERS / total)).first()[0]
    busy = counts.where(F.col("n") > F.lit(others)).select("customer_name")
    customers.join(F.broadcast(busy), "customer_name", "left_semi").write.mode("overwrite").parquet(path + "/members")
    return wh.spark.read.parquet(path + "/members")


def load_facts(wh: Warehouse, kpis: DataFrame, batch_id: int, load_ts: dt.datetime) -> int:
    """Write the batch's facts; deliveries held by any other complete batch are skipped.

    Deliveries that an earlier run of this batch has loaded keep their key and
    load time. Which ids are held is known from the bit sets beside each batch,
    so the facts of other batches aren't read.
    """
    own, offset = None, 0
    new = kpis.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    if not wh.is_empty("fact_ids"):
        held = (wh.read("fact_ids").groupBy("id_range")
                .agg(F.bitmap_or_agg("ids").alias("ids"), F.max("last_key").alias("last_key")))
        offset = max_key(held, "last_key")
        if wh.attempt(batch_id) > 1:
            own = (wh.read("fact_deliveries").where(F.col("etl_batch_id") == batch_id)
                   .select("delivery_id", "delivery_key", F.col("etl_timestamp").alias("loaded_at")))
        new = without_held_ids(new, held)
    # Keys are issued on the staged rows, before the dimension lookups, so the
    # two passes that numbering needs read staged files rather than joins.
    keyed = number_staged_rows(new, "delivery_key", offset)
    members = [wh.read_for_batch(table, batch_id) for table in ("dim_vehicle", "dim_driver", "dim_route")]
    customers = wh.read_for_batch("dim_customer", batch_id)

    def facts_of(rows: DataFrame, customers: DataFrame) -> DataFrame:
        return fx.fact_rows(fx.resolve_keys(fx.stored_measures(rows), *members, customers), batch_id, load_ts)

    busy, rest = busy_customers(wh, kpis, customers, batch_id), keyed
    if busy is not None:
        names = F.broadcast(busy.select("customer_name"))
        rest = keyed.join(names, "customer_name", "left_anti")
    if own is not None:
        rest = rest.unionByName(kpis.join(own, "delivery_id"), allowMissingColumns=True)
    facts = facts_of(rest, customers)
    if busy is not None:
        facts = facts.unionByName(facts_of(keyed.join(names, "customer_name", "left_semi"), F.broadcast(busy)))
    wh.write_batch("fact_deliveries", facts, batch_id)
    wh.write_batch("fact_ids", held_ids(wh.read_attempt("fact_deliveries", batch_id)), batch_id)
    # Counted from the written files, which stays exact when tasks are retried.
    return wh.read_attempt("fact_deliveries", batch_id).count()


def write_summary(wh: Warehouse, batch_id: int, report_date: dt.date) -> None:
    """Write the batch summary row last; its presence marks the attempt complete."""
    facts = wh.read_attempt("fact_deliveries", batch_id)
    wh.write_batch(SUMMARY, fx.batch_summary(facts, batch_id, report_date), batch_id)


def load_batch(spark: SparkSession, wh: Warehouse, kpis: DataFrame, drivers: DataFrame,
               routes: DataFrame, batch_id: int, run_date: dt.date,
               load_ts: dt.datetime | None = None, deliveries: DataFrame | None = None,
               performance_bands=dims.PERFORMANCE_BANDS) -> BatchResult:
    """Load staged KPI rows of one batch: dimensions, facts, then the summary."""
    load_ts = load_ts or dt.datetime.now().replace(microsecond=0)
    load_dimensions(spark, wh, kpis, drivers, routes, deliveries, batch_id, run_date,
                    performance_bands)
    loaded = load_facts(wh, kpis, batch_id, load_ts)
    write_summary(wh, batch_id, run_date)
    return BatchResult(batch_id, loaded)


def run_etl(spark: SparkSession, sources: dict[str, DataFrame], warehouse_root: str,
            batch_id: int, run_date: dt.date, load_ts: dt.datetime | None = None,
            performance_bands=dims.PERFORMANCE_BANDS) -> DataFrame:
    """Run one whole batch and return its metrics row.

    ``sources`` maps deliveries, trips, vehicles, drivers and routes to
    DataFrames read with their declared schemas. The reported counts are
    taken from the written staging and fact files.
    """
    wh = Warehouse(spark, warehouse_root)
    inputs = (sources["deliveries"], sources["trips"], sources["vehicles"], sources["drivers"],
              sources["routes"])
    flagged = delivery_kpis(batch_extract(wh, batch_id, *inputs), extract_trip_counts(*inputs), flag_weight=True)
    # Every extract row is staged with its weight flag, so both counts come
    # from written files and stay exact when tasks or stages are retried.
    staged_all = stage_kpis(wh, flagged, batch_id, extra=["weight_ok"])
    n_extracted = staged_all.count()
    staged = staged_all.where(F.col("weight_ok")).drop("weight_ok")
    n_transformed = staged.count()
    result = load_batch(spark, wh, staged, sources["drivers"], sources["routes"], batch_id,
                        run_date, load_ts, sources["deliveries"], performance_bands)
    return spark.createDataFrame(
        [(batch_id, n_extracted, n_transformed, result.records_loaded, 0)], METRICS_SCHEMA)


# Reference SQL (DuckDB dialect): the metrics row of batch 1 in an empty warehouse.
ETL_BATCH_LOAD_SQL = "WITH " + KPI_WIDE_SQL + """
SELECT CAST(1 AS BIGINT) AS batch_id, (SELECT count(*) FROM kw) AS records_extracted,
       (SELECT count(*) FROM kept) AS records_transformed, (SELECT count(*) FROM kept) AS records_loaded,
       CAST(0 AS INTEGER) AS errors
"""
