"""Named queries over a folder of fleet tables.

Every function takes ``(spark, root)``, where ``root`` is a folder holding
one Parquet table per name (``vehicles.parquet``, ``trips.parquet``, ...),
and returns a DataFrame. Jobs that write (warehouse loads, sinks, streams)
write under a fresh folder inside the session's shared checkpoint folder
and return what they read back. Parameters that the business fixes (run
date, cutoffs, seeds) are keyword arguments with the usual defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.operators import bookings, corrections, customers, legacy
from lastmile.operators import dimensions as dims
from lastmile.operators import extract as ex
from lastmile.operators import facts as fx
from lastmile.operators import kpis as kp
from lastmile.operators import quality as qa
from lastmile.operators import reports as rp
from lastmile.operators import views as vw
from lastmile.operators import name_matches, usage, validity
from lastmile.operators.keys import first_positions, max_key
from lastmile.plans import restatement
from lastmile.plans.etl import run_etl
from lastmile.plans.warehouse import Warehouse
from lastmile.session import run_folder
from lastmile.streaming.sinks import table_files
from lastmile.sources.tables import read_source

RUN_DATE = dt.date(2026, 1, 1)
RUN_TS = dt.datetime(2026, 1, 1, 0, 0, 0)
LICENCE_CUTOFF = dt.date(2026, 6, 30)
SOURCE_NAMES = ("vehicles", "drivers", "routes", "trips", "deliveries", "maintenance")
EXTRACT_SOURCES = ("deliveries", "trips", "vehicles", "drivers", "routes")


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, root, n) for n in names]


def _table_map(spark: SparkSession, root: str, names=SOURCE_NAMES) -> dict[str, DataFrame]:
    return {n: read_source(spark, root, n) for n in names}


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return ex.delivery_extract(*_tables(spark, root, *EXTRACT_SOURCES))


def _kpis(spark: SparkSession, root: str) -> DataFrame:
    sources = _tables(spark, root, *EXTRACT_SOURCES)
    return kp.delivery_kpis(ex.delivery_extract(*sources), ex.extract_trip_counts(*sources))


# ------------------------------------------------------------ extract and KPIs

def delivery_extract(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery with its trip, vehicle, driver and route attributes."""
    return _extract(spark, root)


def delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-delivery punctuality, duration, rate, fuel, cost, revenue and keys."""
    return _kpis(spark, root).select(*kp.KPI_COLUMNS)


def completed_trip_destinations(spark: SparkSession, root: str) -> DataFrame:
    trips, routes = _tables(spark, root, "trips", "routes")
    return ex.completed_trip_destinations(trips, routes)


# -------------------------------------------------------------- data quality

def orphan_trips(spark: SparkSession, root: str) -> DataFrame:
    return qa.orphan_trips(*_tables(spark, root, "trips", "vehicles"))


def orphan_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return qa.orphan_deliveries(*_tables(spark, root, "deliveries", "trips"))


def reversed_trips(spark: SparkSession, root: str) -> DataFrame:
    return qa.reversed_trips(*_tables(spark, root, "trips"))


def overweight_trips(spark: SparkSession, root: str) -> DataFrame:
    return qa.overweight_trips(*_tables(spark, root, "trips", "vehicles"))


def impossible_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return qa.impossible_deliveries(*_tables(spark, root, "deliveries", "trips"))


def missing_tracking(spark: SparkSession, root: str) -> DataFrame:
    return qa.missing_tracking(*_tables(spark, root, "deliveries"))


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.validation_report(*_tables(spark, root, "trips", "vehicles", "deliveries"))


def source_table_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.table_counts(_table_map(spark, root))


def dataset_summary(spark: SparkSession, root: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """One summary row, also saved as a JSON document, read back from that document."""
    summary = qa.dataset_summary(_table_map(spark, root), run_ts)
    out = run_folder(spark, "dataset_summary") + "/summary"
    qa.save_summary(summary, out)
    return spark.read.schema(qa.SUMMARY_SCHEMA).json(out)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    return qa.constraint_audit(_table_map(spark, root))


def table_statistics(spark: SparkSession, root: str) -> DataFrame:
    return qa.table_statistics(_table_map(spark, root))


def delivery_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and quarantined deliveries, written to their sinks and read back."""
    checked = qa.delivery_quarantine(*_tables(spark, root, "deliveries", "trips"))
    out = run_folder(spark, "delivery_quarantine")
    checked.write.mode("overwrite").parquet(out + "/checked")
    both = spark.read.parquet(out + "/checked")
    both.where(F.col("accepted")).drop("accepted", "reason").write.mode("overwrite") \
        .parquet(out + "/clean")
    both.where(~F.col("accepted")).drop("accepted").write.mode("overwrite") \
        .parquet(out + "/quarantine")
    clean = spark.read.parquet(out + "/clean").select(
        "delivery_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    rejected = spark.read.parquet(out + "/quarantine").select(
        "delivery_id", F.lit(False).alias("accepted"), "reason")
    return clean.unionByName(rejected)


# ------------------------------------------------------------------- reports

def vehicle_activity(spark: SparkSession, root: str) -> DataFrame:
    return rp.vehicle_activity(*_tables(spark, root, "vehicles", "trips"))


def deliveries_per_trip_stats(spark: SparkSession, root: str) -> DataFrame:
    return rp.deliveries_per_trip_stats(*_tables(spark, root, "deliveries"))


def distinct_customer_cities(spark: SparkSession, root: str) -> DataFrame:
    return rp.distinct_customer_cities(_kpis(spark, root))


def distinct_vehicle_tuples(spark: SparkSession, root: str) -> DataFrame:
    return rp.distinct_vehicle_tuples(_kpis(spark, root))


def completed_trip_activity(spark: SparkSession, root: str) -> DataFrame:
    return rp.completed_trip_activity(*_tables(spark, root, "trips"))


def deliveries_by_schedule_day(spark: SparkSession, root: str) -> DataFrame:
    return rp.deliveries_by_schedule_day(*_tables(spark, root, "deliveries"))


def deliveries_by_schedule_hour(spark: SparkSession, root: str) -> DataFrame:
    return rp.deliveries_by_schedule_hour(*_tables(spark, root, "deliveries"))


def maintenance_cost(spark: SparkSession, root: str) -> DataFrame:
    return rp.maintenance_cost(*_tables(spark, root, "maintenance"))


def licence_exposure(spark: SparkSession, root: str, cutoff: dt.date = LICENCE_CUTOFF) -> DataFrame:
    return rp.licence_exposure(*_tables(spark, root, "drivers", "trips"), cutoff)


def route_fuel(spark: SparkSession, root: str) -> DataFrame:
    return rp.route_fuel(*_tables(spark, root, "trips", "routes"))


def occupancy_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rp.occupancy_distribution(*_tables(spark, root, "trips", "vehicles"))


def city_pair_distance(spark: SparkSession, root: str) -> DataFrame:
    return rp.city_pair_distance(*_tables(spark, root, "routes", "city_distances"))


def capped_deliveries(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first ``n`` distinct deliveries of known trips, by trip id then delivery id."""
    deliveries, trips = _tables(spark, root, "deliveries", "trips")
    d = ex.distinct_deliveries(deliveries.select("delivery_id", "trip_id")) \
        .join(trips.select("trip_id"), "trip_id", "left_semi")
    return first_positions(d, ["trip_id", "delivery_id"], n).select("delivery_id", "trip_id", "position")


def vehicle_cost_per_km(spark: SparkSession, root: str) -> DataFrame:
    return rp.vehicle_cost_per_km(*_tables(spark, root, "vehicles", "trips", "routes", "maintenance"))


def vehicle_time_in_use(spark: SparkSession, root: str) -> DataFrame:
    return usage.vehicle_time_in_use(*_tables(spark, root, "vehicles", "trips"))


def vehicle_empty_kilometres(spark: SparkSession, root: str) -> DataFrame:
    return usage.vehicle_empty_kilometres(*_tables(spark, root, "vehicles", "trips", "routes", "city_distances"))


def unregistered_customer_matches(spark: SparkSession, root: str) -> DataFrame:
    return name_matches.unregistered_customer_matches(*_tables(spark, root, "customers", "deliveries", "legacy_deliveries"))


def double_booked_trips(spark: SparkSession, root: str) -> DataFrame:
    return bookings.double_booked_trips(read_source(spark, root, "trips"))


def legacy_delivery_import(spark: SparkSession, root: str) -> DataFrame:
    """Old spreadsheet deliveries with typed times and the KPIs that follow from them."""
    return legacy.import_legacy_deliveries(read_source(spark, root, "legacy_deliveries"))


def driver_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return rp.driver_scorecard(_kpis(spark, root))


def route_profitability(spark: SparkSession, root: str) -> DataFrame:
    return rp.route_profitability(_kpis(spark, root))


def vehicle_utilization_monthly(spark: SparkSession, root: str) -> DataFrame:
    return rp.vehicle_utilization_monthly(*_tables(spark, root, "trips", "vehicles", "routes"))


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return rp.customer_activity(*_tables(spark, root, "deliveries"))


def maintenance_due(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return rp.maintenance_due(*_tables(spark, root, "maintenance", "vehicles"), run_date)


def monthly_city_punctuality(spark: SparkSession, root: str) -> DataFrame:
    return rp.monthly_city_punctuality(_kpis(spark, root))


def fuel_outlier_trips(spark: SparkSession, root: str) -> DataFrame:
    return rp.fuel_outlier_trips(*_tables(spark, root, "trips", "routes"))


def trip_weight_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return rp.trip_weight_reconciliation(*_tables(spark, root, "trips", "deliveries"))


def delay_quantiles_by_route(spark: SparkSession, root: str) -> DataFrame:
    return rp.delay_quantiles_by_route(_kpis(spark, root))


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    return rp.approx_daily_customers(*_tables(spark, root, "deliveries"))


# ----------------------------------------------------------------- dimensions

def driver_dimension(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    drivers = read_source(spark, root, "drivers")
    d = dims.driver_dimension(drivers, _kpis(spark, root), run_date)
    return d.unionByName(dims.unknown_driver(spark))


def route_dimension(spark: SparkSession, root: str) -> DataFrame:
    routes = read_source(spark, root, "routes")
    return dims.route_dimension(routes).unionByName(dims.unknown_route(spark))


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dims.date_dimension(spark, read_source(spark, root, "deliveries"))


def vehicle_service_attributes(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return dims.vehicle_attributes(*_tables(spark, root, "vehicles", "maintenance"), run_date)


def driver_history_scd2(spark: SparkSession, root: str, first_date: dt.date = RUN_DATE,
                        second_date: dt.date = dt.date(2026, 2, 1)) -> DataFrame:
    """Type 2 history of drivers over two snapshots: a new status, licence or phone opens a version.

    The other columns of a version are those of the snapshot that opened it.
    """
    out = run_folder(spark, "driver_history_scd2")
    tracked = ["status", "license_number", "license_expiry", "phone"]
    first, second = (d.distinct() for d in _tables(spark, root, "drivers", "drivers_next"))
    dims.initial_versions(first, "driver_id", "driver_key", tracked, first_date).write.parquet(out + "/versions=1")
    history = spark.read.parquet(out + "/versions=1")
    dims.version_dimension(history, second, "driver_id", "driver_key", tracked, second_date,
                           max_key(history, "driver_key")).write.parquet(out + "/versions=2")
    names = [F.col("driver_id"), F.col("employee_code"),
             F.concat("first_name", F.lit(" "), "last_name").alias("full_name"), F.col("hire_date")]
    described = (first.select(F.lit(first_date).alias("valid_from"), *names)
                 .unionByName(second.select(F.lit(second_date).alias("valid_from"), *names)))
    return (spark.read.parquet(out + "/versions=2").join(described, ["driver_id", "valid_from"], "left")
            .select("driver_id", "valid_from", "driver_key", "employee_code", "full_name", "license_number",
                    "license_expiry", "phone", "hire_date", "status", "valid_to", "is_current"))


# ------------------------------------------------------------------ warehouse

def _single_batch_load(spark: SparkSession, root: str, name: str,
                       run_date: dt.date = RUN_DATE) -> tuple[Warehouse, DataFrame]:
    wh_root = run_folder(spark, name) + "/warehouse"
    metrics = run_etl(spark, dict(zip(EXTRACT_SOURCES, _tables(spark, root, *EXTRACT_SOURCES))),
                      wh_root, 1, run_date)
    return Warehouse(spark, wh_root), metrics


def etl_batch_load(spark: SparkSession, root: str, batch_id: int = 1,
                   run_date: dt.date = RUN_DATE) -> DataFrame:
    """Run one whole batch into an empty warehouse and return its metrics row."""
    wh_root = run_folder(spark, "etl_batch_load") + "/warehouse"
    sources = dict(zip(EXTRACT_SOURCES, _tables(spark, root, *EXTRACT_SOURCES)))
    return run_etl(spark, sources, wh_root, batch_id, run_date)


def fact_load(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _single_batch_load(spark, root, "fact_load")
    return wh.read("fact_deliveries")


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _single_batch_load(spark, root, "batch_summary")
    return wh.read("daily_performance_summary")


def daily_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _single_batch_load(spark, root, "daily_delivery_performance")
    return rp.daily_delivery_performance(wh.read("fact_deliveries", as_of=1)
                                         .where(F.col("etl_batch_id") == 1))


def resolve_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _single_batch_load(spark, root, "resolve_dimension_keys")
    resolved = fx.resolve_keys(_kpis(spark, root), wh.read("dim_vehicle"), wh.read("dim_driver"),
                               wh.read("dim_route"), wh.read("dim_customer"))
    return resolved.select("delivery_id", "vehicle_id", "driver_id", "route_id", "customer_name",
                           "vehicle_key", "driver_key", "route_key", "customer_key")


def customer_dimension_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild ``dim_customer`` from the customer register and all deliveries, and read it back."""
    path = run_folder(spark, "customer_dimension_refresh") + "/dim_customer"
    customers.customer_dimension(read_source(spark, root, "customers"), _extract(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def segment_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _single_batch_load(spark, root, "segment_sales_monthly")
    return customers.segment_sales_monthly(wh.read("fact_deliveries"), wh.read("dim_customer"),
                                           read_source(spark, root, "customers"))


def fact_correction_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all facts, write them again with later delivery changes, and show what may have changed."""
    wh, _ = _single_batch_load(spark, root, "fact_correction_load")
    updates, deliveries = _tables(spark, root, "delivery_updates", "deliveries")
    path = run_folder(spark, "fact_correction_load") + "/fact_deliveries"
    corrections.correct_facts(wh.read("fact_deliveries"), updates, deliveries).write.parquet(path)
    return spark.read.parquet(path).select("delivery_id", *corrections.CHANGED, "update_id", "updated_at")


def facts_by_vehicle_version(spark: SparkSession, root: str) -> DataFrame:
    """Write ``dim_vehicle`` with a version for each service, and link every fact to the one valid at departure."""
    wh, _ = _single_batch_load(spark, root, "facts_by_vehicle_version")
    vehicles, maintenance, trips = _tables(spark, root, "vehicles", "maintenance", "trips")
    path = run_folder(spark, "facts_by_vehicle_version") + "/dim_vehicle"
    validity.service_versions(vehicles, maintenance).write.parquet(path)
    return validity.facts_by_vehicle_version(wh.read("fact_deliveries"), trips, spark.read.parquet(path))


def _updates_between(updates: DataFrame, times: list[dt.date]) -> list[DataFrame]:
    """Updates before the first time, those from each time to the next, and all from the last time on."""
    marks = [None, *times, None]
    return [updates.where(F.lit(True) if start is None else F.col("updated_at") >= F.lit(start))
            .where(F.lit(True) if end is None else F.col("updated_at") < F.lit(end)) for start, end in zip(marks, marks[1:])]


def fact_history_retention(spark: SparkSession, root: str, first_load: dt.date = dt.date(2025, 11, 3), loads: int = 11,
                           days_between: int = 7, keep_days: int = 30) -> DataFrame:
    """Correct the facts in weekly loads, give up states older than ``keep_days``, and count facts in the others."""
    wh, _ = _single_batch_load(spark, root, "fact_history_retention")
    updates, deliveries = _tables(spark, root, "delivery_updates", "deliveries")
    table = restatement.corrected_table(spark, run_folder(spark, "fact_history_retention") + "/facts", wh.read("fact_deliveries"))
    dates = [first_load + dt.timedelta(days_between * i) for i in range(loads)]
    restatement.apply_parts(table, 1, _updates_between(updates, dates[:-1]), deliveries)
    since = dates[-1] - dt.timedelta(keep_days)
    # A state was in use until the next load, so the last one before the limit is needed too.
    table.keep_since(max([n for n, day in enumerate(dates, 1) if day <= since], default=1))
    figures = restatement.version_figures(table, table.versions())
    days = spark.createDataFrame(list(enumerate(dates, 1)), "version int, load_date date")
    return days.join(figures, "version", "left").select("load_date", F.col("facts").isNotNull().alias("is_readable"), "facts", "delivered", "late")


def daily_performance_restatement(spark: SparkSession, root: str,
                                  times: tuple[dt.date, ...] = (dt.date(2025, 12, 1), dt.date(2026, 1, 1))) -> DataFrame:
    """Keep the stored daily report up to date while corrections come in parts, cut at ``times``."""
    wh, _ = _single_batch_load(spark, root, "daily_performance_restatement")
    updates, deliveries = _tables(spark, root, "delivery_updates", "deliveries")
    out = run_folder(spark, "daily_performance_restatement")
    table = restatement.corrected_table(spark, out + "/facts", wh.read("fact_deliveries"))
    restatement.add_to_report(table, out + "/report", 0)
    parts = _updates_between(updates, list(times))
    restatement.apply_parts(table, 1, parts, deliveries)
    for number in range(1, len(parts) + 1):
        restatement.add_to_report(table, out + "/report", number)
    return restatement.restated_days(spark.read.parquet(out + "/report"))


def sales_view(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _single_batch_load(spark, root, "sales_view")
    return vw.sales_view(wh.read("fact_deliveries"), wh.read("dim_date"), wh.read("dim_customer"))


def operations_view(spark: SparkSession, root: str) -> DataFrame:
    wh, _ = _single_batch_load(spark, root, "operations_view")
    return vw.operations_view(wh.read("fact_deliveries"), wh.read("dim_date"),
                              wh.read_time_dimension(), wh.read("dim_vehicle"),
                              wh.read("dim_driver"), wh.read("dim_route"), wh.read("dim_customer"))


# ------------------------------------------------------------- landing, scans

def raw_feed_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land raw scans with their load time, then write typed scans apart from records that are not valid JSON."""
    from lastmile.sources import landing as ld
    out = run_folder(spark, "raw_feed_landing")
    # The raw text exactly as received, with its schema-on-read copy.
    ld.land_raw(read_source(spark, root, "delivery_landing")).write.parquet(out + "/landing")
    parsed = ld.parse_scans(spark.read.parquet(out + "/landing"))
    parsed.write.partitionBy("is_valid").parquet(out + "/parsed")
    return spark.read.schema(parsed.schema).parquet(out + "/parsed").where("is_valid").select(*ld.SCAN_COLUMNS)


def latest_delivery_scan(spark: SparkSession, root: str) -> DataFrame:
    """Merge all parsed scans into the stored per-delivery state and read the table."""
    from lastmile.sources import landing as ld
    from lastmile.streaming import scans as sc
    scans, _ = ld.split_landing(read_source(spark, root, "delivery_landing"))
    state = run_folder(spark, "latest_delivery_scan") + "/state"
    sc.update_scan_state(spark, state, scans)
    return sc.latest_scan_table(sc.read_scan_state(spark, state))


def write_clustered_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Write deliveries clustered by status and scheduled month, read them back unchanged."""
    from lastmile.schemas import DELIVERIES
    from lastmile.sources import layout
    out = run_folder(spark, "write_clustered_deliveries") + "/deliveries"
    layout.write_clustered_deliveries(read_source(spark, root, "deliveries"), out)
    return layout.read_clustered_deliveries(spark, out, DELIVERIES.schema)


# ------------------------------------------------------------------ streaming

def incremental_delivery_load(spark: SparkSession, root: str, run_date: dt.date = RUN_DATE,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the deliveries files into an empty warehouse and return the loaded facts."""
    from lastmile.schemas import DELIVERIES
    from lastmile.streaming import incremental as inc
    out = run_folder(spark, "incremental_delivery_load")
    trips, vehicles, drivers, routes, deliveries = _tables(
        spark, root, "trips", "vehicles", "drivers", "routes", "deliveries")
    folder, files = table_files(spark, root, "deliveries")
    inc.incremental_load(spark, folder, DELIVERIES.schema, trips, vehicles,
                         drivers, routes, deliveries, out + "/warehouse", out + "/checkpoint",
                         run_date, max_files_per_trigger, file_glob=files)
    return inc.loaded_facts(spark, out + "/warehouse")


def late_delivery_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the deliveries files through the late-delivery alert job; read the alert sink."""
    from lastmile.schemas import DELIVERIES
    from lastmile.streaming import alerts as al
    out = run_folder(spark, "late_delivery_alerts")
    folder, files = table_files(spark, root, "deliveries")
    al.run_alerts(spark, folder, DELIVERIES.schema, out + "/alerts", out + "/checkpoint", file_glob=files)
    return al.read_alerts(spark, out + "/alerts")


def hourly_scan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing feed into hourly event-window counts; read the final counts."""
    from lastmile.streaming import scans as sc
    out = run_folder(spark, "hourly_scan_counts")
    folder, files = table_files(spark, root, "delivery_landing")
    sc.run_hourly_counts(spark, folder, out + "/changes", out + "/checkpoint", file_glob=files)
    return sc.read_hourly_counts(spark, out + "/changes")


def stream_scan_validation(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing feed against known deliveries; read back both sinks."""
    from lastmile.streaming import scans as sc
    out = run_folder(spark, "stream_scan_validation")
    known = ex.distinct_deliveries(read_source(spark, root, "deliveries")
                                   .select("delivery_id", "tracking_number"))
    known.write.mode("overwrite").parquet(out + "/known")
    folder, files = table_files(spark, root, "delivery_landing")
    sc.run_scan_validation(spark, folder, spark.read.parquet(out + "/known"), out + "/accepted",
                           out + "/quarantine", out + "/checkpoint",
                           file_glob=files)
    return sc.read_scan_status(spark, out + "/accepted", out + "/quarantine")


def delivery_scan_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stream deliveries and scans together, and say for each delivery whether its scan agrees."""
    from lastmile.streaming import reconciliation as rc
    out = run_folder(spark, "delivery_scan_reconciliation")
    rc.run_reconciliation(spark, table_files(spark, root, "deliveries"), table_files(spark, root, "delivery_landing"),
                          out + "/changes", out + "/checkpoint")
    return rc.read_reconciliation(spark, out + "/changes")


# ------------------------------------------------------------------ synthesis

def weighted_assign(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A repeatable vehicle class per vehicle, drawn from the class weights."""
    from lastmile.operators import synthesis as sy
    return sy.vehicle_class_assignment(read_source(spark, root, "vehicles"), seed)


def expand_deliveries(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    from lastmile.operators import synthesis as sy
    return sy.expand_deliveries(read_source(spark, root, "trips"), seed)


def clamp_to_trip(spark: SparkSession, root: str) -> DataFrame:
    from lastmile.operators import synthesis as sy
    return sy.clamp_to_trip(*_tables(spark, root, "deliveries", "trips"))


def allocate_weight(spark: SparkSession, root: str) -> DataFrame:
    from lastmile.operators import synthesis as sy
    return sy.allocate_package_weights(*_tables(spark, root, "deliveries", "trips"))


def schedule_maintenance(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    from lastmile.operators import synthesis as sy
    return sy.schedule_maintenance(*_tables(spark, root, "vehicles", "trips"), seed)


def trip_eta_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn trip durations before the cutoff and predict later trips' arrivals."""
    from lastmile.operators.eta import trip_eta_model as model
    return model(*_tables(spark, root, "trips", "routes", "vehicles"))


# ------------------------------------------------------------------ flagship

def batch_performance(spark: SparkSession, root: str, batch_id: int = 1,
                      report_date: dt.date = RUN_DATE) -> DataFrame:
    """How did this batch of deliveries perform? Count, mean delay, revenue, mean efficiency.

    Extract, KPIs and stored fact types, then the batch summary, in one plan
    with no dimension lookups and no writes.
    """
    kpis = _kpis(spark, root)
    for key in ("vehicle_key", "driver_key", "route_key", "customer_key"):
        kpis = kpis.withColumn(key, F.lit(dims.UNKNOWN_KEY).cast("long"))
    facts = fx.fact_rows(kpis, batch_id, dt.datetime.combine(report_date, dt.time()))
    return fx.batch_summary(facts, batch_id, report_date)


# Reference SQL (DuckDB dialect) of the capped delivery list.
CAPPED_DELIVERIES_SQL = """
WITH d AS (
  SELECT DISTINCT d.delivery_id, d.trip_id FROM deliveries d
  WHERE EXISTS (SELECT 1 FROM trips t WHERE t.trip_id = d.trip_id)
)
SELECT delivery_id, trip_id, CAST(row_number() OVER (ORDER BY trip_id, delivery_id) AS INTEGER) AS position
FROM d ORDER BY trip_id, delivery_id LIMIT 1000
"""
