"""Warehouse dimensions: members, attributes, calendar and clock, type 2 history.

Member dimensions only ever gain rows: a batch inserts the members it has
not seen before, with keys after the largest issued one, and never updates
an existing row. Each member dimension has an unknown row (key -1) that
fact rows point to when their member cannot be resolved.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile import schemas as S
from lastmile.functions.timecols import date_key, whole_months_between
from lastmile.operators.keys import assign_keys
from lastmile.operators.kpis import KPI_WIDE_SQL

UNKNOWN_KEY = -1
UNKNOWN_DATE = dt.date(1900, 1, 1)


def _null_row(spark: SparkSession, schema, **values) -> DataFrame:
    row = tuple(values.get(f.name) for f in schema.fields)
    return spark.createDataFrame([row], schema)


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ------------------------------------------------------------------ customers

def unknown_customer(spark: SparkSession) -> DataFrame:
    return _null_row(spark, S.DIM_CUSTOMER, customer_key=UNKNOWN_KEY, customer_id=UNKNOWN_KEY)


def merge_customers(existing: DataFrame | None, batch: DataFrame, run_date: dt.date,
                    key_offset: int = 0) -> DataFrame:
    """New customer rows for names not yet in ``existing`` (exact match).

    Each new name takes the smallest destination city (binary order) among
    its rows in the batch. Returns only the rows to append.
    """
    names = batch.groupBy("customer_name").agg(F.min("destination_city").alias("city"))
    if existing is not None:
        names = names.join(existing.select("customer_name").where(F.col("customer_name").isNotNull()),
                           "customer_name", "left_anti")
    keyed = assign_keys(names, ["customer_name"], "customer_key", key_offset)
    return _conform(keyed.select(
        "customer_key", F.lit(None).alias("customer_id"), "customer_name",
        F.lit("Individual").alias("customer_type"), "city",
        F.lit(run_date).alias("first_delivery_date"), F.lit(1).alias("total_deliveries"),
        F.lit("Regular").alias("customer_category")), S.DIM_CUSTOMER)


# ------------------------------------------------------------------- vehicles

def unknown_vehicle(spark: SparkSession) -> DataFrame:
    return _null_row(spark, S.DIM_VEHICLE, vehicle_key=UNKNOWN_KEY, vehicle_id=UNKNOWN_KEY,
                     is_current=True)


def merge_vehicles(existing: DataFrame | None, batch: DataFrame, run_date: dt.date,
                   key_offset: int = 0) -> DataFrame:
    """New vehicle rows for vehicle ids without a current row; existing rows never change."""
    attrs = ["license_plate", "vehicle_type", "capacity_kg", "fuel_type"]
    members = batch.groupBy("vehicle_id").agg(*[F.first(c).alias(c) for c in attrs])
    if existing is not None:
        current = existing.where(F.col("is_current") & (F.col("vehicle_id") != UNKNOWN_KEY))
        members = members.join(current.select("vehicle_id"), "vehicle_id", "left_anti")
    keyed = assign_keys(members, ["vehicle_id"], "vehicle_key", key_offset)
    return _conform(keyed.select(
        "vehicle_key", "vehicle_id", *attrs,
        F.lit(None).alias("acquisition_date"), F.lit(None).alias("age_months"),
        F.lit("active").alias("status"), F.lit(None).alias("last_maintenance_date"),
        F.lit(run_date).alias("valid_from"), F.lit(None).alias("valid_to"),
        F.lit(True).alias("is_current")), S.DIM_VEHICLE)


def vehicle_attributes(vehicles: DataFrame, maintenance: DataFrame, run_date: dt.date) -> DataFrame:
    """Per vehicle: acquisition date, whole months of age and last service by ``run_date``."""
    last = (maintenance.where(F.col("vehicle_id").isNotNull()
                              & (F.col("maintenance_date") <= F.lit(run_date)))
            .groupBy("vehicle_id").agg(F.max("maintenance_date").alias("last_maintenance_date")))
    return (vehicles.select("vehicle_id", "acquisition_date")
            .join(last, "vehicle_id", "left")
            .select("vehicle_id", "acquisition_date",
                    whole_months_between(F.col("acquisition_date"), F.lit(run_date)).alias("age_months"),
                    "last_maintenance_date"))


# -------------------------------------------------------------------- drivers

PERFORMANCE_BANDS = ((0.9, "Alto"), (0.75, "Medio"))


def unknown_driver(spark: SparkSession) -> DataFrame:
    return _null_row(spark, S.DIM_DRIVER, driver_key=UNKNOWN_KEY, driver_id=UNKNOWN_KEY,
                     is_current=True)


def performance_band(on_time: Column, delivered: Column, bands=PERFORMANCE_BANDS,
                     lowest: str = "Bajo") -> Column:
    """Band of the on-time share ``on_time / delivered``, compared exactly; NULL without deliveries.

    A threshold p/q is tested as ``on_time * q >= p * delivered`` in whole
    numbers, so no rounding of the share can move a driver across a band.
    """
    expr = None
    for threshold, label in bands:
        p, q = Decimal(str(threshold)).as_integer_ratio()
        cond = on_time.cast("long") * F.lit(q) >= delivered.cast("long") * F.lit(p)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(delivered > 0, expr.otherwise(F.lit(lowest)))


def driver_dimension(drivers: DataFrame, kpis: DataFrame, run_date: dt.date,
                     existing: DataFrame | None = None, key_offset: int = 0,
                     bands=PERFORMANCE_BANDS) -> DataFrame:
    """Driver rows with experience months and a band from on-time share of delivered rows."""
    perf = (kpis.where(F.col("delivered_datetime").isNotNull()).groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("_nd"), F.count_if(F.col("is_on_time")).alias("_nt")))
    members = drivers
    if existing is not None:
        current = existing.where(F.col("is_current") & (F.col("driver_id") != UNKNOWN_KEY))
        members = members.join(current.select("driver_id"), "driver_id", "left_anti")
    rows = members.join(perf, "driver_id", "left")
    keyed = assign_keys(rows, ["driver_id"], "driver_key", key_offset)
    return _conform(keyed.select(
        "driver_key", "driver_id", "employee_code",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "license_number", "license_expiry", "phone", "hire_date",
        whole_months_between(F.col("hire_date"), F.lit(run_date)).alias("experience_months"),
        "status", performance_band(F.col("_nt"), F.col("_nd"), bands).alias("performance_category"),
        F.lit(run_date).alias("valid_from"), F.lit(None).alias("valid_to"),
        F.lit(True).alias("is_current")), S.DIM_DRIVER)


# --------------------------------------------------------------------- routes

def unknown_route(spark: SparkSession) -> DataFrame:
    return _null_row(spark, S.DIM_ROUTE, route_key=UNKNOWN_KEY, route_id=UNKNOWN_KEY)


def route_dimension(routes: DataFrame, existing: DataFrame | None = None, key_offset: int = 0,
                    easy_below: float = 300, medium_below: float = 700) -> DataFrame:
    """Route rows with a difficulty band by distance and an urban or intercity type."""
    members = routes
    if existing is not None:
        members = members.join(existing.select("route_id"), "route_id", "left_anti")
    km = F.col("distance_km")
    difficulty = (F.when(km < easy_below, F.lit("Fácil")).when(km < medium_below, F.lit("Medio"))
                  .when(km.isNotNull(), F.lit("Difícil")))
    kind = F.when(F.col("origin_city") == F.col("destination_city"), F.lit("Urbana")) \
        .otherwise(F.lit("Interurbana"))
    keyed = assign_keys(members, ["route_id"], "route_key", key_offset)
    return _conform(keyed.select(
        "route_key", "route_id", "route_code", "origin_city", "destination_city", "distance_km",
        "estimated_duration_hours", "toll_cost", difficulty.alias("difficulty_level"),
        kind.alias("route_type")), S.DIM_ROUTE)


# ----------------------------------------------------------------- date, time

def unknown_date(spark: SparkSession) -> DataFrame:
    return _null_row(spark, S.DIM_DATE, date_key=0, full_date=UNKNOWN_DATE)


def calendar_rows(days: DataFrame, fiscal_start_month: int = 1,
                  holidays: DataFrame | None = None) -> DataFrame:
    """Calendar attributes of a one-column frame of dates named ``full_date``."""
    d = F.col("full_date")
    iso_dow = ((F.dayofweek(d) + 5) % 7) + 1
    shifted = (F.month(d) - fiscal_start_month + 12) % 12
    fiscal_year = F.year(d) + F.when((F.lit(fiscal_start_month) > 1)
                                     & (F.month(d) >= fiscal_start_month), 1).otherwise(0)
    out = days.select(
        date_key(d).alias("date_key"), d.alias("full_date"), iso_dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"), F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"), F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_num"), F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"), F.year(d).alias("year"),
        (iso_dow >= 6).alias("is_weekend"),
        ((shifted / 3).cast("int") + 1).alias("fiscal_quarter"), fiscal_year.alias("fiscal_year"))
    if holidays is not None:
        h = holidays.select(F.col("holiday_date").alias("full_date"), "holiday_name")
        out = out.join(F.broadcast(h), "full_date", "left")
    else:
        out = out.withColumn("holiday_name", F.lit(None).cast("string"))
    out = out.withColumn("is_holiday", F.col("holiday_name").isNotNull())
    return _conform(out, S.DIM_DATE)


def date_dimension(spark: SparkSession, deliveries: DataFrame, fiscal_start_month: int = 1,
                   holidays: DataFrame | None = None, with_unknown: bool = True) -> DataFrame:
    """One row per day from the earliest to the latest scheduled date, plus the unknown day.

    The span is one aggregate; its days are generated by ``sequence`` and
    are as many as calendar days in the span, whatever the data volume.
    """
    span = deliveries.agg(F.min(F.to_date("scheduled_datetime")).alias("lo"),
                          F.max(F.to_date("scheduled_datetime")).alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    out = calendar_rows(days, fiscal_start_month, holidays)
    return out.unionByName(unknown_date(spark)) if with_unknown else out


def time_dimension(spark: SparkSession) -> DataFrame:
    """86,400 rows, one per second of the day, keyed ``HHmmss``."""
    s = spark.range(86400).select(F.col("id").cast("int").alias("sod"))
    h, m, sec = (F.col("sod") / 3600).cast("int"), ((F.col("sod") % 3600) / 60).cast("int"), F.col("sod") % 60
    h12 = F.when(h % 12 == 0, 12).otherwise(h % 12)
    am_pm = F.when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))
    return _conform(s.select(
        (h * 10000 + m * 100 + sec).alias("time_key"), h.alias("hour"), m.alias("minute"),
        sec.alias("second"),
        F.when(h <= 5, "Madrugada").when(h <= 11, "Mañana").when(h <= 17, "Tarde")
        .otherwise("Noche").alias("time_of_day"),
        F.format_string("%02d:%02d", h, m).alias("hour_24"),
        F.format_string("%02d:%02d %s", h12, m, am_pm).alias("hour_12"),
        am_pm.alias("am_pm"), ((h >= 8) & (h <= 18)).alias("is_business_hour"),
        F.when((h >= 6) & (h <= 13), "Turno 1").when((h >= 14) & (h <= 21), "Turno 2")
        .otherwise("Turno 3").alias("shift")), S.DIM_TIME)


# ------------------------------------------------------------ type 2 history

VEHICLE_TRACKED = ["license_plate", "vehicle_type", "capacity_kg", "fuel_type", "acquisition_date",
                   "status"]


def initial_versions(snapshot: DataFrame, id_col: str, key_col: str, tracked: list[str],
                     valid_from: dt.date, key_offset: int = 0) -> DataFrame:
    """First open version of every member of a snapshot."""
    keyed = assign_keys(snapshot.select(id_col, *tracked), [id_col], key_col, key_offset)
    return keyed.select(id_col, F.lit(valid_from).alias("valid_from"), key_col, *tracked,
                        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))


def version_dimension(history: DataFrame, snapshot: DataFrame, id_col: str, key_col: str,
                      tracked: list[str], run_date: dt.date, key_offset: int) -> DataFrame:
    """Apply a snapshot as type 2 history and return the full new dimension snapshot.

    A member whose tracked columns changed (NULL equal to NULL) has its open
    row closed at ``run_date`` and a new open row from ``run_date``; new
    members get a first row; unchanged and absent members are left as they
    are. Validity is ``[valid_from, valid_to)``.
    """
    current = history.where(F.col("is_current"))
    closed_rows = history.where(~F.col("is_current"))
    snap = snapshot.select(id_col, *[F.col(c).alias(f"_new_{c}") for c in tracked],
                           F.lit(1).alias("_in_snap"))
    joined = current.join(snap, id_col, "full_outer")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    in_snap = F.col("_in_snap").isNotNull()
    is_old = F.col(key_col).isNotNull()
    changed = is_old & in_snap & ~same
    new_member = ~is_old & in_snap

    kept = joined.where(is_old & ~changed).select(id_col, "valid_from", key_col, *tracked,
                                                  "valid_to", "is_current")
    closed = joined.where(changed).select(id_col, "valid_from", key_col, *tracked,
                                          F.lit(run_date).alias("valid_to"),
                                          F.lit(False).alias("is_current"))
    opened = joined.where(changed | new_member).select(
        id_col, *[F.col(f"_new_{c}").alias(c) for c in tracked])
    opened = assign_keys(opened, [id_col], key_col, key_offset).select(
        id_col, F.lit(run_date).alias("valid_from"), key_col, *tracked,
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    return closed_rows.unionByName(kept).unionByName(closed).unionByName(opened)


# Reference SQL (DuckDB dialect) over tables registered under their own
# names. Surrogate keys are issued in an open order, so a comparison leaves
# the key column out.
ROUTE_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY route_id) AS route_key, route_id, route_code, origin_city,
       destination_city, distance_km, estimated_duration_hours, toll_cost,
       CASE WHEN distance_km < 300 THEN 'Fácil' WHEN distance_km < 700 THEN 'Medio'
            WHEN distance_km IS NOT NULL THEN 'Difícil' END AS difficulty_level,
       CASE WHEN origin_city = destination_city THEN 'Urbana' ELSE 'Interurbana' END AS route_type
FROM routes
UNION ALL
SELECT -1, -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
"""

DATE_DIMENSION_SQL = """
WITH span AS (
  SELECT CAST(min(scheduled_datetime) AS DATE) AS lo, CAST(max(scheduled_datetime) AS DATE) AS hi
  FROM deliveries
),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(month(d) AS INTEGER) AS month_num,
       monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend, false AS is_holiday,
       CAST(NULL AS VARCHAR) AS holiday_name, CAST(quarter(d) AS INTEGER) AS fiscal_quarter,
       CAST(year(d) AS INTEGER) AS fiscal_year
FROM days
UNION ALL
SELECT 0, DATE '1900-01-01', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL
"""

VEHICLE_SERVICE_ATTRIBUTES_SQL = """
WITH last AS (
  SELECT vehicle_id, max(maintenance_date) AS last_maintenance_date FROM maintenance
  WHERE vehicle_id IS NOT NULL AND maintenance_date <= DATE '2026-01-01' GROUP BY vehicle_id
)
SELECT v.vehicle_id, v.acquisition_date,
       CAST(12 * (2026 - year(v.acquisition_date)) + (1 - month(v.acquisition_date))
            - CASE WHEN 1 < day(v.acquisition_date) THEN 1 ELSE 0 END AS INTEGER) AS age_months,
       l.last_maintenance_date
FROM vehicles v LEFT JOIN last l ON v.vehicle_id = l.vehicle_id
"""

DRIVER_DIMENSION_SQL = "WITH " + KPI_WIDE_SQL + """,
perf AS (
  SELECT driver_id, count(*) AS nd, count(*) FILTER (WHERE is_on_time) AS nt
  FROM kept WHERE delivered_datetime IS NOT NULL GROUP BY driver_id
)
SELECT row_number() OVER (ORDER BY dr.driver_id) AS driver_key, dr.driver_id, dr.employee_code,
       dr.first_name || ' ' || dr.last_name AS full_name, dr.license_number, dr.license_expiry, dr.phone,
       dr.hire_date,
       CAST(12 * (2026 - year(dr.hire_date)) + (1 - month(dr.hire_date))
            - CASE WHEN 1 < day(dr.hire_date) THEN 1 ELSE 0 END AS INTEGER) AS experience_months,
       dr.status,
       CASE WHEN p.nd IS NULL OR p.nd = 0 THEN NULL
            WHEN 10 * p.nt >= 9 * p.nd THEN 'Alto'
            WHEN 4 * p.nt >= 3 * p.nd THEN 'Medio' ELSE 'Bajo' END AS performance_category,
       DATE '2026-01-01' AS valid_from, CAST(NULL AS DATE) AS valid_to, true AS is_current
FROM drivers dr LEFT JOIN perf p ON dr.driver_id = p.driver_id
UNION ALL
SELECT -1, -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true
"""
