"""Declared schemas of the source tables and the warehouse tables.

Each source column lists its Spark type, whether it is declared NOT NULL,
its declared maximum text length (``str(n)``) and its declared default,
which applies when a writer omits the column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DEC = T.DecimalType(10, 2)
DEC52 = T.DecimalType(5, 2)
TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: str
    unique: tuple[str, ...] = ()
    references: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


VEHICLES = TableSpec(
    "vehicles",
    (
        Column("vehicle_id", LONG),
        Column("license_plate", STR, True, 20),
        Column("vehicle_type", STR, True, 50),
        Column("capacity_kg", DEC),
        Column("fuel_type", STR, False, 20),
        Column("acquisition_date", DATE),
        Column("status", STR, False, 20, "active"),
    ),
    "vehicle_id",
    unique=("license_plate",),
)

DRIVERS = TableSpec(
    "drivers",
    (
        Column("driver_id", LONG),
        Column("employee_code", STR, True, 20),
        Column("first_name", STR, True, 100),
        Column("last_name", STR, True, 100),
        Column("license_number", STR, True, 50),
        Column("license_expiry", DATE),
        Column("phone", STR, False, 20),
        Column("hire_date", DATE),
        Column("status", STR, False, 20, "active"),
    ),
    "driver_id",
    unique=("employee_code", "license_number"),
)

ROUTES = TableSpec(
    "routes",
    (
        Column("route_id", LONG),
        Column("route_code", STR, True, 20),
        Column("origin_city", STR, True, 100),
        Column("destination_city", STR, True, 100),
        Column("distance_km", DEC),
        Column("estimated_duration_hours", DEC52),
        Column("toll_cost", DEC, False, None, 0),
    ),
    "route_id",
    unique=("route_code",),
)

TRIPS = TableSpec(
    "trips",
    (
        Column("trip_id", LONG),
        Column("vehicle_id", LONG),
        Column("driver_id", LONG),
        Column("route_id", LONG),
        Column("departure_datetime", TS, True),
        Column("arrival_datetime", TS),
        Column("fuel_consumed_liters", DEC),
        Column("total_weight_kg", DEC),
        Column("status", STR, False, 20, "in_progress"),
    ),
    "trip_id",
    references=(
        ("vehicle_id", "vehicles", "vehicle_id"),
        ("driver_id", "drivers", "driver_id"),
        ("route_id", "routes", "route_id"),
    ),
)

DELIVERIES = TableSpec(
    "deliveries",
    (
        Column("delivery_id", LONG),
        Column("trip_id", LONG),
        Column("tracking_number", STR, True, 50),
        Column("customer_name", STR, True, 200),
        Column("delivery_address", STR, True),
        Column("package_weight_kg", DEC),
        Column("scheduled_datetime", TS),
        Column("delivered_datetime", TS),
        Column("delivery_status", STR, False, 20, "pending"),
        Column("recipient_signature", BOOL, False, None, False),
    ),
    "delivery_id",
    unique=("tracking_number",),
    references=(("trip_id", "trips", "trip_id"),),
)

MAINTENANCE = TableSpec(
    "maintenance",
    (
        Column("maintenance_id", LONG),
        Column("vehicle_id", LONG),
        Column("maintenance_date", DATE, True),
        Column("maintenance_type", STR, True, 50),
        Column("description", STR),
        Column("cost", DEC),
        Column("next_maintenance_date", DATE),
        Column("performed_by", STR, False, 200),
    ),
    "maintenance_id",
    references=(("vehicle_id", "vehicles", "vehicle_id"),),
)

DELIVERY_LANDING = TableSpec(
    "delivery_landing",
    (
        Column("load_id", LONG),
        Column("raw_data", STR),
        Column("load_timestamp", TS),
    ),
    "load_id",
)

CITIES = TableSpec(
    "cities",
    (
        Column("city_id", LONG),
        Column("city_name", STR),
        Column("is_hub", BOOL),
        Column("population", LONG),
    ),
    "city_id",
)

CITY_DISTANCES = TableSpec(
    "city_distances",
    (
        Column("origin_city", STR),
        Column("destination_city", STR),
        Column("distance_km", INT),
    ),
    "origin_city",
)

SOURCE_TABLES: tuple[TableSpec, ...] = (VEHICLES, DRIVERS, ROUTES, TRIPS, DELIVERIES, MAINTENANCE)
ALL_TABLES = {t.name: t for t in SOURCE_TABLES + (DELIVERY_LANDING, CITIES, CITY_DISTANCES)}


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DIM_DATE = _struct(
    ("date_key", INT), ("full_date", DATE), ("day_of_week", INT), ("day_name", STR),
    ("day_of_month", INT), ("day_of_year", INT), ("week_of_year", INT), ("month_num", INT),
    ("month_name", STR), ("quarter", INT), ("year", INT), ("is_weekend", BOOL),
    ("is_holiday", BOOL), ("holiday_name", STR), ("fiscal_quarter", INT), ("fiscal_year", INT),
)

DIM_TIME = _struct(
    ("time_key", INT), ("hour", INT), ("minute", INT), ("second", INT), ("time_of_day", STR),
    ("hour_24", STR), ("hour_12", STR), ("am_pm", STR), ("is_business_hour", BOOL), ("shift", STR),
)

DIM_VEHICLE = _struct(
    ("vehicle_key", LONG), ("vehicle_id", LONG), ("license_plate", STR), ("vehicle_type", STR),
    ("capacity_kg", DEC), ("fuel_type", STR), ("acquisition_date", DATE), ("age_months", INT),
    ("status", STR), ("last_maintenance_date", DATE), ("valid_from", DATE), ("valid_to", DATE),
    ("is_current", BOOL),
)

DIM_DRIVER = _struct(
    ("driver_key", LONG), ("driver_id", LONG), ("employee_code", STR), ("full_name", STR),
    ("license_number", STR), ("license_expiry", DATE), ("phone", STR), ("hire_date", DATE),
    ("experience_months", INT), ("status", STR), ("performance_category", STR),
    ("valid_from", DATE), ("valid_to", DATE), ("is_current", BOOL),
)

DIM_ROUTE = _struct(
    ("route_key", LONG), ("route_id", LONG), ("route_code", STR), ("origin_city", STR),
    ("destination_city", STR), ("distance_km", DEC), ("estimated_duration_hours", DEC52),
    ("toll_cost", DEC), ("difficulty_level", STR), ("route_type", STR),
)

DIM_CUSTOMER = _struct(
    ("customer_key", LONG), ("customer_id", LONG), ("customer_name", STR), ("customer_type", STR),
    ("city", STR), ("first_delivery_date", DATE), ("total_deliveries", INT),
    ("customer_category", STR),
)

# Bit sets of the delivery ids that a batch holds, and the largest fact key in each.
FACT_IDS = _struct(("id_range", LONG), ("ids", T.BinaryType()), ("last_key", LONG))

FACT_DELIVERIES = _struct(
    ("delivery_key", LONG), ("date_key", INT), ("scheduled_time_key", INT),
    ("delivered_time_key", INT), ("vehicle_key", LONG), ("driver_key", LONG), ("route_key", LONG),
    ("customer_key", LONG), ("delivery_id", LONG), ("trip_id", LONG), ("tracking_number", STR),
    ("package_weight_kg", DEC), ("distance_km", DEC), ("fuel_consumed_liters", DEC),
    ("delivery_time_minutes", INT), ("delay_minutes", INT), ("deliveries_per_hour", DEC52),
    ("fuel_efficiency_km_per_liter", DEC52), ("cost_per_delivery", DEC),
    ("revenue_per_delivery", DEC), ("is_on_time", BOOL), ("is_damaged", BOOL),
    ("has_signature", BOOL), ("delivery_status", STR), ("etl_batch_id", LONG),
    ("etl_timestamp", TS),
)

DAILY_PERFORMANCE_SUMMARY = _struct(
    ("batch_id", LONG), ("report_date", DATE), ("total_deliveries", LONG),
    ("avg_delay_minutes", DEC), ("total_revenue", T.DecimalType(15, 2)),
    ("fuel_efficiency_avg", DEC),
)

STAGING_DAILY_LOAD = _struct(("raw_data", T.VariantType()), ("load_timestamp", TS))
