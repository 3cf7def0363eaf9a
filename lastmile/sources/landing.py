"""Raw handheld scan landing: keep the raw JSON, parse typed scans, quarantine the rest.

Raw text is kept with its load time (and as a ``VARIANT`` for schema-on-read
queries). A record is a scan only if its text is a valid JSON object; other
records go to quarantine with their ``load_id``. Fields are read with
``try_variant_get`` so a missing or ill-typed field becomes NULL instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCAN_COLUMNS = ["load_id", "load_timestamp", "delivery_id", "tracking_number", "event", "event_ts",
                "package_weight_kg", "signature", "device_id", "raw_data"]

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Accepted event-time texts: 'YYYY-MM-DD HH:MM:SS', or 'YYYY-MM-DDTHH:MM:SS' with an optional 'Z'.
EVENT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}(:[0-5]\d){2}|T\d{2}(:[0-5]\d){2}Z?)\z"
EVENT_TS_PARTS = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})"
NUMBER_PATTERN = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?\s*$"


def land_raw(rows: DataFrame) -> DataFrame:
    """(load_id, raw_data, load_timestamp) plus the parsed ``VARIANT`` (NULL when invalid).

    An object may repeat a field name, of which the last value counts. The
    session's setting for this is turned on.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return rows.select("load_id", "raw_data", "load_timestamp",
                       F.try_parse_json("raw_data").alias("raw_variant"))


def is_json_object(raw: Column, parsed: Column) -> Column:
    """True for one whole JSON object.

    The parser stops after the first value, so the text must also be valid as
    the only item of a list and as the value of a field.
    """
    item = F.try_parse_json(F.concat(F.lit("["), raw, F.lit("]")))
    value = F.try_parse_json(F.concat(F.lit('{"r":'), raw, F.lit("}")))
    return parsed.isNotNull() & raw.rlike(r"^\s*\{") & item.isNotNull() & value.isNotNull()


def _field(v: Column, name: str, dtype: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", dtype)


def _kind(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def parse_event_ts(text: Column) -> Column:
    """Event time from the two accepted layouts; anything else is NULL (no zone shift)."""
    parts = [F.regexp_extract(text, EVENT_TS_PARTS, i).cast("int") for i in range(1, 7)]
    return F.when(text.rlike(EVENT_TS_PATTERN), F.try_make_timestamp_ntz(*parts))


def parse_weight(text: Column) -> Column:
    """A JSON number or numeric text as decimal(10,2), rounded half away from zero."""
    return F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("decimal(10,2)"))


def parse_scans(landed: DataFrame) -> DataFrame:
    """Typed scan rows plus ``is_valid`` (a JSON object) for every landed record."""
    v = F.col("raw_variant")
    delivery_id = F.when(_kind(v, "delivery_id").isin(*INTEGER_KINDS),
                         _field(v, "delivery_id", "bigint"))
    signature = F.when(_kind(v, "signature") == "BOOLEAN", _field(v, "signature", "boolean"))
    valid = is_json_object(F.col("raw_data"), v)
    return landed.select(
        "load_id", "load_timestamp",
        F.when(valid, delivery_id).alias("delivery_id"),
        F.when(valid, _field(v, "tracking_number", "string")).alias("tracking_number"),
        F.when(valid, _field(v, "event", "string")).alias("event"),
        F.when(valid, parse_event_ts(_field(v, "event_ts", "string"))).alias("event_ts"),
        F.when(valid, parse_weight(_field(v, "package_weight_kg", "string"))).alias("package_weight_kg"),
        F.when(valid, signature).alias("signature"),
        F.when(valid, _field(v, "device.id", "string")).alias("device_id"),
        "raw_data", valid.alias("is_valid"))


def split_landing(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scan rows of valid JSON objects, quarantined records)."""
    parsed = parse_scans(land_raw(rows))
    scans = parsed.where(F.col("is_valid")).select(*SCAN_COLUMNS)
    quarantine = parsed.where(~F.col("is_valid")).select("load_id", "load_timestamp", "raw_data")
    return scans, quarantine
