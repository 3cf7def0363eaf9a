"""Late-delivery alerts: one alert per delivery made over 30 minutes after schedule.

Repeats are removed by streaming deduplication on ``delivery_id`` after the
lateness filter, so the state store holds only alerted ids (sharded across
state partitions). The file sink and its checkpoint make the output
exactly-once across restarts: a repeat that arrives after its first copy
was alerted finds the id in state and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lastmile.functions.numeric import r2
from lastmile.functions.timecols import minutes_between
from lastmile.streaming.sinks import file_stream

ALERT_THRESHOLD_MINUTES = 30.0


def late_deliveries(deliveries: DataFrame, threshold: float = ALERT_THRESHOLD_MINUTES) -> DataFrame:
    """Deliveries whose two-place delay in minutes is above ``threshold`` (batch or stream)."""
    delay = r2(minutes_between(F.col("scheduled_datetime"), F.col("delivered_datetime")))
    return (deliveries.where(F.col("scheduled_datetime").isNotNull()
                             & F.col("delivered_datetime").isNotNull())
            .select("delivery_id", "trip_id", "scheduled_datetime", "delivered_datetime",
                    delay.alias("delay_minutes"))
            .where(F.col("delay_minutes") > F.lit(threshold)))


def run_alerts(spark: SparkSession, delivery_folder: str, delivery_schema: T.StructType,
               sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
               file_glob: str | None = None) -> None:
    """Alert on every delivery file that has arrived in ``delivery_folder``, then stop."""
    stream = file_stream(spark, delivery_folder, delivery_schema, max_files_per_trigger, file_glob)
    alerts = late_deliveries(stream).dropDuplicates(["delivery_id"])
    query = (alerts.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("delivery_id", "trip_id", "scheduled_datetime",
                                           "delivered_datetime", "delay_minutes")


# Reference SQL (DuckDB dialect): the final alert set over the whole table.
LATE_DELIVERY_ALERTS_SQL = """
WITH d AS (
  SELECT DISTINCT delivery_id, trip_id, scheduled_datetime, delivered_datetime,
         round_even(date_diff('microsecond', scheduled_datetime, delivered_datetime)
                    / 1000000.0 / 60.0 * 100, 0) / 100 AS delay_minutes
  FROM deliveries WHERE scheduled_datetime IS NOT NULL AND delivered_datetime IS NOT NULL
)
SELECT * FROM d WHERE delay_minutes > 30
"""
