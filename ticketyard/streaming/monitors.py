"""Running aggregates over streams of staging batches and audit rows.

Both keep every row however late it arrives, so they run without a
watermark in complete mode; their state is one counter per (month,
channel) or (hour, table, operation), bounded by the time span and the
vocabularies, not by the number of rows. Each micro-batch's complete result
is written as the new content of a result table in the warehouse. A micro-batch
takes waiting files up to a total size, so that many small files don't cost a
result each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketyard.functions.parse import parse_day_first_timestamp
from ticketyard.functions.text import empty_as_null
from ticketyard.schemas import AUDIT, STAGING
from ticketyard.warehouse import Warehouse

BATCH_BYTES = 256 << 20


def arrivals_by_month(staging: DataFrame) -> DataFrame:
    """Staged rows per order month (typed as in the ticket load) and
    channel (staged text, empty as NULL); untypeable order times skipped."""
    order_time = parse_day_first_timestamp(empty_as_null("order_date_time"))
    rows = staging.select(
        F.trunc(F.to_date(order_time), "month").alias("order_month"),
        empty_as_null("channel_name").alias("channel_name"),
    ).where(F.col("order_month").isNotNull())
    return rows.groupBy("order_month", "channel_name").agg(F.count(F.lit(1)).cast("long").alias("arrivals"))


def activity_by_hour(audit_rows: DataFrame) -> DataFrame:
    """Audit rows per whole hour, table and operation."""
    w = F.window("fecha_proceso", "1 hour")
    rows = audit_rows.where(F.col("fecha_proceso").isNotNull())
    return rows.groupBy(w.alias("w"), "nombre_tabla", "operacion").agg(
        F.count(F.lit(1)).cast("long").alias("events")
    ).select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "nombre_tabla", "operacion", "events")


def _arriving(spark: SparkSession, schema: StructType, source: str) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)


def _run_complete(agg: DataFrame, wh: Warehouse, table: str, checkpoint: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.replace(table, batch)

    return (
        agg.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_arrivals_monitor(spark: SparkSession, wh: Warehouse, source: str, checkpoint: str):
    return _run_complete(arrivals_by_month(_arriving(spark, STAGING, source)), wh, "ticket_arrivals_by_month", checkpoint)


def start_activity_monitor(spark: SparkSession, wh: Warehouse, source: str, checkpoint: str):
    return _run_complete(activity_by_hour(_arriving(spark, AUDIT, source)), wh, "audit_activity_windows", checkpoint)
