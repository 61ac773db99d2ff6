"""Streaming load of arriving export files.

Export records arrive as files in a folder (one Parquet file of
``file_name, line_no, line`` rows per export). A micro-batch takes waiting files
up to a total size; ``foreachBatch`` parses and stages them, each with its own
arrival time, and loads them in one pass with the result of a model load run for
one file after another. The stream's checkpoint records which files were
processed; the loads themselves are anti-joins, so a micro-batch that is
replayed after a crash inserts only what is still missing. The arrival times are
written to a manifest before the load and reused on replay, which links every
inserted ticket to the file that inserted it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.operators.staging import normalized
from ticketyard.plans import loading
from ticketyard.schemas import EXPORT_LINES, STAGING_TEXT_FIELDS
from ticketyard.sources.export_files import parsed_records
from ticketyard.sources.intermediate import stored
from ticketyard.warehouse import Warehouse

MANIFEST_SCHEMA = "file_name string, arrived_at timestamp_ntz"
BATCH_BYTES = 256 << 20


class FileLoader:
    """The micro-batch function of the ingest stream."""

    def __init__(self, wh: Warehouse, clock=None):
        self.wh = wh
        self.clock = clock or dt.datetime.now
        self.manifest = wh.scratch("ingest_manifest")

    def arrivals(self, names: list[str]) -> list[tuple[str, dt.datetime]]:
        """The arrival time of each file: the one written before, or now. Times
        increase from file to file, so each names one load."""
        spark, known, latest = self.wh.spark, {}, None
        if self.wh.has_folder(self.manifest):
            written = spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest)
            latest = written.agg(F.max("arrived_at")).first()[0]
            wanted = spark.createDataFrame([(n,) for n in names], "file_name string")
            known = dict(written.join(F.broadcast(wanted), "file_name").select("file_name", "arrived_at").collect())
        new = []
        for name in names:
            if name not in known:
                t = self.clock().replace(tzinfo=None)
                latest = t if latest is None or t > latest else latest + dt.timedelta(microseconds=1)
                new.append((name, latest))
        if new:
            spark.createDataFrame(new, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest)
        return [*known.items(), *new]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        names = sorted(r[0] for r in batch.select("file_name").distinct().collect())
        if not names:
            return
        arrivals = self.wh.spark.createDataFrame(self.arrivals(names), MANIFEST_SCHEMA)
        parsed = stored(parsed_records(batch).join(F.broadcast(arrivals), "file_name"), "parsed")
        self.wh.append_once("bad_records", parsed.where(F.size("reasons") > 0).select("file_name", "line_no", "line", "reasons"))
        staged = parsed.where(F.size("reasons") == 0).select(*STAGING_TEXT_FIELDS, "row_number", F.col("arrived_at").alias("load_timestamp"))
        loading.load_backlog(self.wh, normalized(staged), arrivals.select(F.col("arrived_at").alias("load_timestamp")))


def start_export_ingest(
    spark: SparkSession, wh: Warehouse, source: str, checkpoint: str, clock=None, available_now: bool = True
):
    """Start the ingest stream over ``source``; returns the StreamingQuery."""
    stream = spark.readStream.schema(EXPORT_LINES).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)
    writer = stream.writeStream.foreachBatch(FileLoader(wh, clock)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def inserted_by_file(wh: Warehouse, first_new_id: int) -> DataFrame:
    """Tickets inserted by the stream (ids from ``first_new_id``) with the
    file whose load inserted them."""
    spark = wh.spark
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(wh.scratch("ingest_manifest"))
    fact = wh.table("fact_support_tickets").where(F.col("id_ticket") >= first_new_id)
    return fact.join(manifest, fact["fecha_creacion"] == manifest["arrived_at"]).select(
        "unique_id", "file_name", "csat_score", "item_price", "order_date_time"
    )
