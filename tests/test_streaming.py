"""Streams over small files that wait together. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import lines_frame, raw_rows
from ticketyard.session import new_run_folder
from ticketyard.streaming.ingest import FileLoader, start_export_ingest
from ticketyard.streaming.monitors import start_arrivals_monitor
from ticketyard.warehouse import Warehouse

START = dt.datetime(2024, 1, 1)


def test_small_waiting_files_share_a_micro_batch(spark):
    run = new_run_folder(spark, "test-arrivals")
    for i in range(3):
        rows = [{"order_date_time": "05-08-2023 10:00", "channel_name": "Email"}, {"order_date_time": f"05-0{i + 1}-2023 10:00", "channel_name": ""}]
        raw_rows(spark, rows, START + dt.timedelta(days=i)).write.parquet(f"{run}/arriving/{i}")
    wh = Warehouse(spark, f"{run}/warehouse")
    query = start_arrivals_monitor(spark, wh, f"{run}/arriving/*", f"{run}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    found = {(r.order_month.month, r.channel_name): r.arrivals for r in wh.table("ticket_arrivals_by_month").collect()}
    assert found == {(8, "Email"): 3, (1, None): 1, (2, None): 1, (3, None): 1}


def record(ticket, tenure):
    return f"{ticket},Email,Returns,Refund,,,,,,,Lima,,,,Agent A,,,{tenure}"


FILES = {
    "a.csv": [record("T1", "0" * 51), record("T2", "0" * 51), record("T2", "0" * 51)],
    "b.csv": [record("T1", "0-30"), record("T2", "0-30")],
    "c.csv": ['T3,"never closed'],
}


def loaded(wh):
    """Tickets with the hour of their load and whether they have an agent; audit rows by outcome."""
    tickets = {(r.unique_id, r.fecha_creacion.hour, r.id_agente is not None) for r in wh.table("fact_support_tickets").collect()}
    return tickets, {r.estado: r["count"] for r in wh.table("control_procesos").groupBy("estado").count().collect()}


EXPECTED = {("T1", 0, False), ("T2", 1, True)}


def test_waiting_exports_load_together_as_if_one_by_one(spark):
    run = new_run_folder(spark, "test-ingest")
    for name, records in FILES.items():
        lines_frame(spark, records, name).coalesce(1).write.parquet(f"{run}/arriving/{name}")
    wh = Warehouse(spark, f"{run}/warehouse")
    hours = iter(range(9))
    query = start_export_ingest(spark, wh, f"{run}/arriving/*", f"{run}/checkpoint", clock=lambda: START + dt.timedelta(hours=next(hours)))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 0
    assert loaded(wh) == (EXPECTED, {"EXITOSO": 21})
    assert spark.read.parquet(wh.scratch("bad_records")).count() == 1


def test_load_that_stopped_before_its_tickets_resumes(spark, monkeypatch):
    wh = Warehouse(spark, new_run_folder(spark, "test-stopped"))
    hours = iter(range(9))
    loader = FileLoader(wh, clock=lambda: START + dt.timedelta(hours=next(hours)))
    batch = lines_frame(spark, FILES["a.csv"], "a.csv").union(lines_frame(spark, FILES["b.csv"], "b.csv"))
    append = wh.append

    def stop_at_tickets(name, rows):
        if name == "fact_support_tickets":
            raise OSError("stopped")
        append(name, rows)

    with monkeypatch.context() as patch:
        patch.setattr(wh, "append", stop_at_tickets)
        with pytest.raises(OSError):
            loader(batch, 0)
    assert wh.table("agentes").count() == 1
    loader(batch, 0)
    assert loaded(wh) == (EXPECTED, {"EXITOSO": 14, "ERROR": 1})
