"""End-to-end loads and reports over two small made-up batches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.fixtures import BATCH_1, BATCH_2, LOAD_1, LOAD_2, staging_frame
from ticketyard.functions.ids import stored_with_ids
from ticketyard.operators import reports
from ticketyard.operators.staging import normalized
from ticketyard.plans import loading
from ticketyard.session import new_run_folder
from ticketyard.warehouse import Warehouse

AUG_1 = dt.date(2023, 8, 1)
AUG_31 = dt.date(2023, 8, 31)


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse(spark, new_run_folder(spark, "test-pipeline"))
    run = loading.model_load_run(wh, normalized(staging_frame(spark, BATCH_1, LOAD_1)), LOAD_1)
    return wh, run


def summary(wh, derive=False):
    rows = reports.summary_report(
        wh.table("fact_support_tickets"), wh.table("categorias"), wh.table("canales"), wh.table("agentes"),
        AUG_1, AUG_31, derive_response_time=derive,
    ).collect()
    return {(r.category_name, r.channel_name, r.agent_name): r for r in rows}


def test_first_batch_counts(loaded):
    wh, run = loaded
    counts = {n: wh.table(n).count() for n in ["agentes", "clientes", "productos", "categorias", "canales",
                                                 "fact_support_tickets", "control_procesos"]}
    assert counts == {"agentes": 2, "clientes": 2, "productos": 2, "categorias": 5, "canales": 4,
                      "fact_support_tickets": 7, "control_procesos": 7}
    audit = run.audit.orderBy("id_proceso").collect()
    assert [r.nombre_tabla for r in audit] == [
        "AGENTES", "CLIENTES", "PRODUCTOS", "CATEGORIAS", "CANALES", "FACT_SUPPORT", "PIPELINE_GENERAL"]
    assert audit[0].mensaje is None and audit[5].mensaje == "Carga exitosa de hechos"
    assert audit[-1].estado == "EXITOSO" and audit[-1].filas_afectadas == 0


def test_first_batch_reports(loaded):
    wh, _ = loaded
    stats = reports.ticket_statistics(wh.table("fact_support_tickets")).first()
    assert (stats.total_tickets, stats.csat_promedio, stats.precio_promedio) == (7, Decimal("3.33"), Decimal("20.20"))
    s = summary(wh)
    assert set(s) == {("Feedback", "Chat", "Agent A"), ("Orders", "Inbound", None), ("Returns", "Email", "Agent A"),
                      (None, "Outcall", "Agent B")}
    r = s[("Returns", "Email", "Agent A")]
    assert (r.total_tickets, r.promedio_csat, r.promedio_precio, r.promedio_respuesta) == (
        2, Decimal("4.50"), Decimal("15.26"), None)
    assert s[("Feedback", "Chat", "Agent A")].promedio_csat == Decimal("5.00")
    derived = summary(wh, derive=True)
    assert derived[("Feedback", "Chat", "Agent A")].promedio_respuesta == Decimal("-5.00")
    assert derived[("Returns", "Email", "Agent A")].promedio_respuesta == Decimal("22.50")
    pivot = [tuple(r) for r in reports.channel_pivot(
        wh.table("fact_support_tickets"), wh.table("categorias"), wh.table("canales")).collect()]
    assert pivot == [("Feedback", 0, 0, 0), ("Orders", 0, 3, 0), ("Returns", 2, 0, 0)]


def test_reload_inserts_nothing_and_second_batch(spark, loaded):
    wh, _ = loaded
    again = loading.model_load_run(wh, normalized(staging_frame(spark, BATCH_1, LOAD_1)), LOAD_2)
    assert all(s.inserted == 0 for s in again.steps)
    second = loading.model_load_run(wh, normalized(staging_frame(spark, BATCH_2, LOAD_2)), LOAD_2)
    assert {s.table: s.inserted for s in second.steps}["fact_support_tickets"] == 1
    assert {s.table: s.inserted for s in second.steps}["clientes"] == 1
    t1 = wh.table("fact_support_tickets").where(F.col("unique_id") == "T1").first()
    assert t1.csat_score == 5
    agent = wh.table("agentes").where(F.col("agent_name") == "Agent A").first()
    assert agent.supervisor == "Sup 1"
    r = summary(wh)[("Returns", "Email", "Agent A")]
    assert (r.total_tickets, r.promedio_csat, r.promedio_precio) == (3, Decimal("4.00"), Decimal("11.84"))
    ids = [r.id_ticket for r in wh.table("fact_support_tickets").collect()]
    assert len(ids) == len(set(ids)) == 8


def test_quarantine_reasons(spark):
    wh = Warehouse(spark, new_run_folder(spark, "test-quarantine"))
    bad = [
        BATCH_1[0],
        BATCH_1[0],  # the same id twice in one batch
        "T9,Email,Returns,Refund,,O9,31-02-2023 10:00,,,,Lima,Books,\"1,000\",,Agent A,Sup 1,Mgr 1,0-30,Morning,5.5",
        ",Email,Returns,Refund,,O10,01-08-2023 10:00,,,,Lima,Books,1,,Agent A,Sup 1,Mgr 1,0-30,Morning,3",
    ]
    run = loading.model_load_run(wh, normalized(staging_frame(spark, bad, LOAD_1)), LOAD_1)
    rejected = {(r.unique_id, tuple(r.reasons)) for r in run.steps[-1].rejected.collect()}
    assert rejected == {
        ("T1", ("repeated_id",)),
        ("T9", ("bad_csat_score", "bad_item_price", "bad_order_date_time")),
        (None, ("null_id",)),
    }
    assert run.steps[-1].inserted == 0


def test_fail_mode_logs_error_and_keeps_finished_steps(spark):
    wh = Warehouse(spark, new_run_folder(spark, "test-fail"))
    staging = normalized(staging_frame(spark, [BATCH_1[0], BATCH_1[0]], LOAD_1))
    with pytest.raises(loading.LoadError):
        loading.model_load_run(wh, staging, LOAD_1, on_error="fail")
    log = wh.table("control_procesos").orderBy("id_proceso").collect()
    assert [r.nombre_tabla for r in log][-1] == "PIPELINE_GENERAL"
    assert log[-1].estado == "ERROR" and log[-1].fecha_carga_parametro is None
    assert wh.table("agentes").count() == 1 and wh.table("fact_support_tickets").count() == 0


def test_ids_by_place_are_dense(spark):
    rows = stored_with_ids(spark.range(100, 150).select(F.col("id").alias("n")).repartition(7), "id", 20)
    found = rows.collect()
    assert sorted(r.id for r in found) == list(range(21, 71)) and sorted(r.n for r in found) == list(range(100, 150))
    assert [tuple(r) for r in rows.orderBy("id").collect()] == sorted(tuple(r) for r in found)
