"""Load jobs over a folder of tables: each starts a warehouse from the
folder (in a fresh run folder under the shared folder), runs its steps and
returns what it wrote, read back from storage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.functions.ids import current_max
from ticketyard.operators import dimensions as dims
from ticketyard.operators import tickets
from ticketyard.operators.audit import audit_frame
from ticketyard.operators.staging import normalized
from ticketyard.plans import loading
from ticketyard.session import acting_user, as_timestamp
from ticketyard.sources.tables import TableSet
from ticketyard.warehouse import Warehouse

# Load time used by the jobs when none is given.
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 5, 9, 0, 0)


def _dimension_job(spark: SparkSession, folder: str, spec: dims.DimensionSpec, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    wh = Warehouse.for_run(spark, folder, f"load-{spec.table}")
    staging = loading.load_staging_table(wh)
    audit = loading.AuditWriter(wh)
    step = loading.load_dimension(wh, staging, spec, as_timestamp(load_time), audit)
    return step.rows


def load_agents(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, dims.AGENTS)


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, dims.CUSTOMERS)


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, dims.PRODUCTS)


def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, dims.CATEGORIES)


def load_channels(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, dims.CHANNELS)


def load_tickets(spark: SparkSession, folder: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The ticket step alone, over the dimensions as given."""
    wh = Warehouse.for_run(spark, folder, "load-tickets")
    staging = loading.load_staging_table(wh)
    audit = loading.AuditWriter(wh)
    return loading.load_tickets(wh, staging, as_timestamp(load_time), audit).rows


def model_load_run(spark: SparkSession, folder: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """All six steps; returns the audit rows the run appended."""
    wh = Warehouse.for_run(spark, folder, "model-load")
    run = loading.model_load_run(wh, loading.load_staging_table(wh), load_time)
    return run.audit


def load_restart(
    spark: SparkSession,
    folder: str,
    first_time=dt.datetime(2026, 1, 5, 8, 0, 0),
    load_time=DEFAULT_LOAD_TIME,
) -> DataFrame:
    """A run that stopped after its dimension steps, then a full rerun: the
    rerun's audit rows show 0 for the dimensions and the tickets it adds."""
    wh = Warehouse.for_run(spark, folder, "load-restart")
    staging = loading.load_staging_table(wh)
    audit = loading.AuditWriter(wh)
    for spec in dims.DIMENSIONS:
        loading.load_dimension(wh, staging, spec, as_timestamp(first_time), audit)
    rerun = loading.model_load_run(wh, staging, load_time)
    return rerun.audit


def replay_staging_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load all staging batches in load order; returns the inserted tickets with
    the names that their ids point to."""
    wh = Warehouse.for_run(spark, folder, "replay")
    inserted = loading.load_backlog(wh, loading.load_staging_table(wh)).tickets
    return (
        inserted.join(wh.table("agentes").select("id_agente", "agent_name"), "id_agente", "left")
        .join(wh.table("canales").select("id_canal", "channel_name"), "id_canal", "left")
        .join(wh.table("categorias").select("id_categoria", "category", "sub_category"), "id_categoria", "left")
        .select("unique_id", F.col("fecha_creacion").alias("inserted_at"), "agent_name", "channel_name", "category", "sub_category", "csat_score", "item_price")
    )


def _fates(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tables = TableSet(spark, folder)
    staging = normalized(tables["support_raw"])
    return staging, tickets.batch_fates(staging, tables["fact_support_tickets"], tables["clientes"])


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What becomes of the staged rows when batches load in order, in numbers."""
    return tickets.batch_counts(*_fates(spark, folder))


def quarantine_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows that are quarantined when batches load in order, and whether a
    later batch has inserted the same ticket."""
    return tickets.quarantine_backlog(_fates(spark, folder)[1])


MODEL = ["fact_support_tickets", "agentes", "clientes", "productos", "categorias", "canales"]
RESET_MESSAGE = "Limpieza general ejecutada correctamente"


def reset_model(wh: Warehouse, now: dt.datetime) -> DataFrame:
    """Empty the fact and the five dimensions (fact first); keep staging,
    reports and the audit log; log one TRUNCATE row. Returns that row."""
    for name in MODEL:
        wh.truncate(name)
    row = {
        "id_proceso": current_max(wh.table("control_procesos"), "id_proceso") + 1,
        "nombre_tabla": "MODELO_COMPLETO",
        "filas_afectadas": 0,
        "operacion": "TRUNCATE",
        "fecha_proceso": now,
        "usuario_proceso": acting_user(wh.spark),
        "fecha_carga_parametro": None,
        "mensaje": RESET_MESSAGE,
        "estado": "EXITOSO",
    }
    frame = audit_frame(wh.spark, [row])
    wh.append("control_procesos", frame)
    return frame


def model_reset(spark: SparkSession, folder: str, now=DEFAULT_LOAD_TIME) -> DataFrame:
    wh = Warehouse.for_run(spark, folder, "model-reset")
    return reset_model(wh, as_timestamp(now))


def log_load_marker(wh: Warehouse, load_date: dt.datetime, now: dt.datetime) -> DataFrame:
    """Append a CONTROL_PROCESOS / INSERT marker row for a load date."""
    row = {
        "id_proceso": current_max(wh.table("control_procesos"), "id_proceso") + 1,
        "nombre_tabla": "CONTROL_PROCESOS",
        "filas_afectadas": 0,
        "operacion": "INSERT",
        "fecha_proceso": now,
        "usuario_proceso": acting_user(wh.spark),
        "fecha_carga_parametro": load_date,
        "mensaje": None,
        "estado": "EXITOSO",
    }
    frame = audit_frame(wh.spark, [row])
    wh.append("control_procesos", frame)
    return frame


def audit_load_marker(
    spark: SparkSession, folder: str, load_date=dt.datetime(2026, 1, 5), now=DEFAULT_LOAD_TIME
) -> DataFrame:
    wh = Warehouse.for_run(spark, folder, "load-marker")
    return log_load_marker(wh, as_timestamp(load_date), as_timestamp(now))
