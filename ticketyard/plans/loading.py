"""Incremental loads of the star schema.

A model load run takes one staging snapshot and runs six steps in order:
agents, customers, products, categories, channels, then tickets. Each step
appends its new rows and one audit row right away, so finished steps stay
when a later one fails; the run ends with a PIPELINE_GENERAL row that says
whether it succeeded. Every step is an anti-join against the current table,
so rerunning a run (after a failure or with the same staging) inserts only
what is missing.

New rows are materialised once with ``checkpoint()`` in the shared folder:
the append, the audit count and the caller's result all read the same rows,
and an anti-join that is evaluated again after its append cannot change
the count."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketyard.functions.times import wall_time
from ticketyard.functions.ids import current_max, stored_with_ids, with_dense_ids
from ticketyard.operators import dimensions as dims
from ticketyard.operators import tickets as tk
from ticketyard.operators.audit import FAILED, OK, audit_frame
from ticketyard.operators.staging import normalized
from ticketyard.session import acting_user, as_timestamp
from ticketyard.sources.intermediate import stored
from ticketyard.warehouse import Warehouse

FACT_AUDIT_NAME = "FACT_SUPPORT"
FACT_AUDIT_MESSAGE = "Carga exitosa de hechos"
PIPELINE_AUDIT_NAME = "PIPELINE_GENERAL"
PIPELINE_OK_MESSAGE = "Pipeline ejecutado correctamente"


class LoadError(RuntimeError):
    """A load step met rows it may not insert while running with on_error='fail'."""


@dataclass
class StepResult:
    table: str
    inserted: int
    rows: DataFrame
    rejected: DataFrame | None = None


@dataclass
class RunResult:
    steps: list[StepResult] = field(default_factory=list)
    audit: DataFrame | None = None
    ok: bool = True
    error: str | None = None

    def inserted(self, table: str) -> int:
        return sum(s.inserted for s in self.steps if s.table == table)


class AuditWriter:
    """Appends audit rows with ids after the log's current maximum."""

    def __init__(self, wh: Warehouse, actor: str | None = None):
        self.wh = wh
        self.actor = actor or acting_user(wh.spark)
        self.next_id = current_max(wh.table("control_procesos"), "id_proceso") + 1
        self.written: list[dict] = []

    def write(self, **row) -> dict:
        row.setdefault("usuario_proceso", self.actor)
        row["id_proceso"] = self.next_id
        self.next_id += 1
        self.wh.append("control_procesos", audit_frame(self.wh.spark, [row]))
        self.written.append(row)
        return row

    def frame(self) -> DataFrame:
        return audit_frame(self.wh.spark, self.written)


def _quarantine(wh: Warehouse, name: str, rows: DataFrame, load_time: dt.datetime) -> None:
    wh.append_once(f"quarantine/{name}", rows.withColumn("quarantined_at", wall_time(load_time)))


def _fail_if_rejected(rejected: DataFrame, what: str, on_error: str) -> None:
    if on_error != "fail":
        return
    first = rejected.select("reasons").limit(1).collect()
    if first:
        raise LoadError(f"{what}: rows rejected ({', '.join(first[0]['reasons'])})")


def _log_failure(audit: AuditWriter, load_time: dt.datetime, error: str) -> None:
    audit.write(
        nombre_tabla=PIPELINE_AUDIT_NAME,
        filas_afectadas=0,
        operacion="INSERT",
        fecha_proceso=load_time,
        fecha_carga_parametro=None,
        mensaje=error,
        estado=FAILED,
    )


def load_dimension(
    wh: Warehouse,
    staging: DataFrame,
    spec: dims.DimensionSpec,
    load_time: dt.datetime,
    audit: AuditWriter | None = None,
    on_error: str = "quarantine",
) -> StepResult:
    """Append a dimension's new members; write its audit row."""
    dim = wh.table(spec.table)
    after = current_max(dim, spec.id_col)
    # one evaluation of the anti-join: both outputs read this checkpoint
    flagged = dims.flagged_members(staging, dim, spec).checkpoint()
    rejected = flagged.where(F.size("reasons") > 0)
    _fail_if_rejected(rejected, spec.table, on_error)
    if spec.table == "agentes":
        # the load keeps one attribute set per new agent; users see the others here
        conflicts = dims.agent_attribute_conflicts(staging, dim).withColumn("loaded_at", wall_time(load_time))
        wh.append_once("agent_conflicts", conflicts)
    rows = dims.numbered_rows(flagged, spec, load_time, after)
    wh.append(spec.table, rows)
    inserted = flagged.where(F.size("reasons") == 0).count()
    if not rejected.isEmpty():
        _quarantine(wh, spec.table, rejected, load_time)
    if audit is not None:
        audit.write(
            nombre_tabla=spec.audit_name,
            filas_afectadas=inserted,
            operacion="INSERT",
            fecha_proceso=load_time,
            fecha_carga_parametro=load_time,
            mensaje=spec.audit_message,
            estado=OK,
        )
    return StepResult(spec.table, inserted, rows, rejected)


def load_tickets(
    wh: Warehouse,
    staging: DataFrame,
    load_time: dt.datetime,
    audit: AuditWriter | None = None,
    on_error: str = "quarantine",
) -> StepResult:
    """Append new tickets; quarantine rejected candidates; write the audit row."""
    fact = wh.table("fact_support_tickets")
    after = current_max(fact, "id_ticket")
    assessed = tk.assess_candidates(tk.candidates(staging, fact), wh.table("clientes"))
    assessed = assessed.checkpoint()
    rejected = tk.quarantined(assessed)
    _fail_if_rejected(rejected, "fact_support_tickets", on_error)
    rows = tk.new_ticket_rows(
        assessed,
        wh.table("agentes"),
        wh.table("productos"),
        wh.table("categorias"),
        wh.table("canales"),
        load_time,
        after,
    ).checkpoint()
    wh.append("fact_support_tickets", rows)
    inserted = rows.count()
    _quarantine(wh, "fact_support_tickets", rejected, load_time)
    if audit is not None:
        audit.write(
            nombre_tabla=FACT_AUDIT_NAME,
            filas_afectadas=inserted,
            operacion="INSERT",
            fecha_proceso=load_time,
            fecha_carga_parametro=load_time,
            mensaje=FACT_AUDIT_MESSAGE,
            estado=OK,
        )
    return StepResult("fact_support_tickets", inserted, rows, rejected)


def model_load_run(
    wh: Warehouse,
    staging: DataFrame,
    load_time: dt.datetime | str,
    on_error: str = "quarantine",
    actor: str | None = None,
    raise_on_failure: bool = True,
) -> RunResult:
    """Run the five dimension steps and the ticket step over one staging
    snapshot (empty text already NULL), logging each step and the outcome."""
    t = as_timestamp(load_time)
    audit = AuditWriter(wh, actor)
    result = RunResult()
    try:
        for spec in dims.DIMENSIONS:
            result.steps.append(load_dimension(wh, staging, spec, t, audit, on_error))
        result.steps.append(load_tickets(wh, staging, t, audit, on_error))
        audit.write(
            nombre_tabla=PIPELINE_AUDIT_NAME,
            filas_afectadas=0,
            operacion="INSERT",
            fecha_proceso=t,
            fecha_carga_parametro=t,
            mensaje=PIPELINE_OK_MESSAGE,
            estado=OK,
        )
    except Exception as exc:  # the run logs any failure, then re-raises it
        result.ok = False
        result.error = str(exc)[:500]
        _log_failure(audit, t, result.error)
        if raise_on_failure:
            result.audit = audit.frame()
            raise
    result.audit = audit.frame()
    return result


def load_staging_table(wh: Warehouse) -> DataFrame:
    """The warehouse's staging table as the loads see it."""
    return normalized(wh.table("support_raw"))


@dataclass
class BacklogLoad:
    """The inserted ``tickets`` and dimension ``members`` (by table), the ``fates``
    of staged rows (see ``tickets.batch_fates``) and the ``audit`` rows."""

    tickets: DataFrame
    members: dict[str, DataFrame]
    fates: DataFrame
    audit: DataFrame


def load_backlog(wh: Warehouse, staging: DataFrame, loads: DataFrame | None = None, names: DataFrame | None = None) -> BacklogLoad:
    """Load all waiting batches in one pass, with the result of a model load run
    for each load_timestamp after another.

    Every row of a batch is judged by its batch alone, so the first batch that can
    insert an id or a name is found for all of them at once. New rows carry the
    load time of that batch; the audit log gets the rows of one run a batch.

    ``loads`` names the load_timestamps if some of them may have no rows. They must
    belong to these loads alone: agents created at one of them are taken for
    members that a stopped run has inserted, unknown to earlier batches. A failure
    is then logged at the first of them. ``names`` are the staged names of all
    dimensions, if they are at hand (see ``dimensions.staged_names``)."""
    if loads is None:
        return _load_backlog(wh, staging, None, names)
    try:
        return _load_backlog(wh, staging, loads, names)
    except Exception as exc:  # logged, then raised again
        _log_failure(AuditWriter(wh), loads.agg(F.min("load_timestamp")).first()[0], str(exc)[:500])
        raise


def _load_backlog(wh: Warehouse, staging: DataFrame, loads: DataFrame | None, names: DataFrame | None) -> BacklogLoad:
    members, steps = {}, []
    names = dims.staged_names(staging) if names is None else names
    for spec in dims.DIMENSIONS:
        dim, own_names = wh.table(spec.table), dims.names_of(names, spec)
        found = stored(dims.members_by_batch(own_names, dim, spec), "members")
        rows = dims.numbered_rows(found, spec, F.col("load_timestamp"), current_max(dim, spec.id_col))
        members[spec.table] = stored(rows, spec.table)
        if spec is dims.AGENTS:
            new = found.where(F.size("reasons") == 0).select("agent_name", F.col("load_timestamp").alias("loaded_at"))
            at_load = own_names.join(new, "agent_name").where(F.col("load_timestamp") == F.col("loaded_at"))
            conflicts = dims.agent_attribute_conflicts(at_load, dim).join(new, "agent_name")
            wh.append_once("agent_conflicts", conflicts)
        wh.append_once(f"quarantine/{spec.table}", found.where(F.size("reasons") > 0).withColumnRenamed("load_timestamp", "quarantined_at"))
        steps.append((spec.audit_name, spec.audit_message, members[spec.table]))
    fates = stored(tk.batch_fates(staging, wh.table("fact_support_tickets"), wh.table("clientes").unionByName(members["clientes"])), "fates")
    agents = wh.table("agentes").withColumn("known_since", F.lit(None).cast("timestamp_ntz"))
    if loads is not None:
        own = loads.select(F.col("load_timestamp").alias("own"))
        agents = wh.table("agentes").join(F.broadcast(own), F.col("fecha_creacion") == F.col("own"), "left").withColumnRenamed("own", "known_since")
    agents = agents.unionByName(members["agentes"].withColumn("known_since", F.col("fecha_creacion")))
    lookups = [wh.table(t).unionByName(members[t]) for t in ("productos", "categorias", "canales")]
    inserting = fates.where(F.col("load_timestamp") == F.col("inserted_at"))
    after = current_max(wh.table("fact_support_tickets"), "id_ticket")
    tickets = stored_with_ids(tk.unnumbered_tickets(inserting, agents, *lookups, F.col("load_timestamp")), "id_ticket", after)
    steps.append((FACT_AUDIT_NAME, FACT_AUDIT_MESSAGE, tickets))
    waiting = fates.where("inserted_at is null or load_timestamp < inserted_at")
    wh.append_once("quarantine/fact_support_tickets", tk.quarantined(waiting).withColumn("quarantined_at", F.col("load_timestamp")))
    for name, rows in (members | {"fact_support_tickets": tickets}).items():
        wh.append(name, rows)

    inserted = [
        rows.groupBy(F.col("fecha_creacion").alias("load_timestamp")).agg(F.count("*").alias("n")).withColumn("step", F.lit(i)) for i, (_, _, rows) in enumerate(steps)
    ]
    inserted = stored(reduce(DataFrame.unionByName, inserted), "inserted")

    # One row for each batch and step, and the one that closes a run.
    labels = [(i, name, message) for i, (name, message, _) in enumerate(steps)] + [(len(steps), PIPELINE_AUDIT_NAME, PIPELINE_OK_MESSAGE)]
    named = F.inline(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(n).alias("nombre_tabla"), F.lit(m).cast("string").alias("mensaje")) for i, n, m in labels]))
    log = (names if loads is None else loads).select("load_timestamp").distinct().select("load_timestamp", named).join(inserted, ["load_timestamp", "step"], "left")
    log = log.select(
        "step", "nombre_tabla", F.coalesce("n", F.lit(0)).alias("filas_afectadas"), F.lit("INSERT").alias("operacion"), F.col("load_timestamp").alias("fecha_proceso"),
        F.lit(acting_user(wh.spark)).alias("usuario_proceso"), F.col("load_timestamp").alias("fecha_carga_parametro"), "mensaje", F.lit(OK).alias("estado"),
    )
    audit = with_dense_ids(log, "id_proceso", current_max(wh.table("control_procesos"), "id_proceso"), ["fecha_proceso", "step"])
    audit = stored(audit.select(*wh.table("control_procesos").columns), "audit")
    wh.append("control_procesos", audit)
    return BacklogLoad(tickets, members, fates, audit)
