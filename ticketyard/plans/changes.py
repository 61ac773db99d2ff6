"""Jobs that apply requested row changes and write their audit rows.

Changed rows are written in place of the old ones, the audit rows are appended
to ``control_procesos`` and refused requests go to a side output with the rules
that they break."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.functions.ids import current_max
from ticketyard.operators import changes as ch
from ticketyard.sources.intermediate import stored
from ticketyard.sources.tables import read_table
from ticketyard.warehouse import Warehouse


def apply_changes(wh: Warehouse, spec: ch.ChangeSpec, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``requests`` (see ``changes.ticket_requests`` /
    ``dimension_requests``) to one table. Returns (audit rows with their
    change_id, evaluated requests)."""
    base = wh.table(spec.table)
    fact = wh.table("fact_support_tickets") if spec.restrict_col else None
    agentes = wh.table("agentes") if spec is ch.TICKET_CHANGES else None
    evaluated = stored(ch.evaluate(requests, base, spec, fact, agentes), "evaluated")
    after = current_max(wh.table("control_procesos"), "id_proceso")
    rows = stored(ch.audit_rows(evaluated, spec, after), "audit")
    changed, deleted = ch.applied_rows(evaluated, base, spec)
    wh.update(spec.table, stored(changed, "changed"), stored(deleted, "deleted"))
    wh.append("control_procesos", rows.drop("change_id"))
    ch.refused(evaluated, spec).write.mode("append").parquet(f"{wh.scratch('refused_changes')}/{spec.table}")
    return rows, evaluated


def _dimension_audit(spark: SparkSession, folder: str, spec: ch.ChangeSpec) -> DataFrame:
    wh = Warehouse.for_run(spark, folder, f"{spec.table}-changes")
    reqs = ch.dimension_requests(wh.table("dimension_changes"), spec)
    rows, _ = apply_changes(wh, spec, reqs)
    return rows


def audit_agent_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_audit(spark, folder, ch.AGENT_CHANGES)


def audit_customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_audit(spark, folder, ch.CUSTOMER_CHANGES)


def audit_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_audit(spark, folder, ch.PRODUCT_CHANGES)


def audit_category_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_audit(spark, folder, ch.CATEGORY_CHANGES)


def audit_channel_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_audit(spark, folder, ch.CHANNEL_CHANGES)


def audit_ticket_changes(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse.for_run(spark, folder, "ticket-changes")
    rows, _ = apply_changes(wh, ch.TICKET_CHANGES, ch.ticket_requests(wh.table("ticket_changes")))
    return rows


def apply_ticket_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after the requested ticket changes."""
    wh = Warehouse.for_run(spark, folder, "ticket-changes")
    apply_changes(wh, ch.TICKET_CHANGES, ch.ticket_requests(wh.table("ticket_changes")))
    return wh.table("fact_support_tickets")


def apply_dimension_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the requested changes of all five dimensions; one row per
    request with whether it was applied and, if not, why."""
    wh = Warehouse.for_run(spark, folder, "dimension-changes")
    requests = wh.table("dimension_changes")
    verdicts = []
    for name, spec in ch.DIMENSION_CHANGE_SPECS.items():
        _, evaluated = apply_changes(wh, spec, ch.dimension_requests(requests, spec))
        verdicts.append(
            evaluated.select(
                "change_id",
                F.lit(name).alias("nombre_tabla"),
                F.col("_target").alias("target_id"),
                "operacion",
                F.col("accepted").alias("applied"),
                ch.refusal(spec).alias("reason"),
            )
        )
    out = verdicts[0]
    for v in verdicts[1:]:
        out = out.unionByName(v)
    return out


def refused_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that the change jobs refuse, with every rule each one breaks.
    Each request table is judged alone against the given tables; nothing is
    written to them."""
    tables = Warehouse.for_run(spark, folder, "refused-changes")
    fact, agentes = tables.table("fact_support_tickets"), tables.table("agentes")
    found = []
    for name in ("ticket_changes", "ticket_bulk_changes"):
        requests = ch.ticket_requests(read_table(spark, folder, name))
        found.append((name, ch.TICKET_CHANGES, ch.evaluate(requests, fact, ch.TICKET_CHANGES, None, agentes)))
    for spec in ch.DIMENSION_CHANGE_SPECS.values():
        requests = ch.dimension_requests(tables.table("dimension_changes"), spec)
        found.append(("dimension_changes", spec, ch.evaluate(requests, tables.table(spec.table), spec, fact, agentes)))
    reports = [
        ch.refused(evaluated, spec).select(
            F.lit(name).alias("request_table"), "change_id", F.lit(spec.audit_name).alias("nombre_tabla"),
            F.col(spec.id_col).alias("target_id"), "operacion", "rules",
        )
        for name, spec, evaluated in found
    ]
    return reduce(DataFrame.unionByName, reports)
