"""Audit-log rows and read-only views over the audit log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.functions.times import wall_time
from ticketyard.functions.text import day_month_year_time
from ticketyard.schemas import AUDIT

OK = "EXITOSO"
FAILED = "ERROR"
MODEL_TABLES = ["AGENTES", "CLIENTES", "PRODUCTOS", "CATEGORIAS", "CANALES", "FACT_SUPPORT"]
OPERATIONS = ["INSERT", "UPDATE", "DELETE", "TRUNCATE"]


def audit_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A DataFrame of audit rows built from a few driver-side values (one per
    load step). Missing fields default as the audit table does: count 0,
    status EXITOSO."""
    full = []
    for r in rows:
        full.append(
            (
                int(r["id_proceso"]),
                r["nombre_tabla"],
                int(r.get("filas_afectadas", 0)) if r.get("filas_afectadas", 0) is not None else None,
                r.get("operacion"),
                r.get("fecha_proceso"),
                r.get("usuario_proceso"),
                r.get("fecha_carga_parametro"),
                r.get("mensaje"),
                r.get("estado", OK),
            )
        )
    return spark.createDataFrame(full, AUDIT)


def recent_activity(audit: DataFrame, now: dt.datetime, limit: int = 10) -> DataFrame:
    """The ``limit`` newest entries at or after now minus 24 hours (no upper
    bound), newest first, ties broken by the higher id. A top-k: Spark keeps
    only ``limit`` rows per task before the final merge."""
    since = wall_time(now) - F.expr("INTERVAL 24 HOURS")
    recent = audit.where(F.col("fecha_proceso") >= since)
    top = recent.orderBy(F.col("fecha_proceso").desc(), F.col("id_proceso").desc()).limit(limit)
    return top.select(
        "id_proceso",
        "nombre_tabla",
        F.coalesce("filas_afectadas", F.lit(0)).cast("long").alias("filas_afectadas"),
        "operacion",
        day_month_year_time("fecha_proceso").alias("fecha"),
        "mensaje",
        "estado",
    )


def failed_load_runs(audit: DataFrame) -> DataFrame:
    """Audit rows with status exactly ERROR, oldest first."""
    return (
        audit.where(F.col("estado") == FAILED)
        .select("id_proceso", "nombre_tabla", "fecha_proceso", "mensaje")
        .orderBy("fecha_proceso", "id_proceso")
    )


def load_volume_history(audit: DataFrame) -> DataFrame:
    """Rows inserted per load day and model table, from successful INSERT
    rows that carry a load date."""
    rows = audit.where(
        (F.col("operacion") == "INSERT")
        & (F.col("estado") == OK)
        & F.col("fecha_carga_parametro").isNotNull()
        & F.col("nombre_tabla").isin(MODEL_TABLES)
    )
    return rows.groupBy(
        F.to_date("fecha_carga_parametro").alias("load_day"), "nombre_tabla"
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.coalesce("filas_afectadas", F.lit(0))).cast("long").alias("rows_inserted"),
    )


UPDATE_HEADER = r"^(ID Ticket: \d+\. )?Campos afectados: \n"


def audit_field_changes(audit: DataFrame) -> DataFrame:
    """One row per changed field named in an UPDATE message.

    The body after the header is split at line feeds; only complete lines
    (ending in a line feed) count, so a line cut at 500 characters is
    dropped. Each line is '<field>: <old> -> <new>'."""
    updates = audit.where(
        (F.col("operacion") == "UPDATE") & F.col("mensaje").rlike(UPDATE_HEADER)
    )
    body = F.regexp_replace(F.col("mensaje"), UPDATE_HEADER, "")
    # the text after the last line feed is incomplete (or empty): drop it
    complete = F.regexp_replace(body, r"[^\n]*\z", "")
    lines = F.split(complete, "\n")
    exploded = updates.select(
        "id_proceso", "nombre_tabla", "fecha_proceso",
        F.posexplode(lines).alias("pos", "line"),
    ).where(F.col("line") != "")
    # the last element after the final line feed is always empty
    sep = F.instr(F.col("line"), ": ")
    field = F.when(sep > 0, F.expr("substring(line, 1, instr(line, ': ') - 1)"))
    rest = F.when(sep > 0, F.expr("substring(line, instr(line, ': ') + 2)"))
    parsed = exploded.select(
        "id_proceso", "nombre_tabla", "fecha_proceso", field.alias("field"), rest.alias("_rest")
    ).where(F.col("field").isNotNull() & (F.instr("_rest", " -> ") > 0))
    old = F.expr("substring(_rest, 1, instr(_rest, ' -> ') - 1)")
    new = F.expr("substring(_rest, instr(_rest, ' -> ') + 4)")
    return parsed.select(
        "id_proceso", "nombre_tabla", "fecha_proceso", "field",
        F.when(old != "", old).alias("old_value"),
        F.when(new != "", new).alias("new_value"),
    )


def ticket_audit_trail(audit: DataFrame, fact: DataFrame) -> DataFrame:
    """Ticket UPDATE/DELETE audit rows that name a ticket number, with the
    ticket's current unique_id (NULL when the ticket is gone)."""
    rows = audit.where(
        (F.col("nombre_tabla") == "FACT_SUPPORT") & F.col("operacion").isin("UPDATE", "DELETE")
    )
    upd = F.regexp_extract("mensaje", r"^ID Ticket: (\d+)\.", 1)
    dele = F.regexp_extract("mensaje", r"(?m)^ID_Ticket: (\d+)$", 1)
    num = F.when(F.col("operacion") == "UPDATE", upd).otherwise(dele)
    named = rows.withColumn("_n", num).where(F.col("_n") != "")
    named = named.withColumn("id_ticket", F.col("_n").try_cast("long")).where(
        F.col("id_ticket").isNotNull()
    )
    current = fact.select("id_ticket", F.col("unique_id").alias("current_unique_id"))
    return named.join(current, "id_ticket", "left").select(
        "id_ticket", "id_proceso", "operacion", "fecha_proceso", "usuario_proceso", "mensaje",
        "current_unique_id",
    )


def activity_windows(audit: DataFrame) -> DataFrame:
    """Audit rows per whole hour, table and operation (batch form of the
    streaming monitor)."""
    w = F.window("fecha_proceso", "1 hour")
    return audit.where(F.col("fecha_proceso").isNotNull()).groupBy(
        w.alias("w"), "nombre_tabla", "operacion"
    ).agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), "nombre_tabla", "operacion", "events"
    )

