"""Rule checks over the model tables.

Parquet tables carry no constraints, so the rules of the model (mandatory
columns, primary and unique keys, score and operation domains, foreign
keys) are operators that return one row per violation. Each check is one
scan plus, for keys, one partial aggregation; nothing is collected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketyard.operators.audit import OPERATIONS
from ticketyard.operators.reports import LABELS, finished_measures, labelled, last_second, merged_partials, partial_measures

# Mandatory columns per table; the first is the table's id.
MANDATORY = {
    "agentes": ["id_agente", "agent_name"],
    "clientes": ["id_cliente"],
    "productos": ["id_producto", "product_category"],
    "categorias": ["id_categoria", "category"],
    "canales": ["id_canal", "channel_name"],
    "fact_support_tickets": ["id_ticket", "unique_id"],
    "reportes_resumen": ["id_reporte", "fecha_inicio", "fecha_fin"],
    "control_procesos": ["id_proceso", "nombre_tabla"],
}

# Keys that must be unique; a tuple is a composite key compared with NULL
# equal to NULL. clientes.customer_city has no unique rule in the model but
# must be unique for the ticket lookup.
UNIQUE_KEYS = {
    "agentes": ["id_agente", "agent_name"],
    "clientes": ["id_cliente", "customer_city"],
    "productos": ["id_producto", "product_category"],
    "categorias": ["id_categoria", ("category", "sub_category")],
    "canales": ["id_canal", "channel_name"],
    "fact_support_tickets": ["id_ticket", "unique_id"],
    "reportes_resumen": ["id_reporte"],
    "control_procesos": ["id_proceso"],
}

FOREIGN_KEYS = [
    ("id_agente", "agentes"),
    ("id_cliente", "clientes"),
    ("id_producto", "productos"),
    ("id_categoria", "categorias"),
    ("id_canal", "canales"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, mandatory column) holding NULL: table_name, row_id
    (NULL when the id itself is missing), column_name."""
    parts = []
    for name, cols in MANDATORY.items():
        t = tables[name]
        id_col = cols[0]
        # one pass per table: an array of the missing columns, exploded
        missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
        parts.append(
            t.select(F.col(id_col).cast("long").alias("row_id"), missing.alias("_m"))
            .where(F.size("_m") > 0)
            .select(
                F.lit(name).alias("table_name"), "row_id", F.explode("_m").alias("column_name")
            )
        )
    return _union(parts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per key value held by more than one row: table_name,
    key_name, key_value (a pair joined by '|', NULL part empty), copies.
    NULL values are skipped except inside the category pair."""
    parts = []
    for name, keys in UNIQUE_KEYS.items():
        t = tables[name]
        for key in keys:
            if isinstance(key, tuple):
                a, b = key
                grouped = t.groupBy(a, b).agg(F.count(F.lit(1)).alias("copies"))
                value = F.concat_ws("|", F.coalesce(F.col(a), F.lit("")), F.coalesce(F.col(b), F.lit("")))
                key_name = ",".join(key)
            else:
                grouped = t.where(F.col(key).isNotNull()).groupBy(key).agg(
                    F.count(F.lit(1)).alias("copies")
                )
                value = F.col(key).cast("string")
                key_name = key
            parts.append(
                grouped.where(F.col("copies") > 1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(key_name).alias("key_name"),
                    value.alias("key_value"),
                    F.col("copies").cast("long"),
                )
            )
    return _union(parts)


def check_domain(fact: DataFrame, audit: DataFrame) -> DataFrame:
    """Scores outside 1-5 and audit operations outside INSERT, UPDATE,
    DELETE, TRUNCATE (exact text). NULLs pass."""
    scores = fact.where(~F.col("csat_score").between(1, 5)).select(
        F.lit("fact_support_tickets").alias("table_name"),
        F.col("id_ticket").alias("row_id"),
        F.lit("csat_score").alias("column_name"),
        F.col("csat_score").cast("string").alias("bad_value"),
    )
    ops = audit.where(~F.col("operacion").isin(OPERATIONS)).select(
        F.lit("control_procesos").alias("table_name"),
        F.col("id_proceso").alias("row_id"),
        F.lit("operacion").alias("column_name"),
        F.col("operacion").alias("bad_value"),
    )
    return scores.unionByName(ops)


def foreign_key_orphans(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Non-null fact foreign keys that match no parent id."""
    parts = []
    for col, parent in FOREIGN_KEYS:
        ids = dims[parent].select(F.col(col)).where(F.col(col).isNotNull()).distinct()
        parts.append(
            fact.where(F.col(col).isNotNull())
            .select("id_ticket", col)
            .join(ids, col, "left_anti")
            .select("id_ticket", F.lit(col).alias("column_name"), F.col(col).alias("missing_id"))
        )
    return _union(parts)


TARGET_ID = {
    "AGENTES": "id_agente",
    "CLIENTES": "id_cliente",
    "PRODUCTOS": "id_producto",
    "CATEGORIAS": "id_categoria",
    "CANALES": "id_canal",
}


def foreign_key_restrict(changes: DataFrame, fact: DataFrame) -> DataFrame:
    """DELETE requests whose target row is still referenced by tickets, with
    the number of referencing tickets.

    The fact side is reduced to (foreign key, ticket count) per dimension
    before the join, so the join moves one row per referenced id."""
    deletes = changes.where(F.col("operacion") == "DELETE").dropDuplicates(["change_id"])
    parts = []
    for table, col in TARGET_ID.items():
        usage = fact.where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("tickets_using")
        )
        reqs = deletes.where(F.col("nombre_tabla") == table).select(
            "change_id", "nombre_tabla", F.col(col).alias("target_id")
        )
        parts.append(
            reqs.join(usage, reqs["target_id"] == usage[col]).select(
                "change_id", "nombre_tabla", "target_id", F.col("tickets_using").cast("long")
            )
        )
    return _union(parts)


def check_date_ranges(reports: DataFrame) -> DataFrame:
    """Each stored report row with ``valid`` = both bounds present and the
    end not before the start."""
    valid = F.coalesce(F.col("fecha_fin") >= F.col("fecha_inicio"), F.lit(False))
    return reports.select("id_reporte", "fecha_inicio", "fecha_fin", valid.alias("valid"))


def stored_periods(reports: DataFrame) -> DataFrame:
    """Distinct valid stored periods with their latest generation time."""
    return (
        reports.where(F.col("fecha_fin") >= F.col("fecha_inicio"))
        .groupBy("fecha_inicio", "fecha_fin")
        .agg(F.max("fecha_generacion").alias("generated_at"))
    )


def _cuts(periods: DataFrame) -> DataFrame:
    """(_segment, _day): the bounds of all periods, which cut the time line into
    segments. A segment is named by its start."""
    return periods.select(F.explode(F.array("fecha_inicio", _period_end())).alias("_segment")).distinct().withColumn("_day", F.to_date("_segment"))


def _period_end() -> Column:
    return F.col("fecha_fin") + last_second() + F.expr("interval '0.000001' second")


def _segments(periods: DataFrame) -> DataFrame:
    """Each period with the ``_segment`` values that make it up; no segment lies
    in a period only in part."""
    days = periods.withColumn("_day", F.explode(F.sequence(F.to_date("fecha_inicio"), F.to_date(_period_end()))))
    return days.join(_cuts(periods), "_day").where((F.col("_segment") >= F.col("fecha_inicio")) & (F.col("_segment") < _period_end())).drop("_day")


def _ticket_segments(fact: DataFrame, periods: DataFrame) -> DataFrame:
    """Tickets with the ``_segment`` of their order time; those before all
    periods or after the day the last one ends are left out.

    Each calendar day lists the segments that touch it. Periods start at
    midnight, so a day has few, and the calendar bounds what is broadcast."""
    cuts = _cuts(periods).groupBy("_day").agg(F.collect_list("_segment").alias("_cuts"))
    ordered = Window.orderBy("_day")
    running = F.max(F.array_max("_cuts")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    following = F.coalesce(F.date_sub(F.lead("_day").over(ordered), 1), F.col("_day"))
    runs = cuts.select("_day", "_cuts", running.alias("_before"), F.sequence("_day", following).alias("_days"))
    # Days without a bound of their own lie in the segment that the day before ends with.
    days = runs.select(F.explode("_days").alias("_on"), F.array_compact(F.array_append("_cuts", F.col("_before"))).alias("_cuts"))
    placed = fact.join(F.broadcast(days), F.to_date("order_date_time") == F.col("_on"))
    latest = F.array_max(F.filter("_cuts", lambda cut: cut <= F.col("order_date_time")))
    return placed.withColumn("_segment", latest).where(F.col("_segment").isNotNull())


def stale_report_periods(reports: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored periods with tickets loaded after the period was generated
    whose order time lies in the period.

    Tickets are counted per (segment of time, load time) before they meet the
    periods."""
    periods = stored_periods(reports)
    counts = _ticket_segments(fact.select("order_date_time", "fecha_creacion"), periods).groupBy("_segment", "fecha_creacion").agg(F.count(F.lit(1)).alias("_n"))
    late = _segments(periods).join(counts, "_segment").where(F.col("fecha_creacion") > F.col("generated_at"))
    return late.groupBy("fecha_inicio", "fecha_fin", "generated_at").agg(F.sum("_n").cast("long").alias("late_tickets"))


def period_summaries(periods: DataFrame, fact: DataFrame, categorias: DataFrame, canales: DataFrame, agentes: DataFrame) -> DataFrame:
    """The period summary for each of many periods (fecha_inicio, fecha_fin), which
    may overlap: a ticket counts in every period that covers it.

    Counts and exact sums are taken once per segment of time and put together for
    each period, so tickets are read once however many periods there are."""
    ids, bounds = ["id_categoria", "id_canal", "id_agente"], ["fecha_inicio", "fecha_fin"]
    periods = periods.select(*bounds).distinct()
    tickets = fact.select("order_date_time", *ids, "csat_score", "item_price", "response_time_minutes")
    parts = _ticket_segments(tickets, periods).groupBy("_segment", *ids).agg(*partial_measures())
    summed = _segments(periods).join(parts, "_segment").groupBy(*bounds, *ids).agg(*merged_partials())
    grouped = labelled(summed, categorias, canales, agentes).groupBy(*bounds, *LABELS).agg(*merged_partials())
    return grouped.select(*bounds, *LABELS, *finished_measures())


def stored_report_diff(
    reports: DataFrame,
    fact: DataFrame,
    categorias: DataFrame,
    canales: DataFrame,
    agentes: DataFrame,
) -> DataFrame:
    """Stored ticket counts against fresh ones for every valid stored period,
    per (period, category, channel, agent) with NULL equal to NULL; one row
    where they differ.

    All periods are recomputed in one job: tickets are counted per (segment of
    time, dimension ids), the counts are summed for each period, and labels
    are joined last."""
    ids = ["id_categoria", "id_canal", "id_agente"]
    periods = stored_periods(reports).select("fecha_inicio", "fecha_fin")
    counts = _ticket_segments(fact.select("order_date_time", *ids), periods).groupBy("_segment", *ids).agg(F.count(F.lit(1)).alias("_n"))
    matched = _segments(periods).join(counts, "_segment").groupBy("fecha_inicio", "fecha_fin", *ids).agg(F.sum("_n").alias("_n"))
    keys = ["fecha_inicio", "fecha_fin", "category_name", "channel_name", "agent_name"]
    current = (
        labelled(matched, categorias, canales, agentes)
        .groupBy(*keys)
        .agg(F.sum("_n").cast("long").alias("current_tickets"))
    )
    stored = (
        reports.where(F.col("fecha_fin") >= F.col("fecha_inicio"))
        .groupBy(*keys)
        .agg(F.sum("total_tickets").cast("long").alias("stored_tickets"))
    )
    s = stored.alias("s")
    c = current.alias("c")
    cond = None
    for k in keys:
        e = F.col(f"s.{k}").eqNullSafe(F.col(f"c.{k}"))
        cond = e if cond is None else cond & e
    both = s.join(c, cond, "full_outer")
    out = both.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"c.{k}")).alias(k) for k in keys[:2]],
        *[
            F.when(F.col("s.fecha_inicio").isNotNull(), F.col(f"s.{k}")).otherwise(F.col(f"c.{k}")).alias(k)
            for k in keys[2:]
        ],
        F.col("s.stored_tickets").alias("stored_tickets"),
        F.col("c.current_tickets").alias("current_tickets"),
    )
    return out.where(~F.col("stored_tickets").eqNullSafe(F.col("current_tickets")))
