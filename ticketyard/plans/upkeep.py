"""Jobs that bring stored rows up to date, which the insert-only loads never do.

Each one writes the changed rows in place of the old ones, logs every changed
row in the audit log and returns what it changed. Run again, it finds nothing
more to do."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.functions.ids import current_max, with_dense_ids
from ticketyard.functions.text import too_wide
from ticketyard.functions.times import wall_time
from ticketyard.operators import changes as ch
from ticketyard.operators import dimensions as dims
from ticketyard.operators import quality, reports
from ticketyard.operators import tickets as tk
from ticketyard.operators.key_filter import rows_with_keys
from ticketyard.plans import loading
from ticketyard.plans.load_jobs import DEFAULT_LOAD_TIME
from ticketyard.session import acting_user, as_timestamp
from ticketyard.sources.intermediate import stored
from ticketyard.warehouse import Warehouse


def log_row_changes(wh: Warehouse, spec: ch.ChangeSpec, before: DataFrame, after: DataFrame | None, run_time: dt.datetime) -> None:
    """Append one audit row for each row of ``before``: an UPDATE that names the
    tracked fields in which ``after`` differs, or a DELETE without it."""
    old = before.select(F.col(spec.id_col).alias("_target"), *[F.col(c).alias(f"old_{c}") for c in spec.fields])
    if after is None:
        both = old.select("*", *[F.col(f"old_{c}").alias(f"new_{c}") for c in spec.fields])
    else:
        both = old.join(after.select(F.col(spec.id_col).alias("_target"), *[F.col(c).alias(f"new_{c}") for c in spec.fields]), "_target")
    changes = both.select(
        "*", F.col("_target").alias("change_id"), F.lit("DELETE" if after is None else "UPDATE").alias("operacion"), F.lit(True).alias("accepted"),
        wall_time(run_time).alias("changed_at"), F.lit(acting_user(wh.spark)).alias("changed_by"),
    )
    rows = ch.audit_rows(changes, spec, current_max(wh.table("control_procesos"), "id_proceso"))
    wh.append("control_procesos", rows.drop("change_id"))


def differs(old: str, new: str, columns: list[str]) -> Column:
    """Whether any of the columns differs between two aliased tables; null is equal
    to null."""
    same = [F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}")) for c in columns]
    return F.exists(F.array(*same), lambda s: ~s)


# -- tickets -----------------------------------------------------------------
def resent_versions(wh: Warehouse, staging: DataFrame, tickets: DataFrame) -> DataFrame:
    """The latest valid version of each ticket that came in a batch after the ticket
    was loaded, with its load_timestamp. Each batch is judged alone."""
    again = staging.join(tickets.select("unique_id", "fecha_creacion"), "unique_id")
    later = again.where(F.col("fecha_creacion").isNull() | (F.col("load_timestamp") > F.col("fecha_creacion"))).drop("fecha_creacion")
    assessed = tk.assess_candidates(later, wh.table("clientes"), per_batch=True)
    values = tk.ticket_values(assessed, *[wh.table(t) for t in ("agentes", "productos", "categorias", "canales")])
    return values.groupBy("unique_id").agg(F.max_by(F.struct("load_timestamp", *tk.LOADED), "load_timestamp").alias("v")).select("unique_id", "v.*")


def resent_tickets(fact: DataFrame, staging: DataFrame) -> DataFrame:
    """unique_id and fecha_creacion of the tickets that a later batch holds again."""
    newest = stored(staging.groupBy("unique_id").agg(F.max("load_timestamp").alias("newest")), "newest")
    loaded = rows_with_keys(fact.select("unique_id", "fecha_creacion"), newest, "unique_id", exact=False)
    return loaded.join(newest, "unique_id").where("fecha_creacion is null or newest > fecha_creacion").drop("newest")


def refresh_tickets(wh: Warehouse, staging: DataFrame, run_time: dt.datetime, names: DataFrame | None = None) -> DataFrame:
    """Give loaded tickets the values of corrected versions that were sent again.

    New names enter the dimensions first. All columns that a load fills are
    replaced, by nulls too. Returns the changed tickets with the names that their
    ids point to. ``names`` are those of ``dimensions.staged_names``, if at hand."""
    audit = loading.AuditWriter(wh)
    names = dims.staged_names(staging) if names is None else names
    for spec in dims.DIMENSIONS:
        loading.load_dimension(wh, dims.names_of(names, spec), spec, run_time, audit)
    fact = wh.table("fact_support_tickets")
    # Whole rows are only read of tickets that came again.
    resent = stored(resent_tickets(fact, staging), "resent")
    versions = stored(resent_versions(wh, rows_with_keys(staging, resent, "unique_id", exact=False), resent), "versions")
    tickets = stored(rows_with_keys(fact, versions, "unique_id"), "tickets")
    changed = tickets.alias("old").join(versions.alias("new"), "unique_id").where(differs("old", "new", tk.LOADED))
    changed = stored(changed.select(*[F.col(f"new.{c}" if c in tk.LOADED else c) for c in fact.columns], F.col("new.load_timestamp").alias("resent_at")), "changed")
    wh.update("fact_support_tickets", changed.drop("resent_at"))
    log_row_changes(wh, ch.TICKET_CHANGES, tickets, changed, run_time)
    named = reports.enriched_tickets(changed, *[wh.table(t) for t in ("agentes", "clientes", "productos", "categorias", "canales")])
    return named.select(
        "id_ticket", "unique_id", "resent_at", "agent_name", "customer_city", "product_category", "category", "sub_category", "channel_name",
        "order_date_time", "csat_score", "item_price",
    )


def refresh_resent_tickets(spark: SparkSession, folder: str, run_time=DEFAULT_LOAD_TIME) -> DataFrame:
    wh = Warehouse.for_run(spark, folder, "refresh-tickets")
    return refresh_tickets(wh, loading.load_staging_table(wh), as_timestamp(run_time))


# -- agents ------------------------------------------------------------------
def refresh_agents(wh: Warehouse, staging: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Give known agents the supervisor, manager and tenure of newer batches.

    Each column is decided alone: by the latest batch that has a value for it and
    is newer than the agent's row. If that batch has several, the current value
    stays when it is among them, else the smallest counts. Values wider than the
    column are passed over. Returns the changed rows."""
    agents, columns = wh.table("agentes"), dims.AGENTS.attributes
    current = agents.select("agent_name", F.coalesce("fecha_actualizacion", "fecha_creacion").alias("since"), *[F.col(c).alias(f"now_{c}") for c in columns])
    newer = staging.join(current, "agent_name").where("since is null or load_timestamp > since")
    age = F.timestamp_diff("MICROSECOND", F.col("load_timestamp"), wall_time(dt.datetime(1970, 1, 1)))
    widths = dims.AGENTS.attribute_widths

    def latest(c: str) -> Column:
        usable = F.col(c).isNotNull() & ~too_wide(c, widths[c])
        return F.min(F.when(usable, F.struct(age, ~F.col(c).eqNullSafe(F.col(f"now_{c}")), F.col(c).alias("value"))))["value"].alias(c)

    found = newer.groupBy("agent_name").agg(*[latest(c) for c in columns])
    joined = agents.alias("old").join(found.alias("new"), "agent_name")
    values = {c: F.coalesce(F.col(f"new.{c}"), F.col(f"old.{c}")).alias(c) for c in columns} | {"fecha_actualizacion": wall_time(run_time).alias("fecha_actualizacion")}
    is_new = F.exists(F.array(*[F.col(f"new.{c}").isNotNull() & ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns]), lambda x: x)
    changed = stored(joined.where(is_new).select(*[values.get(c, F.col(c)) for c in agents.columns]), "agents")
    before = stored(agents.join(changed.select("id_agente"), "id_agente", "left_semi"), "agents-before")
    wh.update("agentes", changed)
    log_row_changes(wh, ch.AGENT_CHANGES, before, changed, run_time)
    return changed


def refresh_known_agents(spark: SparkSession, folder: str, run_time=DEFAULT_LOAD_TIME) -> DataFrame:
    wh = Warehouse.for_run(spark, folder, "refresh-agents")
    return refresh_agents(wh, loading.load_staging_table(wh), as_timestamp(run_time))


# -- cities ------------------------------------------------------------------
def merge_cities(wh: Warehouse, run_time: dt.datetime) -> DataFrame:
    """Merge customer rows that hold the same city into the one of lowest id, and
    point their tickets to it. Null and empty cities are never merged. Returns the
    removed rows with the id that stays and the number of tickets moved."""
    cities, fact = wh.table("clientes"), wh.table("fact_support_tickets")
    kept = cities.where("customer_city <> ''").groupBy("customer_city").agg(F.min("id_cliente").alias("kept_id"))
    removed = stored(cities.join(kept, "customer_city").where("id_cliente > kept_id").select(*cities.columns, "kept_id"), "cities")
    moving = stored(fact.join(removed.select("id_cliente", "kept_id"), "id_cliente").select(*fact.columns, "kept_id"), "moving")
    moved = moving.withColumn("id_cliente", F.col("kept_id")).drop("kept_id")
    wh.update("fact_support_tickets", moved)
    wh.update("clientes", removed=removed)
    log_row_changes(wh, ch.TICKET_CHANGES, moving, moved, run_time)
    log_row_changes(wh, ch.CUSTOMER_CHANGES, removed, None, run_time)
    counts = moving.groupBy("id_cliente").agg(F.count("*").alias("n"))
    return removed.join(counts, "id_cliente", "left").select("id_cliente", "customer_city", "kept_id", F.coalesce("n", F.lit(0)).cast("long").alias("tickets_moved"))


def merge_repeated_cities(spark: SparkSession, folder: str, run_time=DEFAULT_LOAD_TIME) -> DataFrame:
    return merge_cities(Warehouse.for_run(spark, folder, "merge-cities"), as_timestamp(run_time))


# -- stored reports ----------------------------------------------------------
def replace_periods(wh: Warehouse, periods: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Regenerate the stored summaries of all given periods (fecha_inicio,
    fecha_fin) in one job; other periods keep their rows. Returns the new rows."""
    old = wh.table("reportes_resumen")
    fresh = quality.period_summaries(periods, *[wh.table(t) for t in ("fact_support_tickets", "categorias", "canales", "agentes")])
    order = ["fecha_inicio", "fecha_fin", *reports.LABELS]
    numbered = with_dense_ids(fresh.withColumn("fecha_generacion", wall_time(run_time)), "id_reporte", current_max(old, "id_reporte"), order)
    rows = stored(numbered.select(*old.columns), "summaries")
    outdated = stored(old.join(periods, ["fecha_inicio", "fecha_fin"], "left_semi").select("id_reporte"), "outdated")
    wh.update("reportes_resumen", rows, outdated)
    return rows


def refresh_stale_reports(spark: SparkSession, folder: str, run_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Regenerate every stored period that tickets loaded since have made out of date."""
    wh = Warehouse.for_run(spark, folder, "refresh-reports")
    stale = quality.stale_report_periods(wh.table("reportes_resumen"), wh.table("fact_support_tickets"))
    return replace_periods(wh, stored(stale.select("fecha_inicio", "fecha_fin"), "stale"), as_timestamp(run_time))


# -- all together --------------------------------------------------------------
def nightly_refresh(spark: SparkSession, folder: str, run_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """The nightly run: merge repeated cities, load all waiting batches, take over
    corrections of tickets and agents, and regenerate every stored report whose
    period is valid. Returns the new report rows."""
    wh, now = Warehouse.for_run(spark, folder, "nightly"), as_timestamp(run_time)
    merge_cities(wh, now)
    staging = loading.load_staging_table(wh)
    names = dims.staged_names(staging)
    loading.load_backlog(wh, staging, names=names)
    refresh_tickets(wh, staging, now, names)
    refresh_agents(wh, dims.names_of(names, dims.AGENTS), now)
    periods = quality.stored_periods(wh.table("reportes_resumen")).select("fecha_inicio", "fecha_fin")
    return replace_periods(wh, stored(periods, "periods"), now)
