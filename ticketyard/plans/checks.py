"""Read-only jobs over a folder of tables: staging validators, model rule
checks, audit views and approximate statistics."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.operators import analytics, audit, quality, staging_checks, tickets
from ticketyard.operators.dimensions import agent_attribute_conflicts as _conflicts
from ticketyard.operators.staging import normalized
from ticketyard.sources import export_files
from ticketyard.sources.tables import TableSet
from ticketyard.session import new_run_folder

# Clock used by the load-window checks when none is given.
CHECK_TIME = dt.datetime(2024, 1, 1, 9, 0, 0)
MODEL_TABLES = [
    "agentes", "clientes", "productos", "categorias", "canales", "fact_support_tickets",
    "reportes_resumen", "control_procesos",
]


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return normalized(TableSet(spark, folder)["support_raw"])


def staging_integrity_report(spark, folder):
    return staging_checks.integrity_report(_staging(spark, folder))


def count_invalid_rows(spark, folder):
    return staging_checks.count_invalid_rows(_staging(spark, folder))


def staging_row_check(spark, folder):
    return staging_checks.staging_row_check(TableSet(spark, folder)["support_raw"])


def duplicate_ids(spark, folder):
    return staging_checks.duplicate_ids(_staging(spark, folder))


def check_load_dates(spark, folder, now=CHECK_TIME):
    return staging_checks.check_load_dates(TableSet(spark, folder)["support_raw"], now)


def staging_quality_summary(spark, folder, now=CHECK_TIME):
    return staging_checks.staging_quality_summary(_staging(spark, folder), now)


def check_types_and_widths(spark, folder):
    return tickets.staging_violations(_staging(spark, folder))


def repeated_staging_records(spark, folder):
    return staging_checks.repeated_staging_records(TableSet(spark, folder)["support_raw"])


def resent_ticket_versions(spark, folder):
    return staging_checks.resent_ticket_versions(_staging(spark, folder))


def dimension_lookup_misses(spark, folder):
    t = TableSet(spark, folder)
    return staging_checks.dimension_lookup_misses(
        _staging(spark, folder), t["agentes"], t["clientes"], t["productos"], t["categorias"], t["canales"]
    )


def agent_attribute_conflicts(spark, folder):
    return _conflicts(_staging(spark, folder), TableSet(spark, folder)["agentes"])


def ticket_quarantine(spark, folder):
    t = TableSet(spark, folder)
    cands = tickets.candidates(_staging(spark, folder), t["fact_support_tickets"])
    return tickets.quarantined(tickets.assess_candidates(cands, t["clientes"]))


def csv_ingest(spark, folder):
    return export_files.csv_ingest(TableSet(spark, folder)["support_lines"])


def csv_rejects(spark, folder):
    return export_files.csv_rejects(TableSet(spark, folder)["support_lines"])


def check_not_null(spark, folder):
    t = TableSet(spark, folder)
    return quality.check_not_null({n: t[n] for n in MODEL_TABLES})


def check_unique(spark, folder):
    t = TableSet(spark, folder)
    return quality.check_unique({n: t[n] for n in MODEL_TABLES})


def check_domain(spark, folder):
    t = TableSet(spark, folder)
    return quality.check_domain(t["fact_support_tickets"], t["control_procesos"])


def foreign_key_orphans(spark, folder):
    t = TableSet(spark, folder)
    return quality.foreign_key_orphans(
        t["fact_support_tickets"], {n: t[n] for n in ["agentes", "clientes", "productos", "categorias", "canales"]}
    )


def foreign_key_restrict(spark, folder):
    t = TableSet(spark, folder)
    return quality.foreign_key_restrict(t["dimension_changes"], t["fact_support_tickets"])


def check_date_ranges(spark, folder):
    return quality.check_date_ranges(TableSet(spark, folder)["reportes_resumen"])


def stale_report_periods(spark, folder):
    t = TableSet(spark, folder)
    return quality.stale_report_periods(t["reportes_resumen"], t["fact_support_tickets"])


def stored_report_diff(spark, folder):
    t = TableSet(spark, folder)
    return quality.stored_report_diff(
        t["reportes_resumen"], t["fact_support_tickets"], t["categorias"], t["canales"], t["agentes"]
    )


def latest_activity_time(audit_log: DataFrame) -> dt.datetime:
    """The newest audit time: the default 'now' for the activity view."""
    value = audit_log.agg(F.max("fecha_proceso")).first()[0]
    return value or dt.datetime(1970, 1, 1)


def recent_activity(spark, folder, now=None):
    log = TableSet(spark, folder)["control_procesos"]
    return audit.recent_activity(log, now or latest_activity_time(log))


def failed_load_runs(spark, folder):
    return audit.failed_load_runs(TableSet(spark, folder)["control_procesos"])


def load_volume_history(spark, folder):
    return audit.load_volume_history(TableSet(spark, folder)["control_procesos"])


def audit_field_changes(spark, folder):
    return audit.audit_field_changes(TableSet(spark, folder)["control_procesos"])


def ticket_audit_trail(spark, folder):
    t = TableSet(spark, folder)
    return audit.ticket_audit_trail(t["control_procesos"], t["fact_support_tickets"])


def response_time_quantiles(spark, folder):
    t = TableSet(spark, folder)
    return analytics.response_time_quantiles(t["fact_support_tickets"], t["canales"])


def distinct_orders_approx(spark, folder):
    t = TableSet(spark, folder)
    return analytics.distinct_orders_approx(t["fact_support_tickets"], t["categorias"])


def csat_prediction(spark, folder, seed: int = 42):
    """Predictions for unscored tickets; the held-out and baseline accuracy
    are written next to them as a JSON report in the run folder."""
    predictions, metrics = analytics.csat_prediction(TableSet(spark, folder)["fact_support_tickets"], seed)
    out = new_run_folder(spark, "csat-model")
    predictions.write.parquet(f"{out}/predictions")
    spark.createDataFrame([(json.dumps(metrics),)], "report string").write.text(f"{out}/metrics")
    return spark.read.parquet(f"{out}/predictions")
