"""Report jobs over a folder of warehouse tables (read-only)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ticketyard.operators import reports
from ticketyard.sources.tables import TableSet

# The period of the shipped report run.
REPORT_START = dt.date(2023, 1, 1)
REPORT_END = dt.date(2025, 12, 31)


def summary_report(spark: SparkSession, folder: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    t = TableSet(spark, folder)
    return reports.summary_report(
        t["fact_support_tickets"], t["categorias"], t["canales"], t["agentes"], start, end
    )


def summary_report_response_time(
    spark: SparkSession, folder: str, start=REPORT_START, end=REPORT_END
) -> DataFrame:
    t = TableSet(spark, folder)
    return reports.summary_report(
        t["fact_support_tickets"], t["categorias"], t["canales"], t["agentes"], start, end,
        derive_response_time=True,
    )


def monthly_summary_series(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return reports.monthly_summary_series(
        t["fact_support_tickets"], t["categorias"], t["canales"], t["agentes"]
    )


def channel_pivot(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return reports.channel_pivot(t["fact_support_tickets"], t["categorias"], t["canales"])


def ticket_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticket_statistics(TableSet(spark, folder)["fact_support_tickets"])


def system_statistics(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    names = ["agentes", "clientes", "productos", "categorias", "canales", "fact_support_tickets"]
    return reports.system_statistics({n: t[n] for n in names})


def enriched_tickets(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return reports.enriched_tickets(
        t["fact_support_tickets"], t["agentes"], t["clientes"], t["productos"], t["categorias"],
        t["canales"],
    )
