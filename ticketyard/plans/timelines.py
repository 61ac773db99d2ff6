"""Jobs over a folder of tables that look at agents and tickets over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ticketyard.operators import history
from ticketyard.operators.staging import normalized
from ticketyard.plans.reporting import REPORT_END, REPORT_START
from ticketyard.sources.tables import TableSet


def agent_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.agent_history(normalized(TableSet(spark, folder)["support_raw"]))


def management_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = TableSet(spark, folder)
    return history.management_scorecard(t["fact_support_tickets"], t["agentes"], normalized(t["support_raw"]))


def ticket_backlog(spark: SparkSession, folder: str, first=REPORT_START, last=REPORT_END) -> DataFrame:
    t = TableSet(spark, folder)
    return history.ticket_backlog(t["fact_support_tickets"], t["canales"], first, last)


def tickets_as_of(spark: SparkSession, folder: str, moment=dt.datetime(2025, 1, 1)) -> DataFrame:
    t = TableSet(spark, folder)
    return history.tickets_as_of(t["fact_support_tickets"], t["control_procesos"], moment)
