"""Stored periods against late tickets, and loads that run again after a stop.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.fixtures import lines_frame
from ticketyard.operators.quality import stale_report_periods, stored_report_diff
from ticketyard.session import new_run_folder
from ticketyard.streaming.ingest import FileLoader
from ticketyard.warehouse import Warehouse

REPORTS = "fecha_inicio timestamp_ntz, fecha_fin timestamp_ntz, fecha_generacion timestamp_ntz, category_name string, channel_name string, agent_name string, total_tickets long"
FACT = "order_date_time timestamp_ntz, fecha_creacion timestamp_ntz, id_categoria long, id_canal long, id_agente long"
DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1)


def periods_and_tickets():
    rnd = random.Random(3)
    bounds = [(START + a * DAY, START + b * DAY) for a, b in [(0, 0), (0, 9), (3, 5), (5, 12), (20, 25), (9, 2)]]
    reports = [(a, b, START + 15 * DAY, "C1", "H1", None, 3) for a, b in bounds]
    edges = [START, START + DAY - dt.timedelta(seconds=1), START + DAY - dt.timedelta(microseconds=1), START + 10 * DAY, START - DAY, None]
    times = edges + [START + rnd.random() * 30 * DAY for _ in range(80)]
    return reports, [(t, START + rnd.randint(10, 20) * DAY, rnd.choice([1, 2, None]), 1, None) for t in times]


def covered(reports, tickets):
    for a, b, made, *_ in reports:
        for ticket in tickets if b >= a else []:
            if ticket[0] is not None and a <= ticket[0] <= b + DAY - dt.timedelta(seconds=1):
                yield (a, b), made, ticket


def test_late_tickets_of_overlapping_periods(spark):
    reports, tickets = periods_and_tickets()
    expected = Counter(period for period, made, ticket in covered(reports, tickets) if ticket[1] > made)
    found = stale_report_periods(spark.createDataFrame(reports, REPORTS), spark.createDataFrame(tickets, FACT))
    assert {(r.fecha_inicio, r.fecha_fin): r.late_tickets for r in found.collect()} == expected
    assert stale_report_periods(spark.createDataFrame([], REPORTS), spark.createDataFrame(tickets, FACT)).count() == 0


def test_stored_counts_against_fresh_ones(spark):
    reports, tickets = periods_and_tickets()
    names = {1: "C1", 2: "C2", None: None}
    fresh = Counter((*period, names[ticket[2]]) for period, _, ticket in covered(reports, tickets))
    stored = {(a, b, "C1"): 3 for a, b, *_ in reports if b >= a}
    expected = {k: (None, n) for k, n in fresh.items()} | {k: (n, None) for k, n in stored.items()}
    found = stored_report_diff(
        spark.createDataFrame([(*r[:3], r[3], r[4], "A", r[6]) for r in reports], REPORTS), spark.createDataFrame([(*t[:4], 1 if t[2] == 1 else None) for t in tickets], FACT),
        spark.createDataFrame([(1, "C1", None), (2, "C2", None)], "id_categoria long, category string, sub_category string"),
        spark.createDataFrame([(1, "H1")], "id_canal long, channel_name string"), spark.createDataFrame([(1, "A")], "id_agente long, agent_name string"),
    )
    expected |= {k: (3, fresh[k] or None) for k in stored}
    expected = {k: v for k, v in expected.items() if v[0] != v[1]}
    assert {(r.fecha_inicio, r.fecha_fin, r.category_name): (r.stored_tickets, r.current_tickets) for r in found.collect()} == expected


def test_file_loaded_again_writes_nothing_twice(spark):
    wh = Warehouse(spark, new_run_folder(spark, "test-replay"))
    records = ['T1,"never closed', "T2,Email,Returns,Refund", "T2,Email,Returns,Refund"]
    loader = FileLoader(wh, clock=lambda: START)
    for _ in range(2):
        loader(lines_frame(spark, records, "a.csv"), 0)
    assert spark.read.parquet(wh.scratch("bad_records")).count() == 1
    assert spark.read.parquet(wh.scratch("quarantine") + "/fact_support_tickets").count() == 2
    loader(lines_frame(spark, ["T3,Email,Returns,Refund"], "b.csv"), 1)
    tickets = wh.table("fact_support_tickets").select("unique_id", "fecha_creacion").collect()
    assert [tuple(r) for r in tickets] == [("T3", START + dt.timedelta(microseconds=1))]
    assert wh.table("control_procesos").where(F.col("estado") != "EXITOSO").count() == 0
