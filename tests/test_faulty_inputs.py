"""Change requests, audit messages, export records and times at their limits.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import lines_frame
from ticketyard.functions.text import day_month_year_time
from ticketyard.functions.times import wall_time
from ticketyard.operators import changes
from ticketyard.operators.audit import audit_field_changes
from ticketyard.operators.quality import UNIQUE_KEYS, check_unique
from ticketyard.schemas import TABLES
from ticketyard.sources.export_files import csv_ingest, csv_rejects

TICKETS = "id_ticket long, unique_id string, id_agente long, csat_score int, item_price decimal(10,2)"
REQUESTS = "change_id long, id_ticket long, operacion string, unique_id string, id_agente long, csat_score int, item_price decimal(10,2), changed_at timestamp_ntz, changed_by string"
AT = dt.datetime(2024, 1, 1)


def judged(spark, tickets, requests):
    base = spark.createDataFrame(tickets, TICKETS)
    agents = spark.createDataFrame([(1,)], "id_agente long")
    asked = changes.ticket_requests(spark.createDataFrame(requests, REQUESTS))
    return changes.evaluate(asked, base, changes.TICKET_CHANGES, None, agents)


def test_long_chain_of_held_ids_is_refused(spark):
    tickets = [(i, f"u{i}", 1, 3, None) for i in range(1, 121)]
    requests = [(i, i, "UPDATE", f"u{i + 1}", 1, 3, None, AT, "x") for i in range(1, 120)]
    found = judged(spark, tickets, requests)
    assert found.where("accepted").count() == 0
    refused = changes.refused(found, changes.TICKET_CHANGES).collect()
    assert len(refused) == 119 and all(r.rules == ["uk_unique_ticket"] for r in refused)


def test_refusals_name_every_broken_rule(spark):
    tickets = [(1, "a", 1, 3, None), (2, "b", 1, 3, None)]
    requests = [
        (1, 1, "UPDATE", "b", 9, 7, None, AT, "x"),
        (2, 1, "UPDATE", None, 1, 3, None, AT, "x"),
        (3, 77, "UPDATE", "c", 1, 3, None, AT, "x"),
        (4, 2, "UPDATE", "c", None, None, None, AT, "x"),
        (5, 1, "UPDATE", "b", 1, 3, None, AT, "x"),
    ]
    found = changes.refused(judged(spark, tickets, requests), changes.TICKET_CHANGES)
    assert {r.change_id: r.rules for r in found.collect()} == {1: ["check_csat_score", "fk_agente", "uk_unique_ticket"], 2: ["not_null"]}


def test_changed_fields_of_audit_messages(spark):
    header = "Campos afectados: \n"
    messages = [header + "A: 1 -> 2\n", f"ID Ticket: 5. {header}A: x: y -> \nB:  -> z -> w\n", header + "A: 1 -> 2\nB: cut -> of", header, "A: 1 -> 2\n"]
    rows = [(i, "T", "UPDATE", AT, m) for i, m in enumerate(messages)]
    found = audit_field_changes(spark.createDataFrame(rows, "id_proceso long, nombre_tabla string, operacion string, fecha_proceso timestamp_ntz, mensaje string"))
    assert sorted((r.id_proceso, r.field, r.old_value, r.new_value) for r in found.collect()) == [
        (0, "A", "1", "2"), (1, "A", "x: y", None), (1, "B", None, "z -> w"), (2, "A", "1", "2")]


def test_unclosed_quotes_are_rejected(spark):
    lines = lines_frame(spark, ['T1,"a, ""b""",c', 'T2,"a, b,"c",d', 'T3,5" screen', '"T4', " ", "T5,\"two\nlines\""])
    assert [(r.line_no, r.reasons) for r in csv_rejects(lines).orderBy("line_no").collect()] == [(2, ["unclosed_quote"]), (4, ["unclosed_quote"])]
    accepted = csv_ingest(lines).orderBy("line_no").select("unique_id", "channel_name", "category").collect()
    assert [tuple(r) for r in accepted] == [("T1", 'a, "b"', "c"), ("T3", '5" screen', None), ("T5", "two\nlines", None)]


def test_wall_times_ignore_time_zones(spark):
    """02:30 doesn't exist in New York on the day the clocks go forward."""
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            time = wall_time(dt.datetime(2024, 3, 10, 2, 30))
            found = spark.range(1).select(time.cast("string"), day_month_year_time(time), wall_time(dt.date(2024, 3, 1)).cast("string")).first()
            assert tuple(found) == ("2024-03-10 02:30:00", "10-MAR-2024 02:30:00", "2024-03-01 00:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_times_in_dates_compare_as_given(spark):
    assert spark.range(1).where(wall_time(AT) == F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")).count() == 1


def test_repeated_pairs_without_values_count(spark):
    tables = {name: spark.createDataFrame([], TABLES[name]) for name in UNIQUE_KEYS}
    tables["categorias"] = spark.createDataFrame([(1, None, None, None), (2, None, None, None), (3, "a", None, None)], TABLES["categorias"])
    assert [tuple(r) for r in check_unique(tables).collect()] == [("categorias", "category,sub_category", "|", 2)]
