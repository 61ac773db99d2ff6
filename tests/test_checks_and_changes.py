"""Validators, change audit messages and CSV parsing laws on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.fixtures import BATCH_1, LOAD_1, lines_frame, raw_rows, staging_frame
from ticketyard.operators import changes as ch
from ticketyard.operators import staging_checks
from ticketyard.operators.staging import normalized
from ticketyard.plans import loading
from ticketyard.plans.changes import apply_changes
from ticketyard.schemas import DIMENSION_CHANGES, TICKET_CHANGES
from ticketyard.session import new_run_folder
from ticketyard.sources import export_files
from ticketyard.warehouse import Warehouse

NOW = dt.datetime(2023, 8, 7, 10, 0)  # a Monday


def test_integrity_and_invalid_counts(spark):
    rows = [dict(unique_id="a", agent_name="A", channel_name="E", category="C")] * 3
    rows += [dict(unique_id="b", category="C")]
    rows += [dict(agent_name="A", channel_name="E", category="C")] * 3
    staging = normalized(raw_rows(spark, rows, LOAD_1))
    rep = staging_checks.integrity_report(staging).first()
    assert (rep.rows_missing_fields, rep.duplicate_id_groups, rep.total_issues) == (1, 2, 3)
    assert staging_checks.count_invalid_rows(staging).first().invalid_rows == 4


def test_load_window_rules(spark):
    cases = {
        dt.datetime(2023, 8, 7, 10, 0): None,
        dt.datetime(2023, 8, 7, 18, 59, 59): None,
        dt.datetime(2023, 8, 10, 10, 0): None,
        dt.datetime(2023, 8, 6, 7, 0): -20001,
        dt.datetime(2023, 8, 7, 19, 0): -20002,
        dt.datetime(2023, 8, 8, 7, 59, 59): -20002,
        dt.datetime(2023, 8, 7, 9, 59, 59): -20003,
        dt.datetime(2023, 8, 10, 10, 0, 1): -20004,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "load_timestamp timestamp_ntz")
    got = {r[0]: r[1] for r in staging_checks.check_load_dates(df, NOW).collect()}
    assert got == {**cases, None: None}


def test_empty_staging_strict_check(spark):
    empty = raw_rows(spark, [], LOAD_1)
    assert tuple(staging_checks.staging_row_check(empty).first()) == (0, False)
    with pytest.raises(staging_checks.StagingEmpty):
        staging_checks.staging_row_check(empty, strict=True)


def _loaded(spark, label):
    wh = Warehouse(spark, new_run_folder(spark, label))
    loading.model_load_run(wh, normalized(staging_frame(spark, BATCH_1, LOAD_1)), LOAD_1)
    return wh


def _ids(wh, table, col, key, value):
    return wh.table(table).where(F.col(key) == value).first()[col]


def test_change_audit_messages(spark):
    wh = _loaded(spark, "test-changes")
    agent_a = _ids(wh, "agentes", "id_agente", "agent_name", "Agent A")
    t1 = _ids(wh, "fact_support_tickets", "id_ticket", "unique_id", "T1")
    t7 = _ids(wh, "fact_support_tickets", "id_ticket", "unique_id", "T7")
    chat = _ids(wh, "canales", "id_canal", "channel_name", "Chat")
    when = dt.datetime(2023, 9, 1, 12, 0)

    def nv(**kw):
        return {k: kw.get(k) for k in DIMENSION_CHANGES["new_values"].dataType.names}

    dim_rows = [
        (1, "AGENTES", "UPDATE", agent_a, None, None, None, None,
         nv(agent_name="Agent A", supervisor=None, manager="Mgr 1", tenure_bucket="0-30"), when, "u @ h"),
        (2, "AGENTES", "UPDATE", agent_a, None, None, None, None,
         nv(agent_name="Agent A", supervisor=None, manager="Mgr 1", tenure_bucket="31-90"), when + dt.timedelta(hours=1), "u @ h"),
        (3, "CANALES", "DELETE", None, None, None, None, chat, None, when, "u @ h"),
    ]
    requests = spark.createDataFrame(dim_rows, DIMENSION_CHANGES)
    rows, _ = apply_changes(wh, ch.AGENT_CHANGES, ch.dimension_requests(requests, ch.AGENT_CHANGES))
    msgs = {r.change_id: r.mensaje for r in rows.collect()}
    assert msgs == {1: "Campos afectados: \nSupervisor: Sup 1 -> \n", 2: "Campos afectados: \n"}
    rows, _ = apply_changes(wh, ch.CHANNEL_CHANGES, ch.dimension_requests(requests, ch.CHANNEL_CHANGES))
    assert rows.count() == 0  # the Chat channel is used by a ticket

    t1_row = wh.table("fact_support_tickets").where(F.col("id_ticket") == t1).first()
    tick = [
        (10, t1, "UPDATE", "T1", t1_row.id_agente, 5, Decimal("0.50"), when, "u @ h"),
        (11, t7, "DELETE", None, None, None, None, when, "u @ h"),
        (11, t7, "DELETE", None, None, None, None, when, "u @ h"),
        (12, t1, "UPDATE", "T1", t1_row.id_agente, 9, Decimal("1.00"), when + dt.timedelta(hours=1), "u @ h"),
        (13, 999999, "DELETE", None, None, None, None, when, "u @ h"),
    ]
    reqs = ch.ticket_requests(spark.createDataFrame(tick, TICKET_CHANGES))
    rows, _ = apply_changes(wh, ch.TICKET_CHANGES, reqs)
    msgs = {r.change_id: r.mensaje for r in rows.collect()}
    assert msgs == {
        10: f"ID Ticket: {t1}. Campos afectados: \nItem_Price: 10.5 -> .5\n",
        11: f"Registro eliminado: \nID_Ticket: {t7}\nUnique_ID: T7\nCSAT_Score: ",
    }
    fact = wh.table("fact_support_tickets")
    assert fact.count() == 6
    assert fact.where(F.col("id_ticket") == t1).first().item_price == Decimal("0.50")


def brute_force(base: dict[int, str], changes: list[tuple]) -> dict[int, bool]:
    """Sequential reference: base id -> unique key; changes are
    (change_id, id, op, new_key, order)."""
    state, holders = dict(base), {}
    for i, k in base.items():
        holders.setdefault(k, set()).add(i)
    out = {}
    for cid, rid, op, key, _ in sorted(changes, key=lambda c: (c[4], c[0])):
        ok = rid in state and (op == "DELETE" or key is not None and not holders.get(key, set()) - {rid})
        if ok:
            holders[state.pop(rid)].discard(rid)
            if op == "UPDATE":
                state[rid] = key
                holders.setdefault(key, set()).add(rid)
        out[cid] = ok
    return out


START = dt.datetime(2024, 1, 1)


def random_changes(rnd: random.Random, tickets: int, n: int) -> list[tuple]:
    out = []
    for cid in range(1, n + 1):
        op = "DELETE" if rnd.random() < 0.1 else "UPDATE"
        key = None if op == "DELETE" else (f"U{rnd.randint(1, tickets + 10)}" if rnd.random() < 0.6 else f"N{cid}")
        # some tickets do not exist
        out.append((cid, rnd.randint(1, tickets + 5), op, key, START + dt.timedelta(minutes=rnd.randint(0, 300))))
    return out


def runs(tickets: int) -> list[tuple]:
    """Made-up runs in which each ticket asks for the next one's id, the last one
    first: in one half the last id is free, in the other it is held."""
    half = tickets // 2
    ids = [*range(half, 0, -1), *range(tickets - 1, half, -1)]
    return [(n, i, "UPDATE", "free" if i == half else f"U{i + 1}", START) for n, i in enumerate(ids, 1)]


def one_id_for_all(tickets: int) -> list[tuple]:
    """All tickets ask for one id again and again, and some move on."""
    rnd = random.Random(1)
    return [(n, rnd.randint(1, tickets), "UPDATE", "hot" if n % 3 else f"own{n}", START + dt.timedelta(minutes=n)) for n in range(1, tickets + 1)]


@pytest.mark.parametrize(("tickets", "changes"), [(40, random_changes(random.Random(7), 40, 160)), (10_000, runs(10_000)), (3_000, one_id_for_all(3_000))], ids=["random", "runs", "one id"])
def test_contested_keys_match_sequential_replay(spark, tickets, changes):
    base = {i: f"U{i}" for i in range(1, tickets + 1)}
    fact = spark.createDataFrame(pd.DataFrame(base.items(), columns=["id_ticket", "unique_id"])).select(
        "id_ticket", "unique_id", F.lit(None).cast("long").alias("id_agente"),
        F.lit(3).alias("csat_score"), F.lit(None).cast("decimal(10,2)").alias("item_price"))
    req_rows = [(cid, rid, op, key, None, 3, None, at, "u @ h") for cid, rid, op, key, at in changes]
    reqs = ch.ticket_requests(spark.createDataFrame(req_rows, TICKET_CHANGES))
    agentes = spark.createDataFrame([(1, "A")], "id_agente long, agent_name string")
    got = {r.change_id: r.accepted for r in ch.evaluate(reqs, fact, ch.TICKET_CHANGES, None, agentes).collect()}
    expected = brute_force(base, changes)
    assert got == expected and len(set(got.values())) == 2


def test_csv_laws(spark):
    records = BATCH_1 + [
        '"unterminated, field',
        "X1,Email,Returns,Refund,,O1,,,,,,,,,,,,,,12345678901",
        "X2,Email,Returns,Refund,,O1,,,,,,,,,,,,,,5,abc",
        "   ",
        'X3,"multi\nline remark, with comma",Returns',
    ]
    lines = lines_frame(spark, records)
    ok = export_files.csv_ingest(lines).collect()
    bad = {r.line_no: tuple(r.reasons) for r in export_files.csv_rejects(lines).collect()}
    assert bad == {8: ("unclosed_quote",), 9: ("too_wide:csat_score",), 10: ("bad_row_number",)}
    assert len(ok) + len(bad) == len(records) - 1  # the blank line yields nothing
    by_id = {r.unique_id: r for r in ok}
    assert by_id["T1"].customer_remarks == 'Late, but "ok"'
    assert by_id["T7"].agent_name is None and by_id["T7"].item_price == "0.5"
    assert by_id["X3"].channel_name == "multi\nline remark, with comma"
