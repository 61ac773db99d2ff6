"""Agents, open tickets and past states over time, against plain versions. All
rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.test_upkeep import DAY, START, given, staged
from ticketyard.operators import history
from ticketyard.plans.changes import apply_changes
from ticketyard.operators import changes as ch
from ticketyard.plans.report_jobs import load_report_lines
from ticketyard.schemas import TICKET_CHANGES

FIELDS = ["supervisor", "manager", "tenure_bucket"]


@pytest.fixture(scope="module")
def attributes():
    rnd = random.Random(4)
    return [(rnd.randint(0, 12), {"agent_name": rnd.choice(["Ana", "Ben", None]), **{c: rnd.choice(["a", "b", "c", "", None]) for c in FIELDS}}) for _ in range(90)]


def plain_history(rows):
    """(agent, day) -> attributes after each of the agent's batches."""
    periods = {}
    for agent in ("Ana", "Ben"):
        now, found = {c: None for c in FIELDS}, []
        for day in sorted({d for d, r in rows if r["agent_name"] == agent}):
            before = dict(now)
            for c in FIELDS:
                values = {r[c] for d, r in rows if d == day and r["agent_name"] == agent and r[c]}
                if values and now[c] not in values:
                    now[c] = min(values)
            if not found or before != now:
                found.append((START + day * DAY, tuple(now.values())))
        periods[agent] = found
    return periods


def test_agent_history_follows_the_batches(spark, attributes):
    expected = set()
    for agent, found in plain_history(attributes).items():
        ends = [since for since, _ in found[1:]] + [None]
        expected |= {(agent, *values, since, until) for (since, values), until in zip(found, ends)}
    assert {tuple(r) for r in history.agent_history(staged(spark, attributes)).collect()} == expected and len(expected) > 12


def test_scorecard_credits_the_leaders_of_the_load_time(spark, attributes):
    rnd = random.Random(9)
    agents = [{"id_agente": 1, "agent_name": "Ana", "supervisor": "old", "manager": "x"}, {"id_agente": 2, "agent_name": "Ben"}, {"id_agente": 3, "agent_name": "Cem", "supervisor": "", "manager": "y"}]
    tickets = []
    for i in range(150):
        told = START - 60 * DAY + rnd.random() * 90 * DAY
        tickets.append({
            "id_ticket": i, "unique_id": str(i), "id_agente": rnd.choice([1, 2, 3, 9, None]), "order_date_time": rnd.choice([told, told, None]), "csat_score": rnd.choice([1, 4, None]),
            "issue_reported_at": told, "issue_responded": rnd.choice([told + rnd.randint(-5, 90) * dt.timedelta(seconds=7), None]), "fecha_creacion": rnd.choice([START + rnd.randint(-1, 14) * DAY, None])})
    groups = defaultdict(list)
    past, names = plain_history(attributes), {1: "Ana", 2: "Ben", 3: "Cem"}
    for t in tickets:
        if t["order_date_time"] is None:
            continue
        agent = names.get(t["id_agente"])
        then = [v for since, v in past.get(agent, []) if t["fecha_creacion"] and since <= t["fecha_creacion"]]
        now = {"Ana": ("old", "x"), "Cem": (None, "y")}.get(agent, (None, None))
        supervisor, manager = then[-1][:2] if then else now
        month = t["order_date_time"].date().replace(day=1)
        for key in [("agent", manager, supervisor, agent), ("supervisor", manager, supervisor, None), ("manager", manager, None, None), ("total", None, None, None)]:
            groups[(month, *key)].append(t)

    def mean(values):
        return (sum(values) / len(values)).quantize(Decimal("0.01"), "ROUND_HALF_UP") if values else None

    expected = {}
    for key, own in groups.items():
        minutes = [Decimal((t["issue_responded"] - t["issue_reported_at"]) // dt.timedelta(seconds=1)) / 60 for t in own if t["issue_responded"]]
        expected[key] = (len(own), mean([Decimal(t["csat_score"]) for t in own if t["csat_score"]]), mean(minutes))
    wh = given(spark, "scorecard", agentes=agents, fact_support_tickets=tickets)
    found = history.management_scorecard(wh.table("fact_support_tickets"), wh.table("agentes"), staged(spark, attributes)).collect()
    assert len(found) == len(expected) and {tuple(r[:5]): tuple(r[5:]) for r in found} == expected


def test_backlog_counts_open_tickets(spark):
    rnd = random.Random(2)
    first = dt.datetime(2024, 1, 3)
    moments = [first + rnd.choice([k * dt.timedelta(hours=6), rnd.random() * 4 * DAY]) for k in range(-6, 22) for _ in range(4)]
    tickets = [(i, rnd.choice([1, 2, None]), rnd.choice(moments), rnd.choice(moments + [None] * 9)) for i in range(150)] + [(999, 1, None, first)]
    wh = given(spark, "backlog", canales=[{"id_canal": 1, "channel_name": "Email"}],
               fact_support_tickets=[{"id_ticket": i, "unique_id": str(i), "id_canal": c, "issue_reported_at": a, "issue_responded": b} for i, c, a, b in tickets])
    expected = {}
    for channel in ("Email", None):
        own = [(a, max(a, b) if b else None) for _, c, a, b in tickets if a and {1: "Email"}.get(c) == channel]
        for day in range(4):
            start, end = first + day * DAY, first + (day + 1) * DAY
            count = lambda at: sum(a <= at and (b is None or b > at) for a, b in own)
            times = [start] + [t for ab in own for t in ab if t and start <= t < end]
            expected[start.date(), channel] = (
                sum(start <= a < end for a, _ in own), sum(b is not None and start <= b < end for _, b in own),
                sum(a < end and (b is None or b >= end) and b != a for a, b in own), max(map(count, times)))
    found = history.ticket_backlog(wh.table("fact_support_tickets"), wh.table("canales"), first.date(), (first + 3 * DAY).date()).collect()
    assert len(found) == 8 and {(r.day, r.channel_name): (r.reported, r.answered, r.open_at_end, r.peak_open) for r in found} == expected


def test_past_tickets_are_restored_from_the_log(spark):
    """Changes are applied with their audit rows, then undone from these."""
    rnd = random.Random(6)
    tickets = [{"id_ticket": i, "unique_id": f"u{i}", "id_agente": rnd.choice([1, None]), "csat_score": rnd.choice([2, None]), "item_price": rnd.choice([Decimal("0.50"), None]), "fecha_creacion": START} for i in range(30)]
    tickets.append({"id_ticket": 77, "unique_id": "new", "fecha_creacion": START + 50 * DAY})
    wh = given(spark, "as-of", agentes=[{"id_agente": 1, "agent_name": "Ana"}, {"id_agente": 2, "agent_name": "Ben"}], fact_support_tickets=tickets)
    rows = []
    for n in range(1, 90):
        i, gone = rnd.randrange(30), rnd.random() < 0.12
        rows.append((n, i, "DELETE" if gone else "UPDATE", *([None] * 4 if gone else [f"v{n}", rnd.choice([1, 2, None]), rnd.choice([1, 5, None]), rnd.choice([Decimal("12.30"), None])]), START + rnd.randint(1, 40) * DAY, "u @ h"))
    columns = ["unique_id", "id_agente", "csat_score", "item_price"]
    moment = START + 20 * DAY
    state = {t["id_ticket"]: tuple(t.get(c) for c in columns) for t in tickets if t["id_ticket"] != 77}
    deleted = {}
    for n, i, what, *values, at, _ in sorted(rows, key=lambda r: (r[-2], r[0])):
        if at <= moment and i in state:
            if what == "DELETE":
                del state[i]
            else:
                state[i] = tuple(values)
        elif at > moment and what == "DELETE" and i in state:
            deleted.setdefault(i, at)
    apply_changes(wh, ch.TICKET_CHANGES, ch.ticket_requests(spark.createDataFrame(rows, TICKET_CHANGES)))
    found = {r.id_ticket: r for r in history.tickets_as_of(wh.table("fact_support_tickets"), wh.table("control_procesos"), moment).collect()}
    assert set(found) == set(state) and deleted
    for i, values in state.items():
        assert found[i].deleted_at == deleted.get(i)
        # A deletion logs neither agent nor price, which stay unknown unless they changed later.
        known = columns if i not in deleted else ["unique_id", "csat_score"]
        assert [found[i][c] for c in known] == [v for c, v in zip(columns, values) if c in known]


def test_load_report_lines(spark):
    wh = given(spark, "report", canales=[{"id_canal": 1, "channel_name": "Email"}], fact_support_tickets=[
        {"id_ticket": 1, "unique_id": "a", "order_date_time": dt.datetime(2024, 2, 29, 23, 59), "csat_score": 4}, {"id_ticket": 2, "unique_id": "b", "csat_score": 3}])
    wh.append("support_raw", staged(spark, [(0, {}), (0, {}), (3, {}), (1, {})]))  # a Friday, a Monday and a Saturday

    class Tables:
        def __init__(self, warehouse):
            self.spark, self.__class__.__getitem__ = warehouse.spark, lambda _, name: warehouse.table(name)

    found = [r.line for r in load_report_lines(Tables(wh), "1-2-2024", "29-02-2024").orderBy("line_no").collect()]
    assert found == [
        "Fecha validada correctamente: 01-MAR-2024 10:00", "Fecha validada correctamente: 04-MAR-2024 10:00", "Inicio: 01-FEB-2024", "Fin: 29-FEB-2024", "Reporte generado: 1 registros",
        *[f"  {name:<20}: {n:>8}" for name, n in [("Agentes", 0), ("Clientes", 0), ("Productos", 0), ("Categorías", 0), ("Canales", 1)]],
        "Total Tickets: 2", "CSAT Promedio: 3.5", "Precio Promedio: $",
    ]
