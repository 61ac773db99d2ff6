"""Loads of many batches at once, and jobs that update stored rows. All rows are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ticketyard import warehouse
from ticketyard.operators import dimensions as dims
from ticketyard.operators import key_filter
from ticketyard.operators.key_filter import rows_with_keys
from ticketyard.operators.quality import stale_report_periods
from ticketyard.operators.staging import normalized
from ticketyard.operators.tickets import batch_counts, candidates, quarantine_backlog
from ticketyard.plans import loading, upkeep
from ticketyard.schemas import STAGING, STAGING_TEXT_FIELDS, TABLES
from ticketyard.session import new_run_folder
from ticketyard.warehouse import Warehouse

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 3, 1, 10)
NOW = dt.datetime(2026, 1, 1)
MODEL = ["agentes", "clientes", "productos", "categorias", "canales", "fact_support_tickets"]


def staged(spark, rows):
    """Staging from (day, field values); missing fields are null."""
    return normalized(spark.createDataFrame([tuple(r.get(c) for c in STAGING_TEXT_FIELDS) + (r.get("row_number"), START + day * DAY) for day, r in rows], STAGING))


def given(spark, label, **tables):
    """A warehouse with rows given by table, as dicts of their values."""
    wh = Warehouse(spark, new_run_folder(spark, label))
    for name, rows in tables.items():
        wh.append(name, spark.createDataFrame([tuple(r.get(c) for c in TABLES[name].names) for r in rows], TABLES[name]))
    return wh


def counted(staging):
    """The same staging, and a function that says how often its rows were read."""
    spark, n = staging.sparkSession, staging.count()
    read = spark.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return staging.mapInArrow(run, staging.schema), lambda: read.value / n


def random_batches(rnd):
    rows = []
    for n in range(260):
        row = {
            "unique_id": rnd.choice([f"t{rnd.randint(1, 70)}"] * 9 + [None]), "agent_name": rnd.choice(["Ana", "Ben", "Cem", "É" * 51, None]), "supervisor": rnd.choice(["S1", "S" * 101, None]),
            "tenure_bucket": rnd.choice(["0-30", "x" * 51]), "customer_city": rnd.choice(["Lima", "Twin", "Rome", None]), "product_category": rnd.choice(["Books", "B" * 101]),
            "category": rnd.choice(["Returns", "Orders", None]), "sub_category": rnd.choice(["Delay", None]), "channel_name": rnd.choice(["Email", "Chat", "C" * 51]),
            "order_date_time": rnd.choice(["01-02-2024 10:00"] * 5 + ["soon"]), "item_price": rnd.choice(["1.005", "7"]), "csat_score": rnd.choice(["5", "3", "9"]), "row_number": n,
        }
        rows.append((rnd.randint(0, 4), row))
    return rows


def test_one_pass_over_all_batches_equals_loading_them_in_turn(spark):
    rows = random_batches(random.Random(11))
    start = {
        "clientes": [{"id_cliente": 1, "customer_city": "Twin"}, {"id_cliente": 2, "customer_city": "Twin"}],
        "agentes": [{"id_agente": 5, "agent_name": "Ben", "supervisor": "S9"}], "fact_support_tickets": [{"id_ticket": 1, "unique_id": "t1"}],
    }
    staging = staged(spark, rows)
    one, turns = given(spark, "one-pass", **start), given(spark, "in-turn", **start)
    load = loading.load_backlog(one, staging)
    waiting, counts = Counter(), {}
    for day in range(5):
        batch, when = staged(spark, [r for r in rows if r[0] == day]), START + day * DAY
        known = {r.unique_id for r in turns.table("fact_support_tickets").collect()}
        step = loading.model_load_run(turns, batch, when).steps[-1]
        waiting.update((r.load_timestamp, r.row_number, r.unique_id, tuple(r.reasons)) for r in step.rejected.collect())
        own = [r for d, r in rows if d == day]
        counts[when] = (len(own), sum(r["unique_id"] in known for r in own), step.rejected.count(), step.inserted)

    def named(wh):
        """The model's rows by name instead of by id."""
        fact = wh.table("fact_support_tickets")
        for table, key, name in [("agentes", "id_agente", "agent_name"), ("clientes", "id_cliente", "customer_city"), ("productos", "id_producto", "product_category"), ("canales", "id_canal", "channel_name")]:
            fact = fact.join(wh.table(table).select(key, name), key, "left").drop(key)
        fact = fact.join(wh.table("categorias").select("id_categoria", "category", "sub_category"), "id_categoria", "left").drop("id_categoria", "id_ticket")
        tables = [fact] + [wh.table(t).drop(wh.table(t).columns[0]) for t in MODEL[:-1]] + [wh.table("control_procesos").drop("id_proceso")]
        return [Counter(map(tuple, t.select(*sorted(t.columns)).collect())) for t in tables]

    for found, expected in zip(named(one), named(turns)):
        assert found == expected
    backlog = quarantine_backlog(load.fates).collect()
    assert Counter((r.load_timestamp, r.row_number, r.unique_id, tuple(r.reasons)) for r in backlog) == waiting and len(waiting) > 50
    loaded_at = {r.unique_id: r.fecha_creacion for r in load.tickets.collect()}
    assert all(r.loaded_at == loaded_at.get(r.unique_id) and (r.loaded_at is None or r.loaded_at > r.load_timestamp) for r in backlog)
    assert {r[0]: tuple(r[1:]) for r in batch_counts(staging, load.fates).collect()} == counts
    again = loading.load_backlog(one, staging)
    assert again.tickets.count() == 0 and all(rows.count() == 0 for rows in again.members.values())


def test_staging_is_read_once_for_all_dimensions(spark):
    staging, reads = counted(staged(spark, random_batches(random.Random(3))))
    names = dims.staged_names(staging)
    assert reads() == 1
    wh = given(spark, "reads", agentes=[{"id_agente": 5, "agent_name": "Ben"}])
    loading.load_backlog(wh, staging, names=names)
    upkeep.refresh_tickets(wh, staging, NOW, names)
    assert reads() <= 6


def test_names_stand_for_the_staged_rows(spark):
    rows = random_batches(random.Random(4))
    rows += [(5, {}), (5, {"agent_name": "Ana", "supervisor": "S3"}), (6, {"category": "Returns"}), *rows[:40]]
    staging = staged(spark, rows)
    names = dims.staged_names(staging)
    for spec in dims.DIMENSIONS:
        dim = given(spark, "names", canales=[{"id_canal": 1, "channel_name": "Chat"}]).table(spec.table)
        for operator in (dims.flagged_members, dims.members_by_batch):
            found, expected = (Counter(map(str, operator(t, dim, spec).collect())) for t in (dims.names_of(names, spec), staging))
            assert found == expected and found
    agents = given(spark, "names").table("agentes")
    found, expected = ({str(r) for r in dims.agent_attribute_conflicts(t, agents).collect()} for t in (dims.names_of(names, dims.AGENTS), staging))
    assert found == expected and len(found) > 5


def test_key_filter_cuts_the_table_before_it_is_shuffled(spark, monkeypatch):
    table = spark.range(20_000).selectExpr("concat('k', id) as key", "id")
    keys = spark.createDataFrame([(f"k{i}",) for i in range(0, 30_000, 100)] + [("k100",), (None,)], "key string")
    assert {r.id for r in rows_with_keys(table, keys, "key").collect()} == set(range(0, 20_000, 100))
    assert rows_with_keys(table, keys.limit(0), "key").count() == 0
    near = {r.id for r in rows_with_keys(table, keys, "key", exact=False).collect()}
    assert near >= set(range(0, 20_000, 100)) and len(near) < 3000
    monkeypatch.setattr(key_filter, "MOST_BITMAPS", 1)
    many = table.where("id % 2 = 0").select("key")
    assert {r.id for r in rows_with_keys(table, many, "key").collect()} == set(range(0, 20_000, 2))


def test_candidates_shuffle_staged_rows_once(spark):
    # staged ids are neither made distinct nor joined on their own
    staging = staged(spark, [(0, {"unique_id": u, "row_number": i}) for i, u in enumerate(["a", "a", "b", "c", "c", None, None])])
    fact = given(spark, "candidates", fact_support_tickets=[{"id_ticket": i, "unique_id": u} for i, u in enumerate("bxb")]).table("fact_support_tickets")
    found = candidates(staging, fact)
    assert sorted(r.row_number for r in found.collect()) == [0, 1, 3, 4, 5, 6]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join LeftAnti") == 1
    assert "/keys-" not in str(found.inputFiles())


@pytest.fixture(scope="module")
def agent_rows():
    return [
        {"id_agente": 1, "agent_name": "Ana", "supervisor": "S1", "manager": "M1", "tenure_bucket": "0-30", "fecha_creacion": START},
        {"id_agente": 2, "agent_name": "Ben", "supervisor": "S1", "manager": None, "tenure_bucket": "0-30", "fecha_creacion": START, "fecha_actualizacion": START + 2 * DAY},
        {"id_agente": 3, "agent_name": "Cem", "supervisor": "S1", "manager": "M1"},
    ]


def test_known_agents_take_the_latest_value_of_each_column(spark, agent_rows):
    staging = staged(spark, [
        (1, {"agent_name": "Ana", "supervisor": "S2", "manager": "M9"}), (2, {"agent_name": "Ana", "supervisor": "S4"}), (2, {"agent_name": "Ana", "supervisor": "S3", "manager": "M" * 101}),
        (0, {"agent_name": "Ana", "tenure_bucket": "old"}),  # as old as the row itself
        (2, {"agent_name": "Ben", "supervisor": "S7"}), (3, {"agent_name": "Ben", "supervisor": "S0"}), (3, {"agent_name": "Ben", "supervisor": "S1"}),
        (-9, {"agent_name": "Cem", "tenure_bucket": "", "manager": "M1"}), (1, {"agent_name": "new", "supervisor": "S2"}), (-8, {"agent_name": "Cem", "tenure_bucket": "> 90"}),
    ])
    wh = given(spark, "agents", agentes=agent_rows)
    found = {r.agent_name: (r.supervisor, r.manager, r.tenure_bucket, r.fecha_creacion, r.fecha_actualizacion) for r in upkeep.refresh_agents(wh, staging, NOW).collect()}
    assert found == {"Ana": ("S3", "M9", "0-30", START, NOW), "Cem": ("S1", "M1", "> 90", None, NOW)}
    assert {r.agent_name: r.supervisor for r in wh.table("agentes").collect()} == {"Ana": "S3", "Ben": "S1", "Cem": "S1"}
    log = {r.mensaje for r in wh.table("control_procesos").collect()}
    assert log == {"Campos afectados: \nSupervisor: S1 -> S3\nManager: M1 -> M9\n", "Campos afectados: \n"}
    assert upkeep.refresh_agents(wh, staging, NOW + DAY).count() == 0


def test_repeated_cities_are_merged(spark):
    cities = [(1, "Lima"), (2, "Rome"), (3, "Lima"), (4, None), (5, None), (6, ""), (7, ""), (8, "Lima"), (9, "lima")]
    tickets = [(i, f"t{i}", [1, 3, 3, 8, 4, None, 2, 77][i]) for i in range(8)]
    wh = given(spark, "cities", clientes=[{"id_cliente": i, "customer_city": c} for i, c in cities],
               fact_support_tickets=[{"id_ticket": i, "unique_id": u, "id_cliente": c} for i, u, c in tickets])
    assert {tuple(r) for r in upkeep.merge_cities(wh, NOW).collect()} == {(3, "Lima", 1, 2), (8, "Lima", 1, 1)}
    assert {r.id_ticket: r.id_cliente for r in wh.table("fact_support_tickets").collect()} == {0: 1, 1: 1, 2: 1, 3: 1, 4: 4, 5: None, 6: 2, 7: 77}
    assert {r.id_cliente for r in wh.table("clientes").collect()} == {1, 2, 4, 5, 6, 7, 9}
    log = Counter((r.nombre_tabla, r.operacion) for r in wh.table("control_procesos").collect())
    assert log == {("FACT_SUPPORT", "UPDATE"): 3, ("CLIENTES", "DELETE"): 2}
    assert upkeep.merge_cities(wh, NOW).count() == 0


def test_loaded_tickets_take_over_corrections(spark, agent_rows):
    base = {"order_date_time": "01-02-2024 10:00", "csat_score": "4", "item_price": "2.50", "agent_name": "Ana", "customer_city": "Lima", "category": "Orders", "sub_category": "Delay"}
    wh = given(spark, "resent", agentes=agent_rows)
    loading.model_load_run(wh, staged(spark, [(0, {**base, "unique_id": u}) for u in "abcdef"]), START)
    staging = staged(spark, [
        (0, {**base, "unique_id": "a", "csat_score": "1"}),  # not later than the load
        (1, {**base, "unique_id": "a", "csat_score": "2"}), (2, {**base, "unique_id": "a", "csat_score": None, "agent_name": "Zoe", "channel_name": "Chat"}), (3, {**base, "unique_id": "a", "csat_score": "9"}),
        (1, {**base, "unique_id": "b", "item_price": "3"}), (2, {**base, "unique_id": "b", "item_price": "4"}), (2, {**base, "unique_id": "b", "item_price": "5"}),
        (1, {**base, "unique_id": "c"}), (1, {**base, "unique_id": "D", "csat_score": "1"}), (4, {**base, "unique_id": "e", "customer_remarks": "late"}), (1, {**base, "unique_id": None}),
    ])
    found = {r.unique_id: r for r in upkeep.refresh_tickets(wh, staging, NOW).collect()}
    assert set(found) == {"a", "b", "e"}
    assert (found["a"].resent_at, found["a"].csat_score, found["a"].agent_name, found["a"].channel_name, found["a"].customer_city) == (START + 2 * DAY, None, "Zoe", "Chat", "Lima")
    assert (found["b"].resent_at, found["b"].item_price) == (START + DAY, Decimal("3.00"))
    fact = {r.unique_id: r for r in wh.table("fact_support_tickets").collect()}
    assert len(fact) == 6 and fact["e"].customer_remarks == "late" and fact["a"].fecha_creacion == START and fact["b"].item_price == Decimal("3.00")
    log = {r.mensaje for r in wh.table("control_procesos").where("operacion = 'UPDATE'").collect()}
    zoe = wh.table("agentes").where("agent_name = 'Zoe'").first().id_agente
    assert log == {f"ID Ticket: {fact['a'].id_ticket}. Campos afectados: \nID_Agente: 1 -> {zoe}\nCSAT_Score: 4 -> \n",
                   f"ID Ticket: {fact['b'].id_ticket}. Campos afectados: \nItem_Price: 2.5 -> 3\n", f"ID Ticket: {fact['e'].id_ticket}. Campos afectados: \n"}
    assert upkeep.refresh_tickets(wh, staging, NOW + DAY).count() == 0


def test_stale_periods_are_regenerated_together(spark):
    rnd = random.Random(5)
    midnight = dt.datetime(2024, 3, 1)
    bounds = [(midnight + a * DAY, midnight + b * DAY) for a, b in [(0, 0), (0, 9), (3, 5), (5, 12), (20, 25), (9, 2)]]
    made = midnight + 15 * DAY
    reports = [{"id_reporte": i, "fecha_inicio": a, "fecha_fin": b, "total_tickets": 1, "fecha_generacion": made} for i, (a, b) in enumerate([*bounds, bounds[1]], 1)]
    tickets = [{"id_ticket": i, "unique_id": str(i), "id_canal": rnd.choice([1, 2, None]), "order_date_time": midnight + rnd.random() * 19 * DAY, "csat_score": rnd.choice([1, 4, None]),
                "item_price": Decimal(rnd.randint(0, 999)) / 100, "fecha_creacion": made + rnd.randint(-1, 1) * DAY} for i in range(60)]
    wh = given(spark, "stale", reportes_resumen=reports, fact_support_tickets=tickets, canales=[{"id_canal": 1, "channel_name": "Email"}, {"id_canal": 2, "channel_name": "Chat"}])
    stale = {(r[0], r[1]) for r in stale_report_periods(wh.table("reportes_resumen"), wh.table("fact_support_tickets")).collect()}
    assert 1 < len(stale) < 5
    rows = upkeep.replace_periods(wh, spark.createDataFrame(list(stale), "fecha_inicio timestamp_ntz, fecha_fin timestamp_ntz"), NOW).collect()
    expected = {}
    for a, b in stale:
        for ticket in tickets:
            if a <= ticket["order_date_time"] <= b + DAY - dt.timedelta(seconds=1):
                expected.setdefault((a, b, {1: "Email", 2: "Chat", None: None}[ticket["id_canal"]]), []).append(ticket)

    def mean(values):
        values = [Decimal(v) for v in values if v is not None]
        return (sum(values) / len(values)).quantize(Decimal("0.01"), "ROUND_HALF_UP") if values else None

    expected = {k: (len(v), mean([t["csat_score"] for t in v]), mean([t["item_price"] for t in v])) for k, v in expected.items()}
    assert {(r.fecha_inicio, r.fecha_fin, r.channel_name): (r.total_tickets, r.promedio_csat, r.promedio_precio) for r in rows} == expected
    table = wh.table("reportes_resumen").collect()
    assert len({r.id_reporte for r in table}) == len(table) == len(rows) + sum((r["fecha_inicio"], r["fecha_fin"]) not in stale for r in reports)
    assert stale_report_periods(wh.table("reportes_resumen"), wh.table("fact_support_tickets").withColumn("fecha_creacion", F.least("fecha_creacion", F.lit(NOW)))).count() == 0


def test_a_change_rewrites_only_its_partition(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "PART_ROWS", 10)
    wh = given(spark, "parts", canales=[{"id_canal": i, "channel_name": f"c{i}"} for i in range(50)])

    def files():
        rows = spark.read.parquet(wh.root + "/canales/all").select("part", F.input_file_name().alias("file")).distinct()
        return {r.part: r.file for r in rows.collect()}

    row = spark.createDataFrame([(12, "new", None)], TABLES["canales"])
    wh.update("canales", row)
    before = files()
    wh.update("canales", row.withColumn("channel_name", F.lit("newer")), spark.createDataFrame([(13,)], "id_canal long"))
    after = files()
    assert {p for p in before if before[p] != after[p]} == {1} and set(after) == set(range(5))
    wh.update("canales", removed=spark.range(20, 30).withColumnRenamed("id", "id_canal"))
    wh.append("canales", spark.createDataFrame([(70, "added", None)], TABLES["canales"]))
    expected = {i: f"c{i}" for i in range(50) if i // 10 != 2 and i != 13} | {12: "newer", 70: "added"}
    assert {r.id_canal: r.channel_name for r in wh.table("canales").collect()} == expected
    wh.truncate("canales")
    assert wh.table("canales").count() == 0


def test_first_change_is_written_with_the_table(spark):
    cities = [{"id_cliente": i, "customer_city": c} for i, c in enumerate(["Lima", "Quito", "Cusco"], 1)]
    wh = given(spark, "test-first", clientes=cities)
    nothing = spark.createDataFrame([], TABLES["clientes"])
    wh.update("clientes", nothing, nothing)
    assert not wh.has_folder(f"{wh.root}/clientes/all")
    wh.update("clientes", spark.createDataFrame([(2, "Loja", None), (4, "Tena", None)], TABLES["clientes"]), wh.table("clientes").where("id_cliente = 3"))
    assert {(r.id_cliente, r.customer_city) for r in wh.table("clientes").collect()} == {(1, "Lima"), (2, "Loja"), (4, "Tena")}
