"""Rule checks and score predictions on small made-up tables, against values
worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import LOAD_1, raw_rows
from ticketyard.operators import analytics, quality, tickets
from ticketyard.schemas import TABLES


def model_tables(spark, **rows: list[dict]):
    """All tables of the model with the given rows; other columns are NULL."""
    tables = {}
    for name in quality.MANDATORY:
        schema = TABLES[name]
        values = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        tables[name] = spark.createDataFrame(values, schema)
    return tables


def test_every_missing_mandatory_value_is_reported(spark):
    tables = model_tables(
        spark,
        agentes=[dict(id_agente=1, agent_name="A"), dict(id_agente=2), dict(agent_name="B"), {}],
        clientes=[dict(id_cliente=1)],
        fact_support_tickets=[dict(id_ticket=5), dict(id_ticket=6, unique_id="x")],
        control_procesos=[dict(id_proceso=9, operacion="INSERT")],
    )
    found = sorted(map(tuple, quality.check_not_null(tables).collect()), key=str)
    assert found == sorted(
        [
            ("agentes", 2, "agent_name"),
            ("agentes", None, "id_agente"),
            ("agentes", None, "id_agente"),
            ("agentes", None, "agent_name"),
            ("control_procesos", 9, "nombre_tabla"),
            ("fact_support_tickets", 5, "unique_id"),
        ],
        key=str,
    )


def test_staged_values_that_break_types_or_widths(spark):
    good = dict(order_date_time="01-08-2023 10:00", item_price="10.5", csat_score="5", channel_name="é" * 25)
    rows = [
        dict(good, unique_id="fine"),
        dict(good, unique_id="wide", channel_name="é" * 26),
        dict(good, unique_id="score", csat_score="5.5"),
        dict(good, unique_id="both", item_price="1,000", order_date_time="2023-08-01 10:00"),
        dict(unique_id="nulls"),
    ]
    found = {r.unique_id: r.violations for r in tickets.staging_violations(raw_rows(spark, rows, LOAD_1)).collect()}
    assert set(found) == {"wide", "score", "both"}
    assert found["wide"] == ["too_wide_channel_name"]
    assert len(found["score"]) == 1 and "csat_score" in found["score"][0]
    assert len(found["both"]) == 2 and found["both"] == sorted(found["both"])


def test_predicted_scores_do_not_depend_on_partitions(spark):
    start = dt.datetime(2023, 8, 1, 10)
    rows = [
        dict(id_ticket=i, unique_id=str(i), id_canal=i % 2, csat_score=None if i % 10 == 0 else (5 if i % 2 else 1), order_date_time=start)
        for i in range(600)
    ]
    fact = model_tables(spark, fact_support_tickets=rows)["fact_support_tickets"]
    predictions, metrics = analytics.csat_prediction(fact)
    assert {r.id_ticket: r.predicted_csat for r in predictions.collect()} == {i: 1 for i in range(0, 600, 10)}
    assert metrics["holdout_accuracy"] == 1.0 > metrics["baseline_accuracy"]
    assert analytics.csat_prediction(fact.repartition(5, "unique_id"))[1] == metrics
