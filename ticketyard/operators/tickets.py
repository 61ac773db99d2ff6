"""The ticket load: type staged rows, resolve dimension ids, divert bad rows.

Only candidates reach the typing step: staged rows whose ``unique_id`` is
not in the fact yet (NULL ids included), so a known ticket is skipped before
its values are parsed. A candidate is quarantined, with every reason, when

* its id is NULL (``null_id``) or on more than one candidate row
  (``repeated_id``; every copy is diverted);
* a non-null time, date, price, handling time or score fails typing
  (``bad_<column>``);
* ``order_id`` or ``agent_shift`` exceeds 50 UTF-8 bytes
  (``too_wide_<column>``);
* its city equals more than one customer row (``ambiguous_city``), which
  would multiply the ticket in the lookup.

Dimension ids are looked up by exact text; a category needs both category
and sub-category to be equal, so a NULL sub-category never matches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketyard.functions.times import wall_time
from ticketyard.functions.ids import with_dense_ids
from ticketyard.functions.parse import (
    parse_day_first_timestamp,
    parse_money,
    parse_score,
    parse_year_first_date,
)
from ticketyard.functions.text import too_wide
from ticketyard.operators.key_filter import rows_with_keys
from ticketyard.schemas import MODEL_WIDTHS, STAGING_TEXT_FIELDS

TIME_FIELDS = ["order_date_time", "issue_reported_at", "issue_responded"]


def typed_values(df: DataFrame) -> list[Column]:
    """Typed versions of the seven converted fields, named ``t_<field>``."""
    cols = [parse_day_first_timestamp(c).alias(f"t_{c}") for c in TIME_FIELDS]
    cols.append(parse_year_first_date("survey_response_date").alias("t_survey_response_date"))
    cols.append(parse_money("item_price").alias("t_item_price"))
    cols.append(parse_money("connected_handling_time").alias("t_connected_handling_time"))
    cols.append(parse_score("csat_score").alias("t_csat_score"))
    return cols


TYPED = TIME_FIELDS + [
    "survey_response_date",
    "item_price",
    "connected_handling_time",
    "csat_score",
]


def typing_failures() -> list[Column]:
    """'bad_<column>' codes for values present but not typeable (needs the
    ``t_`` columns of :func:`typed_values`)."""
    return [
        F.when(F.col(c).isNotNull() & F.col(f"t_{c}").isNull(), F.lit(f"bad_{c}")) for c in TYPED
    ]


def with_typing(df: DataFrame) -> DataFrame:
    return df.select("*", *typed_values(df))


def candidates(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged rows whose unique_id is not in the fact (NULL ids kept). The fact's
    ids are cut down to about the staged ones before they are shuffled."""
    known = rows_with_keys(fact.select("unique_id"), staging, "unique_id", exact=False)
    return staging.join(known, "unique_id", "left_anti")


def city_lookup(clientes: DataFrame) -> DataFrame:
    """One row per non-null city: its id when unique, and how many rows hold it."""
    return (
        clientes.where(F.col("customer_city").isNotNull())
        .groupBy("customer_city")
        .agg(F.min("id_cliente").alias("_city_id"), F.count(F.lit(1)).alias("_city_rows"))
    )


def _apart() -> Column:
    """Keeps rows without an id from forming one large group."""
    return F.when(F.col("unique_id").isNull(), F.col("row_number"))


def assess_candidates(cands: DataFrame, clientes: DataFrame, per_batch: bool = False) -> DataFrame:
    """Candidates with typed ``t_`` columns, the resolved city id and
    ``reasons`` (an empty array for an insertable row). ``per_batch`` judges each
    load_timestamp alone, so that an id may come again in another batch."""
    together = ["unique_id", "load_timestamp"] if per_batch else ["unique_id"]
    with_counts = cands.withColumn("_copies", F.count("unique_id").over(Window.partitionBy(*together, _apart())))
    with_city = with_counts.join(city_lookup(clientes), "customer_city", "left")
    typed = with_typing(with_city)
    reasons = [
        F.when(F.col("unique_id").isNull(), F.lit("null_id")),
        F.when(F.col("_copies") > 1, F.lit("repeated_id")),
        *typing_failures(),
        F.when(too_wide("order_id", 50), F.lit("too_wide_order_id")),
        F.when(too_wide("agent_shift", 50), F.lit("too_wide_agent_shift")),
        F.when(F.col("_city_rows") > 1, F.lit("ambiguous_city")),
    ]
    return typed.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons)))))


def quarantined(assessed: DataFrame) -> DataFrame:
    """Rejected candidates: the staged fields plus ``reasons``."""
    return assessed.where(F.size("reasons") > 0).select(
        *STAGING_TEXT_FIELDS, "row_number", "load_timestamp", "reasons"
    )


LOADED = [
    "id_agente", "id_cliente", "id_producto", "id_categoria", "id_canal", "order_id", "order_date_time", "issue_reported_at", "issue_responded",
    "survey_response_date", "customer_remarks", "item_price", "connected_handling_time", "agent_shift", "csat_score",
]


def ticket_values(
    assessed: DataFrame, agentes: DataFrame, productos: DataFrame, categorias: DataFrame, canales: DataFrame
) -> DataFrame:
    """The ``LOADED`` columns of the fact for the insertable candidates, ids
    resolved, with their unique_id and load_timestamp. Where ``agentes`` has a
    column known_since, batches before that time don't know the agent."""
    ok = assessed.where(F.size("reasons") == 0)
    since = F.col("known_since") if "known_since" in agentes.columns else F.lit(None).cast("timestamp_ntz")
    agents = agentes.select(F.col("agent_name").alias("_agent"), "id_agente", since.alias("_since"))
    products = productos.select("product_category", F.col("id_producto"))
    cats = categorias.select(
        F.col("category").alias("_cat"), F.col("sub_category").alias("_sub"), "id_categoria"
    )
    chans = canales.select("channel_name", "id_canal")
    joined = (
        ok.join(agents, F.col("agent_name") == F.col("_agent"), "left")
        .join(products, "product_category", "left")
        .join(cats, (ok["category"] == cats["_cat"]) & (ok["sub_category"] == cats["_sub"]), "left")
        .join(chans, "channel_name", "left")
    )
    known = F.col("_since").isNull() | (F.col("_since") <= F.col("load_timestamp"))
    values = {"id_agente": F.when(known, F.col("id_agente")), "id_cliente": F.col("_city_id")} | {c: F.col(f"t_{c}") for c in TYPED}
    return joined.select("unique_id", "load_timestamp", *[values.get(c, F.col(c)).alias(c) for c in LOADED])


def unnumbered_tickets(
    assessed: DataFrame,
    agentes: DataFrame,
    productos: DataFrame,
    categorias: DataFrame,
    canales: DataFrame,
    load_time: dt.datetime | Column,
) -> DataFrame:
    """Fact rows for the insertable candidates, ids resolved, without their own."""
    created = load_time if isinstance(load_time, Column) else wall_time(load_time)
    return ticket_values(assessed, agentes, productos, categorias, canales).select(
        "unique_id", *LOADED, F.lit(None).cast("decimal(10,2)").alias("response_time_minutes"), created.alias("fecha_creacion")
    )


def new_ticket_rows(
    assessed: DataFrame,
    agentes: DataFrame,
    productos: DataFrame,
    categorias: DataFrame,
    canales: DataFrame,
    load_time: dt.datetime | Column,
    after_id: int,
) -> DataFrame:
    """Fact rows for the insertable candidates, ids resolved, numbered after
    ``after_id``."""
    rows = unnumbered_tickets(assessed, agentes, productos, categorias, canales, load_time)
    numbered = with_dense_ids(rows, "id_ticket", after_id, ["unique_id"])
    return numbered.select("id_ticket", *[c for c in rows.columns])


def batch_fates(staging: DataFrame, fact: DataFrame, clientes: DataFrame) -> DataFrame:
    """What happens to each staged row that the fact doesn't know yet, if its
    batches (load_timestamp) are loaded one after another: the assessed row with
    ``inserted_at``, the first batch in which its id passes all checks.

    Whether a row passes depends on its own batch alone, so the batches needn't
    be loaded to know. Up to that batch an id's rows are quarantined, later ones
    are known. An id that never passes has no ``inserted_at``."""
    assessed = assess_candidates(candidates(staging, fact), clientes, per_batch=True)
    passed = F.when(F.size("reasons") == 0, F.col("load_timestamp"))
    return assessed.withColumn("inserted_at", F.min(passed).over(Window.partitionBy("unique_id", _apart())))


def batch_counts(staging: DataFrame, fates: DataFrame) -> DataFrame:
    """How many staged rows of each batch were known, quarantined or inserted."""
    inserted = F.coalesce(F.col("load_timestamp") == F.col("inserted_at"), F.lit(False))
    waiting = F.col("inserted_at").isNull() | (F.col("load_timestamp") < F.col("inserted_at"))
    unknown = fates.groupBy("load_timestamp").agg(F.count_if(waiting).alias("quarantined_rows"), F.count_if(inserted).alias("inserted_rows"))
    counts = staging.groupBy("load_timestamp").agg(F.count("*").alias("staged_rows")).join(unknown, "load_timestamp", "left").na.fill(0)
    known = F.col("staged_rows") - F.col("quarantined_rows") - F.col("inserted_rows")
    return counts.select("load_timestamp", "staged_rows", known.alias("known_rows"), "quarantined_rows", "inserted_rows")


def quarantine_backlog(fates: DataFrame) -> DataFrame:
    """The rows that are quarantined when their batch loads, and the later batch
    that has inserted the same id, if any."""
    waiting = F.col("inserted_at").isNull() | (F.col("load_timestamp") < F.col("inserted_at"))
    return fates.where(waiting).select("load_timestamp", "row_number", "unique_id", "reasons", F.col("inserted_at").alias("loaded_at"))


def staging_violations(staging: DataFrame) -> DataFrame:
    """Every staged row (loaded ids included) with at least one typing or
    width violation, with a sorted ``violations`` array."""
    typed = with_typing(staging)
    checks = typing_failures() + [
        F.when(too_wide(c, MODEL_WIDTHS[c]), F.lit(f"too_wide_{c}")) for c in STAGING_TEXT_FIELDS
    ]
    flagged = typed.withColumn(
        "violations", F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    )
    return flagged.where(F.size("violations") > 0).select(
        *STAGING_TEXT_FIELDS, "row_number", "load_timestamp", "violations"
    )
