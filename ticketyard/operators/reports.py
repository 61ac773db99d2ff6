"""Period summaries, the channel pivot and warehouse statistics.

Averages are exact means of the non-null values, rounded once, half away
from zero, to two places (see ``ticketyard.functions.numbers``). Labels come
from left joins, so a NULL or unmatched id gives a NULL label and NULL
labels form their own groups. The dimensions joined here are bounded by the
business vocabulary (categories, channels) or by the agent roster; Spark's
adaptive execution turns those joins into broadcasts at run time when the
measured side is small, and keeps a shuffle join otherwise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.functions.times import wall_time
from ticketyard.functions.numbers import rounded_ratio, scaled_units

def last_second() -> Column:
    """The interval 23:59:59 that closes a period's last day."""
    return F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59))
SUMMARY_COLUMNS = [
    "fecha_inicio",
    "fecha_fin",
    "category_name",
    "channel_name",
    "agent_name",
    "total_tickets",
    "promedio_csat",
    "promedio_precio",
    "promedio_respuesta",
]
LABELS = ["category_name", "channel_name", "agent_name"]
MICROS_PER_MINUTE = 60_000_000


def in_period(order_time: Column, start: Column, end: Column) -> Column:
    """order time from start through end + 23:59:59, inclusive (NULL never)."""
    return order_time.between(start, end + last_second())


def labelled(fact: DataFrame, categorias: DataFrame, canales: DataFrame, agentes: DataFrame) -> DataFrame:
    """Tickets with category, channel and agent names (left joins)."""
    cats = categorias.select("id_categoria", F.col("category").alias("category_name"))
    chans = canales.select("id_canal", F.col("channel_name"))
    agents = agentes.select("id_agente", "agent_name")
    return (
        fact.join(cats, "id_categoria", "left")
        .join(chans, "id_canal", "left")
        .join(agents, "id_agente", "left")
    )


def response_minutes_units(derive: bool) -> Column:
    """Response time in exact integer units and the unit size in minutes."""
    if derive:
        # wall-clock difference of two zone-less times: no time zone involved
        diff = F.timestamp_diff("MICROSECOND", F.col("issue_reported_at"), F.col("issue_responded"))
        return diff.cast("decimal(38,0)")
    return scaled_units("response_time_minutes", 2)


PARTIALS = ["_n", "_csat_sum", "_csat_n", "_price_sum", "_price_n", "_resp_sum", "_resp_n"]


def partial_measures(derive_response_time: bool = False) -> list[Column]:
    """Decomposable pieces of the summary measures: counts and exact sums,
    which can be summed again after a first aggregation."""
    resp = response_minutes_units(derive_response_time)
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("csat_score").cast("decimal(38,0)")).alias("_csat_sum"),
        F.count("csat_score").alias("_csat_n"),
        F.sum(scaled_units("item_price", 2)).alias("_price_sum"),
        F.count("item_price").alias("_price_n"),
        F.sum(resp).alias("_resp_sum"),
        F.count(resp).alias("_resp_n"),
    ]


def merged_partials() -> list[Column]:
    return [F.sum(c).alias(c) for c in PARTIALS]


def finished_measures(derive_response_time: bool = False) -> list[Column]:
    resp_unit = MICROS_PER_MINUTE if derive_response_time else 100
    return [
        F.col("_n").cast("long").alias("total_tickets"),
        rounded_ratio(F.col("_csat_sum"), F.col("_csat_n"), 2, "decimal(5,2)").alias("promedio_csat"),
        rounded_ratio(F.col("_price_sum"), F.col("_price_n"), 2, "decimal(10,2)", per_unit=100).alias(
            "promedio_precio"
        ),
        rounded_ratio(F.col("_resp_sum"), F.col("_resp_n"), 2, "decimal(10,2)", per_unit=resp_unit).alias(
            "promedio_respuesta"
        ),
    ]


IDS = ["id_categoria", "id_canal", "id_agente"]


def _summarise(tickets: DataFrame, categorias, canales, agentes, extra_keys: list[str], derive: bool) -> DataFrame:
    """Aggregate by dimension ids first, then label and merge.

    Ids map to at most one label each, and counts and sums are
    decomposable, so grouping on ids before the joins gives the same result
    while the joins see one row per id combination instead of one per
    ticket; the hot agent never meets a join."""
    by_ids = tickets.groupBy(*extra_keys, *IDS).agg(*partial_measures(derive))
    return (
        labelled(by_ids, categorias, canales, agentes)
        .groupBy(*extra_keys, *LABELS)
        .agg(*merged_partials())
    )


def summary_report(
    fact: DataFrame,
    categorias: DataFrame,
    canales: DataFrame,
    agentes: DataFrame,
    start: dt.date | dt.datetime,
    end: dt.date | dt.datetime,
    derive_response_time: bool = False,
) -> DataFrame:
    """Tickets and averages per (category, channel, agent) for one period.

    The period filter reaches the Parquet scan; tickets are aggregated per
    dimension ids (partial per task), then labelled and merged."""
    s, e = wall_time(start), wall_time(end)
    tickets = fact.where(in_period(F.col("order_date_time"), s, e))
    grouped = _summarise(tickets, categorias, canales, agentes, [], derive_response_time)
    return grouped.select(
        s.alias("fecha_inicio"), e.alias("fecha_fin"), *LABELS, *finished_measures(derive_response_time)
    )


def monthly_summary_series(
    fact: DataFrame,
    categorias: DataFrame,
    canales: DataFrame,
    agentes: DataFrame,
    first_month: dt.date = dt.date(2023, 1, 1),
    last_month: dt.date = dt.date(2025, 12, 1),
) -> DataFrame:
    """The period summary for every calendar month, in one aggregation.

    Months do not overlap, so each ticket belongs to at most one month: the
    month is a grouping column instead of one job per month."""
    odt = F.col("order_date_time")
    month = F.trunc(F.to_date(odt), "month")
    # a month's period ends at its last day 23:59:59: later fractions of the
    # final second fall outside every month
    within_day = odt <= F.to_date(odt).cast("timestamp_ntz") + last_second()
    last_end = dt.datetime(last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1)
    tickets = fact.where(
        (odt >= wall_time(first_month)) & (odt < wall_time(last_end)) & within_day
    ).withColumn("_month", month.cast("timestamp_ntz"))
    grouped = _summarise(tickets, categorias, canales, agentes, ["_month"], False)
    month_end = F.date_sub(F.add_months(F.to_date("_month"), 1), 1)
    return grouped.select(
        F.col("_month").alias("fecha_inicio"),
        month_end.cast("timestamp_ntz").alias("fecha_fin"),
        *LABELS,
        *finished_measures(False),
    )


def channel_pivot(fact: DataFrame, categorias: DataFrame, canales: DataFrame) -> DataFrame:
    """Tickets per category for exactly 'Email', 'Inbound' and 'Outcall'.

    Inner joins: tickets lacking a category or channel row are left out; a
    category seen only on other channels keeps a row of zeros. Conditional
    counts replace ``pivot`` so no job is spent discovering values and empty
    cells are 0."""
    pairs = fact.groupBy("id_categoria", "id_canal").agg(F.count(F.lit(1)).alias("_n"))
    joined = pairs.join(categorias.select("id_categoria", "category"), "id_categoria").join(
        canales.select("id_canal", "channel_name"), "id_canal"
    )
    ch = F.col("channel_name")

    def tickets_on(name: str) -> Column:
        return F.coalesce(F.sum(F.when(ch == name, F.col("_n")).otherwise(F.lit(0))), F.lit(0)).cast("long")

    return (
        joined.groupBy("category")
        .agg(
            tickets_on("Email").alias("email"),
            tickets_on("Inbound").alias("inbound"),
            tickets_on("Outcall").alias("outcall"),
        )
        .orderBy(F.col("category").asc_nulls_first())
    )


def ticket_statistics(fact: DataFrame) -> DataFrame:
    """One row: ticket count and the exact CSAT and price averages."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.sum(F.col("csat_score").cast("decimal(38,0)")).alias("_cs"),
        F.count("csat_score").alias("_cn"),
        F.sum(scaled_units("item_price", 2)).alias("_ps"),
        F.count("item_price").alias("_pn"),
    )
    return agg.select(
        F.col("total_tickets").cast("long"),
        rounded_ratio(F.col("_cs"), F.col("_cn"), 2, "decimal(5,2)").alias("csat_promedio"),
        rounded_ratio(F.col("_ps"), F.col("_pn"), 2, "decimal(10,2)", per_unit=100).alias(
            "precio_promedio"
        ),
    )


# Labels of the dimension rows in the statistics, in display order.
DIMENSION_LABELS = [
    ("Agentes", "agentes"),
    ("Clientes", "clientes"),
    ("Productos", "productos"),
    ("Categorías", "categorias"),
    ("Canales", "canales"),
]


def system_statistics(tables: dict[str, DataFrame]) -> DataFrame:
    """The five dimension sizes and the ticket statistics, one row each."""
    parts = [
        tables[name].agg(F.count(F.lit(1)).cast("long").alias("total")).select(
            F.lit(label).alias("entidad"),
            "total",
            F.lit(None).cast("decimal(5,2)").alias("csat_promedio"),
            F.lit(None).cast("decimal(10,2)").alias("precio_promedio"),
        )
        for label, name in DIMENSION_LABELS
    ]
    stats = ticket_statistics(tables["fact_support_tickets"]).select(
        F.lit("Tickets").alias("entidad"),
        F.col("total_tickets").alias("total"),
        "csat_promedio",
        "precio_promedio",
    )
    out = parts[0]
    for p in parts[1:] + [stats]:
        out = out.unionByName(p)
    return out


def enriched_tickets(
    fact: DataFrame,
    agentes: DataFrame,
    clientes: DataFrame,
    productos: DataFrame,
    categorias: DataFrame,
    canales: DataFrame,
) -> DataFrame:
    """Every ticket with the names and attributes of its five dimension rows.

    Dimension ids are unique, so left joins neither drop nor repeat tickets.
    The agent dimension is the only one that grows with the data; its join
    is left to adaptive execution (broadcast when measured small, otherwise
    a shuffle join whose hot agent partition is split by skew handling)."""
    out = (
        fact.join(
            agentes.select("id_agente", "agent_name", "supervisor", "manager", "tenure_bucket"),
            "id_agente",
            "left",
        )
        .join(clientes.select("id_cliente", "customer_city"), "id_cliente", "left")
        .join(productos.select("id_producto", "product_category"), "id_producto", "left")
        .join(categorias.select("id_categoria", "category", "sub_category"), "id_categoria", "left")
        .join(canales.select("id_canal", "channel_name"), "id_canal", "left")
    )
    return out.select(
        *fact.columns,
        "agent_name", "supervisor", "manager", "tenure_bucket", "customer_city",
        "product_category", "category", "sub_category", "channel_name",
    )
