"""Insert-only loads of the five dimensions from staging.

Each dimension takes the distinct non-null natural keys of staging that the
dimension does not hold yet (an anti-join that only reads the key columns),
diverts keys wider than the model column, and numbers the rest after the
current maximum id. Known members are never updated. The anti-join is
null-safe, so a category pair with a NULL sub-category is inserted once and
a reload of the same staging inserts nothing."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketyard.functions.times import wall_time
from ticketyard.functions.ids import with_dense_ids
from ticketyard.functions.text import too_wide
from ticketyard.sources.intermediate import stored


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    id_col: str
    keys: list[str]
    widths: dict[str, int]
    audit_name: str
    audit_message: str | None
    attributes: list[str] = field(default_factory=list)
    attribute_widths: dict[str, int] = field(default_factory=dict)


AGENTS = DimensionSpec(
    table="agentes",
    id_col="id_agente",
    keys=["agent_name"],
    widths={"agent_name": 100},
    audit_name="AGENTES",
    audit_message=None,
    attributes=["supervisor", "manager", "tenure_bucket"],
    attribute_widths={"supervisor": 100, "manager": 100, "tenure_bucket": 50},
)
CUSTOMERS = DimensionSpec(
    table="clientes",
    id_col="id_cliente",
    keys=["customer_city"],
    widths={"customer_city": 100},
    audit_name="CLIENTES",
    audit_message="Carga exitosa de clientes",
)
PRODUCTS = DimensionSpec(
    table="productos",
    id_col="id_producto",
    keys=["product_category"],
    widths={"product_category": 100},
    audit_name="PRODUCTOS",
    audit_message="Carga exitosa de productos",
)
CATEGORIES = DimensionSpec(
    table="categorias",
    id_col="id_categoria",
    keys=["category", "sub_category"],
    widths={"category": 100, "sub_category": 100},
    audit_name="CATEGORIAS",
    audit_message="Carga exitosa de categorias",
)
CHANNELS = DimensionSpec(
    table="canales",
    id_col="id_canal",
    keys=["channel_name"],
    widths={"channel_name": 50},
    audit_name="CANALES",
    audit_message="Carga exitosa de canales",
)

# Load order of the dimension steps in a model load run.
DIMENSIONS = [AGENTS, CUSTOMERS, PRODUCTS, CATEGORIES, CHANNELS]


def staged_names(staging: DataFrame) -> DataFrame:
    """The different keys and attributes that each batch (load_timestamp) has for
    each dimension, with the number of ``staged_rows`` that hold them. Staging is
    read once for all dimensions."""
    sets = [["load_timestamp", *spec.keys, *spec.attributes] for spec in DIMENSIONS]
    columns = dict.fromkeys(c for names in sets for c in names)
    # a dimension's own key is grouped in its set only
    dimension = F.coalesce(*[F.when(F.grouping(spec.keys[0]) == 0, F.lit(spec.table)) for spec in DIMENSIONS])
    return stored(staging.groupingSets(sets, *columns).agg(dimension.alias("dimension"), F.count("*").alias("staged_rows")), "names", "dimension")


def names_of(names: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The part of :func:`staged_names` that belongs to one dimension. It can stand
    for staging wherever only the dimension's columns count."""
    return names.where(F.col("dimension") == spec.table).select("load_timestamp", *spec.keys, *spec.attributes, "staged_rows")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def unseen_members(staging: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct staged keys (first key non-null) that equal no dimension row.

    For the agent dimension the result also carries one attribute tuple per
    name: the smallest (supervisor, manager, tenure) by code point with NULL
    lowest, and ``tuples``, the number of distinct tuples seen."""
    first = spec.keys[0]
    rows = staging.where(F.col(first).isNotNull())
    if spec.attributes:
        tuples = rows.select(*spec.keys, *spec.attributes).distinct()
        members = tuples.groupBy(*spec.keys).agg(
            F.min(F.struct(*spec.attributes)).alias("_chosen"),
            F.count(F.lit(1)).alias("tuples"),
        ).select(*spec.keys, *[F.col(f"_chosen.{a}").alias(a) for a in spec.attributes], "tuples")
    else:
        members = rows.select(*spec.keys).distinct()
    existing = dim.select(*spec.keys)
    return members.join(existing, _null_safe_on(members, existing, spec.keys), "left_anti")


def width_violations(spec: DimensionSpec) -> Column:
    """Array of 'too_wide_<column>' codes for a member row."""
    checks = [F.when(too_wide(c, w), F.lit(f"too_wide_{c}")) for c, w in spec.widths.items()]
    checks += [
        F.when(too_wide(c, w), F.lit(f"too_wide_{c}")) for c, w in spec.attribute_widths.items()
    ]
    return F.array_compact(F.array(*checks))


def flagged_members(staging: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Unseen members with ``reasons`` (empty when insertable)."""
    return unseen_members(staging, dim, spec).withColumn("reasons", width_violations(spec))


def members_by_batch(staging: DataFrame, dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The members that each batch (load_timestamp) would find new if batches were
    loaded one after another, with ``reasons``: up to the first batch in which a
    member can be inserted, so only its last row may be without reasons."""
    rows = staging.where(F.col(spec.keys[0]).isNotNull())
    existing = dim.select(*spec.keys)
    found = rows.groupBy("load_timestamp", *spec.keys).agg(F.min(F.struct(F.lit(0), *spec.attributes)).alias("_chosen"))
    found = found.select("load_timestamp", *spec.keys, *[F.col(f"_chosen.{a}").alias(a) for a in spec.attributes]).withColumn("reasons", width_violations(spec))
    unseen = found.join(existing, _null_safe_on(found, existing, spec.keys), "left_anti")
    first = F.min(F.when(F.size("reasons") == 0, F.col("load_timestamp"))).over(Window.partitionBy(*spec.keys))
    return unseen.withColumn("_first", first).where("_first is null or load_timestamp <= _first").drop("_first")


def numbered_rows(
    flagged: DataFrame, spec: DimensionSpec, load_time: dt.datetime | Column, after_id: int
) -> DataFrame:
    """Dimension rows for the insertable members, numbered after ``after_id``."""
    ok = flagged.where(F.size("reasons") == 0).drop("reasons")
    numbered = with_dense_ids(ok, spec.id_col, after_id, spec.keys)
    t = load_time if isinstance(load_time, Column) else wall_time(load_time)
    if spec.table == "agentes":
        return numbered.select(
            spec.id_col, "agent_name", "supervisor", "manager", "tenure_bucket",
            t.alias("fecha_creacion"), F.lit(None).cast("timestamp_ntz").alias("fecha_actualizacion"),
        )
    return numbered.select(spec.id_col, *spec.keys, t.alias("fecha_creacion"))


def new_dimension_rows(
    staging: DataFrame, dim: DataFrame, spec: DimensionSpec, load_time: dt.datetime, after_id: int
) -> tuple[DataFrame, DataFrame]:
    """(rows to append to the dimension, quarantined members).

    ``staging`` must already have empty text as NULL; ``after_id`` is the
    dimension's current maximum id."""
    flagged = flagged_members(staging, dim, spec)
    return numbered_rows(flagged, spec, load_time, after_id), flagged.where(F.size("reasons") > 0)


def agent_attribute_conflicts(staging: DataFrame, agentes: DataFrame) -> DataFrame:
    """New agents whose staged rows carry more than one (supervisor, manager,
    tenure_bucket) tuple: one row per tuple with its staging row count and
    whether the load keeps it (the smallest tuple, NULL lowest). Rows that stand
    for several staged ones have their number in ``staged_rows``."""
    staged_rows = F.sum("staged_rows") if "staged_rows" in staging.columns else F.count(F.lit(1))
    rows = staging.where(F.col("agent_name").isNotNull())
    new_rows = rows.join(agentes.select("agent_name"), "agent_name", "left_anti")
    tuples = new_rows.groupBy("agent_name", "supervisor", "manager", "tenure_bucket").agg(
        staged_rows.alias("staging_rows")
    )
    per_name = tuples.groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("_tuples"),
        F.min(F.struct("supervisor", "manager", "tenure_bucket")).alias("_kept"),
    ).where(F.col("_tuples") > 1)
    joined = tuples.join(per_name, "agent_name")
    kept = (
        F.col("supervisor").eqNullSafe(F.col("_kept.supervisor"))
        & F.col("manager").eqNullSafe(F.col("_kept.manager"))
        & F.col("tenure_bucket").eqNullSafe(F.col("_kept.tenure_bucket"))
    )
    return joined.select(
        "agent_name", "supervisor", "manager", "tenure_bucket",
        F.col("staging_rows").cast("long"), kept.alias("kept"),
    )
