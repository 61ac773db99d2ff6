"""Requested updates and deletes of model rows, applied in order and audited.

Changes apply by ``changed_at`` then ``change_id``; a change_id delivered
twice applies once; each change sees its row as earlier changes left it;
changes to ids that do not exist (or no longer exist) do nothing. A change
is refused, logging nothing, when it breaks a rule of the table:

* static rules, decided by the change alone: a NULL mandatory value, a
  score outside 1-5, an unknown agent, a delete of a row that tickets still
  reference;
* the unique rule, decided by the other rows at that moment.

Evaluation is set-based. Of the table, only the rows that requests name and
those that hold a requested key are read into it. Only a key value that some
update writes and that another row holds (or that another update writes) can
ever refuse an update; requests of rows that touch such contested values are
settled in rounds (see ``contested``). For all other rows acceptance depends on
the row's own history only.

The result says, per change, whether it was accepted and which earlier accepted
update (if any) produced the values it saw; the old values, the audit messages
and the final table are then built with Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticketyard.functions.ids import with_dense_ids
from ticketyard.functions.text import shortest_decimal, text_or_empty
from ticketyard.operators.contested import taken_keys
from ticketyard.sources.intermediate import stored

MESSAGE_LIMIT = 500


@dataclass(frozen=True)
class ChangeSpec:
    table: str
    audit_name: str
    id_col: str
    fields: list[str]
    tracked: list[tuple[str, str]]
    delete_items: list[tuple[str, str]]
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    unique_rule: str | None = None
    restrict_col: str | None = None
    ticket_prefix: bool = False
    decimal_fields: tuple[str, ...] = ()


AGENT_CHANGES = ChangeSpec(
    table="agentes",
    audit_name="AGENTES",
    id_col="id_agente",
    fields=["agent_name", "supervisor", "manager", "tenure_bucket"],
    tracked=[("Agent_Name", "agent_name"), ("Supervisor", "supervisor"), ("Manager", "manager")],
    delete_items=[("ID_Agente", "id_agente"), ("Agent_Name", "agent_name"), ("Supervisor", "supervisor")],
    not_null=["agent_name"],
    unique=["agent_name"],
    unique_rule="uk_agente_nombre",
    restrict_col="id_agente",
)
CUSTOMER_CHANGES = ChangeSpec(
    table="clientes",
    audit_name="CLIENTES",
    id_col="id_cliente",
    fields=["customer_city"],
    tracked=[("Customer_City", "customer_city")],
    delete_items=[("ID_Cliente", "id_cliente"), ("Customer_City", "customer_city")],
    restrict_col="id_cliente",
)
PRODUCT_CHANGES = ChangeSpec(
    table="productos",
    audit_name="PRODUCTOS",
    id_col="id_producto",
    fields=["product_category"],
    tracked=[("Product_Category", "product_category")],
    delete_items=[("ID_Producto", "id_producto"), ("Product_Category", "product_category")],
    not_null=["product_category"],
    unique=["product_category"],
    unique_rule="uk_producto_categoria",
    restrict_col="id_producto",
)
CATEGORY_CHANGES = ChangeSpec(
    table="categorias",
    audit_name="CATEGORIAS",
    id_col="id_categoria",
    fields=["category", "sub_category"],
    tracked=[("Category", "category"), ("Sub_Category", "sub_category")],
    delete_items=[
        ("ID_Categoria", "id_categoria"),
        ("Category", "category"),
        ("Sub_Category", "sub_category"),
    ],
    not_null=["category"],
    unique=["category", "sub_category"],
    unique_rule="uk_cat_subcat",
    restrict_col="id_categoria",
)
CHANNEL_CHANGES = ChangeSpec(
    table="canales",
    audit_name="CANALES",
    id_col="id_canal",
    fields=["channel_name"],
    tracked=[("Channel_Name", "channel_name")],
    delete_items=[("ID_Canal", "id_canal"), ("Channel_Name", "channel_name")],
    not_null=["channel_name"],
    unique=["channel_name"],
    unique_rule="uk_canal_nombre",
    restrict_col="id_canal",
)
TICKET_CHANGES = ChangeSpec(
    table="fact_support_tickets",
    audit_name="FACT_SUPPORT",
    id_col="id_ticket",
    fields=["unique_id", "id_agente", "csat_score", "item_price"],
    tracked=[
        ("Unique_ID", "unique_id"),
        ("ID_Agente", "id_agente"),
        ("CSAT_Score", "csat_score"),
        ("Item_Price", "item_price"),
    ],
    delete_items=[("ID_Ticket", "id_ticket"), ("Unique_ID", "unique_id"), ("CSAT_Score", "csat_score")],
    not_null=["unique_id"],
    unique=["unique_id"],
    unique_rule="uk_unique_ticket",
    ticket_prefix=True,
    decimal_fields=("item_price",),
)

DIMENSION_CHANGE_SPECS = {
    s.audit_name: s
    for s in [AGENT_CHANGES, CUSTOMER_CHANGES, PRODUCT_CHANGES, CATEGORY_CHANGES, CHANNEL_CHANGES]
}

ORDER = ["changed_at", "change_id"]


# -- requests ----------------------------------------------------------------
def ticket_requests(changes: DataFrame) -> DataFrame:
    """ticket_changes as generic requests (one row per change_id)."""
    return changes.dropDuplicates(["change_id"]).select(
        "change_id",
        F.col("id_ticket").alias("_target"),
        "operacion",
        *[F.col(c).alias(f"new_{c}") for c in TICKET_CHANGES.fields],
        "changed_at",
        "changed_by",
    )


def dimension_requests(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """dimension_changes rows of one table as generic requests."""
    rows = changes.where(F.col("nombre_tabla") == spec.audit_name).dropDuplicates(["change_id"])
    return rows.select(
        "change_id",
        F.col(spec.id_col).alias("_target"),
        "operacion",
        *[F.col(f"new_values.{c}").alias(f"new_{c}") for c in spec.fields],
        "changed_at",
        "changed_by",
    )


def _static_ok(reqs: DataFrame, spec: ChangeSpec, fact: DataFrame | None, agentes: DataFrame | None) -> DataFrame:
    """Requests with the ``_rules`` that they break whatever other rows hold,
    and ``_ok`` if there are none."""
    is_update = F.col("operacion") == "UPDATE"
    is_delete = F.col("operacion") == "DELETE"
    broken = [F.when(is_update & F.col(f"new_{c}").isNull(), F.lit("not_null")) for c in spec.not_null]
    out = reqs
    if spec is TICKET_CHANGES:
        broken.append(F.when(is_update & ~F.col("new_csat_score").between(1, 5), F.lit("check_csat_score")))
        known = agentes.select(F.col("id_agente").alias("_known_agent")).distinct()
        out = out.join(known, out["new_id_agente"] == known["_known_agent"], "left")
        broken.append(F.when(is_update & F.col("new_id_agente").isNotNull() & F.col("_known_agent").isNull(), F.lit("fk_agente")))
    if spec.restrict_col is not None and fact is not None:
        asked = reqs.where(is_delete).select(F.col("_target").alias("_used_id"))
        used = fact.select(F.col(spec.restrict_col).alias("_used_id")).join(asked, "_used_id", "left_semi").distinct().withColumn("_used", F.lit(True))
        out = out.join(used, out["_target"] == used["_used_id"], "left")
        broken.append(F.when(is_delete & F.col("_used").isNotNull(), F.lit(spec.restrict_col.replace("id_", "fk_"))))
    out = out.withColumn("_rules", F.array_compact(F.array(F.lit(None).cast("string"), *broken)))
    return out.withColumn("_ok", (is_update | is_delete) & (F.size("_rules") == 0)).select(*reqs.columns, "_ok", "_rules")


# -- sequence ----------------------------------------------------------------
def _key(prefix: str, spec: ChangeSpec) -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").cast("string").alias(c) for c in spec.unique])


def concerned_rows(reqs: DataFrame, base: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The rows of ``base`` that requests name or whose key they ask for, with
    ``_target`` (the id), ``_key`` and ``_base_<f>``. The requests' ids and keys
    are sent to the table where they are small, not the table to them."""
    rows = base.select(F.col(spec.id_col).alias("_target"), *([_key("", spec).alias("_key")] if spec.unique else []), *[F.col(c).alias(f"_base_{c}") for c in spec.fields])
    named = rows.join(reqs.select("_target").distinct().withColumn("_named", F.lit(True)), "_target", "left")
    if not spec.unique:
        return named.where("_named").drop("_named")
    wanted = reqs.where("operacion = 'UPDATE'").select(_key("new_", spec).alias("_key")).distinct().withColumn("_wanted", F.lit(True))
    return named.join(wanted, "_key", "left").where("_named or _wanted").select(*rows.columns)


def _contested(reqs: DataFrame, rows: DataFrame, spec: ChangeSpec) -> DataFrame:
    """(change_id, _taken) for the requests of rows that meet contested keys."""
    asks = reqs.where("_present").select(
        "change_id", F.col("_target").alias("row"), F.struct(*ORDER).alias("at"), (F.col("operacion") == "DELETE").alias("delete"),
        F.col("_ok").alias("can"), _key("new_", spec).alias("key"),
    )
    holders = rows.select(F.col("_target").alias("row"), F.col("_key").alias("key"))
    # No key whose first part is null is unique.
    touched = asks.where("not delete").select("row", "key").unionByName(holders).where(F.col(f"key.{spec.unique[0]}").isNotNull())
    contested = touched.groupBy("key").agg((F.min("row") < F.max("row")).alias("several")).where("several")
    tangled = stored(touched.join(contested, "key", "left_semi").select("row").distinct(), "contested")
    if tangled.isEmpty():
        return reqs.limit(0).select("change_id", F.lit(False).alias("_taken"))
    some = stored(asks.join(tangled, "row", "left_semi").where("delete or " + f"key.{spec.unique[0]} is not null"), "requests")
    return taken_keys(some, holders.join(tangled, "row", "left_semi")).withColumnRenamed("taken", "_taken")


def sequence_changes(reqs: DataFrame, rows: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The requests with ``_accepted``, ``_prev_update`` (the change_id of the last
    accepted update before it on the same row; NULL = original row), whether
    its row was ``_present`` and whether another row had ``_taken`` its key."""
    exists = rows.select("_target", F.lit(True).alias("_exists"))
    order = F.struct(*ORDER)
    by_row = Window.partitionBy("_target")
    first_delete = F.min(F.when((F.col("operacion") == "DELETE") & F.col("_ok"), order)).over(by_row)
    alive = F.coalesce(F.col("_exists"), F.lit(False)) & (first_delete.isNull() | (order <= first_delete))
    known = reqs.join(exists, "_target", "left").withColumn("_present", alive).drop("_exists")
    if spec.unique:
        known = stored(known, "present")
        known = known.join(_contested(known, rows, spec), "change_id", "left").withColumn("_taken", F.coalesce("_taken", F.lit(False)))
    else:
        known = known.withColumn("_taken", F.lit(False))
    known = known.withColumn("_accepted", F.col("_present") & F.col("_ok") & ~F.col("_taken"))
    before = by_row.orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    update = F.when(F.col("_accepted") & (F.col("operacion") == "UPDATE"), F.col("change_id"))
    return known.withColumn("_prev_update", F.last(update, ignorenulls=True).over(before))


# -- results -----------------------------------------------------------------
def _render(spec: ChangeSpec, col: str, c: Column) -> Column:
    if col in spec.decimal_fields:
        return text_or_empty(shortest_decimal(c))
    return text_or_empty(c)


def evaluate(
    reqs: DataFrame,
    base: DataFrame,
    spec: ChangeSpec,
    fact: DataFrame | None = None,
    agentes: DataFrame | None = None,
) -> DataFrame:
    """Every request with its verdict and the row values before and after:
    ``old_<f>`` / ``new_<f>`` for the updatable fields, ``accepted``."""
    checked = stored(_static_ok(reqs, spec, fact, agentes), "checked")
    rows = stored(concerned_rows(checked, base, spec), "concerned")
    prev_values = checked.select(
        F.col("change_id").alias("_prev_update"),
        *[F.col(f"new_{c}").alias(f"_prev_{c}") for c in spec.fields],
    )
    joined = sequence_changes(checked, rows, spec).join(prev_values, "_prev_update", "left").join(rows, "_target", "left")
    olds = [
        F.when(F.col("_prev_update").isNotNull(), F.col(f"_prev_{c}")).otherwise(F.col(f"_base_{c}")).alias(
            f"old_{c}"
        )
        for c in spec.fields
    ]
    return joined.select(
        "change_id", "_target", "operacion", "changed_at", "changed_by",
        F.col("_accepted").alias("accepted"), "_present", "_taken", "_rules",
        *[F.col(f"new_{c}") for c in spec.fields], *olds,
    )


def audit_message(spec: ChangeSpec) -> Column:
    """The audit text of an evaluated change, cut to 500 characters."""
    lf = "\n"
    parts = []
    for label, col in spec.tracked:
        old, new = F.col(f"old_{col}"), F.col(f"new_{col}")
        changed = ~old.eqNullSafe(new)
        parts.append(
            F.when(
                changed,
                F.concat(F.lit(f"{label}: "), _render(spec, col, old), F.lit(" -> "), _render(spec, col, new), F.lit(lf)),
            )
        )
    header = F.lit("Campos afectados: " + lf)
    if spec.ticket_prefix:
        header = F.concat(F.lit("ID Ticket: "), F.col("_target").cast("string"), F.lit(". "), header)
    update_msg = F.concat_ws("", header, *parts)
    items = []
    for label, col in spec.delete_items:
        value = F.col("_target") if col == spec.id_col else F.col(f"old_{col}")
        items.append(F.concat(F.lit(f"{label}: "), _render(spec, col, value)))
    delete_msg = F.concat(F.lit("Registro eliminado: " + lf), F.concat_ws(lf, *items))
    msg = F.when(F.col("operacion") == "DELETE", delete_msg).otherwise(update_msg)
    return F.substring(msg, 1, MESSAGE_LIMIT)


def audit_rows(evaluated: DataFrame, spec: ChangeSpec, after_id: int) -> DataFrame:
    """Audit rows (with change_id) for the accepted changes, ids numbered
    after ``after_id``, in change order for each changed row."""
    accepted = evaluated.where(F.col("accepted"))
    rows = accepted.select(
        "change_id",
        "_target",
        F.lit(spec.audit_name).alias("nombre_tabla"),
        F.lit(1).cast("long").alias("filas_afectadas"),
        "operacion",
        F.col("changed_at").alias("fecha_proceso"),
        F.col("changed_by").alias("usuario_proceso"),
        F.lit(None).cast("timestamp_ntz").alias("fecha_carga_parametro"),
        audit_message(spec).alias("mensaje"),
        F.lit("EXITOSO").alias("estado"),
    )
    numbered = with_dense_ids(rows, "id_proceso", after_id, ["fecha_proceso", "change_id"], together="_target")
    return numbered.select(
        "change_id", "id_proceso", "nombre_tabla", "filas_afectadas", "operacion", "fecha_proceso",
        "usuario_proceso", "fecha_carga_parametro", "mensaje", "estado",
    )


def refusal(spec: ChangeSpec) -> Column:
    """Why an evaluated request changes nothing: the rules that it breaks, or
    that its row doesn't exist; null for an applied one."""
    rules = F.array_join(_broken(spec), ",")
    return F.when(~F.col("accepted"), F.when(F.col("_present"), rules).otherwise(F.lit("absent_row")))


def _broken(spec: ChangeSpec) -> Column:
    taken = F.when(F.col("_taken"), F.lit(spec.unique_rule))
    return F.array_sort(F.array_distinct(F.array_compact(F.concat("_rules", F.array(taken.cast("string"))))))


def refused(evaluated: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Requests that are refused, with all rules that each one breaks. Requests
    for rows that don't exist at that moment do nothing and aren't refused."""
    return evaluated.where(~F.col("accepted") & F.col("_present")).select(
        "change_id", F.col("_target").alias(spec.id_col), "operacion", _broken(spec).alias("rules")
    )


def applied_rows(evaluated: DataFrame, base: DataFrame, spec: ChangeSpec) -> tuple[DataFrame, DataFrame]:
    """The rows that accepted changes leave different, with the values of their
    last accepted update, and the ids of the rows that they delete."""
    accepted = evaluated.where(F.col("accepted"))
    order = F.struct(*[F.col(c) for c in ORDER])
    per_row = accepted.groupBy(F.col("_target").alias(spec.id_col)).agg(
        F.max(F.col("operacion") == "DELETE").alias("_deleted"),
        F.max_by(
            F.struct(*[F.col(f"new_{c}").alias(c) for c in spec.fields]),
            F.when(F.col("operacion") == "UPDATE", order),
        ).alias("_last"),
    )
    touched = base.join(per_row.where("not _deleted"), spec.id_col)
    changed = touched.select(*[F.col(f"_last.{c}" if c in spec.fields else c) for c in base.columns])
    return changed, per_row.where("_deleted").select(spec.id_col)
