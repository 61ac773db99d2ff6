"""Schemas of the staging table, the star schema, the audit log and the
change-request tables, plus the column widths the model enforces."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The twenty text fields of one export record, in file order.
STAGING_TEXT_FIELDS = [
    "unique_id",
    "channel_name",
    "category",
    "sub_category",
    "customer_remarks",
    "order_id",
    "order_date_time",
    "issue_reported_at",
    "issue_responded",
    "survey_response_date",
    "customer_city",
    "product_category",
    "item_price",
    "connected_handling_time",
    "agent_name",
    "supervisor",
    "manager",
    "tenure_bucket",
    "agent_shift",
    "csat_score",
]

# Widths in UTF-8 bytes accepted by the loader for each export field
# (the score is narrowed to 10 bytes by the staging column).
INGEST_WIDTHS = {name: 100 for name in STAGING_TEXT_FIELDS}
INGEST_WIDTHS.update(
    customer_remarks=10000, item_price=50, connected_handling_time=50, csat_score=10
)

# Widths in UTF-8 bytes of the model columns that staged text ends up in.
MODEL_WIDTHS = {name: 100 for name in STAGING_TEXT_FIELDS}
MODEL_WIDTHS.update(
    channel_name=50,
    order_id=50,
    tenure_bucket=50,
    agent_shift=50,
    csat_score=10,
    customer_remarks=10000,
)

# Staged fields that are typed on their way into the fact table.
TYPED_FIELDS = [
    "order_date_time",
    "issue_reported_at",
    "issue_responded",
    "survey_response_date",
    "item_price",
    "connected_handling_time",
    "csat_score",
]


def _struct(spec: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in spec])


STAGING = _struct(
    [(n, StringType()) for n in STAGING_TEXT_FIELDS]
    + [("row_number", LongType()), ("load_timestamp", TimestampNTZType())]
)

EXPORT_LINES = _struct(
    [("file_name", StringType()), ("line_no", LongType()), ("line", StringType())]
)

AGENTES = _struct(
    [
        ("id_agente", LongType()),
        ("agent_name", StringType()),
        ("supervisor", StringType()),
        ("manager", StringType()),
        ("tenure_bucket", StringType()),
        ("fecha_creacion", TimestampNTZType()),
        ("fecha_actualizacion", TimestampNTZType()),
    ]
)
CLIENTES = _struct(
    [
        ("id_cliente", LongType()),
        ("customer_city", StringType()),
        ("fecha_creacion", TimestampNTZType()),
    ]
)
PRODUCTOS = _struct(
    [
        ("id_producto", LongType()),
        ("product_category", StringType()),
        ("fecha_creacion", TimestampNTZType()),
    ]
)
CATEGORIAS = _struct(
    [
        ("id_categoria", LongType()),
        ("category", StringType()),
        ("sub_category", StringType()),
        ("fecha_creacion", TimestampNTZType()),
    ]
)
CANALES = _struct(
    [
        ("id_canal", LongType()),
        ("channel_name", StringType()),
        ("fecha_creacion", TimestampNTZType()),
    ]
)
FACT = _struct(
    [
        ("id_ticket", LongType()),
        ("unique_id", StringType()),
        ("id_agente", LongType()),
        ("id_cliente", LongType()),
        ("id_producto", LongType()),
        ("id_categoria", LongType()),
        ("id_canal", LongType()),
        ("order_id", StringType()),
        ("order_date_time", TimestampNTZType()),
        ("issue_reported_at", TimestampNTZType()),
        ("issue_responded", TimestampNTZType()),
        ("survey_response_date", DateType()),
        ("customer_remarks", StringType()),
        ("item_price", DecimalType(10, 2)),
        ("connected_handling_time", DecimalType(10, 2)),
        ("agent_shift", StringType()),
        ("csat_score", IntegerType()),
        ("response_time_minutes", DecimalType(10, 2)),
        ("fecha_creacion", TimestampNTZType()),
    ]
)
REPORTES = _struct(
    [
        ("id_reporte", LongType()),
        ("fecha_inicio", TimestampNTZType()),
        ("fecha_fin", TimestampNTZType()),
        ("category_name", StringType()),
        ("channel_name", StringType()),
        ("agent_name", StringType()),
        ("total_tickets", LongType()),
        ("promedio_csat", DecimalType(5, 2)),
        ("promedio_precio", DecimalType(10, 2)),
        ("promedio_respuesta", DecimalType(10, 2)),
        ("fecha_generacion", TimestampNTZType()),
    ]
)
AUDIT = _struct(
    [
        ("id_proceso", LongType()),
        ("nombre_tabla", StringType()),
        ("filas_afectadas", LongType()),
        ("operacion", StringType()),
        ("fecha_proceso", TimestampNTZType()),
        ("usuario_proceso", StringType()),
        ("fecha_carga_parametro", TimestampNTZType()),
        ("mensaje", StringType()),
        ("estado", StringType()),
    ]
)
TICKET_CHANGES = _struct(
    [
        ("change_id", LongType()),
        ("id_ticket", LongType()),
        ("operacion", StringType()),
        ("unique_id", StringType()),
        ("id_agente", LongType()),
        ("csat_score", IntegerType()),
        ("item_price", DecimalType(10, 2)),
        ("changed_at", TimestampNTZType()),
        ("changed_by", StringType()),
    ]
)
DIMENSION_NEW_VALUES = _struct(
    [
        (n, StringType())
        for n in [
            "agent_name",
            "supervisor",
            "manager",
            "tenure_bucket",
            "customer_city",
            "product_category",
            "category",
            "sub_category",
            "channel_name",
        ]
    ]
)
DIMENSION_CHANGES = _struct(
    [
        ("change_id", LongType()),
        ("nombre_tabla", StringType()),
        ("operacion", StringType()),
        ("id_agente", LongType()),
        ("id_cliente", LongType()),
        ("id_producto", LongType()),
        ("id_categoria", LongType()),
        ("id_canal", LongType()),
        ("new_values", DIMENSION_NEW_VALUES),
        ("changed_at", TimestampNTZType()),
        ("changed_by", StringType()),
    ]
)

QUARANTINE = StructType(
    STAGING.fields + [StructField("reasons", ArrayType(StringType()), True)]
)

TABLES: dict[str, StructType] = {
    "support_raw": STAGING,
    "support_lines": EXPORT_LINES,
    "agentes": AGENTES,
    "clientes": CLIENTES,
    "productos": PRODUCTOS,
    "categorias": CATEGORIAS,
    "canales": CANALES,
    "fact_support_tickets": FACT,
    "reportes_resumen": REPORTES,
    "control_procesos": AUDIT,
    "ticket_changes": TICKET_CHANGES,
    "dimension_changes": DIMENSION_CHANGES,
}

__all__ = [
    "STAGING_TEXT_FIELDS",
    "INGEST_WIDTHS",
    "MODEL_WIDTHS",
    "TYPED_FIELDS",
    "TABLES",
    "BooleanType",
]
