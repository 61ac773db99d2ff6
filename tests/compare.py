"""Helpers to compare Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "support_raw", "support_lines", "agentes", "clientes", "productos", "categorias", "canales",
    "fact_support_tickets", "reportes_resumen", "control_procesos", "ticket_changes", "dimension_changes",
]


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in (r if isinstance(r, tuple) else tuple(r))) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
