"""Validators over the staging table.

They run before a load and return their findings as DataFrames: counts are
global aggregates and repeated ids are grouped, never collected to the
driver. Staging is read with empty text as NULL (see ``staging.normalized``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.functions.times import wall_time
from ticketyard.schemas import STAGING_TEXT_FIELDS

STAGING_EMPTY = -20010
WEEKEND = -20001
OUTSIDE_HOURS = -20002
IN_THE_PAST = -20003
TOO_FAR_AHEAD = -20004


class StagingEmpty(RuntimeError):
    code = STAGING_EMPTY


def _missing(cols: list[str]) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond


MISSING_FOR_INTEGRITY = ["agent_name", "channel_name", "category"]
MISSING_FOR_INVALID = ["agent_name", "channel_name", "category", "unique_id"]


def duplicate_ids(staging: DataFrame) -> DataFrame:
    """unique_id values on more than one staged row (all NULL ids form one
    group), with ``cant`` = their row count."""
    return (
        staging.groupBy("unique_id")
        .agg(F.count(F.lit(1)).alias("cant"))
        .where(F.col("cant") > 1)
        .select("unique_id", F.col("cant").cast("long"))
    )


def _integrity_counts(staging: DataFrame, by: list[str]) -> DataFrame:
    """rows_missing_fields, duplicate_id_groups, invalid_rows and staged_rows
    per ``by`` group (global when empty). Two aggregations: per (group, id),
    then per group, both partial per task."""
    per_id = staging.groupBy(*by, "unique_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(_missing(MISSING_FOR_INTEGRITY)).alias("_missing"),
        F.count_if(_missing(MISSING_FOR_INVALID)).alias("_invalid"),
    )
    agg = [
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("long").alias("rows_missing_fields"),
        F.count_if(F.col("_rows") > 1).cast("long").alias("duplicate_id_groups"),
        F.coalesce(F.sum("_invalid"), F.lit(0)).cast("long").alias("invalid_rows"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("staged_rows"),
    ]
    return per_id.groupBy(*by).agg(*agg) if by else per_id.agg(*agg)


def integrity_report(staging: DataFrame) -> DataFrame:
    """One row: rows missing agent, channel or category; repeated id groups
    (NULL ids as one value); and their sum. It only warns."""
    c = _integrity_counts(staging, [])
    return c.select(
        "rows_missing_fields",
        "duplicate_id_groups",
        (F.col("rows_missing_fields") + F.col("duplicate_id_groups")).alias("total_issues"),
    )


def count_invalid_rows(staging: DataFrame) -> DataFrame:
    """One row: staged rows missing agent, channel, category or id."""
    return staging.agg(F.count_if(_missing(MISSING_FOR_INVALID)).cast("long").alias("invalid_rows"))


def staging_row_check(staging: DataFrame, strict: bool = False) -> DataFrame:
    """One row: staged row count and whether there is any. The strict form
    raises error -20010 on empty staging."""
    out = staging.agg(F.count(F.lit(1)).cast("long").alias("staging_rows")).select(
        "staging_rows", (F.col("staging_rows") > 0).alias("has_rows")
    )
    if strict and staging.isEmpty():
        raise StagingEmpty(f"{STAGING_EMPTY}: no hay datos en la tabla temporal")
    return out


def staging_has_rows(staging: DataFrame) -> bool:
    """True when staging holds a row; reads at most one."""
    return not staging.isEmpty()


def load_date_error(ts: Column, now: dt.datetime) -> Column:
    """The first failing load-window rule for a load time: weekend -20001;
    hour below 8 or above 18 -20002 (18:59 passes); before now -20003; more
    than three days after now -20004; NULL when it passes (NULL times pass)."""
    n = wall_time(now)
    dow = F.dayofweek(ts)  # 1 = Sunday, 7 = Saturday
    return (
        F.when(dow.isin(1, 7), F.lit(WEEKEND))
        .when((F.hour(ts) < 8) | (F.hour(ts) > 18), F.lit(OUTSIDE_HOURS))
        .when(ts < n, F.lit(IN_THE_PAST))
        .when(ts > n + F.expr("INTERVAL 3 DAYS"), F.lit(TOO_FAR_AHEAD))
        .cast("int")
    )


def check_load_dates(staging: DataFrame, now: dt.datetime) -> DataFrame:
    """One row per staging batch with its load-window error code."""
    batches = staging.select("load_timestamp").distinct()
    return batches.select("load_timestamp", load_date_error(F.col("load_timestamp"), now).alias("error_code"))


def staging_quality_summary(staging: DataFrame, now: dt.datetime) -> DataFrame:
    """Per batch: size, load-window error, integrity counts and readiness."""
    c = _integrity_counts(staging, ["load_timestamp"])
    return c.select(
        "load_timestamp",
        "staged_rows",
        load_date_error(F.col("load_timestamp"), now).alias("date_error"),
        "rows_missing_fields",
        "duplicate_id_groups",
        "invalid_rows",
        (load_date_error(F.col("load_timestamp"), now).isNull() & (F.col("invalid_rows") == 0)).alias(
            "ready"
        ),
    )


ALL_FIELDS = STAGING_TEXT_FIELDS + ["row_number", "load_timestamp"]


def repeated_staging_records(raw: DataFrame) -> DataFrame:
    """Records staged more than once, identical in every field (NULL equal to
    NULL: grouping treats NULLs as one value), with ``copies``."""
    return (
        raw.groupBy(*ALL_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*ALL_FIELDS, F.col("copies").cast("long"))
    )


def resent_ticket_versions(staging: DataFrame) -> DataFrame:
    """Ids staged in more than one batch, with the number of batches, of
    distinct 20-field versions, and the first and last load."""
    ids = staging.where(F.col("unique_id").isNotNull())
    # one row per distinct version and batch first, so a hot id never
    # gathers its raw rows in one task
    per_version = ids.groupBy(*STAGING_TEXT_FIELDS, "load_timestamp").agg(F.lit(1).alias("_x"))
    per_id = per_version.groupBy("unique_id").agg(
        F.count_distinct("load_timestamp").alias("batches"),
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
    )
    versions = (
        per_version.select("unique_id", *STAGING_TEXT_FIELDS[1:])
        .distinct()
        .groupBy("unique_id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return (
        per_id.where(F.col("batches") > 1)
        .join(versions, "unique_id")
        .select(
            "unique_id",
            F.col("batches").cast("long"),
            F.col("versions").cast("long"),
            "first_load",
            "last_load",
        )
    )


def dimension_lookup_misses(
    staging: DataFrame,
    agentes: DataFrame,
    clientes: DataFrame,
    productos: DataFrame,
    categorias: DataFrame,
    canales: DataFrame,
) -> DataFrame:
    """Per dimension, staged non-null keys that equal no dimension row, with
    the number of staging rows carrying them. A category pair needs both
    parts equal, so a NULL sub-category never matches."""

    def single(name: str, col: str, dim: DataFrame) -> DataFrame:
        keys = staging.where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("staging_rows")
        )
        missing = keys.join(dim.select(col).where(F.col(col).isNotNull()).distinct(), col, "left_anti")
        return missing.select(
            F.lit(name).alias("dimension"),
            F.col(col).alias("key_value"),
            F.lit(None).cast("string").alias("sub_category"),
            F.col("staging_rows").cast("long"),
        )

    pairs = staging.where(F.col("category").isNotNull()).groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("staging_rows")
    )
    cats = categorias.select(F.col("category").alias("_c"), F.col("sub_category").alias("_s"))
    cat_missing = pairs.join(
        cats, (pairs["category"] == cats["_c"]) & (pairs["sub_category"] == cats["_s"]), "left_anti"
    ).select(
        F.lit("categorias").alias("dimension"),
        F.col("category").alias("key_value"),
        "sub_category",
        F.col("staging_rows").cast("long"),
    )
    out = single("agentes", "agent_name", agentes)
    for part in [
        single("clientes", "customer_city", clientes),
        single("productos", "product_category", productos),
        cat_missing,
        single("canales", "channel_name", canales),
    ]:
        out = out.unionByName(part)
    return out
