"""Stored period summaries: refresh one period, validate and refresh, and
the end-to-end CSV load that finishes with a refresh."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketyard.functions.times import wall_time
from ticketyard.functions.ids import current_max, with_dense_ids
from ticketyard.functions.parse import parse_day_first_date
from ticketyard.functions.text import day_month_year, day_month_year_time, shortest_decimal, text_or_empty
from ticketyard.operators import reports
from ticketyard.operators.staging import normalized
from ticketyard.plans import loading
from ticketyard.plans.load_jobs import DEFAULT_LOAD_TIME
from ticketyard.plans.reporting import REPORT_END, REPORT_START
from ticketyard.schemas import STAGING_TEXT_FIELDS
from ticketyard.session import as_timestamp
from ticketyard.sources.export_files import parsed_records
from ticketyard.sources.intermediate import stored
from ticketyard.sources.tables import TableSet
from ticketyard.warehouse import Warehouse

INVALID_RANGE = -20020


class InvalidPeriod(ValueError):
    code = INVALID_RANGE


def _midnight(value) -> dt.datetime:
    t = as_timestamp(value)
    return dt.datetime(t.year, t.month, t.day)


def same_period(start: dt.datetime, end: dt.datetime):
    s = wall_time(start)
    e = wall_time(end)
    return F.coalesce((F.col("fecha_inicio") == s) & (F.col("fecha_fin") == e), F.lit(False))


def replace_period(wh: Warehouse, start, end, run_time) -> DataFrame:
    """Remove the stored rows with exactly these bounds (even when the new
    result is empty) and add the fresh summary; overlapping periods stay.
    Returns ``reportes_resumen`` as it is then."""
    s, e, t = _midnight(start), _midnight(end), as_timestamp(run_time)
    old = wh.table("reportes_resumen")
    fresh = reports.summary_report(
        wh.table("fact_support_tickets"), wh.table("categorias"), wh.table("canales"),
        wh.table("agentes"), s, e,
    ).withColumn("fecha_generacion", wall_time(t))
    numbered = with_dense_ids(fresh, "id_reporte", current_max(old, "id_reporte"), reports.LABELS)
    outdated = old.where(same_period(s, e)).select("id_reporte")
    wh.update("reportes_resumen", stored(numbered.select(*old.columns), "summary"), stored(outdated, "outdated"))
    return wh.table("reportes_resumen")


def report_replace_period(
    spark: SparkSession, folder: str, start=REPORT_START, end=REPORT_END, run_time=DEFAULT_LOAD_TIME
) -> DataFrame:
    wh = Warehouse.for_run(spark, folder, "report-refresh")
    return replace_period(wh, start, end, run_time)


def validate_period(start, end) -> None:
    """Error -20020 when a bound is missing or the end precedes the start."""
    if start is None or end is None or _midnight(end) < _midnight(start):
        raise InvalidPeriod(f"{INVALID_RANGE}: Rango de fechas inválido")


def validated_refresh(wh: Warehouse, start, end, run_time) -> DataFrame:
    validate_period(start, end)
    s, e = _midnight(start), _midnight(end)
    table = replace_period(wh, s, e, run_time)
    return table.where(same_period(s, e)).agg(F.count(F.lit(1)).alias("stored_rows")).select(
        wall_time(s).alias("fecha_inicio"),
        wall_time(e).alias("fecha_fin"),
        F.col("stored_rows").cast("long"),
    )


def validated_period_report(
    spark: SparkSession, folder: str, start=REPORT_START, end=REPORT_END, run_time=DEFAULT_LOAD_TIME
) -> DataFrame:
    wh = Warehouse.for_run(spark, folder, "report-validated")
    return validated_refresh(wh, start, end, run_time)


def csv_batch_load(wh: Warehouse, lines: DataFrame, load_time, start=REPORT_START, end=REPORT_END) -> DataFrame:
    """Ingest export records, load them, clear staging after a successful
    load and refresh the stored period. Returns the period's stored rows."""
    t = as_timestamp(load_time)
    parsed = parsed_records(lines).checkpoint()
    wh.append_once("bad_records", parsed.where(F.size("reasons") > 0).select("file_name", "line_no", "line", "reasons"))
    accepted = parsed.where(F.size("reasons") == 0).select(
        *STAGING_TEXT_FIELDS, "row_number", wall_time(t).alias("load_timestamp")
    )
    # A load that failed has left its records in staging, where they wait already.
    record = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in (*STAGING_TEXT_FIELDS, "row_number")])
    waiting = wh.table("support_raw").select(record.alias("_record"))
    wh.append("support_raw", stored(accepted.withColumn("_record", record).join(waiting, "_record", "left_anti").drop("_record"), "accepted"))
    staging = normalized(wh.table("support_raw"))
    loading.model_load_run(wh, staging, t)
    wh.truncate("support_raw")
    table = replace_period(wh, start, end, t)
    return table.where(same_period(_midnight(start), _midnight(end)))


def support_csv_load(spark: SparkSession, folder: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    wh = Warehouse.for_run(spark, folder, "csv-load")
    wh.truncate("support_raw")  # staging starts empty
    return csv_batch_load(wh, wh.table("support_lines"), load_time)


def load_report_lines(tables: TableSet, start: str, end: str) -> DataFrame:
    """(line_no, line): the text that operators read after a load, for a period
    given as day-month-year text. It lists the batches that were staged in office
    hours, the size of the period's summary and the system statistics."""
    spark = tables.spark
    days = spark.range(1).select(parse_day_first_date(F.lit(start)).alias("s"), parse_day_first_date(F.lit(end)).alias("e"))
    s, e = days.first()
    at = F.col("load_timestamp")
    batches = tables["support_raw"].select("load_timestamp").distinct().where((F.weekday(at) < 5) & F.hour(at).between(8, 18))
    accepted = batches.select(F.lit(0).alias("part"), at.cast("string").alias("place"), F.concat(F.lit("Fecha validada correctamente: "), day_month_year_time(at, seconds=False)).alias("line"))
    summary = reports.summary_report(*[tables[t] for t in ("fact_support_tickets", "categorias", "canales", "agentes")], s, e)
    period = days.select(F.explode(F.array(F.concat(F.lit("Inicio: "), day_month_year("s")), F.concat(F.lit("Fin: "), day_month_year("e")))).alias("line"))
    size = summary.agg(F.concat(F.lit("Reporte generado: "), F.count("*"), F.lit(" registros")).alias("line"))
    statistics = reports.system_statistics({name: tables[name] for name in [t for _, t in reports.DIMENSION_LABELS] + ["fact_support_tickets"]})
    entity = F.concat(F.lit("  "), F.rpad("entidad", 20, " "), F.lit(": "), F.lpad(F.col("total").cast("string"), 8, " "))
    place = F.array_position(F.array(*[F.lit(label) for label, _ in reports.DIMENSION_LABELS]), F.col("entidad"))
    sizes = statistics.where(place > 0).select(F.lit(3).alias("part"), place.cast("string").alias("place"), entity.alias("line"))
    labels = {"Total Tickets: ": "total_tickets", "CSAT Promedio: ": "csat_promedio", "Precio Promedio: $": "precio_promedio"}
    values = [F.struct(F.lit(i).alias("place"), F.concat(F.lit(label), text_or_empty(shortest_decimal(c))).alias("line")) for i, (label, c) in enumerate(labels.items())]
    totals = reports.ticket_statistics(tables["fact_support_tickets"]).select(F.lit(4).alias("part"), F.inline(F.array(*values)))
    parts = [
        accepted, period.select(F.lit(1).alias("part"), F.when(F.col("line").startswith("Fin"), "2").otherwise("1").alias("place"), "line"),
        size.select(F.lit(2).alias("part"), F.lit("").alias("place"), "line"), sizes, totals.withColumn("place", F.col("place").cast("string")),
    ]
    # One row for each batch and a dozen others: few enough to be numbered together.
    return reduce(DataFrame.unionByName, parts).select(F.expr("row_number() over (order by part, place)").cast("long").alias("line_no"), "line")


def printed_load_report(spark: SparkSession, folder: str, start="01-01-2023", end="31-12-2025") -> DataFrame:
    """Write the load report to one text file and return its lines."""
    wh = Warehouse.for_run(spark, folder, "load-report")
    lines = stored(load_report_lines(TableSet(spark, folder), start, end), "lines")
    lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.text(wh.scratch("load_report"))
    return lines
