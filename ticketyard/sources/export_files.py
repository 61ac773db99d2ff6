"""Parsing of the support CSV export records.

Each input row is one record of an export file (``file_name``, ``line_no``,
``line``); a quoted field may span line feeds inside ``line``. Fields are
split at commas outside double quotes; a quoted field keeps commas and line
feeds, ``""`` inside it stands for one quote and the enclosing quotes are
removed; blanks before a field are dropped; an empty field is NULL. Fields
1-20 are the staging text fields, field 21 the optional row number, and
further fields are ignored. No header is skipped.

A field that begins with a quote must be enclosed: its closing quote is followed
by a comma or the end of the record. Otherwise the record has an unclosed quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketyard.functions.text import too_wide
from ticketyard.schemas import INGEST_WIDTHS, STAGING_TEXT_FIELDS

BLANKS = " \t"
QUOTED = r'[ \t]*+"(?:[^"]++|"")*+"[ \t]*+(?=,|\z)'
PLAIN = r'[ \t]*+(?!")[^,]*+'
FIELD = f",({QUOTED}|{PLAIN})"


def split_fields(line: Column) -> Column:
    """The fields of a record, unquoted; an empty field is null."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))

    def plain(raw: Column) -> Column:
        text = F.ltrim(raw, F.lit(BLANKS))
        inner = F.regexp_replace(text, r'\A"|"[ \t]*\z', "")
        value = F.when(text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(text)
        return F.when(value != "", value)

    return F.transform(found, plain)


def has_unclosed_quote(line: Column) -> Column:
    return ~F.concat(F.lit(","), line).rlike(rf"\A(?:{FIELD})++\z")


INTEGER_TEXT = r"\A[ \t]*[+-]?\d+[ \t]*\z"


def parsed_records(lines: DataFrame) -> DataFrame:
    """Non-blank records with their fields, row number and reject reasons."""
    records = lines.where(F.trim(F.col("line"), F.lit(BLANKS)) != "")
    # As rows of an inner table the fields are split once, not once for each use.
    split = records.select("*", F.inline(F.array(F.struct(split_fields(F.col("line")).alias("_fields"), has_unclosed_quote(F.col("line")).alias("_unclosed")))))
    fields = [F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(STAGING_TEXT_FIELDS)]
    raw_rn = F.get(F.col("_fields"), 20)
    cols = split.select(
        "file_name", "line_no", "line", "_unclosed", *fields,
        raw_rn.alias("_raw_row_number"),
    )
    width_checks = [
        F.when(too_wide(c, INGEST_WIDTHS[c]), F.lit(f"too_wide:{c}")) for c in STAGING_TEXT_FIELDS
    ]
    bad_rn = F.when(
        F.col("_raw_row_number").isNotNull()
        & (~F.col("_raw_row_number").rlike(INTEGER_TEXT) | F.trim(F.col("_raw_row_number"), F.lit(BLANKS)).try_cast("long").isNull()),
        F.lit("bad_row_number"),
    )
    reasons = F.when(F.col("_unclosed"), F.array(F.lit("unclosed_quote"))).otherwise(
        F.array_sort(F.array_distinct(F.array_compact(F.array(*width_checks, bad_rn))))
    )
    return cols.withColumn("reasons", reasons).withColumn(
        "row_number",
        F.when(F.col("_raw_row_number").rlike(INTEGER_TEXT), F.trim(F.col("_raw_row_number"), F.lit(BLANKS)).try_cast("long")),
    )


def csv_ingest(lines: DataFrame) -> DataFrame:
    """Accepted records as staging fields (with their file position)."""
    parsed = parsed_records(lines)
    return parsed.where(F.size("reasons") == 0).select(
        "file_name", "line_no", *STAGING_TEXT_FIELDS, "row_number"
    )


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Rejected records with the raw line and the sorted reason codes."""
    parsed = parsed_records(lines)
    return parsed.where(F.size("reasons") > 0).select("file_name", "line_no", "line", "reasons")
