"""Text expressions: empty-as-null, byte widths and the audit log's
number and date formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()


def empty_as_null(c: Column | str) -> Column:
    """Treat an empty string as a missing value, as the staging loader does."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != "", c)


def byte_width(c: Column | str) -> Column:
    """Length of a text value in UTF-8 bytes (model widths count bytes)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.octet_length(c)


def too_wide(c: Column | str, width: int) -> Column:
    """True when a non-null value exceeds ``width`` UTF-8 bytes."""
    return F.coalesce(byte_width(c) > F.lit(width), F.lit(False))


def shortest_decimal(c: Column | str) -> Column:
    """Print a decimal in its shortest form: 10.50 -> '10.5', 0.50 -> '.5',
    100.00 -> '100', -0.25 -> '-.25'. NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    s = c.cast("string")
    no_trailing = F.regexp_replace(F.regexp_replace(s, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.regexp_replace(no_trailing, r"^(-?)0\.", "$1.")


def text_or_empty(c: Column) -> Column:
    """Render a value as text, with NULL printed as nothing."""
    return F.coalesce(c.cast("string"), F.lit(""))


def _two(part: Column) -> Column:
    return F.lpad(part.cast("string"), 2, "0")


def day_month_year(c: Column | str) -> Column:
    """Format a date or timestamp as 'DD-MON-YYYY' with the English month
    abbreviation in upper case, e.g. '07-AUG-2023'."""
    c = F.col(c) if isinstance(c, str) else c
    month = F.element_at(F.array(*map(F.lit, MONTHS)), F.month(c))
    return F.when(c.isNotNull(), F.concat_ws("-", _two(F.day(c)), month, F.lpad(F.year(c).cast("string"), 4, "0")))


def day_month_year_time(c: Column | str, seconds: bool = True) -> Column:
    """Format a timestamp as 'DD-MON-YYYY HH24:MI:SS', e.g. '07-AUG-2023 10:00:00',
    or without the seconds."""
    c = F.col(c) if isinstance(c, str) else c
    parts = [F.hour(c), F.minute(c), F.second(c)][: 3 if seconds else 2]
    return F.concat(day_month_year(c), F.lit(" "), F.concat_ws(":", *map(_two, parts)))
