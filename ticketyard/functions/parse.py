"""Typing of the staged text fields.

* Times are day-month-year with an optional hour:minute, using '-', '/' or '.'
  between the date parts and optional leading zeros; a missing time means
  midnight. Seconds, ISO order and month names are rejected.
* Survey dates are year-month-day.
* Numbers are plain decimals: an optional sign, digits with an optional '.'
  part, and surrounding blanks. Thousands separators and exponents are
  rejected.

Every parser returns NULL for NULL input and for input it rejects, so
``raw.isNotNull() & parsed.isNull()`` marks a value that fails typing.
All of them are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"


DAY_FIRST_WITH_TIME = r"\A(\d{1,2})[-/.](\d{1,2})[-/.]((?!0000)\d{4}) (\d{1,2}):(\d{1,2})\z"
DAY_FIRST_DATE_ONLY = r"\A(\d{1,2})[-/.](\d{1,2})[-/.]((?!0000)\d{4})\z"
YEAR_FIRST = r"\A((?!0000)\d{4})-(\d{1,2})-(\d{1,2})\z"


def parse_day_first_timestamp(c: Column | str) -> Column:
    """'DD-MM-YYYY HH24:MI' (and the variants above) to TIMESTAMP_NTZ.

    The parts are rearranged into year-month-day order by one pattern
    replacement and typed with ``try_cast(... AS timestamp_ntz)``, which
    rejects impossible dates and times (31-02-2023, 24:00) and does not
    depend on the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    with_time = F.regexp_replace(c, DAY_FIRST_WITH_TIME, "$3-$2-$1 $4:$5:00")
    date_only = F.regexp_replace(c, DAY_FIRST_DATE_ONLY, "$3-$2-$1 00:00:00")
    return (
        F.when(c.rlike(DAY_FIRST_WITH_TIME), with_time.try_cast("timestamp_ntz"))
        .when(c.rlike(DAY_FIRST_DATE_ONLY), date_only.try_cast("timestamp_ntz"))
    )


def parse_year_first_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' (leading zeros optional) to DATE; other forms give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(YEAR_FIRST), c.try_cast("date"))


def parse_day_first_date(c: Column | str) -> Column:
    """'DD-MM-YYYY' (separators and leading zeros as for times) to DATE; a time
    after it or another form gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    turned = F.regexp_replace(c, DAY_FIRST_DATE_ONLY, "$3-$2-$1")
    return F.when(c.rlike(DAY_FIRST_DATE_ONLY), turned.try_cast("date"))


def parse_plain_decimal(c: Column | str, places: int) -> Column:
    """Plain decimal text, rounded half away from zero to ``places``; anything
    else gives NULL. Digits after the one that decides the rounding are cut from
    the text, since a cast to a fixed scale would round a first time."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    deciding = F.regexp_replace(t, rf"(\.\d{{{places + 1}}})\d+\z", "$1")
    return F.when(t.rlike(PLAIN_DECIMAL), F.round(deciding.try_cast("decimal(38,18)"), places))


def parse_money(c: Column | str) -> Column:
    """A price or duration: a plain decimal rounded half away from zero to two
    places that fits DECIMAL(10,2) (absolute value under 10^8)."""
    d = parse_plain_decimal(c, 2)
    return F.when(F.abs(d) < F.lit(100000000), d.cast("decimal(10,2)"))


def parse_score(c: Column | str) -> Column:
    """A satisfaction score: a plain decimal rounded half away from zero to a
    whole number, accepted only from 1 to 5 ('4.5' gives 5, '5.5' fails)."""
    r = parse_plain_decimal(c, 0)
    return F.when(r.between(1, 5), r.cast("int"))
