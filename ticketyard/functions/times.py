"""Wall-clock times as literals that no time zone shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_time(value: dt.date | dt.datetime) -> Column:
    """A date (at midnight) or datetime as a timestamp_ntz literal. It goes by
    its text: a Python datetime literal would be read in the driver's zone."""
    return F.lit(str(value)).cast("timestamp_ntz")
