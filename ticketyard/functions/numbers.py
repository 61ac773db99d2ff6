"""Exact averages.

An average of decimals is rounded once, half away from zero. Spark's decimal
``avg`` and ``/`` round their result to a fixed scale first, which can move a
value across the half-way point (805/201 is 4.00497..., but a six-place
intermediate 4.004975 is fine while 4.005 would not be). The helpers here
keep the sum as an integer count of units and round with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def scaled_units(c: Column | str, scale: int) -> Column:
    """A decimal value as an exact integer number of 10^-scale units."""
    c = F.col(c) if isinstance(c, str) else c
    return (c * F.lit(10**scale)).cast(_BIG)


def _floor_div(a: Column, b: Column) -> Column:
    # exact integer division of non-negative integers held in decimals
    return ((a - F.pmod(a, b)) / b).cast(_BIG)


def rounded_ratio(total: Column, count: Column, scale: int, type_: str, per_unit: int = 1) -> Column:
    """round(total / (count * per_unit), scale), half away from zero, exact.

    ``total`` must be an integer-valued column (e.g. a sum of ``scaled_units``
    or of integers); NULL when ``count`` is 0 or NULL."""
    total = total.cast(_BIG)
    num = F.abs(total) * F.lit(10**scale).cast(_BIG)
    den = (count.cast(_BIG) * F.lit(per_unit).cast(_BIG)).cast(_BIG)
    q = _floor_div((num * F.lit(2) + den).cast(_BIG), (den * F.lit(2)).cast(_BIG))
    signed = F.when(total < 0, -q).otherwise(q)
    value = (signed.cast(_BIG) / F.lit(10**scale)).cast(type_)
    return F.when(count > 0, value)


def exact_mean_expr(c: Column | str, value_scale: int, out_scale: int, type_: str):
    """Aggregate pieces for an exact mean: returns (sum_units, non_null_count)
    aggregate columns and a finisher that turns them into the rounded mean."""
    c = F.col(c) if isinstance(c, str) else c
    total = F.sum(scaled_units(c, value_scale))
    n = F.count(c)

    def finish(total_col: Column, n_col: Column) -> Column:
        return rounded_ratio(total_col, n_col, out_scale, type_, per_unit=10**value_scale)

    return total, n, finish
