"""Numeric expressions: safe ratios and exact half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when either is null or den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_even_ratio(num: Column, den: Column, scale: int, out_precision: int = 38) -> Column:
    """Exact num / den rounded to `scale` places, halves to even, as a decimal.

    The numerator is scaled to an integer (num has at most `scale` places) and
    divided with integer division, so no intermediate rounding can move a
    value across a half. Returns decimal(out_precision, scale); null when
    den is 0 or null.
    """
    n = (num * F.lit(10**scale)).cast("long")
    d = den.cast("long")
    neg = (n < 0) != (d < 0)
    a = F.abs(n)
    b = F.abs(d)
    q = F.call_function("div", a, b)
    twice_r = (a - q * b) * 2
    rounded = (
        F.when(twice_r > b, q + 1)
        .when((twice_r == b) & (F.pmod(q, F.lit(2)) == 1), q + 1)
        .otherwise(q)
    )
    signed = F.when(neg, -rounded).otherwise(rounded)
    value = signed.cast(f"decimal({out_precision},0)") / F.lit(10**scale).cast("decimal(20,0)")
    return F.when(b != 0, value.cast(f"decimal({out_precision},{scale})"))


def char_length(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)
