"""Numeric helpers: lenient text-to-number reads, safe ratios, exact money and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money in the extracts has at most two decimals; summing it as a decimal keeps
# totals exact and independent of partitioning and summation order.
MONEY_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: str | Column) -> Column:
    """Text → double when it reads as a decimal number (blanks around it ignored), else NULL.

    Markers such as '?', 'n/a' and the empty string give NULL instead of an error.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(
        text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"),
        text.try_cast("double"),
    )


def lenient_int(c: str | Column) -> Column:
    """Text → int, rounding half away from zero: '12.5' is 13, '4125.0' is 4125."""
    return F.round(lenient_double(c), 0).try_cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """`num / den` as a double, NULL when `den` is 0 or either side is NULL."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def with_default(c: str | Column, value) -> Column:
    """Replace NULL by a literal default."""
    return F.coalesce(_col(c), F.lit(value))


def exact_money(c: str | Column) -> Column:
    """Amount as an exact two-decimal value, for order-independent sums."""
    return _col(c).cast(MONEY_TYPE)


def round4(c: str | Column) -> Column:
    """Round to 4 decimals, half to even on the binary value, like NumPy's `round`."""
    return F.rint(_col(c) * F.lit(10000.0)) / F.lit(10000.0)


def format_percent(c: str | Column) -> Column:
    """Share → one-decimal percentage text, e.g. 0.987 → '98.7%'."""
    return F.format_string("%.1f%%", F.lit(100.0) * _col(c))
