"""Date handling for the bank's packed `YYMMDD` integers.

The core system drops the leading zero of packed dates, so 2000-03-15 arrives as
`315`. Two-digit years pivot at 69: 00-68 are 20xx and 69-99 are 19xx, the usual
`%y` convention. Birth numbers are always 19xx and carry +50 in the month for women.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years below this value belong to the 2000s, the rest to the 1900s.
CENTURY_PIVOT = 69


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_from_six(text: Column) -> Column:
    """Read six digit characters `YYMMDD` as a date; anything else is NULL."""
    yy = text.substr(1, 2)
    year = F.when(yy.cast("int") < CENTURY_PIVOT, F.concat(F.lit("20"), yy)).otherwise(
        F.concat(F.lit("19"), yy)
    )
    iso = F.concat(year, F.lit("-"), text.substr(3, 2), F.lit("-"), text.substr(5, 2))
    return F.when(text.rlike("^[0-9]{6}$"), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_yymmdd(c: str | Column) -> Column:
    """Packed integer date → `date`, with the century pivot.

    Impossible dates (day 00, month 13, Feb 30), negative values, values with
    more than six digits and NULL all give NULL. Every posting has such a date, so
    it is read by arithmetic; reading it as text takes several times as long.
    """
    packed = F.when(_col(c).between(0, 999_999), _col(c))
    yy, month, day = F.floor(packed / 10_000), F.floor(packed / 100) % 100, packed % 100
    year = yy + F.when(yy < CENTURY_PIVOT, 2000).otherwise(1900)
    # A month that doesn't exist is moved into the year here and found out below, as is a day past the month's end.
    first = F.make_date(year.cast("int"), F.greatest(F.lit(1), F.least(F.lit(12), month)).cast("int"), F.lit(1))
    date = F.date_add(first, (day - 1).cast("int"))
    return F.when((day >= 1) & (F.month(date) == month), date)


def parse_date_prefix(c: str | Column) -> Column:
    """Card issue text → `date`: drop every blank, read the first six characters.

    There is no zero padding here, so a value with fewer than six digits is NULL.
    """
    squeezed = F.replace(_col(c), F.lit(" "), F.lit(""))
    return _date_from_six(F.substring(squeezed, 1, 6))


def _birth_digits(c: str | Column) -> Column:
    digits = _col(c).cast("string")
    return F.when(F.length(digits) <= 6, F.lpad(digits, 6, "0"))


def decode_birth_gender(c: str | Column) -> Column:
    """'F' when the month digits exceed 50 (women carry +50), else 'M'; NULL gives 'M'."""
    month = _birth_digits(c).substr(3, 2).cast("int")
    return F.when(month > 50, F.lit("F")).otherwise(F.lit("M"))


def decode_birth_age(c: str | Column, as_of_year: int = 1998) -> Column:
    """Age in `as_of_year` of a 19YY birth year; NULL birth number gives NULL."""
    yy = _birth_digits(c).substr(1, 2).cast("int")
    return (F.lit(as_of_year) - (F.lit(1900) + yy)).cast("int")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from `start` to `end` as a long (negative when end is earlier)."""
    return F.datediff(_col(end), _col(start)).cast("long")


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar month boundaries crossed from `start` to `end`: 12·Δyear + Δmonth.

    Jan 31 → Feb 1 is one boundary, unlike `months_between`.
    """
    s, e = _col(start), _col(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + (F.month(e) - F.month(s))).cast("long")
