"""Packed ``YYMMDD`` dates, birth numbers and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit years from this value up are 19YY, below it 20YY (the C library's
# ``%y`` rule).
CENTURY_PIVOT = 69


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yymmdd(packed) -> Column:
    """Packed ``YY*10000 + MM*100 + DD`` integer → date; NULL stays NULL.

    Years 69-99 are 19YY and 00-68 are 20YY.  An impossible date fails the
    query (ANSI ``make_date``).
    """
    p = _col(packed)
    yy = F.floor(p / 10000)
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    return F.make_date(year.cast("int"), (F.floor(p / 100) % 100).cast("int"),
                       (p % 100).cast("int"))


def decode_birth_number(birth_number) -> tuple[Column, Column]:
    """Birth number ``YYMMDD`` (women have 50 added to the month).

    Returns ``(gender, birthdate)``: gender is 1 for a woman, else 0, and the
    year is always 19YY.
    """
    b = _col(birth_number)
    raw_month = F.floor(b / 100) % 100
    female = raw_month > 50
    gender = F.when(female, F.lit(1)).otherwise(F.lit(0))
    month = F.when(female, raw_month - 50).otherwise(raw_month)
    birthdate = F.make_date((F.floor(b / 10000) + 1900).cast("int"), month.cast("int"),
                            (b % 100).cast("int"))
    return gender, birthdate


def calendar_parts(day) -> tuple[Column, Column, Column]:
    """``(year, month, month_end)`` of a date column."""
    d = _col(day)
    return F.year(d), F.month(d), F.last_day(d)


def shift_months(day, months) -> Column:
    """Calendar shift by whole months; a day past the target month's end clamps."""
    return F.add_months(_col(day), _col(months) if not isinstance(months, int) else months)


def age_at(day, birthdate) -> Column:
    """Age in years: days between the two dates / 365, unrounded."""
    return F.datediff(_col(day), _col(birthdate)) / F.lit(365.0)
