"""Date parsing and calendar attributes as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.schemas import DAY_NAMES, MONTH_NAMES

# Exactly YYYY-MM-DD in ASCII digits; \z so that a final newline does not match.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(col: Column) -> Column:
    """Parse exact ``YYYY-MM-DD`` text into a date; anything else gives NULL.

    No trimming. Impossible days (``2025-02-30``), other layouts and year 0000
    give NULL instead of failing the job.
    """
    shaped = col.rlike(_ISO_DATE) & (F.substring(col, 1, 4) != "0000")
    return F.when(shaped, col.try_cast("date"))


def completed_years(birth: Column, as_of: Column) -> Column:
    """Age in completed years on ``as_of``; a 29 February birthday falls on 1 March."""
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth))
    )
    return F.year(as_of) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(birth: Column, as_of: dt.date | str) -> Column:
    """Marketing age band of a birth date on ``as_of``; minors fall in the first band."""
    age = completed_years(birth, F.lit(as_of).cast("date"))
    return (
        F.when(birth.isNull(), None)
        .when(age < 25, "18-24")
        .when(age < 35, "25-34")
        .when(age < 50, "35-49")
        .when(age < 65, "50-64")
        .otherwise("65+")
    )


def month_name(date_col: Column) -> Column:
    """French month name of a date."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(date_col))


def day_name(date_col: Column) -> Column:
    """French day name of a date (Spark's dayofweek is 1 on Sunday)."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.dayofweek(date_col))


def is_weekend(date_col: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(date_col).isin(1, 7)


def month_start(date_col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(date_col, "month")


def month_index(year_col: Column, month_col: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return year_col * 12 + month_col - 1
