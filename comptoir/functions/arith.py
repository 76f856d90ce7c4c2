"""Exact decimal ratios, rounded once to two places with halves away from zero.

Spark's ``avg`` of a decimal rounds to six places before a later ``round``, and
a decimal division of wide operands may keep only six places, so either can
round twice. These helpers work on integer-valued decimals (cents) and round
with one exact integer division, whatever the session's decimal settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_DECIMAL = "decimal(18,2)"
_WIDE_INT = "decimal(28,0)"


def _to_hundredths(col: Column) -> Column:
    """A value of scale at most 2 (or a count) times 100, as an exact integer decimal."""
    return (col.cast("decimal(26,2)") * F.lit(100)).cast(_WIDE_INT)


def _rounded_quotient(num: Column, den: Column, mult: int) -> Column:
    """round(mult * num / den) to an integer, halves away from zero, for integer decimals."""
    a = F.abs(num) * F.lit(2 * mult) + F.abs(den)
    b = F.abs(den) * F.lit(2)
    q = ((a - a % b) / b).cast(_WIDE_INT)
    negative = (num < 0) != (den < 0)
    return F.when(negative & (num != 0), -q).otherwise(q)


def _from_hundredths(q: Column) -> Column:
    return (q * F.lit(0.01).cast("decimal(3,2)")).cast(REPORT_DECIMAL)


def exact_mean(total: Column, count: Column) -> Column:
    """Exact sum divided by a count, rounded once to 2 places; NULL when the count is 0."""
    q = _rounded_quotient(_to_hundredths(total), count.cast(_WIDE_INT), 1)
    return F.when(count > 0, _from_hundredths(q))


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole for counts or money, rounded once to 2 places; NULL when whole is 0 or NULL."""
    q = _rounded_quotient(_to_hundredths(part), _to_hundredths(whole), 10000)
    return F.when(whole.isNotNull() & (whole != 0), _from_hundredths(q))


def money_sum(col: Column) -> Column:
    """Exact sum of a money column, as the report decimal type."""
    return F.sum(col).cast(REPORT_DECIMAL)


def zero_if_null(col: Column, dtype: str = REPORT_DECIMAL) -> Column:
    """Replace NULL by zero of the given type (totals of entities without rows)."""
    return F.coalesce(col, F.lit(0).cast(dtype))
