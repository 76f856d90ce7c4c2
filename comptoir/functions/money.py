"""Exact parsing of money text into two-place decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.text import trim_spaces

# Optional sign, ASCII digits, optional '.' and digits; nothing else.
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

AMOUNT_TYPE = "decimal(12,2)"
FEE_TYPE = "decimal(8,2)"


def is_number(raw: Column) -> Column:
    """True when the space-trimmed text is a plain decimal number ('12,50', 'NaN' are not)."""
    return trim_spaces(raw).rlike(_NUMBER)


def _rounded(raw: Column) -> Column:
    # A string cast to a scale-2 decimal rounds half away from zero.
    return F.when(is_number(raw), trim_spaces(raw).try_cast("decimal(38,2)"))


def amount(raw: Column) -> Column:
    """Amount as decimal(12,2): rounded, made positive; NULL if missing, not a number or too large."""
    return F.abs(_rounded(raw)).try_cast(AMOUNT_TYPE)


def fee(raw: Column) -> Column:
    """Fee as decimal(8,2): missing gives 0.00, the sign is kept; NULL if not a number or too large."""
    return F.when(raw.isNull(), F.lit(0).cast(FEE_TYPE)).otherwise(_rounded(raw).try_cast(FEE_TYPE))


def is_negative_number(raw: Column) -> Column:
    """True for a number below zero before rounding: '-0.40' and '-0.001' count, '-0.00' does not."""
    t = trim_spaces(raw)
    return is_number(raw) & t.startswith("-") & t.rlike("[1-9]")
