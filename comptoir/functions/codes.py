"""Identifiers, gender and e-mail rules as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.text import lower_each, trim_spaces
from comptoir.schemas import FEMALE_SPELLINGS, MALE_SPELLINGS

_DIGITS = r"^[0-9]+\z"


def parse_id(raw: Column) -> Column:
    """Integer value of an id made only of ASCII digits once spaces are trimmed; else NULL.

    ``'003'`` and ``' 3'`` both give 3; ``'CL12'`` and ``'1 2'`` give NULL.
    """
    t = trim_spaces(raw)
    return F.when(t.rlike(_DIGITS), t.try_cast("bigint"))


def standardize_gender(raw: Column) -> Column:
    """'Homme' or 'Femme' for the listed spellings (exact, case-sensitive), else NULL."""
    return F.when(raw.isin(*MALE_SPELLINGS), F.lit("Homme")).when(raw.isin(*FEMALE_SPELLINGS), F.lit("Femme"))


def validate_email(raw: Column) -> Column:
    """Lower-cased, space-trimmed e-mail when it has an '@' followed later by a '.'; else NULL."""
    return F.when(raw.like("%@%.%"), lower_each(trim_spaces(raw)))
