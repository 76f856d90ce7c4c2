"""Text normalization as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of letters and decimal digits, or a run of anything else.
_WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
_STARTS_WITH_WORD = r"^[\p{L}\p{Nd}]"
# Greek small letters with iota subscript have a capital of one character, though ``upper`` writes two.
_IOTA_SMALL = "".join(chr(start + k) for start in (0x1F80, 0x1F90, 0x1FA0) for k in range(8)) + "ᾳῃῳ"
_IOTA_CAPITAL = "".join(chr(start + k) for start in (0x1F88, 0x1F98, 0x1FA8) for k in range(8)) + "ᾼῌῼ"


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(col, F.lit(" "))


def lower_each(col: Column) -> Column:
    """Lower-case character by character: a text keeps its length, and its letters don't depend on those around them."""
    return F.lower(F.translate(col, "İΣ", "iσ"))


def upper_one(character: Column) -> Column:
    """Upper-case one character; one without a capital of a single character, like ``ß``, stays."""
    capital = F.upper(character)
    return F.when(F.length(capital) == 1, capital).otherwise(F.translate(character, _IOTA_SMALL, _IOTA_CAPITAL))


def title_case(col: Column) -> Column:
    """Upper-case the first character of every letter/digit run, lower-case the rest.

    Any other character (apostrophe, hyphen, space, combining mark) is kept as is
    and ends a run, so ``jean-pierre d'arc`` becomes ``Jean-Pierre D'Arc``. NULL
    stays NULL and the empty string stays empty.
    """
    pieces = F.regexp_extract_all(col, F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(_STARTS_WITH_WORD),
            F.concat(upper_one(F.substring(p, 1, 1)), lower_each(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def name_case(col: Column) -> Column:
    """Trim spaces, then title-case: the rule for surnames, first names and towns."""
    return title_case(trim_spaces(col))


def ascii_digits(col: Column) -> Column:
    """Keep only the ASCII digits of a value."""
    return F.regexp_replace(col, r"[^0-9]", "")


def phone_key(col: Column) -> Column:
    """Digits of a phone number with a leading country code 33 written as 0; NULL if no digit."""
    digits = ascii_digits(col)
    national = F.when(digits.startswith("33"), F.concat(F.lit("0"), F.substring(digits, 3, 1 << 30))).otherwise(digits)
    return F.when(F.length(digits) > 0, national)
