"""Column rules on hand-made values, including awkward ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from comptoir.functions.arith import exact_mean, percentage
from comptoir.functions.codes import parse_id, standardize_gender, validate_email
from comptoir.functions.dates import age_band, completed_years, parse_iso_date
from comptoir.functions.money import amount, fee, is_negative_number
from comptoir.functions.text import name_case, phone_key, trim_spaces


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case(spark):
    got = one_column(spark, ["jean-pierre d'arc ÉLODIE 3eme", "", None, "  le gall  ", "élodie"], name_case)
    assert got == ["Jean-Pierre D'Arc Élodie 3eme", "", None, "Le Gall", "ÉLodie"]


def test_trim_only_spaces(spark):
    assert one_column(spark, ["\t x \t", "  y  "], trim_spaces) == ["\t x \t", "y"]


def test_dates(spark):
    values = ["2024-02-29", "2025-02-30", "2025-1-5", "2025", "0000-01-01", "2024-01-01\n", "15/06/1980", " 2024-01-01"]
    got = one_column(spark, values, parse_iso_date)
    assert got == [dt.date(2024, 2, 29)] + [None] * 7


def test_money(spark):
    values = ["10.005", "-0.40", "+5", "12,50", "NaN", "gratuit", None, "10000000000", "9999999999.99", " 3.10 ", "-1.50"]
    amounts = one_column(spark, values, amount)
    assert amounts == [
        Decimal("10.01"), Decimal("0.40"), Decimal("5.00"), None, None, None, None, None,
        Decimal("9999999999.99"), Decimal("3.10"), Decimal("1.50"),
    ]
    fees = one_column(spark, values, fee)
    assert fees[1] == Decimal("-0.40") and fees[6] == Decimal("0.00") and fees[7] is None and fees[3] is None
    negatives = one_column(spark, ["-0.40", "-0.00", "-12,50", "-0.001", "5"], is_negative_number)
    assert negatives == [True, False, False, True, False]


def test_ids_gender_email(spark):
    assert one_column(spark, ["003", " 3 ", "CL12", "1 2", None, "12345678901234567890"], parse_id) == [3, 3, None, None, None, None]
    assert one_column(spark, ["M", " M", "homme", "Female", None], standardize_gender) == ["Homme", None, None, "Femme", None]
    assert one_column(spark, [" User1@Example.COM ", "user1@", "a@b", "x@y.z@w"], validate_email) == [
        "user1@example.com", None, None, "x@y.z@w"
    ]
    assert one_column(spark, ["+33 6 39 98 02 97", "06.39.98", "abc"], phone_key) == ["0639980297", "063998", None]


def test_age(spark):
    df = spark.createDataFrame(
        [(dt.date(2001, 1, 2), dt.date(2026, 1, 1)), (dt.date(2000, 2, 29), dt.date(2025, 2, 28)),
         (dt.date(2000, 2, 29), dt.date(2025, 3, 1)), (dt.date(2010, 5, 1), dt.date(2026, 1, 1))],
        "b date, a date",
    )
    rows = df.select(completed_years(F.col("b"), F.col("a")), age_band(F.col("b"), dt.date(2026, 1, 1))).collect()
    assert [r[0] for r in rows] == [24, 24, 25, 15]
    assert rows[0][1] == "18-24" and rows[3][1] == "18-24"


def test_exact_mean_rounds_once(spark):
    rows = [(Decimal("0.01"),)] * 10000 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(rows, "m decimal(12,2)")
    got = df.agg(exact_mean(F.sum("m"), F.count("m"))).first()[0]
    assert got == Decimal("0.00")
    assert df.agg(F.round(F.avg("m"), 2)).first()[0] == Decimal("0.01")  # the double rounding avoided above


def test_percentage(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 5), (-1, 8)], "a long, b long")
    got = [r[0] for r in df.select(percentage(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("12.50"), Decimal("0.00"), Decimal("-12.50")]


def test_letters_change_case_one_by_one(spark):
    """A final sigma, a sharp s, a dotted capital I and an iota subscript have other rules for whole words."""
    assert one_column(spark, ["ΟΔΟΣ", "ßa", "aİX", "ᾳΒ", "ﬁN"], name_case) == ["Οδοσ", "ßa", "Aix", "ᾼβ", "ﬁn"]
    assert one_column(spark, [" İΣ@X.GR", "Σ@x"], validate_email) == ["iσ@x.gr", None]
