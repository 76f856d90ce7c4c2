"""Diagnostics before and after cleaning, and row counts of the warehouse layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import trim_spaces
from comptoir.functions.arith import REPORT_DECIMAL, exact_mean
from comptoir.functions.dates import parse_iso_date
from comptoir.functions.money import is_negative_number
from comptoir.operators.lookups import count_unmatched


def labelled_counts(label_col: str, count_col: str, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per (label, DataFrame) with the DataFrame's row count."""
    parts = [df.agg(F.lit(label).alias(label_col), F.count("*").alias(count_col)) for label, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """How often each value of ``column`` occurs, NULL as its own value, most frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count("*").alias("nb_occurences"))
        .orderBy(F.col("nb_occurences").desc(), F.col(column).asc_nulls_last())
    )


def email_quality(staged_clients: DataFrame) -> DataFrame:
    """Staged client rows, empty e-mails, and e-mails ending in '@' with no '.' after an '@'."""
    e = F.col("email")
    return staged_clients.agg(
        F.count("*").alias("total_clients"),
        F.count_if(e.isNull() | (e == "")).alias("emails_vides"),
        F.count_if(e.endswith("@") & ~e.like("%@%.%")).alias("emails_invalides"),
    )


def transaction_quality(staged_transactions: DataFrame) -> DataFrame:
    """Staged transaction rows, unparseable dates and negative amounts."""
    d = F.col("date_transaction")
    return staged_transactions.agg(
        F.count("*").alias("total_transactions"),
        F.count_if(d.isNotNull() & parse_iso_date(d).isNull()).alias("dates_invalides"),
        F.count_if(is_negative_number(F.col("montant"))).alias("montants_negatifs"),
    )


def raw_orphans(staged_transactions: DataFrame, staged_clients: DataFrame) -> DataFrame:
    """Staged transactions whose raw client number text matches no staged client number text."""
    return count_unmatched(staged_transactions, "client_id", staged_clients, "client_id", "transactions_orphelines")


def cleaning_funnel(
    staged_clients: DataFrame, clean_clients: DataFrame, staged_transactions: DataFrame, clean_transactions: DataFrame
) -> DataFrame:
    """Clients and transactions before and after cleaning."""
    return labelled_counts(
        "etape",
        "nb",
        [
            ("Clients avant nettoyage", staged_clients),
            ("Clients après nettoyage", clean_clients),
            ("Transactions avant nettoyage", staged_transactions),
            ("Transactions après nettoyage", clean_transactions),
        ],
    )


def clean_amount_stats(clean_transactions: DataFrame) -> DataFrame:
    """Smallest, largest and exact mean amount of the clean transactions."""
    stats = clean_transactions.agg(
        F.min("montant").alias("montant_min"),
        F.max("montant").alias("montant_max"),
        F.sum("montant").alias("_total"),
        F.count("montant").alias("_n"),
    )
    return stats.select(
        F.col("montant_min").cast("decimal(12,2)"),
        F.col("montant_max").cast("decimal(12,2)"),
        exact_mean(F.col("_total"), F.col("_n")).cast(REPORT_DECIMAL).alias("montant_moyen"),
    )


def remaining_orphans(clean_transactions: DataFrame, clean_clients: DataFrame) -> DataFrame:
    """Clean transactions whose client is not a clean client (zero when cleaning is right)."""
    return count_unmatched(clean_transactions, "client_id", clean_clients, "client_id", "orphelines_restantes")


def column_profile(table: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Per text column: missing, blank and padded values, distinct values, lengths and the most frequent value.

    All columns are turned to rows and counted by value in one aggregate. NULL is not
    a value; of equally frequent values the smallest by code point is named.
    """
    cells = [F.struct(F.lit(c).alias("colonne"), F.col(c).alias("valeur")) for c in columns]
    counts = table.select(F.inline(F.array(*cells))).groupBy("colonne", "valeur").agg(F.count("*").alias("n"))
    value, n = F.col("valeur"), F.col("n")
    blank = trim_spaces(value) == ""
    padded = ~blank & (value.startswith(" ") | value.endswith(" "))
    found = counts.groupBy("colonne").agg(
        F.sum("n").alias("nb_lignes"),
        F.sum(F.when(value.isNull(), n)).alias("nb_nuls"),
        F.sum(F.when(blank, n)).alias("nb_vides"),
        F.sum(F.when(padded, n)).alias("nb_espaces"),
        F.count("valeur").alias("nb_distincts"),
        F.min(F.length("valeur")).alias("longueur_min"),
        F.max(F.length("valeur")).alias("longueur_max"),
        F.min(F.when(value.isNotNull(), F.struct((-n).alias("rang"), value.alias("valeur")))).alias("_f"),
    )
    listed = table.sparkSession.createDataFrame([(c,) for c in columns], "colonne string")

    def count(column: str):
        return F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(column)

    return listed.join(found, "colonne", "left").select(
        F.lit(name).alias("table_name"),
        "colonne",
        *map(count, ("nb_lignes", "nb_nuls", "nb_vides", "nb_espaces", "nb_distincts")),
        "longueur_min",
        "longueur_max",
        F.col("_f.valeur").alias("valeur_frequente"),
        F.coalesce(-F.col("_f.rang"), F.lit(0)).cast("bigint").alias("nb_frequente"),
    )
