"""Staging: raw records into all-text tables, quarantining over-long rows.

Columns are bound by name and kept as text; an empty string becomes NULL and
everything else (spaces, case, Unicode form) is kept as received. A row with a
value longer than its column's width is quarantined whole, with the first
offending column, instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.schemas import (
    CLIENT_STAGING_WIDTHS,
    LOADER_COLUMNS,
    STAGING_CLIENTS,
    STAGING_TRANSACTIONS,
    TRANSACTION_STAGING_WIDTHS,
)

OFFENDING_COLUMN = "colonne_fautive"


def flag_overlong(raw: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Project the business columns as nullable text and name the first over-long column.

    The result has the business columns in ``widths`` order, the loader columns
    and ``colonne_fautive`` (NULL for rows that load).
    """
    cols = []
    for name in widths:
        c = F.col(name).cast("string")
        cols.append(F.when(c != "", c).alias(name))
    projected = raw.select(*cols, *LOADER_COLUMNS)
    first_bad = F.coalesce(
        *[F.when(F.length(F.col(name)) > width, F.lit(name)) for name, width in widths.items()]
    )
    return projected.withColumn(OFFENDING_COLUMN, first_bad)


def loaded(flagged: DataFrame) -> DataFrame:
    """Rows that load into staging."""
    return flagged.where(F.col(OFFENDING_COLUMN).isNull()).drop(OFFENDING_COLUMN)


def quarantined(flagged: DataFrame) -> DataFrame:
    """Rows refused by staging, with their first over-long column."""
    return flagged.where(F.col(OFFENDING_COLUMN).isNotNull())


def stage_clients(raw_clients: DataFrame) -> DataFrame:
    """Flag the client export against the client staging widths."""
    return flag_overlong(raw_clients, CLIENT_STAGING_WIDTHS)


def stage_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Flag the transaction export against the transaction staging widths."""
    return flag_overlong(raw_transactions, TRANSACTION_STAGING_WIDTHS)


def load_counts(flagged_clients: DataFrame, flagged_transactions: DataFrame) -> DataFrame:
    """Loaded and rejected row counts of both staging tables (one pass over each)."""

    def counts(flagged: DataFrame, table: str) -> DataFrame:
        bad = F.col(OFFENDING_COLUMN).isNotNull()
        return flagged.agg(
            F.lit(table).alias("table_name"),
            F.count_if(~bad).alias("lignes_inserees"),
            F.count_if(bad).alias("lignes_erreur"),
        )

    return counts(flagged_clients, STAGING_CLIENTS).unionByName(
        counts(flagged_transactions, STAGING_TRANSACTIONS)
    )


def ingest_report(flagged_clients: DataFrame, flagged_transactions: DataFrame) -> DataFrame:
    """Per export file: rows received, loaded and rejected, first and last arrival."""

    def per_file(flagged: DataFrame, table: str) -> DataFrame:
        bad = F.col(OFFENDING_COLUMN).isNotNull()
        return flagged.groupBy("fichier").agg(
            F.count("*").alias("lignes_recues"),
            F.count_if(~bad).alias("lignes_inserees"),
            F.count_if(bad).alias("lignes_erreur"),
            F.min("recu_le").alias("premier_recu_le"),
            F.max("recu_le").alias("dernier_recu_le"),
        ).select(F.lit(table).alias("table_name"), "*")

    return per_file(flagged_clients, STAGING_CLIENTS).unionByName(
        per_file(flagged_transactions, STAGING_TRANSACTIONS)
    )
