"""Where every received row went: per file and per rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.arith import REPORT_DECIMAL, percentage, zero_if_null
from comptoir.schemas import STAGING_CLIENTS, STAGING_TRANSACTIONS
from comptoir.sources.staging import OFFENDING_COLUMN


def file_reconciliation(flagged_transactions: DataFrame, classified_transactions: DataFrame) -> DataFrame:
    """Per transaction file: received, quarantined, rejected (of which superseded) and loaded rows.

    lignes_recues = lignes_quarantaine + lignes_rejetees + lignes_fait.
    """
    received = flagged_transactions.groupBy("fichier").agg(
        F.count("*").alias("lignes_recues"),
        F.count_if(F.col(OFFENDING_COLUMN).isNotNull()).alias("lignes_quarantaine"),
    )
    m = F.col("motif")
    outcome = classified_transactions.groupBy("fichier").agg(
        F.count_if(m.isNotNull()).alias("lignes_rejetees"),
        F.count_if(m == "superseded").alias("lignes_remplacees"),
        F.count_if(m.isNull()).alias("lignes_fait"),
        F.sum(F.when(m.isNull(), F.col("montant"))).alias("_s"),
    )
    joined = received.join(outcome, "fichier", "left")
    return joined.select(
        "fichier",
        "lignes_recues",
        "lignes_quarantaine",
        F.coalesce("lignes_rejetees", F.lit(0)).cast("bigint").alias("lignes_rejetees"),
        F.coalesce("lignes_remplacees", F.lit(0)).cast("bigint").alias("lignes_remplacees"),
        F.coalesce("lignes_fait", F.lit(0)).cast("bigint").alias("lignes_fait"),
        zero_if_null(F.col("_s").cast(REPORT_DECIMAL)).alias("montant_fait"),
    )


# Column names of the counts of rejected client rows, by reason.
_CLIENT_REASON_COLUMNS = {
    "invalid_id": "lignes_id_invalide",
    "superseded": "lignes_remplacees",
    "missing_value": "lignes_valeur_manquante",
    "too_long": "lignes_trop_longues",
    "duplicate_person": "lignes_doublon",
}


def client_file_reconciliation(flagged_clients: DataFrame, classified_clients: DataFrame) -> DataFrame:
    """Per client file: received rows, and how many were quarantined, rejected for each reason, or became a client."""
    received = flagged_clients.groupBy("fichier").agg(
        F.count("*").alias("lignes_recues"), F.count_if(F.col(OFFENDING_COLUMN).isNotNull()).alias("lignes_quarantaine")
    )
    reasons = [F.count_if(F.col("motif") == reason).alias(name) for reason, name in _CLIENT_REASON_COLUMNS.items()]
    outcome = classified_clients.groupBy("fichier").agg(*reasons, F.count_if(F.col("motif").isNull()).alias("lignes_client"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in outcome.columns if c != "fichier"]
    return received.join(outcome, "fichier", "left").select("fichier", "lignes_recues", "lignes_quarantaine", *counts)


def reject_reason_summary(
    flagged_clients: DataFrame,
    classified_clients: DataFrame,
    flagged_transactions: DataFrame,
    classified_transactions: DataFrame,
) -> DataFrame:
    """Rejected rows per table and reason, staging quarantine included, with their share of received rows."""

    def one(table: str, flagged: DataFrame, classified: DataFrame) -> DataFrame:
        received = flagged.agg(F.count("*").alias("_recues"))
        too_long = flagged.where(F.col(OFFENDING_COLUMN).isNotNull()).select(F.lit("too_long").alias("motif"))
        # ``too_long`` counts what staging rejected, not values that only cleaning finds too long.
        reasons = classified.where(F.col("motif") != "too_long").select("motif").unionByName(too_long)
        counts = reasons.groupBy("motif").agg(F.count("*").alias("nb_lignes"))
        total = received.first()["_recues"]
        return counts.select(
            F.lit(table).alias("table_name"),
            "motif",
            "nb_lignes",
            percentage(F.col("nb_lignes"), F.lit(total)).alias("part_pct"),
        )

    return one(STAGING_CLIENTS, flagged_clients, classified_clients).unionByName(
        one(STAGING_TRANSACTIONS, flagged_transactions, classified_transactions)
    )
