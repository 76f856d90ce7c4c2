"""Months as first published against the same months as known today.

A month's figures are published some days after it ends, from what had arrived by
then. A transaction's version was the published one if it had arrived by that moment
and the next version had not. Each version belongs to the one month of its date, so
one pass over all versions finds the published rows of every month, without
rebuilding the fact as of each publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.dates import parse_iso_date
from comptoir.plans import cleaning


def monthly_restatements(staged_transactions: DataFrame, client_status: DataFrame, dim_date: DataFrame, delay_days: int = 5) -> DataFrame:
    """Per calendar month: published and final count and amount, and the ids added, removed and changed since."""
    newer = F.lag("recu_le").over(Window.partitionBy("tid").orderBy(*cleaning.newest_first()))
    versions = cleaning.keyed_transactions(staged_transactions).where("tid IS NOT NULL").withColumn("_newer", newer)
    month = F.trunc(parse_iso_date(F.col("brut.date_transaction")), "month")
    publication = F.date_add(F.add_months(month, 1), delay_days).cast("timestamp_ntz")
    in_time = (F.col("recu_le") < publication) & (F.col("_newer").isNull() | (F.col("_newer") >= publication))
    wanted = (
        versions.withColumn("_publie", F.coalesce(in_time, F.lit(False)))
        .where("_publie OR _newer IS NULL")
        .withColumn("rang_version", F.lit(1))
    )
    checked = cleaning.with_reasons(
        cleaning.with_clean_values(wanted), client_status, cleaning.busy_clients(staged_transactions)
    ).where("motif IS NULL")

    day = F.col("date_transaction")
    per_id = checked.groupBy("tid", F.year(day).alias("annee"), F.month(day).alias("mois")).agg(
        F.max(F.when(F.col("_publie"), F.col("montant"))).alias("publie"),
        F.max(F.when(F.col("_newer").isNull(), F.col("montant"))).alias("final"),
    )

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(18,2)")

    has_both = F.col("publie").isNotNull() & F.col("final").isNotNull()
    months = dim_date.select("annee", "mois").distinct()
    return (
        months.join(per_id, ["annee", "mois"], "left")
        .groupBy("annee", "mois")
        .agg(
            F.count("publie").alias("nb_publie"),
            total("publie").alias("montant_publie"),
            F.count("final").alias("nb_final"),
            total("final").alias("montant_final"),
            F.count_if(F.col("publie").isNull() & F.col("final").isNotNull()).alias("nb_ajoutees"),
            F.count_if(F.col("publie").isNotNull() & F.col("final").isNull()).alias("nb_retirees"),
            F.count_if(has_both & (F.col("publie") != F.col("final"))).alias("nb_modifiees"),
            (total("final") - total("publie")).cast("decimal(18,2)").alias("ecart_montant"),
        )
        .orderBy("annee", "mois")
    )
