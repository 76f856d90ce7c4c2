"""The ten business reports over the star schema.

Every report reads fact rows (``star.fact_rows``: one row per fact with its
branch text and date) and, where it needs client attributes, the client
dimension. Reports that need a client attribute aggregate the fact per client
first and join the much smaller per-client result, so a very busy client never
lands whole in one task. Amounts are exact decimals; means and percentages are
rounded once (``functions.arith``). No report filters on status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.arith import REPORT_DECIMAL, exact_mean, money_sum, percentage
from comptoir.functions.dates import age_band, is_weekend, month_name
from comptoir.schemas import FAILED_STATUS

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def per_client(fact: DataFrame) -> DataFrame:
    """Transaction count, amount and fee totals per client (the partial aggregate reports join on)."""
    return fact.groupBy("client_id").agg(
        F.count("*").alias("nb_transactions"),
        F.sum("montant").alias("montant_total"),
        F.sum("frais").alias("frais_total"),
    )


def segment_totals(fact: DataFrame, clients: DataFrame) -> DataFrame:
    """Count, total, mean amount and total fees per client segment, largest total first."""
    joined = per_client(fact).join(clients.select("client_id", "segment"), "client_id")
    grouped = joined.groupBy("segment").agg(
        F.sum("nb_transactions").alias("nb_transactions"),
        F.sum("montant_total").alias("montant_total"),
        F.sum("frais_total").alias("frais_total"),
    )
    return grouped.select(
        "segment",
        "nb_transactions",
        F.col("montant_total").cast(REPORT_DECIMAL).alias("montant_total"),
        exact_mean(F.col("montant_total"), F.col("nb_transactions")).alias("montant_moyen"),
        F.col("frais_total").cast(REPORT_DECIMAL).alias("frais_total"),
    ).orderBy(F.col("montant_total").desc(), F.col("segment").asc_nulls_last())


def branch_performance(fact: DataFrame) -> DataFrame:
    """Per (region, branch name): count, total and mean amount, exact distinct clients."""
    grouped = fact.groupBy(F.col("region_agence").alias("region"), "nom_agence").agg(
        F.count("*").alias("nb_transactions"),
        F.sum("montant").alias("_total"),
        F.count_distinct("client_id").alias("nb_clients_uniques"),
    )
    return grouped.select(
        "region",
        "nom_agence",
        "nb_transactions",
        F.col("_total").cast(REPORT_DECIMAL).alias("montant_total"),
        exact_mean(F.col("_total"), F.col("nb_transactions")).alias("montant_moyen"),
        "nb_clients_uniques",
    ).orderBy("region", F.col("montant_total").desc(), "nom_agence")


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Count, total and mean amount per calendar month, in date order."""
    d = F.col("date_transaction")
    grouped = fact.groupBy(F.year(d).alias("annee"), F.month(d).alias("mois")).agg(
        F.count("*").alias("nb_transactions"), F.sum("montant").alias("_total")
    )
    return grouped.select(
        "annee",
        "mois",
        month_name(F.make_date("annee", "mois", F.lit(1))).alias("nom_mois"),
        "nb_transactions",
        F.col("_total").cast(REPORT_DECIMAL).alias("montant_total"),
        exact_mean(F.col("_total"), F.col("nb_transactions")).alias("montant_moyen"),
    ).orderBy("annee", "mois")


def type_channel_share(fact: DataFrame) -> DataFrame:
    """Per (type, channel): count, total amount and share of all transactions by count."""
    grouped = fact.groupBy("type_transaction", "canal").agg(
        F.count("*").alias("nb_transactions"), money_sum(F.col("montant")).alias("montant_total")
    )
    # The window runs over the (type, channel) groups only, never over fact rows.
    everything = F.sum("nb_transactions").over(Window.partitionBy())
    return grouped.select(
        "type_transaction",
        "canal",
        "nb_transactions",
        "montant_total",
        percentage(F.col("nb_transactions"), everything).alias("pourcentage"),
    ).orderBy(F.col("nb_transactions").desc(), "type_transaction", "canal")


def top_clients(fact: DataFrame, clients: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` clients with the largest total amount; equal totals go to the smaller id."""
    ranked = (
        per_client(fact)
        .orderBy(F.col("montant_total").desc(), F.col("client_id").asc())
        .limit(n)
    )
    details = clients.select(
        "client_id", F.concat(F.col("nom"), F.lit(" "), F.col("prenom")).alias("client"), "segment", "ville"
    )
    return ranked.join(details, "client_id").select(
        "client_id",
        "client",
        "segment",
        "ville",
        "nb_transactions",
        F.col("montant_total").cast(REPORT_DECIMAL).alias("montant_total"),
        F.col("frais_total").cast(REPORT_DECIMAL).alias("frais_total"),
    ).orderBy(F.col("montant_total").desc(), "client_id")


def weekday_vs_weekend(fact: DataFrame) -> DataFrame:
    """Count, total and mean amount on weekdays ('Semaine') and weekends ('Weekend')."""
    grouped = fact.groupBy(is_weekend(F.col("date_transaction")).alias("est_weekend")).agg(
        F.count("*").alias("nb_transactions"), F.sum("montant").alias("_total")
    )
    return grouped.orderBy("est_weekend").select(
        F.when(F.col("est_weekend"), "Weekend").otherwise("Semaine").alias("periode"),
        "nb_transactions",
        F.col("_total").cast(REPORT_DECIMAL).alias("montant_total"),
        exact_mean(F.col("_total"), F.col("nb_transactions")).alias("montant_moyen"),
    )


def quarterly_by_region(fact: DataFrame) -> DataFrame:
    """Count and total amount per (year, quarter, branch region)."""
    d = F.col("date_transaction")
    grouped = fact.groupBy(
        F.year(d).alias("annee"), F.quarter(d).alias("trimestre"), F.col("region_agence").alias("region")
    ).agg(F.count("*").alias("nb_transactions"), money_sum(F.col("montant")).alias("montant_total"))
    return grouped.orderBy("annee", "trimestre", F.col("montant_total").desc(), "region")


def failure_rate_by_channel(fact: DataFrame) -> DataFrame:
    """Per channel: rows, failed rows ('Echouee' exactly) and the failure percentage."""
    grouped = fact.groupBy("canal").agg(
        F.count("*").alias("total"), F.count_if(F.col("statut") == FAILED_STATUS).alias("nb_echecs")
    )
    return grouped.select(
        "canal", "total", "nb_echecs", percentage(F.col("nb_echecs"), F.col("total")).alias("taux_echec_pct")
    ).orderBy(F.col("taux_echec_pct").desc(), "canal")


def age_bands(fact: DataFrame, clients: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Count, mean and total amount per client age band on ``as_of``; unknown birth dates skipped."""
    births = clients.where(F.col("date_naissance").isNotNull()).select(
        "client_id", age_band(F.col("date_naissance"), as_of).alias("tranche_age")
    )
    joined = per_client(fact).join(births, "client_id")
    grouped = joined.groupBy("tranche_age").agg(
        F.sum("nb_transactions").alias("nb_transactions"), F.sum("montant_total").alias("_total")
    )
    return grouped.select(
        "tranche_age",
        "nb_transactions",
        exact_mean(F.col("_total"), F.col("nb_transactions")).alias("montant_moyen"),
        F.col("_total").cast(REPORT_DECIMAL).alias("montant_total"),
    ).orderBy("tranche_age")


def branch_ranking(fact: DataFrame) -> DataFrame:
    """Branches (name, region) ranked by total amount and by count; ties share a rank."""
    grouped = fact.groupBy("nom_agence", F.col("region_agence").alias("region")).agg(
        money_sum(F.col("montant")).alias("montant_total"), F.count("*").alias("nb_transactions")
    )
    # Ranking windows see one row per branch, not fact rows.
    by_amount = Window.orderBy(F.col("montant_total").desc())
    by_volume = Window.orderBy(F.col("nb_transactions").desc())
    return grouped.select(
        "nom_agence",
        "region",
        "montant_total",
        "nb_transactions",
        F.rank().over(by_amount).cast("bigint").alias("rang_montant"),
        F.rank().over(by_volume).cast("bigint").alias("rang_volume"),
    ).orderBy("rang_montant", "nom_agence", "region")
