"""Further analytics over the star: sketches, cubes, windows, cohorts and branch views.

Inputs are the same as the reports: fact rows (``star.fact_rows``) and the
client dimension. Client-level questions aggregate per client first; per-day
or per-month questions aggregate per period first, so windows and joins run
over bounded aggregates instead of fact rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.arith import REPORT_DECIMAL, exact_mean, percentage, zero_if_null
from comptoir.functions.dates import age_band, month_index, month_start
from comptoir.operators.numbering import number_rows
from comptoir.schemas import FAILED_STATUS, PENDING_STATUS

BRANCH = ("nom_agence", "ville_agence", "region_agence")

# log2 of the HyperLogLog sketch size: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14


def _branch_cols():
    return [
        F.col("nom_agence"),
        F.col("ville_agence").alias("ville"),
        F.col("region_agence").alias("region"),
    ]


# --------------------------------------------------------------------------- sketches


def approx_distinct_clients_by_branch(fact: DataFrame) -> DataFrame:
    """Per (region, branch name): exact count and a HyperLogLog estimate of distinct clients."""
    grouped = fact.groupBy(F.col("region_agence").alias("region"), "nom_agence").agg(
        F.count("*").alias("nb_transactions"),
        F.hll_sketch_agg("client_id", HLL_LG_K).alias("_sk"),
    )
    return grouped.select(
        "region",
        "nom_agence",
        "nb_transactions",
        F.hll_sketch_estimate("_sk").cast("double").alias("nb_clients_estime"),
    )


def approx_daily_distinct_clients(fact: DataFrame) -> DataFrame:
    """Estimated distinct clients per day and per month; months merge the daily sketches."""
    daily = fact.groupBy(F.col("date_transaction").alias("periode")).agg(
        F.count("*").alias("nb_transactions"), F.hll_sketch_agg("client_id", HLL_LG_K).alias("_sk")
    )
    monthly = daily.groupBy(month_start(F.col("periode")).alias("periode")).agg(
        F.sum("nb_transactions").alias("nb_transactions"), F.hll_union_agg("_sk").alias("_sk")
    )

    def out(df: DataFrame, grain: str) -> DataFrame:
        return df.select(
            F.lit(grain).alias("grain"),
            "periode",
            F.col("nb_transactions").cast("bigint").alias("nb_transactions"),
            F.hll_sketch_estimate("_sk").cast("double").alias("nb_clients_estime"),
        )

    return out(daily, "jour").unionByName(out(monthly, "mois"))


def approx_amount_quantiles_by_segment(fact: DataFrame, clients: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per client segment."""
    rows = fact.select("client_id", "montant").join(clients.select("client_id", "segment"), "client_id")
    grouped = rows.groupBy("segment").agg(
        F.count("*").alias("nb_transactions"),
        F.percentile_approx(F.col("montant").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return grouped.select(
        "segment",
        "nb_transactions",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def heavy_hitter_clients(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients holding at least ``share`` of all fact rows, with their counts and share in percent.

    Counts per client are a partial aggregate, so the busiest client is
    counted map-side; only clients above the threshold reach the output.
    """
    total = fact.select(F.count("*")).scalar()
    counts = fact.groupBy("client_id").agg(F.count("*").alias("_n"))
    return counts.where(F.col("_n") >= F.lit(share) * total).select(
        "client_id",
        F.col("_n").cast("double").alias("nb_estime"),
        (F.col("_n") * F.lit(100.0) / total).alias("part_pct"),
    )


# --------------------------------------------------------------------------- client views


def client_activity_summary(fact: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per client: counts, totals, first and last dates, channels used and failures."""
    per_client = fact.groupBy("client_id").agg(
        F.count("*").alias("nb_transactions"),
        F.sum("montant").alias("_montant"),
        F.sum("frais").alias("_frais"),
        F.min("date_transaction").alias("premiere_date"),
        F.max("date_transaction").alias("derniere_date"),
        F.count_distinct("canal").alias("nb_canaux"),
        F.count_if(F.col("statut") == FAILED_STATUS).alias("nb_echecs"),
    )
    return clients.select("client_id", "segment").join(per_client, "client_id", "left").select(
        "client_id",
        "segment",
        F.coalesce("nb_transactions", F.lit(0)).cast("bigint").alias("nb_transactions"),
        zero_if_null(F.col("_montant").cast(REPORT_DECIMAL)).alias("montant_total"),
        zero_if_null(F.col("_frais").cast(REPORT_DECIMAL)).alias("frais_total"),
        "premiere_date",
        "derniere_date",
        F.coalesce("nb_canaux", F.lit(0)).cast("bigint").alias("nb_canaux"),
        F.coalesce("nb_echecs", F.lit(0)).cast("bigint").alias("nb_echecs"),
    )


def monthly_segment_cube(fact: DataFrame, clients: DataFrame) -> DataFrame:
    """Counts and amounts by (year, month, segment) with month, year and grand subtotals.

    ``niveau`` is 0 for full detail, 1 per month, 2 per year and 3 for the
    grand total; rolled-up columns are NULL.
    """
    d = F.col("date_transaction")
    per_client_month = fact.groupBy("client_id", F.year(d).alias("annee"), F.month(d).alias("mois")).agg(
        F.count("*").alias("_n"), F.sum("montant").alias("_s")
    )
    rows = per_client_month.join(clients.select("client_id", "segment"), "client_id")
    cube = rows.rollup("annee", "mois", "segment").agg(
        F.sum("_n").alias("nb_transactions"),
        F.sum("_s").alias("_s"),
        F.grouping_id().alias("_gid"),
    )
    niveau = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return cube.select(
        "annee",
        "mois",
        "segment",
        niveau.cast("int").alias("niveau"),
        F.col("nb_transactions").cast("bigint").alias("nb_transactions"),
        F.col("_s").cast(REPORT_DECIMAL).alias("montant_total"),
    )


def client_rolling_30d(fact: DataFrame, days: int = 30) -> DataFrame:
    """For every fact row, the client's count and amount over the ``days`` days ending that day.

    Rows are first summed per (client, day), so the window runs over at most
    one row per client and calendar day however busy the client is; the
    per-day totals then join back to the fact rows.
    """
    daily = fact.groupBy("client_id", "date_transaction").agg(
        F.count("*").alias("_n"), F.sum("montant").alias("_s")
    )
    day_number = F.datediff(F.col("date_transaction"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("client_id").orderBy(day_number).rangeBetween(-(days - 1), 0)
    rolling = daily.select(
        "client_id",
        "date_transaction",
        F.sum("_n").over(w).alias("nb_30j"),
        F.sum("_s").over(w).alias("_s30"),
    )
    return fact.select("transaction_id", "client_id", "date_transaction", "montant").join(
        rolling, ["client_id", "date_transaction"]
    ).select(
        "transaction_id",
        "client_id",
        "date_transaction",
        "montant",
        F.col("nb_30j").cast("bigint").alias("nb_30j"),
        F.col("_s30").cast(REPORT_DECIMAL).alias("montant_30j"),
    )


def inactive_clients(
    fact: DataFrame, clients: DataFrame, as_of: dt.date = dt.date(2025, 12, 31), days: int = 90
) -> DataFrame:
    """Clients with no fact row in the ``days`` days up to ``as_of``, with their last date."""
    window_start = as_of - dt.timedelta(days=days - 1)
    d = F.col("date_transaction")
    per_client = fact.where(d <= F.lit(as_of)).groupBy("client_id").agg(
        F.max(d).alias("derniere_date"),
        F.count_if(d >= F.lit(window_start)).alias("_recent"),
    )
    joined = clients.select("client_id", "segment").join(per_client, "client_id", "left")
    return joined.where(F.coalesce(F.col("_recent"), F.lit(0)) == 0).select(
        "client_id",
        "segment",
        "derniere_date",
        F.datediff(F.lit(as_of), F.col("derniere_date")).cast("int").alias("jours_inactivite"),
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Monthly cohorts by first transaction month and the share active in each later month."""
    active = fact.select("client_id", month_start(F.col("date_transaction")).alias("mois_actif")).distinct()
    first = active.groupBy("client_id").agg(F.min("mois_actif").alias("cohorte"))
    rows = active.join(first, "client_id")
    offset = (
        month_index(F.year("mois_actif"), F.month("mois_actif")) - month_index(F.year("cohorte"), F.month("cohorte"))
    )
    counts = rows.groupBy("cohorte", offset.cast("int").alias("decalage")).agg(F.count("*").alias("nb_actifs"))
    sizes = first.groupBy("cohorte").agg(F.count("*").alias("taille_cohorte"))
    return counts.join(sizes, "cohorte").select(
        "cohorte",
        "decalage",
        "taille_cohorte",
        "nb_actifs",
        percentage(F.col("nb_actifs"), F.col("taille_cohorte")).alias("taux_pct"),
    )


def amount_concentration(fact: DataFrame, top_share: float = 0.01) -> DataFrame:
    """Share of the total amount held by the largest client and by the top ``top_share`` of clients."""
    per_client = fact.groupBy("client_id").agg(F.sum("montant").alias("_total"))
    ranked = number_rows(per_client, [F.col("_total").desc(), F.col("client_id").asc()], "_rang")
    totals = ranked.agg(
        F.count("*").alias("nb_clients"),
        F.sum("_total").alias("_all"),
        F.max(F.when(F.col("_rang") == 1, F.col("client_id"))).alias("client_premier"),
        F.max(F.when(F.col("_rang") == 1, F.col("_total"))).alias("_first"),
    ).first()
    n = totals["nb_clients"]
    top_n = math.ceil(n * top_share) if n else 0
    top = ranked.where(F.col("_rang") <= top_n).agg(F.sum("_total").alias("_top"))
    return top.select(
        F.lit(n).cast("bigint").alias("nb_clients"),
        F.lit(top_n).cast("bigint").alias("nb_clients_top"),
        F.lit(totals["_all"]).cast(REPORT_DECIMAL).alias("montant_total"),
        percentage(F.col("_top"), F.lit(totals["_all"])).alias("part_top_pct"),
        percentage(F.lit(totals["_first"]), F.lit(totals["_all"])).alias("part_premier_pct"),
        F.lit(totals["client_premier"]).cast("bigint").alias("client_premier"),
    )


def channel_mix_by_age_band(fact: DataFrame, clients: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """How each age band splits its transactions across channels."""
    per_client_channel = fact.groupBy("client_id", "canal").agg(F.count("*").alias("_n"), F.sum("montant").alias("_s"))
    bands = clients.where(F.col("date_naissance").isNotNull()).select(
        "client_id", age_band(F.col("date_naissance"), as_of).alias("tranche_age")
    )
    grouped = per_client_channel.join(bands, "client_id").groupBy("tranche_age", "canal").agg(
        F.sum("_n").alias("nb_transactions"), F.sum("_s").alias("_s")
    )
    band_total = F.sum("nb_transactions").over(Window.partitionBy("tranche_age"))
    return grouped.select(
        "tranche_age",
        "canal",
        F.col("nb_transactions").cast("bigint").alias("nb_transactions"),
        F.col("_s").cast(REPORT_DECIMAL).alias("montant_total"),
        percentage(F.col("nb_transactions"), band_total).alias("pourcentage_tranche"),
    )


# --------------------------------------------------------------------------- period and branch views


def branch_monthly_growth(fact: DataFrame) -> DataFrame:
    """Each branch's monthly total with the previous calendar month's total and the growth in percent."""
    d = F.col("date_transaction")
    monthly = fact.groupBy(*_branch_cols(), F.year(d).alias("annee"), F.month(d).alias("mois")).agg(
        F.sum("montant").alias("_s")
    )
    monthly = monthly.withColumn("_m", month_index(F.col("annee"), F.col("mois")))
    previous = monthly.select(
        F.col("nom_agence").alias("_p_nom"),
        F.col("ville").alias("_p_ville"),
        F.col("region").alias("_p_region"),
        (F.col("_m") + 1).alias("_p_m"),
        F.col("_s").alias("_prev"),
    )
    joined = monthly.join(
        previous,
        (F.col("nom_agence") == F.col("_p_nom"))
        & (F.col("ville") == F.col("_p_ville"))
        & (F.col("region") == F.col("_p_region"))
        & (F.col("_m") == F.col("_p_m")),
        "left",
    )
    return joined.select(
        "nom_agence",
        "ville",
        "region",
        "annee",
        "mois",
        F.col("_s").cast(REPORT_DECIMAL).alias("montant_total"),
        F.col("_prev").cast(REPORT_DECIMAL).alias("montant_mois_precedent"),
        percentage(F.col("_s") - F.col("_prev"), F.col("_prev")).alias("croissance_pct"),
    )


def failure_rate_by_branch_month(fact: DataFrame) -> DataFrame:
    """Failures, pending rows and failure rate per branch and month."""
    d = F.col("date_transaction")
    grouped = fact.groupBy(*_branch_cols(), F.year(d).alias("annee"), F.month(d).alias("mois")).agg(
        F.count("*").alias("total"),
        F.count_if(F.col("statut") == FAILED_STATUS).alias("nb_echecs"),
        F.count_if(F.col("statut") == PENDING_STATUS).alias("nb_en_cours"),
    )
    return grouped.select(
        "nom_agence",
        "ville",
        "region",
        "annee",
        "mois",
        "total",
        "nb_echecs",
        "nb_en_cours",
        percentage(F.col("nb_echecs"), F.col("total")).alias("taux_echec_pct"),
    )


def fee_revenue_by_type(fact: DataFrame) -> DataFrame:
    """Fee income per year, type and channel, with the mean fee and negative or zero fee counts."""
    grouped = fact.groupBy(
        F.year("date_transaction").alias("annee"), "type_transaction", "canal"
    ).agg(
        F.count("*").alias("nb_transactions"),
        F.sum("frais").alias("_f"),
        F.count_if(F.col("frais") < 0).alias("nb_frais_negatifs"),
        F.count_if(F.col("frais") == 0).alias("nb_sans_frais"),
    )
    return grouped.select(
        "annee",
        "type_transaction",
        "canal",
        "nb_transactions",
        F.col("_f").cast(REPORT_DECIMAL).alias("frais_total"),
        exact_mean(F.col("_f"), F.col("nb_transactions")).alias("frais_moyen"),
        "nb_frais_negatifs",
        "nb_sans_frais",
    )


def daily_calendar_totals(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every calendar day with its transactions, amount, failures and distinct clients (zeros included)."""
    daily = fact.groupBy(F.col("date_transaction").alias("date_complete")).agg(
        F.count("*").alias("_n"),
        F.sum("montant").alias("_s"),
        F.count_if(F.col("statut") == FAILED_STATUS).alias("_e"),
        F.count_distinct("client_id").alias("_c"),
    )
    calendar = dim_date.select("date_complete", "jour_semaine", "est_weekend")
    return calendar.join(daily, "date_complete", "left").select(
        "date_complete",
        "jour_semaine",
        "est_weekend",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("nb_transactions"),
        zero_if_null(F.col("_s").cast(REPORT_DECIMAL)).alias("montant_total"),
        F.coalesce("_e", F.lit(0)).cast("bigint").alias("nb_echecs"),
        F.coalesce("_c", F.lit(0)).cast("bigint").alias("nb_clients"),
    )


def branch_scorecard(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """Every registered branch with its volume, amount, distinct clients and failure rate."""
    per_branch = fact.groupBy(*_branch_cols()).agg(
        F.count("*").alias("_n"),
        F.sum("montant").alias("_s"),
        F.count_distinct("client_id").alias("_c"),
        F.count_if(F.col("statut") == FAILED_STATUS).alias("_e"),
    )
    per_branch = per_branch.select(
        F.col("nom_agence").alias("_b_nom"), F.col("ville").alias("_b_ville"), F.col("region").alias("_b_region"),
        "_n", "_s", "_c", "_e",
    )
    joined = registry.join(
        per_branch,
        (F.col("nom_agence") == F.col("_b_nom"))
        & (F.col("ville") == F.col("_b_ville"))
        & (F.col("region") == F.col("_b_region")),
        "left",
    )
    n = F.coalesce("_n", F.lit(0)).cast("bigint")
    return joined.select(
        "code_agence",
        "nom_agence",
        "ville",
        "region",
        "directeur",
        "ouverte_le",
        n.alias("nb_transactions"),
        zero_if_null(F.col("_s").cast(REPORT_DECIMAL)).alias("montant_total"),
        F.coalesce("_c", F.lit(0)).cast("bigint").alias("nb_clients"),
        F.coalesce("_e", F.lit(0)).cast("bigint").alias("nb_echecs"),
        F.when(n > 0, percentage(F.col("_e"), F.col("_n"))).alias("taux_echec_pct"),
    )


def branch_registry_conformance(clean_transactions: DataFrame, registry: DataFrame) -> DataFrame:
    """Every branch named by clean transactions with its registry code (NULL when unregistered)."""
    per_branch = clean_transactions.groupBy(*_branch_cols()).agg(F.count("*").alias("nb_transactions"))
    codes = registry.select(
        "code_agence",
        F.col("nom_agence").alias("_r_nom"),
        F.col("ville").alias("_r_ville"),
        F.col("region").alias("_r_region"),
    )
    joined = per_branch.join(
        codes,
        (F.col("nom_agence") == F.col("_r_nom"))
        & (F.col("ville") == F.col("_r_ville"))
        & (F.col("region") == F.col("_r_region")),
        "left",
    )
    return joined.select("nom_agence", "ville", "region", "code_agence", "nb_transactions")


def late_arrivals(fact: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per month of transaction date: fact rows, late rows, longest and median delay in days.

    The delay is the UTC calendar date of arrival minus the transaction date.
    Rows are first counted per (month, delay), so the median is read from a
    small per-month histogram.
    """
    d = F.col("date_transaction")
    delay = F.datediff(F.to_date(F.col("recu_le")), d)
    hist = fact.groupBy(F.year(d).alias("annee"), F.month(d).alias("mois"), delay.alias("delai")).agg(
        F.count("*").alias("_n")
    )
    month = Window.partitionBy("annee", "mois")
    running = Window.partitionBy("annee", "mois").orderBy("delai").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_total", F.sum("_n").over(month)).withColumn("_cum", F.sum("_n").over(running))
    return hist.groupBy("annee", "mois").agg(
        F.max("_total").cast("bigint").alias("nb_transactions"),
        F.sum(F.when(F.col("delai") > threshold_days, F.col("_n")).otherwise(0)).cast("bigint").alias("nb_en_retard"),
        F.max("delai").cast("int").alias("delai_max_jours"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("delai"))).cast("int").alias("delai_median_jours"),
    )



def repeated_payments(fact: DataFrame, days: int = 3) -> DataFrame:
    """Payments whose preceding match (same client, type, channel and amount) is at most ``days`` days earlier.

    Failed payments don't count, as they are often tried again. Matching rows are
    ordered by date, then id, so each payment of a series names the one before it.
    """
    match = Window.partitionBy("client_id", "type_transaction", "canal", "montant").orderBy("date_transaction", "transaction_id")
    rows = fact.where(F.col("statut") != FAILED_STATUS).select(
        "transaction_id",
        F.lag("transaction_id").over(match).alias("transaction_id_precedente"),
        "client_id",
        "montant",
        F.datediff("date_transaction", F.lag("date_transaction").over(match)).alias("ecart_jours"),
    )
    return rows.where(F.col("ecart_jours") <= days)
