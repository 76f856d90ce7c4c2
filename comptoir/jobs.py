"""Runnable jobs: one function per query, each taking (spark, source_dir).

``source_dir`` holds the raw exports as Parquet tables (``client_export``,
``transaction_export`` and, for branch reports, ``branch_registry``). Jobs
that persist tables write into a fresh warehouse below the session's shared
checkpoint folder and return what they wrote, read back; the others return a
lazy DataFrame for the caller to collect or write.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.codes import standardize_gender as gender_rule
from comptoir.functions.codes import validate_email as email_rule
from comptoir.functions.dates import parse_iso_date
from comptoir.functions.money import amount, fee
from comptoir.functions.text import name_case, trim_spaces
from comptoir.operators import sampling
from comptoir.plans import (
    analytics,
    cleaning,
    erasure,
    forecast,
    history,
    identity,
    incremental,
    models,
    profiling,
    publication,
    reconciliation,
    refresh,
    reports,
    restatements,
    star,
)
from comptoir.plans.pipeline import Pipeline
from comptoir.schemas import (
    CLEAN_CLIENTS,
    CLIENT_COLUMNS,
    DIM_CLIENT,
    STAGING_CLIENTS,
    STAGING_TRANSACTIONS,
    TRANSACTION_COLUMNS,
)
from comptoir.sources import csv_files, exports, staging
from comptoir.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def _pipeline(spark: SparkSession, source_dir: str) -> Pipeline:
    return Pipeline.from_folder(spark, source_dir)


def _clients(spark: SparkSession, source_dir: str) -> Pipeline:
    """The steps that need the client export alone."""
    return Pipeline(spark, exports.client_export(spark, source_dir), None)


def _layers(spark: SparkSession, source_dir: str, validate: bool = True) -> refresh.Layers:
    """Run the full refresh into a fresh warehouse and return its tables."""
    return refresh.build_layers(_pipeline(spark, source_dir), Warehouse.fresh(spark), validate)


# --------------------------------------------------------------------------- staging and profiling


def staging_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load both exports into all-text staging tables, quarantining over-long rows; loaded and rejected counts."""
    p = _pipeline(spark, source_dir)
    wh = Warehouse.fresh(spark)
    wh.write(STAGING_CLIENTS, p.staged_clients)
    wh.write(STAGING_TRANSACTIONS, p.staged_transactions)
    wh.write(refresh.CLIENT_QUARANTINE, staging.quarantined(p.flagged_clients))
    wh.write(refresh.TRANSACTION_QUARANTINE, staging.quarantined(p.flagged_transactions))
    return staging.load_counts(p.flagged_clients, p.flagged_transactions)


def ingest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: rows received, loaded into staging and rejected as over-long."""
    p = _pipeline(spark, source_dir)
    return staging.ingest_report(p.flagged_clients, p.flagged_transactions)


def staging_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each staging table before cleaning."""
    p = _pipeline(spark, source_dir)
    return profiling.labelled_counts(
        "table_name", "nb_lignes", [(STAGING_CLIENTS, p.staged_clients), (STAGING_TRANSACTIONS, p.staged_transactions)]
    )


def raw_gender_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each raw gender spelling occurs among staged clients, NULL included."""
    return profiling.value_frequencies(_pipeline(spark, source_dir).staged_clients, "genre")


def email_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged clients with an empty e-mail and with one ending in '@' and no dot after it."""
    return profiling.email_quality(_pipeline(spark, source_dir).staged_clients)


def transaction_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged transactions with an invalid date and with a negative amount."""
    return profiling.transaction_quality(_pipeline(spark, source_dir).staged_transactions)


def raw_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged transactions whose raw client number matches no staged client number."""
    p = _pipeline(spark, source_dir)
    return profiling.raw_orphans(p.staged_transactions, p.staged_clients)


# --------------------------------------------------------------------------- cleaning rules, value by value


def normalize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged client row with its trimmed, title-cased names and town and trimmed phone and segment."""
    return _pipeline(spark, source_dir).staged_clients.select(
        "client_id",
        name_case(F.col("nom")).alias("nom"),
        name_case(F.col("prenom")).alias("prenom"),
        name_case(F.col("ville")).alias("ville"),
        trim_spaces(F.col("telephone")).alias("telephone"),
        trim_spaces(F.col("segment")).alias("segment"),
    )


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw birth or transaction date text with the date it parses to (or NULL)."""
    p = _pipeline(spark, source_dir)
    texts = (
        p.staged_clients.select(F.col("date_naissance").alias("brut"))
        .unionByName(p.staged_transactions.select(F.col("date_transaction").alias("brut")))
        .where(F.col("brut").isNotNull())
        .distinct()
    )
    return texts.select("brut", parse_iso_date(F.col("brut")).alias("date_parsee"))


def standardize_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw gender value (NULL included) with its standard form."""
    values = _pipeline(spark, source_dir).staged_clients.select(F.col("genre").alias("genre_brut")).distinct()
    return values.select("genre_brut", gender_rule(F.col("genre_brut")).alias("genre"))


def validate_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw e-mail with its cleaned form (NULL when invalid)."""
    values = (
        _pipeline(spark, source_dir)
        .staged_clients.select(F.col("email").alias("email_brut"))
        .where(F.col("email_brut").isNotNull())
        .distinct()
    )
    return values.select("email_brut", email_rule(F.col("email_brut")).alias("email"))


def normalize_money(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw amount or fee text (NULL included) read as an amount and as a fee."""
    t = _pipeline(spark, source_dir).staged_transactions
    values = t.select(F.col("montant").alias("brut")).unionByName(t.select(F.col("frais").alias("brut"))).distinct()
    return values.select("brut", amount(F.col("brut")).alias("montant"), fee(F.col("brut")).alias("frais"))


# --------------------------------------------------------------------------- clean tables and rejects


def dedup_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client numbers merged as duplicates of a person, with the number kept for that person."""
    return cleaning.duplicate_clients(_pipeline(spark, source_dir).classified_clients)


def clean_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned, deduplicated clients, written as ``staging_clients_clean``."""
    return Warehouse.fresh(spark).write(CLEAN_CLIENTS, _clients(spark, source_dir).clean_clients)


def rejected_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged client row that is not a clean client, with its first reason, written as the client quarantine."""
    rejects = cleaning.rejected_clients(_clients(spark, source_dir).classified_clients)
    return Warehouse.fresh(spark).write(refresh.CLIENT_REJECTS, rejects)


def drop_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged transaction rows whose client number, as an integer, is a clean client."""
    p = _pipeline(spark, source_dir)
    return cleaning.orphan_free_transactions(p.staged_transactions, p.clean_clients)


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, cleaned transactions, one per transaction id (written as staging_transactions_clean)."""
    return _layers(spark, source_dir).clean_transactions


def rejected_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged transaction row that gives no fact row, with its first reason, written as the transaction quarantine."""
    rejects = cleaning.rejected_transactions(_pipeline(spark, source_dir).classified_transactions)
    return Warehouse.fresh(spark).write(refresh.TRANSACTION_REJECTS, rejects)


def cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients and transactions before and after cleaning."""
    p = _pipeline(spark, source_dir)
    return profiling.cleaning_funnel(p.staged_clients, p.clean_clients, p.staged_transactions, p.clean_transactions)


def clean_gender_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each standardized gender occurs among clean clients, NULL included."""
    return profiling.value_frequencies(_pipeline(spark, source_dir).clean_clients, "genre")


def clean_amount_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest, largest and exact mean amount of the clean transactions."""
    return profiling.clean_amount_stats(_pipeline(spark, source_dir).clean_transactions)


def remaining_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean transactions whose client is not a clean client; zero when cleaning is right."""
    p = _pipeline(spark, source_dir)
    return profiling.remaining_orphans(p.clean_transactions, p.clean_clients)


# --------------------------------------------------------------------------- the star


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 731-day date dimension (2024-2025) with French names and a weekend flag."""
    return star.dim_date(spark)


def dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client dimension, written as ``dim_client``."""
    return Warehouse.fresh(spark).write(DIM_CLIENT, _clients(spark, source_dir).dim_client)


def distinct_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (name, town, region) named by clean transactions."""
    return star.distinct_branches(_pipeline(spark, source_dir).clean_transactions)


def dim_agence(spark: SparkSession, source_dir: str) -> DataFrame:
    """The branch dimension, numbered in name order, written with the star."""
    return _layers(spark, source_dir).dim_agence


def fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction fact, written after its dimensions."""
    return _layers(spark, source_dir).fact


def star_sample(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` fact rows with the smallest ids, joined to their client, branch and date."""
    layers = _layers(spark, source_dir)
    first = layers.fact.orderBy("transaction_id").limit(n)
    clients = layers.dim_client.select(
        "client_id", F.concat(F.col("nom"), F.lit(" "), F.col("prenom")).alias("client"), "segment"
    )
    return (
        first.join(clients, "client_id")
        .join(layers.dim_agence.select("agence_id", "nom_agence", "region"), "agence_id")
        .join(layers.dim_date.select("date_id", "date_complete", "nom_mois", "trimestre"), "date_id")
        .select(
            "transaction_id",
            "client",
            "segment",
            "nom_agence",
            "region",
            "date_complete",
            "nom_mois",
            "trimestre",
            "montant",
            "type_transaction",
            "canal",
            "statut",
            "frais",
        )
        .orderBy("transaction_id")
    )


def table_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` fact rows in transaction id order."""
    return _layers(spark, source_dir).fact.orderBy("transaction_id").limit(n)


def table_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the eight warehouse tables, staging to star."""
    return refresh.warehouse_row_counts(_layers(spark, source_dir))


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the three dimensions and the fact."""
    return refresh.star_row_counts(_layers(spark, source_dir))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job, exports to validated star; row count of each star table."""
    return refresh.refresh_warehouse(_pipeline(spark, source_dir), Warehouse.fresh(spark))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by more than one row, in staging and in every star table."""
    layers = _layers(spark, source_dir, validate=False)
    return refresh.key_checks(
        layers.dim_date, layers.dim_client, layers.dim_agence, layers.fact, layers.staged_clients, layers.staged_transactions
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose client, branch or date key has no dimension row."""
    layers = _layers(spark, source_dir, validate=False)
    return refresh.foreign_key_checks(layers.fact, layers.dim_client, layers.dim_agence, layers.dim_date)


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """NOT NULL and width violations; client rules apply to the cleaned rows before any is dropped."""
    layers = _layers(spark, source_dir, validate=False)
    client_rows = layers.classified_clients.where(
        F.col("client_num").isNotNull() & (F.col("rang_version") == 1)
    ).select(*CLIENT_COLUMNS[1:])
    return refresh.column_checks(client_rows, layers.dim_agence, layers.fact)


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the client dimension as CSV with a header and return the files read back as text."""
    path = Warehouse.fresh(spark, "csv").path("dim_client_csv")
    csv_files.write_csv(_clients(spark, source_dir).dim_client, path, CLIENT_COLUMNS)
    return csv_files.read_csv_text(spark, path, CLIENT_COLUMNS, multiline=True)


# --------------------------------------------------------------------------- the ten reports


def segment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, total and mean amount and total fees per client segment."""
    p = _pipeline(spark, source_dir)
    return reports.segment_totals(p.fact_rows, p.clean_clients)


def branch_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and branch name: count, total and mean amount, distinct clients."""
    return reports.branch_performance(_pipeline(spark, source_dir).fact_rows)


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, total and mean amount per calendar month."""
    return reports.monthly_trend(_pipeline(spark, source_dir).fact_rows)


def type_channel_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type and channel: count, total and share of all transactions."""
    return reports.type_channel_share(_pipeline(spark, source_dir).fact_rows)


def top_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten clients with the largest total amount."""
    p = _pipeline(spark, source_dir)
    return reports.top_clients(p.fact_rows, p.clean_clients)


def weekday_vs_weekend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, total and mean amount on weekdays against weekends."""
    return reports.weekday_vs_weekend(_pipeline(spark, source_dir).fact_rows)


def quarterly_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and total amount per year, quarter and region."""
    return reports.quarterly_by_region(_pipeline(spark, source_dir).fact_rows)


def failure_rate_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure percentage per channel."""
    return reports.failure_rate_by_channel(_pipeline(spark, source_dir).fact_rows)


def age_bands(spark: SparkSession, source_dir: str, as_of: dt.date = reports.DEFAULT_AS_OF) -> DataFrame:
    """Count, mean and total amount per client age band on ``as_of``."""
    p = _pipeline(spark, source_dir)
    return reports.age_bands(p.fact_rows, p.clean_clients, as_of)


def branch_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branches ranked by total amount and by count."""
    return reports.branch_ranking(_pipeline(spark, source_dir).fact_rows)


def warehouse_reports(spark: SparkSession, source_dir: str, place: str | None = None) -> DataFrame:
    """Store the star and the ten reports built from it at ``place`` (a fresh folder if not given); one row per report."""
    wh = Warehouse(spark, place) if place else Warehouse.fresh(spark, "reports")
    publication.store_star(_pipeline(spark, source_dir), wh)
    return publication.store_reports(wh)


def monthly_restatements(spark: SparkSession, source_dir: str, delay_days: int = 5) -> DataFrame:
    """Each month as published ``delay_days`` days after its end against the month as known today."""
    p = _pipeline(spark, source_dir)
    return restatements.monthly_restatements(p.staged_transactions, p.client_status, p.dim_date, delay_days)


# --------------------------------------------------------------------------- further analytics


def approx_distinct_clients_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region and branch name: exact count and estimated distinct clients."""
    return analytics.approx_distinct_clients_by_branch(_pipeline(spark, source_dir).fact_rows)


def approx_daily_distinct_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active clients per day and per month."""
    return analytics.approx_daily_distinct_clients(_pipeline(spark, source_dir).fact_rows)


def approx_amount_quantiles_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount per segment."""
    p = _pipeline(spark, source_dir)
    return analytics.approx_amount_quantiles_by_segment(p.fact_rows, p.clean_clients)


def heavy_hitter_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients holding at least one percent of all fact rows."""
    return analytics.heavy_hitter_clients(_pipeline(spark, source_dir).fact_rows)


def stratified_transaction_sample(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, minimum: int = 100, seed: int = 42
) -> DataFrame:
    """A seeded one-percent sample of fact rows per (channel, type), small strata kept whole."""
    fact = _pipeline(spark, source_dir).fact_rows.select(
        "transaction_id", "client_id", "canal", "type_transaction", "montant", "statut"
    )
    return sampling.stratified_sample(fact, ["canal", "type_transaction"], "transaction_id", fraction, minimum, seed).select(
        "transaction_id", "client_id", "canal", "type_transaction", "montant", "statut", "taille_strate"
    )


def client_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean clients linked by a shared e-mail or by surname and phone, grouped transitively."""
    return identity.client_identity_groups(_pipeline(spark, source_dir).dim_client)


def client_spend_clusters(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Clients clustered by spend, frequency, channel mix, fees and failures (model saved to the warehouse)."""
    p = _pipeline(spark, source_dir)
    path = Warehouse.fresh(spark, "models").path("client_spend_clusters")
    return models.client_spend_clusters(p.fact_rows, p.clean_clients, k=k, model_path=path)


def failure_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure probability of held-out fact rows from a model trained on the others (model and AUC saved)."""
    p = _pipeline(spark, source_dir)
    wh = Warehouse.fresh(spark, "models")
    scores, auc = models.failure_risk_model(p.fact_rows, p.clean_clients, model_path=wh.path("failure_risk_model"))
    wh.write("failure_risk_metrics", spark.createDataFrame([("auc_roc_holdout", float(auc))], "metrique string, valeur double"))
    return scores


def amount_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How unusual each fact row's amount, channel and weekday are for its client."""
    return models.amount_anomaly_scores(_pipeline(spark, source_dir).fact_rows)


def client_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per client with counts, totals, first and last dates, channels and failures."""
    p = _pipeline(spark, source_dir)
    return analytics.client_activity_summary(p.fact_rows, p.clean_clients)


def monthly_segment_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and amounts by year, month and segment with subtotals and a grand total."""
    p = _pipeline(spark, source_dir)
    return analytics.monthly_segment_cube(p.fact_rows, p.clean_clients)


def branch_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each branch's monthly total against the previous calendar month."""
    return analytics.branch_monthly_growth(_pipeline(spark, source_dir).fact_rows)


def client_rolling_30d(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fact row, the client's count and amount over the 30 days ending that day."""
    return analytics.client_rolling_30d(_pipeline(spark, source_dir).fact_rows)


def inactive_clients(
    spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 12, 31), days: int = 90
) -> DataFrame:
    """Clients without transactions in the ``days`` days up to ``as_of``."""
    p = _pipeline(spark, source_dir)
    return analytics.inactive_clients(p.fact_rows, p.clean_clients, as_of, days)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts of first transactions and the share active in later months."""
    return analytics.cohort_retention(_pipeline(spark, source_dir).fact_rows)


def failure_rate_by_branch_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures and failure rate per branch and month."""
    return analytics.failure_rate_by_branch_month(_pipeline(spark, source_dir).fact_rows)


def amount_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the total amount held by the largest client and the top one percent."""
    return analytics.amount_concentration(_pipeline(spark, source_dir).fact_rows)


def channel_mix_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel split of each age band, as counts and percentages."""
    p = _pipeline(spark, source_dir)
    return analytics.channel_mix_by_age_band(p.fact_rows, p.clean_clients)


def fee_revenue_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fee income per year, type and channel."""
    return analytics.fee_revenue_by_type(_pipeline(spark, source_dir).fact_rows)


def daily_calendar_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 731 calendar days with their totals, zeros included."""
    p = _pipeline(spark, source_dir)
    return analytics.daily_calendar_totals(p.fact_rows, p.dim_date)


def branch_volume_forecast(
    spark: SparkSession, source_dir: str, start: dt.date = dt.date(2025, 10, 1), end: dt.date = star.CALENDAR_END
) -> DataFrame:
    """Expected transactions per branch and day from ``start`` to ``end``, to plan staff and cash, from the days before.

    Stores the forecast and, beside it, its errors and those of a naive forecast, and logs the errors.
    """
    p = _pipeline(spark, source_dir)
    wh = Warehouse.fresh(spark, "forecast")
    volumes = wh.write("volumes", forecast.daily_volumes(p.fact_rows))
    expected = wh.write("prevision", forecast.forecast_volumes(volumes, p.dim_date, start, end))
    errors = wh.write("erreurs", forecast.forecast_errors(expected, volumes, start, (start - star.CALENDAR_START).days))
    _log.info("Forecast errors: %s", errors.first().asDict())
    return expected


def branch_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every registered branch with volume, amount, distinct clients and failure rate."""
    p = _pipeline(spark, source_dir)
    return analytics.branch_scorecard(p.fact_rows, exports.branch_registry(spark, source_dir))


def branch_registry_conformance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Branches named by clean transactions matched to the registry."""
    p = _pipeline(spark, source_dir)
    return analytics.branch_registry_conformance(p.clean_transactions, exports.branch_registry(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str, threshold_days: int = 7) -> DataFrame:
    """Per month of transaction date: late fact rows and delays in days."""
    return analytics.late_arrivals(_pipeline(spark, source_dir).fact_rows, threshold_days)


def client_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of unchanged cleaned details per client number."""
    return history.client_history(_pipeline(spark, source_dir).staged_clients)


def transaction_client_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row with its client's town and segment in force on its date, and the segment of today."""
    p = _pipeline(spark, source_dir)
    busy = cleaning.busy_clients(p.staged_transactions, "client_id")
    return history.details_in_force(p.fact_rows, history.client_history(p.staged_clients), p.dim_client, busy)


def repeated_payments(spark: SparkSession, source_dir: str, days: int = 3) -> DataFrame:
    """Payments probably booked twice: the same client, type, channel and amount within ``days`` days."""
    return analytics.repeated_payments(_pipeline(spark, source_dir).fact_rows, days)


def export_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of both raw exports as received."""
    clients = profiling.column_profile(exports.client_export(spark, source_dir), exports.CLIENT_EXPORT, CLIENT_COLUMNS)
    return clients.unionByName(
        profiling.column_profile(exports.transaction_export(spark, source_dir), exports.TRANSACTION_EXPORT, TRANSACTION_COLUMNS)
    )


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between segments across successive versions of client details."""
    return history.segment_migration(history.client_history(_pipeline(spark, source_dir).staged_clients))


def transaction_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids received more than once, with their number of distinct versions."""
    return history.transaction_versions(_pipeline(spark, source_dir).staged_transactions)


def file_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per transaction file: received, quarantined, rejected, superseded and loaded rows."""
    p = _pipeline(spark, source_dir)
    return reconciliation.file_reconciliation(p.flagged_transactions, p.classified_transactions)


def rejected_clients_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client file: received, quarantined and rejected rows by reason, and rows that became a client."""
    p = _clients(spark, source_dir)
    return reconciliation.client_file_reconciliation(p.flagged_clients, p.classified_clients)


def reject_reason_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per table and reason with their share of the rows received."""
    p = _pipeline(spark, source_dir)
    return reconciliation.reject_reason_summary(
        p.flagged_clients, p.classified_clients, p.flagged_transactions, p.classified_transactions
    )


# --------------------------------------------------------------------------- incremental loads


def _incremental_runs(
    spark: SparkSession, source_dir: str, runs: int = 4, clients_only: bool = False
) -> incremental.IncrementalLoader:
    """Load the exports (or the client export alone) in ``runs`` arrival windows, one run stopped before its commit and redone."""
    clients = exports.client_export(spark, source_dir)
    txns = None if clients_only else exports.transaction_export(spark, source_dir)
    loader = incremental.IncrementalLoader(Warehouse.fresh(spark, "incremental"))
    cutoffs = incremental.arrival_cutoffs(clients if clients_only else txns, runs)
    for i, cutoff in enumerate(cutoffs):
        if i == 1:
            loader.run(clients, txns, cutoff, commit=False)  # a run that stops before recording its files
        loader.run(clients, txns, cutoff)
    loader.run(clients, txns, None)
    loader.run(clients, txns, None)  # nothing new: a no-op
    return loader


def incremental_transaction_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after loading the exports file by file over several runs (one interrupted and redone)."""
    return _incremental_runs(spark, source_dir).fact()


def client_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The client dimension after merging client files run by run, newest version per number winning."""
    return _incremental_runs(spark, source_dir, clients_only=True).clients()


def backfill_month(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Rebuild one month of the stored fact from the raw exports, leaving other months untouched."""
    p = _pipeline(spark, source_dir)
    wh = Warehouse.fresh(spark)
    refresh.build_layers(p, wh)
    return incremental.backfill_month(p.transactions_of_month(year, month), refresh.current(wh), year, month)


def incremental_fact_changes(
    spark: SparkSession,
    source_dir: str,
    cutoffs: Sequence[dt.datetime] = (dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 1)),
) -> DataFrame:
    """The transaction ids that each incremental run added, changed or removed.

    One run per cutoff loads the files complete by then; a last one loads the rest.
    """
    clients, txns = exports.client_export(spark, source_dir), exports.transaction_export(spark, source_dir)
    loader = incremental.IncrementalLoader(Warehouse.fresh(spark, "incremental"), log_changes=True)
    execution, version = F.lit(None).cast("int"), 0
    for number, cutoff in enumerate([*cutoffs, None], 1):
        before, version = version, loader.run(clients, txns, cutoff, complete=True)
        if version != before:
            execution = F.when(F.col("version") == version, number).otherwise(execution)
    return loader.changes().select(execution.alias("execution"), "transaction_id", "changement")


def branch_dimension_history(
    spark: SparkSession, source_dir: str, cutoff: dt.datetime = dt.datetime(2025, 1, 1), year: int = 2025, month: int = 3
) -> DataFrame:
    """The stored branches, each with the run that added it.

    Run 1 loads the files complete by ``cutoff``, run 2 backfills one month from the
    whole exports, and run 3 loads the remaining files.
    """
    clients, txns = exports.client_export(spark, source_dir), exports.transaction_export(spark, source_dir)
    loader = incremental.IncrementalLoader(Warehouse.fresh(spark, "incremental"))
    loader.run(clients, txns, cutoff, complete=True)
    backfill = loader.backfill_month(_pipeline(spark, source_dir).transactions_of_month(year, month), year, month)
    loader.run(clients, txns)
    run = F.when(F.col("version") < backfill, 1).when(F.col("version") == backfill, 2).otherwise(3)
    return loader.branches().select(
        "agence_id", "nom_agence", "ville", "region", run.alias("execution"), "type_execution"
    )


def client_erasure(spark: SparkSession, source_dir: str, numbers: Sequence[int] = (1, 10)) -> DataFrame:
    """Refresh a warehouse, erase the persons behind client ``numbers`` from all its tables, and count the rows per table."""
    wh = Warehouse.fresh(spark)
    refresh.build_layers(_pipeline(spark, source_dir), wh)
    return erasure.erase_clients(wh, numbers)
