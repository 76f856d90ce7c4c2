"""The full-refresh job: exports to staging, clean tables and a validated star.

Each layer is written to the warehouse and read back before the next one is
built, which cuts lineage and lets the next layer's joins see real sizes. The
star is first written as candidates; only when key, foreign-key, NOT NULL and
width checks find nothing are the published star tables replaced, so a failed
run leaves the previous star untouched. Every write overwrites: a rerun on the
same input gives identical tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import parse_id
from comptoir.operators.checks import column_rule_violations, missing_references, repeated_keys
from comptoir.plans import cleaning, star
from comptoir.plans.pipeline import Pipeline
from comptoir.plans.profiling import labelled_counts
from comptoir.schemas import (
    CLEAN_CLIENTS,
    CLEAN_TRANSACTIONS,
    DIM_AGENCE,
    DIM_AGENCE_REQUIRED,
    DIM_AGENCE_WIDTHS,
    DIM_CLIENT,
    DIM_CLIENT_REQUIRED,
    DIM_CLIENT_WIDTHS,
    DIM_DATE,
    FACT_REQUIRED,
    FACT_TRANSACTIONS,
    FACT_WIDTHS,
    STAGING_CLIENTS,
    STAGING_TRANSACTIONS,
)
from comptoir.sources import staging
from comptoir.sources.warehouse import Warehouse

CLIENT_QUARANTINE = "staging_clients_quarantine"
TRANSACTION_QUARANTINE = "staging_transactions_quarantine"
CLIENT_CLASSIFICATION = "client_classification"
TRANSACTION_CLASSIFICATION = "transaction_classification"
CLIENT_REJECTS = "rejected_clients"
TRANSACTION_REJECTS = "rejected_transactions"
# Below a warehouse: the folders of its refreshes, and the list of those published.
REFRESHES = "refreshes"
PUBLISHED = "published_refreshes"
# Client numbers that were erased from a warehouse and that its refreshes leave out.
ERASED = "erased_clients"


class StarValidationError(RuntimeError):
    """The candidate star breaks a key, foreign-key, NOT NULL or width rule."""


@dataclass
class Layers:
    """DataFrames read back from the warehouse after a refresh."""

    staged_clients: DataFrame
    staged_transactions: DataFrame
    classified_clients: DataFrame
    classified_transactions: DataFrame
    clean_clients: DataFrame
    clean_transactions: DataFrame
    dim_date: DataFrame
    dim_client: DataFrame
    dim_agence: DataFrame
    fact: DataFrame


# --------------------------------------------------------------------------- checks


def key_checks(
    dim_date: DataFrame,
    dim_client: DataFrame,
    dim_agence: DataFrame,
    fact: DataFrame,
    staged_clients: DataFrame | None = None,
    staged_transactions: DataFrame | None = None,
) -> DataFrame:
    """Key values held by more than one row, in staging (parsed ids) and every star table."""
    parts = []
    if staged_clients is not None:
        parts.append(repeated_keys(staged_clients, STAGING_CLIENTS, "client_id", parse_id(F.col("client_id"))))
    if staged_transactions is not None:
        parts.append(
            repeated_keys(
                staged_transactions, STAGING_TRANSACTIONS, "transaction_id", parse_id(F.col("transaction_id"))
            )
        )
    parts += [
        repeated_keys(dim_date, DIM_DATE, "date_id"),
        repeated_keys(dim_date, DIM_DATE, "date_complete", F.date_format("date_complete", "yyyy-MM-dd")),
        repeated_keys(dim_client, DIM_CLIENT, "client_id"),
        repeated_keys(dim_agence, DIM_AGENCE, "agence_id"),
        repeated_keys(fact, FACT_TRANSACTIONS, "transaction_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_checks(fact: DataFrame, dim_client: DataFrame, dim_agence: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose client, branch or date key has no dimension row."""
    return (
        missing_references(fact, "client_id", dim_client, "client_id", "fk_client")
        .unionByName(missing_references(fact, "agence_id", dim_agence, "agence_id", "fk_agence"))
        .unionByName(missing_references(fact, "date_id", dim_date, "date_id", "fk_date"))
    )


def column_checks(client_rows: DataFrame, dim_agence: DataFrame, fact: DataFrame) -> DataFrame:
    """NOT NULL and width violations of the client, branch and fact columns."""
    return (
        column_rule_violations(client_rows, DIM_CLIENT, DIM_CLIENT_REQUIRED, DIM_CLIENT_WIDTHS)
        .unionByName(column_rule_violations(dim_agence, DIM_AGENCE, DIM_AGENCE_REQUIRED, DIM_AGENCE_WIDTHS))
        .unionByName(column_rule_violations(fact, FACT_TRANSACTIONS, FACT_REQUIRED, FACT_WIDTHS))
    )


def star_problems(dim_date: DataFrame, dim_client: DataFrame, dim_agence: DataFrame, fact: DataFrame) -> list[str]:
    """Human-readable list of every rule the star breaks (empty when it is sound)."""
    problems = []
    repeated = key_checks(dim_date, dim_client, dim_agence, fact).groupBy("table_name", "column_name")
    for r in repeated.agg(F.count("*").alias("nb_values"), F.sum("nb").alias("nb_rows")).collect():
        problems.append(f"{r.table_name}.{r.column_name}: {r.nb_values} values held by {r.nb_rows} rows")
    for r in foreign_key_checks(fact, dim_client, dim_agence, dim_date).collect():
        if r.nb_violations:
            problems.append(f"{r.constraint_name}: {r.nb_violations} fact rows")
    for r in column_checks(dim_client, dim_agence, fact).collect():
        if r.nb_violations:
            problems.append(f"{r.table_name}.{r.column_name} {r.rule}: {r.nb_violations} rows")
    return problems


# --------------------------------------------------------------------------- the job


def build_layers(pipeline: Pipeline, wh: Warehouse, validate: bool = True) -> Layers:
    """Write staging, quarantine, clean and reject tables and the star, and publish them together.

    All tables go to a folder of their own below ``wh``. ``current`` finds them
    there once the star has passed its checks; until then, and when a check
    fails, it finds the tables of the refresh before. Returns the new tables.
    """
    spark = pipeline.spark
    if wh.exists(ERASED):
        pipeline = pipeline.without_clients(wh.read(ERASED).distinct())
    run = Warehouse(spark, f"{wh.root}/{REFRESHES}/{uuid.uuid4().hex[:12]}")

    # Staging and its quarantine of over-long rows.
    staged_clients = run.write(STAGING_CLIENTS, pipeline.staged_clients)
    staged_transactions = run.write(STAGING_TRANSACTIONS, pipeline.staged_transactions)
    run.write(CLIENT_QUARANTINE, staging.quarantined(pipeline.flagged_clients))
    run.write(TRANSACTION_QUARANTINE, staging.quarantined(pipeline.flagged_transactions))

    # Clients: classify once, then project the clean table and the quarantine.
    classified_clients = run.write(CLIENT_CLASSIFICATION, cleaning.classify_clients(staged_clients))
    clean_clients = run.write(CLEAN_CLIENTS, cleaning.clean_clients(classified_clients))
    run.write(CLIENT_REJECTS, cleaning.rejected_clients(classified_clients))

    # Transactions: classify against the written client tables.
    status = cleaning.client_status(staged_clients, clean_clients)
    classified_transactions = run.write(
        TRANSACTION_CLASSIFICATION, cleaning.to_store(cleaning.classify_transactions(staged_transactions, status))
    )
    clean_transactions = run.write(CLEAN_TRANSACTIONS, cleaning.clean_transactions(classified_transactions))
    run.write(TRANSACTION_REJECTS, cleaning.rejected_transactions(classified_transactions))

    # Star: dimensions before the fact.
    dim_date = run.write(DIM_DATE, star.dim_date(spark))
    dim_client = run.write(DIM_CLIENT, star.dim_client(clean_clients))
    dim_agence = run.write(DIM_AGENCE, star.dim_agence(star.distinct_branches(clean_transactions)))
    fact = run.write(
        FACT_TRANSACTIONS,
        star.with_month(star.fact_transactions(clean_transactions, dim_agence)),
        partition_by=star.FACT_PARTITIONS,
    )

    if validate:
        problems = star_problems(dim_date, dim_client, dim_agence, fact)
        if problems:
            raise StarValidationError("no table replaced: " + "; ".join(problems))

    wh.append(PUBLISHED, spark.range(1).select(F.lit(run.root).alias("dossier"), F.current_timestamp().alias("publie_le")))
    return Layers(
        staged_clients=staged_clients,
        staged_transactions=staged_transactions,
        classified_clients=classified_clients,
        classified_transactions=classified_transactions,
        clean_clients=clean_clients,
        clean_transactions=clean_transactions,
        dim_date=dim_date,
        dim_client=dim_client,
        dim_agence=dim_agence,
        fact=fact.drop(*star.FACT_PARTITIONS),
    )


def current(wh: Warehouse) -> Warehouse:
    """The tables that the last successful refresh of ``wh`` published."""
    return Warehouse(wh.spark, wh.read(PUBLISHED).orderBy(F.desc("publie_le")).first().dossier)


def star_row_counts(layers: Layers) -> DataFrame:
    """Row counts of the four star tables."""
    return labelled_counts(
        "table_name",
        "nb_lignes",
        [
            (DIM_DATE, layers.dim_date),
            (DIM_CLIENT, layers.dim_client),
            (DIM_AGENCE, layers.dim_agence),
            (FACT_TRANSACTIONS, layers.fact),
        ],
    )


def warehouse_row_counts(layers: Layers) -> DataFrame:
    """Row counts of the eight tables the warehouse keeps, staging to star."""
    return labelled_counts(
        "table_name",
        "nb_lignes",
        [
            (STAGING_CLIENTS, layers.staged_clients),
            (STAGING_TRANSACTIONS, layers.staged_transactions),
            (CLEAN_CLIENTS, layers.clean_clients),
            (CLEAN_TRANSACTIONS, layers.clean_transactions),
            (DIM_DATE, layers.dim_date),
            (DIM_CLIENT, layers.dim_client),
            (DIM_AGENCE, layers.dim_agence),
            (FACT_TRANSACTIONS, layers.fact),
        ],
    )


def refresh_warehouse(pipeline: Pipeline, wh: Warehouse) -> DataFrame:
    """Run the whole job into ``wh`` and return the row count of each star table."""
    return star_row_counts(build_layers(pipeline, wh))
