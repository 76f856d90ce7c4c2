"""The star schema: date, client and branch dimensions around the transaction fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.dates import day_name, is_weekend, month_name
from comptoir.operators.numbering import number_rows
from comptoir.schemas import CALENDAR_END, CALENDAR_START, CLIENT_COLUMNS

BRANCH_KEY = ("nom_agence", "ville", "region")


def date_id(date_col, start: dt.date = CALENDAR_START):
    """Surrogate key of a calendar day: 1 on the first day, then one per day."""
    return (F.datediff(date_col, F.lit(start)) + 1).cast("int")


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with French names and a weekend flag."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_complete"))
    d = F.col("date_complete")
    return days.select(
        date_id(d, start).alias("date_id"),
        d,
        F.dayofmonth(d).alias("jour"),
        F.month(d).alias("mois"),
        month_name(d).alias("nom_mois"),
        F.quarter(d).alias("trimestre"),
        F.year(d).alias("annee"),
        day_name(d).alias("jour_semaine"),
        is_weekend(d).alias("est_weekend"),
    )


def dim_client(clean_clients: DataFrame) -> DataFrame:
    """The client dimension: clean clients under the warehouse schema."""
    types = {"client_id": "bigint", "date_naissance": "date"}
    return clean_clients.select(*[F.col(c).cast(types.get(c, "string")).alias(c) for c in CLIENT_COLUMNS])


def distinct_branches(clean_transactions: DataFrame) -> DataFrame:
    """Distinct (name, town, region) named by clean transactions, dates outside the calendar included."""
    return clean_transactions.select(
        "nom_agence", F.col("ville_agence").alias("ville"), F.col("region_agence").alias("region")
    ).distinct()


def dim_agence(branches: DataFrame, start: int = 1) -> DataFrame:
    """Branches numbered from ``start`` in (name, town, region) code point order."""
    numbered = number_rows(branches, [F.col(c).asc() for c in BRANCH_KEY], "agence_id", start=start)
    return numbered.select(F.col("agence_id").cast("int"), *BRANCH_KEY)


def in_calendar(date_col, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
    return (date_col >= F.lit(start)) & (date_col <= F.lit(end))


def fact_transactions(clean_transactions: DataFrame, agences: DataFrame) -> DataFrame:
    """Clean transactions within the calendar, keyed to the client, branch and date dimensions.

    The branch is matched on name, town and region; the date key is the
    calendar day's number, which equals a join to the date dimension once
    out-of-calendar rows are dropped.
    """
    dims = agences.select(
        "agence_id",
        F.col("nom_agence").alias("_a_nom"),
        F.col("ville").alias("_a_ville"),
        F.col("region").alias("_a_region"),
    )
    facts = clean_transactions.where(in_calendar(F.col("date_transaction")))
    joined = facts.join(
        dims,
        (F.col("nom_agence") == F.col("_a_nom"))
        & (F.col("ville_agence") == F.col("_a_ville"))
        & (F.col("region_agence") == F.col("_a_region")),
        "inner",
    )
    return joined.select(
        "transaction_id",
        "client_id",
        "agence_id",
        date_id(F.col("date_transaction")).alias("date_id"),
        "montant",
        "type_transaction",
        "canal",
        "statut",
        "frais",
    )


def stored_fact_rows(fact: DataFrame, agences: DataFrame, start: dt.date = CALENDAR_START) -> DataFrame:
    """The stored fact with branch text and dates instead of surrogate keys: what reports read."""
    branches = agences.select(
        "agence_id", "nom_agence", F.col("ville").alias("ville_agence"), F.col("region").alias("region_agence")
    )
    day = F.date_add(F.lit(start), F.col("date_id") - 1)
    return fact.join(branches, "agence_id").withColumn("date_transaction", day).drop("agence_id", "date_id")


def with_month(fact: DataFrame, start: dt.date = CALENDAR_START) -> DataFrame:
    """The fact with ``annee`` and ``mois`` of its date key: the columns the stored fact is partitioned by."""
    day = F.date_add(F.lit(start), F.col("date_id") - 1)
    return fact.withColumn("annee", F.year(day)).withColumn("mois", F.month(day))


FACT_PARTITIONS = ("annee", "mois")


def fact_rows(classified_transactions: DataFrame) -> DataFrame:
    """Fact rows with their branch text and date instead of surrogate keys.

    Reports group by branch text or calendar attributes, which are one-to-one
    with the branch and date keys, so they read this projection and skip the
    dimension joins. It also carries the source file and arrival time.
    """
    return classified_transactions.where(F.col("motif").isNull()).select(
        F.col("tid").alias("transaction_id"),
        F.col("cid").alias("client_id"),
        "nom_agence",
        "ville_agence",
        "region_agence",
        "date_transaction",
        "type_transaction",
        "montant",
        "canal",
        "statut",
        "frais",
        "fichier",
        "recu_le",
    )
