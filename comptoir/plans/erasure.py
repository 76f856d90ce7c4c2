"""Erase persons from every table of a refreshed warehouse, and keep later loads from restoring them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions.codes import parse_id
from comptoir.plans import cleaning, refresh, star
from comptoir.schemas import (
    CLEAN_CLIENTS,
    CLEAN_TRANSACTIONS,
    DIM_CLIENT,
    FACT_TRANSACTIONS,
    STAGING_CLIENTS,
    STAGING_TRANSACTIONS,
)
from comptoir.sources.warehouse import Warehouse, stored

# Tables in the order of the result, and those that only hold what was refused or classified.
REPORTED = (STAGING_CLIENTS, STAGING_TRANSACTIONS, CLEAN_CLIENTS, CLEAN_TRANSACTIONS, DIM_CLIENT, FACT_TRANSACTIONS)
OTHERS = (
    refresh.CLIENT_QUARANTINE,
    refresh.TRANSACTION_QUARANTINE,
    refresh.CLIENT_CLASSIFICATION,
    refresh.TRANSACTION_CLASSIFICATION,
    refresh.CLIENT_REJECTS,
)
_COLUMNS = {refresh.CLIENT_CLASSIFICATION: "client_num", refresh.TRANSACTION_CLASSIFICATION: "cid"}


def numbers_of_persons(classified_clients: DataFrame, numbers: DataFrame) -> DataFrame:
    """``numbers`` (``client_id``) and all numbers that were merged into one client with any of them."""
    held = classified_clients.where("client_id_retenu IS NOT NULL").select(F.col("client_num").alias("client_id"), "client_id_retenu")
    persons = held.join(numbers, "client_id").select("client_id_retenu").distinct()
    return held.join(persons, "client_id_retenu").select("client_id").union(numbers).distinct()


def _client_number(table: DataFrame, name: str) -> Column:
    column = F.col(_COLUMNS.get(name, "client_id"))
    return parse_id(column) if table.schema[_COLUMNS.get(name, "client_id")].dataType.simpleString() == "string" else column


def _replace(tables: Warehouse, name: str, rows: DataFrame) -> None:
    """Write over a table from rows that are read from it: they are written elsewhere first."""
    scratch = Warehouse.fresh(tables.spark, "erasure")
    tables.write(name, scratch.write("rows", rows))
    scratch.discard()


def erase_clients(wh: Warehouse, numbers: list[int]) -> DataFrame:
    """Remove the persons behind client ``numbers`` from the published tables of ``wh``; rows removed and left per table.

    Tables without such rows stay untouched, and of the fact only the months that
    hold some are rewritten. The erased numbers are kept in ``wh``, so that refreshes
    from the same exports leave them out.
    """
    spark, tables = wh.spark, refresh.current(wh)
    chosen = spark.createDataFrame([(int(x),) for x in numbers], "client_id bigint")
    erased = stored(numbers_of_persons(tables.read(refresh.CLIENT_CLASSIFICATION), chosen), "erased-numbers")
    wh.append(refresh.ERASED, erased)

    counts = []
    for name in (*REPORTED, *OTHERS):
        table = tables.read(name).withColumn("_number", _client_number(tables.read(name), name))
        rows = table.join(erased.withColumnRenamed("client_id", "_number"), "_number", "left_semi")
        left = table.join(erased.withColumnRenamed("client_id", "_number"), "_number", "left_anti").drop("_number")
        gone, total = rows.count(), table.count()
        if gone and name == FACT_TRANSACTIONS:
            for month in rows.select(*star.FACT_PARTITIONS).distinct().collect():
                own = left.where((F.col("annee") == month.annee) & (F.col("mois") == month.mois)).drop(*star.FACT_PARTITIONS)
                _replace(tables, f"{name}/annee={month.annee}/mois={month.mois}", own)
        elif gone:
            _replace(tables, name, left)
        if gone and name == refresh.TRANSACTION_CLASSIFICATION:
            tables.write(refresh.TRANSACTION_REJECTS, cleaning.rejected_transactions(tables.read(name)))
        if name in REPORTED:
            counts.append((name, gone, total - gone))
    return spark.createDataFrame(counts, "table_name string, nb_effacees bigint, nb_restantes bigint")
