"""Readers of the raw exports delivered by the CRM and the booking system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CLIENT_EXPORT = "client_export"
TRANSACTION_EXPORT = "transaction_export"
BRANCH_REGISTRY = "branch_registry"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of an export folder."""
    return spark.read.parquet(table_path(folder, name))


def client_export(spark: SparkSession, folder: str) -> DataFrame:
    """Client records as exported: nine text columns plus ``fichier`` and ``recu_le``."""
    return read_table(spark, folder, CLIENT_EXPORT)


def transaction_export(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction records as exported: eleven text columns plus ``fichier`` and ``recu_le``."""
    return read_table(spark, folder, TRANSACTION_EXPORT)


def branch_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The bank's registry of branches (a few dozen rows)."""
    return read_table(spark, folder, BRANCH_REGISTRY)
