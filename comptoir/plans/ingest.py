"""Load folders of raw CSV exports into the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comptoir.plans import refresh
from comptoir.schemas import CLIENT_COLUMNS, STAGING_CLIENTS, STAGING_TRANSACTIONS, TRANSACTION_COLUMNS
from comptoir.sources import staging
from comptoir.sources.csv_files import read_csv_folder
from comptoir.sources.warehouse import Warehouse, stored

INGEST_REPORT = "ingest_report"


def load_csv_exports(wh: Warehouse, clients_folder: str, transactions_folder: str) -> DataFrame:
    """Replace the staging tables of ``wh`` by the rows of two folders of CSV files; returns the staged transactions.

    Rows with an over-long value go to the quarantine tables, and ``ingest_report``
    says how many rows of each file were loaded and refused. Each file is parsed once.
    """
    clients = stored(read_csv_folder(wh.spark, clients_folder, CLIENT_COLUMNS), "client-files")
    transactions = stored(read_csv_folder(wh.spark, transactions_folder, TRANSACTION_COLUMNS), "transaction-files")
    flagged_clients, flagged_transactions = staging.stage_clients(clients), staging.stage_transactions(transactions)
    wh.write(STAGING_CLIENTS, staging.loaded(flagged_clients))
    wh.write(refresh.CLIENT_QUARANTINE, staging.quarantined(flagged_clients))
    wh.write(refresh.TRANSACTION_QUARANTINE, staging.quarantined(flagged_transactions))
    wh.write(INGEST_REPORT, staging.ingest_report(flagged_clients, flagged_transactions))
    return wh.write(STAGING_TRANSACTIONS, staging.loaded(flagged_transactions))
