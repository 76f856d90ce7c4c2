"""The cleaning and star pipeline as one object of lazy DataFrames.

``Pipeline`` wires staging, classification, clean tables and fact rows
together without running anything: each property is a logical plan that
Spark optimizes as a whole when a job finally asks for rows. Jobs that must
persist layers hand the same object to ``refresh.build_warehouse``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.codes import parse_id
from comptoir.plans import cleaning, star
from comptoir.sources import exports, staging


class Pipeline:
    """Lazy layers of the warehouse built from a raw client and transaction export."""

    def __init__(self, spark: SparkSession, client_export: DataFrame, transaction_export: DataFrame):
        self.spark = spark
        self.client_export = client_export
        self.transaction_export = transaction_export

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Pipeline:
        """Read ``client_export`` and ``transaction_export`` from an export folder."""
        return cls(spark, exports.client_export(spark, folder), exports.transaction_export(spark, folder))

    def without_clients(self, numbers: DataFrame) -> Pipeline:
        """The same exports without the rows of the client ``numbers`` (``client_id``)."""

        def others(export: DataFrame) -> DataFrame:
            keyed = export.withColumn("_number", parse_id(F.col("client_id")))
            return keyed.join(numbers.withColumnRenamed("client_id", "_number"), "_number", "left_anti").select(export.columns)

        return Pipeline(self.spark, others(self.client_export), others(self.transaction_export))

    # staging -----------------------------------------------------------------
    @cached_property
    def flagged_clients(self) -> DataFrame:
        return staging.stage_clients(self.client_export)

    @cached_property
    def flagged_transactions(self) -> DataFrame:
        return staging.stage_transactions(self.transaction_export)

    @cached_property
    def staged_clients(self) -> DataFrame:
        return staging.loaded(self.flagged_clients)

    @cached_property
    def staged_transactions(self) -> DataFrame:
        return staging.loaded(self.flagged_transactions)

    # cleaning ----------------------------------------------------------------
    @cached_property
    def classified_clients(self) -> DataFrame:
        return cleaning.classify_clients(self.staged_clients)

    @cached_property
    def clean_clients(self) -> DataFrame:
        return cleaning.clean_clients(self.classified_clients)

    @cached_property
    def client_status(self) -> DataFrame:
        return cleaning.client_status(self.staged_clients, self.clean_clients)

    @cached_property
    def classified_transactions(self) -> DataFrame:
        return cleaning.classify_transactions(self.staged_transactions, self.client_status)

    @cached_property
    def latest_transactions(self) -> DataFrame:
        """``classified_transactions`` without older versions and rows that have no id."""
        return cleaning.classify_transactions(self.staged_transactions, self.client_status, latest_only=True)

    def transactions_of_month(self, year: int, month: int) -> DataFrame:
        """What ``latest_transactions`` has for one month, and possibly rows of others."""
        rows = cleaning.rows_for_month(self.staged_transactions, year, month)
        return cleaning.classify_transactions(rows, self.client_status, latest_only=True)

    @cached_property
    def clean_transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.latest_transactions)

    # star --------------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark)

    @cached_property
    def dim_client(self) -> DataFrame:
        return star.dim_client(self.clean_clients)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """Fact rows with branch text and dates (no surrogate keys), for reports."""
        return star.fact_rows(self.latest_transactions)
