"""The warehouse folder: one Parquet table per name, replaced on every write.

A ``Warehouse`` lives in a shared folder (by default below the cluster's
``spark.checkpoint.dir``) so that any executor can read what another wrote,
and written tables cut the lineage of long pipelines.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comptoir.session import shared_root

# Takes about a quarter less space than Parquet's usual compression in Spark.
COMPRESSION = "zstd"


class Warehouse:
    """Named Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made_here = False

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> Warehouse:
        """A new, empty warehouse below the session's shared folder."""
        wh = cls(spark, f"{shared_root(spark)}/comptoir/{label}-{uuid.uuid4().hex[:12]}")
        wh._made_here = True
        return wh

    def discard(self) -> None:
        """Delete all tables of a warehouse that ``fresh`` made; nothing may read them afterwards."""
        if not self._made_here:
            raise ValueError("only a warehouse made by Warehouse.fresh can be discarded")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace ``table`` with ``df`` and return the table read back."""
        writer = df.write.mode("overwrite").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to ``table`` (used only for load logs)."""
        df.write.mode("append").option("compression", COMPRESSION).parquet(self.path(table))
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def exists(self, table: str) -> bool:
        try:
            self.spark.read.parquet(self.path(table)).schema
            return True
        except Exception:
            return False


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage, so a lost executor never repeats the work before this
    point, and gives Spark the true size of the rows for its join choices.
    """
    return Warehouse.fresh(df.sparkSession, label).write("rows", df)
