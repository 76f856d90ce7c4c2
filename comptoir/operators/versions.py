"""Pick the latest version of each key among repeated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_first_order(received_at: str, tie_columns: Sequence[str]) -> list[Column]:
    """Newest arrival first; equal arrivals by the smallest tie columns (code point order, NULLs last)."""
    return [F.col(received_at).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_columns]


def rank_versions(df: DataFrame, key: str, order: Sequence[Column], rank_col: str = "rang_version") -> DataFrame:
    """Number the rows of each ``key`` by ``order`` (1 is the version that counts).

    Rows whose key is NULL get no rank, and are spread by their content so that
    many of them don't form one group. Other groups are versions of one record
    and stay small.
    """
    spread = F.when(F.col(key).isNull(), F.xxhash64(*df.columns))
    w = Window.partitionBy(key, spread).orderBy(*order)
    return df.withColumn(rank_col, F.when(F.col(key).isNotNull(), F.row_number().over(w)))


def deal_by_key(df: DataFrame, key: str, texts: Sequence[str], others: Sequence[str] = ()) -> DataFrame:
    """``key``, ``others`` and the text columns ``texts`` of ``df``, with all rows of a ``key`` in one task.

    Each row's texts go through the shuffle as one JSON text, which takes a
    third to a half less space than the columns. All later columns come from that text,
    so queries that read the rows several times share one shuffle.
    """
    packed = df.select(key, *others, F.to_json(F.array(*texts)).alias("_texts")).repartition(key)
    read = packed.withColumn("_texts", F.from_json("_texts", "array<string>"))
    return read.select(key, *others, *(F.get("_texts", F.lit(i)).alias(c) for i, c in enumerate(texts)))


def rank_known_versions(df: DataFrame, key: str, order: Sequence[Column], rank_col: str = "rang_version") -> DataFrame:
    """``rank_versions`` for rows whose key is never NULL; rows already dealt by ``key`` aren't shuffled again."""
    return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order)))


def latest_versions(df: DataFrame, key: str, order: Sequence[Column], rank_col: str = "rang_version") -> DataFrame:
    """Only the rows that ``rank_versions`` gives rank 1; Spark drops most others before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.where(F.col(key).isNotNull()).withColumn(rank_col, rank).where(F.col(rank_col) == 1)
