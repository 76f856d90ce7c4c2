"""Match rows to a table of keys when one key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks that share the rows of a busy key.
SHARES = 16
# A key is busy if it holds more than one in so many rows, so there are never more busy keys than this.
BUSY_KEYS = 200
# Up to so many keys (16 MB) are sent to all tasks to pick rows; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
# Up to so many keys (100 MB) are sent to all tasks as marks of two bytes.
MARKED_KEYS = 50_000_000


def busy_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The few values of ``keys`` (at most ``BUSY_KEYS``, none of them NULL) that hold a large share of ``rows``."""
    counts = rows.select(*keys).dropna().groupBy(*keys).agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") * BUSY_KEYS > total).select(*keys)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    shares: int = SHARES,
    busy: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the one row of ``table`` with its ``keys``; ``how`` is any join that keeps rows of the left.

    The rows of a busy key are dealt to ``shares`` tasks by a hash of their
    columns ``spread_by``, and its row of ``table`` goes to all of these; other
    keys are joined plainly. Rows with a NULL key match nothing and are spread over
    all tasks. ``busy`` are the busy keys, if the caller can count them at less
    cost than on ``rows``; which keys it holds never changes the result.
    """
    marked = F.broadcast((busy_keys(rows, keys) if busy is None else busy).withColumn("_busy", F.lit(True)))
    content = F.xxhash64(*spread_by)
    no_key = F.lit(False)
    for key in keys:
        no_key = no_key | F.col(key).isNull()
    share = F.when(no_key, content).when(F.col("_busy"), F.pmod(content, F.lit(shares))).otherwise(F.lit(0))
    copies = F.sequence(F.lit(0), F.when(F.col("_busy"), shares - 1).otherwise(0)).cast("array<bigint>")
    dealt = rows.join(marked, list(keys), "left").withColumn("_share", share).drop("_busy")
    copied = table.join(marked, list(keys), "left").withColumn("_share", F.explode(copies)).drop("_busy")
    return dealt.join(copied, [*keys, "_share"], how).drop("_share")


def count_unmatched(rows: DataFrame, key: str, table: DataFrame, table_key: str, name: str) -> DataFrame:
    """One row with the column ``name``: how many ``rows`` have a ``key`` that is NULL or absent from ``table``.

    Rows are counted by key first, so a busy key meets the table as one row.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_n"))
    absent = counts.join(table.select(F.col(table_key).alias(key)), key, "left_anti")
    return absent.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(name))


def with_keys(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose key is among ``keys`` (a written table of one column), or with ``left_anti`` the others.

    A list of proven size goes to the rows, so that long texts needn't be shuffled.
    """
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, keys.columns, how)


def mark_keys(rows: DataFrame, key: str, keys: DataFrame, name: str) -> DataFrame:
    """``rows`` with the column ``name``: true if the ``key`` is among ``keys`` (a written table of one column).

    No row is shuffled. Tasks know each key by a short mark that about one in a thousand
    other keys has as well, so these are true too. With too many keys for that, all rows are.
    """
    number = keys.count()
    if number > MARKED_KEYS:
        return rows.withColumn(name, F.lit(True))

    def group_and_mark(column: str) -> dict[str, Column]:
        hashed = F.xxhash64(column)
        return {"_group": F.pmod(hashed, F.lit(number // 64 + 1)), "_mark": F.shiftright(hashed, 48).cast("smallint")}

    known = keys.withColumns(group_and_mark(keys.columns[0])).groupBy("_group").agg(F.collect_set("_mark").alias("_marks"))
    marked = rows.withColumns(group_and_mark(key)).join(F.broadcast(known), "_group", "left")
    found = F.coalesce(F.array_contains("_marks", F.col("_mark")), F.lit(False))
    return marked.select(*rows.columns, found.alias(name))
