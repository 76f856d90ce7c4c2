"""Hashes moved between tasks as blocks: one row holds a bucket's share of a task's hashes as arrays.

A corpus has hundreds of hashes for each document. As rows of their own they
would cost far more to serialize and sort than to compare, so a task deals its
hashes to buckets, Spark shuffles the blocks by bucket, and one function then
sees all blocks of a bucket. Buckets follow the hash, so they are even, and
their number follows the session's shuffle partitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BUCKETS_PER_PARTITION = 4


def bucket_count(spark: SparkSession) -> int:
    """Buckets to deal hashes to; raise ``spark.sql.shuffle.partitions`` with the data to keep buckets small."""
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal(buckets: np.ndarray, count: int, /, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket that gets a value, with ``bucket`` and, for each column, the array of its values there."""
    order = np.argsort(buckets.astype(np.int32), kind="stable")
    held = np.bincount(buckets.astype(np.int64), minlength=count)
    used = np.flatnonzero(held)
    offsets = pa.array(np.concatenate(([0], np.cumsum(held[used]))).astype(np.int32))
    arrays = {k: pa.ListArray.from_arrays(offsets, pa.array(v[order])) for k, v in columns.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(used.astype(np.int32)), **arrays})


def gathered(table: pa.Table, column: str) -> np.ndarray:
    """All values of a block column of one bucket, in the order of its rows."""
    return np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in table[column].chunks] or [np.empty(0, np.int64)])
