"""Vectors of an Arrow column as numpy matrices, without rows that can't be used."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(embeddings: DataFrame, multiple_of: int = 1) -> int:
    """The length that most vectors have, of those divisible by ``multiple_of``; 0 if there is none."""
    lengths = embeddings.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"))
    usable = lengths.where((F.col("length") > 0) & (F.col("length") % multiple_of == 0))
    first = usable.orderBy(F.desc("n"), "length").first()
    return first.length if first else 0


def usable_rows(batches: Iterator[pa.RecordBatch], length: int, at: int, below: float) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Of each batch the rows whose vector (column ``at``) is usable, and these vectors in double precision.

    A vector is unusable if it is NULL, has another length, or holds a NULL, a
    NaN or a number of magnitude ``below`` or more.
    """
    for batch in batches:
        column = batch.column(at)
        lengths = np.asarray(column.value_lengths().fill_null(-1))
        batch = batch.filter(pa.array(lengths == length))
        if not batch.num_rows:
            continue
        values = batch.column(at).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
        good = (np.abs(values) < below).all(axis=1)
        if good.any():
            yield batch.filter(pa.array(good)), values[good]
