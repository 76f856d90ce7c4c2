"""Vectors compressed to short codes by product quantization, in exact integer arithmetic.

Each vector becomes integers and is cut into equal parts. Every part position
has a codebook of a few entries, and a part's code is the number of its nearest
entry. Codebooks are fitted by rounds of k-means over all vectors: each task adds
up the parts nearest to every entry, and only these sums leave it.

Squared distances come from matrix products. Floating-point products are exact
as long as no sum reaches 2**53, so integers that are too large for that are split
into limbs, the limbs are multiplied in floating point, and the products are put
together as 64-bit integers. Equal distances therefore stay equal, the first of
the nearest entries wins, and any number of tasks gives the same codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.vectors import usable_rows, usual_length
from comptoir.sources.warehouse import stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as sums of ``limb << (k * bits)``, each limb below ``2**bits`` in magnitude."""
    limbs = []
    while np.abs(values).max(initial=0) >> bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of 64-bit integer matrices, exact if the result fits 64 bits."""
    bits = (53 - left.shape[1].bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    rights = _limbs(right, bits)
    for i, a in enumerate(_limbs(left, bits)):
        for j, b in enumerate(rights):
            total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For integer vectors, the number of the nearest entry and its squared distance, by vector and part.

    ``codebooks`` has the axes part, entry, position. Of equally near entries the first is taken.
    """
    parts, _, width = codebooks.shape
    codes = np.empty((len(vectors), parts), np.int64)
    errors = np.empty((len(vectors), parts), np.int64)
    for part, entries in enumerate(codebooks):
        own = vectors[:, part * width : (part + 1) * width]
        apart = (own * own).sum(axis=1)[:, None] - 2 * exact_products(own, entries) + (entries * entries).sum(axis=1)
        codes[:, part] = apart.argmin(axis=1)
        errors[:, part] = apart.min(axis=1)
    return codes, errors


def integer_vectors(embeddings: DataFrame, scale: int = SCALE, parts: int = PARTS) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, the usable vectors times ``scale`` as whole numbers, rounded down.

    Left out are vectors that are NULL, hold NULL or non-finite numbers, have
    another length than most, or can't be cut into ``parts`` equal parts; also
    those with numbers so large that squared distances wouldn't fit 64 bits
    (beyond 30,000 for 64 dimensions and the usual scale).
    """
    length = usual_length(embeddings, parts)
    below = float(1 << (60 - length.bit_length()) // 2) / scale

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in usable_rows(batches, length, 2, below):
            whole = np.floor(values * scale).astype(np.int32)
            offsets = np.arange(len(whole) + 1, dtype=np.int32) * length
            vectors = pa.ListArray.from_arrays(pa.array(offsets), pa.array(whole.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), vectors], names=["vec_id", "label", "vector"])

    rows = embeddings.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    label = embeddings.schema["label"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id long, label {label}, vector array<int>")


def _matrices(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column(at).flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _sums(codebooks: np.ndarray):
    """Per task, part and entry: how many parts are nearest to the entry, and their sum."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for _, vectors in _matrices(batches, 0):
            codes, _ = nearest_entries(vectors, codebooks)
            for part in range(parts):
                own = (codes[:, part] == np.arange(entries)[:, None]).astype(np.int64)
                counts[part] += own.sum(axis=1)
                sums[part] += exact_products(own, vectors[:, part * width : (part + 1) * width].T)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"part": part, "entry": entry, "n": counts[part, entry], "total": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))}
        )

    return run


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Fit a codebook for each part of the integer ``vector`` column by k-means over all rows.

    It starts from the rows with the smallest ``vec_id`` (with fewer rows it has
    fewer entries) and entries that are nearest to no part stay as they are. Means
    are rounded down. Returns an array with the axes part, entry, position.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    start = np.array([x.vector for x in first], np.int64).reshape(len(first), parts, -1) if first else np.empty((0, parts, 0), np.int64)
    codebooks = start.transpose(1, 0, 2).copy()
    width = codebooks.shape[2]
    for _ in range(rounds if first else 0):
        found = vectors.select("vector").mapInArrow(_sums(codebooks), "part long, entry long, n long, total array<long>")
        totals = [F.sum(F.col("total")[k]) for k in range(width)]
        for x in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*totals).alias("total")).collect():
            codebooks[x.part, x.entry] = np.array(x.total, np.int64) // x.n
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error``, the squared distance to what the code stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in _matrices(batches, 2):
            codes, errors = nearest_entries(own, codebooks)
            text = [x.tobytes().hex() for x in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(text), pa.array(errors.sum(axis=1))], names=["vec_id", "label", "code", "error"]
            )

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "vector").mapInArrow(run, f"vec_id long, label {label}, code string, error long")


def decode_vector(code: str, codebooks: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([entries[k] for entries, k in zip(codebooks, bytes.fromhex(code), strict=True)]) / scale


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' numbers by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors of ``embeddings`` (``vec_id``, ``embedding``, ``label``), and the codebooks they need.

    See ``integer_vectors`` for the vectors left out. Repeated rows each get a
    row; other columns are ignored; an empty table gives no rows.
    """
    vectors = stored(integer_vectors(embeddings), "integer-vectors")
    codebooks = fit_codebooks(vectors)
    return encode_vectors(vectors, codebooks), codebooks
