"""Whitening: vectors turned and scaled so that their components are uncorrelated and of variance one.

The covariance is computed exactly. Each entry becomes a whole number, and every
task cuts the numbers of a dimension, less their smallest, into bit planes: one
bit of all rows, packed into 64-bit words. The product of two dimensions is the
number of rows in which two planes both have a one, weighted by the planes' places
and added up. The sums of all tasks are combined and centred as integers; only
then does floating point begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.vectors import usable_rows, usual_length
from comptoir.sources.warehouse import stored

SCALE = 64
COMPONENTS = 32
# Entries of this magnitude count as non-finite. With it and so many rows in a block, a block's sums fit 64 bits.
LARGEST = float(1 << 17)
_BLOCK = 1 << 14


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The planes of a matrix of whole numbers from 0, and for each dimension what its planes weigh.

    A plane is one bit of one dimension in all rows, as 64-bit words.
    """
    rows, dimensions = values.shape
    planes, weights = [], []
    for dimension, own in enumerate(values.T):
        for bit in range(int(own.max(initial=0)).bit_length()):
            packed = np.packbits((own >> bit & 1).astype(bool))
            planes.append(np.pad(packed, (0, -len(packed) % 8)).view(np.uint64))
            weights.append((dimension, 1 << bit))
    table = np.zeros((dimensions, len(planes)), np.int64)
    for plane, (dimension, weight) in enumerate(weights):
        table[dimension, plane] = weight
    return np.array(planes, np.uint64).reshape(len(planes), -(-rows // 64)), table


def cross_products(values: np.ndarray) -> np.ndarray:
    """``values.T @ values`` for whole numbers from 0, by counting the ones that bit planes share."""
    planes, weights = bit_planes(values)
    shared = np.zeros((len(planes), len(planes)), np.int64)
    for k, plane in enumerate(planes):
        shared[k, k:] = shared[k:, k] = np.bitwise_count(plane & planes[k:]).sum(axis=1, dtype=np.int64)
    return weights @ shared @ weights.T


def _moments(length: int, scale: int):
    """Per task and dimension: the number of rows, their sum, and their products with all dimensions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(length, object), np.zeros((length, length), object)
        for _, vectors in usable_rows(batches, length, 0, LARGEST):
            for start in range(0, len(vectors), _BLOCK):
                whole = np.floor(vectors[start : start + _BLOCK] * scale).astype(np.int64)
                least = whole.min(axis=0)
                shifted = whole - least
                above = shifted.sum(axis=0)
                moved = np.outer(above, least)
                n += len(whole)
                sums += above + len(whole) * least
                products += cross_products(shifted) + moved + moved.T + len(whole) * np.outer(least, least)
        if n:
            exact = pa.decimal128(38, 0)
            yield pa.RecordBatch.from_pydict(
                {
                    "dimension": pa.array(range(length), pa.int32()),
                    "n": pa.array([n] * length, pa.int64()),
                    "total": pa.array(sums.tolist(), exact),
                    "products": pa.array(products.tolist(), pa.list_(exact)),
                }
            )

    return run


def _added(table: pa.Table) -> pa.Table:
    """All tasks' figures for one dimension added up."""
    products = np.array(table["products"].to_pylist(), object).sum(axis=0)
    return pa.table(
        {
            "dimension": table["dimension"][:1],
            "n": [sum(table["n"].to_pylist())],
            "total": pa.array([sum(table["total"].to_pylist())], table["total"].type),
            "products": pa.array([products.tolist()], table["products"].type),
        }
    )


_MOMENTS = "dimension int, n long, total decimal(38,0), products array<decimal(38,0)>"


@dataclass(frozen=True)
class Whitening:
    """``components`` holds a unit vector in each column, ``variances`` the variance along it, largest first.

    ``n`` vectors with the sums ``sums`` of their whole numbers gave them;
    ``explained`` is each component's share of the whole variance.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, vectors: np.ndarray, scale: int = SCALE) -> tuple[np.ndarray, list[int | None]]:
        """The whitened vectors, and ``n**2`` times each vector's squared distance from the mean (None beyond 64 bits)."""
        apart = self.n * np.floor(vectors * scale).astype(np.int64) - self.sums
        whitened = (apart / self.n) @ self.components / np.sqrt(self.variances)
        if int(np.abs(apart).max()) ** 2 * apart.shape[1] < 1 << 63:
            return whitened, (apart * apart).sum(axis=1).tolist()
        exact = (apart.astype(object) ** 2).sum(axis=1)
        return whitened, [x if x < 1 << 63 else None for x in exact]


def fit_whitening(embeddings: DataFrame, length: int, components: int = COMPONENTS, scale: int = SCALE) -> Whitening | None:
    """Learn the components with the largest variance from all usable vectors; None if there is no vector.

    Directions in which the vectors don't differ (beyond rounding) aren't components.
    """
    parts = embeddings.select(F.col("embedding").cast("array<double>")).mapInArrow(_moments(length, scale), _MOMENTS)
    found = parts.groupBy("dimension").applyInArrow(_added, _MOMENTS).orderBy("dimension").collect()
    if not found:
        return None
    n, sums = found[0].n, np.array([int(x.total) for x in found], object)
    products = np.array([[int(y) for y in x.products] for x in found], object)
    centred = n * products - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    real = min(components, int((variances > max(variances[0], 0) * length * np.finfo(float).eps).sum()))
    return Whitening(n, sums.astype(np.int64), vectors[:, :real], variances[:real], variances[:real] / np.trace(covariance))


def _correlations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        if batch.num_rows:
            own = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            total = total + own.T @ own
    if np.ndim(total):
        yield pa.RecordBatch.from_pydict({"component": np.arange(len(total)), "products": pa.array(total.tolist(), pa.list_(pa.float64()))})


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector of ``embeddings`` (``vec_id``, ``embedding``) on each of the components with the largest variance.

    Returns a row for each vector and component: ``vec_id``, ``component`` from 1,
    ``n`` (vectors learnt from), ``deviation`` (``n**2`` times the squared distance
    of the vector's whole numbers from their mean; NULL if that exceeds 64 bits),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of all results is from the identity).

    Vectors take no part if they are NULL, of another length than most, or hold
    NULL, NaN or a number of magnitude 2**17 or more. Repeated rows all count; other
    columns are ignored. If all vectors are equal, or there is none, nothing is returned.
    """
    length = usual_length(embeddings)
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    fitted = fit_whitening(embeddings, length, components) if length else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in usable_rows(batches, length, 1, LARGEST) if fitted else ():
            whitened, deviation = fitted.apply(vectors)
            yield pa.RecordBatch.from_pydict(
                {"vec_id": batch.column(0), "deviation": pa.array(deviation, pa.int64()), "whitened": pa.array(list(whitened), pa.list_(pa.float64()))}
            )

    results = stored(rows.mapInArrow(run, "vec_id long, deviation long, whitened array<double>"), "whitened")
    count = len(fitted.variances) if fitted else 0
    products = results.select("whitened").mapInArrow(_correlations, "component long, products array<double>")
    sums = products.groupBy("component").agg(*[F.sum(F.col("products")[k]) for k in range(count)]).orderBy("component").collect() if count else []
    error = float(np.abs(np.array([x[1:] for x in sums]) / fitted.n - np.eye(count)).max()) if sums else 0.0
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained]) if count else F.array().cast("array<double>")
    each = results.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return each.select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(fitted.n if fitted else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
