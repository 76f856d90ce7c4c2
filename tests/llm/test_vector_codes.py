"""Vector codes and whitening against plain computations."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from comptoir.llm import quantization, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def made_up_rows(spark, size=400, length=16):
    """Vectors made up for the test, with repeated rows and ids and with unusable ones."""
    random_ = random.Random(2)
    rows = [(k, [random_.gauss(0, 1 + d % 3) for d in range(length)], k % 3 or None, "x") for k in range(size)]
    rows += rows[:20] + [(5, rows[7][1], 1, None), (None, rows[9][1], 1, None)]
    usable = [x for x in rows]
    rows += [(900, None, 1, ""), (901, [], 1, ""), (902, [math.nan] * length, 1, ""), (903, [math.inf] + [0.0] * (length - 1), 1, ""), (904, [None] * length, 1, ""), (905, [1.0] * 3, 1, "")]
    random_.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5), usable


def test_exact_products_of_large_numbers():
    random_ = np.random.default_rng(3)
    left, right = random_.integers(-(1 << 28), 1 << 28, (50, 8)), random_.integers(-(1 << 28), 1 << 28, (20, 8))
    assert (quantization.exact_products(left, right) == (left.astype(object) @ right.T.astype(object))).all()


def test_nearest_entry_is_the_first_of_equals():
    codebooks = np.array([[[0, 0], [2, 0], [2, 0], [1, 1]]])
    codes, errors = quantization.nearest_entries(np.array([[2, 1], [1, 0], [2, 0]]), codebooks)
    assert codes.ravel().tolist() == [1, 0, 1] and errors.ravel().tolist() == [1, 1, 0]


def test_codes_match_plain_k_means(spark):
    rows, usable = made_up_rows(spark)
    codes, codebooks = quantization.compress_vectors(rows)
    whole = [(k is None, k or 0, [math.floor(x * 4096) for x in v]) for k, v, _, _ in usable]
    first = [v for _, _, v in sorted(whole)[:16]]
    books = [[v[2 * p : 2 * p + 2] for v in first] for p in range(8)]

    def nearest(part, book):
        apart = [sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)) for entry in book]
        return apart.index(min(apart)), min(apart)

    for _ in range(6):
        for p, book in enumerate(books):
            own = {}
            for _, _, v in whole:
                part = v[2 * p : 2 * p + 2]
                own.setdefault(nearest(part, book)[0], []).append(part)
            for k, parts in own.items():
                book[k] = [sum(x) // len(parts) for x in zip(*parts, strict=True)]
    assert codebooks.tolist() == books
    expected = []
    for missing, k, v in whole:
        found = [nearest(v[2 * p : 2 * p + 2], book) for p, book in enumerate(books)]
        expected.append((missing, k, "".join(f"{x:02x}" for x, _ in found), sum(x for _, x in found)))
    assert sorted((x.vec_id is None, x.vec_id or 0, x.code, x.error) for x in codes.collect()) == sorted(expected)
    near = quantization.decode_vector(expected[0][2], codebooks)
    assert abs(((np.array(whole[0][2]) / 4096 - near) ** 2).sum() - expected[0][3] / 4096**2) < 1e-9
    assert quantization.compress_vectors(rows.limit(0))[0].count() == 0


def test_bit_planes_give_exact_products():
    values = np.random.default_rng(4).integers(0, 1 << 24, (1000, 5))
    values[:, 2] = 0
    assert (whitening.cross_products(values) == values.T @ values).all()


def test_whitened_vectors_are_uncorrelated(spark):
    rows, usable = made_up_rows(spark)
    found = whitening.whiten(rows, components=4).collect()
    assert len(found) == 4 * len(usable) and found[0].identity_error < 1e-9
    whole = np.array([[math.floor(x * 64) for x in v] for _, v, _, _ in usable])
    deviations = ((len(whole) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted(x.deviation for x in found if x.component == 1) == sorted(deviations.tolist())
    variances, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = np.abs((whole - whole.mean(axis=0)) @ vectors[:, -1] / np.sqrt(variances[-1]))
    assert np.allclose(sorted(abs(x.whitened) for x in found if x.component == 1), sorted(expected))
    assert {round(x.explained, 9) for x in found if x.component == 1} == {round(variances[-1] / variances.sum(), 9)}


def test_vectors_without_variance_have_no_component(spark):
    rows, _ = made_up_rows(spark)
    assert whitening.whiten(rows.limit(0)).count() == 0
    same = spark.range(5).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), F.lit(2.0)).alias("embedding"))
    assert whitening.whiten(same).count() == 0
