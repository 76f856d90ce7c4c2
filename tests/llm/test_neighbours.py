import os

import numpy as np
from pyspark.sql import functions as F

from comptoir.llm.neighbours import nearest_vectors


def brute_force(rows, every, k=5):
    usable = {i: np.array(v, float) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)}
    out = {}
    for i, q in usable.items():
        if i % every == 0:
            scores = [(-float((q * v).sum() / (np.sqrt((v * v).sum()) * np.sqrt((q * q).sum()))), j) for j, v in usable.items() if j != i]
            out[i] = [(j, -s) for s, j in sorted(scores)[:k]]
    return out


def by_query(df):
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


def test_recall_on_given_vectors(spark, sf_mid):
    df = spark.read.parquet(os.path.join(os.path.dirname(sf_mid), "sf0.1", "embeddings.parquet"))
    truth = brute_force([(r.vec_id, r.embedding) for r in df.collect()], 20)
    got = by_query(nearest_vectors(df, F.col("vec_id") % 20 == 0))
    assert got.keys() == truth.keys()
    found = sum(len({x for x, _ in got[q]} & {x for x, _ in truth[q]}) for q in truth)
    assert found / sum(map(len, truth.values())) >= 0.9


def test_copies_ties_and_odd_rows(spark):
    rows = [(k, [1.0, 1.0]) for k in range(20)] + [(20, None), (21, [0.0, 0.0]), (22, [None, 1.0]), (23, [float("nan"), 1.0]), (None, [1.0, 2.0]), (24, [2.0, 1.0]), (24, [2.0, 1.0]), (25, [float("inf"), 1.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, leaf int")
    assert by_query(nearest_vectors(df, F.col("vec_id") % 6 == 0)) == brute_force(rows, 6)
    assert len(by_query(nearest_vectors(df.where("vec_id IN (0, 24)"), F.lit(True)))[0]) == 1
    assert nearest_vectors(df.limit(0), F.lit(True)).collect() == []
