import math
from collections import Counter

from comptoir.llm.mixture import mix_sources, tempered_weights


def test_shares_repetitions_and_order(spark):
    rows = [(k, f"text {k}", "large" if k % 10 else None) for k in range(20_000)]
    df = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, source string, copy int")
    weights = spark.createDataFrame([(None, 3.0), ("large", 1.0), ("absent", 5.0)], "source string, weight double")
    got = mix_sources(df, weights).collect()
    assert got[0].__fields__ == ["doc_id", "text", "source", "copy"]
    by_source = Counter(r.source for r in got)
    assert abs(by_source[None] - 15_000) < 5 * math.sqrt(15_000) and abs(by_source["large"] - 5_000) < 5 * math.sqrt(5_000)
    copies = Counter(r.doc_id for r in got if r.source is None)
    assert all({r.copy for r in got if r.doc_id == k} == set(range(1, copies[k] + 1)) for k in list(copies)[:5])
    times = Counter(copies[k] for k, _, source in rows if source is None)
    for k in range(15):  # the numbers of repetitions follow the Poisson distribution
        expected = 2000 * math.exp(-7.5) * 7.5**k / math.factorial(k)
        assert abs(times[k] - expected) < 5 * math.sqrt(expected + 1)
    ids = [r.doc_id for r in got]
    assert ids != sorted(ids) and sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(df.repartition(7), weights).collect()), key=str)


def test_large_means_and_odd_rows(spark):
    df = spark.createDataFrame([(1, "a", "s"), (None, "b", "s"), (2, None, "s"), (3, "", "other")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s", 1.0), ("other", 0.0), ("s", None)], "source string, weight double")
    n = Counter(r.text for r in mix_sources(df, weights, size=3000).collect())
    assert set(n) == {"a", "b", None} and all(abs(x - 1000) < 200 for x in n.values())
    empty = df.limit(0)
    assert mix_sources(empty, tempered_weights(empty)).collect() == []
