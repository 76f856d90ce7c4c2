"""Generic operators against brute-force versions."""

import random

from pyspark.sql import functions as F

from comptoir.operators.components import connected_components
from comptoir.operators.lookups import count_unmatched, look_up, mark_keys
from comptoir.operators.numbering import number_rows
from comptoir.operators.sampling import stratified_sample
from comptoir.sources.csv_files import read_csv_text, write_csv
from comptoir.sources.warehouse import Warehouse


def test_number_rows_is_global_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["b", "a", "É", "z"]), i) for i in rnd.sample(range(10_000), 500)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(7)
    got = {(r.k, r.v): r.id for r in number_rows(df, [F.col("k").asc(), F.col("v").desc()], "id", start=5).collect()}
    ordered = sorted(rows, key=lambda r: (r[0].encode(), -r[1]))
    assert got == {r: i + 5 for i, r in enumerate(ordered)}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    links = [(n, f"k{rnd.randrange(60)}") for n in range(200) for _ in range(rnd.choice([0, 1, 1, 2]))]
    parent = {n: n for n, _ in links}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    first = {}
    for n, k in links:
        if k in first:
            a, b = find(n), find(first[k])
            parent[max(a, b)] = min(a, b)
        else:
            first[k] = n
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(links, "node long, key string")
    got = {r.node: r.composante for r in connected_components(df, "node", "key").collect()}
    assert got == expected


def test_stratified_sample(spark):
    rows = [(i, "big" if i < 5000 else "small") for i in range(5050)]
    df = spark.createDataFrame(rows, "id long, s string")
    a = stratified_sample(df, ["s"], "id", 0.01, 100, seed=1)
    b = stratified_sample(df.repartition(5), ["s"], "id", 0.01, 100, seed=1)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    counts = {r.s: r["count"] for r in a.groupBy("s").count().collect()}
    assert counts["small"] == 50
    assert abs(counts["big"] - 50) <= 4 * (5000 * 0.01 * 0.99) ** 0.5 + 1


def test_csv_round_trip(spark):
    # Made-up values for the test, chosen to stress quoting.
    rows = [("1", ' a "b", c ', "d'arc"), ("2", "", None), ("3", None, "x\ny"), ("4", "  ", "é,è")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = Warehouse.fresh(spark, "csv-test").path("t")
    write_csv(df, path, ["a", "b", "c"])
    back = read_csv_text(spark, path, ["a", "b", "c"], multiline=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_look_up_shares_a_busy_key_between_tasks(spark):
    rows = spark.range(4000).select(
        F.col("id").alias("row"), F.when(F.col("id") % 10 < 4, 7).when(F.col("id") % 10 < 8, F.col("id")).alias("key")
    )
    table = spark.range(2000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = look_up(rows, table, ["key"], spread_by=["row"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected = {r.row: (r.key, 2 * r.key if r.key is not None and r.key < 2000 else None) for r in rows.collect()}
    assert len(found) == 4000 and {r.row: (r.key, r.value) for r in found} == expected
    for group in ([r.task for r in found if r.key == 7], [r.task for r in found if r.key is None]):
        assert max(group.count(t) for t in set(group)) < len(group) / 2


def test_count_unmatched_counts_rows_of_missing_and_null_keys(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (None,)], "k long")
    table = spark.createDataFrame([(1,), (1,), (None,), (2,)], "id long")
    assert count_unmatched(rows, "k", table, "id", "n").collect() == [(3,)]
    assert count_unmatched(rows.limit(0), "k", table, "id", "n").collect() == [(0,)]


def test_csv_keeps_values_that_read_like_its_null_marker(spark, tmp_path):
    values = ["\\N", "\\\\N", "\\N\n", "\\", "N", "", None, 'a"\\N"', " \\N"]
    path = str(tmp_path / "values")
    write_csv(spark.createDataFrame(list(enumerate(values)), "k int, v string"), path, ["k", "v"])
    assert {int(r.k): r.v for r in read_csv_text(spark, path, ["k", "v"], multiline=True).collect()} == dict(enumerate(values))


def test_mark_keys_keeps_every_row_and_finds_every_key(spark):
    rows = spark.range(20_000).selectExpr("IF(id = 7, NULL, id) AS k", "id AS v")
    for keys in (spark.range(0, 20_000, 50), spark.range(0)):
        wanted = {x.id for x in keys.collect()}
        got = mark_keys(rows, "k", keys, "found").collect()
        assert sorted(x.v for x in got) == list(range(20_000))
        found = {x.k for x in got if x.found}
        assert wanted <= found and len(found) <= len(wanted) + 200
