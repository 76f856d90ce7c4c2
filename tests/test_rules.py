"""Rules that hold for every row, on small rows made for the test."""

import datetime as dt

from pyspark.sql import functions as F

from comptoir import jobs
from comptoir.operators.versions import deal_by_key, rank_versions
from comptoir.plans import refresh
from comptoir.plans.pipeline import Pipeline


def test_every_repeated_key_is_reported(spark):
    keys = lambda name, n: spark.range(n).select(F.col("id").alias(name))
    days = spark.range(3).select((F.col("id") + 1).alias("date_id"), F.date_add(F.lit(dt.date(2024, 1, 1)), F.col("id").cast("int")).alias("date_complete"))
    fact = keys("transaction_id", 25).union(keys("transaction_id", 25))
    found = refresh.key_checks(days, keys("client_id", 3), keys("agence_id", 3), fact).collect()
    assert len(found) == 25 and {r.nb for r in found} == {2}


def test_rows_without_a_key_have_no_rank_and_are_all_kept(spark):
    df = spark.createDataFrame([(None, k) for k in range(50)] + [(1, 1), (1, 2)], "k long, v long")
    got = rank_versions(df, "k", [F.col("v").desc()]).collect()
    assert len(got) == 52 and {(r.k, r.v): r.rang_version for r in got if r.k} == {(1, 2): 1, (1, 1): 2}
    assert {r.rang_version for r in got if r.k is None} == {None}


def test_client_queries_need_no_transactions(spark, sf_small, tmp_path):
    spark.read.parquet(f"{sf_small}/client_export.parquet").write.parquet(str(tmp_path / "client_export.parquet"))
    assert jobs.clean_clients(spark, str(tmp_path)).count() == jobs.dim_client(spark, str(tmp_path)).count() > 0
    assert jobs.rejected_clients(spark, str(tmp_path)).count() > 0


def test_rows_dealt_by_key_keep_every_text(spark):
    # Made-up values that a text format could damage.
    texts = [None, "", "null", ' a"b\\', "é\u2028\n\r\t\x01", "[1, 2]", "😀,'", "\\N"]
    rows = [(k % 3, k, a, b) for k, (a, b) in enumerate((a, b) for a in texts for b in texts)]
    df = spark.createDataFrame(rows, "k int, n int, a string, b string")
    dealt = deal_by_key(df, "k", ["a", "b"], ["n"])
    assert sorted(map(tuple, dealt.collect()), key=lambda r: r[1]) == rows


def test_fact_rows_shuffle_each_raw_row_once_as_one_text(spark, sf_small):
    plan = Pipeline.from_folder(spark, sf_small).fact_rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression [tid#") == 1
