"""Prepare a corpus for training: one stage after the other, each written before the next reads it.

Each stage takes (spark, docs, source_dir) and returns what is left of ``docs``,
a table with the columns of ``documents``. The last adds ``copy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import contamination, language, mixture, passages, similarity
from comptoir.operators.lookups import with_keys
from comptoir.sources.warehouse import stored


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents whose language can be told; texts without letters go.

    If no document names its language, none can be learnt, and all texts with letters stay.
    """
    known = language.learn(docs)
    if not known.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs.withColumnRenamed("lang", "_lang"), known).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.withColumnRenamed("_lang", "lang").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; documents with nothing else go."""
    rest = passages.remove_repeated_passages(docs).where("n_removed = 0 OR n_removed < n_words")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    rows = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = contamination.find_benchmark_items(rows.select(F.col("_key").alias("doc_id"), "text"), benchmark)
    leaks = stored(found.select(F.col("doc_id").alias("_key")).distinct(), "leaks")
    return with_keys(rows, leaks, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or drop documents so that large sources weigh less, and shuffle them."""
    return mixture.mix_sources(docs, mixture.tempered_weights(docs))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixture", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
