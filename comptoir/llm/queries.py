"""One runnable query per operator: each takes (spark, source_dir) and reads its whole tables.

``source_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang,
source), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import (
    contamination,
    encoding,
    extraction,
    language,
    markov,
    mixture,
    neighbours,
    passages,
    quantization,
    similarity,
    urls,
    whitening,
)
from comptoir.operators.lookups import look_up
from comptoir.sources.warehouse import stored

URL_RULES = [
    ("org/", urls.ALLOW),
    ("example.org/es/", urls.BLOCK),
    ("example.org/en/1", urls.BLOCK),
    ("com/fr/", urls.ALLOW),
    ("com/de/", urls.BLOCK),
]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    documents = _table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    away = language.held_out(F.col("doc_id"))
    known = language.learn(documents.where(~away))
    found = language.identify(documents.select("doc_id", away.alias("held_out"), "text"), known)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_articles(_table(spark, source_dir, "pages"))


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with its place and similarity."""
    return contamination.find_benchmark_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its shingle count and the smallest document id among those it is linked to."""
    return similarity.near_duplicates(_table(spark, source_dir, "documents"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents repeated or dropped so that large sources weigh less, in random order."""
    documents = _table(spark, source_dir, "documents")
    return mixture.mix_sources(documents, mixture.tempered_weights(documents))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    return urls.judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_vectors(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words, how many lie in passages that occur earlier, and a digest of the rest."""
    shortened = passages.remove_repeated_passages(_table(spark, source_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return shortened.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 probability of every document, learnt from six sevenths of them."""
    documents = _table(spark, source_dir, "documents")
    return markov.score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def token_digests(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The number and a digest of every document's tokens, and a digest of the text they decode to.

    ``tokenizer`` is the path of a tokenizer's JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    definition = Path(tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").read_text(encoding="utf-8")
    documents = _table(spark, source_dir, "documents")
    keys = stored(documents.select("doc_id", encoding.text_key(F.col("text")).alias("text_key")), "text-keys")
    decoded = encoding.decode_tokens(encoding.encode_texts(documents, definition), definition)
    digests = stored(
        decoded.select(
            "text_key",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
            F.sha2("text", 256).alias("decoded_sha256"),
        ),
        "token-digests",
    )
    nothing = F.sha2(F.lit(""), 256)
    return look_up(keys, digests, ["text_key"], spread_by=["doc_id"]).select(
        "doc_id",
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce("ids_sha256", nothing).alias("ids_sha256"),
        F.coalesce("decoded_sha256", nothing).alias("decoded_sha256"),
    )


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every vector, its error, the error of all vectors with its label, and a digest of the codebooks."""
    codes, codebooks = quantization.compress_vectors(_table(spark, source_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    totals = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(totals.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(quantization.codebook_digest(codebooks)).alias("codebooks_sha256")
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector on the 32 uncorrelated components with the largest variance."""
    return whitening.whiten(_table(spark, source_dir, "embeddings"))
