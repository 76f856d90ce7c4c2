"""Repeat or drop documents so that each source has its target weight in the mix.

A source's target weight and its number of documents give a mean number of
repetitions for each of its documents. Each document's own number is drawn from
the Poisson distribution with that mean: a hash of the document and the seed,
read as a number between 0 and 1, is looked up in the distribution function. The
draw needs no state and no order, so any task gets the same answer again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.sources.warehouse import stored

# A larger mean is drawn as the sum of several draws with smaller means, which has the same distribution.
_LARGEST_MEAN = 32.0


def tempered_weights(documents: DataFrame, exponent: float = 0.5) -> DataFrame:
    """``(source, weight)`` with each source's share of documents to a power: 1 keeps the shares, 0 makes them equal."""
    return documents.groupBy("source").agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def _distribution(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2 ... until what is left is too small to matter."""
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    none = F.exp(-mean)
    steps = F.aggregate(
        F.sequence(F.lit(1), most),
        F.struct(F.array(none).alias("upto"), none.alias("exactly")),
        lambda acc, k: F.struct(
            F.concat(acc["upto"], F.array(F.element_at(acc["upto"], -1) + acc["exactly"] * mean / k)).alias("upto"),
            (acc["exactly"] * mean / k).alias("exactly"),
        ),
    )
    return steps["upto"]


def _uniform(*values: Column) -> Column:
    """A number from 0 up to 1 that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def mix_sources(documents: DataFrame, weights: DataFrame, seed: int = 1, size: int | None = None) -> DataFrame:
    """Repeat each document a random number of times and shuffle all of them together.

    ``weights`` has one ``(source, weight)`` row per source; only the ratios
    count. The mix has ``size`` documents on average, by default as many as
    ``documents``. Returns the columns of ``documents`` and ``copy``, the number
    of the repetition from 1; a column of that name is replaced. NULL is a source
    like others. Sources without a positive weight are left out, and weights of
    absent sources have no effect. Rows with equal ``doc_id`` are repeated equally
    often; without one, the text takes its place.
    """
    documents = documents.drop("copy")
    counts = documents.groupBy("source").agg(F.count("*").alias("n"))
    listed = weights.where("weight > 0").groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
    present = stored(counts.join(listed, F.col("source").eqNullSafe(F.col("_source"))).drop("source"), "source-weights")
    total_weight = present.agg(F.sum("weight")).first()[0] or 1.0
    total = size if size is not None else counts.agg(F.sum("n")).first()[0] or 0
    mean = F.lit(float(total)) * F.col("weight") / F.lit(float(total_weight)) / F.col("n")
    rates = stored(
        present.select("_source", mean.alias("_mean"))
        .withColumn("_draws", F.ceil(F.col("_mean") / _LARGEST_MEAN).cast("int"))
        .select("_source", "_draws", _distribution(F.col("_mean") / F.col("_draws")).alias("_upto")),
        "source-rates",
    )
    identity = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    draws = F.transform(
        F.sequence(F.lit(1), F.col("_draws")),
        lambda draw: F.size(F.filter("_upto", lambda upto: upto <= _uniform(F.lit(seed), F.col("_identity"), draw))),
    )
    copies = F.aggregate(draws, F.lit(0), lambda total, x: total + x)
    return (
        documents.withColumn("_identity", identity)
        .join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_place", F.xxhash64(F.lit(seed), F.lit("place"), "_identity", "copy"))
        .repartition("_place")
        .sortWithinPartitions("_place")
        .select(*documents.columns, "copy")
    )
