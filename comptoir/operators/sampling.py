"""Stratified Bernoulli sampling that keeps small strata whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.lookups import look_up

_MANTISSA = (1 << 53) - 1


def uniform_hash(seed: int, *cols: str):
    """A pseudo-random number in [0, 1) fixed by the seed and the row's id, not by partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / float(1 << 53)


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    fraction: float,
    minimum: int,
    seed: int = 42,
    size_col: str = "taille_strate",
) -> DataFrame:
    """Keep every row of strata with at most ``minimum`` rows, else each row with probability ``fraction``.

    Each row's draw depends only on the seed and its id, so a seed reproduces
    the sample whatever the partitioning. Stratum sizes come from a partial
    aggregate; the rows of a large stratum are dealt to several tasks to meet it.
    """
    sizes = df.groupBy(*strata).agg(F.count("*").alias(size_col))
    with_size = look_up(df, sizes, strata, spread_by=[id_col], how="inner")
    keep = (F.col(size_col) <= minimum) | (uniform_hash(seed, id_col) < fraction)
    return with_size.where(keep)
