"""Language identification with one Bloom filter for all languages.

The filter is sliced by bit: each of its rows holds one bit for each language.
Looking up a character n-gram takes the rows at its few hash places and ANDs
them, which gives the set of all languages that have the n-gram as a bitmask.
A text's n-grams are counted for each language, and the share that the filter
would report by chance is taken out; the language with the largest count wins.

An n-gram belongs to a language if it makes up at least ``min_share`` of the
language's n-grams (so a language has at most ``1 / min_share``) and is not
much more common in another language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comptoir.llm.hashing import byte_texts, mix

UNDETERMINED = "und"
_LENGTH = 3
_SPACE = 0x20
_HASHES = 3
_ROWS_PER_GRAM = 16
# N-grams that a task holds before it counts them.
_TOGETHER = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    points = np.full(0x110000, _SPACE, np.uint32)
    for point in range(0x110000):
        if (character := chr(point)).isalpha():
            lower = character.lower()
            points[point] = ord(lower) if len(lower) == 1 else point
    return points


def character_ngrams(text: bytes | None) -> np.ndarray:
    """The runs of three characters of a text's words, one space between them; none if it has no letter."""
    points = np.frombuffer((text or b"").decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    characters = np.full(len(points) + 2, _SPACE, np.uint64)
    characters[1:-1] = _letters()[points]
    inside = characters != _SPACE
    characters = characters[np.append(True, inside[1:] | inside[:-1])]
    if len(characters) < _LENGTH:
        return np.empty(0, np.uint64)
    return characters[:-2] << np.uint64(42) | characters[1:-1] << np.uint64(21) | characters[2:]


@dataclass(frozen=True)
class SlicedFilter:
    """``rows[place, language // 64]`` holds the bit of each language; ``chance`` is each language's share of false hits."""

    languages: list[str]
    rows: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> SlicedFilter:
        """Put each n-gram in for the language whose number stands beside it."""
        size = 1 << int(np.ceil(np.log2(max(1, len(np.unique(grams))) * _ROWS_PER_GRAM)))
        rows = np.zeros((size, -(-len(languages) // 64) or 1), np.uint64)
        for places in _places(grams, size):
            np.bitwise_or.at(rows, (places, owners // 64), np.uint64(1) << (owners % 64).astype(np.uint64))
        filled = np.array([_bit(rows, k).mean() for k in range(len(languages))])
        return cls(languages, rows, filled**_HASHES)

    def count(self, grams: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language has, without the expected false hits."""
        first, *others = _places(grams, len(self.rows))
        masks = self.rows[first]
        for places in others:
            masks &= self.rows[places]
        hits = np.array([_bit(masks, k).sum() for k in range(len(self.languages))])
        return np.maximum(0, (hits - len(grams) * self.chance) / (1 - self.chance))

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language of a text and the share of its n-grams that speak for it."""
        grams = character_ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        counts = self.count(grams)
        best = int(counts.argmax())
        return self.languages[best], float(min(1.0, counts[best] / len(grams)))


def _places(grams: np.ndarray, size: int) -> list[np.ndarray]:
    hashed = mix(grams)
    return [((hashed >> np.uint64(21 * k)) % np.uint64(size)).astype(np.int64) for k in range(_HASHES)]


def _bit(rows: np.ndarray, language: int) -> np.ndarray:
    return (rows[:, language // 64] >> np.uint64(language % 64)) & np.uint64(1)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of each language, a bounded number of them at a time."""

    def counted(language: str) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(waiting.pop(language)), return_counts=True)
        return pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(values), pa.string()), "gram": values.view(np.int64), "n": counts})

    waiting: dict[str, list[np.ndarray]] = {}
    held = 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)), strict=True):
            grams = character_ngrams(text)
            waiting.setdefault(language, []).append(grams)
            held += len(grams)
            if held > _TOGETHER:
                yield from map(counted, list(waiting))
                held = 0
    yield from map(counted, list(waiting))


def learn(texts: DataFrame, min_share: float = 1e-5, rival: float = 0.5) -> SlicedFilter:
    """Learn the n-grams of each ``lang`` from all rows of ``texts`` (``lang``, ``text``); rows without either teach nothing.

    An n-gram counts for a language if its share there is at least ``rival``
    times its largest share in any language.
    """
    counts = (
        texts.where("lang IS NOT NULL AND text IS NOT NULL")
        .select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .mapInArrow(_gram_counts, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= min_share)
    found = common.toPandas()
    found = found[found.share >= rival * found.groupby("gram").share.transform("max")]
    languages = sorted(found.lang.unique())
    owners = np.searchsorted(np.array(languages, object), found.lang.to_numpy(object)) if languages else np.empty(0, np.int64)
    return SlicedFilter.build(languages, found.gram.to_numpy(np.int64).view(np.uint64), owners.astype(np.int64))


def identify(documents: DataFrame, languages: SlicedFilter) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) from the whole ``text`` alone.

    NULL texts and texts without a letter are ``und`` with score 0, as are all
    texts if no language was learnt. Equal counts give the language that comes
    first by name. Columns of these two names are replaced.
    """
    others = documents.drop("lang_pred", "score")
    at = [c.lower() for c in others.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [languages.predict(text) for text in byte_texts(batch.column(at))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return others.mapInArrow(run, StructType([*others.schema]).add("lang_pred", "string").add("score", "double"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of them, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
