"""Find benchmark items inside documents with fingerprints of item-sized windows.

A SimHash fingerprint of a window differs from an item's in few bits if they
share most words. Fingerprints are cut into one block more than the bits that
may differ, so that at least one block is equal: an index by block returns every
item within the radius. An exact comparison of the shingles, weighted by how
often each occurs, then decides. A window can only pass if it has a shingle of
an item, so only windows that reach such a shingle are fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.hashing import byte_texts, lower_ascii, mix, shingle_hashes, word_hashes
from comptoir.sources.warehouse import stored

# Items that one pass over the documents looks for; more items take more passes.
ITEMS_PER_PASS = 20_000
_BITS = 64
_PIECE = 4096
_SHIFTS = np.arange(_BITS, dtype=np.uint64)


def _votes(words: np.ndarray) -> np.ndarray:
    """For each word and each bit of the fingerprint whether it votes for the bit (1) or against it (-1)."""
    return ((mix(words)[:, None] >> _SHIFTS) & np.uint64(1)).astype(np.int32) * 2 - 1


def fingerprints(words: np.ndarray, size: int, starts: np.ndarray) -> np.ndarray:
    """The fingerprint of the ``size`` words from each start."""
    sums = np.zeros((len(words) + 1, _BITS), np.int32)
    np.cumsum(_votes(words), axis=0, out=sums[1:])
    chosen = (sums[starts + size] - sums[starts] > 0).astype(np.uint64)
    return (chosen << _SHIFTS).sum(axis=1, dtype=np.uint64)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Occurrences of shingles in common, as a share of those in either."""
    values = np.concatenate([a, b])
    _, at = np.unique(values, return_inverse=True)
    x, y = np.bincount(at[: len(a)], minlength=len(values)), np.bincount(at[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


@dataclass(frozen=True)
class Items:
    """Benchmark items with their shingles, and an index of their fingerprints by block for each length."""

    ids: np.ndarray
    shingles: list[np.ndarray]
    sizes: np.ndarray
    prints: np.ndarray
    known: np.ndarray  # all shingles, sorted, each with the item that has it
    owner: np.ndarray
    words: int
    radius: int

    @classmethod
    def build(cls, rows: list[tuple[int, bytes]], words: int, radius: int) -> Items:
        texts = [word_hashes(lower_ascii(text)) for _, text in rows]
        kept = [k for k, x in enumerate(texts) if len(x)]
        texts = [texts[k] for k in kept]
        shingles = [shingle_hashes(x, words) for x in texts]
        prints = [fingerprints(x, len(x), np.zeros(1, np.int64)) for x in texts]
        known = np.concatenate([*shingles, np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in shingles])
        order = np.argsort(known, kind="stable")
        ids = np.array([rows[k][0] for k in kept], np.int64)
        sizes = np.array([len(x) for x in texts], np.int64)
        return cls(ids, shingles, sizes, np.concatenate([*prints, np.empty(0, np.uint64)]), known[order], owner[order], words, radius)

    def blocks(self, prints: np.ndarray) -> np.ndarray:
        """The ``radius + 1`` blocks of each fingerprint."""
        edges = np.linspace(0, _BITS, self.radius + 2).astype(np.uint64)
        masks = (np.uint64(1) << (edges[1:] - edges[:-1])) - np.uint64(1)
        return (prints[:, None] >> edges[:-1]) & masks

    def index(self) -> dict[int, tuple[np.ndarray, list[dict[int, np.ndarray]]]]:
        """For each item length its items, and for each block the items by the block's value."""
        by_size = {}
        for size in np.unique(self.sizes).tolist():
            items = np.flatnonzero(self.sizes == size)
            tables = []
            for column in self.blocks(self.prints[items]).T:
                values, at = np.unique(column, return_inverse=True)
                tables.append({int(v): items[at == k] for k, v in enumerate(values)})
            by_size[size] = (items, tables)
        return by_size

    def find(self, text: bytes, index: dict, percent: int) -> list[tuple[int, float, int, int]]:
        """``(item_id, similarity, start, words)`` of the best window for each item that the text contains."""
        words = word_hashes(lower_ascii(text))
        best: dict[int, tuple[float, int]] = {}
        for length in {self.words, *self.sizes[self.sizes < self.words].tolist()}:
            own = shingle_hashes(words, length) if len(words) >= length else words[:0]
            low, high = np.searchsorted(self.known, own, "left"), np.searchsorted(self.known, own, "right")
            hits = np.flatnonzero(high > low)
            if not len(hits):
                continue
            sizes = {int(s) for k in hits for s in self.sizes[self.owner[low[k] : high[k]]]}
            for size in sizes:
                if size > len(words) or (size < self.words) != (length < self.words):
                    continue
                reach = np.zeros(len(words) + 1, np.int64)
                np.add.at(reach, np.maximum(0, hits - (size - length)), 1)
                np.add.at(reach, hits + 1, -1)
                starts = np.flatnonzero(np.cumsum(reach)[: len(words) - size + 1] > 0)
                for item, start in self._within_radius(words, size, starts, index[size]):
                    window = own[start : start + size - length + 1]
                    similarity = weighted_similarity(window, self.shingles[item])
                    if 100 * similarity >= percent - 1e-9 and (similarity, -start) > best.get(item, (0.0, 0)):
                        best[item] = (similarity, -start)
        return [(int(self.ids[k]), s, -start, int(self.sizes[k])) for k, (s, start) in sorted(best.items())]

    def _within_radius(self, words, size, starts, index) -> Iterator[tuple[int, int]]:
        """All pairs of an item and a window whose fingerprints differ in at most ``radius`` bits."""
        _, tables = index
        # Windows are fingerprinted piece by piece, so a very long text needs little memory.
        for part in [] if not len(starts) else np.split(starts, np.flatnonzero(np.diff(starts // _PIECE)) + 1):
            prints = fingerprints(words[part[0] : part[-1] + size], size, part - part[0])
            for start, print_, blocks in zip(part.tolist(), prints, self.blocks(prints).tolist(), strict=True):
                found = [table[block] for table, block in zip(tables, blocks, strict=True) if block in table]
                if found:
                    items = np.unique(np.concatenate(found))
                    near = np.bitwise_count(self.prints[items] ^ print_) <= self.radius
                    yield from ((item, start) for item in items[near].tolist())


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80, radius: int = 14
) -> DataFrame:
    """``(doc_id, item_id, similarity, start_word, n_words)`` for each item that a document contains.

    A document contains an item if a window of as many words has at least
    ``percent`` similarity by ``words``-word shingles; the most similar window is
    given, the first of equal ones. Items shorter than that count as one shingle.
    NULL and blank texts contain nothing and are contained nowhere. Repeated
    rows give repeated results. Other columns are ignored.
    """
    spark = documents.sparkSession
    items = stored(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL").distinct(), "items")
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    schema = "doc_id long, item_id long, similarity double, start_word long, n_words long"
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    found = spark.createDataFrame([], schema)
    for k in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        wanted = Items.build([(x.item_id, x.text.encode()) for x in chosen if x.item_id is not None], words, radius)
        found = found.unionByName(texts.mapInArrow(_search(wanted, percent), schema))
    return found


def _search(items: Items, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = items.index()
        names = ["doc_id", "item_id", "similarity", "start_word", "n_words"]
        for batch in batches:
            rows = [
                (doc_id, *match)
                for doc_id, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)), strict=True)
                for match in items.find(text, index, percent)
            ]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(columns, types, strict=True)], names=names)

    return run
