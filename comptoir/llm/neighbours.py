"""Nearest vectors by cosine, found with a tree of k-means clusters.

The tree is fitted on a bounded sample and every vector is then filed under its
leaf. A query visits leaves best bin first: a priority queue holds the branches
seen so far, and the nearest is opened next. How many leaves to visit is
calibrated: sample queries are compared with all vectors, and the visits are
widened until the wanted recall is reached.

Equal vectors are filed once, with the few smallest ids that a result can need,
and large leaves are split into blocks, so neither very common vectors nor
crowded leaves end up in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.sources.warehouse import stored

# Vectors that the tree is fitted on, and queries that calibrate the number of visits.
FIT_SAMPLE = 20_000
CALIBRATION_QUERIES = 100
BRANCHES = 8
_LEAF_OF_SAMPLE = 100
# Vectors that are compared with one group of queries at a time.
_BLOCK = 20_000
_QUERIES_TOGETHER = 500
# Neighbouring leaves that are kept together, so that a query is sent to them once.
_BRANCH = 16


@dataclass
class Node:
    """A cluster: its centre, and its branches or its leaf number."""

    centre: np.ndarray
    leaf: int = -1
    branches: list[Node] = field(default_factory=list)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_tree(vectors: np.ndarray, seed: int = 1) -> tuple[Node, int]:
    """Cluster unit vectors again and again until clusters are small; returns the root and the number of leaves."""
    random = np.random.default_rng(seed)
    leaves = 0

    def grow(own: np.ndarray, centre: np.ndarray) -> Node:
        nonlocal leaves
        node = Node(centre)
        if len(own) > _LEAF_OF_SAMPLE:
            centres = own[random.choice(len(own), BRANCHES, replace=False)]
            for _ in range(10):
                nearest = (own @ centres.T).argmax(axis=1)
                sums = np.array([own[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
                centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
            nearest = (own @ centres.T).argmax(axis=1)
            parts = [(own[nearest == k], centres[k]) for k in range(BRANCHES) if (nearest == k).any()]
            if len(parts) > 1:
                node.branches = [grow(*part) for part in parts]
                return node
        node.leaf = leaves
        leaves += 1
        return node

    width = vectors.shape[1] if len(vectors) else 1
    return grow(vectors, np.zeros(width)), leaves


def file_under(root: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each unit vector: the nearest branch at every level."""
    leaves = np.empty(len(vectors), np.int64)
    waiting = [(root, np.arange(len(vectors)))]
    while waiting:
        node, own = waiting.pop()
        if not node.branches:
            leaves[own] = node.leaf
            continue
        nearest = (vectors[own] @ np.array([x.centre for x in node.branches]).T).argmax(axis=1)
        waiting += [(branch, own[nearest == k]) for k, branch in enumerate(node.branches)]
    return leaves


def best_bins(root: Node, query: np.ndarray, visits: int) -> list[int]:
    """The first ``visits`` leaves for a unit query, always opening the branch nearest to it next."""
    queue, found, pushed = [(0.0, 0, root)], [], 1
    while queue and len(found) < visits:
        _, _, node = heapq.heappop(queue)
        if not node.branches:
            found.append(node.leaf)
        for branch in node.branches:
            heapq.heappush(queue, (-float(branch.centre @ query), pushed, branch))
            pushed += 1
    return found


def exact_nearest(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, visited: np.ndarray | None = None
) -> pd.DataFrame:
    """The ``k`` nearest vectors of each query but itself, by cosine of the given vectors in double precision.

    ``visited`` has a row for each query, true for the vectors to compare it with; all if not given.
    """
    rough = _unit(queries) @ _unit(vectors).T
    rough[query_ids[:, None] == ids] = -np.inf
    if visited is not None:
        rough[~visited] = -np.inf
    least = np.partition(rough, -k)[:, -k, None] if len(ids) > k else -np.inf
    query, near = np.nonzero((rough >= least - 1e-9) & np.isfinite(rough))
    lengths, own = np.sqrt((vectors * vectors).sum(axis=1)), np.sqrt((queries * queries).sum(axis=1))
    scores = (vectors[near] * queries[query]).sum(axis=1) / (lengths[near] * own[query])
    order = np.lexsort((ids[near], -scores, query))
    query, near, scores = query[order], near[order], scores[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pd.DataFrame({"query_id": query_ids[query[best]], "vec_id": ids[near[best]], "score": scores[best]})


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy()).astype(np.float64)
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


_FOUND = "query_id long, vec_id long, score double"


def _visits_for(recall: float, root: Node, leaves: int, sample: list, vectors: DataFrame, k: int) -> int:
    """The fewest leaves to visit so that the sample queries find ``recall`` of their true neighbours."""
    if not sample:
        return leaves
    ids, queries = np.array([x.vec_id for x in sample]), np.array([x.vector for x in sample], np.float64)

    def all_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pandas(exact_nearest(queries, ids, _matrix(batch.column(1)), np.asarray(batch.column(0)), k), preserve_index=False)

    truth = _ranked(vectors.select("vec_id", "vector").mapInArrow(all_pairs, _FOUND), k)
    truth = truth.join(vectors.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
    places = {x: {leaf: n for n, leaf in enumerate(best_bins(root, q, leaves), 1)} for x, q in zip(ids.tolist(), _unit(queries), strict=True)}
    needed = np.sort([places[x.query_id][x.leaf] for x in truth])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else leaves


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``(query_id, rank, vec_id, score)``.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` picks the
    queries by ``vec_id``. Equal scores are ranked by the smaller ``vec_id``. Rows
    without an id, and vectors that are NULL, zero, of another length than most or
    hold NULL or non-finite numbers, take no part. Rows repeated with the same id
    count once. Other columns are ignored.
    """
    kind = embeddings.schema["embedding"].dataType.simpleString()
    kind = kind if kind == "array<float>" else "array<double>"
    vector = F.col("embedding").cast(kind)
    usable = (
        embeddings.where("vec_id IS NOT NULL AND size(embedding) > 0")
        .select(F.col("vec_id").cast("long"), vector.alias("vector"))
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    )
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("vector") == (lengths[0] if lengths else 0)).dropDuplicates(["vec_id"])
    queries = stored(usable.where(is_query), "queries")

    # A result can hold at most k copies of a vector besides the query itself.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    needed = usable.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    sample = needed.orderBy(F.xxhash64("vec_id")).limit(FIT_SAMPLE).select("vector").collect()
    fitted = np.array([x.vector for x in sample], np.float64).reshape(len(sample), lengths[0] if lengths else 0)
    root, leaves = fit_tree(_unit(fitted) if len(sample) else fitted)

    def leaf_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                filed = pa.array(file_under(root, _unit(_matrix(batch.column(1)))))
                yield pa.RecordBatch.from_arrays([*batch.columns, filed], names=["vec_id", "vector", "leaf"])

    filed = stored(needed.select("vec_id", "vector").mapInArrow(leaf_of, f"vec_id long, vector {kind}, leaf long"), "leaves")
    calibration = queries.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES).collect()
    visits = _visits_for(recall, root, leaves, calibration, filed, k)

    def bins_of(query: np.ndarray) -> list[dict]:
        leaves = sorted(best_bins(root, query, visits))
        return [{"branch": branch, "leaves": list(own)} for branch, own in groupby(leaves, lambda leaf: leaf // _BRANCH)]

    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct({"branch": pa.int64(), "leaves": pa.list_(pa.int64())}))
        for batch in batches:
            if batch.num_rows:
                bins = [bins_of(q) for q in _unit(_matrix(batch.column(1)))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bins, kinds)], names=["vec_id", "vector", "bins"])

    def compare(asked: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or near.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, ids, leaf = _matrix(near.vector), near.vec_id.to_numpy(), near.leaf.to_numpy() % _BRANCH
        found = []
        for start in range(0, len(asked), _QUERIES_TOGETHER):
            part = asked[start : start + _QUERIES_TOGETHER]
            opened = np.zeros((len(part), _BRANCH), bool)
            opened[np.repeat(np.arange(len(part)), part.leaves.map(len)), np.concatenate(part.leaves.to_numpy()) % _BRANCH] = True
            found.append(exact_nearest(_matrix(part.vector), part.vec_id.to_numpy(), vectors, ids, k, opened[:, leaf]))
        return pd.concat(found)

    filed = filed.withColumn("branch", F.floor(F.col("leaf") / _BRANCH))
    blocks = filed.groupBy("branch").agg(F.ceil(F.count("*") / _BLOCK).cast("long").alias("blocks"))
    placed = filed.join(blocks, "branch").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    asked = (
        queries.select("vec_id", "vector")
        .mapInArrow(visited, f"vec_id long, vector {kind}, bins array<struct<branch: long, leaves: array<long>>>")
        .select("vec_id", "vector", F.inline("bins"))
        .join(blocks, "branch")
        .select("vec_id", "vector", "leaves", "branch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    )
    found = asked.groupBy("branch", "block").cogroup(placed.groupBy("branch", "block")).applyInPandas(compare, _FOUND)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
