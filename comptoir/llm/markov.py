"""Text likelihood under a hidden Markov model over word classes, trained on a whole corpus.

The most common words are classes of their own, all others share classes by
their hash. Latent states emit classes, and a class emits its words by their
counts plus one, with one more share for all unseen words. Each round of
Baum-Welch adds up the expected transitions and emissions of all partitions.
Scores come from the scaled forward recursion over the whole text, so they are
exact likelihoods; a plain word model over the same counts comes with them.

Counts of common words are sent to all tasks; their number is bounded by their
share of the corpus. Occurrences of rarer words meet their counts in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.blocks import bucket_count, deal, gathered
from comptoir.llm.hashing import byte_texts, lower_ascii, signed, word_hashes
from comptoir.sources.warehouse import stored

# Words with at least this share of all are classes of their own: 1000 at most.
OWN_CLASS_SHARE = 1e-3
SHARED_CLASSES = 256
# Words with at least this share have their counts sent to all tasks: 5 million at most.
COMMON_SHARE = 2e-7
STRETCH = 64
_END = np.array([0x5851F42D4C957F2D], np.uint64)
_TOGETHER = 16_384
# Texts whose sums over rare words are gathered in one group.
_TEXTS_TOGETHER = 10_000


def text_tokens(text: bytes | None) -> np.ndarray:
    """The hashed lower-case words of a text, then the end token."""
    return np.concatenate([word_hashes(lower_ascii(text or b"")), _END])


@dataclass(frozen=True)
class Counts:
    """What scoring needs to know of the training words; ``tokens`` are the common ones, sorted."""

    tokens: np.ndarray
    counts: np.ndarray
    own_class: np.ndarray

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        """The class number of each token."""
        classes = len(self.own_class) + (tokens % np.uint64(SHARED_CLASSES)).astype(np.int64)
        if len(self.own_class):
            at = np.minimum(np.searchsorted(self.own_class, tokens), len(self.own_class) - 1)
            classes = np.where(self.own_class[at] == tokens, at, classes)
        return classes

    def common(self, tokens: np.ndarray) -> np.ndarray:
        """The training count of each token, 0 for those that aren't common."""
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[at] == tokens, self.counts[at], 0)


@dataclass(frozen=True)
class Model:
    """Probabilities of the states before the first word, of moves and of emitted classes; rows are states."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


# ----------------------------------------------------------------- word counts


def _count_blocks(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, counts = np.unique(np.concatenate([text_tokens(x) for x in byte_texts(batch.column(0))]), return_counts=True)
            yield deal(tokens % np.uint64(buckets), buckets, token=signed(tokens), count=counts)

    return run


def _add_counts(table: pa.Table) -> pa.Table:
    tokens, at = np.unique(gathered(table, "token").astype(np.int64).view(np.uint64), return_inverse=True)
    counts = np.bincount(at, gathered(table, "count"), len(tokens)).astype(np.int64)
    bucket = table["bucket"][0].as_py()
    return pa.table(
        {
            "bucket": pa.array([bucket], pa.int32()),
            "total": pa.array([int(counts.sum())], pa.int64()),
            "token": pa.array([signed(tokens)], pa.list_(pa.int64())),
            "count": pa.array([counts], pa.list_(pa.int64())),
        }
    )


def _at_least(minimum: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, counts = (np.asarray(batch.column(c).flatten()) for c in ("token", "count"))
            kept = counts >= minimum
            yield pa.RecordBatch.from_pydict({"token": [tokens[kept].tobytes()], "count": [counts[kept].tobytes()]})

    return run


def _class_sizes(known: Counts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(known.own_class) + SHARED_CLASSES
        sizes = np.zeros((2, n))
        for batch in batches:
            classes = known.classes(np.asarray(batch.column("token").flatten()).view(np.uint64))
            sizes += np.stack([np.bincount(classes, np.asarray(batch.column("count").flatten()), n), np.bincount(classes, minlength=n)])
        yield _number_rows(sizes)

    return run


def _number_rows(values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"place": np.arange(values.size), "value": values.ravel().astype(float)})


def _added_up(rows: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum (place, value) rows of all partitions into one array of the model's size."""
    total = np.zeros(int(np.prod(shape)))
    for place, value in rows.groupBy("place").agg(F.sum("value")).collect():
        total[place] = value
    return total.reshape(shape)


# ----------------------------------------------------------------- the hidden states


def stretches(sequences: list[np.ndarray], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of classes cut into rows of ``STRETCH`` places, padded at the end, and the sequence of each row."""
    rows = [-(-len(x) // STRETCH) for x in sequences]
    out = np.full((sum(rows), STRETCH), padding)
    at = 0
    for sequence, n in zip(sequences, rows, strict=True):
        out[at : at + n].reshape(-1)[: len(sequence)] = sequence
        at += n
    return out, np.repeat(np.arange(len(sequences)), rows)


def expected_counts(model: Model, rows: np.ndarray) -> np.ndarray:
    """Expected starts, moves and emissions of the states over stretches of classes, as one array."""
    states, classes = model.emits.shape
    seen = np.vstack([model.emits.T, np.ones(states)])  # padding fits every state
    forward, scale = np.empty((STRETCH + 1, len(rows), states)), np.empty((STRETCH + 1, len(rows), 1))
    forward[0] = model.start
    for t in range(1, STRETCH + 1):
        state = (forward[t - 1] @ model.moves) * seen[rows[:, t - 1]]
        scale[t] = state.sum(axis=1, keepdims=True)
        forward[t] = state / scale[t]
    moves, emits = np.zeros((states, states)), np.zeros((classes + 1, states))
    later = np.ones((len(rows), states))
    for t in range(STRETCH, 0, -1):
        share = forward[t] * later
        for s in range(states):
            emits[:, s] += np.bincount(rows[:, t - 1], share[:, s], classes + 1)
        ahead = seen[rows[:, t - 1]] * later / scale[t]
        moves += forward[t - 1].T @ (ahead * (rows[:, t - 1] < classes)[:, None]) * model.moves
        later = ahead @ model.moves.T
    return np.concatenate([(forward[0] * later).sum(axis=0), moves.ravel(), emits[:classes].T.ravel()])


def log10_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """The exact log10 probability of each sequence of classes.

    The forward recursion runs over all stretches at once, from each possible
    state; the results are then chained along each sequence.
    """
    states, classes = model.emits.shape
    seen = np.vstack([model.emits.T, np.ones(states)])
    rows, owner = stretches(sequences, classes)
    moved, scale = np.empty((len(rows), states, states)), np.zeros(len(rows))
    for k in range(0, len(rows), _TOGETHER):
        part = rows[k : k + _TOGETHER]
        state = np.broadcast_to(np.eye(states), (len(part), states, states))
        for t in range(STRETCH):
            state = (state.reshape(-1, states) @ model.moves).reshape(state.shape) * seen[part[:, t]][:, None, :]
            if t % 8 == 7:
                largest = state.max(axis=(1, 2))
                state = state / largest[:, None, None]
                scale[k : k + _TOGETHER] += np.log10(largest)
        moved[k : k + _TOGETHER] = state
    first = np.searchsorted(owner, np.arange(len(sequences)))
    counts = np.diff(np.append(first, len(rows)))
    state = np.tile(model.start, (len(sequences), 1))
    scores = np.zeros(len(sequences))
    for step in range(counts.max(initial=0)):
        live = np.flatnonzero(counts > step)
        at = first[live] + step
        ahead = np.einsum("is,ist->it", state[live], moved[at])
        total = ahead.sum(axis=1)
        state[live] = ahead / total[:, None]
        scores[live] += np.log10(total) + scale[at]
    return scores


def _class_rows(known: Counts):
    """Training texts as stretches of class numbers."""
    padding = len(known.own_class) + SHARED_CLASSES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = stretches([known.classes(text_tokens(x)) for x in byte_texts(batch.column(0))], padding)
            offsets = pa.array(np.arange(0, rows.size + 1, STRETCH, dtype=np.int32))
            values = pa.array(rows.ravel().astype(np.int16))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, values)], names=["classes"])

    return run


def _baum_welch(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(model.start.size + model.moves.size + model.emits.size)
        for batch in batches:
            rows = np.asarray(batch.column(0).flatten()).reshape(-1, STRETCH).astype(np.int64)
            for k in range(0, len(rows), _TOGETHER):
                total += expected_counts(model, rows[k : k + _TOGETHER])
        yield _number_rows(total)

    return run


def _train(rows: DataFrame, class_totals: np.ndarray, states: int, rounds: int) -> Model:
    """Start from the classes' shares, varied at random for each state, and improve them round by round."""
    random = np.random.default_rng(7)
    share = (class_totals + 1) / (class_totals + 1).sum()
    emits = share * random.uniform(0.5, 1.5, (states, len(share)))
    moves = np.full((states, states), 1.0) + 4 * np.eye(states)
    model = Model(np.full(states, 1 / states), moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True))
    for _ in range(rounds):
        counts = _added_up(rows.mapInArrow(_baum_welch(model), "place long, value double"), (states * (1 + states + len(share)),))
        start, moves, emits = np.split(counts, [states, states + states * states])
        start, moves = start + 1, moves.reshape(states, states) + 1
        emits = emits.reshape(states, -1) + share
        model = Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(1, keepdims=True))
    return model


# ----------------------------------------------------------------- scores


def _rare_blocks(known: Counts, buckets: int):
    """The tokens of each distinct text whose counts aren't sent to all tasks, and how often it has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = {}
            for key, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)), strict=True):
                if key not in held:
                    tokens = text_tokens(text)
                    held[key] = np.unique(tokens[known.common(tokens) == 0], return_counts=True)
            tokens = np.concatenate([*(x for x, _ in held.values()), np.empty(0, np.uint64)])
            times = np.concatenate([*(x for _, x in held.values()), np.empty(0, np.int64)])
            keys = np.repeat(np.array(list(held), np.int64), [len(x) for x, _ in held.values()])
            yield deal(tokens % np.uint64(buckets), buckets, token=signed(tokens), key=keys, times=times.astype(np.int32))

    return run


def _look_up(parts: int):
    """Give the rare tokens of one bucket their counts, and add up the logarithms by text, in ``parts`` blocks of texts."""

    def run(rare: pa.Table, counted: pa.Table) -> pa.Table:
        tokens, keys, times = (gathered(rare, c).astype(np.int64) for c in ("token", "key", "times"))
        order = np.lexsort((tokens, keys))
        tokens, keys, times = tokens[order], keys[order], times[order]
        # Copies of a text that other tasks read bring the same tokens again.
        new = np.append(True, (tokens[1:] != tokens[:-1]) | (keys[1:] != keys[:-1]))[: len(tokens)]
        tokens, keys, times = tokens[new].view(np.uint64), keys[new], times[new]
        known, counts = gathered(counted, "token").astype(np.int64).view(np.uint64), gathered(counted, "count")
        found = np.zeros(len(tokens))
        if len(known):
            at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
            found = np.where(known[at] == tokens, counts[at], 0)
        return _by_key(keys, times * (found > 0), times * np.log10(found + 1.0), parts)

    return run


def _by_key(keys: np.ndarray, known: np.ndarray, logs: np.ndarray, parts: int) -> pa.Table:
    texts, at = np.unique(keys, return_inverse=True)
    known, logs = (np.bincount(at, x, len(texts)).astype(float) for x in (known, logs))
    part = texts.view(np.uint64) % np.uint64(parts)
    return pa.Table.from_batches([deal(part, parts, key=texts, known=known, logs=logs)])


def _sum_by_key(table: pa.Table) -> pa.Table:
    texts, at = np.unique(gathered(table, "key").astype(np.int64), return_inverse=True)
    known, logs = (np.bincount(at, gathered(table, c), len(texts)) for c in ("known", "logs"))
    return pa.table({"key": texts, "rare_known": known.astype(np.int64), "rare_logs": logs.astype(float)})


def _score(known: Counts, model: Model, class_logs: np.ndarray):
    """Per text its tokens, the known common ones, the sum of their logarithms, and the share of the classes in the score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences, lengths, common, logs, within = [], [], [], [], []
            for text in byte_texts(batch.column(2)):
                tokens = text_tokens(text)
                counts, classes = known.common(tokens), known.classes(tokens)
                sequences.append(classes)
                lengths.append(len(tokens))
                common.append(int((counts > 0).sum()))
                logs.append(float(np.log10(counts + 1.0).sum()))
                within.append(float(class_logs[classes].sum()))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "key": batch.column(1),
                    "held_out": batch.column(3),
                    "n_tokens": pa.array(lengths, pa.int64()),
                    "common_known": pa.array(common, pa.int64()),
                    "common_logs": pa.array(logs, pa.float64()),
                    "class_score": pa.array(log10_likelihoods(model, sequences) - np.array(within), pa.float64()),
                }
            )

    return run


def score_texts(documents: DataFrame, held_out: Column, states: int = 4, rounds: int = 4) -> DataFrame:
    """Log10 probability of every text, learnt from the rows for which ``held_out`` isn't true.

    Returns for each row of ``documents`` (``doc_id``, ``text``): ``doc_id``,
    ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those among the
    training tokens), ``train_tokens``, ``base_score`` (each token by its count
    plus one) and ``score`` (the hidden Markov model). NULL counts as an empty
    text, which is its end token alone. Without training rows all words are
    unseen. Other columns are ignored.
    """
    buckets = bucket_count(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("key"),
        F.col("text").cast("string"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    training = texts.where(~F.col("held_out")).select("text")

    counted = stored(
        training.mapInArrow(_count_blocks(buckets), "bucket int, token array<long>, count array<long>")
        .groupBy("bucket")
        .applyInArrow(_add_counts, "bucket int, total long, token array<long>, count array<long>"),
        "token-counts",
    )
    total, distinct = counted.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum(F.size("token")), F.lit(0))).first()
    common = counted.mapInArrow(_at_least(max(1, total * COMMON_SHARE)), "token binary, count binary").collect()
    tokens = np.frombuffer(b"".join(bytes(x.token) for x in common), np.uint64)
    counts = np.frombuffer(b"".join(bytes(x["count"]) for x in common), np.int64)
    order = np.argsort(tokens)
    tokens, counts = tokens[order], counts[order]
    known = Counts(tokens, counts, tokens[counts >= max(1, total * OWN_CLASS_SHARE)])

    n_classes = len(known.own_class) + SHARED_CLASSES
    class_totals, class_words = _added_up(counted.mapInArrow(_class_sizes(known), "place long, value double"), (2, n_classes))
    rows = stored(training.mapInArrow(_class_rows(known), "classes array<short>"), "class-sequences")
    model = _train(rows, class_totals, states, rounds)

    parts = max(1, texts.count() // _TEXTS_TOGETHER)
    rare = (
        texts.select("key", "text")
        .mapInArrow(_rare_blocks(known, buckets), "bucket int, token array<long>, key array<long>, times array<int>")
        .groupBy("bucket")
        .cogroup(counted.groupBy("bucket"))
        .applyInArrow(_look_up(parts), "bucket int, key array<long>, known array<double>, logs array<double>")
        .groupBy("bucket")
        .applyInArrow(_sum_by_key, "key long, rare_known long, rare_logs double")
    )
    scored = texts.select("doc_id", "key", "text", "held_out").mapInArrow(
        _score(known, model, np.log10(class_totals + class_words + 1)),
        "doc_id long, key long, held_out boolean, n_tokens long, common_known long, common_logs double, class_score double",
    )
    logs = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(stored(rare, "rare-tokens"), "key", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.lit(float(np.log10(total + distinct + 1)))).alias("base_score"),
        (logs + F.col("class_score")).alias("score"),
    )
