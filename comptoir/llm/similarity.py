"""Documents whose sets of word shingles are alike, found with prefixes of token combinations.

Each text is the set of its hashed shingles (the tokens). All sets list their
tokens in one order, rare tokens first. Two sets that share enough tokens must
then share one near their start, so only a prefix of each set is indexed:

* A rare token is indexed alone.
* Frequent tokens are dealt to classes, and pairs of tokens of the same class
  are indexed. A class whose tokens are all but one lost to differences gives
  no common pair, so the prefix grows until the classes it covers outnumber
  the differences that the threshold allows.

Sets that share an index entry are compared exactly. Exact copies count as one
set. To connect a large group of near copies without comparing all its pairs,
every set is first compared with one set of each entry, and with others drawn
anew while many pairs are in different components; then all pairs that share an
entry and are still in different components are compared. What remains apart has
no link, so the components are exact. Each entry also says how large a similar set
can be, given the tokens that come before it in the set, so that texts which have
much in common but too little to be linked form no pairs.

Most sets that share an entry share little else. Each set therefore has a
profile, its number of tokens in each of 512 hash classes. The smaller count of
each class bounds what two sets can have in common, and only pairs within reach
of the threshold have their texts read for the exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.blocks import bucket_count, deal, gathered
from comptoir.llm.hashing import byte_texts, lower_ascii, mix, shingle_hashes, signed, word_hashes
from comptoir.operators.components import component_labels
from comptoir.operators.lookups import with_keys
from comptoir.sources.warehouse import stored

# Token counts are kept for this many hash ranges, in segments. Only the order
# of tokens depends on them, never the result; each range costs one broadcast bit.
_RANGE_BITS = 24
_SEGMENT_BITS = 16
_PROFILE = 512
# Index entries that a task gathers before it deals them to buckets.
_FLUSH = 2_000_000
# Sets whose sizes differ by about 3 % are in one band (the logarithm of the ratio).
_BAND = 0.03
# How often sets are compared with one drawn from each entry, while many pairs are still apart.
_HUB_ROUNDS = 2


def token_set(text: bytes | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes."""
    tokens = np.sort(shingle_hashes(word_hashes(lower_ascii(text or b"")), words))
    return tokens[np.append(True, tokens[1:] != tokens[:-1])] if len(tokens) else tokens


def set_identity(tokens: np.ndarray) -> int:
    """One signed 64-bit number that equal sets share."""
    return int(signed(mix(np.array([np.add.reduce(mix(tokens ^ np.uint64(len(tokens))))], np.uint64)))[0])


def allowed_losses(size: int, percent: int) -> int:
    """The most tokens of a set that a set similar to it may lack."""
    return size - -(-size * percent // 100)


def index_entries(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes to index a set by, so that similar, unequal sets share one, and how large a similar set can be there.

    ``tokens`` is sorted; ``frequent`` says which of them are. If an entry is the
    first that two sets share, they can't have the tokens before it in common. What
    is left bounds the size of the other set.
    """
    size = len(tokens)
    if size * 100 // percent == size:
        return tokens[:0], np.empty(0, np.int64)  # no larger or smaller set can be similar
    losses = allowed_losses(size, percent)
    rare, common = tokens[~frequent], tokens[frequent]
    left = size - np.arange(min(len(rare), losses + 1))
    if len(rare) > losses:
        return rare[: losses + 1], left * (100 + percent) // percent - size
    needed = losses + 1 - len(rare)
    # Similar sets must use the same classes. Their sizes differ by at most one
    # band, so each set is indexed for its own band and the next.
    ratio = 100 / percent * 1.001
    band = int(np.log(len(tokens)) / np.log(ratio))
    entries = [rare]
    for k in (band, band + 1):
        classes = common % np.uint64(max(1, int(ratio**k * (percent / 100) / 4)))
        first = np.zeros(len(common), bool)
        first[np.unique(classes, return_index=True)[1]] = True
        end = int(np.searchsorted(np.cumsum(~first), needed)) + 1
        order = np.argsort(classes[:end], kind="stable")
        token, held = common[:end][order], classes[:end][order]
        step = 1
        while (same := held[step:] == held[:-step]).any():
            entries.append(mix(mix(token[:-step][same] + np.uint64(k)) + token[step:][same]))
            step += 1
    found = np.concatenate(entries)
    left = np.append(left, np.full(len(found) - len(rare), size - len(rare)))
    return found, left * (100 + percent) // percent - size


_MEASURED = "doc_id long, n_shingles long, set_id long, profile array<byte>, segment int, counts binary"


def _measure(words: int):
    """Per document its set size and identity; then, per task, its token counts by hash range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _RANGE_BITS, np.uint8)
        for batch in batches:
            sizes, identities, profiles = [], [], []
            for text in byte_texts(batch.column(1)):
                tokens = token_set(text, words)
                ranges = (tokens >> np.uint64(64 - _RANGE_BITS)).astype(np.int64)
                counts[ranges] += counts[ranges] < 255
                sizes.append(len(tokens))
                identities.append(set_identity(tokens) if len(tokens) else None)
                held = np.bincount((tokens % np.uint64(_PROFILE)).astype(np.int64), minlength=_PROFILE)
                profiles.append(np.minimum(held, np.iinfo(np.int8).max).astype(np.int8))
            yield _measured_rows(batch.column(0), sizes, identities, profiles)
        for segment, part in enumerate(counts.reshape(-1, 1 << _SEGMENT_BITS)):
            if part.any():
                yield _measured_rows([None], [None], [None], [None], [segment], [part.tobytes()])

    return run


def _measured_rows(ids, sizes, identities, profiles, segments=None, counts=None) -> pa.RecordBatch:
    none = [None] * len(sizes)
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "n_shingles": pa.array(sizes, pa.int64()),
        "set_id": pa.array(identities, pa.int64()),
        "profile": pa.array(profiles, pa.list_(pa.int8())),
        "segment": pa.array(segments or none, pa.int32()),
        "counts": pa.array(counts or none, pa.binary()),
    }
    return pa.RecordBatch.from_pydict(columns)


def _frequent_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each segment and mark the ranges that hold clearly more than their even share."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            part = np.frombuffer(counts.as_buffer(), np.uint8).astype(np.int64)
            totals[segment] = totals.get(segment, 0) + part
    marks = [np.packbits(x > x.mean() + 5 * np.sqrt(x.mean()) + 8).tobytes() for x in totals.values()]
    yield pa.RecordBatch.from_pydict({"segment": pa.array(list(totals), pa.int32()), "marks": pa.array(marks, pa.binary())})


def _index(words: int, percent: int, marks: bytes, buckets: int):
    """Blocks of (entry, set, size, reach) for all sets; copies that a task sees again are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.unpackbits(np.frombuffer(marks, np.uint8)).view(bool)
        seen: set[int] = set()
        entries, sets, sizes, reaches, held = [], [], [], [], 0
        for batch in batches:
            for text in byte_texts(batch.column(0)):
                tokens = token_set(text, words)
                if not len(tokens) or (identity := set_identity(tokens)) in seen:
                    continue
                seen.add(identity)
                own, reach = index_entries(tokens, frequent[(tokens >> np.uint64(64 - _RANGE_BITS)).astype(np.int64)], percent)
                entries.append(own)
                sets.append(np.full(len(own), identity))
                sizes.append(np.full(len(own), len(tokens), np.int32))
                reaches.append(reach.astype(np.int32))
                held += len(own)
                if held > _FLUSH:
                    yield block(entries, sets, sizes, reaches)
                    entries, sets, sizes, reaches, held = [], [], [], [], 0
        if held:
            yield block(entries, sets, sizes, reaches)

    def block(entries, *columns):
        entry = np.concatenate(entries)
        sets, sizes, reaches = map(np.concatenate, columns)
        return deal(entry % np.uint64(buckets), buckets, entry=signed(entry), set_id=sets, size=sizes, reach=reaches)

    return run


def _shared_entries(table: pa.Table) -> pa.Table:
    """Of one bucket, the entries that two or more different sets have, with these sets and their smallest set.

    A set stays with an entry only if another set there is small enough for it.
    """
    entry, sets, size, reach = (gathered(table, c) for c in ("entry", "set_id", "size", "reach"))
    order = np.lexsort((sets, entry))
    order = order[_changes(entry[order]) | _changes(sets[order])]
    for _ in range(2):  # what is dropped first may have been the last partner of others
        first = np.flatnonzero(_changes(entry[order]))
        group = np.cumsum(_changes(entry[order])) - 1
        own = size[order]
        by_size = np.lexsort((own, group))
        smallest = own[by_size][first]
        second = own[by_size][np.minimum(first + 1, len(own) - 1)] if len(own) else own
        alone = np.diff(np.append(first, len(own))) < 2
        partner = np.where(own > smallest[group], smallest[group], second[group])
        order = order[~alone[group] & (partner <= reach[order])]
    entry, sets, size, reach = entry[order], sets[order], size[order], reach[order]
    first = np.flatnonzero(_changes(entry))
    lengths = np.diff(np.append(first, len(entry)))
    shared = np.repeat(lengths > 1, lengths)
    hub = np.repeat(first, lengths)
    return pa.table(
        {
            "entry": entry[shared],
            "set_id": sets[shared],
            "size": size[shared].astype(np.int64),
            "reach": reach[shared].astype(np.int64),
            "hub_id": sets[hub][shared],
            "hub_size": size[hub][shared].astype(np.int64),
            "hub_reach": reach[hub][shared].astype(np.int64),
        }
    )


def _changes(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it, and at the first."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _token_rows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [token_set(text, words) for text in byte_texts(batch.column(0))]
            yield pa.RecordBatch.from_pydict(
                {
                    "set_id": pa.array([set_identity(x) if len(x) else None for x in sets], pa.int64()),
                    "tokens": pa.array([signed(x) for x in sets], pa.list_(pa.int64())),
                }
            )

    return run


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) that similar texts link, directly or through others.

    Two documents are linked when their sets of ``words``-word shingles have
    ``100 * common >= percent * united``. One row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the group.
    A text with fewer words is one shingle; NULL, empty and blank texts have no
    shingle and no link. Rows without a ``doc_id`` take part and can't be a
    group's id unless all of the group lack one. Other columns are ignored.
    """
    if percent < 66:
        raise ValueError("percent must be 66 or more")
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    measured = stored(texts.mapInArrow(_measure(words), _MEASURED), "sets")
    rows = measured.where("segment IS NULL").select("doc_id", "n_shingles", "set_id")
    segments = measured.where("segment IS NOT NULL").select("segment", "counts").repartition("segment")
    found = {x.segment: bytes(x.marks) for x in segments.mapInArrow(_frequent_ranges, "segment int, marks binary").collect()}
    marks = b"".join(found.get(k, bytes((1 << _SEGMENT_BITS) // 8)) for k in range(1 << _RANGE_BITS - _SEGMENT_BITS))

    buckets = bucket_count(spark)
    blocks = texts.select("text").mapInArrow(
        _index(words, percent, marks, buckets),
        "bucket int, entry array<long>, set_id array<long>, size array<int>, reach array<int>",
    )
    shared = stored(
        blocks.groupBy("bucket").applyInArrow(
            _shared_entries, "entry long, set_id long, size long, reach long, hub_id long, hub_size long, hub_reach long"
        ),
        "shared-entries",
    )

    sets = stored(
        measured.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("profile").alias("profile")),
        "distinct-sets",
    )
    compare = partial(_similar, sets=sets, texts=texts, words=words, percent=percent)

    to_hubs = shared.where("set_id != hub_id AND hub_size <= reach AND size <= hub_reach").select(
        "set_id", "size", F.col("hub_id").alias("other_id"), F.col("hub_size").alias("other_size")
    )
    links = compare(to_hubs)
    labels = component_labels(links, "set_id", "other_id")
    mixed = _mixed_entries(shared, labels)
    for attempt in range(_HUB_ROUNDS):
        if _count_apart(mixed) <= mixed.count():
            break
        links = stored(links.unionByName(compare(_pairs_with_hubs(mixed, attempt))), "links")
        labels = component_labels(links, "set_id", "other_id")
        mixed = _mixed_entries(mixed, labels)  # components only ever merge, so no other entry can be mixed now
    links = links.unionByName(compare(_pairs_apart(mixed, percent)))
    labels = component_labels(links, "set_id", "other_id").withColumnRenamed("node", "set_id")

    groups = sets.drop("profile").join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    firsts = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_sets = stored(groups.join(firsts, "component").select("set_id", "component_id"), "groups")
    return rows.join(of_sets, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each_group(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with only one row of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows without words belong to no group and all stay.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"), "text")
    groups = near_duplicates(documents.select(key.alias("doc_id"), "text"), words, percent).where("n_shingles > 0")
    groups = stored(groups.groupBy("doc_id").agg(F.first("component_id").alias("component"), F.count("*").alias("n")), "rows")
    ids = documents.select(key.alias("doc_id"), F.col("doc_id").cast("long").alias("id")).distinct()
    placed = stored(groups.withColumnRenamed("doc_id", "_key").join(ids.withColumnRenamed("doc_id", "_key"), "_key"), "placed")
    first = placed.groupBy("component").agg(F.min(F.struct(F.isnull("id"), "id", "_key")).alias("kept"))
    others = stored(placed.join(first, "component").where((F.col("_key") != F.col("kept._key")) | (F.col("n") > 1)), "others")
    rows = documents.withColumn("_key", key)
    repeated = stored(others.where(F.col("_key") == F.col("kept._key")).select("_key"), "repeated")
    return (
        with_keys(rows, others.select("_key"), "left_anti")
        .unionByName(with_keys(rows, repeated).dropDuplicates(["_key"]))
        .select(documents.columns)
    )


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``set_id``, ``other_id``) that the exact comparison confirms."""
    close = (F.col("size") * 100 >= F.col("other_size") * percent) & (F.col("other_size") * 100 >= F.col("size") * percent)
    pairs = stored(pairs.where(close).distinct(), "pairs")
    # Few sets are in a pair, and only their profiles are worth a shuffle.
    profiles = with_keys(sets.select("set_id", "profile"), stored(_members(pairs), "members"))
    at_most = F.aggregate(
        F.zip_with("profile", "other_profile", lambda a, b: F.least(a, b).cast("long")),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    pairs = stored(
        pairs.join(profiles, "set_id")
        .join(_as_other(profiles), "other_id")
        .where(F.expr("exists(profile, x -> x = 127)") | (_share(at_most, F.col("size"), F.col("other_size"), percent)))
        .select("set_id", "other_id"),
        "close-pairs",
    )

    wanted = _members(pairs)
    # The key stands for a NULL id as well.
    key = F.xxhash64("doc_id").alias("key")
    keys = stored(sets.join(wanted, "set_id", "left_semi").select(key).distinct(), "wanted")
    tokens = stored(
        with_keys(texts.select(key, "text"), keys)
        .select("text")
        .mapInArrow(_token_rows(words), "set_id long, tokens array<long>"),
        "tokens",
    )
    common = F.size(F.array_intersect("tokens", "other_tokens"))
    return stored(
        pairs.join(tokens, "set_id")
        .join(_as_other(tokens), "other_id")
        .where(_share(common, F.size("tokens"), F.size("other_tokens"), percent))
        .select("set_id", "other_id"),
        "links",
    )


def _members(pairs: DataFrame) -> DataFrame:
    """Each set that is in a pair, once."""
    return pairs.select("set_id").union(pairs.select("other_id")).distinct()


def _share(common: Column, size: Column, other_size: Column, percent: int) -> Column:
    """Whether ``common`` tokens are the wanted share of the tokens of two sets together."""
    return 100 * common >= percent * (size + other_size - common)


def _as_other(table: DataFrame) -> DataFrame:
    return table.toDF(*(f"other_{c.removeprefix('set_')}" for c in table.columns))


def _mixed_entries(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """The index entries whose sets are in different components so far, with each set's component."""
    placed = (
        shared.select("entry", "set_id", "size", "reach")
        .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    placed = stored(placed, "placed")
    mixed = placed.groupBy("entry").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    return stored(placed.join(mixed.select("entry"), "entry", "left_semi"), "mixed-entries")


def _count_apart(mixed: DataFrame) -> int:
    """How many pairs share an entry and are in different components."""
    parts = mixed.groupBy("entry", "component").agg(F.count("*").cast("double").alias("n"))
    entries = parts.groupBy("entry").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
    return int(entries.agg(F.sum("pairs")).first()[0] or 0)


def _pairs_with_hubs(mixed: DataFrame, attempt: int) -> DataFrame:
    """Each set with one other of each of its entries, drawn anew in each attempt, if that is in another component."""
    drawn = F.min_by(F.struct("set_id", "size", "reach", "component"), F.xxhash64("set_id", "entry", F.lit(attempt)))
    hubs = mixed.groupBy("entry").agg(drawn.alias("hub"))
    return (
        mixed.join(hubs, "entry")
        .where("component != hub.component AND hub.size <= reach AND size <= hub.reach")
        .select("set_id", "size", F.col("hub.set_id").alias("other_id"), F.col("hub.size").alias("other_size"))
    )


def _pairs_apart(placed: DataFrame, percent: int) -> DataFrame:
    """The pairs of sets that share an entry, may be similar by their sizes and reach, and are in different components so far.

    In each entry, the sets outside its largest component look for partners, so that
    no pairs within a large group are formed. Sets are dealt to bands by size, and each
    looks only into the bands that it can reach. Texts of one template that differ too
    much reach none, so they form no pairs, however many there are.

    Near copies share long runs of entries. A pair is formed only where a run begins:
    if both sets have the same entry before this one, they have met there, where both
    reach at least as far.
    """

    def band(size: Column) -> Column:
        return F.floor(F.log(size) / F.lit(_BAND))

    in_order = Window.partitionBy("set_id").orderBy(F.desc("reach"), "entry")
    placed = stored(placed.withColumn("before", F.lag("entry").over(in_order)), "runs")
    parts = placed.groupBy("entry", "component").agg(F.count("*").alias("n"))
    largest = stored(parts.groupBy("entry").agg(F.max(F.struct("n", "component")).alias("largest")), "largest-parts")
    outside = F.col("component") != F.col("largest.component")
    placed = placed.join(largest, "entry").select(*placed.columns, outside.alias("asks"))

    least, most = F.ceil(F.col("size") * percent / 100), F.least(F.floor(F.col("size") * 100 / percent), "reach")
    asking = placed.where(F.col("asks") & (most >= least)).withColumn("band", F.explode(F.sequence(band(least), band(most))))
    other = placed.select(
        "entry",
        band(F.col("size")).alias("band"),
        F.col("set_id").alias("other_id"),
        *(F.col(c).alias(f"other_{c}") for c in ("component", "size", "reach", "before", "asks")),
    )
    fits = (
        (F.col("other_size") <= F.col("reach"))
        & (F.col("size") <= F.col("other_reach"))
        & (F.col("component") != F.col("other_component"))
        & (~F.col("other_asks") | (F.col("other_id") < F.col("set_id")))
        & F.coalesce(F.col("before") != F.col("other_before"), F.lit(True))
    )
    return asking.join(other, ["entry", "band"]).where(fits).select("set_id", "size", "other_id", "other_size")
