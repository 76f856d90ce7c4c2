"""Find word sequences that occur again anywhere in a corpus, and remove the later occurrences.

1. **Confirm recurring passages.** Of every window of words one short phrase is
   marked: the one with the smallest hash among the phrases inside the window.
   Equal windows mark equal phrases at equal places, so only phrases marked at
   two or more places can lie in a recurring window. That is about one phrase
   in eight words, and only these are compared across the corpus.
2. **Compile automata.** The text around each recurring phrase goes to the shard
   of that phrase. A shard builds Aho-Corasick automata of its recurring
   windows.
3. **Stream the texts through them** to locate every occurrence, and mark all
   but the first.

A passage that very many documents share doesn't pile up in one task: each task
first settles its own occurrences and passes on only the first of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from comptoir.llm.blocks import bucket_count, deal, gathered
from comptoir.llm.hashing import byte_texts, ngram_hashes, signed, word_hashes
from comptoir.operators.lookups import with_keys
from comptoir.sources.warehouse import stored

_PHRASE = 5
# Rows without an id come after all others.
_LAST = np.iinfo(np.int64).max
# Words of context that one automaton is built for; more are handled one automaton after the other.
_AUTOMATON_WORDS = 200_000
_FLUSH = 1_000_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def marked_phrases(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The phrase hashes of a text, and for each of its windows the place of the marked phrase."""
    phrases = ngram_hashes(words, _PHRASE)
    if len(words) < window:
        return phrases, np.empty(0, np.int64)
    inside = np.lib.stride_tricks.sliding_window_view(phrases, window - _PHRASE + 1)
    return phrases, inside.argmin(axis=1) + np.arange(len(inside))


def _phrase_blocks(window: int, buckets: int):
    """Blocks of (phrase, row, place) for all marked phrases.

    Of a phrase that the task sees several times only the first occurrence is
    compared with other tasks; ``known`` ones are dealt by their row instead.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        count = 0
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1)), strict=True):
                phrases, marks = marked_phrases(word_hashes(text or b""), window)
                if len(marks):
                    places = marks[np.append(True, marks[1:] != marks[:-1])]
                    held.append((phrases[places], np.full(len(places), row), places.astype(np.int32)))
                    count += len(places)
            if count > _FLUSH:
                yield block(held)
                held, count = [], 0
        if held:
            yield block(held)

    def block(held):
        phrase, row, place = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((place, row, phrase))
        phrase, row, place = phrase[order], row[order], place[order]
        same = np.append(False, phrase[1:] == phrase[:-1])
        again = same & np.append(False, (row[1:] != row[:-1]) | (place[1:] != place[:-1]))
        # The first of a phrase that occurs again here is known to recur as well.
        run = np.cumsum(~same) - 1
        recurs = np.bincount(run, again) > 0
        known = recurs[run]
        first = ~same
        at = np.concatenate([phrase[first], row[known].view(np.uint64)]) % np.uint64(buckets)
        return deal(
            at,
            buckets,
            phrase=signed(np.concatenate([phrase[first], phrase[known]])),
            row=np.concatenate([row[first], row[known]]),
            place=np.concatenate([place[first], place[known]]),
            known=np.repeat([False, True], [first.sum(), known.sum()]),
        )

    return run


def _recurring_places(table: pa.Table) -> pa.Table:
    """Of one bucket, the places by row whose phrase occurs in another place."""
    phrase, row, place, known = (gathered(table, c) for c in ("phrase", "row", "place", "known"))
    known = known.astype(bool)
    known_row, known_place = row[known], place[known]
    phrase, row, place = phrase[~known], row[~known], place[~known]
    order = np.lexsort((place, row, phrase))
    phrase, row, place = phrase[order], row[order], place[order]
    new = np.append(True, (phrase[1:] != phrase[:-1]) | (row[1:] != row[:-1]) | (place[1:] != place[:-1]))[: len(phrase)]
    phrase, row, place = phrase[new], row[new], place[new]
    run = np.cumsum(np.append(True, phrase[1:] != phrase[:-1])[: len(phrase)]) - 1
    recurs = np.bincount(run)[run] > 1 if len(run) else np.empty(0, bool)
    row = np.concatenate([row[recurs], known_row]).astype(np.int64)
    place = np.concatenate([place[recurs], known_place]).astype(np.int32)
    return _by_row(row, place)


def _by_row(row: np.ndarray, place: np.ndarray) -> pa.Table:
    """One row for each value of ``row`` with its distinct places in order."""
    order = np.lexsort((place, row))
    row, place = row[order], place[order]
    new = np.append(True, (row[1:] != row[:-1]) | (place[1:] != place[:-1]))[: len(row)]
    row, place = row[new], place[new]
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1])[: len(row)])
    offsets = pa.array(np.append(first, len(row)).astype(np.int32))
    return pa.table({"row": pa.array(row[first], pa.int64()), "places": pa.ListArray.from_arrays(offsets, pa.array(place, pa.int32()))})


_CONTEXTS = "shard int, phrase long, doc_id long, row long, start int, words array<int>, settled array<int>"


def _contexts(window: int, shards: int):
    """The words around each recurring phrase, as far as its windows reach, for the shard of the phrase.

    Windows that occur earlier within the batch are settled at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, rows = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            texts, windows = [], []
            for at, (text, places) in enumerate(zip(byte_texts(batch.column(2)), batch.column(3), strict=True)):
                words = word_hashes(text or b"")
                phrases, marks = marked_phrases(words, window)
                starts = np.flatnonzero(np.isin(marks, np.asarray(places.values)))
                texts.append((words, phrases, marks))
                windows.append((ngram_hashes(words, window)[starts], np.full(len(starts), at), starts))
            whole, at, start = (np.concatenate(x) for x in zip(*windows, strict=True))
            doc = np.array([_LAST if x is None else x for x in doc_ids])[at] if len(at) else at
            order = np.lexsort((start, doc, whole))
            whole, at, start, doc = whole[order], at[order], start[order], doc[order]
            first = np.maximum.accumulate(np.where(np.append(True, whole[1:] != whole[:-1])[: len(whole)], np.arange(len(whole)), 0))
            later = (doc != doc[first]) | (start != start[first])

            found = {name: [] for name in ("shard", "phrase", "doc_id", "row", "start", "words", "settled")}

            def add(**values):
                for name, column in found.items():
                    column.append(values.get(name))

            order = np.lexsort((start, at))
            ends = np.searchsorted(at[order], np.arange(len(rows) + 1))
            for k, (words, phrases, marks) in enumerate(texts):
                own = order[ends[k] : ends[k + 1]]
                if (settled := start[own][later[own]]).size:
                    add(shard=rows[k] % shards, row=rows[k], settled=settled)
                open_starts = start[own][~later[own]]
                if not len(open_starts):
                    continue
                ids = (words & np.uint64(0x7FFFFFFF)).astype(np.int32)
                for group in np.split(open_starts, np.flatnonzero(np.diff(marks[open_starts])) + 1):
                    phrase = phrases[marks[group[0]]]
                    add(
                        shard=int(phrase % np.uint64(shards)),
                        phrase=int(signed(phrase)),
                        doc_id=_LAST if doc_ids[k] is None else doc_ids[k],
                        row=rows[k],
                        start=int(group[0]),
                        words=ids[group[0] : group[-1] + window],
                    )
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(found.values(), types, strict=True)], names=list(found))

    return run


def later_occurrences(
    doc_ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rows and starts of the windows that another context holds at an earlier place.

    ``words`` has all contexts one after the other; each has a document id, a row
    key, the place of its first word in the row, and its length. An automaton of
    the windows that recur finds all their occurrences.
    """
    owner = np.repeat(np.arange(len(lengths)), lengths)
    first = np.cumsum(lengths) - lengths
    hashes = ngram_hashes(words.astype(np.uint64), window)
    whole = np.flatnonzero(owner[: len(hashes)] == owner[window - 1 :])
    _, place, group, counts = np.unique(hashes[whole], return_index=True, return_inverse=True, return_counts=True)
    if not (counts > 1).any():
        return rows[:0], starts[:0]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    stream = words.tolist()
    for number, at in enumerate(whole[place[counts > 1]].tolist()):
        automaton.add_word(tuple(stream[at : at + window]), number)
    automaton.make_automaton()
    # Only contexts that hold a recurring window are streamed.
    streamed = np.unique(owner[whole[counts[group] > 1]])
    found = [
        (number, begin + end - window + 1)
        for begin, length in zip(first[streamed].tolist(), lengths[streamed].tolist(), strict=True)
        for end, number in automaton.iter(tuple(stream[begin : begin + length]))
    ]
    number, at = np.array(found, np.int64).T
    context = owner[at]
    start, doc_id = starts[context] + at - first[context], doc_ids[context]
    order = np.lexsort((start, doc_id, number))
    number, start, doc_id, row = number[order], start[order], doc_id[order], rows[context][order]
    new = np.append(True, number[1:] != number[:-1])
    earliest = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    later = (doc_id != doc_id[earliest]) | (start != start[earliest])
    return row[later], start[later]


def _locate(window: int):
    """Of one shard, the windows by row that occur earlier, with those that were settled before."""

    def run(table: pa.Table) -> pa.Table:
        settled = table.filter(pc.is_valid(table["settled"]))
        found_rows = [np.repeat(settled["row"].to_numpy(), pc.list_value_length(settled["settled"]).to_numpy())]
        found_starts = [gathered(settled, "settled")]
        contexts = table.filter(pc.is_valid(table["words"])).sort_by("phrase")
        phrase, *columns = (contexts[c].to_numpy() for c in ("phrase", "doc_id", "row", "start"))
        lengths = pc.list_value_length(contexts["words"]).to_numpy().astype(np.int64)
        words, ends = gathered(contexts, "words"), np.cumsum(lengths)
        # Contexts of one phrase stay together; each automaton gets a bounded number of words beyond that.
        new = np.append(True, phrase[1:] != phrase[:-1])[: len(phrase)]
        cuts = np.flatnonzero(new & (np.diff((ends - lengths)[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] // _AUTOMATON_WORDS, prepend=0) > 0))
        for part in np.split(np.arange(len(phrase)), cuts):
            if len(part) > 1:
                own = slice(part[0], part[-1] + 1)
                row, start = later_occurrences(*(c[own] for c in columns), lengths[own], words[ends[part[0]] - lengths[part[0]] : ends[part[-1]]], window)
                found_rows.append(row)
                found_starts.append(start)
        return _by_row(np.concatenate(found_rows).astype(np.int64), np.concatenate(found_starts).astype(np.int64))

    return run


def _cut(window: int):
    """Cut the words that the given windows cover out of each text; count all words and those cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts, starts = batch.columns
            kept, n_words, n_removed = [], [], []
            for text, places in zip(byte_texts(texts), starts, strict=True):
                if not places.is_valid:
                    n_words.append(len((text or b"").split()))
                    n_removed.append(0)
                    kept.append(text)
                    continue
                spans = [m.span() for m in _WORD.finditer(text)]
                change = np.zeros(len(spans) + 1, np.int64)
                for place in {y for x in places.as_py() for y in x}:
                    change[place] += 1
                    change[place + window] -= 1
                cut = np.cumsum(change[:-1]) > 0
                parts, end = [], 0
                for k in np.flatnonzero(cut).tolist():
                    parts.append(text[end : spans[k][0]])
                    end = spans[k][1]
                kept.append(b"".join([*parts, text[end:]]))
                n_words.append(len(spans))
                n_removed.append(int(cut.sum()))
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=[*batch.schema.names[:-2], "text", "n_words", "n_removed"],
            )

    return run


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Cut each word that lies in a window of ``window`` words which also starts earlier.

    Earlier means in a row with a smaller ``doc_id``, or in the same document
    at an earlier word. All windows are judged on the texts as given. Returns
    the columns of ``documents`` with the shortened ``text`` (white space around
    removed words stays), then ``n_words`` and ``n_removed``. Words compare with
    their case. Texts of fewer words, NULL and empty texts stay as they are.
    Rows that share a ``doc_id`` count as one document; rows without one come
    last and count as one. Columns named ``n_words`` or ``n_removed`` are replaced.
    """
    shards = bucket_count(documents.sparkSession)
    others = [c for c in documents.columns if c.lower() not in ("text", "n_words", "n_removed")]
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text"))
    texts = documents.select(F.col("doc_id").cast("long"), key.alias("row"), F.col("text").cast("string"))

    blocks = texts.select("row", "text").mapInArrow(
        _phrase_blocks(window, shards),
        "bucket int, phrase array<long>, row array<long>, place array<int>, known array<boolean>",
    )
    places = blocks.groupBy("bucket").applyInArrow(_recurring_places, "row long, places array<int>")
    places = stored(places.groupBy("row").agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("places")), "recurring-phrases")

    contexts = with_keys(texts, places.select("row"), "left_semi").join(places, "row").select("doc_id", "row", "text", "places")
    later = contexts.mapInArrow(_contexts(window, shards), _CONTEXTS).groupBy("shard").applyInArrow(_locate(window), "row long, places array<int>")
    later = later.groupBy(F.col("row").alias("_row")).agg(F.collect_list("places").alias("_starts"))
    later = stored(later, "later-occurrences")

    rows = documents.select(*others, "text", key.alias("_row"))
    changed = with_keys(rows, later.select("_row"), "left_semi").join(later, "_row")
    unchanged = with_keys(rows, later.select("_row"), "left_anti").withColumn("_starts", F.lit(None).cast("array<array<int>>"))
    fields = [*others, "text", "_starts"]
    schema = StructType([documents.schema[c] for c in others]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    shortened = changed.select(fields).unionByName(unchanged.select(fields)).mapInArrow(_cut(window), schema)
    return shortened.select(*(c for c in documents.columns if c.lower() not in ("n_words", "n_removed")), "n_words", "n_removed")
