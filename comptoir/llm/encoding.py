"""Byte-pair encoding in which text shared by documents is encoded only once.

Texts are cut into chunks where a rolling hash of the last bytes has a certain
value, so the same passage is cut alike wherever it stands. Texts go to the task of
their smallest chunk (by a hash), where texts that share much meet. There each
distinct chunk is encoded once, and a text's tokens are put together from those of
its chunks. Only texts are shuffled, each of a group of copies once per task.

Tokens near a cut may be wrong, as the tokenizer saw no text beyond it. So the text
around a cut is encoded again, from a place before it where a word is known to
begin, until the new tokens and those of the next chunk begin a word at the same
place. A tokenizer of this kind splits text into words from left to right, looking
only ahead, and encodes each word alone: from that place on both agree exactly.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comptoir.llm.hashing import mix
from comptoir.operators.lookups import SHARES, busy_keys
from comptoir.sources.warehouse import stored

# A chunk has about 2**_CUT_BITS bytes, and at least _SHORTEST unless it ends the text.
_CUT_BITS = 10
_SHORTEST = 128
_PIECE = 1 << 20
# Text that is first encoded again after a cut, in bytes.
_REACH = 48
# The tokenizer looks at most this many bytes beyond a word to find where it ends.
_LOOK_AHEAD = 8
# Chunks that are encoded in one call, and the bytes of chunks whose tokens a task remembers before it starts anew.
_TOGETHER = 256
_REMEMBERED = 1 << 25

# How a byte-level tokenizer splits text into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD = regex.compile(_WORDS)
# Elsewhere, Unicode versions differ on what a letter or number is, and the tokenizer itself splits the text.
_UNSURE = regex.compile("[^\u0000-\u0557\u0D00-\u208E\u20A0-\uA7CD]")
# Distinct words whose tokens a Python process remembers before it starts anew.
_KNOWN_WORDS = 1 << 17

_ROLL = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def text_key(text: Column) -> Column:
    """What tells texts apart: 16 bytes of their SHA-256; NULL counts as the empty text."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)), 1, 16)


def _key(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()[:16]


def cut_text(text: bytes) -> list[bytes]:
    """The chunks of a UTF-8 text, cut between characters where the last 32 bytes say so."""
    places = []
    for start in range(0, len(text), _PIECE):
        before = min(start, 31)
        data = np.frombuffer(text, np.uint8, min(_PIECE, len(text) - start) + before, start - before)
        rolling = _ROLL[data]
        for step in (1, 2, 4, 8, 16):
            rolling[step:] += rolling[:-step] << np.uint32(step)
        found = np.flatnonzero(rolling[before:] >> np.uint32(32 - _CUT_BITS) == 0) + start + 1
        places += found.tolist()
    chunks, last = [], 0
    for place in places:
        if place - last >= _SHORTEST and place < len(text) and text[place] & 0xC0 != 0x80:
            chunks.append(text[last:place])
            last = place
    return [*chunks, text[last:]] if text else []


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text that a task sees first, its key and the smallest key of its chunks."""
    seen: set[bytes] = set()
    for batch in batches:
        keys, groups = [], []
        for key, text in _new_texts(batch, seen):
            keys.append(key)
            groups.append(min(map(_key, cut_text(text))))
        yield pa.RecordBatch.from_pydict({"text_key": pa.array(keys, pa.binary()), "chunk": pa.array(groups, pa.binary())})


def _new_texts(batch: pa.RecordBatch, seen: set[bytes]) -> Iterator[tuple[bytes, bytes]]:
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
        if key not in seen:
            seen.add(key)
            yield key, text.as_py()


def _dealt(busy: set[bytes], shares: int):
    """Each text that a task sees first, with the group of texts it is encoded with; busy groups are split."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            keys, groups, texts = [], [], []
            for key, text in _new_texts(batch, seen):
                chunk = min(map(_key, cut_text(text)))
                keys.append(key)
                groups.append(_key(chunk + bytes([key[0] % shares])) if chunk in busy else chunk)
                texts.append(text)
            yield pa.RecordBatch.from_pydict(
                {"text_key": pa.array(keys, pa.binary()), "group": pa.array(groups, pa.binary()), "text": pa.array(texts, pa.binary())}
            )

    return run


class Vocabulary:
    """A byte-level tokenizer with the bytes of each of its tokens."""

    def __init__(self, definition: str):
        # Spark runs one task on each core, so the tokenizer gets no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Visible bytes stand for themselves in the vocabulary, the others for the characters from 256 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [x for x in range(0x100) if x not in visible]
        meant = {chr(x): x for x in visible} | {chr(0x100 + k): x for k, x in enumerate(hidden)}
        added = {k: x.content.encode() for k, x in self.tokenizer.get_added_tokens_decoder().items()}
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.content = [b""] * (max(tokens.values()) + 1)
        for token, k in tokens.items():
            self.content[k] = added[k] if k in added else bytes(meant[x] for x in token)
        self.lengths = np.array([len(x) for x in self.content], np.int64)
        self.margin = max(_LOOK_AHEAD, *map(len, added.values()), 0)
        self.kind = np.dtype("<u2" if len(self.content) <= 1 << 16 else "<u4")
        self.added = [x.decode() for x in added.values()]
        self.known: dict[str, bytes] = {}
        # If merges are numbered in their order, the ids are ranks, and a faster encoder gives the same tokens.
        merges = json.loads(definition)["model"]["merges"]
        ids = [tokens["".join(x if isinstance(x, list) else x.split(" "))] for x in merges]
        self.by_rank = None
        if ids == sorted(ids):
            ranks = {self.content[k]: k for k in tokens.values() if k not in added}
            self.by_rank = tiktoken.Encoding("ranks", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def text(self, ids: np.ndarray) -> bytes:
        """The bytes that tokens stand for."""
        return b"".join([self.content[k] for k in ids.tolist()])

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its tokens, and which of them begin a word."""
        contents = [x.decode() for x in texts]
        quick = [self._encode_words(x) for x in contents]
        left = [x for x, found in zip(contents, quick, strict=True) if found is None]
        slow = iter(self.tokenizer.encode_batch(left, add_special_tokens=False) if left else ())
        return [found or self._with_begins(next(slow)) for found in quick]

    def _with_begins(self, found) -> tuple[np.ndarray, np.ndarray]:
        return np.array(found.ids, self.kind), np.diff(np.array(found.word_ids, np.int64), prepend=-1) != 0

    def _encode_words(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The same, word by word with remembered tokens; None if the tokenizer itself must split the text."""
        if not self.by_rank or _UNSURE.search(text) or any(x in text for x in self.added):
            return None
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        words = _WORD.findall(text)
        found = list(map(self.known.get, words))
        if None in found:
            for word in {word for word, own in zip(words, found, strict=True) if own is None}:
                self.known[word] = np.array(self.by_rank.encode_ordinary(word), self.kind).tobytes()
            found = list(map(self.known.get, words))
        ids = np.frombuffer(b"".join(found), self.kind)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
        begins = np.zeros(len(ids), bool)
        begins[np.cumsum(lengths) - lengths] = True
        return ids, begins


@cache
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's content, built once in each Python process."""
    return Vocabulary(definition)


class Joiner:
    """Puts the tokens of one text together from those of its chunks."""

    def __init__(self, words: Vocabulary):
        self.words = words
        self.certain: list[np.ndarray] = []
        # The text from the last certain word on, and its tokens if nothing follows.
        self.open = b""
        self.open_ids: np.ndarray | None = None
        self.next_try = 0

    def add(self, ids: np.ndarray, begins: np.ndarray) -> None:
        """Append a chunk, given by its tokens and which of them begin a word."""
        lengths = self.words.lengths[ids]
        tokens = np.flatnonzero(begins)
        ends = np.cumsum(lengths)
        places, size = (ends - lengths)[tokens], int(ends[-1])
        first = self._agreement(ids, tokens, places, size) if self.open else 0
        if first is None:
            self.open += self.words.text(ids)
            self.open_ids = None
            return
        last = max(first, int(np.searchsorted(places, size - self.words.margin, side="right")) - 1)
        self.certain.append(ids[tokens[first] : tokens[last]])
        self.open_ids = ids[tokens[last] :]
        self.open = self.words.text(self.open_ids)

    def _agreement(self, ids: np.ndarray, tokens: np.ndarray, places: np.ndarray, size: int) -> int | None:
        """The first word of the chunk that also begins a word after the open text; None if the chunk has none."""
        if len(self.open) + size < self.next_try:
            return None
        reach = _REACH
        while True:
            end = int(np.searchsorted(places, reach))
            whole = end == len(places)
            window = ids if whole else ids[: tokens[end]]
            until = size if whole else int(places[end])
            [(again, begins)] = self.words.encode([self.open + self.words.text(window)])
            lengths = self.words.lengths[again]
            starts = (np.cumsum(lengths) - lengths)[begins] - len(self.open)
            shared = starts[(starts >= 0) & (starts <= until - self.words.margin) & np.isin(starts, places)]
            if len(shared):
                self.certain.append(again[: np.flatnonzero(begins)[np.searchsorted(starts, shared[0])]])
                return int(np.searchsorted(places, shared[0]))
            if whole:
                # Try again when the text has doubled, so that one endless word doesn't take quadratic time.
                self.next_try = 2 * (len(self.open) + size)
                return None
            reach *= 4

    def finish(self) -> np.ndarray:
        """All tokens of the text."""
        if self.open and self.open_ids is None:
            self.open_ids = self.words.encode([self.open])[0][0]
        rest = [self.open_ids] if self.open else []
        return np.concatenate([*self.certain, *rest]) if self.certain or rest else np.empty(0, self.words.kind)


def _encode_texts(definition: str):
    """The tokens of each distinct text; a chunk that was encoded before is not encoded again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(definition)
        seen: set[bytes] = set()
        known: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
        held = 0

        def encoded(texts: dict[bytes, list[bytes]]) -> pa.RecordBatch:
            nonlocal held
            new = {chunk: None for chunks in texts.values() for chunk in chunks if chunk not in known}
            known.update(zip(new, words.encode(list(new)), strict=True))
            held += sum(map(len, new))
            found = []
            for chunks in texts.values():
                joiner = Joiner(words)
                for chunk in chunks:
                    joiner.add(*known[chunk])
                found.append(joiner.finish().astype(np.int32))
            if held > _REMEMBERED:
                known.clear()
                held = 0
            return pa.RecordBatch.from_pydict({"text_key": pa.array(list(texts), pa.binary()), "ids": pa.array(found, pa.list_(pa.int32()))})

        for batch in batches:
            waiting, chunks = {}, 0
            for key, text in _new_texts(batch, seen):
                waiting[key] = cut_text(text)
                chunks += len(waiting[key])
                if chunks >= _TOGETHER:
                    yield encoded(waiting)
                    waiting, chunks = {}, 0
            if waiting:
                yield encoded(waiting)

    return run


def encode_texts(texts: DataFrame, definition: str) -> DataFrame:
    """The tokens of every distinct text: ``text_key`` (see the function of that name) and ``ids``.

    ``texts`` has ``text``; other columns are ignored. NULL and empty texts have
    no tokens and no row. ``definition`` is the content of a tokenizer's JSON file;
    the tokenizer must be byte-level, without a normalizer, and gives the same ids
    as when it encodes the whole text without adding special tokens. Their names in
    a text become special tokens, as usual.
    """
    settings = json.loads(definition)
    if settings["normalizer"] or (settings["pre_tokenizer"] or {}).get("type") != "ByteLevel" or settings["pre_tokenizer"]["add_prefix_space"] or not settings["pre_tokenizer"]["use_regex"]:
        raise ValueError("the tokenizer must be byte-level and split words, without a normalizer or an added space")
    keyed = texts.select(text_key(F.col("text")).alias("text_key"), F.col("text").cast("string")).where("text != ''")
    groups = stored(keyed.mapInArrow(_groups, "text_key binary, chunk binary").distinct(), "text-groups")
    busy = {bytes(x.chunk) for x in busy_keys(groups, ["chunk"]).collect()}
    dealt = keyed.mapInArrow(_dealt(busy, SHARES), "text_key binary, group binary, text binary").repartition("group")
    return dealt.select("text_key", "text").mapInArrow(_encode_texts(definition), "text_key binary, ids array<int>")


def decode_tokens(encoded: DataFrame, definition: str) -> DataFrame:
    """``text_key``, ``ids`` and ``text``, what the tokens stand for, special tokens included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, _TOGETHER):
                part = batch.slice(start, _TOGETHER)
                texts = [words.text(x.values.to_numpy()).decode("utf-8", "replace") for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["text_key", "ids", "text"])

    return encoded.select("text_key", "ids").mapInArrow(run, "text_key binary, ids array<int>, text string")
