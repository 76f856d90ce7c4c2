"""Words of a text as 64-bit hashes, computed over whole texts with numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, which is also what ``bytes.split`` gives.
Texts are handled in pieces cut at white space, so a very long text needs no
more memory than a piece and its hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_NEXT_WHITE = re.compile(rb"[\x20\x09-\x0D]")
_LOWER = bytes(range(256)).lower()
_PIECE = 1 << 15
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP = _powers(_BASE, 2 * _PIECE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * _PIECE)


def byte_texts(column: pa.Array) -> Iterator[bytes | None]:
    """The values of an Arrow string column as UTF-8 bytes."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py()


def lower_ascii(text: bytes) -> bytes:
    """``text`` with A-Z as a-z and all else unchanged."""
    return text.translate(_LOWER)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each bit of the result depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _pieces(text: bytes) -> Iterator[np.ndarray]:
    start = 0
    while start < len(text):
        end = min(start + _PIECE, len(text))
        if end < len(text):
            white = _NEXT_WHITE.search(text, end)
            end = white.start() if white else len(text)
        yield np.frombuffer(text, np.uint8, end - start, start)
        start = end


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of ``text``, in order.

    A word's hash is the polynomial of its bytes: a difference of two running
    sums over the piece, scaled back by the word's start.
    """
    hashes = [np.empty(0, np.uint64)]
    for piece in _pieces(text):
        inside = np.zeros(len(piece) + 2, np.int8)
        np.logical_and(piece != 0x20, (piece - np.uint8(0x09)) > 4, out=inside[1:-1].view(bool))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        up, down = _UP, _DOWN
        if len(piece) > len(up):  # a single word longer than a piece
            up, down = _powers(_BASE, len(piece)), _powers(int(_DOWN[1]), len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece + np.uint64(1)) * up[: len(piece)], out=sums[1:])
        starts = edges[::2]
        hashes.append(mix((sums[edges[1::2]] - sums[starts]) * down[starts]))
    return np.concatenate(hashes)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive words; none if there are fewer."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total + np.uint64(n))


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The runs of ``n`` words, or the whole sequence as one run if it is shorter; none without words."""
    return ngram_hashes(words, min(n, len(words))) if len(words) else np.empty(0, np.uint64)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed numbers that Spark's ``bigint`` holds, bit for bit."""
    return values.view(np.int64)
