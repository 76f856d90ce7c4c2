"""Byte-pair encoding by chunks against the tokenizer on whole texts."""

import os
import random
from pathlib import Path

import pytest

from comptoir.llm import encoding


@pytest.fixture(scope="module")
def definition():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def made_up_text(random_: random.Random) -> str:
    """A text made up for the test, of pieces in which a cut is hard to repair."""
    pieces = [
        "the ", "  ", "\n\n", "\t", "we're", "'ll", "'", "don't", "1234567", "x" * 300, " " * 200, "===" * 50, "é", "😀", "日本語", "ſ", " ",
        "<|endoftext|>", "<|endof", "text|>", "ab1" * 40, "Überraschung ", ", ", "\r\n", "é", "\x00", "word ",
    ]
    return "".join(random_.choice(pieces) for _ in range(random_.randrange(1, 60)))


@pytest.mark.parametrize("size", [1, 7, 40])
def test_any_cuts_are_repaired(definition, size):
    words = encoding.vocabulary(definition)
    random_ = random.Random(size)
    for _ in range(300):
        text = made_up_text(random_)
        chunks, start = [], 0
        while start < len(text):
            end = start + random_.randint(1, 2 * size)
            chunks.append(text[start:end].encode())
            start = end
        joiner = encoding.Joiner(words)
        for ids, begins in words.encode(chunks):
            joiner.add(ids, begins)
        assert joiner.finish().tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_follow_the_content():
    random_ = random.Random(5)
    shared = "".join(random_.choice("abcdefgh é") for _ in range(50_000)).encode()
    one, other = encoding.cut_text(b"a beginning" + shared), encoding.cut_text(b"another, longer one " * 30 + shared + b" and an end")
    assert b"".join(one) == b"a beginning" + shared
    assert len(set(one) & set(other)) > 0.9 * len(one)
    assert all(x.decode() for x in one)
    assert encoding.cut_text(b"") == []


def test_texts_round_trip(spark, definition):
    words = encoding.vocabulary(definition)
    random_ = random.Random(1)
    texts = [made_up_text(random_) * 20 for _ in range(20)] + [None, "", " ", "a" * 20_000]
    rows = spark.createDataFrame([(x, x) for x in texts * 2], "text string, ids string")
    encoded = encoding.encode_texts(rows, definition)
    found = {x.text: x.ids for x in encoding.decode_tokens(encoded, definition).collect()}
    assert found == {x: words.tokenizer.encode(x, add_special_tokens=False).ids for x in texts if x}
    assert encoding.encode_texts(rows.limit(0), definition).count() == 0
