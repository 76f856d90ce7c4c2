import os

import numpy as np
from pyspark.sql import functions as F

from comptoir.llm.language import SlicedFilter, character_ngrams, held_out, identify, learn


def test_ngrams_and_bitmask_find_every_language_of_an_ngram():
    assert len(character_ngrams("É".encode())) == 1
    assert list(character_ngrams("à, À!".encode()))[::2] == [character_ngrams("à".encode())[0]] * 2
    assert not len(character_ngrams(b" 12 !?")) and not len(character_ngrams(None))
    names = [f"l{k:03d}" for k in range(70)]  # more than one machine word of bits
    grams = {k: character_ngrams(f"w{'abcdefghij'[k % 10]}{'klmnopq'[k // 10]}".encode()) for k in range(70)}
    built = SlicedFilter.build(names, np.concatenate(list(grams.values())), np.repeat(np.arange(70), [len(x) for x in grams.values()]))
    for k, own in grams.items():
        assert built.count(own)[k] >= len(own) - 0.1


def test_held_out_accuracy(spark, sf_mid):
    documents = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    away = held_out(F.col("doc_id"))
    found = identify(documents.where(away), learn(documents.where(~away))).where("lang IS NOT NULL")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 200 and right / total > 0.98


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(1, "the cat and the dog", "en", "x"), (2, None, "en", "x"), (3, "der Hund und die Katze", "de", "x"), (4, "123 !", None, "x"), (None, "the dog", None, "x")]
    df = spark.createDataFrame(rows, schema)
    got = {r.doc_id: r.lang_pred for r in identify(df, learn(df)).collect()}
    assert got == {1: "en", 2: "und", 3: "de", 4: "und", None: "en"}
    empty = spark.createDataFrame([], schema)
    assert identify(empty, learn(empty)).collect() == []
    assert {r.lang_pred for r in identify(df, learn(empty)).collect()} == {"und"}
