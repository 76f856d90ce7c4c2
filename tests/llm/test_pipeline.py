import os
import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, sf_mid, tmp_path):
    """Invented documents: plain ones, a near copy, a leak, one without letters, and a shared passage."""
    def make(k, n):
        rnd = random.Random(k)
        return " ".join("".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(n))

    passage = make(90, 60)
    texts = {k: make(k, 80) for k in range(10)}
    texts |= {20: make(3, 80) + " end", 21: make(30, 40) + " " + make(50, 30) + " end", 22: "123 456", 23: make(33, 40) + " " + passage, 24: make(34, 40) + " " + passage}
    rows = [(k, t, "de", "a", len(t)) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, make(50, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == before
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert left[0].keys() == texts.keys() - {22}
    assert left[1].keys() == texts.keys() - {22, 20}
    assert left[2][23] == texts[23] and left[2][24].split() == make(34, 40).split()
    assert left[3].keys() == texts.keys() - {22, 20, 21}


def test_documents_without_any_language_stay(spark):
    """Invented documents of a crawl that names no language."""
    rows = [(1, "some plain text", None), (2, "Ein kurzer Satz", None), (3, "123 456", None), (4, "", None), (5, None, None), (6, "\u4f60\u597d", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.identify_language(spark, docs, "")
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 6]


def test_runs_over_given_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    result = corpus_pipeline.run(spark, sf_small)
    assert result.columns == [*docs.columns, "copy"]
    assert 0.5 * docs.count() < result.count() < 1.2 * docs.count()
