import random
from collections import Counter

from comptoir.llm.contamination import find_benchmark_items


def similarity(a, b, words=5):
    runs = lambda x: Counter(tuple(x[i : i + words]) for i in range(max(1, len(x) - words + 1)))
    x, y = runs(a), runs(b)
    return (x & y).total() / (x | y).total()


def test_finds_what_comparing_all_windows_finds(spark):
    """Invented texts with whole, edited and partial items."""
    rnd = random.Random(8)
    make = lambda n: [f"w{rnd.randrange(300)}" for _ in range(n)]
    items = [make(rnd.choice([3, 12, 30, 60])) for _ in range(25)]
    documents = [[], make(2000)]
    for _ in range(120):
        item = list(rnd.choice(items))
        for _ in range(rnd.choice([0, 0, 1, 2])):
            item[rnd.choice([0, -1, rnd.randrange(len(item))])] = "Changed"
        cut = item[: rnd.choice([len(item), len(item), len(item) // 2])]
        documents.append(make(rnd.randrange(80)) + cut + make(rnd.randrange(80)))
    expected = {}
    for i, doc in enumerate(documents):
        doc = [w.lower() for w in doc]
        for k, item in enumerate(items):
            found = [similarity(doc[s : s + len(item)], item) for s in range(len(doc) - len(item) + 1)]
            if found and max(found) >= 0.8:
                expected[i, k] = (round(max(found), 9), found.index(max(found)), len(item))
    schema = "doc_id long, text string, item_id long"
    df = spark.createDataFrame([(i, " ".join(d), 0) for i, d in enumerate(documents)], schema)
    benchmark = spark.createDataFrame([(k, " ".join(x).upper()) for k, x in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 9), r.start_word, r.n_words) for r in find_benchmark_items(df, benchmark).collect()}
    assert got == expected and len(expected) > 40


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, None), (2, " "), (7, "A b c d e f"), (7, "A b c d e f")], "item_id long, text string")
    got = [(r.doc_id, r.item_id, r.similarity) for r in find_benchmark_items(docs, items).collect()]
    assert sorted(got, key=str) == [(3, 7, 1.0), (3, 7, 1.0), (None, 7, 1.0)]
    assert find_benchmark_items(docs, items.limit(0)).collect() == []
    assert find_benchmark_items(docs.limit(0), items).collect() == []
