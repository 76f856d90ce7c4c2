import random

from comptoir.llm.passages import remove_repeated_passages


def expected(rows, window=20):
    """Every window of every row compared with all others."""
    words = [(text or "").split() for _, text in rows]
    first = {}
    order = lambda i, k: (float("inf") if rows[i][0] is None else rows[i][0], k)
    for i, own in enumerate(words):
        for k in range(len(own) - window + 1):
            seen = tuple(own[k : k + window])
            first[seen] = min(first.get(seen, order(i, k)), order(i, k))
    out = []
    for i, own in enumerate(words):
        cut = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < order(i, k):
                cut |= set(range(k, k + window))
        out.append((rows[i][0], len(own), len(cut), " ".join(w for k, w in enumerate(own) if k not in cut)))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Invented texts that share passages, repeat themselves, or are copies."""
    rnd = random.Random(seed)
    make = lambda n: [f"w{rnd.randrange(50)}" for _ in range(n)]
    passages = [make(rnd.choice([19, 20, 21, 60])) for _ in range(12)]
    texts = [None, "", "  \n", "one", " ".join(["same"] * 100), " ".join(["same"] * 30), " ".join(make(3000))]
    for _ in range(120):
        parts = [make(rnd.randrange(40)) if rnd.random() < 0.6 else rnd.choice(passages) for _ in range(rnd.randrange(8))]
        texts.append(rnd.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    texts += texts[-9:]
    rnd.shuffle(texts)
    return list(zip(rnd.sample(range(10_000), len(texts)), texts, strict=True))


def result(df):
    return sorted(((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in df.collect()), key=str)


def test_matches_comparing_all_windows(spark):
    rows = made_up_rows(3)
    df = spark.createDataFrame([(i, t, "kept", 5) for i, t in rows], "doc_id long, text string, row string, n_words int")
    got = remove_repeated_passages(df.repartition(4))
    assert got.columns == ["doc_id", "text", "row", "n_words", "n_removed"]
    assert result(got) == expected(rows)
    assert {r.row for r in got.collect()} == {"kept"}


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(f"w{k}" for k in range(25))
    rows = [(2, text), (2, text), (None, text), (3, text.upper())]
    assert result(remove_repeated_passages(spark.createDataFrame(rows, schema))) == expected(rows)
