import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from comptoir.llm.markov import Model, expected_counts, log10_likelihoods, score_texts, stretches


def made_up_model(states=3, classes=5, seed=1):
    rnd = np.random.default_rng(seed)
    share = lambda *shape: (x := rnd.uniform(0.1, 1, shape)) / x.sum(-1, keepdims=True)
    return Model(share(states), share(states, states), share(states, classes))


def plain_forward(model, sequence):
    state, total = model.start, 0.0
    for x in sequence:
        state = (state @ model.moves) * model.emits[:, x]
        total += math.log10(state.sum())
        state = state / state.sum()
    return total


def test_likelihood_is_that_of_the_plain_recursion():
    model, rnd = made_up_model(), np.random.default_rng(2)
    sequences = [rnd.integers(0, 5, n) for n in (1, 2, 63, 64, 65, 500, 3)]
    assert np.allclose(log10_likelihoods(model, sequences), [plain_forward(model, x) for x in sequences])


def test_training_never_lowers_the_likelihood():
    model, rnd = made_up_model(), np.random.default_rng(3)
    rows, _ = stretches([np.arange(n) // 7 % 5 for n in rnd.integers(20, 64, 50)], 5)
    sequences = [r[r < 5] for r in rows]
    before = log10_likelihoods(model, sequences).sum()
    for _ in range(5):
        start, moves, emits = np.split(expected_counts(model, rows), [3, 12])
        share = lambda x: x / x.sum(-1, keepdims=True)
        model = Model(share(start), share(moves.reshape(3, 3)), share(emits.reshape(3, 5)))
        after = log10_likelihoods(model, sequences).sum()
        assert after >= before - 1e-6
        before = after


def test_word_scores_and_counts(spark):
    """Invented texts; the plain word model is worked out from exact counts."""
    rnd = random.Random(4)
    texts = [None, "", " \n", "Éa éa A a", *(" ".join(f"W{int(rnd.paretovariate(0.7))}" for _ in range(rnd.randrange(200))) for _ in range(80))]
    rows = [*enumerate(texts), (4, texts[4]), (4, texts[4]), (None, "w1 w2")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, key int").repartition(3)
    got = score_texts(df, F.crc32(F.col("doc_id").cast("string")) % 7 == 2, rounds=2).collect()
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not out(i) for w in tokens(t))
    n, v = counts.total(), len(counts)
    expected = {}
    for i, t in rows:
        words = tokens(t)
        base = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words)
        expected[i] = (out(i), len(words), sum(counts[w] > 0 for w in words), n, base)
    assert len(got) == len(rows)
    for r in got:
        *exact, base = expected[r.doc_id]
        assert [r.held_out, r.n_tokens, r.n_known, r.train_tokens] == exact
        assert abs(r.base_score - base) < 1e-6 and r.score < 0


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).collect() == []
