import random

import numpy as np

from comptoir.llm import similarity
from comptoir.llm.similarity import index_entries, near_duplicates


def expected_groups(rows, words=5, percent=80):
    sets = []
    for _, text in rows:
        parts = (text or "").lower().split()
        runs = [tuple(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
        sets.append(set(runs))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted(
        (rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
        for i in range(len(rows))
    )


def made_up_rows(seed):
    """Invented texts: copies, edited copies, chains of edits, a passage that many share, odd texts."""
    rnd = random.Random(seed)
    word = lambda: f"w{rnd.randrange(400)}"
    passage = [word() for _ in range(50)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "a b c d e", "A b c d e", "x " * 300, "x " * 400]
    for _ in range(25):
        base = [word() for _ in range(rnd.choice([8, 40, 150, 600]))]
        texts.append(" ".join(base))
        for _ in range(rnd.choice([0, 1, 6])):
            base = list(base)
            for _ in range(rnd.choice([0, 1, 2, 3])):
                base[rnd.randrange(len(base))] = word()
            texts.append(" ".join(base))
    for _ in range(150):
        texts.append(" ".join([word() for _ in range(60)] + passage + [word() for _ in range(20)]))
    family = [word() for _ in range(100)]
    for _ in range(150):
        copy = list(family)
        for _ in range(rnd.choice([1, 1, 2, 3])):
            copy[rnd.randrange(100)] = word()
        texts.append(" ".join(copy))
    rnd.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_comparing_all_pairs(spark):
    rows = made_up_rows(5)
    df = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, size long").repartition(5)
    got = sorted(tuple(r) for r in near_duplicates(df).collect())
    assert got == expected_groups(rows)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "other text")]
    got = [tuple(r) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == sorted([(1, 2, 1), (1, 2, 1), (None, 2, 1), (None, 1, None)], key=str)


def test_short_texts_with_one_word_more(spark):
    """Eight words are four shingles, all of them among the five of a text with one word more."""
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f g h i"), (3, "k l m n o p q r"), (4, "j k l m n o p q r"), (5, "s t u v w x y")]
    got = sorted(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == expected_groups(rows) == [(1, 4, 1), (2, 5, 1), (3, 4, 3), (4, 5, 3), (5, 3, 5)]


def test_small_sets_share_an_entry_with_sets_that_hold_them():
    """Whichever tokens are frequent, and whichever token the smaller set lacks."""
    tokens = np.array([3, 14, 159, 2653, 58979], np.uint64)
    for marks in range(32):
        frequent = np.array([marks >> k & 1 for k in range(5)], bool)
        for k in range(5):
            smaller, reach = index_entries(np.delete(tokens, k), np.delete(frequent, k), 80)
            larger, other_reach = index_entries(tokens, frequent, 80)
            _, i, j = np.intersect1d(smaller, larger, return_indices=True)
            assert ((reach[i] >= 5) & (other_reach[j] >= 4)).any()


def test_texts_of_one_template_form_no_pairs(spark):
    """Texts made up for the test that share 170 of 200 words: alike, but not enough to be linked."""
    shared = [f"t{k}" for k in range(170)]
    rows = [(d, " ".join(shared + [f"own{d}-{k}" for k in range(30)])) for d in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    compared = []
    original = similarity._similar

    def counting(pairs, **options):
        compared.append(pairs.count())
        return original(pairs, **options)

    similarity._similar = counting
    try:
        found = similarity.near_duplicates(documents).collect()
    finally:
        similarity._similar = original
    assert all(x.component_id == x.doc_id for x in found)
    assert sum(compared) <= len(rows)


def test_similar_sets_meet_at_an_entry_that_lets_them():
    """Pairs at the threshold, whichever tokens are frequent, share an entry whose reach covers both sizes."""
    random_ = np.random.default_rng(8)
    for _ in range(3000):
        common = int(random_.integers(4, 400))
        extra = common * 100 // 80 - common
        own = int(random_.integers(0, extra + 1))
        tokens = random_.integers(0, 1 << 63, common + extra).astype(np.uint64)
        frequent = random_.random(len(tokens)) < random_.choice([0, 0.3, 0.9, 1])
        if own == 0 == extra:
            continue
        sides = []
        for mine in (np.r_[:common, common : common + own], np.r_[:common, common + own : common + extra]):
            mine = mine[np.argsort(tokens[mine])]
            sides.append((len(mine), *index_entries(tokens[mine], frequent[mine], 80)))
        (size, entries, reach), (other_size, other_entries, other_reach) = sides
        _, i, j = np.intersect1d(entries, other_entries, return_indices=True)
        assert ((reach[i] >= other_size) & (other_reach[j] >= size)).any()
