import random
from urllib.parse import urlsplit

from comptoir.llm.queries import url_verdicts
from comptoir.llm.urls import judge_urls

RULES = [("org/", "allow"), ("example.org/bad/", "block"), ("example.org/bad/1", "allow"), ("spam.com/", "block")]


def test_rules_and_parts(spark):
    urls = [
        None, "", "no address", "https://A.Example.ORG/bad/2?x=/y#z", "http://example.org/bad/12", "http://example.org", "ftp://x.org?/bad/",
        "http://notexample.org/bad/", "http://é.net/É/%20#a?b", "http://a.net/b://c", "http://spam.com/x", "http://myspam.com/x", "://h/p",
    ]
    df = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "page_id long, url string, host int")
    got = {r.page_id: r for r in judge_urls(df, RULES).collect()}
    assert len(got) == len(urls)
    assert [got[k].rule for k in range(13)] == [
        None, None, None, "example.org/bad/", "example.org/bad/1", None, None, "org/", None, None, "spam.com/", None, None,
    ]
    assert (got[3].host, got[3].path, got[3].verdict) == ("a.example.org", "/bad/2", "block")
    assert (got[0].host, got[0].path, got[2].host, got[12].host, got[12].path) == ("", "", "", "h", "/p")
    for k in (4, 5, 6, 8, 9):
        parts = urlsplit(urls[k])
        assert (got[k].host, got[k].path) == (parts.netloc.lower(), parts.path)


def test_templates_carry_labels_to_other_pages(spark):
    rules = [(f"shop.com/pills/{k}", "block") for k in range(1, 8)] + [(f"shop.com/help/{k}", "allow") for k in range(1, 8)]
    urls = [f"http://shop.com/{s}/{k}" for s in ("pills", "help") for k in range(100)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: r for r in judge_urls(df, rules).collect()}
    assert got["http://shop.com/pills/0"].rule is None and got["http://shop.com/pills/0"].verdict == "block"
    assert got["http://shop.com/pills/0"].template == "/pills/*"
    assert got["http://shop.com/help/0"].verdict == "allow"
    assert judge_urls(df.limit(0), rules).collect() == []


def test_templates_reach_as_deep_as_the_paths(spark):
    rules = [(f"x.com/a/b/c/d/spam/{k}", "block") for k in range(1, 10)] + [("x.com/a/b/c/d/news/1", "allow")]
    urls = [f"http://x.com/a/b/c/d/{s}/{k}" for s in ("spam", "news") for k in range(100)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: r for r in judge_urls(df, rules).collect()}
    spam, news = got["http://x.com/a/b/c/d/spam/0"], got["http://x.com/a/b/c/d/news/0"]
    assert (spam.rule, spam.verdict, spam.template) == (None, "block", "/*/*/*/*/spam/*")
    assert (news.rule, news.verdict, news.template) == (None, "allow", "/*/*/*/*/news/*")


def test_unjudged_branches_are_not_condemned_by_their_siblings(spark):
    urls = [f"http://x.com/{s}/{k}" for s in ("de", "en") for k in range(100)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {urls[r.page_id]: r for r in judge_urls(df, [("com/de/", "block")]).collect()}
    assert {r.verdict for u, r in got.items() if "/de/" in u} == {"block"}
    assert {(r.rule, r.verdict, r.template) for u, r in got.items() if "/en/" in u} == {(None, "allow", "/en/*")}


def plain_templates(paths, least_share):
    """The template of each path of one host, by nested loops over a dict of path to (labelled, blocked)."""
    split = {p: [x for x in p.split("/") if x] for p in paths}
    named = {}
    for p, parts in split.items():
        named[p] = []
        for level, part in enumerate(parts):
            here = [x[level] for x in split.values() if len(x) > level]
            named[p].append(part if here.count(part) >= least_share * len(here) else None)

    def sums(chosen):
        return len(chosen), sum(paths[p][0] for p in chosen), sum(paths[p][1] for p in chosen)

    templates = {}
    for p, steps in named.items():
        templates[p] = ""
        for level, step in enumerate(steps):
            family = [q for q, x in named.items() if len(x) > level and x[:level] == steps[:level]]
            _, labelled, blocked = sums([q for q in family if named[q][level] == step])
            n, others_labelled, others_blocked = sums([q for q in family if named[q][level] != step])
            a, b = (blocked + 1) / (labelled + 2), (others_blocked + 1) / (others_labelled + 2)
            error = (a * (1 - a) / (labelled + 2) + b * (1 - b) / (others_labelled + 2)) ** 0.5
            differs = (labelled == 0) != (others_labelled == 0) or abs(a - b) > 2 * error
            templates[p] += f"/{step}" if step and n and differs else "/*"
    return templates


def test_same_as_plain_loops(spark):
    """Random paths, one of them far deeper than the rest; rules judge two branches."""
    draw = random.Random(5)
    paths = ["/" + "/".join(draw.choice("abcd") if draw.random() < 0.8 else str(draw.randrange(999)) for _ in range(draw.randrange(5))) for _ in range(300)]
    paths = sorted({*paths, "/a" * 2000})
    rules = [("h.net/a/b", "block"), ("h.net/b", "block"), ("h.net/b/c", "allow"), ("h.net/c/1", "allow")]

    def labels(path):
        fits = [x for x in rules if path.startswith(x[0][5:])]
        return (1, int(max(fits, key=lambda x: len(x[0]))[1] == "block")) if fits else (0, 0)

    paths_labels = {p: labels(p) for p in paths}
    expected = plain_templates(paths_labels, 0.05)
    blocked = sum(b for _, b in paths_labels.values())
    host_share = (blocked + 10 * (blocked + 1) / (len(paths) + 2)) / (len(paths) + 10)
    df = spark.createDataFrame([(k, f"http://h.net{p}") for k, p in enumerate(paths)], "page_id long, url string")
    for r in judge_urls(df, rules).collect():
        path = paths[r.page_id]
        same = [paths_labels[p] for p in paths if expected[p] == expected[path]]
        share = (sum(b for _, b in same) + 10 * host_share) / (sum(a for a, _ in same) + 10)
        assert r.template == expected[path] and abs(r.blocked_share - share) < 1e-9
        if r.rule is None:
            assert r.verdict == ("block" if share >= 0.8 else "allow")


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "http://x.com/a", "p", "t", 3)] * 3 + [(None, None, None, None, None)] * 2
    df = spark.createDataFrame(rows, "page_id long, url string, path string, template string, n int")
    assert sorted(str(r.page_id) + r.path for r in judge_urls(df, RULES).collect()) == ["1/a", "1/a", "1/a", "None", "None"]


def test_query_blocks_the_numbered_english_pages_of_the_example_host(spark, tmp_path):
    urls = ["http://example.org/en/12", "http://www.example.org/es/a", "http://example.org/en/2", "http://x.com/fr/1", "http://x.com/de/1"]
    folder = str(tmp_path)
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    got = [(r.rule, r.verdict) for r in url_verdicts(spark, folder).orderBy("page_id").collect()]
    assert got == [
        ("example.org/en/1", "block"), ("example.org/es/", "block"), ("org/", "allow"), ("com/fr/", "allow"), ("com/de/", "block"),
    ]
