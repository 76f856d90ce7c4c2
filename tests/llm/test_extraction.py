import os
import re
import time
from html import unescape

from comptoir.llm.extraction import Group, article_text, extract_articles, generalise, mark_article, merge, parse


def test_mismatches_become_slots_optional_and_repeated_groups():
    wrapper = generalise(parse("<div><h1>A</h1><p>x</p></div><div class=foot>same</div>"))
    merge(wrapper, generalise(parse("<div><h1>B</h1><ul><li>1<li>2</ul><p>x</p><p>y</p></div><div class=foot>same</div>")))
    body, foot = wrapper.children
    assert [(x.name, x.optional, x.repeated) for x in body.children] == [("h1", False, False), ("ul", True, False), ("p", False, True)]
    assert body.children[0].children[0].texts == ["A", "B"] and foot.children[0].texts == ["same"]
    assert Group.unpacked(wrapper.packed()).packed() == wrapper.packed()


def test_long_lists_are_aligned_like_short_ones():
    """Two made-up pages share all groups but the first of one and the last of the other."""
    for shared, own in ((5, 2), (600, 100)):
        wrapper, other = Group("page"), Group("page")
        wrapper.children = [Group(f"div n{k}") for k in range(shared + own)]
        other.children = [Group(f"div n{k}") for k in range(own, shared + 2 * own)]
        merge(wrapper, other)
        assert [x.name for x in wrapper.children] == [f"div n{k}" for k in range(shared + 2 * own)]
        assert [x.optional for x in wrapper.children] == [True] * own + [False] * shared + [True] * own


def test_given_pages_match_their_article_element(spark, sf_mid):
    """The given pages hold their text in the blocks of one article element."""
    pages = spark.read.parquet(os.path.join(sf_mid, "pages.parquet"))
    expected = {}
    for r in pages.collect():
        article = re.search(r"<article>(.*?)</article>", r.html or "", re.DOTALL)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        texts = (" ".join(unescape(re.sub(r"<[^>]+>", " ", x)).split()) for x in blocks)
        expected[r.page_id] = "\n".join(x for x in texts if x)
    got = {r.page_id: r for r in extract_articles(pages).collect()}
    assert {k: r.text for k, r in got.items()} == expected
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_pages_without_an_article_element(spark):
    """Invented pages of one host: a menu, a notice and a footer around text that differs."""
    page = (
        "<html><body><div><a href=/a>Home</a> <a href=/b>News</a></div><div>All rights reserved</div><div id=content-{k}><h2>Title {k}</h2>"
        "<p>First &lt;{k}&gt;\n text<br>more<p>Second {k}<div class='reader-comments'><p>Comment {k}</div></div><form>Mail {k}</form></body>"
    )
    rows = [(k, f"http://x.com/{k}", page.replace("{k}", str(k)), "z") for k in range(6)] + [(7, "http://x.com/", None, "z"), (8, None, "", "z"), (9, None, "plain & simple", "z")]
    got = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert got[3] == "Title 3\nFirst <3> text more\nSecond 3"
    assert got[7] == got[8] == "" and got[9] == "plain & simple"
    assert extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def articles(pages):
    """The article of each page of one host."""
    wrapper, *others = (generalise(parse(x)) for x in pages)
    for other in others:
        merge(wrapper, other)
    mark_article(wrapper)
    return ["\n".join(article_text(parse(x), wrapper)) for x in pages]


def test_pages_of_one_host_with_and_without_an_article_element():
    """Invented pages of two templates."""
    with_element = [f"<body><div>Menu</div><article><p>Story {k}</article><div>Imprint</div></body>" for k in range(6)]
    without = [f"<body><div>Menu</div><div class=post><p>Post {k}</div><div>Imprint</div></body>" for k in range(6)]
    assert articles(with_element + without) == [f"Story {k}" for k in range(6)] + [f"Post {k}" for k in range(6)]


def test_containers_named_after_a_sidebar():
    """Invented pages whose body or container has the word in a class; real sidebars and comments go."""
    rest = "<div class=sidebar><p>Tip {k}</div><div id=comments><p>A long comment on the story, number {k}</div>"
    starts = ["<body class='has-sidebar'>", "<body class=sidebar><div>", "<div class='content with-sidebar'>", "<div class=content-sidebar-wrap>"]
    for start in starts:
        for story in ("<article><p>A story of some words {k}</article>", "<div class=post><p>A story of some words {k}</div>"):
            pages = [(start + story + rest).replace("{k}", str(k)) for k in range(10, 16)]
            assert articles(pages) == [f"A story of some words {k}" for k in range(10, 16)], start + story


def test_text_that_all_articles_of_a_host_share_is_no_part_of_them():
    """Invented pages whose article element also holds a line of links to share it."""
    page = "<body><article><h1>News</h1><p>Story {k}</p><div class=meta>Send to a friend</div></article></body>"
    pages = [page.replace("{k}", str(k)) for k in range(12)]
    assert articles(pages) == [f"News\nStory {k}" for k in range(12)]
    # Too few articles, or nothing that varies, tell nothing.
    assert articles(pages[:5])[0] == articles([pages[0]] * 12)[0] == "News\nStory 0\nSend to a friend"


def test_broken_pages_neither_end_nor_stall_the_job(spark):
    """Pages made up to be hard to read, next to a plain one; the time allowed is far below that of quadratic work."""
    hard = {
        1: "<div>" * 100_000 + "deep",
        2: "<div class=sidebar>" * 20_000 + "named",
        3: "open" + " <div class=x" * 80_000,
        4: "quotes" + "<a '\"><b \"x>" * 80_000,
        5: "<h1>" * 50_000 + "headings",
        6: "comments" + "<!-- " * 200_000,
        7: "<script></script" * 60_000,
        8: "&#" + "9" * 6000 + "; &#" + "0" * 5000 + "65;",
        9: "<article><p>plain</article>",
    }
    df = spark.createDataFrame([(k, f"http://{k}.com/", v) for k, v in hard.items()], "page_id long, url string, html string")
    start = time.monotonic()
    got = {r.page_id: r.text for r in extract_articles(df).collect()}
    assert time.monotonic() - start < 100
    assert (got[1], got[2], got[5], got[6], got[8], got[9]) == ("deep", "named", "headings", "comments", "� A", "plain")
    assert got[3].startswith("open <div class=x") and got[4].startswith("quotes")


def test_long_lists_of_groups_are_aligned_in_order():
    """Two pages of 2,000 groups without repetition; the second lacks every tenth."""
    rows = [f"<div class={'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}{'uvwxyz'[k // 100 % 6]}>{k}</div>" for k in range(2000)]
    wrapper = generalise(parse("".join(rows)))
    merge(wrapper, generalise(parse("".join(x for k, x in enumerate(rows) if k % 10))))
    assert len(wrapper.children) == 2000 and [k for k, x in enumerate(wrapper.children) if x.optional] == list(range(0, 2000, 10))
