"""Main text of web pages, found with a wrapper inferred from all pages of a host.

A wrapper is a union-free regular expression over tags and text. It starts as
one page's token stream and is aligned with the next page's, one after another.
Each mismatch is resolved in one of three ways: different text at the same place
is a slot, a group that only one page has is optional, and a group that follows
itself is repeated. Elements are aligned as whole groups, level by level.

Each task folds its own pages of a host into one wrapper, and the wrappers of
the tasks are folded into one in turn, so a host with very many pages is no more
work for the last step than any other.

Each page is aligned with its host's wrapper, which tells which groups hold the
article. A page with an article or main element has its article there, without
what the wrapper shows to be the same in all articles of the host.

Pages may nest without end or leave any tag open, so no function calls itself
for inner groups, and reading a page takes time in proportion to its length.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.urls import host_and_path
from comptoir.sources.warehouse import stored

_START = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_REST_OF_TAG = re.compile(r"""(?:"[^"]*"|'[^']*'|[^'">])*+>""")
_LONG_REFERENCE = re.compile(r"&#(\d{9,})")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style textarea title noscript iframe template svg".split())
_INLINE = set("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# A start tag of the key ends an open element of these names within the same parent group.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPE = set("ul ol dl table article section main div body html nav aside".split())

# Elements that don't hold the article, by tag and by words of their class, id or role.
_ASIDE_TAGS = set("head nav footer aside form button select menu dialog".split()) | _RAW
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form login menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Of these, names of elements that hold texts of others, however long.
_REPLY_NAMES = frozenset("comment comments disqus related replies reply".split())
# Names with one of these words tell what else the page has or lacks, like has-sidebar.
_TELLS_OF_OTHERS = set("has no with without".split())
_MAIN = {"article", "main"}
_FEW_TEXTS = 8
# Text of articles that may be the same in all articles of a host and still belongs to them.
_PROSE = set("h1 h2 h3 h4 h5 h6 p".split())
# So many articles must have a text before it counts as the same in all.
_ENOUGH_ARTICLES = 10


class Group:
    """An element of a page or of a wrapper; text is a group named ``#`` that holds its words.

    In a wrapper ``texts`` are the different texts seen here, or None for an open
    slot with more than a few; ``seen`` counts all of them.
    """

    __slots__ = ("name", "children", "text", "texts", "seen", "size", "linked", "optional", "repeated", "keep", "fixed", "inside", "held", "places")

    def __init__(self, name: str, text: str | None = None, size: int = 0, linked: int = 0):
        self.name, self.text, self.size, self.linked = name, text, size, linked
        self.children: list[Group] = []
        self.texts, self.seen = None if text is None else [text], 1
        self.optional, self.repeated, self.keep, self.fixed = False, False, True, False
        # Of a page's group: whether it lies in an article element, and how much text of the article it holds.
        self.inside, self.held = False, 0
        # Of a wrapper's group: where its children of each name are.
        self.places: dict[str, list[int]] = {}

    def all_groups(self) -> list[Group]:
        """This group and all groups in it, parents before their children."""
        found = [self]
        for group in found:
            found.extend(group.children)
        return found

    def packed(self) -> list:
        """One row per group, in the order of ``all_groups``."""
        return [[x.name, x.size, x.linked, x.texts, x.seen, x.optional, x.repeated, len(x.children)] for x in self.all_groups()]

    @classmethod
    def unpacked(cls, rows: list) -> Group:
        groups, at = [cls(row[0], None, *row[1:3]) for row in rows], 1
        for group, row in zip(groups, rows, strict=True):
            group.texts, group.seen, group.optional, group.repeated = row[3:7]
            group.children = groups[at : at + row[7]]
            at += row[7]
        return groups[0]


def _name(tag: str, attributes: str) -> str:
    """The tag with its classes, id and role, without numbers that vary from page to page."""
    names = {"-".join(_WORD.findall(x)) for m in _NAMES.finditer(attributes) for x in (m[1] or m[2] or m[3] or "").lower().split()}
    return " ".join([tag, *sorted(names - {""})])


def _tokens(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """The tags of a page, each as (text before it, whether it is an end tag, name, attributes); the last has no name.

    Comments, declarations and what scripts and the like hold are left out. A tag
    ends at the first ``>`` outside of quotes, and is text if none follows. Once a
    quote stays open to the end of the page, that tag and all later ones end at
    their first ``>``.
    """
    at, last_end, quotes_close = 0, page.rfind(">"), True
    while token := _START.search(page, at):
        text = page[at : token.start()]
        if token[1]:
            end = page.find("-->", token.end())
            at = end + 3 if end >= 0 else len(page)
            yield text, False, "", ""
            continue
        if token.start() > last_end:
            break
        rest = _REST_OF_TAG.match(page, token.end()) if token[3] and quotes_close else None
        quotes_close &= bool(rest or not token[3])
        end = rest.end() if rest else page.find(">", token.end()) + 1
        tag = (token[3] or "").lower()
        yield text, bool(token[2]), tag, page[token.end() : end - 1]
        at = end
        if tag in _RAW and not token[2]:
            closing = re.compile(rf"</{tag}\b", re.IGNORECASE).search(page, at)
            at = page.find(">", closing.end()) + 1 if closing else 0
            at = at or len(page)
    yield page[at:].partition("<!--")[0], False, "", ""


def _plain(text: str) -> str:
    """Text with character references decoded and white space as single spaces."""
    # Of a number too large for any character, its first digits say as much.
    short = _LONG_REFERENCE.sub(lambda m: "&#" + (m[1].lstrip("0") or "0")[:9], text)
    return " ".join(html.unescape(short).split())


def parse(page: str) -> Group:
    """The block elements of a page, with the text of each stretch between them as one group."""
    root = Group("page")
    stack, tags = [root], ["page"]
    # Where in the stack the open elements of each name are, and those that end the search for an open element.
    places: dict[str, list[int]] = defaultdict(list)
    scopes = [0]
    parts: list[str] = []
    linked = in_link = 0

    def end_text() -> None:
        nonlocal linked
        if words := _plain("".join(parts)):
            stack[-1].children.append(Group("#", words, len(words), min(linked, len(words))))
        parts.clear()
        linked = 0

    def close(place: int) -> None:
        while len(stack) > place:
            stack.pop()
            places[tags.pop()].pop()
            if scopes[-1] == len(stack):
                scopes.pop()

    for text, closing, tag, attributes in _tokens(page):
        parts.append(text)
        linked += len(text) * (in_link > 0)
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
            continue
        end_text()
        if closing:
            if places[tag]:
                close(places[tag][-1])
            continue
        ended = max((places[x][-1] for x in ("p", *_ENDS.get(tag, ())) if places[x]), default=0)
        if ended > scopes[-1]:
            close(ended)
        if tag in _RAW:
            continue
        group = Group(_name(tag, attributes))
        stack[-1].children.append(group)
        if tag not in _VOID:
            if tag in _SCOPE:
                scopes.append(len(stack))
            places[tag].append(len(stack))
            stack.append(group)
            tags.append(tag)
        in_link = 0
    end_text()
    return root


# ----------------------------------------------------------------- wrappers


def generalise(page: Group) -> Group:
    """A page as a wrapper: groups that follow themselves, alone or in turns of up to three, are folded into one."""
    for group in reversed(page.all_groups()):
        out: list[Group] = []
        for child in group.children:
            out.append(child)
            for old, new in _fold(out):
                merge(old, new)
        group.children = out
    return page


def _fold(groups: list[Group]) -> list[tuple[Group, Group]]:
    """Take the last groups off if they repeat those before them; returns which are to be merged with which."""
    for period in (1, 2, 3):
        last, before = groups[-period:], groups[-2 * period : -period]
        if len(before) == period and [x.name for x in last] == [x.name for x in before]:
            for group in before:
                group.repeated = True
            del groups[-period:]
            return list(zip(before, last, strict=True))
    return []


def merge(wrapper: Group, other: Group) -> None:
    """Align ``other`` with ``wrapper`` and resolve each mismatch in ``wrapper``."""
    # The last pair comes next, so a pair's inner groups are done before the pairs after it.
    pending = [(wrapper, other)]
    while pending:
        old, new = pending.pop()
        if old.texts is not None:
            texts = None if new.texts is None else sorted({*old.texts, *new.texts})
            old.texts = texts if texts and len(texts) <= _FEW_TEXTS else None
        old.seen += new.seen
        old.size += new.size
        old.linked += new.linked
        old.optional |= new.optional
        old.repeated |= new.repeated
        if [x.name for x in old.children] == [x.name for x in new.children]:
            pending.extend(reversed(list(zip(old.children, new.children, strict=True))))
            continue
        aligned: list[Group] = []
        pairs: list[tuple[Group, Group]] = []
        for a, b in _alignment(old.children, new.children):
            if a and b:
                pairs.append((a, b))
            else:
                (a or b).optional = True
            aligned.append(a or b)
            pairs.extend(_fold(aligned))
        old.children = aligned
        pending.extend(reversed(pairs))


def _alignment(a: list[Group], b: list[Group]) -> Iterator[tuple[Group | None, Group | None]]:
    """Pair as many groups of equal names as possible without changing their order."""
    common = _common_ends([x.name for x in a], [x.name for x in b])
    i = j = 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].name == b[j].name:
            yield a[i], b[j]
            i, j = i + 1, j + 1
        elif j == len(b) or (i < len(a) and common(i + 1, j) >= common(i, j + 1)):
            yield a[i], None
            i += 1
        else:
            yield None, b[j]
            j += 1


def _common_ends(a: list[str], b: list[str]) -> Callable[[int, int], int]:
    """A function of i and j: the length of the longest common subsequence of ``a[i:]`` and ``b[j:]``; i must never fall.

    For one i, the lengths for all j are the bits of one number: bit k is 0 where
    ``b[-k - 1:]`` has one more name in common than ``b[-k:]``, if k is not 0. Only some
    of these numbers are kept, and those between two of them are made again when asked for.
    """
    everywhere = (1 << len(b)) - 1
    places: dict[str, int] = defaultdict(int)
    for k, name in enumerate(reversed(b)):
        places[name] |= 1 << k

    def longer(row: int, name: str) -> int:
        same = row & places.get(name, 0)
        return ((row + same) | (row - same)) & everywhere

    step = isqrt(len(a)) + 1
    row = everywhere
    kept = {len(a): row}
    for i in range(len(a) - 1, -1, -1):
        row = longer(row, a[i])
        if i % step == 0:
            kept[i] = row
    rows: dict[int, int] = {}

    def length(i: int, j: int) -> int:
        if i not in rows:
            last = rows.get(i - 1)
            end = min(len(a), (i // step + 1) * step)
            rows.clear()
            if last is not None:
                rows[i - 1] = last
            rows[end] = kept[end]
            for k in range(end - 1, i - 1, -1):
                rows[k] = longer(rows[k + 1], a[k])
        return len(b) - j - (rows[i] & ((1 << (len(b) - j)) - 1)).bit_count()

    return length


@lru_cache(100_000)
def _named(name: str, words: frozenset[str]) -> bool:
    """Whether a class, id or role of a group has one of the words and speaks of the group itself."""
    tag, *names = name.split(" ")
    parts = [x.split("-") for x in names]
    return tag not in ("html", "body") and any(not words.isdisjoint(x) and _TELLS_OF_OTHERS.isdisjoint(x) for x in parts)


def _aside(name: str, in_article: bool) -> bool:
    """Whether a group never holds the article."""
    tag = name.split(" ")[0]
    return tag in _ASIDE_TAGS or (tag == "header" and not in_article) or _named(name, _REPLY_NAMES)


def _varies(text: Group) -> bool:
    """Whether a text isn't one of a few that come again on page after page."""
    return text.texts is None or text.seen <= 2 * len(text.texts)


def _is_main(group: Group) -> bool:
    return group.name.split(" ")[0] in _MAIN


def _outside_asides(group: Group) -> Iterator[Group]:
    """The text groups outside of groups of other use, and article and main elements without what they hold."""
    pending = [group]
    while pending:
        group = pending.pop()
        if group.name == "#" or _is_main(group):
            yield group
        else:
            pending.extend(x for x in group.children if not _aside(x.name, False))


def mark_article(wrapper: Group) -> Group:
    """Set on each text group of a wrapper whether pages have their article there.

    ``keep`` is for pages without an article or main element: their article is
    the text that varies between pages and isn't mostly links, or all text if
    none does. ``fixed`` is for article and main elements: text outside of
    headings and paragraphs that is the same in all of a host's articles, while
    other text there varies, isn't part of them.
    """
    parts = list(_outside_asides(wrapper))
    varied = any(x.name == "#" and _varies(x) for x in parts)
    for group in wrapper.all_groups():
        group.places = {}
        for k, child in enumerate(group.children):
            group.places.setdefault(child.name, []).append(k)
            if child.name == "#":
                child.keep = not varied or (_varies(child) and 2 * child.linked < child.size)
    for main in (x for x in parts if _is_main(x)):
        groups = main.all_groups()
        if any(x.name == "#" and _varies(x) for x in groups):
            for group in groups:
                for child in group.children if group.name.split(" ")[0] not in _PROSE else []:
                    child.fixed = child.texts is not None and len(child.texts) == 1 and child.seen >= max(main.seen, _ENOUGH_ARTICLES)
    return wrapper


def _matches(page: Group, wrapper: Group) -> Iterator[tuple[Group, Group | None]]:
    """Each group of a page with its group of the wrapper; groups within one that has none are left out."""
    pending = [(page, wrapper)]
    while pending:
        group, model = pending.pop()
        at = 0
        for child in group.children:
            match = None
            if places := model.places.get(child.name):
                # The next group of this name; after the last one a repetition starts over.
                k = bisect_left(places, at)
                at = places[k] if k < len(places) else places[0]
                match = model.children[at]
                pending.append((child, match))
            yield child, match


def article_text(page: Group, wrapper: Group) -> Iterator[str]:
    """The text blocks of a page's article, in page order; ``wrapper`` comes from ``mark_article``.

    A group named like a sidebar or menu is left out unless it holds most of the text.
    """
    groups = page.all_groups()
    for group in groups:
        group.inside |= _is_main(group)
        for child in group.children:
            child.inside = group.inside
    has_article = any(map(_is_main, _outside_asides(page)))
    if has_article:
        for group in groups:
            group.keep = group.inside or group.name != "#"
    for group, match in _matches(page, wrapper):
        if has_article:
            group.keep &= not (match and match.fixed)
        else:
            group.keep = match is not None and match.keep

    for group in reversed(groups):
        inner = (x.held for x in group.children if x.keep and not _aside(x.name, group.inside))
        group.held = group.size if group.name == "#" else sum(inner)
    pending = [page]
    while pending:
        group = pending.pop()
        if group.name == "#":
            yield group.text
        pending.extend(
            x
            for x in reversed(group.children)
            if x.keep and not _aside(x.name, group.inside) and (not _named(x.name, _ASIDE_NAMES) or 2 * x.held > page.held)
        )


# ----------------------------------------------------------------- all pages


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of a batch."""
    for batch in batches:
        found: dict[str, Group] = {}
        for host, page in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            own = generalise(parse(page))
            if host in found:
                merge(found[host], own)
            else:
                found[host] = own
        yield _wrapper_rows(found)


def _wrapper_rows(found: dict[str, Group]) -> pa.RecordBatch:
    packed = [json.dumps(x.packed(), ensure_ascii=False) for x in found.values()]
    return pa.RecordBatch.from_pydict({"host": pa.array(list(found), pa.string()), "wrapper": pa.array(packed, pa.string())})


def _one_wrapper(table: pa.Table) -> pa.Table:
    first, *others = (Group.unpacked(json.loads(x)) for x in sorted(table["wrapper"].to_pylist()))
    for other in others:
        merge(first, other)
    return pa.Table.from_batches([_wrapper_rows({table["host"][0].as_py(): first})])


@lru_cache(1000)
def _marked(wrapper: str) -> Group:
    return mark_article(Group.unpacked(json.loads(wrapper)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            "\n".join(article_text(parse(page), _marked(wrapper))) if page and wrapper else ""
            for page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
        ]
        yield pa.RecordBatch.from_pydict(
            {
                "page_id": batch.column(0),
                "url": batch.column(1),
                "text": pa.array(texts, pa.string()),
                "n_chars": pa.array([len(x) for x in texts], pa.int64()),
            }
        )


def extract_articles(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` with the article of every page (``page_id``, ``url``, ``html``).

    Blocks are joined by line feeds; inside a block, white space is one space
    and character references are decoded. Pages without ``html`` and pages
    without an article have an empty text. Pages without a host are taken as
    pages of one host. Other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host_and_path(F.col("url").cast("string"))[0].alias("host")
    )
    wrappers = stored(
        rows.where("html != ''")
        .select("host", "html")
        .mapInArrow(_wrappers, "host string, wrapper string")
        .groupBy("host")
        .applyInArrow(_one_wrapper, "host string, wrapper string"),
        "wrappers",
    )
    return (
        rows.join(wrappers, "host", "left")
        .select("page_id", "url", "html", "wrapper")
        .mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
    )
