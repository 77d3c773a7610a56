"""Main text of web pages by scoring the element tree.

Each block of text gives points for its length and its commas to the elements that hold it, the
nearest most; an element's points are discounted by the share of its text inside links. The best
element is kept, and beside it and its ancestors everything that isn't mostly links, however short.
If it lies in an article, the whole article is kept, so no section or title is lost.
Menus, page headers and footers, side columns, notices, adverts, forms, reader comments, scripts
and styles don't count: they are known by their element or by a whole class, id or role name such as
"sidebar" or "main-menu". A name never costs the article: an element so named still counts if it is
or holds an article, or holds most of the page's running text.

Defined results: a null or empty page, and a page without text outside such parts, gives the
empty string. Text is never cut. Unclosed and stray tags, comments and truncated pages are read as
browsers do in the usual cases. Time and memory are in line with a page's size, however deeply it is
nested: what depends on the elements around one is kept with it, and sums are passed up once at the end.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"  # closes itself
    r"|<(script|style|template|textarea|noscript|svg|iframe|object|select)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-z][^\s/>]*+)([^>]*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
BLOCKS = frozenset("address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split())
NEVER = frozenset("aside button dialog footer form head menu nav title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of the listed ones begins inside the same list, table or flow.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
SCOPES = frozenset("ul ol dl table".split())
#: Words that name unwanted parts, by how much running text or how many articles of their own such parts tend to hold.
ASIDE = {word: level for level, words in enumerate((
    "banner notice alert menu nav navbar navigation breadcrumb breadcrumbs pager pagination sidebar side widget footer masthead "
    "share sharing social subscribe signup login search overlay promo",
    "related",
    "ad ads advert adverts advertisement sponsor sponsored cookie cookies consent popup modal newsletter",
    "comment comments disqus replies respond"), 1) for word in words.split()}
RELATED, ADDED, COMMENTS = 2, 3, 4  # levels
#: Words that may stand beside them in a name, as in "site-footer".
PLACES = frozenset("area article bar block bottom box buttons container entry icons inner left links list main page post primary right secondary "
                   "section site top wrap wrapper".split())
NAMED = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@lru_cache(10_000)
def _aside(names: str) -> int:
    """The highest level in ``ASIDE`` of the names that consist of such words and places only; 0 if there is none."""
    level = 0
    for name in names.lower().split():
        words = [w for w in re.split("[-_]+", name) if w and not w.isdigit() and w not in PLACES]
        if words and all(w in ASIDE for w in words):
            level = max(level, *(ASIDE[w] for w in words))
    return level


def _named_aside(tag: str, attrs: str) -> int:
    if not attrs or tag in ("html", "body", "main"):
        return 0
    level = max((_aside(m.strip("\"'")) for m in NAMED.findall(attrs)), default=0)
    return min(level, 1) if tag == "article" and level < COMMENTS else level


def _never(tag: str, attrs: str, in_article: bool) -> bool:
    if tag in NEVER or tag == "header" and not in_article:
        return True
    return bool(attrs) and tag not in ("html", "body", "main") and bool(HIDDEN.search(attrs))


def _unclosed(m: re.Match) -> bool:
    """Whether a comment, or an element whose text doesn't count, runs on to the end of the page."""
    if m[1]:
        return not re.search(rf"</{m[1]}\s*>\Z", m[0], re.I)
    return m[0].startswith("<!--") and not m[0].endswith("-->")


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by an empty line."""
    if not page:
        return ""
    tags, parents, blocks, spared = _read(page, frozenset())
    if spared:
        tags, parents, blocks, _ = _read(page, spared)
    return "\n\n".join(_best_blocks(tags, parents, blocks))


def _read(page: str, spared: frozenset[int]) -> tuple[list[str], list[int], list[tuple[int, str, int]], frozenset[int]]:
    """Tags and parents of the elements, the blocks of text, and the places of elements whose names must not count.

    ``spared`` holds such places from an earlier reading.
    """
    tags, parents, skipped = [""], [0], [False]  # the element tree; 0 is the page
    is_open: Counter[str] = Counter()  # open elements by tag
    in_article = [False]
    paragraph: list[int] = [0]  # the outermost p around an element in its list or table; 0: none
    items: list[dict[str, int]] = [{}]  # and the nearest li, dt, dd, tr, td and th, by tag
    never, levels, plain, in_links = [False], [0], [0], [0]  # plain and in_links: characters right inside an element
    named: dict[int, int] = {}  # place of each element that is skipped by its name
    blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
    here, link, linked, texts, done = 0, False, 0, [], 0

    def flush() -> None:
        nonlocal linked, texts
        if texts:
            text = " ".join("".join(texts).split())
            if text:
                blocks.append((here, text, linked))
            texts, linked = [], 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not never[here]:
            (in_links if link else plain)[here] += len(raw.strip())
        if raw and not skipped[here]:
            texts.append(unescape(raw) if "&" in raw else raw)
            linked += len(raw.strip()) if link else 0

    def close() -> None:
        nonlocal here
        is_open[tags[here]] -= 1
        here = parents[here]

    last, m = page.rfind(">") + 1, None  # no tag can begin behind it, only a comment
    for m in TOKEN.finditer(page, 0, last):
        add(page[done:m.start()])
        done = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        closing, attrs = m[2] or m[5], (m[4] or m[7] or "")
        if tag == "a":
            link = not closing
        elif tag == "br" and texts:
            texts.append(" ")
        if closing:
            if is_open[tag]:
                if tag in BLOCKS:
                    flush()
                while tags[here] != tag:
                    close()
                close()
                link = link and tag not in BLOCKS
            continue
        if tag in VOID and tag != "hr":
            continue
        block = tag in BLOCKS
        if block:
            flush()
            ended = max((at for kind, at in items[here].items() if tag in CLOSED_BY[kind]), default=0) or paragraph[here]
            while ended and here >= ended:
                close()
        if tag == "hr":
            continue
        out, level = never[here] or _never(tag, attrs, in_article[here]), _named_aside(tag, attrs)
        bad = skipped[here] or out or level > 0 and m.start() not in spared
        if block or bad:  # other inline elements are only markup
            if block:
                flush()
            tags.append(tag)
            parents.append(here)
            skipped.append(bad)
            never.append(out)
            levels.append(max(levels[here], level))
            plain.append(0)
            in_links.append(0)
            is_open[tag] += 1
            in_article.append(in_article[here] or tag in ("article", "main"))
            own = {} if tag in SCOPES else items[here]
            items.append({**own, tag: len(tags) - 1} if tag in CLOSED_BY else own)
            paragraph.append(0 if tag in SCOPES else paragraph[here] or (len(tags) - 1 if tag == "p" else 0))
            here = len(tags) - 1
            if level and not out:
                named[here] = m.start()
    if not (m and done == last and _unclosed(m)):
        add(page[done:].split("<!--", 1)[0])
    flush()
    return tags, parents, blocks, _spared(tags, parents, levels, plain, in_links, named) if named and not spared else spared


def _spared(tags: list[str], parents: list[int], levels: list[int], plain: list[int], in_links: list[int], named: dict[int, int]) -> frozenset[int]:
    """Places of the named elements that are or hold an article, or hold most of the running text.

    Comments and notices can be longer than the article, so their text counts only if there is no
    other; related texts can be articles themselves, and count as such only if there is no other.
    """
    own = [n if level < ADDED else 0 for n, level in zip(plain, levels)]
    running = own if any(own) else plain[:]
    whole, links = plain[:], in_links[:]
    for i in range(len(tags) - 1, 0, -1):  # children come after their parents
        for sums in (running, whole, links):
            sums[parents[i]] += sums[i]
    articles = [i for i, tag in enumerate(tags) if tag == "article" and whole[i] > links[i]]
    holds = set()
    for at in [i for i in articles if levels[i] < RELATED] or [i for i in articles if levels[i] < ADDED]:
        while at and at not in holds:
            holds.add(at)
            at = parents[at]
    return frozenset(place for i, place in named.items() if i in holds or 2 * running[i] > running[0])


def _best_blocks(tags: list[str], parents: list[int], blocks: list[tuple[int, str, int]]) -> list[str]:
    if not blocks:
        return []
    points, size, links = [0.0] * len(tags), [0] * len(tags), [0] * len(tags)
    below = [0.0] * len(tags)  # points from the blocks right inside, of which a parent gets all and each further ancestor half as many
    for at, text, linked in blocks:
        value = 1 + text.count(",") + min(len(text) / 100, 3.0)
        if tags[at] not in ("p", "pre", "td", "blockquote", "li") and tags[at] not in HEADINGS:
            points[at] += value  # text right inside a container
        elif tags[at] in HEADINGS:
            value = 0.0
        below[at] += value
        size[at] += len(text)
        links[at] += linked
    passed = [0.0] * len(tags)
    for i in range(len(tags) - 1, 0, -1):  # children come after their parents
        passed[parents[i]] += below[i] + passed[i] / 2
        points[i] += passed[i]
        size[parents[i]] += size[i]
        links[parents[i]] += links[i]
    points[0] += passed[0]
    score = [p * (1 - min(1.0, k / max(1, n))) for p, n, k in zip(points, size, links)]
    holders = [i for i in range(len(tags)) if size[i] and tags[i] not in ("p", *HEADINGS)] or [0]
    best = max(holders, key=lambda i: (score[i], -i))
    at = best
    while at:  # the outermost article or main part around it
        if tags[at] in ("article", "main"):
            best = at
        at = parents[at]
    kept, above, at = {best}, set(), best
    while at and tags[best] not in ("article", "main"):
        at = parents[at]
        above.add(at)
    for i in range(1, len(tags)):  # siblings of the best element and of its ancestors
        if parents[i] in above and i not in above and links[i] < size[i] / 2:
            kept.add(i)
    inside = [False] * len(tags)
    for i in range(len(tags)):  # parents come before their children
        inside[i] = i in kept or (i > 0 and inside[parents[i]])
    return [text for at, text, linked in blocks if inside[at] or at in above and linked < len(text) / 2]


def main_text_of(html: Column) -> Column:
    """The main text of each page; empty if there is none."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(html)
