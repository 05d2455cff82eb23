"""The main text of web pages: the contiguous region that scores highest.

A page is read as a row of blocks of text and of tags. Words score by the element they stand in,
tags score negative; both weights are learned from pages that mark their article up as such. One
linear scan finds the region with the largest sum. The smallest element that holds this region is the
article, so that lists, tables and sections at its ends belong to it; its blocks are the page's text.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import in_small_batches

#: Elements whose content is never text of the page.
UNSEEN = "script|style|title|noscript|template|svg|iframe|object|textarea|select|button"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*(?:>|\Z))|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr img input link meta param source track".split())
#: Names of advertisements, which also stand within a line of text.
ADVERTS = frozenset("ad ads advert adverts advertisement banner sponsor sponsored promo promotion".split())
#: Elements, and words of class or id attributes, that hold no article text.
ASIDE_TAGS = frozenset("nav aside footer form menu dialog".split())
ASIDE_NAMES = ADVERTS | frozenset(
    "cookie cookies consent notice "
    "sidebar nav navbar navigation menu breadcrumb breadcrumbs pagination footer comment comments disqus "
    "reply replies respond share sharing social related newsletter subscribe popup modal widget login".split())
#: Site headers hold no article text either, but an article's own header has its headline.
HEADER = frozenset(["header", "masthead"])
NAMED = ASIDE_NAMES | HEADER
ARTICLE = frozenset(["article", "main"])
#: Names of these elements tell of the page, not of what they hold.
FRAMES = ARTICLE | {"html", "body"}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Names that tell what an element has or lacks, not what it is.
STATES = re.compile(r"(?<![\w-])(?:no|has|with|without)-[\w-]+|[\w-]+-(?:open|closed|enabled|disabled)(?![\w-])", re.IGNORECASE)
ASIDE = "(aside)"

#: Weight of a tag that no labelled page has: less than a single word earns, even for a pair of tags.
UNKNOWN_TAG = -0.1

#: An item is a block of text or a tag: (kind, name of the element, text, whether in an article, depth).
#: The depth counts the elements around it, without html and body.
Item = tuple[str, str, str, bool, int]


def names_of(attributes: str) -> set[str]:
    """Words of the class, id and role of an element that tell what it is."""
    return {w for m in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", STATES.sub("", "".join(m)).lower())}


def items(page: str, by_name: bool = True) -> list[Item]:
    """Blocks and tags of a page in order; unclosed and misplaced tags are tolerated.

    An element is no aside for its name (only if ``by_name``) when it holds a headline, the main element or the first article.
    """
    around: set[int] = set()
    found = list(read(page, by_name, frozenset(), around))
    return list(read(page, by_name, frozenset(around), set())) if around else found


def read(page: str, by_name: bool, frames: frozenset[int], around: set[int]) -> Iterator[Item]:
    """The items of a page; names of the elements that start at ``frames`` don't count.

    Fills ``around`` with the starts of elements that are asides by name, but hold what an aside has not.
    """
    open_elements: list[tuple[str, bool, bool]] = [("body", False, False)]  # name, aside, article
    named: list[tuple[int, int]] = []  # depth and start of the open elements that are asides by name
    places: defaultdict[str, list[int]] = defaultdict(list)  # where the open elements of a name are
    article_seen = False
    text: list[str] = []
    advert, adverts = "", 0  # element of an advertisement within a line, and how many of its name are open

    def depth() -> int:
        return len(open_elements) - 1 - len(places["html"]) - len(places["body"])

    def close(place: int) -> None:
        for name, *_ in open_elements[place:]:
            places[name].pop()
        del open_elements[place:]

    def block() -> Iterator[Item]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            name, aside, article = open_elements[-1]
            yield "word", ASIDE if aside else name, joined, article and not aside, depth()

    end = 0
    for found in TOKEN.finditer(page):
        if not adverts:
            text.append(page[end:found.start()])
        end = found.end()
        name = (found[3] or "").lower()
        if name == "br":
            text.append(" ")
        if name in INLINE and name not in VOID:
            if adverts:
                adverts += (name == advert) * (-1 if found[2] else 1)
            elif not found[2] and names_of(found[4]) & ADVERTS:
                advert, adverts = name, 1
        if not name or name == "br" or name in INLINE:
            continue
        adverts = 0
        yield from block()
        _, aside, article = open_elements[-1]
        within = aside
        if found[2]:
            if places[name]:
                place = places[name][-1]
                _, aside, article = open_elements[place]
                close(place)
        elif name not in VOID:
            if name in ("p", "li") and open_elements[-1][0] == name:  # closed by the next one
                close(len(open_elements) - 1)
                _, aside, article = open_elements[-1]
            while named and named[-1][0] >= len(open_elements):
                named.pop()
            names = names_of(found[4])
            first = name == "article" and not article_seen and not names & ASIDE_NAMES  # comments can be articles too
            article_seen = article_seen or first
            if first or name in ("h1", "main"):
                around.update(start for _, start in named)
                named.clear()
            if not by_name or name in FRAMES or found.start() in frames:
                names = set()
            elif names & NAMED:
                named.append((len(open_elements), found.start()))
            article = article or name in ARTICLE
            aside = (aside or name in ASIDE_TAGS or bool(names & ASIDE_NAMES)
                     or not article and (name in HEADER or bool(names & HEADER)))
            outside = depth()
            places[name].append(len(open_elements))
            open_elements.append((name, aside, article))
        if not (within and aside):  # tags within an aside don't count
            yield ("tag", ASIDE if aside else name, "", article and not aside and name not in ARTICLE,
                   depth() if found[2] or name in VOID else outside)
    if not adverts:
        text.append(page[end:])
    yield from block()


def size(name: str, text: str) -> float:
    """Number of words; scripts without spaces count six characters as a word.

    An aside counts once, however long: an article may go on after it.
    """
    return 1 if name == ASIDE or not text else max(len(text.split()), len(text) / 6)


def learn_weights(pages: DataFrame, sample: int = 5000) -> dict[tuple[str, str], float]:
    """Weights of words and tags, by element, from pages with an ``article`` or ``main`` element.

    About ``sample`` pages are read, chosen by a hash of their id. A weight is the logarithm of how much
    more often such a word or tag stands inside the article than outside; tags never weigh
    more than 0. The driver receives one row per kind of element.
    """
    rows = max(1, pages.count())
    chosen = in_small_batches(pages).where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) / float(1 << 30) < sample / rows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[tuple[str, str, bool]] = Counter()
        for batch in batches:
            for page in batch["html"]:
                found = items(page or "")
                if any(inside for *_, inside, _ in found):
                    for kind, name, text, inside, _ in found:
                        counts[kind, name, inside] += size(name, text)
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["kind", "name", "inside", "n"])

    table = (chosen.select("html").mapInPandas(count, "kind string, name string, inside boolean, n double")
             .groupBy("kind", "name").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inner"),
                                          F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outer")))
    weights = {}
    for kind, name, inner, outer in table.collect():
        odds = max(-4.0, min(4.0, log((inner + 1) / (outer + 1))))
        weights[kind, name] = min(0.0, odds) if kind == "tag" else odds
    return weights


def main_text(page: str | None, weights: dict[tuple[str, str], float]) -> str:
    """Blocks of the best region, joined by a line break; empty if no region scores above 0.

    Where all text stands in elements that are asides by name, names don't count.
    """
    return best_region(items(page or ""), weights) or best_region(items(page or "", by_name=False), weights)


def score(item: Item, weights: dict[tuple[str, str], float]) -> float:
    """What a block or tag adds to its region.

    Text in elements that no labelled page has counts for a little, asides against.
    """
    kind, name, text, *_ = item
    if kind == "tag":
        return weights.get((kind, name), UNKNOWN_TAG) - 0.01
    return weights.get((kind, name), -1.0 if name == ASIDE else 0.5) * size(name, text)


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest sum; (0, 0) if no sum is above 0."""
    best, total, start, run = 0.0, 0.0, 0, (0, 0)
    for i, value in enumerate(scores):
        total += value
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, run = total, (start, i + 1)
    return run


def best_region(found: list[Item], weights: dict[tuple[str, str], float]) -> str:
    """Text of the smallest element around the best run; html and body hold more than an article."""
    start, end = best_run([score(item, weights) for item in found])
    around = min((depth for *_, depth in found[start:end]), default=0)
    if around:
        while start and found[start - 1][-1] >= around:
            start -= 1
        while end < len(found) and found[end][-1] >= around:
            end += 1
    return "\n".join(text for _, name, text, *_ in found[start:end] if text and name != ASIDE)


def extract_main_text(pages: DataFrame, weights: dict[tuple[str, str], float]) -> DataFrame:
    """Add ``text``, the main text of ``html``, and ``n_chars``, its number of code points.

    Character references are decoded, white space within a block becomes one space, blocks are
    joined by one line break. NULL and empty pages, and pages without text, give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, shared.value) for page in batch], dtype=object)

    return in_small_batches(pages).withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("bigint"))
