"""The main text of web pages, cut out of its surroundings as a minimum cut.

A page becomes blocks of text. A linear classifier turns the tags and class names around a block,
and the text itself, into the cost of calling it main text or boilerplate: the capacities that
tie it to the source and the sink. Blocks that follow each other, and those that follow each
other within one element, are tied together, so that a doubtful block goes with its company. The
cheapest labelling of all blocks is the minimum cut between source and sink.

The weights for text are learnt from blocks whose surroundings leave no doubt.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.words import text_chunks
from tremorlake.session import ship_package

SAMPLE_PAGES = 2000
WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]+")

# Elements whose text is not for reading, those without content, and those that do not break a line.
HIDDEN = set("noscript template svg math object canvas select button audio video".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that end an open one of the first group, unless one of the second lies between.
ENDS = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}

# Evidence for main text, as logarithms of odds. Names are the words in class, id and role attributes.
MAIN, CONTENT, BOILERPLATE = 4.0, 1.5, -8.0
MAIN_TAGS = {"article", "main"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "menu", "dialog"}
CONTENT_NAMES = set("article content entry main post story text body prose".split())
BOILERPLATE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promoted promotion banner popup modal overlay cookie cookies "
    "consent gdpr notice notification alert disclaimer newsletter subscribe subscription signup login search searchbox nav navbar navigation navi menu "
    "menubar breadcrumb breadcrumbs pagination pager toolbar topbar sidebar aside rail widget footer copyright legal masthead share sharing social "
    "comment comments commentlist respond reply replies disqus related recommended recommendations complementary contentinfo".split()
)
# A name such as "has-sidebar" or "content-sidebar-wrap" says what lies inside, not what the element is.
ABOUT_LAYOUT = {"has", "with", "without", "no"}
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Weights of a text's features before any are learnt: share in links, logarithm of its words, ends like a sentence, is a heading.
TEXT_WEIGHTS = np.array([-4.0, 0.5, 0.5, 0.5])
SENTENCE_ENDS = tuple(".!?:;…。！？\"”»")
TEXT_LIMIT = 3.0
NEXT_TIE, SIBLING_TIE = 0.5, 1.0


def name_evidence(attributes: dict[str, str], inside: float) -> float:
    """What an element's names say about it, given the evidence of its surroundings."""
    found = 0.0
    for name in " ".join(attributes.get(k, "") for k in ("class", "id", "role")).split():
        words = {w.lower() for w in NAME_WORD.findall(name)}
        content = words & CONTENT_NAMES
        if words & ABOUT_LAYOUT or (content and "wrap" in words):
            continue
        if words & BOILERPLATE_NAMES or ("header" in words and not content and inside <= 0):
            return BOILERPLATE
        found = CONTENT if content else found
    return found


# Comments, elements whose content is no markup, declarations, and tags with their attributes.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(script|style|title|textarea|iframe|xmp)\b.*?(?:</\1\s*>|\Z)|[!?][^>]*(?:>|\Z)
        |(/?)([a-z][^\s/>]*)(?:((?:[^>"']++|"[^"]*"|'[^']*')*+)>|([^>]*)(?:>|\Z)))""",
    re.S | re.I | re.X,
)
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|style|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(?=[\s/]|\Z))""", re.I)


class Element(NamedTuple):
    """An open element, and what holds for all text in it."""

    tag: str
    number: int
    evidence: float = 0.0
    in_form: bool = False
    hidden: bool = False
    linked: bool = False
    heading: bool = False


class PageBlocks:
    """A page's blocks of text in order, each with its evidence, its element's number and its text features."""

    def __init__(self, html: str):
        self.texts: list[str] = []
        self.evidence: list[float] = []
        self.elements: list[int] = []
        self.features: list[tuple[float, ...]] = []
        self.open = [Element("", 0)]
        self.tags: Counter[str] = Counter()
        self.count = 0
        self.parts: list[tuple[str, Element]] = []
        at = 0
        for found in MARKUP.finditer(html):
            if at < found.start():
                self.add_text(html[at : found.start()])
            at = found.end()
            if tag := found[3]:
                if found[2]:
                    self.end_tag(tag.lower())
                else:
                    self.start_tag(tag.lower(), found[4] or found[5] or "")
        self.add_text(html[at:])
        self.end_block()

    def add_text(self, data: str) -> None:
        if data and not self.open[-1].hidden:
            self.parts.append((unescape(data) if "&" in data else data, self.open[-1]))

    def end_block(self) -> None:
        if not self.parts:
            return
        text = WHITE_SPACE.sub(" ", "".join(data for data, _ in self.parts)).strip(" ")
        if text:
            # Inline elements of their own kind count by their share of the text.
            sizes = [(len(data.strip()), e) for data, e in self.parts]
            total = sum(n for n, _ in sizes) or 1
            self.texts.append(text)
            self.evidence.append(sum(n * (e.evidence + BOILERPLATE * e.in_form) for n, e in sizes) / total)
            self.elements.append(self.open[-1].number)
            self.features.append((sum(n for n, e in sizes if e.linked) / total, math.log1p(text.count(" ")), text.endswith(SENTENCE_ENDS), self.parts[0][1].heading))
        self.parts = []

    def leave(self, position: int) -> None:
        """Close the open elements from this position on."""
        for element in self.open[position:]:
            self.tags[element.tag] -= 1
        del self.open[position:]

    def end_implied(self, tag: str) -> None:
        """Close what a new block element ends: a paragraph, or a neighbour such as the list item before."""
        k = len(self.open) - 1
        while self.tags["p"] and self.open[k].tag in INLINE:
            k -= 1
        if self.open[k].tag == "p":
            self.leave(k)
        ended, within = ENDS.get(tag, ((), ()))
        if any(self.tags[t] for t in ended):
            k = next(k for k in reversed(range(len(self.open))) if self.open[k].tag in within or self.open[k].tag in ended or not k)
            if self.open[k].tag in ended:
                self.leave(k)

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
            return
        inline = tag in INLINE
        if not inline:
            self.end_block()
            self.end_implied(tag)
        if tag in VOID or tag in ("html", "head", "body"):
            return
        outer, own, hidden = self.open[-1], 0.0, False
        if attributes:
            given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)}
            own = name_evidence(given, outer.evidence)
            hidden = "hidden" in given or "display:none" in given.get("style", "").replace(" ", "")
        evidence, in_form = outer.evidence + own, (outer.in_form or tag == "form") and own <= 0
        if tag in MAIN_TAGS:
            evidence, in_form = evidence + MAIN, False
        elif tag in BOILERPLATE_TAGS or (tag == "header" and outer.evidence <= 0):
            evidence += BOILERPLATE
        self.count += not inline and tag != "p"
        self.open.append(
            Element(
                tag,
                outer.number if inline or tag == "p" else self.count,
                evidence,
                in_form,
                outer.hidden or hidden or tag in HIDDEN,
                outer.linked or tag == "a",
                outer.heading or tag in HEADINGS,
            )
        )
        self.tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.tags[tag] > 0:
            k = next(k for k in reversed(range(len(self.open))) if self.open[k].tag == tag)
            if tag not in INLINE or all(e.tag in INLINE for e in self.open[k:]):
                self.leave(k)


def fit_weights(features: np.ndarray, counts: np.ndarray, is_main: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on text features, drawn towards TEXT_WEIGHTS. Both classes weigh the same."""
    if not counts[is_main].sum() or not counts[~is_main].sum():
        return TEXT_WEIGHTS
    share = np.where(is_main, counts / counts[is_main].sum(), counts / counts[~is_main].sum()) * min(counts.sum(), 1000.0)
    weights = TEXT_WEIGHTS
    for _ in range(20):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (share * (is_main - chance)) - 10 * (weights - TEXT_WEIGHTS)
        curve = (features * (share * chance * (1 - chance))[:, None]).T @ features + 10 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def cheapest_labels(gains: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are main text in the cheapest labelling: the minimum cut, in doubt with the larger part kept.

    A node costs its gain if it is called boilerplate, or its negative gain if it is called main text,
    and a tie costs its weight if it joins different labels.
    """
    pull = [0.0] * len(gains)
    for a, b, weight in ties:
        pull[a] += weight
        pull[b] += weight
    if all(abs(gain) > p for gain, p in zip(gains, pull)):
        return [gain > 0 for gain in gains]
    near: list[dict[int, float]] = [{} for _ in gains]
    for a, b, weight in ties:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    gains, labels = list(gains), [None] * len(gains)
    # A node whose gain outweighs all its ties is settled, and draws on its neighbours.
    check = list(range(len(gains)))
    while check:
        k = check.pop()
        if labels[k] is None and abs(gains[k]) > sum(near[k].values()):
            labels[k] = gains[k] > 0
            for other in near[k]:
                gains[other] += near[k][other] if labels[k] else -near[k][other]
                del near[other][k]
                check.append(other)
    # Flow from boilerplate to main text along the shortest free paths, for what is left.
    for start in range(len(gains)):
        while labels[start] is None and gains[start] < 0:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                k = queue.popleft()
                for other, room in near[k].items():
                    if room > 0 and other not in came and labels[other] is None:
                        came[other] = k
                        queue.append(other)
                        if gains[other] > 0:
                            end = other
                            break
            if end is None:
                # No flow can ever leave these nodes again.
                for k in came:
                    labels[k] = False
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(-gains[start], gains[end], *(near[a][b] for b, a in zip(path, path[1:])))
            gains[start] += flow
            gains[end] -= flow
            for b, a in zip(path, path[1:]):
                near[a][b] -= flow
                near[b][a] += flow
    return [label is not False for label in labels]


def main_blocks(page: PageBlocks, weights: np.ndarray) -> list[str]:
    """The blocks of a page that are main text."""
    if not page.texts:
        return []
    text = np.clip(np.array(page.features, float) @ weights, -TEXT_LIMIT, TEXT_LIMIT)
    ties = [(k, k + 1, NEXT_TIE) for k in range(len(page.texts) - 1)]
    last: dict[int, int] = {}
    for k, element in enumerate(page.elements):
        if element in last:
            ties.append((last[element], k, SIBLING_TIE))
        last[element] = k
    labels = cheapest_labels((np.array(page.evidence) + text).tolist(), ties)
    return [block for block, label in zip(page.texts, labels) if label]


def learn_weights(pages: DataFrame, sample: int = SAMPLE_PAGES) -> np.ndarray:
    """Learn how main text reads from about `sample` pages, where their elements and names tell it apart.

    Only counts of rounded features reach the driver.
    """
    columns = "links double, words double, ends boolean, heading boolean, is_main boolean"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches, "html"):
            found = []
            for html in rows["html"].to_pylist():
                page = PageBlocks(html or "")
                found += [(round(f[0], 1), round(2 * min(f[1], 10.0)) / 2, bool(f[2]), f[3], e > 0) for f, e in zip(page.features, page.evidence) if abs(e) >= MAIN]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * 5, [pa.float64()] * 2 + [pa.bool_()] * 3)], [c.split()[0] for c in columns.split(", ")])

    every = max(1, pages.count() // sample)
    chosen = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("html")
    counts = np.array(chosen.mapInArrow(read, columns).groupBy("links", "words", "ends", "heading", "is_main").count().collect(), float).reshape(-1, 6)
    return fit_weights(counts[:, :4], counts[:, 5], counts[:, 4] > 0)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each page, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    `pages` has page_id, url and html. Returns page_id, url, text, n_chars (its code points), and how
    many blocks of text the page has (n_blocks) and keeps (n_kept). Character references are decoded,
    white space within a block becomes one blank, and blocks are joined by one in page order. A null or
    empty page, or one without main text, has an empty text. Repeated rows are pages of their own, and
    other columns are not read. Markup may be broken or cut off at any place.
    """
    ship_package(pages.sparkSession)
    weights = learn_weights(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_chunks(batches, "html"):
            found = []
            for html in rows["html"].to_pylist():
                page = PageBlocks(html or "")
                kept = main_blocks(page, weights)
                text = " ".join(kept)
                found.append((text, len(text), len(page.texts), len(kept)))
            made = [pa.array(c, t) for c, t in zip(zip(*found), [pa.string()] + [pa.int64()] * 3)]
            yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], *made], ["page_id", "url", "text", "n_chars", "n_blocks", "n_kept"])

    types = dict(pages.dtypes)
    schema = f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long, n_blocks long, n_kept long"
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
