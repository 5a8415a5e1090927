"""Main text of web pages by tag-path ratios.

A page is a list of text blocks, each under a path of tags from the root.
Blocks of one kind share a path: all paragraphs of an article, all links of a
menu.  Per path, the text outside links and its punctuation are summed and fused
to a ratio of the best path's.  The ratio is smoothed: paths beside the best one, or within
the element that gathers its text, share its score, so a heading or a short list
profits from the paragraphs it belongs to.  Paths that reach a share of the best score are content.

Names never decide alone.  Elements and class names that mark page furniture
lower the scores below them, and an article element raises them.  Everything takes one
pass over the elements, however deep they are nested.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm.inputs import corpus_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that never hold article text.
SILENT = frozenset("head script style noscript template iframe object svg canvas button select textarea video audio "
                   "map".split())
#: Elements that rarely do.
FURNITURE = frozenset("nav footer aside form dialog menu header".split())
#: Words in a class, id or role that mark page furniture.
MARKS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent "
                  "notice notices gdpr popup modal overlay newsletter subscribe signup nav navbar navigation menu "
                  "breadcrumb breadcrumbs sidebar aside widget footer header masthead comment comments reply replies "
                  "respond disqus share sharing social related recommended recommendations search login pagination "
                  "pager tags hidden complementary contentinfo toolbar".split())
#: Words that may stand beside a mark.  Any other word makes the name mean something else.
PLAIN = frozenset("article articles area bar block bottom box btn buttons center col column container content div entry "
                  "footer form global group icons inner item items left links list main outer page panel post posts "
                  "right row section site slot stories story text thread title top unit wrap wrapper".split())
#: Marks and elements that may also stand around a whole article.
WRAPPERS = frozenset("form header masthead sidebar widget hidden overlay modal notice notices".split())
#: Words that make a header the article's own.
OWN = frozenset("article content entry post story title".split())
ARTICLE = frozenset(("article", "main"))
#: Open elements that a new one closes, and where the search for them ends.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
          "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
PARAGRAPH = ({"p"}, {"article", "body", "div", "td", "li", "blockquote", "section"})
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟।]")
#: Punctuation marks per character that any running text has, so that a few don't outweigh an article without them.
LEAST_MARKS = 0.01
#: Share of the best path's score that makes a path content.
THRESHOLD = 0.1
#: Share of the best score that a path gets from being beside it.
SMOOTHING = 0.5
#: Share of the best path's text that the gathering element holds.
GATHERED = 0.9
#: What page furniture and an article do to the scores below them.
LOWERED, RAISED = 0.001, 10.0

_word = "|".join(sorted(MARKS | PLAIN, key=len, reverse=True))
_NAME = re.compile(rf"(?:({_word})[^a-z]*+)++")


@lru_cache(1 << 14)
def marks_of(name: str) -> frozenset[str]:
    """Marks in a class name or id that has no words but marks and plain ones, such as ``adsbox``."""
    low = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name[:200]).lower().lstrip("-_")
    if not _NAME.fullmatch(low):
        return frozenset()
    words = frozenset(re.findall(_word, low))
    marks = words & MARKS
    return marks - {"header", "masthead"} if words & OWN else marks


class _Element(NamedTuple):
    tag: str
    parent: int
    #: Whether it is marked as furniture, and whether that may stand around an article.
    marked: bool
    wrapper: bool


class _Block(NamedTuple):
    text: str
    #: The innermost element around the text.
    element: int
    #: Characters outside links.
    plain: int


class _Blocks(HTMLParser):
    """Collects the elements of a page and its text blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", 0, False, False)]
        self.open = [0]
        self.count: Counter[str] = Counter()
        self.blocks: list[_Block] = []
        self.parts: list[str] = []
        self.linked = 0
        #: Text before each open inline element that is marked; it goes on after it.
        self.aside: dict[int, tuple[list[str], int]] = {}

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = next((e for e in reversed(self.open) if self.elements[e].tag not in INLINE or self.elements[e].marked), 0)
            self.blocks.append(_Block(text, at, max(len(text) - self.linked, 0)))
        self.parts, self.linked = [], 0

    def close_to(self, n: int) -> None:
        """Close open elements down to the first ``n``."""
        while len(self.open) > n:
            number = self.open[-1]
            tag = self.elements[number].tag
            if tag not in INLINE or number in self.aside:
                self.end_block()
            self.open.pop()
            self.count[tag] -= 1
            if number in self.aside:
                self.parts, self.linked = self.aside.pop(number)

    def close_before(self, tag: str) -> None:
        """Close what a new ``tag`` ends, such as the list item before it."""
        inner, outer = CLOSES.get(tag, PARAGRAPH)
        if any(self.count[t] for t in inner):
            for at in range(len(self.open) - 1, 0, -1):
                if self.elements[self.open[at]].tag in inner:
                    return self.close_to(at)
                if self.elements[self.open[at]].tag in outer:
                    return None

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            self.close_before(tag)
        names = [name for key, value in attrs if key in ("class", "id", "role") and value for name in value.split()]
        marks = frozenset().union(*map(marks_of, names)) | {tag} & FURNITURE
        if self.count["article"] or self.count["main"] or any(OWN & set(re.split("[^a-z]+", name.lower())) for name in names):
            marks -= {"header", "masthead"}
        if any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs):
            marks |= {"hidden"}
        marked = bool(marks) and tag not in ("html", "body", *ARTICLE)
        self.elements.append(_Element(tag, self.open[-1], marked, marks <= WRAPPERS))
        self.open.append(len(self.elements) - 1)
        self.count[tag] += 1
        if marked and tag in INLINE:
            self.aside[self.open[-1]] = (self.parts, self.linked)
            self.parts, self.linked = [], 0

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.count[tag]:
            for at in range(len(self.open) - 1, 0, -1):
                open_tag = self.elements[self.open[at]].tag
                if open_tag == tag:
                    return self.close_to(at)
                if tag in INLINE and open_tag not in INLINE:
                    return None

    def handle_data(self, data):
        if not any(self.count[tag] for tag in SILENT):
            self.parts.append(data)
            if self.count["a"]:
                self.linked += len(data)


def _sums(elements: list[_Element], blocks: list[_Block], size) -> list[int]:
    """Per element, the sum of ``size(block)`` over all blocks inside it."""
    total = [0] * len(elements)
    for block in blocks:
        total[block.element] += size(block)
    for number in range(len(elements) - 1, 0, -1):
        total[elements[number].parent] += total[number]
    return total


def _paths(elements: list[_Element], blocks: list[_Block]) -> tuple[list[int], list[int], list[float], list[bool]]:
    """Number of each element's tag path, and per path the one above, its weight and whether it is in an article.

    The weight is what names do to a path's score.

    A mark that may stand around an article doesn't count if most of the page's text is inside.
    """
    plain = _sums(elements, blocks, lambda b: b.plain)
    path, above, weights, in_article = [0] * len(elements), [-1], [1.0], [False]
    known: dict[tuple[int, str, bool], int] = {}
    for number, (tag, parent, marked, wrapper) in enumerate(elements[1:], 1):
        up = path[parent]
        marked = marked and not (wrapper and 2 * plain[number] > plain[0])
        if tag in INLINE and not marked:
            path[number] = up
            continue
        path[number] = known.setdefault((up, tag, marked), len(weights))
        if path[number] == len(weights):
            above.append(up)
            raised = tag in ARTICLE and not in_article[up]
            weights.append(max(weights[up] * (LOWERED if marked else 1) * (RAISED if raised else 1), 1e-30))
            in_article.append(in_article[up] or tag in ARTICLE)
    return path, above, weights, in_article


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """The content blocks of a page, one per line; empty if there are none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    elements, blocks = parser.elements, parser.blocks
    path, above, weights, in_article = _paths(elements, blocks)
    plain, marks, length = defaultdict(float), defaultdict(float), defaultdict(int)
    for text, element, outside_links in blocks:
        p = path[element]
        length[p] += len(text)
        plain[p] += outside_links * weights[p]
        marks[p] += len(PUNCTUATION.findall(text)) * weights[p] * outside_links / len(text)
    if not blocks or not any(plain.values()):
        return ""
    most = max(plain.values())
    most_marks = max(*marks.values(), most * LEAST_MARKS)
    ratio = {p: (plain[p] / most + marks[p] / most_marks) / 2 for p in plain}
    best = max(ratio, key=ratio.get)

    of_best = _sums(elements, blocks, lambda b: b.plain * (path[b.element] == best))
    gathers = max(number for number, size in enumerate(of_best) if size >= GATHERED * of_best[0])
    inside = [number == gathers for number in range(len(elements))]
    for number in range(1, len(elements)):
        inside[number] |= inside[elements[number].parent]

    def score(block: _Block) -> float:
        p = path[block.element]
        beside = inside[block.element] or above[p] == above[best] or in_article[p] and in_article[best]
        # In an article links are text too; elsewhere lists of links are menus.
        share = 1.0 if in_article[p] else plain[p] / weights[p] / length[p]
        return ratio[p] + SMOOTHING * beside * share * min(weights[p] / weights[best], 1)

    scores = [score(block) for block in blocks]
    bar = threshold * max(scores)
    return "\n".join(block.text for block, value in zip(blocks, scores) if value >= bar)


def extract_pages(pages: DataFrame, html_col: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """Replace ``html_col`` by ``text``, the main text, and its length ``n_chars``.

    A null or empty page has an empty text.  The other columns stay, except
    that columns named like the two results are replaced.
    """
    @F.pandas_udf("string")
    def extract(html):
        return html.map(lambda page: main_text(page, threshold) if isinstance(page, str) else "").astype(object)

    others = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in (html_col.lower(), "text", "n_chars")]
    return pages.select(*others, extract(F.col(html_col)).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(corpus_table(spark, data_dir, "pages").select("page_id", "url", "html"))
