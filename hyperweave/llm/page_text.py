"""Main text of web pages by the ratios of text to tag paths.

A page is read as blocks of text, each with its path of tags from the root. Text
of an article comes in long, punctuated blocks that share few paths; menus, bars
and notices come in short ones. Length and punctuation are summed up per path,
divided by the blocks on it, smoothed along the page and fused into one value;
the blocks above the page's spread are content. The element that holds them is
the article, of which all blocks stay but those that name themselves something else.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements within a block of text; all others begin a block of their own.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, up to their end tag.
RAW = {t: re.compile(f"</{t}(?=[\\s/>]|\\Z)", re.I) for t in "script style title textarea noscript iframe noembed noframes xmp".split()}
#: Elements that are never part of an article. A header is one of an article's parts only inside it.
ASIDE = set("aside button canvas datalist dialog fieldset footer form head header menu nav object select svg template".split())
#: Words of class, id or role that mark page parts other than the article.
PART_WORDS = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies copyright dialog disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice notification outbrain pager pagination popup promo promotion recommended related search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription taboola toolbar widget".split()
)
COMMENT_WORDS = set("comment comments discussion disqus replies reply respond".split())
#: Start tags that close an open element of the same group, if none of the given holders lies between.
CLOSED_BY_NEXT = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table")}
CLOSED_BY_NEXT |= {t: ("td th", "table tr") for t in ("td", "th")} | {t: ("thead tbody tfoot", "table") for t in ("thead", "tbody", "tfoot")}
CLOSED_BY_NEXT = {t: (set(same.split()), set(holders.split())) for t, (same, holders) in CLOSED_BY_NEXT.items()}

#: A comment, a tag with its attributes, or another declaration. What the page's end cuts off counts as closed.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""", re.S
)
NAMES = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
MARKS = re.compile(r"[.,;:!?…。、，！？؟،।]")


class Page:
    """Elements of a page in order and its blocks of text.

    The elements inside one are those that follow it up to its ``last``. ``aside``
    is 1 for other parts than the article and 2 for comments.
    """

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.last, self.aside, self.paths = ["html"], [-1], [0], [0], [0]
        self.known_paths: dict[tuple[int, str], int] = {}
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.pieces: list[str] = []
        self.linked = self.links = 0
        self.read(source)
        self.end_block()
        self.close(0)

    def read(self, source: str) -> None:
        at = 0
        while found := MARKUP.search(source, at):
            self.add_text(source[at : found.start()])
            at = found.end()
            closing, tag, attributes = found.groups()
            if not tag:
                continue
            tag = tag.lower()
            if tag in RAW and not closing:
                end = RAW[tag].search(source, at)
                at = end.start() if end else len(source)
            elif tag in INLINE:
                if tag == "br":
                    self.pieces.append(" ")
                elif tag == "a":
                    self.links = 0 if closing else 1
            elif tag not in RAW:
                self.end_block()
                if closing:
                    self.close_tag(tag)
                elif tag not in VOID:
                    self.open_tag(tag, attributes)
        self.add_text(source[at:])

    def add_text(self, text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            self.pieces.append(text)
            self.linked += len(text) * self.links

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1], text, self.linked))
        self.pieces, self.linked = [], 0

    def open_tag(self, tag: str, attributes: str) -> None:
        if self.tags[self.open[-1]] == "p":
            self.close(len(self.open) - 1)
        same, holders = CLOSED_BY_NEXT.get(tag, ((), ()))
        for depth in range(len(self.open) - 1, 0, -1) if same else ():
            if self.tags[self.open[depth]] in holders:
                break
            if self.tags[self.open[depth]] in same:
                self.close(depth)
                break
        names = " ".join("".join(x) for x in NAMES.findall(attributes)) if "=" in attributes else ""
        words = {w.lower() for w in WORD.findall(names)}
        wrapper = tag in ("body", "html", "main") or (tag == "header" and any(self.tags[e] in ("article", "main") for e in self.open))
        aside = 0 if wrapper else 2 if not words.isdisjoint(COMMENT_WORDS) else int(tag in ASIDE or not words.isdisjoint(PART_WORDS))
        if tag in ("article", "main") and not aside:
            self.clear_wrappers()
        parent = self.open[-1]
        path = self.known_paths.setdefault((self.paths[parent], f"{tag} {names}"), len(self.known_paths) + 1)
        self.open.append(len(self.tags))
        for column, value in zip((self.tags, self.parents, self.last, self.aside, self.paths), (tag, parent, 0, aside, path), strict=True):
            column.append(value)

    def clear_wrappers(self) -> None:
        """What holds an article isn't a part beside it, whatever its name, unless it holds comments."""
        if all(self.aside[element] < 2 for element in self.open):
            for element in self.open:
                self.aside[element] = 0

    def close_tag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self.close(depth)
                break

    def close(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.last[element] = len(self.tags) - 1
        del self.open[depth:]


def main_text(source: str | None) -> str:
    """The article of a page, its blocks joined by newlines; empty if there is none."""
    page = Page(source or "")
    parents, aside = np.array(page.parents), page.aside
    for element in range(1, len(aside)):
        aside[element] = aside[element] or aside[parents[element]]
    blocks = [b for b in page.blocks if not aside[b[0]]]
    if not blocks:
        return ""
    at = np.array([element for element, _, _ in blocks])
    paths = np.unique(np.array(page.paths)[at], return_inverse=True)[1]
    chars = np.array([len(text) for _, text, _ in blocks])
    linked = np.minimum([links for _, _, links in blocks], chars)
    marks = np.array([len(MARKS.findall(text)) for _, text, _ in blocks])
    per_path = np.array([np.bincount(paths, x) for x in (chars, linked, marks, np.ones(len(at)))])
    menu = (per_path[1] > per_path[0] / 2)[paths]
    ratio = ((per_path[0] - per_path[1]) / per_path[3] * (1 + per_path[2] / per_path[3]))[paths]
    value = np.sqrt(ratio * smoothed(ratio))  # high only where both the path and what surrounds it are rich in text
    content = (value >= value.std()) & ~menu
    if not content.any():
        return ""
    article = content_element(page, at[content], chars[content])
    inside = (at >= article) & (at <= page.last[article]) & ~menu
    return "\n".join(text for (_, text, _), own in zip(blocks, inside, strict=True) if own)


def smoothed(values: np.ndarray) -> np.ndarray:
    """Each value averaged with its neighbours by a bell curve over three."""
    weights = np.exp(-np.array([1.0, 0.0, 1.0]) / 2)
    total = np.convolve(np.ones(len(values)), weights, "same")
    return np.convolve(values, weights, "same")[: len(values)] / total[: len(values)]


def content_element(page: Page, at: np.ndarray, chars: np.ndarray) -> int:
    """The innermost article with most of the content, or else what holds all of it."""
    held = np.bincount(at, chars, len(page.tags))
    for element in range(len(page.tags) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    articles = [e for e, tag in enumerate(page.tags) if tag in ("article", "main") and held[e] > held[0] / 2]
    return articles[-1] if articles else int(np.flatnonzero(held == held[0])[-1])


@F.arrow_udf(StringType())
def article_text(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(source) for source in pages.to_pylist()], pa.string())


def extract_text(pages: DataFrame, source: Column | str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every page as column ``text``.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow each other in page order, one a line. A null or
    empty page, or one without an article, has an empty text.
    """
    return pages.withColumn(text, article_text(source))
