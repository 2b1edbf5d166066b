"""Main text of web pages by two passes of block rules.

A page is cut into blocks of text at its block-level tags. The first pass decides blocks by
where they stand (menus, adverts, comments and the like are out), by link density, length and
stop-word density. Short blocks say too little; in the second pass they take the label of the
nearest decided block, one in the same container before any other. Stop words only count on pages
whose long blocks have some: a page in another language goes by length and links. Where nothing was
found to be article text, as on a very short page, all text stays that stands in no menu or the like.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it not of on or that the they this to was were which with you
au aux ce dans de des du elle en est et il la le les mais ne ou par pas pour que qui se sur un une
aber als auch auf aus das dem den der die ein eine er es im ist mit nicht sich sie sind und von war wie zu
con como del el ella en esta la las lo los más no para pero por se su sus y
""".split())
DROPPED = "script|style|noscript|template|svg|iframe|object|select|textarea|button|title"
#: Elements, and words in class, id or role, that hold no article text.
SIDE_TAGS = frozenset("nav aside footer form dialog menu".split())
SIDE_WORDS = frozenset("""
ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
copyright disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion related replies reply
search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
#: Those that mark what follows an article even if it is made of articles itself.
AFTER_WORDS = frozenset("comment comments disqus related replies reply".split())
MAIN_TAGS = frozenset(["article", "main"])
NEVER_SIDE = MAIN_TAGS | {"html", "body"}
CONTAINERS = MAIN_TAGS | SIDE_TAGS | frozenset("header div section ul ol dl table figure blockquote fieldset details".split())
BLOCKS = CONTAINERS | frozenset("""p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption figcaption pre address hr center
summary legend body html head""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

UNSEEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(?P<tag>{DROPPED})\b[^>]*(?<!/)>.*?(?:</(?P=tag)\s*>|\Z)|<head\b.*?(?=</head|<body|\Z)", re.S | re.I)
TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|[a-zA-Z/!?][^>]*(?:>|\Z))""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

SHORT, LONG = 70, 200
MOST_LINKED, FEW_STOP, MANY_STOP = 0.5, 0.1, 0.25
LINK_LIST = 3  # links in a row that are no part of an article


@dataclass
class Container:
    parent: int
    main: bool  # inside an article
    side: bool  # a menu, advert or the like by its tag, or what follows an article
    named: bool = False  # the same by its names, which only count if it holds no article
    holds: bool = False  # holds an article


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    place: int  # number of the container
    main: bool  # inside an article
    side: bool  # inside a menu, advert or the like

    @property
    def is_link(self) -> bool:
        return self.linked > MOST_LINKED * len(self.text)

    def density(self) -> float:
        """Share of stop words."""
        words = self.text.lower().split()
        return sum(w in STOP_WORDS for w in words) / len(words)

    def verdict(self, by_words: bool) -> bool | None:
        """First pass: article text, none, or undecided. `by_words` tells whether stop words say something here."""
        if self.side or self.is_link and not self.main:
            return False
        if self.is_link or len(self.text) < SHORT:  # an article's headline may be a link
            return None
        if self.main:
            return True
        density = self.density() if by_words else MANY_STOP
        if density >= MANY_STOP and len(self.text) >= LONG:
            return True
        return False if density < FEW_STOP else None


def page_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order. Tags may be left open; a page may end anywhere."""
    page = UNSEEN.sub(" ", page)
    blocks, parts, linked, link = [], [], 0, False
    open_tags = [("", 0)]  # tag, container
    containers, at, begun = [Container(0, False, False)], 0, False

    def end_block() -> None:
        nonlocal parts, linked
        text = " ".join("".join(parts).split())
        if text:
            place = open_tags[-1][1]
            blocks.append(Block(text, linked, place, containers[place].main, False))
        parts, linked = [], 0

    for m in [*TAG.finditer(page), None]:
        text = html.unescape(page[at:m.start() if m else len(page)])
        parts.append(text)
        linked += len(text) * link
        if m is None:
            break
        at, closing, tag = m.end(), m[1], (m[2] or "").lower()
        if tag == "a":
            link = not closing
        elif tag == "br":
            parts.append(" ")
        if tag in BLOCKS:
            end_block()
            link = False
            if open_tags[-1][0] == "p":  # another block ends a paragraph
                open_tags.pop()
        if closing:
            if any(tag == x[0] for x in open_tags[1:]):
                end_block()
                while open_tags.pop()[0] != tag:
                    pass
        elif tag and tag not in VOID and not m[3].endswith("/"):
            place = open_tags[-1][1]
            main = containers[place].main
            names = {w for x in NAMED.findall(m[3] or "") for w in re.split(r"[\s_-]+", "".join(x).lower())}
            if tag in NEVER_SIDE:  # but comments are articles inside an article
                names = names & AFTER_WORDS if tag == "article" and ("article" in (x[0] for x in open_tags)) else set()
            side = tag in SIDE_TAGS or not main and tag == "header" or begun and bool(names & AFTER_WORDS)
            named = bool(names & SIDE_WORDS) or not main and "header" in names
            if tag in CONTAINERS or side or named:
                end_block()
                if tag in MAIN_TAGS:
                    begun = begun or tag == "article"
                    while not containers[place].holds:
                        containers[place].holds = True
                        place = containers[place].parent
                containers.append(Container(open_tags[-1][1], main or tag in MAIN_TAGS, side, named))
                open_tags.append((tag, len(containers) - 1))
    end_block()
    for c in containers:  # parents come first
        c.side = c.side or c.named and not c.holds or containers[c.parent].side
    for b in blocks:
        b.side = containers[b.place].side
    return blocks


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by empty lines."""
    blocks = page_blocks(page or "")
    prose = [b.density() for b in blocks if not b.side and not b.is_link and len(b.text) >= LONG]
    first = [b.verdict(max(prose, default=0) >= FEW_STOP) for b in blocks]
    for is_list, run in groupby(range(len(blocks)), lambda i: blocks[i].is_link):
        run = list(run)
        if is_list and len(run) >= LINK_LIST:
            for i in run:
                first[i] = False
    decided = [i for i, v in enumerate(first) if v is not None]
    by_place: dict[int, list[int]] = {}
    for i in decided:
        by_place.setdefault(blocks[i].place, []).append(i)
    final = []
    for i, (b, v) in enumerate(zip(blocks, first)):
        if v is None and b.main:
            v = True if b.place not in by_place else first[nearest(by_place[b.place], i)]
        elif v is None:
            near = by_place.get(b.place) or decided
            v = bool(near) and first[nearest(near, i)]
        final.append(v)
    if not any(final):
        final = [not b.side and not b.is_link for b in blocks]
    return "\n\n".join(b.text for b, v in zip(blocks, final) if v)


def nearest(places: list[int], i: int) -> int:
    """The number in the sorted `places` that is closest to `i`, the earlier of two."""
    k = bisect_left(places, i)
    return min(places[max(0, k - 1):k + 1], key=lambda p: (abs(p - i), p))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of `pages`: its id and url, text and n_chars (code points).

    White space inside a block is one space and blocks are joined by two line breaks. A null
    page, or one without article text, has an empty text. Repeated rows stay; other columns
    are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text = [main_text(page.as_py()) for page in b["html"]]
            yield pa.RecordBatch.from_arrays([b["id"], b["url"], pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())],
                                             ["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(extract, f"id {kinds['id']}, url {kinds['url']}, text string, n_chars bigint").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", "n_chars")
