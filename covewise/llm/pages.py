"""The main text of web pages, by two passes over their blocks.

A page is read as a row of blocks, such as headings, paragraphs and list items. The first
pass decides what it can. Blocks in menus, side bars, forms, adverts or comments are out,
by tag or by name, and so are those made up mostly of links. Longer blocks with the density
of stop words that running text has are in. All others are open: they are short, or in a
language without a list of stop words. In the second pass each open block follows its nearest
decided neighbours. Where a page marks its article, only blocks inside it count,
and an open block follows neighbours in the same article, or stays in if there are none.

Missing and empty pages give an empty text. Every row gives a row, so repeated rows give
equal ones; further columns don't matter, and an empty table gives no rows. Of equally near
neighbours that differ, the one that is in counts for headings and in an article, else the one that is out.
Pages are read whole, however long.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# English, German, French, Spanish
STOP_WORDS = frozenset("""
a about after all also an and are as at be been but by can for from had has have he her his i if in into is it its more
no not of on one or our she so than that the their there they this to was we were what when which who will with would you
aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer es für hat ich im ist mit nach nicht
noch nur oder sein sich sie sind so um und von vor war werden wie wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour que qui
sa se ses son sont sur un une vous
al como con del el ella en era es esta este la las lo los más muy no nos o para pero por que se ser si sin sobre su sus un
una y ya
""".split())

UNSEEN = {"script", "style", "title", "template", "noscript", "svg", "math", "iframe", "object", "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "ruby",
          "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}  # when the next one begins
ARTICLES = {"article", "main"}

# Parts of a page beside its text. An article may stand within the second kind, such as a form around the whole page.
OUTSIDE_TAGS, AROUND_TAGS = {"nav", "footer", "aside", "menu", "dialog"}, {"form", "header", "button", "select", "textarea", "fieldset"}
OUTSIDE_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
AROUND_NAMES = set("""
ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright
disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion
related search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
""".split())

SHORT_CHARS = 70
STOP_DENSITY = 0.15
LINK_DENSITY = 0.4
IN, OUT, OPEN = 1, 0, None


@dataclass
class Block:
    """A run of text between tags that break lines."""

    article: int | None  # the innermost one around it
    outside: bool
    heading: bool = False
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def judge(self) -> int | None:
        words = self.text.split(" ")
        if self.outside or self.link_chars > LINK_DENSITY * len(self.text):
            return OUT
        if len(self.text) < SHORT_CHARS:
            return OUT if "©" in self.text else OPEN
        return IN if sum(w.strip(".,;:!?\"'()").lower() in STOP_WORDS for w in words) >= STOP_DENSITY * len(words) else OPEN

    def close(self) -> bool:
        self.text = " ".join("".join(self.parts).split())
        return bool(self.text)


@dataclass
class Element:
    tag: str
    article: int | None
    around: bool  # in a part beside the text, unless an article begins in it
    outside: bool
    header: bool


class PageReader(HTMLParser):
    """Cuts a page into blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Element("", None, False, False, False)]
        self.unseen, self.link, self.articles = "", 0, 0
        self.block = Block(None, False)

    def next_block(self, heading: bool = False) -> None:
        if self.block.close():
            self.blocks.append(self.block)
        at = self.open[-1]
        self.block = Block(at.article, at.outside or (at.around and not (heading and at.header)), heading)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
            return
        if tag == "a":
            self.link = len(self.open)
        elif tag in ("br", "hr"):
            self.block.parts.append(" ")
        if tag in VOID or tag in INLINE:
            return
        if self.open[-1].tag == tag and tag in ENDS_ITSELF or self.open[-1].tag == "p":
            self.open.pop()
        above, values = self.open[-1], dict(attrs)
        marks = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
        names = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", marks).lower())) if marks.strip() else set()
        hidden = "hidden" in values or "display:none" in (values.get("style") or "").replace(" ", "")
        outside = above.outside or hidden or tag in OUTSIDE_TAGS or bool(names & OUTSIDE_NAMES and tag != "body")
        article, around, header = above.article, above.around, above.header
        if tag in ARTICLES:
            self.articles += 1
            article, around, header = self.articles, False, False
        elif tag != "body" and (tag in AROUND_TAGS or names & AROUND_NAMES):
            # the title of an article often stands in a header
            header = (header or not around) and (tag == "header" or names & AROUND_NAMES == {"header"})
            around = True
        self.open.append(Element(tag, article, around, outside, header))
        self.next_block(tag in HEADINGS)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
            return
        if tag == "a":
            self.link = 0
        if tag in INLINE or tag in VOID:
            return
        if any(e.tag == tag for e in self.open[-1:0:-1]):
            while self.open.pop().tag != tag:
                pass
        if len(self.open) < self.link:
            self.link = 0
        self.next_block()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.block.parts.append(data)
            if self.link:
                self.block.link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections such as ``<![if x]>`` are comments up to the next ``>``, as in browsers."""
        return self.rawdata.find(">", i) + 1 or -1


def _neighbours(labels: list[int | None], ties: list[int]) -> list[int]:
    """Open labels replaced by that of the nearest decided one; all are in if nothing is decided."""
    nearest = [(len(labels), IN)] * len(labels)
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        seen = None
        for k in order:
            seen = k if labels[k] is not OPEN else seen
            if seen is not None:
                away, label = abs(k - seen), labels[seen]
                if away < nearest[k][0] or (away == nearest[k][0] and label == ties[k]):
                    nearest[k] = away, label
    return [label for _, label in nearest]


def main_text(html: str | None) -> str:
    """The text of a page's article: its blocks joined by a space."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.next_block()
    blocks, groups, kept = reader.blocks, {}, []
    for k, b in enumerate(blocks):
        if b.article is None or not b.outside:  # an advert says nothing about the paragraphs of the article around it
            groups.setdefault(b.article, []).append(k)
    for article, places in groups.items():
        labels = [blocks[k].judge() for k in places]
        if IN not in labels:  # without any running text, short blocks are all there is
            labels = [IN if x is OPEN else x for x in labels]
        labels = _neighbours(labels, [IN if blocks[k].heading or article is not None else OUT for k in places])
        kept += [k for k, x in zip(places, labels, strict=True) if x == IN]
    marked = any(blocks[k].article is not None for k in kept)
    return " ".join(blocks[k].text for k in sorted(kept) if blocks[k].article is not None or not marked)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, from its column ``html``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(spark.read.parquet(f"{base_dir}/pages.parquet"))
