"""Visible text of web pages, laid out as a reader sees it.

A page is read tag by tag into a tree of open elements. End tags that HTML
lets authors omit are implied. An element is rendered when it closes and joins
its parent as finished lines, so neither deep nor broken nesting needs
recursion. Blocks stand apart, list items have markers, table cells line up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
                 r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
SPACE = re.compile(r"[ \t\n\f\r]+")
ATTRIBUTE = re.compile(r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
HIDING = re.compile(r"hidden|none", re.I)
HIDING_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.I)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
# What can stand in a head. Anything else ends it, as authors may omit its end tag.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
UNSEEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "datalist", "object"}
# Blocks with an empty line before and after, and blocks on lines of their own.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = APART | set("html body div section article header footer nav main aside address form fieldset li dt dd "
                     "tr td th thead tbody tfoot caption figcaption details summary option center".split())
# A start tag implies the end of these open elements, within the nearest element that bounds them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
        "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}} | {
    part: {"thead", "tbody", "tfoot", "tr", "td", "th", "caption"} for part in ("thead", "tbody", "tfoot")}
BOUNDS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}}
CELLS = {"td", "th"}


def hides_content(attributes: str) -> bool:
    """Whether a start tag's attributes hide the element; words inside other attributes' values don't."""
    if not HIDING.search(attributes):
        return False
    return any(name.lower() == "hidden" or name.lower() == "style" and HIDING_STYLE.search(double or single or bare)
               for name, double, single, bare in ATTRIBUTE.findall(attributes))


class Element:
    """An open block: its running text, and its finished blocks as (lines, stands apart)."""

    def __init__(self, tag: str, hidden: bool, items: int = 0):
        self.tag, self.hidden, self.items = tag, hidden, items
        self.text: list[str] = []
        self.blocks: list[tuple[list[str], bool]] = []
        self.rows: list[list[list[str]]] = []

    def end_text(self) -> None:
        if self.text:
            text = "".join(self.text)
            lines = text.split("\n") if self.tag == "pre" else [
                SPACE.sub(" ", part).strip(" ") for part in text.split("\v")]
            while lines and not lines[-1].strip():
                lines.pop()
            if lines:
                self.blocks.append((lines, self.tag == "pre"))
            self.text = []

    def lines(self) -> list[str]:
        self.end_text()
        out: list[str] = []
        apart = False
        for lines, alone in self.blocks:
            if out and (apart or alone):
                out.append("")
            out += lines
            apart = alone
        return out


def table_lines(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells, each a list of lines, in columns as wide as their widest line."""
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths.get(i, 0), max(map(len, cell), default=0))
    out = []
    for row in rows:
        for at in range(max(map(len, row), default=0)):
            parts = [(cell[at] if at < len(cell) else "").ljust(widths.get(i, 0)) for i, cell in enumerate(row)]
            out.append("  ".join(parts).rstrip())
    return out


class Page:
    def __init__(self) -> None:
        self.root = Element("html", False)
        self.blocks = [self.root]  # open blocks
        self.open: list[tuple[str, bool]] = []  # all open elements, and whether they hide their content
        self.count: Counter[str] = Counter()
        self.hidden = 0

    def close_one(self) -> None:
        tag, hides = self.open.pop()
        self.count[tag] -= 1
        if tag in BLOCKS:
            done, parent = self.blocks.pop(), self.blocks[-1]
            if not done.hidden:
                self.join(done, parent)
        self.hidden -= hides

    def join(self, done: Element, parent: Element) -> None:
        tag = done.tag
        if tag in CELLS and parent.tag == "tr":
            parent.rows.append([done.lines()])
            return
        if tag == "tr":
            row = [cell for cells in done.rows for cell in cells]
            done.rows = []
            if done.lines():
                row.append(done.lines())
            if row and parent.tag in ("table", "thead", "tbody", "tfoot"):
                parent.rows.append(row)
                return
            lines = table_lines([row])
        elif tag in ("thead", "tbody", "tfoot") and parent.tag == "table":
            parent.rows += done.rows
            lines = done.lines()
        else:
            lines = done.lines()
            if done.rows:
                lines = lines + table_lines(done.rows)
        if tag == "li":
            parent.items += 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            lines = [(mark if i == 0 else " " * len(mark)) + line if line or i == 0 else "" for i, line in enumerate(lines)]
        elif tag in ("blockquote", "dd"):
            lines = ["  " + line if line else "" for line in lines]
        if any(lines):
            parent.end_text()
            nested = tag in ("ul", "ol") and parent.tag == "li"
            parent.blocks.append((lines, tag in APART and not nested))

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def start(self, tag: str, attributes: str) -> None:
        if tag not in IN_HEAD and self.in_head():
            self.close_one()
        if tag in BLOCKS and self.count["p"]:
            self.end("p")
        ends = {t for t in ENDS.get(tag, ()) if self.count[t]}
        if ends:
            bounds = BOUNDS.get(tag, {"table"})
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in bounds:
                    break
                if self.open[at][0] in ends:
                    while len(self.open) > at:
                        self.close_one()
        block = self.blocks[-1]
        if tag == "br":
            block.text.append("\n" if block.tag == "pre" else "\v")
        elif tag == "hr":
            block.end_text()
        elif tag not in VOID:
            hides = tag in UNSEEN or hides_content(attributes)
            self.hidden += hides
            self.open.append((tag, hides))
            self.count[tag] += 1
            if tag in BLOCKS:
                self.blocks.append(Element(tag, self.hidden > 0))

    def end(self, tag: str) -> None:
        if self.count[tag]:
            at = len(self.open) - 1
            while self.open[at][0] != tag:
                if self.open[at][0] in CELLS and tag not in ("tr", "table", "thead", "tbody", "tfoot"):
                    return  # a stray end tag in a cell doesn't end what is around the table
                at -= 1
            while len(self.open) > at:
                self.close_one()

    def add(self, text: str) -> None:
        if text and self.in_head() and unescape(text).strip(" \t\n\f\r"):
            self.close_one()
        if text and not self.hidden:
            block = self.blocks[-1]
            block.text.append(unescape(text).replace("\v", " "))


def page_text(html: str | None) -> str:
    """All visible text of a page; null and empty pages give an empty text."""
    html = html or ""
    page, at = Page(), 0
    while found := TAG.search(html, at):
        page.add(html[at:found.start()])
        at = found.end()
        closing, tag, attributes = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            page.end(tag)
            continue
        page.start(tag, attributes)
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
            end = close.start() if close else len(html)
            page.add(html[at:end])
            at = end
    page.add(html[at:])
    while page.open:
        page.close_one()
    return "\n".join(page.root.lines())


def visible_text(html: Column) -> Column:
    @F.pandas_udf("string")
    def render(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(page_text, na_action=None)

    return render(html)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return read_table(spark, base_dir, "pages").select("page_id", "url", visible_text(F.col("html")).alias("text"))
