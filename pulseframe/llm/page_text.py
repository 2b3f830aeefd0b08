"""Visible text of web pages, laid out as a browser shows it.

A page is parsed into a tree with the end tags that HTML lets authors omit,
hidden parts are skipped, and the rest is written out: blocks on lines of
their own, paragraphs apart, list items marked and indented, table cells
padded to columns. Nothing visible is left out, menus and notices included.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Generator, Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

UNSEEN = {"head", "title", "script", "style", "template", "noscript", "object", "iframe", "audio", "video", "canvas", "datalist"}
# Parts of a drawing that are not drawn where they stand, and start tags that cannot stand in one and so end it.
UNDRAWN = {"desc", "defs", "metadata", "symbol", "clippath", "mask", "marker", "pattern", "lineargradient", "radialgradient", "filter"}
NOT_IN_SVG = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr ol p pre "
    "ruby s small span strong strike sub sup table tt u ul var".split()
)
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
APART = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "menu", "dl", "table", "figure", "hr"}
BLOCKS = APART | {
    "html", "body", "address", "article", "aside", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
    "footer", "form", "header", "hgroup", "legend", "li", "main", "nav", "optgroup", "option", "search", "section", "summary",
    "caption", "thead", "tbody", "tfoot", "tr", "td", "th",
}
# Open elements that a start tag ends, and those beyond which it does not reach.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
TABLE_PARTS = {"table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
SCOPES = {"table", "td", "th", "caption", "template", "button", "object"}
HIDING = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)\b", re.I)
OPEN_TAG = re.compile(r"<[A-Za-z/!?]")
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
BLANKS = re.compile(r"[ \t\n\r\f]+")


class Element:
    """`hidden` parts are left out as a whole; in parts not `shown`, inner ones may be shown again."""

    __slots__ = ("tag", "hidden", "shown", "closed", "span", "rows", "start", "parts")

    def __init__(self, tag: str, attributes: dict[str, str | None], shown: bool = True):
        self.tag = tag
        style = attributes.get("style") or ""
        self.hidden = tag in UNSEEN or "hidden" in attributes or bool(HIDING.search(style)) or tag == "dialog" and "open" not in attributes
        own = VISIBILITY.findall(style)
        self.shown = own[-1].lower() == "visible" if own else shown
        self.closed = tag == "details" and "open" not in attributes  # only its first summary is seen
        self.rows = _number(attributes.get("rowspan"), 1, 0, 65534) or 65534
        self.span = _number(attributes.get("colspan"), 1, 1, 1000)
        self.start = _number(attributes.get("start"), 1, -(10**9), 10**9)
        self.parts: list[Element | str] = []


def _number(text: str | None, default: int, low: int, high: int) -> int:
    return min(max(int(text), low), high) if text and re.fullmatch(r"-?[0-9]{1,9}", text) else default


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag's open elements, but for the root

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers, which the parser would count here, are of no use

    def end(self, tags: set[str], within: set[str]) -> None:
        """Close the nearest open element of `tags`, unless one of `within` comes first."""
        nearest = self.nearest(tags)
        if nearest and nearest >= self.nearest(within):
            while len(self.open) > nearest:
                self.places[self.open.pop().tag].pop()

    def nearest(self, tags: set[str]) -> int:
        """Place of the innermost open element of `tags`, 0 if there is none."""
        found = 0
        for tag in tags:
            places = self.places.get(tag)
            if places and places[-1] > found:
                found = places[-1]
        return found

    def in_svg(self) -> bool:
        """Whether the innermost open element is part of a drawing, not HTML around or inside it."""
        return bool(self.places.get("svg")) and self.nearest({"svg"}) > self.nearest({"foreignobject", "desc", "title"})

    def leave_head(self) -> None:
        """Close a head that is the innermost open element: what comes next cannot stand in it."""
        if self.open[-1].tag == "head":
            self.end({"head"}, set())

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in NOT_IN_SVG and self.in_svg():
            self.end({"svg"}, set())
        element, parent = Element(tag, dict(attributes), self.open[-1].shown), self.open[-1]
        if self.in_svg():
            given = dict(attributes)
            element.hidden |= tag in UNDRAWN or given.get("display") == "none"
            element.shown = given.get("visibility", "visible" if element.shown else "hidden") == "visible"
            if tag == "text" or tag == "tspan" and ("x" in given or "y" in given):
                parent.parts.append(Element("div", {}))  # a label has a place of its own, so a line of its own
                parent = parent.parts[-1]
        else:
            if tag in BLOCKS:
                self.end({"p"}, SCOPES)
            if tag in ENDS:
                self.end(*ENDS[tag])
            parent = self.open[-1]
            if parent.closed:
                element.hidden |= tag != "summary" or any(isinstance(p, Element) and p.tag == "summary" for p in parent.parts)
        parent.parts.append(element)
        if tag not in EMPTY:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        drawn = tag == "svg" or self.in_svg()
        self.handle_starttag(tag, attributes)
        if drawn and self.open[-1].tag == tag:  # outside of SVG the slash means nothing
            self.end({tag}, set())

    def handle_endtag(self, tag: str) -> None:
        self.end({tag}, {"table"} - {tag} if tag in TABLE_PARTS else SCOPES - {tag})

    def handle_data(self, data: str) -> None:
        if BLANKS.sub("", data):
            self.leave_head()
        around = self.open[-1]
        if around.shown and not around.closed and (not self.in_svg() or self.nearest({"text"}) > self.nearest({"svg"})):
            around.parts.append(data)


Lines = list["str | Lines"]


class Writer:
    """Collects lines of text; `gap` asks for an empty line before the next one.

    Lines of inner blocks are kept as lists inside the list, so that those of
    deep blocks are not copied once for every block around them.
    """

    def __init__(self):
        self.lines: Lines = []
        self.line: list[str] = []
        self.gap = False

    def end_line(self, keep_empty: bool = False) -> None:
        text = "".join(self.line)
        self.line = []
        text = BLANKS.sub(" ", text).strip(" ")
        if text or keep_empty:
            self.add([text])

    def add(self, lines: Lines) -> None:
        if lines and self.gap and self.lines:
            self.lines.append("")
        self.gap = self.gap and not lines
        if lines:
            self.lines.append(lines)


# A layout is a generator: it yields the layouts of inner elements, is sent their lines and returns its own.
Layout = Generator["Layout", Lines, Lines]


def flat(lines: Lines) -> list[str]:
    out, waiting = [], [iter(lines)]
    while waiting:
        for line in waiting[-1]:
            if isinstance(line, list):
                waiting.append(iter(line))
                break
            out.append(line)
        else:
            waiting.pop()
    return out


def lines_of(element: Element) -> list[str]:
    """Lines of an element. Layouts that wait for inner ones are kept in a list, so a page may nest to any depth."""
    waiting, lines = [flow(element)], None
    while waiting:
        try:
            inner = waiting[-1].send(lines)
        except StopIteration as done:
            waiting.pop()
            lines = done.value
        else:
            waiting.append(inner)
            lines = None
    return flat(lines)


def _visible(element: Element) -> Iterator[Element | str]:
    """Visible parts in order; inline elements are followed by their own parts, blocks stand for theirs."""
    waiting = [iter(element.parts)]
    while waiting:
        for part in waiting[-1]:
            if isinstance(part, str):
                yield part
            elif not part.hidden:
                yield part
                if part.tag not in BLOCKS:
                    waiting.append(iter(part.parts))
                    break
        else:
            waiting.pop()


def flow(element: Element) -> Layout:
    writer = Writer()
    for part in _visible(element):
        if isinstance(part, str):
            writer.line.append(part)
        elif part.tag == "br":
            writer.end_line(keep_empty=True)
        elif part.tag in BLOCKS:
            writer.end_line()
            writer.gap |= part.tag in APART
            writer.add((yield BLOCK_LAYOUTS.get(part.tag, flow)(part)))
            writer.gap |= part.tag in APART
    writer.end_line()
    return writer.lines


def preformatted(element: Element) -> Layout:
    texts, waiting = [], [element]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            texts.append(part)
        elif part.tag == "br":
            texts.append("\n")
        elif part is element or not part.hidden:
            waiting += reversed(part.parts)
    return "".join(texts).strip("\n").expandtabs().split("\n")
    yield  # a generator like the other layouts, though it needs no inner ones


def list_items(element: Element) -> Layout:
    """Every item behind its mark, with further lines indented to match."""
    out, number = [], element.start
    loose = Element("div", {})
    for part in element.parts:
        if isinstance(part, str) or part.tag != "li":
            loose.parts.append(part)
            continue
        out += flat((yield flow(loose)))
        loose.parts = []
        if part.hidden:
            continue
        mark = f"{number}. " if element.tag == "ol" else "- "
        number += 1
        own = flat((yield flow(part))) or [""]
        if not part.shown and not any(own):
            continue
        out += [(mark + own[0]).rstrip(), *(" " * len(mark) + line if line else "" for line in own[1:])]
    return out + flat((yield flow(loose)))


def table(element: Element) -> Layout:
    """Rows of cells padded to the width of their columns, two spaces apart; a caption comes first.

    A cell that spans rows keeps its columns free in the rows below, to the end of its part of the table.
    """
    caption, rows = [], []
    waiting = [(element, element)]
    taken: dict[int, int] = {}  # rows for which a column is still taken
    last = None
    while waiting:
        part, around = waiting.pop()
        if part.tag == "tr":
            taken = {c: n - 1 for c, n in taken.items() if n > 1} if around is last else {}
            last, row, column = around, [], 0
            for cell in part.parts:
                if isinstance(cell, Element) and cell.tag in ("td", "th") and not cell.hidden:
                    while column in taken:
                        column += 1
                    row.append((column, flat((yield flow(cell))), cell.span))
                    if cell.rows > 1:
                        taken |= dict.fromkeys(range(column, column + cell.span), cell.rows)
                    column += cell.span
            rows.append(row)
            rest = [c for c in part.parts if isinstance(c, str) or c.tag not in ("td", "th")]
        else:
            inner = [c for c in part.parts if isinstance(c, Element) and c.tag in ("thead", "tbody", "tfoot", "tr")]
            waiting += [(c, part) for c in reversed(inner) if not c.hidden]
            rest = [c for c in part.parts if isinstance(c, str) or c.tag not in ("thead", "tbody", "tfoot", "tr")]
        loose = Element("div", {})
        loose.parts = rest
        caption += flat((yield flow(loose)))
    widths: defaultdict[int, int] = defaultdict(int)
    for row in rows:
        for column, lines, span in row:
            if span == 1:
                widths[column] = max([widths[column], *map(len, lines)])
    last_column = max((column for row in rows for column, _, _ in row), default=0)
    starts = list(accumulate((widths[c] + 2 for c in range(last_column)), initial=0))
    out = []
    for row in rows:
        for n in range(max((len(lines) for _, lines, _ in row), default=0)):
            text = ""
            for column, lines, _ in row:
                text = text + "  " if text and len(text) + 2 > starts[column] else text.ljust(starts[column])
                text += lines[n] if n < len(lines) else ""
            out.append(text.rstrip())
    return caption + out


BLOCK_LAYOUTS = {"pre": preformatted, "ul": list_items, "ol": list_items, "menu": list_items, "table": table}


def page_to_text(html: str | None) -> str:
    """Visible text of one page; a null or empty page has none. A tag that the page never ends is dropped with all after it."""
    html = html or ""
    unended = OPEN_TAG.search(html, html.rfind(">") + 1)
    builder = TreeBuilder()
    builder.feed(html[: unended.start()] if unended else html)
    builder.close()
    return "\n".join(lines_of(builder.root))


@F.pandas_udf(StringType())
def visible_text(html: pd.Series) -> pd.Series:
    return html.map(page_to_text)
