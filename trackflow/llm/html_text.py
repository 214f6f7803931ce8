"""Visible text of HTML pages, laid out as a reader sees it.

A small tree builder closes elements whose end tags HTML leaves out. When an
element closes, its content becomes text: blocks stand on lines of their own,
list items have markers, table cells line up in columns, and whatever a browser
does not show is gone.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackflow.llm.common import free_name

_MARKUP = re.compile(
    # A quote only opens a value straight after its equals sign.
    r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.DOTALL
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'<>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_SPACES = re.compile(r"[ \t\n\r\f]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.IGNORECASE)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noframes", "iframe", "xmp"}
UNSEEN = {"head", "script", "style", "template", "title", "iframe", "noframes", "noscript", "object", "audio",
          "video", "canvas", "svg", "datalist", "select"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "figure", "hr"}
BLOCKS = SPACED | {"html", "body", "div", "section", "article", "header", "footer", "main", "nav", "aside", "form",
                   "fieldset", "address", "li", "dt", "dd", "figcaption", "details", "summary", "caption", "center"}
#: What can stand in the head; any other start tag, or text, ends it.
HEAD_CONTENT = {"meta", "link", "title", "style", "script", "base", "noscript", "noframes", "template"}
#: Open elements that a start tag closes, and those that it can't reach beyond.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
IMPLIED["thead"] = IMPLIED["tfoot"] = IMPLIED["tbody"]
#: Parts of a table, whose end tags reach to the innermost table; others stay in their cell.
TABLE_PARTS = {"tr", "td", "th", "thead", "tbody", "tfoot", "caption", "colgroup"}
_NO_PARAGRAPH = ({"p"}, {"td", "th", "li", "button", "table"})


class Block:
    """Finished lines; spaced blocks keep an empty line around them."""

    __slots__ = ("lines", "spaced", "cells")

    def __init__(self, lines: list[str], spaced: bool = False, cells: list[list[str]] | None = None):
        self.lines, self.spaced, self.cells = lines, spaced, cells


class Element:
    __slots__ = ("tag", "hidden", "preserve", "content", "items")

    def __init__(self, tag: str, hidden: bool = False, preserve: bool = False, start: int = 1):
        self.tag, self.hidden, self.preserve, self.content, self.items = tag, hidden, preserve, [], start


def _flow(content: list, preserve: bool = False) -> list[str]:
    """Lines of mixed text and blocks; None in the content is a line break."""
    lines: list[str] = []
    inline: list[str] = []
    gap = False

    def end_line(always: bool = False) -> None:
        nonlocal gap
        text = "".join(inline)
        found = text.split("\n") if preserve else [_SPACES.sub(" ", text).strip(" ")]
        inline.clear()
        if always or any(x.strip() for x in found):
            if gap and lines:
                lines.append("")
            gap = False
            lines.extend(found)

    for part in content:
        if part is None:
            end_line(always=True)
        elif isinstance(part, str):
            inline.append(part)
        else:
            end_line()
            found = part.lines or (_table([part.cells]) if part.cells else [])  # a row outside any table
            if found:
                if (gap or part.spaced) and lines and lines[-1]:
                    lines.append("")
                lines.extend(found)
                gap = part.spaced
    end_line()
    return lines


def _table(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells with their columns aligned; a cell may have several lines."""
    widths: list[int] = []
    for row in rows:
        for k, cell in enumerate(row):
            if k == len(widths):
                widths.append(0)
            widths[k] = max([widths[k], *map(len, cell)])
    lines = []
    for row in rows:
        for at in range(max(map(len, row), default=0)):
            cells = (cell[at] if at < len(cell) else "" for cell in row)
            lines.append("  ".join(c.ljust(w) for c, w in zip(cells, widths)).rstrip())
    return lines


def _close(stack: list[Element]) -> None:
    """Turn the innermost element into content of the one around it."""
    element = stack.pop()
    parent = stack[-1]
    if element.hidden:
        return
    tag, content = element.tag, element.content
    if tag in ("td", "th"):
        parent.content.append(Block([], cells=[_flow(content)] + [[]] * (element.items - 1)))
    elif tag == "tr":
        cells = [cell for part in content if isinstance(part, Block) and part.cells for cell in part.cells]
        stray = _flow([part for part in content if not (isinstance(part, Block) and part.cells)])
        parent.content.append(Block([], cells=cells + [stray] * bool(stray)))
    elif tag in ("thead", "tbody", "tfoot", "colgroup") or (
        # A form, say, between a table and its rows hands them on.
        parent.tag in TABLE_PARTS | {"table"} - {"td", "th", "caption"}
        and tag != "table"
        and any(isinstance(part, Block) and part.cells for part in content)
    ):
        parent.content.extend(content)
    elif tag == "table":
        rows = [part.cells for part in content if isinstance(part, Block) and part.cells]
        stray = _flow([part for part in content if not (isinstance(part, Block) and part.cells)])
        parent.content.append(Block(stray + _table(rows), spaced=True))
    elif tag == "li":
        mark = f"{parent.items}. " if parent.tag == "ol" else "- "
        parent.items += 1
        lines = _flow(content)
        pad = " " * len(mark)
        parent.content.append(Block([(pad if k else mark) + x if x else x for k, x in enumerate(lines)]))
    elif tag in BLOCKS:
        lines = _flow(content, element.preserve)
        if tag in ("blockquote", "dd"):
            lines = ["  " + x if x else x for x in lines]
        nested = tag in ("ul", "ol") and any(e.tag == "li" for e in stack)
        parent.content.append(Block(lines, spaced=tag in SPACED and not nested))
    else:
        parent.content.extend(content)


def _imply(stack: list[Element], closed: set[str], walls: set[str]) -> None:
    """Close what a start tag ends without saying so."""
    depth = len(stack)
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag in walls:
            break
        if stack[k].tag in closed:
            depth = k
    while len(stack) > depth:
        _close(stack)


def _end_tag(stack: list[Element], tag: str) -> None:
    """Close the innermost element of the tag, unless a cell or table keeps the end tag inside."""
    walls = {"table"} if tag in TABLE_PARTS else {"td", "th", "caption"} - {tag}
    if tag in ("table", "body", "html"):
        walls = set()
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag == tag:
            while len(stack) > k:
                _close(stack)
            return
        if stack[k].tag in walls:
            return


def _end_head(stack: list[Element]) -> None:
    """Close a head that its page leaves open where the body begins."""
    while stack[-1].tag == "head":
        _close(stack)


def visible_text(html: str) -> str:
    """The page's visible text with its block spacing, lists and tables."""
    stack, at, end = [Element("root")], 0, len(html)
    last = html.rfind(">")  # no tag is complete after it
    while at < end:
        found = _MARKUP.search(html, at) if at <= last or html.find("<!--", at) >= 0 else None
        text = unescape(html[at : found.start() if found else end])
        if stack[-1].tag == "head" and text.strip(" \t\n\r\f"):
            _end_head(stack)
        if text and not stack[-1].hidden:
            stack[-1].content.append(text)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            _end_tag(stack, tag)
            continue
        if tag not in HEAD_CONTENT:
            _end_head(stack)
        if tag in IMPLIED:
            _imply(stack, *IMPLIED[tag])
        if tag in BLOCKS:
            _imply(stack, *_NO_PARAGRAPH)
        given = {}
        if found[3].strip(" /"):
            given = {k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(found[3])}
        hidden = (
            stack[-1].hidden
            or tag in UNSEEN
            or "hidden" in given
            or bool(_HIDING_STYLE.search(given.get("style", "")))
            or (tag == "dialog" and "open" not in given)
        )
        if tag in VOID:
            if hidden:
                continue
            if tag == "br":
                stack[-1].content.append("\n" if stack[-1].preserve else None)
            elif tag == "hr":
                stack[-1].content.append(Block(["---"], spaced=True))
            elif tag == "img" and given.get("alt"):
                stack[-1].content.append(unescape(given["alt"]))
            continue
        number = given.get("colspan" if tag in ("td", "th") else "start", "")
        start = int(number) if re.fullmatch(r"\d{1,9}", number) else 1
        if tag in ("td", "th"):
            start = min(max(start, 1), 1000)
        stack.append(Element(tag, hidden, stack[-1].preserve or tag == "pre", start))
        if tag in RAW:
            close = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, at)
            text, at = html[at : close.start() if close else end], close.start() if close else end
            if not hidden:
                stack[-1].content.append(unescape(text))
    while len(stack) > 1:
        _close(stack)
    return "\n".join(_flow(stack[0].content)).strip("\n")


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Every page with its visible text in the new column text.

    A NULL page has a NULL text, an empty one or one that shows nothing an empty
    text. Unclosed and misplaced tags, and markup cut off at the end, are read as
    far as they go. The column gets underscores if pages has its name.
    """

    @F.pandas_udf("string")
    def render(pages_html):
        return pages_html.map(lambda x: None if x is None else visible_text(x))

    return pages.withColumn(free_name(pages, "text"), render(F.col(html_col)))
