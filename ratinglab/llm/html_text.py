"""The visible text of HTML pages, laid out as plain text.

A tree is built with the tags that HTML lets authors leave out; hidden elements are skipped;
everything else is emitted: paragraphs with an empty line between them, list items with
their markers, table cells in aligned columns, preformatted text as it is. Navigation and
advertisements are visible and so stay.

A null or empty page gives the empty text. Malformed markup never fails: stray end tags are
ignored and open elements end with the page.
"""

from __future__ import annotations

from collections import defaultdict
from html import unescape
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from .rows import keyed_texts, map_texts

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object datalist audio video canvas".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = PARAGRAPHS | frozenset(
    "html body div section article aside nav header footer main address form fieldset li dt dd tr figcaption details summary caption".split()
)
#: What may stand in a head; anything else ends it, as authors may leave out its end tag.
IN_HEAD = frozenset("base link meta title style script noscript noframes template".split())
#: What a start tag ends if it is open, looking no further out than the tags beside it.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot"}, {"table"}), "tfoot": ({"tbody", "thead"}, {"table"}), "option": ({"option"}, {"select"}),
}
SCOPES = frozenset({"table", "td", "th", "html"})
#: Columns are padded to their widest cell, but no further than this.
WIDEST_COLUMN = 40
LINE, PARAGRAPH, BREAK = 1, 2, 3


class Node:
    """An element: its tag, attributes and children (text or elements)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def visible(self) -> bool:
        style = (self.attributes.get("style") or "").replace(" ", "").lower()
        return not (self.tag in HIDDEN or "hidden" in self.attributes or "display:none" in style or "visibility:hidden" in style)


class TreeBuilder(HTMLParser):
    """Builds the tree, ending elements where their end tags are implied."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("html", {})]
        #: Where each tag is open, outermost first, so that ending one needs no search.
        self.depths: defaultdict[str, list[int]] = defaultdict(list)

    def _close(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()

    def _end(self, tags: set[str], scope: set[str] | frozenset[str]) -> None:
        """End the innermost of ``tags`` unless one of ``scope`` is open within it."""
        innermost = lambda names: max((self.depths[n][-1] for n in names if self.depths[n]), default=0)
        if 0 < (depth := innermost(tags)) >= innermost(scope):
            self._close(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in BLOCKS:
            self._end({"p"}, SCOPES)
        if tag in ENDS:
            self._end(*ENDS[tag])
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, SCOPES - {tag} if tag not in ("table", "html", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        self.open[-1].children.append(data)


def _lines(flow: list) -> list[str]:
    """Lines of a flow of text, breaks and finished blocks (lists of lines)."""
    lines, text, gap = [], [], 0

    def finish(forced: bool = False) -> None:
        nonlocal gap
        line = " ".join("".join(text).split())
        text.clear()
        if line or forced:
            add([line])

    def add(block: list[str]) -> None:
        nonlocal gap
        if lines and gap == PARAGRAPH:
            lines.append("")
        lines.extend(block)
        gap = 0

    for part in flow:
        if isinstance(part, str):
            text.append(part)
        elif isinstance(part, list):
            finish()
            if part:
                add(part)
        elif part == BREAK:
            finish(forced=True)
        else:
            finish()
            gap = max(gap, part)
    finish()
    return lines


def _table(rows: list[list[list[str]]]) -> list[str]:
    """Rows of cells (lists of lines) in columns of one width."""
    widths: list[int] = []
    for row in rows:
        for i, cell in enumerate(row):
            widths += [0] * (i + 1 - len(widths))
            widths[i] = min(WIDEST_COLUMN, max(widths[i], *map(len, cell), 0) if cell else widths[i])
    lines = []
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            cells = [cell[k] if k < len(cell) else "" for cell in row]
            lines.append("  ".join(c.ljust(w) for c, w in zip(cells, widths, strict=False)).rstrip())
    return lines


def _preformatted(flow: list) -> list[str]:
    """Lines of a flow whose text stays as it is; finished blocks stand on lines of their own."""
    text, gap, ended = [], 0, PARAGRAPH  # ended: line ends that the text so far closes with
    for part in flow:
        if part in (LINE, PARAGRAPH):
            gap = max(gap, part)
            continue
        block = isinstance(part, list)
        own = "\n".join(part) if block else "\n" if part == BREAK else part
        if not own:
            continue
        missing = max(0, max(gap, LINE if block else 0) - ended)
        text += ["\n" * missing, own]
        closing = len(own) - len(own.rstrip("\n"))
        ended = closing + (ended + missing if closing == len(own) else 0)
        gap = LINE if block else 0
    return "".join(text).strip("\n").split("\n")


def _finished(node: Node, flow: list, items: int) -> object:
    """What an element that needs its own lines leaves in the flow around it."""
    if node.tag == "pre":
        return _preformatted(flow)
    lines = _lines(flow)
    if node.tag == "li":
        marker = f"{items}. " if items else "- "
        return [(marker if i == 0 else " " * len(marker)) + line if line else line for i, line in enumerate(lines or [""])]
    return ["> " + line for line in lines]


def visible_text(html: str) -> str:
    """Render one page."""
    builder = TreeBuilder()
    # No tag ends after the last ">", so the parser needn't look for one at every "<" there.
    ended = html.rfind(">") + 1
    builder.feed(html[:ended])
    if builder.rawdata:
        builder.feed(html[ended:])
    elif ended < len(html):
        builder.handle_data(unescape(html[ended:]))
    builder.close()
    root = builder.open[0]
    # Each open element with what is left of it, the flow it writes to, its table's rows and its list's count.
    top: list = []
    stack = [(root, iter(root.children), top, None, None)]
    while stack:
        node, rest, flow, rows, counter = stack[-1]
        child = next(rest, None)
        if child is None:
            stack.pop()
            if not stack:
                break
            outer = stack[-1][2]
            if node.tag in ("td", "th") and rows is None:
                outer.append(" ")
            elif node.tag in ("td", "th"):
                span = node.attributes.get("colspan") or ""
                if not rows:
                    rows.append([])
                rows[-1] += [_lines(flow), *[[]] * (min(int(span), 100) - 1 if span.isdecimal() else 0)]
            elif node.tag == "table":
                outer += [_lines(flow), PARAGRAPH, _table(rows)]
            elif node.tag in ("li", "pre", "blockquote"):
                outer.append(_finished(node, flow, counter[0] if node.tag == "li" and counter else 0))
            if node.tag in BLOCKS:
                outer.append(PARAGRAPH if node.tag in PARAGRAPHS else LINE)
        elif isinstance(child, str):
            flow.append(child)
        elif child.tag == "br":
            flow.append(BREAK)
        elif child.visible():
            if child.tag in BLOCKS:
                flow.append(PARAGRAPH if child.tag in PARAGRAPHS else LINE)
            # Cells outside a table are text like any other, apart from what stands beside them.
            own = [] if child.tag in ("table", "li", "pre", "blockquote") or child.tag in ("td", "th") and rows is not None else flow
            if child.tag in ("td", "th") and rows is None:
                flow.append(" ")
            if child.tag == "table":
                rows = []
            elif child.tag == "tr" and rows is not None:
                rows.append([])
            if child.tag in ("ul", "ol"):
                counter = [0] if child.tag == "ol" else None
            elif child.tag == "li" and counter:
                counter[0] += 1
                counter = [counter[0]]
            stack.append((child, iter(child.children), own, rows, counter))
    return "\n".join(_lines(top))


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: ``id`` and its visible ``text``."""
    return map_texts(keyed_texts(pages, id_col, html_col), lambda html: (visible_text(html),), "text string")
