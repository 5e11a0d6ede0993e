"""The visible text of web pages, laid out as a browser would show it.

A tree is built from the tags, with the ends that HTML lets authors leave out.
Elements that a browser does not show are skipped; a visible element inside an
invisible one is shown. The rest is rendered with blank lines between
paragraphs, marks and indents for lists, and table cells padded to columns.

Null and empty pages have an empty text. Repeated rows stay repeated, and
other columns of the table play no part.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]*)))?""")
_NOT_SHOWN = re.compile(r"(?<![\w-])display\s*:\s*none(?![\w-])", re.I)
_VISIBILITY = re.compile(r"(?<![\w-])visibility\s*:\s*(visible|initial|hidden|collapse)(?![\w-])", re.I)
_NUMBER = re.compile(r"\s*(\d+)")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Their content is text up to the end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
UNSEEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "object", "audio", "video", "canvas", "desc", "metadata", "defs", "symbol"}
#: Set apart by a blank line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "fieldset"}
BLOCK = SPACED | {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "figcaption", "footer", "form",
    "header", "hr", "html", "legend", "li", "main", "menu", "nav", "option", "search", "section", "summary", "tbody", "td", "tfoot", "th", "thead", "tr",
}
#: Begin a line of their own; `text` is a label in a drawing and, unlike the others, does not end a paragraph.
OWN_LINE = BLOCK | {"text"}
#: A start tag ends these open elements, if they lie inside the nearest of the elements after them.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr", "caption", "colgroup"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "thead": ({"caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "caption", "colgroup"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
#: What may stand in a head; anything else begins the body.
IN_HEAD = {"base", "link", "meta", "title", "style", "script", "noscript", "template"}
#: An end tag does not reach beyond these.
WALLS = {"table", "td", "th", "caption", "html"}
TABLE_PARTS = {"table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
#: A longer cell does not widen its column; what follows it in its row begins on the next line.
WIDE_CELL = 60
#: HTML's own limits for the columns and rows of a cell.
MOST_COLUMNS, MOST_ROWS = 1000, 65534


class Node:
    __slots__ = ("attrs", "children", "name")

    def __init__(self, name: str, attrs: str = ""):
        self.name, self.attrs, self.children = name, attrs, []


def build_tree(page: str) -> Node:
    """The page's elements; children are nodes and strings."""
    root = Node("html")
    stack, at, is_open = [root], 0, Counter()

    def end(names: set[str], walls: set[str]) -> None:
        if not any(is_open[x] for x in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].name in names:
                is_open.subtract(x.name for x in stack[i:])
                del stack[i:]
                return
            if stack[i].name in walls:
                return

    while at < len(page):
        match = _TAG.search(page, at)
        text = page[at : match.start() if match else len(page)]
        if text:
            if text.strip():
                end({"head"}, set())
            stack[-1].children.append(html.unescape(text) if "&" in text else text)
        if not match:
            break
        at = match.end()
        closing, name, attrs = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if closing:
            if name not in ("html", "body"):
                end({name}, ({"table"} if name in TABLE_PARTS else WALLS) - {name})
            continue
        if name == "html":
            continue
        if name not in IN_HEAD:
            end({"head"}, set())
        if name in BLOCK:
            end({"p"}, WALLS | {"li", "div", "button"})
        if name in IMPLIED:
            end(*IMPLIED[name])
        node = Node(name, attrs)
        stack[-1].children.append(node)
        if name in RAW:
            close = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
            stop = close.start() if close else len(page)
            node.children.append(html.unescape(page[at:stop]) if name in ("textarea", "title") else page[at:stop])
            at = close.end() if close else stop
        elif name not in VOID:
            stack.append(node)
            is_open[name] += 1
    return root


class Flow:
    """Collects text into lines; white space between words counts once, blank lines between blocks too."""

    def __init__(self):
        self.lines: list[str] = []
        self.words: list[str] = []
        self.gap = False

    def text(self, text: str) -> None:
        self.words.append(text)

    def end_line(self, force: bool = False) -> None:
        line = " ".join("".join(self.words).split())
        self.words = []
        if line or force:
            self.put([line])

    def put(self, lines: list[str]) -> None:
        if self.gap and self.lines and lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines

    def block(self, spaced: bool) -> None:
        self.end_line()
        self.gap |= spaced


class Cell(NamedTuple):
    lines: list[str]
    columns: int
    rows: int


def placed_cells(section: list[list[Cell]]) -> Iterator[list[tuple[int, Cell]]]:
    """The cells of each row with their first columns, which cells that reach down from rows above push to the right."""
    held: list[tuple[int, int, int]] = []
    for number, row in enumerate(section):
        held = sorted(h for h in held if h[2] > number)
        column, above, placed = 0, 0, []
        for cell in row:
            while above < len(held) and held[above][0] <= column:
                column = max(column, held[above][1])
                above += 1
            placed.append((column, cell))
            column += cell.columns
        held += [(c, c + cell.columns, number + cell.rows) for c, cell in placed if cell.rows > 1]
        yield placed


def table_lines(sections: list[list[list[Cell]]]) -> list[str]:
    """Text lines in which every cell begins where its column does."""
    rows = [row for section in sections for row in placed_cells(section)]
    columns = sorted({column for row in rows for column, _ in row})
    widths = [0] * len(columns)
    # Cells of one column first; one over several columns widens the last of them by what is missing.
    for column, cell in sorted((x for row in rows for x in row), key=lambda x: x[1].columns):
        width = max(map(len, cell.lines), default=0)
        if width <= WIDE_CELL:
            first, end = bisect_left(columns, column), bisect_left(columns, column + cell.columns)
            widths[end - 1] += max(0, width - sum(widths[first:end]) - 2 * (end - first - 1))
    begins = dict(zip(columns, accumulate((w + 2 for w in widths), initial=0)))
    out = []
    for row in rows:
        for k in range(max((len(cell.lines) for _, cell in row), default=0)):
            line = ""
            for column, cell in row:
                text = cell.lines[k] if k < len(cell.lines) else ""
                if not text:
                    continue
                if line and len(line) + 2 > begins[column]:
                    out.append(line)
                    line = ""
                line = line.ljust(begins[column]) + text
            out.append(line.rstrip())
    return out


def attributes(node: Node) -> dict[str, str]:
    """Attribute values by lower-case name; of equal names the first counts, and an attribute without a value has an empty one."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(node.attrs) if node.attrs else ():
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def is_removed(node: Node, given: dict[str, str]) -> bool:
    """Whether nothing of the element is shown, whatever its children say."""
    return node.name in UNSEEN or "hidden" in given or bool(_NOT_SHOWN.search(given.get("style", ""))) or node.name == "dialog" and "open" not in given


def is_visible(given: dict[str, str], inherited: bool) -> bool:
    """Whether the element's own text is shown; it keeps its place if not."""
    said = _VISIBILITY.findall(given.get("style", ""))
    return said[-1].lower() in ("visible", "initial") if said else inherited


def span_of(given: dict[str, str], name: str, most: int) -> int:
    """How many columns or rows a cell takes; a row span of 0 reaches to the end of the section."""
    number = _NUMBER.match(given.get(name, ""))
    value = int(number[1][:9]) if number else 1
    return min(most, value or (most if name == "rowspan" else 1))


def render(root: Node) -> str:
    """All visible text of a tree. Works through a list of steps, so nesting may be of any depth."""
    flows, tables, lists = [Flow()], [], []
    steps: list[tuple[str, Node | str, bool]] = [("open", root, True)]
    pre = 0
    while steps:
        step, node, visible = steps.pop()
        flow = flows[-1]
        if isinstance(node, str):
            if not visible:
                continue
            if pre:
                *full, last = node.replace("\r\n", "\n").split("\n")
                for x in full:
                    flow.put(["".join([*flow.words, x]).rstrip()])
                    flow.words = []
                flow.words += [last] if last else []
            else:
                flow.text(node)
            continue
        name = node.name
        if step == "open":
            given = attributes(node)
            if is_removed(node, given):
                continue
            visible = is_visible(given, visible)
            if name == "br":
                flow.end_line(force=visible)
                continue
            if name in OWN_LINE:
                flow.block(name in SPACED and not (lists and name in ("ul", "ol")))
            if name in ("ul", "ol", "menu"):
                lists.append(0 if name == "ol" else None)
            elif name == "table":
                tables.append([[]])
            elif name in ("thead", "tbody", "tfoot") and tables:
                tables[-1].append([])
            elif name == "tr" and tables:
                tables[-1][-1].append([])
            elif name == "pre":
                pre += 1
            if name in ("li", "td", "th", "dd", "blockquote"):
                flows.append(Flow())
            steps.append(("close", node, visible))
            shown = node.children
            if name == "details" and "open" not in given:
                shown = [c for c in shown if isinstance(c, Node) and c.name == "summary"][:1]
            steps += [("open", c, visible) for c in reversed(shown)]
            continue
        if name == "pre" and flow.words:
            flow.put(["".join(flow.words).rstrip()])
            flow.words = []
        if name in OWN_LINE:
            flow.block(name in SPACED and not (len(lists) > 1 and name in ("ul", "ol")))
        if name in ("li", "td", "th", "dd", "blockquote"):
            inner = flows.pop().lines
            flow = flows[-1]
            if name in ("td", "th") and tables:
                given, section = attributes(node), tables[-1][-1]
                if not section:
                    section.append([])
                section[-1].append(Cell(inner, span_of(given, "colspan", MOST_COLUMNS), span_of(given, "rowspan", MOST_ROWS)))
            elif name == "li" and inner:
                mark = "- "
                if lists and lists[-1] is not None:
                    lists[-1] += 1
                    mark = f"{lists[-1]}. "
                flow.put([(mark if i == 0 else " " * len(mark)) + x if x else x for i, x in enumerate(inner)])
            elif inner:
                flow.put([f"  {x}" if x and name in ("dd", "blockquote") else x for x in inner])
            flow.gap |= name == "blockquote"
        elif name in ("ul", "ol", "menu"):
            lists.pop()
        elif name == "table":
            flow.put(table_lines(tables.pop()))
            flow.gap = True
        elif name == "pre":
            pre -= 1
    flows[0].end_line()
    return "\n".join(flows[0].lines).strip("\n")


def visible_text(page: str | None) -> str:
    """The text of one page; null and empty pages have none."""
    return render(build_tree(page)) if page else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the visible text of every row; a page that shows nothing has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([visible_text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])

    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"), "html")
    return rows.mapInArrow(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
