"""Render HTML to the text a reader would see.

A light tree builder closes implied elements (``<p>`` before a block, ``<li>`` before the next
``<li>``, cells and rows of tables) and skips what browsers don't show: scripts, styles, the
head, closed dialogs and details, and elements hidden by attribute, inline style or a style sheet in the
page that names their tag, class or id.  All visible text is kept, whatever part of the page it is in.
Blocks stand on lines of their own, paragraphs and headings are set off by a blank line, list items
carry bullets or numbers, and table cells are aligned in columns, also if they span several.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from postmart.llm.tables import PAGES, with_python
from postmart.llm.word_hashes import slices
from postmart.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style template noscript title iframe object canvas audio video datalist rp".split())
#: What may stand in a head; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())
#: Drawings and formulas: what they don't show, where HTML goes on inside them, and HTML tags that end them.
FOREIGN = frozenset(("svg", "math"))
FOREIGN_UNSEEN = frozenset("defs desc metadata symbol clippath mask marker pattern annotation annotation-xml mphantom".split())
HTML_INSIDE = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
FOREIGN_END = frozenset(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
    "ol p pre ruby s small span strong strike sub sup table tt u ul var".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table ul".split()
)
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
CELLS = frozenset(("td", "th"))
TABLE_PARTS = frozenset("td th tr thead tbody tfoot caption colgroup".split())

#: An opening tag first closes these open elements, up to the nearest listed boundary.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "optgroup", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": (CELLS, {"tr", "table"}),
    "th": (CELLS, {"tr", "table"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    **{part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption", "colgroup"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
}
#: Elements nested deeper than this become siblings, as in browsers, and lists are indented so often at most.
DEEPEST = 512
DEEPEST_INDENT = 20
#: Columns and rows that one cell may span, as in browsers.
WIDEST_SPAN = 1000

_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(\w+)", re.IGNORECASE)
#: Rules that only apply under some condition, and plain rules, of a style sheet.
_CONDITIONAL = re.compile(r"/\*.*?\*/|@[^{};]*\{(?:[^{}]*\{[^{}]*\})*[^{}]*\}", re.DOTALL)
_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
_SIMPLE_SELECTOR = re.compile(r"[a-z0-9]*[.#]?[\w-]+", re.IGNORECASE)
_WHITE = re.compile(r"[ \t\n\r\f]+")


class _Lines:
    """Text laid out in lines; spaces collapse, and blank lines never pile up."""

    def __init__(self) -> None:
        self.done: list[str] = []
        self.line: list[str] = []
        self.blank = False
        self.marked = False  # the line holds a list item's mark and nothing else

    def mark(self, mark: str) -> None:
        self.marked = False
        self.newline()
        self.line.append(mark)
        self.marked = True

    def text(self, text: str) -> None:
        text = _WHITE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)
            self.marked = False

    def raw(self, text: str) -> None:
        self.marked = False
        first, *others = text.split("\n")
        self.line.append(first)
        for line in others:
            self.newline()
            self.line.append(line)

    def newline(self, keep_empty: bool = False) -> None:
        if self.marked:
            return
        line = "".join(self.line).rstrip()
        self.line = []
        if line or keep_empty:
            if self.blank and self.done:
                self.done.append("")
            self.blank = False
            self.done.append(line)

    def gap(self) -> None:
        self.newline()
        self.blank = not self.marked

    def result(self) -> str:
        self.marked = False
        self.newline()
        return "\n".join(self.done).strip("\n")


class _Cell(NamedTuple):
    text: str
    columns: int = 1
    rows: int = 1


def _aligned(rows: list[list[_Cell]]) -> str:
    """Table rows with the cells of each column under one another.

    A column isn't padded if that took more spaces than the table has text, which keeps the output in
    proportion to the page.
    """
    placed: list[dict[int, list[str]]] = []
    taken: dict[int, int] = {}  # rows that a cell from above still covers, by column
    for row in rows:
        cells, at = {}, 0
        free = {column: left - 1 for column, left in taken.items() if left > 1}
        for cell in row:
            while at in taken:
                at += 1
            cells[at] = cell.text.split("\n")
            if cell.rows > 1:
                free.update(dict.fromkeys(range(at, at + cell.columns), cell.rows - 1))
            at += cell.columns
        placed.append(cells)
        taken = free
    lengths: dict[int, list[int]] = {}
    for cells in placed:
        for at, lines in cells.items():
            lengths.setdefault(at, []).append(max(map(len, lines)))
    size = sum(map(sum, lengths.values())) + len(lengths)
    widths = {at: max(found) for at, found in lengths.items()}
    widths = {at: width if width * len(placed) - sum(lengths[at]) <= size + DEEPEST else 0 for at, width in widths.items()}
    columns = sorted(widths)
    lines = []
    for cells in placed:
        used = [at for at in columns if at <= max(cells, default=-1)]
        for line in range(max(map(len, cells.values()), default=0)):
            parts = [(cells[at][line] if at in cells and line < len(cells[at]) else "").ljust(widths[at]) for at in used]
            lines.append("  ".join(parts).rstrip())
    return "\n".join(lines)


def _span(given: str | None) -> int:
    """A cell's colspan or rowspan."""
    return min(max(int(given), 1), WIDEST_SPAN) if given and given.isascii() and given.isdigit() and len(given) < 10 else 1


class PageRenderer(HTMLParser):
    """Builds the open-element stack of a page and lays out its visible text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements, with what was hidden and invisible around them.
        self.stack: list[tuple[str, int, bool]] = []
        self.open: Counter[str] = Counter()
        self.out = [_Lines()]
        self.tables: list[list[list[_Cell]]] = []
        self.spans: list[tuple[int, int]] = []
        self.unseen: set[str] = set()  # selectors of the page's own style sheets that hide elements
        self.lists: list[int | None] = []
        self.hidden = 0
        self.invisible = False
        self.foreign = 0
        self.preformatted = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...]>`` is a comment in HTML, whatever it holds."""
        return self.parse_bogus_comment(i, 0)

    def _is_hidden(self, tag: str, given: dict[str, str | None]) -> bool:
        if tag in UNSEEN or "hidden" in given or (tag in ("dialog", "details") and "open" not in given):
            return True
        if self.unseen:
            names = ["." + name for name in (given.get("class") or "").split()] + ["#" + (given.get("id") or "")]
            if not self.unseen.isdisjoint([tag, *names, *(tag + name for name in names)]):
                return True
        return bool(_NOT_DISPLAYED.search(given.get("style") or ""))

    def _read_styles(self, sheet: str) -> None:
        for selectors, style in _RULE.findall(_CONDITIONAL.sub("", sheet)):
            if _NOT_DISPLAYED.search(style):
                self.unseen.update(one for one in map(str.strip, selectors.split(",")) if _SIMPLE_SELECTOR.fullmatch(one))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._in_head():
            if tag in ("html", "head"):
                return
            if tag not in IN_HEAD:
                self._pop()
        if tag in FOREIGN_END and self._in_foreign():
            self._close_within(FOREIGN, frozenset())
        if tag in IMPLIED_END:
            closes, boundary = IMPLIED_END[tag]
            self._close_within(closes, boundary)
        elif tag in BLOCKS:
            self._close_within({"p"}, BLOCKS - {"p"} | CELLS)
        if tag in VOID:
            if not self.hidden:
                self._void(tag, dict(attrs))
            return
        given = dict(attrs)
        hidden = self._is_hidden(tag, given)
        if tag in FOREIGN_UNSEEN and self._in_foreign():
            hidden = True
        if tag == "body":
            self._close_within({"head"}, set())
        if tag in ("option", "optgroup") and given.get("label") and not hidden and not self.hidden:
            self.out[-1].newline()
            self.out[-1].text(given["label"])
            self.out[-1].newline()
            hidden = tag == "option"  # its label is shown instead of its text
        if len(self.stack) >= DEEPEST:
            self._pop()
        if tag == "details" and not self.hidden:
            self.out[-1].newline()
        summary = tag == "summary" and bool(self.stack) and self.stack[-1][0] == "details" and self.hidden == self.stack[-1][1] + 1
        self.stack.append((tag, self.hidden, self.invisible))
        self.open[tag] += 1
        self.hidden += hidden - summary  # a closed details element still shows its summary
        self.foreign += tag in FOREIGN
        if visibility := _VISIBILITY.search(given.get("style") or ""):
            self.invisible = visibility[1].lower() in ("hidden", "collapse")
        if not self.hidden:
            self._open(tag, given)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        # The slash means nothing in HTML, but it closes the parts of drawings and formulas.
        if self.stack and self.stack[-1][0] == tag and (tag in FOREIGN or self._in_foreign(self.stack[:-1])):
            self._pop()

    def _in_head(self) -> bool:
        return bool(self.stack) and self.stack[-1][0] == "head"

    def _in_foreign(self, stack: list[tuple[str, int, bool]] | None = None) -> bool:
        """Whether a tag here belongs to a drawing or formula, and not to HTML inside it."""
        if self.foreign:
            for name, *_ in reversed(self.stack if stack is None else stack):
                if name in FOREIGN or name in HTML_INSIDE:
                    return name in FOREIGN
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self.open["p"]:
            if not self.hidden:
                self.out[-1].gap()
            return
        boundary = {"table"} if tag in TABLE_PARTS else CELLS if tag not in ("table", "tr") and tag not in TABLE_PARTS else set()
        self._close_within({tag}, boundary - {tag})

    def handle_data(self, data: str) -> None:
        if self._in_head() and data.strip():
            self._pop()
        if self.stack and self.stack[-1][0] == "style":
            self._read_styles(data)
        if self.hidden or self.invisible:
            return
        if self.preformatted:
            self.out[-1].raw(data)
        elif self.tables and self.stack and self.stack[-1][0] in ("table", "tr", "thead", "tbody", "tfoot") and not data.strip():
            return
        else:
            self.out[-1].text(data)

    def _close_within(self, closes: set[str] | frozenset[str], boundary: set[str] | frozenset[str]) -> None:
        """Close the outermost listed element above the nearest boundary, and all inside it."""
        if not any(self.open[name] for name in closes):
            return
        found = None
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] in closes:
                found = at
                if len(closes) == 1:
                    break
            elif self.stack[at][0] in boundary:
                break
        while found is not None and len(self.stack) > found:
            self._pop()

    def _pop(self) -> None:
        tag, hidden, invisible = self.stack.pop()
        self.open[tag] -= 1
        if not self.hidden:
            self._close(tag)
        self.hidden, self.invisible = hidden, invisible
        self.foreign -= tag in FOREIGN

    def _void(self, tag: str, attrs: dict[str, str | None]) -> None:
        if tag == "br":
            self.out[-1].newline(keep_empty=True)
        elif tag == "hr":
            self.out[-1].gap()
        elif tag == "img" and attrs.get("alt") and not self.invisible:
            self.out[-1].text(f" {attrs['alt']} ")

    def _open(self, tag: str, attrs: dict[str, str | None]) -> None:
        out = self.out[-1]
        if tag == "table":
            out.gap()
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in CELLS and self.tables:
            if not self.tables[-1]:
                self.tables[-1].append([])
            self.out.append(_Lines())
            self.spans.append((_span(attrs.get("colspan")), _span(attrs.get("rowspan"))))
        elif tag in SPACED and not (tag in ("ul", "ol") and self.lists):
            out.gap()
        elif tag in BLOCKS:
            out.newline()
        if tag in ("ul", "menu", "dir"):
            self.lists.append(None)
        elif tag == "ol":
            start = attrs.get("start") or ""
            self.lists.append(int(start) if start.isascii() and start.isdigit() and len(start) < 10 else 1)
        elif tag == "li":
            indent = "  " * min(max(len(self.lists) - 1, 0), DEEPEST_INDENT)
            mark = "- "
            if self.lists and self.lists[-1] is not None:
                mark = f"{self.lists[-1]}. "
                self.lists[-1] += 1
            if not self.invisible:
                out.mark(indent + mark)
        elif tag == "pre":
            self.preformatted += 1

    def _close(self, tag: str) -> None:
        if tag in CELLS and self.tables and len(self.out) > 1:
            self.tables[-1][-1].append(_Cell(self.out.pop().result(), *self.spans.pop()))
        elif tag == "table" and self.tables:
            table = _aligned(self.tables.pop())
            self.out[-1].newline()
            if table:
                self.out[-1].raw(table)
            self.out[-1].gap()
        elif tag in SPACED and not (tag in ("ul", "ol") and len(self.lists) > 1):
            self.out[-1].gap()
        elif tag in BLOCKS:
            if tag == "li":
                self.out[-1].marked = False
            self.out[-1].newline()
        if tag in ("ul", "ol", "menu", "dir") and self.lists:
            self.lists.pop()
        elif tag == "pre":
            self.preformatted -= 1

    def render(self, html: str) -> str:
        self.feed(html)
        self.close()
        while self.stack:
            self._pop()
        return self.out[0].result()


def render(html: str | None) -> str:
    """The visible text of a page; null gives an empty text."""
    return PageRenderer().render(html) if html else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """Render every page: ``page_id``, ``url`` and ``text``.

    Null or empty HTML gives an empty text; a page without any tag is its own text.
    Repeated pages are each rendered.  Other columns are not read.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = pa.array(map(render, part.column("html").to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts], names=["page_id", "url", "text"])

    narrow = pages.select(
        pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"), pages["html"].cast("string").alias("html")
    )
    return with_python(narrow).mapInArrow(rendered, "page_id long, url string, text string")


def run_html_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the visible text of all pages."""
    return extract_text(read_table(spark, tables_dir, PAGES))
