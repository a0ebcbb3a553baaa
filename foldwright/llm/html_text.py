"""Extract visible text from web pages, laid out as a text browser would render it."""

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from foldwright.functions.sql import join_identifiers, quoted
from foldwright.llm import html_tree
from foldwright.llm.html_styles import Styles
from foldwright.llm.html_tree import HEADING_TAGS, LIST_TAGS, Element
from foldwright.llm.tasks import Columns, map_chunks

# Default browser rendering of unstyled elements.
NON_RENDERED_TAGS = frozenset(
    """annotation annotation-xml audio canvas datalist defs desc iframe metadata noembed noframes
    noscript rp script style template title video""".split()
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
LINE_BREAK_TAGS = html_tree.BLOCK_TAGS.union(
    html_tree.TABLE_PART_PARENTS, {"legend", "option", "textarea"}
)
TEXT_INPUT_TYPES = frozenset(
    "button email number reset search submit tel text url".split()
)
INDENTED_TAGS = frozenset({"blockquote", "dd"})
# Table roles by tag. Other elements can take these roles through the CSS display property.
TABLE = "table"
ROW = "table-row"
CELL = "table-cell"
HEAD = "table-header-group"
BODY = "table-row-group"
FOOT = "table-footer-group"
TABLE_ROLE_BY_TAG = dict(
    table=TABLE, thead=HEAD, tbody=BODY, tfoot=FOOT, tr=ROW, td=CELL, th=CELL
)

INDENT = CELL_GAP = "  "
# Longer lines overflow their cell instead of widening the column for every row.
MAX_COLUMN_WIDTH = 80
# Cells beyond these limits are appended unaligned, so padding can't inflate a small page's output.
MAX_COLUMNS = 256
MAX_CELL_OFFSET = 1000
SOFT_HYPHEN = "\xad"
# Roman numerals for the digits 0 to 9, and the letters for one, five and ten at each decimal place.
ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
ROMAN_PLACES = ("m??", "cdm", "xlc", "ivx")

COLLAPSIBLE_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
INTEGER_PATTERN = re.compile(r"\s*([-+]?[0-9]{1,9})")
CSS_ZERO_PATTERN = re.compile(r"0+(\.0*)?([a-z]*|%)")

# A generator that yields subtasks, each of which must complete before it resumes.
_RenderTask = Iterator["_Drawing"]


def extract_text(pages_df: DataFrame, keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Return the ``keep`` columns plus the ``title`` and visible ``text`` of each row's ``html``.

    Paragraphs are separated by blank lines, list items are marked and indented, and table cells are
    aligned in columns. All visible content is included, even menus and collapsed details.
    Non-rendered elements such as scripts are excluded, as is content unconditionally hidden by
    attributes, inline styles or embedded stylesheets.

    Null, empty and fully hidden pages produce empty text, and a missing title produces null.
    Malformed markup is repaired. Rows are rendered independently, with no length limit or shuffle.
    """
    if {"html", "title", "text"} & {name.lower() for name in keep}:
        raise ValueError("Columns named html, title or text can't be kept.")
    passthrough_schema = pages_df.select(*map(quoted, keep)).schema
    html = "make_valid_utf8(coalesce(CAST(html AS STRING), '')) AS html"

    def render_chunk(chunk: pa.RecordBatch) -> Columns:
        titles, texts = zip(*map(render, chunk["html"].to_pylist()))
        return {"kept": chunk["kept"], "title": titles, "text": texts}

    return map_chunks(
        pages_df.selectExpr(f"struct({join_identifiers(keep)}) AS kept", html),
        render_chunk,
        f"kept struct<{passthrough_schema.toNullable().toDDL()}>, title string, text string",
        "html",
    ).select("kept.*", "title", "text")


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    source = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
    body = html_tree.parse(source.replace("\0", ""))
    renderer = _TextRenderer(Styles(body))
    _run_render_task(renderer.fill(body.children, _InheritedStyle()))
    titles = (
        node
        for node in body.children
        if isinstance(node, Element) and node.tag == "title"
    )
    title = next((" ".join("".join(node.children).split()) for node in titles), None)
    return title, "\n".join(renderer.lines).replace("\xa0", " ")


def _run_render_task(task: _RenderTask) -> None:
    """Run a task and its subtasks on an explicit stack, as nesting can exceed the recursion limit."""
    stack = [task]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()


class _InheritedStyle(NamedTuple):
    """Style properties inherited by an element's children."""

    visible: bool = True
    white_space: str = "normal"
    align: str = ""


class _TablePart(NamedTuple):
    """A displayed row group, row or cell."""

    role: str
    element: Element
    style: _InheritedStyle


class _Cell(NamedTuple):
    lines: list[str]
    start: int
    stop: int
    align: str


@dataclass
class _ListCounter:
    """Numbering state for an ordered list: the next number, the increment and the list's ``type``."""

    number: int
    step: int
    kind: str


def _resolve_style(
    element: Element, inherited: _InheritedStyle, styles: Styles
) -> tuple[str, _InheritedStyle]:
    """Return the element's ``display`` value (empty if unset) and the style its children inherit."""
    tag, attributes = element.tag, element.attributes
    if tag in NON_RENDERED_TAGS or (tag == "dialog" and "open" not in attributes):
        return "none", inherited
    properties = styles.of(element)
    if not (attributes or properties or tag in PREFORMATTED_TAGS):
        return "", inherited
    if CSS_ZERO_PATTERN.fullmatch(properties.get("opacity", "")):
        return "none", inherited
    visible = inherited.visible
    if properties.get("visibility") in ("visible", "hidden", "collapse"):
        visible = properties["visibility"] == "visible"
    white_space = properties.get(
        "white-space", "pre" if tag in PREFORMATTED_TAGS else inherited.white_space
    )
    align = (
        properties.get("text-align") or attributes.get("align", inherited.align).lower()
    )
    display = properties.get("display", "none" if "hidden" in attributes else "")
    return display, _InheritedStyle(visible, white_space, align)


class _TextRenderer:
    """Renders nodes as text, tracking completed lines, the current line and the next line's prefix."""

    def __init__(self, styles: Styles) -> None:
        self.styles = styles
        self.lines: list[str] = []
        self.line: list[str] = []
        self.blank_line_due = False
        # One prefix per open list item or indented block. Markers become spaces after first use.
        self.margins: list[str] = []
        # One counter per open list, or None for an unordered list.
        self.numbers: list[_ListCounter | None] = []

    def fill(
        self, nodes: Sequence[Element | str], style: _InheritedStyle
    ) -> _RenderTask:
        """Render all nodes into ``lines`` and strip trailing blank lines."""
        yield self._draw(nodes, style)
        self._end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()

    def _draw(
        self, nodes: Sequence[Element | str], style: _InheritedStyle
    ) -> _RenderTask:
        for node in nodes:
            if isinstance(node, Element):
                yield self._element(node, *_resolve_style(node, style, self.styles))
            elif style.visible:
                self._text(node, style.white_space)

    def _element(
        self, element: Element, display: str, style: _InheritedStyle
    ) -> _RenderTask:
        tag = element.tag
        is_block = (
            not display.startswith(("inline", "contents"))
            if display
            else tag in LINE_BREAK_TAGS
        )
        if display == "none":
            return
        if tag == "br":
            self._end_line(even_if_empty=True)
        elif tag == "input":
            if element.attributes.get("type", "text").lower() in TEXT_INPUT_TYPES:
                value = html_tree.decode_entities(element.attributes.get("value", ""))
                yield self._draw([f" {value} "], style)
        elif is_block or tag == "table":
            needs_blank_line = tag in PARAGRAPH_BREAK_TAGS and not (
                tag in LIST_TAGS and self.numbers
            )
            self._end_block(needs_blank_line)
            yield self._block(element, display, style)
            self._end_block(needs_blank_line)
        elif tag == "q":
            yield self._draw(["“", *element.children, "”"], style)
        else:
            yield self._draw(element.children, style)

    def _block(
        self, element: Element, display: str, style: _InheritedStyle
    ) -> _RenderTask:
        margin_count = len(self.margins)
        list_count = len(self.numbers)
        if element.tag in LIST_TAGS:
            self.numbers.append(
                self._numbering(element, style) if element.tag == "ol" else None
            )
        elif element.tag == "li":
            self.margins.append(self._marker(element))
        elif element.tag in INDENTED_TAGS:
            self.margins.append(INDENT)
        if TABLE_ROLE_BY_TAG.get(element.tag, display) == TABLE:
            yield self._table(element, style._replace(align=""))
        else:
            yield self._draw(element.children, style)
        del self.margins[margin_count:], self.numbers[list_count:]

    def _numbering(self, ordered_list: Element, style: _InheritedStyle) -> _ListCounter:
        start, step = 1, 1
        if "reversed" in ordered_list.attributes:
            items = (
                n
                for n in ordered_list.children
                if isinstance(n, Element) and n.tag == "li"
            )
            start = sum(
                _resolve_style(item, style, self.styles)[0] != "none" for item in items
            )
            step = -1
        list_type = ordered_list.attributes.get("type", "1")
        return _ListCounter(
            _get_int_attribute(ordered_list, "start", start), step, list_type
        )

    def _marker(self, item: Element) -> str:
        if not self.numbers or self.numbers[-1] is None:
            return "* "
        counter = self.numbers[-1]
        number = _get_int_attribute(item, "value", counter.number)
        counter.number = number + counter.step
        return f"{_format_list_number(number, item.attributes.get('type', counter.kind))}. "

    def _table(self, table: Element, style: _InheritedStyle) -> _RenderTask:
        """Render a table with its header first and footer last, regardless of source order."""
        grids = {HEAD: [], BODY: [], FOOT: []}
        # Render tasks for the cells and any content outside them, in source order.
        tasks: list[_RenderTask] = []
        for role, parts in groupby(
            self._parts(table, style, {ROW, *grids}, tasks), lambda p: p.role
        ):
            if role == ROW:
                grids[BODY] += self._grid(parts, tasks)
                continue
            for group in parts:
                grids[role] += self._grid(
                    self._parts(group.element, group.style, {ROW}, tasks), tasks
                )
        yield from tasks
        lines = _format_table_lines(grids[HEAD] + grids[BODY] + grids[FOOT])
        if first_line := next(lines, None):
            self._end_line()
            self._put(first_line)
            self._end_line()
            margin = "".join(self.margins)
            self.lines.extend([(margin + line).rstrip() for line in lines])

    def _grid(
        self, rows: Iterable[_TablePart], tasks: list[_RenderTask]
    ) -> Iterator[list[_Cell]]:
        """Yield the cells of each row in a row group. A ``rowspan`` of 0 spans the remaining rows."""
        occupied_until = [0] * MAX_COLUMNS
        for row_index, row in enumerate(rows):
            cells, stop = [], 0
            for _, cell, style in self._parts(row.element, row.style, {CELL}, tasks):
                start = min(stop, MAX_COLUMNS - 1)
                while occupied_until[start] > row_index and start < MAX_COLUMNS - 1:
                    start += 1
                stop = min(
                    start + max(1, _get_int_attribute(cell, "colspan", 1)), MAX_COLUMNS
                )
                row_stop = row_index + (
                    _get_int_attribute(cell, "rowspan", 1) or math.inf
                )
                occupied_until[start:stop] = [row_stop] * (stop - start)
                cell_renderer = _TextRenderer(self.styles)
                tasks.append(cell_renderer.fill(cell.children, style))
                cells.append(_Cell(cell_renderer.lines, start, stop, style.align))
            yield cells

    def _parts(
        self,
        parent: Element,
        style: _InheritedStyle,
        roles: Collection[str],
        tasks: list[_RenderTask],
    ) -> Iterator[_TablePart]:
        """Yield the displayed children that have one of the given ``roles``.

        Captions and misplaced content are queued in ``tasks`` to render above the table.
        """
        for node in parent.children:
            if not isinstance(node, Element):
                tasks.append(self._draw([node], style))
                continue
            display, child_style = _resolve_style(node, style, self.styles)
            role = TABLE_ROLE_BY_TAG.get(node.tag, display)
            if display != "none" and role in roles:
                yield _TablePart(role, node, child_style)
            else:
                tasks.append(self._element(node, display, child_style))

    def _text(self, text: str, white_space: str) -> None:
        text = text.replace(SOFT_HYPHEN, "")
        if not white_space.startswith(("pre", "break")):
            self._put_collapsed(text)
            return
        write = self._put_collapsed if white_space == "pre-line" else self._put
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self._end_line(even_if_empty=True)
            write(line)

    def _put_collapsed(self, text: str) -> None:
        text = COLLAPSIBLE_WHITESPACE_PATTERN.sub(" ", text)
        self._put(text if self.line and self.line[-1][-1] != " " else text.lstrip(" "))

    def _put(self, text: str) -> None:
        if not text:
            return
        if not self.line:
            if self.blank_line_due and self.lines and self.lines[-1]:
                self.lines.append("")
            self.blank_line_due, self.line = False, self.margins
            self.margins = [" " * len(margin) for margin in self.margins]
        self.line.append(text)

    def _end_line(self, even_if_empty: bool = False) -> None:
        if self.line or even_if_empty:
            line, self.line = "".join(self.line).rstrip(), []
            if line or self.lines:
                self.lines.append(line)

    def _end_block(self, needs_blank_line: bool) -> None:
        self._end_line()
        self.blank_line_due |= needs_blank_line


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = INTEGER_PATTERN.match(element.attributes.get(name, ""))
    return int(match[1]) if match else default


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number as letters ("a", "A") or Roman numerals ("i", "I"), falling back to digits."""
    text = ""
    if list_type in ("a", "A") and number > 0:
        while number:
            number, letter_index = divmod(number - 1, 26)
            text = chr(ord("a") + letter_index) + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for digit, letters in zip(f"{number:04}", ROMAN_PLACES):
            text += ROMAN_DIGITS[int(digit)].translate(str.maketrans("ivx", letters))
    return (text.upper() if list_type.isupper() else text) or str(number)


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    wide_count = sum(
        unicodedata.east_asian_width(character) in "WF" for character in text
    )
    return (
        len(text)
        + wide_count
        - sum(unicodedata.combining(character) > 0 for character in text)
    )


def _format_table_lines(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield the lines of a table, with columns sized to fit their cells."""
    nonempty_cells = sorted(
        (cell for row in grid for cell in row if cell.lines), key=lambda c: c.stop
    )
    widths = [0] * (nonempty_cells[-1].stop if nonempty_cells else 0)
    for cell in nonempty_cells:
        required_width = min(
            max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH
        ) + len(CELL_GAP)
        widths[cell.stop - 1] += max(
            0, required_width - sum(widths[cell.start : cell.stop])
        )
    offsets = [0, *accumulate(widths)]
    for row in grid:
        if (
            len(row) == 1
            and row[0].start == 0
            and row[0].align not in ("right", "center")
        ):
            # Fast path for wrapper tables: a single left-aligned cell needs no padding.
            yield from row[0].lines
            continue
        lines = defaultdict(list)
        line_widths = defaultdict(int)
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                width = _display_width(text) + len(CELL_GAP)
                padding = max(0, offsets[cell.stop] - offsets[cell.start] - width)
                left = offsets[cell.start] + {
                    "right": padding,
                    "center": padding // 2,
                }.get(cell.align, 0)
                left = min(left, MAX_CELL_OFFSET - (len(text) - len(text.lstrip(" "))))
                lines[line_index] += (
                    " " * (left - line_widths[line_index]),
                    text,
                    CELL_GAP,
                )
                line_widths[line_index] = max(left, line_widths[line_index]) + width
        yield from map("".join, lines.values())
