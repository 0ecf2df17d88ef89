"""Extract the visible text of web pages, laying out blocks, lists and aligned tables like a text browser."""

import itertools
import re
import unicodedata
from collections.abc import Generator, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skilltide.llm.arrays import decode_strings, iter_text_slices
from skilltide.llm.frames import unpack_row_struct
from skilltide.llm.html_tree import (
    BLOCKS,
    LISTS,
    ROW_GROUPS,
    SPACED_BLOCKS,
    Element,
    build_tree,
)

COLUMN_GAP = 2
# Cap padding at these widths so that one huge cell or row can't inflate the output. Text is never truncated.
WIDEST_COLUMN, WIDEST_TABLE = 80, 400
MAX_CELL_SPAN = 64

_SPACES = re.compile(r"[ \t\n\f]+")
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "grid", "list-item", "table", "table-row"}
)
_PRESERVE_SPACE_MODES = frozenset({"break-spaces", "pre", "pre-wrap"})
_PRESERVE_BREAK_MODES = _PRESERVE_SPACE_MODES | {"pre-line"}
# Fraction of a cell's unused width that becomes left padding.
_ALIGNMENTS = {"center": 0.5, "end": 1, "right": 1}
# Maps CSS list styles to the equivalent values of a list's ``type`` attribute.
_LIST_TYPES = {
    "decimal": "1",
    "lower-alpha": "a",
    "lower-latin": "a",
    "upper-alpha": "A",
    "upper-latin": "A",
    "lower-roman": "i",
    "upper-roman": "I",
    **dict.fromkeys(("circle", "disc", "square"), "disc"),
    "none": "none",
}
# Roman numeral template for each digit, filled with the one, five and ten symbols of its decimal place.
_ROMAN_DIGITS = (
    "",
    "{0}",
    "{0}{0}",
    "{0}{0}{0}",
    "{0}{1}",
    "{1}",
    "{1}{0}",
    "{1}{0}{0}",
    "{1}{0}{0}{0}",
    "{0}{2}",
)

# A trampolined render generator: it yields child generators and resumes once each is exhausted.
_Drawing = Iterator["_Drawing"]


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column containing the visible text of the ``html`` column.

    Paragraphs, headings, lists and tables are separated by a blank line, and other blocks start a new line. List
    items get a bullet, number or letter, quotations are indented, preformatted text keeps its spacing, and table
    cells are padded into columns according to their alignment. Form fields render their value. Scripts, comments,
    metadata and content unconditionally hidden by an attribute, inline style or embedded stylesheet are omitted.
    Scripts are not executed and linked stylesheets are not fetched. Navigation and footers are visible and so kept.

    Malformed markup is repaired, never rejected. Null HTML produces null text, and empty HTML produces empty text.
    Each row is rendered independently and in full, regardless of length, nesting depth or duplicates. An existing
    ``text`` column is overwritten, and an empty input produces an empty result.
    """

    @F.arrow_udf("string")
    def render_html(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(map(render, decode_strings(chunk)), pa.string())
                for chunk in iter_text_slices(column)
            ]
        )

    text_col = F.when(F.col("row.html").isNotNull(), render_html("row.html"))
    return unpack_row_struct(
        pages.select(F.struct("*").alias("row")), {"text": text_col}
    )


def render(page: str) -> str:
    """Return the visible text of one HTML page."""
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    canvas = _Canvas()
    # Use an explicit stack because pages may nest deeper than Python's recursion limit.
    stack = [_render_node(build_tree(page), canvas, _InheritedStyle())]
    while stack:
        if child := next(stack[-1], None):
            stack.append(child)
        else:
            stack.pop()
    return "\n".join(canvas.finished_lines())


class _ListMarkers:
    """Generates the bullets, numbers or letters for the items of one list."""

    def __init__(self, element: Element) -> None:
        is_ordered = element.name == "ol"
        self._type = _list_type(element, "1" if is_ordered else "disc")
        self._step = -1 if is_ordered and "reversed" in element.attributes else 1
        self._next = _parse_int_attribute(
            element,
            "start",
            (
                1
                if self._step > 0
                else len(_filter_visible_by_tag(element.children, {"li"}))
            ),
        )

    def take(self, item: Element) -> str:
        number = _parse_int_attribute(item, "value", self._next)
        list_type = _list_type(item, self._type)
        self._next = number + self._step
        if list_type in ("disc", "none"):
            return "* " if list_type == "disc" else ""
        numeral = _format_numeral(number, list_type.lower())
        return f"{numeral.upper() if list_type.isupper() else numeral}. "


class _InheritedStyle(NamedTuple):
    """Rendering state that an element inherits from its ancestors."""

    visible: bool = True
    white_space: str = "normal"
    markers: _ListMarkers | None = None


class _Canvas:
    """Output line buffer. Breaks and list markers are deferred until the next word, so empty blocks emit nothing."""

    def __init__(self) -> None:
        self.lines: list[list[str]] = []
        self.margins: list[str] = []
        self._breaks, self._space = 0, False

    def finished_lines(self) -> list[str]:
        return ["".join(parts).rstrip(" ") for parts in self.lines]

    def write(self, text: str, white_space: str) -> None:
        for line_idx, line in enumerate(
            text.split("\n") if white_space in _PRESERVE_BREAK_MODES else (text,)
        ):
            self._breaks += line_idx > 0
            if white_space in _PRESERVE_SPACE_MODES:
                self._put(line)
            else:
                collapsed = _SPACES.sub(" ", line)
                self._space |= collapsed.startswith(" ")
                self._put(collapsed.strip(" "))
                self._space |= collapsed.endswith(" ")

    def set_off(self, num_breaks: int) -> None:
        """Request at least ``num_breaks`` line breaks. Spacing of adjacent blocks collapses to the larger value."""
        self._breaks = max(self._breaks, num_breaks)

    def break_line(self) -> None:
        self._breaks += 1

    def _put(self, text: str) -> None:
        if not text:
            return
        if self._breaks or not self.lines:
            self.lines += [[] for _ in range(self._breaks - 1 if self.lines else 0)]
            self.lines.append(["".join(self.margins)])
            self.margins = [" " * len(margin) for margin in self.margins]
        elif self._space:
            self.lines[-1].append(" ")
        self.lines[-1].append(text)
        self._breaks, self._space = 0, False


def _render_node(
    node: Element | str, canvas: _Canvas, parent_style: _InheritedStyle
) -> _Drawing:
    if isinstance(node, str):
        canvas.write(node if parent_style.visible else " ", parent_style.white_space)
    elif node.name == "br":
        canvas.break_line()
    elif node.shown:
        style = _inherit_style(node, parent_style)
        num_breaks = _count_surrounding_breaks(node, parent_style)
        canvas.set_off(num_breaks)
        if margin := _first_line_prefix(node, parent_style):
            canvas.margins.append(margin)
        if node.name == "table":
            yield _render_table(node, canvas, style)
        else:
            for child in _visible_children(node):
                yield _render_node(child, canvas, style)
        if margin:
            canvas.margins.pop()
        canvas.set_off(num_breaks)


def _visible_children(element: Element) -> list[Element | str]:
    children = element.children
    if element.name == "details" and "open" not in element.attributes:
        return _filter_visible_by_tag(children, {"summary"})[:1]
    if (
        element.name in ("pre", "textarea")
        and children
        and isinstance(children[0], str)
    ):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _inherit_style(element: Element, parent_style: _InheritedStyle) -> _InheritedStyle:
    visible, white_space, markers = parent_style
    if element.style.get("visibility") in ("visible", "hidden", "collapse"):
        visible = element.style["visibility"] == "visible"
    white_space = element.style.get(
        "white-space", "pre" if element.name in ("pre", "textarea") else white_space
    )
    return _InheritedStyle(
        visible,
        white_space,
        _ListMarkers(element) if element.name in LISTS else markers,
    )


def _count_surrounding_breaks(element: Element, parent_style: _InheritedStyle) -> int:
    display = element.style.get("display", "")
    if display.startswith("inline"):
        return 0
    if element.name in SPACED_BLOCKS:
        return 1 if element.name in LISTS and parent_style.markers else 2
    return int(
        element.name in BLOCKS
        or element.name in ("caption", "option")
        or display in _BLOCK_DISPLAYS
    )


def _first_line_prefix(element: Element, parent_style: _InheritedStyle) -> str:
    """Return the prefix for the element's first line. Subsequent lines are indented by the same width."""
    if element.name != "li":
        return "  " if element.name in ("blockquote", "dd") else ""
    return parent_style.markers.take(element) if parent_style.markers else "* "


def _list_type(element: Element, default: str) -> str:
    styles = element.style.get(
        "list-style-type", element.style.get("list-style", "")
    ).split()
    declared_types = (*map(_LIST_TYPES.get, styles), element.attributes.get("type"))
    return next(
        (
            list_type
            for list_type in declared_types
            if list_type in _LIST_TYPES.values()
        ),
        default,
    )


def _format_numeral(number: int, list_type: str) -> str:
    """Format as letters for type 'a' or Roman numerals for 'i'. Other types and out-of-range numbers use digits."""
    if list_type == "a" and number > 0:
        quotient, letter_idx = divmod(number - 1, 26)
        return (_format_numeral(quotient, "a") if quotient else "") + chr(
            ord("a") + letter_idx
        )
    if list_type == "i" and 0 < number < 4000:
        places = zip(f"{number:04}", ("m", "cdm", "xlc", "ivx"))
        return "".join(
            _ROMAN_DIGITS[int(digit)].format(*symbols) for digit, symbols in places
        )
    return str(number)


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    alignment: float
    lines: list[str]

    @property
    def width(self) -> int:
        return max(map(_display_width, self.lines), default=0)


def _render_table(
    table: Element, canvas: _Canvas, table_style: _InheritedStyle
) -> _Drawing:
    """Render the caption and any content misplaced outside the cells, followed by the rows."""
    for child in table.children:
        if isinstance(child, str) or child.name not in ROW_GROUPS | {"tr"}:
            yield _render_node(child, canvas, table_style)
    rows = yield from _render_cells_by_row(table, table_style)
    offsets = _column_offsets([cell for row in rows for cell in row])
    for row in rows:
        lines = [[] for _ in range(max((len(cell.lines) for cell in row), default=0))]
        widths = [0] * len(lines)
        for cell in row:
            unused_width = max(
                offsets[cell.end_column]
                - COLUMN_GAP
                - offsets[cell.first_column]
                - cell.width,
                0,
            )
            start = offsets[cell.first_column] + int(unused_width * cell.alignment)
            for line_idx, text in enumerate(cell.lines):
                padding = max(
                    start - widths[line_idx], COLUMN_GAP if widths[line_idx] else 0
                )
                lines[line_idx] += (" " * padding, text)
                widths[line_idx] += padding + _display_width(text)
        canvas.set_off(1)
        canvas.write("\n".join(map("".join, lines)), white_space="pre")


def _render_cells_by_row(
    table: Element, table_style: _InheritedStyle
) -> Generator[_Drawing, None, list[list[_Cell]]]:
    """Render each row's cells and assign their columns, with header rows first and footer rows last."""
    sections = _filter_visible_by_tag(table.children, ROW_GROUPS | {"tr"})
    rows, rowspan_ends = [], {}
    for section in sorted(
        sections, key=lambda section: (section.name != "thead", section.name == "tfoot")
    ):
        for row in (
            [section]
            if section.name == "tr"
            else _filter_visible_by_tag(section.children, {"tr"})
        ):
            cells = []
            column = 0
            row_style = _inherit_style(row, _inherit_style(section, table_style))
            for cell in _filter_visible_by_tag(row.children, {"td", "th"}):
                while rowspan_ends.get(column, 0) > len(rows):
                    column += 1
                colspan, rowspan = (
                    min(max(_parse_int_attribute(cell, attr, 1), 1), MAX_CELL_SPAN)
                    for attr in ("colspan", "rowspan")
                )
                rowspan_ends.update(
                    dict.fromkeys(range(column, column + colspan), len(rows) + rowspan)
                )
                alignment = _ALIGNMENTS.get(
                    _text_alignment(cell) or _text_alignment(row), 0
                )
                canvas = _Canvas()
                yield _render_node(cell, canvas, row_style._replace(markers=None))
                cells.append(
                    _Cell(column, column + colspan, alignment, canvas.finished_lines())
                )
                column += colspan
            rows.append(cells)
    return rows


def _text_alignment(element: Element) -> str:
    return (
        element.style.get("text-align") or element.attributes.get("align", "").lower()
    )


def _column_offsets(cells: list[_Cell]) -> list[int]:
    """Return each column's start offset, leaving room for every cell that ends before it."""
    offsets = [0]
    sorted_cells = sorted(cells, key=lambda cell: cell.end_column)
    for end_column, group in itertools.groupby(
        sorted_cells, lambda cell: cell.end_column
    ):
        offsets += [offsets[-1]] * (end_column - len(offsets))
        required_offsets = [
            offsets[cell.first_column] + min(cell.width, WIDEST_COLUMN) + COLUMN_GAP
            for cell in group
            if cell.lines
        ]
        offsets.append(min(max([offsets[-1], *required_offsets]), WIDEST_TABLE))
    return offsets


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _filter_visible_by_tag(
    children: list[Element | str], tags: set[str] | frozenset[str]
) -> list[Element]:
    return [
        child
        for child in children
        if isinstance(child, Element) and child.name in tags and child.shown
    ]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
