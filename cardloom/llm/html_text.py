"""Extract the visible text of HTML pages, formatted as in a text-mode browser."""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column

from cardloom.llm.frames import apply_in_batches, sanitize_text
from cardloom.llm.html_styles import StyleRules
from cardloom.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
    tag_set,
)

COLUMN_GAP = 2
# Maximum colspan allowed by the HTML standard.
MAX_COLUMN_SPAN = 1000

# Output budget for indented and aligned text: characters per input character, with a fixed minimum.
MAX_EXPANSION_RATIO = 32
MIN_OUTPUT_BUDGET = 2**20
_ROOM_PER_COLUMN = _ROOM_PER_LINE = 32

# Default browser rendering of elements.
_INVISIBLE_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp"
)
_INVISIBLE_TAGS |= tag_set("script style template title video")
_LINE_BREAK_TAGS = (
    BLOCK_TAGS | CELL_TAGS | tag_set("caption optgroup option textarea tr")
)
_BLANK_LINE_TAGS = HEADING_TAGS | tag_set(
    "blockquote dl figure hr listing p pre table xmp"
)
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_INDENTS = {"blockquote": "  ", "dd": "  "}

_COLLAPSIBLE_WHITESPACE = re.compile(r" [ \t\n\f\r]+|[\t\n\f\r][ \t\n\f\r]*")

# A trampolined generator: it yields subtasks to run first, so nesting needs no recursion.
type _Steps = Iterator[_Steps]


def extract_text(
    html: Column | str, max_expansion_ratio: float = MAX_EXPANSION_RATIO
) -> Column:
    """Return a struct column with each page's ``title`` and visible ``text``.

    Block elements start new lines, and paragraphs, headings, lists and tables are surrounded by
    blank lines. List items get bullets or numbers, and table cells are aligned in columns. Scripts,
    templates and content hidden on screen by attributes or style sheets are omitted.

    Padding can grow quadratically with page size. If the output would exceed
    ``max_expansion_ratio`` times the input size, all words are kept but indentation and column
    alignment are dropped; pass ``math.inf`` to always get the exact layout. Malformed markup is
    repaired. A null or empty page yields empty text, and a missing title is null.
    """

    def render_batch(pages: pa.Array) -> pa.Array:
        result_type = pa.struct({"title": pa.string(), "text": pa.string()})
        return pa.array(
            [render(page, max_expansion_ratio) for page in pages.to_pylist()],
            result_type,
        )

    return apply_in_batches(
        render_batch, sanitize_text(html), "title string, text string"
    )


def render(
    html: str, max_expansion_ratio: float = MAX_EXPANSION_RATIO
) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    page = parse(html)
    styles = StyleRules(page.style_sheets)
    try:
        lines = _Layout(
            styles,
            _OutputBudget(max(MIN_OUTPUT_BUDGET, max_expansion_ratio * len(html))),
        ).lines_of(page.root)
    except _BudgetExceededError:
        lines = _Layout(styles, room=None).lines_of(page.root)
    return page.title, "\n".join(lines)


class _BudgetExceededError(Exception):
    pass


@dataclass
class _OutputBudget:
    left: float

    def use(self, num_chars: int) -> None:
        self.left -= num_chars
        if self.left < 0:
            raise _BudgetExceededError


@dataclass
class _Cell:
    lines: list[str]
    column: int
    span: int
    alignment: str | None


class _Layout:
    """Renders elements to lines in document order. ``room=None`` disables indents and alignment."""

    def __init__(self, styles: StyleRules, room: _OutputBudget | None):
        self._styles, self._room = styles, room
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._wants_blank = False
        # Line prefix of each open block. A list marker is replaced with spaces after its first use.
        self._margins: list[str] = []
        # (next number, step) for each open list; None for unordered lists.
        self._counters: list[tuple[int, int] | None] = [None]

    def finish(self) -> list[str]:
        """Flush the current line and return all lines, without trailing blank lines."""
        self._end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def lines_of(self, root: Element) -> list[str]:
        """Render an element and its descendants, using an explicit stack to support any depth."""
        stack = [self._add_element(root, {"selectors": frozenset()})]
        while stack:
            if subtask := next(stack[-1], None):
                stack.append(subtask)
            else:
                stack.pop()
        return self.finish()

    def _add_element(self, node: Element, parent_style: dict[str, str]) -> _Steps:
        style = self._style(node, parent_style)
        if style["display"] == "none":
            return
        if node.tag == "br":
            self._end_line(even_if_empty=True)
        elif style["display"].startswith("inline") and node.tag != "table":
            # Separate adjacent inline boxes, such as menu items, with spaces.
            is_box = (
                node.tag in _LINE_BREAK_TAGS
                or node.tag == "button"
                or style["display"] != "inline"
            )
            yield self._add_all(
                [" ", *node.children, " "] if is_box else node.children, style
            )
        else:
            yield self._add_block(node, style)

    def _add_all(self, nodes: list, style: dict[str, str]) -> _Steps:
        for node in nodes:
            if isinstance(node, str):
                self._add_text(node, style)
            else:
                yield self._add_element(node, style)

    def _style(self, element: Element, parent_style: dict[str, str]) -> dict[str, str]:
        tag, attributes = element.tag, element.attributes
        style = parent_style | {
            "display": "block" if tag in _LINE_BREAK_TAGS else "inline"
        }
        if tag in _PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        if "align" in attributes and tag != "table":
            style["text-align"] = attributes["align"].lower()
        if tag in CELL_TAGS and not self._room:
            style["display"] = "inline"
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style["display"] = "none"
        declared_style, style["selectors"] = self._styles.of(
            element, parent_style["selectors"]
        )
        style.update({"display": "none"} if tag in _INVISIBLE_TAGS else declared_style)
        return style

    def _add_text(self, text: str, style: dict[str, str]) -> None:
        if style.get("visibility") in ("hidden", "collapse"):
            return
        whitespace_mode = style.get("white-space", "normal")
        for line_index, line in enumerate(
            text.split("\n") if whitespace_mode.startswith("pre") else [text]
        ):
            if line_index:
                self._end_line(even_if_empty=True)
            if whitespace_mode not in ("pre", "pre-wrap"):
                line = _COLLAPSIBLE_WHITESPACE.sub(" ", line)
                if not self._pieces or self._pieces[-1].endswith(" "):
                    line = line.removeprefix(" ")
            if line:
                self._pieces.append(line)

    def _end_line(self, even_if_empty: bool = False) -> None:
        line = "".join(self._pieces).replace("\N{NO-BREAK SPACE}", " ").rstrip()
        self._pieces = []
        if line:
            if self._wants_blank and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines.append("".join(self._margins) + line)
            if self._room:
                self._room.use(_ROOM_PER_LINE + len(self._lines[-1]))
            self._margins = [
                " " * len(margin) for margin in self._margins if self._room
            ]
            self._wants_blank = False
        elif even_if_empty and self._lines:
            self._lines.append("")

    def _add_block(self, block: Element, style: dict[str, str]) -> _Steps:
        needs_blank_lines = block.tag in _BLANK_LINE_TAGS or (
            block.tag in LIST_TAGS and len(self._counters) == 1
        )
        self._end_line()
        self._wants_blank |= needs_blank_lines
        margin = (
            self._marker(block) if block.tag == "li" else _INDENTS.get(block.tag, "")
        )
        if margin:
            self._margins.append(margin)
        if block.tag == "table" and self._room:
            yield self._add_table(block, style)
        elif block.tag in LIST_TAGS:
            self._counters.append(
                _get_list_numbering(block) if block.tag == "ol" else None
            )
            yield self._add_all(block.children, style)
            self._counters.pop()
        elif block.tag == "details" and "open" not in block.attributes:
            yield self._add_all(_children(block, "summary")[:1], style)
        else:
            yield self._add_all(block.children, style)
        self._end_line()
        if margin and self._margins:
            self._margins.pop()
        self._wants_blank |= needs_blank_lines

    def _marker(self, item: Element) -> str:
        if self._counters[-1] is None:
            return "* "
        number, step = self._counters[-1]
        number = _parse_int_attribute(item, "value", number)
        self._counters[-1] = number + step, step
        return f"{number}. "

    def _add_table(self, table: Element, style: dict[str, str]) -> _Steps:
        rows, rowspan_ends = [], {}
        for row, row_style in self._parts(table, style, {"tr"}):
            if row_style is None:
                yield row
                continue
            cells, column = [], 0
            for cell, cell_style in self._parts(row, row_style, CELL_TAGS):
                if cell_style is None:
                    yield cell
                    continue
                while rowspan_ends.get(column, 0) > len(rows):
                    column += 1
                span = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
                )
                self._room.use(_ROOM_PER_COLUMN * span)
                cell_layout = _Layout(self._styles, self._room)
                yield cell_layout._add_all(cell.children, cell_style)
                cells.append(
                    _Cell(
                        cell_layout.finish(), column, span, cell_style.get("text-align")
                    )
                )
                end_row = len(rows) + _parse_int_attribute(cell, "rowspan", 1)
                rowspan_ends.update(
                    dict.fromkeys(range(column, column + span), end_row)
                )
                column += span
            rows.append([cell for cell in cells if cell.lines])
        for line in _format_table_rows(rows, self._room):
            self._end_line()
            self._pieces.append(line)

    def _parts(
        self, parent: Element, parent_style: dict, target_tags: set | frozenset
    ) -> Iterator[tuple]:
        """Yield ``(element, style)`` for each visible row or cell.

        Any other content is rendered above the table and is yielded as ``(steps, None)``.
        """
        for child in parent.children:
            if isinstance(child, str) or not (
                child.tag in target_tags or child.tag in ROW_GROUP_TAGS
            ):
                yield self._add_all([child], parent_style), None
            elif (style := self._style(child, parent_style))["display"] == "none":
                continue
            elif child.tag in target_tags:
                yield child, style
            else:
                yield from self._parts(child, style, target_tags)


def _format_table_rows(rows: list[list[_Cell]], room: _OutputBudget) -> Iterator[str]:
    """Yield the lines of a table, sizing each column to fit its cells."""
    cells = sorted((cell for row in rows for cell in row), key=lambda cell: cell.span)
    widths = [0] * max((cell.column + cell.span for cell in cells), default=0)
    for cell in cells:
        required_width = max(map(_display_width, cell.lines)) + COLUMN_GAP
        end = cell.column + cell.span
        widths[end - 1] += max(required_width - sum(widths[cell.column : end]), 0)
    column_offsets = list(accumulate(widths, initial=0))
    for row in filter(None, rows):
        height = max(len(cell.lines) for cell in row)
        lines = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            left = column_offsets[cell.column]
            right = column_offsets[cell.column + cell.span] - COLUMN_GAP
            for line_index, text in enumerate(cell.lines):
                extra_width = right - left - _display_width(text)
                start = left + {"right": extra_width, "center": extra_width // 2}.get(
                    cell.alignment, 0
                )
                padding = start - line_widths[line_index]
                room.use(padding)
                lines[line_index].append(" " * padding + text)
                line_widths[line_index] += padding + _display_width(text)
        yield from map("".join, lines)


def _display_width(text: str) -> int:
    """Return the number of columns that ``text`` occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )


def _children(parent: Element, tag: str) -> list[Element]:
    return [
        child
        for child in parent.children
        if isinstance(child, Element) and child.tag == tag
    ]


def _get_list_numbering(ordered_list: Element) -> tuple[int, int]:
    if "reversed" in ordered_list.attributes:
        return (
            _parse_int_attribute(
                ordered_list, "start", len(_children(ordered_list, "li"))
            ),
            -1,
        )
    return _parse_int_attribute(ordered_list, "start", 1), 1


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    digits = re.match(r" *[-+]?[0-9]{1,9}", element.attributes.get(attribute, ""))
    return int(digits[0]) if digits else default
