"""Render an element tree as plain text, with block spacing, list markers and aligned tables."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_lowercase
from typing import NamedTuple

from fraudloom.llm.html.style import SPACED_BLOCKS
from fraudloom.llm.html.tree import CELLS, LISTS, ROW_GROUPS, Element

_SPACES = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_NUMBER = re.compile(r"\s*+(-?[0-9]{1,9})")
_INDENTS = {"blockquote": "  ", "dd": "  "}
_BULLET = "- "
_LARGEST_ROMAN = 3999
# Roman numeral templates for 0-9; i, v and x are translated to the symbols of each decimal place.
_ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")
_ROMAN_PLACES = ("ivx", "xlc", "cdm", "mmm")

_COLUMN_GAP = 2
# Wider cells shift the rest of their row, so one long cell does not add padding to every row.
_MAX_COLUMN_WIDTH = 60
# Columns beyond this limit are not aligned, which bounds the padding per line.
_ALIGNED_COLUMNS = 32


def _number(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_list_counter(number: int, list_type: str) -> str:
    """Format a counter as letters or Roman numerals per the list `type`, falling back to digits."""
    label = ""
    if list_type in ("a", "A"):
        while number > 0:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            label = ascii_lowercase[letter_index] + label
    elif list_type in ("i", "I") and 0 < number <= _LARGEST_ROMAN:
        for digit, symbols in zip(reversed(str(number)), _ROMAN_PLACES):
            label = (
                _ROMAN_DIGITS[int(digit)].translate(str.maketrans("ivx", symbols))
                + label
            )
    return (label.upper() if list_type.isupper() else label) or str(number)


def _display_width(line: str) -> int:
    """Return the width in terminal columns: 2 per wide character, 0 per combining character."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in base_chars
    )


class _FlowLayout:
    """Lays out one box. Blank lines are collapsed between blocks and trimmed at both ends."""

    def __init__(self, in_item: bool = False):
        self._lines: list[str] = []
        self._inline: list[str] = []
        self._wants_blank = False
        self._in_item = in_item
        self._item_number: int | None = None
        self._item_step = 1
        self._item_type = "1"

    def lines_of(self, element: Element) -> list[str]:
        self._add_children(element)
        self._end_line()
        non_empty = [i for i, line in enumerate(self._lines) if line]
        return self._lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []

    def _add_children(self, parent: Element) -> None:
        for child in parent.children:
            if isinstance(child, str):
                self._add_text(child, parent.keeps_space)
            elif child.tag == "br":
                self._end_line(even_if_empty=True)
            elif child.is_block or child.tag == "table":
                self._add_block(child)
            else:
                self._add_children(child)

    def _add_text(self, text: str, preserve_whitespace: bool) -> None:
        if preserve_whitespace:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._inline.append(line)
                self._end_line(even_if_empty=True)
        else:
            text = _SPACES.sub(" ", text)
            if not self._inline or self._inline[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self._inline.append(text)

    def _add_block(self, block: Element) -> None:
        is_spaced = block.tag in SPACED_BLOCKS and not (
            block.tag in LISTS and self._in_item
        )
        self._end_line()
        self._wants_blank |= is_spaced
        if block.tag == "table":
            self._add_lines(_render_table(block))
        elif block.tag in LISTS:
            self._add_list(block)
        elif block.tag == "li":
            self._add_lines(
                _FlowLayout(in_item=True).lines_of(block), self._marker(block)
            )
        elif block.tag in _INDENTS or block.tag == "pre":
            self._add_lines(_FlowLayout().lines_of(block), _INDENTS.get(block.tag, ""))
        else:
            self._add_children(block)
        self._end_line()
        self._wants_blank |= is_spaced

    def _add_list(self, list_element: Element) -> None:
        outer_state = self._item_number, self._item_step, self._item_type
        is_reversed = "reversed" in list_element.attributes
        n_items = sum(
            getattr(child, "tag", "") == "li" for child in list_element.children
        )
        start = _number(list_element, "start", n_items if is_reversed else 1)
        self._item_number = start if list_element.tag == "ol" else None
        self._item_step = -1 if is_reversed else 1
        self._item_type = list_element.attributes.get("type", "1")
        self._add_children(list_element)
        self._item_number, self._item_step, self._item_type = outer_state

    def _marker(self, item: Element) -> str:
        if self._item_number is None:
            return _BULLET
        number = _number(item, "value", self._item_number)
        self._item_number = number + self._item_step
        return (
            _format_list_counter(number, item.attributes.get("type", self._item_type))
            + ". "
        )

    def _end_line(self, even_if_empty: bool = False) -> None:
        line = "".join(self._inline).replace("\xa0", " ").rstrip(" ")
        self._inline.clear()
        if line or even_if_empty:
            self._add_lines([line])

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        """Append lines, prefixing the first with `marker` and giving the rest a hanging indent."""
        for i, line in enumerate(lines):
            if self._wants_blank and line and self._lines and self._lines[-1]:
                self._lines.append("")
            self._wants_blank = False
            self._lines.append(line and (" " * len(marker) if i else marker) + line)


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _iter_table_rows(
    parent: Element, non_cell_content: Element
) -> Iterator[list[Element]]:
    """Yield each row's cells, appending captions and other content to `non_cell_content`."""
    cells = []
    for child in parent.children:
        tag = getattr(child, "tag", "")
        if tag in CELLS:
            cells.append(child)
        elif tag == "tr" or tag in ROW_GROUPS:
            yield from _iter_table_rows(child, non_cell_content)
        else:
            non_cell_content.children.append(child)
    if parent.tag == "tr":
        yield cells


def _build_grid(rows: Iterator[list[Element]]) -> Iterator[list[_Cell]]:
    """Assign each cell to the next column not occupied by a rowspan from an earlier row."""
    occupied_until = Counter()
    for row, elements in enumerate(rows):
        cells, column = [], 0
        for element in elements:
            while occupied_until[column] > row:
                column += 1
            span = max(1, _number(element, "colspan", 1))
            for spanned_column in range(column, min(column + span, _ALIGNED_COLUMNS)):
                occupied_until[spanned_column] = row + _number(element, "rowspan", 1)
            cells.append(
                _Cell(
                    min(column, _ALIGNED_COLUMNS), span, _FlowLayout().lines_of(element)
                )
            )
            column += span
        yield cells


def _column_starts(grid: list[list[_Cell]]) -> list[int]:
    widths = [0] * (_ALIGNED_COLUMNS + 1)
    for cell in sorted(
        (c for row in grid for c in row if c.lines), key=lambda c: c.span
    ):
        last_column = min(cell.column + cell.span - 1, _ALIGNED_COLUMNS)
        required_width = (
            min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        widths[last_column] += max(
            0, required_width - sum(widths[cell.column : last_column + 1])
        )
    return list(accumulate(widths, initial=0))


def _render_table(table: Element) -> list[str]:
    non_cell_content = Element("div")
    grid = list(_build_grid(_iter_table_rows(table, non_cell_content)))
    starts = _column_starts(grid)
    lines = _FlowLayout().lines_of(non_cell_content)
    for row in grid:
        height = max((len(cell.lines) for cell in row), default=0)
        parts = [[] for _ in range(height)]
        widths = [0] * height
        for cell in row:
            for i, line in enumerate(cell.lines):
                if line:
                    padding = max(
                        starts[cell.column] - widths[i], _COLUMN_GAP if parts[i] else 0
                    )
                    parts[i].append(" " * padding + line)
                    widths[i] += padding + _display_width(line)
        lines.extend(map("".join, parts))
    return lines


def render(body: Element) -> str:
    return "\n".join(_FlowLayout().lines_of(body))
