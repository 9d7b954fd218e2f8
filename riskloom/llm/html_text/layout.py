"""Render the visible content of an element tree as plain text.

Visibility is determined by element defaults, the ``hidden`` and ``open`` attributes, and inline styles.
Style sheets and scripts are not evaluated.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, repeat

from riskloom.llm.html_text.tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    tag_set,
)

CELL_GAP = 2
# Cap column padding so that a layout table cannot inflate the output. Wider cells are still written in full.
MAX_ALIGNED_WIDTH = 60
MAX_SPAN = 100

# Defaults from the rendering section of the HTML standard.
_HIDDEN_TAGS = tag_set(
    "audio canvas datalist iframe noembed noframes noscript rp script style template title video"
)
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | tag_set("option")
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_INDENTED_TAGS = tag_set("blockquote dd")

_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_CSS_DECLARATION_PATTERN = re.compile(r"(?:^|;)\s*+([a-z-]++)\s*+:\s*+([a-z-]++)")


def render(root: Element) -> str:
    """Return the visible text under ``root``."""
    builder = _LineBuilder()
    builder.add_children(root, is_visible=True, is_preformatted=False)
    return "\n".join(builder.lines())


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = element.attributes.get(attribute, "").strip()
    return int(value) if re.fullmatch(r"-?[0-9]{1,9}", value) else default


class _LineBuilder:
    """Accumulates output lines. Line breaks and spaces are deferred until more text follows, so they collapse."""

    def __init__(self):
        self._pieces: list[str] = []
        self._breaks = 0
        self._owes_space = False
        # One prefix per enclosing list item or indented block. A list marker is replaced by spaces once written.
        self._prefixes: list[str] = []
        self._markers: list[Iterator[str]] = [repeat("- ")]

    def lines(self) -> list[str]:
        return "".join(self._pieces).split("\n") if self._pieces else []

    def add_children(
        self, element: Element, is_visible: bool, is_preformatted: bool
    ) -> None:
        for child in element.children:
            if isinstance(child, Element):
                self.add_element(child, is_visible, is_preformatted)
            elif is_visible:
                (
                    self._add_lines(child.split("\n"))
                    if is_preformatted
                    else self._add_words(child)
                )

    def add_element(
        self, element: Element, is_visible: bool, is_preformatted: bool
    ) -> None:
        tag, style = element.tag, _parse_style(element)
        if style is None:
            return
        is_visible = _is_visible(style, is_visible)
        is_preformatted |= tag in _PREFORMATTED_TAGS or style.get(
            "white-space", ""
        ).startswith("pre")
        n_breaks = self._breaks_around(tag, style)
        self._breaks = self._breaks + 1 if tag == "br" else max(self._breaks, n_breaks)
        n_prefixes = len(self._prefixes)
        n_markers = len(self._markers)
        if tag in LIST_TAGS:
            item_numbers = count(_parse_int_attribute(element, "start", 1))
            self._markers.append(
                map("{}. ".format, item_numbers) if tag == "ol" else repeat("- ")
            )
        elif tag == "li" or tag in _INDENTED_TAGS:
            self._prefixes.append(next(self._markers[-1]) if tag == "li" else "  ")

        if tag == "table":
            self._add_table(element, is_visible, is_preformatted)
        elif tag == "details" and "open" not in element.attributes:
            summaries = [
                child
                for child in element.children
                if getattr(child, "tag", None) == "summary"
            ]
            self.add_children(
                Element(tag, children=summaries[:1]), is_visible, is_preformatted
            )
        else:
            self.add_children(element, is_visible, is_preformatted)
        del self._prefixes[n_prefixes:], self._markers[n_markers:]
        self._breaks = max(self._breaks, n_breaks)

    def _breaks_around(self, tag: str, style: dict[str, str]) -> int:
        """Return the number of line breaks around an element: 2 for a blank line, 1 for a new line, 0 if inline."""
        display = style.get("display", "")
        if display.startswith("inline"):
            return 0
        if tag in _MARGIN_TAGS:
            return 1 if tag in LIST_TAGS and len(self._markers) > 1 else 2
        return int(
            tag in _LINE_BREAK_TAGS or display in ("block", "flex", "grid", "list-item")
        )

    def _add_words(self, text: str) -> None:
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self._owes_space |= text.startswith(" ")
        if words := text.strip(" "):
            self._write(words)
            self._owes_space = text.endswith(" ")

    def _add_lines(self, lines: list[str]) -> None:
        for line_idx, line in enumerate(lines):
            # A newline right after an opening tag is part of the markup, not the content.
            self._breaks += (
                line_idx > 1 or line_idx == 1 and bool(lines[0] or not self._breaks)
            )
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        if self._breaks or not self._pieces:
            self._pieces.append(
                "\n" * (self._breaks if self._pieces else 0) + "".join(self._prefixes)
            )
            self._prefixes[:] = (" " * len(prefix) for prefix in self._prefixes)
        elif self._owes_space:
            self._pieces.append(" ")
        self._pieces.append(text.replace("\xa0", " "))
        self._breaks, self._owes_space = 0, False

    def _add_table(
        self, table: Element, is_visible: bool, is_preformatted: bool
    ) -> None:
        rows: list[list[tuple[Element, list[str]]]] = [[]]

        def collect_rows(parent: Element, is_visible: bool) -> None:
            for child in parent.children:
                tag = getattr(child, "tag", None)
                if tag not in CELL_TAGS and tag not in ROW_GROUP_TAGS and tag != "tr":
                    # Captions and any other content outside cells are rendered above the table.
                    self.add_children(
                        Element("table", children=[child]), is_visible, False
                    )
                elif (style := _parse_style(child)) is None:
                    continue
                elif tag in CELL_TAGS:
                    cell_builder = _LineBuilder()
                    cell_builder.add_element(child, is_visible, is_preformatted)
                    rows[-1].append((child, cell_builder.lines()))
                else:
                    rows.append([])
                    collect_rows(child, _is_visible(style, is_visible))

        collect_rows(table, is_visible)
        self._breaks = max(self._breaks, 1)
        self._add_lines(_align_table([row for row in rows if row]))


def _parse_style(element: Element) -> dict[str, str] | None:
    """Parse an element's inline style, or return None if the element and its subtree are not rendered."""
    attributes = element.attributes
    is_closed_dialog = element.tag == "dialog" and "open" not in attributes
    if element.tag in _HIDDEN_TAGS or "hidden" in attributes or is_closed_dialog:
        return None
    style = (
        dict(_CSS_DECLARATION_PATTERN.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    return None if style.get("display") == "none" else style


def _is_visible(style: dict[str, str], is_parent_visible: bool) -> bool:
    visibility = style.get("visibility")
    return (
        visibility == "visible"
        or is_parent_visible
        and visibility not in ("hidden", "collapse")
    )


def _align_table(rows: list[list[tuple[Element, list[str]]]]) -> list[str]:
    """Format a table as lines with left-aligned columns, accounting for ``rowspan`` and ``colspan``."""
    positioned_rows = []
    next_free_row = defaultdict(int)
    spans_by_end = defaultdict(list)
    for row_idx, row in enumerate(rows):
        column = 0
        positioned_rows.append([])
        for cell, lines in row:
            while next_free_row[column] > row_idx:
                column += 1
            colspan, rowspan = (
                min(max(_parse_int_attribute(cell, attr, 1), 1), MAX_SPAN)
                for attr in ("colspan", "rowspan")
            )
            next_free_row.update(
                dict.fromkeys(range(column, column + colspan), row_idx + rowspan)
            )
            if lines:
                positioned_rows[-1].append((column, lines))
                spans_by_end[column + colspan].append(
                    (column, min(max(map(len, lines)), MAX_ALIGNED_WIDTH))
                )
            column += colspan
    column_offsets = [0]
    for column in range(1, max(spans_by_end, default=0)):
        end_offsets = (
            column_offsets[start_column] + width + CELL_GAP
            for start_column, width in spans_by_end[column]
        )
        column_offsets.append(max([column_offsets[-1], *end_offsets]))

    table_lines = []
    for cells in positioned_rows:
        row = [""] * max((len(lines) for _, lines in cells), default=0)
        for column, lines in cells:
            for line_idx, line in enumerate(lines):
                if line:
                    prefix = row[line_idx] and row[line_idx] + " " * CELL_GAP
                    row[line_idx] = prefix.ljust(column_offsets[column]) + line
        table_lines += row
    return table_lines
