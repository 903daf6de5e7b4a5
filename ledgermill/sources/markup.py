"""Extract tables and a labelled element from an HTML document, using browser parsing rules.

This is the only Python code that runs per page during ingestion: it returns raw cell text, and Spark
does the rest. It imports nothing from the package, so it can be pickled by value for the executors.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from itertools import repeat

# Matches a tag (groups: slash, name, attributes, closing bracket), a comment or a declaration.
_TOKEN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)(>?)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_HIDDEN_STYLE = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.IGNORECASE)
_SPAN = re.compile(r"\s*\+?0*([0-9]{1,9})")
_LONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Fast path: most cells are plain text, possibly in simple wrapper tags. Consecutive ones are matched at once.
_PLAIN_CELLS = re.compile(
    r"(?=<(t[dh])>)"
    r"""(?:<\1>(?:<span>|<b>|<a href="[^"<>]*+">)*+[^<]*+(?:</span>|</b>|</a>)*+</\1>\s*+)++"""
)
_PLAIN_TEXT = re.compile(r"<t[dh]>(?:<[^/][^>]*+>)*+([^<]*+)")

# Element categories and limits from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INERT_TAGS = {
    "script",
    "style",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
    "template",
}
_FOREIGN_TAGS = ("svg", "math")
_RAW_TEXT_TAGS = _INERT_TAGS | {"textarea", "title"}
_TABLE_LEVEL = {
    "table": 0,
    "caption": 1,
    "thead": 1,
    "tbody": 1,
    "tfoot": 1,
    "tr": 2,
    "td": 3,
    "th": 3,
}
_BLOCK_TAGS = set(_TABLE_LEVEL) | set(
    "address article aside blockquote center dd details div dl dt fieldset figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section ul".split()
)
_MAX_COLSPAN = 1000

CELL_RUN_TOKEN = "plain cells"


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Overlong numeric ones, which ``int`` rejects, are truncated and decode the same."""
    return unescape(_LONG_ENTITY.sub(r"&#\1", text)) if "&" in text else text


class Element:
    """An HTML element, with the index ranges of the text nodes and elements it contains."""

    def __init__(
        self, tag: str, source: str, parent: Element | None, index: int, text_start: int
    ):
        self.tag = tag
        self.parent = parent
        self.index = index
        self.text_start = text_start
        self.end = self.text_end = None
        self.attributes = {
            name.lower(): _decode_entities(double_quoted or single_quoted or unquoted)
            for name, double_quoted, single_quoted, unquoted in reversed(
                _ATTRIBUTE.findall(source) if source else ()
            )
        }
        self.depth = parent.depth + 1 if parent else 0
        # Nearest block, table and table-part ancestors, including the element itself.
        self.block = self if tag in _BLOCK_TAGS or not parent else parent.block
        self.table = self if tag == "table" else parent and parent.table
        self.table_part = self if tag in _TABLE_LEVEL else parent and parent.table_part
        is_hidden = source and _HIDDEN_STYLE.search(self.attributes.get("style", ""))
        self.hidden_depth = (
            self.depth if is_hidden else parent.hidden_depth if parent else 0
        )
        # Visible children: the sections of a table, rows of a section, or (tag, cell) pairs of a row.
        self.parts = []

    def has_classes(self, *class_names: str) -> bool:
        """Return whether the class attribute contains every given name as a whole token."""
        return set(class_names) <= set(self.attributes.get("class", "").split())

    def span(self, name: str) -> int:
        """Return the ``colspan`` or ``rowspan`` value, defaulting to 1."""
        match = name in self.attributes and _SPAN.match(self.attributes[name])
        return int(match[1]) if match else 1


class Page:
    """A parsed page: its elements and text nodes in document order, with omitted end tags inferred."""

    def __init__(self, html: str):
        self.elements = [Element("", "", None, 0, 0)]
        self.texts: list[tuple[str, Element]] = []
        self._stack = self.elements[:]
        self._open_by_tag = defaultdict(list)
        position = 0
        while token := _TOKEN.search(html, position):
            self._add_text(html[position : token.start()])
            position = token.end()
            is_end_tag, name, source, is_complete_tag = token.groups()
            if not is_complete_tag:
                continue
            tag = name.lower()
            if is_end_tag:
                self._end_tag(tag)
            elif source.endswith("/") and self._may_close_itself(tag):
                continue
            else:
                self._start_tag(tag, source)
            if tag in _RAW_TEXT_TAGS and not is_end_tag:
                position = self._read_raw_text(html, position, tag)
            elif self._stack[-1].tag == "tr":
                position = self._read_plain_cells(html, position)
        self._add_text(html[position:])

    def find(
        self, tag: str, *classes: str, within: Element | None = None
    ) -> Element | None:
        """Return the first element with the given tag and classes, or None."""
        scope = self.elements[within.index : within.end] if within else self.elements
        return next(
            (
                element
                for element in scope
                if element.tag == tag and element.has_classes(*classes)
            ),
            None,
        )

    def text_around(self, label: str) -> str | None:
        """Return the full text of the first element whose direct text contains the label, or None."""
        matches = [(parent, text) for text, parent in self.texts if label in text]
        if not matches:
            return None
        parent, text = min(matches, key=lambda match: match[0].index)
        if parent.tag == CELL_RUN_TOKEN:
            return text
        return "".join(
            text for text, _ in self.texts[parent.text_start : parent.text_end]
        )

    def rows(self, table: Element) -> tuple[list[list], list[list]]:
        """Return a table's header and body rows, with spanned cells repeated. Short rows are not padded."""
        rows_by_section = {"caption": [], "thead": [], "tbody": [], "tfoot": []}
        for section in table.parts:
            rows_by_section[section.tag] += self._section_rows(section)
        rows = (
            rows_by_section["thead"]
            + rows_by_section["tbody"]
            + rows_by_section["tfoot"]
        )
        n_leading_th = next(
            (i for i, (all_th, _) in enumerate(rows) if not all_th), len(rows)
        )
        n_header = len(rows_by_section["thead"]) or min(
            n_leading_th, len(rows_by_section["tbody"])
        )
        header, body = [cells for _, cells in rows[:n_header]], [
            cells for _, cells in rows[n_header:]
        ]
        if n_header > 1:
            header = [
                cells
                for cells in header
                if any(cell and not cell.isspace() for cell in cells)
            ]
        return header, body

    def _section_rows(self, section: Element) -> list[tuple[bool, list]]:
        """Return ``(all cells are <th>, cell texts)`` for each row. Rowspans do not cross section boundaries."""
        rows, rowspans = [], {}
        for row_no, row in enumerate(section.parts):
            spanned = {
                column: text
                for column, (text, end_row) in rowspans.items()
                if row_no < end_row
            }
            cells = []
            for _, cell in row.parts:
                texts = self._cell_texts(cell)
                rowspan = cell.span("rowspan") or len(section.parts)
                if not spanned and rowspan == 1:
                    cells += texts
                    continue
                for text in texts:
                    while len(cells) in spanned:
                        cells.append(spanned[len(cells)])
                    rowspans[len(cells)] = (text, row_no + rowspan)
                    cells.append(text)
            if spanned:
                cells += [
                    spanned.get(column)
                    for column in range(len(cells), max(spanned) + 1)
                ]
            rows.append((all(tag == "th" for tag, _ in row.parts), cells))
        return rows

    def _cell_texts(self, cell: Element) -> list[str]:
        if cell.tag == CELL_RUN_TOKEN:
            return cell.parts
        text_nodes = self.texts[cell.text_start : cell.text_end]
        visible_text = "".join(
            text for text, parent in text_nodes if parent.hidden_depth < cell.depth
        )
        return [visible_text] * min(cell.span("colspan") or 1, _MAX_COLSPAN)

    def _add_text(self, text: str) -> None:
        if text:
            self.texts.append((_decode_entities(text), self._stack[-1]))

    def _read_raw_text(self, html: str, start: int, tag: str) -> int:
        """Consume an element's content without parsing it as markup. Only ``<template>`` can nest."""
        depth = 1
        for match in re.compile(rf"<(/?){tag}[\s/>]|\Z", re.IGNORECASE).finditer(
            html, start
        ):
            depth += (tag == "template") if match[1] == "" else -1
            if not depth:
                break
        if tag not in _INERT_TAGS:
            self._add_text(html[start : match.start()])
        return match.start()

    def _read_plain_cells(self, html: str, start: int) -> int:
        """Parse consecutive plain cells into a single element whose ``parts`` are the cell texts."""
        match = _PLAIN_CELLS.match(html, start)
        if not match:
            return start
        cell_run = Element(
            CELL_RUN_TOKEN, "", self._stack[-1], len(self.elements), len(self.texts)
        )
        cell_run.parts = _PLAIN_TEXT.findall(match[0])
        if "&" in match[0]:
            cell_run.parts = list(map(_decode_entities, cell_run.parts))
        self.elements.append(cell_run)
        self.texts += zip(cell_run.parts, repeat(cell_run))
        self._stack[-1].parts.append((match[1], cell_run))
        return match.end()

    def _may_close_itself(self, tag: str) -> bool:
        """Return whether the tag can be self-closing, which is only allowed in SVG and MathML."""
        return (
            tag not in _BLOCK_TAGS
            and tag != "br"
            and any(tag == root or self._open_by_tag[root] for root in _FOREIGN_TAGS)
        )

    def _start_tag(self, tag: str, source: str) -> None:
        """Open an element, first closing any elements that it implicitly ends."""
        level = _TABLE_LEVEL.get(tag)
        table_part = self._stack[-1].table_part
        if tag in ("html", "head", "body") or (level and not table_part):
            return
        if level:
            self._make_room_in_table(level)
        elif (
            level == 0 and table_part and table_part.tag not in ("td", "th", "caption")
        ):
            self._close_from(table_part.table.depth)
        elif tag in _BLOCK_TAGS:
            self._end_tag("p")
            if tag in ("li", "dd", "dt") and self._stack[-1].block.tag in (
                "li",
                "dd",
                "dt",
            ):
                self._close_from(self._stack[-1].block.depth)
        if tag in ("br", "hr"):
            self._push(tag, source)
            self._add_text(" " if tag == "br" else "")
            self._close_from(self._stack[-1].depth)
        elif tag not in _VOID_TAGS:
            self._push(tag, source)

    def _make_room_in_table(self, level: int) -> None:
        """Close and open table parts until the top of the stack is a valid parent for a section, row or cell."""
        table_part = self._stack[-1].table_part
        while _TABLE_LEVEL[table_part.tag] >= level or table_part.tag == "caption":
            table_part = self._stack[table_part.depth - 1]
        self._close_from(table_part.depth + 1)
        for implied_tag in ("tbody", "tr")[_TABLE_LEVEL[table_part.tag] : level - 1]:
            self._push(implied_tag, "")

    def _end_tag(self, tag: str) -> None:
        """Close the nearest open element with this tag, unless it is outside the current table or block scope."""
        current = self._stack[-1]
        candidates = self._open_by_tag[tag]
        scope = (
            current.table
            if tag in _TABLE_LEVEL
            else current.table_part if tag in _BLOCK_TAGS else current.block
        )
        if tag == "br":
            self._add_text(" ")
        elif candidates and (not scope or candidates[-1].depth >= scope.depth):
            self._close_from(candidates[-1].depth)

    def _push(self, tag: str, source: str) -> None:
        parent = self._stack[-1]
        element = Element(tag, source, parent, len(self.elements), len(self.texts))
        if _TABLE_LEVEL.get(tag) and element.hidden_depth <= element.table.depth:
            parent.parts.append((tag, element) if parent.tag == "tr" else element)
        self.elements.append(element)
        self._stack.append(element)
        self._open_by_tag[tag].append(element)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack.pop()
            element.end, element.text_end = len(self.elements), len(self.texts)
            self._open_by_tag[element.tag].pop()
