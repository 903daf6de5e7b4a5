"""Simple, unoptimized Python reference implementations for testing job logic that SQL cannot express."""

import csv
import datetime as dt
import io
import re
from html.parser import HTMLParser

from ledgermill.vocabulary import MISSING_MARKERS

STATEMENT_TYPES = ("zyzb", "zcfzb", "lrb", "xjllb")
RETRY_ERROR_MESSAGE = "Exceeded maximum retry attempts"


def normalize_code(code):
    if code is None:
        return None
    return (
        code.strip().rjust(5, "0")
        if re.fullmatch("[0-9]+", code.strip())
        else code.strip()
    )


def period_end(period_raw):
    try:
        return dt.datetime.strptime(f"20{period_raw}", "%Y-%m-%d").date()
    except ValueError:
        return None


class PageParser(HTMLParser):
    """Parse tables from the sample pages using the standard library's HTML tokenizer."""

    def __init__(self, html, table_class):
        super().__init__()
        self.table_class = table_class
        self.tables = {}
        self.not_found = False
        self.container = self.sections = self.cell = self.hidden_tag = None
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        classes = attrs.get("class", "").split()
        self.not_found |= tag == "div" and "empty" in classes
        if tag == "div" and "content" in classes:
            self.container = classes[1].removeprefix("content_")
        elif (
            tag == "table"
            and self.table_class in classes
            and self.container not in self.tables
        ):
            self.sections = self.tables[self.container] = {
                "thead": [],
                "tbody": [],
                "tfoot": [],
            }
            self.section = "tbody"
        elif self.sections is None or self.hidden_tag:
            return
        elif "display:none" in attrs.get("style", "").replace(" ", ""):
            self.hidden_tag = tag
        elif tag in self.sections:
            self.section, self.cell = tag, None
        elif tag == "tr":
            self.sections[self.section].append([])
            self.cell = None
        elif tag in ("td", "th"):
            self.cell = {"tag": tag, "text": ""} | attrs
            self.sections[self.section][-1].append(self.cell)
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        if tag == self.hidden_tag:
            self.hidden_tag = None
        elif tag == "table":
            self.sections = self.cell = None

    def handle_data(self, data):
        if self.cell and not self.hidden_tag:
            self.cell["text"] += data

    def rows(self, container):
        """Return the header rows and body rows of a container's table."""
        sections, cell_texts = self.tables[container], {}
        rows = sections["thead"] + sections["tbody"] + sections["tfoot"]
        for y, row in enumerate(rows):
            for cell in row:
                x = next(
                    x for x in range(len(cell_texts) + 1) if (y, x) not in cell_texts
                )
                for row_offset in range(int(cell.get("rowspan", 1))):
                    for col_offset in range(int(cell.get("colspan", 1))):
                        cell_texts[y + row_offset, x + col_offset] = (
                            normalize_cell_text(cell["text"])
                        )
        width = max((x + 1 for _, x in cell_texts), default=0)
        grid = [
            [cell_texts.get((y, x)) for x in range(width)] for y in range(len(rows))
        ]
        has_data = [any(cell["tag"] == "td" for cell in row) for row in rows] + [True]
        n_header = len(sections["thead"]) or has_data.index(True)
        return [row for row in grid[:n_header] if any(row) or n_header == 1], grid[
            n_header:
        ]


def normalize_cell_text(text):
    text = " ".join(text.split())
    if re.fullmatch(r"[+-]?[0-9,]+(\.[0-9]*)?", text):
        text = text.replace(",", "")
    return None if text in MISSING_MARKERS else text


def extract_table_facts(statement, header_rows, body_rows):
    """Unpivot a wide statement table into fact rows, or return None if the table is invalid."""
    has_title = statement in ("lrb", "xjllb")
    rows = (header_rows[:2] + body_rows)[has_title:]
    if (
        statement not in STATEMENT_TYPES
        or not header_rows
        or not rows
        or any(not row or row[0] is None for row in rows)
    ):
        return None
    (period_label, *dates), *data_rows = rows
    if period_label != ("报表截止日" if has_title else "截止日期"):
        return None
    line_items, current_section = [], []
    for label, *cells in data_rows:
        if cells[:1] == [label]:
            current_section = [label]
        else:
            current_section = [
                name
                for name in current_section
                if name != label and "总额" not in label
            ]
            line_items.append(
                ("_".join([*current_section, label]), dict(enumerate(cells)))
            )
    paths, year_ends = [path for path, _ in line_items], {}
    if statement != "zyzb":
        if "年结日" not in paths:
            return None
        _, year_ends = line_items.pop(paths.index("年结日"))
    return [
        {
            "statement": statement,
            "line_idx": line_idx,
            "period_idx": period_idx,
            "period_raw": date,
            "fiscal_year_end": year_ends.get(period_idx),
            "raw_value": cells.get(period_idx),
            "metric_group": path.split("_", 1)[0],
            "metric_name": path.split("_", 1)[-1],
        }
        for line_idx, (path, cells) in enumerate(line_items)
        for period_idx, date in enumerate(dates)
    ]


def extract_currency(html):
    match = re.search(r"币种：(?:<b>)?(\w+)", html or "")
    return match and match[1]


def ingest(page):
    """Parse a stored page and return it with ``outcome``, ``currency``, ``facts`` and ``sizes`` (fact count per table)."""
    html = page["html"] or ""
    facts = []
    fact_counts = {}
    page = page | {"facts": facts, "sizes": fact_counts}
    parser = PageParser(html, "commonTable")
    is_fund = "基金概况" in html and "基金代码" in html
    if is_fund or parser.not_found:
        return page | {
            "outcome": "Fund page" if is_fund else "Page not found",
            "currency": None,
        }
    metadata = {
        "page_id": page["page_id"],
        "stock_code": page["stock_code"],
        "currency": extract_currency(html),
    }
    for statement in STATEMENT_TYPES:
        table_facts = (
            extract_table_facts(statement, *parser.rows(statement))
            if statement in parser.tables
            else None
        )
        if table_facts is None:
            return page | metadata | {"outcome": RETRY_ERROR_MESSAGE}
        facts += [row | metadata for row in table_facts]
        fact_counts[statement] = len(table_facts)
    return page | metadata | {"outcome": "ok"}


def parse_listing_rows(pages):
    rows = []
    for page in sorted(pages, key=lambda page: page["listing_id"]):
        parser = PageParser(page["html"], "table-stocklist")
        header, body = parser.rows(None) if parser.tables else ([[]], [])
        for row_idx, row in enumerate(
            body if {"股份代號", "股份簡稱"} <= set(header[0]) else []
        ):
            code, name = (
                row[header[0].index(column)] for column in ("股份代號", "股份簡稱")
            )
            lineage = {
                "listing_id": page["listing_id"],
                "row_idx": row_idx,
                "crawl_date": page["crawl_date"],
            }
            rows.append(lineage | {"stock_code": code, "stock_name": name})
    return rows


def parse_file_facts(file_name, content):
    """Parse a statement CSV file and return its valid records."""
    statement = file_name.split("_")[0]
    column_labels = {
        "period_raw": "报表截止日" if statement in ("lrb", "xjllb") else "截止日期",
        "fiscal_year_end": "年结日",
        "raw_value": "数值",
        "metric_group": "指标组",
        "metric_name": "指标名称",
        "stock_code": "股票代码",
        "currency": "币种",
    }
    buffer = io.StringIO(content.removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(buffer) if record] or [[]]
    if statement not in STATEMENT_TYPES or not set(column_labels.values()) <= {
        *header,
        "年结日",
    }:
        return []
    facts = []
    for row_no, record in enumerate(records, 1):
        fields = {
            label: field
            for label, field in zip(header, record)
            if field not in MISSING_MARKERS
        }
        if len(record) <= len(header):
            lineage = {
                "source_file": file_name,
                "row_no": row_no,
                "statement": statement,
            }
            facts.append(
                lineage
                | {column: fields.get(label) for column, label in column_labels.items()}
            )
    return facts


def find_connected_components(nodes, are_linked):
    """Map each node to its connected component by brute-force pairwise comparison. ``are_linked`` must be symmetric."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(are_linked(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return {node: component for component in components for node in component}
