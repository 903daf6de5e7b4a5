"""Classify stored company pages and extract their four statement tables and facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    inline,
    inline_outer,
    lit,
    posexplode,
    size,
    substring_index,
    transform,
    when,
)

from ledgermill import schemas
from ledgermill.functions.grids import (
    bind_once,
    pad_row,
    parse_statement_table,
    table_width,
)
from ledgermill.functions.labels import container_statement
from ledgermill.functions.text import strip
from ledgermill.operators.facts import RAW_TEXT_COLUMNS
from ledgermill.operators.ordered import window_by_position
from ledgermill.operators.reshape import count_facts, melt_metrics
from ledgermill.sources.html_tables import extract_html_tables
from ledgermill.vocabulary import (
    FUND_PAGE,
    PAGE_NOT_FOUND,
    RETRIES_EXCEEDED,
    STATEMENTS,
)

# CSS classes of the statement tables and their containers, and the two strings that identify a fund page.
TABLE_CLASS = "commonTable"
CONTAINER_CLASSES = tuple(f"content_{statement}" for statement in STATEMENTS)
FUND_MARKERS = ("基金概况", "基金代码")

ACCEPTED = "accepted"
INGESTED = "ok"

FETCH_ORDER = ("fetched_at", "page_id")
CELL_COLUMNS = ("page_id", "statement", "line_idx", "period_idx", *RAW_TEXT_COLUMNS)


def extract_currency(text: Column | str) -> Column:
    """Extract the currency after the last full-width colon of a caption such as ``单位：元 币种：港元``."""
    return strip(substring_index(text, "：", -1))


def classify(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's ``outcome`` (fund, not found or accepted) and ``currency``."""
    flagged_df = _parse_and_flag_pages(pages, containers=())
    outcome = coalesce("skipped_as", lit(ACCEPTED)).alias("outcome")
    return flagged_df.select(*pages.drop("html").columns, outcome, "currency")


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract the rows of each page's statement tables as arrays of text cells."""
    extracted_df = extract_html_tables(
        pages.select("page_id", "html"), TABLE_CLASS, CONTAINER_CLASSES
    )
    tables_df = extracted_df.select("page_id", inline_outer("tables")).select(
        "page_id",
        container_statement("container").alias("statement"),
        size("header_rows").alias("n_header_rows"),
        table_width("header_rows", "body_rows").alias("width"),
        "header_rows",
        "body_rows",
    )
    rows_df = tables_df.select(
        "*", posexplode(concat("header_rows", "body_rows")).alias("row_idx", "cells")
    )
    is_header = (col("row_idx") < col("n_header_rows")).alias("is_header")
    cells = pad_row(col("cells"), col("width")).alias("cells")
    return rows_df.select("page_id", "statement", "row_idx", is_header, cells)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``html`` into ``currency``, ``tables``, ``n_facts`` and ``outcome`` columns.

    Only the tables before the first missing or invalid one are kept, and such a page fails with
    the reason that the audit treats as retryable. Fund and not-found pages yield no tables.
    """

    def parse_table(table: Column) -> Column:
        statement = container_statement(table["container"])
        rows = table["header_rows"], table["body_rows"]
        return parse_statement_table(statement, *rows, table_width(*rows))

    def take_while_valid(tables: Column) -> Column:
        stop_flags = transform(
            tables, lambda table: coalesce("skipped_as", table["problem"]).isNotNull()
        )
        return F.slice(
            tables,
            1,
            array_position(array_append(stop_flags, True), True).cast("int") - 1,
        )

    # Wrap in a generator so the tables are parsed once, however many columns reference them.
    valid_tables = explode(
        array(bind_once(transform("tables", parse_table), take_while_valid))
    )
    parsed_df = _parse_and_flag_pages(pages, CONTAINER_CLASSES).withColumn(
        "tables", valid_tables
    )
    fact_counts = transform(
        "tables", lambda table: count_facts(table["periods"], table["lines"])
    )
    parse_outcome = when(size("tables") == len(STATEMENTS), INGESTED).otherwise(
        RETRIES_EXCEEDED
    )
    return parsed_df.select(
        *pages.drop("html").columns,
        "currency",
        "tables",
        aggregate(fact_counts, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "n_facts"
        ),
        coalesce("skipped_as", parse_outcome).alias("outcome"),
    )


def explode_tagged_tables(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode `parse_pages` output to one row per table, keeping page id, stock, currency and ``extra_cols``."""
    return parsed_df.select(
        "page_id", "stock_code", "currency", *extra_cols, inline("tables")
    ).drop("problem")


def pages_to_facts(parsed_df: DataFrame) -> DataFrame:
    """Unpivot `parse_pages` output to one fact per table cell."""
    return melt_metrics(explode_tagged_tables(parsed_df)).select(*CELL_COLUMNS)


def pages_to_files(parsed_df: DataFrame, name: str, *tiebreakers: str) -> DataFrame:
    """Convert `parse_pages` output to raw facts, with one source file per statement type: ``<type>_<name>``.

    Rows are numbered by page, line and period. Each cell derives its row number from a running sum
    of table sizes, so the far more numerous facts are never shuffled. ``written_at`` is set to the
    page's fetch time, so later fetches take precedence.
    """
    fact_count = count_facts(col("periods"), col("lines"))
    window = window_by_position(["statement"], "page_id", *tiebreakers, block_bits=12)
    tables_df = window.running(
        explode_tagged_tables(parsed_df, "fetched_at", *tiebreakers),
        {"n_up_to": (F.sum, fact_count)},
    )
    offsets_df = tables_df.withColumns(
        {"n_before": col("n_up_to") - fact_count, "width": size("periods")}
    )
    cell_idx = col("line_idx").cast("long") * col("width") + col("period_idx")
    provenance_cols = {
        "source_file": concat("statement", lit(f"_{name}")),
        "row_no": col("n_before") + cell_idx + 1,
        "written_at": col("fetched_at"),
    }
    return (
        melt_metrics(offsets_df)
        .withColumns(provenance_cols)
        .select(*schemas.columns(schemas.PAGE_FACTS))
    )


def _parse_and_flag_pages(pages: DataFrame, containers: tuple[str, ...]) -> DataFrame:
    """Parse pages and set ``skipped_as`` to the skip reason for non-company pages. Fund pages are not parsed."""
    html, (overview_marker, code_marker) = col("html"), FUND_MARKERS
    flagged_df = pages.withColumn(
        "is_fund", html.contains(overview_marker) & html.contains(code_marker)
    )
    to_parse_df = flagged_df.withColumn("html", when(~col("is_fund"), html))
    skip_reason = when(col("is_fund"), FUND_PAGE).when(
        col("has_empty_notice"), PAGE_NOT_FOUND
    )
    currency = when(skip_reason.isNull(), extract_currency("currency_text"))
    extracted_df = extract_html_tables(to_parse_df, TABLE_CLASS, containers)
    return extracted_df.withColumns({"skipped_as": skip_reason, "currency": currency})
