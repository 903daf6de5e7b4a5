"""Explicit schemas. Schema inference is never used, because it turns the stock code 00700 into 700."""

RAW_FACTS = (
    "source_file string, row_no bigint, written_at timestamp, period_raw string, "
    "fiscal_year_end string, raw_value string, metric_group string, metric_name string, "
    "stock_code string, currency string"
)
TEXT_LINES = "line_no bigint, line string"

# Schemas of the crawler's tables, keyed by table name.
TABLES = {
    "raw_facts": RAW_FACTS,
    "statement_pages": "page_id bigint, stock_code string, fetched_at timestamp, html string",
    "wide_statements": (
        "table_id bigint, stock_code string, statement string, currency string, "
        "header_rows array<array<string>>, body_rows array<array<string>>"
    ),
    "statement_files": "source_file string, written_at timestamp, content string",
    "stock_master": "list_pos bigint, stock_code string, stock_name string",
    "listing_pages": "listing_id bigint, crawl_date date, html string",
    "failure_log": TEXT_LINES,
    "proxy_list": TEXT_LINES,
    "proxy_probes": (
        "probe_id bigint, proxy string, attempt_no int, probed_at timestamp, status int, "
        "latency double, error string"
    ),
    "fetch_attempts": (
        "attempt_id bigint, run_id bigint, stock_code string, attempt_no int, pool_size int, "
        "proxy string, started_at timestamp, status int, latency double, error string"
    ),
}

# Facts extracted from pages are raw facts plus lineage columns that identify the source cell.
PAGE_FACTS = (
    f"{RAW_FACTS}, page_id bigint, line_idx int, period_idx int, statement string"
)

CURRENT_FACTS = (
    "statement string, stock_code string, period_end date, metric_group string, metric_name string, "
    "fiscal_month int, is_annual int, currency string, raw_value string, value double, "
    "written_at timestamp, source_file string, row_no bigint"
)
LINE_ORDER = (
    "source_file string, metric_group string, metric_name string, order_index bigint"
)
CALENDAR = "stock_code string, latest_period_end date, fiscal_month int"
MART = (
    "statement string, stock_code string, stock_name string, period_end date, fiscal_month int, "
    "is_annual int, is_latest int, metric_group string, metric_name string, currency string, "
    "raw_value string, value double, order_index bigint"
)


def columns(schema: str) -> list[str]:
    """Return the column names of one of this module's DDL schemas, in order."""
    return [field.split()[0] for field in schema.split(",")]
