"""Pipeline stages from the fact store to the published mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgermill import schemas
from ledgermill.operators import facts, mart
from ledgermill.operators.relational import distinct_keys, count_rows_by, union_batches
from ledgermill.sources.statement_files import accepted_facts, parse_contents
from ledgermill.sources.tables import load, read_or_empty, table_path
from ledgermill.vocabulary import INCOME, MART_HEADERS

_ROW_KEY = ("source_file", "row_no")


def load_existing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts from previous crawl runs, or an empty DataFrame if the store does not exist yet."""
    return read_or_empty(spark, table_path(data_dir, "raw_facts"), schemas.RAW_FACTS)


def load_stored_and_pending_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored facts with those from files pending import, which are flagged ``is_waiting``."""
    pending_df = accepted_facts(
        parse_contents(load(spark, data_dir, "statement_files"))
    )
    stored_df = facts.route_by_filename(_load_raw_facts(spark, data_dir))
    return union_batches(stored_df, pending_df.withColumn("is_waiting", lit(True)))


def routed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files recognized as statements, with their statement types and row counts."""
    return count_rows_by(
        facts.route_by_filename(_load_raw_facts(spark, data_dir)),
        "source_file",
        "statement",
    )


def rows_per_period_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the store's annual and interim rows per statement type."""
    return count_rows_by(
        facts.parse_facts(_load_raw_facts(spark, data_dir)), "statement", "is_annual"
    )


def first_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows within each file, before stock codes are normalized."""
    raw_df = _load_raw_facts(spark, data_dir)
    return facts.dedup_rows(
        facts.repartition_large_splits(raw_df, raw_df), facts.RAW_TEXT_COLUMNS
    ).select(*_ROW_KEY)


def stock_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of stock code and statement type."""
    return distinct_keys(
        facts.parse_facts(_load_raw_facts(spark, data_dir)), "stock_code", "statement"
    )


def annual_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each row is annual, based on its own fiscal year end."""
    return facts.parse_facts(_load_raw_facts(spark, data_dir)).select(
        *_ROW_KEY, "period_month", "fiscal_month", "is_annual"
    )


def metric_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each metric within each file."""
    return facts.compute_metric_order(_load_raw_facts(spark, data_dir))


def rows_with_metric_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with the position of its metric."""
    raw_df = _load_raw_facts(spark, data_dir)
    with_order_df = facts.attach_metric_order(
        facts.route_by_filename(raw_df), facts.compute_metric_order(raw_df)
    )
    return with_order_df.select(*_ROW_KEY, "order_index")


def latest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest income statement period for each stock."""
    return mart.get_latest_period(
        facts.parse_facts(_load_raw_facts(spark, data_dir), [INCOME])
    )


def rows_with_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with its stock's latest period."""
    return _load_facts_with_latest_period(spark, data_dir).select(
        *_ROW_KEY, "stock_code", "latest_period_end"
    )


def rows_with_fiscal_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with its fiscal month. Key indicator rows appear once per fiscal month they inherit."""
    return mart.attach_fiscal_calendar(
        _load_facts_with_latest_period(spark, data_dir)
    ).select(*_ROW_KEY, "fiscal_month", "is_annual")


def latest_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each row belongs to its stock's latest report."""
    return mart.flag_latest(_load_facts_with_latest_period(spark, data_dir)).select(
        *_ROW_KEY, "period_end", "is_latest"
    )


def annual_or_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from annual or latest reports, for both listed and unlisted stocks."""
    flagged_df = mart.flag_latest(
        mart.attach_fiscal_calendar(_load_facts_with_latest_period(spark, data_dir))
    )
    return mart.keep_annual_or_latest(flagged_df).select(
        *_ROW_KEY, "fiscal_month", "is_annual", "is_latest"
    )


def rows_with_stock_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of listed stocks, once per matching name in the stock list."""
    names_df = mart.get_listed_names(load(spark, data_dir, "stock_master"))
    return mart.join_stock_master(
        facts.parse_facts(_load_raw_facts(spark, data_dir)), names_df
    ).select(*_ROW_KEY, *names_df.columns)


def mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart without publishing it."""
    return mart.build_mart(
        _load_raw_facts(spark, data_dir), load(spark, data_dir, "stock_master")
    )


def published_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's statement type and its twelve published columns, renamed to their CSV headers."""
    return mart_rows(spark, data_dir).withColumnsRenamed(MART_HEADERS)


def sorted_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart in its published sort order."""
    return mart.sort_mart(mart_rows(spark, data_dir))


def _load_raw_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_facts")


def _load_facts_with_latest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = _load_raw_facts(spark, data_dir)
    return mart.attach_latest_period(
        facts.parse_facts(raw_df), mart.build_calendar(raw_df)
    )
