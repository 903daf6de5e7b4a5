"""Pipeline stages from the logs to the list of pages to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.functions.codes import page_url
from ledgermill.operators import audit, crawl
from ledgermill.operators.mart import get_listed_codes
from ledgermill.plans.crawl import LAST_CRAWLED_CODE, PAGE_URL_TEMPLATE
from ledgermill.sources.tables import load


def logged_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stock code and reason from each failure log line that has both fields."""
    return audit.parse_failures(load(spark, data_dir, "failure_log"))


def files_per_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files of each statement type that contain each stock."""
    return audit.statement_coverage(load(spark, data_dir, "raw_facts"))


def incomplete_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocks that appear in fewer than four files."""
    return audit.filter_incomplete(files_per_stock(spark, data_dir))


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete stocks that a refetch could fix."""
    flagged_df = audit.select_refetch(
        incomplete_stocks(spark, data_dir), logged_failures(spark, data_dir)
    )
    return flagged_df.filter("refetch").select("stock_code")


def stock_list_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of the stock list, with normalized codes."""
    return crawl.get_next_batch(load(spark, data_dir, "stock_master"), None, n)


def remaining_stocks(
    spark: SparkSession, data_dir: str, start_after: str = LAST_CRAWLED_CODE
) -> DataFrame:
    """Return the stock list entries after the checkpoint."""
    return crawl.get_stocks_after_checkpoint(
        load(spark, data_dir, "stock_master"), start_after
    )


def upcoming_batch(
    spark: SparkSession, data_dir: str, start_after: str = LAST_CRAWLED_CODE
) -> DataFrame:
    """Return the batch of stocks for the next crawl run."""
    return crawl.get_next_batch(load(spark, data_dir, "stock_master"), start_after)


def page_urls(
    spark: SparkSession, data_dir: str, url_template: str = PAGE_URL_TEMPLATE
) -> DataFrame:
    """Return the page URL for each listed stock."""
    stocks_df = get_listed_codes(load(spark, data_dir, "stock_master"))
    return stocks_df.withColumn("url", page_url("stock_code", url_template))


def probed_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result for each probed proxy, whether or not it is on the proxy list."""
    return crawl.summarize_probes(load(spark, data_dir, "proxy_probes"))
