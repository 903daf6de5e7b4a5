"""Crawler support jobs: proxy validation, fetch planning and fetch outcome reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill.operators import crawl
from ledgermill.operators.relational import collect_counts_by
from ledgermill.sources.tables import load
from ledgermill.sources.text_files import write_line_log
from ledgermill.sources.workspace import (
    dropping_intermediates,
    resolve_output_folder,
    report,
    write_table,
)

# Default crawl checkpoint and URL template for a company page.
LAST_CRAWLED_CODE = "08426"
PAGE_URL_TEMPLATE = "https://reports.example/statements?code={code}"


def validate_proxies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate a downloaded proxy list against two passes of stored probes, and write the working proxies."""
    output_path = resolve_output_folder(spark, "proxies", out_dir)
    summary_df = crawl.summarize_listed_proxies(
        load(spark, data_dir, "proxy_list"), load(spark, data_dir, "proxy_probes")
    )
    proxies_df = write_table(summary_df, f"{output_path}/proxy_outcomes")
    valid_df = proxies_df.filter(col("outcome") == crawl.OK).orderBy(
        "ok_pass", "line_no"
    )
    write_line_log(valid_df, "proxy", f"{output_path}/valid_proxies")

    counts_by_pass = collect_counts_by(proxies_df, "ok_pass")
    n_valid = 0
    metrics = {}
    for pass_no in range(1, crawl.PROBE_PASSES + 1):
        n_valid += counts_by_pass.get(pass_no, 0)
        metrics[f"after_pass_{pass_no}"] = {
            "valid": n_valid,
            "invalid": sum(counts_by_pass.values()) - n_valid,
        }
    report(spark, output_path, **metrics)
    return proxies_df


@dropping_intermediates()
def plan_fetch_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_after: str | None = LAST_CRAWLED_CODE,
    size: int = crawl.BATCH_SIZE,
    url_template: str = PAGE_URL_TEMPLATE,
) -> DataFrame:
    """Split the stocks remaining after the checkpoint into batches of page URLs, and write them."""
    remaining_df = crawl.get_stocks_after_checkpoint(
        load(spark, data_dir, "stock_master"), start_after
    )
    batches_df = crawl.build_fetch_batches(
        remaining_df, url_template, size
    ).sortWithinPartitions("list_pos")
    return write_table(
        batches_df, f"{resolve_output_folder(spark, 'fetch-plan', out_dir)}/work_lists"
    )


def read_fetch_batch(spark: SparkSession, out_dir: str, batch_no: int) -> DataFrame:
    """Read one batch written by `plan_fetch_batches`. The data is sorted, so the Parquet scan skips the rest."""
    batches_df = spark.read.parquet(f"{out_dir}/work_lists")
    return batches_df.filter(col("batch_no") == batch_no).orderBy("batch_pos")


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stock in each run was fetched, exhausted its retries or was left unfinished."""
    return crawl.summarize_stock_fetches(load(spark, data_dir, "fetch_attempts"))


def proxy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each proxy's crawl performance with its probe results, to help prune the pool."""
    return crawl.score_proxies(
        load(spark, data_dir, "fetch_attempts"), load(spark, data_dir, "proxy_probes")
    )
