"""Ingestion jobs for a subset of stocks: the next stock list batch, a list of codes, or those flagged for refetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from ledgermill import schemas
from ledgermill.operators import audit, crawl, pages, recrawl
from ledgermill.operators.facts import with_normalized_code
from ledgermill.operators.relational import collect_counts_by
from ledgermill.plans.crawl import LAST_CRAWLED_CODE
from ledgermill.plans.ingest import CrawlOutput
from ledgermill.sources.stores import BatchTable
from ledgermill.sources.tables import load, read_parquet
from ledgermill.sources.text_files import scan_line_list
from ledgermill.sources.workspace import materialize, resolve_output_folder, report


def resume_ingest_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_after: str | None = LAST_CRAWLED_CODE,
    size: int = crawl.BATCH_SIZE,
) -> DataFrame:
    """Ingest the next batch of listed stocks from stored pages and advance the checkpoint.

    ``start_after`` only applies until ``out_dir`` has a checkpoint. The checkpoint is a list position, since
    a code can be listed twice, and it is committed once its batch's facts are written.
    """
    output_dir = resolve_output_folder(spark, "crawl", out_dir)
    output = CrawlOutput(spark, output_dir)
    checkpoints = BatchTable(
        spark, f"{output_dir}/checkpoints", "list_pos bigint, stock_code string"
    )
    last_committed_pos = (
        _filter_committed_batches(checkpoints, output).agg(F.max("list_pos")).first()[0]
    )
    checkpoint = start_after if last_committed_pos is None else last_committed_pos

    master_df = load(spark, data_dir, "stock_master")
    batch_df = materialize(
        crawl.get_next_batch(master_df, checkpoint, size).select(
            "list_pos", "stock_code"
        )
    )
    pages_df = with_normalized_code(load(spark, data_dir, "statement_pages"))
    # The batch has at most ``size`` rows, so broadcast it to avoid shuffling the HTML.
    parsed_df = materialize(
        pages.parse_pages(pages_df.join(broadcast(batch_df), "stock_code", "semi"))
    )
    attempted_df = recrawl.get_attempted_pages(parsed_df)
    outcomes_df = materialize(recrawl.get_batch_outcomes(batch_df, attempted_df))

    batch_id = output.facts.next_number()
    checkpoints.write(batch_id, outcomes_df.orderBy(desc("list_pos")).limit(1))
    output.log_failures(batch_id, outcomes_df, "list_pos")
    entry_pages_df = attempted_df.join(broadcast(batch_df), "stock_code")
    output.facts.write(
        batch_id,
        pages.pages_to_files(entry_pages_df, f"pages_{batch_id:08d}", "list_pos"),
    )
    n_remaining = crawl.get_stocks_after_checkpoint(master_df, checkpoint).count()
    report(
        spark,
        output_dir,
        remaining_after_checkpoint=n_remaining,
        stocks=collect_counts_by(outcomes_df, "outcome"),
    )
    return outcomes_df


def ingest_selected_stocks(
    spark: SparkSession, stored_pages: str, code_list: str, out_dir: str
) -> DataFrame:
    """Ingest the stored pages of the stocks in a text file of codes, and return each stock's outcome.

    A stock's pages are attempted in fetch order, as in a stock list batch. Repeated codes are deduplicated.
    """
    codes_df = with_normalized_code(
        scan_line_list(spark, code_list).withColumnRenamed("line", "stock_code")
    )
    selected_df = materialize(
        codes_df.groupBy("stock_code").agg(F.min("line_no").alias("list_pos"))
    )
    pages_df = with_normalized_code(
        read_parquet(spark, stored_pages, schemas.TABLES["statement_pages"])
    )
    attempted_df = recrawl.get_attempted_pages(
        materialize(pages.parse_pages(pages_df.join(selected_df, "stock_code", "semi")))
    )
    outcomes_df = materialize(recrawl.get_batch_outcomes(selected_df, attempted_df))
    output = CrawlOutput(spark, out_dir)

    batch_id = output.facts.next_number()
    output.log_failures(batch_id, outcomes_df, "list_pos")
    output.facts.write(
        batch_id, pages.pages_to_files(attempted_df, f"chosen_{batch_id:08d}")
    )
    report(spark, out_dir, stocks=collect_counts_by(outcomes_df, "outcome"))
    return outcomes_df


def refetch_incomplete_stocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the latest page of each stock flagged for refetch, and report which stocks are now complete.

    Processed page IDs are recorded alongside the new facts, so reruns are idempotent.
    """
    output_dir = resolve_output_folder(spark, "refetch", out_dir)
    audit_df = audit.audit_by_file_count(
        load(spark, data_dir, "raw_facts"), load(spark, data_dir, "failure_log")
    )
    pages_df = with_normalized_code(load(spark, data_dir, "statement_pages"))
    latest_pages_df = materialize(
        recrawl.get_latest_pages(audit_df.filter("refetch"), pages_df)
    )
    parsed_df = materialize(
        pages.parse_pages(pages_df.join(latest_pages_df, "page_id", "semi"))
    )
    outcomes_df = recrawl.get_refetch_outcomes(latest_pages_df, parsed_df)

    output = CrawlOutput(spark, output_dir)
    processed_table = BatchTable(spark, f"{output_dir}/used_pages", "page_id bigint")
    processed_df = _filter_committed_batches(processed_table, output)
    unprocessed_df = parsed_df.join(processed_df, "page_id", "anti")
    if not unprocessed_df.isEmpty():
        batch_id = output.facts.next_number()
        processed_table.write(batch_id, unprocessed_df)
        output.log_failures(
            batch_id, outcomes_df.join(processed_df, "page_id", "anti"), "page_id"
        )
        output.facts.write(
            batch_id, pages.pages_to_files(unprocessed_df, f"refetch_{batch_id:08d}")
        )
    report(spark, output_dir, stocks=collect_counts_by(outcomes_df, "outcome"))
    return outcomes_df


def _filter_committed_batches(
    progress_table: BatchTable, output: CrawlOutput
) -> DataFrame:
    """Return the progress records of committed batches, i.e. those whose facts were also written."""
    return progress_table.read_batches(
        sorted(set(progress_table.numbers()) & set(output.facts.numbers()))
    )
