"""End-to-end pipeline from stored pages to the published mart, as one restartable job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill import schemas
from ledgermill.plans.audit import audit_store
from ledgermill.plans.ingest import CrawlOutput, ingest_pages
from ledgermill.plans.mart import publish_mart
from ledgermill.plans.store import compact_store
from ledgermill.sources import files
from ledgermill.sources.tables import read_parquet, table_path
from ledgermill.sources.workspace import has_report, resolve_output_folder


def run_pipeline(
    spark: SparkSession, stored_pages: str, stock_list: str, out_dir: str
) -> DataFrame:
    """Ingest, compact, audit and publish, skipping stages that completed in an earlier run.

    Each ``out_dir`` is therefore tied to one set of pages; use a new directory for each crawl.
    """
    crawl_output = CrawlOutput(spark, f"{out_dir}/ingest")
    compacted_path = table_path(f"{out_dir}/compacted", "raw_facts")
    if not crawl_output.facts.numbers():
        ingest_pages(spark, stored_pages, f"{out_dir}/ingest")
    if not files.is_complete(spark, compacted_path):
        compact_store(spark, crawl_output.facts.path, f"{out_dir}/compacted")
    if not has_report(spark, f"{out_dir}/audit"):
        audit_store(spark, compacted_path, crawl_output.failure_log, f"{out_dir}/audit")
    if not has_report(spark, f"{out_dir}/published"):
        publish_mart(spark, compacted_path, stock_list, f"{out_dir}/published")
    return read_parquet(spark, f"{out_dir}/published/mart", schemas.MART)


def pages_to_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the stored pages and stock list in ``data_dir``, and return the mart."""
    output_path = resolve_output_folder(spark, "chain", out_dir)
    return run_pipeline(
        spark,
        table_path(data_dir, "statement_pages"),
        table_path(data_dir, "stock_master"),
        output_path,
    )
