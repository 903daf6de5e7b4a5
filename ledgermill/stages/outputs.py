"""Stages that write a job's output and read it back as a downstream consumer would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill import schemas
from ledgermill.functions.codes import format_failure_line
from ledgermill.operators import audit
from ledgermill.operators.relational import count_rows_by
from ledgermill.plans.ingest import CrawlOutput
from ledgermill.plans.mart import reporting_calendar
from ledgermill.plans.store import compact_fact_store
from ledgermill.sources.statement_files import accepted_facts, parse_contents
from ledgermill.sources.stores import BatchTable
from ledgermill.sources.tables import load
from ledgermill.sources.text_files import read_csv, scan_lines, write_line_log
from ledgermill.sources.workspace import resolve_output_folder
from ledgermill.streaming.facts import stream_ingest_pages
from ledgermill.vocabulary import CALENDAR_HEADERS


def calendar_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the reporting calendar and read its CSV back as strings."""
    output_path = resolve_output_folder(spark, "calendar", out_dir)
    reporting_calendar(spark, data_dir, output_path)
    return read_csv(spark, f"{output_path}/calendar_csv", CALENDAR_HEADERS).drop(
        "position"
    )


def condensed_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the failure log as text, keeping the latest line per stock. Audit results are unchanged."""
    path = f"{resolve_output_folder(spark, 'failures', out_dir)}/failure_log"
    latest_df = audit.get_latest_failures(
        audit.parse_failures(load(spark, data_dir, "failure_log"))
    )
    write_line_log(
        latest_df.orderBy("line_no"), format_failure_line("stock_code", "reason"), path
    )
    return scan_lines(spark, path)


def appended_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the pending statement files to a store partitioned by statement type, and read it back."""
    path = f"{resolve_output_folder(spark, 'store', out_dir)}/facts"
    store = BatchTable(
        spark, path, f"{schemas.RAW_FACTS}, statement string", partition_by="statement"
    )
    store.write(
        store.next_number(),
        accepted_facts(parse_contents(load(spark, data_dir, "statement_files"))),
    )
    return store.read()


def compacted_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the fact store and count the remaining rows per source file."""
    return count_rows_by(compact_fact_store(spark, data_dir, out_dir), "source_file")


def streamed_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the streaming ingest and count the facts added so far per batch and statement type."""
    output_path = resolve_output_folder(spark, "live-ingest", out_dir)
    stream_ingest_pages(spark, data_dir, output_path)
    store = CrawlOutput(spark, output_path).facts
    return count_rows_by(store.read_batches(store.numbers()), "batch", "statement")
