"""Ingest stored pages, wide statements and statement files as raw facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill import schemas
from ledgermill.functions.codes import format_failure_line
from ledgermill.operators import pages, reshape
from ledgermill.operators.facts import RAW_TEXT_COLUMNS
from ledgermill.operators.relational import collect_counts_by
from ledgermill.sources.statement_files import scan_statement_csv
from ledgermill.sources.stores import BatchTable, batch_folder
from ledgermill.sources.tables import load, read_parquet, ensure_parallelism, table_path
from ledgermill.sources.text_files import write_line_log
from ledgermill.sources.workspace import (
    dropping_intermediates,
    materialize,
    resolve_output_folder,
    report,
    write_table,
    write_with_quarantine,
)
from ledgermill.vocabulary import FUND_PAGE, PAGE_NOT_FOUND, RETRIES_EXCEEDED


class CrawlOutput:
    """The output folder of page ingestion: a fact store partitioned by statement type, and a failure log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.facts = BatchTable(
            spark, f"{folder}/facts", schemas.PAGE_FACTS, partition_by="statement"
        )
        self.failure_log = f"{folder}/failure_log"

    def log_failures(
        self, batch_no: int, outcomes_df: DataFrame, order_by: str
    ) -> None:
        """Append a ``code: reason`` line to the log for each failed outcome, as batch ``batch_no``."""
        failed_df = outcomes_df.filter(
            col("outcome").isin(RETRIES_EXCEEDED, FUND_PAGE, PAGE_NOT_FOUND)
        )
        log_line = format_failure_line("stock_code", "outcome")
        write_line_log(
            failed_df.orderBy(order_by),
            log_line,
            batch_folder(self.failure_log, batch_no),
        )

    def add_pages(self, batch_no: int, parsed_df: DataFrame) -> DataFrame:
        """Append the failures and then the facts of parsed pages. Writing the facts commits the batch."""
        self.log_failures(batch_no, parsed_df, "page_id")
        return self.facts.write(
            batch_no, pages.pages_to_files(parsed_df, f"pages_{batch_no:08d}")
        )


@dropping_intermediates()
def ingest_pages(spark: SparkSession, stored_pages: str, out_dir: str) -> DataFrame:
    """Parse a Parquet table of pages and append its facts and failures to a `CrawlOutput`."""
    crawl_output = CrawlOutput(spark, out_dir)
    pages_df = read_parquet(spark, stored_pages, schemas.TABLES["statement_pages"])
    parsed_df = materialize(pages.parse_pages(ensure_parallelism(pages_df)))
    new_facts_df = crawl_output.add_pages(crawl_output.facts.next_number(), parsed_df)
    report(
        spark,
        out_dir,
        pages=collect_counts_by(parsed_df, "outcome"),
        facts=collect_counts_by(new_facts_df, "statement"),
    )
    return new_facts_df.select(*pages.CELL_COLUMNS)


def ingest_statement_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all stored company pages as long-format facts, and log the pages that fail."""
    output_path = resolve_output_folder(spark, "ingest", out_dir)
    return ingest_pages(spark, table_path(data_dir, "statement_pages"), output_path)


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as fund, not-found or company pages, and extract each company's currency."""
    return pages.classify(
        ensure_parallelism(load(spark, data_dir, "statement_pages")).drop("fetched_at")
    )


def extract_statement_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four statement tables of every stored page as rows of text cells."""
    return pages.extract_table_rows(
        ensure_parallelism(load(spark, data_dir, "statement_pages"))
    )


def statement_to_long(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot wide statements into facts labelled by section, and write out the invalid tables."""
    output_path = resolve_output_folder(spark, "reshape", out_dir)
    tables_df = reshape.parse_wide_statements(
        ensure_parallelism(load(spark, data_dir, "wide_statements"))
    )
    invalid_df = tables_df.filter(col("problem").isNotNull()).drop(
        "currency", "periods", "lines"
    )
    report(
        spark,
        output_path,
        unusable_tables=collect_counts_by(
            write_table(invalid_df, f"{output_path}/unusable"), "problem"
        ),
    )
    long_df = reshape.melt_metrics(reshape.filter_valid_tables(tables_df))
    return long_df.select(
        "table_id", "line_idx", "period_idx", "statement", *RAW_TEXT_COLUMNS
    )


@dropping_intermediates()
def import_statement_folder(
    spark: SparkSession, folder: str, out_dir: str
) -> DataFrame:
    """Load a folder of statement CSV files into one fact table, quarantining bad files and records."""
    records_df = scan_statement_csv(spark, folder)
    imported_df, quarantine_df = write_with_quarantine(
        records_df, col("problem").isNotNull(), f"{out_dir}/records"
    )
    report(
        spark,
        out_dir,
        imported=collect_counts_by(imported_df, "statement"),
        rejected=collect_counts_by(quarantine_df, "problem"),
    )
    return imported_df.select("source_file", "row_no", "statement", *RAW_TEXT_COLUMNS)
