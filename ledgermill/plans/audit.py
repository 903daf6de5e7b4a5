"""Crawl audits: which stocks are incomplete, why they failed and which to refetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators import audit
from ledgermill.operators.relational import collect_counts_by
from ledgermill.sources.statement_files import open_fact_store
from ledgermill.sources.tables import load, table_path
from ledgermill.sources.text_files import scan_lines, write_line_log
from ledgermill.sources.workspace import (
    dropping_intermediates,
    resolve_output_folder,
    report,
    write_table,
)


@dropping_intermediates()
def audit_store(
    spark: SparkSession, fact_store: str, failure_log: str, out_dir: str
) -> DataFrame:
    """Write a fact store's incomplete stocks as a table, and the stock codes to refetch as text."""
    raw_df, rejections = open_fact_store(spark, fact_store, out_dir)
    audit_df = audit.audit_by_file_count(raw_df, scan_lines(spark, failure_log))
    incomplete_df = write_table(audit_df, f"{out_dir}/incomplete_stocks")
    write_line_log(
        incomplete_df.filter("refetch").orderBy("stock_code"),
        "stock_code",
        f"{out_dir}/refetch_list",
    )
    counts = collect_counts_by(incomplete_df, "refetch")
    report(
        spark,
        out_dir,
        incomplete=sum(counts.values()),
        to_refetch=counts.get(True, 0),
        **rejections,
    )
    return incomplete_df


def audit_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find stocks with incomplete statements, and use the failure log to decide which to refetch."""
    output_path = resolve_output_folder(spark, "audit", out_dir)
    return audit_store(
        spark,
        table_path(data_dir, "raw_facts"),
        table_path(data_dir, "failure_log"),
        output_path,
    )


def strict_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every listed stock by distinct statement types, including stocks with no facts."""
    table_names = ("raw_facts", "failure_log", "stock_master")
    return audit.audit_by_statement_type(
        *(load(spark, data_dir, name) for name in table_names)
    )


def last_failure_reason(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each stock's latest reason from the append-only failure log, and write the failed codes."""
    latest_failures_df = audit.get_latest_failures(
        audit.parse_failures(load(spark, data_dir, "failure_log"))
    )
    write_line_log(
        latest_failures_df,
        "stock_code",
        f"{resolve_output_folder(spark, 'failures', out_dir)}/failed_codes",
    )
    return latest_failures_df
