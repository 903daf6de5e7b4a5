"""Audit statement coverage per stock and select the stocks to refetch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
    size,
)

from ledgermill.functions.codes import parse_failure_line
from ledgermill.functions.labels import statement_types_where
from ledgermill.operators.facts import route_by_filename, with_normalized_code
from ledgermill.operators.mart import get_listed_codes
from ledgermill.operators.relational import distinct_keys
from ledgermill.vocabulary import RETRIES_EXCEEDED, STATEMENTS


def parse_failures(failure_log: DataFrame) -> DataFrame:
    """Parse a failure log into ``(line_no, stock_code, reason)`` rows, without normalizing the codes."""
    entries = failure_log.select("line_no", parse_failure_line("line").alias("entry"))
    return entries.filter(col("entry").isNotNull()).select("line_no", "entry.*")


def get_latest_failures(failures: DataFrame) -> DataFrame:
    """Return each stock's latest failure reason and line number, with counts of lines and distinct reasons."""
    per_reason = failures.groupBy("stock_code", "reason").agg(
        F.max("line_no").alias("last_line"), count("*").alias("n")
    )
    return per_reason.groupBy("stock_code").agg(
        max_by("reason", "last_line").alias("reason"),
        F.max("last_line").alias("line_no"),
        F.sum("n").alias("n_lines"),
        count("*").alias("n_reasons"),
    )


def statement_coverage(raw: DataFrame) -> DataFrame:
    """Count the files containing each stock, with one column per statement type and the total in ``n_entries``."""
    entries = distinct_keys(
        with_normalized_code(route_by_filename(raw)),
        "stock_code",
        "statement",
        "source_file",
    )
    counts_by_type = (
        count_if(col("statement") == name).alias(name) for name in STATEMENTS
    )
    return entries.groupBy("stock_code").agg(
        *counts_by_type, count("*").alias("n_entries")
    )


def filter_incomplete(
    coverage: DataFrame, min_files: int = len(STATEMENTS)
) -> DataFrame:
    """Return stocks found in fewer than ``min_files`` files, with the statement type of each file."""
    type_arrays = (
        array_repeat(lit(name), col(name).cast("int")) for name in sorted(STATEMENTS)
    )
    incomplete = coverage.filter(col("n_entries") < min_files)
    return incomplete.select(
        "stock_code", concat(*type_arrays).alias("statements"), "n_entries"
    )


def is_retryable(reason_col: str) -> Column:
    """Check whether a refetch can help: the stock never failed, or its latest failure was exhausted retries."""
    return coalesce(col(reason_col) == RETRIES_EXCEEDED, lit(True))


def select_refetch(stocks: DataFrame, failures: DataFrame) -> DataFrame:
    """Add each stock's ``last_reason`` and a ``refetch`` flag indicating whether it is retryable."""
    reasons = get_latest_failures(failures).select(
        "stock_code", col("reason").alias("last_reason")
    )
    return stocks.join(reasons, "stock_code", "left").withColumn(
        "refetch", is_retryable("last_reason")
    )


def audit_by_file_count(raw: DataFrame, failure_log: DataFrame) -> DataFrame:
    """Run the quick audit: find stocks that have facts but appear in fewer than four files."""
    return select_refetch(
        filter_incomplete(statement_coverage(raw)), parse_failures(failure_log)
    )


def audit_by_statement_type(
    raw: DataFrame, failure_log: DataFrame, master: DataFrame
) -> DataFrame:
    """Run the strict audit: find the ``missing`` statement types of every listed stock, even one with no facts."""
    coverage = get_listed_codes(master).join(
        statement_coverage(raw), "stock_code", "left"
    )
    missing = statement_types_where(lambda name: coalesce(name, lit(0)) == 0).alias(
        "missing"
    )
    audited = select_refetch(
        coverage.select("stock_code", missing),
        with_normalized_code(parse_failures(failure_log)),
    )
    return audited.withColumn("refetch", col("refetch") & (size("missing") > 0))
