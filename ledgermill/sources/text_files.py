"""Readers and writers for CSV files with headers and line-based text files, where row order matters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from ledgermill import schemas
from ledgermill.functions.text import null_if_missing
from ledgermill.operators.crawl import parse_list_entries
from ledgermill.operators.ordered import BlockedWindow
from ledgermill.sources import files, tables
from ledgermill.vocabulary import STOCK_LIST_HEADERS

BYTE_ORDER_MARK = "\ufeff"


def write_csv(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str],
    partition_by: str | None = None,
) -> None:
    """Overwrite a CSV folder with the columns in ``headers``, renamed to their header names.

    Sort order is preserved when the part files are read in file name order.
    """
    partition_cols = [partition_by] if partition_by else []
    renamed_df = df.select(
        *partition_cols, *(col(column).alias(name) for column, name in headers.items())
    )
    renamed_df.write.partitionBy(*partition_cols).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, headers: Mapping[str, str]) -> DataFrame:
    """Read the columns in ``headers`` as strings, matched by header name, and add a 1-based ``position``."""
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=True, enforceSchema=False
    )
    columns_by_header = {
        name.removeprefix(BYTE_ORDER_MARK).strip('"'): name for name in raw_df.columns
    }
    missing_headers = [
        name for name in headers.values() if name not in columns_by_header
    ]
    if missing_headers:
        raise ValueError(f"{path} lacks the columns {missing_headers}")
    selected_cols = [
        null_if_missing(raw_df[columns_by_header[name]]).alias(column)
        for column, name in headers.items()
    ]
    return (
        file_order_window()
        .number(with_file_position(raw_df, *selected_cols), "position")
        .select("position", *headers)
    )


def with_file_position(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns from a file scan and add each row's input split and offset for `file_order_window`."""
    input_split = struct("_metadata.file_path", "_metadata.file_block_start")
    return df.select(
        *columns,
        input_split.alias("_split"),
        monotonically_increasing_id().alias("_offset"),
    )


def file_order_window(*keys: str) -> BlockedWindow:
    """Return a window ordered by file name and position in the file. No task gets more than one input split."""
    return BlockedWindow(keys, ["_offset"], "_split")


def write_stock_master(master_df: DataFrame, path: str) -> None:
    """Overwrite a CSV stock list, sorted by list position."""
    write_csv(master_df.orderBy("list_pos"), path, STOCK_LIST_HEADERS)


def scan_stock_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a stock list from Parquet or CSV. Codes are read as strings to preserve leading zeros."""
    if files.is_parquet_table(spark, path):
        return tables.read_parquet(spark, path, schemas.TABLES["stock_master"])
    return read_csv(spark, path, STOCK_LIST_HEADERS).withColumnRenamed(
        "position", "list_pos"
    )


def write_line_log(df: DataFrame, line_col: Column | str, path: str) -> None:
    """Overwrite a folder of text files with one line per row.

    To append to a log, write to a subfolder whose name sorts after the existing ones.
    """
    df.select(line_col).write.mode("overwrite").text(path)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(line_no, line)`` from a Parquet log, or from the text files under a path in file name order."""
    if not files.exists(spark, path) or files.is_parquet_table(spark, path):
        return tables.read_or_empty(spark, path, schemas.TEXT_LINES)
    lines_df = with_file_position(
        spark.read.text(path, recursiveFileLookup=True), col("value").alias("line")
    )
    return file_order_window().number(lines_df, "line_no").select("line_no", "line")


def scan_line_list(spark: SparkSession, path: str, skip: int = 0) -> DataFrame:
    """Read the trimmed, non-blank lines of a list, skipping the first ``skip`` of them."""
    return parse_list_entries(scan_lines(spark, path), skip)
