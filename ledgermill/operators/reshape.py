"""Unpivot wide statements (metrics as rows, periods as columns) into long-format facts without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, posexplode, size

from ledgermill.functions.grids import parse_statement_table
from ledgermill.functions.labels import split_metric


def parse_wide_statements(wide_df: DataFrame) -> DataFrame:
    """Parse each table's ``header_rows`` and ``body_rows`` into ``problem``, ``periods`` and ``lines``."""
    input_cols = ("statement", "header_rows", "body_rows")
    return wide_df.select(
        *wide_df.drop(*input_cols).columns,
        inline(array(parse_statement_table(*map(col, input_cols)))),
    )


def filter_valid_tables(tables_df: DataFrame) -> DataFrame:
    """Keep the parsed tables whose ``problem`` is null, and drop that column."""
    return tables_df.filter(col("problem").isNull()).drop("problem")


def count_facts(periods: Column, lines: Column) -> Column:
    """Return the number of facts that `melt_metrics` produces for a parsed table."""
    return size(periods).cast("long") * size(lines)


def melt_metrics(tables_df: DataFrame) -> DataFrame:
    """Unpivot parsed tables to one fact per line and period, including empty cells.

    The table's other columns, such as its stock and currency, are copied to each of its facts.
    """
    id_cols = tables_df.drop("periods", "lines").columns
    lines_df = tables_df.select(
        *id_cols, "periods", posexplode("lines").alias("line_idx", "line")
    )
    metrics_df = lines_df.withColumn("metric", split_metric("line.metric_path"))
    cells_df = metrics_df.select(
        "*", posexplode("periods").alias("period_idx", "period")
    )
    raw_value = get("line.cells", col("period_idx")).alias("raw_value")
    return cells_df.select(
        *id_cols, "line_idx", "period_idx", "period.*", raw_value, "metric.*"
    )
