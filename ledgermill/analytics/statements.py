"""Full financial statements for presentation, in wide format (pivoted by period) or common-size format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from ledgermill.functions.amounts import safe_ratio
from ledgermill.functions.labels import is_top_line
from ledgermill.operators.facts import FACT_KEY, METRIC_KEY, SERIES_KEY, WRITE_ORDER
from ledgermill.operators.ordered import window_by_ranges
from ledgermill.operators.relational import join_dimension
from ledgermill.sources.current import load_current
from ledgermill.sources.workspace import (
    dropping_intermediates,
    resolve_output_folder,
    write_table,
)
from ledgermill.vocabulary import BALANCE_SHEET, FLOW_STATEMENTS, INCOME, KEY_INDICATORS


def wide_statements(current: DataFrame) -> DataFrame:
    """Return one row per line item, with its raw values aligned to all periods of that statement.

    Line items keep their order from the latest crawl that included them; those from older crawls sort last.
    """
    statement_key = ["statement", "stock_code"]
    period_entry = struct("period_end", struct("raw_value", "currency"))
    aggregated = current.groupBy(*SERIES_KEY).agg(
        map_from_entries(collect_list(period_entry)).alias("by_period"),
        F.max(struct(*WRITE_ORDER)).alias("last_write"),
    )
    sort_order = [desc("written_at"), "source_file", "row_no"]
    lines, window = window_by_ranges(
        aggregated.select(*SERIES_KEY, "by_period", "last_write.*"),
        statement_key,
        sort_order,
    )
    periods = (
        lines.select(*statement_key, explode(map_keys("by_period")).alias("period_end"))
        .groupBy(*statement_key)
        .agg(sort_array(collect_set("period_end"), asc=False).alias("periods"))
    )

    def align_to_periods(field: str) -> Column:
        return transform(
            "periods", lambda period: try_element_at("by_period", period)[field]
        )

    return join_dimension(
        window.number(lines, "position"), periods, statement_key
    ).select(
        *statement_key,
        *METRIC_KEY,
        (col("position") - 1).cast("int").alias("line_idx"),
        "periods",
        align_to_periods("raw_value").alias("cells"),
        align_to_periods("currency").alias("currencies"),
    )


@dropping_intermediates()
def export_wide_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export long-format facts as wide statements, partitioned by type and sorted by stock and line item."""
    ordered = wide_statements(load_current(spark, data_dir)).orderBy(
        "statement", "stock_code", "line_idx"
    )
    return write_table(
        ordered,
        f"{resolve_output_folder(spark, 'wide', out_dir)}/wide_statements",
        "statement",
    )


def with_base(lines: DataFrame) -> DataFrame:
    """Add ``base_value``: the report's total assets for balance sheet items, its revenue for flow items.

    The base is itself one of the report's current line items, so facts partitioned by stock need no shuffle.
    """
    statement = col("statement")
    base_statement = when(statement.isin(*FLOW_STATEMENTS), INCOME).otherwise(statement)
    report_window = Window.partitionBy(
        "stock_code", "period_end", "currency", base_statement
    )
    base_value = when(
        is_top_line("revenue") | is_top_line("total_assets"), col("value")
    )
    return lines.withColumn("base_value", F.max(base_value).over(report_window))


def common_size(current: DataFrame) -> DataFrame:
    """Express each non-null line item of the three main statements as a share of its base value."""
    non_null_facts = current.filter(
        (col("statement") != KEY_INDICATORS) & col("value").isNotNull()
    )
    base_share = safe_ratio("value", "base_value").alias("base_share")
    return with_base(non_null_facts).select(
        *FACT_KEY, "value", "base_value", base_share
    )


def common_size_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express every line item as a share of revenue or assets, to compare across sizes and currencies."""
    return load_current(
        spark, data_dir, [BALANCE_SHEET, *FLOW_STATEMENTS], then=common_size
    )
