"""Fact store profiling: the metric catalog, monthly growth and heavy-hitter stocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    countDistinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    pmod,
    sort_array,
    trunc,
    xxhash64,
)

from ledgermill import schemas
from ledgermill.functions.labels import file_statement
from ledgermill.functions.periods import utc_date
from ledgermill.operators import facts
from ledgermill.operators.relational import join_dimension, union_batches
from ledgermill.sources.stores import BatchTable
from ledgermill.sources.tables import list_part_files, load, read_part_files, table_path
from ledgermill.sources.workspace import resolve_output_folder

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14

_MERGE_GROUPS = 256
_SKETCH_COLUMNS = ("stocks", "facts")
_MONTH_KEY = ("statement", "month_start")
_SUMMARY_SCHEMA = "stamp string, statement string, month_start date, n_rows bigint, stocks binary, facts binary"


def build_catalog(raw: DataFrame) -> DataFrame:
    """Compute each line item's coverage, units and position range across the compacted facts."""
    line_key = ["statement", *facts.METRIC_KEY]
    coverage = (
        facts.add_typed_columns(facts.compact_facts(raw))
        .groupBy(*line_key)
        .agg(
            count("*").alias("n_facts"),
            count("value").alias("n_values"),
            countDistinct("stock_code").alias("n_stocks"),
            F.min("period_end").alias("first_period"),
            F.max("period_end").alias("last_period"),
        )
    )
    # Compaction does not change a line item's positions or units, so both are computed from the raw rows.
    positions = (
        facts.compute_metric_order(raw)
        .groupBy(file_statement("source_file").alias("statement"), *facts.METRIC_KEY)
        .agg(
            F.min("order_index").alias("min_order_index"),
            F.max("order_index").alias("max_order_index"),
        )
    )
    distinct_units = facts.parse_facts(raw).select(*line_key, "unit").distinct()
    units = distinct_units.groupBy(*line_key).agg(
        sort_array(collect_list("unit")).alias("units")
    )
    return join_dimension(
        join_dimension(coverage, positions, line_key), units, line_key
    )


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog every line item in the store so that analysts can discover what to query."""
    return build_catalog(load(spark, data_dir, "raw_facts"))


def build_monthly_summaries(raw: DataFrame, *group_columns: str) -> DataFrame:
    """Count keyed rows and build HLL sketches of stocks and facts per statement, write month and ``group_columns``."""
    month_start = trunc(utc_date("written_at"), "month").alias("month_start")
    return (
        facts.get_fact_versions(raw)
        .groupBy(*group_columns, "statement", month_start)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("stock_code"), SKETCH_BITS).alias("stocks"),
            hll_sketch_agg(xxhash64(*facts.FACT_KEY), SKETCH_BITS).alias("facts"),
        )
    )


def merge_summaries(file_summaries: DataFrame) -> DataFrame:
    """Merge summaries per statement type and month, in two salted stages so no task gets a whole month's files."""
    aggregations = [
        F.sum("n_rows").alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    ]
    partial_summaries = file_summaries.groupBy(
        *_MONTH_KEY, pmod(F.hash("stamp"), lit(_MERGE_GROUPS))
    ).agg(*aggregations)
    return partial_summaries.groupBy(*_MONTH_KEY).agg(*aggregations)


def estimate_crawl_progress(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct stocks and facts from `build_monthly_summaries` output alone."""
    month_window = Window.partitionBy("statement").orderBy("month_start")
    cumulative_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def estimate(sketch: Column) -> Column:
        # Self-union: only a merged sketch is estimated purely from its registers, independent of row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return summaries.select(
        *_MONTH_KEY,
        "n_rows",
        *(estimate(col(name)).alias(f"approx_{name}") for name in _SKETCH_COLUMNS),
        *(
            estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"approx_{name}_to_date"
            )
            for name in _SKETCH_COLUMNS
        ),
    )


def approx_store_cardinality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track crawl progress cheaply with approximate monthly and cumulative counts of distinct stocks and facts.

    Monthly summaries are persisted for each Parquet file in the store. Later runs are incremental: they
    read only new or rewritten files, whichever months those cover, and exclude deleted files.
    """
    summary_table = BatchTable(
        spark,
        f"{resolve_output_folder(spark, 'progress', out_dir)}/summaries",
        _SUMMARY_SCHEMA,
    )
    current_files = list_part_files(spark, table_path(data_dir, "raw_facts"))
    new_files = current_files.join(summary_table.read(), "stamp", "anti")
    if not new_files.isEmpty():
        # A stamp-only row marks a file as processed, even if it has no keyed rows.
        summaries = build_monthly_summaries(
            read_part_files(new_files, schemas.RAW_FACTS), "stamp"
        )
        summary_table.write(
            summary_table.next_number(), union_batches(summaries, new_files)
        )
    return estimate_crawl_progress(
        merge_summaries(
            summary_table.read()
            .filter("n_rows > 0")
            .join(current_files, "stamp", "semi")
        )
    )


def find_heavy_hitter_stocks(raw: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Find the stocks that account for at least ``1 / share_denominator`` of the rows with a stock code.

    A stock's rows are co-located in their files, so partial aggregation reduces them to a few counts
    per task. This shuffles as little data as a sketch would and gives exact counts.
    """
    raw_code_counts = (
        raw.filter(col("stock_code").isNotNull()).groupBy("stock_code").count()
    )
    stock_counts = (
        facts.with_normalized_code(raw_code_counts)
        .groupBy("stock_code")
        .agg(F.sum("count").alias("approx_rows"))
    )
    with_total = stock_counts.withColumn(
        "n_total", raw_code_counts.agg(F.sum("count")).scalar()
    )
    return with_total.filter(col("approx_rows") * share_denominator >= col("n_total"))


def approx_heavy_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stocks that bloat the store through runaway retries and constant refetching."""
    return find_heavy_hitter_stocks(load(spark, data_dir, "raw_facts"))
