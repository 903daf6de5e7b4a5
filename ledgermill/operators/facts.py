"""Transform raw text facts into compacted, typed and current facts."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    lit,
    min_by,
    spark_partition_id,
    when,
)

from ledgermill import schemas
from ledgermill.functions.amounts import extract_cjk, parse_amount
from ledgermill.functions.codes import normalize_code
from ledgermill.functions.labels import file_statement, is_top_line
from ledgermill.functions.periods import fiscal_month, parse_period_end, period_month
from ledgermill.operators.ordered import window_by_position
from ledgermill.operators.relational import (
    get_last_row_per_key,
    join_dimension,
    all_not_null,
    union_batches,
)
from ledgermill.sources.workspace import materialize
from ledgermill.vocabulary import STATEMENTS

METRIC_KEY = ("metric_group", "metric_name")
FACT_KEY = ("statement", "stock_code", "period_end", *METRIC_KEY)
WRITE_ORDER = ("written_at", "source_file", "row_no")

# Identifies one line item of one company's statement. A series has at most one current fact per day of
# the century, so a window partitioned by this key is bounded regardless of the size of the store.
SERIES_KEY = ("stock_code", "statement", *METRIC_KEY)

# Columns a crawl run writes for a fact. Rows of a file that match on all of them are duplicates from retries.
RAW_TEXT_COLUMNS = (
    "period_raw",
    "fiscal_year_end",
    "raw_value",
    *METRIC_KEY,
    "stock_code",
    "currency",
)

CLEAN_COLUMNS = (
    "source_file",
    "row_no",
    "statement",
    "stock_code",
    "period_end",
    "period_month",
    "fiscal_year_end",
    "fiscal_month",
    "is_annual",
    *METRIC_KEY,
    "currency",
    "raw_value",
    "unit",
    "value",
    "order_index",
)

# A stock with more than CROWDED_ROWS rows is skewed and spread across tasks. Above MOST_CROWDED such stocks, all are.
CROWDED_ROWS = 100_000
MOST_CROWDED = 1_000

# This many facts take about 0.5 GB in a sort or aggregation. Larger input splits are repartitioned in small chunks.
MOST_SPLIT_ROWS = 2_000_000
ROWS_PER_RUN = 4_096


def route_by_filename(
    rows: DataFrame, statements: Sequence[str] = STATEMENTS
) -> DataFrame:
    """Derive ``statement`` from the file name and keep the rows of the given statement types."""
    # The prefix filter is implied by the exact one, but only the prefix lets Parquet skip row groups.
    has_prefix = reduce(
        operator.or_, (col("source_file").startswith(name) for name in statements)
    )
    routed = rows.filter(has_prefix).withColumn(
        "statement", file_statement("source_file")
    )
    return routed.filter(col("statement").isin(*statements))


def with_normalized_code(rows: DataFrame) -> DataFrame:
    """Normalize ``stock_code``. This must be applied before any comparison of codes."""
    return rows.withColumn("stock_code", normalize_code("stock_code"))


def filter_by_stocks(
    rows: DataFrame, stocks: DataFrame, how: str = "semi"
) -> DataFrame:
    """Return the unmodified rows whose normalized code is in ``stocks`` or, with ``how="anti"``, is not."""
    keyed_rows = rows.withColumn("normal_code", normalize_code("stock_code"))
    stock_keys = stocks.select(col("stock_code").alias("normal_code"))
    return join_dimension(keyed_rows, stock_keys, ["normal_code"], how).drop(
        "normal_code"
    )


def repartition_large_splits(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Repartition ``rows`` if their source, ``raw``, has an input split too large to sort or group in one task.

    A scan cannot split a Parquet row group, and a 128 MB row group holds about 20 million facts. Rows are
    shuffled in chunks of consecutive rows of a file, which compress well and stay small regardless of key skew.
    """
    split_sizes = (
        raw.select(spark_partition_id().alias("split")).groupBy("split").count()
    )
    if split_sizes.filter(col("count") > MOST_SPLIT_ROWS).isEmpty():
        return rows
    return rows.repartition("source_file", floor(col("row_no") / ROWS_PER_RUN))


def apply_by_stock(
    rows: DataFrame,
    raw: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    colocated_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``transform(rows)`` with a much smaller shuffle. Its grouping key must include normalized ``stock_code``.

    Adjacent facts differ in little but their amount, so they compress well when partitioned by stock.
    A ``colocated_transform`` must do that repartitioning itself. Stocks that are skewed in ``raw``, the source of
    ``rows``, use the shuffle of ``transform`` instead, which spreads them across tasks and reduces duplicates map-side.
    """
    colocated_transform = colocated_transform or (
        lambda df: transform(df.repartition("stock_code"))
    )
    row_counts = (
        with_normalized_code(raw.groupBy("stock_code").count())
        .groupBy("stock_code")
        .agg(F.sum("count").alias("n"))
    )
    skewed_codes = [
        code
        for code, _ in row_counts.filter(col("n") > CROWDED_ROWS).take(MOST_CROWDED + 1)
    ]
    if not skewed_codes:
        return colocated_transform(rows)
    if len(skewed_codes) > MOST_CROWDED:
        return transform(repartition_large_splits(rows, raw))
    has_skewed_code = col("stock_code").isin(
        [code for code in skewed_codes if code is not None]
    )
    is_skewed = when(isnull("stock_code"), None in skewed_codes).otherwise(
        has_skewed_code
    )
    return colocated_transform(rows.filter(~is_skewed)).unionByName(
        transform(repartition_large_splits(rows.filter(is_skewed), raw))
    )


def dedup_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate each file's rows on ``columns``, keeping the first occurrence."""
    first_row_aggs = (
        F.min("row_no").alias("row_no"),
        min_by("written_at", "row_no").alias("written_at"),
    )
    return rows.groupBy("source_file", *columns).agg(*first_row_aggs)


def compact_facts(raw: DataFrame) -> DataFrame:
    """Return raw facts of the four statement types with codes normalized and duplicates from retries removed."""
    normalized = with_normalized_code(route_by_filename(raw))
    deduplicated = apply_by_stock(
        normalized, raw, lambda rows: dedup_rows(rows, RAW_TEXT_COLUMNS)
    )
    statement = file_statement("source_file").alias("statement")
    return deduplicated.select(
        "source_file", "row_no", "written_at", statement, *RAW_TEXT_COLUMNS
    )


def flag_annual(facts: DataFrame) -> DataFrame:
    """Set ``is_annual``: 1 if the period ends in the month of the fiscal year end, else 0."""
    is_annual = period_month("period_end") == col("fiscal_month")
    return facts.withColumn("is_annual", when(is_annual, 1).otherwise(0))


def add_typed_columns(rows: DataFrame) -> DataFrame:
    """Add typed columns parsed from the raw text columns. Unparseable values become null."""
    parsed_columns = {
        "period_end": parse_period_end("period_raw"),
        "fiscal_month": fiscal_month("fiscal_year_end"),
        "unit": extract_cjk("raw_value"),
        "value": parse_amount("raw_value"),
    }
    return flag_annual(
        rows.withColumns(parsed_columns).withColumn(
            "period_month", period_month("period_end")
        )
    )


def parse_facts(raw: DataFrame, statements: Sequence[str] = STATEMENTS) -> DataFrame:
    """Return all rows of the given statement types, duplicates included, with normalized codes and typed columns."""
    return add_typed_columns(with_normalized_code(route_by_filename(raw, statements)))


def compute_metric_order(raw: DataFrame) -> DataFrame:
    """Number each file's distinct metrics from 0 by first appearance, which is their order in the statement."""
    first_seen = (
        route_by_filename(raw)
        .groupBy("source_file", *METRIC_KEY)
        .agg(F.min("row_no").alias("row_no"))
    )
    return rank_metrics(materialize(first_seen))


def rank_metrics(first_seen: DataFrame) -> DataFrame:
    """Derive ``order_index`` from the first ``row_no`` of each file's metrics. The input is scanned twice."""
    numbered = window_by_position(["source_file"], "row_no").number(
        first_seen, "position"
    )
    return numbered.select(
        "source_file", *METRIC_KEY, (col("position") - 1).alias("order_index")
    )


def attach_metric_order(facts: DataFrame, metric_order: DataFrame) -> DataFrame:
    """Join the ``order_index`` from `compute_metric_order` to each fact by file and metric."""
    return join_dimension(facts, metric_order, ["source_file", *METRIC_KEY])


def repartition_with_metric_order(
    facts: DataFrame, metric_order: DataFrame
) -> DataFrame:
    """Repartition facts by stock and add ``order_index``. Only each stock's distinct line items are joined."""
    line_key = ("stock_code", "source_file", *METRIC_KEY)
    line_items = attach_metric_order(
        facts.select(*line_key).distinct(), metric_order
    ).withColumn("is_line", lit(True))
    partitioned = union_batches(facts, line_items).repartition("stock_code")
    with_order = partitioned.withColumn(
        "order_index", F.max("order_index").over(Window.partitionBy(*line_key))
    )
    return with_order.filter(isnull("is_line")).drop("is_line")


def clean_facts(raw: DataFrame) -> DataFrame:
    """Return compacted facts with parsed dates, fiscal months, scaled amounts and metric order.

    The metric order is materialized first so that Spark knows its size and, if it is small, can broadcast
    it instead of shuffling the facts. The typed columns are added last so that they are never shuffled.
    """
    return add_typed_columns(
        attach_metric_order(compact_facts(raw), materialize(compute_metric_order(raw)))
    ).select(*CLEAN_COLUMNS)


def get_fact_versions(
    raw: DataFrame, statements: Sequence[str] = STATEMENTS
) -> DataFrame:
    """Return all fact versions: the rows from `parse_facts` that have no nulls in FACT_KEY."""
    return parse_facts(
        raw.filter(all_not_null("stock_code", *METRIC_KEY)), statements
    ).filter(all_not_null("period_end"))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently written version for each fact key."""
    return get_last_row_per_key(versions, [*SERIES_KEY, "period_end"], WRITE_ORDER)


def get_current_facts(
    raw: DataFrame,
    statements: Sequence[str] = STATEMENTS,
    whole_reports: bool = True,
    then: Callable[[DataFrame], DataFrame] = lambda facts: facts,
) -> DataFrame:
    """Return the most recently written fact per stock, period and metric, even if its value is null.

    `apply_by_stock` costs an extra scan, which pays off for ``whole_reports`` but not for a few line items.
    ``then`` is a follow-up transform that processes each stock's current facts independently and reuses that shuffle.
    """

    def resolve_versions(versions: DataFrame) -> DataFrame:
        # is_annual and value are derived from other columns, so they are computed after the shuffle.
        latest = flag_annual(get_latest_versions(versions)).withColumn(
            "value", parse_amount("raw_value")
        )
        return then(latest.select(*schemas.columns(schemas.CURRENT_FACTS)))

    rows = get_fact_versions(raw, statements)
    return (
        apply_by_stock(rows, raw, resolve_versions)
        if whole_reports
        else resolve_versions(rows)
    )


def pivot_top_lines(
    current_facts: DataFrame, names: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot the named top-level line items into columns, with one row per stock, period and currency.

    Amounts in different currencies are therefore never mixed. ``extra_aggs`` are computed over the same facts.
    """
    pivot_columns = (
        F.max(when(is_top_line(name), col("value"))).alias(name) for name in names
    )
    top_line_facts = current_facts.filter(reduce(operator.or_, map(is_top_line, names)))
    return top_line_facts.groupBy("stock_code", "period_end", "currency").agg(
        *pivot_columns, *extra_aggs
    )
