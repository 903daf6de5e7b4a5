"""Build the report mart: every listed company's annual reports and latest report, with numeric values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc_nulls_last,
    greatest,
    inline,
    inline_outer,
    lit,
    size,
    struct,
    when,
)

from ledgermill import schemas
from ledgermill.functions.amounts import parse_amount
from ledgermill.operators import facts as fact_ops
from ledgermill.operators.relational import distinct_keys, join_dimension, top_rows
from ledgermill.sources.workspace import materialize
from ledgermill.vocabulary import INCOME, KEY_INDICATORS

MART_COLUMNS = schemas.columns(schemas.MART)


def get_latest_period(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the maximum ``period_end`` as ``latest_period_end``, grouped by stock and any ``extra_keys``."""
    valid_facts = facts.filter(col("stock_code").isNotNull())
    return valid_facts.groupBy("stock_code", *extra_keys).agg(
        F.max("period_end").alias("latest_period_end")
    )


def build_calendar(raw: DataFrame) -> DataFrame:
    """Return one row per stock and fiscal month of its income statements, with the stock's overall latest period."""
    return aggregate_calendar(fact_ops.parse_facts(raw, [INCOME]))


def aggregate_calendar(periods: DataFrame) -> DataFrame:
    """Build the same calendar as `build_calendar` from typed facts or the output of `count_rows_by_stock`."""
    latest_by_month = get_latest_period(
        periods.filter(col("statement") == INCOME), "fiscal_month"
    )
    return _group_calendar_by_stock(latest_by_month).select(
        "stock_code", "latest_period_end", inline("fiscal_months")
    )


def attach_latest_period(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each stock's ``latest_period_end`` and ``fiscal_months`` without join fan-out."""
    return join_dimension(df, _group_calendar_by_stock(calendar), ["stock_code"])


def attach_fiscal_calendar(facts: DataFrame) -> DataFrame:
    """Fill in the fiscal month of key indicators, which have no year end. Requires `attach_latest_period` first.

    If a stock changed its fiscal year, each of its indicators is repeated once per fiscal month.
    """
    reported_month = array(struct("fiscal_month"))
    months = when(col("statement") == KEY_INDICATORS, col("fiscal_months")).otherwise(
        reported_month
    )
    other_columns = facts.drop("fiscal_month", "fiscal_months").columns
    return fact_ops.flag_annual(facts.select(*other_columns, inline_outer(months)))


def flag_latest(facts: DataFrame) -> DataFrame:
    """Set ``is_latest``: 1 for the period of the stock's latest income statement, else 0."""
    is_latest = col("period_end") == col("latest_period_end")
    return facts.withColumn("is_latest", when(is_latest, 1).otherwise(0))


def keep_annual_or_latest(facts: DataFrame) -> DataFrame:
    """Keep only annual reports and the latest report."""
    return facts.filter((col("is_annual") == 1) | (col("is_latest") == 1))


def get_listed_names(master: DataFrame) -> DataFrame:
    """Return the distinct pairs of normalized code and name in the stock list."""
    names = fact_ops.with_normalized_code(master).select("stock_code", "stock_name")
    return names.filter(col("stock_code").isNotNull()).distinct()


def get_listed_codes(master: DataFrame) -> DataFrame:
    """Return the distinct normalized codes in the stock list."""
    return distinct_keys(fact_ops.with_normalized_code(master), "stock_code")


def join_stock_master(facts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Inner join facts to `get_listed_names`, repeating each fact per matching row and dropping unlisted stocks."""
    # Unlike join_dimension, a plain join does not reshuffle facts that are already partitioned by stock.
    return facts.join(stocks, "stock_code").select(
        *facts.columns, *stocks.drop("stock_code").columns
    )


def project_mart(facts: DataFrame) -> DataFrame:
    """Select the published columns and deduplicate facts that are identical across files."""
    dedup_columns = [column for column in MART_COLUMNS if column != "value"]
    deduplicated = facts.select(*dedup_columns, "fiscal_year_end").distinct()
    return deduplicated.withColumn("value", parse_amount("raw_value")).select(
        *MART_COLUMNS
    )


def build_stock_dimension(master: DataFrame, calendar: DataFrame) -> DataFrame:
    """Materialize the mart's per-stock attributes so that facts join to a single dimension of known size."""
    return materialize(attach_latest_period(get_listed_names(master), calendar))


def select_mart_facts(raw: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the annual and latest report rows for the stocks from `build_stock_dimension`."""
    return _filter_mart_rows(fact_ops.parse_facts(raw), stocks)


def _filter_mart_rows(typed_facts: DataFrame, stocks: DataFrame) -> DataFrame:
    return (
        typed_facts.transform(join_stock_master, stocks)
        .transform(attach_fiscal_calendar)
        .transform(flag_latest)
        .transform(keep_annual_or_latest)
    )


def build_mart(
    raw: DataFrame,
    master: DataFrame,
    calendar: DataFrame | None = None,
    metric_order: DataFrame | None = None,
) -> DataFrame:
    """Build the mart from raw facts, reusing a precomputed ``calendar`` or ``metric_order`` if given.

    The facts are shuffled once, by stock, and all later steps run in the same stage. Compaction is
    skipped because the final step deduplicates anyway.
    """
    stocks = build_stock_dimension(
        master, build_calendar(raw) if calendar is None else calendar
    )
    metric_order = (
        materialize(fact_ops.compute_metric_order(raw))
        if metric_order is None
        else metric_order
    )
    return fact_ops.apply_by_stock(
        fact_ops.parse_facts(raw),
        raw,
        lambda facts: project_mart(
            fact_ops.attach_metric_order(_filter_mart_rows(facts, stocks), metric_order)
        ),
        lambda facts: project_mart(
            _filter_mart_rows(
                fact_ops.repartition_with_metric_order(facts, metric_order), stocks
            )
        ),
    )


def count_rows_by_stock(raw: DataFrame) -> DataFrame:
    """Count compacted rows per statement type and stock; for income, per fiscal month with its latest period."""
    period_columns = (
        when(col("statement") == INCOME, col(name)).alias(name)
        for name in ("fiscal_month", "period_end")
    )
    compacted = fact_ops.add_typed_columns(fact_ops.compact_facts(raw)).select(
        "statement", "stock_code", *period_columns
    )
    aggs = F.max("period_end").alias("period_end"), count("*").alias("n_rows")
    return compacted.groupBy("statement", "stock_code", "fiscal_month").agg(*aggs)


def count_calendar_joined_rows(row_counts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum `count_rows_by_stock` per statement type, counting each row once per fiscal month of its stock."""
    n_rows = F.sum(col("n_rows") * greatest(size("fiscal_months"), lit(1))).alias(
        "n_rows"
    )
    return attach_latest_period(row_counts, calendar).groupBy("statement").agg(n_rows)


def sort_mart(mart: DataFrame) -> DataFrame:
    """Sort each statement's rows in published order: by code, latest period first, then metric order."""
    return mart.orderBy("statement", *_mart_sort_order())


def preview_mart(raw: DataFrame, master: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each statement's mart in published order, numbered in ``row_rank``.

    These rows belong to the first ``n`` stocks that have any rows, so the mart is built only for those
    stocks, and the metric order is computed only for the files that contain them.
    """
    stocks = build_stock_dimension(master, build_calendar(raw))
    stock_files = materialize(
        select_mart_facts(raw, stocks)
        .select("statement", "stock_code", "source_file")
        .distinct()
    )
    first_stocks = top_rows(
        stock_files.drop("source_file").distinct(),
        ["statement"],
        ["stock_code"],
        n,
        "place",
    )
    selected_stock_files = materialize(
        stock_files.join(first_stocks, ["statement", "stock_code"], "semi")
    )
    raw_subset = materialize(
        join_dimension(
            raw, selected_stock_files.select("source_file"), ["source_file"], "semi"
        )
    )
    mart_facts = select_mart_facts(
        raw_subset, fact_ops.filter_by_stocks(stocks, selected_stock_files)
    )
    partial_mart = project_mart(
        fact_ops.attach_metric_order(
            mart_facts, fact_ops.compute_metric_order(raw_subset)
        )
    )
    return top_rows(partial_mart, ["statement"], _mart_sort_order(), n, "row_rank")


def _mart_sort_order() -> list[Column]:
    within_report_order = map(
        asc_nulls_last, ("order_index", *fact_ops.METRIC_KEY, "raw_value")
    )
    return [
        asc_nulls_last("stock_code"),
        desc_nulls_last("period_end"),
        *within_report_order,
    ]


def _group_calendar_by_stock(calendar: DataFrame) -> DataFrame:
    # Wrap the month in a struct to preserve unparseable (null) months, which collect_list would drop.
    return calendar.groupBy("stock_code").agg(
        F.max("latest_period_end").alias("latest_period_end"),
        collect_list(struct("fiscal_month")).alias("fiscal_months"),
    )
