"""Impute balance-sheet amounts that are missing from the source.

A line item is estimated as its typical value, scaled by the overall change in its balance sheet. Each
line's sensitivity to that change is fitted across all companies: cash tracks it, share capital does
not. If only one term of an accounting identity is missing, the identity refines the estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    lit,
    log,
    median,
    try_divide,
    when,
)

from ledgermill.functions.amounts import clip, exact_sum
from ledgermill.functions.labels import is_top_line
from ledgermill.models.fitting import plausibility_weight, summarize_errors
from ledgermill.operators.facts import METRIC_KEY
from ledgermill.operators.relational import join_dimension
from ledgermill.sources.current import load_current
from ledgermill.sources.workspace import (
    dropping_intermediates,
    materialize,
    resolve_output_folder,
    report,
    write_table,
)
from ledgermill.vocabulary import BALANCE_SHEET, SUBTOTAL_SUFFIX

# A larger absolute log ratio to a line's median is likely an order-of-magnitude error and is down-weighted.
_MAX_PLAUSIBLE_CHANGE = 2.5

_REPORT_KEY = ["stock_code", "period_end"]


def impute_missing_values(balance_sheets: DataFrame, is_holdout: Column) -> DataFrame:
    """Impute current facts that are null or match ``is_holdout``, if their line has a known value in any period.

    ``baseline`` is the median of the line's known values and serves as the benchmark for the estimate.
    """
    series_window = Window.partitionBy("stock_code", *METRIC_KEY)
    known_value = col("known")
    masked = balance_sheets.select(
        "statement",
        *_REPORT_KEY,
        *METRIC_KEY,
        "value",
        when(~is_holdout, col("value")).alias("known"),
    )
    log_change = log(try_divide(known_value, col("baseline")))
    line_items = materialize(
        masked.withColumn("baseline", median(known_value).over(series_window))
        .withColumns(
            {
                "move": log_change,
                "weight": plausibility_weight(log_change, _MAX_PLAUSIBLE_CHANGE),
            }
        )
        .withColumns(_identity_term_columns())
    )

    def weighted_sum(term: Column) -> Column:
        return exact_sum(col("weight") * term)

    mean_change = try_divide(weighted_sum(col("move")), exact_sum("weight")).alias(
        "sheet_move"
    )
    with_sheet_change = join_dimension(
        line_items,
        line_items.groupBy(*_REPORT_KEY).agg(mean_change).fillna(0.0),
        _REPORT_KEY,
    )
    sheet_change = col("sheet_move")
    # Weighted least squares, regularized towards a slope of 1 by one pseudo-observation.
    slope = (weighted_sum(sheet_change * col("move")) + 1) / (
        weighted_sum(sheet_change * sheet_change) + 1
    )
    slopes = (
        with_sheet_change.filter(col("move").isNotNull())
        .groupBy(*METRIC_KEY)
        .agg(clip(slope, 0, 2).alias("slope"))
    )
    with_scale = join_dimension(with_sheet_change, slopes, METRIC_KEY).withColumn(
        "scale", exp(coalesce("slope", lit(1.0)) * sheet_change)
    )
    with_expected = with_scale.withColumn(
        "expected",
        median(known_value / col("scale")).over(series_window) * col("scale"),
    )
    rows_to_impute = with_expected.filter(
        known_value.isNull() & col("baseline").isNotNull()
    )

    is_solvable = bool_or(col("sign") < 0) & (count_if(known_value.isNull()) == 1)
    identity_sums = line_items.groupBy(*_REPORT_KEY, "sum_name").agg(
        when(is_solvable, exact_sum(col("sign") * known_value)).alias("rest")
    )
    implied_value = -col("sign") * col("rest")
    is_consistent = try_divide(implied_value, col("expected")).between(2 / 3, 3 / 2)
    estimate = (
        when(is_consistent, implied_value).otherwise(col("expected")).alias("estimate")
    )
    return join_dimension(
        rows_to_impute, identity_sums, [*_REPORT_KEY, "sum_name"]
    ).select(*_REPORT_KEY, *METRIC_KEY, "value", estimate, "baseline")


@dropping_intermediates()
def impute_missing_amounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hide_every: int = 10
) -> DataFrame:
    """Impute missing balance-sheet amounts, and evaluate the estimates on a holdout of known amounts."""
    output_path = resolve_output_folder(spark, "imputed", out_dir)
    balance_sheets = load_current(spark, data_dir, [BALANCE_SHEET])
    is_holdout = col("row_no") % hide_every == 0
    estimates = write_table(
        impute_missing_values(balance_sheets, is_holdout), f"{output_path}/estimates"
    )
    relative_errors = {
        f"{name}_error": col(name) / col("value") - 1
        for name in ("estimate", "baseline")
    }
    report(
        spark,
        output_path,
        **summarize_errors(estimates.filter(col("value") != 0), **relative_errors),
    )
    return estimates.drop("baseline")


def _identity_term_columns() -> dict[str, Column]:
    """Return columns for a line's accounting identity and its sign in it, such that each identity sums to zero."""
    is_total_assets = is_top_line("total_assets")
    in_balance_equation = (
        is_total_assets | is_top_line("total_liabilities") | is_top_line("total_equity")
    )
    is_subtotal = col("metric_name") == concat("metric_group", lit(SUBTOTAL_SUFFIX))
    return {
        "sum_name": when(~in_balance_equation, col("metric_group")),
        "sign": when(is_total_assets | is_subtotal, -1).otherwise(1),
    }
