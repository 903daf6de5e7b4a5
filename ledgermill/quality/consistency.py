"""Consistency checks that reconcile values against totals, subtotals, other statements and other periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    median,
    struct,
    when,
)

from ledgermill.operators.facts import FACT_KEY, SERIES_KEY, pivot_top_lines
from ledgermill.operators.relational import join_dimension
from ledgermill.sources.current import load_current
from ledgermill.vocabulary import CASH_FLOW, INCOME, KEY_INDICATORS, SUBTOTAL_SUFFIX

# Reported values are rounded, so a difference is flagged only above this fraction of the amounts involved.
ROUNDING_TOLERANCE = 0.01

# Each rule names a total and the two terms that should sum to it.
ACCOUNTING_IDENTITIES = {
    "balance": ("total_assets", "total_liabilities", "total_equity"),
    "gross": ("revenue", "cost_of_sales", "gross_profit"),
    "profit": ("pretax_profit", "tax", "net_profit"),
    "cash": ("closing_cash", "opening_cash", "change_in_cash"),
}
_IDENTITY_LINES = [name for names in ACCOUNTING_IDENTITIES.values() for name in names]


def find_identity_violations(current_df: DataFrame) -> DataFrame:
    """Return violations of ACCOUNTING_IDENTITIES in reports that have all three values in one currency."""

    def evaluate_rule(rule: str) -> Column:
        total, first_term, second_term = map(col, ACCOUNTING_IDENTITIES[rule])
        return struct(
            lit(rule).alias("rule"),
            total.alias("total"),
            (first_term + second_term).alias("terms_sum"),
            (total - (first_term + second_term)).alias("gap"),
            (F.abs(total) + F.abs(first_term) + F.abs(second_term)).alias("size"),
        )

    reports_df = pivot_top_lines(current_df, _IDENTITY_LINES)
    results_df = reports_df.select(
        "stock_code",
        "period_end",
        inline(array(*map(evaluate_rule, ACCOUNTING_IDENTITIES))),
    )
    return results_df.filter(F.abs("gap") > ROUNDING_TOLERANCE * col("size")).drop(
        "size"
    )


def accounting_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose main totals do not reconcile, which indicates misparsed or corrupt values."""
    return find_identity_violations(
        load_current(spark, data_dir, lines=_IDENTITY_LINES)
    )


def find_subtotal_mismatches(current_df: DataFrame) -> DataFrame:
    """Return single-currency sections with no null values whose line items do not sum to their subtotal."""
    section_key = ("statement", "stock_code", "period_end", "metric_group")
    value = col("value")
    is_subtotal = col("metric_name") == concat("metric_group", lit(SUBTOTAL_SUFFIX))
    currency = struct("currency")
    sections_df = current_df.groupBy(*section_key).agg(
        count_if(~is_subtotal).alias("n_lines"),
        F.max(when(is_subtotal, value)).alias("subtotal"),
        F.sum(when(~is_subtotal, value)).alias("lines_sum"),
        F.sum(F.abs(value)).alias("size"),
        (bool_and(value.isNotNull()) & (F.min(currency) == F.max(currency))).alias(
            "is_testable"
        ),
    )
    gap = col("subtotal") - col("lines_sum")
    mismatches_df = sections_df.filter(
        col("is_testable") & (F.abs(gap) > ROUNDING_TOLERANCE * col("size"))
    )
    return mismatches_df.select(
        *section_key, "n_lines", "subtotal", "lines_sum", gap.alias("gap")
    )


def section_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each section against its reported subtotal to catch missing or misparsed line items."""
    return find_subtotal_mismatches(load_current(spark, data_dir))


def find_cross_statement_mismatches(
    other_statements_df: DataFrame, income_df: DataFrame
) -> DataFrame:
    """Return current facts that repeat a top-level income statement line with a different value or currency."""
    join_keys = ["stock_code", "period_end", "metric_name"]
    value = col("value")
    reference_df = income_df.filter(
        (col("metric_group") == col("metric_name")) & value.isNotNull()
    ).select(
        *join_keys,
        value.alias("income_value"),
        col("currency").alias("income_currency"),
    )
    income_value = col("income_value")
    exceeds_tolerance = F.abs(value - income_value) > ROUNDING_TOLERANCE * (
        F.abs(value) + F.abs(income_value)
    )
    conflict_type = when(col("currency") != col("income_currency"), "currency").when(
        exceeds_tolerance, "value"
    )
    return (
        join_dimension(
            other_statements_df.filter(value.isNotNull()),
            reference_df,
            join_keys,
            "inner",
        )
        .select(
            *FACT_KEY,
            conflict_type.alias("conflict"),
            "value",
            "currency",
            "income_value",
            "income_currency",
        )
        .filter(col("conflict").isNotNull())
    )


def cross_statement_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key indicators and cash flow line items that conflict with the income statement."""
    other_statements_df = load_current(spark, data_dir, [KEY_INDICATORS, CASH_FLOW])
    return find_cross_statement_mismatches(
        other_statements_df, load_current(spark, data_dir, [INCOME])
    )


def find_outliers(
    current_df: DataFrame, factor: float = 1000, min_periods: int = 4
) -> DataFrame:
    """Return facts whose magnitude is more than ``factor`` times larger or smaller than their series median."""
    series_window = Window.partitionBy(*SERIES_KEY, "currency")
    magnitude = F.abs("value")
    median_magnitude = when(
        count("*").over(series_window) >= min_periods,
        median(magnitude).over(series_window),
    )
    with_median_df = current_df.filter(magnitude > 0).select(
        *FACT_KEY, "raw_value", "value", median_magnitude.alias("typical_size")
    )
    return with_median_df.withColumn("ratio", magnitude / col("typical_size")).filter(
        ~col("ratio").between(1 / factor, factor)
    )


def magnitude_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts far from the same line item's other periods, e.g. when the units 万 and 亿 are swapped."""
    return find_outliers(load_current(spark, data_dir))
