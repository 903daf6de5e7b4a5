"""Annual fundamentals (one row per company and report), and the ratios and screens derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    dayofmonth,
    lag,
    last,
    month,
    when,
    year,
)

from ledgermill.functions.amounts import clip, safe_ratio
from ledgermill.functions.labels import is_top_line
from ledgermill.operators.facts import pivot_top_lines
from ledgermill.operators.relational import get_last_row_per_key, all_not_null
from ledgermill.sources.current import load_current
from ledgermill.sources.workspace import resolve_output_folder, write_table

FINANCIAL_METRICS = (
    "revenue",
    "gross_profit",
    "net_profit",
    "total_assets",
    "total_liabilities",
    "total_equity",
    "operating_cash_flow",
)

# The ratios that make up a company's business profile, and the range each is clipped to.
PROFILE_RATIOS = ("gross_margin", "net_margin", "debt_ratio", "asset_turnover")
PROFILE_RANGE = (-1.0, 2.0)


def fundamentals(current: DataFrame) -> DataFrame:
    """Pivot FINANCIAL_METRICS for each report with annual revenue, using only values in the report's currency."""
    is_annual = bool_or(is_top_line("revenue") & (col("is_annual") == 1)).alias(
        "is_annual"
    )
    return (
        pivot_top_lines(current, FINANCIAL_METRICS, is_annual)
        .filter("is_annual")
        .drop("is_annual")
    )


def load_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `fundamentals` from a data directory, reading only the rows for the required line items."""
    return fundamentals(load_current(spark, data_dir, lines=FINANCIAL_METRICS))


def annual_fundamentals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one wide row per company and annual report, with key metrics from the three main statements."""
    path = (
        f"{resolve_output_folder(spark, 'fundamentals', out_dir)}/annual_fundamentals"
    )
    return write_table(load_fundamentals(spark, data_dir), path)


def comparable_years_window() -> WindowSpec:
    """Return a window partitioned by stock, currency and period-end month and day, ordered oldest first."""
    month_and_day = (month("period_end"), dayofmonth("period_end"))
    return Window.partitionBy("stock_code", "currency", *month_and_day).orderBy(
        "period_end"
    )


def lag_by_years(metric: Column | str, years: int = 1) -> Column:
    """Return the metric from the comparable report exactly ``years`` earlier, or null if there is none."""
    window = comparable_years_window()
    is_target_year = (
        year(lag("period_end", years).over(window)) == year("period_end") - years
    )
    return when(is_target_year, lag(metric, years).over(window))


def compute_ratios(reports: DataFrame) -> DataFrame:
    """Compute margins, leverage, turnover and returns from `fundamentals`, as fractions (not percentages)."""
    mean_equity = (col("total_equity") + lag_by_years("total_equity")) / 2
    return reports.select(
        "stock_code",
        "period_end",
        safe_ratio("gross_profit", "revenue").alias("gross_margin"),
        safe_ratio("net_profit", "revenue").alias("net_margin"),
        safe_ratio("total_liabilities", "total_assets").alias("debt_ratio"),
        safe_ratio("revenue", "total_assets").alias("asset_turnover"),
        safe_ratio("operating_cash_flow", "net_profit").alias("cash_conversion"),
        safe_ratio("net_profit", mean_equity).alias("return_on_equity"),
    )


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margins, leverage, asset turnover, return on equity and cash conversion per annual report."""
    return compute_ratios(load_fundamentals(spark, data_dir))


def build_business_profiles(reports: DataFrame) -> DataFrame:
    """Return each stock's clipped PROFILE_RATIOS from its latest `fundamentals` row that has all four."""
    latest = get_last_row_per_key(
        compute_ratios(reports).filter(all_not_null(*PROFILE_RATIOS)),
        ["stock_code"],
        ["period_end"],
    )
    return latest.select(
        "stock_code",
        "period_end",
        *(clip(name, *PROFILE_RANGE).alias(name) for name in PROFILE_RATIOS),
    )


def find_growth_streaks(reports: DataFrame, min_years: int = 3) -> DataFrame:
    """Find streaks of at least ``min_years`` consecutive profitable years with revenue growth."""
    prior_revenue = col("prior_revenue")
    is_growth_year = (
        (col("net_profit") > 0) & (prior_revenue > 0) & (col("revenue") > prior_revenue)
    ).eqNullSafe(True)
    # Gaps and islands: each streak is keyed by the report just before it, which is never a growth year itself.
    base_year = last(when(~is_growth_year, col("period_end")), ignorenulls=True).over(
        comparable_years_window()
    )
    n_years = count("*")
    growth_factor = F.max("revenue") / F.min(prior_revenue)
    return (
        reports.withColumn("prior_revenue", lag_by_years("revenue"))
        .withColumn("base_year", base_year)
        .filter(is_growth_year)
        .groupBy("stock_code", "base_year")
        .agg(
            F.min("period_end").alias("first_period"),
            F.max("period_end").alias("last_period"),
            n_years.cast("int").alias("n_years"),
            (F.pow(growth_factor, 1 / n_years) - 1).alias("annual_growth"),
        )
        .filter(col("n_years") >= min_years)
        .drop("base_year")
    )


def growth_streak_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for companies with at least three consecutive profitable years of revenue growth."""
    return find_growth_streaks(load_fundamentals(spark, data_dir))
