"""Time series per line item: year-over-year growth, single-period flows and trailing twelve months (TTM)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lag,
    last,
    lit,
    pmod,
    try_divide,
    when,
    year,
)

from ledgermill.functions.periods import ONE_YEAR, date_to_int
from ledgermill.operators.facts import FACT_KEY, SERIES_KEY
from ledgermill.sources.current import load_current
from ledgermill.vocabulary import FLOW_STATEMENTS, TOP_LINES

# These appear in the cash flow statement but are balances, so they are not additive across periods.
_CASH_BALANCES = [TOP_LINES[name][1] for name in ("opening_cash", "closing_cash")]


def compute_yoy_growth(current: DataFrame) -> DataFrame:
    """Compute each value's growth from exactly one year earlier. A narrowing loss counts as growth."""
    with_day = current.filter(col("value").isNotNull()).withColumn(
        "day", date_to_int("period_end")
    )
    prior_value = _prior_year_value(
        Window.partitionBy(*SERIES_KEY, "currency").orderBy("day")
    )
    growth = try_divide(col("value") - col("prior_value"), F.abs("prior_value"))
    return with_day.select(
        *FACT_KEY, "currency", "value", prior_value.alias("prior_value")
    ).withColumn("growth", growth)


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every value with the same period of the prior year."""
    return compute_yoy_growth(load_current(spark, data_dir))


def compute_single_period_flows(current: DataFrame) -> DataFrame:
    """Difference consecutive year-to-date flows within a fiscal year to get each period's amount and months."""
    month = F.month("period_end")
    fiscal_month = col("fiscal_month")
    ytd_flows = _filter_flows(current).withColumns(
        {
            "fiscal_year": year("period_end") + (month > fiscal_month).cast("int"),
            "months_to_date": pmod(month - fiscal_month - 1, lit(12)) + 1,
        }
    )
    fiscal_year_window = Window.partitionBy(
        *SERIES_KEY, "currency", "fiscal_month", "fiscal_year"
    ).orderBy("period_end")

    def diff_from_previous(column: str) -> Column:
        return col(column) - lag(column, 1, 0).over(fiscal_year_window)

    n_months = diff_from_previous("months_to_date").alias("n_months")
    amount = diff_from_previous("value").alias("amount")
    return ytd_flows.select(*FACT_KEY, "fiscal_year", n_months, "value", amount)


def discrete_period_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert year-to-date income and cash flows into discrete quarterly or half-year amounts."""
    return compute_single_period_flows(load_current(spark, data_dir, FLOW_STATEMENTS))


def compute_ttm_flows(current: DataFrame) -> DataFrame:
    """Compute TTM flows: annual values as is, otherwise interim + last annual - prior-year interim."""
    series_window = Window.partitionBy(*SERIES_KEY, "currency", "fiscal_month").orderBy(
        "day"
    )
    value = col("value")
    is_annual = col("is_annual") == 1
    last_annual = last(when(is_annual, value), ignorenulls=True).over(
        series_window.rangeBetween(1 - ONE_YEAR, -1)
    )
    ttm_value = when(is_annual, value).otherwise(
        value + last_annual - _prior_year_value(series_window)
    )
    with_day = _filter_flows(current).withColumn("day", date_to_int("period_end"))
    return with_day.select(
        *FACT_KEY, "is_annual", "currency", "value", ttm_value.alias("trailing_value")
    )


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-twelve-month flows so that interim and annual reports are comparable."""
    return compute_ttm_flows(load_current(spark, data_dir, FLOW_STATEMENTS))


def _filter_flows(current: DataFrame) -> DataFrame:
    is_flow = col("statement").isin(*FLOW_STATEMENTS) & ~col("metric_name").isin(
        _CASH_BALANCES
    )
    return current.filter(
        is_flow & col("value").isNotNull() & col("fiscal_month").between(1, 12)
    )


def _prior_year_value(day_window: WindowSpec) -> Column:
    return first("value").over(day_window.rangeBetween(-ONE_YEAR, -ONE_YEAR))
