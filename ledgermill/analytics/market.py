"""Cross-company analytics: rankings, benchmarks and market totals.

The data is skewed: a single year and currency can cover most of the market, so nothing here sorts
or collects such a group in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    year,
)

from ledgermill.analytics.fundamentals import load_fundamentals
from ledgermill.operators.facts import METRIC_KEY
from ledgermill.operators.mart import get_listed_codes
from ledgermill.operators.ordered import exact_median, compute_value_ranks
from ledgermill.operators.relational import get_last_row_per_key, join_dimension
from ledgermill.sources.current import load_current
from ledgermill.sources.tables import load
from ledgermill.sources.workspace import materialize

LINE_CURRENCY_KEY = ("statement", *METRIC_KEY, "currency")

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def rank_stocks(current: DataFrame, master: DataFrame) -> DataFrame:
    """Compute each listed stock's exact rank on each annual line item, within year and currency."""
    peer_group_key = [*LINE_CURRENCY_KEY, "report_year"]
    annual = _filter_annual_values(current).filter(col("currency").isNotNull())
    listed = join_dimension(annual, get_listed_codes(master), ["stock_code"], "semi")
    latest = get_last_row_per_key(
        listed.withColumn("report_year", year("period_end")),
        ["stock_code", *peer_group_key],
        ["period_end"],
    )
    stock_values = materialize(latest.select(*peer_group_key, "stock_code", "value"))
    return join_dimension(
        stock_values,
        compute_value_ranks(stock_values, peer_group_key, "value"),
        [*peer_group_key, "value"],
    ).select(
        *stock_values.columns,
        (col("n_values") - col("n_below") - col("n_equal") + 1).alias("value_rank"),
        col("n_values").alias("n_peers"),
        (col("n_below") / col("n_values")).alias("share_below"),
    )


def peer_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all listed companies on every annual line item, within year and currency."""
    return rank_stocks(
        load_current(spark, data_dir), load(spark, data_dir, "stock_master")
    )


def summarize_market(reports: DataFrame, top_n: int = 10) -> DataFrame:
    """Aggregate `fundamentals` per year and currency: totals, exact median revenue and concentration."""
    market_key = ["report_year", "currency"]
    with_revenue = reports.filter(col("revenue") > 0).withColumn(
        "report_year", year("period_end")
    )
    latest = get_last_row_per_key(
        with_revenue, ["stock_code", "report_year"], ["period_end"]
    )
    companies = materialize(latest.select(*market_key, "revenue", "net_profit"))

    n_above = col("n_values") - col("n_below") - col("n_equal")
    n_in_top = greatest(least(top_n - n_above, "n_equal"), lit(0))
    total_revenue = F.sum(col("revenue") * col("n_equal"))
    revenue_stats = (
        compute_value_ranks(companies, market_key, "revenue")
        .groupBy(*market_key)
        .agg(
            F.sum("n_equal").alias("n_stocks"),
            total_revenue.alias("total_revenue"),
            exact_median("revenue").alias("median_revenue"),
            (F.sum(col("revenue") * n_in_top) / total_revenue).alias("top_ten_share"),
        )
    )
    profit_stats = companies.groupBy(*market_key).agg(
        F.sum("net_profit").alias("total_net_profit"),
        count_if(col("net_profit") < 0).alias("n_losses"),
    )
    return join_dimension(revenue_stats, profit_stats, market_key).select(
        *market_key,
        "n_stocks",
        "total_revenue",
        "median_revenue",
        "total_net_profit",
        "n_losses",
        "top_ten_share",
    )


def market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the market per year and currency: size, profit, loss-making companies and concentration."""
    return summarize_market(load_fundamentals(spark, data_dir))


def compute_line_benchmarks(current: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 of each annual line item using mergeable quantile sketches."""
    quantiles = percentile_approx("value", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    quantile_columns = (
        quantiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))
    )
    return (
        _filter_annual_values(current)
        .groupBy(*LINE_CURRENCY_KEY)
        .agg(count("*").alias("n_values"), *quantile_columns)
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate market-wide quantiles of every annual line item as quick benchmarks."""
    return compute_line_benchmarks(load_current(spark, data_dir))


def _filter_annual_values(current: DataFrame) -> DataFrame:
    return current.filter((col("is_annual") == 1) & col("value").isNotNull())
