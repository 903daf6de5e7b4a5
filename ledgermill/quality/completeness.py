"""Completeness checks on each company's reports: missing years, missing statements and reporting basis changes.

Each check first aggregates the facts to one row per stock and period, so per-stock window partitions
are bounded by the number of periods, regardless of how many facts a stock has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
    year,
)

from ledgermill.functions.labels import statement_types_where
from ledgermill.functions.periods import utc_date
from ledgermill.operators.facts import WRITE_ORDER
from ledgermill.sources.current import load_current
from ledgermill.vocabulary import INCOME, STATEMENTS


def find_missing_years(current_df: DataFrame) -> DataFrame:
    """Return one row per missing year between a stock's annual income statements.

    A period that ends after its write date has a misparsed century and is ignored.
    """
    is_annual = (col("statement") == INCOME) & (col("is_annual") == 1)
    years_df = (
        current_df.filter(is_annual & (col("period_end") <= utc_date("written_at")))
        .groupBy("stock_code", year("period_end").alias("year"))
        .agg(
            F.min("period_end").alias("first_period"),
            F.max("period_end").alias("previous_period_end"),
        )
    )
    next_period_end = lead("first_period").over(
        Window.partitionBy("stock_code").orderBy("year")
    )
    first_missing = col("year") + 1
    last_missing = year("next_period_end") - 1
    gaps_df = years_df.withColumn("next_period_end", next_period_end).filter(
        first_missing <= last_missing
    )
    missing_year = explode(sequence(first_missing, last_missing)).alias("missing_year")
    return gaps_df.select(
        "stock_code", missing_year, "previous_period_end", "next_period_end"
    )


def missing_annual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years missing from each company's series of annual income statements."""
    return find_missing_years(load_current(spark, data_dir, [INCOME]))


def find_partial_reports(current_df: DataFrame) -> DataFrame:
    """Return the periods for which a stock has values in some, but not all, of the four statements."""
    reports_df = (
        current_df.filter(col("value").isNotNull())
        .groupBy("stock_code", "period_end")
        .agg(
            *(bool_or(col("statement") == name).alias(name) for name in STATEMENTS),
            count("*").alias("n_values"),
        )
    )
    latest_income_period = F.max(when(col(INCOME), col("period_end"))).over(
        Window.partitionBy("stock_code")
    )
    return reports_df.select(
        "stock_code",
        "period_end",
        statement_types_where(col).alias("present"),
        statement_types_where(lambda name: ~col(name)).alias("missing"),
        "n_values",
        coalesce(col("period_end") > latest_income_period, lit(False)).alias(
            "ahead_of_income"
        ),
    ).filter(size("missing") > 0)


def period_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reporting periods that are missing some of the four statements."""
    return find_partial_reports(load_current(spark, data_dir))


def find_basis_changes(current_df: DataFrame) -> DataFrame:
    """Return the income statement periods whose fiscal month or currency differs from the previous period."""
    attributes = ("fiscal_month", "currency")

    def latest_non_null(attribute: str) -> Column:
        order_key = when(col(attribute).isNotNull(), struct(*WRITE_ORDER))
        return max_by(attribute, order_key).cast("string").alias(attribute)

    attributes_df = (
        current_df.filter(col("statement") == INCOME)
        .groupBy("stock_code", "period_end")
        .agg(*map(latest_non_null, attributes))
        .unpivot(["stock_code", "period_end"], attributes, "attribute", "new_value")
        .filter(col("new_value").isNotNull())
    )
    period_window = Window.partitionBy("stock_code", "attribute").orderBy("period_end")
    return attributes_df.select(
        "stock_code",
        "attribute",
        "period_end",
        lag("period_end").over(period_window).alias("previous_period_end"),
        lag("new_value").over(period_window).alias("old_value"),
        "new_value",
    ).filter(col("old_value") != col("new_value"))


def reporting_basis_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes in fiscal year end or currency, since values before and after them are not comparable."""
    return find_basis_changes(load_current(spark, data_dir, [INCOME]))
