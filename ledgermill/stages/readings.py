"""Stages that show how each distinct raw value in the store is parsed, along with its row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from ledgermill.functions import amounts, codes, periods
from ledgermill.sources.tables import load


def normalized_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw stock code."""
    return _parse_raw_column(
        spark, data_dir, "stock_code", normal_code=codes.normalize_code("stock_code")
    )


def parsed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unit from each raw amount."""
    return _parse_raw_column(
        spark, data_dir, "raw_value", unit=amounts.extract_cjk("raw_value")
    )


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the number in each raw amount, without scaling it by its unit."""
    return _parse_raw_column(
        spark, data_dir, "raw_value", unscaled=amounts.parse_number("raw_value")
    )


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the number in each raw amount and scale it by its unit."""
    scaled_value = amounts.scale_by_unit(
        amounts.parse_number("raw_value"), amounts.extract_cjk("raw_value")
    )
    return _parse_raw_column(spark, data_dir, "raw_value", value=scaled_value)


def parsed_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the end date of each raw period."""
    return _parse_raw_column(
        spark, data_dir, "period_raw", period_end=periods.parse_period_end("period_raw")
    )


def parsed_period_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the end month of each raw period."""
    month = periods.period_month(periods.parse_period_end("period_raw"))
    return _parse_raw_column(spark, data_dir, "period_raw", period_month=month)


def parsed_year_end_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month from each raw fiscal year end."""
    return _parse_raw_column(
        spark,
        data_dir,
        "fiscal_year_end",
        fiscal_month=periods.fiscal_month("fiscal_year_end"),
    )


def _parse_raw_column(
    spark: SparkSession, data_dir: str, printed: str, **readings: Column
) -> DataFrame:
    value_counts_df = (
        load(spark, data_dir, "raw_facts")
        .groupBy(printed)
        .agg(count("*").alias("n_rows"))
    )
    return value_counts_df.withColumns(readings)
