"""Point-in-time views of the fact store, for backtesting without look-ahead bias."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    months_between,
    sequence,
    trunc,
)

from ledgermill.functions.labels import is_top_line
from ledgermill.functions.periods import utc_date
from ledgermill.operators.facts import WRITE_ORDER, get_fact_versions
from ledgermill.operators.relational import get_last_row_per_key
from ledgermill.sources.tables import load
from ledgermill.vocabulary import INCOME


def get_point_in_time_revenue(
    raw: DataFrame, first_month: dt.date, n_months: int
) -> DataFrame:
    """Return each stock's latest annual revenue among the rows written before the start of each month.

    Only a fact's last write in a month can be in effect at the start of a later month. Those few
    versions are exploded over the months in which they are valid, so the store is scanned once
    rather than once per month.
    """
    start_date = trunc(lit(first_month), "month")
    report_key = ["stock_code", "period_end"]
    next_month_index = (
        months_between(trunc(utc_date("written_at"), "month"), start_date).cast("int")
        + 1
    )
    versions = (
        get_fact_versions(raw, [INCOME])
        .filter(is_top_line("revenue"))
        .withColumn("known_from", greatest(next_month_index, lit(0)))
        .filter(col("known_from") < n_months)
    )
    replaced_in = lead("known_from", 1, n_months).over(
        Window.partitionBy(*report_key).orderBy("known_from")
    )
    monthly_snapshots = (
        get_last_row_per_key(versions, [*report_key, "known_from"], WRITE_ORDER)
        .withColumn("replaced_in", replaced_in)
        .filter((col("is_annual") == 1) & col("value").isNotNull())
        .withColumn("month", explode(sequence("known_from", col("replaced_in") - 1)))
        .withColumn("as_of", add_months(start_date, "month"))
        .filter(col("period_end") < col("as_of"))
    )
    return get_last_row_per_key(
        monthly_snapshots, ["stock_code", "as_of"], ["period_end"]
    ).select(
        "as_of",
        *report_key,
        "currency",
        col("value").alias("revenue"),
        "written_at",
        datediff("as_of", "period_end").alias("age_days"),
    )


def point_in_time_revenue(
    spark: SparkSession,
    data_dir: str,
    first_month: dt.date = dt.date(2025, 2, 1),
    n_months: int = 12,
) -> DataFrame:
    """Return each stock's latest annual revenue in the store as of the start of each month."""
    return get_point_in_time_revenue(
        load(spark, data_dir, "raw_facts"), first_month, n_months
    )
