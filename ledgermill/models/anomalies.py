"""Anomaly detection that ranks reports by the composition and year-over-year change of their values.

Each value yields up to two signals: its share of revenue or assets, and its year-over-year change. A
market-wide baseline (median and spread) is fitted per line item and signal, and a report's score is
the root mean square of its signals' robust z-scores.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    hypot,
    lag,
    lit,
    log,
    month,
    percentile_approx,
    signum,
    sqrt,
    struct,
    when,
)

from ledgermill.analytics.statements import with_base
from ledgermill.functions.amounts import clip, safe_ratio
from ledgermill.operators.facts import FACT_KEY, METRIC_KEY, SERIES_KEY
from ledgermill.operators.ordered import window_by_ranges
from ledgermill.operators.relational import join_dimension
from ledgermill.sources.current import load_current
from ledgermill.sources.workspace import (
    broadcast_if_small,
    materialize,
    resolve_output_folder,
    write_table,
)

# Line items with fewer observations fall back to the pooled baseline of their statement type.
MIN_OBSERVATIONS = 20

# Shares are compared on a scale that is linear below this threshold and logarithmic above it.
_SMALL_SHARE = 0.01
# Width of the central 90% of a normal distribution, in standard deviations.
_CENTRAL_90_Z_WIDTH = 3.29
_MIN_SPREAD = 0.05
# Deviations contribute linearly up to about this threshold and logarithmically beyond it.
_LARGE_DEVIATION = 10.0

_BASELINE_KEY = ["statement", *METRIC_KEY, "signal"]


def compute_signals(facts_with_base: DataFrame) -> DataFrame:
    """Return one row per `with_base` fact and ``signal`` (mix or movement), with a nullable ``reading``.

    Movement is the smaller of the changes from the two preceding years, so that a return to normal after
    an outlier year is not flagged too. A line item's first year is compared with the two following years.
    """
    partition_columns = (*SERIES_KEY, "currency", "month")
    yearly_window = Window.partitionBy(*partition_columns).orderBy("period_end")

    def min_abs_change(direction: int) -> Column:
        one_year_change, two_year_change = (
            col("log_size") - lag("log_size", n * direction).over(yearly_window)
            for n in (1, 2)
        )
        return when(
            F.abs(two_year_change) < F.abs(one_year_change), two_year_change
        ).otherwise(one_year_change)

    # The quantile sketches in `fit_baselines` depend on row order, so always repartition by series.
    # Sorting first reduces the size of that shuffle.
    with_movement = (
        facts_with_base.filter(col("value").isNotNull())
        .sortWithinPartitions(*SERIES_KEY, "period_end")
        .withColumn("month", month("period_end"))
        .repartition(*partition_columns)
        .withColumn("log_size", log(F.abs("value")))
        .withColumn("movement", coalesce(min_abs_change(1), min_abs_change(-1)))
    )
    with_mix = with_movement.withColumn(
        "mix", _safe_asinh(safe_ratio("value", "base_value") / _SMALL_SHARE)
    )
    return with_mix.unpivot(list(FACT_KEY), ["mix", "movement"], "signal", "reading")


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Compute an outlier-robust median and spread per line item and signal from `compute_signals` output."""
    quantiles = percentile_approx("reading", [0.05, 0.5, 0.95], 1000)
    spread = greatest(
        (quantiles[2] - quantiles[0]) / _CENTRAL_90_Z_WIDTH, lit(_MIN_SPREAD)
    )
    baseline = struct(quantiles[1].alias("usual"), spread.alias("spread"))
    line_baselines = signals.groupBy(*_BASELINE_KEY).agg(
        count("reading").alias("n_observations"), baseline.alias("own")
    )
    pooled_baselines = signals.groupBy("statement", "signal").agg(
        baseline.alias("pooled")
    )
    selected_baseline = when(
        col("n_observations") >= MIN_OBSERVATIONS, col("own")
    ).otherwise(col("pooled"))
    # Safe to broadcast: there are only four statement types and two signals.
    joined = line_baselines.join(broadcast(pooled_baselines), ["statement", "signal"])
    return joined.withColumn("norm", selected_baseline).select(
        *_BASELINE_KEY, "n_observations", "norm.*"
    )


def score_reports(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each report's anomaly ``score`` and its most deviant signal, as a starting point for review."""
    z_score = (col("reading") - col("usual")) / col("spread")
    magnitude = _safe_asinh(F.abs(z_score) / _LARGE_DEVIATION) * _LARGE_DEVIATION
    details = struct(
        *(col(name).alias(f"top_{name}") for name in _BASELINE_KEY),
        z_score.alias("top_deviation"),
    )
    return (
        join_dimension(signals, baselines, _BASELINE_KEY)
        .groupBy("stock_code", "period_end")
        .agg(
            count(magnitude).alias("n_signals"),
            coalesce(F.round(sqrt(avg(magnitude * magnitude)), 6), lit(0.0)).alias(
                "score"
            ),
            F.max(
                when(
                    magnitude.isNotNull(),
                    struct(F.abs(z_score), details.alias("details")),
                )
            ).alias("top"),
        )
        .select("stock_code", "period_end", "score", "n_signals", "top.details.*")
    )


def score_unusual_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the baselines, then rank all reports by anomaly score for manual review."""
    signals = materialize(
        compute_signals(load_current(spark, data_dir, then=with_base))
    )
    baselines = write_table(
        fit_baselines(signals),
        f"{resolve_output_folder(spark, 'report-norms', out_dir)}/norms",
    )
    scored = score_reports(signals, broadcast_if_small(baselines))
    ordered, window = window_by_ranges(
        scored, [], [desc("score"), "stock_code", "period_end"]
    )
    return window.number(ordered, "unusual_rank").select(
        "unusual_rank", *scored.columns
    )


def _safe_asinh(value: Column) -> Column:
    """Compute the inverse hyperbolic sine. Spark's built-in returns infinity for large negative and very large inputs."""
    magnitude = clip(F.abs(value), 0, sys.float_info.max / 4)
    return signum(value) * log(magnitude + hypot(magnitude, lit(1)))
