"""Models that predict revenue and the probability of a loss in a company's next annual report.

Features use only the report itself and earlier years, so the same columns can be used for
training, backtesting, and scoring the latest reports with a saved model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, when

from ledgermill.analytics.fundamentals import (
    comparable_years_window,
    load_fundamentals,
    lag_by_years,
)
from ledgermill.functions.amounts import clip, safe_ratio
from ledgermill.models.fitting import (
    LinearModel,
    evaluate_classifier,
    plausibility_weight,
    fit_linear,
    summarize_errors,
)
from ledgermill.sources.workspace import materialize, resolve_output_folder, report

BACKTEST_START_DATE = dt.date(2024, 1, 1)

GROWTH_FEATURES = ("mean_growth", "inexperience", "last_growth", "asset_growth")
LOSS_FEATURES = ("margin", "mean_margin", "had_loss")

# Annual log growth beyond this is far more likely to be an order-of-magnitude error than real growth.
_MAX_PLAUSIBLE_GROWTH = 1.5
_MAX_PLAUSIBLE_MARGIN = 0.5


def add_features(reports: DataFrame) -> DataFrame:
    """Add the features of both models to the fundamentals, filling missing feature values with zero."""
    history_window = comparable_years_window()
    growth = col("last_growth")
    annual_features = {
        "last_growth": _growth_if_plausible("revenue", lag_by_years("revenue")),
        "asset_growth": _growth_if_plausible(
            "total_assets", lag_by_years("total_assets")
        ),
        "margin": clip(
            safe_ratio("net_profit", "revenue"),
            -_MAX_PLAUSIBLE_MARGIN,
            _MAX_PLAUSIBLE_MARGIN,
        ),
        "had_loss": (col("net_profit") < 0).cast("double"),
    }
    # Smooth the mean with one pseudo-observation, whose growth the model learns as a prior.
    prior_weight = 1 / (count(growth).over(history_window) + 1)
    history_features = {
        "mean_growth": F.sum(growth).over(history_window) * prior_weight,
        "inexperience": prior_weight,
        "mean_margin": avg("margin").over(history_window),
    }
    return (
        reports.withColumns(annual_features)
        .withColumns(history_features)
        .fillna(0.0, [*GROWTH_FEATURES, *LOSS_FEATURES])
    )


def predict_next_revenue(model: LinearModel) -> Column:
    """Predict next year's revenue for a row of `add_features`, using a model from `forecast_revenue`."""
    return col("revenue") * exp(
        clip(model.predict(), -_MAX_PLAUSIBLE_GROWTH, _MAX_PLAUSIBLE_GROWTH)
    )


def forecast_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: dt.date = BACKTEST_START_DATE,
) -> DataFrame:
    """Train a one-year-ahead revenue model and backtest it on reports from ``test_from`` onward."""
    output_path = resolve_output_folder(spark, "revenue-model", out_dir)
    examples = _build_training_examples(spark, data_dir, "revenue", col("outcome") > 0)
    train_df = examples.filter(col("period_end") < test_from).withColumn(
        "growth", log("outcome") - log("revenue")
    )
    model = fit_linear(
        train_df,
        GROWTH_FEATURES,
        "growth",
        weight=plausibility_weight("growth", _MAX_PLAUSIBLE_GROWTH),
    )
    model.save(spark, output_path)

    backtest = examples.filter(col("period_end") >= test_from).select(
        "stock_code",
        "period_end",
        col("revenue").alias("prior_revenue"),
        col("outcome").alias("revenue"),
        predict_next_revenue(model).alias("forecast"),
    )
    errors = {
        "model_error": safe_ratio("forecast", "revenue"),
        "carry_forward_error": safe_ratio("prior_revenue", "revenue"),
    }
    report(
        spark,
        output_path,
        **summarize_errors(
            backtest, **{name: log(error) for name, error in errors.items()}
        ),
    )
    return backtest


def predict_loss_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: dt.date = BACKTEST_START_DATE,
) -> DataFrame:
    """Train a classifier for a loss in the next annual report and score reports from ``test_from`` onward."""
    output_path = resolve_output_folder(spark, "loss-model", out_dir)
    has_both_profits = col("net_profit").isNotNull() & col("outcome").isNotNull()
    examples = _build_training_examples(spark, data_dir, "net_profit", has_both_profits)
    examples = examples.withColumn("is_loss", (col("outcome") < 0).cast("int"))
    model = fit_linear(
        examples.filter(col("period_end") < test_from),
        LOSS_FEATURES,
        "is_loss",
        logistic=True,
    )
    model.save(spark, output_path)

    test_df = examples.filter(col("period_end") >= test_from)
    scored = test_df.select(
        "stock_code", "period_end", "is_loss", model.predict().alias("loss_probability")
    )
    report(
        spark, output_path, **evaluate_classifier(scored, "is_loss", "loss_probability")
    )
    return scored


def _build_training_examples(
    spark: SparkSession, data_dir: str, figure: str, usable: Column
) -> DataFrame:
    """Label reports that have positive revenue with next year's ``period_end`` and ``figure`` (as ``outcome``)."""
    next_year_columns = {
        "outcome": lag_by_years(figure, -1),
        "period_end": lag_by_years("period_end", -1),
    }
    labeled = add_features(load_fundamentals(spark, data_dir)).withColumns(
        next_year_columns
    )
    return materialize(labeled.filter((col("revenue") > 0) & usable))


def _growth_if_plausible(after: Column | str, before: Column | str) -> Column:
    growth = log(safe_ratio(after, before))
    return when(F.abs(growth) < _MAX_PLAUSIBLE_GROWTH, growth)
