"""Fit linear models with MLlib, apply them as column expressions, and evaluate them."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    percentile_approx,
)

from ledgermill.sources import files

# Task results are summed in nondeterministic order. Rounding the coefficients removes that noise, so refits are reproducible.
_COEFFICIENT_DIGITS = 5
_PROBABILITY_STEPS = 10_000


@dataclass(frozen=True)
class LinearModel:
    """A weighted sum of feature columns, converted to a probability if the model is logistic."""

    intercept: float
    weights: dict[str, float]
    logistic: bool = False

    def predict(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        linear_predictor = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-linear_predictor)) if self.logistic else linear_predictor

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to ``model.json`` in ``model_dir``."""
        files.write_text_file(
            spark, f"{model_dir}/model.json", json.dumps(asdict(self)) + "\n"
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearModel:
        """Load a model written by `save`."""
        return cls(**json.loads(spark.read.text(f"{model_dir}/model.json").first()[0]))


def fit_linear(
    training_data: DataFrame,
    features: Sequence[str],
    label: str,
    logistic: bool = False,
    ridge: float = 0.05,
    weight: Column | float = 1.0,
) -> LinearModel:
    """Fit a weighted ridge or logistic regression. The model is intercept-only if the label or all features are constant."""
    variance_checks = (
        coalesce(F.min(name) < F.max(name), lit(False)) for name in (label, *features)
    )
    n_rows, label_sum, label_varies, *feature_varies = training_data.agg(
        count("*"), F.sum(label), *variance_checks
    ).first()
    selected_features = [
        name for name, varies in zip(features, feature_varies) if varies
    ]
    if not (selected_features and label_varies):
        label_sum = label_sum or 0
        intercept = (
            math.log((label_sum + 1) / (n_rows - label_sum + 1))
            if logistic
            else label_sum / max(n_rows, 1)
        )
        return LinearModel(round(intercept, _COEFFICIENT_DIGITS), {}, logistic)

    feature_vector = array_to_vector(
        array(*(col(name).cast("double") for name in selected_features))
    )
    family = "binomial" if logistic else "gaussian"
    estimator = GeneralizedLinearRegression(
        family=family, labelCol=label, weightCol="w", regParam=ridge / n_rows, tol=1e-3
    )
    model = estimator.fit(
        training_data.select(
            feature_vector.alias("features"), label, lit(weight).alias("w")
        )
    )
    weights = (
        round(float(coefficient), _COEFFICIENT_DIGITS)
        for coefficient in model.coefficients
    )
    return LinearModel(
        round(model.intercept, _COEFFICIENT_DIGITS),
        dict(zip(selected_features, weights)),
        logistic,
    )


def evaluate_classifier(predictions: DataFrame, label: str, probability: str) -> dict:
    """Return class counts and ROC AUC, computed from a fixed-size histogram of the probabilities."""
    probability_bin = floor(col(probability) * _PROBABILITY_STEPS)
    histogram = (
        predictions.groupBy(probability_bin)
        .agg(F.sum(label), F.sum(1 - col(label)))
        .collect()
    )
    positives = negatives = concordant_pairs = 0
    for _, n_positive, n_negative in sorted(histogram):
        concordant_pairs += n_positive * (negatives + n_negative / 2)
        positives = positives + n_positive
        negatives = negatives + n_negative
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}


def summarize_errors(rows: DataFrame, **errors: Column) -> dict:
    """Return the row count and the approximate median absolute value of each error, for a run report."""
    medians = (
        percentile_approx(F.abs(error), 0.5).alias(name)
        for name, error in errors.items()
    )
    return rows.agg(count("*").alias("n_tested"), *medians).first().asDict()


def plausibility_weight(change: Column | str, max_plausible_change: float) -> Column:
    """Return a weight that is near 1 for plausible changes and decays towards 0 for outliers, without reaching it."""
    return 1 / (1 + F.pow(F.abs(change) / max_plausible_change, 4))
