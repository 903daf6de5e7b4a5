"""Failure attribution and fetch success prediction from the crawler logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
)

from ledgermill.functions.amounts import clip, exact_sum
from ledgermill.functions.periods import utc_midnight
from ledgermill.models.fitting import LinearModel, evaluate_classifier, fit_linear
from ledgermill.operators.crawl import deduplicate_attempts, is_successful
from ledgermill.operators.facts import with_normalized_code
from ledgermill.operators.ordered import window_by_position
from ledgermill.operators.relational import join_dimension, all_not_null
from ledgermill.sources.tables import load
from ledgermill.sources.workspace import (
    dropping_intermediates,
    materialize,
    resolve_output_folder,
    report,
    write_table,
)

# Smoothing pseudo-count: each proxy or stock gets this many extra attempts at the overall rate.
PRIOR_ATTEMPTS = 5

SUCCESS_FEATURES = (
    "proxy_edge",
    "stock_edge",
    "proxy_novelty",
    "probe_success",
    "probe_slowness",
    "retries",
)

_ENTITY_COLUMNS = {"proxy": "proxy", "stock": "stock_code"}
_SWEEPS_PER_CHECKPOINT = 3


def estimate_failure_effects(attempts: DataFrame, n_sweeps: int = 10) -> DataFrame:
    """Decompose the failure rate into additive proxy and stock effects by backfitting with shrinkage."""
    valid_attempts = attempts.filter(all_not_null("proxy", "stock_code"))
    pair_counts = materialize(
        with_normalized_code(
            deduplicate_attempts(valid_attempts, "proxy", "stock_code", "status")
        )
        .groupBy("proxy", "stock_code")
        .agg(count("*").alias("n"), count_if(~is_successful()).alias("n_failed"))
    )
    overall_failure_rate = (
        pair_counts.agg(F.sum("n_failed") / F.sum("n")).first()[0] or 0.0
    )

    def fit_effects(key: str, with_other_effect: DataFrame) -> DataFrame:
        residual = F.sum(
            col("n_failed") - col("n") * (overall_failure_rate + col("effect"))
        )
        effect = (residual / (F.sum("n") + PRIOR_ATTEMPTS)).alias("effect")
        return with_other_effect.groupBy(key).agg(
            F.sum("n").alias("n_attempts"), effect
        )

    stock_effects = None
    for remaining_sweeps in reversed(range(n_sweeps)):
        with_stock_effect = (
            pair_counts.withColumn("effect", lit(0.0))
            if stock_effects is None
            else join_dimension(pair_counts, stock_effects, ["stock_code"])
        )
        proxy_effects = fit_effects("proxy", with_stock_effect)
        if remaining_sweeps % _SWEEPS_PER_CHECKPOINT == 0:
            proxy_effects = materialize(proxy_effects)
        stock_effects = fit_effects(
            "stock_code", join_dimension(pair_counts, proxy_effects, ["proxy"])
        )

    def to_output_schema(entity: str, effects: DataFrame) -> DataFrame:
        return effects.select(
            lit(entity).alias("kind"),
            col(_ENTITY_COLUMNS[entity]).alias("item"),
            "n_attempts",
            "effect",
        )

    return to_output_schema("proxy", proxy_effects).unionByName(
        to_output_schema("stock", stock_effects)
    )


def proxy_and_stock_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute failed attempts to proxies and stocks, to distinguish bad proxies from hard-to-fetch stocks."""
    return estimate_failure_effects(load(spark, data_dir, "fetch_attempts"))


@dropping_intermediates()
def learn_fetch_success(attempts: DataFrame, probes: DataFrame, model_dir: str) -> None:
    """Save historical proxy and stock features, and a logistic regression model trained on them.

    To avoid target leakage, each training example's history features use only earlier runs, as at inference time.
    """
    spark = attempts.sparkSession
    history = materialize(_prepare_labelled_attempts(attempts))
    mean_log_latency = try_divide(
        exact_sum(log1p(clip("latency", 0, 60))), count("latency")
    )
    probe_features = probes.groupBy("proxy").agg(
        avg(is_successful().cast("int")).alias("probe_success"),
        mean_log_latency.alias("probe_slowness"),
    )
    examples = join_dimension(
        history, write_table(probe_features, f"{model_dir}/probes"), ["proxy"]
    )
    overall_success_rate = history.agg(
        (count_if(col("succeeded") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    for entity, key in _ENTITY_COLUMNS.items():
        run_counts = history.groupBy(key, "run_id").agg(
            count("*").alias("tries"), F.sum("succeeded").alias("successes")
        )
        total_counts = run_counts.groupBy(key).agg(
            F.sum("tries").alias("tries"), F.sum("successes").alias("successes")
        )
        write_table(
            total_counts.select(key, *_history_features(entity, overall_success_rate)),
            f"{model_dir}/{entity}",
        )
        aggregations = {name: (F.sum, col(name)) for name in ("tries", "successes")}
        previous_totals = window_by_position([key], "run_id").running(
            run_counts, aggregations, include_own=False
        )
        examples = join_dimension(
            examples,
            previous_totals.select(
                key, "run_id", *_history_features(entity, overall_success_rate)
            ),
            [key, "run_id"],
        )
    training_data = materialize(
        _with_features(examples).select(*SUCCESS_FEATURES, "succeeded")
    )
    fit_linear(
        training_data, SUCCESS_FEATURES, "succeeded", logistic=True, ridge=1.0
    ).save(spark, model_dir)


def score_fetches(attempts: DataFrame, model_dir: str) -> DataFrame:
    """Add ``success_probability`` to rows with a proxy, normalized stock code and attempt number."""
    spark = attempts.sparkSession
    enriched = attempts
    for table, key in (*_ENTITY_COLUMNS.items(), ("probes", "proxy")):
        enriched = join_dimension(
            enriched, spark.read.parquet(f"{model_dir}/{table}"), [key]
        )
    probability = (
        LinearModel.load(spark, model_dir).predict().alias("success_probability")
    )
    return _with_features(enriched).select(*attempts.columns, probability)


def predict_fetch_success(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: dt.date = dt.date(2025, 10, 1),
) -> DataFrame:
    """Train the fetch success model on attempts before ``test_from``, and score the later attempts."""
    output_path = resolve_output_folder(spark, "fetch-model", out_dir)
    cutoff = utc_midnight(test_from)
    attempts = load(spark, data_dir, "fetch_attempts")
    is_training = col("started_at") < cutoff
    probes = load(spark, data_dir, "proxy_probes").filter(col("probed_at") < cutoff)
    learn_fetch_success(attempts.filter(is_training), probes, output_path)
    scored = score_fetches(
        _prepare_labelled_attempts(attempts.filter(~is_training)), output_path
    )
    scores = write_table(
        scored.select("attempt_id", "proxy", "succeeded", "success_probability"),
        f"{output_path}/scores",
    )
    report(
        spark,
        output_path,
        **evaluate_classifier(scores, "succeeded", "success_probability"),
    )
    return scores


def _prepare_labelled_attempts(attempts: DataFrame) -> DataFrame:
    labelled = attempts.withColumn("succeeded", is_successful().cast("int"))
    return with_normalized_code(
        deduplicate_attempts(
            labelled, "run_id", "proxy", "stock_code", "attempt_no", "succeeded"
        )
    )


def _history_features(
    entity: str, overall_success_rate: float
) -> tuple[Column, Column]:
    """Return the smoothed log odds ratio of success against the overall rate, and the relative weight of the prior."""
    smoothed_attempts = col("tries") + PRIOR_ATTEMPTS
    smoothed_rate = (
        col("successes") + PRIOR_ATTEMPTS * overall_success_rate
    ) / smoothed_attempts
    log_odds_ratio = log(
        smoothed_rate
        / (1 - smoothed_rate)
        * (1 - overall_success_rate)
        / overall_success_rate
    )
    return log_odds_ratio.alias(f"{entity}_edge"), (
        PRIOR_ATTEMPTS / smoothed_attempts
    ).alias(f"{entity}_novelty")


def _with_features(attempts: DataFrame) -> DataFrame:
    """Add derived features and fill nulls. Probe features are down-weighted as a proxy accumulates history."""
    probe_features = {
        name: col(name) * col("proxy_novelty")
        for name in ("probe_success", "probe_slowness")
    }
    log_attempt_no = log(greatest("attempt_no", lit(1)))
    derived = attempts.fillna(1.0, "proxy_novelty").withColumns(
        probe_features | {"retries": log_attempt_no}
    )
    return derived.fillna(0.0, list(SUCCESS_FEATURES))
