"""Tests for the ML models: holdout accuracy, absence of data leakage, and determinism."""

import datetime as dt
import math
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgermill.analytics.fundamentals import (
    PROFILE_RATIOS,
    build_business_profiles,
    load_fundamentals,
)
from ledgermill.models import (
    anomalies,
    chart,
    fetching,
    imputation,
    outlook,
    peer_groups,
)
from ledgermill.models.fitting import LinearModel
from ledgermill.sources.current import load_current
from tests.support import (
    simulate_cluster,
    assert_same_rows,
    run_sql_definition,
    make_fact,
    make_fact_file_rows,
    utc_timestamp,
    read_report,
    read_table,
    records,
)


def area_under_roc(labels, scores):
    labels = np.array(labels, bool)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels][None]).mean() + 1) / 2


def test_revenue_forecast_beats_naive_baseline(spark, large_dir, out_dir):
    rows = outlook.forecast_revenue(spark, large_dir, out_dir).collect()
    model_error, baseline_error = (
        median(abs(math.log(r[name] / r.revenue)) for r in rows)
        for name in ("forecast", "prior_revenue")
    )
    assert len(rows) > 100 and model_error < 0.7 * baseline_error
    assert read_report(out_dir)["model_error"] == pytest.approx(model_error, rel=0.02)

    features_df = outlook.add_features(load_fundamentals(spark, large_dir))
    rescored = features_df.select(
        "stock_code", outlook.predict_next_revenue(LinearModel.load(spark, out_dir))
    ).collect()
    assert {(row.stock_code, row.forecast) for row in rows} <= set(map(tuple, rescored))


def test_predictions_fall_back_to_baseline_without_history(spark, make_data):
    annual_values = [
        (23, "5", "港元"),
        (24, "7", "港元"),
        (25, "9", "美元"),
        (26, "9", "港元"),
    ]
    facts = [
        make_fact("1", f"{year}-12-31", metric, value, currency=currency)
        for year, value, currency in annual_values
        for metric in ("营业额", "净利润")
    ]
    input_dir = make_data(raw_facts=make_fact_file_rows("lrb_1", facts))
    period_end = dt.date(2024, 12, 31)
    assert outlook.forecast_revenue(spark, input_dir).collect() == [
        ("00001", period_end, 5, 7, 5)
    ]
    assert outlook.predict_loss_year(spark, input_dir).collect() == [
        ("00001", period_end, 0, 0.5)
    ]


def test_loss_prediction_meets_auc_threshold(spark, large_dir, out_dir):
    _, _, labels, scores = zip(
        *outlook.predict_loss_year(spark, large_dir, out_dir).collect()
    )
    assert area_under_roc(labels, scores) > 0.85
    assert read_report(out_dir)["area_under_roc"] == pytest.approx(
        area_under_roc(labels, scores), abs=0.002
    )


@pytest.mark.parametrize("job", [outlook.forecast_revenue, outlook.predict_loss_year])
def test_predictions_have_no_leakage_from_target_year(
    spark, awkward_dir, make_data, job
):
    def perturb_target_year(row):
        should_perturb = (row["period_raw"] or "").startswith("24-") and (
            row["raw_value"] or ""
        ).endswith(".25万")
        return row | {"raw_value": "3亿"} if should_perturb else row

    perturbed_dir = make_data(
        raw_facts=list(map(perturb_target_year, read_table(awkward_dir, "raw_facts")))
    )
    before, after = (
        {(*row[:2], row[-1]) for row in job(spark, input_dir).collect()}
        for input_dir in (awkward_dir, perturbed_dir)
    )
    assert before and before == after


def test_peer_group_clusters_are_compact_and_converged(spark, large_dir, out_dir):
    assignments_df = peer_groups.cluster_peer_groups(spark, large_dir, out_dir)
    profiles = assignments_df.join(
        build_business_profiles(load_fundamentals(spark, large_dir)),
        "stock_code",
        "full",
    ).toPandas()
    points = profiles[list(PROFILE_RATIOS)].to_numpy()
    centroids = profiles.groupby("cluster_id")[list(PROFILE_RATIOS)].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy()[None], axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(
        distances[np.arange(len(profiles)), profiles.cluster_id], profiles.distance
    )
    assert (distances.argmin(axis=1) == profiles.cluster_id).mean() > 0.99
    assert (profiles.distance**2).sum() < 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert spark.read.parquet(f"{out_dir}/groups").agg(F.sum("n_stocks")).first()[
        0
    ] == len(profiles)


def test_imputation_has_no_leakage_from_masked_values(spark, awkward_dir):
    balance_sheets_df = load_current(spark, awkward_dir, ["zcfzb"])
    is_masked = col("row_no") % 10 == 0
    perturbed_df = balance_sheets_df.withColumn(
        "value", when(is_masked, 1.0).otherwise(col("value"))
    )
    assert_same_rows(
        *(
            imputation.impute_missing_values(df, is_masked).drop("value")
            for df in (balance_sheets_df, perturbed_df)
        )
    )


def test_proxy_and_stock_effects_match_reference_backfitting(spark, awkward_dir):
    attempts = (
        run_sql_definition("unique_attempts", awkward_dir)
        .to_pandas()
        .dropna(subset=["proxy", "stock_code"])
    )
    centered_failures = ~attempts.is_ok - (~attempts.is_ok).mean()
    other_effects = 0
    expected = {}
    for factor, key in [("proxy", attempts.proxy), ("stock", attempts.stock_code)] * 10:
        counts = key.value_counts()
        effects = (centered_failures - other_effects).groupby(key).sum() / (counts + 5)
        other_effects, expected[factor] = key.map(effects), [
            (factor, level, int(counts[level]), e) for level, e in effects.items()
        ]
    assert_same_rows(
        fetching.proxy_and_stock_effects(spark, awkward_dir),
        expected["proxy"] + expected["stock"],
    )


@pytest.mark.parametrize("data", ["sample_dir", "large_dir"])
def test_fetch_success_prediction_meets_auc_threshold(spark, request, data):
    _, _, labels, scores = zip(
        *fetching.predict_fetch_success(spark, request.getfixturevalue(data)).collect()
    )
    assert area_under_roc(labels, scores) > 0.7


def test_fetch_predictions_have_no_label_leakage(spark, awkward_dir, make_data):
    attempts = read_table(awkward_dir, "fetch_attempts")
    cutoff = utc_timestamp("2025-10-01")
    masked_attempts = [
        row | {"status": None, "latency": None} if row["started_at"] >= cutoff else row
        for row in attempts
    ]
    masked_dir = make_data(
        fetch_attempts=masked_attempts,
        proxy_probes=read_table(awkward_dir, "proxy_probes"),
    )
    before_df, after_df = (
        fetching.predict_fetch_success(spark, input_dir).drop("succeeded")
        for input_dir in (awkward_dir, masked_dir)
    )
    assert_same_rows(before_df, after_df)
    n_holdout = len(
        {row["attempt_id"] for row in attempts if row["started_at"] >= cutoff}
    )
    assert (
        before_df.where(col("success_probability").between(0, 1)).count() == n_holdout
    )


def test_magnitude_outliers_get_high_anomaly_scores(spark, sample_dir):
    outliers = records(run_sql_definition("magnitude_outliers", sample_dir))
    outlier_keys = {(row["stock_code"], row["period_end"]) for row in outliers}
    ranked = (
        anomalies.score_unusual_reports(spark, sample_dir)
        .orderBy("unusual_rank")
        .collect()
    )
    scores = [row.score for row in ranked]
    assert [row.unusual_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert scores == sorted(scores, reverse=True)
    assert (
        area_under_roc(
            [(row.stock_code, row.period_end) in outlier_keys for row in ranked], scores
        )
        > 0.9
    )


def test_unit_error_in_rare_line_item_ranks_first(spark, make_data):
    common_facts = [
        make_fact(str(n // 3), f"{22 + n % 3}-12-31", "营业额", str(100 + n))
        for n in range(90)
    ]
    rare_facts = [
        make_fact("99", f"{year}-12-31", "孤项", value)
        for year, value in zip(range(21, 25), ["5万", "5万", "5万", "5亿"])
    ]
    ranked_df = anomalies.score_unusual_reports(
        spark,
        make_data(raw_facts=make_fact_file_rows("lrb_1", common_facts + rare_facts)),
    )
    assert ranked_df.where("unusual_rank = 1").first()[1:3] == (
        "00099",
        dt.date(2024, 12, 31),
    )


@pytest.mark.parametrize("spacing", [0.2, 1e-4])
def test_peer_group_clustering_is_robust_to_outliers(spark, spacing):
    rng = np.random.default_rng(0)
    points = 0.3 + spacing * (
        np.arange(2000)[:, None] % 5 + rng.normal(0, 0.02, (2000, 4))
    )
    profiles_df = spark.createDataFrame(
        [*points.tolist(), [-1.0] * 4, [2.0] * 4], list(PROFILE_RATIOS)
    )
    sizes = sorted(
        row["count"]
        for row in peer_groups.peer_groups(profiles_df, 5)
        .groupBy("cluster_id")
        .count()
        .collect()
    )
    assert len(sizes) == 5
    assert spacing < 0.2 or sizes == [400, 400, 400, 401, 401]


def test_synonyms_and_script_variants_map_to_standard_line_items(spark, make_data):
    standard_names = ["营业额", "应收账款", "研发费用", "融资成本", "税项", "净利润"]
    synonyms = {"收益": "营业额", "應收賬款": "应收账款", "Finance costs": "融资成本"}
    facts = []
    for code in range(60):
        aliases = {
            standard: synonym
            for n, (synonym, standard) in enumerate(synonyms.items())
            if code % 20 == n
        }
        metrics = [
            aliases.get(metric, metric)
            for metric in standard_names
            if metric != "研发费用" or code % 2
        ]
        metrics[2:2] = ["租赁款项"] * (code % 7 == 0)
        facts += [make_fact(str(code), "24-12-31", metric, "1") for metric in metrics]
    facts += [
        make_fact("99", "24-12-31", "孤项", None),
        make_fact("99", "24-12-31", (None, None), "1"),
    ]
    mapping_df = chart.standardize_line_items(
        spark, make_data(raw_facts=make_fact_file_rows("lrb_1", facts))
    )
    assert_same_rows(
        mapping_df.select("metric_name", "role", "standard_name", "account_no"),
        [(metric, "standard", metric, n) for n, metric in enumerate(standard_names, 1)]
        + [
            (synonym, "synonym", metric, standard_names.index(metric) + 1)
            for synonym, metric in synonyms.items()
        ]
        + [(metric, "own", None, None) for metric in ("租赁款项", "孤项")],
    )


@pytest.mark.parametrize(
    "job",
    [
        outlook.forecast_revenue,
        outlook.predict_loss_year,
        peer_groups.cluster_peer_groups,
        imputation.impute_missing_amounts,
        fetching.predict_fetch_success,
    ],
)
def test_models_do_not_depend_on_row_order_or_partitions(
    spark, sample_dir, tmp_path, job
):
    for name in ("raw_facts", "fetch_attempts", "proxy_probes"):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        shuffled = table.take(np.random.default_rng(0).permutation(table.num_rows))
        pq.write_table(shuffled, tmp_path / f"{name}.parquet", row_group_size=10_000)
    expected = set(job(spark, sample_dir).collect())
    with simulate_cluster(spark):
        assert set(job(spark, str(tmp_path)).collect()) == expected
