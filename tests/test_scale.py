"""Tests for the query plan properties that let the jobs scale to large, skewed datasets."""

import random
import re
import statistics
import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from ledgermill.analytics.fundamentals import financial_ratios
from ledgermill.analytics.market import peer_rankings
from ledgermill.models.anomalies import score_unusual_reports
from ledgermill.operators import ordered
from ledgermill.operators.relational import join_dimension
from ledgermill.plans import ingest
from ledgermill.sources import files, workspace
from ledgermill.stages.mart import mart_rows
from ledgermill.stages.outputs import condensed_log
from tests.support import simulate_cluster, assert_same_rows, settings


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def many_splits(spark):
    """Shrink input partitions so that the sample tables have more splits than cores, as large tables do."""
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        yield


@pytest.fixture(scope="module")
def lopsided(spark):
    rng = random.Random(0)
    values = [
        None,
        0.0,
        -0.0,
        1.0,
        1.001,
        -1e300,
        5e-324,
        *(rng.gauss(0, 100) for _ in range(40)),
    ]
    rows = [
        (rng.choice(["hot", "hot", None, f"k{n % 9}"]), n * n - 900, rng.choice(values))
        for n in range(600)
    ]
    return spark.createDataFrame(rows, "key string, position bigint, value double")


@pytest.mark.parametrize("cut", ["position", "ranges"])
@pytest.mark.parametrize(("combine", "include_own"), [(F.sum, True), (F.max, False)])
def test_split_windows_match_native_windows(spark, lopsided, cut, combine, include_own):
    value = col("value").try_cast("long")
    native_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, include_own - 1)
    )
    with simulate_cluster(spark):
        df, window = lopsided, ordered.window_by_position(
            ["key"], "position", block_bits=12
        )
        if cut == "ranges":
            df, window = ordered.window_by_ranges(lopsided, ["key"], ["position"])
        assert df.filter("key = 'hot'").select(window.block).distinct().count() > 1
        actual_df = window.running(
            df, {"result": (combine, value)}, include_own
        ).select(*lopsided.columns, "result")
        assert_same_rows(
            actual_df, lopsided.withColumn("result", combine(value).over(native_window))
        )


def test_medians_are_exact(lopsided):
    groups = lopsided.groupBy("key").agg(collect_list("value")).collect()
    medians_df = (
        ordered.compute_value_ranks(lopsided, ["key"], "value")
        .groupBy("key")
        .agg(ordered.exact_median("value"))
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups
    }


def test_join_dimension_triggers_skew_optimization_unlike_plain_join(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", col("id") % 3 * (col("id") % 500)
    )
    dimension_df = df.groupBy("key").agg(F.max("id").alias("last"))
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with simulate_cluster(spark), settings(spark, skew_conf):
        dimension_join_df = join_dimension(df, dimension_df, ["key"])
        plain_join_df = df.join(dimension_df, "key", "left")
        assert_same_rows(dimension_join_df, plain_join_df)
        assert "skew=true" in get_executed_plan(dimension_join_df)
        assert "skew=true" not in get_executed_plan(plain_join_df)


@pytest.mark.parametrize(
    "job", [ingest.extract_statement_tables, ingest.classify_pages]
)
def test_pages_are_parsed_once_and_never_shuffled(spark, sample_dir, many_splits, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan


def test_unpivot_avoids_shuffles_and_python_udfs(spark, sample_dir, many_splits):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_executed_plan(ingest.statement_to_long(spark, sample_dir)),
    )


@pytest.mark.parametrize("job", [mart_rows, financial_ratios])
def test_fact_jobs_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, sample_dir, job
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Arrow",
        get_executed_plan(job(spark, sample_dir)),
    )


def test_ratios_push_down_metric_filter_and_limit_groups_before_shuffle(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        plan = get_executed_plan(financial_ratios(spark, sample_dir))
    assert re.search(r"PushedFilters: .*In\(metric_name, \[[^]]*营业额", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("job", [condensed_log, peer_rankings, score_unusual_reports])
def test_row_numbering_is_stable_after_shuffle_file_loss(spark, awkward_dir, job):
    result_df = job(spark, awkward_dir)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    before = set(result_df.collect())
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(result_df.collect()) == before


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_tables_use_checkpoint_dir_and_are_dropped_on_context_exit(spark):
    retained_files = workspace.materialize(spark.range(3)).inputFiles()
    with workspace.dropping_intermediates():
        dropped_files = workspace.materialize(spark.range(3)).inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in retained_files + dropped_files
    )
    assert [
        path for path in retained_files + dropped_files if files.exists(spark, path)
    ] == retained_files


def test_local_checkpoint_dir_is_removed_at_exit(monkeypatch):
    checkpoint_dirs, exit_handlers = [None], []
    monkeypatch.setattr(
        workspace, "atexit", SimpleNamespace(register=exit_handlers.append)
    )
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    folder = Path(workspace.get_checkpoint_folder(session))
    assert folder.is_dir() and workspace.get_checkpoint_folder(session) == str(folder)
    (cleanup,) = exit_handlers
    cleanup()
    assert not folder.exists()


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    context = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def run_step(name):
        barrier.wait()
        return name, context.getLocalProperty("purpose")

    context.setLocalProperty("purpose", "mart")
    results = workspace.run_concurrently(
        spark, lambda: run_step("one"), lambda: run_step("other")
    )
    context.setLocalProperty("purpose", None)
    assert results == [("one", "mart"), ("other", "mart")]


def test_failed_step_waits_for_concurrent_steps_before_cleanup(spark):
    created_files = []
    with pytest.raises(ZeroDivisionError), workspace.dropping_intermediates():
        workspace.run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: created_files.extend(
                workspace.materialize(spark.range(3)).inputFiles()
            ),
        )
    assert created_files and not any(
        files.exists(spark, path) for path in created_files
    )
