"""Tests that a store with a single large row group is repartitioned before any sort or aggregation."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from ledgermill.cli import JOBS
from ledgermill.operators import facts
from ledgermill.quality import validation
from ledgermill.sources.tables import load
from tests.support import (
    simulate_cluster,
    assert_same_rows,
    make_fact,
    make_fact_file_rows,
    records,
    settings,
    write_tables,
)
from tests.test_scale import get_executed_plan

MAX_ROWS = 200
GROUPING_JOBS = [
    "magnitude_outliers",
    "first_copies",
    "year_over_year_growth",
    "review_sample",
]


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory):
    """Write synthetic facts with duplicates and restatements, skewed toward stock 7 and with outliers in 2020."""
    rows = []
    for file_number in (1, 2):
        file_facts = [
            make_fact(
                code,
                f"{year}-12-31",
                f"项目{line}",
                f"{year + line + file_number}{'亿' if year == 20 else '万'}",
            )
            for code, n_lines in (("7", 12), ("00007", 10), ("8", 2), (None, 1))
            for line in range(n_lines)
            for year in range(18, 24)
        ]
        rows += make_fact_file_rows(f"lrb_data_{file_number}.csv", file_facts * 2)
    return write_tables(tmp_path_factory.mktemp("long"), raw_facts=rows)


@pytest.fixture(autouse=True)
def low_bounds(spark, monkeypatch):
    monkeypatch.setattr(facts, "CROWDED_ROWS", 100)
    monkeypatch.setattr(facts, "ROWS_PER_RUN", 8)
    with simulate_cluster(spark):
        yield


def find_first_blocking_operators(plan):
    """Return the first exchange, sort or aggregate above each scan of the fact store."""
    operators = re.findall(
        r"- (Exchange|Sort|\w+Aggregate|FileScan(?= parquet \[[^]]*period_raw))", plan
    )
    return [
        parent for parent, child in zip(operators, operators[1:]) if child == "FileScan"
    ]


@pytest.mark.parametrize("name", GROUPING_JOBS)
def test_large_split_is_repartitioned_first_without_changing_results(
    spark, store_dir, monkeypatch, name
):
    expected = records(JOBS[name](spark, store_dir))
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    monkeypatch.setattr(facts, "MOST_SPLIT_ROWS", MAX_ROWS)
    result_df = JOBS[name](spark, store_dir)
    assert {
        operator
        for plan in (*plans, get_executed_plan(result_df))
        for operator in find_first_blocking_operators(plan)
    } == {"Exchange"}
    assert expected
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("most_crowded", [0, 5])
def test_row_group_of_skewed_stock_is_split_across_tasks(
    spark, store_dir, monkeypatch, most_crowded
):
    monkeypatch.setattr(facts, "MOST_SPLIT_ROWS", MAX_ROWS)
    monkeypatch.setattr(facts, "MOST_CROWDED", most_crowded)
    raw_df = load(spark, store_dir, "raw_facts")
    normalized_df = facts.with_normalized_code(raw_df)
    partitioned_df = facts.apply_by_stock(
        normalized_df, raw_df, lambda df: df.withColumn("task", spark_partition_id())
    )
    assert (
        max(n_rows for _, n_rows in partitioned_df.groupBy("task").count().collect())
        <= MAX_ROWS
    )
    assert_same_rows(partitioned_df.drop("task"), normalized_df)


def test_small_splits_are_not_repartitioned(spark, store_dir):
    raw_df = load(spark, store_dir, "raw_facts")
    assert "Exchange" not in get_executed_plan(
        facts.repartition_large_splits(raw_df, raw_df)
    )


@pytest.mark.parametrize(("per_stratum", "most_sorted"), [(1, 20), (5, 60), (60, 250)])
def test_stratified_sample_sorts_only_candidate_rows(
    spark, store_dir, monkeypatch, per_stratum, most_sorted
):
    raw_df = load(spark, store_dir, "raw_facts")
    sort_input_counts = []
    original_top_rows = validation.top_rows

    def top_rows_spy(df, *args):
        sort_input_counts.append(df.count())
        return original_top_rows(df, *args)

    monkeypatch.setattr(validation, "top_rows", top_rows_spy)
    full_sort_sample_df = validation.stratified_sample(raw_df, per_stratum)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert_same_rows(
            validation.stratified_sample(raw_df, per_stratum), full_sort_sample_df
        )
    assert sort_input_counts[0] == facts.compact_facts(raw_df).count()
    assert sort_input_counts[1] <= most_sorted
