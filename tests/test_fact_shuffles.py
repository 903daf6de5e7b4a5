"""Tests for the number, partitioning and parallelism of shuffles on fact data."""

import io
import re
import statistics
import threading
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ledgermill import session
from ledgermill.cli import JOBS
from ledgermill.operators import facts
from ledgermill.sources import files, stores
from tests.support import assert_same_rows, run_sql_definition, read_table, settings

STORE_SIZED_SHUFFLE_JOBS = [
    "magnitude_outliers",
    "first_copies",
    "year_over_year_growth",
    "review_sample",
]


def get_shuffles(df):
    """Return the input columns and partitioning of each shuffle in the DataFrame's physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)",
        re.sub(r"#\d+L?", "", plan.getvalue()),
    )
    return [(columns.split(", "), partitioning) for columns, partitioning in exchanges]


def get_partitionings_with_column(column, shuffles):
    return [partitioning for columns, partitioning in shuffles if column in columns]


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the shuffles of every Parquet and CSV write, with the auto-broadcast threshold set to one byte."""
    recorded_shuffles, lock = [], threading.Lock()

    def record_shuffles(write):
        def wrapper(writer, *args, **kwargs):
            with lock:
                recorded_shuffles.extend(get_shuffles(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            record_shuffles(getattr(DataFrameWriter, file_format)),
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield recorded_shuffles


@pytest.mark.parametrize(
    ("n_nulls", "most_crowded", "n_gathered"), [(1, 5, 1), (4, 5, 1), (4, 1, 0)]
)
def test_skewed_stock_is_spread_across_partitions(
    spark, monkeypatch, n_nulls, most_crowded, n_gathered
):
    monkeypatch.setattr(facts, "CROWDED_ROWS", 2)
    monkeypatch.setattr(facts, "MOST_CROWDED", most_crowded)
    codes = ["7", " 07", "00007", "8", *[None] * n_nulls]
    raw_df = spark.createDataFrame(
        [(code, 0) for code in codes], "stock_code string, line int"
    )
    counts_df = facts.apply_by_stock(
        facts.with_normalized_code(raw_df),
        raw_df,
        lambda df: df.groupBy(*raw_df.columns).count(),
    )
    uses_full_key = [
        "stock_code, line" in partitioning
        for _, partitioning in get_shuffles(counts_df)
    ]
    assert sorted(uses_full_key) == [False] * n_gathered + [True]
    assert_same_rows(counts_df, [("00007", 0, 3), ("00008", 0, 1), (None, 0, n_nulls)])


def test_upserts_do_not_accumulate_small_files(spark, out_dir, monkeypatch):
    monkeypatch.setattr(stores, "MOST_FILES", 1)
    table = stores.KeyedTable(spark, out_dir, "id bigint", ["id"])
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        for batch_id in range(4):
            table.upsert(batch_id, spark.range(batch_id, batch_id + 1), ["id"])
    assert len(list(Path(out_dir).glob("batch=*3/*/*.parquet"))) <= 2
    assert_same_rows(table.read(), spark.range(4))


def test_run_summary_shuffles_facts_once_for_compaction_and_once_for_mart(
    spark, awkward_dir, shuffles
):
    partitionings = get_partitionings_with_column(
        "raw_value",
        get_shuffles(JOBS["mart_run_summary"](spark, awkward_dir)) + shuffles,
    )
    assert [partitioning.split(")")[0] for partitioning in partitionings] == [
        "hashpartitioning(stock_code, 8"
    ] * 2


def test_quarantine_enables_concurrent_writers_in_new_session(spark, awkward_dir):
    new_session = spark.newSession()
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    assert int(new_session.conf.get(max_writers_key)) == 0
    quarantined_df = JOBS["quarantine_bad_facts"](new_session, awkward_dir)
    assert int(new_session.conf.get(max_writers_key)) > 2
    assert_same_rows(
        quarantined_df, run_sql_definition("quarantine_bad_facts", awkward_dir)
    )


def test_refresh_filters_stocks_without_shuffling_store_or_mart(
    spark, awkward_dir, shuffles
):
    changes_df = JOBS["refresh_report_mart"](spark, awkward_dir)
    partitionings = get_partitionings_with_column("raw_value", shuffles)
    assert partitionings and not any(
        "coalesce(" in partitioning for partitioning in partitionings
    )
    assert_same_rows(changes_df, run_sql_definition("refresh_report_mart", awkward_dir))


def test_publish_shuffles_facts_by_stock_and_sorts_without_value_column(
    spark, awkward_dir, shuffles
):
    JOBS["build_report_mart"](spark, awkward_dir)
    leading_keys = [
        re.match(r"\w+\(\w+", partitioning)[0]
        for partitioning in get_partitionings_with_column("raw_value", shuffles)
    ]
    assert leading_keys == ["hashpartitioning(stock_code"] * 2 + [
        "rangepartitioning(statement"
    ]
    assert not get_partitionings_with_column("value", shuffles)


@pytest.mark.parametrize("name", STORE_SIZED_SHUFFLE_JOBS)
def test_partition_count_scales_with_store_size(
    spark, awkward_dir, shuffles, monkeypatch, name
):
    new_session = spark.newSession()
    n_tasks = spark.sparkContext.defaultParallelism + 12
    new_session.conf.set("spark.sql.files.openCostInBytes", "1")
    store_path = Path(awkward_dir, "raw_facts.parquet")
    monkeypatch.setattr(session, "BYTES_PER_TASK", store_path.stat().st_size // n_tasks)
    result_df = JOBS[name](new_session, awkward_dir)
    partition_counts = [
        int(re.search(r", (\d+)\), ", partitioning)[1])
        for partitioning in get_partitionings_with_column(
            "metric_name", shuffles + get_shuffles(result_df)
        )
    ]
    assert min(partition_counts) >= n_tasks
    assert new_session.read.parquet(str(store_path)).rdd.getNumPartitions() >= n_tasks


def test_scoring_joins_bases_and_norms_without_shuffling_facts(
    spark, awkward_dir, shuffles
):
    JOBS["score_unusual_reports"](spark, awkward_dir)
    assert [
        len(get_partitionings_with_column(column, shuffles))
        for column in ("raw_value", "value", "reading")
    ] == [1, 1, 0]
