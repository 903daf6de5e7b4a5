"""Tests that compare sketches, samples and lenient parsing with exact results."""

import math
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgermill.analytics import store_profile
from ledgermill.operators.facts import FACT_KEY
from ledgermill.sources.tables import load
from tests.support import (
    write_part_file,
    assert_same_rows,
    run_sql_definition,
    make_fact,
    make_fact_file_rows,
    records,
    unreadable,
)


def test_approx_cardinalities_are_within_five_percent(spark, data_dir):
    keys_by_month = defaultdict(list)
    for row in records(
        run_sql_definition("keyed_facts", data_dir).select([*FACT_KEY, "written_on"])
    ):
        keys_by_month[row["statement"], row["written_on"].replace(day=1)].append(
            tuple(row[name] for name in FACT_KEY)
        )
    estimates = store_profile.approx_store_cardinality(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in estimates} == {
        month: len(keys) for month, keys in keys_by_month.items()
    }
    for row in estimates:
        cumulative_keys = [
            key
            for month, keys in keys_by_month.items()
            if month[0] == row[0] and month[1] <= row[1]
            for key in keys
        ]
        exact_counts = [
            len({key[:n] for key in keys})
            for keys in (keys_by_month[row[:2]], cumulative_keys)
            for n in (2, 5)
        ]
        assert list(row[3:]) == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_cardinalities_ignore_duplicates_and_row_order(spark, sample_dir):
    raw_df = load(spark, sample_dir, "raw_facts")
    baseline_df, shuffled_df = (
        store_profile.estimate_crawl_progress(
            store_profile.build_monthly_summaries(df)
        ).drop("n_rows")
        for df in (raw_df.coalesce(1), raw_df.union(raw_df).repartition(7))
    )
    assert_same_rows(baseline_df, shuffled_df)


def test_summaries_update_incrementally_for_late_deleted_and_rewritten_files(
    spark, tmp_path, out_dir
):
    def write_facts(name, codes, written_at):
        facts = make_fact_file_rows(
            f"lrb_{name}",
            [make_fact(str(code), "24-12-31", "营业额", "1") for code in codes],
            written_at,
        )
        return write_part_file(tmp_path, "raw_facts", name, facts)

    def collect_progress():
        estimates_df = store_profile.approx_store_cardinality(
            spark, str(tmp_path), out_dir
        )
        return sorted(
            estimates_df.select(
                F.month("month_start"), "n_rows", "approx_stocks_to_date"
            ).collect()
        )

    unchanged_path = write_facts("a", range(10), "2025-03-01")
    deleted_path = write_facts("b", [20], "2025-04-01")
    write_facts("c", [1, 2], "2025-06-01")
    assert collect_progress() == [(3, 10, 10), (4, 1, 11), (6, 2, 11)]
    deleted_path.unlink()
    write_facts("c", [1, 200], "2025-06-01")
    write_facts("late", range(100), "2025-03-20")
    with unreadable([unchanged_path]):
        assert collect_progress() == collect_progress() == [(3, 110, 100), (6, 2, 101)]
