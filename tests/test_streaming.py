"""Tests that streaming jobs match batch results regardless of micro-batching, input order, restarts or replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgermill.cli import JOBS
from tests import plain
from tests.support import (
    write_part_file,
    make_arrow_table,
    assert_same_rows,
    make_fact,
    make_fact_file_rows,
    utc_timestamp,
    read_table,
    settings,
    read_text_lines,
    unreadable,
)

INPUTS = {
    "stream_new_facts": ["raw_facts"],
    "stream_latest_reports": ["raw_facts"],
    "stream_refetch_queue": ["raw_facts", "failure_log"],
    "stream_fetch_error_rates": ["fetch_attempts"],
    "stream_proxy_outages": ["fetch_attempts"],
    "stream_match_pages_to_attempts": ["statement_pages", "fetch_attempts"],
}


def run_incrementally(spark, job_name, tables, source_dir, work_dir):
    """Stream shuffled rows as four uneven files over two runs, deleting the first run's last commit to force a replay."""
    input_dir = work_dir / "data"
    output_dir = work_dir / "out"
    input_dir.mkdir()
    pq.write_table(
        pq.read_table(f"{source_dir}/stock_master.parquet"),
        input_dir / "stock_master.parquet",
    )

    def write_chunks_and_run(*chunk_indices):
        for table in tables:
            rows = read_table(source_dir, table)
            random.Random(0).shuffle(rows)
            offsets = [0, len(rows) // 50, len(rows) // 2, len(rows) - 5, len(rows)]
            (input_dir / f"{table}.parquet").mkdir(exist_ok=True)
            for n in chunk_indices:
                pq.write_table(
                    make_arrow_table(table, rows[offsets[n] : offsets[n + 1]]),
                    input_dir / f"{table}.parquet/{n}",
                )
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            return JOBS[job_name](
                spark, str(input_dir), str(output_dir), files_per_batch=1
            )

    write_chunks_and_run(0, 1)
    for commit in Path(output_dir, "stream_checkpoint/commits").glob("*1*"):
        commit.unlink()
    write_chunks_and_run(2, 3)
    return write_chunks_and_run()


def test_streamed_pages_are_ingested_exactly_once(spark, sample_dir, tmp_path):
    pages = list(map(plain.ingest, read_table(sample_dir, "statement_pages")))
    result_df = run_incrementally(
        spark, "stream_ingest_pages", ["statement_pages"], sample_dir, tmp_path
    )
    assert_same_rows(result_df, [row for page in pages for row in page["facts"]])
    assert len(read_text_lines(tmp_path / "out/failure_log")) == sum(
        page["outcome"] != "ok" for page in pages
    )
    batches = JOBS["streamed_batches"](
        spark, str(tmp_path / "data"), str(tmp_path / "out")
    ).collect()
    assert {row.batch for row in batches} == {0, 1, 2, 3}
    assert sum(row.n_rows for row in batches) == result_df.count()


def make_attempt(
    attempt_id, start_time, status=None, proxy="p", stock_code="5", latency=None
):
    fields = {
        "proxy": proxy,
        "stock_code": stock_code,
        "status": status,
        "latency": latency,
        "run_id": 1,
    }
    return fields | {
        "attempt_id": attempt_id,
        "started_at": utc_timestamp(f"2025-01-{start_time}"),
    }


def list_partition_files_before(table_dir, cutoff_date):
    cutoff_epoch_day = utc_timestamp(cutoff_date).timestamp() // 86_400
    return [
        path
        for path in Path(table_dir).glob("*/day=*/*.parquet")
        if int(path.parent.name[4:]) < cutoff_epoch_day
    ]


def test_late_success_splits_outage_without_reading_old_partitions(
    spark, tmp_path, out_dir
):
    def run_outages(part_name, attempts):
        write_part_file(tmp_path, "fetch_attempts", part_name, attempts)
        outages_df = JOBS["stream_proxy_outages"](spark, str(tmp_path), out_dir)
        return sorted(
            outages_df.selectExpr(
                "first_attempt_id", "n_failures", "recovered_at IS NOT NULL"
            ).collect()
        )

    resolved_outage = [
        *(make_attempt(n, f"01T00:0{n}") for n in range(5)),
        make_attempt(9, "02", 200),
    ]
    assert run_outages(
        "a", resolved_outage + [make_attempt(n, f"05T00:{n}") for n in range(10, 19)]
    ) == [(0, 5, True), (10, 9, False)]
    with unreadable(list_partition_files_before(f"{out_dir}/attempts", "2025-01-02")):
        late_attempts = [
            make_attempt(30, "05T00:13", 200),
            make_attempt(18, "05T00:18"),
            make_attempt(31, "05", proxy=None),
        ]
        assert run_outages("b", late_attempts) == [(0, 5, True), (14, 5, False)]


def test_late_attempt_matches_page_across_midnight_without_reading_old_partitions(
    spark, tmp_path, out_dir
):
    def run_page_matching(part_name, attempts):
        write_part_file(tmp_path, "fetch_attempts", part_name, attempts)
        matches_df = JOBS["stream_match_pages_to_attempts"](
            spark, str(tmp_path), out_dir
        )
        return sorted(
            matches_df.select("page_id", "n_candidates", "attempt_id").collect()
        )

    pages = [
        (1, "00005", utc_timestamp("2025-01-01T12:00"), None),
        (2, "5", utc_timestamp("2025-01-09T00:01"), None),
    ]
    write_part_file(tmp_path, "statement_pages", "a", pages)
    assert run_page_matching("a", [make_attempt(1, "01T12:00")]) == [
        (1, 1, 1),
        (2, 0, None),
    ]
    with unreadable(list_partition_files_before(f"{out_dir}/events", "2025-01-08")):
        late_attempts = [
            make_attempt(2, "08T23:58:59"),
            make_attempt(3, "08T23:59"),
            make_attempt(4, "08T23:59"),
            make_attempt(5, "09T00:01:01"),
        ]
        assert run_page_matching("b", late_attempts + late_attempts) == [
            (1, 1, 1),
            (2, 2, 4),
        ]


def test_hourly_error_rates_include_late_records_and_ignore_duplicates(
    spark, tmp_path, out_dir
):
    first_batch = [
        make_attempt(1, "01T10:00", 200, latency=1.0),
        make_attempt(2, "09T11:00"),
    ]
    for part_name, attempts in {
        "a": first_batch,
        "b": [first_batch[0], make_attempt(3, "01T10:59:59", 429, latency=2.0)],
    }.items():
        write_part_file(tmp_path, "fetch_attempts", part_name, attempts)
        rates_df = JOBS["stream_fetch_error_rates"](spark, str(tmp_path), out_dir)
    updated_hour = utc_timestamp("2025-01-01T10:00")
    unchanged_hour = utc_timestamp("2025-01-09T11:00")
    assert_same_rows(
        rates_df,
        [
            (updated_hour, "p", 2, 1, 1, 0.5, 1.5),
            (unchanged_hour, "p", 1, 1, 0, 1.0, None),
        ],
    )


def test_balance_sheet_is_deferred_until_income_statement_arrives_and_stale_writes_are_ignored(
    spark, tmp_path, out_dir
):
    def run_latest_reports(part_name, *files):
        write_part_file(tmp_path, "raw_facts", part_name, sum(files, []))
        return sorted(
            row.raw_value
            for row in JOBS["stream_latest_reports"](
                spark, str(tmp_path), out_dir
            ).collect()
        )

    def make_file(file_name, period, value, written_at="2025-06-01"):
        return make_fact_file_rows(
            file_name, [make_fact("5", period, "x", value)], written_at
        )

    write_part_file(tmp_path, "stock_master", "all", [(1, "5", "甲")])
    assert run_latest_reports(
        "a",
        make_file("lrb_1", "23-12-31", "old"),
        make_file("zcfzb_1", "24-12-31", "sheet"),
    ) == ["old"]
    stale_file = make_file("zcfzb_2", "24-12-31", "stale", "2025-01-01")
    assert run_latest_reports(
        "b", make_file("lrb_2", "24-12-31", "new"), stale_file
    ) == ["new", "sheet"]


def test_refetched_fact_is_deduplicated_unless_raw_value_differs(
    spark, tmp_path, out_dir
):
    for part_name, code_value_pairs in {
        "1": [("5", "1万"), ("5", None)],
        "2": [("00005", "1万"), ("5", None), ("5", "10000")],
    }.items():
        facts = [
            make_fact(code, "24-12-31", "x", value) for code, value in code_value_pairs
        ]
        write_part_file(
            tmp_path,
            "raw_facts",
            part_name,
            make_fact_file_rows(f"lrb_{part_name}", facts),
        )
        new_facts_df = JOBS["stream_new_facts"](spark, str(tmp_path), out_dir)
    assert_same_rows(
        new_facts_df.select("raw_value", "value"),
        [("1万", 1e4), (None, None), ("10000", 1e4)],
    )


def test_refetch_queue_drops_complete_and_non_retryable_stocks(
    spark, tmp_path, out_dir
):
    def run_refetch_queue(part_name, codes_by_statement, log_lines):
        files = [
            make_fact_file_rows(
                statement, [make_fact(code, None, "x", None) for code in codes]
            )
            for statement, codes in codes_by_statement.items()
        ]
        write_part_file(tmp_path, "raw_facts", part_name, sum(files, []))
        write_part_file(tmp_path, "failure_log", part_name, log_lines)
        queued_rows = JOBS["stream_refetch_queue"](
            spark, str(tmp_path), out_dir
        ).collect()
        return {row.stock_code: len(row.missing) for row in queued_rows}

    missing_counts = run_refetch_queue(
        "a",
        {"lrb": "12", "zyzb": "1", "zcfzb": "1"},
        [(5, f"3: {plain.RETRY_ERROR_MESSAGE}")],
    )
    assert missing_counts == {"00001": 1, "00002": 3, "00003": 4}
    assert run_refetch_queue(
        "b", {"xjllb": "1"}, [(4, "3: Fund page"), (6, "2: Fund page")]
    ) == {"00003": 4}
