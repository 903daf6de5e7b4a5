"""Tests for the outputs and rerun behavior of the store, mart, audit and crawl jobs."""

import csv
import io
from pathlib import Path

import pytest

from ledgermill.analytics.fundamentals import financial_ratios
from ledgermill.plans import audit, crawl, mart
from ledgermill.quality.validation import quarantine_bad_facts
from ledgermill.sources.tables import load
from ledgermill.stages.mart import sorted_mart_rows
from tests.plain import RETRY_ERROR_MESSAGE
from tests.support import (
    write_part_file,
    simulate_cluster,
    assert_same_rows,
    run_sql_definition,
    make_fact,
    make_fact_file_rows,
    read_part_texts,
    read_report,
    read_table,
    records,
    read_text_lines,
    unreadable,
)

INCOME_FILE = """报表截止日,年结日,数值,指标组,指标名称,股票代码,币种
24-06-30,12-31,3万,收入,营业额,700,人民币
23-12-31,12-31,6万,收入,营业额,700,人民币
23-06-30,12-31,2.5万,收入,营业额,700,人民币
24-06-30,12-31,--,毛利,毛利,700,人民币
24-06-30,12-31,3万,收入,营业额,00700,人民币
23-12-31,12-31,80万,收入,营业额,5,港元
23-03-31,03-31,70万,收入,营业额,5,港元
23-12-31,12-31,1万,收入,营业额,9999,港元
"""
INDICATOR_FILE = """截止日期,数值,指标组,指标名称,股票代码,币种
23-12-31,5万,盈利,净利润,5,港元
23-03-31,4万,盈利,净利润,5,港元
22-09-30,2万,盈利,净利润,5,港元
"""
MART_HEADER = "股票代码,股份簡稱,报表截止日,年结月,是否年报,是否最新报表,指标组,指标名称,币种,数值,value,order_index"


def test_publish_mart_end_to_end_from_csv(spark, tmp_path, out_dir):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/lrb_1.csv").write_text(INCOME_FILE, encoding="utf-8")
    (tmp_path / "in/zyzb_1.csv").write_text(INDICATOR_FILE, encoding="utf-8")
    (tmp_path / "stocks.csv").write_text(
        "股份代號,股份簡稱\n00005,甲\n00700,乙\n00042,丙\n", encoding="utf-8"
    )
    mart.publish_mart(spark, f"{tmp_path}/in", f"{tmp_path}/stocks.csv", out_dir)

    assert read_text_lines(f"{out_dir}/mart_csv/statement=lrb") == [
        MART_HEADER,
        "00005,甲,2023-12-31,12,1,1,收入,营业额,港元,80万,800000.0,0",
        "00005,甲,2023-03-31,3,1,0,收入,营业额,港元,70万,700000.0,0",
        "00700,乙,2024-06-30,12,0,1,收入,营业额,人民币,3万,30000.0,0",
        "00700,乙,2024-06-30,12,0,1,毛利,毛利,人民币,--,,1",
        "00700,乙,2023-12-31,12,1,0,收入,营业额,人民币,6万,60000.0,0",
    ]
    assert sorted(read_text_lines(f"{out_dir}/mart_csv/statement=zyzb")[1:]) == [
        "00005,甲,2023-03-31,3,1,0,盈利,净利润,港元,4万,40000.0,0",
        "00005,甲,2023-12-31,12,1,1,盈利,净利润,港元,5万,50000.0,0",
        "00005,甲,2023-12-31,3,0,1,盈利,净利润,港元,5万,50000.0,0",
    ]
    assert set(read_text_lines(f"{out_dir}/calendar_csv")) == {
        "股票代码,最新报表截止日,年结月",
        *(
            "00005,2023-12-31,12",
            "00005,2023-12-31,3",
            "00700,2024-06-30,12",
            "09999,2023-12-31,12",
        ),
    }
    assert [
        read_text_lines(f"{out_dir}/mart_csv/statement={name}")
        for name in ("zcfzb", "xjllb")
    ] == [[MART_HEADER]] * 2
    counts = {"rows_before": {"lrb": 9, "zyzb": 6}, "rows_after": {"lrb": 5, "zyzb": 3}}
    assert read_report(out_dir) == counts | {"rejected": {}}


def test_incremental_mart_handles_deleted_and_rewritten_files_and_skips_unaffected_ones(
    spark, tmp_path, out_dir
):
    def write_fact_file(file_no, code, period, value):
        facts = make_fact_file_rows(
            f"lrb_{file_no}", [make_fact(code, period, "营业额", value)]
        )
        return write_part_file(tmp_path, "raw_facts", f"run [{file_no}]", facts)

    write_part_file(
        tmp_path, "stock_master", "all", [(int(code), code, "甲") for code in "123"]
    )
    deleted_file = write_fact_file(1, "1", "24-12-31", "1")
    unaffected_file = write_fact_file(4, "3", "24-12-31", "9")
    write_fact_file(2, "1", "23-12-31", "2")
    write_fact_file(3, "2", "24-12-31", "5")
    mart.refresh_report_mart(spark, str(tmp_path), out_dir)
    deleted_file.unlink()
    write_fact_file(3, "2", "24-12-31", "6")
    with unreadable([unaffected_file]):
        changes_df = mart.refresh_report_mart(spark, str(tmp_path), out_dir)

    expected = [
        ("delete", "1", 1),
        ("delete", "2", 0),
        ("insert", "2", 1),
        ("delete", "5", 1),
        ("insert", "6", 1),
    ]
    assert_same_rows(changes_df.select("action", "raw_value", "is_latest"), expected)
    assert_same_rows(
        mart.IncrementalMart(spark, out_dir).mart.read(),
        mart.build_report_mart(spark, str(tmp_path)),
    )


def test_sort_order_is_preserved_across_part_files(spark, awkward_dir, out_dir):
    with simulate_cluster(spark):
        mart.build_report_mart(spark, awkward_dir, out_dir)
        sorted_rows = records(sorted_mart_rows(spark, awkward_dir))
    assert_same_rows(sorted_rows, run_sql_definition("build_report_mart", awkward_dir))
    sort_keys = [
        (
            r["statement"],
            r["stock_code"],
            -r["period_end"].toordinal(),
            r["order_index"],
        )
        for r in sorted_rows
    ]
    assert sort_keys == sorted(sort_keys)

    parts = read_part_texts(f"{out_dir}/mart_csv")
    written_rows = [row for text in parts for row in csv.DictReader(io.StringIO(text))]
    assert len(parts) > 4
    assert [
        (row["股票代码"], row["报表截止日"], int(row["order_index"]))
        for row in written_rows
    ] == [
        (row["stock_code"], str(row["period_end"]), row["order_index"])
        for row in sorted_rows
    ]


def test_incremental_refresh_matches_full_rebuild(spark, awkward_dir, out_dir):
    assert mart.refresh_report_mart(spark, awkward_dir, out_dir).count() > 0
    assert mart.refresh_report_mart(spark, awkward_dir, out_dir).count() == 0
    incremental_mart = mart.IncrementalMart(spark, out_dir)
    assert_same_rows(
        incremental_mart.mart.read(),
        run_sql_definition("build_report_mart", awkward_dir),
    )
    assert_same_rows(
        incremental_mart.calendar.read(),
        run_sql_definition("reporting_calendar", awkward_dir),
    )


def test_incremental_mart_applies_stock_list_changes(spark, make_data, out_dir):
    raw_facts = make_fact_file_rows(
        "lrb_1", [make_fact(code, "24-12-31", "营业额", "1") for code in "1234"]
    )
    for stocks in (
        [(1, "1", "甲"), (2, "2", "乙"), (3, "3", "丙")],
        [(1, "1", "甲"), (2, "2", "新"), (4, "4", None)],
    ):
        changes_df = mart.refresh_report_mart(
            spark, make_data(raw_facts=raw_facts, stock_master=stocks), out_dir
        )
    rename_changes = [("delete", "00002", "乙"), ("insert", "00002", "新")]
    expected = [*rename_changes, ("delete", "00003", "丙"), ("insert", "00004", None)]
    assert_same_rows(changes_df.select("action", "stock_code", "stock_name"), expected)
    assert_same_rows(
        mart.IncrementalMart(spark, out_dir).mart.read().select("stock_name"),
        [("甲",), ("新",), (None,)],
    )


def test_every_fact_is_either_accepted_or_quarantined(spark, awkward_dir, out_dir):
    n_quarantined = quarantine_bad_facts(spark, awkward_dir, out_dir).count()
    accepted_df = spark.read.parquet(f"{out_dir}/validated_facts/verdict=accepted")
    quarantined_df = spark.read.parquet(
        f"{out_dir}/validated_facts/verdict=quarantined"
    )
    assert quarantined_df.count() == n_quarantined
    assert_same_rows(
        accepted_df.union(quarantined_df).drop("reasons"),
        read_table(awkward_dir, "raw_facts"),
    )


def test_quick_and_strict_audits_flag_stocks_to_refetch(
    spark, make_data, tmp_path, out_dir
):
    codes_by_file = {
        "zyzb_1": "12346",
        "zyzb_2": "6",
        "zcfzb_1": "126",
        "zcfzb_2": "6",
        "lrb_1": "1",
        "xjllb_1": "1",
    }
    files = [
        make_fact_file_rows(name, [make_fact(code, None, "x", None) for code in codes])
        for name, codes in codes_by_file.items()
    ]
    log_lines = [
        f"00002: {RETRY_ERROR_MESSAGE}",
        f"00004: {RETRY_ERROR_MESSAGE}",
        "00004: Fund page",
        f"00007: {RETRY_ERROR_MESSAGE}",
    ]
    stock_master = [(int(code), code, None) for code in "123467"]
    input_dir = make_data(
        raw_facts=sum(files, []),
        failure_log=list(enumerate(log_lines)),
        stock_master=stock_master,
    )
    (tmp_path / "log.txt").write_text("\n".join(log_lines))

    audit.audit_store(
        spark, f"{input_dir}/raw_facts.parquet", f"{tmp_path}/log.txt", out_dir
    )
    assert read_text_lines(f"{out_dir}/refetch_list") == ["00002", "00003"]
    assert read_report(out_dir) == {"incomplete": 3, "to_refetch": 2}
    strict_refetch_rows = (
        audit.strict_coverage_audit(spark, input_dir).filter("refetch").collect()
    )
    assert {row.stock_code for row in strict_refetch_rows} == {
        "00002",
        "00003",
        "00006",
        "00007",
    }
    audit.last_failure_reason(spark, input_dir, out_dir)
    assert sorted(read_text_lines(f"{out_dir}/failed_codes")) == [
        "00002",
        "00004",
        "00007",
    ]


def test_valid_proxies_are_saved_and_counted_per_pass(spark, sample_dir, out_dir):
    proxies = crawl.validate_proxies(spark, sample_dir, out_dir).collect()
    assert sorted(read_text_lines(f"{out_dir}/valid_proxies")) == sorted(
        row.proxy for row in proxies if row.ok_pass
    )
    for pass_no in (1, 2):
        n_valid = sum((row.ok_pass or 3) <= pass_no for row in proxies)
        assert read_report(out_dir)[f"after_pass_{pass_no}"] == {
            "valid": n_valid,
            "invalid": len(proxies) - n_valid,
        }


def test_fetch_batches_can_be_read_individually(spark, awkward_dir, out_dir):
    planned_rows = (
        crawl.plan_fetch_batches(spark, awkward_dir, out_dir, size=100)
        .orderBy("list_pos")
        .collect()
    )
    assert crawl.read_fetch_batch(spark, out_dir, 2).collect() == planned_rows[100:200]
