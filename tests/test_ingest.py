"""Tests for ingesting pages and wide statements into facts, against a pure Python reference implementation."""

from collections import defaultdict

import pytest

from ledgermill.plans import chain, ingest, recrawl
from ledgermill.sources.stores import BatchTable
from tests import plain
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
    read_text_lines,
)

NOW = utc_timestamp("2025-12-01")


@pytest.fixture(scope="module")
def pages(data_dir):
    page_rows = read_table(data_dir, "statement_pages")
    return sorted(
        map(plain.ingest, page_rows),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )


def group_by_stock(pages):
    pages_by_stock = defaultdict(list)
    for page in pages:
        if page["stock_code"] is not None:
            pages_by_stock[plain.normalize_code(page["stock_code"])].append(page)
    return pages_by_stock


def make_company_page(*statements):
    """Build an HTML page with one fact for each of the given statement types."""
    tables = []
    for statement in statements:
        header = (
            "<tr><th>标题<tr><th>报表截止日"
            if statement in ("lrb", "xjllb")
            else "<tr><th>截止日期"
        )
        year_end = "" if statement == "zyzb" else "<tr><td>年结日<td>12-31"
        rows = f"{header}<th>24-12-31{year_end}<tr><td>营业额<td>1万"
        tables.append(
            f'<div class="content content_{statement}"><table class=commonTable>{rows}</table></div>'
        )
    return "<p>币种：港元</p>" + "".join(tables)


def test_page_with_oversized_spans_fails_without_affecting_other_pages(
    spark, make_data, out_dir
):
    # Synthetic malicious page: its table would have 600 million cells after padding.
    malicious_html = '<div class="content content_zyzb"><table class=commonTable><tr>'
    malicious_html += "<td colspan=1000>" * 200 + "<tr>" * 3000
    page_rows = [
        (1, "1", NOW, malicious_html),
        (2, "2", NOW, make_company_page("zyzb", "zcfzb", "lrb", "xjllb")),
    ]
    facts_df = ingest.ingest_statement_pages(
        spark, make_data(statement_pages=page_rows), out_dir
    )
    assert [row.page_id for row in facts_df.collect()] == [2] * 4
    assert read_text_lines(f"{out_dir}/failure_log") == [
        f"1: {plain.RETRY_ERROR_MESSAGE}"
    ]


def test_page_parsing_stops_at_first_missing_table_and_reruns_append(
    spark, make_data, out_dir
):
    html_pages = [
        make_company_page(*plain.STATEMENT_TYPES),
        make_company_page("zyzb", "lrb", "xjllb"),
        None,
        make_company_page(*plain.STATEMENT_TYPES),
    ]
    input_dir = make_data(
        statement_pages=[
            (10**n * 5000, "7", NOW, html) for n, html in enumerate(html_pages)
        ]
    )
    with simulate_cluster(spark):
        for _ in range(2):
            assert ingest.ingest_statement_pages(spark, input_dir, out_dir).count() == 9
    stored_df = (
        ingest.CrawlOutput(spark, out_dir).facts.read().filter("statement = 'zyzb'")
    )
    assert_same_rows(
        stored_df.select("row_no", "page_id"),
        [(1, 5000), (2, 50_000), (3, 5_000_000)] * 2,
    )
    assert (
        read_text_lines(f"{out_dir}/failure_log")
        == [f"7: {plain.RETRY_ERROR_MESSAGE}"] * 4
    )


def test_batch_retries_pages_per_stock_in_fetch_order(spark, data_dir, pages):
    expected = []
    pages_by_stock = group_by_stock(pages)
    for entry in records(run_sql_definition("upcoming_batch", data_dir)):
        outcome, n_attempts, n_facts = "pending", 0, 0
        for page in pages_by_stock[entry["stock_code"]]:
            if outcome in ("pending", plain.RETRY_ERROR_MESSAGE):
                outcome = page["outcome"]
                n_attempts = n_attempts + 1
                n_facts = n_facts + len(page["facts"])
        expected.append(
            (entry["list_pos"], entry["stock_code"], outcome, n_attempts, n_facts)
        )
    assert_same_rows(recrawl.resume_ingest_batch(spark, data_dir), expected)


def test_batches_resume_from_checkpoint_even_after_failure(
    spark, make_data, out_dir, monkeypatch
):
    complete_page = make_company_page(*plain.STATEMENT_TYPES)
    partial_page = make_company_page("zyzb")
    stored_pages = [
        ("2", partial_page),
        ("2", complete_page),
        ("2", complete_page),
        ("3", "基金概况 基金代码"),
        ("4", partial_page),
        (None, complete_page),
    ]
    input_dir = make_data(
        stock_master=[
            (n * 10, code, None)
            for n, code in enumerate(["1", "2", "02", None, "3", "4"])
        ],
        statement_pages=[
            (n, code, NOW, html) for n, (code, html) in enumerate(stored_pages)
        ],
    )

    def run_batch():
        return recrawl.resume_ingest_batch(
            spark, input_dir, out_dir, start_after="00001", size=3
        )

    assert_same_rows(
        run_batch(),
        [
            (10, "00002", "ok", 2, 5),
            (20, "00002", "ok", 2, 5),
            (30, None, "pending", 0, 0),
        ],
    )
    assert read_report(out_dir)["remaining_after_checkpoint"] == 5
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(recrawl.pages, "pages_to_files", lambda *_: 1 / 0)
        run_batch()
    assert_same_rows(
        run_batch(),
        [
            (40, "00003", "Fund page", 1, 0),
            (50, "00004", plain.RETRY_ERROR_MESSAGE, 1, 1),
        ],
    )
    assert run_batch().count() == 0
    assert ingest.CrawlOutput(spark, out_dir).facts.read().count() == 11
    assert read_text_lines(f"{out_dir}/failure_log") == [
        "00003: Fund page",
        f"00004: {plain.RETRY_ERROR_MESSAGE}",
    ]


def test_unknown_checkpoint_returns_empty_batch(spark, data_dir):
    assert recrawl.resume_ingest_batch(spark, data_dir, start_after="none").count() == 0


def test_refetch_backfills_incomplete_stocks_idempotently(spark, make_data, out_dir):
    existing_facts = [make_fact(code, "23-12-31", "营业额", "1") for code in "1234567"]
    three_statement_page = make_company_page("zyzb", "zcfzb", "lrb")
    stored_pages = [
        ("1", None),
        ("1", three_statement_page),
        ("2", make_company_page("zyzb")),
        ("3", "<div class=empty>"),
        ("5", three_statement_page),
    ]
    stored_pages.append(
        (
            "7",
            make_company_page(*plain.STATEMENT_TYPES).replace(
                "<tr><td>营业额<td>1万", "", 1
            ),
        )
    )
    input_dir = make_data(
        raw_facts=make_fact_file_rows("xjllb_1.csv", existing_facts)
        + make_fact_file_rows("xjllb_2.csv", existing_facts[:5]),
        failure_log=[(1, "00005: Fund page"), (2, "6: Fund page")],
        statement_pages=[
            (n, code, NOW, html) for n, (code, html) in enumerate(stored_pages)
        ],
    )
    expected = [
        ("00001", 1, 3, 1, 4, "complete"),
        ("00002", 2, 1, 1, 2, plain.RETRY_ERROR_MESSAGE),
        ("00003", 3, 0, 1, 1, "Page not found"),
        ("00004", None, 0, 1, 1, "pending"),
        ("00006", None, 0, 1, 1, "pending"),
        ("00007", 5, 3, 1, 3, plain.RETRY_ERROR_MESSAGE),
    ]
    for _ in range(2):
        assert_same_rows(
            recrawl.refetch_incomplete_stocks(spark, input_dir, out_dir), expected
        )
        assert ingest.CrawlOutput(spark, out_dir).facts.read().count() == 7
        expected_log = [
            f"00002: {plain.RETRY_ERROR_MESSAGE}",
            "00003: Page not found",
            f"00007: {plain.RETRY_ERROR_MESSAGE}",
        ]
        assert read_text_lines(f"{out_dir}/failure_log") == expected_log


def test_pipeline_resumes_without_rerunning_completed_stages(
    spark, data_dir, pages, make_data, out_dir, monkeypatch
):
    ordered_facts = [
        row
        for page in sorted(pages, key=lambda page: page["page_id"])
        for row in page["facts"]
    ]
    files = [
        make_fact_file_rows(
            statement, [row for row in ordered_facts if row["statement"] == statement]
        )
        for statement in plain.STATEMENT_TYPES
    ]
    failure_log = [
        (p["page_id"], f"{p['stock_code'] or ''}: {p['outcome']}")
        for p in pages
        if p["outcome"] != "ok"
    ]
    reference_dir = make_data(
        raw_facts=sum(files, []),
        failure_log=failure_log,
        stock_master=read_table(data_dir, "stock_master"),
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(chain, "publish_mart", lambda *_: 1 / 0)
        chain.pages_to_mart(spark, data_dir, out_dir)
    for completed_stage in ("ingest_pages", "compact_store", "audit_store"):
        monkeypatch.delattr(chain, completed_stage)
    assert_same_rows(
        chain.pages_to_mart(spark, data_dir, out_dir),
        run_sql_definition("build_report_mart", reference_dir),
    )

    assert BatchTable(
        spark, f"{out_dir}/ingest/facts", "row_no bigint"
    ).read().count() == len(ordered_facts)
    refetch_codes = run_sql_definition("refetch_list", reference_dir)[
        "stock_code"
    ].to_pylist()
    assert read_text_lines(f"{out_dir}/audit/refetch_list") == sorted(refetch_codes)


def test_ingests_user_supplied_stock_codes(spark, make_data, tmp_path, out_dir):
    page = make_company_page("zyzb", "zcfzb", "lrb", "xjllb")
    input_dir = make_data(
        statement_pages=[
            (1, "00001", NOW, page),
            (2, "1", NOW, page),
            (3, "2", NOW, page),
        ]
    )
    (tmp_path / "codes.txt").write_text(" 1\n\n7\n00001\n")
    outcomes_df = recrawl.ingest_selected_stocks(
        spark, f"{input_dir}/statement_pages.parquet", f"{tmp_path}/codes.txt", out_dir
    )
    assert_same_rows(
        outcomes_df.select("stock_code", "outcome", "n_facts"),
        [("00001", "ok", 4), ("00007", "pending", 0)],
    )
    assert [
        row.page_id for row in ingest.CrawlOutput(spark, out_dir).facts.read().collect()
    ] == [1] * 4
