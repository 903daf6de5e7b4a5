"""Test data quality and analytics jobs on small datasets with hand-computed expected results."""

import datetime as dt

import pytest

from ledgermill.cli import JOBS
from tests.support import assert_same_rows, make_fact, make_fact_file_rows


def parse_short_date(text):
    return dt.date.fromisoformat(f"20{text}")


@pytest.fixture
def run(spark, make_data):
    """Return a function that runs a job on fact file rows and selects the given space-separated columns."""
    return lambda job_name, columns, *files: JOBS[job_name](
        spark, make_data(raw_facts=sum(files, []))
    ).select(columns.split())


def revenue(values_by_period, **fact_kwargs):
    return [
        make_fact("1", period, "营业额", value, **fact_kwargs)
        for period, value in values_by_period.items()
    ]


def test_yoy_growth_requires_matching_prior_year_date_and_currency(run):
    facts = revenue(
        {
            "22-12-31": "-8",
            "23-12-31": "-2",
            "23-02-28": "0",
            "24-02-28": "5",
            "24-02-29": "5",
        }
    )
    facts += revenue({"24-12-31": "9"}, currency="美元")
    result_df = run(
        "year_over_year_growth",
        "period_end prior_value growth",
        make_fact_file_rows("lrb_1", facts),
    )
    assert_same_rows(
        result_df.dropna(subset="prior_value"),
        [
            (parse_short_date("23-12-31"), -8, 0.75),
            (parse_short_date("24-02-28"), 0, None),
        ],
    )


def test_discrete_and_ttm_flows_handle_march_fiscal_year_end(run):
    values_by_period = {
        "23-09-30": "40",
        "24-03-31": "100",
        "24-06-30": "30",
        "24-09-30": "55",
    }
    file_rows = make_fact_file_rows(
        "lrb_1", revenue(values_by_period, year_end="03-31")
    )
    discrete_df = run("discrete_period_flows", "fiscal_year n_months amount", file_rows)
    assert_same_rows(
        discrete_df, [(2024, 6, 40), (2024, 6, 60), (2025, 3, 30), (2025, 3, 25)]
    )
    trailing_df = run("trailing_twelve_months", "value trailing_value", file_rows)
    assert_same_rows(trailing_df, [(40, None), (100, 100), (30, None), (55, 115)])


def test_point_in_time_revenue_applies_retraction_only_after_write_time(run):
    initial_rows = make_fact_file_rows(
        "lrb_1", revenue({"23-12-31": "1", "24-12-31": "2"}), "2025-09-30T23:59:59"
    )
    retraction_rows = make_fact_file_rows(
        "lrb_2", revenue({"24-12-31": "--"}), "2025-11-01"
    )
    expected = [
        (parse_short_date("25-10-01"), 2),
        (parse_short_date("25-11-01"), 2),
        (parse_short_date("25-12-01"), 1),
        (parse_short_date("26-01-01"), 1),
    ]
    assert_same_rows(
        run("point_in_time_revenue", "as_of revenue", initial_rows, retraction_rows),
        expected,
    )


def test_growth_streak_ends_at_net_loss(run):
    revenue_facts = revenue({f"{18 + n}-12-31": str(2**n) for n in range(7)})
    profit_facts = [
        make_fact("1", f"{year}-12-31", "净利润", "-1" if year == 22 else "1")
        for year in range(19, 25)
    ]
    columns = "first_period last_period n_years annual_growth"
    result_df = run(
        "growth_streak_screen",
        columns,
        make_fact_file_rows("lrb_1", revenue_facts + profit_facts),
    )
    assert_same_rows(
        result_df,
        [(parse_short_date("19-12-31"), parse_short_date("21-12-31"), 3, 1.0)],
    )


def test_top_ten_share_is_limited_to_ten_stocks_despite_ties(run):
    values = ["1", "2", *["5"] * 11, "42", "-3", "--"]
    file_rows = make_fact_file_rows(
        "lrb_1",
        [
            make_fact(str(n), "24-12-31", "营业额", value)
            for n, value in enumerate(values)
        ],
    )
    result_df = run(
        "market_totals",
        "n_stocks total_revenue median_revenue total_net_profit top_ten_share",
        file_rows,
    )
    assert result_df.collect() == [(14, 100, 5, None, 0.87)]


def test_accounting_identity_check_compares_only_same_currency_totals(run):
    line_items = {"资产总额": "100", "负债总额": "60", "权益总额": "30"}
    facts = [
        make_fact("1", "24-12-31", label, value) for label, value in line_items.items()
    ]
    facts += [
        make_fact("2", "24-12-31", label, value, currency=value)
        for label, value in line_items.items()
    ]
    facts += [
        make_fact("3", "24-12-31", label, value)
        for label, value in (line_items | {"权益总额": "39"}).items()
    ]
    result_df = run(
        "accounting_identity_check",
        "stock_code rule gap",
        make_fact_file_rows("zcfzb_1", facts),
    )
    assert result_df.collect() == [("00001", "balance", 10)]


def test_same_issuer_stocks_are_linked_transitively(run):
    report_specs = [
        ("3", 22, 10),
        ("2", 22, 10),
        ("2", 23, 10),
        ("1", 23, 10),
        ("4", 24, 10),
        ("4", 21, 9),
        ("1", 21, 9),
    ]
    facts = [
        make_fact(code, f"{year}-12-31", f"项目{n}", str(n))
        for code, year, n_lines in report_specs
        for n in range(n_lines)
    ]
    result_df = run(
        "link_same_issuer_stocks",
        "issuer_code n_stocks",
        make_fact_file_rows("zcfzb_1", facts),
    )
    assert_same_rows(result_df, [("00001", 3)] * 3 + [("00004", 1)])


def test_outlier_detection_flags_report_with_wrong_unit_but_not_following_year(run):
    def make_raw_value(code, year, base_value):
        return f"{base_value + code + year}{'亿' if (code, year, base_value) == (7, 22, 30) else '万'}"

    facts = [
        make_fact(
            str(code), f"{year}-12-31", label, make_raw_value(code, year, base_value)
        )
        for code in range(12)
        for year in range(20, 25)
        for label, base_value in (("营业额", 100), ("毛利", 30))
    ]
    file_rows = make_fact_file_rows(
        "lrb_1", [*facts, make_fact("99", "24-12-31", "孤项", "0")]
    )
    ranked_rows = sorted(
        run(
            "score_unusual_reports",
            "unusual_rank stock_code period_end score",
            file_rows,
        ).collect()
    )
    assert (
        ranked_rows[0][:3] == (1, "00007", parse_short_date("22-12-31"))
        and ranked_rows[0].score > 5 * ranked_rows[1].score
    )
    assert ranked_rows[-1] == (61, "00099", parse_short_date("24-12-31"), 0)
    assert run(
        "magnitude_outliers", "stock_code metric_name ratio", file_rows
    ).collect() == [("00007", "毛利", 59e8 / 60e4)]


def test_identical_companies_form_one_peer_group(run):
    def make_report_facts(line_items):
        return [
            make_fact(str(code), "24-12-31", label, values[code // 3])
            for code in range(5)
            for label, values in line_items
        ]

    income_rows = make_fact_file_rows(
        "lrb_1", make_report_facts([("营业额", "99"), ("毛利", "18"), ("净利润", "15")])
    )
    balance_sheet_rows = make_fact_file_rows(
        "zcfzb_1", make_report_facts([("资产总额", "91"), ("负债总额", "59")])
    )
    result_rows = sorted(
        run(
            "cluster_peer_groups",
            "stock_code cluster_id distance",
            income_rows,
            balance_sheet_rows,
        ).collect()
    )
    assert [row.cluster_id == result_rows[0].cluster_id for row in result_rows] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert [row.distance for row in result_rows] == pytest.approx([0] * 5, abs=1e-9)


def test_review_sample_includes_all_rows_of_small_strata(run):
    file_rows = make_fact_file_rows(
        "lrb_1",
        [
            make_fact(None, None, (None, None), value)
            for value in (None, None, "1", "1万", "2万")
        ],
    )
    result_df = run(
        "review_sample",
        "row_no unit stratum_size weight",
        file_rows,
        make_fact_file_rows("stray", file_rows),
    )
    assert_same_rows(
        result_df, [(1, None, 1, 1), (3, "", 1, 1), (4, "万", 2, 1), (5, "万", 2, 1)]
    )


def make_line_item_facts(values_by_label, period="24-12-31", code="1", **fact_kwargs):
    return [
        make_fact(code, period, label, value, **fact_kwargs)
        for label, value in values_by_label.items()
    ]


def test_fundamentals_use_only_annual_values_in_revenue_currency(run):
    income_facts = make_line_item_facts(
        {"营业额": "--", "毛利": "4"}, currency=None
    ) + revenue({"24-06-30": "7"})
    balance_sheet_facts = make_line_item_facts(
        {"资产总额": "9"}
    ) + make_line_item_facts({"负债总额": "3", ("附注", "权益总额"): "6"}, currency=None)
    columns = "revenue gross_profit total_assets total_liabilities total_equity"
    result_df = run(
        "annual_fundamentals",
        columns,
        make_fact_file_rows("lrb_1", income_facts),
        make_fact_file_rows("zcfzb_1", balance_sheet_facts),
    )
    assert_same_rows(result_df, [(None, 4, None, 3, None)])


def test_ratios_require_positive_denominator_and_prior_year_equity(run):
    income_facts = make_line_item_facts(
        {"营业额": "0", "净利润": "1"}, "23-12-31"
    ) + make_line_item_facts({"营业额": "50", "净利润": "-5"})
    balance_sheet_facts = make_line_item_facts(
        {"权益总额": "10"}, "23-12-31"
    ) + make_line_item_facts({"权益总额": "30"})
    files = (
        make_fact_file_rows("lrb_1", income_facts),
        make_fact_file_rows("zcfzb_1", balance_sheet_facts),
        make_fact_file_rows("xjllb_1", make_line_item_facts({"经营现金总额": "2"})),
    )
    result_df = run(
        "financial_ratios", "net_margin cash_conversion return_on_equity", *files
    )
    assert_same_rows(result_df, [(None, None, None), (-0.1, None, -0.25)])


def test_common_size_scales_cash_flows_by_revenue_and_is_null_for_negative_base(run):
    values_by_statement = {
        "lrb": {"营业额": "8", "毛利": "--"},
        "xjllb": {"股息": "-2"},
        "zcfzb": {"资产总额": "-4"},
    }
    files = [
        make_fact_file_rows(statement, make_line_item_facts(values))
        for statement, values in values_by_statement.items()
    ]
    result_df = run("common_size_statements", "value base_value base_share", *files)
    assert_same_rows(result_df, [(8, 8, 1), (-2, 8, -0.25), (-4, -4, None)])


def test_wide_statement_sorts_line_items_from_older_crawls_last(run):
    older_crawl_rows = make_fact_file_rows(
        "lrb_1",
        make_line_item_facts({"旧项": "1", "营业额": "2"}, "23-12-31"),
        "2025-01-01",
    )
    result_df = run(
        "export_wide_statements",
        "line_idx metric_name cells",
        older_crawl_rows,
        make_fact_file_rows("lrb_2", make_line_item_facts({"营业额": "3"})),
    )
    assert_same_rows(result_df, [(0, "营业额", ["3", "2"]), (1, "旧项", [None, "1"])])


def test_peer_rankings_rank_ties_equally_and_exclude_stocks_missing_from_master(
    spark, make_data
):
    facts = [
        make_fact(code, "24-12-31", "营业额", value)
        for code, value in zip("12345", ["9", "9", "4", "--", "99"])
    ]
    master_rows = [(n, code, None) for n, code in enumerate("11234")]
    data = make_data(
        raw_facts=make_fact_file_rows("lrb_1", facts), stock_master=master_rows
    )
    result_df = JOBS["peer_rankings"](spark, data).select(
        "stock_code", "value_rank", "n_peers", "share_below"
    )
    assert_same_rows(
        result_df, [("00001", 1, 3, 1 / 3), ("00002", 1, 3, 1 / 3), ("00003", 3, 3, 0)]
    )


def test_metric_catalog_deduplicates_retries_and_keeps_null_labels(run):
    duplicate_rows = make_fact_file_rows(
        "lrb_1", make_line_item_facts({"营业额": "1万"}) * 2
    )
    malformed_rows = make_fact_file_rows(
        "lrb_2", make_line_item_facts({None: None, "营业额": "--"}, "bad", None)
    )
    columns = "metric_name n_facts n_values n_stocks last_period max_order_index units"
    result_df = run("metric_catalog", columns, duplicate_rows, malformed_rows)
    assert_same_rows(
        result_df,
        [
            ("营业额", 2, 1, 1, parse_short_date("24-12-31"), 1, ["", "万"]),
            (None, 1, 0, 0, None, 0, []),
        ],
    )


def test_heavy_hitter_threshold_is_inclusive_and_uses_normalized_stock_codes(run):
    codes = ["1"] * 1994 + ["2", "02", " 2", "00002", "3", "4", None]
    result_df = run(
        "approx_heavy_stocks",
        "*",
        make_fact_file_rows(
            "stray", [make_fact(code, None, "x", None) for code in codes]
        ),
    )
    assert_same_rows(result_df, [("00001", 1994, 2000), ("00002", 4, 2000)])


def test_cross_statement_conflicts_tolerate_rounding_and_null_currencies(run):
    income_rows = make_fact_file_rows(
        "lrb_1", make_line_item_facts({"营业额": "100", "毛利": "100", "净利润": "100"})
    )
    indicator_facts = make_line_item_facts(
        {("盈利", "营业额"): "102", "毛利": "103"}, currency=None
    ) + make_line_item_facts({"净利润": "100"}, currency="美元")
    result_df = run(
        "cross_statement_conflicts",
        "metric_name conflict",
        income_rows,
        make_fact_file_rows("zyzb_1", indicator_facts),
    )
    assert_same_rows(result_df, [("毛利", "value"), ("净利润", "currency")])


def test_subtotal_check_validates_only_complete_sections(run):
    sections = {
        "甲": ("40", "50", "100"),
        "乙": ("40", "59", "100"),
        "丙": ("40", "--", "100"),
    }
    values_by_label = {
        (section, metric_name): v
        for section, section_values in sections.items()
        for metric_name, v in zip(("a", "b", f"{section}合计"), section_values)
    }
    result_df = run(
        "section_subtotal_check",
        "metric_group n_lines lines_sum gap",
        make_fact_file_rows("zcfzb_1", make_line_item_facts(values_by_label)),
    )
    assert_same_rows(result_df, [("甲", 2, 90, 10)])


def test_missing_annual_reports_ignore_interim_reports_and_misparsed_centuries(run):
    file_rows = make_fact_file_rows(
        "lrb_1",
        revenue({"20-12-31": "--", "21-06-30": "1", "23-12-31": "1", "99-12-31": "1"}),
    )
    assert_same_rows(
        run("missing_annual_reports", "missing_year", file_rows), [(2021,), (2022,)]
    )


def test_statement_with_only_placeholder_values_is_a_coverage_gap(run):
    income_facts = revenue({"23-12-31": "1", "24-12-31": "--"})
    balance_sheet_facts = make_line_item_facts({"资产总额": "1"}) * 2
    files = make_fact_file_rows("lrb", income_facts), make_fact_file_rows(
        "zcfzb", balance_sheet_facts
    )
    result_df = run("period_coverage_gaps", "present n_values ahead_of_income", *files)
    assert_same_rows(result_df, [(["lrb"], 1, False), (["zcfzb"], 1, True)])


def test_reporting_basis_changes_skip_nulls_and_include_reversions(run):
    currency_by_year = {21: "港元", 22: None, 23: "美元", 24: "港元"}
    facts = [
        make_fact("1", f"{year}-12-31", "营业额", "1", currency=currency)
        for year, currency in currency_by_year.items()
    ]
    result_df = run(
        "reporting_basis_changes",
        "previous_period_end old_value new_value",
        make_fact_file_rows("lrb_1", facts),
    )
    assert_same_rows(
        result_df,
        [
            (parse_short_date("21-12-31"), "港元", "美元"),
            (parse_short_date("23-12-31"), "美元", "港元"),
        ],
    )


def test_mart_preview_and_run_summary_handle_stock_with_two_fiscal_year_ends(
    spark, make_data
):
    facts = (
        make_line_item_facts({"乙": "1", "甲": "2"}, "23-03-31", year_end="03-31")
        + make_line_item_facts({"甲": "3", "乙": "4"}) * 2
    )
    facts += (
        make_line_item_facts({"甲": "interim"}, "24-06-30")
        + make_line_item_facts({"甲": "5", "乙": "6"}, code="2")
        + make_line_item_facts({"甲": "7"}, code="0")
    )
    data = make_data(
        raw_facts=make_fact_file_rows("lrb_1", facts),
        stock_master=[(1, "2", "二"), (2, "1", "一")],
    )
    assert_same_rows(
        JOBS["mart_preview"](spark, data).select("row_rank", "raw_value"),
        enumerate("43126", 1),
    )
    empty_statement_rows = [
        (statement, *[0] * 6) for statement in ("zyzb", "zcfzb", "xjllb")
    ]
    assert_same_rows(
        JOBS["mart_run_summary"](spark, data),
        [("lrb", 1, 10, 8, 13, 6, 2), *empty_statement_rows],
    )


def test_fetch_outcomes_and_proxy_scorecard_deduplicate_attempts(spark, make_data):
    columns = (
        "attempt_id",
        "stock_code",
        "attempt_no",
        "proxy",
        "status",
        "latency",
        "error",
    )
    attempts = [
        (1, "1", 1, "p", None, None, "b\ndetails"),
        (1, "1", 1, "p", None, None, "b\ndetails"),
        (2, "00001", 2, "p", 503, 9.0, "a"),
        (3, "1", 3, "p", 200, 1.0, None),
        (4, "2", 1, None, None, None, "c"),
        (5, "3", 1, "p", 200, 2.0, None),
    ]
    data = make_data(
        fetch_attempts=[
            dict(zip(columns, row), run_id=1, pool_size=2) for row in attempts
        ]
    )
    expected_outcomes = [
        ("00001", "exhausted", 2, 1, "a"),
        ("00002", "pending", 1, 0, "c"),
        ("00003", "ok", 1, 1, None),
    ]
    assert_same_rows(
        JOBS["fetch_outcomes"](spark, data).drop("run_id"), expected_outcomes
    )
    assert_same_rows(
        JOBS["proxy_scorecard"](spark, data), [("p", 4, 1, 0.5, 1.5, "a", False)]
    )
