"""Tests for the exchange listing and stock list jobs, checked against a pure-Python reference on the same pages."""

import csv
import datetime as dt
import io
from collections import defaultdict
from itertools import groupby

import pytest

from ledgermill.plans import stock_list
from ledgermill.sources.text_files import scan_stock_master
from tests import plain
from tests.support import (
    assert_same_rows,
    read_part_texts,
    read_report,
    read_table,
    records,
)


@pytest.fixture(scope="module")
def listing(data_dir):
    return plain.parse_listing_rows(read_table(data_dir, "listing_pages"))


@pytest.fixture(scope="module")
def names_by_date(listing):
    names = defaultdict(dict)
    for row in listing:
        if row["stock_code"] is not None:
            names[row["crawl_date"]][plain.normalize_code(row["stock_code"])] = row[
                "stock_name"
            ]
    return dict(sorted(names.items()))


def read_csv_records(folder):
    return [
        row
        for text in read_part_texts(folder)
        for row in csv.DictReader(io.StringIO(text))
    ]


def test_pages_without_a_usable_table_are_reported(spark, make_data, out_dir):
    table_tag = "<table class=table-stocklist>"
    crawl_date = dt.date(2025, 1, 1)
    html_pages = [
        f"{table_tag}<tr><th>股份簡稱<th>股份代號<th>股份代號<tr><td>A&amp;B<td>7<td>8<tr><td>",
        None,
        "<p>",
    ]
    html_pages += [
        f"{table_tag}<tr><th>股份代號<tr><td>7",
        f"{table_tag}<tr><td>股份代號<td>股份簡稱",
    ]
    input_dir = make_data(
        listing_pages=[(n, crawl_date, html) for n, html in enumerate(html_pages)]
    )
    expected = [(0, 0, crawl_date, "7", "A&B"), (0, 1, crawl_date, None, None)]
    assert_same_rows(
        stock_list.import_stock_listing(spark, input_dir, out_dir), expected
    )
    assert read_report(out_dir) == {"rows": 2, "pages_without_table": 4}


def test_merging_latest_listing_is_idempotent(
    spark, data_dir, names_by_date, make_data, out_dir
):
    new_names = names_by_date[max(names_by_date)]
    old_names = {}
    expected = []
    for row in sorted(
        read_table(data_dir, "stock_master"), key=lambda row: row["list_pos"]
    ):
        old_names.setdefault(plain.normalize_code(row["stock_code"]), row["stock_name"])
    for code in {*new_names, *old_names} - {None}:
        is_renamed = new_names.get(code) not in (None, old_names.get(code))
        action = (
            "insert"
            if code not in old_names
            else (
                "delist"
                if code not in new_names
                else "rename" if is_renamed else "keep"
            )
        )
        expected.append(
            (
                code,
                action,
                old_names.get(code),
                new_names.get(code),
                new_names.get(code) or old_names.get(code),
            )
        )
    assert_same_rows(
        stock_list.merge_listing_into_master(spark, data_dir, out_dir), expected
    )

    first_run_rows = read_csv_records(f"{out_dir}/stock_list")
    assert (
        sum(row["delisted"] == "true" for row in first_run_rows)
        == read_report(out_dir)["actions"]["delist"]
    )
    merged = records(scan_stock_master(spark, f"{out_dir}/merged_list"))
    codes_by_position = {
        row["list_pos"]: plain.normalize_code(row["stock_code"])
        for row in read_table(data_dir, "stock_master")
    }
    assert len({row["list_pos"] for row in merged}) == len(expected)
    assert all(
        codes_by_position[row["list_pos"]] == row["stock_code"]
        for row in merged
        if row["stock_code"] in old_names
    )
    rerun_dir = make_data(
        stock_master=merged, listing_pages=read_table(data_dir, "listing_pages")
    )
    stock_list.merge_listing_into_master(spark, rerun_dir, out_dir)
    assert read_csv_records(f"{out_dir}/stock_list") == first_run_rows


def test_name_history(spark, data_dir, names_by_date):
    dates, expected = list(names_by_date), []
    next_dates = dict(zip(dates, dates[1:]))
    for code in {code for names in names_by_date.values() for code in names}:
        for name, span_dates in groupby(
            dates, lambda date: names_by_date[date].get(code, "absent")
        ):
            span_dates = list(span_dates)
            if name != "absent":
                expected.append(
                    (
                        code,
                        span_dates[0],
                        next_dates.get(span_dates[-1]),
                        name,
                        len(span_dates),
                    )
                )
    assert_same_rows(stock_list.stock_name_history(spark, data_dir), expected)


def test_extra_listing_columns_are_preserved(spark, make_data, out_dir):
    html = "<table class=table-stocklist><tr><th>買賣單位<th>股份代號<th><th>股份簡稱<th>備註<tr><td>2,000<td>7<td>x<td>甲"
    stock_list.import_stock_listing(
        spark, make_data(listing_pages=[(1, dt.date(2025, 1, 1), html)]), out_dir
    )
    assert spark.read.parquet(f"{out_dir}/securities").first().other_columns == {
        "買賣單位": "2000",
        "備註": None,
    }


def test_failed_write_verification_leaves_stored_list_unchanged(
    spark, make_data, out_dir, monkeypatch
):
    stock_list.normalize_stock_master(
        spark, make_data(stock_master=[(1, "5", "甲")]), out_dir
    )
    monkeypatch.setattr(
        stock_list, "scan_stock_master", lambda *args: scan_stock_master(*args).limit(0)
    )
    with pytest.raises(RuntimeError, match="is unchanged"):
        stock_list.normalize_stock_master(
            spark, make_data(stock_master=[(1, "6", "乙")]), out_dir
        )
    assert read_csv_records(f"{out_dir}/stock_list") == [
        {"股份代號": "00005", "股份簡稱": "甲"}
    ]
