"""Tests for column expressions against hand-computed expected values."""

import datetime as dt
import itertools

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ledgermill.functions import amounts, codes, grids, labels, periods, text
from ledgermill.operators.pages import extract_currency
from ledgermill.quality.validation import lenient_amount


def apply(spark, function, inputs):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(inputs), pa.string())}))
    return dict(df.select("text", function(col("text"))).collect())


CASES = {
    codes.normalize_code: {
        "700": "00700",
        " 5 ": "00005",
        "\u3000\t42\xa0": "00042",
        "123456": "123456",
        "700.0": "700.0",
        "-5": "-5",
        "AB1": "AB1",
        "１２": "１２",
        "": "",
        " 1234567\n": "1234567",
        "00700\n": "00700",
        None: None,
    },
    codes.parse_failure_line: {
        "00700: Fund page": ("00700", "Fund page"),
        " 5 :a: b ": ("5", "a: b"),
        ":": ("", ""),
        "00700": None,
        "00700：Fund page": None,
    },
    labels.split_metric: {
        "a_b": ("a", "b"),
        "a_b_c": ("a", "b_c"),
        "a": ("a", "a"),
        "a_": ("a", ""),
    },
    labels.file_statement: {"lrb_data_7.csv": "lrb", "lrb.csv": "lrb.csv", "_lrb": ""},
    labels.container_statement: {"content_xjllb": "xjllb"},
    amounts.extract_cjk: {"约3亿元": "约亿元", "12%": "", None: None},
    amounts.parse_amount: {
        "1.5亿": 1.5e8,
        "-3万": -3e4,
        "1.25万亿": 1.25e12,
        "250": 250,
        "2亿元": 2,
        "10港元": 10,
        "1.1亿": 110000000.00000001,
        " +.5万 ": 5e3,
        "1e3": 1e3,
        "1万2": 12e4,
        "3亿万": 3,
        "--": None,
        "12%": None,
        "1,234万": None,
        "亿": None,
        "inf": None,
        "NaN": None,
        "1d": None,
        "0x1p3": None,
        "1e999": None,
        "１２万": None,
        "": None,
        None: None,
    },
    lenient_amount: {
        "1,234.5万": 1.2345e7,
        "(3万)": -3e4,
        "(-3)": 3,
        "−2 百万": -2e6,
        "2亿元": 2e8,
        "12.5%": 0.125,
        "1千万港元": 1e7,
        "1e3": None,
        "((3))": None,
        "(3": None,
        "3万万": None,
        "()": None,
    },
    periods.parse_period_end: {
        "24-06-30": dt.date(2024, 6, 30),
        "24-6-3": dt.date(2024, 6, 3),
        "99-12-31": dt.date(2099, 12, 31),
        "24-02-30": None,
        "2024-12-31": None,
        "24/12/31": None,
        "24-12": None,
        None: None,
    },
    periods.fiscal_month: {
        "12-31": 12,
        "03-31": 3,
        "6": 6,
        "--": None,
        "12月": None,
        None: None,
    },
    grids.clean_cell: {
        " a \n\xa0b ": "a b",
        "1,234.5": "1234.5",
        "-1,000": "-1000",
        "1,234万": "1,234万",
        "a,b": "a,b",
        " N/A ": None,
        "\u3000": None,
        "--": "--",
        None: None,
    },
    extract_currency: {
        "币种：港元": "港元",
        "单位：元 币种： 人民币\n": "人民币",
        None: None,
    },
    text.fold_label: {"Ａ b（净）": "ab(净)", None: None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert apply(spark, function, CASES[function]) == CASES[function]


def test_parse_amount_fast_paths_match_general_path(spark):
    inputs = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("1.-万亿元% ", repeat=n)
    ]

    def parse_without_fast_paths(raw_value):
        return amounts.scale_by_unit(
            amounts.parse_number(raw_value), amounts.extract_cjk(raw_value)
        )

    assert apply(spark, amounts.parse_amount, inputs) == apply(
        spark, parse_without_fast_paths, inputs
    )


def test_format_amount_avoids_scientific_notation(spark):
    inputs = [
        "150000000.0",
        "-110000000.00000001",
        "1250000000000.0",
        "10000000.5",
        "0.025",
        "0.0",
        None,
    ]
    formatted = apply(
        spark, lambda value: amounts.format_amount(value.cast("double")), inputs
    )
    assert formatted == {text: text for text in inputs}


def test_page_url_substitutes_code_literally(spark):
    urls = apply(
        spark, lambda code: codes.page_url(code, "x?q=%20&c={code}"), ["$1", None]
    )
    assert urls == {"$1": "x?q=%20&c=$1", None: None}


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        "2025-01-31T23:59:59Z": dt.date(2025, 1, 31),
        "1969-12-31T23:00:00Z": dt.date(1969, 12, 31),
    }
    assert (
        apply(
            spark,
            lambda timestamp: periods.utc_date(timestamp.cast("timestamp")),
            expected,
        )
        == expected
    )
