"""Parsing, formatting and arithmetic for statement amounts such as ``1.50亿`` or ``-3.20万``."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    create_map,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    try_divide,
    try_element_at,
    try_sum,
    when,
)

from ledgermill.functions.text import as_column

# The CJK ideographs (U+4E00 to U+9FFF) that units are written in, and the multiplier for each unit.
CJK_RANGE = r"一-鿿"
UNIT_SCALES = {"万": 1e4, "亿": 1e8, "万亿": 1e12}

# Fast-path pattern: about 90% of cells are a short decimal with at most one of these units.
PLAIN_AMOUNT = r"^-?[0-9]{1,30}+(?:\.[0-9]++)?+万?亿?\z"

# Spark's cast alone would also accept "1d", "0x1p3", "NaN" and "inf".
_DECIMAL_PATTERN = (
    r"(?U)^\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def extract_cjk(text: Column | str) -> Column:
    """Extract and concatenate all Chinese characters in a string. For an amount, this is its unit."""
    return regexp_replace(text, f"[^{CJK_RANGE}]++", "")


def parse_number(text: Column | str) -> Column:
    """Strip Chinese characters and parse the rest as a finite decimal number, or return null."""
    # Each step references the previous one only once. ``when`` guards would duplicate subexpressions
    # and make the generated code too large for the JVM to compile.
    matches = regexp_extract_all(
        regexp_replace(text, f"[{CJK_RANGE}]++", ""), lit(_DECIMAL_PATTERN)
    )
    return get(
        array_remove(array_remove(matches.cast("array<double>"), math.inf), -math.inf),
        0,
    )


def scale_by_unit(
    number: Column | str, unit: Column | str, scales: dict[str, float] = UNIT_SCALES
) -> Column:
    """Multiply by the unit's scale. Units must match exactly: ``亿元`` leaves the number unchanged."""
    scale_map = create_map(*(lit(entry) for pair in scales.items() for entry in pair))
    return as_column(number) * coalesce(
        try_element_at(scale_map, as_column(unit)), lit(1.0)
    )


def parse_amount(text: Column | str) -> Column:
    """Parse an amount string to a double, or return null for ``--``, percentages and other text.

    Amounts matching PLAIN_AMOUNT take a fast path that avoids regex replacement.
    """
    text = as_column(text)
    scale = lit(1.0)
    for unit, factor in UNIT_SCALES.items():
        scale = when(text.endswith(unit), factor).otherwise(scale)
    plain_value = rtrim(text, lit("万亿")).try_cast("double") * scale
    return when(text.rlike(PLAIN_AMOUNT), plain_value).otherwise(
        scale_by_unit(parse_number(text), extract_cjk(text))
    )


def format_amount(value: Column | str) -> Column:
    """Format a value for display: ``150000000.0`` where Spark would print ``1.5E8``."""
    value = as_column(value)
    fixed_notation = regexp_replace(
        value.cast("decimal(26, 10)").cast("string"), r"(?<=[0-9])0+\z", ""
    )
    return when(
        (F.abs(value) >= 1e7) & (F.abs(value) < 1e16), fixed_notation
    ).otherwise(value.cast("string"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, try_divide(as_column(numerator), denominator))


def clip(number: Column | str, low: float, high: float) -> Column:
    """Clip a number to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    number = as_column(number)
    return when(number < low, low).when(number > high, high).otherwise(number)


def exact_sum(number: Column | str) -> Column:
    """Sum to six decimal places so that, unlike a floating-point sum, the result is independent of row order.

    Values of magnitude 1e22 or more, which have no fractional part, are summed as floats.
    """
    decimal_value = as_column(number).try_cast("decimal(28, 6)")
    decimal_sum = try_sum(decimal_value).cast("double")
    overflow_sum = F.sum(when(decimal_value.isNull(), as_column(number)))
    return coalesce(decimal_sum + overflow_sum, decimal_sum, overflow_sum)
