"""Column expressions for wide statement tables stored as nested arrays (rows of cells).

Every company reports its own periods, so statements have no fixed schema. Storing each table in
one array value lets a single query plan reshape all of them without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    lit,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from ledgermill.functions.labels import date_label
from ledgermill.functions.text import collapse_whitespace, null_if_missing
from ledgermill.vocabulary import (
    FLOW_STATEMENTS,
    GRAND_TOTAL_MARKER,
    KEY_INDICATORS,
    STATEMENTS,
    YEAR_END_LABEL,
)

_GROUPED_NUMBER_PATTERN = (
    r"^[+-]?[0-9]++(?:,[0-9]++)++(?:\.[0-9]*+)?(?:[eE][+-]?[0-9]++)?\z"
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return get(transform(array(value), lambda bound: func(bound)), 0)


def clean_cell(text: Column) -> Column:
    """Collapse whitespace, strip thousands separators from numbers and convert missing-value markers to null."""

    def normalize(cell: Column) -> Column:
        is_number = cell.contains(",") & cell.rlike(_GROUPED_NUMBER_PATTERN)
        return when(is_number, replace(cell, lit(","))).otherwise(null_if_missing(cell))

    return when(
        text.rlike(r"(?U)[\s,]"), bind_once(collapse_whitespace(text), normalize)
    ).otherwise(null_if_missing(text))


def table_width(header_rows: Column | str, body_rows: Column | str) -> Column:
    """Return the number of cells in the table's longest row."""
    return array_max(transform(concat(header_rows, body_rows), lambda row: size(row)))


def pad_row(cells: Column, width: Column) -> Column:
    """Right-pad a row with nulls to ``width`` cells."""
    return concat(cells, array_repeat(lit(None).cast("string"), width - size(cells)))


def flatten_header(header_rows: Column, body_rows: Column) -> Column:
    """Concatenate the first two header rows with the body rows. Any further header rows are dropped."""
    return concat(F.slice(header_rows, 1, 2), body_rows)


def promote_header(rows: Column, statement: Column) -> Column:
    """Drop the title row of income and cash flow tables so that the date row comes first."""
    return when(statement.isin(*FLOW_STATEMENTS), _tail(rows)).otherwise(rows)


def label_sections(rows: Column) -> Column:
    """Convert the rows below the date row into ``(metric_path, cells)`` line items.

    A section heading repeats its text in the second cell and is not a line item itself. The rows under
    it are named ``heading_label``, up to but excluding the first that repeats the heading or is a grand total.
    """

    def parse_section(
        rows: Column, heading_pos: Column, next_heading_pos: Column
    ) -> Column:
        heading = _row_label(get(rows, heading_pos - 1))
        section_rows = F.slice(
            rows, heading_pos + 1, next_heading_pos - heading_pos - 1
        )
        is_section_end = transform(
            section_rows,
            lambda row: (_row_label(row) == heading)
            | _row_label(row).contains(GRAND_TOTAL_MARKER),
        )

        def build_line_item(row: Column, in_section: Column) -> Column:
            path = concat_ws("_", when(in_section, heading), _row_label(row))
            return struct(path.alias("metric_path"), _tail(row).alias("cells"))

        return bind_once(
            array_position(array_append(is_section_end, True), True) - 1,
            lambda section_size: transform(
                section_rows, lambda row, i: build_line_item(row, i < section_size)
            ),
        )

    def parse_all_sections(rows: Column) -> Column:
        nullable_positions = transform(
            rows, lambda row, i: when(_row_label(row) == get(row, 1), i + 1)
        )
        heading_positions = array_compact(nullable_positions)
        starts = array_prepend(heading_positions, 0)
        ends = array_append(heading_positions, size(rows) + 1)
        return flatten(
            zip_with(starts, ends, lambda start, end: parse_section(rows, start, end))
        )

    return bind_once(rows, parse_all_sections)


def transpose_periods(dates: Column, year_ends: Column) -> Column:
    """Zip the date and fiscal-year-end rows into one ``(period_raw, fiscal_year_end)`` struct per column."""
    return transform(
        dates,
        lambda date, i: struct(
            date.alias("period_raw"), get(year_ends, i).alias("fiscal_year_end")
        ),
    )


def parse_statement_table(
    statement: Column,
    header_rows: Column,
    body_rows: Column,
    width: Column | None = None,
) -> Column:
    """Parse a wide statement into a struct of ``statement``, ``problem``, ``periods`` and ``lines``.

    ``problem`` holds the validation error, or null if the table is valid. If ``width`` is given, a
    shorter date row is padded to that many columns.
    """
    has_year_end = statement != KEY_INDICATORS

    def build_result(rows: Column, lines: Column, year_end_index: Column) -> Column:
        date_row = get(rows, 0) if width is None else pad_row(get(rows, 0), width)
        validation_error = (
            when(~statement.isin(*STATEMENTS), "unknown type")
            .when(coalesce(size(header_rows), lit(0)) < 1, "no header row")
            .when(
                ~_row_label(date_row).eqNullSafe(date_label(statement)),
                "wrong date label",
            )
            .when(
                exists(rows, lambda row: _row_label(row).isNull()), "line without label"
            )
            .when(has_year_end & (year_end_index < 0), "no fiscal year end row")
        )
        return struct(
            statement.alias("statement"),
            validation_error.alias("problem"),
            transpose_periods(
                _tail(date_row), get(lines, year_end_index)["cells"]
            ).alias("periods"),
            F.filter(lines, lambda _, i: i != year_end_index).alias("lines"),
        )

    def parse_with_year_end(rows: Column, lines: Column) -> Column:
        position = when(
            has_year_end, array_position(lines["metric_path"], YEAR_END_LABEL)
        )
        return bind_once(
            position.otherwise(0).cast("int") - 1,
            lambda index: build_result(rows, lines, index),
        )

    return bind_once(
        promote_header(flatten_header(header_rows, body_rows), statement),
        lambda rows: bind_once(
            label_sections(_tail(rows)), lambda lines: parse_with_year_end(rows, lines)
        ),
    )


def _row_label(row: Column) -> Column:
    return get(row, 0)


def _tail(items: Column) -> Column:
    return F.slice(items, 2, greatest(size(items), lit(0)))
