"""Column expressions for statement types and line item labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    instr,
    struct,
    substr,
    substring_index,
    when,
)

from ledgermill.functions.text import as_column
from ledgermill.vocabulary import (
    FLOW_DATE_LABEL,
    FLOW_STATEMENTS,
    POSITION_DATE_LABEL,
    STATEMENTS,
    TOP_LINES,
)


def file_statement(file_name: Column | str) -> Column:
    """The type that a file's name claims: ``lrb_data_7.csv`` gives ``lrb``."""
    return substring_index(file_name, "_", 1)


def container_statement(class_name: Column | str) -> Column:
    """Extract the statement type from an HTML container's class name: ``content_lrb`` gives ``lrb``."""
    return substring_index(class_name, "_", -1)


def date_label(statement: Column | str) -> Column:
    """Return the expected label of the period-end date row for a statement type."""
    is_flow = as_column(statement).isin(*FLOW_STATEMENTS)
    return when(is_flow, FLOW_DATE_LABEL).otherwise(POSITION_DATE_LABEL)


def split_metric(path: Column | str) -> Column:
    """Split ``section_label`` on the first underscore. If there is none, both fields hold the label."""
    path = as_column(path)
    return struct(
        substring_index(path, "_", 1).alias("metric_group"),
        substr(path, instr(path, "_") + 1).alias("metric_name"),
    )


def is_top_line(name: str) -> Column:
    """Check whether a fact is the top-level line item defined by ``TOP_LINES[name]``."""
    statement, label = TOP_LINES[name]
    return (
        (col("statement") == statement)
        & (col("metric_group") == label)
        & (col("metric_name") == label)
    )


def statement_types_where(predicate: Callable[[str], Column]) -> Column:
    """Return a sorted array of the statement types that satisfy ``predicate``."""
    return array_compact(
        array(*(when(predicate(name), name) for name in sorted(STATEMENTS)))
    )
