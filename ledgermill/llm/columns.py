"""Column expressions and naming helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

# A word is a run of any characters other than ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key(*content_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a content hash, so results match their rows despite duplicate or null ids."""
    content_hash = xxhash64(
        *(expr for column in content_cols for expr in (isnull(column), col(column)))
    )
    return F.struct(col("doc_id").alias("doc_id"), content_hash.alias("content"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def filter_kept_rows(
    docs: DataFrame,
    input_cols: Sequence[str],
    mark_fn: Callable[[DataFrame], DataFrame],
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``mark_fn`` flags as ``kept``, with the columns of ``docs`` and text from ``text_col``.

    Columns outside ``input_cols`` are temporarily renamed so that ``mark_fn`` cannot overwrite them.
    """
    passthrough_cols = [name for name in docs.columns if name not in input_cols]
    temp_names = {
        name: f"carried_{index}" for index, name in enumerate(passthrough_cols)
    }
    marked_df = mark_fn(
        docs.toDF(*(temp_names.get(name, name) for name in docs.columns))
    )
    # Use explode instead of a filter: predicate pushdown would recompute the expressions behind `kept`.
    kept_df = marked_df.select(
        "*", explode(when(col("kept"), array(lit(True)))).alias("passed")
    )
    source_cols = temp_names | {"text": text_col}
    return kept_df.select(*(source_cols.get(name, name) for name in docs.columns)).toDF(
        *docs.columns
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
