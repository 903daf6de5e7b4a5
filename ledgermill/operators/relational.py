"""Skew-tolerant joins, unions and deduplication."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, desc, lit, when


def join_dimension(
    rows: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a dimension to ``rows`` using null-safe equality on the join keys.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from
    a shuffle. A dimension that was just grouped by the key does not, so a plain join would leave the
    skewed key in one task. Null-safe keys always get their own shuffles, and a dimension that is
    small at runtime is still broadcast.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        dimension_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def top_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based row number in column ``rank``.

    Spark applies the limit in every task before the shuffle, so a skewed key shuffles at most ``n``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= n)


def get_last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by the ``order`` columns."""
    return top_rows(rows, keys, [desc(column) for column in order], 1, "_rank").drop(
        "_rank"
    )


def distinct_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of ``keys``, excluding any that contain a null."""
    return rows.select(*keys).filter(all_not_null(*keys)).distinct()


def all_not_null(*columns: str) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows found in only one table, with ``action`` insert (new only) or delete (old only)."""
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    action = when(bool_and("is_new"), "insert").when(~bool_or("is_new"), "delete")
    compared_df = combined_df.groupBy(*new_df.columns).agg(action.alias("action"))
    return compared_df.filter(col("action").isNotNull()).select(
        "action", *new_df.columns
    )


def count_rows_by(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Count the rows in each group, as ``n_rows``."""
    return rows.groupBy(*group_cols).agg(count("*").alias("n_rows"))


def collect_counts_by(rows: DataFrame, column: str) -> dict:
    """Collect row counts by a low-cardinality column, such as an outcome, into a dict for a run report."""
    return dict(sorted(count_rows_by(rows, column).collect(), key=str))
