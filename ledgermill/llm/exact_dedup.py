"""Exact deduplication using most-significant-digit (MSD) radix partitioning. Compares bytes rather than hashes.

A document's radix key is its length followed by its bytes. Each level splits every unresolved group on
the next digit of that key, and a group is resolved once it has one document or no bytes remain. Digit
widths grow geometrically, so a 1 GB text needs seven levels. The first level shuffles only lengths and
prefixes; only documents that share both proceed to the next level.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    struct,
    substr,
    substring,
    translate,
    when,
    xxhash64,
)

from ledgermill.llm.columns import filter_kept_rows, unique_column_name, text_or_empty
from ledgermill.llm.joins import (
    KeySet,
    broadcast_if_small,
    join_on_key,
    with_group_totals,
)
from ledgermill.operators.relational import union_batches
from ledgermill.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_intermediate_path,
    write_table,
)

PREFIX_BYTES = 32
PREFIX_GROWTH_FACTOR = 16
_N_SALTS = 1 << 16


def normalized_text() -> Column:
    """Return the text used for comparison, with ASCII letters lowercased and all other characters unchanged."""
    return _lower_ascii(text_or_empty())


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` columns to documents with ``doc_id`` and ``text``.

    Exactly one row per duplicate group is kept: the one with the largest id, with ties broken
    arbitrarily. Null ids rank lowest. Null and empty texts belong to the same group. Texts are compared
    in full, regardless of length.
    """
    prefix_counts = docs.groupBy(_initial_radix_key().alias("key")).count()
    duplicate_prefixes = KeySet(prefix_counts.filter("count > 1"))
    default_cols = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    base_df = docs.drop(*default_cols)
    unique_df = duplicate_prefixes.outside(base_df, _initial_radix_key()).withColumns(
        default_cols
    )

    row_id_col = unique_column_name(docs, "row")
    candidates = duplicate_prefixes.inside(base_df, _initial_radix_key())
    candidates = materialize(
        candidates.withColumn(row_id_col, monotonically_increasing_id())
    )
    text_bytes = normalized_text().cast("binary")
    groups = _radix_partition(
        candidates.select(
            col(row_id_col).alias("row"), "doc_id", text_bytes.alias("rest")
        )
    )
    flags_df = groups.select(
        col("row").alias("key"),
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("winner.row")).alias("kept"),
    )
    return unique_df.union(
        join_on_key(candidates, col(row_id_col), broadcast_if_small(flags_df)).drop(
            row_id_col
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, returning the rows that `mark_duplicates` keeps with their original columns."""
    return filter_kept_rows(docs, ["doc_id", "text"], mark_duplicates)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _initial_radix_key() -> Column:
    prefix = substring(
        _lower_ascii(substring(text_or_empty(), 1, PREFIX_BYTES)).cast("binary"),
        1,
        PREFIX_BYTES,
    )
    return struct(octet_length(text_or_empty()).alias("n_bytes"), prefix.alias("head"))


def _radix_partition(texts: DataFrame) -> DataFrame:
    """Partition ``(row, doc_id, rest)`` rows level by level and return each row's ``group_size`` and ``winner``."""
    output_path = new_intermediate_path(texts.sparkSession)
    with dropping_intermediates():
        unresolved_df = texts.withColumn("path", length("rest").cast("long"))
        resolved_dfs, digit_width = [], PREFIX_BYTES * PREFIX_GROWTH_FACTOR
        while not resolved_dfs or not unresolved_df.isEmpty():
            level_df = materialize(_split_groups(unresolved_df, digit_width))
            resolved_dfs.append(
                level_df.filter("NOT is_open").select("row", "group_size", "winner")
            )
            # The winner's row id uniquely identifies the group's prefix, so earlier digits can be dropped.
            unresolved_df = level_df.filter("is_open").select(
                "row", "doc_id", "rest", col("winner.row").alias("path")
            )
            digit_width = min(digit_width * PREFIX_GROWTH_FACTOR, 1 << 30)
        return write_table(union_batches(*resolved_dfs), output_path)


def _split_groups(df: DataFrame, digit_width: int) -> DataFrame:
    digits_df = df.withColumns(
        {
            "digit": substring("rest", 1, digit_width),
            "rest": substr("rest", lit(digit_width + 1)),
        }
    )
    aggregations = {
        "group_size": (F.sum, lit(1)),
        "winner": (F.max, struct("doc_id", "row")),
    }
    # Salting spreads skewed groups across partitions. Adjacent rows share a salt so they still combine map-side.
    salt = pmod(xxhash64(shiftright("row", 10)), lit(_N_SALTS))
    grouped_df = with_group_totals(digits_df, ["path", "digit"], salt, aggregations)
    is_unresolved = (col("group_size") > 1) & (length("rest") > 0)
    remaining_bytes = when(is_unresolved, col("rest")).alias("rest")
    return grouped_df.select(
        "row",
        "doc_id",
        "group_size",
        "winner",
        is_unresolved.alias("is_open"),
        remaining_bytes,
    )
