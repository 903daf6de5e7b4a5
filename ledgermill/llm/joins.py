"""Join helpers that avoid shuffling text where possible and salt skewed keys otherwise."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ledgermill.llm.columns import unique_column_name
from ledgermill.operators.relational import join_dimension
from ledgermill.sources.workspace import materialize

# Maximum number of rows to broadcast. With a few numeric columns, the hash table takes up to 80 MB.
BROADCAST_ROWS = 500_000
# Bloom filter size in 64-bit words, stored one per row. The false positive rate is 0.5% at one million keys.
SIEVE_WORDS = 500_000


def materialize_with_broadcast_hint(narrow_df: DataFrame) -> DataFrame:
    """Materialize a table of short, fixed-width rows and apply `broadcast_if_small`."""
    return broadcast_if_small(materialize(narrow_df))


def broadcast_if_small(
    materialized_df: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Hint a broadcast join if a materialized table is small enough, and a sort-merge join otherwise.

    Each row counts ``weight`` times towards the limit.
    """
    n_rows = materialized_df.agg(F.sum(lit(weight))).first()[0] or 0
    return (
        broadcast(materialized_df)
        if n_rows <= BROADCAST_ROWS
        else materialized_df.hint("merge")
    )


def join_on_key(
    rows: DataFrame, key: Column, table: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on its ``key`` column. Its other columns replace same-named columns in ``rows``."""
    key_col = unique_column_name(rows, "join_key")
    keyed = rows.withColumn(key_col, key).drop(
        *(column for column in table.columns if column != "key")
    )
    joined = keyed.join(table.withColumnRenamed("key", key_col), key_col, how)
    return joined.drop(key_col)


class KeySet:
    """A table's materialized ``key`` column, used for semi-joins and anti-joins that shuffle minimal text.

    Small key sets are broadcast. For large ones, a fixed-size Bloom filter is broadcast instead, and only rows
    that pass it are shuffled for the exact join. A saturated filter is slower but does not affect the result.
    """

    def __init__(self, table: DataFrame):
        keys_df = materialize(table.select("key"))
        if keys_df.count() <= BROADCAST_ROWS:
            self._keys = broadcast(keys_df)
            self._sieve = None
        else:
            word_index, mask = _bloom_position(col("key"))
            bloom_filter = keys_df.groupBy(word_index.alias("word")).agg(
                bit_or(mask).alias("bits")
            )
            self._keys = keys_df.hint("merge")
            self._sieve = materialize(bloom_filter)

    def inside(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is in the set. ``key`` must have the same type as the stored keys."""
        candidates = rows if self._sieve is None else self._sift(rows, key, "left_semi")
        return join_on_key(candidates, key, self._keys, "left_semi")

    def outside(self, rows: DataFrame, key: Column) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if self._sieve is None:
            return join_on_key(rows, key, self._keys, "left_anti")
        false_positives = join_on_key(
            self._sift(rows, key, "left_semi"), key, self._keys, "left_anti"
        )
        return self._sift(rows, key, "left_anti").union(false_positives)

    def _sift(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        (word_index, mask), bloom_cols = _bloom_position(key), [
            unique_column_name(rows, name) for name in self._sieve.columns
        ]
        might_contain = (col(bloom_cols[0]) == word_index) & (
            col(bloom_cols[1]).bitwiseAND(mask) == mask
        )
        return rows.join(broadcast(self._sieve.toDF(*bloom_cols)), might_contain, how)


def _bloom_position(key: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of its two bits in that word."""
    key_hash = xxhash64(key)

    def bit_mask(shift: int) -> Column:
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    return pmod(shiftright(key_hash, 12), lit(SIEVE_WORDS)), bit_mask(0).bitwiseOR(
        bit_mask(6)
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt: Column,
    aggregations: Mapping[str, tuple[Callable[[Column | str], Column], Column]],
) -> DataFrame:
    """Add a column for each ``name: (agg_fn, value)`` entry, holding the sum, min or max grouped by ``keys``.

    To avoid skew, rows are first aggregated by keys and salt. Only one partial aggregate per salt value is
    then combined for each key.
    """
    salted = rows.withColumn("_salt", salt)
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    totals = partials.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(*keys))
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return join_dimension(salted, totals, [*keys, "_salt"], "inner").drop("_salt")
