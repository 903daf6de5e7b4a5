"""Running aggregates, row numbers and exact ranks over groups too large for one task.

A standard window processes each group in a single task. To avoid that, groups are split into
consecutive blocks. Each block is aggregated to one summary row, a prefix scan runs over each
group's summaries, and every block is then processed independently, seeded with the aggregate of
the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    first,
    floor,
    lit,
    log2,
    shiftright,
    signum,
    spark_partition_id,
    when,
)

from ledgermill.functions.text import as_column
from ledgermill.operators.relational import union_batches
from ledgermill.sources.workspace import materialize

# Amounts are bucketed on a log scale with this many blocks per doubling, so each spans about 9%.
_BLOCKS_PER_DOUBLING = 8
_SMALLEST_EXPONENT = -1075


@dataclass(frozen=True)
class BlockedWindow:
    """A window partitioned by ``keys``, sorted by ``order`` and split by a non-decreasing ``block``."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    block: Column | str

    def running(
        self,
        df: DataFrame,
        aggregates: Mapping[str, tuple[Callable[[str], Column], Column]],
        include_own: bool = True,
        with_overall: bool = False,
    ) -> DataFrame:
        """Add a running sum, min or max column for each ``name: (agg_func, value)`` entry.

        ``include_own`` controls whether the window frame includes the current row.
        ``with_overall`` also adds each aggregate over the whole group, as ``overall_<name>``.
        """
        group_window = Window.partitionBy(*self.keys)
        preceding_blocks_window = group_window.orderBy("_block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = (
            Window.partitionBy(*self.keys, "_block")
            .orderBy(desc_nulls_last("_is_seed"), *self.order)
            .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
        )
        agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}
        seed_cols = {
            name: expr.over(preceding_blocks_window) for name, expr in agg_exprs.items()
        }
        result_cols = {
            name: expr.over(running_window) for name, expr in agg_exprs.items()
        }
        if with_overall:
            seed_cols |= {
                f"overall_{name}": expr.over(group_window)
                for name, expr in agg_exprs.items()
            }
            result_cols |= {
                f"overall_{name}": first(f"overall_{name}").over(running_window)
                for name in agg_exprs
            }

        value_cols = {name: value for name, (_, value) in aggregates.items()}
        blocked_df = df.withColumns({"_block": as_column(self.block)} | value_cols)
        summary_df = blocked_df.groupBy(*self.keys, "_block").agg(
            *(agg_exprs[name].alias(name) for name in agg_exprs)
        )
        seeded_df = union_batches(
            blocked_df, summary_df.withColumns(seed_cols | {"_is_seed": lit(True)})
        )
        return (
            seeded_df.withColumns(result_cols)
            .filter(col("_is_seed").isNull())
            .drop("_block", "_is_seed")
        )

    def number(self, df: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each group as column ``name``."""
        return self.running(df, {name: (F.sum, lit(1).cast("long"))})


def window_by_position(
    keys: Sequence[str], position_col: str, *tiebreakers: str, block_bits: int = 16
) -> BlockedWindow:
    """Build a window ordered by an ordinal such as a row number, with ``2**block_bits`` values per block."""
    return BlockedWindow(
        keys, [position_col, *tiebreakers], shiftright(position_col, block_bits)
    )


def window_by_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, BlockedWindow]:
    """Range-partition ``df`` into evenly sized blocks in any order, and return it with its window.

    Range boundaries are sampled, so the result is materialized: every later use must see the same blocks.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    return materialize(partitioned_df), BlockedWindow(keys, order, "_range")


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute ``n_below``, ``n_equal`` and ``n_values`` for each distinct non-null value in its group.

    Equal values are pre-aggregated before the shuffle, so neither a large group nor a frequent value
    causes skew. Exact ranks, medians and top-k sums can all be derived from these three counts.
    """
    amount = col(value_col)
    counts_df = (
        df.filter(amount.isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n_equal"))
    )
    log_bucket = floor(
        (log2(F.abs(amount)) - _SMALLEST_EXPONENT) * _BLOCKS_PER_DOUBLING
    )
    window = BlockedWindow(
        keys, [value_col], signum(amount) * coalesce(log_bucket, lit(0))
    )
    cumulative_df = window.running(
        counts_df, {"count": (F.sum, col("n_equal"))}, with_overall=True
    )
    n_below = (col("count") - col("n_equal")).alias("n_below")
    return cumulative_df.select(
        *keys, value_col, n_below, "n_equal", col("overall_count").alias("n_values")
    )


def exact_median(value_col: str) -> Column:
    """Return an aggregate expression for a group's median over the output of `compute_value_ranks`."""

    def value_at_rank(rank: Column) -> Column:
        return F.max(when(col("n_below") < rank, col(value_col)))

    n_values = col("n_values")
    return (
        value_at_rank(shiftright(n_values + 1, 1))
        + value_at_rank(shiftright(n_values, 1) + 1)
    ) / 2
