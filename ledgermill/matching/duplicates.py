"""Exact similarity join that finds near-duplicate reports without comparing all pairs.

Identical reports are first deduplicated to one representative. Two similar representatives must share
one of their rarest items (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006), so only those
items generate candidate pairs, and lines common to all reports generate none. Each candidate is
verified, and only pairs that meet the threshold are expanded back to their duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgermill.functions.fingerprints import fingerprint, set_fingerprint
from ledgermill.operators.ordered import window_by_ranges
from ledgermill.operators.relational import join_dimension, union_batches
from ledgermill.sources.current import load_current
from ledgermill.sources.workspace import materialize

MIN_SIMILARITY = 0.8
MIN_REPORT_ITEMS = 10

# Approximate upper bound on the reports that one report matches per join key, to limit skew.
TILE_SIZE = 64

# Reports up to this size have few enough prefix items to combine them pairwise.
MAX_COMBINED_ITEMS = 500

_REPORT_KEY = ["period_end", "stock_code"]


def find_similar_reports(
    current_facts: DataFrame,
    tile_size: int = TILE_SIZE,
    max_combined: int = MAX_COMBINED_ITEMS,
) -> DataFrame:
    """Return pairs of same-period reports whose items have a Jaccard similarity of at least MIN_SIMILARITY."""
    item = struct(
        *fingerprint("period_end", "statement", "metric_name", "raw_value")
    ).alias("item")
    items = materialize(
        current_facts.filter(col("value").isNotNull())
        .select(*_REPORT_KEY, item)
        .distinct()
    )
    item_frequencies = (
        items.groupBy("item").agg(count("*").alias("frequency")).filter("frequency > 1")
    )
    shared_items = materialize(
        join_dimension(items, item_frequencies, ["item"], "inner")
    )

    # Prune early: most reports have too many unique items to reach the similarity threshold.
    candidate_reports = (
        items.groupBy(*_REPORT_KEY)
        .agg(set_fingerprint("item").alias("content"), count("*").alias("size"))
        .join(
            shared_items.groupBy(*_REPORT_KEY).agg(count("*").alias("n_repeated")),
            _REPORT_KEY,
        )
        .filter(
            (col("size") >= MIN_REPORT_ITEMS)
            & (col("n_repeated") / col("size") >= MIN_SIMILARITY)
        )
    )
    duplicates = materialize(_assign_tiles(candidate_reports, "content", tile_size))
    representatives = duplicates.filter(col("stock_code") == col("first_stock"))

    representative_items = join_dimension(
        shared_items,
        representatives.select(*_REPORT_KEY, "size", "n_repeated"),
        _REPORT_KEY,
        "inner",
    )
    candidate_pairs = _generate_candidate_pairs(
        materialize(_assign_buckets(representative_items, tile_size, max_combined)),
        tile_size,
    )
    self_pairs = representatives.filter(col("n_members") > 1).selectExpr(
        "period_end",
        "stock_code AS stock_a",
        "stock_code AS stock_b",
        "size AS n_shared",
    )
    pairs = union_batches(
        self_pairs, _count_shared_items(candidate_pairs, shared_items)
    )
    for side in ("a", "b"):
        sizes = representatives.select(*_REPORT_KEY, "size", "n_tiles")
        side_sizes = sizes.toDF(
            "period_end", f"stock_{side}", f"size_{side}", f"n_tiles_{side}"
        )
        pairs = join_dimension(pairs, side_sizes, ["period_end", f"stock_{side}"])
    similarity = col("n_shared") / (col("size_a") + col("size_b") - col("n_shared"))
    return _expand_duplicate_pairs(
        pairs.withColumn("similarity", similarity).filter(
            col("similarity") >= MIN_SIMILARITY
        ),
        duplicates,
    )


def near_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stocks with near-duplicate reports, such as secondary trading counters or pages under a wrong code."""
    return find_similar_reports(load_current(spark, data_dir))


def _assign_tiles(members: DataFrame, key: str, tile_size: int) -> DataFrame:
    """Salt each group by hashing its stocks into tiles of about ``tile_size`` rows."""
    groups = members.groupBy(key).agg(
        F.min("stock_code").alias("first_stock"), count("*").alias("n_members")
    )
    with_tile_counts = join_dimension(
        members, groups.withColumn("n_tiles", ceil(col("n_members") / tile_size)), [key]
    )
    return with_tile_counts.withColumn("tile", pmod(xxhash64("stock_code"), "n_tiles"))


def _assign_buckets(items: DataFrame, tile_size: int, max_combined: int) -> DataFrame:
    """Assign each report to blocking buckets so that any two similar reports share at least one.

    With items sorted by frequency, the rarest item that two similar reports share is within the first
    ``max_unmatched + 1`` items of each, and the second rarest within the first ``max_unmatched + 2``.
    If the first is still frequent, the bucket is keyed on both.
    """
    ordered, window = window_by_ranges(items, _REPORT_KEY, ["frequency", "item"])
    max_unmatched = col("n_repeated") - floor(col("size") * MIN_SIMILARITY)
    extended_prefix = window.number(ordered, "place").filter(
        col("place") <= max_unmatched + 2
    )
    prefix = extended_prefix.filter(col("place") <= max_unmatched + 1)
    is_rare = col("frequency") <= tile_size

    # The two size ranges overlap by the maximum size difference between similar reports.
    single_items = prefix.filter(
        is_rare | (col("size") >= max_combined * MIN_SIMILARITY)
    )
    can_combine = ~is_rare & (col("size") <= max_combined)
    second_items = extended_prefix.filter(can_combine).selectExpr(
        *_REPORT_KEY, "item AS second", "place AS second_place"
    )
    item_pairs = prefix.filter(can_combine).join(second_items, _REPORT_KEY)
    blocking_keys = union_batches(
        single_items, item_pairs.filter(col("second_place") > col("place"))
    )
    return blocking_keys.select(
        *_REPORT_KEY, xxhash64("item", "second").alias("bucket")
    )


def _generate_candidate_pairs(buckets: DataFrame, tile_size: int) -> DataFrame:
    """Return the pairs of reports that share a bucket, using a self-join salted by tile to limit skew."""
    tiled = _assign_tiles(buckets, "bucket", tile_size).filter(col("n_members") > 1)
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1)).alias("tile")
    left = tiled.select(
        "period_end", "bucket", all_tiles, col("stock_code").alias("stock_a")
    )
    right = tiled.select(
        "period_end", "bucket", "tile", col("stock_code").alias("stock_b")
    )
    pairs = left.join(right, ["period_end", "bucket", "tile"]).filter(
        col("stock_a") < col("stock_b")
    )
    return pairs.select("period_end", "stock_a", "stock_b").distinct()


def _count_shared_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    left_items = join_dimension(
        items.withColumnRenamed("stock_code", "stock_a"),
        pairs,
        ["period_end", "stock_a"],
        "inner",
    )
    shared_items = join_dimension(
        left_items,
        items.select("item", col("stock_code").alias("stock_b")),
        ["item", "stock_b"],
        "semi",
    )
    return shared_items.groupBy(*pairs.columns).agg(count("*").alias("n_shared"))


def _expand_duplicate_pairs(pairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Expand both representatives of each pair to their duplicates, using joins salted by tile."""
    for side in ("a", "b"):
        all_tiles = explode(sequence(lit(0), col(f"n_tiles_{side}") - 1))
        members = duplicates.select(
            "period_end",
            col("first_stock").alias(f"stock_{side}"),
            "tile",
            col("stock_code").alias(f"copy_{side}"),
        )
        pairs = join_dimension(
            pairs.withColumn("tile", all_tiles),
            members,
            ["period_end", f"stock_{side}", "tile"],
            "inner",
        )
    return pairs.filter(
        (col("stock_a") != col("stock_b")) | (col("copy_a") < col("copy_b"))
    ).select(
        "period_end",
        least("copy_a", "copy_b").alias("stock_a"),
        greatest("copy_a", "copy_b").alias("stock_b"),
        "n_shared",
        "similarity",
    )
