"""Exact k-nearest-neighbour search over business profiles, without comparing all pairs.

A profile's neighbours along a Z-order curve give a search radius guaranteed to contain enough stocks.
The curve is also split into leaves of sixteen stocks, which are indexed by a tree of bounding boxes.
Each profile traverses only the boxes within its radius. Leaf size stays bounded even in dense regions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    sort_array,
    sqrt,
    struct,
    transform,
)

from ledgermill.analytics.fundamentals import (
    PROFILE_RATIOS,
    PROFILE_RANGE,
    build_business_profiles,
    load_fundamentals,
)
from ledgermill.operators.ordered import window_by_ranges
from ledgermill.operators.relational import join_dimension, top_rows
from ledgermill.sources.workspace import materialize

_LOW = PROFILE_RANGE[0]
_SPAN = PROFILE_RANGE[1] - PROFILE_RANGE[0]
_CURVE_BITS = 15
_CURVE_WINDOW_PER_PEER = 3
_FAN_OUT = 16
# Tree levels with at most this many bounding boxes (nine numbers each) are broadcast.
_MAX_BROADCAST_BOXES = 100_000

# Added to each radius so that rounding errors cannot exclude a neighbour and no search region has zero size.
_EPSILON = 1e-12


def distance_to(other: Sequence[Column | float]) -> Column:
    """Return the Euclidean distance between a row's PROFILE_RATIOS and another profile."""
    deltas = [
        col(name) - other_value for name, other_value in zip(PROFILE_RATIOS, other)
    ]
    return sqrt(sum(delta * delta for delta in deltas))


def find_nearest_neighbours(profiles: DataFrame, n_peers: int = 5) -> DataFrame:
    """Return the ``n_peers`` nearest other stocks for each row of `build_business_profiles`, breaking ties by code."""
    # Adding zero normalizes -0.0 to 0.0, so that equal profiles group together.
    stocks = materialize(
        profiles.select(
            "stock_code", *((col(name) + 0.0).alias(name) for name in PROFILE_RATIOS)
        )
    )
    # Self-matches are only removed at the end. Among identical profiles, only the lowest codes can be peers.
    n_nearest = n_peers + 1
    eligible = top_rows(stocks, PROFILE_RATIOS, ["stock_code"], n_nearest, "copy")
    indexed_stocks = materialize(_assign_z_order_leaves(eligible, n_nearest))

    peer_columns = (col(name).alias(f"peer_{name}") for name in PROFILE_RATIOS)
    leaf_members = indexed_stocks.select(
        "node", *peer_columns, col("stock_code").alias("peer_code")
    )
    candidates = (
        join_dimension(
            _find_leaves_within_radius(indexed_stocks),
            leaf_members.hint("merge"),
            ["node"],
            "inner",
        )
        .withColumn(
            "distance", distance_to([col(f"peer_{name}") for name in PROFILE_RATIOS])
        )
        .filter(col("distance") <= col("radius"))
    )
    sort_columns = ["distance", "peer_code"]
    nearest_per_profile = top_rows(
        candidates.select(*PROFILE_RATIOS, *sort_columns),
        PROFILE_RATIOS,
        sort_columns,
        n_nearest,
        "place",
    )
    peers = join_dimension(stocks, nearest_per_profile, PROFILE_RATIOS).filter(
        col("peer_code") != col("stock_code")
    )
    ranked = top_rows(peers, ["stock_code"], ["place"], n_peers, "peer_rank")
    return ranked.select("stock_code", "peer_code", "peer_rank", "distance")


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's five nearest peers by margins, leverage and asset turnover."""
    return find_nearest_neighbours(
        build_business_profiles(load_fundamentals(spark, data_dir))
    )


def _assign_z_order_leaves(eligible: DataFrame, n_nearest: int) -> DataFrame:
    """Assign each stock a leaf ``node`` and a search ``radius`` containing at least ``n_nearest`` stocks."""
    sort_columns = ["z", *PROFILE_RATIOS, "copy"]
    z_ordered, window = window_by_ranges(
        eligible.withColumn("z", _z_order()), [], sort_columns
    )
    half_width = _CURVE_WINDOW_PER_PEER * n_nearest
    neighbour_window = (
        Window.partitionBy(window.block)
        .orderBy(*sort_columns)
        .rowsBetween(-half_width, half_width)
    )
    distances = transform(
        "beside", lambda other: distance_to([other[name] for name in PROFILE_RATIOS])
    )
    max_distance = lit(_SPAN * math.sqrt(len(PROFILE_RATIOS)))
    radius = (
        coalesce(get(sort_array(distances), n_nearest - 1), max_distance) + _EPSILON
    )
    return (
        window.number(z_ordered, "position")
        .withColumn(
            "beside", collect_list(struct(*PROFILE_RATIOS)).over(neighbour_window)
        )
        .withColumn("node", floor((col("position") - 1) / _FAN_OUT))
        .select("stock_code", "copy", *PROFILE_RATIOS, "node", radius.alias("radius"))
    )


def _find_leaves_within_radius(indexed_stocks: DataFrame) -> DataFrame:
    """Pair each distinct profile with every leaf ``node`` whose bounding box is within its search radius."""
    bound_functions = {"low": F.min, "high": F.max}
    boxes = indexed_stocks.select(
        "node",
        *(
            col(name).alias(f"{side}_{name}")
            for side in bound_functions
            for name in PROFILE_RATIOS
        ),
    )
    bound_aggs = [
        agg(f"{side}_{name}").alias(f"{side}_{name}")
        for side, agg in bound_functions.items()
        for name in PROFILE_RATIOS
    ]
    levels, n_boxes = [], indexed_stocks.count()
    while not levels or n_boxes > _FAN_OUT:
        level = materialize(boxes.groupBy("node").agg(*bound_aggs))
        n_boxes = math.ceil(n_boxes / _FAN_OUT)
        levels.append(
            broadcast(level) if n_boxes <= _MAX_BROADCAST_BOXES else level.hint("merge")
        )
        boxes = level.withColumn("node", floor(col("node") / _FAN_OUT))

    closest_in_box = [
        least(greatest(name, f"low_{name}"), col(f"high_{name}"))
        for name in PROFILE_RATIOS
    ]
    children = explode(
        sequence(col("node") * _FAN_OUT, (col("node") + 1) * _FAN_OUT - 1)
    )
    queries = indexed_stocks.filter("copy = 1").select(
        *PROFILE_RATIOS, "radius", lit(0).cast("long").alias("node")
    )
    for level in reversed(levels):
        with_child_boxes = join_dimension(
            queries.withColumn("node", children), level, ["node"], "inner"
        )
        queries = with_child_boxes.filter(
            distance_to(closest_in_box) <= col("radius")
        ).select(*queries.columns)
    return queries


def _z_order() -> Column:
    """Interleave the bits of the four coordinates. Parsing binary digits as hexadecimal spaces them four bits apart."""
    quantized = (
        floor((col(name) - _LOW) / _SPAN * (2**_CURVE_BITS - 1))
        for name in PROFILE_RATIOS
    )
    return sum(
        shiftleft(conv(F.bin(coordinate), 16, 10).cast("long"), axis)
        for axis, coordinate in enumerate(quantized)
    )
