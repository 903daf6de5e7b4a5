"""Near-duplicate detection using an exact Jaccard self-join of word shingles with count-vector R-trees.

A single tree over the whole corpus would not fit in one task and would prune poorly, so the corpus is
partitioned into blocks that are indexed separately. No step introduces false negatives:

1. Deduplicate identical sets, and filter out sets with too many shingles that occur in no other set.
2. Apply prefix filtering: two similar sets must share one of their rarest shingles. For each such shingle,
   assign the set to the block keyed by the smallest set id containing that shingle (the leader).
3. Split blocks into tiles of bounded size. Within each tile, a `CountTree` prunes pairs by an upper bound
   on their overlap, and the remaining candidates are verified.
4. If a block was split, probe all its tiles with the sets outside its largest component.

Connected components only require spanning links. `find_similar_pairs` and `count_links` verify all links
instead, which requires comparing every pair of tiles in a block. Shingles are compared as 64-bit hashes,
and whole sets as 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgermill.llm.columns import row_key, unique_column_name, text_or_empty
from ledgermill.llm.count_tree import all_links, spanning_links
from ledgermill.llm.joins import (
    KeySet,
    broadcast_if_small,
    join_on_key,
    materialize_with_broadcast_hint,
    with_group_totals,
)
from ledgermill.llm.shingle_census import compute_shingle_stats
from ledgermill.llm.shingles import compute_set_digests, build_shingle_sets
from ledgermill.llm.workers import ship_package, chunk_texts
from ledgermill.operators.components import connected_components_by_edges
from ledgermill.operators.relational import join_dimension
from ledgermill.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_intermediate_path,
    write_table,
)

_LINKS_PER_TASK = 500_000
_LINK_SCHEMA = pa.schema(
    {"high": pa.int64(), "low": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. ``tile_sets`` and ``tile_shingles`` are approximate limits on the number of sets and
    shingles per tile; neither affects the result.
    """

    percent: int = 75
    shingle_words: int = 5
    tile_sets: int = 256
    tile_shingles: int = 1 << 21


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` to documents with ``doc_id`` and ``text``.

    Each connected component of the similarity graph is identified by its smallest non-null id. A text with
    no words has no shingles and forms a singleton component. Rows with the same id but different texts are
    evaluated separately, and rows with the same id and text count as one document.
    """
    members = _assign_components(docs, config)
    return join_on_key(
        docs, row_key("text"), broadcast_if_small(members.drop("n_rows", "is_first"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each `group_near_duplicates` component."""
    members = _assign_components(docs, config)
    key_col = unique_column_name(docs, "row_key")
    # Most documents are kept, so anti-join against the smaller set of duplicate keys.
    unique_docs = KeySet(members.filter("NOT is_first OR n_rows > 1")).outside(
        docs, row_key("text")
    )
    repeated_docs = KeySet(members.filter("is_first AND n_rows > 1")).inside(
        docs, row_key("text")
    )
    return unique_docs.union(
        repeated_docs.withColumn(key_col, row_key("text"))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def find_spanning_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return verified ``(doc_id, other_id, similarity)`` pairs that span each connected component.

    The pairs explain why documents were grouped together. Documents with identical shingle sets are
    represented by their smallest id.
    """
    doc_stats, sets = _find_candidate_sets(docs, config)
    representatives = (
        doc_stats.groupBy("digest")
        .agg(F.min("key.doc_id").alias("doc_id"))
        .join(sets, "digest")
    )
    links, _ = _link_sets(sets, config)
    for endpoint, id_col in {"low": "doc_id", "high": "other_id"}.items():
        links = join_dimension(
            links,
            representatives.select("set_id", "doc_id").toDF(endpoint, id_col),
            [endpoint],
        )
    return links.select("doc_id", "other_id", "similarity").filter("similarity < 1")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full self-join as ``(doc_id, other_id, similarity)``, with the smaller id first and nulls last.

    Documents with identical shingle sets are represented by the first of them, which is paired with each of
    the others at similarity 1. Every link between two representatives is listed once, so the output can be
    quadratic: 1,000 distinct, mutually similar texts produce about 500,000 rows. The output of
    `find_spanning_pairs` stays linear.
    """
    distinct_docs, links = _self_join_sets(docs, config)
    ranked = distinct_docs.filter("size > 0").withColumn("rank", _doc_sort_key())
    members = with_group_totals(
        ranked, ["digest"], _salt(), {"first": (F.min, col("rank"))}
    )
    identical_pairs = members.filter("rank != first").select(
        "first", "rank", lit(1.0).alias("similarity")
    )
    representatives = ranked.groupBy("digest").agg(F.min("rank"))
    for endpoint, rank_col in {"low": "first", "high": "rank"}.items():
        links = join_dimension(
            links, representatives.toDF(endpoint, rank_col), [endpoint]
        )
    return identical_pairs.unionByName(links.drop("low", "high")).select(
        least("first", "rank").key.doc_id.alias("doc_id"),
        greatest("first", "rank").key.doc_id.alias("other_id"),
        "similarity",
    )


def count_links(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_links``, the number of other documents directly linked to each one, including exact duplicates.

    Exact duplicates are counted without generating their pairs. Null ids, repeated ids and empty texts are
    handled as in `group_near_duplicates`.
    """
    distinct_docs, links = _self_join_sets(docs, config)
    copy_counts = distinct_docs.groupBy("digest").agg(
        count_if(col("size") > 0).alias("n_copies")
    )
    symmetric_links = (
        links.select("low", "high")
        .union(links.select("high", "low"))
        .toDF("digest", "partner")
    )
    neighbor_counts = join_dimension(
        symmetric_links, copy_counts.toDF("partner", "n_copies"), ["partner"]
    ).drop("partner")
    n_links = greatest(F.sum("n_copies") - 1, lit(0)).alias("n_links")
    link_counts = join_dimension(
        distinct_docs,
        copy_counts.union(neighbor_counts).groupBy("digest").agg(n_links),
        ["digest"],
    )
    return join_on_key(
        docs,
        row_key("text"),
        materialize_with_broadcast_hint(link_counts.select("key", "n_links")),
    )


def _doc_sort_key() -> Column:
    return struct(isnull("key.doc_id").alias("is_unnamed"), "key")


def _salt() -> Column:
    return pmod("key.content", lit(1024))


def _self_join_sets(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct documents with their set digests, and all links as ``low`` and ``high`` digests."""
    doc_stats, candidate_sets = _find_candidate_sets(docs, config)
    digest_ids = materialize_with_broadcast_hint(
        candidate_sets.groupBy("digest").agg(F.min("set_id").alias("set_id"))
    )
    sets = candidate_sets.join(digest_ids, "set_id", "left_semi")
    own_tile = _tile_id("n_tiles", 0)
    other_tile = col("other")
    pair_id = least(own_tile, other_tile) * col("n_tiles") + greatest(
        own_tile, other_tile
    )
    tile_cols = {
        "tile": pair_id,
        "group": col("set_id"),
        "is_indexed": own_tile <= other_tile,
        "is_probing": own_tile >= other_tile,
    }
    assignments = (
        _assign_blocks(sets, config)
        .withColumn("other", _explode_tile_ids("n_tiles"))
        .withColumns(tile_cols)
    )
    links = _search_tiles(assignments, sets, config, all_links).distinct()
    for endpoint in ("low", "high"):
        links = join_dimension(
            links.withColumnRenamed(endpoint, "set_id"),
            digest_ids.withColumnRenamed("digest", endpoint),
            ["set_id"],
        )
        links = links.drop("set_id")
    return doc_stats.distinct(), materialize(links)


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize one row per distinct `row_key`, with its component and whether it sorts first in it."""
    output_path = new_intermediate_path(docs.sparkSession)
    with dropping_intermediates():
        doc_stats, sets = _find_candidate_sets(docs, config)
        _, roots = _link_sets(sets, config)
        roots = (
            roots.join(sets, "set_id")
            .groupBy("digest")
            .agg(F.min("root").alias("root"))
        )

        row_counts = doc_stats.groupBy("key", "digest", "size").agg(
            count("*").alias("n_rows")
        )
        is_unlinked = isnull("root")
        component_key = struct(
            "root", when(is_unlinked, col("digest")), when(col("size") == 0, col("key"))
        )
        members = with_group_totals(
            join_dimension(row_counts, roots, ["digest"]).withColumn(
                "component", component_key
            ),
            ["component"],
            _salt(),
            {"first": (F.min, _doc_sort_key()), "component_size": (F.sum, lit(1))},
        )
        first_key = col("first.key")
        n_shingles = col("size").alias("n_shingles")
        component_cols = [
            first_key.doc_id.alias("component_id"),
            "component_size",
            (first_key == col("key")).alias("is_first"),
        ]
        return write_table(
            members.select("key", "n_rows", n_shingles, *component_cols), output_path
        )


def _find_candidate_sets(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return shingle statistics for all documents, and the materialized sets that could have a link."""
    ship_package(docs.sparkSession)
    texts = docs.select(row_key("text").alias("key"), text_or_empty().alias("text"))
    # Counting a somewhat larger fraction of shingles than similar sets may differ in is enough to prune most sets.
    sample_fraction = min(1.6 * (101 - config.percent) / 100, 1.0)
    doc_stats, distinct_sets = compute_shingle_stats(
        texts, config.shingle_words, sample_fraction
    )
    candidates = distinct_sets.filter(
        100 * (col("size") - col("n_own")) >= config.percent * col("size")
    )
    return doc_stats, _materialize_shingle_sets(
        KeySet(candidates).inside(texts, col("key")), config
    )


def _materialize_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize the ``size``, ``digest`` and ``shingles`` of each text's set with a unique ``set_id``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                sets = build_shingle_sets(batch["text"][chunk], config.shingle_words)
                sizes = np.array([len(shingles) for shingles in sets], np.int64)
                shingles = pa.ListArray.from_arrays(
                    [0, *sizes.cumsum()], np.concatenate(sets)
                )
                yield pa.record_batch(
                    {
                        "size": sizes,
                        "digest": compute_set_digests(sets),
                        "shingles": shingles,
                    }
                )

    schema = "size long, digest struct<head: long, tail: long>, shingles array<long>"
    sets = texts.select("text").mapInArrow(shingle_batches, schema)
    return materialize(sets.withColumn("set_id", monotonically_increasing_id()))


def _assign_blocks(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign sets to blocks keyed by ``leader``, so that any two similar sets share a block.

    Uses prefix filtering: with shingles ordered from rarest to most frequent, the first shingle that two
    similar sets share is followed in each by the rest of their overlap. Shingles followed by too few others
    to reach the threshold, such as boilerplate, therefore do not create a block.
    """
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        count("*").alias("n_sets"), F.min("set_id").alias("leader")
    )
    shared_postings = join_dimension(
        postings,
        shingle_counts.filter("n_sets > 1").hint("merge"),
        ["shingle"],
        "inner",
    )
    posting_counts = shared_postings.groupBy(
        "set_id", "size", "n_sets", "leader"
    ).count()
    suffix_size = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(desc("n_sets"), desc("leader"))
    )
    prefixes = posting_counts.withColumn("n_left", suffix_size).filter(
        100 * col("n_left") >= config.percent * col("size")
    )
    members = materialize(prefixes.select("leader", "set_id", "size").distinct())
    blocks = members.groupBy("leader").agg(
        count("*").alias("n_members"), _n_tiles(config).alias("n_tiles")
    )
    return join_dimension(
        members, blocks.filter("n_members > 1").drop("n_members"), ["leader"], "inner"
    )


def _n_tiles(config: SimilarityConfig, condition: Column | bool = True) -> Column:
    """Return an aggregate expression for the number of tiles needed by the rows matching ``condition``."""
    load = greatest(lit(1 / config.tile_sets), col("size") / config.tile_shingles)
    return ceil(F.sum(when(lit(condition), least(load, lit(0.5)))))


def _tile_id(n_tiles: Column | str, seed: int) -> Column:
    return pmod(xxhash64("set_id", "leader", lit(seed)), n_tiles)


def _explode_tile_ids(n_tiles: str) -> Column:
    return explode(sequence(lit(0), col(n_tiles) - 1))


def _link_sets(
    sets: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links, and each linked ``set_id`` with the smallest id in its component as ``root``."""
    members = materialize(_assign_blocks(sets, config))
    # Hash each set to two tiles so that a large cluster of near duplicates stays connected across tiles.
    n_buckets = 2 * col("n_tiles") - 1
    tile_ids = explode(
        array_distinct(array(_tile_id(n_buckets, 0), _tile_id(n_buckets, 1)))
    )
    role_cols = {
        "group": col("set_id"),
        "is_indexed": lit(True),
        "is_probing": lit(True),
    }
    links = materialize(
        _search_tiles(
            members.withColumn("tile", tile_ids).withColumns(role_cols), sets, config
        )
    )
    roots = _find_component_roots(links)

    split_members = members.filter("n_tiles > 1")
    if split_members.isEmpty():
        return links, roots
    cross_links = materialize(
        _search_tiles(
            _build_cross_component_tiles(split_members, roots, config), sets, config
        )
    )
    links = links.union(cross_links)
    return links, roots if cross_links.isEmpty() else _find_component_roots(links)


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each linked ``set_id`` to the root of its connected component.

    Each task first contracts a bounded number of links locally, which avoids most passes over the full graph.
    """
    n_tasks = links.count() // _LINKS_PER_TASK + 1
    components = connected_components_by_edges(
        links.coalesce(n_tasks).mapInArrow(_contract_edges, "high long, low long"),
        "set_id",
    )
    return components.union(components.select("root", "root").distinct())


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for batch in batches:
        for edge in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
    nodes = list(parents)
    yield pa.record_batch(
        {
            "high": pa.array(nodes, pa.int64()),
            "low": pa.array(map(find_root, nodes), pa.int64()),
        }
    )


def _build_cross_component_tiles(
    members: DataFrame, roots: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles that compare each set outside its block's largest component with every set in the block."""
    grouped = members.join(roots, "set_id", "left").withColumn(
        "group", coalesce("root", "set_id")
    )
    grouped = materialize(grouped.drop("root"))
    group_sizes = grouped.groupBy("leader", "group").count()
    largest_groups = group_sizes.groupBy("leader").agg(
        F.max(struct("count", "group"))["group"].alias("largest")
    )
    is_outside = col("group") != col("largest")
    with_largest = join_dimension(grouped, largest_groups, ["leader"], "inner")
    probe_counts = with_largest.groupBy("leader").agg(
        _n_tiles(config, is_outside).alias("n_probes")
    )
    unresolved = join_dimension(
        with_largest, probe_counts.filter("n_probes > 0"), ["leader"], "inner"
    )

    def assign_tiles(
        df: DataFrame, index_tile: Column, probe_tile: Column, is_indexed: bool
    ) -> DataFrame:
        assigned = df.withColumn("index", index_tile).withColumn("probe", probe_tile)
        role_cols = lit(is_indexed).alias("is_indexed"), lit(not is_indexed).alias(
            "is_probing"
        )
        return assigned.select(
            "leader",
            "set_id",
            "group",
            expr("index * n_probes + probe AS tile"),
            *role_cols,
        )

    indexed = assign_tiles(
        unresolved, _tile_id("n_tiles", 0), _explode_tile_ids("n_probes"), True
    )
    return indexed.union(
        assign_tiles(
            unresolved.filter(is_outside),
            _explode_tile_ids("n_tiles"),
            _tile_id("n_probes", 1),
            False,
        )
    )


def _search_tiles(
    assignments: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    find_links: Callable = spanning_links,
) -> DataFrame:
    """Build a tree for each tile, search it and return the verified links as ``(high, low, similarity)``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        ids = tile["set_id"].to_pylist()
        groups = tile["group"].to_numpy()
        indexed, probing = (
            np.flatnonzero(tile[role].to_numpy())
            for role in ("is_indexed", "is_probing")
        )
        shingles = [shingle_set.values.to_numpy() for shingle_set in tile["shingles"]]
        matches = (
            find_links(shingles, groups, indexed, probing, config.percent)
            if len(indexed)
            else ()
        )
        links = [
            (max(ids[left], ids[right]), min(ids[left], ids[right]), similarity)
            for left, right, similarity in matches
        ]
        return pa.Table.from_pylist(
            [dict(zip(_LINK_SCHEMA.names, link)) for link in links], _LINK_SCHEMA
        )

    tile_members = assignments.select(
        "leader", "tile", "set_id", "group", "is_indexed", "is_probing"
    )
    tile_shingles = sets.select("set_id", "shingles").join(
        materialize_with_broadcast_hint(tile_members), "set_id"
    )
    return tile_shingles.groupBy("leader", "tile").applyInArrow(
        search_tile, "high long, low long, similarity double"
    )
