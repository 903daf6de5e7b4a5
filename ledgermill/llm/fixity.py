"""Fixity audit of replicated WARC files using Merkle trees.

Each replica's files are read once. A leaf hashes one byte range together with the records that start
in it, and a parent hashes its children in order. The audit compares root hashes across replicas and
descends only into mismatched subtrees, so join sizes scale with the amount of corruption rather than
the size of the archive.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.llm import warc
from ledgermill.llm.joins import broadcast_if_small
from ledgermill.operators.relational import union_batches
from ledgermill.sources.workspace import materialize

# A node has 2 ** FAN_OUT_BITS children.
FAN_OUT_BITS = 4

_RECORD_TYPE = pa.struct(
    [
        *map(warc.RECORD_SCHEMA.field, ("offset", "length", "record_id", "url")),
        ("digest", pa.binary()),
    ]
)
_LEAF_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "node": pa.int64(),
        "hash": pa.string(),
        "length": pa.int64(),
        "records": pa.list_(_RECORD_TYPE),
    }
)


def audit_replicas(
    spark: SparkSession, replicas: Mapping[str, str], leaf_bytes: int = 1 << 16
) -> DataFrame:
    """Compare directories, keyed by replica name, that should contain the same files. Return one row per ``finding``:

    - ``identical``: all replicas that have this ``file`` have the same ``root`` hash.
    - ``missing_file``: the file is missing or empty in this ``replica``.
    - ``damaged_record``: the replica has no intact copy of the record at ``offset``; those in ``intact_in`` do.
    - ``differing_bytes``: the replicas differ in this byte range for another reason, such as records
      shifted by earlier corruption, or bytes outside any record.

    If replicas contain different valid records, each is reported as missing the other's records. Empty
    directories produce no rows.
    """
    levels = build_merkle_trees(spark, replicas, leaf_bytes)
    roots = materialize(
        levels[-1]
        .groupBy("file")
        .agg(
            sort_array(collect_list("replica")).alias("holders"),
            when(F.min("hash") == F.max("hash"), F.min("hash")).alias("root"),
            F.max("length").alias("length"),
        )
    )
    mismatches = materialize(
        roots.where(isnull("root")).select(
            "file", "holders", lit(0).cast("long").alias("node")
        )
    )
    for level in reversed(levels[:-1]):
        mismatches = materialize(
            _find_mismatched_nodes(
                _get_suspect_children(
                    level, mismatches, shiftright("node", FAN_OUT_BITS)
                )
            )
        )
    leaves = materialize(_get_suspect_children(levels[0], mismatches, col("node")))
    damaged_records = _find_damaged_records(leaves)

    missing_replica = explode(array_except(lit(list(replicas)), "holders")).alias(
        "replica"
    )
    file_cols = ["file", lit(0).cast("long").alias("offset"), "length", "root"]
    intact_replicas = when(isnotnull("root"), col("holders")).alias("intact_in")
    findings = {
        "identical": roots.where(isnotnull("root")).select(*file_cols, intact_replicas),
        "missing_file": roots.select(*file_cols, intact_replicas, missing_replica),
        "damaged_record": damaged_records,
        "differing_bytes": _find_unexplained_ranges(
            leaves, damaged_records, leaf_bytes
        ),
    }
    report = union_batches(
        *(df.withColumn("finding", lit(name)) for name, df in findings.items())
    )
    return report.select(
        "file",
        "finding",
        "replica",
        "offset",
        "length",
        "record_id",
        "url",
        "intact_in",
        "root",
    )


def build_merkle_trees(
    spark: SparkSession, replicas: Mapping[str, str], leaf_bytes: int
) -> list[DataFrame]:
    """Return one materialized DataFrame per tree level, leaves first, with ``replica``, ``file``, ``node`` and ``hash``."""
    split_bytes = max(warc.SPLIT_BYTES // leaf_bytes, 1) * leaf_bytes
    splits_by_replica = {
        name: warc.list_splits(spark, path, split_bytes)
        for name, path in replicas.items()
    }
    splits = union_batches(
        *(df.withColumn("replica", lit(name)) for name, df in splits_by_replica.items())
    )

    def hash_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, split in warc.open_splits(batches):
            yield pa.RecordBatch.from_pylist(
                [row | leaf for leaf in _hash_leaves(split, leaf_bytes)], _LEAF_SCHEMA
            )

    levels = [
        materialize(splits.mapInArrow(hash_splits, from_arrow_schema(_LEAF_SCHEMA)))
    ]
    max_node = levels[0].agg(F.max("node")).first()[0]
    while max_node:
        child_hashes = sort_array(collect_list(struct("node", "hash")))["hash"]
        by_parent = levels[-1].groupBy(
            "replica", "file", shiftright("node", FAN_OUT_BITS).alias("node")
        )
        parent_hash = sha2(concat_ws(" ", lit("node"), child_hashes), 256).alias("hash")
        levels.append(
            materialize(by_parent.agg(parent_hash, F.sum("length").alias("length")))
        )
        max_node >>= FAN_OUT_BITS
    return levels


def _hash_leaves(split: warc.Split, leaf_bytes: int) -> Iterator[dict]:
    records_by_leaf = defaultdict(list)
    for record in split.records():
        records_by_leaf[record["offset"] // leaf_bytes].append(
            {name: record[name] for name in _RECORD_TYPE.names}
        )
    for offset in range(0, len(split.content), leaf_bytes):
        node, chunk = (split.start + offset) // leaf_bytes, split.content[
            offset : offset + leaf_bytes
        ]
        digests = [
            hashlib.sha256(chunk).digest(),
            *(record["digest"] for record in records_by_leaf[node]),
        ]
        leaf_hash = hashlib.sha256(b"leaf" + b"".join(digests)).hexdigest()
        yield {
            "node": node,
            "hash": leaf_hash,
            "length": len(chunk),
            "records": records_by_leaf[node],
        }


def _get_suspect_children(
    level: DataFrame, mismatches: DataFrame, parent_id: Column
) -> DataFrame:
    """Return the nodes of a level whose ``parent_id`` is in ``mismatches``, adding their file's ``holders``."""
    row_weight = (
        1 + (octet_length("file") + octet_length(array_join("holders", ""))) / 32
    )
    parents = broadcast_if_small(mismatches, row_weight).withColumnRenamed(
        "node", "parent"
    )
    return level.withColumn("parent", parent_id).join(parents, ["file", "parent"])


def _find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
    is_mismatch = (F.min("hash") != F.max("hash")) | (count("*") < size("holders"))
    return (
        nodes.groupBy("file", "holders", "node")
        .agg(is_mismatch.alias("differs"))
        .where("differs")
        .drop("differs")
    )


def _find_damaged_records(leaves: DataFrame) -> DataFrame:
    """Return one row per record and replica that lacks an intact copy of it.

    Records are matched by digest rather than offset, so those that have only shifted are not reported.
    """
    replica_records = leaves.select(
        "file", "holders", "replica", explode("records").alias("record")
    )
    records = replica_records.groupBy("file", "holders", "record.digest").agg(
        sort_array(collect_set("replica")).alias("intact_in"),
        F.min("record").alias("record"),
    )
    damaged_replica = explode(array_except("holders", "intact_in")).alias("replica")
    return records.select("file", "record.*", "intact_in", damaged_replica).drop(
        "digest"
    )


def _find_unexplained_ranges(
    leaves: DataFrame, damaged_records: DataFrame, leaf_bytes: int
) -> DataFrame:
    first_leaf = expr(f"offset div {leaf_bytes}")
    last_leaf = expr(f"(offset + length - 1) div {leaf_bytes}")
    damaged_leaves = damaged_records.select(
        "file", explode(sequence(first_leaf, last_leaf)).alias("node")
    )
    ranges = leaves.groupBy("file", "node").agg(F.max("length").alias("length"))
    unexplained_ranges = ranges.join(
        damaged_leaves.hint("merge"), ["file", "node"], "left_anti"
    )
    return unexplained_ranges.select(
        "file", (col("node") * leaf_bytes).alias("offset"), "length"
    )
