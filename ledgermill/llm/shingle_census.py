"""Summarize each text's shingle set and count the shingles unique to it, in a single pass over the corpus.

Most texts have too many unique shingles to be similar to any other text. A lower bound on that count is
enough to prune them, so only a range of hash values is sampled. Each task counts the shingles that are
locally unique to one of its sets, and a shuffle subtracts the few that other tasks saw in a different set.
Shingles are shuffled as arrays, and a common shingle is sent only once per input chunk.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from ledgermill.llm.shingles import (
    DIGEST_TYPE,
    find_run_starts,
    compute_set_digests,
    build_shingle_sets,
)
from ledgermill.llm.workers import chunk_texts
from ledgermill.sources.workspace import materialize

# Target bytes of text per bucket. Each bucket's shingles are sorted by a single task.
_BUCKET_BYTES = 8 << 20
# A set's owner id is the head of its digest. This sentinel marks shingles with more than one owner.
_MULTIPLE_OWNERS = 0


def compute_shingle_stats(
    texts_df: DataFrame, width: int, sample_fraction: float
) -> tuple[DataFrame, DataFrame]:
    """Return ``key``, ``size`` and ``digest`` per text, and the same plus ``n_own`` per distinct non-empty set.

    ``n_own`` is a lower bound on the number of shingles unique to the set, roughly ``sample_fraction`` times that number.
    """
    counts_df = materialize(_count_shingle_ownership(texts_df, width, sample_fraction))
    text_stats_df = counts_df.where(isnotnull("size"))
    local_counts_df = text_stats_df.where("size > 0").groupBy("owner", "digest", "size")
    local_counts_df = local_counts_df.agg(
        F.min("key").alias("key"), F.max("n_shingles").alias("n_claimed")
    )
    conflicts_df = (
        counts_df.where(isnull("size"))
        .groupBy("owner")
        .agg(F.sum("n_shingles").alias("n_refuted"))
    )
    n_unique = (col("n_claimed") - coalesce("n_refuted", lit(0))).alias("n_own")
    summary_cols = ["key", "size", "digest"]
    return text_stats_df.select(*summary_cols), local_counts_df.join(
        conflicts_df, "owner", "left"
    ).select(*summary_cols, n_unique)


def _count_shingle_ownership(
    texts_df: DataFrame, width: int, sample_fraction: float
) -> DataFrame:
    """Return one row per text with its locally unique ``n_shingles``, plus null-size rows with the conflicts to subtract."""
    max_hash = math.ceil(sample_fraction * (1 << 64)) - (1 << 63) - 1
    n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(sample_fraction * n_bytes / _BUCKET_BYTES), n_partitions)
    long_type = pa.int64()
    long_list_type = pa.list_(pa.int64())
    key_type = to_arrow_type(texts_df.schema["key"].dataType.toNullable())
    output_schema = pa.schema(
        {
            "key": key_type,
            "size": long_type,
            "digest": DIGEST_TYPE,
            "owner": long_type,
            "n_shingles": long_type,
        }
    )
    shuffle_schema = pa.schema(
        [
            *output_schema,
            ("bucket", pa.int32()),
            ("values", long_list_type),
            ("owners", long_list_type),
        ]
    )

    def count_locally_unique(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_texts(batch["text"])
        ):
            sets = build_shingle_sets(chunk["text"], width)
            digests = compute_set_digests(sets)
            samples = [
                hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
            ]
            set_ids = digests.field("head").to_numpy()
            shingles, owners = _distinct_pairs(
                np.concatenate(samples), np.repeat(set_ids, list(map(len, samples)))
            )
            run_starts = find_run_starts(shingles)
            shingles, owners = (
                shingles[run_starts],
                np.where(_is_shared(shingles), _MULTIPLE_OWNERS, owners)[run_starts],
            )

            sorted_owners = np.sort(owners)
            n_unique = sorted_owners.searchsorted(
                set_ids, "right"
            ) - sorted_owners.searchsorted(set_ids)
            summary = {
                "key": chunk["key"],
                "size": list(map(len, sets)),
                "digest": digests,
                "owner": set_ids,
            }
            round_robin_buckets = (
                set_ids[0] % n_buckets + np.arange(len(sets))
            ) % n_buckets
            yield _build_record_batch(
                shuffle_schema,
                **summary,
                n_shingles=n_unique * (set_ids != _MULTIPLE_OWNERS),
                bucket=round_robin_buckets,
            )
            yield _pack_buckets(
                shuffle_schema,
                (shingles / 2.0**64 + 0.5) / sample_fraction * n_buckets,
                shingles,
                owners,
            )

    def find_conflicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, owners = _distinct_pairs(
            *(yield from _unpack_buckets(batches, shuffle_schema))
        )
        conflicting_owners, n_conflicts = np.unique(
            owners[_is_shared(shingles)], return_counts=True
        )
        order = np.argsort(conflicting_owners % n_buckets, kind="stable")
        yield _pack_buckets(
            shuffle_schema,
            conflicting_owners[order] % n_buckets,
            n_conflicts[order],
            conflicting_owners[order],
        )

    def sum_conflicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_conflicts, owners = yield from _unpack_buckets(batches, output_schema)
        conflicting_owners, owner_indices = np.unique(owners, return_inverse=True)
        yield _build_record_batch(
            output_schema,
            owner=conflicting_owners,
            n_shingles=np.bincount(owner_indices, n_conflicts).astype(np.int64),
        )

    # Local counts depend on which texts share a chunk. Sorting keeps them deterministic across task retries.
    df = (
        texts_df.select("key", "text")
        .sortWithinPartitions("key")
        .mapInArrow(count_locally_unique, from_arrow_schema(shuffle_schema))
    )
    for step, schema in (
        (find_conflicts, shuffle_schema),
        (sum_conflicts, output_schema),
    ):
        df = df.repartitionById(n_buckets, "bucket").mapInArrow(
            step, from_arrow_schema(schema)
        )
    return df


def _pack_buckets(
    schema: pa.Schema, buckets: np.ndarray, values: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    """Pack values and their owners into one row per bucket. ``buckets`` must be sorted in ascending order."""
    buckets = buckets.astype(np.int32)
    starts = find_run_starts(buckets)
    values, owners = (
        pa.ListArray.from_arrays([*starts, len(buckets)], column)
        for column in (values, owners)
    )
    return _build_record_batch(
        schema, bucket=buckets[starts], values=values, owners=owners
    )


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Generator[pa.RecordBatch, None, np.ndarray]:
    """Yield the per-text summary rows, and return the values and owners from all `_pack_buckets` rows."""
    unpacked = [np.zeros((2, 0), np.int64)]
    for batch in batches:
        unpacked.append(
            np.stack([batch["values"].flatten(), batch["owners"].flatten()])
        )
        yield batch.select(schema.names).filter(batch["size"].is_valid())
    return np.concatenate(unpacked, axis=1)


def _distinct_pairs(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (shingle, owner) pairs and sort them by shingle. Only the few ties are also sorted by owner."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    tied = np.flatnonzero(_is_shared(shingles))
    owners[tied] = owners[tied][np.lexsort((owners[tied], shingles[tied]))]
    duplicates = np.flatnonzero(
        (shingles[1:] == shingles[:-1]) & (owners[1:] == owners[:-1])
    )
    return np.delete(shingles, duplicates), np.delete(owners, duplicates)


def _is_shared(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(sorted_values), bool)
    equals_previous[1:] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous | np.roll(equals_previous, -1)


def _build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch, filling any omitted columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema]
    return pa.record_batch(arrays, schema=schema)
