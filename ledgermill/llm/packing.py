"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Sequences are filled one at a time. Each starts with the longest remaining piece, following Fleszar and
Hindi (2002), and a bitset subset-sum solver finds the combination of remaining lengths that fills it
best. Pieces are partitioned into shards of a few thousand that are packed independently, at a cost of
about one partially filled sequence per shard.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
)

from ledgermill.llm.columns import text_or_empty
from ledgermill.llm.tokens import tokenize_into_pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 4096,
    end_id: int = 1,
    shard_pieces: int = 8192,
) -> DataFrame:
    """Split documents with `tokenize_into_pieces` and assign each piece a ``sequence_id`` and ``offset``.

    Reads ``doc_id`` and ``text`` and drops other columns. Every row is packed, including duplicates and null ids.
    Offsets within a sequence are contiguous from 0. Pieces of equal length are interchangeable.
    """
    # A token is at least one byte, which gives an upper bound on the piece count without tokenizing twice.
    max_pieces = (
        docs.agg(F.sum(floor(octet_length(text_or_empty()) / max_tokens) + 1)).first()[
            0
        ]
        or 1
    )
    pieces = tokenize_into_pieces(docs, tokenizer_file, max_tokens, end_id)
    # Round-robin partitioning balances shards regardless of duplicates, and Spark makes it safe to retry.
    shards = pieces.repartition(math.ceil(max_pieces / shard_pieces))
    base_sequence_id = shiftleft(spark_partition_id().cast("long"), 32)
    unassigned = shards.withColumns(
        {"sequence_id": base_sequence_id, "offset": lit(0).cast("long")}
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        shard = pa.Table.from_batches(batch_list)
        lengths = shard["length"].to_numpy()
        sequence_id = shard["sequence_id"].to_numpy().copy()
        offset = np.zeros_like(lengths)
        for bin_index, piece_indices in enumerate(
            minimum_slack_bins(lengths.tolist(), max_tokens)
        ):
            sequence_id[piece_indices] += bin_index
            offset[piece_indices] = (
                np.cumsum(lengths[piece_indices]) - lengths[piece_indices]
            )
        assigned = shard.drop_columns(["sequence_id", "offset"]).append_column(
            "sequence_id", [sequence_id]
        )
        yield from assigned.append_column("offset", [offset]).to_batches()

    return unassigned.mapInArrow(pack_shard, unassigned.schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output to one row per sequence, with ``ids``, ``n_tokens`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    offsets = col("pieces.offset").alias("offsets")
    doc_ids = col("pieces.doc_id").alias("doc_ids")
    return grouped.select("sequence_id", "n_tokens", offsets, doc_ids, ids.alias("ids"))


def minimum_slack_bins(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin as a list of indices into ``lengths``. Every length must be between 1 and ``capacity``."""
    indices_by_length = defaultdict(list)
    for index, length in enumerate(lengths):
        indices_by_length[length].append(index)
    available_lengths = sorted(indices_by_length)

    def pop_index(length: int) -> int:
        if len(indices_by_length[length]) == 1:
            del available_lengths[bisect_left(available_lengths, length)]
        return indices_by_length[length].pop()

    while available_lengths:
        slack = capacity - available_lengths[-1]
        longest_index = pop_index(available_lengths[-1])
        yield [
            longest_index,
            *map(
                pop_index,
                _best_subset_sum(
                    _iter_candidate_lengths(
                        available_lengths, indices_by_length, slack
                    ),
                    slack,
                ),
            ),
        ]


def _iter_candidate_lengths(
    available_lengths: list[int], indices_by_length: dict[int, list[int]], slack: int
) -> Iterator[int]:
    """Yield the lengths that fit in ``slack``, longest first, to save short pieces for later bins."""
    for i in reversed(range(bisect_right(available_lengths, slack))):
        length = available_lengths[i]
        yield from [length] * min(len(indices_by_length[length]), slack // length)


def _best_subset_sum(candidates: Iterator[int], capacity: int) -> list[int]:
    """Return the subset of ``candidates`` with the largest sum that does not exceed ``capacity``.

    Bit ``n`` of ``reachable`` is set if some subset of the candidates seen so far sums to ``n``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in candidates:
        history.append((length, reachable))
        reachable |= (reachable << length) & capacity_mask
        if reachable.bit_length() > capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, reachable_before in reversed(history):
        if not (reachable_before >> total) & 1:
            selected.append(length)
            total -= length
    return selected
