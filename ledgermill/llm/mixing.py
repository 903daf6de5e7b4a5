"""Mix data sources to target weights in fixed-size word blocks, using only Spark SQL.

Each source's documents are concatenated and split into fixed-length blocks. The output is a sequence of
shards with a fixed number of slots. Each shard samples its slot count per source, a pseudorandom
permutation maps each slot's sample index within its source (``turn``) to a block, and blocks are joined
on their index. Planning uses only document sizes; texts are read again only to extract the selected spans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ledgermill.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    row_key,
    unique_column_name,
    text_or_empty,
)
from ledgermill.llm.joins import (
    broadcast_if_small,
    join_on_key,
    materialize_with_broadcast_hint,
)
from ledgermill.operators.ordered import (
    BlockedWindow,
    window_by_position,
    window_by_ranges,
)
from ledgermill.operators.relational import join_dimension
from ledgermill.sources.workspace import materialize

_SWAP_ROUNDS = 24


@dataclass(frozen=True)
class MixConfig:
    """Mixing configuration. The output has as many words as the input, unless ``max_epochs`` prevents it.

    ``weights`` maps sources to weights; omitted sources get 0. If it is a sequence, the weights are
    assigned round-robin to the sources, sorted in code point order with nulls last.
    """

    weights: Mapping[str, float] | Sequence[float] = (1, 2, 3)
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """A deterministic mixing plan whose tables share the join key ``source_no``.

    ``sources`` holds each source's ``source_size`` and ``target``. ``layout`` holds each document's ``size``
    and ``first_word`` offset within its source. ``slots`` maps each ``slot`` of each ``shard`` to a source
    ``block``, with its ``epoch`` and word count (``length``).
    """

    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    recipe: MixConfig

    def fragments(self) -> DataFrame:
        """Return the documents in each slot, with their word ranges from ``start`` to ``end`` (exclusive)."""
        first_word = col("first_word")
        block_words = self.recipe.block_words
        block_ids = sequence(
            _int_div(first_word, block_words),
            _int_div(first_word + col("size") - 1, block_words),
        )
        blocks = self.layout.filter("size > 0").withColumn("block", explode(block_ids))
        # Force a sort-merge join: Spark underestimates exploded rows and could otherwise broadcast them.
        joined = self.slots.join(blocks.hint("merge"), ["source_no", "block"])
        start = col("block") * block_words - first_word
        bounds = {
            "start": greatest(start, lit(0)),
            "end": least(start + col("length"), col("size")),
        }
        return joined.withColumns(bounds).filter("start < end").drop("length")

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` (with repeats) per input row."""
        join_keys = ["source_no", "first_word", "size"]
        words_taken = (
            self.fragments()
            .groupBy(*join_keys)
            .agg(F.sum(col("end") - col("start")).alias("taken"))
        )
        joined = self.layout.join(words_taken, join_keys, "left").join(
            self.sources, "source_no"
        )
        return joined.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixed documents, with one row per contiguous span sampled in each epoch.

        ``text`` is sliced to that span, which covers the whole text except in a source's final, partial epoch.
        """
        group_keys = ["key", "first_word", "size", "epoch"]
        running_total = F.sum(col("end") - col("start")).over(
            Window.partitionBy(*group_keys).orderBy("start")
        )
        span_groups = (
            self.fragments()
            .withColumn("n_skipped", col("end") - running_total)
            .groupBy(*group_keys, "n_skipped")
        )
        span = struct(F.min("start").alias("start"), F.max("end").alias("end"), "size")
        span_col = unique_column_name(docs, "stretch")
        key_col = unique_column_name(docs, "row_key")
        spans = span_groups.agg(span.alias(span_col)).select("key", span_col)

        deduplicated = docs.withColumn(
            key_col, row_key("source", "text")
        ).dropDuplicates([key_col])
        start = col(span_col).start
        n_words = col(span_col).end - col(span_col).start
        spaced_words = regexp_extract_all(
            "text", lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        excerpt = concat_ws(
            "", F.slice(spaced_words, (start + 1).cast("int"), n_words.cast("int"))
        )
        text = when(n_words == col(span_col)["size"], col("text")).otherwise(excerpt)
        return (
            join_on_key(deduplicated, col(key_col), spans, "inner")
            .withColumn("text", text)
            .drop(span_col, key_col)
        )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Build a mixing plan for documents with ``doc_id``, ``source`` and ``text`` columns.

    Each source contributes its target, rounded to whole words, and no word is sampled more than ``max_epochs``
    times. A null source is treated as a separate source. Null or empty texts have size 0 and are never sampled,
    long texts span multiple blocks, and duplicate rows count as separate documents.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    source = col("source").cast("string").alias("source")
    sizes = materialize(
        docs.select(row_key("source", "text").alias("key"), source, size)
    )
    weighted = materialize(_assign_weights(sizes, config))
    sources = materialize_with_broadcast_hint(
        _set_targets(weighted.drop("source"), config)
    )

    source_lookup = broadcast_if_small(
        weighted.select("source", "source_no"),
        1 + coalesce(octet_length("source"), lit(0)) / 32,
    )
    shuffled = join_dimension(sizes, source_lookup, ["source"]).withColumn(
        "lot", xxhash64(lit(config.seed), "key")
    )
    # Use about sqrt(n) window blocks, so that neither one block nor a source's block summaries make a large task.
    source_window = window_by_position(
        ["source_no"],
        "lot",
        "key",
        block_bits=64 - max(sizes.count().bit_length() // 2, 1),
    )
    with_offsets = source_window.running(shuffled, {"end_word": (F.sum, col("size"))})
    layout = with_offsets.select(
        "key", "source_no", "size", (col("end_word") - col("size")).alias("first_word")
    )
    return MixPlan(
        sources,
        materialize(layout),
        _fill_slots(_draw_slot_counts(sources, config), sources, config),
        config,
    )


def permute(index: Column, n: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. n - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any ``n`` without a lookup table.
    """

    def swap_or_not(current: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), n) - current, n)
        return when(
            xxhash64(key, round_no, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), swap_or_not
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _assign_weights(sizes: DataFrame, config: MixConfig) -> DataFrame:
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals, window = window_by_ranges(totals, [], [asc_nulls_last("source")])
    numbered = window.number(totals, "source_no")
    if isinstance(config.weights, Mapping):
        weight_map = create_map(
            *(
                lit(item)
                for name, value in config.weights.items()
                for item in (name, float(value))
            )
        )
        weight = coalesce(try_element_at(weight_map, "source"), lit(0.0))
    else:
        weight_index = pmod(col("source_no") - 1, lit(len(config.weights))).cast("int")
        weight = get(lit([float(weight) for weight in config.weights]), weight_index)
    return numbered.select("source", "source_no", "source_size", weight.alias("weight"))


def _set_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target``, ``quota`` (the rounded target), ``n_blocks`` (per epoch) and ``n_turns`` (total blocks).

    Targets are allocated by water-filling: repeatedly redistributing the excess of capped sources converges
    to one words-per-weight ratio for all uncapped sources. With the sources sorted in the order they reach
    their caps, that ratio is the maximum of the ratios obtained by capping each prefix.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * config.max_epochs
    total_words, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()
    cap_window = BlockedWindow(
        [], [cap / weight, "source_no"], floor(log1p(cap / weight) * 64)
    )
    running_sums = {"capped_words": (F.sum, cap), "capped_weight": (F.sum, weight)}
    cumulative = cap_window.running(sources.filter(weight > 0), running_sums)
    remaining_words = lit(total_words or 0) - col("capped_words") + cap
    words_per_weight = cumulative.agg(
        F.max(
            remaining_words / (lit(total_weight or 0) - col("capped_weight") + weight)
        )
    ).first()[0]

    def count_blocks(n_words: Column) -> Column:
        return _int_div(n_words + config.block_words - 1, config.block_words)

    target = least(cap.cast("double"), weight * (words_per_weight or 0.0))
    quota = F.round(target).cast("long")
    epoch_words = greatest(size, lit(1))
    n_samples = _int_div(quota, epoch_words) * count_blocks(size) + count_blocks(
        quota % epoch_words
    )
    return sources.withColumns(
        {
            "target": target,
            "quota": quota,
            "n_blocks": count_blocks(size),
            "n_turns": n_samples,
        }
    )


def _draw_slot_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Sample the number of slots allocated to each source in each shard.

    Each source gets ``n_turns`` sample ids (``ticket``), and one permutation maps all ids to slots. The counts are
    thus multinomial draws conditioned on their totals; independent draws would let small sources miss their targets.
    """
    n_samples = col("n_turns")
    slots_per_shard = config.shard_blocks
    n_slots = sources.agg(F.sum(n_samples)).first()[0] or 1
    ranges = window_by_position([], "source_no").running(
        sources.filter(n_samples > 0), {"end": (F.sum, n_samples)}
    )
    # Generate sample ids in batches to spread a large source across all partitions.
    batch_start = explode(
        sequence(col("end") - n_samples, col("end") - 1, lit(slots_per_shard))
    )
    batches = ranges.select("source_no", "end", batch_start.alias("first"))
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_id = explode(
        sequence("first", least(col("first") + slots_per_shard, col("end")) - 1)
    )
    samples = batches.repartition(n_partitions, "first").select(
        "source_no", sample_id.alias("ticket")
    )
    shard = _int_div(
        permute(col("ticket"), lit(n_slots), lit(config.seed)), slots_per_shard
    )
    return materialize(
        samples.groupBy("source_no", shard.alias("shard")).agg(
            count("*").alias("n_slots")
        )
    )


def _fill_slots(
    slot_counts: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign each slot its source's next sample index (``turn``) and the corresponding block."""
    cumulative = window_by_position(["source_no"], "shard").running(
        slot_counts, {"end": (F.sum, col("n_slots"))}
    )
    sample_index = explode(sequence(col("end") - col("n_slots"), col("end") - 1))
    n_partitions = int(
        slot_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    samples = cumulative.repartition(n_partitions, "shard").select(
        "source_no", "shard", sample_index.alias("turn")
    )
    sort_key = xxhash64(lit(config.seed), "source_no", "turn")
    slot = (
        row_number().over(
            Window.partitionBy("shard").orderBy(sort_key, "source_no", "turn")
        )
        - 1
    )

    epoch = _int_div(col("turn"), col("n_blocks"))
    index = col("turn") % col("n_blocks")
    # A source's partial block comes last in each epoch, so the word count before any sample is known without a scan.
    n_full_blocks = _int_div(col("source_size"), config.block_words)
    permuted = permute(
        index, n_full_blocks, xxhash64(lit(config.seed), "source_no", epoch)
    )
    remaining_words = (
        least("source_size", col("quota") - epoch * col("source_size"))
        - index * config.block_words
    )
    return (
        samples.withColumn("slot", slot)
        .join(sources, "source_no")
        .select(
            "shard",
            "slot",
            "source_no",
            epoch.alias("epoch"),
            when(index < n_full_blocks, permuted).otherwise(index).alias("block"),
            least(remaining_words, lit(config.block_words)).alias("length"),
        )
    )
