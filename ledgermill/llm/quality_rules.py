"""Rule-based quality filtering using text metrics and per-host boilerplate line removal.

Implemented entirely in Spark SQL. Only line hashes are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    isnull,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgermill.functions.grids import bind_once
from ledgermill.llm.columns import (
    WORD_PATTERN,
    filter_kept_rows,
    row_key,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from ledgermill.llm.joins import (
    broadcast_if_small,
    join_on_key,
    materialize_with_broadcast_hint,
)
from ledgermill.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_intermediate_path,
    write_table,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base quality checks, boilerplate detection and minimum remaining content."""

    min_words: int = 20
    max_repeat_percent: int = 30
    # A line is removed if its frequency across the host's distinct texts exceeds both thresholds.
    max_line_texts: int = 5
    max_line_share: float = 0.01
    # A document is rejected if line removal takes its word count below either threshold.
    min_words_left: int = 10
    min_share_left: float = 0.2


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the `compute_text_metrics` fields, ``base_failed``, the `remove_frequent_lines` columns and ``kept``.

    A document is kept unless its original text is too short or too repetitive (``base_failed``) or too
    few words remain after removing frequent lines. Null and empty texts fail. Duplicate rows all get the
    same result.
    """
    n_words = col("n_words")
    n_remaining = col("n_words") - col("n_removed_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    metrics_df = with_struct_fields(docs, compute_text_metrics(text_or_empty()))
    metrics_df = metrics_df.withColumn(
        "base_failed", (n_words < thresholds.min_words) | is_repetitive
    )
    is_below_minimum = (n_remaining < thresholds.min_words_left) | (
        n_remaining < thresholds.min_share_left * n_words
    )
    is_short_after_removal = (n_remaining < n_words) & is_below_minimum
    return remove_frequent_lines(metrics_df, host_col, thresholds).withColumn(
        "kept", ~col("base_failed") & ~is_short_after_removal
    )


def filter_by_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with the input columns and frequent lines removed."""
    return filter_kept_rows(
        docs,
        ["doc_id", "text", host_col],
        lambda df: apply_quality_rules(df, host_col, thresholds),
        "clean_text",
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``removed_lines`` (zero-based line numbers), ``n_removed_words`` and ``clean_text``.

    Lines are compared after lowercasing and normalizing runs of digits and whitespace. Duplicate texts
    count as one document, so copied articles are left for deduplication to handle. A null host is treated
    like any other host, and lines without words are never removed.
    """
    removals_path = new_intermediate_path(docs.sparkSession)
    with dropping_intermediates():
        lines_df = materialize(_hash_lines(docs, host_col))
        frequent_df = materialize_with_broadcast_hint(
            _find_frequent_lines(lines_df, thresholds)
        )
        removed_lines_df = (
            lines_df.join(frequent_df, ["host", "line"], "left_semi")
            .select("key", "line_no", "n_words")
            .distinct()
        )
        removals_df = removed_lines_df.groupBy("key").agg(
            sort_array(collect_list("line_no")).alias("removed_lines"),
            F.sum("n_words").alias("n_removed_words"),
        )
        removals_df = write_table(removals_df, removals_path)

    joined_df = join_on_key(
        docs,
        row_key(host_col, "text"),
        broadcast_if_small(removals_df, 1 + size("removed_lines") / 8),
    )
    return joined_df.withColumns(
        {
            "removed_lines": coalesce("removed_lines", array().cast("array<int>")),
            "n_removed_words": coalesce("n_removed_words", lit(0)),
            "clean_text": when(isnull("removed_lines"), text_or_empty()).otherwise(
                _remaining_text()
            ),
        }
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A duplicate line contains a word and equals an earlier line. A repeated word falls within an eight-word
    window that occurs at least twice in the text. Runs in O(n log n) for a text of length n.
    """
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": F.length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines_with_words,
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": when(
                _may_have_repeats(tokens), _count_repeated_words(tokens)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind_once(extract_words(text), build_metrics)


def _window_starts(tokens: Column) -> Column:
    return sequence(lit(1), size(tokens) - REPEAT_WINDOW + 1)


def _may_have_repeats(tokens: Column) -> Column:
    """Check whether any two windows have the same hash. Only the few texts that pass this prefilter need sorting."""

    def has_duplicate_windows(hashes: Column) -> Column:
        window_hashes = transform(
            _window_starts(hashes),
            lambda start: xxhash64(F.slice(hashes, start, REPEAT_WINDOW)),
        )
        return size(array_distinct(window_hashes)) <= size(hashes) - REPEAT_WINDOW

    token_hashes = transform(tokens, lambda word: xxhash64(word))
    return when(
        size(tokens) > REPEAT_WINDOW, bind_once(token_hashes, has_duplicate_windows)
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Sort the windows, keep those equal to a neighbour, and count the words in the union of their ranges."""

    def build_window(start: Column) -> Column:
        window_text = concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW))
        return struct(window_text.alias("wording"), start.alias("start"))

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.wording == get(sorted_windows, i - 1).wording) | (
                window.wording == get(sorted_windows, i + 1).wording
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    return bind_once(
        bind_once(
            sort_array(transform(_window_starts(tokens), build_window)),
            find_repeated_starts,
        ),
        count_covered_words,
    )


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Return one row per line with words: document ``key``, ``host``/``text``/``line`` hashes, line number and word count."""
    normalized_text = regexp_replace(lower(text_or_empty()), "[0-9]+", "0")

    def summarize_line(line: Column) -> Column:
        return bind_once(
            extract_words(line),
            lambda words: struct(
                xxhash64(words).alias("line"), size(words).alias("n_words")
            ),
        )

    hashed_df = docs.select(
        row_key(host_col, "text").alias("key"),
        xxhash64(host_col).alias("host"),
        transform(split(normalized_text, "\n"), summarize_line).alias("lines"),
    )
    exploded_df = hashed_df.withColumn("text", xxhash64("lines")).select(
        "key", "host", "text", posexplode_outer("lines").alias("line_no", "own")
    )
    return exploded_df.select("key", "host", "text", "line_no", "own.*").filter(
        "n_words > 0"
    )


def _find_frequent_lines(
    lines_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    host_counts_df = lines_df.groupBy("host").agg(
        count_distinct("text").alias("n_host_texts")
    )
    line_counts_df = lines_df.groupBy("host", "line").agg(
        count_distinct("text").alias("n_texts")
    )
    candidates_df = line_counts_df.filter(
        col("n_texts") > thresholds.max_line_texts
    ).join(materialize_with_broadcast_hint(host_counts_df), "host")
    return candidates_df.filter(
        col("n_texts") > thresholds.max_line_share * col("n_host_texts")
    ).select("host", "line")


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(
            transform(line_numbers, lambda line_no: get(lines, line_no)), "\n"
        )

    return bind_once(split(text_or_empty(), "\n"), join_remaining_lines)
