"""Fuzzy matching of line item labels with near-identical spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    countDistinct,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
)

from ledgermill.functions.fingerprints import fingerprint
from ledgermill.functions.text import fold_label
from ledgermill.operators import facts
from ledgermill.operators.components import connected_components_by_keys
from ledgermill.operators.relational import join_dimension
from ledgermill.sources.tables import load
from ledgermill.sources.workspace import materialize

# In shorter labels, a single-character edit changes the meaning.
MIN_FUZZY_LENGTH = 5


def generate_edit_patterns(labels: DataFrame) -> DataFrame:
    """Fingerprint each label's exact ``form`` and, if it is long enough, its single-wildcard patterns.

    A wildcard either replaces a character or is inserted. Two forms are within edit distance one if and
    only if they share a pattern, so no pairwise comparison is needed. Each pattern is identified by running
    fingerprints of the prefix and suffix around its wildcard, so the cost is linear in label length.
    """
    char_index, length = col("at"), col("length")

    def running_fingerprint(position: Column, include_current: bool) -> list[Column]:
        running_window = (
            Window.partitionBy("label_id")
            .orderBy(position)
            .rowsBetween(Window.unboundedPreceding, include_current - 1)
        )
        return [
            coalesce(bit_xor(hash_part).over(running_window), lit(0))
            for hash_part in fingerprint("character", position)
        ]

    # A sentinel space, which a normalized form never contains, adds a row for the wildcard after the last character.
    characters = posexplode(split(concat("form", lit(" ")), "")).alias(
        "at", "character"
    )
    fuzzy_labels = (
        labels.withColumn("length", F.length("form"))
        .filter(length >= MIN_FUZZY_LENGTH)
        .repartition("label_id")
    )
    char_rows = fuzzy_labels.select(
        "label_id", "statement", "length", characters
    ).withColumn("from_end", length - char_index)
    pattern_hashes = (
        fingerprint(
            "statement",
            *running_fingerprint(char_index, False),
            *running_fingerprint(col("from_end"), is_insertion),
        )
        for is_insertion in (True, False)
    )
    wildcard_patterns = char_rows.select(
        "label_id", array(*map(struct, pattern_hashes)).alias("gaps")
    )
    exact_patterns = labels.select("label_id", *fingerprint("statement", "form"))
    return exact_patterns.union(wildcard_patterns.select("label_id", inline("gaps")))


def cluster_labels(raw_facts: DataFrame) -> DataFrame:
    """Cluster spelling variants and return each label with its cluster's most used label and size."""
    n_stocks = countDistinct("stock_code").alias("n_stocks")
    label_counts = (
        facts.get_fact_versions(raw_facts)
        .groupBy("statement", "metric_name")
        .agg(n_stocks)
    )
    key_columns = {
        "form": fold_label("metric_name"),
        "label_id": monotonically_increasing_id(),
    }
    labels = materialize(label_counts.withColumns(key_columns))

    patterns = generate_edit_patterns(labels)
    components = connected_components_by_keys(
        patterns, patterns.drop("label_id").columns, "label_id"
    )
    clustered_labels = labels.join(components, "label_id", "left").withColumn(
        "root", coalesce("root", "label_id")
    )
    clusters = clustered_labels.groupBy("root").agg(
        min_by("metric_name", struct(-col("n_stocks"), "metric_name")).alias(
            "main_label"
        ),
        count("*").alias("n_labels"),
    )
    return join_dimension(clustered_labels, clusters, ["root"]).select(
        *label_counts.columns, "main_label", "n_labels"
    )


def group_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-identical spellings of line item labels as candidates for merging."""
    return cluster_labels(load(spark, data_dir, "raw_facts"))
