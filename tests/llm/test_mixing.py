from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from ledgermill.llm.mixing import MixConfig, mix_sources, permute
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import simulate_cluster, assert_same_rows, records


def reference_mixture_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * source_sizes[source]
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_permutations_are_bijective_and_differ_by_key(spark):
    indexes_df = spark.range(1, 40).selectExpr(
        "id AS n", "explode(sequence(0, id - 1)) AS index"
    )
    permuted_cols = [
        permute(col("index"), col("n"), lit(key)).alias(name)
        for key, name in enumerate("ab")
    ]
    rows = indexes_df.select("*", *permuted_cols).collect()
    assert {(row.n, row.a) for row in rows} == {(row.n, row["index"]) for row in rows}
    assert sum(row.a == row.b for row in rows) < len(rows) / 10


def test_every_source_meets_its_target_within_the_repeat_limit(spark):
    rows = (
        edge_case_rows()
        + [(n, random_text(n, 40 + n * 9), "Zcde"[n % 4]) for n in range(80)]
        + [(99, "", "silent")]
    )
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_mixture_targets(source_sizes)
    config = MixConfig(block_words=64, shard_blocks=50)
    docs_df = make_documents_df(spark, rows)
    mix = mix_sources(docs_df, config)
    usage = records(mix.usage())
    mixed_docs = records(mix.documents(docs_df))
    slots = records(mix.slots)

    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows(
        [{name: row[name] for name in row if name != "taken"} for row in usage],
        expected,
    )
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in usage)
    words_by_source = Counter()
    words_by_doc = Counter()
    for row in mixed_docs:
        words_by_source[row["source"]] += len(split_words(row["text"]))
        words_by_doc[row["doc_id"]] += len(split_words(row["text"]))
        assert any(
            doc_id == row["doc_id"] and row["text"] in (text or "")
            for doc_id, text, _ in rows
        )
    assert all(
        abs(words_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert all(
        n == sum(row["taken"] for row in usage if row["doc_id"] == doc_id)
        for doc_id, n in words_by_doc.items()
    )
    assert sorted(row["shard"] * 50 + row["slot"] for row in slots) == list(
        range(len(slots))
    )
    assert len({row["source_no"] for row in slots if row["shard"] == 0}) > 3
    assert_extra_columns_preserved(mixed_docs)
    with simulate_cluster(spark):
        assert_same_rows(
            mix_sources(make_documents_df(spark, rows[::-1]), config).usage(), usage
        )


def test_explicit_weights_exclude_unlisted_sources(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, random_text(1, 100), "a"),
            (2, random_text(2, 100), "b"),
            (3, random_text(3, 100), None),
        ],
    )
    usage = records(
        mix_sources(docs_df, MixConfig({"a": 0.8, "b": 0.2})).usage().orderBy("doc_id")
    )
    assert [row["target"] for row in usage] == pytest.approx([240, 60, 0])
    assert [row["taken"] for row in usage] == [240, 60, 0]


def test_empty_table(spark):
    assert mix_sources(make_documents_df(spark, [])).usage().count() == 0
