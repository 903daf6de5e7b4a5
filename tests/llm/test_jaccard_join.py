import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgermill.llm.count_tree import CountTree
from ledgermill.llm.jaccard_join import (
    SimilarityConfig,
    count_links,
    drop_near_duplicates,
    group_near_duplicates,
    find_spanning_pairs,
    find_similar_pairs,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
    random_text,
    load_sample_rows,
    split_words,
)
from tests.support import simulate_cluster, records


def brute_force_components(rows, threshold_percent=75, shingle_size=5):
    """Return a Counter of each row's (doc_id, n_shingles, component_id), computed by comparing all pairs."""
    token_lists = [split_words(lower_ascii(row[1])) for row in rows]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size, 0) + bool(tokens))
        }
        for tokens in token_lists
    ]
    labels = np.arange(len(rows))
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and labels[i] != labels[j]
        ):
            n_shared = len(shingle_sets[i] & shingle_sets[j])
            if 100 * n_shared >= threshold_percent * (min_size + max_size - n_shared):
                labels[labels == labels[i]] = labels[j]
    id_label_pairs = sorted(
        ((row[0], label) for row, label in zip(rows, labels) if row[0] is not None),
        reverse=True,
    )
    component_ids = {label: doc_id for doc_id, label in id_label_pairs}
    return Counter(
        (row[0], len(shingles), component_ids.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )


def count_result_rows(rows):
    return Counter(
        (row["doc_id"], row["n_shingles"], row["component_id"]) for row in rows
    )


def test_count_tree_finds_all_similar_sets_with_few_false_positives():
    rng = np.random.default_rng(0)
    hash_sets = [
        np.unique(rng.integers(-(2**62), 2**62, size))
        for size in rng.integers(1, 400, 300)
    ]
    hash_sets += [hashes[len(hashes) // 4 :] for hashes in hash_sets[:100]]
    tree = CountTree(hash_sets)
    candidates = [set(tree.search(hashes, 75)) for hashes in hash_sets]
    assert all({i, i + 300} <= candidates[i] & candidates[i + 300] for i in range(100))
    assert sum(map(len, candidates)) < 2 * len(hash_sets)


def test_components_match_brute_force(spark, sample_dir):
    words = split_words(random_text("story", 400))
    texts = [" ".join(words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        random_text("edge", 12),
        random_text("edge", 10),
        random_text("miss", 12),
        random_text("miss", 9),
        "a b",
        "A  B",
        "a b c",
        "ab",
    ]
    rows = (
        load_sample_rows(sample_dir)
        + edge_case_rows()
        + [(6000 - i, text) for i, text in enumerate(texts)]
    )
    result = records(group_near_duplicates(make_documents_df(spark, rows)))
    assert count_result_rows(result) == brute_force_components(rows)
    assert_extra_columns_preserved(result)


def test_small_tiles_preserve_components_in_skewed_blocks(spark, monkeypatch):
    monkeypatch.setattr("ledgermill.llm.joins.BROADCAST_ROWS", 0)
    rng = random.Random(1)
    vocabulary = split_words(random_text("few", 22))
    rows = [
        (i, " ".join(rng.sample(vocabulary, rng.randint(5, 9)))) for i in range(220)
    ]
    rows += [(300 + i, f"{random_text('hot', 20)} own{i}") for i in range(110)]
    with simulate_cluster(spark):
        result = records(
            group_near_duplicates(
                make_documents_df(spark, rows), SimilarityConfig(65, 1, tile_sets=6)
            )
        )
    assert count_result_rows(result) == brute_force_components(rows, 65, 1)
    assert 20 < len({row["component_id"] for row in result}) < 210


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_drop_near_duplicates_keeps_one_row_per_component(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("ledgermill.llm.joins.BROADCAST_ROWS", broadcast_rows)
    docs_df = make_documents_df(
        spark,
        [
            (2, random_text(1)),
            (2, random_text(1)),
            (3, random_text(1) + " more"),
            (4, None),
            (5, ""),
            (None, random_text(2)),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, 4, 5, None]
    )


def test_spanning_pairs_have_representative_ids_and_exact_similarity(spark):
    docs_df = make_documents_df(
        spark,
        [
            (5, random_text("edge", 12)),
            (1, random_text("edge", 12)),
            (2, random_text("edge", 10)),
            (3, random_text(3)),
        ],
    )
    assert [
        ({*row[:2]}, row.similarity) for row in find_spanning_pairs(docs_df).collect()
    ] == [({1, 2}, 0.75)]


def test_find_similar_pairs_returns_each_pair_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr("ledgermill.llm.joins.BROADCAST_ROWS", 0)
    rng = random.Random(2)
    vocabulary = split_words(random_text("few", 13))
    token_sets = list(
        dict.fromkeys(
            frozenset(rng.sample(vocabulary, rng.randint(6, 9))) for _ in range(90)
        )
    )
    rows = [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(token_sets)]
    rows += [rows[0], (500, rows[0][1]), (None, rows[1][1]), (501, None), (502, "")]
    expected = [
        (i, j, len(token_sets[i] & token_sets[j]) / len(token_sets[i] | token_sets[j]))
        for i, j in combinations(range(len(token_sets)), 2)
        if 100 * len(token_sets[i] & token_sets[j])
        >= 65 * len(token_sets[i] | token_sets[j])
    ]
    with simulate_cluster(spark):
        result = find_similar_pairs(
            make_documents_df(spark, rows), SimilarityConfig(65, 1, tile_sets=6)
        ).collect()
    assert len(expected) > len(token_sets)
    assert Counter(map(tuple, result)) == Counter(
        [*expected, (0, 500, 1.0), (1, None, 1.0)]
    )


def test_count_links_includes_exact_duplicates_but_not_transitive_matches(spark):
    words = split_words(random_text("story", 100))
    first, middle, last = (" ".join(words[start : start + 74]) for start in (0, 10, 20))
    rows = [
        (1, first),
        (2, first),
        (2, first),
        (3, middle),
        (4, last),
        *edge_case_rows(),
    ]
    result = records(count_links(make_documents_df(spark, rows)))
    expected = {1: 2, 2: 2, 3: 3, 4: 1, -6: 1, -7: 1}
    actual = Counter((row["doc_id"], row["n_links"]) for row in result)
    assert actual == Counter((row[0], expected.get(row[0], 0)) for row in rows)
    assert_extra_columns_preserved(result)


def test_empty_table(spark):
    assert find_similar_pairs(make_documents_df(spark, [])).count() == 0
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0
