"""Tests for clustering and similarity matching against brute-force pairwise comparison."""

import datetime as dt
import itertools
import math
import random
import unicodedata

import pytest
from pyspark.sql.functions import lit, monotonically_increasing_id

from ledgermill.analytics.fundamentals import PROFILE_RATIOS
from ledgermill.matching import duplicates, peers, spellings
from ledgermill.operators.components import connected_components_by_keys
from tests.plain import find_connected_components
from tests.support import (
    simulate_cluster,
    assert_same_rows,
    make_fact,
    make_fact_file_rows,
)


def test_connected_components_handles_long_chains_and_large_groups(spark):
    chain = random.Random(0).sample(range(300), 300)
    members = [
        (key, node)
        for key, pair in enumerate(itertools.pairwise(chain))
        for node in pair
    ]
    members += [(-1, node) for node in range(1000, 1500)] + [(-2, 2000), (-2, 2000)]
    components_df = connected_components_by_keys(
        spark.createDataFrame(members, "key int, node int"), ["key"], "node"
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 300), 0
    ) | dict.fromkeys(range(1001, 1500), 1000)


def test_groups_label_variants(spark, make_data):
    rng = random.Random(0)
    names = {"".join(rng.choices("ab𠀀", k=rng.randint(3, 7))) for _ in range(70)}
    names |= {
        "应收 账款",
        "应收账款",
        "应付账款",
        "ＥＢＩＴ",
        "ebit",
        "",
        " ",
        "长" * 400,
        "长" * 399 + "短",
    }
    stock_counts = {
        (statement, name): rng.randint(1, 3)
        for statement in ("lrb", "zyzb")
        for name in sorted(names)[statement == "lrb" :]
    }
    files = [
        make_fact_file_rows(
            f"{statement}_{n}",
            [
                make_fact(str(code), "24-12-31", ("g", name), "1")
                for code in range(n_stocks)
            ],
        )
        for n, ((statement, name), n_stocks) in enumerate(stock_counts.items())
    ]

    def is_fuzzy_match(left, right):
        normalized = (
            "".join(unicodedata.normalize("NFKC", name).lower().split())
            for _, name in (left, right)
        )
        shorter, longer = sorted(normalized, key=len)
        single_edits = (
            longer[:i] + shorter[i : i + n] + longer[i + 1 :]
            for i in range(len(longer))
            for n in (0, 1)
        )
        return left[0] == right[0] and (
            shorter == longer or (len(shorter) >= 5 and shorter in single_edits)
        )

    expected = [
        (
            *label,
            stock_counts[label],
            min(group, key=lambda member: (-stock_counts[member], member))[1],
            len(group),
        )
        for label, group in find_connected_components(
            stock_counts, is_fuzzy_match
        ).items()
    ]
    assert_same_rows(
        spellings.group_label_variants(spark, make_data(raw_facts=sum(files, []))),
        expected,
    )


def test_long_labels_are_compared_without_truncation(spark, make_data):
    base_name = "".join(random.Random(0).choices("应收账款", k=60_000))
    names = [
        base_name,
        "短" + base_name,
        base_name + "短",
        base_name[:30_000] + base_name[30_001:],
        base_name[:-2] + "长长",
    ]
    rows = make_fact_file_rows(
        "lrb_1", [make_fact("1", "24-12-31", ("g", name), "1") for name in names]
    )
    grouped_df = spellings.group_label_variants(spark, make_data(raw_facts=rows))
    group_sizes = dict(grouped_df.select("metric_name", "n_labels").collect())
    assert [group_sizes[name] for name in names] == [4, 4, 4, 4, 1]


@pytest.mark.parametrize(("tile_size", "max_combined"), [(3, 500), (1, 15)])
def test_similar_reports_match_exact_jaccard_with_duplicates_and_boilerplate(
    spark, tile_size, max_combined
):
    common_items = [f"common {n}" for n in range(15)]
    period_end = dt.date(2024, 12, 31)
    reports = {
        f"b{n:02d}": {
            *common_items,
            *(f"own {n // 2} {i}" for i in range(4)),
            f"last {n}",
        }
        for n in range(40)
    }
    reports |= {f"c{n:02d}": {*common_items, "copied"} for n in range(12)} | {
        "d": set(common_items),
        "e": set(common_items[:12]),
    }
    reports |= {"small a": set(common_items[:9]), "small b": set(common_items[:9])}
    rng = random.Random(0)
    reports |= {
        f"r{n:02d}": set(rng.sample([*common_items, *"vwxyz"], rng.randint(10, 19)))
        for n in range(80)
    }
    current_facts_df = spark.createDataFrame(
        [
            (period_end, code, "lrb", "line", item, 1.0)
            for code, items in reports.items()
            for item in items
        ],
        "period_end date, stock_code string, statement string, metric_name string, raw_value string, value double",
    ).withColumns(
        {"source_file": lit("lrb_1"), "row_no": monotonically_increasing_id()}
    )
    pairs = [
        (
            period_end,
            a,
            b,
            len(reports[a] & reports[b]),
            len(reports[a] & reports[b]) / len(reports[a] | reports[b]),
        )
        for a, b in itertools.combinations(
            sorted(code for code in reports if len(reports[code]) >= 10), 2
        )
    ]
    with simulate_cluster(spark):
        similar_df = duplicates.find_similar_reports(
            current_facts_df, tile_size, max_combined
        )
        assert_same_rows(similar_df, [pair for pair in pairs if pair[4] >= 0.8])


@pytest.mark.parametrize("n_stocks", [1, 4, 400])
def test_nearest_neighbours_are_exact_with_duplicates_clusters_and_outliers(
    spark, n_stocks
):
    rng = random.Random(0)

    def sample_coordinate(distribution_index):
        return [
            0.5,
            rng.gauss(0.5, 1e-7),
            rng.uniform(-1, 2),
            rng.choice([-1.0, -0.0, 0.0, 2.0]),
        ][distribution_index]

    points = {
        f"{n:05d}": [sample_coordinate(n % 4) for _ in PROFILE_RATIOS]
        for n in range(n_stocks)
    }
    expected = []
    for code, point in points.items():
        distances = (
            (math.sqrt(sum((a - b) ** 2 for a, b in zip(point, points[peer]))), peer)
            for peer in points
            if peer != code
        )
        expected += [
            (code, peer, rank, distance)
            for rank, (distance, peer) in enumerate(sorted(distances)[:5], 1)
        ]
    profiles_df = spark.createDataFrame(
        [(code, *point) for code, point in points.items()],
        ["stock_code", *PROFILE_RATIOS],
    )
    with simulate_cluster(spark):
        assert_same_rows(peers.find_nearest_neighbours(profiles_df), expected)
