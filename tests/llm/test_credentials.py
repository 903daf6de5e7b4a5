"""Tests for credential detection. All credentials in this file are fake."""

import random
import re

from ledgermill.llm.credentials import find_credentials
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    edge_case_rows,
    load_sample_rows,
)
from tests.support import records

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FAKE_ACCESS_KEY = "AKIA" + "MADEUP0TEST0KEY0"
FAKE_SECRET = "MadeUp0ForThisTest1Only2NotReal3"


def reference_strong_spans(text):
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_credential_kinds(spark, texts, **options):
    result = records(
        find_credentials(
            make_documents_df(spark, list(enumerate(texts))), **options
        ).orderBy("doc_id")
    )
    return [
        [(span["kind"], span["is_linked"]) for span in row["credentials"]]
        for row in result
    ]


def test_strong_spans_match_python_reference(spark, sample_dir):
    rng = random.Random(0)
    fragments = [
        "token",
        "SECRET",
        "Api_Key",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "🙂",
        "short",
        FAKE_ACCESS_KEY,
        "AKIA",
        "0f" * 8,
        "ſecret",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += ["token=secret: abcdefghij", f"{FAKE_ACCESS_KEY} é " * 3000, "a" * 200_000]
    rows = (
        load_sample_rows(sample_dir)
        + edge_case_rows()
        + [(None, text) for text in texts + texts[:5]]
    )
    result = records(find_credentials(make_documents_df(spark, rows)))

    assert len(result) == len(rows)
    for row in result:
        spans = [
            (span["kind"], span["start"], span["end"]) for span in row["credentials"]
        ]
        assert [
            span for span in spans if span[0] in ("assign", "access", "hex")
        ] == reference_strong_spans(row["text"])
    assert_extra_columns_preserved(result)


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        "see https://example.org and user: ann": [],
        f"build {FAKE_SECRET} passed": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET}": [("access", True), ("random", True)],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": [("access", False)],
        "[a]\nuser=ann\n[b]\npwd=tiny": [],
        "host=db.example.org:5432\nuser=ann\npwd=tiny": [
            ("host", True),
            ("account", True),
            ("password", True),
        ],
        "postgres://ann:tiny@db.example.org/x": [("url", True), ("userinfo", True)],
        f"token={FAKE_SECRET}": [("assign", False)],
    }
    assert detect_credential_kinds(spark, cases) == list(cases.values())


def test_max_link_distance_is_exact_across_bin_boundaries(spark):
    cases = [
        (offset, gap, first_index)
        for offset in range(12)
        for gap in (9, 10, 11)
        for first_index in (0, 1)
    ]
    parts = ("user=ann", "pwd=tiny")
    texts = [
        " " * offset + parts[first_index] + " " * gap + parts[1 - first_index]
        for offset, gap, first_index in cases
    ]
    assert list(map(len, detect_credential_kinds(spark, texts, reach=10))) == [
        2 * (gap <= 10) for _, gap, _ in cases
    ]


def test_empty_table(spark):
    assert find_credentials(make_documents_df(spark, [])).count() == 0
