"""Tests for PII detection. All personal data in this module is synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ledgermill.llm import pii
from ledgermill.llm.pii_examples import generate_labelled_text
from ledgermill.llm.queries import load
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
    load_sample_rows,
)
from tests.support import records


def passes_luhn(digits):
    return (
        sum(
            int("0246813579"[int(d)] if i % 2 else d)
            for i, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_pii_matches(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def triples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return pii.fit_tagger(
        pii.generate_synthetic_examples(load(spark, sample_dir, "documents"))
    )


def test_regex_spans_match_reference_and_clean_texts_have_no_spans(
    spark, sample_dir, tagger
):
    rng = random.Random(0)
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "+",
        "_",
        " ",
        "-",
        "1.2",
        "0255",
        "256",
        "4111",
        "4111111111111111",
        "(",
        "🙂",
        "٣",
    ]
    rows = (
        load_sample_rows(sample_dir)
        + edge_case_rows()
        + [(None, "".join(rng.choices(fragments, k=25))) for _ in range(2000)]
    )
    tagged_rows = records(
        pii.find_personal_data(make_documents_df(spark, rows), tagger)
    )

    assert len(tagged_rows) == len(rows)
    for row in tagged_rows:
        assert triples(
            span for span in row["personal_data"] if span["by_pattern"]
        ) == reference_pii_matches(row["text"])
        if row["doc_id"] is not None and not re.search(
            r"@|\b\d{16}\b|\d\.\d+\.\d|\+1 ", row["text"] or ""
        ):
            assert row["personal_data"] == []
    assert_extra_columns_preserved(tagged_rows)


def test_precision_and_recall_on_held_out_spans(tagger):
    examples = [
        generate_labelled_text(random_text(seed), seed)
        for seed in range(50_000, 50_300)
    ]
    predictions = tagger(
        pa.array([example["text"] for example in examples])
    ).to_pylist()
    actual = {
        (i, span) for i, spans in enumerate(predictions) for span in triples(spans)
    }
    expected = {
        (i, span)
        for i, example in enumerate(examples)
        for span in triples(example["spans"])
    }
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


def test_detects_full_span_across_window_boundaries(tagger):
    phone_number = "(212) 555-0187"
    prefix_lengths = range(pii.STRIDE - 50, pii.STRIDE + 40)
    texts = [
        f"{random_text(0, 99)[:prefix_len]} {phone_number} {random_text(1)}"
        for prefix_len in prefix_lengths
    ]
    predictions = tagger(pa.array(texts)).to_pylist()
    assert list(map(triples, predictions)) == [
        [("phone", prefix_len + 1, prefix_len + 1 + len(phone_number))]
        for prefix_len in prefix_lengths
    ]


def test_conflicting_windows_are_merged_where_labels_agree():
    paths = np.zeros((2, pii.STRIDE + 2 * pii.MARGIN), np.uint8)
    paths[0, -pii.MARGIN - 9 : -pii.MARGIN + 3] = 2
    merged = pii.merge_window_paths(paths, np.array([True]))
    assert np.flatnonzero(merged).tolist() == list(
        range(pii.STRIDE - 9, pii.STRIDE + 3)
    )


def test_long_character_runs_take_linear_time(tagger):
    predictions = tagger(
        pa.array(["a" * 500_000 + " x@y.zz", "1" * 500_000 + ".1.1.1"])
    ).to_pylist()
    matches = [
        triples(span for span in spans if span["by_pattern"]) for spans in predictions
    ]
    assert matches == [[("email", 500_001, 500_007)], []]


def test_empty_table(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        pii.find_personal_data(
            docs_df,
            pii.fit_tagger(pii.generate_synthetic_examples(docs_df, 8), n_steps=1),
        ).count()
        == 0
    )
