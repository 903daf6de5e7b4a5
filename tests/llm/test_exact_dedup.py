from collections import Counter, defaultdict

from ledgermill.llm import exact_dedup
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    lower_ascii,
    edge_case_rows,
)
from tests.support import simulate_cluster, records


def make_near_duplicates():
    """Build texts of equal length and prefix that differ in one character on either side of each radix digit boundary."""
    base = "x" * 9000
    variants = [
        base[:position] + "y" + base[position + 1 :]
        for position in (31, 32, 511, 512, 8703, 8704, 8999)
    ]
    texts = [
        base,
        base.upper(),
        *variants,
        variants[-1],
        "É",
        "é",
        "a b",
        "a  b",
        "A B",
        "é" * 300,
        "é" * 299 + "è",
    ]
    return list(enumerate(texts))


def test_duplicate_groups_match_python_reference(spark, monkeypatch):
    monkeypatch.setattr("ledgermill.llm.joins.BROADCAST_ROWS", 0)
    rows = (
        edge_case_rows()
        + make_near_duplicates()
        + [(1000 + i, "One Hot Text") for i in range(3000)]
    )
    expected_groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        expected_groups[lower_ascii(text)].append(doc_id)

    with simulate_cluster(spark):
        result = records(exact_dedup.mark_duplicates(make_documents_df(spark, rows)))

    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        row[:2] for row in rows
    )
    for row in result:
        ids = expected_groups[lower_ascii(row["text"])]
        assert row["group_size"] == len(ids)
        assert row["keep_id"] == max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        assert not row["kept"] or row["doc_id"] == row["keep_id"]
    assert sorted(lower_ascii(row["text"]) for row in result if row["kept"]) == sorted(
        expected_groups
    )
    assert_extra_columns_preserved(result)


def test_drop_duplicates_preserves_input_columns_with_conflicting_names(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (2, "A"), (3, None), (4, "")]
    ).selectExpr("*", "'mine' AS kept")
    deduped_df = exact_dedup.drop_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.text, row.kept) for row in deduped_df.collect()) == [
        (2, "A", "mine"),
        (4, "", "mine"),
    ]


def test_empty_table(spark):
    assert exact_dedup.mark_duplicates(make_documents_df(spark, [])).count() == 0
