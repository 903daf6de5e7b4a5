from collections import Counter

import pytest
from pyspark.sql.functions import col

from ledgermill.llm import joins
from ledgermill.llm.columns import row_key
from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.support import settings


@pytest.mark.parametrize(
    ("broadcast_rows", "sieve_words"), [(1000, 1000), (0, 1000), (0, 2)]
)
def test_key_set_splits_rows_exactly_regardless_of_filter_saturation(
    spark, monkeypatch, broadcast_rows, sieve_words
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    rows = edge_case_rows() + [
        (doc_id, f"text {doc_id}", "abc"[doc_id % 3]) for doc_id in range(300)
    ]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "1 AS word", "2 AS Bits")
    key = row_key("text")
    key_set = joins.KeySet(docs_df.filter("source = 'b'").select(key.alias("key")))
    matched_df = key_set.inside(docs_df, key)
    unmatched_df = key_set.outside(docs_df, key)

    assert matched_df.columns == unmatched_df.columns == docs_df.columns
    assert Counter(row[:3] for row in matched_df.collect()) == Counter(
        row for row in rows if row[2] == "b"
    )
    assert Counter(row[:3] for row in unmatched_df.collect()) == Counter(
        row for row in rows if row[2] != "b"
    )


def count_shuffled_rows(plan):
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_key_set_above_broadcast_threshold_shuffles_few_unmatched_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    key_set = joins.KeySet(spark.range(1000).toDF("key"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        unmatched_df = key_set.outside(spark.range(50_000), col("id"))
        assert len(unmatched_df.collect()) == 49_000
        assert (
            2000
            <= count_shuffled_rows(unmatched_df._jdf.queryExecution().executedPlan())
            < 2100
        )
