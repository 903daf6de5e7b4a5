import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgermill.llm.quality_classifier import (
    KnnQualityModel,
    fit_quality_model,
    score_quality,
)
from ledgermill.llm.queries import quality_scores
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import records


def test_held_out_accuracy(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{large_dir}/labels.parquet").to_pylist()
    }
    held_out_rows = [
        row
        for row in records(quality_scores(spark, large_dir))
        if row["held_out"] and row["doc_id"] in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out_rows
                    if labels[row["doc_id"]] == label
                ]
            )
            > 0.97
        )


def test_votes_are_weighted_by_cosine_similarity_and_include_ties():
    examples = np.array([[1, 0], [0.6, 0.8], [0.6, 0.8], [0, 1]])
    model = KnnQualityModel(
        np.eye(2), examples, np.array([1.0, 1.0, 0.0, 1.0]), n_neighbours=2
    )
    assert model.vote(np.array([[1.0, 0], [0, 0], [-1, 0]])) == pytest.approx(
        [1.6 / 2.2, 0.75, 0.75]
    )


def test_scores_edge_case_rows_and_respects_max_examples(spark):
    low_quality_rows = [
        (20 + n, random_text(n).upper().replace(" ", "!! ")) for n in range(20)
    ]
    docs_df = make_documents_df(
        spark,
        edge_case_rows() + [(n, random_text(n)) for n in range(20)] + low_quality_rows,
    ).selectExpr("*", "'old' AS score")
    label_rows = [(n, int(n < 20)) for n in range(40)] + [
        (None, 1),
        (-1, None),
        (-4, 1),
        (-4, 1),
        (777, 0),
    ]
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame(label_rows, "doc_id long, label int"),
        max_examples=30,
        n_neighbours=3,
    )
    scored_rows = records(score_quality(docs_df, model))
    scores = {row["doc_id"]: row["score"] for row in scored_rows}

    assert len(model.labels) == 30 and len(scored_rows) == docs_df.count()
    assert scores[-1] == scores[-2] == scores[-3] == pytest.approx(model.prior)
    assert (scores[-6], scores[25]) == (1, 0)
    assert_extra_columns_preserved(scored_rows)


def test_empty_training_set_and_empty_table(spark):
    model = fit_quality_model(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, label int"),
    )
    assert score_quality(make_documents_df(spark, []), model).count() == 0
    assert (
        score_quality(make_documents_df(spark, [(1, "some text")]), model).first().score
        == 0.5
    )
