from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import records

BOILERPLATE = random_text("notice", 12)
ROWS = [(n, f"{random_text(n)}\n{BOILERPLATE}", "ab"[n % 2]) for n in range(20)] + [
    (30, "too short", "a"),
    (31, random_text(0).replace("a", "A"), "a"),
    (32, f"{random_text(1)} and more", "b"),
]


def run_stages(spark, docs_df, out_dir):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, "unused").write.parquet(f"{out_dir}/{name}")
        yield (docs_df := spark.read.parquet(f"{out_dir}/{name}"))


def test_each_stage_transforms_edge_case_rows(spark, out_dir):
    docs_df = make_documents_df(spark, ROWS + edge_case_rows()).selectExpr(
        "*", "0L AS n_chars"
    )
    *stage_dfs, packed_df = run_stages(spark, docs_df, out_dir)
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    filtered, exact_deduped, near_deduped, mixed = map(records, stage_dfs)

    def count_ids(rows):
        return Counter(row["doc_id"] for row in rows)

    assert count_ids(records(docs_df)) - count_ids(filtered) == Counter(
        [30, -1, -2, -3, -8, None]
    )
    assert not any(BOILERPLATE in row["text"] for row in filtered)
    assert count_ids(filtered) - count_ids(exact_deduped) == Counter([0, -4])
    assert count_ids(exact_deduped) - count_ids(near_deduped) == Counter([32, -6])
    n_words_before, n_words_after = (
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert (
        n_words_after == pytest.approx(n_words_before, abs=2)
        and count_ids(mixed)[2] == 3
    )
    assert all(row["n_chars"] == len(row["text"]) for row in filtered + mixed)
    assert count_ids(records(packed_df.filter("piece = 0"))) == count_ids(mixed)


def test_empty_corpus_succeeds_and_rerun_skips_completed_stages(
    spark, tmp_path, out_dir
):
    pq.write_table(
        pa.Table.from_pylist([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path), out_dir).count() == 0
    written_paths = set(Path(out_dir).rglob("*"))
    assert corpus_pipeline.run(spark, str(tmp_path), out_dir).count() == 0
    assert set(Path(out_dir).rglob("*")) == written_paths
