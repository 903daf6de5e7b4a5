from collections import Counter

from ledgermill.llm.quality_rules import apply_quality_rules, filter_by_quality_rules
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    edge_case_rows,
    random_text,
    load_sample_rows,
    split_words,
)
from tests.support import simulate_cluster, records


def reference_quality_metrics(text):
    tokens = split_words(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def test_metrics_match_reference(spark, sample_dir):
    passage = random_text(1, 9)
    texts = [
        "a " * 8,
        "a " * 9,
        "a b " * 5000,
        f"{passage} {random_text(2, 42)} {passage}",
        "x\n \nx\n \nx\r\n<#>",
    ]
    rows = (
        load_sample_rows(sample_dir)
        + edge_case_rows()
        + [(5000 + i, text) for i, text in enumerate(texts)]
    )
    results = records(apply_quality_rules(make_documents_df(spark, rows)))

    assert Counter((row["doc_id"], row["text"]) for row in results) == Counter(
        row[:2] for row in rows
    )
    for row in results:
        assert reference_quality_metrics(row["text"]).items() <= row.items()
        assert row["kept"] is not None and not (row["kept"] and row["base_failed"])
    assert_extra_columns_preserved(results)


def test_removes_frequent_lines_per_host_and_counts_duplicate_documents_once(
    spark, monkeypatch
):
    monkeypatch.setattr("ledgermill.llm.joins.BROADCAST_ROWS", 0)
    boilerplate = random_text("notice", 30)
    mixed_case_boilerplate = boilerplate.replace("a", "A")
    rows = [
        (
            n,
            f"{random_text(n)}\n\n{mixed_case_boilerplate}  Page {n * 7}\nend {random_text(-n, 2)}",
            None,
        )
        for n in range(1, 7)
    ]
    rows += [
        (10, f"{boilerplate} page 1\nonly this", None),
        (11, f"{boilerplate} page 1\nonly this", "other"),
    ]
    rows += [(20 + n, random_text("copied"), None) for n in range(50)]
    with simulate_cluster(spark):
        results_by_id = {
            row["doc_id"]: row
            for row in records(apply_quality_rules(make_documents_df(spark, rows)))
        }

    assert (
        results_by_id[3]["clean_text"]
        == f"{random_text(3)}\n\nend {random_text(-3, 2)}"
    )
    assert (results_by_id[3]["removed_lines"], results_by_id[3]["n_removed_words"]) == (
        [2],
        32,
    )
    assert [doc_id for doc_id, row in results_by_id.items() if not row["kept"]] == [10]
    assert not results_by_id[10]["base_failed"]
    assert all(
        results_by_id[doc_id]["clean_text"] == results_by_id[doc_id]["text"]
        for doc_id in (11, 20)
    )


def test_filter_preserves_input_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, random_text(1)), (2, "too short")]
    ).selectExpr("*", "'mine' AS n_words")
    filtered_df = filter_by_quality_rules(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [(row.doc_id, row.n_words) for row in filtered_df.collect()] == [(1, "mine")]


def test_empty_table(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).count() == 0
