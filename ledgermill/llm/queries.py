"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2, size

from ledgermill.llm import (
    credentials,
    exact_dedup,
    jaccard_join,
    main_text,
    mixing,
    packing,
    pii,
)
from ledgermill.llm.columns import format_spans
from ledgermill.llm.quality_classifier import fit_quality_model, score_quality
from ledgermill.llm.quality_rules import apply_quality_rules
from ledgermill.llm.tokens import tokenizer_path
from ledgermill.sources.tables import read_parquet, table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
VOCABULARY_FILE = "word_bpe_49k.json"
MIN_QUALITY = 0.3


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table by name."""
    return read_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the ids; the rest are flagged ``held_out``."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = load(spark, data_dir, "documents")
    train_labels_df = (
        load(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored_df = score_quality(docs, fit_quality_model(docs, train_labels_df))
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id of its retained copy and the SHA-256 of its normalized text."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2(exact_dedup.normalized_text(), 256).alias("text_sha256")
    return exact_dedup.mark_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credentials per document: counts and a digest of the strong matches, plus all spans."""
    detected_df = credentials.find_credentials(load(spark, data_dir, "documents"))
    kinds = [pattern.kind for pattern in credentials.STRONG_PATTERNS]
    strong_matches = F.filter("credentials", lambda span: span.kind.isin(kinds))
    return detected_df.select(
        "doc_id", *_span_report_columns(detected_df.credentials, strong_matches, kinds)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    return pack_with_checksums(load(spark, data_dir, "documents")).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack the given documents as in `packed_pieces`, keeping the ``ids`` column."""
    packed_df = packing.pack_documents(docs, tokenizer_path(VOCABULARY_FILE))
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules, using ``source`` as the host."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated_df = apply_quality_rules(load(spark, data_dir, "documents"))
    n_removed_lines = size("removed_lines").cast("long").alias("n_removed_lines")
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        n_removed_lines,
        "n_removed_words",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    grouped_df = jaccard_join.group_near_duplicates(load(spark, data_dir, "documents"))
    return grouped_df.select("doc_id", "n_shingles", "component_id", "component_size")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = load(spark, data_dir, "pages")
    extracted_df = main_text.extract_main_text(
        pages, main_text.fit_extractor(main_text.bootstrap_labels(pages))
    )
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all spans."""
    docs = load(spark, data_dir, "documents")
    detected_df = pii.find_personal_data(
        docs, pii.fit_tagger(pii.generate_synthetic_examples(docs))
    )
    pattern_matches = F.filter("personal_data", lambda span: span.by_pattern)
    return detected_df.select(
        "doc_id",
        *_span_report_columns(
            detected_df.personal_data, pattern_matches, list(pii.PATTERNS)
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a mix whose source weights cycle through 1, 2, 3."""
    return mixing.mix_sources(load(spark, data_dir, "documents")).usage()


def _span_report_columns(
    spans: Column, confident_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(confident_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        sha2(format_spans(confident_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
