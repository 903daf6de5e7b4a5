"""Pipeline from raw documents to packed training sequences: filter, exact and near dedup, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is
written to Parquet and read back, so no stage is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgermill.llm import exact_dedup, jaccard_join, mixing, quality_rules, queries
from ledgermill.sources import files
from ledgermill.sources.workspace import dropping_intermediates, resolve_output_folder


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules and strip per-source boilerplate lines."""
    return _refresh_char_count(quality_rules.filter_by_quality_rules(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source reaches its target share of words."""
    return _refresh_char_count(mixing.mix_sources(docs).documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and its position in a training sequence."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to a subdirectory of ``out_dir``.

    Rerunning with the same ``out_dir`` resumes an interrupted run after its last completed stage.
    """
    output_root = resolve_output_folder(spark, "corpus", out_dir)
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.is_complete(spark, f"{output_root}/{name}"):
            with dropping_intermediates():
                stage(spark, docs, sf_dir).write.parquet(
                    f"{output_root}/{name}", mode="overwrite"
                )
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
