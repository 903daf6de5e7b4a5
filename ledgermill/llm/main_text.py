"""Extract the main text of web pages using a linear-chain conditional random field over their leaf blocks.

Each block is scored from its text and its ancestors' tags and attributes. Transition scores model
dependencies between adjacent blocks, and Viterbi decoding selects the blocks that form the article.
Pages are parsed and decoded in the task that reads them, so no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from ledgermill.llm import crf
from ledgermill.llm.columns import text_or_empty
from ledgermill.llm.leaf_blocks import FEATURES, build_feature_matrix, leaf_blocks
from ledgermill.llm.page_layouts import labelled_page
from ledgermill.llm.workers import apply_text_udf, ship_package

BLOCK_SEPARATOR = "\n\n"
_LABELLED_SCHEMA = pa.schema({"html": pa.string(), "main_text": pa.string()})
# Score of the empty padding blocks at the start and end of each page, which must never be labelled main text.
_BOUNDARY_SCORE = -50.0
_TRAINING_CHAIN_LENGTH = 32
_PAGE_BATCH_SIZE = 256


@dataclass(frozen=True)
class BlockModel:
    """CRF parameters: a main-text weight for each of the `FEATURES`, and the label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def __call__(self, htmls: pa.Array) -> pa.Array:
        batches = (
            htmls[start : start + _PAGE_BATCH_SIZE].to_pylist()
            for start in range(0, len(htmls), _PAGE_BATCH_SIZE)
        )
        return pa.array(
            [text for batch in batches for text in self._extract(batch)], pa.string()
        )

    def _extract(self, htmls: list[str]) -> list[str]:
        """Extract each page's main text, bucketing pages by block count for batched decoding."""
        length_buckets = defaultdict(list)
        texts = [""] * len(htmls)
        for page_index, blocks in enumerate(map(leaf_blocks, htmls)):
            page = (
                page_index,
                [block.text for block in blocks],
                build_feature_matrix(blocks) @ self.weights,
            )
            length_buckets[len(blocks).bit_length()].append(page)
        for n_bits, pages in length_buckets.items():
            scores = np.full((2**n_bits + 1, len(pages)), _BOUNDARY_SCORE)
            for column, (_, _, block_scores) in enumerate(pages):
                scores[1 : len(block_scores) + 1, column] = block_scores
            for (page_index, block_texts, _), labels in zip(
                pages, crf.viterbi(_build_emissions(scores), self.transitions).T
            ):
                texts[page_index] = BLOCK_SEPARATOR.join(
                    compress(block_texts, labels[1:].tolist())
                )
        return texts


def extract_main_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """Add a ``text`` column with the article blocks from the full ``html``, in order and separated by blank lines.

    Pages that are null, empty or have no article yield an empty string. Malformed HTML is parsed as a browser
    would parse it.
    """
    return pages.withColumn(
        "text",
        apply_text_udf(pages.sparkSession, model, pa.string(), text_or_empty("html")),
    )


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    n_steps: int = 150,
    l2_penalty: float = 0.05,
) -> BlockModel:
    """Fit a `BlockModel` by maximum likelihood on pages with ``html`` and ``main_text`` columns.

    At most ``max_pages`` pages are sampled by hash. Only block features and labels are collected to the driver.
    """
    ship_package(labelled_pages.sparkSession)
    texts = labelled_pages.select(
        text_or_empty("html").alias("html"),
        text_or_empty("main_text").alias("main_text"),
    )
    sample = texts.orderBy(xxhash64("html"), "main_text").limit(max_pages)
    packed = b"".join(
        sample.mapInArrow(_encode_training_rows, "blocks binary")
        .toArrow()["blocks"]
        .to_pylist()
    )
    rows = np.frombuffer(packed, np.uint8).reshape(-1, len(FEATURES) + 1)
    # Pages are concatenated with boundary rows between them, then padded and split into fixed-length chains.
    rows = np.pad(
        rows, ((0, _TRAINING_CHAIN_LENGTH - len(rows) % _TRAINING_CHAIN_LENGTH), (0, 0))
    )
    features = rows[:, :-1].astype(np.float32)
    labels = rows[:, -1].reshape(-1, _TRAINING_CHAIN_LENGTH).T
    boundary_scores = np.where(features.any(axis=1), 0, _BOUNDARY_SCORE)

    model = BlockModel(np.zeros(len(FEATURES), np.float32), np.zeros((2, 2)))
    optimizer = crf.Adam([model.weights, model.transitions])
    for step in range(n_steps):
        scores = (
            (features @ model.weights + boundary_scores)
            .reshape(-1, _TRAINING_CHAIN_LENGTH)
            .T
        )
        emission_grad, transition_grad = crf.gradients(
            _build_emissions(scores), model.transitions, labels
        )
        weight_grad = (
            emission_grad[:, 1].T.astype(np.float32).ravel() @ features
            + l2_penalty * model.weights
        )
        optimizer.step(
            [weight_grad, transition_grad + l2_penalty * model.transitions],
            0.4 * (1 - step / n_steps),
        )
    return model


def bootstrap_labels(
    pages: DataFrame, n_sampled: int = 300, n_composed: int = 900
) -> DataFrame:
    """Build training data for `fit_extractor` from an unlabelled corpus.

    Samples ``n_sampled`` pages and labels those with an ``<article>`` tag from their markup, then adds
    ``n_composed`` synthetic pages with random layouts.
    """
    spark = pages.sparkSession
    sample = (
        pages.select(text_or_empty("html").alias("html"))
        .orderBy(xxhash64("html"))
        .limit(n_sampled)
    )
    labelled_sample = sample.withColumn(
        "main_text",
        apply_text_udf(spark, _extract_tagged_articles, pa.string(), col("html")),
    )

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(zip(*map(labelled_page, batch["id"].to_pylist()))),
                schema=_LABELLED_SCHEMA,
            )

    synthetic_pages = spark.range(n_composed, numPartitions=2).mapInArrow(
        generate_pages, "html string, main_text string"
    )
    return labelled_sample.filter("main_text != ''").union(synthetic_pages)


def _build_emissions(scores: np.ndarray) -> np.ndarray:
    return np.stack([np.zeros_like(scores), scores], axis=1)


def _extract_tagged_articles(htmls: pa.Array) -> pa.Array:
    def iter_article_texts(html: str) -> Iterator[str]:
        blocks = leaf_blocks(html)
        return (
            block.text
            for block in blocks
            if block.has("ancestor:article") and not block.has("in_furniture")
        )

    return pa.array(
        [BLOCK_SEPARATOR.join(iter_article_texts(html)) for html in htmls.to_pylist()],
        pa.string(),
    )


def _encode_training_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each page as bytes: an all-zero boundary row, then one row of features and label per block."""
    for batch in batches:
        encoded_pages = []
        for page in batch.to_pylist():
            blocks, target_texts = leaf_blocks(page["html"]), set(
                page["main_text"].split(BLOCK_SEPARATOR)
            )
            labels = np.array(
                [block.text in target_texts for block in blocks], np.uint8
            )
            encoded_pages.append(
                bytes(len(FEATURES) + 1)
                + np.column_stack([build_feature_matrix(blocks), labels]).tobytes()
            )
        yield pa.record_batch([pa.array(encoded_pages, pa.binary())], ["blocks"])
