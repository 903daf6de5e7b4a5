"""Score text quality by k-nearest-neighbour voting over labelled texts in a latent semantic space.

A text's terms are its hashed words and its word-shape bigrams, in a fixed-size vocabulary. Word shapes
capture signals that a bag of words misses: all caps, symbols, lists and repeated words. The latent space
comes from a truncated SVD of the labelled texts' term weights. Their vectors are broadcast, and each
text is compared against all of them, in batches, within the task that reads it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from ledgermill.llm.columns import text_or_empty
from ledgermill.llm.shingles import hash_words
from ledgermill.llm.workers import apply_text_udf, split_words

# A word shape combines one of four casings with the class of the last character: one of these, or "other".
_WORD_ENDING_CLASSES = (
    ".",
    ",;:",
    "!?",
    "0123456789",
    "\"')]}",
    "#$%&*+-/<=>@\\^_`|~([{",
)
_N_SHAPES = 4 * (len(_WORD_ENDING_CLASSES) + 1)
_N_WORD_TERMS = 512
# Term order: hashed words, then shape bigrams, then the shapes of words that repeat the previous word.
N_TERMS = _N_WORD_TERMS + _N_SHAPES * (_N_SHAPES + 1)
_TEXT_BATCH_SIZE = 512


@dataclass(frozen=True)
class KnnQualityModel:
    """Holds the projection from term weights to the latent space, and the examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    @property
    def prior(self) -> float:
        """The fallback score for a text with no similar examples."""
        return float(self.labels.mean()) if len(self.labels) else 0.5

    def __call__(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts[start : start + _TEXT_BATCH_SIZE]
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        return pa.array(
            np.concatenate(
                [
                    self.vote(
                        _l2_normalize(compute_term_weights(batch) @ self.projection)
                    )
                    for batch in batches
                ]
            )
        )

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's nearest neighbours, including ties at the cutoff."""
        scores = np.full(len(vectors), self.prior)
        if len(self.labels):
            similarities = vectors @ self.examples.T
            kth = max(len(self.labels) - self.n_neighbours, 0)
            thresholds = np.partition(similarities, kth, axis=1)[:, kth]
            text_idx, example_idx = np.nonzero(
                similarities >= np.maximum(thresholds - 1e-12, 1e-12)[:, None]
            )
            total_weights = np.bincount(
                text_idx, similarities[text_idx, example_idx], len(vectors)
            )
            votes = np.bincount(
                text_idx,
                similarities[text_idx, example_idx] * self.labels[example_idx],
                len(vectors),
            )
            np.divide(votes, total_weights, out=scores, where=total_weights > 0)
        return scores.round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    n_dimensions: int = 48,
    n_neighbours: int = 15,
) -> KnnQualityModel:
    """Fit the model on documents that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Up to ``max_examples`` are sampled by a hash of the id, which bounds driver memory and broadcast
    size. Null labels and ids are ignored, and multiple labels for the same id are averaged.
    """
    valid_labels = labels.filter(col("label").isNotNull()).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    id_hash = xxhash64("doc_id")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(id_hash)
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    terms = apply_text_udf(
        docs.sparkSession, _serialize_term_weights, pa.binary(), col("text")
    ).alias("terms")
    # Apply the limit again, since duplicate ids could push the join result past max_examples.
    sample = (
        texts.select(id_hash.alias("lot"), "label", terms)
        .orderBy("lot", "terms")
        .limit(max_examples)
        .toArrow()
    )

    weights = (
        np.frombuffer(b"".join(sample["terms"].to_pylist()), np.float16)
        .reshape(-1, N_TERMS)
        .astype(float)
    )
    idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
    tfidf = _l2_normalize(weights * idf)
    projection = (
        idf[:, None]
        * np.linalg.eigh(tfidf.T @ tfidf)[1][:, ::-1][
            :, : min(n_dimensions, len(tfidf))
        ]
    )
    return KnnQualityModel(
        projection,
        _l2_normalize(weights @ projection),
        sample["label"].to_numpy(),
        n_neighbours,
    )


def score_quality(docs: DataFrame, model: KnnQualityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1 that depends only on the full ``text``.

    A text with no words gets the mean training label, or 0.5 if there were no training examples.
    """
    return docs.withColumn(
        "score", apply_text_udf(docs.sparkSession, model, pa.float64(), text_or_empty())
    )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term frequency, normalized by text length."""
    unique_words, word_ids, offsets = split_words(texts)
    n_words = np.diff(offsets)
    row_start = np.repeat(np.arange(len(texts)) * N_TERMS, n_words)
    word_terms = (
        hash_words(pc.utf8_lower(unique_words)) % np.uint64(_N_WORD_TERMS)
    ).astype(np.int64)[word_ids]
    shapes = _word_shapes(unique_words)[word_ids]
    prev_shapes = np.where(word_ids[1:] == word_ids[:-1], _N_SHAPES, shapes[:-1])
    bigram_indices = (
        row_start[1:] + _N_WORD_TERMS + prev_shapes * _N_SHAPES + shapes[1:]
    )[row_start[1:] == row_start[:-1]]
    counts = np.bincount(
        np.concatenate([row_start + word_terms, bigram_indices]),
        minlength=len(texts) * N_TERMS,
    )
    return np.sqrt(counts.reshape(-1, N_TERMS) / np.maximum(n_words, 1)[:, None])


def _serialize_term_weights(texts: pa.Array) -> pa.Array:
    batches = (
        compute_term_weights(texts[start : start + _TEXT_BATCH_SIZE])
        for start in range(0, len(texts), _TEXT_BATCH_SIZE)
    )
    return pa.array(
        [row.tobytes() for batch in batches for row in batch.astype(np.float16)],
        pa.binary(),
    )


def _word_shapes(words: pa.Array) -> np.ndarray:
    def first_true_index(masks: list[pa.Array]) -> np.ndarray:
        return np.select(
            [mask.to_numpy(zero_copy_only=False) for mask in masks],
            range(len(masks)),
            len(masks),
        )

    last_chars = pc.utf8_slice_codeunits(words, -1)
    casing = first_true_index(
        [pc.utf8_is_lower(words), pc.utf8_is_title(words), pc.utf8_is_upper(words)]
    )
    return casing * (len(_WORD_ENDING_CLASSES) + 1) + first_true_index(
        [
            pc.is_in(last_chars, pa.array(list(ending)))
            for ending in _WORD_ENDING_CLASSES
        ]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
