"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgermill.llm.columns import text_or_empty
from ledgermill.llm.workers import CHUNK_BYTES, ship_package, split_words, chunk_texts

# Number of distinct words a worker caches (about 40 bytes each) before it clears the cache.
_KNOWN_WORDS = 1_500_000
_WORD_BATCH_SIZE = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SEPARATOR = "\x01"
_PROBE_TEXT = " It's  One\tline,\r\nAnd 2 more. No? No! a; b: c# d$ e% f& g*"
_IS_LETTER, _IS_PUNCTUATION = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.ascii_letters, ".,?!;:#$%&*")
)


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


class BatchEncoder:
    """Batch tokenizer with a per-word cache.

    If the tokenizer ignores whitespace and case and splits off punctuation, a text's token ids are the
    concatenation of its words' ids. Each distinct word is then tokenized only once, which is several times
    faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_words = _pre_tokenize(pa.array([_PROBE_TEXT]))[0].as_py().split()
        self._works_by_word = (
            self._tokenize([_PROBE_TEXT])
            .flatten()
            .equals(self._tokenize(probe_words).flatten())
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._works_by_word:
            distinct_words, word_indices, offsets = split_words(_pre_tokenize(texts))
            ids = self._word_ids(distinct_words).take(word_indices)
        else:
            ids = self._tokenize(texts.to_pylist())
            offsets = np.arange(len(texts) + 1)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _tokenize(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize the words as one joined string, which is cheaper, then split on a separator token that no word contains."""
        ids = (
            self._tokenize(
                ["".join(f"{word} {_SEPARATOR} " for word in words.to_pylist())]
            )
            .flatten()
            .to_numpy()
        )
        ends = np.flatnonzero(ids == ids[-1])
        if len(ends) != len(words) or len(self._tokenize([_SEPARATOR])[0]) != 1:
            return self._tokenize(words.to_pylist())
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _KNOWN_WORDS:
            self._forget()
        words = words.cast(pa.string())
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._tokenize_words(new_words[i : i + _WORD_BATCH_SIZE])
            for i in range(0, len(new_words), _WORD_BATCH_SIZE)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.

    ``eos_id`` is appended to each document's token ids, so a null or empty text yields one token. Only
    documents longer than ``max_tokens`` are split. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    ship_package(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(BatchEncoder(tokenizer_file))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_texts(batch["text"], 2 * CHUNK_BYTES):
                ids, offsets = encoder.value.encode(batch["text"][chunk_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                    "<u4", copy=False
                )
                yield _split_into_pieces(
                    batch["doc_id"][chunk_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )
                pa.default_memory_pool().release_unused()

    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return texts_df.mapInArrow(
        tokenize, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def _pre_tokenize(texts: pa.Array) -> pa.Array:
    """Normalize texts to reduce distinct words: "Word," becomes "word ,". Only affects ASCII letters and punctuation."""
    texts = pa.concat_arrays([texts.cast(pa.string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1]).copy()
    upper_indices = np.flatnonzero(data[1:-1] - np.uint8(ord("A")) < 26) + 1
    data[
        upper_indices[
            (data[upper_indices - 1] <= ord(" ")) & _IS_LETTER[data[upper_indices + 1]]
        ]
    ] += ord("a") - ord("A")
    punct_indices = (
        np.flatnonzero(data[1:] - np.uint8(ord("!")) < ord("@") - ord("!")) + 1
    )
    punct_indices = punct_indices[
        _IS_PUNCTUATION[data[punct_indices]] & _IS_LETTER[data[punct_indices - 1]]
    ]
    buffers = (offsets + punct_indices.searchsorted(offsets)).astype(
        np.int32
    ), np.insert(data, punct_indices, ord(" "))
    return pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = (
        np.arange(len(doc_indices)) - (np.cumsum(n_pieces) - n_pieces)[doc_indices]
    )
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    byte_offsets = (
        np.concatenate([[0], np.cumsum(piece_lengths)]) * ids.itemsize
    ).astype(np.int64)
    piece_bytes = pa.Array.from_buffers(
        pa.large_binary(),
        len(doc_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * max_tokens,
        piece_lengths,
        piece_bytes.cast(pa.binary()),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
