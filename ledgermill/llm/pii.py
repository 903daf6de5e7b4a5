"""Detect PII in text with validated regex patterns, plus a character-level BiLSTM-CRF for what they miss.

The network scans every character in overlapping windows, within the task that reads the text. It also detects
local phone numbers, obfuscated email addresses, card numbers with an invalid check digit and ID numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.llm import bilstm
from ledgermill.llm.columns import text_or_empty
from ledgermill.llm.pii_examples import generate_labelled_text
from ledgermill.llm.shingles import find_run_starts
from ledgermill.llm.workers import apply_text_udf, ship_package

# A character's label is 0 outside any span, otherwise the index of its kind in this tuple plus 1.
PII_KINDS = ("email", "ip", "card", "phone", "id")
# Each window labels STRIDE characters, with MARGIN characters of context on either side.
STRIDE, MARGIN = 384, 32
_WINDOW_BATCH_SIZE = 2000

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_FINDINGS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("by_pattern", pa.bool_())]))
_LABELLED_SCHEMA = pa.schema(
    {"text": pa.string(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
)

# Encode one byte per code point: all digits map to one value, and all non-ASCII characters to another.
_BYTE_FOLDING_TABLE = bytes.maketrans(
    b"123456789" + bytes(range(0xC0, 0x100)), b"0" * 9 + b"\xc0" * 0x40
)
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The lookbehinds do not affect the matches. They avoid rescanning a long run from each of its characters.
PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
_AT_SIGN_PATTERN = regex.compile(r"(?i)\w(?:@| ?[(\[]at[)\]] ?)\w")


@dataclass(frozen=True)
class Tagger:
    """Detects PII spans in a batch of texts using a trained network."""

    network: bilstm.BiLstmNetwork

    def __call__(self, texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        paths = self.label(
            [_encode_characters(text) for text in texts.cast(pa.binary()).to_pylist()]
        )
        rows = zip(texts, paths, candidate_mask)
        spans = [
            _extract_spans(text.as_py(), path) if is_candidate or path.any() else []
            for text, path, is_candidate in rows
        ]
        return pa.array(spans, _FINDINGS_TYPE)

    def label(self, texts: list[bytes]) -> list[np.ndarray]:
        """Predict one label per character. Windows are aligned to each text, so the rest of the batch has no effect."""
        window_counts = np.array([len(text) // STRIDE + 1 for text in texts])
        padded = [
            (b"\n" * MARGIN + text).ljust(n * STRIDE + 2 * MARGIN, b"\n")
            for text, n in zip(texts, window_counts)
        ]
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = np.arange(len(text_indices)) * STRIDE + text_indices * 2 * MARGIN
        windows = sliding_window_view(
            np.frombuffer(b"".join(padded), np.uint8), STRIDE + 2 * MARGIN
        )
        batches = np.array_split(starts, -(-len(starts) // _WINDOW_BATCH_SIZE))
        paths = np.concatenate(
            [
                self.network.decode(windows[batch].T.copy()).astype(np.uint8).T
                for batch in batches
            ]
        )
        merged = merge_window_paths(paths, text_indices[1:] == text_indices[:-1])
        return [
            merged[offset : offset + len(text)]
            for text, offset in zip(
                texts, (window_counts.cumsum() - window_counts) * STRIDE
            )
        ]


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``personal_data``: ``(kind, start, end, by_pattern)`` spans sorted in `PII_KINDS` order, then by start.

    Offsets are in code points, and the end is exclusive. All pattern matches are kept, and predicted spans
    never overlap them. The spans depend only on the full ``text``; a null text has no spans.
    """
    return docs.withColumn(
        "personal_data",
        apply_text_udf(docs.sparkSession, tagger, _FINDINGS_TYPE, text_or_empty()),
    )


def fit_tagger(
    labelled: DataFrame, max_examples: int = 4000, n_steps: int = 400
) -> Tagger:
    """Train a tagger on up to ``max_examples`` passages with ``text`` and ``spans``, sampled by hash."""
    passages = labelled.select(text_or_empty().alias("text"), "spans")
    sample = passages.orderBy(xxhash64("text"), "spans").limit(max_examples)
    return train_tagger(sample.toArrow().to_pylist(), n_steps)


def train_tagger(examples: list[dict], n_steps: int) -> Tagger:
    """Train a tagger on in-memory examples."""
    texts, labels = [b"\n"], [np.zeros(1, np.uint8)]
    for example in examples:
        texts.append(_encode_characters(example["text"].encode()) + b"\n")
        labels.append(np.zeros(len(texts[-1]), np.uint8))
        for span in example["spans"] or ():
            labels[-1][span["start"] : span["end"]] = PII_KINDS.index(span["kind"]) + 1
    characters = np.frombuffer(b"".join(texts), np.uint8)
    return Tagger(
        bilstm.train(characters, np.concatenate(labels), len(PII_KINDS) + 1, n_steps)
    )


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 4000, passage_chars: int = 200
) -> DataFrame:
    """Generate `fit_tagger` examples for an unlabelled corpus by injecting synthetic PII among its sampled words."""
    ship_package(docs.sparkSession)
    text = text_or_empty()
    start = pmod(xxhash64(text), greatest(length(text) - passage_chars, lit(1))) + 1
    passage = substring(text, start.cast("int"), lit(passage_chars)).alias("passage")
    sample = docs.select(passage).orderBy(xxhash64("passage")).limit(n_examples // 4)

    def inject_pii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = [
            passage for batch in batches for passage in batch["passage"].to_pylist()
        ] or [""]
        examples = [
            generate_labelled_text(passages[seed % len(passages)], seed)
            for seed in range(n_examples)
        ]
        yield pa.RecordBatch.from_pylist(examples, _LABELLED_SCHEMA)

    return sample.mapInArrow(inject_pii, from_arrow_schema(_LABELLED_SCHEMA))


def _encode_characters(text: bytes) -> bytes:
    return text.translate(_BYTE_FOLDING_TABLE, _UTF8_CONTINUATION_BYTES)


def merge_window_paths(paths: np.ndarray, same_text_as_next: np.ndarray) -> np.ndarray:
    """Merge the label paths of overlapping windows without splitting spans that cross a window boundary.

    Adjacent paths are spliced at the midpoint of their overlap or, if they disagree there, at the nearest
    position where they agree. Every transition in the result then comes from a Viterbi path.
    """
    for window in np.flatnonzero(
        same_text_as_next & (paths[:-1, -MARGIN] != paths[1:, MARGIN])
    ):
        left = paths[window, -2 * MARGIN :]
        right = paths[window + 1, : 2 * MARGIN]
        if len(matching_positions := np.flatnonzero(left == right)):
            splice_at = matching_positions[np.abs(matching_positions - MARGIN).argmin()]
            right[:splice_at], left[splice_at:] = left[:splice_at], right[splice_at:]
    return paths[:, MARGIN:-MARGIN].ravel()


def _extract_spans(text: str, path: np.ndarray) -> list[tuple]:
    """Return the pattern matches, plus any predicted spans outside them that could identify a person."""
    spans = [
        (kind, *match.span(), True)
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
    for _, start, end, _ in spans:
        path[start:end] = 0
    starts = find_run_starts(path).tolist()
    for start, end in zip(starts, [*starts[1:], len(path)]):
        if path[start] and _is_identifying(
            kind := PII_KINDS[path[start] - 1], span_text := text[start:end]
        ):
            spans.append(
                (
                    kind,
                    end - len(span_text.lstrip()),
                    start + len(span_text.rstrip()),
                    False,
                )
            )
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _is_identifying(kind: str, span_text: str) -> bool:
    return (
        bool(_AT_SIGN_PATTERN.search(span_text))
        if kind == "email"
        else len(_extract_digits(span_text)) >= 9
    )
