from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgermill.llm import packing
from ledgermill.llm.tokens import BatchEncoder, tokenizer_path
from tests.llm.corpus import make_documents_df, edge_case_rows, load_sample_rows
from tests.support import records

END_OF_WORD_TOKENIZER_FILE = "word_bpe_49k.json"


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_has_minimum_slack_given_longest_remaining_piece(lengths):
    remaining = list(range(len(lengths)))
    for bin_indexes in packing.minimum_slack_bins(lengths, 20):
        longest, *others = sorted((lengths[index] for index in remaining), reverse=True)
        subset_sums = (
            longest + sum(subset)
            for n in range(len(others) + 1)
            for subset in combinations(others, n)
        )
        assert sum(lengths[index] for index in bin_indexes) == max(
            total for total in subset_sums if total <= 20
        )
        for index in bin_indexes:
            remaining.remove(index)
    assert not remaining


@pytest.mark.parametrize("name", [END_OF_WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_eviction(name, monkeypatch):
    monkeypatch.setattr("ledgermill.llm.tokens._KNOWN_WORDS", 12)
    texts = [
        "",
        "  ",
        "It's  É é ́ΑΣ 12,5\n\nx<|endoftext|>y",
        "a b\x1cc\x85d 🙂",
        "it's x 'LL",
    ]
    encoder = BatchEncoder(tokenizer_path(name))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for batch in (texts[:1], texts[:3], texts, texts[::-1]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_sequences_contain_every_token_once_and_are_nearly_full(spark, sample_dir):
    rows = (
        load_sample_rows(sample_dir)
        + edge_case_rows()
        + [(5000, "a " * 4095), (5001, "a " * 4096)]
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(END_OF_WORD_TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, start // 4096, start, ids[start : start + 4096].tobytes())
            for start in range(0, len(ids), 4096)
        )

    packed_df = packing.pack_documents(
        make_documents_df(spark, rows),
        tokenizer_path(END_OF_WORD_TOKENIZER_FILE),
        shard_pieces=500,
    ).cache()
    pieces = records(packed_df.orderBy("offset"))
    pieces_by_sequence = defaultdict(list)
    assert (
        Counter(
            (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in pieces
        )
        == expected
    )
    for piece in pieces:
        pieces_by_sequence[piece["sequence_id"]].append(piece)
    for sequence in records(packing.assemble_sequences(packed_df)):
        sequence_pieces = pieces_by_sequence[sequence["sequence_id"]]
        *offsets, total = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert sequence["offsets"] == offsets and sequence["n_tokens"] == total <= 4096
        assert sequence["ids"] == b"".join(piece["ids"] for piece in sequence_pieces)
    assert (
        len(pieces_by_sequence)
        <= 1.02 * sum(piece["length"] for piece in pieces) / 4096
    )
    packed_df.unpersist()


def test_empty_table(spark):
    assert (
        packing.pack_documents(
            make_documents_df(spark, []), tokenizer_path(END_OF_WORD_TOKENIZER_FILE)
        ).count()
        == 0
    )
