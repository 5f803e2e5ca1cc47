"""Tests for sequence packing: hand-computed cases and text round trips."""

import base64
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastleg.llm.packing import (
    pack_best_fit,
    pack_documents,
    build_packed_sequences,
    compute_training_costs,
)
from lastleg.llm.tokens import count_tokens, encoding_of, read_vocabulary
from tests.llm.support import documents, generate_text
from tests.support import to_sorted_rows

COSTS = {4: 6, 10: 10, 20: 30}


@pytest.fixture
def byte_vocabulary(tmp_path):
    """Write a vocabulary with one token per byte and no BPE merges, and return its path."""
    path = tmp_path / "bytes.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(bytes([b])), b) for b in range(256))
    )
    return str(path)


def test_best_fit_picks_smallest_gap_across_sequence_lengths():
    assert pack_best_fit([14, 7, 5, 3, 1], COSTS) == (
        [0, 1, 0, 1, 0],
        [0, 0, 14, 7, 19],
        [20, 10],
    )


def test_new_sequence_uses_length_with_lowest_cost_per_token():
    assert pack_best_fit([2] * 10, COSTS)[2] == [10, 10]
    assert pack_best_fit([2] * 10, {4: 6, 10: 10, 20: 15})[2] == [20]


def test_sequence_shrinks_to_fit_contents():
    assert pack_best_fit([6, 6, 6], {6: 7, 10: 10})[2] == [6, 6, 6]


def test_padding_is_below_one_percent():
    rng = random.Random(1)
    sizes = sorted(
        (min(int(rng.lognormvariate(6.3, 1)) + 1, 8192) for _ in range(5000)),
        reverse=True,
    )
    assert sum(sizes) / sum(pack_best_fit(sizes, compute_training_costs())[2]) > 0.99


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)
@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.none() | st.text(" \n\t\xa0\u2003\x1c'stheé中1."), max_size=6))
def test_per_word_token_counting_matches_full_text_encoding(texts):
    vocabulary = read_vocabulary()
    expected = [
        len(encoding_of(vocabulary).encode_ordinary(text or "")) for text in texts
    ]
    assert count_tokens(pa.array(texts, pa.string()), vocabulary).tolist() == expected


def test_counts_tokens_in_long_whitespace_run(byte_vocabulary):
    texts = pa.array([" " * 1_500_000 + "a"])
    assert count_tokens(texts, read_vocabulary(byte_vocabulary)).tolist() == [1_500_001]


def test_texts_round_trip_through_packed_sequences(spark, byte_vocabulary):
    rng = random.Random(2)
    texts = [
        None,
        "",
        *(generate_text(rng, rng.choice([1, 5, 20, 300]), "de") for _ in range(120)),
    ]
    docs_df = documents(spark, texts)
    costs = compute_training_costs([64, 128, 256], overhead=8)
    layout_df = pack_documents(docs_df, costs, byte_vocabulary, shard_pieces=100)
    packed_df = build_packed_sequences(
        docs_df.coalesce(1), costs, byte_vocabulary, shard_pieces=100
    )
    sequences = {row.sequence_id: row for row in packed_df.collect()}
    reconstructed = defaultdict(bytes)
    for piece in layout_df.sort("doc_id", "piece_no").collect():
        assert (
            piece.token_start
            == len(reconstructed[piece.doc_id])
            == 256 * piece.piece_no
        )
        tokens = sequences[piece.sequence_id].tokens[piece.sequence_offset :]
        reconstructed[piece.doc_id] += bytes(tokens[: piece.n_tokens])
    assert reconstructed == {i: text.encode() for i, text in enumerate(texts) if text}
    assert sum(len(row.tokens) for row in sequences.values()) == sum(
        map(len, reconstructed.values())
    )
    for row in sequences.values():
        assert row.sequence_length == min(n for n in costs if n >= len(row.tokens))


def test_duplicate_rows_are_all_packed_and_distributed_across_shards(
    spark, byte_vocabulary
):
    duplicates_df = spark.range(400).selectExpr("7L AS doc_id", "'abcdefghij' AS text")
    layout = to_sorted_rows(
        pack_documents(duplicates_df, {10: 1}, byte_vocabulary, 100).select(
            "sequence_id"
        )
    )
    assert len(set(layout)) == 400
    assert max(Counter(sequence_id % 4 for (sequence_id,) in layout).values()) < 150
