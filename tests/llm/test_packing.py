from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardpulse.llm import tokenizing
from cardpulse.llm.packing import best_two_fit, pack_pieces, training_sequences
from cardpulse.llm.tokenizing import DEFAULT_TOKENIZER, build_encoder, token_pieces
from tests.compare import assert_rows_equal, to_sorted_dicts, to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u1680\u2003\u3000'sa1.é<\U0001f600",
    "  ",
    " the",
    "'re",
    "<|endoftext|>",
]


@cache
def tokenizers(name=DEFAULT_TOKENIZER):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids, build_encoder(tokenizer_json)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_fragment_encoding_matches_full_text_encoding(texts):
    encode_reference, encode_batch = tokenizers()
    assert encode_batch(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        encode_reference(text) for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_each_tokenizer_when_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED", 20)
    rng, (encode_reference, encode_batch) = random.Random(8), tokenizers(name)
    for _ in range(3):
        texts = [prose(rng, 300) for _ in range(5)]
        assert encode_batch(pa.array(texts)).to_pylist() == [
            encode_reference(text) for text in texts
        ]


def test_best_two_fit_swaps_shortest_piece_for_pair_to_beat_greedy_packing():
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ({5: 1, 3: 1, 2: 1}, 1),
        ({4: 2, 2: 1}, 1),
    ]
    assert list(best_two_fit({4: 2 * 10**12, 3: 4 * 10**12}, 10)) == [
        ({4: 1, 3: 2}, 2 * 10**12)
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_packing_patterns_use_each_piece_once_within_capacity(counts):
    packed_counts = Counter()
    for pattern, repeats in best_two_fit(counts, 40):
        assert repeats >= 1 and sum(pattern.elements()) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == counts


def test_documents_round_trip_through_densely_packed_sequences(spark):
    rng, capacity, (encode_reference, _) = random.Random(9), 128, tokenizers()
    texts = [
        *(prose(rng, rng.randrange(90)) for _ in range(400)),
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *["tied text"] * 200,
    ]
    rows = list(enumerate([*texts, " a" * 127, " a" * 128, " a" * 255]))
    rows += [rows[0], (None, "no id")]
    packed_df = pack_pieces(
        token_pieces(make_documents_df(spark, rows), capacity=capacity), capacity
    )
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4")
        for row in to_sorted_dicts(training_sequences(packed_df))
    }

    actual, used_positions = [], defaultdict(list)
    for row in to_sorted_dicts(packed_df):
        positions = range(row["offset"], row["offset"] + row["length"])
        used_positions[row["sequence_id"]] += positions
        actual.append(
            (
                row["doc_id"],
                row["piece"],
                row["start"],
                sequences[row["sequence_id"]][positions].tolist(),
            )
        )
    expected = []
    for doc_id, text in rows:
        ids = [*encode_reference(text), 0]
        starts = [max(end - capacity, 0) for end in range(len(ids), 0, -capacity)][::-1]
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(zip(starts, [*starts[1:], None]))
        ]
    assert_rows_equal(actual, expected)
    assert all(
        sorted(positions) == list(range(len(positions))) and len(positions) <= capacity
        for positions in used_positions.values()
    )
    assert len(sequences) <= 1.005 * sum(map(len, sequences.values())) / capacity + 1


def test_packing_is_order_independent_and_preserves_other_columns(spark):
    schema = (
        "doc_id long, piece int, length long, offset string, rank string, row string"
    )
    pieces_df = spark.createDataFrame(
        [(n, 0, n % 7 + 1, "old", "kept", "kept") for n in range(100)], schema
    )
    packed_df = pack_pieces(pieces_df, 16)
    assert to_sorted_rows(packed_df) == to_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 16)
    )
    assert (
        set(to_sorted_rows(packed_df, "rank", "row")) == {("kept", "kept")}
        and dict(packed_df.dtypes)["offset"] == "bigint"
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            16,
        )


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(token_pieces(make_documents_df(spark, []))).count() == 0
