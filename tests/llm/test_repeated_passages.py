from __future__ import annotations

import random

import numpy as np
import pytest

from cardpulse.llm import parcels, repeated_passages
from cardpulse.llm.repeated_passages import remove_repeated_passages
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    prose,
    words,
)


def brute_force_deduplicate(rows, window_size):
    def get_windows(text):
        tokens = words(text)
        return [
            (start, tuple(tokens[start : start + window_size]))
            for start in range(len(tokens) - window_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= {window: doc_id for _, window in get_windows(text)}
    for doc_id, text in rows:
        starts = [
            start
            for start, window in get_windows(text)
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        remaining_words = [
            word
            for index, word in enumerate(words(text))
            if index not in removed_indices
        ]
        yield doc_id, " ".join(remaining_words), len(remaining_words) + len(
            removed_indices
        ), len(removed_indices)


@pytest.mark.parametrize(
    "window, minimiser, bucket_bytes, fan_out",
    [(13, 4, 1 << 20, 8192), (13, 4, 100_000, 4), (3, 3, 1 << 20, 8192)],
)
def test_passage_removal_matches_brute_force(
    spark, monkeypatch, window, minimiser, bucket_bytes, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rng = random.Random(5)
    shared_passage = prose(rng, 20)
    long_text = prose(rng, 50_000)
    texts = [
        f"{prose(rng, rng.randrange(20))}\n{shared_passage}\t{prose(rng, rng.randrange(20))}"
        for _ in range(900)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 3000),
        "la " * 40_000,
        "la " * 13,
        "la " * 12,
        (prose(rng, 30) + " ") * 2,
    ]
    rows = list(
        zip(
            rng.sample(range(-50, 10**6), len(texts) + len(EDGE_CASE_TEXTS)),
            [*texts, *EDGE_CASE_TEXTS],
        )
    )
    rows += [*rows[:3], (None, shared_passage)]
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, minimiser, bucket_bytes
    )
    assert_rows_equal(
        to_sorted_rows(deduplicated_df), brute_force_deduplicate(rows, window)
    )


def test_passage_in_every_document_is_salted_across_buckets(spark):
    texts_df = make_documents_df(
        spark, [(n, "a b c d e f g h i j k l m") for n in range(2000)]
    ).select("doc_id", "text")
    hot_minimisers = repeated_passages._find_hot_minimisers(
        texts_df, repeated_passages._BucketLayout(13, 4, 10), fair_bytes=2500
    )
    assert hot_minimisers["salts"].to_pylist() == [20]


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        repeated_passages,
        "window_hashes",
        lambda codes, width: np.zeros(len(codes), np.uint64),
    )
    codes = np.array([1, 2, 3, 4, 1, 2], np.int32)
    window_starts = np.array([0, 2, 4])
    assert repeated_passages._has_earlier_duplicate(
        codes, window_starts, np.array([7, 8, 9]), 2
    ).tolist() == [False, False, True]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_removes_nothing_from_empty_null_or_short_input(spark, rows):
    assert_rows_equal(
        to_sorted_rows(remove_repeated_passages(make_documents_df(spark, rows))),
        brute_force_deduplicate(rows, 13),
    )
