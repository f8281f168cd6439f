from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from cardpulse.llm import lm_scoring, parcels
from cardpulse.llm.lm_scoring import cross_entropy_difference
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lowercase_ascii,
    prose,
    words,
)


def make_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def brute_force_scores(rows, target_ids, order, smoothing):
    """Yield leave-one-out scores by refitting both n-gram models without the row being scored."""
    word_counts = Counter(
        word
        for doc_id, text in rows
        if doc_id in target_ids
        for word in words(lowercase_ascii(text))
    )
    vocabulary = {word for word, count in word_counts.items() if count >= 2}

    def extract_ngrams(text):
        tokens = (
            [0] * order
            + [
                word if word in vocabulary else 1
                for word in words(lowercase_ascii(text))
            ]
            + [0]
        )
        return [
            [tuple(tokens[i - n : i + 1]) for n in range(order)]
            for i in range(order, len(tokens))
        ]

    doc_ngrams = [extract_ngrams(text) for _, text in rows]
    training_sets = [
        [n for n, (doc_id, _) in enumerate(rows) if doc_id in target_ids],
        range(len(rows)),
    ]
    sizes = [
        sum(len(doc_ngrams[n]) for n in training_set) for training_set in training_sets
    ]
    for held_out, (doc_id, _) in enumerate(rows):
        losses = []
        for training_set, size in zip(training_sets, sizes):
            ngrams = [
                ngram
                for n in training_set
                if n != held_out
                for token_ngrams in doc_ngrams[n]
                for ngram in token_ngrams
            ]
            counts = Counter(ngrams)
            contexts = Counter(ngram[:-1] for ngram in ngrams)
            scale = sizes[0] / size
            bits = 0
            for token_ngrams in doc_ngrams[held_out]:
                prob = 1 / (len(vocabulary) + 2)
                for ngram in token_ngrams:
                    prob = (scale * counts[ngram] + smoothing * prob) / (
                        scale * contexts[ngram[:-1]] + smoothing
                    )
                bits -= math.log2(prob)
            losses.append(bits / len(doc_ngrams[held_out]))
        yield doc_id, doc_id in target_ids, len(doc_ngrams[held_out]), *losses, losses[
            0
        ] - losses[1]


@pytest.mark.parametrize(
    "order, chunk_bytes, fan_out", [(2, 1 << 20, 8192), (3, 500, 2)]
)
def test_scores_match_brute_force_leave_one_out(
    spark, monkeypatch, order, chunk_bytes, fan_out
):
    monkeypatch.setattr(lm_scoring, "_CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rng = random.Random(6)
    rows = list(
        enumerate(
            [
                *(prose(rng, rng.randrange(60), "abC") for _ in range(30)),
                *EDGE_CASE_TEXTS,
                prose(rng, 5000),
            ]
        )
    )
    rows += [rows[0], (None, rows[1][1])]
    target_ids = {*range(0, 36, 2), 999}
    scores_df = cross_entropy_difference(
        make_documents_df(spark, rows),
        make_ids_df(spark, [*target_ids, 0, None]),
        order,
        smoothing=5,
    )
    assert_rows_equal(
        to_sorted_rows(scores_df), brute_force_scores(rows, target_ids, order, 5)
    )


def test_unlabelled_in_domain_documents_score_lowest(spark):
    rng = random.Random(7)
    rows = [(n, prose(rng, 200, "abcd" if n < 60 else "cdef")) for n in range(180)]
    scores_df = cross_entropy_difference(
        make_documents_df(spark, rows), make_ids_df(spark, range(30))
    )
    scores = dict(to_sorted_rows(scores_df, "doc_id", "score"))
    assert (
        max(scores[n] for n in range(30, 60))
        < 0
        < min(scores[n] for n in range(60, 180))
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a a"), (2, "b")]])
def test_scores_are_zero_for_empty_target_set(spark, rows):
    scores_df = cross_entropy_difference(
        make_documents_df(spark, rows), make_ids_df(spark, [])
    )
    assert_rows_equal(
        to_sorted_rows(scores_df, "doc_id", "score"),
        [(doc_id, 0.0) for doc_id, _ in rows],
    )
