from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cardpulse.llm.domains import fit_domain_classifier
from cardpulse.llm.mixing import resample_documents, mixing_rates
from tests.compare import to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose, words

DOMAIN_ALPHABETS = {"code": "abcd", "news": "efgh", "talk": "ijkl"}
LABELS_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build single-domain documents (even ids labelled), followed by 50/50 mixed-domain documents and edge cases."""
    rng = random.Random(17)
    domains = rng.choices(list(DOMAIN_ALPHABETS), [6, 3, 1], k=600)
    texts = [
        prose(rng, rng.randint(20, 90), DOMAIN_ALPHABETS[domain]) for domain in domains
    ]
    texts += [f"{prose(rng, 40, 'abcd')} {prose(rng, 40, 'ijkl')}" for _ in range(200)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, prose(rng, 20_000, "abcd")]))
    docs_df = make_documents_df(spark, [*rows, rows[1], (None, texts[0])])
    labels = [
        *list(enumerate(domains))[::2],
        (1, None),
        (None, "news"),
        (9999, "ghost"),
    ]
    return (
        docs_df,
        fit_domain_classifier(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)),
        domains,
    )


def rates_to_arrays(rates_df):
    rows = rates_df.collect()
    posteriors = np.array(
        [[row.posteriors[domain] for domain in DOMAIN_ALPHABETS] for row in rows]
    )
    return (
        np.array([row.rate for row in rows]),
        np.array([row.n_tokens for row in rows]),
        posteriors,
    )


def test_classifies_held_out_documents_and_splits_mixed_domain_posteriors(corpus):
    docs_df, classifier, domains = corpus
    predictions = {row.doc_id: row for row in classifier.posteriors(docs_df).collect()}
    assert classifier.domains == tuple(DOMAIN_ALPHABETS)
    assert [
        classifier.domains[np.argmax(predictions[n].posteriors)]
        for n in range(1, 600, 2)
    ] == domains[1::2]
    assert (
        np.median(
            [
                min(predictions[n].posteriors[0], predictions[n].posteriors[2])
                for n in range(600, 800)
            ]
        )
        > 0.02
    )
    assert predictions[800].n_tokens == 0 and predictions[
        800
    ].posteriors == pytest.approx(classifier.priors)
    assert sum(row.n_tokens for row in predictions.values()) == sum(
        len(words(row.text)) for row in docs_df.collect()
    )


def test_expected_token_totals_match_targets_and_copies_match_rates(corpus):
    docs_df, classifier, _ = corpus
    weights = {"code": 2, "news": 1, "talk": 1, "absent": 5}
    rates_df = mixing_rates(
        docs_df, classifier, weights, total_tokens=80_000, tolerance=1e-7
    )
    rates, token_counts, posteriors = rates_to_arrays(rates_df)
    assert rates * token_counts @ posteriors == pytest.approx(
        [40_000, 20_000, 20_000], rel=1e-5
    )

    copies = dict(to_sorted_rows(rates_df, "doc_id", "copies"))
    assert all(
        abs(rate - count) < 1
        for rate, count in to_sorted_rows(rates_df, "rate", "copies")
    )
    assert sum(copies.values()) == pytest.approx(rates.sum(), rel=0.04)
    assert Counter(to_sorted_rows(resample_documents(docs_df, rates_df))) == Counter(
        row for row in to_sorted_rows(docs_df) for _ in range(copies[row[0]])
    )


def test_projected_gradient_descent_matches_numpy_reference(corpus):
    docs_df, classifier, _ = corpus
    rates_df = mixing_rates(
        docs_df,
        classifier,
        {"news": 1, "talk": 3},
        50_000,
        max_rate=1.5,
        tolerance=0,
        max_steps=10,
    )
    rates, token_counts, posteriors = rates_to_arrays(rates_df)
    expected = np.full(len(rates), 50_000 / token_counts.sum())
    losses = []
    for _ in range(10):
        residuals = expected * token_counts @ posteriors - [0, 12_500, 37_500]
        losses.append((residuals**2 / (token_counts @ posteriors)).sum())
        expected = np.clip(
            expected - posteriors @ (residuals / (token_counts @ posteriors)), 0, 1.5
        )
    assert rates == pytest.approx(expected, abs=1e-9)
    assert (rates.min(), rates.max()) == (0, 1.5) and losses == sorted(
        losses, reverse=True
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b"), (2, "")]])
def test_samples_each_document_once_without_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    rates_df = mixing_rates(
        docs_df,
        fit_domain_classifier(docs_df, spark.createDataFrame([], LABELS_SCHEMA)),
        {"news": 1},
    )
    assert to_sorted_rows(resample_documents(docs_df, rates_df)) == to_sorted_rows(
        docs_df
    )
