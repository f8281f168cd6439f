from __future__ import annotations

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cardpulse.llm.binomial import binomial_cdf, upper_confidence_bound
from cardpulse.llm.quality import (
    Rule,
    measure_documents,
    quality_verdicts,
    risk_controlled_cutoffs,
)
from tests.compare import assert_rows_equal, to_sorted_dicts, to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, prose, words

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
HOLDOUT_SCHEMA = "doc_id long, is_good boolean"


def compute_base_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)}
    )
    num_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * num_repeated > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def exact_binomial_cdf(successes, trials, prob):
    prob = Fraction(prob)
    return float(
        sum(
            math.comb(trials, k) * prob**k * (1 - prob) ** (trials - k)
            for k in range(successes + 1)
        )
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices(["a ", "b ", "a ", "\n", "<#\r\n"], k=rng.randrange(150)))
        for _ in range(150)
    ]
    long_text = prose(rng, 60_000)
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "a " * 8,
                "a " * 9,
                f"{long_text}\n{long_text[:5000]}",
                "x\n \n \nx\nx\r",
            ]
        )
    )
    rows += [rows[0], (None, "no id")]
    metrics_df = measure_documents(make_documents_df(spark, rows), "key")
    assert_rows_equal(
        to_sorted_rows(metrics_df, *BASE_COLUMNS),
        [compute_base_metrics(*row) for row in rows],
    )


def test_binomial_cdf_and_confidence_bounds_match_exact_values(spark):
    cases = [
        (0, 59, 0.05),
        (3, 10, 0.5),
        (10, 10, 0.3),
        (70, 2000, 0.05),
        (700, 1500, 0.5),
    ]
    k, n, rate = map(F.col, columns := ("k", "n", "rate"))
    cases_df = spark.createDataFrame(cases, columns)
    result_df = cases_df.select(
        binomial_cdf(k, n, rate), upper_confidence_bound(k, n, F.lit(0.05))
    )
    for (successes, trials, prob), (cdf, bound) in zip(cases, result_df.collect()):
        assert cdf == pytest.approx(
            exact_binomial_cdf(successes, trials, prob), rel=1e-9
        )
        assert (
            bound == 1
            if successes == trials
            else abs(exact_binomial_cdf(successes, trials, bound) - 0.05) < 1e-6
        )


def test_false_rejection_rate_is_bounded_in_all_strata_simultaneously(spark):
    """Good documents have uniform signals, so a cutoff's true false rejection rate is known. Bad ones lower the cutoff."""
    labelled_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "id % 40 AS stratum", "rand(1) AS x", "id < 12000 AS is_good"
    )
    metrics_df = labelled_df.drop("is_good").withColumn("base_failed", F.lit(False))
    rules = [Rule("x", "x", 1.0)]
    cutoffs = to_sorted_dicts(
        risk_controlled_cutoffs(
            metrics_df, labelled_df, max_false_rejection=0.3, error=0.05, rules=rules
        )
    )
    assert len(cutoffs) == 40
    for cutoff in cutoffs:
        assert (
            0.1 < 1 - cutoff["factor"] <= 0.3 and cutoff["false_rejection_bound"] <= 0.3
        )
        assert (
            exact_binomial_cdf(cutoff["good_rejected"], cutoff["n_good"], 0.3)
            <= 0.05 / 40
        )


def test_cutoffs_are_calibrated_per_stratum_and_null_for_small_strata(spark):
    rng = random.Random(11)
    doc_specs = (
        [("prose", 0, True)] * 200
        + [("prose", 1, False)] * 20
        + [(None, 1, True)] * 200
        + [(None, 4, False)] * 20
    )
    doc_specs += [("rare", 0, True)] * 10 + [("rare", 4, True)] * 2
    rows = [
        (n, prose(rng, 40).replace(" ", "#" * num_symbols + " "), stratum)
        for n, (stratum, num_symbols, _) in enumerate(doc_specs)
    ]
    labels = [(n, is_good) for n, (_, _, is_good) in enumerate(doc_specs) if n % 2] + [
        (0, None),
        (1, True),
        (None, True),
    ]
    docs_df = spark.createDataFrame(
        [*rows, rows[0], (None, None, "prose")], "doc_id long, text string, kept string"
    )
    verdicts_df = quality_verdicts(
        docs_df, spark.createDataFrame(labels, HOLDOUT_SCHEMA), "kept"
    )
    expected = [
        (n, is_good, None if is_good else "symbols")
        for n, (_, _, is_good) in enumerate(doc_specs)
    ]
    assert_rows_equal(
        to_sorted_rows(verdicts_df, "doc_id", "kept", "failed_rule"),
        [*expected, expected[0], (None, False, None)],
    )
    assert {
        stratum
        for stratum, factor in to_sorted_rows(verdicts_df, "stratum", "factor")
        if factor is None
    } == {"rare"}


def test_empty_input_returns_no_verdicts(spark):
    assert (
        quality_verdicts(
            make_documents_df(spark, []),
            spark.createDataFrame([], HOLDOUT_SCHEMA),
            "key",
        ).count()
        == 0
    )
