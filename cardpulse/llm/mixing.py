"""Mixing a corpus to target weights when documents belong to domains by degrees, with built-in functions alone.

A document with rate r, n tokens and posterior p adds r * n * p tokens to a domain in expectation. The rates
minimise the squared differences of these totals from their targets, each divided by the domain's size. They are
found by projected gradient descent. With the gradient taken per token, a step of 1 never overshoots, and a step
is one aggregate over a narrow table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.domains import DomainClassifier
from cardpulse.llm.scratch import Scratch, written

_CHECKPOINT_INTERVAL = 8
_SAMPLING_RESOLUTION = 1 << 40


def mixing_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """How often to take each document so that the domains' shares of ``total_tokens`` follow ``weights``.

    Returns ``doc_id``, ``n_tokens``, ``posteriors`` by domain, the ``rate`` between 0 and ``max_rate``, and
    ``copies``: the rate rounded up or down by a draw from the id and ``seed``. The total defaults to the corpus's
    size, or to less if a domain would need more than ``max_rate``. Descent ends when a step moves no domain by
    more than ``tolerance`` of the total. Targets that cannot be met are approached as closely as the bounds allow.

    A domain without a weight has a target of 0, and the weights of domains without tokens go to the others. If
    that leaves no weight, there is nothing to fit and all rates are equal. Null texts, repeated rows and other
    columns are treated as by :meth:`DomainClassifier.posteriors`.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or max_rate <= 0:
        raise ValueError(
            "Weights must be finite and not negative, and the greatest rate must be positive"
        )
    domains = classifier.domains
    with Scratch(documents.sparkSession, "mixing") as scratch:
        table = scratch.keep(classifier.posteriors(documents))
        tokens, *sizes = _expected_tokens(
            table.withColumn("rate", F.lit(1.0)), len(domains)
        )
        shares = _normalize_weights(
            [
                weights.get(domain, 0.0) if size else 0.0
                for domain, size in zip(domains, sizes)
            ]
        )
        if total_tokens is None:
            total_tokens = min(
                [
                    tokens,
                    *(
                        max_rate * size / share
                        for size, share in zip(sizes, shares)
                        if share
                    ),
                ]
            )
        first_rate = min(total_tokens / tokens if tokens else 1.0, max_rate)
        rates, totals = table.withColumn("rate", F.lit(float(first_rate))), [
            first_rate * size for size in sizes
        ]

        for step in range(1, max_steps + 1 if any(shares) else 0):
            gradient = sum(
                F.col("posteriors")[n] * ((totals[n] - shares[n] * total_tokens) / size)
                for n, size in enumerate(sizes)
                if size
            )
            rates = rates.withColumn(
                "rate",
                F.least(
                    F.greatest(F.col("rate") - gradient, F.lit(0.0)), F.lit(max_rate)
                ),
            )
            if step % _CHECKPOINT_INTERVAL == 0:
                earlier, table = table, scratch.keep(rates)
                scratch.discard(earlier)
                rates = table
            before, totals = totals, _expected_tokens(rates, len(domains))[1:]
            if (
                max(abs(now - then) for now, then in zip(totals, before))
                <= tolerance * total_tokens
            ):
                break

        draw = (
            F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_SAMPLING_RESOLUTION))
            / _SAMPLING_RESOLUTION
        )
        by_domain = F.map_from_arrays(
            F.lit(list(domains)).cast("array<string>"), "posteriors"
        )
        return written(
            rates.withColumns(
                {"posteriors": by_domain, "copies": F.floor(F.col("rate") + draw)}
            ),
            "rates",
        )


def resample_documents(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Each row, unchanged, as many times as the ``copies`` that :func:`mixing_rates` gave its id."""
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    taken = rows.join(
        rates.where("copies > 0"), F.col("id").eqNullSafe(F.col("doc_id"))
    )
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _expected_tokens(rates: DataFrame, domains: int) -> list[float]:
    """Those of the whole mix, and then those of each domain."""
    tokens = F.col("rate") * F.col("n_tokens")
    parts = [tokens, *(tokens * F.col("posteriors")[n] for n in range(domains))]
    return list(rates.agg(*(F.zeroifnull(F.sum(part)) for part in parts)).first())


def _normalize_weights(weights: Sequence[float]) -> list[float]:
    total = sum(weights) or 1.0
    return [weight / total for weight in weights]
