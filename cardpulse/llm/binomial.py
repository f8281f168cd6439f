"""Exact binomial tail probabilities and confidence bounds, as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BISECTIONS = 30


def binomial_cdf(successes: Column, trials: Column, rate: Column) -> Column:
    """Return P(X <= ``successes``) for a rate strictly between 0 and 1. Terms are summed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term, log_total = acc["term"], acc["total"]
        return F.struct(
            (log_term + F.ln((trials - k) / (k + 1) * rate / (1 - rate))).alias("term"),
            (
                F.greatest(log_term, log_total)
                + F.log1p(F.exp(-F.abs(log_term - log_total)))
            ).alias("total"),
        )

    initial = F.struct(
        (trials * F.log1p(-rate)).alias("term"), F.lit(-math.inf).alias("total")
    )
    return F.aggregate(
        F.sequence(F.lit(0), successes),
        initial,
        add_term,
        lambda acc: F.exp(acc["total"]),
    )


def upper_confidence_bound(successes: Column, trials: Column, alpha: Column) -> Column:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= ``successes``) equals ``alpha``."""

    def bisect(bound: Column, step: Column) -> Column:
        midpoint = bound - F.pow(0.5, step)
        return F.when(
            binomial_cdf(successes, trials, midpoint) <= alpha, midpoint
        ).otherwise(bound)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_BISECTIONS)), F.lit(1.0), bisect)
