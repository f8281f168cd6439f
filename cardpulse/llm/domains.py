"""A naive Bayes classifier that tells how much a document belongs to each domain, with built-in functions alone."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.columns import labelled_sample, let, select_texts, extract_words
from cardpulse.llm.scratch import written

# With the number of features, this bounds the broadcast model.
MAX_DOMAINS = 256

# The weight of all domains' mean frequencies in each domain's own, so that no word rules a domain out.
_POOLED_SHARE = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """``likelihoods`` has a row per hashed word that the examples have, with a logarithm for each of ``domains``."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    features: int
    likelihoods: DataFrame

    def posteriors(self, documents: DataFrame, evidence_words: int = 10) -> DataFrame:
        """Each ``doc_id`` with ``n_tokens``, its number of words, and ``posteriors`` in the order of the domains.

        Every word is used. As words are not independent, a long text's posterior is tempered to the
        sharpness of ``evidence_words``, so that one which mixes domains is not given wholly to the largest.

        A null text, or one without known words, gets the priors. Rows that share an id, or have none, are one
        document with the words of them all. Other columns are ignored.
        """
        words = _explode_hashed_words(select_texts(documents), "doc_id", self.features)
        totals = (
            words.join(F.broadcast(self.likelihoods), "feature", "left")
            .groupBy("doc_id")
            .agg(
                F.count("feature").alias("n_tokens"),
                *(
                    F.zeroifnull(F.sum(f"log_{n}")).alias(f"log_{n}")
                    for n in range(len(self.domains))
                ),
            )
        )
        damping = evidence_words / F.greatest("n_tokens", F.lit(evidence_words))
        logs = F.array(
            *(
                damping * (math.log(prior) + F.col(f"log_{n}"))
                for n, prior in enumerate(self.priors)
            )
        )
        odds = let(
            logs.cast("array<double>"),
            lambda row: F.transform(row, lambda one: F.exp(one - F.array_max(row))),
        )
        shares = let(
            odds,
            lambda row: F.transform(
                row, lambda one: one / F.reduce(row, F.lit(0.0), F.try_add)
            ),
        )
        return totals.select("doc_id", "n_tokens", shares.alias("posteriors"))


def fit_domain_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    features: int = 1 << 16,
) -> DomainClassifier:
    """Fit on at most ``max_examples`` of the ``labels``, which have a ``doc_id`` and its ``domain``.

    A domain's prior is its share of the examples' words. Null labels and labels without a document or without
    words are ignored, so there may be no domains at all.
    """
    named = labels.select("doc_id", F.col("domain").cast("string"))
    words = _explode_hashed_words(
        labelled_sample(documents, named, "domain", max_examples), "domain", features
    )
    counts = written(
        words.groupBy("feature", "domain").count().dropna(), "domain-counts"
    )
    sizes = dict(
        counts.groupBy("domain").sum("count").orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"The labels have more than {MAX_DOMAINS} domains")
    own = [
        F.sum(F.col("count") * (F.col("domain") == name).cast("int")) / size
        for name, size in sizes.items()
    ]
    shares = counts.groupBy("feature").agg(
        F.array(*own).cast("array<double>").alias("shares")
    )
    pooled = F.reduce("shares", F.lit(0.0), F.try_add) / F.size("shares")
    logs = [
        F.ln((1 - _POOLED_SHARE) * F.col("shares")[n] + _POOLED_SHARE * pooled).alias(
            f"log_{n}"
        )
        for n in range(len(sizes))
    ]
    priors = tuple(size / sum(sizes.values()) for size in sizes.values())
    return DomainClassifier(
        tuple(sizes), priors, features, shares.select("feature", *logs)
    )


def _explode_hashed_words(texts: DataFrame, carried: str, features: int) -> DataFrame:
    """One row per word, or one with a null ``feature`` for a text without words."""
    words = texts.select(
        carried, F.explode_outer(extract_words(F.col("text"))).alias("word")
    )
    feature = F.when(
        F.col("word").isNotNull(), F.pmod(F.xxhash64("word"), F.lit(features))
    )
    return words.select(carried, feature.alias("feature"))
