"""Fraud decision thresholds and misclassification costs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.functions.values import ColumnOrName, as_column

# Average fraud loss per false negative, and support cost per false positive.
FALSE_NEGATIVE_COST = 400
FALSE_POSITIVE_COST = 8

SCORE_DECIMALS = 4


@dataclass(frozen=True)
class Thresholds:
    """Minimum fraud probabilities at which a transaction is flagged or blocked."""

    flag: float = 0.75
    block: float = 0.92

    def __post_init__(self) -> None:
        if not 0 <= self.flag <= self.block <= 1:
            raise ValueError(f"Thresholds must satisfy 0 <= flag <= block <= 1: {self}")

    def decision(self, probability: ColumnOrName) -> Column:
        """Map a probability to ALLOW, FLAG or BLOCK. Return null if the probability is null."""
        probability = as_column(probability)
        return (
            F.when(probability < self.flag, "ALLOW")
            .when(probability < self.block, "FLAG")
            .when(probability.isNotNull(), "BLOCK")
        )

    def answer(self, probability: ColumnOrName) -> list[Column]:
        """Return the rounded ``fraud_score`` and the ``decision``, which uses the unrounded probability."""
        return [
            F.round(probability, SCORE_DECIMALS).alias("fraud_score"),
            self.decision(probability).alias("decision"),
        ]


PRODUCTION_THRESHOLDS = Thresholds()


def error_cost(
    false_negatives: ColumnOrName = "fn", false_positives: ColumnOrName = "fp"
) -> Column:
    return (
        as_column(false_negatives) * FALSE_NEGATIVE_COST
        + as_column(false_positives) * FALSE_POSITIVE_COST
    )
