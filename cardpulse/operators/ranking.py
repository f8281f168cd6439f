"""Ranking and calibration metrics for fraud scores.

Input rows have a ``score`` and a label of 0 or 1, and metrics are computed per ``group_cols`` group.
All results are exact, and tied scores always fall on the same side of a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.features import LABEL
from cardpulse.functions.summaries import SumSummary, row_summaries
from cardpulse.operators.order_statistics import rank_values
from cardpulse.operators.running import ScanFrame, Scan, with_running_aggregates
from cardpulse.operators.skew import slice_hot_keys


def operating_points(
    scores: DataFrame,
    group_cols: Sequence[str],
    *aggregates: Column,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per distinct score, used as the threshold at or above which rows are flagged.

    ``positives`` and ``negatives`` count rows with exactly that score, ``tp`` and ``fp`` count flagged
    rows, and ``n_positive`` and ``n_negative`` are the group totals. Additional ``aggregates`` are
    computed per score. If the scores are expensive to compute, pass a cheaper DataFrame with a similar
    score distribution as ``like``; it is sampled instead to plan the slices.
    """
    per_score = scores.groupBy(*group_cols, "score").agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
        *aggregates,
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    running_counts = [SumSummary("tp", positives), SumSummary("fp", negatives)]
    totals = [SumSummary("n_positive", positives), SumSummary("n_negative", negatives)]
    # Count rows below the threshold, which shares a sort with the totals, then subtract to get the flagged counts.
    below_threshold = with_running_aggregates(
        per_score.withColumns(row_summaries(running_counts + totals)),
        group_cols,
        ["score"],
        slice_hot_keys(scores if like is None else like, group_cols, "score"),
        Scan(running_counts, ScanFrame.PRECEDING),
        Scan(totals, ScanFrame.ALL),
    )
    return below_threshold.withColumns(
        {
            "tp": F.col("n_positive") - F.zeroifnull("tp"),
            "fp": F.col("n_negative") - F.zeroifnull("fp"),
        }
    )


def _n_flagged() -> Column:
    return F.col("tp") + F.col("fp")


def roc_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return points.select(
        *group_cols,
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "n_positive").alias("tpr"),
        F.try_divide("fp", "n_negative").alias("fpr"),
    )


def precision_recall_points(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the precision-recall curve and its no-skill baseline, the fraction of positives."""
    return points.select(
        *group_cols,
        F.col("score").alias("threshold"),
        _n_flagged().alias("n_flagged"),
        F.try_divide("tp", _n_flagged()).alias("precision_score"),
        F.try_divide("tp", "n_positive").alias("recall_score"),
        F.try_divide("n_positive", F.col("n_positive") + F.col("n_negative")).alias(
            "no_skill"
        ),
    )


def ranking_summary(
    points: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute class counts, ``roc_auc`` and ``average_precision`` (a step-wise sum, not trapezoidal)."""
    positives = F.col("positives")
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    # For each negative, count the positives with a higher score; ties count as half.
    concordant_pairs = F.sum(F.col("negatives") * (F.col("tp") - positives / 2))
    weighted_precision_sum = F.sum(positives * (F.col("tp") / _n_flagged()))
    return points.groupBy(*group_cols).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        F.try_divide(concordant_pairs, n_positive.cast("double") * n_negative).alias(
            "roc_auc"
        ),
        F.try_divide(weighted_precision_sum, n_positive).alias("average_precision"),
        *aggregates,
    )


def calibration_bins(
    scores: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed fraud rate per quantile bin; tied scores share a bin."""
    ranked = rank_values(scores, group_cols, "score", F.sum(LABEL).alias("positives"))
    # Count the bin edges strictly below the score: those whose index is less than the number of smaller scores.
    bin_index = sum(
        (
            F.expr(f"{k} * (n_values - 1) div {n_bins} < n_below").cast("int")
            for k in range(1, n_bins)
        ),
        F.lit(0),
    )
    return ranked.groupBy(*group_cols, bin_index.alias("bin_no")).agg(
        F.sum("n").alias("n_rows"),
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("mean_score"),
        (F.sum("positives") / F.sum("n")).alias("fraud_rate"),
    )


def brier(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    error = F.col("score") - F.col(LABEL)
    return scores.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"), F.avg(error * error).alias("brier")
    )


def log_loss(margin: Column) -> Column:
    """Compute ``-ln(sigmoid(margin))``, the log loss of a positive row, without overflow."""
    return F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
