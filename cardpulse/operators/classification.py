"""Classification metrics and error costs at fixed thresholds, for rows with a ``score`` and a 0/1 label."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.features import LABEL
from cardpulse.functions.decisions import PRODUCTION_THRESHOLDS, error_cost
from cardpulse.functions.values import explode_structs, ratio_or_zero, record

CANDIDATE_THRESHOLDS = tuple(step / 20 for step in range(1, 20))
TRAINING_THRESHOLD = 0.5


def confusion_counts(
    scores: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group and threshold; ``step_no`` is the 1-based threshold index.

    Rows are pre-aggregated by the number of thresholds they meet, so only the aggregated counts are
    exploded per threshold.
    """
    sorted_thresholds = sorted(map(float, thresholds))
    n_thresholds_met = sum(
        (F.col("score") >= threshold).cast("int") for threshold in sorted_thresholds
    )
    buckets_df = scores.groupBy(
        *group_cols, LABEL, n_thresholds_met.alias("reached")
    ).count()
    exploded_df = buckets_df.select(
        "*", F.posexplode(F.lit(sorted_thresholds)).alias("step", "threshold")
    )
    flagged = F.col("step") < F.col("reached")
    fraud = F.col(LABEL) == 1
    outcomes = {
        "tp": flagged & fraud,
        "fp": flagged & ~fraud,
        "fn": ~flagged & fraud,
        "tn": ~flagged & ~fraud,
    }
    return exploded_df.groupBy(
        *group_cols, (F.col("step") + 1).alias("step_no"), "threshold"
    ).agg(
        *[
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in outcomes.items()
        ]
    )


def confusion_matrix(
    scores: DataFrame,
    group_cols: Sequence[str],
    threshold: float = PRODUCTION_THRESHOLDS.flag,
) -> DataFrame:
    """Compute confusion counts and rates at one threshold; a rate is null when its denominator is 0."""
    flagged = F.col("score") >= threshold
    fraud = F.col(LABEL) == 1
    tn = F.count_if(~flagged & ~fraud)
    fp = F.count_if(flagged & ~fraud)
    fn = F.count_if(~flagged & fraud)
    tp = F.count_if(flagged & fraud)
    return scores.groupBy(*group_cols).agg(
        tn.alias("tn"),
        fp.alias("fp"),
        fn.alias("fn"),
        tp.alias("tp"),
        F.try_divide(tp, tp + fp).alias("precision_score"),
        F.try_divide(tp, tp + fn).alias("recall_score"),
        F.try_divide(fp, fp + tn).alias("false_positive_rate"),
    )


def cost_sweep(
    scores: DataFrame,
    group_cols: Sequence[str],
    thresholds: Sequence[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    return confusion_counts(scores, group_cols, thresholds).withColumn(
        "total_cost", error_cost()
    )


def find_min_cost_threshold(
    sweep: DataFrame,
    group_cols: Sequence[str],
    production_threshold: float = PRODUCTION_THRESHOLDS.flag,
) -> DataFrame:
    """Return the minimum-cost threshold (the lowest on ties) and its saving over ``production_threshold``."""
    best_cost = F.min("total_cost")
    production_cost = F.max(
        F.when(F.col("threshold") == production_threshold, F.col("total_cost"))
    )
    return sweep.groupBy(*group_cols).agg(
        F.min_by("threshold", F.struct("total_cost", "threshold")).alias(
            "best_threshold"
        ),
        best_cost.alias("best_cost"),
        production_cost.alias("production_cost"),
        (production_cost - best_cost).alias("saving"),
    )


def classification_report(
    scores: DataFrame, group_cols: Sequence[str], threshold: float = TRAINING_THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and macro and weighted averages.

    A metric is 0 when its denominator is 0.
    """
    tn, fp, fn, tp = (F.col(name) for name in ("tn", "fp", "fn", "tp"))

    def compute_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        return [
            ratio_or_zero(true_pos, true_pos + false_pos),
            ratio_or_zero(true_pos, true_pos + false_neg),
            ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        ]

    def build_row(name: str, metrics: Sequence[Column], support: Column) -> Column:
        precision, recall, f1 = metrics
        return record(
            line_name=F.lit(name),
            precision_score=precision,
            recall_score=recall,
            f1_score=f1,
            support=support,
        )

    legitimate_metrics = compute_metrics(tn, fn, fp)
    fraud_metrics = compute_metrics(tp, fp, fn)
    negatives, positives = tn + fp, tp + fn
    total = negatives + positives
    null_metric = F.lit(None).cast("double")
    metric_pairs = list(zip(legitimate_metrics, fraud_metrics))
    report_rows = [
        build_row("0", legitimate_metrics, negatives),
        build_row("1", fraud_metrics, positives),
        build_row(
            "accuracy", [null_metric, null_metric, ratio_or_zero(tn + tp, total)], total
        ),
        build_row("macro avg", [(a + b) / 2 for a, b in metric_pairs], total),
        build_row(
            "weighted avg",
            [
                ratio_or_zero(a * negatives + b * positives, total)
                for a, b in metric_pairs
            ],
            total,
        ),
    ]
    return confusion_matrix(scores, group_cols, threshold).select(
        *group_cols, explode_structs(report_rows)
    )


def format_classification_report(
    report: DataFrame, group_cols: Sequence[str]
) -> Iterator[str]:
    """Yield a :func:`classification_report` as lines of text, with metrics to three decimal places."""
    yield f"{'':<28}{'precision':>10}{'recall':>10}{'f1':>10}{'support':>14}"
    for row in report.orderBy(*group_cols, "line_name").toLocalIterator():
        title = " ".join(str(row[name]) for name in (*group_cols, "line_name"))
        metrics = (row.precision_score, row.recall_score, row.f1_score)
        cells = "".join(
            " " * 10 if metric is None else f"{metric:>10.3f}" for metric in metrics
        )
        yield f"{title:<28}{cells}{row.support:>14}"
