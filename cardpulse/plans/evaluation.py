"""Queries that evaluate candidate models on their holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.decisions import PRODUCTION_THRESHOLDS
from cardpulse.operators import classification, ranking
from cardpulse.operators.validation import is_labelled, is_probability
from cardpulse.sources.tables import read_input_table

_MODEL_KEY = ["model_name"]


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "holdout_scores").where(
        is_labelled() & is_probability("score")
    )


def _compute_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.operating_points(_read_scores(spark, data_dir), _MODEL_KEY)


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve, with one point per distinct score."""
    return ranking.roc_points(_compute_operating_points(spark, data_dir), _MODEL_KEY)


def roc_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC AUC."""
    return ranking.ranking_summary(
        _compute_operating_points(spark, data_dir), _MODEL_KEY
    ).drop("average_precision")


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full precision-recall curve, with one point per distinct score."""
    return ranking.precision_recall_points(
        _compute_operating_points(spark, data_dir), _MODEL_KEY
    ).drop("no_skill")


def average_precisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's average precision (the primary metric, as fraud is rare) and the no-skill baseline."""
    n_rows = F.col("n_positive") + F.col("n_negative")
    return ranking.ranking_summary(
        _compute_operating_points(spark, data_dir), _MODEL_KEY
    ).select(
        *_MODEL_KEY,
        n_rows.alias("n_rows"),
        "average_precision",
        (F.col("n_positive") / n_rows).alias("no_skill"),
    )


def class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return per-class precision, recall and F1 with accuracy and averages, at a 0.5 threshold."""
    report = classification.classification_report(
        _read_scores(spark, data_dir), _MODEL_KEY
    )
    print(*classification.format_classification_report(report, _MODEL_KEY), sep="\n")
    return report


def confusion_matrices(
    spark: SparkSession, data_dir: str, threshold: float = PRODUCTION_THRESHOLDS.flag
) -> DataFrame:
    """Return each model's confusion matrix, precision, recall and false positive rate at ``threshold``."""
    return classification.confusion_matrix(
        _read_scores(spark, data_dir), _MODEL_KEY, threshold
    )


def calibration_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed fraud rate in ten quantile bins."""
    return ranking.calibration_bins(_read_scores(spark, data_dir), _MODEL_KEY)


def brier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's Brier score, the mean squared error of its predicted probabilities."""
    return ranking.brier(_read_scores(spark, data_dir), _MODEL_KEY)


def threshold_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of each model's false negatives and false positives at 19 thresholds."""
    return classification.cost_sweep(_read_scores(spark, data_dir), _MODEL_KEY)


def cheapest_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's minimum-cost threshold and its savings over the production threshold."""
    return classification.find_min_cost_threshold(
        threshold_costs(spark, data_dir), _MODEL_KEY
    )
