"""Serving queries for scoring inputs, decisions and service-level metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.features import FEATURES
from cardpulse.functions.decisions import PRODUCTION_THRESHOLDS, Thresholds
from cardpulse.jobs.dual_write import DualWrite, check_dual_write
from cardpulse.jobs.scoring import (
    compare_saved_models,
    load_deployed_model,
    health,
    score_requests,
)
from cardpulse.models.base import ColumnModel, Model
from cardpulse.models.trees import BoostedTrees
from cardpulse.operators import monitoring, ranking, scoring
from cardpulse.operators.frames import union_by_name
from cardpulse.operators.validation import accepted, check_requests, is_probability
from cardpulse.plans.stores import DUMPED_AT
from cardpulse.session import create_scratch_folder
from cardpulse.sources.key_value import file_backed_store
from cardpulse.sources.offline import OfflineStore
from cardpulse.sources.online import OnlineFeatures
from cardpulse.sources.tables import input_location, read_input_table

# Minimal custom model: a threshold on the last input feature, the z-score.
ZSCORE_RULE = ColumnModel(
    lambda vector: F.when(F.element_at(vector, -1) > 2.5, 0.95).otherwise(0.05)
)


def _read_online_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "online_vectors")


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(check_requests(read_input_table(spark, data_dir, "score_requests")))


def saved_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Load the deployed model from ``data_dir``."""
    return load_deployed_model(spark, input_location(data_dir, "model_artifacts"))


def scored_requests(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = PRODUCTION_THRESHOLDS
) -> DataFrame:
    """Run the scoring job and return each request's score and decision, or mark it as rejected."""
    work_dir = create_scratch_folder(spark, "scoring")
    responses, quarantine = score_requests(
        read_input_table(spark, data_dir, "score_requests"),
        _read_online_dump(spark, data_dir),
        saved_model(spark, data_dir),
        f"{work_dir}/responses",
        f"{work_dir}/quarantine",
        thresholds,
    )
    return union_by_name(responses, quarantine).select(
        "request_id",
        "card_id",
        F.isnull("reasons").alias("accepted"),
        "feature_source",
        "fraud_score",
        "decision",
    )


def custom_model_scores(
    spark: SparkSession, data_dir: str, model: Model = ZSCORE_RULE
) -> DataFrame:
    """Score valid requests with a caller-supplied model instead of the saved one."""
    responses = scoring.answer_requests(
        _read_valid_requests(spark, data_dir), _read_online_dump(spark, data_dir), model
    )
    return responses.select(
        "request_id",
        "feature_source",
        F.col("raw_score").alias("fraud_score"),
        "decision",
    )


def custom_store_scores(
    spark: SparkSession,
    data_dir: str,
    store: OnlineFeatures | None = None,
    as_of: datetime = DUMPED_AT,
) -> DataFrame:
    """Populate an empty caller-supplied key-value store with a verified dual write, then score requests from it."""
    store = store or file_backed_store(create_scratch_folder(spark, "key-values"))
    work_dir = create_scratch_folder(spark, "custom")
    versions = read_input_table(spark, data_dir, "offline_features").where(
        F.col("emitted_at") <= F.lit(as_of)
    )
    check_dual_write(
        versions,
        DualWrite(OfflineStore(spark, f"{work_dir}/offline"), store),
        f"{work_dir}/comparison",
    )
    responses = scoring.answer_requests(
        _read_valid_requests(spark, data_dir), store, saved_model(spark, data_dir)
    )
    return responses.select("request_id", "feature_source", "raw_score", "decision")


def served_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's online features, using neutral defaults for missing, expired or incomplete documents."""
    served = scoring.served_features(
        read_input_table(spark, data_dir, "score_requests"),
        _read_online_dump(spark, data_dir),
    )
    return served.select("request_id", "feature_source", *FEATURES)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each card's online document to the dense feature vector that each saved model expects."""
    return scoring.model_inputs(
        _read_online_dump(spark, data_dir),
        read_input_table(spark, data_dir, "model_artifacts"),
    )


def logged_decisions(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = PRODUCTION_THRESHOLDS
) -> DataFrame:
    """Convert logged probabilities to rounded scores and ALLOW, FLAG or BLOCK decisions."""
    valid_scores = read_input_table(spark, data_dir, "score_log").where(
        is_probability("raw_score")
    )
    return valid_scores.select(
        "response_id", "card_id", *thresholds.answer("raw_score")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with every saved model and compare its decisions with the deployed model's."""
    artifacts = read_input_table(spark, data_dir, "model_artifacts")
    return compare_saved_models(
        _read_valid_requests(spark, data_dir),
        _read_online_dump(spark, data_dir),
        artifacts,
    )


def decision_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the deployed model on labelled history and compute daily misclassification costs."""
    return scoring.backtest_decisions(
        read_input_table(spark, data_dir, "fraud_labels"),
        read_input_table(spark, data_dir, "offline_features"),
        saved_model(spark, data_dir),
    )


def decisions_by_store(
    spark: SparkSession, data_dir: str, dumped_at: datetime = DUMPED_AT
) -> DataFrame:
    """Score each card from both stores and flag decisions changed by online/offline skew."""
    history = read_input_table(spark, data_dir, "offline_features")
    return scoring.decisions_by_store(
        history,
        _read_online_dump(spark, data_dir),
        dumped_at,
        saved_model(spark, data_dir),
    )


def scoring_health(
    spark: SparkSession, data_dir: str, as_of: datetime = DUMPED_AT
) -> DataFrame:
    """Report whether the model loads and live features exist, with document counts by status."""
    online_path = input_location(data_dir, "online_vectors")
    model_path = input_location(data_dir, "model_artifacts")
    return health(spark, online_path, model_path, as_of)


def cold_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly cold-start rate, counts by fallback reason and the mean age of served features."""
    return monitoring.hourly_cold_starts(
        _read_valid_requests(spark, data_dir), _read_online_dump(spark, data_dir)
    )


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily topic-to-store feature latency against the 1.5 s target."""
    return monitoring.daily_freshness(
        read_input_table(spark, data_dir, "offline_features")
    )


def scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily median and tail scoring latency against the 50 ms budget."""
    return monitoring.daily_latency(read_input_table(spark, data_dir, "score_log"))


def daily_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ROC-AUC and average precision for logged scores with known labels."""
    score_log = read_input_table(spark, data_dir, "score_log")
    labelled_scores = monitoring.labelled_responses(
        score_log, read_input_table(spark, data_dir, "fraud_labels")
    )
    points = ranking.operating_points(
        labelled_scores, ["score_date"], like=monitoring.valid_logged_scores(score_log)
    )
    return ranking.ranking_summary(points, ["score_date"])
