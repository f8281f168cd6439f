"""Queries that compute features and detect fraud patterns in the transaction archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.declarations import Feature, FeatureSet, FeatureWindow
from cardpulse.features import (
    CARD_FEATURES,
    DAILY,
    FEATURES,
    HOURLY,
    LABEL,
    STORED_FEATURES,
    TRANSACTION_FEATURES,
    WEEKLY,
    build_card_feature_set,
)
from cardpulse.functions.time import HOUR, MINUTE, to_utc_ntz
from cardpulse.operators import patterns, risk, windows
from cardpulse.operators.validation import select_usable_transactions
from cardpulse.sources.tables import read_input_table

# A feature set for a different entity and table, computed with the same operators.
USER_ACTIVITY = FeatureSet(
    entity="user_id",
    time="ts",
    inner=FeatureWindow(
        "15m",
        15 * MINUTE,
        (
            Feature("count_15m", "count"),
            Feature("sum_15m", "sum", "value"),
            Feature("min_15m", "min", "value"),
        ),
    ),
    outer=FeatureWindow(
        "6h",
        6 * HOUR,
        (
            Feature("count_6h", "count"),
            Feature("avg_6h", "mean", "value"),
            Feature("types_6h", "distinct", "event_type"),
        ),
    ),
)


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "card_txns")


def _read_usable_transactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return select_usable_transactions(_read_archive(spark, data_dir), *columns)


def hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's transaction velocity, spend and distinct category count per UTC hour."""
    return windows.tumbling_features(
        _read_archive(spark, data_dir), build_card_feature_set(HOURLY)
    )


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's transaction count and the mean and standard deviation of amounts per UTC day."""
    return windows.tumbling_features(
        _read_archive(spark, data_dir), build_card_feature_set(DAILY)
    )


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's transaction count and mean amount per week, with weeks starting on Monday."""
    return windows.tumbling_features(
        _read_archive(spark, data_dir), build_card_feature_set(WEEKLY)
    )


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight features per card and hour: hourly aggregates, daily aggregates and the z-score."""
    return windows.tumbling_features(_read_archive(spark, data_dir), CARD_FEATURES)


def user_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``USER_ACTIVITY`` features from the events table, per user and 15-minute window."""
    features = windows.tumbling_features(
        read_input_table(spark, data_dir, "events"), USER_ACTIVITY
    )
    return features.withColumn("window_start", to_utc_ntz("window_start")).drop(
        "window_end"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's distinct category and merchant counts per hour, in bounded memory."""
    return risk.approx_hourly_distinct_counts(_read_archive(spark, data_dir))


def trailing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's features over trailing 1-hour and 24-hour windows."""
    transactions = _read_usable_transactions(
        spark, data_dir, *TRANSACTION_FEATURES.inputs
    )
    features = windows.trailing_features(
        transactions, TRANSACTION_FEATURES, once_per="txn_id"
    )
    return features.select("txn_id", "card_id", "event_time", *FEATURES)


def running_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily features as of each transaction, giving labelled history without look-ahead."""
    transactions = _read_usable_transactions(
        spark, data_dir, *CARD_FEATURES.inputs, LABEL
    )
    features = windows.running_features(transactions, CARD_FEATURES, once_per="txn_id")
    return features.select("txn_id", "card_id", "event_time", *STORED_FEATURES, LABEL)


def category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction volume, distinct card count, fraud rate and mean amount per merchant category."""
    return risk.category_risk(
        _read_usable_transactions(
            spark, data_dir, "card_id", "merchant_category", "amount", LABEL
        )
    )


def prior_merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's merchant risk over the previous seven days, without leaking its own label."""
    return risk.prior_merchant_risk(
        _read_usable_transactions(
            spark, data_dir, "merchant", "event_time", "amount", LABEL
        )
    )


def card_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's spending profile: its typical amount and top three categories."""
    return risk.card_spending_profiles(
        _read_usable_transactions(
            spark, data_dir, "card_id", "merchant_category", "amount", LABEL
        )
    )


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return small charges that are at least the third on their card within ten minutes."""
    transactions = _read_usable_transactions(
        spark, data_dir, "card_id", "event_time", "amount"
    )
    return patterns.CARD_TESTING.flagged(transactions).drop("amount")


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions of at least eight times their card's historical mean amount."""
    transactions = _read_usable_transactions(
        spark, data_dir, "card_id", "event_time", "amount"
    )
    return patterns.AMOUNT_ANOMALY.flagged(transactions).drop("event_time")


def category_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions in a merchant category that their card had not used before."""
    transactions = _read_usable_transactions(
        spark, data_dir, "card_id", "event_time", "merchant_category"
    )
    return patterns.CATEGORY_JUMP.flagged(transactions).drop("event_time")


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three pattern rules against the labels, individually and combined."""
    return patterns.evaluate_rules(
        _read_usable_transactions(spark, data_dir, *CARD_FEATURES.inputs, LABEL)
    )
