"""Card feature definitions, shared by every job that computes, stores or serves features."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.declarations import Feature, FeatureSet, FeatureWindow
from cardpulse.functions.time import DAY, HOUR, MINUTE
from cardpulse.functions.values import ColumnOrName, finite_or_null

LABEL = "is_fraud_label"

# Model inputs in canonical order, each with the neutral default served when its value is missing.
COLD_START_DEFAULTS = {
    "txn_count_1h": 1.0,
    "txn_amount_sum_1h": 50.0,
    "txn_amount_avg_1h": 50.0,
    "txn_amount_max_1h": 50.0,
    "txn_count_24h": 3.0,
    "txn_amount_avg_24h": 50.0,
    "distinct_merchant_categories_1h": 1.0,
    "amount_zscore_vs_24h": 0.0,
}
FEATURES = tuple(COLD_START_DEFAULTS)

# The offline store also keeps the standard deviation used to compute the z-score.
STORED_FEATURES = (*FEATURES, "txn_amount_stddev_24h")

HOURLY = FeatureWindow(
    "1h",
    HOUR,
    (
        Feature("txn_count_1h", "count"),
        Feature("txn_amount_sum_1h", "sum", "amount"),
        Feature("txn_amount_avg_1h", "mean", "amount"),
        Feature("txn_amount_max_1h", "max", "amount"),
        Feature("distinct_merchant_categories_1h", "distinct", "merchant_category"),
    ),
    lateness=2 * MINUTE,
)
DAILY = FeatureWindow(
    "24h",
    DAY,
    (
        Feature("txn_count_24h", "count"),
        Feature("txn_amount_avg_24h", "mean", "amount"),
        Feature("txn_amount_stddev_24h", "stddev", "amount"),
    ),
    lateness=5 * MINUTE,
)
# The Unix epoch was a Thursday, so a four-day offset aligns weekly windows to Monday.
WEEKLY = FeatureWindow(
    "7d",
    7 * DAY,
    (Feature("txn_count_7d", "count"), Feature("avg_amount_7d", "mean", "amount")),
    offset=4 * DAY,
)


def daily_zscore(amount_column: str) -> Column:
    """Return the z-score of ``amount_column`` in the daily window, treating a null or zero stddev as 1."""
    stddev = F.coalesce(F.nullifzero("txn_amount_stddev_24h"), F.lit(1.0))
    return (F.col(amount_column) - F.col("txn_amount_avg_24h")) / stddev


def build_card_feature_set(window: FeatureWindow) -> FeatureSet:
    return FeatureSet("card_id", "event_time", window)


# When both windows are computed together, the hourly window uses the daily window's allowed lateness.
CARD_FEATURES = replace(
    build_card_feature_set(replace(HOURLY, lateness=DAILY.lateness)),
    outer=DAILY,
    derived={"amount_zscore_vs_24h": lambda: daily_zscore("txn_amount_max_1h")},
    order=STORED_FEATURES,
)

# For windows that end at a transaction, the z-score uses that transaction's amount.
TRANSACTION_FEATURES = replace(
    CARD_FEATURES,
    derived={"amount_zscore_vs_24h": lambda: daily_zscore("amount")},
    order=FEATURES,
)


def cold_start_default(name: str) -> Column:
    """Return the feature's cold-start default, or 0 for an unknown feature name."""
    return F.lit(COLD_START_DEFAULTS.get(name, 0.0))


def fill_cold_start_default(name: str, value: ColumnOrName) -> Column:
    """Return ``value`` if it is a finite number, otherwise the cold-start default for ``name``."""
    return F.coalesce(finite_or_null(value), cold_start_default(name))


def input_vector(
    names: Sequence[str],
    source: Column | None = None,
    available_features: Collection[str] = FEATURES,
) -> Column:
    """Build a dense model input array in the order of ``names``.

    Features in ``available_features`` are read from the ``source`` struct if given, otherwise from
    top-level columns of the same name. The rest use their cold-start defaults.
    """

    def resolve_feature(name: str) -> Column:
        if name not in available_features:
            return cold_start_default(name)
        return fill_cold_start_default(name, name if source is None else source[name])

    return F.array(*map(resolve_feature, names)).cast("array<double>")
