"""Tests for tumbling, running and trailing window features."""

from __future__ import annotations

import math
import random
import statistics
from datetime import timedelta

import pytest

from cardpulse.declarations import Feature, FeatureSet, FeatureWindow
from cardpulse.features import (
    CARD_FEATURES,
    FEATURES,
    STORED_FEATURES,
    TRANSACTION_FEATURES,
    WEEKLY,
    build_card_feature_set,
)
from cardpulse.functions.time import DAY, HOUR, MICROSECOND, MINUTE
from cardpulse.operators import trailing, windows
from cardpulse.operators.frames import MissingColumnsError
from cardpulse.sources.schemas import TRANSACTION
from tests.compare import assert_rows_equal, to_sorted_dicts, to_sorted_rows
from tests.samples import at, frame, make_transaction


def compute_card_features(spark, *transactions):
    return windows.tumbling_features(
        frame(spark, TRANSACTION, transactions), CARD_FEATURES
    )


def test_hourly_windows_in_same_day_share_daily_aggregates(spark):
    features_df = compute_card_features(
        spark,
        make_transaction(at("10:00"), 10),
        make_transaction(at("10:59:59.999999"), 20, merchant_category=""),
        make_transaction(at("11:00"), 60, merchant_category=None),
        make_transaction(at("00:00", day=2), 5),
        make_transaction(None, 1),
        make_transaction(at("10:00"), 1, card_id=None),
    )
    stddev = statistics.stdev([10, 20, 60])
    assert features_df.columns == [
        "card_id",
        "window_start",
        "window_end",
        *STORED_FEATURES,
    ]
    assert_rows_equal(
        to_sorted_rows(features_df, "window_start", *STORED_FEATURES),
        [
            (at("10:00"), 2, 30.0, 15.0, 20.0, 3, 30.0, 2, -10 / stddev, stddev),
            (at("11:00"), 1, 60.0, 60.0, 60.0, 3, 30.0, 0, 30 / stddev, stddev),
            (at("00:00", day=2), 1, 5.0, 5.0, 5.0, 1, 5.0, 1, 0.0, None),
        ],
    )


def test_equal_amounts_have_exactly_zero_stddev_and_zscore(spark):
    features_df = compute_card_features(
        spark, *[make_transaction(at(f"0{hour % 3}:00"), 0.1) for hour in range(10)]
    )
    assert set(
        to_sorted_rows(features_df, "txn_amount_stddev_24h", "amount_zscore_vs_24h")
    ) == {(0.0, 0.0)}


def test_stddev_is_numerically_stable_for_large_similar_amounts(spark):
    amounts = [999_999.01, 999_999.02, 999_999.04, 999_999.03, 999_999.09]
    features_df = compute_card_features(
        spark,
        *[
            make_transaction(at(f"0{i % 3}:00"), amount)
            for i, amount in enumerate(amounts)
        ],
    )
    assert features_df.first().txn_amount_stddev_24h == pytest.approx(
        statistics.stdev(amounts), rel=1e-7
    )


def test_null_and_non_finite_amounts_are_counted_but_excluded_from_amount_aggregates(
    spark,
):
    features_df = compute_card_features(
        spark,
        *[
            make_transaction(at("10:00"), amount)
            for amount in (None, math.nan, -math.inf)
        ],
    )
    assert to_sorted_rows(features_df, *STORED_FEATURES) == [
        (3, None, None, None, 3, None, 1, None, None)
    ]


def test_weeks_start_on_monday(spark):
    sunday = at("23:59:59.999999", day=6)
    monday = at("00:00", day=7)
    transactions_df = frame(
        spark, TRANSACTION, [make_transaction(sunday), make_transaction(monday)]
    )
    weeks = to_sorted_rows(
        windows.tumbling_features(transactions_df, build_card_feature_set(WEEKLY)),
        "window_start",
        "window_end",
    )
    assert_rows_equal(weeks, [(monday - 7 * DAY, monday), (monday, monday + 7 * DAY)])


def test_distinct_counts_support_multiple_columns_in_both_windows(spark):
    def make_distinct_counts(suffix):
        return Feature(f"shops_{suffix}", "distinct", "merchant"), Feature(
            f"cards_{suffix}", "distinct", "card_id"
        )

    feature_set = FeatureSet(
        "merchant_category",
        "event_time",
        FeatureWindow("h", HOUR, make_distinct_counts("h")),
        FeatureWindow("d", DAY, make_distinct_counts("d")),
    )
    rows = [
        make_transaction(at("01:00"), merchant="x", card_id="a"),
        make_transaction(at("01:10"), merchant="y", card_id="a"),
        make_transaction(at("02:00"), merchant="y", card_id="b"),
    ]
    features_df = windows.tumbling_features(
        frame(spark, TRANSACTION, rows), feature_set
    )
    assert_rows_equal(
        to_sorted_rows(features_df, *feature_set.columns), [(2, 1, 2, 2), (1, 1, 2, 2)]
    )


def test_missing_columns_are_listed_in_error(spark):
    with pytest.raises(MissingColumnsError, match="amount, merchant_category"):
        windows.tumbling_features(
            frame(spark, TRANSACTION, []).drop("amount", "merchant_category"),
            CARD_FEATURES,
        )


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Feature("x", "median", "amount"),
        lambda: Feature("x", "sum"),
        lambda: FeatureWindow("w", timedelta(0), ()),
        lambda: FeatureSet(
            "e", "t", FeatureWindow("a", 7 * MINUTE, ()), FeatureWindow("b", HOUR, ())
        ),
        lambda: FeatureSet(
            "e", "t", FeatureWindow("a", MINUTE, ()), FeatureWindow("a", HOUR, ())
        ),
    ],
)
def test_invalid_declarations_raise_value_error(declare):
    with pytest.raises(ValueError):
        declare()


@pytest.fixture(scope="module")
def history():
    """Return transactions skewed toward one of four cards, with many timestamps tied or at or near window boundaries."""
    rng = random.Random(5)
    return [
        make_transaction(
            at("00:00")
            + rng.randrange(100) * 30 * MINUTE
            + rng.choice([-1, 0, 0, 1]) * MICROSECOND,
            rng.choice([0.1, 0.1, 7.0, round(rng.uniform(1, 900), 2)]),
            card_id=rng.choices("abcd", [20, 1, 1, 1])[0],
            merchant_category=rng.choice(["food", "fuel", "Food", "", None]),
        )
        for _ in range(300)
    ]


def brute_force_features(history, in_hour_window, in_day_window, get_zscore_amount):
    for txn in history:
        as_of = txn["event_time"]
        card_history = [
            row
            for row in history
            if row["card_id"] == txn["card_id"] and row["event_time"] <= as_of
        ]
        hour_rows = [
            row for row in card_history if in_hour_window(row["event_time"], as_of)
        ]
        hour_amounts = [row["amount"] for row in hour_rows]
        day_amounts = [
            row["amount"]
            for row in card_history
            if in_day_window(row["event_time"], as_of)
        ]
        day_mean = statistics.fmean(day_amounts)
        zscore = (
            (get_zscore_amount(txn, hour_amounts) - day_mean)
            / statistics.stdev(day_amounts)
            if len(set(day_amounts)) > 1
            else 0.0
        )
        category_count = len({row["merchant_category"] for row in hour_rows} - {None})
        yield txn["txn_id"], len(hour_amounts), sum(hour_amounts), statistics.fmean(
            hour_amounts
        ), max(hour_amounts), len(day_amounts), day_mean, category_count, zscore


def brute_force_trailing_features(history):
    return brute_force_features(
        history,
        lambda ts, as_of: as_of - ts <= HOUR,
        lambda ts, as_of: as_of - ts <= DAY,
        lambda txn, _: txn["amount"],
    )


def test_running_features_equal_brute_force(spark, history, either_plan):
    expected = brute_force_features(
        history,
        lambda ts, as_of: (ts.date(), ts.hour) == (as_of.date(), as_of.hour),
        lambda ts, as_of: ts.date() == as_of.date(),
        lambda _, hour_amounts: max(hour_amounts),
    )
    features_df = windows.running_features(
        frame(spark, TRANSACTION, history), CARD_FEATURES
    )
    assert_rows_equal(to_sorted_rows(features_df, "txn_id", *FEATURES), expected)


def test_trailing_features_equal_brute_force(spark, history, either_plan):
    features_df = windows.trailing_features(
        frame(spark, TRANSACTION, history), TRANSACTION_FEATURES
    )
    assert_rows_equal(
        to_sorted_rows(features_df, "txn_id", *FEATURES),
        brute_force_trailing_features(history),
    )


def test_trailing_features_equal_brute_force_when_hot_keys_exceed_broadcast_limit(
    spark, history, split_keys, monkeypatch
):
    monkeypatch.setattr(trailing, "MAX_CROWDED_KEYS", 0)
    features_df = windows.trailing_features(
        frame(spark, TRANSACTION, history), TRANSACTION_FEATURES
    )
    assert_rows_equal(
        to_sorted_rows(features_df, "txn_id", *FEATURES),
        brute_force_trailing_features(history),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = frame(spark, TRANSACTION, [])
    for operator in (
        windows.tumbling_features,
        windows.running_features,
        windows.trailing_features,
    ):
        assert to_sorted_dicts(operator(empty_df, CARD_FEATURES)) == []
