"""Tests for the pattern rule backtest's read volume and handling of edge-case rows."""

from __future__ import annotations

import pytest

from cardpulse.functions.time import MINUTE
from cardpulse.operators.skew import ROWS_PER_KEY_SETTING
from cardpulse.plans import features, features_sql
from cardpulse.session import session_settings
from cardpulse.sources.schemas import TRANSACTION
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql
from tests.load import load_of
from tests.samples import at, frame, make_transaction


def archive(spark, data_dir, transactions):
    frame(spark, TRANSACTION, transactions).write.parquet(
        f"{data_dir}/card_txns.parquet"
    )
    return str(data_dir)


def collect_confusion_counts(spark, data_dir):
    results = to_sorted_rows(
        features.rule_backtest(spark, data_dir), "rule_name", "tp", "fp", "fn", "tn"
    )
    return {rule_name: tuple(counts) for rule_name, *counts in results}


@pytest.mark.parametrize(("fleet_rows", "passes"), [(0, 5), (100, 6)])
def test_rules_share_one_plan_and_read_only_relevant_rows(
    spark, tmp_path, split_keys, fleet_rows, passes
):
    cold_key_txns = [
        make_transaction(at("10:00"), card_id=f"card{i}") for i in range(300)
    ]
    hot_key_txns = [
        make_transaction(at("10:00") + i * MINUTE, card_id="fleet")
        for i in range(fleet_rows)
    ]
    low_value_txns = [make_transaction(at("11:00"), 2) for _ in range(3)]
    transactions = [*cold_key_txns, *hot_key_txns, *low_value_txns]
    data_dir = archive(spark, tmp_path, transactions)
    with load_of(spark) as metrics:
        results = to_sorted_rows(features.rule_backtest(spark, data_dir))
    assert_rows_equal(
        results, to_sorted_rows(run_sql(features_sql.RULE_BACKTEST, data_dir))
    )
    # One pass each for hot key detection, hot key slicing (if needed), staging, two of the rules and class totals.
    assert metrics.rows_read <= passes * len(transactions) + 2 * len(low_value_txns)


@pytest.mark.parametrize("rows_per_key", ["3", "1000"])
def test_counts_duplicates_once_and_incomplete_rows_only_where_applicable(
    spark, tmp_path, rows_per_key
):
    # Synthetic transactions with intentional duplicates and missing values.
    duplicated_txn = make_transaction(at("10:02"), 2, is_fraud_label=1)
    transactions = [
        make_transaction(at("10:00"), 2, is_fraud_label=None),
        make_transaction(at("10:01"), 2, merchant_category=None),
        duplicated_txn,
        duplicated_txn,
        make_transaction(at("11:00"), 16, merchant_category="fuel", is_fraud_label=1),
        make_transaction(at("12:00"), merchant_category="", is_fraud_label=7),
        make_transaction(at("13:00"), merchant_category="toys"),
        *[
            make_transaction(at("10:00"), card_id=card_id, txn_id="reused")
            for card_id in ("b", "")
        ],
        make_transaction(at("10:00"), card_id="c", txn_id=None),
        make_transaction(at("10:00"), card_id=None),
        make_transaction(None),
        *[make_transaction(at("10:00"), amount) for amount in (None, 0, float("nan"))],
    ]
    with session_settings(spark, {ROWS_PER_KEY_SETTING: rows_per_key}):
        assert collect_confusion_counts(
            spark, archive(spark, tmp_path, transactions)
        ) == {
            "card_testing": (1, 0, 1, 4),
            "amount_anomaly": (1, 0, 1, 4),
            "category_jump": (1, 1, 1, 3),
            "any": (2, 1, 0, 3),
        }


def test_empty_archive_returns_zero_counts_for_each_rule(spark, tmp_path):
    assert (
        list(collect_confusion_counts(spark, archive(spark, tmp_path, [])).values())
        == [(0, 0, 0, 0)] * 4
    )
