"""Tests for physical plan properties that determine query scalability."""

from __future__ import annotations

import re

import pytest

from cardpulse.plans import evaluation, features, ingest, serving, stores, training


@pytest.fixture
def plan_of(spark, tables, capsys):
    def explain(query):
        query(spark, tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE))


def test_card_features_use_one_pruned_scan_and_no_join(plan_of):
    plan = plan_of(features.card_features)
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, r"\w*Join"),
    ) == (1, 2, 0)
    assert "PushedFilters: [IsNotNull(card_id), IsNotNull(event_time)]" in plan
    assert (
        "struct<card_id:string,amount:double,merchant_category:string,event_time:timestamp>"
        in plan
    )


def test_messages_are_parsed_once_for_all_validation_rules(plan_of):
    assert plan_of(ingest.first_arrivals).count("from_json(") == 1


def test_as_of_filter_is_pushed_down_to_scan(plan_of):
    assert "LessThanOrEqual(emitted_at" in plan_of(stores.store_agreement)


def test_per_transaction_features_use_one_shuffle_without_hot_keys(plan_of):
    for query in (features.running_features, features.trailing_features):
        plan = plan_of(query)
        assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
            1,
            1,
        )


def test_global_ordering_shuffles_only_slice_summaries_to_single_partition(plan_of):
    single_partition_inputs = re.findall(
        r"Input \[\d+\]: \[(.*)\]\nArguments: SinglePartition",
        plan_of(ingest.late_events),
    )
    assert [re.sub(r"#\w+", "", columns) for columns in single_partition_inputs] == [
        "_slice, _newest"
    ]


@pytest.mark.parametrize(
    "query",
    [
        features.trailing_features,
        features.prior_merchant_risk,
        serving.decision_backtest,
        training.leakage_audit,
        training.feature_profile,
        evaluation.roc_curves,
        evaluation.threshold_costs,
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_row_wise_udfs(
    plan_of, split_keys, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan_of(query)
    )


def test_hot_keys_do_not_add_archive_scans(plan_of, split_keys):
    for query in (features.trailing_features, features.rule_backtest):
        assert plan_of(query).count("card_txns.parquet") <= 1


def test_correlations_are_aggregated_before_explode(plan_of):
    plan_above_scan = plan_of(training.feature_correlations).partition("Scan parquet")[
        0
    ]
    assert plan_above_scan.rindex("Generate") < plan_above_scan.rindex("Aggregate")
