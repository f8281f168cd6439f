"""Check that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from cardpulse.features import FEATURES, LABEL
from cardpulse.operators import monitoring, profiling, risk
from cardpulse.plans import features, serving, training
from cardpulse.sources.tables import read_input_table
from tests.compare import assert_rows_equal, to_sorted_dicts, to_sorted_rows, run_sql


def group_finite_values(rows, key_fn, columns):
    groups = defaultdict(list)
    for row in rows:
        for name in columns:
            if row[name] is not None and math.isfinite(row[name]):
                groups[key_fn(row), name].append(row[name])
    return {group: np.sort(values) for group, values in groups.items()}


def is_near_quantile(estimate, sorted_values, quantile, rank_error):
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, odd_tables):
    exact_sql = """
        SELECT card_id, date_trunc('hour', event_time), count(*),
               count(DISTINCT merchant_category), count(DISTINCT merchant)
        FROM card_txns WHERE card_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"""
    assert_rows_equal(
        to_sorted_rows(features.approx_distinct_counts(spark, odd_tables)),
        to_sorted_rows(run_sql(exact_sql, odd_tables)),
    )


def test_approx_distinct_counts_of_hot_card_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    def estimate_distinct_counts(num_copies, num_partitions):
        df = spark.range(50_000 * num_copies, numPartitions=num_partitions).selectExpr(
            "'a' AS card_id",
            "timestamp_seconds(0) AS event_time",
            "string(id % 50000) AS merchant",
            "string(NULL) AS merchant_category",
        )
        (row,) = to_sorted_rows(
            risk.approx_hourly_distinct_counts(df),
            "approx_categories",
            "approx_merchants",
        )
        return row

    assert estimate_distinct_counts(1, 1) == (0, pytest.approx(50_000, rel=0.1))
    assert estimate_distinct_counts(3, 4) == estimate_distinct_counts(1, 1)


def test_daily_quartiles_are_within_one_percent_rank_error(spark, odd_tables):
    versions = to_sorted_dicts(
        read_input_table(spark, odd_tables, "offline_features").distinct()
    )
    values_by_group = group_finite_values(
        versions, lambda row: row["window_end"].date(), FEATURES
    )
    for row in to_sorted_dicts(training.daily_feature_profile(spark, odd_tables)):
        values = values_by_group.pop((row["event_date"], row["feature"]))
        assert (row["n_values"], row["min_value"], row["max_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row["mean_value"] == pytest.approx(values.mean())
        assert all(
            is_near_quantile(row[name], values, quantile, 0.01)
            for name, quantile in profiling.QUARTILES.items()
        )
    assert not values_by_group


def test_daily_latency(spark, odd_tables):
    score_log = to_sorted_dicts(read_input_table(spark, odd_tables, "score_log"))
    values_by_group = group_finite_values(
        score_log, lambda row: row["scored_at"].date(), ["latency_ms"]
    )
    for row in to_sorted_dicts(serving.scoring_latency(spark, odd_tables)):
        values = values_by_group.pop((row["score_date"], "latency_ms"))
        assert (row["n_responses"], row["n_over_budget"], row["max_ms"]) == (
            len(values),
            sum(values > 50),
            values[-1],
        )
        assert is_near_quantile(row["p50_ms"], values, 0.5, 0.001)
        assert is_near_quantile(row["p99_ms"], values, 0.99, 0.001)
    assert not values_by_group


def test_p99_latency_is_within_rank_error_at_high_volume(spark):
    num_rows = 300_007
    score_log_df = spark.range(num_rows).selectExpr(
        "timestamp_seconds(0) AS scored_at",
        f"double(id * 7919 % {num_rows}) latency_ms",
    )
    assert is_near_quantile(
        monitoring.daily_latency(score_log_df).first().p99_ms,
        np.arange(num_rows),
        0.99,
        0.001,
    )


@pytest.mark.parametrize("data", ["odd_tables", "tables"])
def test_densities_match_exact_kde_within_one_percent_of_peak(spark, request, data):
    tables_dir = request.getfixturevalue(data)
    labelled_rows = [
        row
        for row in to_sorted_dicts(
            read_input_table(spark, tables_dir, "training_frame")
        )
        if row[LABEL] in (0, 1)
    ]
    curves = defaultdict(list)
    for row in sorted(
        to_sorted_dicts(training.class_densities(spark, tables_dir)),
        key=lambda row: row["point_no"],
    ):
        curves[row[LABEL], row["feature"]].append(
            (row["bandwidth"], row["x_value"], row["density"])
        )

    for curve_key, values in group_finite_values(
        labelled_rows, lambda row: row[LABEL], FEATURES
    ).items():
        if values[0] < values[-1]:
            bandwidths, x_values, densities = np.array(curves.pop(curve_key)).T
            bandwidth = values.std(ddof=1) * len(values) ** -0.2
            grid = np.linspace(
                values[0] - 3 * bandwidth, values[-1] + 3 * bandwidth, 200
            )
            exact_kde = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
                1
            ) / (bandwidth * math.sqrt(math.tau))
            assert bandwidths == pytest.approx(bandwidth) and x_values == pytest.approx(
                grid
            )
            assert np.abs(densities - exact_kde).max() <= 0.01 * exact_kde.max()
    assert not curves
