"""Tests that hot keys are detected and distributed across tasks without changing results."""

from __future__ import annotations

import operator
import random

import pytest
from pyspark.sql import functions as F

from cardpulse.functions.summaries import SumSummary
from cardpulse.functions.time import HOUR
from cardpulse.operators.lookup import lookup_join
from cardpulse.operators.running import (
    ScanFrame,
    Scan,
    with_row_number,
    with_running_aggregates,
)
from cardpulse.operators.skew import (
    ROWS_PER_KEY,
    find_hot_keys,
    get_max_slices,
    slice_hot_keys,
)
from cardpulse.operators.topic_health import find_late_events
from cardpulse.operators.trailing import TrailingWindow, with_trailing_aggregates
from cardpulse.session import session_settings
from tests.compare import assert_rows_equal, to_sorted_rows

ROWS = 15 * ROWS_PER_KEY
NUM_TASKS = 16


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one key, nearly all within a millionth of the time range."""
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_settings):
        yield spark.range(ROWS).selectExpr(
            "id", "if(id % 3 = 0, -1, id % 5000) AS key", "if(id > 9, id, -1e12) AS at"
        )


def get_max_partition_rows(df):
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("result").alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )


def test_detects_only_the_hot_key(skewed):
    (estimated_rows,) = find_hot_keys(skewed, ["key"]).values()
    assert estimated_rows == pytest.approx(ROWS / 3, rel=0.25)
    assert slice_hot_keys(skewed.where("key >= 0"), ["key"], "at") is None


def test_hot_key_count_is_bounded(spark, split_keys):
    df = spark.range(100_000).selectExpr("id % 1000 AS key")
    assert len(find_hot_keys(df, ["key"])) == get_max_slices(spark)


def test_row_numbering_distributes_hot_key_burst_across_tasks(skewed):
    numbered_df = with_row_number(skewed, ["key"], ["at", "id"], "result")
    assert get_max_partition_rows(numbered_df) < 2 * ROWS / NUM_TASKS
    assert numbered_df.where("key = -1 AND result = id / 3 + 1").count() == ROWS / 3


def test_trailing_window_on_hot_key_keeps_partition_size_bounded(spark):
    df = spark.range(600_000).selectExpr("0 AS key", "timestamp_seconds(id) AS time")
    aggregated_df = with_trailing_aggregates(
        df,
        ["key"],
        "time",
        TrailingWindow(HOUR, [SumSummary("result", F.lit(1).cast("long"))]),
    )
    partition_stats = (
        aggregated_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.col("result") == 3601))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 150_000
    assert (
        sum(full_window_count for _, _, full_window_count in partition_stats)
        == 600_000 - 3600
    )


def test_row_numbering_deduplicates_heavily_repeated_row(skewed):
    duplicated_df = skewed.selectExpr("key", "if(key = -1, -1, id) AS id")
    numbered_df = with_row_number(
        duplicated_df, ["key"], ["id"], "result", once_per="id"
    )
    assert to_sorted_rows(numbered_df.where("key = -1")) == [(-1, -1, 1)]
    assert numbered_df.count() == ROWS * 2 / 3 + 1


def test_lookup_join_distributes_hot_key_across_tasks(skewed):
    lookup_df = skewed.groupBy(F.col("key").cast("int")).agg(
        F.min("key").alias("result")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], "id")
    assert get_max_partition_rows(joined_df) < ROWS / 4
    assert tuple(
        joined_df.agg(F.count("*"), F.count_if(F.col("result") == F.col("key"))).first()
    ) == (ROWS, ROWS)


def test_late_events_with_same_arrival_time_are_distributed_across_tasks(skewed):
    events = skewed.selectExpr(
        "0L AS msg_partition",
        "id AS msg_offset",
        "string(key) AS card_id",
        "timestamp_seconds(if(key = -1, -7200, 0)) AS event_time",
        "timestamp_micros(if(key = -1, 1000, id)) AS broker_ts",
    )
    late_events = find_late_events(events).withColumnRenamed("watermark_ts", "result")
    assert get_max_partition_rows(late_events) < ROWS / 4
    assert to_sorted_rows(late_events.groupBy("card_id").count()) == [("-1", ROWS // 3)]


def test_lookup_join_preserves_null_and_unmatched_keys(spark, either_plan):
    keys = [None] * 100 + ["busy"] * 100 + ["unknown"] * 100 + ["quiet"]
    df = spark.createDataFrame(enumerate(keys), "id long, key string")
    lookup_df = spark.createDataFrame(
        [("busy", 1), ("quiet", 2), (None, 3)], "key string, value int"
    )
    expected = [
        (row_id, key, {"busy": 1, "quiet": 2}.get(key))
        for row_id, key in enumerate(keys)
    ]
    assert_rows_equal(
        to_sorted_rows(lookup_join(df, lookup_df, ["key"], "id")), expected
    )


def test_running_aggregates_match_brute_force_for_every_frame(spark, either_plan):
    frame_predicates = {
        ScanFrame.THROUGH: operator.le,
        ScanFrame.EARLIER: operator.lt,
        ScanFrame.ONWARD: operator.ge,
        ScanFrame.ALL: lambda other, current: True,
    }
    rng = random.Random(3)
    data = [
        (
            row_id,
            rng.choices(["busy", "quiet", None], [9, 1, 5])[0],
            rng.choice([1, 2, None]),
            rng.randint(1, 60),
        )
        for row_id in range(250)
    ]
    df = spark.createDataFrame(data, "id long, key string, kind int, at long")
    scans = [
        Scan([SumSummary(frame.name, F.col("id"))], frame, within=["kind"])
        for frame in frame_predicates
    ]
    aggregated_df = with_running_aggregates(
        df.withColumns({frame.name: F.col("id") for frame in frame_predicates}),
        ["key"],
        ["at"],
        slice_hot_keys(df, ["key"], "at"),
        *scans,
    )

    def sum_over_frame(current, in_frame):
        ids_in_frame = [
            row[0]
            for row in data
            if row[1:3] == current[1:3] and in_frame(row[3], current[3])
        ]
        return sum(ids_in_frame) if ids_in_frame else None

    assert_rows_equal(
        to_sorted_rows(aggregated_df),
        [
            (
                *current,
                *[
                    sum_over_frame(current, in_frame)
                    for in_frame in frame_predicates.values()
                ],
            )
            for current in data
        ],
    )
