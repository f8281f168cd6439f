"""Tests for streaming jobs with late and duplicate messages, restarts and mid-batch failures."""

from __future__ import annotations

import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardpulse.features import FEATURES
from cardpulse.functions.time import DAY, HOUR, MICROSECOND, MINUTE, ZERO_DURATION
from cardpulse.jobs.dual_write import DualWrite
from cardpulse.operators.versions import latest_per_hour
from cardpulse.plans.streams import feature_changelog
from cardpulse.session import session_settings
from cardpulse.sources.offline import STORED_VERSION, OfflineStore
from cardpulse.sources.online import OnlineStore
from cardpulse.sources.schemas import FRAUD_LABEL, LOGGED_SCORE, MESSAGE, SCORE_REQUEST
from cardpulse.sources.tables import read_table
from cardpulse.sources.topic import read_folder_stream
from cardpulse.sources.versioned import VersionedTable
from cardpulse.streaming import aggregates, alerts, decisions
from cardpulse.streaming.feature_job import FeatureJob
from cardpulse.streaming.replay import Replay, replay
from cardpulse.streaming.runner import (
    StreamSettings,
    finish,
    start,
    start_foreach_batch,
)
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.samples import (
    make_arrow_table,
    at,
    make_event,
    message,
    make_transaction,
    version,
)


class FileStreamSource:
    """A file-based streaming source that tests feed by writing Parquet files."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.layout = folder, schema
        self.stream = read_folder_stream(spark, str(folder), schema)

    def send(self, *rows):
        staging_path = self.folder / "_writing"
        pq.write_table(make_arrow_table(self.layout, rows), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "topic", MESSAGE)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(
        f"{tmp_path}/checkpoint",
        drain=True,
        arrival_skew=ZERO_DURATION,
        state_partitions=1,
    )


def drain_query(query):
    finish(query)
    return query


def get_state_row_count(query):
    return query.lastProgress.stateOperators[0].numRowsTotal


@contextmanager
def crashing_at(table_name, once_written=False):
    """Inject a crash before the table's commit (after it if `once_written`) and assert that the job fails."""
    original_commit = VersionedTable._commit

    def failing_commit(table, *args):
        is_target = table.folder.path.endswith(table_name)
        if once_written or not is_target:
            original_commit(table, *args)
        if is_target:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(VersionedTable, "_commit", failing_commit)
        yield


@pytest.fixture
def feature_job(spark, topic, tmp_path):
    stores = DualWrite(
        OfflineStore(spark, f"{tmp_path}/offline"),
        OnlineStore(spark, f"{tmp_path}/online"),
    )
    return FeatureJob(
        topic.stream, stores, f"{tmp_path}/quarantine", f"{tmp_path}/metrics"
    )


def test_feature_job_recovers_from_crash_between_offline_and_online_writes(
    topic, feature_job, settings
):
    started_at = datetime.now(UTC)
    stores = feature_job.stores
    topic.send(make_event(at("10:00"), 10))
    drain_query(feature_job.start(settings))
    topic.send(
        make_event(at("10:30"), 20, arrived=at("11:05")),
        make_event(at("10:40"), 30, arrived=at("11:05") + MICROSECOND),
        make_event(at("12:00"), 60),
        make_event(at("13:00"), 999, arrived=at("00:06", day=2)),
        message("not JSON"),
    )
    with crashing_at("online"):
        drain_query(feature_job.start(settings))
    drain_query(feature_job.start(settings))

    history_df = stores.offline.read()
    assert_rows_equal(
        to_sorted_rows(
            history_df,
            "window_start",
            "txn_amount_sum_1h",
            "txn_count_24h",
            "txn_amount_avg_24h",
        ),
        [
            (at("10:00"), 10.0, 1, 10.0),
            (at("10:00"), 30.0, 4, 30.0),
            (at("12:00"), 60.0, 4, 30.0),
        ],
    )
    ((key, payload, expires_at),) = to_sorted_rows(stores.online.read())
    document = json.loads(payload)
    assert (key, list(document)) == ("features:a", [*FEATURES, "_updated_at"])
    assert [document[name] for name in FEATURES] == list(
        history_df.orderBy("window_start").select(*FEATURES).tail(1)[0]
    )
    assert (
        started_at < datetime.fromisoformat(document["_updated_at"]) == expires_at - DAY
    )
    assert to_sorted_rows(feature_job.quarantine.read(), "msg_value", "reasons") == [
        (b"not JSON", "unreadable")
    ]
    metric_cols = [
        "input_rows",
        "rejected_rows",
        "late_rows",
        "dropped_rows",
        "versions_written",
        "keys_written",
    ]
    assert to_sorted_rows(feature_job.metrics.read(), *metric_cols) == [
        (1, 0, 0, 0, 1, 1),
        (5, 1, 2, 1, 2, 1),
    ]


def test_feature_job_handles_max_event_timestamp(topic, feature_job, settings):
    topic.send(
        make_event(datetime.max.replace(tzinfo=UTC), arrived=at("10:00")),
        make_event(at("10:00"), card_id="b"),
    )
    with crashing_at("online"):
        drain_query(feature_job.start(settings))
    drain_query(feature_job.start(settings))
    assert to_sorted_rows(feature_job.stores.offline.read(), "card_id") == [
        ("a",),
        ("b",),
    ]


def test_query_runs_until_stopped_and_evicts_closed_windows(
    spark, topic, output, settings
):
    assert StreamSettings("anywhere").trigger == timedelta(seconds=5)
    query = aggregates.start_window_features(
        topic.stream, output, replace(settings, drain=False, trigger=ZERO_DURATION)
    )
    try:
        for events in (
            [
                make_event(at("10:00")),
                make_event(at("10:00", day=20), arrived=at("10:01")),
            ],
            [
                make_event(at("10:59"), arrived=at("11:02")),
                make_event(at("10:59"), arrived=at("11:02") + MICROSECOND),
            ],
            [make_event(at("12:00"))],
        ):
            topic.send(*events)
            query.processAllAvailable()
        assert query.isActive and get_state_row_count(query) == 2
    finally:
        query.stop()
    assert_rows_equal(
        to_sorted_rows(read_table(spark, output), "window_start", "txn_count_1h"),
        [(at("10:00"), 2), (at("12:00"), 1), (at("10:00", day=20), 1)],
    )


def test_batch_written_but_not_checkpointed_still_updates_state(
    spark, topic, output, settings
):
    start_job = partial(aggregates.start_category_risk, topic.stream, output, settings)
    topic.send(make_event(at("10:00")))
    with crashing_at("output", once_written=True):
        drain_query(start_job())
    topic.send(make_event(at("10:30")))
    drain_query(start_job())
    assert to_sorted_rows(read_table(spark, output), "n_txns") == [(2,)]


def test_lagging_partition_causes_no_data_loss(spark, topic, output, settings):
    skew_settings = replace(settings, arrival_skew=30 * MINUTE)
    for arrival_time in ("11:20", "11:21", "10:59", "09:59"):
        topic.send(make_event(at(arrival_time)))
        query = drain_query(
            aggregates.start_category_risk(topic.stream, output, skew_settings)
        )
    expected_counts = [(at("09:00"), 1), (at("10:00"), 1), (at("11:00"), 2)]
    assert_rows_equal(
        to_sorted_rows(read_table(spark, output), "window_start", "n_txns"),
        expected_counts,
    )
    assert get_state_row_count(query) == 2


@pytest.mark.parametrize(
    "start_job",
    [
        aggregates.start_window_features,
        aggregates.start_deduplicated_days,
        alerts.start_card_testing,
        None,
    ],
)
def test_events_delayed_by_an_hour_match_single_batch_output(
    spark, topic, settings, tmp_path, start_job
):
    def run_job(name):
        run_settings = replace(settings, checkpoint=f"{tmp_path}/{name}/checkpoint")
        if start_job:
            drain_query(
                start_job(topic.stream, f"{tmp_path}/{name}/output", run_settings)
            )
            return read_table(spark, f"{tmp_path}/{name}/output")
        offline, online, *others = (
            f"{tmp_path}/{name}/{part}"
            for part in ("offline", "online", "rejects", "metrics")
        )
        stores = DualWrite(OfflineStore(spark, offline), OnlineStore(spark, online))
        drain_query(FeatureJob(topic.stream, stores, *others).start(run_settings))
        return latest_per_hour(stores.offline.read()).drop("batch_id", "emitted_at")

    for events in (
        [
            make_event(at("23:55"), 1),
            make_event(at("23:56"), 2, arrived=at("23:58"), txn_id="resent"),
        ],
        [make_event(at("01:00", day=2), 3, txn_id="again")],
        [
            make_event(at("01:01", day=2), 3),
            make_event(at("00:59", day=2), 2, txn_id="again"),
        ],
        [make_event(at("23:57"), 4), make_event(at("23:56"), 5, txn_id="resent")],
    ):
        topic.send(*events)
        incremental_df = run_job("batches")
    expected = to_sorted_rows(run_job("once"))
    assert expected
    assert_rows_equal(to_sorted_rows(incremental_df), expected)


def test_event_time_mode_counts_old_events_and_closes_windows_independently(
    topic, feature_job, settings
):
    feature_job.by_event_time, feature_job.max_lead, arrival_time = (
        True,
        HOUR,
        at("00:00", day=20),
    )
    for event_times in (
        [at("10:00"), at("11:05")],
        [at("10:30"), at("11:30"), at("00:05", day=2), at("02:00", day=20)],
        [at("23:00")],
    ):
        topic.send(
            *[
                make_event(event_time, arrived=arrival_time)
                for event_time in event_times
            ]
        )
        drain_query(feature_job.start(settings))
    assert_rows_equal(
        to_sorted_rows(
            latest_per_hour(feature_job.stores.offline.read()),
            "window_start",
            "txn_count_1h",
            "txn_count_24h",
        ),
        [(at("10:00"), 1, 4), (at("11:00"), 2, 4), (at("00:00", day=2), 1, 1)],
    )
    metrics = to_sorted_rows(
        feature_job.metrics.read(),
        "input_rows",
        "rejected_rows",
        "late_rows",
        "dropped_rows",
    )
    assert metrics == [(1, 0, 1, 1), (2, 0, 0, 0), (4, 1, 1, 0)]
    assert to_sorted_rows(feature_job.quarantine.read(), "reasons") == [
        ("time_in_future",)
    ]


def test_changelog_records_every_version_until_watermark_passes(
    spark, topic, output, settings
):
    next_day = at("00:06", day=2)
    for event in (
        make_event(at("10:00")),
        make_event(at("11:30"), arrived=next_day),
        make_event(next_day),
        make_event(next_day),
        make_event(at("12:00"), arrived=next_day),
    ):
        topic.send(event)
        drain_query(aggregates.start_changelog(topic.stream, output, settings))
    versions = to_sorted_rows(
        read_table(spark, output), "batch_id", "window_start", "txn_count_24h"
    )
    first_day = [(at("10:00"), 1), (at("10:00"), 2), (at("11:00"), 2)]
    assert [row[1:] for row in versions] == [
        *first_day,
        (at("00:00", day=2), 1),
        (at("00:00", day=2), 2),
    ]
    assert versions[0][0] < versions[1][0] == versions[2][0]


def test_late_event_does_not_add_category_to_closed_window(
    spark, topic, output, settings
):
    for events in (
        [make_event(at("10:00")), make_event(at("12:00"), card_id="b")],
        [make_event(at("10:30"), arrived=at("12:01"), merchant_category="fuel")],
    ):
        topic.send(*events)
        drain_query(
            aggregates.start_changelog(topic.stream, output, settings, strict=True)
        )
    feature_cols = ["txn_count_1h", "distinct_merchant_categories_1h", "txn_count_24h"]
    assert to_sorted_rows(
        read_table(spark, output).where("card_id = 'a'"), *feature_cols
    ) == [(1, 1, 1), (1, 1, 2)]


def test_stateful_stream_writes_skewed_partition_with_multiple_tasks(
    spark, topic, output, settings
):
    def write_batch(batch_df, _):
        batch_df.selectExpr("*", "sign(count) AS day").hint(
            "rebalance", "day"
        ).write.parquet(output)

    topic.send(*[make_event(at("10:00")) for _ in range(50)])
    stream = topic.stream.groupBy("msg_offset").count()
    settings = replace(settings, state_partitions=3)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10"}
    ):
        drain_query(
            start_foreach_batch(
                stream, write_batch, [VersionedTable(spark, output)], settings
            )
        )
    assert (
        len(
            read_table(spark, output).select("_metadata.file_name").distinct().collect()
        )
        == 3
    )


def test_daily_window_closes_just_after_deadline(spark, topic, output, settings):
    def run_job():
        query = drain_query(
            aggregates.start_closed_days(topic.stream, output, settings)
        )
        return (
            to_sorted_rows(
                spark.read.schema(STORED_VERSION).parquet(output),
                "txn_count_1h",
                "event_date",
            ),
            query,
        )

    deadline = at("00:05", day=2)
    topic.send(make_event(at("23:10")), make_event(deadline))
    assert run_job()[0] == []
    topic.send(
        make_event(at("23:20"), arrived=deadline),
        make_event(at("23:30"), arrived=deadline + MICROSECOND),
    )
    finalized_rows, query = run_job()
    assert (finalized_rows, get_state_row_count(query)) == ([(2, deadline.date())], 1)


def test_deduplicates_resent_events_across_crash(spark, topic, output, settings):
    start_job = partial(
        aggregates.start_deduplicated_days, topic.stream, output, settings
    )
    topic.send(
        make_event(at("10:00"), 99, arrived=at("10:01"), txn_id="x"),
        make_event(at("10:00"), 10, txn_id="x"),
    )
    drain_query(start_job())
    topic.send(
        make_event(at("10:00"), 77, arrived=at("15:00"), txn_id="x"),
        make_event(at("15:00"), 20),
    )
    with crashing_at("output"):
        drain_query(start_job())
    assert [
        state.numRowsTotal
        for state in drain_query(start_job()).lastProgress.stateOperators
    ] == [1, 2, 2]
    assert to_sorted_rows(
        read_table(spark, output), "txn_count_24h", "txn_amount_avg_24h"
    ) == [(2, 15.0)]


def test_earlier_duplicate_retracts_superseded_amount_from_daily_stats(
    spark, topic, output, settings
):
    def process_events(*events):
        topic.send(*events)
        drain_query(aggregates.start_deduplicated_days(topic.stream, output, settings))
        return to_sorted_rows(
            read_table(spark, output),
            "txn_count_24h",
            "txn_amount_avg_24h",
            "txn_amount_stddev_24h",
        )

    process_events(
        make_event(at("10:00"), 0.1),
        make_event(at("10:00"), 0.1),
        make_event(at("10:03"), 999_999.99, txn_id="x"),
    )
    assert_rows_equal(
        process_events(make_event(at("10:02"), 900_000.1, txn_id="x")),
        [(3, 300_000.1, 900_000 / 3**0.5)],
    )
    assert process_events(make_event(at("10:01"), 0.1, txn_id="x")) == [(3, 0.1, 0.0)]


def test_detects_out_of_order_burst_and_evicts_its_state(
    spark, topic, output, settings
):
    start_job = partial(alerts.start_card_testing, topic.stream, output, settings)
    topic.send(
        make_event(at("10:00"), 1),
        make_event(at("10:10"), 5, txn_id="last"),
        make_event(at("10:10"), 5, txn_id="last"),
    )
    drain_query(start_job())
    topic.send(
        make_event(at("10:06"), 2, arrived=at("10:11")),
        make_event(at("10:05"), 2, arrived=at("10:11")),
    )
    with crashing_at("output"):
        drain_query(start_job())
    for _ in range(2):
        topic.send(make_event(at("11:00"), 2, txn_id="recent"))
        query = drain_query(start_job())
    assert to_sorted_rows(read_table(spark, output), "txn_id", "burst_count") == [
        ("last", 3)
    ]
    assert (
        get_state_row_count(query) == 11
    ), "only the recent charge's slot and the five on either side are left"


@pytest.mark.parametrize("once_written", [False, True])
def test_baseline_counts_retried_batch_once(
    spark, topic, output, settings, once_written
):
    start_job = partial(alerts.start_amount_anomalies, topic.stream, output, settings)
    topic.send(
        make_event(at("10:00"), 10), make_event(at("09:00"), 80, arrived=at("10:01"))
    )
    with crashing_at("output", once_written):
        drain_query(start_job())
    topic.send(make_event(at("11:00"), 360))
    drain_query(start_job())
    assert to_sorted_rows(read_table(spark, output), "prior_count", "prior_mean") == [
        (1, 10.0),
        (2, 45.0),
    ]


@pytest.mark.parametrize(
    ("start_job", "rows_per_card"),
    [
        (alerts.start_amount_anomalies, 1),
        (alerts.start_card_testing, 11),
        (aggregates.start_deduplicated_days, 1),
        (partial(aggregates.start_changelog, strict=True), 1),
    ],
)
def test_updates_state_only_for_cards_in_batch(
    topic, output, settings, monkeypatch, start_job, rows_per_card
):
    monkeypatch.setattr(
        VersionedTable,
        "read",
        lambda table, *_, **__: pytest.fail(f"Read {table.folder.path}"),
    )
    topic.send(*[make_event(at("10:00"), 2, card_id=f"idle{i}") for i in range(100)])
    drain_query(start_job(topic.stream, output, settings))
    topic.send(make_event(at("10:01"), 2))
    states = drain_query(
        start_job(topic.stream, output, settings)
    ).lastProgress.stateOperators
    assert {(state.numRowsTotal, state.numRowsUpdated) for state in states} == {
        (101 * rows_per_card, rows_per_card)
    }


def test_outcomes_join_scores_and_labels_in_either_arrival_order(
    spark, output, settings, tmp_path, split_keys
):
    scores = FileStreamSource(spark, tmp_path / "log", LOGGED_SCORE)
    labels = FileStreamSource(spark, tmp_path / "labels", FRAUD_LABEL)
    start_job = partial(
        decisions.start_score_outcomes, scores.stream, labels.stream, output, settings
    )
    fraud_label = make_transaction(at("10:00"), txn_id="fraud", is_fraud_label=1)

    def make_response(response_id, txn_id, score, offset=ZERO_DURATION):
        return {
            "response_id": response_id,
            "txn_id": txn_id,
            "scored_at": at("10:00") + offset,
            "raw_score": score,
        }

    placeholders = [make_response(-n, "placeholder", 0.1) for n in range(100)]
    scores.send(make_response(1, "honest", 0.75), *placeholders)
    labels.send(fraud_label)
    drain_query(start_job())
    scores.send(
        *[
            make_response(n, "fraud", 0.1, offset)
            for n, offset in enumerate([-HOUR, HOUR, HOUR + MICROSECOND], 2)
        ]
    )
    labels.send(
        fraud_label,
        *[
            make_transaction(at("10:00"), txn_id=txn_id)
            for txn_id in ("honest", "placeholder")
        ],
    )
    drain_query(start_job())
    assert to_sorted_rows(read_table(spark, output)) == [
        (at("10:00").date(), 0, 1, 2, 100, 808)
    ]


def test_outcomes_include_label_arriving_forty_days_late(
    spark, output, settings, tmp_path
):
    scores = FileStreamSource(spark, tmp_path / "log", LOGGED_SCORE)
    labels = FileStreamSource(spark, tmp_path / "labels", FRAUD_LABEL)
    scores.send(
        {
            "response_id": 1,
            "txn_id": "disputed",
            "scored_at": at("23:50"),
            "raw_score": 0.1,
        }
    )
    newer_label = make_transaction(at("10:00") + 40 * DAY)
    for label in (
        newer_label,
        newer_label,
        make_transaction(at("00:10", day=2), txn_id="disputed", is_fraud_label=1),
    ):
        labels.send(label)
        drain_query(
            decisions.start_score_outcomes(
                scores.stream, labels.stream, output, settings
            )
        )
    assert to_sorted_rows(read_table(spark, output)) == [
        (at("23:50").date(), 0, 0, 1, 0, 400)
    ]


def test_replay_batches_all_rows_by_time_interval(spark):
    timestamps_df = spark.range(20_000).selectExpr(
        "timestamp_seconds(if(id = 5, NULL, id * 7919 % 1000)) AS time"
    )
    source = Replay(timestamps_df, "time", timedelta(seconds=400))
    batch_stats = []
    writer = source.stream.selectExpr(
        "ifnull(unix_seconds(time), -1) AS time"
    ).writeStream.foreachBatch(
        lambda batch_df, _: batch_stats.append(
            batch_df.selectExpr("count(*)", "min(time)", "max(time)").first()
        )
    )
    replay(partial(start, spark, writer), source)
    counts, min_times, max_times = zip(*batch_stats)
    assert (sum(counts), min_times, max_times) == (
        20_000,
        (-1, 400, 800),
        (399, 799, 999),
    )


def test_replayed_changelog_is_independent_of_shuffle_partitions(spark, odd_tables):
    versions = to_sorted_rows(feature_changelog(spark, odd_tables))
    assert len({row[:2] for row in versions}) < len(versions)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert_rows_equal(
            to_sorted_rows(feature_changelog(spark, odd_tables)), versions
        )
