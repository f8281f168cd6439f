"""Tests for micro-batch overhead: state scans, task counts and data sent through the driver."""

from __future__ import annotations

import pytest

from cardpulse.functions.time import DAY, HOUR
from cardpulse.jobs.dual_write import DualWrite
from cardpulse.plans import streams, streams_sql
from cardpulse.session import session_settings
from cardpulse.sources.offline import OfflineStore
from cardpulse.sources.online import OnlineStore
from cardpulse.sources.schemas import FRAUD_LABEL, MESSAGE, MODEL_ARTIFACT, TRANSACTION
from cardpulse.sources.topic import read_folder_stream
from cardpulse.sources.versioned import VersionedTable
from cardpulse.streaming import aggregates, replay
from cardpulse.streaming.feature_job import FeatureJob
from cardpulse.streaming.runner import StreamSettings, finish
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.load import load_of
from tests.samples import (
    at,
    make_event,
    frame,
    message,
    make_stump_model,
    make_transaction,
)


@pytest.fixture
def messages(spark, tmp_path):
    """Return a stream with three small synthetic charges for each of four cards."""
    events = [
        make_event(at(f"10:0{minute}"), 2, card_id=card_id)
        for card_id in "abcd"
        for minute in range(3)
    ]
    frame(spark, MESSAGE, events).write.parquet(f"{tmp_path}/txn_messages.parquet")
    return read_folder_stream(spark, f"{tmp_path}/txn_messages.parquet", MESSAGE)


@pytest.fixture
def data_dir(spark, messages, tmp_path):
    frame(spark, MODEL_ARTIFACT, [make_stump_model()]).write.parquet(
        f"{tmp_path}/model_artifacts.parquet"
    )
    return str(tmp_path)


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(f"{tmp_path}/checkpoint", drain=True, state_partitions=2)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame committed to a table or checked with `isEmpty`."""
    captured_plans = []
    df_class = type(spark.range(0))
    commit = VersionedTable._commit
    is_empty = df_class.isEmpty

    def capture_plan(df):
        captured_plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        VersionedTable,
        "_commit",
        lambda table, df, *args: commit(table, capture_plan(df), *args),
    )
    monkeypatch.setattr(df_class, "isEmpty", lambda df: is_empty(capture_plan(df)))
    return captured_plans


def assert_no_state_or_broadcast(plans):
    """Assert that no plan broadcasts data or depends on streaming state.

    A batch whose lineage still includes the state appears as an `ExistingRDD` scan of updates.
    """
    assert plans
    assert [
        node
        for node in ("ExistingRDD[update", "BroadcastExchange")
        if node in "".join(plans)
    ] == []


def test_daily_features_update_state_once_without_broadcasting_keys(
    messages, settings, plans, tmp_path
):
    query = aggregates.start_deduplicated_days(messages, f"{tmp_path}/output", settings)
    finish(query)
    assert_no_state_or_broadcast(plans)
    assert [state.numRowsUpdated for state in query.lastProgress.stateOperators] == [
        4,
        12,
        12,
    ]
    assert not list(tmp_path.glob("checkpoint/batch-*"))


def test_decisions_do_not_rescan_state(spark, data_dir, plans):
    assert streams.event_decisions(spark, data_dir).count() == 12
    assert_no_state_or_broadcast(plans)


def test_outcomes_do_not_broadcast_labels(spark, data_dir, plans):
    frame(spark, FRAUD_LABEL, [make_transaction(at("09:00"))]).write.parquet(
        f"{data_dir}/fraud_labels.parquet"
    )
    assert to_sorted_rows(
        streams.decision_outcomes(spark, data_dir), "n_responses", "tn"
    ) == [(12, 12)]
    assert_no_state_or_broadcast(plans)


def test_feature_job_metrics_do_not_rescan_state(spark, data_dir, plans):
    assert to_sorted_rows(
        streams.feature_job_metrics(spark, data_dir), "input_rows", "keys_written"
    ) == [(12, 4)]
    assert_no_state_or_broadcast(plans)


def test_is_online_flag_does_not_broadcast_online_store(spark, data_dir, plans):
    versions_df = streams.dual_written_features(spark, data_dir)
    assert to_sorted_rows(versions_df, "txn_count_1h", "is_online") == [(3, True)] * 4
    assert_no_state_or_broadcast([*plans, get_executed_plan(versions_df)])


def test_anomaly_alerts_do_not_broadcast_baselines(spark, data_dir, plans):
    assert streams.amount_anomaly_alerts(spark, data_dir).count() == 0
    assert_no_state_or_broadcast(plans)


def test_replay_state_metrics_grow_at_most_linearly_with_row_count(spark, monkeypatch):
    source = replay.Replay(
        frame(spark, MESSAGE, [make_event(at("10:00"))]), "broker_ts", DAY
    )
    partition_counts = []
    monkeypatch.setattr(replay, "finish", partition_counts.append)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        for row_count in (1_000_000, 16_000_000):
            source.count = row_count
            replay.replay(lambda settings: settings.state_partitions, source)
            monkeypatch.setattr(source, "deliver", lambda start: None)
    small_input_partitions, large_input_partitions = partition_counts
    assert (
        small_input_partitions**2
        < large_input_partitions**2
        <= 16 * small_input_partitions**2
    )


def test_restarted_changelog_scans_state_once(
    spark, messages, settings, plans, tmp_path
):
    finish(
        aggregates.start_changelog(
            messages, f"{tmp_path}/output", settings, strict=True
        )
    )
    frame(spark, MESSAGE, [make_event(at("10:30"))]).write.parquet(
        f"{tmp_path}/txn_messages.parquet", "append"
    )
    finish(
        aggregates.start_changelog(
            messages, f"{tmp_path}/output", settings, strict=True
        )
    )
    assert ["ExistingRDD" in plan for plan in plans] == [True, False]


def test_burst_counts_do_not_rescan_state(spark, data_dir, plans):
    assert (
        to_sorted_rows(streams.card_testing_alerts(spark, data_dir), "burst_count")
        == [(3,)] * 4
    )
    assert_no_state_or_broadcast(plans)


def replay_transactions(spark, folder, transactions):
    frame(spark, TRANSACTION, transactions).write.parquet(f"{folder}/card_txns.parquet")
    return streams.replayed_archive(spark, str(folder))


def test_archive_replay_reads_each_staged_row_once(spark, tmp_path):
    hourly_txns = [make_transaction(at("00:00") + i * HOUR) for i in range(240)]
    with load_of(spark) as metrics:
        assert len(
            to_sorted_rows(
                replay_transactions(
                    spark, tmp_path, [*hourly_txns, make_transaction(at("10:00"), -1)]
                )
            )
        ) == len(hourly_txns)
    # Expected scans: the archive twice, the topic three times, and the receipts, updates and history once each.
    assert metrics.rows_read < 8.5 * len(hourly_txns)
    # Expected shuffles: two to publish, two to aggregate, one to write and one to select the final versions.
    assert metrics.rows_shuffled < 6 * len(hourly_txns)


def test_archive_replay_handles_edge_case_rows(spark, tmp_path):
    # Synthetic transactions that deliberately cover edge cases.
    duplicate_txn = make_transaction(at("10:00"), txn_id="x")
    invalid_txns = [
        make_transaction(None),
        make_transaction(at("10:00"), None),
        make_transaction(at("10:00"), card_id=None),
    ]
    valid_txns = [
        make_transaction(at("10:30"), txn_id="x", merchant_category=None),
        make_transaction(at("11:00")),
        make_transaction(at("10:00"), card_id="features:a"),
    ]
    versions_df = replay_transactions(
        spark, tmp_path, [duplicate_txn, duplicate_txn, *invalid_txns, *valid_txns]
    )
    assert_rows_equal(
        to_sorted_rows(
            versions_df, "card_id", "window_start", "txn_count_1h", "is_online"
        ),
        [
            ("a", at("10:00"), 2, False),
            ("a", at("11:00"), 1, True),
            ("features:a", at("10:00"), 1, True),
        ],
    )


def test_empty_archive_replay_produces_no_versions(spark, tmp_path):
    assert to_sorted_rows(replay_transactions(spark, tmp_path, [])) == []


def test_fully_rejected_batch_does_not_advance_watermark(spark, settings, tmp_path):
    (tmp_path / "topic").mkdir()
    stores = DualWrite(
        OfflineStore(spark, f"{tmp_path}/offline"),
        OnlineStore(spark, f"{tmp_path}/online"),
    )
    topic = read_folder_stream(spark, f"{tmp_path}/topic", MESSAGE)
    job = FeatureJob(
        topic,
        stores,
        f"{tmp_path}/quarantine",
        f"{tmp_path}/metrics",
        by_event_time=True,
    )
    # The first two messages are synthetic and deliberately invalid.
    for batch in (
        [message(None), make_event(at("12:00"), -1)],
        [make_event(at("10:00"))],
    ):
        frame(spark, MESSAGE, batch).write.parquet(f"{tmp_path}/topic", "append")
        finish(job.start(settings))
    metrics = to_sorted_rows(
        job.metrics.read(),
        "input_rows",
        "rejected_rows",
        "late_rows",
        "versions_written",
    )
    assert metrics == [(1, 0, 0, 1), (2, 2, 0, 0)]
    assert to_sorted_rows(job.quarantine.read(), "reasons") == [
        ("amount_not_positive",),
        ("unreadable",),
    ]


def write_outcome_tables(spark, folder, messages, labels):
    frame(spark, MESSAGE, messages).write.parquet(f"{folder}/txn_messages.parquet")
    frame(spark, FRAUD_LABEL, labels).write.parquet(f"{folder}/fraud_labels.parquet")
    frame(spark, MODEL_ARTIFACT, [make_stump_model(slot=4)]).write.parquet(
        f"{folder}/model_artifacts.parquet"
    )
    return str(folder)


def test_outcomes_avoid_redundant_scans_and_shuffles(spark, tmp_path):
    events = [make_event(at("10:00"), card_id=f"card{i}") for i in range(200)]
    data_dir = write_outcome_tables(spark, tmp_path, events, [])
    with load_of(spark) as metrics:
        assert to_sorted_rows(
            streams.decision_outcomes(spark, data_dir), "n_responses", "tn"
        ) == [(200, 200)]
    # Expected scans: messages five times, staged events three times, state and log twice, decisions and labels once.
    assert metrics.rows_read < 14.5 * len(events)
    # Expected shuffles: one each for the replay, state update, decisions and label merge, plus two for the final join.
    assert metrics.rows_shuffled < 6.5 * len(events)


def test_edge_case_outcomes_carry_state_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "BATCH_SPAN", 12 * HOUR)
    # Synthetic messages and labels that deliberately cover edge cases.
    first_batch = [
        *[
            make_event(at("00:10"), 5, merchant_category=category)
            for category in ("food", "fuel")
        ],
        *[
            make_event(at("11:10"), 20, merchant_category=category)
            for category in ("food", "fuel", None)
        ],
        make_event(at("11:10"), card_id="uncategorised", merchant_category=None),
        make_event(at("03:00"), card_id="late", arrived=at("09:00")),
        make_event(at("11:10"), card_id=None),
        message(None, at("11:00")),
    ]
    second_batch = [
        make_event(
            at("11:59"),
            30,
            arrived=at("12:01"),
            card_id=card_id,
            txn_id="resent",
            is_fraud_label=None,
        )
        for card_id in ("a", "a", "uncategorised", "late")
    ]
    label = make_transaction(at("11:59"), txn_id="resent", is_fraud_label=1)
    labels = [
        label,
        label,
        make_transaction(None),
        make_transaction(at("11:59"), txn_id=None),
    ]
    data_dir = write_outcome_tables(
        spark, tmp_path, [*first_batch, *second_batch], labels
    )
    assert_matches_sql(
        streams.event_decisions(spark, data_dir), streams_sql.EVENT_DECISIONS, data_dir
    )
    assert_matches_sql(
        streams.decision_outcomes(spark, data_dir),
        streams_sql.DECISION_OUTCOMES,
        data_dir,
    )


def test_empty_topic_produces_no_outcomes(spark, tmp_path):
    assert (
        to_sorted_rows(
            streams.decision_outcomes(
                spark, write_outcome_tables(spark, tmp_path, [], [])
            )
        )
        == []
    )
