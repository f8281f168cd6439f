"""Queries that replay stored tables through the streaming jobs and return their output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardpulse.features import STORED_FEATURES
from cardpulse.functions.time import DAY, HOUR
from cardpulse.jobs.dual_write import DualWrite
from cardpulse.jobs.ingest import merge_topic_labels, publish_archive
from cardpulse.operators.documents import card_id_from_key
from cardpulse.operators.events import POSITION_COLUMNS
from cardpulse.operators.outcomes import daily_outcomes
from cardpulse.operators.versions import HOUR_KEY, latest_per_hour
from cardpulse.plans.serving import saved_model
from cardpulse.session import create_scratch_folder, run_concurrently
from cardpulse.sources.offline import PARTITION, STORED_VERSION, OfflineStore
from cardpulse.sources.online import OnlineStore
from cardpulse.sources.tables import (
    input_location,
    read_input_table,
    read_table,
    write_table,
)
from cardpulse.sources.topic import FolderTopic
from cardpulse.streaming import aggregates, alerts, decisions
from cardpulse.streaming.feature_job import FeatureJob
from cardpulse.streaming.replay import Replay, replay
from cardpulse.streaming.runner import StreamSettings, finish

TopicJob = Callable[[DataFrame, str, StreamSettings], StreamingQuery]

# Arrival-time span of each replayed micro-batch. Every batch adds seconds of fixed overhead.
BATCH_SPAN = 7 * DAY
REQUEST_SPAN = 6 * HOUR

_HOUR_COLUMNS = (*HOUR_KEY, "window_end", *STORED_FEATURES)


def _create_topic_replay(
    spark: SparkSession, data_dir: str, span: timedelta | None = None
) -> Replay:
    return Replay(
        read_input_table(spark, data_dir, "txn_messages"),
        "broker_ts",
        span or BATCH_SPAN,
    )


def _run_topic_job(start_job: TopicJob, topic: Replay) -> str:
    """Replay the topic through a job and return its output path."""
    output_path = create_scratch_folder(topic.stream.sparkSession, "result")
    replay(partial(start_job, topic.stream, output_path), topic)
    return output_path


def _run_and_read_output(start_job: TopicJob, topic: Replay) -> DataFrame:
    return read_table(topic.stream.sparkSession, _run_topic_job(start_job, topic))


def _build_feature_job(messages: DataFrame, **options: bool) -> FeatureJob:
    spark = messages.sparkSession
    work_dir = create_scratch_folder(spark, "features")
    stores = DualWrite(
        OfflineStore(spark, f"{work_dir}/offline"),
        OnlineStore(spark, f"{work_dir}/online"),
    )
    return FeatureJob(
        messages, stores, f"{work_dir}/quarantine", f"{work_dir}/metrics", **options
    )


def _run_feature_job(topic: Replay) -> FeatureJob:
    job = _build_feature_job(topic.stream, topic_clock=True)
    replay(job.start, topic)
    return job


def _read_final_versions(stores: DualWrite) -> DataFrame:
    latest_df = latest_per_hour(
        stores.offline.read().select(*_HOUR_COLUMNS, PARTITION, "batch_id")
    )
    # The join keys match the preceding grouping keys, which avoids a second shuffle of the versions.
    online_df = stores.online.table.read().select(
        card_id_from_key().alias("card_id"), "window_start", F.lit(True).alias("served")
    )
    joined_df = latest_df.join(online_df.hint("merge"), list(HOUR_KEY), "left")
    return joined_df.select(
        *_HOUR_COLUMNS, PARTITION, F.isnotnull("served").alias("is_online")
    )


def dual_written_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the latest offline version per card and hour, flagging those also online."""
    return _read_final_versions(
        _run_feature_job(_create_topic_replay(spark, data_dir)).stores
    )


def replayed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive with the current arrival time and stream it into empty stores by event time.

    Return the latest version per card and hour.
    """
    work_dir = create_scratch_folder(spark, "archive")
    topic = FolderTopic(f"{work_dir}/topic")
    publish_archive(
        read_input_table(spark, data_dir, "card_txns"),
        topic,
        f"{work_dir}/aside",
        arrived=datetime.now(UTC),
    )
    job = _build_feature_job(topic.stream(spark), by_event_time=True)
    finish(job.start(StreamSettings(f"{work_dir}/checkpoint", drain=True)))
    return _read_final_versions(job.stores)


def feature_job_metrics(
    spark: SparkSession, data_dir: str, span: timedelta = 3 * DAY
) -> DataFrame:
    """Run the feature job and return per-batch input rows, late rows, keys written and online store latency."""
    return _run_feature_job(_create_topic_replay(spark, data_dir, span)).metrics.read()


def feature_changelog(
    spark: SparkSession, data_dir: str, span: timedelta = 60 * HOUR
) -> DataFrame:
    """Return every intermediate version of each card's features, using one batch per ``span`` of arrival time."""
    return _run_and_read_output(
        partial(aggregates.start_changelog, strict=True),
        _create_topic_replay(spark, data_dir, span),
    )


def live_hourly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly features incrementally from the topic, with their declared two-minute allowed lateness."""
    return _run_and_read_output(
        aggregates.start_window_features, _create_topic_replay(spark, data_dir)
    )


def closed_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features per card and hour, each appended once when its daily window closes."""
    output_path = _run_topic_job(
        aggregates.start_closed_days, _create_topic_replay(spark, data_dir)
    )
    return spark.read.schema(STORED_VERSION).parquet(output_path).select(*_HOUR_COLUMNS)


def deduplicated_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily features incrementally from the topic, deduplicating producer retries."""
    return _run_and_read_output(
        aggregates.start_deduplicated_days, _create_topic_replay(spark, data_dir)
    )


def live_category_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume and fraud rate per merchant category incrementally from the topic."""
    return _run_and_read_output(
        aggregates.start_category_risk, _create_topic_replay(spark, data_dir)
    )


def card_testing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of small charges on the topic, including those that span batches or arrive out of order."""
    return _run_and_read_output(
        alerts.start_card_testing, _create_topic_replay(spark, data_dir)
    )


def amount_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect events whose amount is at least eight times the card's prior mean, in arrival order."""
    return _run_and_read_output(
        alerts.start_amount_anomalies, _create_topic_replay(spark, data_dir)
    )


def _run_decision_job(
    spark: SparkSession, data_dir: str, score_log: str | None = None
) -> DataFrame:
    model = saved_model(spark, data_dir)
    topic = _create_topic_replay(spark, data_dir)
    output_paths = create_scratch_folder(spark, "decisions"), create_scratch_folder(
        spark, "quarantine"
    )
    replay(
        partial(
            decisions.start_event_decisions,
            topic.stream,
            model,
            *output_paths,
            score_log=score_log,
        ),
        topic,
    )
    return read_table(spark, output_paths[0])


def event_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and return updated card features and a fraud decision per message."""
    feature_columns = ["txn_count_1h", "txn_count_24h", "amount_zscore_vs_24h"]
    return _run_decision_job(spark, data_dir).select(
        *POSITION_COLUMNS,
        "txn_id",
        "card_id",
        *feature_columns,
        "fraud_score",
        "decision",
    )


def decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic, log every response and evaluate each day's responses against the merged labels."""
    work_dir = create_scratch_folder(spark, "outcomes")
    _run_decision_job(spark, data_dir, f"{work_dir}/log")
    messages, existing_labels = (
        read_input_table(spark, data_dir, name)
        for name in ("txn_messages", "fraud_labels")
    )
    labels = merge_topic_labels(messages, existing_labels, f"{work_dir}/labels")
    return write_table(
        daily_outcomes(read_table(spark, f"{work_dir}/log"), labels, has_copies=False),
        f"{work_dir}/days",
    )


def streamed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests as a stream and return one response per valid request."""
    model = saved_model(spark, data_dir)
    online_path = input_location(data_dir, "online_vectors")
    requests = Replay(
        read_input_table(spark, data_dir, "score_requests"), "received_at", REQUEST_SPAN
    )
    output_path = create_scratch_folder(spark, "responses")
    quarantine_path = create_scratch_folder(spark, "quarantine")
    replay(
        partial(
            decisions.start_request_scoring,
            requests.stream,
            online_path,
            model,
            output_path,
            quarantine_path,
        ),
        requests,
    )
    return read_table(spark, output_path).drop("raw_score")


def score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily confusion counts at the production threshold from the response and label streams."""
    output_path = create_scratch_folder(spark, "outcomes")
    responses, labels = run_concurrently(
        spark,
        lambda: Replay(
            read_input_table(spark, data_dir, "score_log"), "scored_at", BATCH_SPAN
        ),
        lambda: Replay(
            read_input_table(spark, data_dir, "fraud_labels"), "event_time", BATCH_SPAN
        ),
    )
    replay(
        partial(
            decisions.start_score_outcomes, responses.stream, labels.stream, output_path
        ),
        responses,
        labels,
    )
    return read_table(spark, output_path)
