"""Entry points for all jobs. Each command opens the given sources and sinks and runs its job.

A ``topic`` is ``kafka://host:port/name`` or a directory of messages. An ``offline`` store is a directory,
or the literal ``warehouse`` for the table configured by the ``spark.cardpulse.warehouse.*`` settings.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardpulse.functions.decisions import PRODUCTION_THRESHOLDS, Thresholds
from cardpulse.jobs import dual_write, ingest, reports, scoring, stores, training
from cardpulse.models.fitting import Boosting
from cardpulse.operators import consistency
from cardpulse.operators.documents import TIME_TO_LIVE
from cardpulse.operators.outcomes import daily_outcomes
from cardpulse.operators.patterns import (
    AMOUNT_ANOMALY,
    CARD_TESTING,
    AmountAnomaly,
    CardTesting,
)
from cardpulse.sources import schemas
from cardpulse.sources.offline import open_history, read_history
from cardpulse.sources.online import OnlineStore
from cardpulse.sources.tables import read_table, write_table
from cardpulse.sources.topic import FolderTopic, read_folder_stream, open_topic
from cardpulse.streaming import aggregates, alerts, decisions
from cardpulse.streaming.feature_job import FeatureJob
from cardpulse.streaming.runner import StreamSettings, finish

log = logging.getLogger(__name__)

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_message_stream(spark: SparkSession, topic: str) -> DataFrame:
    return open_topic(topic).stream(spark)


@command
def stream_features(
    spark: SparkSession,
    topic: str,
    offline: str,
    online: str,
    quarantine: str,
    metrics: str,
    settings: StreamSettings,
    time_to_live: timedelta = TIME_TO_LIVE,
    topic_clock: bool = False,
    by_event_time: bool = False,
    max_lead: timedelta | None = None,
    evict: bool = False,
) -> None:
    """Compute each card's features from the topic and write them to the offline and online stores.

    With --topic-clock, feature versions are timestamped with message arrival time, which is useful for replays. With
    --by-event-time, late events are detected with a five-minute event-time watermark. --max-lead limits how far
    event time may be ahead of arrival time, and --evict purges expired documents from the online store.
    """
    writer = dual_write.DualWrite(
        open_history(spark, offline), OnlineStore(spark, online, time_to_live, evict)
    )
    job = FeatureJob(
        _read_message_stream(spark, topic),
        writer,
        quarantine,
        metrics,
        topic_clock,
        by_event_time,
        max_lead,
    )
    finish(job.start(settings))


@command
def backfill(
    spark: SparkSession,
    archive: str,
    offline: str,
    quarantine: str,
    name: str = "archive",
    historical: bool = False,
) -> None:
    """Backfill the offline store with features computed from archived transactions.

    Rerunning with the same name writes only the missing data. With --historical, each feature version is treated
    as available from the close of its daily window, so it can be used for training with historical labels.
    """
    transactions_df = read_table(spark, archive, schemas.TRANSACTION)
    stores.backfill(
        transactions_df, open_history(spark, offline), quarantine, name, historical
    )


@command
def backfill_training_set(
    spark: SparkSession, archive: str, offline: str, quarantine: str, output: str
) -> None:
    """Run a historical backfill of the offline store and write the archive's labels with point-in-time features."""
    transactions_df = read_table(spark, archive, schemas.TRANSACTION)
    training.training_set_from_archive(
        transactions_df, open_history(spark, offline), quarantine, output
    )


@command
def audit_history(spark: SparkSession, archive: str, offline: str, report: str) -> None:
    """Reconcile the offline store with the archive, report mismatched card-hours and show counts per date."""
    transactions_df = read_table(spark, archive, schemas.TRANSACTION)
    stores.audit_against_archive(
        transactions_df, read_history(spark, offline), report
    ).orderBy("txn_date").show(1000)


@command
def sweep_online(spark: SparkSession, online: str, as_of: datetime) -> None:
    """Purge expired documents from the online store as of the given timestamp."""
    stores.purge_expired_documents(OnlineStore(spark, online), as_of)


@command
def outcomes(spark: SparkSession, score_log: str, labels: str, output: str) -> None:
    """Evaluate logged scoring responses against the fraud labels and write daily outcomes."""
    scores_df = read_table(spark, score_log, schemas.LOGGED_SCORE)
    labels_df = read_table(spark, labels, schemas.FRAUD_LABEL)
    write_table(daily_outcomes(scores_df, labels_df), output)


@command
def publish(
    spark: SparkSession, archive: str, topic: str, set_aside: str, partitions: int = 8
) -> None:
    """Publish archived transactions to the topic, keyed by card and ordered within each card."""
    ingest.publish_archive(
        read_table(spark, archive, schemas.TRANSACTION),
        open_topic(topic),
        set_aside,
        partitions,
    )


@command
def train(
    spark: SparkSession,
    offline: str,
    labels: str,
    model: str,
    boosting: Boosting = Boosting(),
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Fit boosted trees on the point-in-time training set, evaluate them and save the model.

    Reads all partitions of the offline store unless --first or --last limits the date range.
    """
    history_df = read_history(spark, offline, first, last)
    training.train(
        history_df, read_table(spark, labels, schemas.FRAUD_LABEL), model, boosting
    )


@command
def score(
    spark: SparkSession,
    requests: str,
    online: str,
    model: str,
    output: str,
    quarantine: str,
    thresholds: Thresholds = PRODUCTION_THRESHOLDS,
) -> None:
    """Score a table of requests and assign each an ALLOW, FLAG or BLOCK decision."""
    requests_df = read_table(spark, requests, schemas.SCORE_REQUEST)
    documents_df = read_table(spark, online, schemas.ONLINE_DOCUMENT)
    scoring.score_requests(
        requests_df,
        documents_df,
        scoring.load_deployed_model(spark, model),
        output,
        quarantine,
        thresholds,
    )


@command
def stream_scores(
    spark: SparkSession,
    requests: str,
    online: str,
    model: str,
    output: str,
    quarantine: str,
    settings: StreamSettings,
    thresholds: Thresholds = PRODUCTION_THRESHOLDS,
) -> None:
    """Stream requests from a directory and score each exactly once."""
    requests_df = read_folder_stream(spark, requests, schemas.SCORE_REQUEST)
    deployed_model = scoring.load_deployed_model(spark, model)
    finish(
        decisions.start_request_scoring(
            requests_df,
            online,
            deployed_model,
            output,
            quarantine,
            settings,
            thresholds,
        )
    )


@command
def stream_decisions(
    spark: SparkSession,
    topic: str,
    model: str,
    output: str,
    quarantine: str,
    settings: StreamSettings,
    thresholds: Thresholds = PRODUCTION_THRESHOLDS,
    score_log: str | None = None,
) -> None:
    """Compute updated card features and a fraud decision for each topic message, optionally logging the score."""
    messages_df = _read_message_stream(spark, topic)
    deployed_model = scoring.load_deployed_model(spark, model)
    finish(
        decisions.start_event_decisions(
            messages_df,
            deployed_model,
            output,
            quarantine,
            settings,
            thresholds,
            score_log,
        )
    )


@command
def explore(spark: SparkSession, frame: str, report: str) -> None:
    """Report the size, class balance, profile and correlations of a training set."""
    reports.explore(read_table(spark, frame), report)


@command
def evaluate(
    spark: SparkSession, frame: str, report: str, boosting: Boosting = Boosting()
) -> None:
    """Compare a logistic regression baseline with boosted trees on ranking, calibration, errors and cost."""
    reports.evaluate(read_table(spark, frame), report, boosting).show()


@command
def validate_messages(
    spark: SparkSession, messages: str, output: str, quarantine: str
) -> None:
    """Parse stored topic messages into typed events and quarantine invalid messages."""
    ingest.validate_messages(FolderTopic(messages).read(spark), output, quarantine)


@command
def validate_archive(
    spark: SparkSession, archive: str, output: str, quarantine: str
) -> None:
    """Validate archived transactions, writing valid rows and quarantining the rest."""
    ingest.validate_transactions(
        read_table(spark, archive, schemas.TRANSACTION), output, quarantine
    )


@command
def validate_requests(
    spark: SparkSession, requests: str, output: str, quarantine: str
) -> None:
    """Validate scoring requests, writing valid rows and quarantining the rest."""
    ingest.validate_requests(
        read_table(spark, requests, schemas.SCORE_REQUEST), output, quarantine
    )


@command
def merge_labels(spark: SparkSession, messages: str, labels: str, output: str) -> None:
    """Merge the labels in stored topic messages into the label table."""
    existing_labels_df = read_table(spark, labels, schemas.FRAUD_LABEL)
    ingest.merge_topic_labels(
        FolderTopic(messages).read(spark), existing_labels_df, output
    )


@command
def refresh(
    spark: SparkSession, messages: str, output: str, through: date | None = None
) -> None:
    """Recompute the card-days affected by each unprocessed arrival date, through yesterday by default."""
    stores.FeatureRefresh(FolderTopic(messages).read(spark), output).run_pending(
        through
    )


@command
def compact(spark: SparkSession, offline: str, output: str) -> None:
    """Write a compacted copy of the offline store with only the latest version of each card-hour."""
    stores.compact(read_history(spark, offline), output)


@command
def copy_history(spark: SparkSession, offline: str, destination: str) -> None:
    """Copy an offline store to another, such as the warehouse, in one load per day."""
    stores.load_by_day(read_history(spark, offline), open_history(spark, destination))


@command
def rebuild_online(
    spark: SparkSession,
    offline: str,
    online: str,
    as_of: datetime | None = None,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> None:
    """Rebuild the online store from the offline history, as of the current time by default."""
    store = OnlineStore(spark, online, time_to_live)
    key_count = store.rebuild(read_history(spark, offline), as_of or datetime.now(UTC))
    log.info("Rebuilt the online store with %d keys", key_count)


@command
def catch_up_online(
    spark: SparkSession,
    offline: str,
    online: str,
    since: datetime,
    dump: str | None = None,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> None:
    """Upsert feature versions emitted since a timestamp into the online store, optionally restoring a dump first."""
    store = OnlineStore(spark, online, time_to_live)
    if dump:
        store.restore(read_table(spark, dump, schemas.ONLINE_DOCUMENT))
    stores.catch_up_online(read_history(spark, offline), store, since)


@command
def compare_stores(
    spark: SparkSession,
    offline: str,
    online: str,
    output: str,
    as_of: datetime | None = None,
) -> None:
    """Write offline/online store mismatches by card and feature, and show each feature's match rate."""
    documents_df = read_table(spark, online, schemas.ONLINE_DOCUMENT)
    joined_df = consistency.join_stores(
        read_history(spark, offline), documents_df, as_of
    )
    write_table(consistency.violations(joined_df), output)
    consistency.agreement_by_feature(joined_df).show(truncate=False)


@command
def repair_online(
    spark: SparkSession,
    offline: str,
    online: str,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> None:
    """Rewrite online documents that are missing, malformed or inconsistent with the offline history."""
    stores.repair_online(
        read_history(spark, offline), OnlineStore(spark, online, time_to_live)
    )


@command
def check_dual_write(
    spark: SparkSession, versions: str, offline: str, online: str, report: str
) -> None:
    """Dual-write feature versions to two empty stores and fail if the values read back from either differ."""
    writer = dual_write.DualWrite(
        open_history(spark, offline), OnlineStore(spark, online)
    )
    dual_write.check_dual_write(read_history(spark, versions), writer, report)


@command
def health(
    spark: SparkSession, online: str, model: str, as_of: datetime | None = None
) -> None:
    """Report scoring health and fail unless both a model and unexpired features are available."""
    health_row = scoring.health(
        spark, online, model, as_of or datetime.now(UTC)
    ).first()
    log.info("%s", health_row.asDict())
    if health_row.status != "ok":
        raise SystemExit(f"Scoring is {health_row.status}.")


@command
def stream_hourly(
    spark: SparkSession, topic: str, output: str, settings: StreamSettings
) -> None:
    """Continuously update a table of hourly features."""
    finish(
        aggregates.start_window_features(
            _read_message_stream(spark, topic), output, settings
        )
    )


@command
def stream_daily(
    spark: SparkSession, topic: str, output: str, settings: StreamSettings
) -> None:
    """Continuously update a table of daily features, deduplicating producer retries."""
    finish(
        aggregates.start_deduplicated_days(
            _read_message_stream(spark, topic), output, settings
        )
    )


@command
def stream_closed_days(
    spark: SparkSession, topic: str, output: str, settings: StreamSettings
) -> None:
    """Append the final features for each card-hour once, after its daily window closes."""
    finish(
        aggregates.start_closed_days(
            _read_message_stream(spark, topic), output, settings
        )
    )


@command
def stream_changelog(
    spark: SparkSession,
    topic: str,
    output: str,
    settings: StreamSettings,
    strict: bool = False,
) -> None:
    """Append every card feature update to a changelog; with --strict, hourly windows close like daily windows."""
    finish(
        aggregates.start_changelog(
            _read_message_stream(spark, topic), output, settings, strict
        )
    )


@command
def stream_category_risk(
    spark: SparkSession, topic: str, output: str, settings: StreamSettings
) -> None:
    """Continuously update hourly volume and fraud rate per merchant category."""
    finish(
        aggregates.start_category_risk(
            _read_message_stream(spark, topic), output, settings
        )
    )


@command
def stream_card_testing(
    spark: SparkSession,
    topic: str,
    output: str,
    settings: StreamSettings,
    rule: CardTesting = CARD_TESTING,
) -> None:
    """Alert on card testing (bursts of low-value transactions)."""
    finish(
        alerts.start_card_testing(
            _read_message_stream(spark, topic), output, settings, rule
        )
    )


@command
def stream_anomalies(
    spark: SparkSession,
    topic: str,
    output: str,
    settings: StreamSettings,
    rule: AmountAnomaly = AMOUNT_ANOMALY,
) -> None:
    """Alert on transaction amounts far above the card's mean."""
    finish(
        alerts.start_amount_anomalies(
            _read_message_stream(spark, topic), output, settings, rule
        )
    )


@command
def stream_outcomes(
    spark: SparkSession,
    score_log: str,
    labels: str,
    output: str,
    settings: StreamSettings,
    threshold: float = PRODUCTION_THRESHOLDS.flag,
) -> None:
    """Join scoring responses and labels streamed from two directories, and maintain daily error counts."""
    scores_df = read_folder_stream(spark, score_log, schemas.LOGGED_SCORE)
    labels_df = read_folder_stream(spark, labels, schemas.FRAUD_LABEL)
    finish(
        decisions.start_score_outcomes(
            scores_df, labels_df, output, settings, threshold
        )
    )
