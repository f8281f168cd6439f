"""Ingestion queries for messages, scoring requests and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.jobs import ingest
from cardpulse.operators import events, topic_health
from cardpulse.operators.frames import union_by_name
from cardpulse.operators.validation import is_valid
from cardpulse.session import create_scratch_folder
from cardpulse.sources.tables import read_input_table, write_table
from cardpulse.sources.topic import FolderTopic


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each topic message into a typed transaction; malformed input yields nulls instead of errors."""
    return events.parse_messages(
        read_input_table(spark, data_dir, "txn_messages")
    ).drop("msg_key", "msg_value")


def _union_validation_results(
    result: ingest.ValidationResult, *columns: str
) -> DataFrame:
    combined = union_by_name(
        result.valid.withColumn("reasons", F.lit("")), result.quarantine
    )
    return combined.select(*columns, is_valid().alias("is_valid"), "reasons")


def message_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate messages, quarantine invalid ones, and return each message's validity and rejection reasons."""
    work_dir = create_scratch_folder(spark, "validation")
    messages = read_input_table(spark, data_dir, "txn_messages")
    return _union_validation_results(
        ingest.validate_messages(
            messages, f"{work_dir}/events", f"{work_dir}/quarantine"
        ),
        *events.POSITION_COLUMNS,
    )


def transaction_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive, quarantine invalid rows, and return each row's validity and rejection reasons."""
    work_dir = create_scratch_folder(spark, "validation")
    archive = read_input_table(spark, data_dir, "card_txns")
    return _union_validation_results(
        ingest.validate_transactions(
            archive, f"{work_dir}/transactions", f"{work_dir}/quarantine"
        ),
        "txn_id",
    )


def request_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate scoring requests, quarantine invalid ones, and return each request's validity and rejection reasons."""
    work_dir = create_scratch_folder(spark, "validation")
    requests = read_input_table(spark, data_dir, "score_requests")
    result = ingest.validate_requests(
        requests, f"{work_dir}/requests", f"{work_dir}/quarantine"
    )
    return _union_validation_results(result, "request_id", "merchant_category")


def first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events resent by producer retries, keeping the first arrival per transaction."""
    return events.deduplicate_events(
        events.parse_valid_events(read_input_table(spark, data_dir, "txn_messages"))
    )


def topic_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per hour that are unparseable, invalid, duplicated or not keyed by their card ID."""
    return topic_health.hourly_quality(
        events.check_messages(read_input_table(spark, data_dir, "txn_messages"))
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that a five-minute event-time watermark would drop from their hourly or daily window."""
    valid_events = events.parse_valid_events(
        read_input_table(spark, data_dir, "txn_messages")
    )
    # The audit scans the events several times, and materializing these columns is far cheaper than reparsing.
    arrivals = write_table(
        valid_events.select(*events.ARRIVAL_COLUMNS, "card_id", "event_time"),
        create_scratch_folder(spark, "arrivals"),
    )
    return topic_health.find_late_events(arrivals)


def lateness_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data dropped from hourly and daily windows for each allowed-lateness setting."""
    return topic_health.lateness_sweep(
        events.parse_valid_events(read_input_table(spark, data_dir, "txn_messages"))
    )


def merged_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert labels from the topic into the label table and return the result."""
    return ingest.merge_topic_labels(
        read_input_table(spark, data_dir, "txn_messages"),
        read_input_table(spark, data_dir, "fraud_labels"),
        create_scratch_folder(spark, "labels"),
    )


def published_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a folder topic and read the messages back with per-card sequence numbers."""
    work_dir = create_scratch_folder(spark, "publish")
    topic = FolderTopic(f"{work_dir}/topic")
    ingest.publish_archive(
        read_input_table(spark, data_dir, "card_txns"), topic, f"{work_dir}/set_aside"
    )
    payload = F.col("msg_value").cast("string")
    published = events.with_key_sequence(topic.read(spark)).select(
        "*",
        F.json_tuple(payload, "txn_id", "timestamp").alias("txn_id", "timestamp_text"),
    )
    return published.select(
        "txn_id", F.col("msg_key").cast("string"), "key_seq", "timestamp_text", payload
    )
