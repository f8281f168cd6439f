"""Ingestion jobs: validate input, publish to the topic and update the label table."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardpulse.features import LABEL
from cardpulse.operators import events, validation
from cardpulse.session import cached
from cardpulse.sources.tables import write_table, write_tables
from cardpulse.sources.topic import Topic
from cardpulse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The output tables of a validation job; every input row is in exactly one of them."""

    valid: DataFrame
    quarantine: DataFrame


class PublishResult(NamedTuple):
    sent: int
    fraud: int
    set_aside: int


def validate_messages(
    messages: DataFrame, output_path: str, quarantine_path: str
) -> ValidationResult:
    """Write valid events to a typed table and quarantine the rest with their raw payloads and rejection reasons."""
    with cached(events.drop_valid_payloads(events.check_messages(messages))) as checked:
        return ValidationResult(
            write_table(events.select_valid_events(checked), output_path),
            write_table(events.select_quarantined(checked), quarantine_path),
        )


def validate_transactions(
    archive: DataFrame, output_path: str, quarantine_path: str
) -> ValidationResult:
    """Write valid archived transactions to a table and quarantine the rest with their rejection reasons."""
    return _write_valid_and_quarantined(
        validation.check_transactions(archive), output_path, quarantine_path
    )


def validate_requests(
    requests: DataFrame, output_path: str, quarantine_path: str
) -> ValidationResult:
    """Write valid scoring requests to a table and quarantine the rest with their rejection reasons."""
    return _write_valid_and_quarantined(
        validation.check_requests(requests), output_path, quarantine_path
    )


def _write_valid_and_quarantined(
    checked: DataFrame, output_path: str, quarantine_path: str
) -> ValidationResult:
    return ValidationResult(
        *write_tables(
            {
                output_path: validation.accepted(checked),
                quarantine_path: validation.rejected(checked),
            }
        )
    )


def publish_archive(
    archive: DataFrame,
    topic: Topic,
    skipped_path: str,
    num_partitions: int = 8,
    arrived: datetime | None = None,
) -> PublishResult:
    """Publish each archived transaction once, keyed by card and ordered within each card.

    Rows missing a card or a timestamp cannot be ordered and are written to ``skipped_path``. For a file-backed
    topic, the broker timestamp is the event time, or ``arrived`` if given, to simulate a broker's append time.
    """
    messages = events.to_messages(
        archive, num_partitions, topic.next_offset(archive.sparkSession)
    )
    if arrived:
        messages = messages.withColumn("broker_ts", F.lit(arrived))
    skipped_count = VersionedTable(archive.sparkSession, skipped_path).replace(
        archive.where(~validation.has_card_and_time())
    )
    observation = Observation()
    counts = [F.count("*").alias("sent"), F.count_if(F.col(LABEL) == 1).alias("fraud")]
    topic.publish(messages.observe(observation, *counts).drop(LABEL))
    result = PublishResult(**observation.get, set_aside=skipped_count)
    log.info("Sent %d messages, %d of them labelled fraud; set aside %d rows", *result)
    return result


def merge_topic_labels(
    messages: DataFrame, labels: DataFrame, output_path: str
) -> DataFrame:
    """Merge labels from the topic into a label table. ``output_path`` may be the path ``labels`` was read from."""
    return write_table(
        events.merge_labels(labels, events.parse_valid_events(messages)), output_path
    )
