"""The main streaming job, which computes features from the transaction topic for the online and offline stores."""

from __future__ import annotations

import logging
import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardpulse.features import CARD_FEATURES
from cardpulse.functions.time import shift_timestamp
from cardpulse.jobs.dual_write import DualWrite, DualWriteResult
from cardpulse.operators.events import check_messages
from cardpulse.operators.frames import create_local_df
from cardpulse.operators.validation import is_valid
from cardpulse.operators.windows import WindowPredicate
from cardpulse.session import cached, run_concurrently
from cardpulse.sources.schemas import BATCH_METRICS, FEATURE_VERSION, MESSAGE
from cardpulse.sources.versioned import KeyedTable, VersionedTable
from cardpulse.streaming.lateness import ArrivalTimePolicy, EventTimePolicy
from cardpulse.streaming.runner import (
    StreamSettings,
    has_started,
    in_files,
    start_foreach_batch,
)
from cardpulse.streaming.updates import select_inputs

log = logging.getLogger(__name__)


class FeatureJob:
    """Computes each batch's features once and writes the same values to both stores.

    Rejected messages go to ``quarantine``, and one row per batch to ``metrics``. Feature versions are
    stamped with the wall-clock time. With ``topic_clock`` they use the batch's latest arrival time
    instead, so replaying old messages reproduces their original history. Delays are then measured
    from when this job could first read a message.

    Lateness is based on arrival time or, with ``by_event_time``, on an event-time watermark, which suits
    backfills from an archive. With ``max_lead``, an event timestamped more than that after its arrival
    is rejected; otherwise its future hour would block updates to the card's online document until then.
    """

    def __init__(
        self,
        messages: DataFrame,
        stores: DualWrite,
        quarantine: str,
        metrics: str,
        topic_clock: bool = False,
        by_event_time: bool = False,
        max_lead: timedelta | None = None,
    ) -> None:
        self.messages = messages
        self.stores = stores
        self.quarantine = VersionedTable(messages.sparkSession, quarantine)
        self.metrics = KeyedTable(messages.sparkSession, metrics, ["batch_id"])
        self.topic_clock = topic_clock
        self.by_event_time = by_event_time
        self.max_lead = max_lead
        self._just_started = True
        self._started_at = _now_micros()
        self._resumed = False

    def start(self, settings: StreamSettings) -> StreamingQuery:
        """Start the query. Feature updates and a narrow projection of each message share one checkpoint."""
        self._just_started, self._started_at = True, _now_micros()
        self._resumed = has_started(self.messages.sparkSession, settings)
        checked = check_messages(self.messages)
        if self.max_lead is not None:
            is_future_dated = is_valid() & (
                F.col("event_time") > shift_timestamp("broker_ts", self.max_lead)
            )
            checked = checked.withColumn(
                "reasons",
                F.when(is_future_dated, "time_in_future").otherwise(F.col("reasons")),
            )
        rejected = F.when(~is_valid(), F.struct(*MESSAGE.names, "reasons")).alias(
            "rejected"
        )
        inputs = checked.select(*CARD_FEATURES.inputs, "broker_ts", "reasons", rejected)
        policy = (EventTimePolicy if self.by_event_time else ArrivalTimePolicy)(
            inputs, CARD_FEATURES, settings, is_valid()
        )

        def write_batch(raw_batch: DataFrame, step: int) -> None:
            started_at = _now_micros()
            flagged = raw_batch.withColumn("is_rejected", F.isnotnull("input.rejected"))
            with in_files(flagged, settings, apart="is_rejected") as batch:
                changes, stats = run_concurrently(
                    batch.sparkSession,
                    lambda: policy.changes(batch, step),
                    lambda: _compute_batch_stats(
                        select_inputs(batch), policy.counts(step), policy.clock
                    ),
                )
                run_concurrently(
                    batch.sparkSession,
                    lambda: self._store(changes, step, stats, started_at),
                    lambda: self._set_aside(batch, step, stats),
                    lambda: policy.advance(stats.clock, step),
                )
            self._just_started = False

        outputs = [self.stores, self.quarantine, self.metrics]
        return start_foreach_batch(
            policy.stream,
            write_batch,
            outputs,
            settings,
            spark_settings=policy.spark_settings,
            computes=True,
        )

    def _set_aside(self, batch: DataFrame, step: int, stats: Row) -> None:
        if stats.rejected_rows or not self.quarantine.exists():
            self.quarantine.append(
                select_inputs(batch.where("is_rejected")).select("rejected.*"), step
            )

    def _store(
        self, changes: DataFrame, step: int, stats: Row, started_at: int
    ) -> None:
        emitted_at = (stats.newest or 0) if self.topic_clock else _now_micros()
        metadata_columns = {
            "batch_id": F.lit(step).cast("long"),
            "emitted_at": F.timestamp_micros(F.lit(emitted_at)),
        }
        with cached(
            changes.withColumns(metadata_columns).select(*FEATURE_VERSION.names)
        ) as versions:
            # Only the first batch after a start can already have been fully or partially written.
            write_result = self.stores.write(
                versions, step, may_repeat=self._just_started, has_copies=False
            )
            stored_at = _now_micros()
            if self._just_started and self._resumed:
                # Report metrics for the whole batch, even if an earlier attempt wrote the rows.
                write_result = DualWriteResult(
                    *versions.agg(F.count("*"), F.count_distinct("card_id")).first()
                )
        self._report(step, stats, write_result, started_at, stored_at)

    def _report(
        self,
        step: int,
        stats: Row,
        write_result: DualWriteResult,
        started_at: int,
        stored_at: int,
    ) -> None:
        def compute_delay_seconds(arrived_at: int | None) -> float | None:
            if arrived_at is None:
                return None
            return (
                stored_at
                - (
                    max(arrived_at, self._started_at)
                    if self.topic_clock
                    else arrived_at
                )
            ) / 1e6

        batch_metrics = stats.asDict() | {
            "batch_id": step,
            "versions_written": write_result.offline_rows,
            "keys_written": write_result.online_keys,
            "newest_arrival": stats.newest,
            "processing_seconds": (stored_at - started_at) / 1e6,
            "p50_delay_seconds": compute_delay_seconds(stats.median),
            "p99_delay_seconds": compute_delay_seconds(stats.slowest_percent),
            "max_delay_seconds": compute_delay_seconds(stats.oldest),
        }
        self.metrics.upsert(
            create_local_df(self.messages.sparkSession, BATCH_METRICS, [batch_metrics]),
            step,
        )
        log.info(
            "Batch %(batch_id)d: %(input_rows)d messages in, %(versions_written)d rows and %(keys_written)d keys out",
            batch_metrics,
        )


def _now_micros() -> int:
    """Return the wall-clock time in microseconds since the epoch."""
    return time.time_ns() // 1_000


def _compute_batch_stats(
    inputs: DataFrame, is_on_time: WindowPredicate, clock: Column
) -> Row:
    """Compute row counts and arrival statistics. Late events miss the hourly window; dropped ones also miss the daily."""
    arrived_at = F.unix_micros("broker_ts")
    is_event = F.isnull("rejected")
    arrival_percentiles = F.percentile_approx(arrived_at, [0.01, 0.5])
    return inputs.agg(
        F.count(arrived_at).alias("input_rows"),
        F.count("rejected").alias("rejected_rows"),
        F.count_if(is_event & ~is_on_time(CARD_FEATURES.inner)).alias("late_rows"),
        F.count_if(is_event & ~is_on_time(CARD_FEATURES.outer)).alias("dropped_rows"),
        F.min(arrived_at).alias("oldest"),
        arrival_percentiles[0].alias("slowest_percent"),
        arrival_percentiles[1].alias("median"),
        F.max(arrived_at).alias("newest"),
        F.max(F.unix_micros(clock)).alias("clock"),
    ).first()
