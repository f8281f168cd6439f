"""Arrival-time and event-time lateness policies for streaming features.

Both aggregate the ``rows`` that satisfy ``is_event``, and emit all input rows alongside the updates.
A job that calls ``counts`` must also call ``advance`` in every batch with that batch's maximum ``clock`` value.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cardpulse.declarations import FeatureSet, FeatureWindow
from cardpulse.functions.summaries import summarize
from cardpulse.functions.time import shift_timestamp
from cardpulse.operators.frames import create_local_df, union_by_name
from cardpulse.operators.windows import PERIOD, WindowPredicate, select_window_features
from cardpulse.sources.schemas import layout
from cardpulse.sources.versioned import VersionedTable
from cardpulse.streaming.runner import StreamSettings
from cardpulse.streaming.stragglers import LosslessAggregate
from cardpulse.streaming.updates import (
    CHAINED_AGGREGATION_CONF,
    union_updates_and_inputs,
    select_updates,
)
from cardpulse.streaming.windows import (
    CLOSE_TIME,
    clamp_after_epoch,
    arrived_in_time,
    states_to_features,
    assign_windows,
    window_states,
)


class ArrivalTimePolicy:
    """Includes an event in a window if it arrived by the window's deadline, so results do not depend on batching."""

    spark_settings: dict[str, str] = {}

    def __init__(
        self,
        rows: DataFrame,
        features: FeatureSet,
        settings: StreamSettings,
        is_event: Column | str = "true",
    ) -> None:
        def assign_event_windows(inputs: DataFrame) -> DataFrame:
            return assign_windows(
                inputs.where(is_event), features, settings.arrival_skew
            )

        self._features = features
        aggregate_states = partial(window_states, features=features)
        self._states = LosslessAggregate(
            rows, assign_event_windows, [features.entity], aggregate_states, settings
        )
        self.stream = self._states.stream
        self.clock = F.col("broker_ts")

    def changes(self, batch: DataFrame, step: int) -> DataFrame:
        """Return the feature rows updated by a staged batch."""
        return states_to_features(self._states.changes(batch, step), self._features)

    def counts(self, step: int) -> WindowPredicate:
        """Return the predicate that tests whether an event in this step is on time for a window."""
        return partial(arrived_in_time, time=self._features.time)

    def advance(self, micros: int | None, step: int) -> None:
        """Do nothing, since this policy does not depend on earlier batches."""


class EventTimePolicy:
    """Includes an event in a window unless an earlier batch had an event at or after the window's deadline.

    This applies an event-time watermark to each window separately, so historical events are accepted regardless of
    when they are sent. An event cannot advance the watermark past its own arrival time.
    """

    # By default, Spark drops late rows using the previous batch's watermark.
    spark_settings = CHAINED_AGGREGATION_CONF | {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false"
    }

    def __init__(
        self,
        rows: DataFrame,
        features: FeatureSet,
        settings: StreamSettings,
        is_event: Column | str = "true",
    ) -> None:
        self._features = features
        is_event = F.expr(is_event) if isinstance(is_event, str) else is_event
        self._newest = VersionedTable(
            rows.sparkSession, f"{settings.checkpoint}/newest_events"
        )
        self.stream = union_updates_and_inputs(
            compute_watermarked_features(rows.where(is_event), features), rows
        )
        self.clock = F.when(is_event, _clamp_event_time(features))

    def changes(self, batch: DataFrame, step: int) -> DataFrame:
        """Return the feature rows updated by a staged batch."""
        return select_updates(batch)

    def counts(self, step: int) -> WindowPredicate:
        """Return the predicate that tests whether an event in this step is on time for a window."""
        watermark = (
            self._newest.read(step).agg(F.max("micros")).first()[0]
            if self._newest.exists(step)
            else None
        )
        return lambda window: F.unix_micros(
            clamp_after_epoch(window.deadline(self._features.time))
        ) > (watermark or 0)

    def advance(self, micros: int | None, step: int) -> None:
        """Persist a batch's maximum ``clock`` value to advance the watermark for later batches."""
        self._newest.append(
            create_local_df(
                self._newest.spark, layout(micros=LongType()), [{"micros": micros}]
            ),
            step,
        )


def compute_watermarked_features(events: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute each batch's feature updates under the lateness rule and Spark settings of :class:`EventTimePolicy`.

    The first aggregation summarizes and closes the inner windows. The second keeps the latest summary of each,
    along with the widest window's aggregates, until that window also closes.
    """
    inner = features.inner
    widest = features.widest
    entity = features.entity
    time_column = features.time
    watermarked = events.withColumn(
        "_clock", _clamp_event_time(features)
    ).withWatermark("_clock", "0 seconds")
    inputs = watermarked.select(*features.inputs, "broker_ts")

    def with_window_bounds(
        df: DataFrame, window: FeatureWindow, start_column: str
    ) -> DataFrame:
        close_time = clamp_after_epoch(window.deadline(time_column)).alias(
            CLOSE_TIME, metadata=watermarked.schema["_clock"].metadata
        )
        return df.select("*", window.start(time_column).alias(start_column), close_time)

    def build_distinct_counts(window: FeatureWindow) -> list[Column]:
        return [
            F.size(F.collect_set(column)).cast("long").alias(name)
            for column, name in window.distinct_counts.items()
        ]

    # The row count is the first summary field, so a window's maximum version is also its latest.
    version = F.struct(
        "window_start", *summarize(inner.summaries), *build_distinct_counts(inner)
    ).alias("_version")
    versions = (
        with_window_bounds(inputs, inner, "window_start")
        .groupBy(entity, "window_start", CLOSE_TIME)
        .agg(version)
    )
    combined = union_by_name(
        versions.select(entity, F.col("window_start").alias(time_column), "_version"),
        inputs,
    )
    slots = [
        F.max(
            F.when(
                F.col(time_column) == shift_timestamp(PERIOD, index * inner.length),
                F.col("_version"),
            )
        )
        for index in range(widest.length // inner.length)
    ]
    aggregates = [
        F.array_compact(F.array(*slots)).alias("_slots"),
        F.max("broker_ts").alias("ingested_at"),
    ]
    if features.outer:
        aggregates += summarize(
            summary.only(F.isnull("_version")) for summary in widest.summaries
        )
        aggregates += build_distinct_counts(widest)
    states = (
        with_window_bounds(combined, widest, PERIOD)
        .groupBy(entity, PERIOD, CLOSE_TIME)
        .agg(*aggregates)
    )
    return select_window_features(
        states.select("*", F.inline("_slots")), features, "ingested_at"
    )


def _clamp_event_time(features: FeatureSet) -> Column:
    return F.least(features.time, "broker_ts")
