"""Compute declared features as streaming window aggregations.

By default, an event is included in a window if it arrived by that window's deadline. This depends only on
the event, so results are independent of batch sizes and restarts. The watermark also tracks arrival time
and is only used to evict the state of closed windows; ``stragglers`` handles events behind the watermark.

Passing the event-time column as ``clock`` gives Spark's standard event-time watermark instead: an event
is included unless earlier batches have closed its widest window.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.declarations import FeatureSet, FeatureWindow
from cardpulse.functions.summaries import summarize
from cardpulse.functions.time import MICROSECOND, micros, shift_timestamp
from cardpulse.functions.values import record
from cardpulse.operators.windows import PERIOD, select_window_features
from cardpulse.streaming.runner import format_interval

WINDOW_END = "window_end"
CLOSE_TIME = "_closes"
WINDOW = (WINDOW_END, CLOSE_TIME)


def arrived_in_time(
    window: FeatureWindow, time: str = "event_time", clock: str = "broker_ts"
) -> Column:
    return F.col(clock) <= window.deadline(time)


def clamp_after_epoch(close_time: Column) -> Column:
    """Clamp the close time to after the initial watermark (the epoch), so pre-epoch windows are not dropped."""
    return F.greatest(close_time, F.timestamp_seconds(F.lit(1)))


def in_open_windows(
    events: DataFrame,
    window: FeatureWindow,
    skew: timedelta,
    time: str = "event_time",
    clock: str = "broker_ts",
) -> DataFrame:
    """Return on-time events with the ``WINDOW`` grouping columns added.

    A group closes once an event arrives more than the allowed lateness plus ``skew`` after the window
    end. Spark evicts state by whichever grouping key carries the watermark metadata, so the watermark
    is defined on arrival time and its metadata is attached to a copy of the window end.
    """
    # Subtracting a microsecond turns Spark's "at or before the watermark" into "strictly after the deadline".
    watermarked_df = events.withColumn(
        "_clock", shift_timestamp(clock, -MICROSECOND)
    ).withWatermark("_clock", format_interval(window.lateness + skew))
    end = window.end(time)
    close_time = clamp_after_epoch(end).alias(
        CLOSE_TIME, metadata=watermarked_df.schema["_clock"].metadata
    )
    return watermarked_df.where(F.col("_clock") < window.deadline(time)).select(
        *events.columns, end.alias(WINDOW_END), close_time
    )


def assign_windows(
    events: DataFrame, features: FeatureSet, skew: timedelta, clock: str = "broker_ts"
) -> DataFrame:
    """Assign on-time events to their widest window, keeping only the columns :func:`window_states` needs."""
    projected_df = events.select(*dict.fromkeys([*features.inputs, "broker_ts", clock]))
    return in_open_windows(projected_df, features.widest, skew, features.time, clock)


def compute_streaming_features(
    events: DataFrame, features: FeatureSet, skew: timedelta, clock: str = "broker_ts"
) -> DataFrame:
    """Return one row per entity and inner window, with the latest contributing arrival time as ``ingested_at``."""
    return states_to_features(
        window_states(assign_windows(events, features, skew, clock), features, clock),
        features,
    )


def window_states(
    placed: DataFrame, features: FeatureSet, clock: str = "broker_ts"
) -> DataFrame:
    """Aggregate the summaries of each entity's widest window and all of its inner windows.

    Spark cannot join two aggregations in update mode, so this uses a single one, keyed by entity and
    widest window, with a fixed slot for each inner window. Events are partially aggregated before the
    shuffle and never stored, so state does not grow with a card's event volume. Only the values needed
    for distinct counts are stored, which suits low-cardinality columns such as categories. Every inner
    window includes the outer window's aggregates, so a change to the outer window updates them all.
    """
    grouped = with_slots(placed, features, clock).groupBy(features.entity, *WINDOW)
    return grouped.agg(*build_state_aggregates(features)).drop(CLOSE_TIME)


def with_slots(
    placed: DataFrame, features: FeatureSet, clock: str = "broker_ts"
) -> DataFrame:
    """Add ``_slot``: the index of the event's inner window within the widest, or null if it is too late for that slot."""
    widest_start = F.unix_micros(WINDOW_END) - micros(features.widest.length)
    slot_index = (
        (F.unix_micros(features.time) - widest_start) / micros(features.inner.length)
    ).cast("int")
    return placed.withColumn(
        "_slot",
        F.when(arrived_in_time(features.inner, features.time, clock), slot_index),
    )


def build_state_aggregates(features: FeatureSet) -> list[Column]:
    """Build the aggregate expressions that compute window state from the output of :func:`with_slots`."""
    inner, widest = features.inner, features.widest
    slot, summaries = F.col("_slot"), inner.summaries

    def summarize_where(condition: Column) -> Column:
        return record(
            **{summary.name: summary.only(condition).of_rows() for summary in summaries}
        )

    slots = [
        summarize_where(slot == index) for index in range(widest.length // inner.length)
    ]
    aggregates = [
        F.array(*slots).alias("_slots"),
        F.max("broker_ts").alias("ingested_at"),
    ]
    for column, name in inner.distinct_counts.items():
        slot_entry = F.when(
            F.isnotnull(column) & slot.isNotNull(), record(slot=slot, value=column)
        )
        aggregates.append(F.collect_set(slot_entry).alias(name))
    if features.outer:
        aggregates += summarize(features.outer.summaries)
        for column, name in features.outer.distinct_counts.items():
            aggregates.append(F.size(F.collect_set(column)).cast("long").alias(name))
    return aggregates


def states_to_features(states: DataFrame, features: FeatureSet) -> DataFrame:
    """Return one feature row for each non-empty inner window."""
    counts = {
        name: F.size(_filter_slot_entries(name)).cast("long")
        for name in features.inner.distinct_counts.values()
    }
    return select_window_features(
        _explode_nonempty_slots(states, features).withColumns(counts),
        features,
        "ingested_at",
    )


def states_to_cells(states: DataFrame, features: FeatureSet) -> DataFrame:
    """Convert window states, in a single pass, to the cells that running features resume from.

    An inner window has one cell per distinct value, and its first cell holds its summaries. The outer
    window's summaries are stored in the first cell of its first slot.
    """
    if features.outer and features.outer.distinct_counts:
        raise ValueError(
            "A state has the number of an outer window's distinct values, but not the values"
        )
    inner = features.inner
    is_first_slot = F.col("_slot") == 0
    is_first_cell = F.zeroifnull("_nth") == 0
    values = [
        _filter_slot_entries(name)["value"].alias(column)
        for column, name in inner.distinct_counts.items()
    ]
    slots_df = _explode_nonempty_slots(states, features, also=is_first_slot)
    cells_df = slots_df.select(
        "*", F.posexplode_outer(F.arrays_zip(*values)).alias("_nth", "_values")
    )
    summaries = {
        summary.name: F.when(is_first_cell, F.col(summary.name))
        for summary in inner.summaries
    }
    summaries[inner.row_count] = summaries[inner.row_count].otherwise(0)
    if features.outer:
        summaries |= {
            s.name: F.when(is_first_slot & is_first_cell, F.col(s.name))
            for s in features.outer.summaries
        }
    period = shift_timestamp(WINDOW_END, -features.widest.length).alias(PERIOD)
    return cells_df.withColumns(summaries).select(
        features.entity, period, "window_start", *summaries, "_values.*"
    )


def _filter_slot_entries(name: str) -> Column:
    return F.filter(name, lambda entry: entry["slot"] == F.col("_slot"))


def _slot_start(features: FeatureSet) -> Column:
    widest_start = F.unix_micros(WINDOW_END) - micros(features.widest.length)
    return F.timestamp_micros(
        widest_start + F.col("_slot").cast("long") * micros(features.inner.length)
    )


def _explode_nonempty_slots(
    states: DataFrame, features: FeatureSet, also: Column | bool = False
) -> DataFrame:
    """Return one row for each slot that has events or satisfies ``also``."""
    return (
        states.select("*", F.posexplode("_slots").alias("_slot", "_summaries"))
        .select("*", "_summaries.*", _slot_start(features).alias("window_start"))
        .where(F.isnotnull(features.inner.row_count) | also)
    )
