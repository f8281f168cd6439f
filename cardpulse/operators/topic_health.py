"""Data quality and lateness metrics for the transaction topic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.declarations import FeatureWindow
from cardpulse.features import DAILY, HOURLY
from cardpulse.functions.summaries import MaxSummary, row_summaries
from cardpulse.functions.time import MINUTE, micros, shift_timestamp
from cardpulse.functions.values import explode_structs, record
from cardpulse.operators.events import POSITION_COLUMNS
from cardpulse.operators.frames import create_dimension_df, union_by_name
from cardpulse.operators.lookup import lookup_join
from cardpulse.operators.running import ScanFrame, Scan, with_running_aggregates
from cardpulse.operators.skew import slice_hot_keys, slice_by
from cardpulse.operators.validation import is_valid

ALLOWED_LATENESS_MINUTES = (0, 2, 5, 15, 60, 1440)


def hourly_quality(validated: DataFrame) -> DataFrame:
    """Count unreadable, invalid, duplicate and incorrectly keyed messages per arrival hour."""
    key_mismatch = ~F.col("msg_key").eqNullSafe(F.col("card_id").cast("binary"))
    per_transaction = validated.groupBy(
        HOURLY.start("broker_ts").alias("hour_start"),
        F.when(is_valid(), F.col("txn_id")).alias("txn"),
    ).agg(
        F.count("*").alias("n_messages"),
        F.count_if(~F.col("readable")).alias("n_unreadable"),
        F.count_if(F.col("readable") & ~is_valid()).alias("n_invalid"),
        F.count_if(is_valid()).alias("n_events"),
        F.count_if(is_valid() & key_mismatch).alias("n_wrong_key"),
    )
    # One event in a transaction's earliest arrival hour is the original; all its other events are duplicates.
    is_first_hour = (
        F.row_number().over(Window.partitionBy("txn").orderBy("hour_start")) == 1
    )
    n_originals = (is_first_hour & F.isnotnull("txn")).cast("long")
    count_cols = [
        "n_messages",
        "n_unreadable",
        "n_invalid",
        "n_events",
        "n_resent",
        "n_wrong_key",
    ]
    return (
        per_transaction.withColumn("n_resent", F.col("n_events") - n_originals)
        .groupBy("hour_start")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def find_late_events(events: DataFrame, delay: timedelta = DAILY.lateness) -> DataFrame:
    """Return events that arrived after an event-time watermark with the given ``delay`` closed their hourly window.

    The watermark is computed on one row per arrival timestamp, and a large topic is split into evenly sized slices
    rather than by minute. A burst is therefore spread over many tasks, even if all its events share one timestamp.
    """
    max_event_time = MaxSummary("_newest", F.col("event_time"))
    watermark = F.col("watermark_ts")
    arrivals = events.select(
        *POSITION_COLUMNS,
        "card_id",
        "event_time",
        F.unix_micros("broker_ts").alias("_arrival"),
    )
    per_arrival_time = arrivals.groupBy("_arrival").agg(
        max_event_time.aggregate, F.min("event_time").alias("_oldest")
    )
    slicer = slice_hot_keys(arrivals, [], "_arrival") or slice_by(
        F.floor(F.col("_arrival") / micros(MINUTE))
    )
    running_max = with_running_aggregates(
        per_arrival_time,
        [],
        ["_arrival"],
        slicer,
        Scan([max_event_time], ScanFrame.EARLIER),
    )
    late_arrival_times = running_max.withColumn(
        "watermark_ts", shift_timestamp(max_event_time.name, -delay)
    ).where(HOURLY.end("_oldest") <= watermark)
    candidates = lookup_join(
        arrivals,
        late_arrival_times.select("_arrival", watermark),
        ["_arrival"],
        "msg_offset",
    )
    return candidates.where(HOURLY.end("event_time") <= watermark).select(
        *POSITION_COLUMNS,
        "card_id",
        "event_time",
        watermark,
        (DAILY.end("event_time") <= watermark).alias("lost_from_day"),
    )


def lateness_sweep(
    events: DataFrame,
    windows: Sequence[FeatureWindow] = (HOURLY, DAILY),
    allowed_lateness_minutes: Sequence[int] = ALLOWED_LATENESS_MINUTES,
) -> DataFrame:
    """For each window and allowed lateness, report the events and amount dropped and the card windows affected."""
    windowed = events.select(
        "card_id",
        "amount",
        "broker_ts",
        explode_structs(
            [
                record(window_name=F.lit(w.name), end=w.end("event_time"))
                for w in windows
            ]
        ),
    )
    lateness_micros = F.unix_micros("broker_ts") - F.unix_micros("end")
    late_conditions = {
        minutes: lateness_micros > micros(minutes * MINUTE)
        for minutes in allowed_lateness_minutes
    }
    # Events that are never late share one group, so they are counted without being shuffled.
    card_window = F.when(
        late_conditions[min(late_conditions)], F.struct("card_id", "end")
    )
    per_window = windowed.groupBy("window_name", card_window).agg(
        F.count("*").alias("events"),
        *[
            F.count_if(is_late).alias(f"late_{minutes}")
            for minutes, is_late in late_conditions.items()
        ],
        *[
            F.sum(F.when(is_late, F.col("amount"))).alias(f"amount_{m}")
            for m, is_late in late_conditions.items()
        ],
    )
    metric_structs = [
        record(
            allowance_minutes=F.lit(minutes),
            n_events=F.zeroifnull(F.sum("events")),
            n_late=F.zeroifnull(F.sum(f"late_{minutes}")),
            late_amount=F.zeroifnull(F.sum(f"amount_{minutes}")),
            n_windows_hit=F.count(f"amount_{minutes}"),
        )
        for minutes in late_conditions
    ]
    window_dimension = create_dimension_df(
        events.sparkSession, "window_name", [w.name for w in windows]
    )
    totals = (
        union_by_name(per_window, window_dimension)
        .groupBy("window_name")
        .agg(F.array(*metric_structs).alias("lines"))
    )
    return totals.select("window_name", F.inline("lines"))
