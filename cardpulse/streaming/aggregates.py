"""Streaming jobs that maintain windowed aggregate tables from the transaction topic."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardpulse.declarations import FeatureSet
from cardpulse.features import (
    CARD_FEATURES,
    DAILY,
    HOURLY,
    LABEL,
    build_card_feature_set,
)
from cardpulse.functions.summaries import Moments, merge
from cardpulse.functions.time import ZERO_DURATION, shift_timestamp
from cardpulse.functions.values import explode_structs, record
from cardpulse.operators.events import ARRIVAL_COLUMNS, parse_valid_events
from cardpulse.operators.risk import risk_aggregates
from cardpulse.operators.validation import category_or_unknown
from cardpulse.operators.versions import with_event_date
from cardpulse.operators.windows import select_window_features
from cardpulse.sources.offline import PARTITION
from cardpulse.sources.versioned import KeyedTable, VersionedTable
from cardpulse.streaming.lateness import (
    ArrivalTimePolicy,
    EventTimePolicy,
    compute_watermarked_features,
)
from cardpulse.streaming.runner import StreamSettings, start, start_foreach_batch
from cardpulse.streaming.stragglers import LosslessAggregate
from cardpulse.streaming.updates import CHAINED_AGGREGATION_CONF, with_previous_value
from cardpulse.streaming.windows import (
    WINDOW,
    WINDOW_END,
    in_open_windows,
    compute_streaming_features,
)


def start_window_features(
    messages: DataFrame,
    output: str,
    settings: StreamSettings,
    features: FeatureSet = build_card_feature_set(HOURLY),
) -> StreamingQuery:
    """Upsert each window's features as they change. ``features`` defines the window length and allowed lateness."""
    table = KeyedTable(messages.sparkSession, output, [features.entity, "window_start"])
    policy = ArrivalTimePolicy(
        parse_valid_events(messages).select(
            *dict.fromkeys([*features.inputs, "broker_ts"])
        ),
        features,
        settings,
    )

    def write_batch(batch_df: DataFrame, step: int) -> None:
        table.upsert(policy.changes(batch_df, step).drop("ingested_at"), step)

    return start_foreach_batch(
        policy.stream, write_batch, [table], settings, staged=True
    )


def start_changelog(
    messages: DataFrame, output: str, settings: StreamSettings, strict: bool = False
) -> StreamingQuery:
    """Append every intermediate version of each card's features, tagged with its batch id.

    Uses a standard event-time watermark: an event is included unless the watermark has passed its daily
    window, so which events are dropped depends on micro-batch boundaries. An event never advances the
    watermark beyond its own arrival time. If ``strict``, an event whose hourly window has closed
    contributes only to the daily window.
    """
    table = VersionedTable(messages.sparkSession, output)
    events = parse_valid_events(messages)

    def write_batch(batch_df: DataFrame, step: int) -> None:
        table.append(batch_df.withColumn("batch_id", F.lit(step).cast("long")), step)

    if strict:
        changes = compute_watermarked_features(events, CARD_FEATURES)
        return start_foreach_batch(
            changes,
            write_batch,
            [table],
            settings,
            spark_settings=EventTimePolicy.spark_settings,
        )
    clamped_events = events.withColumn(
        "believable_time", F.least("event_time", "broker_ts")
    )
    changes = compute_streaming_features(
        clamped_events, CARD_FEATURES, ZERO_DURATION, clock="believable_time"
    )
    return start_foreach_batch(changes, write_batch, [table], settings)


def start_closed_days(
    messages: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Append each card's hourly features exactly once, after their daily window has closed.

    Rows are never updated, so a day stays open for ``arrival_skew`` past its deadline and later data is dropped.
    """
    features_df = compute_streaming_features(
        parse_valid_events(messages), CARD_FEATURES, settings.arrival_skew
    )
    writer = with_event_date(features_df.drop("ingested_at")).writeStream.outputMode(
        "append"
    )
    parquet_writer = (
        writer.format("parquet").partitionBy(PARTITION).option("path", output)
    )
    return start(messages.sparkSession, parquet_writer, settings, emits_on_close=True)


def start_deduplicated_days(
    messages: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert daily features, deduplicating transactions per card and day by keeping the earliest arrival.

    Unlike ``dropDuplicates``, an aggregation also picks the earliest record within a batch, and combines duplicates
    before the shuffle. If a lagging partition delivers an even earlier record, the previous amount is retracted.
    """
    features = build_card_feature_set(DAILY)
    amount_moments = Moments(f"amount_{DAILY.name}")
    table = KeyedTable(messages.sparkSession, output, ["card_id", "window_start"])

    def aggregate_daily(windowed_df: DataFrame) -> DataFrame:
        deduped_df = with_previous_value(
            windowed_df,
            ["card_id", *WINDOW, "txn_id"],
            F.min_by("amount", F.struct(*ARRIVAL_COLUMNS)),
        )
        addition = record(amount=F.nullif("current", "previous"), times=F.lit(1))
        retraction = record(amount=F.nullif("previous", "current"), times=F.lit(-1))
        deltas = deduped_df.select(
            "card_id", *WINDOW, explode_structs([addition, retraction])
        )
        summaries = deltas.withColumns(
            amount_moments.of_repeated(F.col("amount"), F.col("times"))
        )
        summaries_with_count = summaries.withColumn(
            DAILY.row_count, amount_moments.count()
        )
        return summaries_with_count.groupBy("card_id", *WINDOW).agg(
            *merge(DAILY.summaries)
        )

    events = parse_valid_events(messages).select(
        *ARRIVAL_COLUMNS, "txn_id", *features.inputs
    )
    assign_windows = partial(in_open_windows, window=DAILY, skew=settings.arrival_skew)
    aggregation = LosslessAggregate(
        events, assign_windows, ["card_id"], aggregate_daily, settings
    )

    def write_batch(batch_df: DataFrame, step: int) -> None:
        changes = aggregation.changes(
            batch_df, step, trusted=amount_moments.is_precise()
        )
        daily_df = changes.withColumn(
            "window_start", shift_timestamp(WINDOW_END, -DAILY.length)
        )
        table.upsert(select_window_features(daily_df, features), step)

    return start_foreach_batch(
        aggregation.stream,
        write_batch,
        [table],
        settings,
        spark_settings=CHAINED_AGGREGATION_CONF,
        staged=True,
    )


def start_category_risk(
    messages: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Upsert hourly volume and fraud rate per merchant category. For offline use only, since it uses labels."""
    hourly_window = replace(HOURLY, lateness=DAILY.lateness)
    table = KeyedTable(
        messages.sparkSession, output, ["merchant_category", "window_start"]
    )

    def aggregate_risk(windowed_df: DataFrame) -> DataFrame:
        return windowed_df.groupBy("merchant_category", *WINDOW).agg(*risk_aggregates())

    events = parse_valid_events(messages).select(
        category_or_unknown().alias("merchant_category"),
        "amount",
        LABEL,
        "event_time",
        "broker_ts",
    )
    assign_windows = partial(
        in_open_windows, window=hourly_window, skew=settings.arrival_skew
    )
    aggregation = LosslessAggregate(
        events, assign_windows, ["merchant_category"], aggregate_risk, settings
    )

    def write_batch(batch_df: DataFrame, step: int) -> None:
        changes = aggregation.changes(batch_df, step).select(
            "merchant_category",
            shift_timestamp(WINDOW_END, -hourly_window.length).alias("window_start"),
            *["n_txns", "amount_sum", "n_labelled", "n_fraud"],
            F.try_divide("n_fraud", "n_labelled").alias("fraud_rate"),
        )
        table.upsert(changes, step)

    return start_foreach_batch(
        aggregation.stream, write_batch, [table], settings, staged=True
    )
