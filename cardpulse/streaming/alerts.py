"""Streaming jobs that apply the fraud pattern rules to the transaction topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardpulse.declarations import FeatureWindow
from cardpulse.functions.summaries import SumSummary, row_summaries
from cardpulse.functions.time import MINUTE, shift_timestamp
from cardpulse.functions.values import explode_structs, record
from cardpulse.operators.events import (
    ARRIVAL_COLUMNS,
    POSITION_COLUMNS,
    parse_valid_events,
)
from cardpulse.operators.frames import union_by_name
from cardpulse.operators.patterns import (
    AMOUNT_ANOMALY,
    CARD_TESTING,
    AmountAnomaly,
    CardTesting,
)
from cardpulse.operators.running import (
    ScanFrame,
    Scan,
    backdate_summaries,
    with_running_aggregates,
)
from cardpulse.operators.skew import slice_hot_keys
from cardpulse.sources.versioned import KeyedTable, VersionedTable
from cardpulse.streaming.runner import StreamSettings, in_files, start_foreach_batch
from cardpulse.streaming.stragglers import LosslessAggregate
from cardpulse.streaming.updates import (
    select_inputs,
    union_updates_and_inputs,
    select_updates,
)
from cardpulse.streaming.windows import WINDOW, in_open_windows

_EXACT_AMOUNT_TYPE = "decimal(38, 22)"


def start_card_testing(
    messages: DataFrame,
    output: str,
    settings: StreamSettings,
    rule: CardTesting = CARD_TESTING,
    lateness: timedelta = 5 * MINUTE,
    slots: int = 5,
) -> StreamingQuery:
    """Alert immediately on a burst of small charges, and update its count if an earlier charge arrives late.

    The state store holds each card's recent charges in time slots (``slots`` per burst interval), which spreads a hot
    card across tasks. A new charge is added to its own slot and triggers an update of every slot within one interval.
    """
    charge_keys = ["card_id", "txn_id", "event_time"]
    alerts = KeyedTable(messages.sparkSession, output, charge_keys)
    slot_length = -(-rule.within // slots)
    slot_window = FeatureWindow(
        "slot", slot_length, (), lateness=slots * slot_length + lateness
    )

    def assign_slots(charges: DataFrame) -> DataFrame:
        neighbors = [
            record(
                near=shift_timestamp("event_time", n * slot_length),
                is_own=F.lit(n == 0),
            )
            for n in range(-slots, slots + 1)
        ]
        return in_open_windows(
            charges.select("*", explode_structs(neighbors)),
            slot_window,
            settings.arrival_skew,
            "near",
        )

    def collect_charges(windowed: DataFrame) -> DataFrame:
        slot_charge = F.when(F.col("is_own"), F.struct("txn_id", "event_time"))
        return windowed.groupBy("card_id", *WINDOW).agg(
            F.collect_set(slot_charge).alias("charges")
        )

    is_on_time = F.col("broker_ts") <= shift_timestamp("event_time", lateness)
    small_charges = (
        parse_valid_events(messages)
        .where(rule.is_small() & is_on_time)
        .select(*charge_keys, "broker_ts")
    )
    aggregation = LosslessAggregate(
        small_charges,
        assign_slots,
        ["card_id"],
        collect_charges,
        settings,
        journaled="is_own",
    )

    def write_batch(batch: DataFrame, step: int) -> None:
        nearby_charges = aggregation.changes(batch, step).select(
            "card_id", F.inline("charges")
        )
        charges = (
            union_by_name(nearby_charges, select_inputs(batch))
            .groupBy(*charge_keys)
            .agg(F.count("broker_ts").alias("arrivals"))
        )
        with in_files(charges, settings) as staged_charges:
            # Only bursts with a new charge have changed, and only their slots are guaranteed to be in this batch.
            bursts = rule.with_bursts(
                staged_charges, SumSummary("new_in_burst", F.col("arrivals"))
            ).where("new_in_burst > 0")
            alerts.upsert(
                bursts.where(rule.is_burst()).select(*charge_keys, "burst_count"), step
            )

    return start_foreach_batch(
        aggregation.stream, write_batch, [alerts], settings, staged=True
    )


def start_amount_anomalies(
    messages: DataFrame,
    output: str,
    settings: StreamSettings,
    rule: AmountAnomaly = AMOUNT_ANOMALY,
) -> StreamingQuery:
    """Alert when an amount far exceeds the mean of all amounts that arrived earlier for the same card.

    The state store holds each card's count and total, partially aggregated before the shuffle. The total is a
    decimal, so subtracting the current batch's amounts recovers the previous baseline exactly.
    """
    alerts = VersionedTable(messages.sparkSession, output)
    history = rule.history()
    output_columns = ["txn_id", "card_id", "amount"]
    events = parse_valid_events(messages).select(*ARRIVAL_COLUMNS, *output_columns)

    def aggregate_totals(df: DataFrame, alias: str) -> DataFrame:
        totals = record(
            count=F.count("*"), total=F.sum(F.col("amount").cast(_EXACT_AMOUNT_TYPE))
        )
        return df.groupBy("card_id").agg(totals.alias(alias))

    def write_batch(batch: DataFrame, step: int) -> None:
        updates = select_updates(batch)
        inputs = select_inputs(batch)
        prior_totals = updates.join(
            aggregate_totals(inputs, "own").hint("merge"), "card_id"
        ).selectExpr(
            "card_id",
            "after.count - own.count AS prior_count",
            "double(after.total - own.total) AS prior_total",
        )
        timeline = union_by_name(
            inputs.withColumns(row_summaries(history)),
            backdate_summaries(prior_totals, "broker_ts"),
        )
        slicer = slice_hot_keys(inputs, ["card_id"], "broker_ts")
        scanned = with_running_aggregates(
            timeline,
            ["card_id"],
            ARRIVAL_COLUMNS,
            slicer,
            Scan(history, ScanFrame.PRECEDING),
        )
        alerts.append(
            rule.against_history(scanned).select(
                *POSITION_COLUMNS, *output_columns, "prior_count", "prior_mean"
            ),
            step,
        )

    return start_foreach_batch(
        union_updates_and_inputs(aggregate_totals(events, "after"), events),
        write_batch,
        [alerts],
        settings,
        staged=True,
    )
