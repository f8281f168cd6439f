"""Convert between topic messages and typed transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.features import LABEL
from cardpulse.functions.documents import decode_json_object, encode_json_object
from cardpulse.functions.time import format_iso, parse_iso
from cardpulse.functions.values import finite_or_null, record
from cardpulse.operators.frames import latest_per_key
from cardpulse.operators.running import with_row_number
from cardpulse.operators.validation import (
    accepted,
    has_card_and_time,
    is_labelled,
    is_valid,
    rejected,
    transaction_reasons,
)
from cardpulse.sources.schemas import EVENT, FRAUD_LABEL, MESSAGE, TRANSACTION

# Sort columns that define a total ordering of messages by arrival.
ARRIVAL_COLUMNS = ("broker_ts", "msg_partition", "msg_offset")
POSITION_COLUMNS = ("msg_partition", "msg_offset")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``readable`` and the transaction columns to every message, including malformed ones."""
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    fields = {name: f"_event.{name}" for name in TRANSACTION.names} | {
        "event_time": parse_iso("_event.timestamp")
    }
    parsed = record(readable=F.isnotnull("_event"), **fields)
    # The second generator prevents downstream filters from repeatedly parsing the timestamp.
    return messages.withColumn("_event", decode_json_object(text, EVENT)).select(
        *messages.columns, F.inline_outer(F.array(parsed))
    )


def check_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate messages, adding rejection ``reasons`` (empty for valid events)."""
    reasons = F.when(F.col("readable"), transaction_reasons()).otherwise("unreadable")
    return parse_messages(messages).withColumn("reasons", reasons)


def drop_valid_payloads(checked_df: DataFrame) -> DataFrame:
    """Keep the raw key and value only for rejected messages, which greatly reduces the cached size."""
    return checked_df.withColumns(
        {name: F.when(~is_valid(), F.col(name)) for name in ("msg_key", "msg_value")}
    )


def select_valid_events(checked_df: DataFrame) -> DataFrame:
    """Return the valid messages as typed events with their arrival columns."""
    return accepted(checked_df).select(*ARRIVAL_COLUMNS, *TRANSACTION.names)


def select_quarantined(checked_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw bytes and rejection reasons."""
    return rejected(checked_df).select(*MESSAGE.names, "reasons")


def parse_valid_events(messages: DataFrame) -> DataFrame:
    return select_valid_events(check_messages(messages))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return each transaction's first event by arrival, its event count and whether the amounts differ."""
    first_event = F.min_by(
        F.struct(*POSITION_COLUMNS, "card_id", "amount", "event_time"),
        F.struct(*ARRIVAL_COLUMNS),
    )
    deduplicated_df = events.groupBy("txn_id").agg(
        first_event.alias("_first"),
        F.count("*").alias("n_copies"),
        (F.min("amount") < F.max("amount")).alias("amounts_differ"),
    )
    return deduplicated_df.select("txn_id", "_first.*", "n_copies", "amounts_differ")


def merge_labels(stored_labels: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert each transaction's latest labelled event into the labels and add a ``change_kind`` column.

    For an existing transaction, only the label is updated; its card and event time are preserved.
    """
    labelled_events = events.where(is_labelled()).select(
        *ARRIVAL_COLUMNS, *FRAUD_LABEL.names
    )

    def pack_as_struct(labels: DataFrame, name: str) -> DataFrame:
        return labels.select(
            "txn_id", F.struct("card_id", "event_time", LABEL).alias(name)
        )

    existing_df = pack_as_struct(stored_labels, "old").dropDuplicates(["txn_id"])
    incoming_df = pack_as_struct(
        latest_per_key(labelled_events, ["txn_id"], ARRIVAL_COLUMNS), "new"
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "inserted")
        .when(new.isNotNull() & ~new[LABEL].eqNullSafe(old[LABEL]), "updated")
        .otherwise("kept")
    )
    return existing_df.join(incoming_df, "txn_id", "full").select(
        "txn_id",
        F.coalesce(old, new)["card_id"].alias("card_id"),
        F.coalesce(old, new)["event_time"].alias("event_time"),
        F.coalesce(new, old)[LABEL].alias(LABEL),
        change_kind.alias("change_kind"),
    )


def event_json() -> Column:
    """Serialise a typed transaction to the topic's JSON payload format."""
    fields: dict[str, Column | str] = {name: name for name in EVENT.names}
    return encode_json_object(
        **fields
        | {"amount": finite_or_null("amount"), "timestamp": format_iso("event_time")}
    )


def to_messages(
    archive: DataFrame, partitions: int, first_offset: int = 0
) -> DataFrame:
    """Convert each transaction with a card and event time to a message keyed by card, plus a label column.

    Each card maps to one topic partition. Rows and their non-contiguous offsets are ordered by (event_time,
    txn_id); this order has no ties, so offsets are deterministic across task retries. The broker timestamp
    is set to the event time so that no message is late on replay.
    """
    sorted_df = (
        archive.where(has_card_and_time()).distinct().orderBy("event_time", "txn_id")
    )
    return sorted_df.select(
        F.pmod(F.xxhash64("card_id"), partitions).alias("msg_partition"),
        (F.monotonically_increasing_id() + first_offset).alias("msg_offset"),
        F.col("card_id").cast("binary").alias("msg_key"),
        event_json().cast("binary").alias("msg_value"),
        F.col("event_time").alias("broker_ts"),
        LABEL,
    )


def with_key_sequence(messages: DataFrame) -> DataFrame:
    """Add ``key_seq``, a 1-based sequence number per message key in offset order."""
    return with_row_number(messages, ["msg_key"], ["msg_offset"], "key_seq")
