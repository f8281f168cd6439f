"""Factories for test rows. All cards, merchants and payments are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, time, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardpulse.features import STORED_FEATURES

_numbers = count(1)


def at(time_of_day: str, day: int = 1) -> datetime:
    """Return a UTC timestamp for the given time and day in April 2025."""
    return datetime.combine(
        datetime(2025, 4, day), time.fromisoformat(time_of_day), UTC
    )


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_transaction(
    event_time: datetime | None, amount: float | None = 10.0, **overrides: object
) -> dict:
    defaults = {
        "txn_id": f"t{next(_numbers):06}",
        "card_id": "a",
        "merchant": "shop",
        "merchant_category": "food",
    }
    return {
        **defaults,
        "amount": amount,
        "event_time": event_time,
        "is_fraud_label": 0,
        **overrides,
    }


def message(
    value: str | bytes | None, arrived: datetime = at("12:00"), key: bytes | None = None
) -> dict:
    payload = value.encode() if isinstance(value, str) else value
    return {
        "msg_partition": 0,
        "msg_offset": next(_numbers),
        "msg_key": key,
        "msg_value": payload,
        "broker_ts": arrived,
    }


def make_event(
    event_time: datetime,
    amount: float = 10.0,
    arrived: datetime | None = None,
    **overrides: object,
) -> dict:
    """Build a transaction message. The broker timestamp defaults to the event time."""
    fields = {
        "timestamp": event_time.isoformat(),
        **make_transaction(None, amount, **overrides),
    }
    return message(
        json.dumps(fields), arrived or event_time, str(fields["card_id"]).encode()
    )


def version(
    card_id: str | None,
    hour_start: datetime,
    batch_id: int,
    emitted_at: datetime,
    **overrides: object,
) -> dict:
    """Build a feature version with every feature set to its batch id, so it is easy to identify."""
    return {
        "card_id": card_id,
        "window_start": hour_start,
        "window_end": hour_start + timedelta(hours=1),
        **dict.fromkeys(STORED_FEATURES, batch_id),
        "batch_id": batch_id,
        "ingested_at": emitted_at,
        "emitted_at": emitted_at,
        **overrides,
    }


def entry(
    card_id: str, payload: Mapping | str, expires_at: datetime = at("00:00", 2)
) -> dict:
    serialized = payload if isinstance(payload, str) else json.dumps(payload)
    return {
        "store_key": f"features:{card_id}",
        "payload": serialized,
        "expires_at": expires_at,
    }


def make_request(request_id: int, card_id: str | None, **overrides: object) -> dict:
    defaults = {"received_at": at("12:00"), "amount": 10.0, "merchant": "shop"}
    return {"request_id": request_id, "card_id": card_id, **defaults, **overrides}


def make_stump_model(
    model_id: int = 1, slot: int = 7, threshold: float = 2.5, **overrides: object
) -> dict:
    """Build a single-split model artifact with a margin of -3 below the threshold and 3 at or above it."""
    nodes = [
        {"tree_no": 0, "node_no": 0, "slot": slot, "threshold": threshold},
        {"tree_no": 0, "node_no": 1, "leaf_value": -3.0},
        {"tree_no": 0, "node_no": 2, "leaf_value": 3.0},
    ]
    return {"model_id": model_id, "base_margin": 0.0, "nodes": nodes, **overrides}
