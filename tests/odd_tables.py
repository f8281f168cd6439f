"""Generate deliberately corrupted copies of the input tables as synthetic test data.

Assigns a third of the rows to one hot card and injects timestamp ties, NaNs, infinities and
nulls. Each change is determined by the row's key, so duplicate rows remain duplicates.
"""

from __future__ import annotations

import duckdb

from cardpulse.features import FEATURES


def _inject_values(column: str, key: str, num_buckets: int, *values: str) -> str:
    cases = " ".join(
        f"WHEN {bucket} THEN {value}" for bucket, value in enumerate(values)
    )
    return f"CASE hash(concat({key}, '{column}')) % {num_buckets} {cases} ELSE {column} END AS {column}"


def _inject_invalid_values(column: str, key: str, *extra_values: str) -> str:
    return _inject_values(
        column,
        key,
        60,
        "'nan'::DOUBLE",
        "'inf'::DOUBLE",
        "'-inf'::DOUBLE",
        "NULL",
        *extra_values,
    )


def _inject_hot_card(key: str) -> str:
    return _inject_values("card_id", key, 3, "'card_0777'")


def _inject_invalid_labels(key: str) -> str:
    return _inject_values("is_fraud_label", key, 40, "2", "NULL")


def _inject_timestamp_ties(time: str, key: str, unit: str) -> str:
    return _inject_values(time, key, 3, f"date_trunc('{unit}', {time})")


def _inject_invalid_features(key: str) -> list[str]:
    return [_inject_invalid_values(name, key) for name in FEATURES if "amount" in name]


_MESSAGE_POSITION_SQL = "msg_partition, '/', msg_offset"
_HOT_CARD_PAYLOAD_SQL = "coalesce(encode(regexp_replace(try(decode(msg_value)), 'card_[0-9]+', 'card_0777')), msg_value)"

_REPLACEMENTS_BY_TABLE = {
    "card_txns": [
        _inject_hot_card("txn_id"),
        _inject_invalid_values(
            "amount", "txn_id", "0.1", "1", "1", "2.5", "2.5", "5", "5", "1000000"
        ),
        _inject_values(
            "event_time",
            "txn_id",
            6,
            "date_trunc('day', event_time)",
            "event_time - INTERVAL 60 year",
        ),
        _inject_invalid_labels("txn_id"),
    ],
    "txn_messages": [
        _inject_values("msg_value", _MESSAGE_POSITION_SQL, 3, _HOT_CARD_PAYLOAD_SQL),
        _inject_timestamp_ties("broker_ts", _MESSAGE_POSITION_SQL, "hour"),
    ],
    "offline_features": _inject_invalid_features("card_id, window_start, batch_id"),
    "online_vectors": [
        _inject_values(
            "payload",
            "store_key",
            12,
            "payload || ' {}'",
            "'[' || payload || ']'",
            "'{}'",
        )
    ],
    "fraud_labels": [
        _inject_hot_card("txn_id"),
        _inject_timestamp_ties("event_time", "txn_id", "hour"),
        _inject_invalid_labels("txn_id"),
    ],
    "score_requests": [
        _inject_hot_card("request_id"),
        _inject_invalid_values("amount", "request_id", "0", "1000000"),
    ],
    "score_log": [
        _inject_invalid_values("raw_score", "response_id", "1.5", "0.75"),
        _inject_invalid_values("latency_ms", "response_id", "50"),
    ],
    "training_frame": [
        *_inject_invalid_features("row_id"),
        _inject_invalid_labels("row_id"),
    ],
    "holdout_scores": [
        _inject_invalid_values(
            "score", "example_id, model_name", "1.5", "-0.1", "0.15"
        ),
        _inject_invalid_labels("example_id"),
        "CASE WHEN example_id % 9 = 0 AND is_fraud_label = 0 THEN upper(model_name) ELSE model_name END AS model_name",
    ],
    "model_artifacts": ["model_id % 3 AS model_id"],
    "events": [
        _inject_invalid_values("value", "event_id"),
        _inject_timestamp_ties("ts", "event_id", "day"),
        _inject_values("user_id", "ts", 9, "NULL"),
    ],
}


def write_edge_case_tables(source_dir: str, target_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name, replacements in _REPLACEMENTS_BY_TABLE.items():
            query = f"SELECT * REPLACE ({', '.join(replacements)}) FROM '{source_dir}/{table_name}.parquet'"
            connection.execute(f"COPY ({query}) TO '{target_dir}/{table_name}.parquet'")
