"""Schemas of the tables and messages shared between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BYTES = BinaryType()
_TEXT = StringType()
_TIME = TimestampType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def layout(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# JSON payload of a message on the transaction topic.
EVENT = layout(
    txn_id=_TEXT,
    card_id=_TEXT,
    amount=_DOUBLE,
    merchant=_TEXT,
    merchant_category=_TEXT,
    timestamp=_TEXT,
    is_fraud_label=_INT,
)
MESSAGE = layout(
    msg_partition=_LONG,
    msg_offset=_LONG,
    msg_key=_BYTES,
    msg_value=_BYTES,
    broker_ts=_TIME,
)
TRANSACTION = layout(
    txn_id=_TEXT,
    card_id=_TEXT,
    amount=_DOUBLE,
    merchant=_TEXT,
    merchant_category=_TEXT,
    event_time=_TIME,
    is_fraud_label=_INT,
)

_FEATURES = {
    "txn_count_1h": _LONG,
    "txn_amount_sum_1h": _DOUBLE,
    "txn_amount_avg_1h": _DOUBLE,
    "txn_amount_max_1h": _DOUBLE,
    "txn_count_24h": _LONG,
    "txn_amount_avg_24h": _DOUBLE,
    "distinct_merchant_categories_1h": _LONG,
    "amount_zscore_vs_24h": _DOUBLE,
}
# A card's hourly and daily window features as of one batch.
FEATURE_VERSION = layout(
    card_id=_TEXT,
    window_start=_TIME,
    window_end=_TIME,
    **_FEATURES,
    txn_amount_stddev_24h=_DOUBLE,
    batch_id=_LONG,
    ingested_at=_TIME,
    emitted_at=_TIME,
)
# Per-batch metrics of the feature job. Delays are measured from message arrival to the online store write.
BATCH_METRICS = layout(
    batch_id=_LONG,
    input_rows=_LONG,
    rejected_rows=_LONG,
    late_rows=_LONG,
    dropped_rows=_LONG,
    versions_written=_LONG,
    keys_written=_LONG,
    newest_arrival=_TIME,
    processing_seconds=_DOUBLE,
    p50_delay_seconds=_DOUBLE,
    p99_delay_seconds=_DOUBLE,
    max_delay_seconds=_DOUBLE,
)
ONLINE_DOCUMENT = layout(store_key=_TEXT, payload=_TEXT, expires_at=_TIME)
FRAUD_LABEL = layout(txn_id=_TEXT, card_id=_TEXT, event_time=_TIME, is_fraud_label=_INT)
TRAINING_ROW = layout(row_id=_LONG, **_FEATURES, is_fraud_label=_INT)

SCORE_REQUEST = layout(
    request_id=_LONG,
    received_at=_TIME,
    card_id=_TEXT,
    amount=_DOUBLE,
    merchant=_TEXT,
    merchant_category=_TEXT,
)
LOGGED_SCORE = layout(
    response_id=_LONG,
    txn_id=_TEXT,
    card_id=_TEXT,
    scored_at=_TIME,
    raw_score=_DOUBLE,
    latency_ms=_DOUBLE,
)
HOLDOUT_SCORE = layout(
    example_id=_LONG, model_name=_TEXT, score=_DOUBLE, is_fraud_label=_INT
)

TREE_NODE = layout(
    tree_no=_INT,
    node_no=_INT,
    slot=_INT,
    threshold=_DOUBLE,
    gain=_DOUBLE,
    leaf_value=_DOUBLE,
)
MODEL_ARTIFACT = layout(
    model_id=_LONG,
    base_margin=_DOUBLE,
    feature_columns=ArrayType(_TEXT),
    nodes=ArrayType(TREE_NODE),
)
FEATURE_IMPORTANCE = layout(
    feature=_TEXT, feature_no=_INT, importance=_DOUBLE, importance_rank=_INT
)

# Schemas of the input tables in a data directory, keyed by table name.
TABLE_SCHEMAS = {
    "card_txns": TRANSACTION,
    "txn_messages": MESSAGE,
    "offline_features": FEATURE_VERSION,
    "online_vectors": ONLINE_DOCUMENT,
    "fraud_labels": FRAUD_LABEL,
    "score_requests": SCORE_REQUEST,
    "score_log": LOGGED_SCORE,
    "training_frame": TRAINING_ROW,
    "holdout_scores": HOLDOUT_SCORE,
    "model_artifacts": MODEL_ARTIFACT,
}
