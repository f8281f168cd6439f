"""Build score log rows from the engine's decisions and evaluate logged responses against labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.features import LABEL
from cardpulse.functions.decisions import PRODUCTION_THRESHOLDS, Thresholds, error_cost
from cardpulse.functions.time import HOUR, shift_timestamp, utc_date
from cardpulse.operators.lookup import lookup_join
from cardpulse.operators.validation import is_labelled

# Low bits of a response ID that hold the message offset. The high bits hold the partition, allowing 4,096 partitions.
_OFFSET_BITS = 51


def to_score_log(decisions: DataFrame) -> DataFrame:
    """Convert decisions to unlabelled score log rows.

    ``response_id`` is derived from the message's partition and offset, so it is stable across restarts.
    """
    return decisions.select(
        F.shiftleft("msg_partition", _OFFSET_BITS)
        .bitwiseXOR(F.col("msg_offset"))
        .alias("response_id"),
        "txn_id",
        "card_id",
        F.col("broker_ts").alias("scored_at"),
        "raw_score",
        F.lit(None).cast("double").alias("latency_ms"),
    )


def join_labels_within(
    responses: DataFrame,
    labels: DataFrame,
    tolerance: timedelta = HOUR,
    has_copies: bool = True,
) -> DataFrame:
    """Add each response's transaction label if its event time is within ``tolerance`` of ``scored_at``, else null.

    Pass ``has_copies=False`` to avoid a shuffle when labels are already unique per transaction, as merged labels are.
    """
    valid_labels = labels.where(is_labelled()).select("txn_id", "event_time", LABEL)
    unique_labels = valid_labels.distinct() if has_copies else valid_labels
    is_within_tolerance = F.col("scored_at").between(
        shift_timestamp("event_time", -tolerance),
        shift_timestamp("event_time", tolerance),
    )
    # There is one label per transaction, so never broadcast them through the driver, however well their files compress.
    joined_df = lookup_join(
        responses, unique_labels, ["txn_id"], "response_id", shuffled=True
    )
    return joined_df.select(
        *responses.columns, F.when(is_within_tolerance, F.col(LABEL)).alias(LABEL)
    )


def daily_outcomes(
    score_log: DataFrame,
    labels: DataFrame,
    thresholds: Thresholds = PRODUCTION_THRESHOLDS,
    has_copies: bool = True,
) -> DataFrame:
    """Count decisions per UTC date, with confusion counts and cost for those matched by :func:`join_labels_within`."""
    decision = thresholds.decision("raw_score")
    flagged = F.col("raw_score") >= thresholds.flag
    fraud = F.col(LABEL) == 1
    conditions = {
        "n_flag": decision == "FLAG",
        "n_block": decision == "BLOCK",
        "tp": flagged & fraud,
        "fp": flagged & ~fraud,
        "fn": ~flagged & fraud,
        "tn": ~flagged & ~fraud,
        "n_unmatched": F.isnull(LABEL),
    }
    labelled_df = join_labels_within(score_log, labels, has_copies=has_copies)
    grouped_by_date = labelled_df.groupBy(utc_date("scored_at").alias("score_date"))
    totals = grouped_by_date.agg(
        F.count("*").alias("n_responses"),
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    return totals.withColumn("total_cost", error_cost())
