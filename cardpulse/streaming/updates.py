"""Helpers for combining streaming aggregation updates with their input rows and previous values.

Spark partially aggregates a hot card's events in each task before the shuffle, and looks up state by key. The cost
of a batch therefore depends only on the cards it contains, not on how many others are in the state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.frames import union_by_name

# Spark rejects chained aggregations in update mode unless this check is off. The second one must handle repeated keys.
CHAINED_AGGREGATION_CONF = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def union_updates_and_inputs(updates: DataFrame, inputs: DataFrame) -> DataFrame:
    """Union updates and inputs into one stream so that they share a checkpoint.

    The two sides are staged by different tasks. Parquet keeps statistics for ``is_update``, unlike for a struct, so
    reading one side skips the other side's files.
    """
    return union_by_name(
        updates.select(F.struct("*").alias("update"), F.lit(True).alias("is_update")),
        inputs.select(F.struct("*").alias("input"), F.lit(False).alias("is_update")),
    )


def select_updates(batch: DataFrame) -> DataFrame:
    return batch.where("is_update").select("update.*")


def select_inputs(batch: DataFrame) -> DataFrame:
    return batch.where("NOT is_update").select("input.*")


def with_previous_value(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Return each key's ``agg_expr`` as ``current``, and its value before this batch (or null) as ``previous``.

    A key's revision is the number of batches it has appeared in, tracked by storing one timestamp per batch. A second
    aggregation keeps the latest odd and latest even revision. The query requires :data:`CHAINED_AGGREGATION_CONF`.
    """
    # In a streaming query this is the batch timestamp, which stays the same on retry.
    timestamped = df.withColumn("_batch", F.current_timestamp())
    revisions = timestamped.groupBy(*keys).agg(
        agg_expr.alias("_value"), F.size(F.collect_set("_batch")).alias("_revision")
    )
    revision = F.col("_revision")
    latest_by_parity = F.array(
        *(
            F.max_by("_value", F.when(revision % 2 == parity, revision))
            for parity in (0, 1)
        )
    )
    current_parity = F.max(revision) % 2
    return revisions.groupBy(*keys).agg(
        latest_by_parity[current_parity].alias("current"),
        latest_by_parity[1 - current_parity].alias("previous"),
    )
