"""Dual write: write each computed feature batch to both the offline and online stores to keep them consistent."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.features import FEATURES
from cardpulse.operators.consistency import agrees, join_stores, unpivot_features
from cardpulse.operators.documents import distinct_store_keys
from cardpulse.operators.versions import latest_per_card
from cardpulse.session import cached, run_concurrently
from cardpulse.sources.offline import FeatureHistory
from cardpulse.sources.online import OnlineFeatures
from cardpulse.sources.tables import write_table

_MAX_REPORTED_MISMATCHES = 20


class DualWriteResult(NamedTuple):
    offline_rows: int
    online_keys: int


class InconsistentStoresError(RuntimeError):
    """Raised when data read back from the stores does not match what was written."""


class DualWrite:
    """Writes batches to both stores idempotently, using increasing step numbers."""

    def __init__(self, offline: FeatureHistory, online: OnlineFeatures) -> None:
        self.offline = offline
        self.online = online

    def last_step(self) -> int:
        return max(self.offline.last_batch_id(), self.online.last_step())

    def write(
        self,
        versions: DataFrame,
        step: int,
        *,
        may_repeat: bool = True,
        has_copies: bool = True,
    ) -> DualWriteResult:
        """Write one batch to both stores. ``may_repeat=False`` skips deduplication against the offline store.

        The offline store is written first, so every served feature is also available for training. Pass
        ``has_copies=False`` to avoid a shuffle when the batch has no duplicate versions, e.g. after an aggregation.
        """
        with cached(versions):
            appended = (
                self.offline.append(versions, has_copies)
                if may_repeat
                else self.offline.append_new(versions)
            )
            return DualWriteResult(appended, self.online.upsert(versions, step))


def split_by_batch_range(versions: DataFrame, parts: int) -> list[DataFrame]:
    """Split a feature history into consecutive ranges of batch ids."""
    min_id, max_id = versions.agg(
        F.zeroifnull(F.min("batch_id")), F.zeroifnull(F.max("batch_id"))
    ).first()
    bounds = [min_id + (max_id + 1 - min_id) * i // parts for i in range(parts + 1)]
    return [
        versions.where(F.col("batch_id").between(low, high - 1))
        for low, high in pairwise(bounds)
    ]


def compare_with_source(versions: DataFrame, writer: DualWrite) -> DataFrame:
    """Compare the latest value in ``versions`` with the value in each store, per card and feature."""
    source = latest_per_card(versions).select(
        "card_id", F.struct(*FEATURES).alias("source")
    )
    entries = writer.online.lookup(distinct_store_keys(versions))
    joined = source.join(
        join_stores(writer.offline.read(), entries, None), "card_id", "full"
    )
    struct_columns = ("source", "online", "offline")
    all_present = F.isnotnull("source") & F.isnotnull("online") & F.isnotnull("offline")
    expected = F.col("source_value")
    values_match = agrees(F.col("online_value"), expected) & agrees(
        F.col("offline_value"), expected
    )
    return (
        unpivot_features(joined, *struct_columns)
        .withColumn("consistent", all_present & values_match)
        .drop(*struct_columns)
    )


def check_dual_write(
    versions: DataFrame, writer: DualWrite, report_path: str, num_batches: int = 2
) -> DataFrame:
    """Dual-write ``versions`` in batches, replay the last batch, and compare both stores with the source.

    The comparison is written to ``report_path``. Raises ``InconsistentStoresError`` if the replay changes
    the row counts or if any value differs; in the latter case the error lists the first mismatched cards and features.
    """
    versions = versions.where(F.isnotnull("card_id"))
    batches = split_by_batch_range(versions, num_batches)
    first_step = writer.online.last_step() + 1
    for step, batch in enumerate(batches, first_step):
        writer.write(batch, step)

    def count_store_rows() -> DualWriteResult:
        entries = writer.online.lookup(distinct_store_keys(versions))
        return DualWriteResult(
            *run_concurrently(
                versions.sparkSession, writer.offline.read().count, entries.count
            )
        )

    before = count_store_rows()
    writer.write(batches[-1], first_step + num_batches - 1)
    if (after := count_store_rows()) != before:
        raise InconsistentStoresError(
            f"A repeated batch changed the stores from {before} to {after}"
        )

    comparison = write_table(compare_with_source(versions, writer), report_path)
    mismatches = (
        comparison.where(~F.col("consistent"))
        .orderBy("card_id", "feature")
        .take(_MAX_REPORTED_MISMATCHES)
    )
    if mismatches:
        mismatched_keys = ", ".join(
            f"{row.card_id}/{row.feature}" for row in mismatches
        )
        raise InconsistentStoresError(
            f"The stores differ from their source, first at: {mismatched_keys}"
        )
    return comparison
