"""Online feature store: a keyed table with one document per key, which scoring joins against."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardpulse.operators.documents import TIME_TO_LIVE, to_documents
from cardpulse.operators.frames import create_local_df, union_by_name
from cardpulse.operators.versions import RECENCY_ORDER
from cardpulse.sources.schemas import FEATURE_VERSION, ONLINE_DOCUMENT
from cardpulse.sources.tables import read_table
from cardpulse.sources.versioned import KeyedTable


class OnlineFeatures(Protocol):
    """Online store interface used by the feature job, scoring and the consistency check."""

    def upsert(self, versions: DataFrame, step: int | None = None) -> int:
        """Upsert each card's document unless the store has a newer one, and return the number of keys written."""

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return ``store_key``, ``payload`` and ``expires_at`` for each key found. Input keys must be distinct."""

    def last_step(self) -> int:
        """Return the step up to which writes are skipped as replays, or -1 if there is none."""


class EvictionResult(NamedTuple):
    removed: int
    kept: int


class OnlineStore:
    """Online store that tracks each document's hour and batch, so an older version never overwrites a newer one.

    Upserts delete nothing unless ``evict`` is set, in which case they periodically compact the store and drop
    documents that had expired by the latest ``emitted_at`` of the incoming versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_to_live: timedelta = TIME_TO_LIVE,
        evict: bool = False,
    ) -> None:
        self.table = KeyedTable(spark, path, ["store_key"], newest_by=RECENCY_ORDER)
        self.time_to_live = time_to_live
        self.evict = evict

    def last_step(self) -> int:
        return self.table.last_step()

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Look up documents, filtering by key before merging versions. Also supports a plain Parquet dump."""
        return read_table(
            self.table.spark, self.table.folder.path, ONLINE_DOCUMENT, keys_df
        )

    def read(self) -> DataFrame:
        """Read all entries as a key-value dump, empty before the first write. Callers must filter expired entries."""
        if not self.table.exists():
            return create_local_df(self.table.spark, ONLINE_DOCUMENT, [])
        return self.table.read().select(*ONLINE_DOCUMENT.names)

    def upsert(self, versions: DataFrame, step: int | None = None) -> int:
        """Upsert a document for each card in ``versions`` and return the number of keys written."""
        is_unexpired = None
        if self.evict:
            is_unexpired = F.coalesce(
                F.col("expires_at") > versions.agg(F.max("emitted_at")).scalar(),
                F.lit(True),
            )
        return self.table.upsert(
            to_documents(versions, time_to_live=self.time_to_live), step, is_unexpired
        )

    def overwrite(self, versions: DataFrame) -> int:
        """Like :meth:`upsert`, but replace stored documents even if they are newer. Rewrites the whole store."""
        documents = to_documents(versions, time_to_live=self.time_to_live)
        if count := documents.count():
            unchanged_df = (
                self.table.read().join(documents, "store_key", "left_anti")
                if self.table.exists()
                else None
            )
            self.table.replace(union_by_name(documents, unchanged_df))
        return count

    def sweep(self, as_of: datetime) -> EvictionResult:
        """Compact the store, evicting keys that had expired by ``as_of`` and dropping all superseded versions."""
        observation = Observation()
        is_expired = F.col("expires_at") <= F.lit(as_of)
        stored_df = self.table.read().observe(observation, F.count("*").alias("keys"))
        retained_count = self.table.replace(
            stored_df.where(~F.coalesce(is_expired, F.lit(False)))
        )
        return EvictionResult(observation.get["keys"] - retained_count, retained_count)

    def rebuild(self, versions: DataFrame, as_of: datetime) -> int:
        """Overwrite the store with the documents that were current and unexpired at ``as_of``."""
        documents = to_documents(versions, as_of, self.time_to_live)
        return self.table.replace(documents.where(F.col("expires_at") > F.lit(as_of)))

    def restore(self, dump_df: DataFrame) -> int:
        """Overwrite the store with a dump. Restored documents have no version, so any upsert supersedes them."""
        null_version_columns = {
            name: F.lit(None).cast(FEATURE_VERSION[name].dataType)
            for name in RECENCY_ORDER
        }
        return self.table.replace(
            dump_df.select(*ONLINE_DOCUMENT.names).withColumns(null_version_columns)
        )
