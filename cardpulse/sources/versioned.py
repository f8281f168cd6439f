"""Parquet tables with atomic, idempotent writes.

Each write goes to a new subfolder and becomes visible only once its commit marker exists, so readers
never see a partial write and an interrupted job leaves the previous snapshot readable. Writes carry an
increasing step number; a step at or below the last committed one is skipped, which makes it safe to
replay a micro-batch or rerun a daily job. A table supports one writer at a time.

Small appends are compacted together, and the results are compacted once more, so an append never rewrites
the whole table. Superseded folders are kept for a retention period to protect in-flight readers. They are
then deleted only if the current run wrote them; folders from other runs are never deleted.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardpulse.operators.frames import latest_per_key
from cardpulse.sources.files import Folder

# The subfolders are named like partitions of this column.
WRITE = "table_write"

_COMMIT_MARKERS_FOLDER = "_committed"
_SCHEMA_FILE = "_layout.json"
_STEP = "_step"
# Ordered by level: a write supersedes earlier writes of a lower level, and "replace" supersedes all earlier writes.
_WRITE_MODES = ("append", "merge", "remerge", "replace")

COMPACT_AFTER = 30
RETENTION_PERIOD = timedelta(hours=1)


class _Write(NamedTuple):
    step: int
    level: int
    name: str


class VersionedTable:
    """A table that supports atomic appends and full overwrites."""

    keys: Sequence[str] = ()
    newest_by: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_after: int = COMPACT_AFTER,
        retain: timedelta = RETENTION_PERIOD,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.compact_after = compact_after
        self.retain = retain
        # Maps each folder written by this instance to the time it was superseded, or None while it is active.
        self._made_here: dict[str, float | None] = {}
        self._last_written: int | None = None

    def last_step(self) -> int:
        """Return the step of the last committed write, or -1 if there is none."""
        return max((write.step for write in self._writes()), default=-1)

    def exists(self, before: int | None = None) -> bool:
        return bool(self._writes(before))

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        since: int = 0,
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding step ``before``.

        ``matching`` filters rows with a semi-join on all of its columns, and
        ``since`` limits the read to writes at or after that step.
        """
        return self._read(
            [write for write in self._writes(before) if write.step >= since], matching
        )

    def superseded(self) -> list[str]:
        """Return the paths of superseded folders, for a retention policy to delete."""
        active = {write.name for write in self._writes()}
        return [
            f"{self.folder.path}/{name}"
            for name in self.folder.names(_COMMIT_MARKERS_FOLDER)
            if name not in active
        ]

    def _read(
        self, writes: Sequence[_Write], matching: DataFrame | None = None
    ) -> DataFrame:
        if not writes:
            raise FileNotFoundError(f"No table has been written at {self.folder.path}")
        metadata = json.loads(
            self.folder.read_text(f"{writes[-1].name}/{_SCHEMA_FILE}")
        )
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"])).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(
            *[f"{self.folder.path}/{write.name}" for write in writes]
        ).drop(WRITE)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(*df.columns)
        if metadata["keys"] and len(writes) > 1:
            df = latest_per_key(df, metadata["keys"], [*metadata["newest_by"], _STEP])
        return df.drop(_STEP)

    def partitions(self, column: str, since: int = 0) -> set[str]:
        """Return the partition values of ``column``, as strings, for writes at or after step ``since``."""
        writes = (write for write in self._writes() if write.step >= since)
        return {
            value
            for write in writes
            for value in self.folder.partitions(column, write.name)
        }

    def append(
        self, df: DataFrame, step: int | None = None, partition_by: Sequence[str] = ()
    ) -> int:
        """Append ``df`` and return its row count, or 0 if the step was already committed."""
        step = self._due(step)
        if step is None:
            return 0
        for level, mode in enumerate(_WRITE_MODES[1:-1]):
            candidates = [write for write in self._writes() if write.level == level]
            if len(candidates) < max(self.compact_after, 2):
                break
            self._commit(
                self._read(candidates).hint("rebalance", *partition_by),
                candidates[-1].step,
                mode,
                partition_by,
            )
        observation = Observation()
        self._commit(_observe_row_count(df, observation), step, "append", partition_by)
        return observation.get["rows"]

    def replace(
        self, df: DataFrame, step: int | None = None, partition_by: Sequence[str] = ()
    ) -> int:
        """Overwrite the table with ``df`` and return its row count, or 0 if the step was already committed."""
        step = self._due(step)
        if step is None:
            return 0
        observation = Observation()
        self._commit(_observe_row_count(df, observation), step, "replace", partition_by)
        return observation.get["rows"]

    def _due(self, step: int | None) -> int | None:
        if (
            step is not None
            and self._last_written is not None
            and step > self._last_written
        ):
            return step
        next_step = self.last_step() + 1
        if step is None:
            return next_step
        return step if step >= next_step else None

    def _commit(
        self, df: DataFrame, step: int, mode: str, partition_by: Sequence[str] = ()
    ) -> None:
        if self.keys:
            df = df.withColumn(_STEP, F.lit(step).cast("long"))
        name = f"{WRITE}={step:012d}-{mode}-{uuid.uuid4().hex}"
        df.write.parquet(
            f"{self.folder.path}/{name}", partitionBy=list(partition_by) or None
        )
        metadata = {
            "schema": df.schema.jsonValue(),
            "keys": self.keys,
            "newest_by": self.newest_by,
        }
        self.folder.write_text(f"{name}/{_SCHEMA_FILE}", json.dumps(metadata))
        self.folder.create(f"{_COMMIT_MARKERS_FOLDER}/{name}")
        self._made_here[name] = None
        self._last_written = step
        self.release()

    def release(self) -> None:
        """Delete folders written by this instance that have been superseded for at least ``retain``."""
        now = time.monotonic()
        active = {write.name for write in self._writes()}
        for name, superseded_at in list(self._made_here.items()):
            if superseded_at is None and name not in active:
                self._made_here[name] = now
            elif (
                superseded_at is not None
                and now - superseded_at >= self.retain.total_seconds()
            ):
                self.folder.remove(f"{_COMMIT_MARKERS_FOLDER}/{name}")
                self.folder.remove(name)
                del self._made_here[name]

    def _writes(self, before: int | None = None) -> list[_Write]:
        """Return the committed writes that have not been superseded."""
        markers = (
            (name, *name.removeprefix(f"{WRITE}=").split("-"))
            for name in self.folder.names(_COMMIT_MARKERS_FOLDER)
        )
        active: list[_Write] = []
        for write in sorted(
            _Write(int(step), _WRITE_MODES.index(mode), name)
            for name, step, mode, _ in markers
        ):
            if before is not None and write.step >= before:
                break
            while active and (
                active[-1].level < write.level or _WRITE_MODES[write.level] == "replace"
            ):
                active.pop()
            active.append(write)
        return active


class KeyedTable(VersionedTable):
    """A merge-on-read table with one current row per key. Keys must be unique within each write.

    An upsert appends only the changed rows. Reads select the latest row per key, ordered
    by ``newest_by`` with ties going to the last write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        compact_after: int = COMPACT_AFTER,
        retain: timedelta = RETENTION_PERIOD,
    ) -> None:
        super().__init__(spark, path, compact_after, retain)
        self.keys = list(keys)
        self.newest_by = list(newest_by)

    def is_due_for_compaction(self) -> bool:
        return len(self._writes()) >= self.compact_after

    def upsert(
        self, df: DataFrame, step: int | None = None, keep: Column | None = None
    ) -> int:
        """Upsert changed rows and return their count, or 0 if the step was already committed.

        If a ``keep`` predicate is given, every ``compact_after``-th write rewrites the table with only matching rows.
        """
        step = self._due(step)
        if step is None:
            return 0
        if keep is None or not self.is_due_for_compaction():
            return self.append(df, step)
        stored_df = self.read().withColumn("_changed", F.lit(False))
        combined_df = df.withColumn("_changed", F.lit(True)).unionByName(stored_df)
        observation = Observation()
        latest_df = latest_per_key(
            combined_df, self.keys, [*self.newest_by, "_changed"]
        ).observe(observation, F.count_if("_changed").alias("rows"))
        self._commit(
            (latest_df if keep is None else latest_df.where(keep)).drop("_changed"),
            step,
            "replace",
        )
        return observation.get["rows"]


def _observe_row_count(df: DataFrame, observation: Observation) -> DataFrame:
    return df.observe(observation, F.count("*").alias("rows"))
