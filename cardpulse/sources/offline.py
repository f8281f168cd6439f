"""Offline feature store: an append-only history of feature versions, backed by Parquet or a warehouse table."""

from __future__ import annotations

import logging
import secrets
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from cardpulse.features import FEATURES
from cardpulse.operators.frames import require_columns, create_local_df
from cardpulse.operators.versions import VERSION_KEY, with_event_date
from cardpulse.sources.files import Folder
from cardpulse.sources.schemas import FEATURE_VERSION, layout
from cardpulse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

WAREHOUSE = "warehouse"
PARTITION = "event_date"
# Warehouse tables in these formats are partitioned by date; other formats manage their own storage layout.
_FILE_FORMATS = ("parquet", "orc", "delta", "iceberg")
# ``backfill`` identifies the backfill that wrote a version and is null for versions written by the stream.
STORED_VERSION = StructType(
    [*FEATURE_VERSION, *layout(backfill=StringType(), event_date=DateType())]
)


class FeatureHistory(ABC):
    """Base class for stores of unique, immutable feature versions. Supports one writer at a time."""

    spark: SparkSession

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read versions with an ``event_date`` in the inclusive range. None leaves that end unbounded."""

    @abstractmethod
    def _save(self, writer: DataFrameWriter) -> None: ...

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Hook for repartitioning rows before a write. Does nothing by default."""
        return df

    def last_batch_id(self) -> int:
        """Return the highest stored batch id, or -1 if there is none."""
        max_batch_id = (
            self.read().agg(F.max("batch_id")).first()[0] if self.exists() else None
        )
        return -1 if max_batch_id is None else max_batch_id

    def append(self, versions: DataFrame, deduplicate: bool = True) -> int:
        """Append versions that are not already stored and return the number of rows written.

        The write is idempotent, and retrying a partial write completes it. Disable ``deduplicate`` only if
        the input is known to have no duplicates.
        """
        deduped_df = versions.distinct() if deduplicate else versions
        return self.append_new(
            self._not_stored(deduped_df, versions) if self.exists() else deduped_df
        )

    def append_new(self, versions: DataFrame) -> int:
        """Append versions without reading the store. The caller must ensure they are distinct and new."""
        require_columns(versions, FEATURE_VERSION.names, "A write to the offline store")
        observation = Observation()
        df = self._arranged(with_event_date(versions).to(STORED_VERSION))
        self._save(
            _create_append_writer(df.observe(observation, F.count("*").alias("rows")))
        )
        return observation.get["rows"]

    def _not_stored(self, deduped_df: DataFrame, versions: DataFrame) -> DataFrame:
        """Anti-join ``deduped_df`` against the store, scanning only the date and batch range of ``versions``."""
        bounds = [
            agg_fn(column)
            for column in (F.unix_date(PARTITION), "batch_id")
            for agg_fn in (F.min, F.max)
        ]
        min_day, max_day, min_batch, max_batch = (
            with_event_date(versions).agg(*bounds).first()
        )
        if min_day is None:
            return versions
        stored_df = self.read(_to_date_bound(min_day), _to_date_bound(max_day)).where(
            F.col("batch_id").between(min_batch, max_batch)
        )
        # Struct equality is null-safe per field, so versions with a null card id match too.
        join_key = F.struct(*VERSION_KEY)
        return deduped_df.join(
            stored_df.select(join_key.alias("stored")),
            join_key == F.col("stored"),
            "left_anti",
        )


class OfflineStore(FeatureHistory):
    """Feature history stored as Parquet in ``event_date=YYYY-MM-DD`` partitions under one root path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        return self.folder.exists()

    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the inclusive date range, pruning other partitions before their files are listed."""
        root = self.folder.path
        if not self.exists():
            raise FileNotFoundError(f"No offline store at {root}")
        partition_paths = [
            f"{root}/{PARTITION}={day}"
            for day in self.folder.partitions(PARTITION)
            if _parse_date_parts(start_date or day)
            <= _parse_date_parts(day)
            <= _parse_date_parts(end_date or day)
        ]
        if not partition_paths:
            return create_local_df(self.spark, STORED_VERSION, [])
        return (
            self.spark.read.schema(STORED_VERSION)
            .option("basePath", root)
            .parquet(*partition_paths)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by date so that small partitions get one file and large ones are split."""
        return df.hint("rebalance", PARTITION)

    def _save(self, writer: DataFrameWriter) -> None:
        writer.partitionBy(PARTITION).parquet(self.folder.path)


@dataclass(frozen=True)
class WarehouseTable(FeatureHistory):
    """Feature history stored as a table in any of the session's catalogs, created on the first write."""

    spark: SparkSession
    name: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, prefix: str = "spark.cardpulse.warehouse"
    ) -> WarehouseTable:
        """Build from ``<prefix>.table``, ``<prefix>.format`` and ``<prefix>.option.*`` in the session config."""
        conf = spark.conf.getAll
        option_prefix = f"{prefix}.option."
        if f"{prefix}.table" not in conf:
            raise ValueError(f"Set {prefix}.table to the name of the warehouse table.")
        options = {
            key.removeprefix(option_prefix): value
            for key, value in conf.items()
            if key.startswith(option_prefix)
        }
        return cls(
            spark,
            conf[f"{prefix}.table"],
            conf.get(f"{prefix}.format", cls.format),
            options,
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        return _filter_date_range(
            self.spark.read.options(**self.options).table(self.name),
            start_date,
            end_date,
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", PARTITION) if self.format in _FILE_FORMATS else df

    def _save(self, writer: DataFrameWriter) -> None:
        partition_by = PARTITION if self.format in _FILE_FORMATS else None
        writer.options(**self.options).saveAsTable(
            self.name, self.format, partitionBy=partition_by
        )


def _filter_date_range(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    if start_date:
        df = df.where(F.col(PARTITION) >= start_date.isoformat())
    return df.where(F.col(PARTITION) <= end_date.isoformat()) if end_date else df


def _to_date_bound(days_since_epoch: int) -> date | None:
    """Convert epoch days to a date, or None on overflow, which events at the end of the year 9999 can cause."""
    try:
        return date(1970, 1, 1) + timedelta(days_since_epoch)
    except OverflowError:
        return None


def _parse_date_parts(day: date | str) -> tuple[int, ...]:
    """Parse a date into (year, month, day), supporting signed and five-digit years."""
    return tuple(map(int, str(day).rsplit("-", 2)))


def _create_append_writer(df: DataFrame) -> DataFrameWriter:
    # A unique attempt id prevents this write from committing files left behind by a killed job.
    attempt_id = secrets.randbelow(2**31 - 1) + 1
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def open_history(spark: SparkSession, location: str) -> FeatureHistory:
    """Open the store at a path, or the table in the session config if ``location`` is ``warehouse``."""
    return (
        WarehouseTable.from_settings(spark)
        if location == WAREHOUSE
        else OfflineStore(spark, location)
    )


def read_history(
    spark: SparkSession,
    location: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read a date range from a store. Without a range, read the full history regardless of storage layout."""
    if location != WAREHOUSE and (table := VersionedTable(spark, location)).exists():
        return _add_missing_columns(
            _filter_date_range(table.read(), start_date, end_date)
        )
    if start_date or end_date or location == WAREHOUSE:
        return open_history(spark, location).read(start_date, end_date)
    return read_with_merged_schema(spark, location)


def read_with_merged_schema(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all Parquet files under ``root``, merging their schemas by column name.

    Columns missing from older files are read as null. Raises if there are no files, or if a
    feature column is missing from the merged schema.
    """
    if not Folder(spark, root).exists():
        raise FileNotFoundError(f"No offline store at {root}")
    try:
        df = spark.read.parquet(
            root, mergeSchema=True, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise FileNotFoundError(f"The offline store at {root} is empty") from error
    require_columns(df, FEATURES, f"The offline store at {root}")
    log.info(
        "Loaded %d rows from %d files under %s", df.count(), len(df.inputFiles()), root
    )
    return _add_missing_columns(df)


def _add_missing_columns(df: DataFrame) -> DataFrame:
    missing_columns = [
        column
        for column in FEATURE_VERSION
        if column.name not in (*df.columns, *VERSION_KEY)
    ]
    return df.withColumns(
        {column.name: F.lit(None).cast(column.dataType) for column in missing_columns}
    )
