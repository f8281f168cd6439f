"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cardpulse.session import create_scratch_folder, session_settings
from cardpulse.sources.files import Folder

_WRITE_SETTINGS = {
    # Shuffle files are never read again once the table is written, so free their disk space immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch sent to Python is held in several copies, all outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Split skewed join keys even if the next stage then needs an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class Scratch:
    """A temporary directory of tables, deleted when its ``with`` block exits or else when the application ends.

    Spark splits skewed join keys only if neither side comes directly from an aggregation. Operators therefore
    materialize an aggregate here before joining it back to potentially skewed rows.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = Folder(spark, create_scratch_folder(spark, purpose))
        self._numbers = count()
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove("")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        spark = self._folder.spark
        name = str(next(self._numbers))
        with session_settings(spark, _WRITE_SETTINGS):
            df.write.parquet(f"{self._folder.path}/{name}")
        table = spark.read.schema(df.schema).parquet(f"{self._folder.path}/{name}")
        self._names[table] = name
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`keep`."""
        for table in tables:
            self._folder.remove(self._names.pop(table))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a scratch table that lasts until the application ends."""
    return Scratch(df.sparkSession, purpose).keep(df)
