"""Helpers for reading and writing whole tables by location."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardpulse.operators.frames import require_columns
from cardpulse.session import run_concurrently
from cardpulse.sources.files import Folder
from cardpulse.sources.schemas import TABLE_SCHEMAS
from cardpulse.sources.versioned import WRITE, VersionedTable


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    matching: DataFrame | None = None,
) -> DataFrame:
    """Read plain Parquet or the latest snapshot of a versioned table.

    If ``schema`` is given, select only its columns and raise an error listing any that are missing.
    ``matching`` filters rows with a semi-join on all of its columns, before versions are merged.
    """
    table = VersionedTable(spark, location)
    if table.exists():
        df = table.read(matching=matching)
    else:
        df = _read_plain_parquet(table.folder)
        df = (
            df if matching is None else df.join(matching, matching.columns, "left_semi")
        )
    if schema is None:
        return df
    require_columns(df, schema.names, f"The table at {location}")
    return df if df.columns == schema.names else df.select(*schema.names)


def _read_plain_parquet(folder: Folder) -> DataFrame:
    """Read the Parquet files in a folder, ignoring those left by uncommitted versioned writes."""
    names = [name for name in folder.names() if not name.startswith(("_", "."))]
    unversioned_paths = [
        f"{folder.path}/{name}" for name in names if not name.startswith(f"{WRITE}=")
    ]
    if not unversioned_paths:
        raise FileNotFoundError(f"No table at {folder.path}")
    if len(unversioned_paths) == len(names):
        return folder.spark.read.parquet(folder.path)
    return folder.spark.read.option("basePath", folder.path).parquet(*unversioned_paths)


def write_table(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically overwrite the table at ``location`` with ``rows``, then read it back and return it."""
    table = VersionedTable(rows.sparkSession, location)
    table.replace(rows, partition_by=partition_by)
    return table.read()


def write_tables(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Write several tables concurrently. ``tables`` maps each location to its DataFrame."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *[partial(write_table, df, location) for location, df in tables.items()]
    )


def input_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from a data directory."""
    return read_table(spark, input_location(data_dir, name), TABLE_SCHEMAS.get(name))
