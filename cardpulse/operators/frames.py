"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks the columns: {', '.join(missing)}"
        )


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and skipping ``None`` inputs."""
    input_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
    )


def create_local_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_dimension_df(
    spark: SparkSession, name: str, values: Iterable[str | int]
) -> DataFrame:
    """Create one row per dimension value, so that reports include values with no matching data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def deduplicate_by_id(
    df: DataFrame, row_id: str, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate rows that share a non-null ``row_id``; such rows are assumed to be identical.

    This adds no extra shuffle when followed by a window over the same ``partition_cols``.
    """
    previous_id = F.lag(row_id).over(
        Window.partitionBy(*partition_cols).orderBy(
            *dict.fromkeys([*order_cols, row_id])
        )
    )
    return (
        df.withColumn("_copy", previous_id == F.col(row_id))
        .where("_copy IS NOT TRUE")
        .drop("_copy")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, using map-side partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)
