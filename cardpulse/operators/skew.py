"""Data skew handling: detect hot keys that are too large for one task and split them into slices.

As with Spark's range partitioning, both steps are based on a sample. The sample only affects how work
is partitioned: every row is processed, and results do not depend on which rows were sampled.
It can therefore be drawn from a similarly distributed DataFrame that is cheaper to read, such as a
table before deduplication.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.values import ColumnOrName
from cardpulse.session import get_parallelism

# A key with more rows than this setting is split over several tasks.
ROWS_PER_KEY_SETTING = "spark.cardpulse.rowsPerKey"
ROWS_PER_KEY = 50_000

SLICE = "_slice"

# Adds the ``SLICE`` column: null for unsliced keys, otherwise increasing with the sort order within the key.
Slicer = Callable[[DataFrame], DataFrame]

_SLICES_PER_TASK = 16
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 50
_SEED = 0


def rows_per_key(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, str(ROWS_PER_KEY)))


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices, enough for hash partitioning to balance the tasks."""
    return min(_SLICES_PER_TASK * get_parallelism(spark), _MAX_SLICES)


def key_hash(keys: Sequence[ColumnOrName]) -> Column:
    return F.xxhash64(F.lit(_SEED), *keys)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Return the estimated row count of each hot key, keyed by :func:`key_hash`.

    At most :func:`get_max_slices` keys are returned. Any key beyond that limit holds a small fraction
    of the average rows per task, so it is safe to leave unsliced.
    """
    spark = df.sparkSession
    threshold = rows_per_key(spark)
    fraction = min(_SAMPLES_PER_SLICE / threshold, 1.0)
    sample_counts = df.sample(fraction, _SEED).groupBy(key_hash(keys)).count()
    hot_keys = sample_counts.where(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    return {
        key: count / fraction for key, count in hot_keys.take(get_max_slices(spark))
    }


def slice_hot_keys(df: DataFrame, keys: Sequence[str], order_col: str) -> Slicer | None:
    """Return a slicer that splits hot keys at quantiles of ``order_col``, or None if there are no hot keys.

    ``order_col`` must be a timestamp or numeric column. Slices are evenly sized even if most of a key's
    rows fall in one short burst. Rows with equal values share a slice, and nulls sort first.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return None
    sort_value = F.when(
        key_hash(keys).isin(*hot_keys),
        F.coalesce(F.col(order_col).cast("double"), F.lit(-math.inf)),
    )
    n_slices = get_max_slices(df.sparkSession)
    sample = df.sample(
        min(_SAMPLES_PER_SLICE * n_slices / sum(hot_keys.values()), 1.0), _SEED
    )
    boundaries = sample.select(sort_value.alias("_place")).approxQuantile(
        "_place", [i / n_slices for i in range(1, n_slices)], 0.25 / n_slices
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *boundaries, math.inf}),
        inputCol="_place",
        outputCol=SLICE,
    )
    return lambda target_df: bucketizer.transform(
        target_df.withColumn("_place", sort_value)
    ).drop("_place")


def slice_by(slice_expr: Column) -> Slicer:
    """Return a slicer that splits all keys by an expression known to distribute rows evenly."""
    return lambda df: df.withColumn(SLICE, slice_expr)
