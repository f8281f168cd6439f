"""Exact ranks and quantiles of columns too large for one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.summaries import SumSummary, row_summaries
from cardpulse.operators.running import ScanFrame, Scan, with_running_aggregates
from cardpulse.operators.skew import slice_hot_keys


def rank_values(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *aggregates: Column,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group and distinct value, with rank counts and any additional ``aggregates``.

    ``n`` counts the rows with that value, ``n_below`` the group's rows with a smaller value and ``n_values``
    the group's non-null values. Null gets its own row and is excluded from ``n_below`` and ``n_values``.
    ``like`` is a cheaper DataFrame with a similar value distribution, used to plan the partitioning.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("n"), *aggregates
    )
    non_null_count = F.when(F.isnotnull(value_col), F.col("n"))
    n_below = SumSummary("n_below", non_null_count)
    n_values = SumSummary("n_values", non_null_count)
    ranked_df = with_running_aggregates(
        counts_df.withColumns(
            {
                "_order": F.coalesce(value_col, F.lit(-math.inf)),
                **row_summaries([n_below, n_values]),
            }
        ),
        group_cols,
        ["_order"],
        slice_hot_keys(df if like is None else like, group_cols, value_col),
        Scan([n_below], ScanFrame.PRECEDING),
        Scan([n_values], ScanFrame.ALL),
    )
    return ranked_df.drop("_order").fillna(0, [n_below.name, n_values.name])


def value_at(value_col: str, position: Column) -> Column:
    """Aggregate :func:`rank_values` output to the value at a zero-based position in sorted order."""
    return F.max(F.when(F.col("n_below") <= position, F.col(value_col)))


def quantile(value_col: str, q: float) -> Column:
    """Aggregate :func:`rank_values` output to the quantile, linearly interpolated at ``q * (n_values - 1)``."""
    position = (F.col("n_values") - 1) * q
    lower = value_at(value_col, F.floor(position))
    upper = value_at(value_col, F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))
