"""Feature profiling: summary statistics, correlations and per-class distributions.

Null and non-finite values are ignored throughout.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.features import FEATURES, LABEL
from cardpulse.functions.summaries import Moments, merge
from cardpulse.functions.values import finite_or_null, explode_structs, record
from cardpulse.operators.frames import create_dimension_df, union_by_name
from cardpulse.operators.order_statistics import quantile, rank_values
from cardpulse.operators.validation import is_labelled

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Kernels are truncated this many bandwidths from their centre, where they are below 1e-21 of their peak.
_KERNEL_RADIUS = 10
# Bin width as a fraction of the bandwidth. Binning changes a density by at most 0.31%.
_KERNEL_BIN_WIDTH = 1 / 64


def unpivot_features(df: DataFrame, columns: Sequence[str], *id_cols: str) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value``, replacing non-finite values with null."""
    feature_structs = [
        record(feature=F.lit(name), value=finite_or_null(name)) for name in columns
    ]
    return df.select(*id_cols, explode_structs(feature_structs))


def exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with counts, mean, sample standard deviation, min, max and exact quartiles."""
    ranked = rank_values(unpivot_features(df, columns), ["feature"], "value")
    value, frequency = F.col("value"), F.col("n")
    moments = Moments("value")
    weighted = ranked.withColumns(moments.of_repeated(value, frequency))
    profile = (
        union_by_name(
            weighted, create_dimension_df(df.sparkSession, "feature", columns)
        )
        .groupBy("feature")
        .agg(
            *merge(moments.summaries(value)),
            F.sum(F.when(value.isNull(), frequency)).alias("n_missing"),
            *[
                quantile("value", probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
        )
    )
    return profile.select(
        F.col("feature").alias("column_name"),
        F.zeroifnull(moments.count()).alias("n_values"),
        F.zeroifnull("n_missing").alias("n_missing"),
        moments.mean().alias("mean_value"),
        moments.stddev().alias("std_value"),
        moments.min().alias("min_value"),
        *QUARTILES,
        moments.max().alias("max_value"),
    )


def approx_profile(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str] = FEATURES,
    accuracy: int = 1_000,
) -> DataFrame:
    """Profile each group in one pass; quartiles have a relative rank error of at most ``1 / accuracy``."""
    values = unpivot_features(df, columns, *group_cols).where(F.isnotnull("value"))
    quartiles = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return values.groupBy(*group_cols, "feature").agg(
        F.count("*").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        *[quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
        F.max("value").alias("max_value"),
    )


def correlations(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of columns, using pairwise-complete rows.

    Rows are aggregated by null pattern in one pass. Each pair then merges the groups where both columns are present.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    finite_df = df.select(*[finite_or_null(name).alias(name) for name in columns])
    column_stats = {
        c: record(mean=F.avg(c), variance=F.var_pop(c), low=F.min(c), high=F.max(c))
        for c in columns
    }
    per_null_pattern = finite_df.groupBy(*map(F.isnull, columns)).agg(
        F.count("*").alias("n"),
        F.array(
            *[
                record(
                    x=column_stats[a], y=column_stats[b], covariance=F.covar_pop(a, b)
                )
                for a, b in pairs
            ]
        ).alias("pairs"),
    )
    partial_stats = (
        per_null_pattern.select("n", F.posexplode("pairs").alias("pair", "part"))
        .select("n", "pair", "part.*")
        .dropna()
    )
    pooled_mean_sql = (
        "sum(n * {0}.mean) OVER (PARTITION BY pair) / sum(n) OVER (PARTITION BY pair)"
    )
    centred = partial_stats.withColumns(
        {
            f"d{side}": F.expr(f"{side}.mean - {pooled_mean_sql.format(side)}")
            for side in "xy"
        }
    )
    has_variance = F.expr("min(x.low) < max(x.high) AND min(y.low) < max(y.high)")
    coefficient = F.try_divide(
        F.expr("sum(n * (covariance + dx * dy))"),
        F.expr(
            "sqrt(sum(n * (x.variance + dx * dx))) * sqrt(sum(n * (y.variance + dy * dy)))"
        ),
    )
    per_pair = (
        union_by_name(
            centred, create_dimension_df(df.sparkSession, "pair", range(len(pairs)))
        )
        .groupBy("pair")
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_rows"),
            F.when(has_variance, coefficient).alias("correlation"),
        )
    )
    names = F.lit([list(pair) for pair in pairs])[F.col("pair")]
    symmetric = per_pair.withColumn(
        "names", F.explode(F.array_distinct(F.array(names, F.reverse(names))))
    )
    feature_a = F.col("names")[0]
    feature_b = F.col("names")[1]
    correlation = F.col("correlation")
    # Correct floating-point error: the diagonal must be exactly 1 and every coefficient within [-1, 1].
    is_perfect = (feature_a == feature_b) | (F.abs(correlation) > 1)
    return symmetric.select(
        feature_a.alias("feature_a"),
        feature_b.alias("feature_b"),
        "n_rows",
        F.when(is_perfect, F.signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


def _unpivot_labelled_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_features(df.where(is_labelled()), columns, LABEL).where(
        F.isnotnull("value")
    )


def class_histograms(
    df: DataFrame, columns: Sequence[str] = FEATURES, n_bins: int = 20
) -> DataFrame:
    """Compute histograms with the same equal-width bins for both classes; ``class_share`` sums to 1 per class."""
    values = _unpivot_labelled_features(df, columns)
    # One row per column, so small enough to broadcast at any scale.
    bounds = values.groupBy("feature").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    low = F.col("low")
    value_range = F.col("high") - F.col("low")
    bin_index = F.zeroifnull(
        F.floor(F.try_divide(n_bins * (F.col("value") - low), value_range))
    )
    binned = (
        values.join(F.broadcast(bounds), "feature")
        .groupBy(
            "feature",
            LABEL,
            F.least(bin_index, F.lit(n_bins - 1)).cast("int").alias("bin_no"),
            "low",
            "high",
        )
        .agg(F.count("*").alias("n_rows"))
    )
    return binned.select(
        "feature",
        LABEL,
        "bin_no",
        (low + F.col("bin_no") * value_range / n_bins).alias("bin_start"),
        "n_rows",
        (
            F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("feature", LABEL))
        ).alias("class_share"),
    )


def class_densities(
    df: DataFrame, columns: Sequence[str] = FEATURES, n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per column and class, using Scott's rule for the bandwidth.

    Values are binned first, and each bin only contributes to nearby grid points, so the cost of
    evaluating the kernels does not grow with the row count.
    """
    group_cols = ["feature", LABEL]
    values = _unpivot_labelled_features(df, columns)
    bandwidth = F.col("bandwidth")
    start = F.col("start")
    step = F.col("step")
    scott_bandwidth = F.stddev("value") * F.pow(F.count("*"), -0.2)
    # Two rows per column, so small enough to broadcast at any scale.
    grids = (
        values.groupBy(*group_cols)
        .agg(
            F.when(F.min("value") < F.max("value"), scott_bandwidth).alias("bandwidth"),
            (F.min("value") - 3 * scott_bandwidth).alias("start"),
            (
                (F.max("value") - F.min("value") + 6 * scott_bandwidth) / (n_points - 1)
            ).alias("step"),
            F.count("*").alias("n_values"),
        )
        .where(bandwidth > 0)
    )
    bins = (
        values.join(F.broadcast(grids), group_cols)
        .groupBy(
            *grids.columns,
            F.floor((F.col("value") - start) / (bandwidth * _KERNEL_BIN_WIDTH)),
        )
        .agg(F.count("*").alias("weight"), F.avg("value").alias("centre"))
    )

    # The range is rounded outwards, so it is never empty.
    offset = F.col("centre") - start
    radius = _KERNEL_RADIUS * bandwidth
    nearby_points = F.sequence(
        F.greatest(F.floor((offset - radius) / step), F.lit(0)).cast("int"),
        F.least(F.ceil((offset + radius) / step), F.lit(n_points - 1)).cast("int"),
    )
    x_value = start + F.col("point_no") * step
    distance = (x_value - F.col("centre")) / bandwidth
    kernel_sums = (
        bins.withColumn("point_no", F.explode(nearby_points))
        .groupBy(*group_cols, "point_no")
        .agg(F.sum(F.col("weight") * F.exp(-distance * distance / 2)).alias("mass"))
    )
    grid_points = grids.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    density = F.zeroifnull("mass") / (
        F.col("n_values") * bandwidth * math.sqrt(2 * math.pi)
    )
    return grid_points.join(kernel_sums, [*group_cols, "point_no"], "left").select(
        *group_cols,
        "point_no",
        "bandwidth",
        x_value.alias("x_value"),
        density.alias("density"),
    )
