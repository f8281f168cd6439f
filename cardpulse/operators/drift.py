"""Measure feature drift between training and serving data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.features import FEATURES
from cardpulse.operators.frames import union_by_name
from cardpulse.operators.order_statistics import rank_values, value_at
from cardpulse.operators.profiling import unpivot_features


def population_stability_index(
    baseline_df: DataFrame,
    current_df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str] = FEATURES,
    bins: int = 10,
) -> DataFrame:
    """Compute the population stability index ``psi`` and ``n_values`` per column and group of ``current_df``.

    Bin edges are the baseline's exact quantiles. Each bin count is smoothed by adding 0.5, so the index stays
    finite for empty bins. By convention, below 0.1 is stable and above 0.25 calls for retraining.
    """
    expected_df = unpivot_features(baseline_df, columns).where(F.isnotnull("value"))
    actual_df = unpivot_features(current_df, columns, *group_cols).where(
        F.isnotnull("value")
    )
    positions = [F.expr(f"{k} * (n_values - 1) div {bins}") for k in range(1, bins)]
    # One row per column, so small enough to broadcast at any scale.
    bin_edges = (
        rank_values(expected_df, ["feature"], "value")
        .groupBy("feature")
        .agg(
            F.array(*[value_at("value", position) for position in positions]).alias(
                "edges"
            )
        )
    )
    bin_no = F.expr(" + ".join(f"int(edges[{k}] < value)" for k in range(bins - 1)))
    histograms = (
        union_by_name(expected_df.withColumn("is_baseline", F.lit(True)), actual_df)
        .join(F.broadcast(bin_edges), "feature")
        .withColumn("bin_no", bin_no)
        .groupBy(*group_cols, "feature", "is_baseline")
        .agg(
            F.count("*").alias("n_values"),
            F.array(
                *[F.expr(f"count_if(bin_no = {k}) + 0.5D") for k in range(bins)]
            ).alias("counts"),
        )
        .withColumn(
            "shares",
            F.transform("counts", lambda count: count / (F.col("n_values") + bins / 2)),
        )
    )

    def compute_bin_psi(share: Column, baseline_share: Column) -> Column:
        return (share - baseline_share) * F.log(share / baseline_share)

    baseline_shares = F.max(F.when(F.col("is_baseline"), F.col("shares"))).over(
        Window.partitionBy("feature")
    )
    psi = F.aggregate(
        F.zip_with("shares", "baseline_shares", compute_bin_psi),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return (
        histograms.withColumn("baseline_shares", baseline_shares)
        .where(F.isnull("is_baseline"))
        .select(*group_cols, "feature", "n_values", psi.alias("psi"))
    )
