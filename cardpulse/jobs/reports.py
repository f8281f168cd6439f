"""Data exploration and model evaluation reports, each written as a directory of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.features import FEATURES, LABEL, input_vector
from cardpulse.functions.decisions import PRODUCTION_THRESHOLDS
from cardpulse.functions.values import ColumnOrName, as_column, explode_structs, record
from cardpulse.jobs.training import part, write_split
from cardpulse.models.fitting import Boosting, fit_boosted_trees, fit_logistic
from cardpulse.models.trees import BoostedTrees
from cardpulse.operators import classification, profiling, ranking
from cardpulse.operators.frames import require_columns, union_by_name
from cardpulse.operators.validation import is_labelled
from cardpulse.session import create_scratch_folder, run_concurrently
from cardpulse.sources.tables import write_table, write_tables

PREVIEW_ROWS = 5

_PROFILE_METRICS = {
    "count": "n_values",
    "mean": "mean_value",
    "std": "std_value",
    "min": "min_value",
    "p25": "p25",
    "p50": "p50",
    "p75": "p75",
    "max": "max_value",
}


def _build_section(
    name: str, df: DataFrame, subject: Column, metrics: dict[str, ColumnOrName]
) -> DataFrame:
    metric_structs = [
        record(metric=F.lit(k), metric_value=as_column(v).cast("double"))
        for k, v in metrics.items()
    ]
    return df.select(
        F.lit(name).alias("section_name"),
        subject.alias("subject"),
        explode_structs(metric_structs),
    )


def explore(df: DataFrame, report_path: str) -> DataFrame:
    """Write a training frame's ``preview``, ``class_distributions`` and ``summary``; return the last."""
    require_columns(df, ["row_id", *FEATURES, LABEL], "The training frame")
    *_, summary = run_concurrently(
        df.sparkSession,
        lambda: write_table(
            df.orderBy("row_id").limit(PREVIEW_ROWS), f"{report_path}/preview"
        ),
        lambda: write_table(
            profiling.class_histograms(df), f"{report_path}/class_distributions"
        ),
        lambda: write_table(_exploration_summary(df), f"{report_path}/summary"),
    )
    return summary


def _exploration_summary(df: DataFrame) -> DataFrame:
    legitimate = F.count_if(F.col(LABEL) == 0)
    fraud = F.count_if(F.col(LABEL) == 1)
    fraud_rate = F.try_divide(fraud, legitimate + fraud)
    class_balance = df.agg(
        legitimate.alias("legitimate"),
        fraud.alias("fraud"),
        fraud_rate.alias("fraud_rate"),
    )
    return union_by_name(
        _build_section(
            "shape", df.groupBy().count(), F.lit("frame"), {"rows": "count"}
        ),
        _build_section(
            "balance",
            class_balance,
            F.lit(LABEL),
            {name: name for name in class_balance.columns},
        ),
        _build_section(
            "profile",
            profiling.exact_profile(df, [*FEATURES, LABEL]),
            F.col("column_name"),
            _PROFILE_METRICS,
        ),
        profiling.correlations(df).select(
            F.lit("correlation").alias("section_name"),
            F.col("feature_a").alias("subject"),
            F.col("feature_b").alias("metric"),
            F.col("correlation").alias("metric_value"),
        ),
    )


def evaluate(
    df: DataFrame, report_path: str, params: Boosting = Boosting()
) -> DataFrame:
    """Fit the logistic baseline and boosted trees on the same split and compare them on the test set.

    Writes ``split``, ``test_scores``, ``operating_points``, ``roc_curves``, ``precision_recall_curves``,
    ``importances``, ``calibration``, ``threshold_costs`` and ``summary``, and returns the summary.
    """
    spark, keys = df.sparkSession, ["model_name"]
    split = write_split(df, "row_id", f"{report_path}/split", params.seed)
    train = part(split, "train")
    test = part(split, "test")
    baseline, trees = run_concurrently(
        spark,
        lambda: fit_logistic(train, "row_id"),
        lambda: fit_boosted_trees(train, "row_id", params),
    )

    wide_scores = trees.score(test, "boosted").withColumn(
        "logistic", baseline.probability(input_vector(FEATURES))
    )
    scores = write_table(
        wide_scores.unpivot(
            ["row_id", LABEL], ["logistic", "boosted"], "model_name", "score"
        ),
        f"{report_path}/test_scores",
    )
    points = write_table(
        ranking.operating_points(scores, keys), f"{report_path}/operating_points"
    )
    sweep = classification.cost_sweep(scores, keys).withColumn(
        "in_production", F.col("threshold") == PRODUCTION_THRESHOLDS.flag
    )
    *_, costs = write_tables(
        {
            f"{report_path}/roc_curves": ranking.roc_points(points, keys),
            f"{report_path}/precision_recall_curves": ranking.precision_recall_points(
                points, keys
            ),
            f"{report_path}/importances": trees.importances(spark),
            f"{report_path}/calibration": ranking.calibration_bins(scores, keys),
            f"{report_path}/threshold_costs": sweep,
        }
    )

    summary = (
        ranking.ranking_summary(points, keys)
        .join(ranking.brier(scores, keys), keys)
        .join(costs.where("in_production"), keys)
        .join(classification.find_min_cost_threshold(costs, keys), keys)
        .select(
            *keys,
            F.lit(train.count()).cast("long").alias("n_train"),
            F.col("n_rows").alias("n_test"),
            F.col("n_positive").alias("test_positives"),
            *[
                "roc_auc",
                "average_precision",
                "brier",
                "tn",
                "fp",
                "fn",
                "tp",
                "best_threshold",
                "best_cost",
            ],
        )
    )
    return write_table(summary, f"{report_path}/summary")


def evaluate_by_rounds(
    df: DataFrame, model: BoostedTrees, rounds: Sequence[int]
) -> DataFrame:
    """Compute log loss and average precision on the labelled rows after each given number of boosting rounds."""
    margins = model.staged_margins(input_vector(model.feature_columns), rounds)
    staged = df.where(is_labelled()).select(
        LABEL, F.posexplode_outer(margins).alias("stage", "margin")
    )
    # Round the margins so that values differing only by floating-point error rank as ties.
    scores = staged.select(
        LABEL,
        F.lit(list(rounds))[F.col("stage")].alias("n_rounds"),
        F.rint(F.col("margin") * 1e9).alias("score"),
        ranking.log_loss(F.col("margin") * (2 * F.col(LABEL) - 1)).alias("loss"),
    )
    # Ranking scans the scores more than once, so materialize them to avoid rerunning the model.
    scores = write_table(scores, create_scratch_folder(df.sparkSession, "margins"))
    points = ranking.operating_points(scores, ["n_rounds"], F.sum("loss").alias("loss"))
    mean_loss = F.sum("loss") / F.sum(F.col("positives") + F.col("negatives"))
    summary = ranking.ranking_summary(points, ["n_rounds"], mean_loss.alias("log_loss"))
    return summary.select("n_rounds", "log_loss", "average_precision")
