"""The training job: fit, evaluate and save a model using the offline store and the labels."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.features import FEATURES, LABEL, input_vector
from cardpulse.jobs.scoring import load_deployed_model
from cardpulse.jobs.stores import backfill
from cardpulse.models.fitting import Boosting, FittedTrees, fit_boosted_trees
from cardpulse.models.trees import BoostedTrees, ModelError, load_model
from cardpulse.operators import classification, ranking
from cardpulse.operators.classes import SEED, stratified_split
from cardpulse.operators.frames import require_columns
from cardpulse.operators.validation import accepted, check_transactions
from cardpulse.operators.versions import training_set
from cardpulse.session import create_scratch_folder
from cardpulse.sources.offline import FeatureHistory
from cardpulse.sources.schemas import FRAUD_LABEL
from cardpulse.sources.tables import write_table
from cardpulse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# The fitted and reloaded models sum the same leaf values, so scores should differ only by rounding error.
_SCORE_TOLERANCE = 1e-12


class TrainingResult(NamedTuple):
    model: BoostedTrees
    scores: DataFrame
    roc_auc: float | None
    average_precision: float | None


def write_training_set(
    labels: DataFrame, history: DataFrame, output_path: str
) -> tuple[DataFrame, int]:
    """Write the point-in-time training set and return it with the number of labels that have features."""
    training_df = write_table(training_set(labels, history), output_path)
    matched_count, total_count = training_df.agg(
        F.count("window_start"), F.count("*")
    ).first()
    log.info("%d of %d labels have features", matched_count, total_count)
    return training_df, matched_count


def training_set_from_archive(
    archive: DataFrame, store: FeatureHistory, quarantine_path: str, output_path: str
) -> DataFrame:
    """Run a historical backfill, then join each valid archived label to the features of completed days."""
    backfill(archive, store, quarantine_path, historical=True)
    labels = accepted(check_transactions(archive)).select(*FRAUD_LABEL.names)
    return write_training_set(labels, store.read(), output_path)[0]


def write_split(
    df: DataFrame, id_column: str, output_path: str, seed: int = SEED
) -> DataFrame:
    """Write the labelled rows to the partitions ``split_name=train`` and ``split_name=test``."""
    columns = [id_column, *FEATURES, LABEL]
    require_columns(df, columns, "The training set")
    return write_table(
        stratified_split(df.select(*columns), id_column, seed=seed),
        output_path,
        ["split_name"],
    )


def part(df: DataFrame, split_name: str) -> DataFrame:
    return df.where(F.col("split_name") == split_name)


def save_model(
    fitted: FittedTrees, model_path: str, check_on: DataFrame
) -> BoostedTrees:
    """Save the model and its feature order, replacing the previous model, and return the reloaded model.

    A temporary copy is validated first; the model is not deployed if reloading changes any score on ``check_on``.
    """
    spark = check_on.sparkSession
    registry = VersionedTable(spark, model_path)
    artifact = fitted.artifact(spark, model_id=registry.last_step() + 2)
    candidate = write_table(artifact, create_scratch_folder(spark, "candidate"))
    reloaded = load_model(candidate)
    score_diff = F.abs(
        F.col("score") - reloaded.probability(input_vector(reloaded.feature_columns))
    )
    mismatch_count = (
        fitted.score(check_on.select(*FEATURES))
        .where(score_diff > _SCORE_TOLERANCE)
        .count()
    )
    if mismatch_count:
        raise ModelError(
            f"Saving and loading the model changes {mismatch_count} scores."
        )
    registry.replace(candidate)
    return load_deployed_model(spark, model_path)


def train(
    history: DataFrame,
    labels: DataFrame,
    model_path: str,
    params: Boosting = Boosting(),
) -> TrainingResult:
    """Fit boosted trees on 80% of the point-in-time training set, save the model, and evaluate it on the rest."""
    if history.isEmpty():
        raise ValueError(
            "The offline store is empty; run the feature job or a backfill first."
        )
    scratch_dir = create_scratch_folder(history.sparkSession, "training")
    training_df, matched_count = write_training_set(
        labels, history, f"{scratch_dir}/frame"
    )
    if not matched_count:
        raise ValueError(
            "No label has features that were known at its time; backfill the archive as historical."
        )
    split = write_split(training_df, "txn_id", f"{scratch_dir}/split", params.seed)
    model = save_model(
        fit_boosted_trees(part(split, "train"), "txn_id", params),
        model_path,
        part(split, "test"),
    )

    score = model.probability(input_vector(model.feature_columns)).alias("score")
    scores = write_table(
        split.select("txn_id", LABEL, "split_name", score),
        f"{scratch_dir}/scores",
        ["split_name"],
    )
    test_scores = part(scores, "test")
    metrics = ranking.ranking_summary(
        ranking.operating_points(test_scores, ["split_name"]), []
    ).first()
    log.info(
        "Test ROC-AUC %s, average precision %s",
        metrics.roc_auc,
        metrics.average_precision,
    )
    for line in classification.format_classification_report(
        classification.classification_report(test_scores, []), []
    ):
        log.info("%s", line)
    return TrainingResult(model, scores, metrics.roc_auc, metrics.average_precision)
