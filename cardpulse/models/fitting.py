"""Train the gradient-boosted trees and the logistic regression baseline with Spark ML."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.features import FEATURES, LABEL, input_vector
from cardpulse.operators.classes import SEED, class_summary
from cardpulse.operators.frames import require_columns, create_local_df
from cardpulse.operators.ranking import log_loss
from cardpulse.operators.validation import is_labelled
from cardpulse.session import ensure_checkpoint_folder, create_scratch_folder
from cardpulse.sources.schemas import FEATURE_IMPORTANCE, MODEL_ARTIFACT

log = logging.getLogger(__name__)

# Training makes hundreds of short passes, so tasks must be large enough to amortise scheduling overhead.
LEAST_ROWS_PER_TASK = 10_000
MOST_ROWS_PER_TASK = 1_000_000
DEFAULT_PARTITIONS = 8


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted trees.

    Rows are sampled per partition, so reproducibility depends on ``partitions`` as well as the seed. The
    default partition count depends only on the row count, never on the cluster.
    """

    rounds: int = 200
    depth: int = 5
    rate: float = 0.08
    row_share: float = 0.8
    column_share: float = 0.8
    seed: int = SEED
    bins: int = 128
    partitions: int | None = None


def _prepare_examples(
    frame: DataFrame, row_id: str, weight_col: str, partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Return the labelled rows as ``features``, ``label`` and class ``weight``, along with the row count.

    Missing features get the same defaults as in scoring. Rows are partitioned and sorted by the
    unique ``row_id``, so a seeded fit samples the same rows even after a task retry.
    """
    require_columns(frame, [row_id, *FEATURES, LABEL], "The training set")
    classes = {row[LABEL]: row for row in class_summary(frame).collect()}
    if len(classes) < 2:
        raise ValueError(
            f"Training needs rows of both classes; the labels found are {sorted(classes)}."
        )
    row_count = classes[0].n_rows + classes[1].n_rows
    auto_partitions = max(
        min(row_count / LEAST_ROWS_PER_TASK, DEFAULT_PARTITIONS),
        row_count / MOST_ROWS_PER_TASK,
    )
    train_df = (
        frame.where(is_labelled())
        .repartition(partitions or math.ceil(auto_partitions), row_id)
        .sortWithinPartitions(row_id)
        .select(
            array_to_vector(input_vector(FEATURES)).alias("features"),
            F.col(LABEL).cast("double").alias("label"),
            F.when(F.col(LABEL) == 1, classes[1][weight_col])
            .otherwise(classes[0][weight_col])
            .alias("weight"),
        )
    )
    return train_df, row_count


@dataclass(frozen=True)
class FittedTrees:
    """A fitted Spark ML gradient-boosted tree model."""

    model: GBTClassificationModel

    def score(self, frame: DataFrame, column: str = "score") -> DataFrame:
        features_df = frame.withColumn(
            "features", array_to_vector(input_vector(FEATURES))
        )
        probability = vector_to_array("probability")[1]
        return self.model.transform(features_df).select(
            *frame.columns, probability.alias(column)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return normalised gain-based feature importances; rank 1 is the least important."""
        importances = self.model.featureImportances.toArray().tolist()
        sorted_indices = sorted(range(len(FEATURES)), key=lambda i: (importances[i], i))
        rows = [
            {
                "feature": FEATURES[i],
                "feature_no": i,
                "importance": importances[i],
                "importance_rank": rank,
            }
            for rank, i in enumerate(sorted_indices, start=1)
        ]
        return create_local_df(spark, FEATURE_IMPORTANCE, rows)

    def artifact(self, spark: SparkSession, model_id: int) -> DataFrame:
        """Serialise the model to the table row that the scoring jobs load."""
        path = f"{create_scratch_folder(spark, 'model')}/trees"
        self.model.save(path)
        saved_nodes = (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
        )
        nodes_by_id = {(node.treeID, node.id): node for node in saved_nodes}

        def flatten_tree(
            tree_no: int, weight: float, node_id: int = 0, node_no: int = 0
        ) -> Iterator[dict]:
            node = nodes_by_id[tree_no, node_id]
            position = {"tree_no": tree_no, "node_no": node_no}
            if node.leftChild < 0:
                # Spark's probability is the sigmoid of twice the weighted sum of the leaf predictions.
                yield position | {"leaf_value": 2 * weight * node.prediction}
                return
            # Spark branches left on value <= threshold, which is equivalent to value < the next larger double.
            threshold = math.nextafter(
                node.split.leftCategoriesOrThreshold[0], math.inf
            )
            gain = node.gain * node.impurityStats[0]
            yield position | {
                "slot": node.split.featureIndex,
                "threshold": threshold,
                "gain": gain,
            }
            yield from flatten_tree(tree_no, weight, node.leftChild, 2 * node_no + 1)
            yield from flatten_tree(tree_no, weight, node.rightChild, 2 * node_no + 2)

        nodes = [
            node
            for tree in enumerate(self.model.treeWeights)
            for node in flatten_tree(*tree)
        ]
        model = {
            "model_id": model_id,
            "base_margin": 0.0,
            "feature_columns": FEATURES,
            "nodes": nodes,
        }
        return create_local_df(spark, MODEL_ARTIFACT, [model])


def fit_boosted_trees(
    frame: DataFrame, row_id: str, boosting: Boosting = Boosting()
) -> FittedTrees:
    """Fit gradient-boosted trees on the labelled rows, weighting positives to match the negatives' total weight."""
    ensure_checkpoint_folder(frame.sparkSession)
    classifier = GBTClassifier(
        weightCol="weight",
        maxIter=boosting.rounds,
        maxDepth=boosting.depth,
        stepSize=boosting.rate,
        subsamplingRate=boosting.row_share,
        featureSubsetStrategy=str(float(boosting.column_share)),
        maxBins=boosting.bins,
        seed=boosting.seed,
    )
    train_df, _ = _prepare_examples(
        frame, row_id, "boosting_weight", boosting.partitions
    )
    return FittedTrees(classifier.fit(train_df))


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model over unscaled features."""

    coefficients: Sequence[float]
    intercept: float
    converged: bool
    feature_columns: Sequence[str] = FEATURES

    def margin(self, vector: Column) -> Column:
        return sum(
            (vector[i] * coef for i, coef in enumerate(self.coefficients)),
            F.lit(self.intercept),
        )

    def probability(self, vector: Column) -> Column:
        return 1 / (1 + F.exp(-self.margin(vector)))

    def objective(self, frame: DataFrame) -> DataFrame:
        """Return one row with the objective (class-balanced log loss plus half the squared L2 norm) and ``n_rows``."""
        margin = self.margin(input_vector(self.feature_columns))
        margins_df = frame.where(is_labelled()).select(
            LABEL, (margin * (2 * F.col(LABEL) - 1)).alias("margin")
        )
        class_loss_df = margins_df.groupBy(LABEL).agg(
            F.count("*").alias("n"), F.avg(log_loss(F.col("margin"))).alias("loss")
        )
        penalty = sum(coef * coef for coef in self.coefficients) / 2
        return class_loss_df.agg(
            (F.sum("n") * F.sum("loss") / 2 + penalty).alias("objective"),
            F.sum("n").alias("n_rows"),
        )


def fit_logistic(
    frame: DataFrame, row_id: str, max_iterations: int = 1_000
) -> LogisticModel:
    """Minimise :meth:`LogisticModel.objective` on the labelled rows."""
    train_df, row_count = _prepare_examples(frame, row_id, "balanced_weight")
    # Spark divides the loss by the total weight, which equals the row count, so scale the penalty to match.
    regression = LogisticRegression(
        weightCol="weight",
        maxIter=max_iterations,
        regParam=1 / row_count,
        standardization=False,
        tol=1e-8,
    )
    model = regression.fit(train_df)
    iterations = model.summary.totalIterations
    converged = iterations < max_iterations
    if converged:
        log.info("The logistic baseline converged after %d iterations", iterations)
    else:
        log.warning(
            "The logistic baseline did not converge within %d iterations", iterations
        )
    return LogisticModel(
        model.coefficients.toArray().tolist(), model.intercept, converged
    )
