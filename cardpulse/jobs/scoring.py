"""The batch scoring job and its health check."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.decisions import PRODUCTION_THRESHOLDS, Thresholds
from cardpulse.models.base import Model
from cardpulse.models.trees import BoostedTrees, ModelError, load_model
from cardpulse.operators import validation
from cardpulse.operators.documents import typed_documents
from cardpulse.operators.frames import create_local_df
from cardpulse.operators.scoring import answer_requests, compare_models
from cardpulse.session import create_scratch_folder, run_concurrently
from cardpulse.sources.online import OnlineFeatures
from cardpulse.sources.schemas import MODEL_ARTIFACT, ONLINE_DOCUMENT
from cardpulse.sources.tables import read_table, write_tables
from cardpulse.sources.versioned import VersionedTable

# Number of models loaded and sent to the tasks at a time.
MODELS_PER_PASS = 20


class ScoringResult(NamedTuple):
    responses: DataFrame
    quarantine: DataFrame


def load_deployed_model(spark: SparkSession, model_path: str) -> BoostedTrees:
    """Load the saved model with the highest id. Raises ``ModelError`` if it is missing or invalid."""
    try:
        return load_model(read_table(spark, model_path, MODEL_ARTIFACT))
    except FileNotFoundError as error:
        raise ModelError(
            f"There is no saved model at {model_path}; train one first."
        ) from error


def health(
    spark: SparkSession, online_path: str, model_path: str, as_of: datetime
) -> DataFrame:
    """Return one row whose ``status`` is ``ok`` if a model loads and any document is live, else ``degraded``.

    A missing model or online store is reported as ``degraded`` instead of raising an error.
    """
    try:
        model_id = load_deployed_model(spark, model_path).model_id
    except ModelError:
        model_id = None
    try:
        entries = read_table(spark, online_path, ONLINE_DOCUMENT)
    except FileNotFoundError:
        entries = create_local_df(spark, ONLINE_DOCUMENT, [])
    counts = {
        status: F.count_if(F.col("doc_status") == status)
        for status in ("live", "expired", "unreadable")
    }
    is_ready = (counts["live"] > 0) & F.lit(model_id is not None)
    return typed_documents(entries, as_of).agg(
        F.when(is_ready, "ok").otherwise("degraded").alias("status"),
        F.lit(model_id).cast("long").alias("model_id"),
        *[count.alias(f"n_{status}") for status, count in counts.items()],
        F.max("updated_at").alias("newest_update"),
    )


def score_requests(
    requests: DataFrame,
    online: DataFrame | OnlineFeatures,
    model: Model,
    output_path: str,
    quarantine_path: str,
    thresholds: Thresholds = PRODUCTION_THRESHOLDS,
) -> ScoringResult:
    """Score valid requests and quarantine the rest with their rejection reasons. A rerun overwrites both tables."""
    checked = validation.check_requests(requests)
    responses = answer_requests(validation.accepted(checked), online, model, thresholds)
    return ScoringResult(
        *write_tables(
            {output_path: responses, quarantine_path: validation.rejected(checked)}
        )
    )


def compare_saved_models(
    requests: DataFrame, entries: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """Compare each saved model's decisions with the deployed model's, loading the models in batches."""
    spark = requests.sparkSession
    deployed = load_model(artifacts)
    results = VersionedTable(spark, create_scratch_folder(spark, "comparison"))
    for ids in batched(
        (model_id for (model_id,) in artifacts.select("model_id").collect()),
        MODELS_PER_PASS,
    ):
        loaded = run_concurrently(
            spark, *[partial(load_model, artifacts, model_id) for model_id in ids]
        )
        models = {model.model_id: model for model in (*loaded, deployed)}
        results.append(
            compare_models(requests, entries, models).where(
                F.col("model_id").isin(*ids)
            )
        )
    return results.read()
