"""Queries that explore the training data, build training sets and fit models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.features import FEATURES, LABEL
from cardpulse.functions.values import explode_structs, record
from cardpulse.jobs import reports, training
from cardpulse.jobs.scoring import score_requests
from cardpulse.models.fitting import Boosting, fit_boosted_trees, fit_logistic
from cardpulse.operators import drift, profiling, versions
from cardpulse.operators.classes import class_summary
from cardpulse.plans.serving import saved_model
from cardpulse.session import create_scratch_folder
from cardpulse.sources.offline import read_history
from cardpulse.sources.tables import input_location, read_input_table, write_table


def _read_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "training_frame")


def _read_dated_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    history = versions.with_event_date(
        read_input_table(spark, data_dir, "offline_features")
    )
    return history.select(*versions.VERSION_KEY, "event_date", *FEATURES).distinct()


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and proportions of legitimate and fraudulent training rows."""
    return class_summary(_read_training_frame(spark, data_dir)).select(
        LABEL, "class_name", "n_rows", "class_share"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights that correct for class imbalance in the boosted model and the baseline."""
    return class_summary(_read_training_frame(spark, data_dir)).select(
        LABEL, "n_rows", "boosting_weight", "balanced_weight"
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every feature and the label."""
    return profiling.exact_profile(
        _read_training_frame(spark, data_dir), [*FEATURES, LABEL]
    )


def daily_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each offline feature by date, with approximate quartiles, to monitor drift."""
    return profiling.approx_profile(
        _read_dated_versions(spark, data_dir), ["event_date"]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offline feature's daily population stability index (PSI) against the training data."""
    return drift.population_stability_index(
        _read_training_frame(spark, data_dir),
        _read_dated_versions(spark, data_dir),
        ["event_date"],
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the eight features to detect collinearity."""
    return profiling.correlations(_read_training_frame(spark, data_dir))


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram per feature and class, normalised so that the rare fraud class stays visible."""
    return profiling.class_histograms(_read_training_frame(spark, data_dir))


def class_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density per feature and class to show which features separate the classes."""
    return profiling.class_densities(_read_training_frame(spark, data_dir))


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return the row count, class balance, profile and correlations as one table."""
    return reports.explore(
        _read_training_frame(spark, data_dir),
        create_scratch_folder(spark, "exploration"),
    )


def point_in_time_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the point-in-time training set, joining each label to the features available at its event time."""
    labels = read_input_table(spark, data_dir, "fraud_labels")
    history = read_input_table(spark, data_dir, "offline_features")
    return write_table(
        versions.training_set(labels, history),
        create_scratch_folder(spark, "training-set"),
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels for which joining the hour's final or the card's current features would leak future data."""
    labels = read_input_table(spark, data_dir, "fraud_labels")
    history = read_input_table(spark, data_dir, "offline_features")
    return versions.leakage_by_day(labels, history)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a seeded, stratified 80/20 train/test split of the labelled rows."""
    return training.write_split(
        _read_training_frame(spark, data_dir),
        "row_id",
        create_scratch_folder(spark, "split"),
    ).drop(*FEATURES)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced logistic baseline and return its coefficients and objective value."""
    training_df = _read_training_frame(spark, data_dir)
    model = fit_logistic(training_df, "row_id")
    terms = {**dict(zip(FEATURES, model.coefficients)), "intercept": model.intercept}
    term_structs = [
        record(term=F.lit(term), coefficient=F.lit(value))
        for term, value in terms.items()
    ]
    return model.objective(training_df).select(
        explode_structs(term_structs), "objective", "n_rows"
    )


def feature_importances(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Fit boosted trees and rank the features by gain-based importance."""
    return fit_boosted_trees(
        _read_training_frame(spark, data_dir), "row_id", boosting
    ).importances(spark)


def quality_by_rounds(
    spark: SparkSession, data_dir: str, rounds: Sequence[int] = range(20, 201, 20)
) -> DataFrame:
    """Return the deployed model's log loss and average precision by number of boosting rounds."""
    return reports.evaluate_by_rounds(
        _read_training_frame(spark, data_dir), saved_model(spark, data_dir), rounds
    )


def trained_model_scores(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Run the training job and return the saved model's score for every training and test row."""
    history = read_history(spark, input_location(data_dir, "offline_features"))
    labels = read_input_table(spark, data_dir, "fraud_labels")
    training_result = training.train(
        history, labels, create_scratch_folder(spark, "models"), boosting
    )
    return training_result.scores.select(
        "txn_id", LABEL, "split_name", F.col("score").alias("fraud_score")
    )


def evaluation_report(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Run the evaluation job, comparing the logistic baseline with boosted trees on the same split."""
    return reports.evaluate(
        _read_training_frame(spark, data_dir),
        create_scratch_folder(spark, "evaluation"),
        boosting,
    )


def retrained_model_responses(
    spark: SparkSession, data_dir: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train and save a model, reload it the same way as the scorer, and score the requests."""
    training_df = _read_training_frame(spark, data_dir)
    work_dir = create_scratch_folder(spark, "retraining")
    model = training.save_model(
        fit_boosted_trees(training_df, "row_id", boosting),
        f"{work_dir}/models",
        check_on=training_df,
    )
    scoring_result = score_requests(
        read_input_table(spark, data_dir, "score_requests"),
        read_input_table(spark, data_dir, "online_vectors"),
        model,
        f"{work_dir}/responses",
        f"{work_dir}/quarantine",
    )
    return scoring_result.responses.select(
        "request_id", "feature_source", "raw_score", "decision"
    )
