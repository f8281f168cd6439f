"""Tests for train/test splits and model fitting, persistence and evaluation.

A few boosting rounds are enough to verify that the models learn.
"""

from __future__ import annotations

import logging
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardpulse.features import COLD_START_DEFAULTS, FEATURES, LABEL
from cardpulse.jobs import reports, training
from cardpulse.jobs.scoring import load_deployed_model
from cardpulse.models.fitting import Boosting, fit_boosted_trees, fit_logistic
from cardpulse.operators.classes import stratified_split
from cardpulse.operators.frames import MissingColumnsError
from cardpulse.plans import training as plans
from cardpulse.sources.schemas import FEATURE_VERSION, FRAUD_LABEL, TRAINING_ROW
from cardpulse.sources.tables import read_input_table, read_table
from tests.compare import to_sorted_dicts, to_sorted_rows
from tests.samples import at, frame, version

FAST_BOOSTING_PARAMS = Boosting(rounds=6, rate=0.3)


def roc_auc(scores):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as 0.5."""
    positive, negative = (
        np.array([score for label, score in scores if label == target])
        for target in (1, 0)
    )
    return np.mean(np.sign(positive[:, None] - negative) / 2 + 0.5)


@pytest.fixture(scope="module")
def separable(spark):
    """Return training data separable by z-score alone; the other features are noise, null or NaN."""
    rng = np.random.default_rng(1)
    rows = [
        {
            "row_id": n,
            "amount_zscore_vs_24h": n % 5,
            "txn_amount_sum_1h": rng.random(),
            LABEL: int(n % 5 == 4),
        }
        for n in range(300)
    ]
    edge_cases = [
        {"row_id": -1, "amount_zscore_vs_24h": np.nan, LABEL: 0},
        {"row_id": -2, LABEL: 7},
        {"row_id": -3},
    ]
    return frame(spark, TRAINING_ROW, rows + edge_cases)


@pytest.fixture(scope="module")
def fitted(separable):
    return fit_boosted_trees(
        separable, "row_id", Boosting(rounds=4, depth=2, column_share=1)
    )


def test_stratified_split_is_exact_shuffled_and_independent_of_partitioning(
    spark, odd_tables
):
    rows = sorted(
        to_sorted_dicts(plans.stratified_split(spark, odd_tables)),
        key=lambda row: row["shuffle_no"],
    )
    assert [row["shuffle_no"] for row in rows] == list(range(1, len(rows) + 1))
    assert (
        abs(np.corrcoef([row["row_id"] for row in rows], range(len(rows)))[0, 1]) < 0.2
    )
    source_df = read_input_table(spark, odd_tables, "training_frame")
    for label in (0, 1):
        class_rows, n_rows = [
            row for row in rows if row[LABEL] == label
        ], source_df.where(F.col(LABEL) == label).count()
        n_test = round(n_rows / 5)
        assert [row["split_name"] for row in class_rows] == ["test"] * n_test + [
            "train"
        ] * (n_rows - n_test)
        assert {(row["class_rows"], row["class_test_rows"]) for row in class_rows} == {
            (n_rows, n_test)
        }

    def get_shuffled_ids(**options):
        split_df = stratified_split(
            source_df.repartition(5), "row_id", **options
        ).orderBy("shuffle_no")
        return [row.row_id for row in split_df.collect()]

    assert (
        get_shuffled_ids()
        == [row["row_id"] for row in rows]
        != get_shuffled_ids(seed=7)
    )


def test_logistic_baseline_converges_to_minimum_loss(spark, odd_tables):
    rows = [
        row
        for row in to_sorted_dicts(
            read_input_table(spark, odd_tables, "training_frame")
        )
        if row[LABEL] in (0, 1)
    ]
    raw = np.array([[row[name] for name in FEATURES] for row in rows], dtype=float)
    inputs = np.column_stack(
        [
            np.where(np.isfinite(raw), raw, list(COLD_START_DEFAULTS.values())),
            np.ones(len(rows)),
        ]
    )
    labels = np.array([row[LABEL] for row in rows])
    weights = len(rows) / (2 * np.bincount(labels)[labels])
    l2_mask = np.array([1.0] * 8 + [0.0])

    def objective(coefs):
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (inputs @ coefs))
            + l2_mask @ coefs**2 / 2
        )

    optimal_coefs = np.zeros(9)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-inputs @ optimal_coefs))
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs + np.diag(l2_mask)
        optimal_coefs -= (
            np.linalg.solve(
                hessian,
                inputs.T @ (weights * (probs - labels)) + l2_mask * optimal_coefs,
            )
            / 2
        )

    result = {
        row["term"]: row
        for row in to_sorted_dicts(plans.logistic_coefficients(spark, odd_tables))
    }
    fitted_loss = objective(
        np.array([result[term]["coefficient"] for term in (*FEATURES, "intercept")])
    )
    assert (result["intercept"]["objective"], result["intercept"]["n_rows"]) == (
        pytest.approx(fitted_loss),
        len(rows),
    )
    assert fitted_loss == pytest.approx(objective(optimal_coefs), rel=1e-4)


def test_logistic_fit_reports_non_convergence_at_max_iterations(separable):
    assert not fit_logistic(separable, "row_id", max_iterations=1).converged


@pytest.mark.parametrize("fit", [fit_logistic, fit_boosted_trees])
def test_fit_requires_both_classes(separable, fit):
    with pytest.raises(ValueError, match="both classes"):
        fit(separable.where(F.col(LABEL) == 0), "row_id")


def test_predictive_feature_has_highest_importance(spark, fitted):
    rows = sorted(
        to_sorted_dicts(fitted.importances(spark)),
        key=lambda row: row["importance_rank"],
    )
    assert [row["importance_rank"] for row in rows] == list(range(1, 9))
    assert sum(row["importance"] for row in rows) == pytest.approx(1)
    assert (rows[0]["feature"], rows[0]["importance"]) == ("txn_count_1h", 0)
    assert (
        rows[-1]["feature"] == "amount_zscore_vs_24h" and rows[-1]["importance"] > 0.99
    )


def test_training_job_meets_minimum_holdout_auc(spark, large_tables, caplog):
    caplog.set_level(logging.INFO, "cardpulse")
    rows = to_sorted_dicts(
        plans.trained_model_scores(spark, large_tables, FAST_BOOSTING_PARAMS)
    )
    sizes = Counter((row[LABEL], row["split_name"]) for row in rows)
    assert all(
        sizes[label, "test"]
        == round((sizes[label, "test"] + sizes[label, "train"]) / 5)
        for label in (0, 1)
    )
    auc = roc_auc(
        [
            (row[LABEL], row["fraud_score"])
            for row in rows
            if row["split_name"] == "test"
        ]
    )
    assert auc >= 0.68
    (logged_metrics,) = [
        record.args
        for record in caplog.records
        if record.msg.startswith("Test ROC-AUC")
    ]
    assert logged_metrics[0] == pytest.approx(auc)
    assert "weighted avg" in caplog.text


def test_training_job_rejects_empty_store_or_missing_columns(spark, tmp_path):
    labels_df = frame(spark, FRAUD_LABEL, [])
    history = [version("a", at("01:00"), 1, at("01:00"))]
    with pytest.raises(ValueError, match="empty"):
        training.train(frame(spark, FEATURE_VERSION, []), labels_df, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="txn_count_24h"):
        training.train(
            frame(spark, FEATURE_VERSION, history).drop("txn_count_24h"),
            labels_df,
            str(tmp_path),
        )


def test_evaluation_metrics_match_saved_scores(spark, large_tables, tmp_path):
    summary_df = reports.evaluate(
        read_input_table(spark, large_tables, "training_frame"),
        str(tmp_path),
        FAST_BOOSTING_PARAMS,
    )
    scores = to_sorted_rows(
        read_table(spark, f"{tmp_path}/test_scores"), "model_name", LABEL, "score"
    )
    metrics_by_model = {row["model_name"]: row for row in to_sorted_dicts(summary_df)}
    for name, min_auc in {"boosted": 0.88, "logistic": 0.7}.items():
        model_scores, metrics = [
            (label, score) for model, label, score in scores if model == name
        ], metrics_by_model[name]
        assert (
            metrics["roc_auc"] == pytest.approx(roc_auc(model_scores))
            and metrics["roc_auc"] >= min_auc
        )
        assert metrics["brier"] == pytest.approx(
            np.mean([(score - label) ** 2 for label, score in model_scores])
        )
        assert metrics["tp"] == sum(
            label for label, score in model_scores if score >= 0.75
        )
        assert (
            metrics["tn"] + metrics["fp"] + metrics["fn"] + metrics["tp"]
            == metrics["n_test"]
            == len(model_scores)
        )
        assert metrics["best_cost"] <= 400 * metrics["fn"] + 8 * metrics["fp"]
    assert (
        metrics_by_model["boosted"]["average_precision"]
        > metrics_by_model["logistic"]["average_precision"]
    )
    for table in (
        "roc_curves",
        "precision_recall_curves",
        "importances",
        "calibration",
        "threshold_costs",
    ):
        assert not read_table(spark, f"{tmp_path}/{table}").isEmpty()


def test_retrained_model_allows_most_but_not_all_requests(spark, tables):
    decisions = Counter(
        row["decision"]
        for row in to_sorted_dicts(
            plans.retrained_model_responses(spark, tables, FAST_BOOSTING_PARAMS)
        )
    )
    assert 0.8 <= decisions["ALLOW"] / decisions.total() < 1


def test_amount_features_have_high_importance_after_full_training(spark, large_tables):
    importances = dict(
        to_sorted_rows(
            plans.feature_importances(spark, large_tables), "feature", "importance"
        )
    )
    assert importances.keys() == set(FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert (
        sum(
            importance
            for name, importance in importances.items()
            if name.startswith("txn_amount")
        )
        >= 0.3
    )
