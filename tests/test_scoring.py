"""Tests for request scoring, decision thresholds and saved models."""

from __future__ import annotations

import math

import pytest
from cardpulse.functions.decisions import PRODUCTION_THRESHOLDS, Thresholds
from cardpulse.jobs.scoring import load_deployed_model, health, score_requests
from cardpulse.sources.schemas import ONLINE_DOCUMENT, SCORE_REQUEST
from tests.compare import to_sorted_rows
from tests.samples import at, entry, frame, make_request

HIGH_RISK_FEATURES = {"amount_zscore_vs_24h": 3.9}


@pytest.fixture
def entries(spark):
    return frame(
        spark,
        ONLINE_DOCUMENT,
        [
            entry(
                "calm",
                {
                    "amount_zscore_vs_24h": 0.4,
                    "txn_count_1h": None,
                    "txn_count_24h": "9",
                    "retired": 8,
                },
            ),
            entry("risky", HIGH_RISK_FEATURES),
            entry("expired", HIGH_RISK_FEATURES, expires_at=at("12:00")),
            entry("cut off", '{"amount_zscore_vs_24h": 3.9'),
            entry("empty", {}),
        ],
    )


def make_requests_df(spark, *card_ids):
    return frame(
        spark,
        SCORE_REQUEST,
        [
            make_request(request_id, card_id)
            for request_id, card_id in enumerate(card_ids)
        ],
    )


def test_decisions_use_unrounded_scores(spark):
    scores = spark.createDataFrame(
        enumerate([0.749996, 0.75, 0.91999, 0.92, None]), "id int, score double"
    )
    assert to_sorted_rows(
        scores.select("id", *PRODUCTION_THRESHOLDS.answer("score"))
    ) == [
        (0, 0.75, "ALLOW"),
        (1, 0.75, "FLAG"),
        (2, 0.92, "FLAG"),
        (3, 0.92, "BLOCK"),
        (4, None, None),
    ]
    with pytest.raises(ValueError, match="flag <= block"):
        Thresholds(flag=0.9, block=0.8)
