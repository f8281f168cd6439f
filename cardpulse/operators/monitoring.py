"""Production service-level metrics: freshness, latency, cold starts and online ranking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.features import HOURLY, LABEL
from cardpulse.functions.time import seconds_between, shift_timestamp, utc_date
from cardpulse.functions.values import finite_or_null
from cardpulse.operators.documents import TIME_TO_LIVE, card_documents
from cardpulse.operators.lookup import lookup_join
from cardpulse.operators.order_statistics import quantile, rank_values
from cardpulse.operators.validation import is_labelled, is_probability
from cardpulse.operators.versions import VERSION_KEY

FRESHNESS_TARGET_SECONDS = 1.5
LATENCY_BUDGET_MS = 50.0

# The relative rank error of percentile_approx is at most 1 / accuracy.
_LATENCY_ACCURACY = 10_000


def daily_freshness(
    versions: DataFrame, target_seconds: float = FRESHNESS_TARGET_SECONDS
) -> DataFrame:
    """Compute exact daily quantiles of the lag between ingesting a message and storing its features."""
    lags = versions.where(F.isnotnull("ingested_at")).select(
        *VERSION_KEY,
        utc_date("emitted_at").alias("emit_date"),
        seconds_between("ingested_at", "emitted_at").alias("lag"),
    )
    n_on_target = F.when(F.col("lag") < target_seconds, F.col("n")).otherwise(0)
    return (
        rank_values(lags.distinct(), ["emit_date"], "lag", like=lags)
        .groupBy("emit_date")
        .agg(
            F.sum("n").alias("n_versions"),
            quantile("lag", 0.5).alias("p50_seconds"),
            quantile("lag", 0.99).alias("p99_seconds"),
            F.max("lag").alias("max_seconds"),
            (F.sum(n_on_target) / F.sum("n")).alias("share_on_target"),
        )
    )


def daily_latency(
    score_log: DataFrame, budget_ms: float = LATENCY_BUDGET_MS
) -> DataFrame:
    """Compute exact response counts and approximate scoring latency quantiles per day."""
    quantiles = F.percentile_approx("latency_ms", [0.5, 0.99], _LATENCY_ACCURACY)
    return (
        score_log.where(finite_or_null("latency_ms").isNotNull())
        .groupBy(utc_date("scored_at").alias("score_date"))
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(F.col("latency_ms") > budget_ms).alias("n_over_budget"),
            F.max("latency_ms").alias("max_ms"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p99_ms"),
        )
    )


def hourly_cold_starts(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Report per hour how often and why valid requests fall back to defaults, and the mean age of served features."""
    documents = card_documents(entries, names=()).select(
        "card_id", "expires_at", F.isnotnull("document").alias("readable")
    )
    card_requests = requests.select("request_id", "card_id", "received_at")
    is_live = F.col("received_at") < F.col("expires_at")
    is_served = is_live & F.col("readable")
    age = seconds_between(shift_timestamp("expires_at", -TIME_TO_LIVE), "received_at")
    return (
        lookup_join(card_requests, documents, ["card_id"], "request_id")
        .groupBy(HOURLY.start("received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.isnull("expires_at")).alias("n_absent"),
            F.count_if(~is_live).alias("n_expired"),
            F.count_if(is_live & ~F.col("readable")).alias("n_unreadable"),
            F.count_if(is_served).alias("n_served"),
            (1 - F.count_if(is_served) / F.count("*")).alias("cold_start_rate"),
            F.avg(F.when(is_served, age)).alias("mean_age_seconds"),
        )
    )


def valid_logged_scores(score_log: DataFrame) -> DataFrame:
    """Return responses that have a transaction ID and a valid probability, with ``score`` and ``score_date``."""
    return score_log.where(is_probability("raw_score") & F.isnotnull("txn_id")).select(
        "response_id",
        "txn_id",
        "scored_at",
        utc_date("scored_at").alias("score_date"),
        F.col("raw_score").alias("score"),
    )


def labelled_responses(score_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``score_date``, ``score`` and the label for each logged response whose transaction is labelled."""
    txn_labels = (
        labels.where(is_labelled()).groupBy("txn_id").agg(F.max(LABEL).alias(LABEL))
    )
    joined_df = lookup_join(
        valid_logged_scores(score_log), txn_labels, ["txn_id"], "response_id"
    )
    return joined_df.where(F.isnotnull(LABEL)).select("score_date", "score", LABEL)
