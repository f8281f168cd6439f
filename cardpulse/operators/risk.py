"""Card spending profiles and risk metrics for merchants and merchant categories.

Transactions are deduplicated, except for the sketches, which are unaffected by duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.features import HOURLY, LABEL
from cardpulse.functions.summaries import Moments, merge, summarize
from cardpulse.functions.time import utc_date
from cardpulse.operators.lookup import lookup_join
from cardpulse.operators.validation import (
    category_or_unknown,
    has_card_and_time,
    is_labelled,
)

# The theta sketch keeps the 2 ** 12 smallest hashes, regardless of input order. It is exact up to that
# many distinct values and has a standard error of 1.6% above that.
SKETCH_PRECISION = 12


def is_fraud() -> Column:
    return F.col(LABEL) == 1


def risk_aggregates() -> list[Column]:
    """Return the base transaction aggregates from which all risk metrics are derived."""
    return [
        F.count("*").alias("n_txns"),
        F.sum("amount").alias("amount_sum"),
        F.count_if(is_labelled()).alias("n_labelled"),
        F.count_if(is_fraud()).alias("n_fraud"),
    ]


def category_risk(transactions: DataFrame) -> DataFrame:
    """Compute transaction and card counts, fraud rate and amounts per merchant category."""
    per_card = (
        transactions.distinct()
        .groupBy(category_or_unknown().alias("merchant_category"), "card_id")
        .agg(
            *risk_aggregates(),
            F.sum(F.when(is_fraud(), F.col("amount"))).alias("fraud_amount"),
        )
    )
    return per_card.groupBy("merchant_category").agg(
        F.sum("n_txns").alias("n_txns"),
        F.count("*").alias("n_cards"),
        F.sum("n_labelled").alias("n_labelled"),
        F.sum("n_fraud").alias("n_fraud"),
        F.try_divide(F.sum("n_fraud"), F.sum("n_labelled")).alias("fraud_rate"),
        F.try_divide(F.sum("amount_sum"), F.sum("n_txns")).alias("avg_amount"),
        F.zeroifnull(F.sum("fraud_amount")).alias("fraud_amount"),
    )


def prior_merchant_risk(transactions: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Compute each transaction's merchant risk over the preceding full UTC days, so its own label cannot leak."""
    with_day = transactions.where(F.col("merchant") != "").withColumn(
        "day", F.unix_date(utc_date("event_time"))
    )
    deduplicated = with_day.distinct()
    lookback_window = (
        Window.partitionBy("merchant").orderBy("day").rangeBetween(-lookback_days, -1)
    )

    def sum_prior(column: str) -> Column:
        return F.zeroifnull(F.sum(column).over(lookback_window))

    history = (
        deduplicated.groupBy("merchant", "day")
        .agg(*risk_aggregates())
        .select(
            "merchant",
            "day",
            sum_prior("n_txns").alias("prior_txns"),
            sum_prior("n_labelled").alias("prior_labelled"),
            sum_prior("n_fraud").alias("prior_fraud"),
            F.try_divide(sum_prior("n_fraud"), sum_prior("n_labelled")).alias(
                "prior_fraud_rate"
            ),
            F.try_divide(sum_prior("amount_sum"), sum_prior("n_txns")).alias(
                "prior_avg_amount"
            ),
        )
    )
    join_keys = ["merchant", "day"]
    return lookup_join(
        deduplicated.select("txn_id", *join_keys),
        history,
        join_keys,
        "txn_id",
        like=with_day,
    ).drop(*join_keys)


def card_spending_profiles(transactions: DataFrame, top_n: int = 3) -> DataFrame:
    """Compute each card's amount statistics and ``top_n`` most frequent categories, excluding known fraud."""
    amount_moments = Moments("amount")
    summaries = amount_moments.summaries(F.col("amount"))
    non_fraud = transactions.where(~F.col(LABEL).eqNullSafe(1)).distinct()
    per_category = non_fraud.groupBy("card_id", "merchant_category").agg(
        *summarize(summaries)
    )

    category = F.col("merchant_category")
    rank_window = Window.partitionBy("card_id").orderBy(
        category.isNull(), amount_moments.count().desc(), category
    )
    ranked = per_category.withColumn(
        "place", F.when(category.isNotNull(), F.row_number().over(rank_window))
    )
    rank_conditions = {
        f"category_{rank}": F.col("place") == rank for rank in range(1, top_n + 1)
    }
    per_card = ranked.groupBy("card_id").agg(
        *merge(summaries),
        *[
            F.max(F.when(condition, category)).alias(name)
            for name, condition in rank_conditions.items()
        ],
        F.sum(F.when(F.col("place") <= top_n, amount_moments.count())).alias(
            "preferred"
        ),
    )
    return per_card.select(
        "card_id",
        amount_moments.count().alias("n_txns"),
        amount_moments.mean().alias("avg_amount"),
        amount_moments.stddev().alias("stddev_amount"),
        *rank_conditions,
        (F.zeroifnull("preferred") / amount_moments.count()).alias("preferred_share"),
    )


def approx_hourly_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Estimate distinct category and merchant counts per card and hour, in bounded memory."""

    def estimate_distinct_count(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        value_hash = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.theta_sketch_estimate(F.theta_sketch_agg(value_hash, SKETCH_PRECISION))

    return (
        transactions.where(has_card_and_time())
        .groupBy("card_id", HOURLY.start("event_time").alias("window_start"))
        .agg(
            F.count("*").alias("txn_count_1h"),
            estimate_distinct_count("merchant_category").alias("approx_categories"),
            estimate_distinct_count("merchant").alias("approx_merchants"),
        )
    )
