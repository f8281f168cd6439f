"""Validation rules for events, archived transactions and scoring requests."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.features import LABEL
from cardpulse.functions.values import is_empty

MAX_AMOUNT = 1_000_000
UNKNOWN_CATEGORY = "unknown"


def category_or_unknown() -> Column:
    return F.coalesce("merchant_category", F.lit(UNKNOWN_CATEGORY))


def is_labelled() -> Column:
    return F.col(LABEL).isin(0, 1)


def is_probability(score: str) -> Column:
    return F.col(score).between(0, 1)


def _payment_rejection_rules() -> dict[str, Column]:
    amount = F.nanvl("amount", F.lit(None))
    return {
        "no_card_id": is_empty("card_id"),
        "no_merchant": is_empty("merchant"),
        "no_amount": amount.isNull(),
        "amount_not_positive": amount <= 0,
        "amount_too_large": amount > MAX_AMOUNT,
    }


def _format_reasons(rules: dict[str, Column]) -> Column:
    return F.concat_ws(
        ",", *[F.when(condition, reason) for reason, condition in rules.items()]
    )


@cache
def transaction_reasons() -> Column:
    """Return a typed transaction's comma-separated rejection reasons, or an empty string if it is valid."""
    return _format_reasons(
        {
            "no_txn_id": is_empty("txn_id"),
            **_payment_rejection_rules(),
            "bad_timestamp": F.isnull("event_time"),
        }
    )


def check_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("reasons", transaction_reasons())


def check_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``reasons`` for rejection and fill in the default category."""
    return requests.withColumns(
        {
            "merchant_category": category_or_unknown(),
            "reasons": _format_reasons(_payment_rejection_rules()),
        }
    )


def is_valid() -> Column:
    return F.col("reasons") == ""


def accepted(checked: DataFrame) -> DataFrame:
    return checked.where(is_valid()).drop("reasons")


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(~is_valid())


def has_card_and_time() -> Column:
    return F.isnotnull("card_id") & F.isnotnull("event_time")


def select_usable_transactions(archive: DataFrame, *columns: str) -> DataFrame:
    """Select ``txn_id`` and ``columns`` from rows with a card id, an event time and a valid amount.

    Duplicate ids are not removed here. Pruning columns first makes later deduplication cheaper.
    """
    is_valid_amount = (F.col("amount") > 0) & (F.col("amount") <= MAX_AMOUNT)
    return archive.where(has_card_and_time() & is_valid_amount).select(
        "txn_id", *columns
    )


def usable_labels(labels: DataFrame) -> DataFrame:
    """Return labels with a card id, an event time and a value of 0 or 1, without deduplicating."""
    return labels.where(has_card_and_time() & is_labelled()).select(
        "txn_id", "card_id", "event_time", LABEL
    )
