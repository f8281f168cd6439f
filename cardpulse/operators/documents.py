"""Serialise and parse online store documents: one JSON object of features per card, with a TTL."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from cardpulse.features import FEATURES
from cardpulse.functions.documents import decode_json_object, encode_json_object
from cardpulse.functions.time import format_iso, parse_iso, shift_timestamp
from cardpulse.functions.values import finite_or_null
from cardpulse.operators.versions import RECENCY_ORDER, latest_per_card
from cardpulse.sources.schemas import layout

KEY_PREFIX = "features:"
TIME_TO_LIVE = timedelta(seconds=86_400)
UPDATED_AT = "_updated_at"


def store_key() -> Column:
    return F.concat(F.lit(KEY_PREFIX), "card_id")


def card_id_from_key() -> Column:
    """Extract the card ID from a :func:`store_key`; null if the key does not start with ``KEY_PREFIX``."""
    key = F.col("store_key")
    return F.when(key.startswith(KEY_PREFIX), F.substr(key, F.lit(len(KEY_PREFIX) + 1)))


def distinct_store_keys(df: DataFrame) -> DataFrame:
    """Return the distinct store keys for the cards in ``df``."""
    return df.select(store_key().alias("store_key")).distinct()


def to_documents(
    versions: DataFrame,
    as_of: datetime | None = None,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> DataFrame:
    """Serialise each card's latest version as a document, keeping the version's hour and batch columns."""
    fields = {
        name: (
            finite_or_null(name)
            if isinstance(versions.schema[name].dataType, DoubleType)
            else name
        )
        for name in FEATURES
    }
    return latest_per_card(versions, as_of).select(
        store_key().alias("store_key"),
        encode_json_object(**fields, **{UPDATED_AT: format_iso("emitted_at")}).alias(
            "payload"
        ),
        shift_timestamp("emitted_at", time_to_live).alias("expires_at"),
        *RECENCY_ORDER,
    )


def with_document(entries: DataFrame, names: Iterable[str] = FEATURES) -> DataFrame:
    """Add a ``document`` struct with the numeric fields in ``names``; null if the payload is not a JSON object."""
    schema = layout(**{UPDATED_AT: StringType()} | dict.fromkeys(names, DoubleType()))
    return entries.withColumn("document", decode_json_object("payload", schema))


def card_documents(entries: DataFrame, names: Iterable[str] = FEATURES) -> DataFrame:
    """Return ``card_id``, ``expires_at`` and ``document`` for entries whose key starts with ``KEY_PREFIX``."""
    feature_entries = entries.where(F.col("store_key").startswith(KEY_PREFIX))
    card_id = F.substr("store_key", F.lit(len(KEY_PREFIX) + 1))
    return with_document(feature_entries, names).select(
        card_id.alias("card_id"), "expires_at", "document"
    )


def parseable_documents(
    entries: DataFrame, names: Iterable[str] = FEATURES
) -> DataFrame:
    return card_documents(entries, names).where(F.isnotnull("document"))


def typed_documents(entries: DataFrame, as_of: datetime) -> DataFrame:
    """Return each card's ``doc_status``, plus features and update time if it is live. No defaults are applied."""
    is_expired = F.col("expires_at") <= F.lit(as_of)
    live_document = F.when(~is_expired, F.col("document"))
    status = (
        F.when(is_expired, "expired")
        .when(F.isnull("document"), "unreadable")
        .otherwise("live")
    )
    return card_documents(entries).select(
        "card_id",
        status.alias("doc_status"),
        *[live_document[name].alias(name) for name in FEATURES],
        parse_iso(live_document[UPDATED_AT]).alias("updated_at"),
    )
