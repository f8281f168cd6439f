"""Latest-version and point-in-time lookups on the offline feature history.

A version is one batch's snapshot of a card's hourly window. A card's current features come from the
last batch of its latest hour: a late-arriving version of an older hour never supersedes a newer hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.features import FEATURES, HOURLY, LABEL, STORED_FEATURES
from cardpulse.functions.summaries import MaxSummary
from cardpulse.functions.time import seconds_between, utc_date
from cardpulse.operators.frames import latest_per_key, require_columns, union_by_name
from cardpulse.operators.lookup import lookup_join
from cardpulse.operators.running import Scan, with_running_aggregates
from cardpulse.operators.skew import slice_hot_keys
from cardpulse.operators.validation import usable_labels

HOUR_KEY = ("card_id", "window_start")
VERSION_KEY = (*HOUR_KEY, "batch_id")
RECENCY_ORDER = ("window_start", "batch_id")


def _drop_null_card_ids(versions: DataFrame) -> DataFrame:
    return versions.where(F.isnotnull("card_id"))


def with_event_date(versions: DataFrame) -> DataFrame:
    """Add the history's partition date from ``window_end``; the 23:00 window falls in the next day's partition."""
    return versions.withColumn("event_date", utc_date("window_end"))


def latest_per_hour(versions: DataFrame) -> DataFrame:
    return latest_per_key(_drop_null_card_ids(versions), HOUR_KEY, ["batch_id"])


def latest_per_card(versions: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each card's latest features, using only versions emitted at or before ``as_of`` if given."""
    available = (
        versions
        if as_of is None
        else versions.where(F.col("emitted_at") <= F.lit(as_of))
    )
    projected = _drop_null_card_ids(available).select(
        *VERSION_KEY, "emitted_at", *FEATURES
    )
    return latest_per_key(projected, ["card_id"], RECENCY_ORDER)


def compact_history(versions: DataFrame) -> DataFrame:
    """Return the final version per card and hour, with the version count and first emission time."""
    version_struct = F.struct("window_end", *STORED_FEATURES, "batch_id", "emitted_at")
    per_hour = (
        _drop_null_card_ids(versions)
        .groupBy(*HOUR_KEY)
        .agg(
            F.max_by(version_struct, "batch_id").alias("_final"),
            F.count_distinct("batch_id").alias("n_versions"),
            F.min("emitted_at").alias("first_emitted_at"),
        )
    )
    return per_hour.select(*HOUR_KEY, "_final.*", "n_versions", "first_emitted_at")


def join_features_as_of(
    rows: DataFrame,
    versions: DataFrame,
    time: str = "event_time",
    once_per: str | None = None,
) -> DataFrame:
    """As-of join each row to its card's latest features among versions emitted at or before ``time``.

    Adds the version's ``window_start`` and ``batch_id``, the features and ``feature_age_seconds``,
    all null if no version matches. Both sides are unioned into one timeline per card, so each row
    matches at most one version. If ``once_per`` is given, rows are deduplicated on that id column.
    """
    require_columns(
        versions, [*VERSION_KEY, "emitted_at", *FEATURES], "The offline store"
    )
    latest_version = MaxSummary(
        "_version", F.struct(*RECENCY_ORDER, *FEATURES, "emitted_at")
    )
    version_events = _drop_null_card_ids(versions).select(
        "card_id",
        F.col("emitted_at").alias("_at"),
        latest_version.of_row().alias(latest_version.name),
    )
    timeline = union_by_name(
        rows.withColumns({"_at": F.col(time), "_asks": F.lit(True)}), version_events
    )
    slicer = slice_hot_keys(timeline, ["card_id"], "_at")
    aggregated = with_running_aggregates(
        timeline,
        ["card_id"],
        ["_at"],
        slicer,
        Scan([latest_version]),
        once_per=once_per,
    )
    joined = aggregated.where("_asks").withColumn(
        latest_version.name, F.when(F.isnotnull(time), F.col(latest_version.name))
    )
    return joined.select(
        *rows.columns,
        *[f"_version.{name}" for name in (*RECENCY_ORDER, *FEATURES)],
        seconds_between("_version.emitted_at", time).alias("feature_age_seconds"),
    )


def training_set(labels: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each usable label to the features that were available at its event time."""
    return join_features_as_of(usable_labels(labels), versions, once_per="txn_id")


def leakage_by_day(labels: DataFrame, versions: DataFrame) -> DataFrame:
    """Count labels per day that would leak future data if joined to their hour's final or the current features."""
    per_hour = (
        _drop_null_card_ids(versions)
        .groupBy(*HOUR_KEY)
        .agg(
            F.max_by("emitted_at", "batch_id").alias("hour_final_at"),
            F.min("emitted_at").alias("first_at"),
        )
    )
    per_card = per_hour.groupBy("card_id").agg(
        F.max_by("hour_final_at", "window_start").alias("current_at"),
        F.min("first_at").alias("first_at"),
    )
    windowed_labels = usable_labels(labels).withColumn(
        "window_start", HOURLY.start("event_time")
    )
    joined = lookup_join(
        windowed_labels.distinct(),
        per_card,
        ["card_id"],
        "txn_id",
        like=windowed_labels,
    )
    time = F.col("event_time")
    return (
        lookup_join(
            joined, per_hour.drop("first_at"), HOUR_KEY, "txn_id", like=windowed_labels
        )
        .groupBy(utc_date(time).alias("txn_date"), LABEL)
        .agg(
            F.count("*").alias("n_labels"),
            (F.count("*") - F.count_if(F.col("first_at") <= time)).alias(
                "n_no_history"
            ),
            F.count("hour_final_at").alias("n_own_hour"),
            F.count_if(F.col("hour_final_at") > time).alias("n_own_hour_leaks"),
            F.count_if(F.col("current_at") > time).alias("n_current_leaks"),
        )
    )
