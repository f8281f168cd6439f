"""Per-card consistency checks between the online and offline feature stores."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.features import FEATURES, HOURLY
from cardpulse.functions.time import utc_date
from cardpulse.functions.values import finite_or_null, explode_structs, record
from cardpulse.operators.documents import parseable_documents
from cardpulse.operators.frames import create_dimension_df, union_by_name
from cardpulse.operators.versions import HOUR_KEY, latest_per_card, latest_per_hour

RELATIVE_TOLERANCE = 1e-6
ABSOLUTE_TOLERANCE = 1e-12
FINDINGS = ("archive_only", "store_only", "count_differs", "value_differs", "agree")


def agrees(value: Column, expected: Column) -> Column:
    """Return true if both values are null or equal within tolerance; the result is never null."""
    tolerance = F.greatest(
        F.abs(expected) * RELATIVE_TOLERANCE, F.lit(ABSOLUTE_TOLERANCE)
    )
    return F.coalesce(F.abs(value - expected) <= tolerance, value.eqNullSafe(expected))


def join_stores(
    versions: DataFrame,
    entries: DataFrame,
    as_of: datetime | None,
    names: Iterable[str] = FEATURES,
) -> DataFrame:
    """Full-outer-join the stores into one row per card, with nullable ``online`` and ``offline`` structs."""
    online_df = parseable_documents(entries, names).select(
        "card_id", F.col("document").alias("online")
    )
    offline_df = latest_per_card(versions, as_of).select(
        "card_id", F.struct(*FEATURES).alias("offline")
    )
    return offline_df.join(online_df, "card_id", "full")


def is_in_both_stores() -> Column:
    return F.isnotnull("online") & F.isnotnull("offline")


def unpivot_features(cards: DataFrame, *sides: str) -> DataFrame:
    """Unpivot to one row per ``feature``, with a ``<side>_value`` from each struct; non-finite values become null."""
    values = [
        record(
            feature=F.lit(name), **{f"{side}_value": f"{side}.{name}" for side in sides}
        )
        for name in FEATURES
    ]
    return cards.select("*", explode_structs(values)).withColumns(
        {f"{s}_value": finite_or_null(f"{s}_value") for s in sides}
    )


def _compare_features(joined_df: DataFrame) -> DataFrame:
    """Return one row per card and feature, with the mismatch type in ``problem`` (null if the stores match)."""
    mismatch_type = (
        F.when(F.isnull("offline"), "online_only")
        .when(F.isnull("online"), "offline_only")
        .when(~agrees(F.col("online_value"), F.col("offline_value")), "drift")
    )
    return unpivot_features(joined_df, "online", "offline").withColumn(
        "problem", mismatch_type
    )


def agreement_by_feature(joined_df: DataFrame) -> DataFrame:
    """Count the cards that were compared, mismatched or missing from one store, per feature."""
    n_compared = F.count_if(is_in_both_stores())
    n_mismatch, n_online_only, n_offline_only = (
        F.count_if(F.col("problem") == mismatch_type)
        for mismatch_type in ("drift", "online_only", "offline_only")
    )
    return (
        union_by_name(
            _compare_features(joined_df),
            create_dimension_df(joined_df.sparkSession, "feature", FEATURES),
        )
        .groupBy("feature")
        .agg(
            n_compared.alias("n_compared"),
            n_mismatch.alias("n_mismatch"),
            (1 - F.try_divide(n_mismatch, n_compared)).alias("match_rate"),
            n_online_only.alias("n_online_only"),
            n_offline_only.alias("n_offline_only"),
        )
    )


def violations(joined_df: DataFrame) -> DataFrame:
    """Return one row per mismatched card feature, and one with feature ``*`` per card missing from a store."""
    is_mismatch = F.col("problem") == "drift"
    is_missing_card = F.isnotnull("problem") & (F.col("feature") == FEATURES[0])
    return (
        _compare_features(joined_df)
        .where(is_mismatch | is_missing_card)
        .select(
            "card_id",
            F.when(is_mismatch, F.col("feature")).otherwise("*").alias("feature"),
            "problem",
            *[
                F.when(is_mismatch, F.col(name)).alias(name)
                for name in ("online_value", "offline_value")
            ],
        )
    )


def join_with_archive(versions: DataFrame, recomputed_df: DataFrame) -> DataFrame:
    """Full-outer-join the ``archive`` and ``stored`` hourly features and classify each card-hour in ``finding``."""
    names = [feature.name for feature in HOURLY.features]
    archive = F.col("archive")
    stored = F.col("stored")
    latest_df = latest_per_hour(
        versions.select(*HOUR_KEY, "batch_id", F.struct(*names).alias("stored"))
    )
    joined_df = recomputed_df.select(*HOUR_KEY, F.struct(*names).alias("archive")).join(
        latest_df, list(HOUR_KEY), "full"
    )
    tolerance_checks = [
        F.abs(finite_or_null(stored[name]) - archive[name])
        <= RELATIVE_TOLERANCE * archive[name]
        for name in names
    ]
    finding = (
        F.when(stored.isNull(), "archive_only")
        .when(archive.isNull(), "store_only")
        .when(stored["txn_count_1h"] != archive["txn_count_1h"], "count_differs")
        .when(F.forall(F.array(*tolerance_checks), lambda is_close: is_close), "agree")
        .otherwise("value_differs")
    )
    return joined_df.withColumn("finding", finding)


def findings_by_date(card_hours: DataFrame) -> DataFrame:
    """Count card-hours by finding and total the archived and stored transactions, per UTC date."""
    return card_hours.groupBy(utc_date("window_start").alias("txn_date")).agg(
        *[
            F.count_if(F.col("finding") == finding).alias(f"n_{finding}")
            for finding in FINDINGS
        ],
        *[
            F.zeroifnull(F.sum(f"{side}.txn_count_1h")).alias(f"{side}_txns")
            for side in ("archive", "stored")
        ],
    )
