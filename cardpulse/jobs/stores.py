"""Batch jobs that load and maintain the feature stores."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.features import CARD_FEATURES, HOURLY, build_card_feature_set
from cardpulse.functions.time import DAY, utc_date
from cardpulse.operators import consistency, validation, windows
from cardpulse.operators.events import parse_valid_events
from cardpulse.operators.versions import (
    HOUR_KEY,
    compact_history,
    latest_per_card,
    with_event_date,
)
from cardpulse.session import cached, create_scratch_folder
from cardpulse.sources.files import Folder
from cardpulse.sources.offline import PARTITION, FeatureHistory
from cardpulse.sources.online import OnlineStore, EvictionResult
from cardpulse.sources.tables import write_table
from cardpulse.sources.versioned import KeyedTable, VersionedTable

log = logging.getLogger(__name__)


def backfill(
    archive: DataFrame,
    store: FeatureHistory,
    quarantine_path: str,
    name: str = "archive",
    historical: bool = False,
) -> int:
    """Append the archive's features to the store as the latest versions and return the number added.

    Versions are tagged with the backfill's ``name``. Rerunning with the same name adds only missing
    versions, so a corrected archive needs a new name. ``emitted_at`` is the current time or, if
    ``historical``, the time the daily window closed, so that past labels can be joined to them for training.
    """
    checked = validation.check_transactions(archive)
    write_table(validation.rejected(checked), quarantine_path)
    versions = windows.tumbling_features(validation.accepted(checked), CARD_FEATURES)

    existing_batch_id = last_batch_id = None
    if store.exists():
        matching_batch_id = F.when(F.col("backfill") == name, F.col("batch_id"))
        existing_batch_id, last_batch_id = (
            store.read().agg(F.max(matching_batch_id), F.max("batch_id")).first()
        )
    tagged_versions = versions.withColumns(
        {
            "batch_id": F.lit(
                (last_batch_id or 0) + 1
                if existing_batch_id is None
                else existing_batch_id
            ),
            "ingested_at": F.lit(None),
            "emitted_at": (
                CARD_FEATURES.outer.deadline("window_start")
                if historical
                else F.lit(datetime.now(UTC))
            ),
            "backfill": F.lit(name),
        }
    )
    rows_added = (
        store.append_new(tagged_versions)
        if existing_batch_id is None
        else store.append(tagged_versions)
    )
    log.info("Backfill %s added %d versions", name, rows_added)
    return rows_added


def audit_against_archive(
    archive: DataFrame, history: DataFrame, report_path: str
) -> DataFrame:
    """Reconcile the history with the archive, write the mismatched card-hours, and return counts by date."""
    valid = validation.accepted(validation.check_transactions(archive))
    comparison = consistency.join_with_archive(
        history, windows.tumbling_features(valid, build_card_feature_set(HOURLY))
    )
    comparison = write_table(
        comparison, create_scratch_folder(archive.sparkSession, "audit")
    )
    write_table(comparison.where(F.col("finding") != "agree"), report_path)
    return consistency.findings_by_date(comparison)


def compact(history: DataFrame, output: str) -> DataFrame:
    """Compact the latest version of each card-hour into a few files per date, leaving the source unchanged."""
    compacted = with_event_date(compact_history(history)).hint("rebalance", PARTITION)
    return write_table(
        compacted.sortWithinPartitions(PARTITION, *HOUR_KEY), output, [PARTITION]
    )


def catch_up_online(history: DataFrame, store: OnlineStore, since: datetime) -> int:
    """Upsert the versions emitted after ``since`` and return the number of keys written."""
    keys_written = store.upsert(history.where(F.col("emitted_at") > F.lit(since)))
    log.info("Wrote %d keys to the online store", keys_written)
    return keys_written


def repair_online(history: DataFrame, store: OnlineStore) -> int:
    """Rewrite documents that are missing, unreadable or inconsistent with the history, and return the count.

    Documents for cards that are not in the history are left to expire.
    """
    inconsistent_cards = consistency.violations(
        consistency.join_stores(history, store.read(), None)
    ).select("card_id")
    with cached(
        latest_per_card(history).join(inconsistent_cards, "card_id", "left_semi")
    ) as repairs:
        keys_written = store.overwrite(repairs)
    log.info("Repaired %d keys of the online store", keys_written)
    return keys_written


def purge_expired_documents(store: OnlineStore, as_of: datetime) -> EvictionResult:
    """Evict documents that expired by ``as_of`` and log the superseded directories."""
    result = store.sweep(as_of)
    log.info("Removed %d keys from the online store and kept %d", *result)
    log.info(
        "Needless once running readers are done: %s",
        ", ".join(store.table.superseded()),
    )
    return result


def _utc_dates(df: DataFrame, column: str) -> list[date]:
    dates = df.where(F.isnotnull(column)).select(utc_date(column)).distinct()
    return sorted(day for (day,) in dates.collect())


def iter_utc_date_partitions(
    df: DataFrame, column: str
) -> Iterator[tuple[date, DataFrame]]:
    """Partition by the UTC date of a timestamp column in one scan, and yield each date with its rows in date order."""
    spark = df.sparkSession
    staging_dir = Folder(spark, f"{create_scratch_folder(spark, 'days')}/rows")
    dated = df.where(F.isnotnull(column)).withColumn(
        "utc_day", F.unix_date(utc_date(column))
    )
    dated.hint("rebalance", "utc_day").write.partitionBy("utc_day").parquet(
        staging_dir.path
    )
    for day in sorted(map(int, staging_dir.partitions("utc_day"))):
        yield date(1970, 1, 1) + day * DAY, spark.read.schema(df.schema).parquet(
            f"{staging_dir.path}/utc_day={day}"
        )


def load_by_day(history: DataFrame, store: FeatureHistory) -> dict[date, int]:
    """Load versions in one batch per ``emitted_at`` date. A rerun resumes an interrupted load.

    Only batches for dates already in the store are deduplicated against it.
    """
    existing_dates = (
        set(_utc_dates(store.read(), "emitted_at")) if store.exists() else set()
    )
    rows_added = {}
    for day, batch in iter_utc_date_partitions(history, "emitted_at"):
        rows_added[day] = (
            store.append(batch)
            if day in existing_dates
            else store.append_new(batch.distinct())
        )
        log.info("The load of %s added %d versions", day, rows_added[day])
    return rows_added


class FeatureRefresh:
    """Incrementally refreshes a feature table with one run per arrival date, handling arbitrarily late events.

    Each run stores its events' partial aggregates (cells), then recomputes only the affected card-days
    from the stored cells of all runs. Each message is processed once, and cells of unaffected days are not read.
    """

    def __init__(self, messages: DataFrame, output: str) -> None:
        self.messages = messages
        self.table = KeyedTable(messages.sparkSession, output, HOUR_KEY)
        self.cells = VersionedTable(messages.sparkSession, f"{output}/_cells")

    def run_pending(self, through: date | None = None) -> list[date]:
        """Process the pending dates, by default through yesterday because each run needs a complete day of data."""
        through = through or datetime.now(UTC).date() - DAY
        is_pending = F.col("broker_ts") <= F.lit(
            datetime.combine(through, time.max, UTC)
        )
        if (last_step := self.table.last_step()) > 0:
            is_pending &= F.col("broker_ts") > F.lit(
                datetime.combine(date.fromordinal(last_step), time.max, UTC)
            )
        return [
            self._run(day, messages)
            for day, messages in iter_utc_date_partitions(
                self.messages.where(is_pending), "broker_ts"
            )
        ]

    def read(self) -> DataFrame:
        """Return the feature table, which is empty before the first run."""
        if self.table.exists():
            return self.table.read()
        empty_df = windows.tumbling_features(
            parse_valid_events(self.messages.limit(0)), CARD_FEATURES
        )
        return empty_df.withColumn("refreshed_on", F.lit(None).cast("date"))

    def _run(self, day: date, messages: DataFrame) -> date:
        step = day.toordinal()
        new_cells = windows.summarize_cells(parse_valid_events(messages), CARD_FEATURES)
        self.cells.append(
            new_cells.withColumn("day", utc_date(windows.PERIOD)),
            step,
            partition_by=["day"],
        )

        card_day_key = ["card_id", windows.PERIOD]
        affected_keys = self.cells.read(since=step).select(*card_day_key)
        days = self.cells.partitions("day", since=step)
        stored_cells = self.cells.read(matching=affected_keys).where(
            F.col("day").cast("string").isin(days)
        )
        cells = windows.merge_cells(
            stored_cells.repartition(*card_day_key), CARD_FEATURES
        )
        refreshed = windows.roll_up_cells(cells, CARD_FEATURES).withColumn(
            "refreshed_on", F.lit(day)
        )
        log.info(
            "The run of %s refreshed %d rows", day, self.table.upsert(refreshed, step)
        )
        return day
