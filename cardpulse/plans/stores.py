"""Queries that populate, read, maintain and compare the offline and online feature stores."""

from __future__ import annotations

import uuid
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardpulse.features import CARD_FEATURES, FEATURES, STORED_FEATURES
from cardpulse.functions.time import utc_date
from cardpulse.jobs import stores
from cardpulse.jobs.dual_write import DualWrite, check_dual_write, split_by_batch_range
from cardpulse.jobs.training import training_set_from_archive
from cardpulse.operators import consistency, documents, versions
from cardpulse.session import create_scratch_folder
from cardpulse.sources.offline import PARTITION, OfflineStore, WarehouseTable
from cardpulse.sources.online import OnlineStore
from cardpulse.sources.schemas import FRAUD_LABEL
from cardpulse.sources.tables import read_input_table, write_table

# When the input dataset's online store dump was taken, and when its offline history ends.
DUMPED_AT = datetime(2025, 4, 8, tzinfo=UTC)
HISTORY_END = datetime(2025, 4, 9, tzinfo=UTC)
# Default eviction time: the end of the dataset's scoring requests.
EVICTED_AT = datetime(2025, 4, 8, 10, tzinfo=UTC)


def _read_offline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "offline_features")


def _read_online_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_table(spark, data_dir, "online_vectors")


def _create_empty_offline_store(spark: SparkSession) -> OfflineStore:
    return OfflineStore(spark, f"{create_scratch_folder(spark, 'offline')}/store")


def backfilled_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a populated offline store from the archive and return the latest row and origin per card and hour."""
    store = _create_empty_offline_store(spark)
    store.append(_read_offline_features(spark, data_dir))
    stores.backfill(
        read_input_table(spark, data_dir, "card_txns"),
        store,
        create_scratch_folder(spark, "quarantine"),
    )
    origin = F.when(F.isnull("backfill"), "stream").otherwise("backfill")
    return versions.latest_per_hour(
        store.read().drop("ingested_at", "emitted_at")
    ).select(
        *versions.HOUR_KEY,
        "window_end",
        *STORED_FEATURES,
        PARTITION,
        origin.alias("origin"),
    )


def backfilled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store and join each archived label to its card's features from already completed days."""
    archive = read_input_table(spark, data_dir, "card_txns")
    work_dir = create_scratch_folder(spark, "training")
    training_set = training_set_from_archive(
        archive,
        _create_empty_offline_store(spark),
        f"{work_dir}/quarantine",
        f"{work_dir}/frame",
    )
    available_at = CARD_FEATURES.outer.deadline("window_start").alias("available_at")
    return training_set.select(
        *FRAUD_LABEL.names, "window_start", available_at, *FEATURES
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the streamed history with features recomputed from the archive and summarize by date."""
    archive = read_input_table(spark, data_dir, "card_txns")
    return stores.audit_against_archive(
        archive,
        _read_offline_features(spark, data_dir),
        create_scratch_folder(spark, "differences"),
    )


def online_store_after_eviction(
    spark: SparkSession, data_dir: str, as_of: datetime = EVICTED_AT
) -> DataFrame:
    """Evict expired documents from the online store and return the remaining ones."""
    store = OnlineStore(spark, create_scratch_folder(spark, "online"))
    store.restore(_read_online_dump(spark, data_dir))
    stores.purge_expired_documents(store, as_of)
    return store.read()


def partition_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history to an empty store in batches and summarize each date partition."""
    store = _create_empty_offline_store(spark)
    for batch in split_by_batch_range(_read_offline_features(spark, data_dir), parts=2):
        store.append(batch)
    return (
        store.read()
        .groupBy(PARTITION)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("card_id").alias("n_cards"),
            F.count_distinct("batch_id").alias("n_batches"),
            F.min("window_start").alias("first_window_start"),
            F.max("window_start").alias("last_window_start"),
            F.sum("txn_count_1h").alias("total_txn_count"),
        )
    )


def versions_in_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 4, 2),
    end_date: date = date(2025, 4, 4),
) -> DataFrame:
    """Read the feature versions in an inclusive date range, scanning only the matching partitions."""
    store = _create_empty_offline_store(spark)
    store.append(_read_offline_features(spark, data_dir))
    return (
        store.read(start_date, end_date)
        .where(F.isnotnull("card_id"))
        .select(*versions.VERSION_KEY, PARTITION, *FEATURES)
    )


def compacted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history to the latest version per card and hour."""
    return stores.compact(
        _read_offline_features(spark, data_dir), create_scratch_folder(spark, "compact")
    ).drop(PARTITION)


def warehouse_loads(
    spark: SparkSession, data_dir: str, table: WarehouseTable | None = None
) -> DataFrame:
    """Load the history into a warehouse table by day, replay the last day, and summarize the rows per load date.

    If ``table`` is omitted, a new table in the session catalog is used as the warehouse.
    """
    table = table or WarehouseTable(
        spark,
        f"card_features_{uuid.uuid4().hex}",
        options={"path": create_scratch_folder(spark, "warehouse")},
    )
    history = _read_offline_features(spark, data_dir)
    loads = stores.load_by_day(history, table)
    table.append(history.where(utc_date("emitted_at") == max(loads, default=None)))

    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        table.read()
        .groupBy(utc_date("emitted_at").alias("load_date"))
        .agg(
            F.count("*").alias("rows_loaded"),
            F.max("batch_id").alias("max_batch_id"),
            F.min(PARTITION).alias("min_event_date"),
            F.max(PARTITION).alias("max_event_date"),
        )
        .select(
            "load_date",
            "rows_loaded",
            F.sum("rows_loaded").over(cumulative_window).alias("rows_total"),
            *["max_batch_id", "min_event_date", "max_event_date"],
        )
    )


def refreshed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental refresh per message arrival date and return the feature table."""
    refresh = stores.FeatureRefresh(
        read_input_table(spark, data_dir, "txn_messages"),
        create_scratch_folder(spark, "refresh"),
    )
    refresh.run_pending(through=date.max)
    return refresh.read()


def online_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Rebuild the online store at ``as_of`` and join each document to its source features."""
    history = _read_offline_features(spark, data_dir)
    store = OnlineStore(spark, create_scratch_folder(spark, "online"))
    store.rebuild(history, as_of)
    features = versions.latest_per_card(history, as_of).withColumn(
        "store_key", documents.store_key()
    )
    return (
        store.read()
        .join(features, "store_key")
        .select("store_key", *FEATURES, "expires_at", "payload")
    )


def updated_online_store(
    spark: SparkSession, data_dir: str, dumped_at: datetime = DUMPED_AT
) -> DataFrame:
    """Restore the dump, upsert the versions emitted after ``dumped_at``, and report each key's change type."""
    dump = _read_online_dump(spark, data_dir)
    store = OnlineStore(spark, create_scratch_folder(spark, "online"))
    store.restore(dump)
    stores.catch_up_online(_read_offline_features(spark, data_dir), store, dumped_at)

    feature_names = ["txn_count_1h", "amount_zscore_vs_24h"]
    change_kind = (
        F.when(F.isnull("batch_id"), "kept")
        .when(F.col("was_there"), "replaced")
        .otherwise("inserted")
    )
    return (
        documents.with_document(store.table.read(), feature_names)
        .join(
            dump.select("store_key", F.lit(True).alias("was_there")),
            "store_key",
            "left",
        )
        .select(
            "store_key",
            change_kind.alias("change_kind"),
            "expires_at",
            *[f"document.{name}" for name in feature_names],
        )
    )


def decoded_documents(
    spark: SparkSession, data_dir: str, as_of: datetime = DUMPED_AT
) -> DataFrame:
    """Decode online documents into typed features and classify each as live, expired or unreadable."""
    return documents.typed_documents(_read_online_dump(spark, data_dir), as_of)


def store_agreement(
    spark: SparkSession, data_dir: str, dumped_at: datetime = DUMPED_AT
) -> DataFrame:
    """Report per-feature match rates between the online store dump and the offline history."""
    joined = consistency.join_stores(
        _read_offline_features(spark, data_dir),
        _read_online_dump(spark, data_dir),
        dumped_at,
    )
    return consistency.agreement_by_feature(joined)


def store_violations(
    spark: SparkSession, data_dir: str, dumped_at: datetime = DUMPED_AT
) -> DataFrame:
    """Write and return the online/offline mismatches to repair, by card and feature."""
    joined = consistency.join_stores(
        _read_offline_features(spark, data_dir),
        _read_online_dump(spark, data_dir),
        dumped_at,
    )
    return write_table(
        consistency.violations(joined), create_scratch_folder(spark, "violations")
    )


def repaired_store_agreement(
    spark: SparkSession, data_dir: str, dumped_at: datetime = DUMPED_AT
) -> DataFrame:
    """Repair the restored dump from the history as of ``dumped_at`` and report per-feature match rates."""
    history = _read_offline_features(spark, data_dir).where(
        F.col("emitted_at") <= F.lit(dumped_at)
    )
    store = OnlineStore(spark, create_scratch_folder(spark, "online"))
    store.restore(_read_online_dump(spark, data_dir))
    stores.repair_online(history, store)
    return consistency.agreement_by_feature(
        consistency.join_stores(history, store.read(), None)
    )


def dual_write_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to both stores and compare every value read back with its source."""
    writer = DualWrite(
        _create_empty_offline_store(spark),
        OnlineStore(spark, create_scratch_folder(spark, "online")),
    )
    return check_dual_write(
        _read_offline_features(spark, data_dir),
        writer,
        create_scratch_folder(spark, "comparison"),
    )
