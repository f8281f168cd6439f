"""Tests for the offline and online feature stores, dual writes and the point-in-time join."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cardpulse.features import FEATURES
from cardpulse.functions.time import DAY, HOUR, MICROSECOND
from cardpulse.jobs import stores, training
from cardpulse.jobs.dual_write import (
    DualWrite,
    InconsistentStoresError,
    check_dual_write,
)
from cardpulse.operators.documents import distinct_store_keys
from cardpulse.operators.frames import MissingColumnsError
from cardpulse.operators.versions import latest_per_hour, training_set
from cardpulse.plans import stores_sql
from cardpulse.plans.stores import online_snapshot
from cardpulse.session import session_settings
from cardpulse.sources.key_value import file_backed_store
from cardpulse.sources.offline import (
    STORED_VERSION,
    OfflineStore,
    read_with_merged_schema,
    open_history,
    read_history,
)
from cardpulse.sources.online import OnlineStore
from cardpulse.sources.schemas import FEATURE_VERSION, FRAUD_LABEL, MESSAGE, TRANSACTION
from cardpulse.sources.tables import read_table
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_sorted_dicts,
    to_sorted_rows,
)
from tests.samples import at, make_event, frame, make_transaction, version

HISTORY = [
    version("a", at("09:00"), 1, at("09:30")),
    version("a", at("10:00"), 2, at("10:10")),
    version(None, at("10:00"), 2, at("10:10")),
    version("a", at("10:00"), 3, at("10:20"), txn_amount_avg_24h=None),
    version("a", at("09:00"), 4, at("10:30")),
    version("b", at("23:00"), 5, at("00:01", day=2), amount_zscore_vs_24h=math.nan),
]


@pytest.fixture
def history(spark):
    return frame(spark, FEATURE_VERSION, HISTORY * 2)


@pytest.fixture
def offline(spark, tmp_path):
    return OfflineStore(spark, f"{tmp_path}/offline")


@pytest.fixture
def online(spark, tmp_path):
    return OnlineStore(spark, f"{tmp_path}/online")


def test_retrying_partial_append_writes_only_missing_rows(history, offline):
    assert offline.append(history.where("batch_id < 3")) == 3
    initial_files = set(offline.read().inputFiles())
    assert [
        offline.append(history),
        offline.append(history),
        offline.append(history.limit(0)),
    ] == [3, 0, 0]
    assert initial_files < set(offline.read().inputFiles())
    assert offline.read().schema == STORED_VERSION
    assert_rows_equal(
        to_sorted_rows(offline.read(), *FEATURE_VERSION.names),
        to_sorted_rows(history.distinct()),
    )


def test_date_range_read_prunes_partitions(history, offline):
    with pytest.raises(FileNotFoundError, match="No offline store"):
        offline.read()
    offline.append(history)
    pruned_df = offline.read(date(2025, 4, 2), date(2025, 4, 9))
    assert to_sorted_rows(pruned_df, "window_start") == [(at("23:00"),)]
    assert all("event_date=2025-04-02" in path for path in pruned_df.inputFiles())


def test_schema_merge_matches_columns_by_name(spark, history, tmp_path):
    with pytest.raises(FileNotFoundError, match="empty"):
        read_with_merged_schema(spark, str(tmp_path))
    legacy_df = (
        history.drop("txn_amount_stddev_24h", "txn_count_24h")
        .where("batch_id = 1")
        .distinct()
    )
    legacy_df.select(*reversed(legacy_df.columns)).write.parquet(f"{tmp_path}/very/old")
    with pytest.raises(MissingColumnsError, match="columns: txn_count_24h$"):
        read_with_merged_schema(spark, str(tmp_path))
    history.where("batch_id = 4").distinct().write.parquet(f"{tmp_path}/new")
    merged_df = read_with_merged_schema(spark, str(tmp_path))
    assert to_sorted_rows(merged_df, "txn_count_1h", "txn_amount_stddev_24h") == [
        (1, None),
        (4, 4.0),
    ]


def test_warehouse_load_resumes_after_interruption(spark, history):
    with pytest.raises(ValueError, match="warehouse.table"):
        open_history(spark, "warehouse")
    settings = {
        "spark.cardpulse.warehouse.table": "loaded_features",
        "spark.cardpulse.warehouse.format": "orc",
    }
    with session_settings(spark, settings):
        table = open_history(spark, "warehouse")
    table.append(history.where("batch_id = 2"))
    assert stores.load_by_day(history, table) == {
        date(2025, 4, 1): 3,
        date(2025, 4, 2): 1,
    }
    assert table.read().columns == STORED_VERSION.names
    assert_rows_equal(
        to_sorted_rows(table.read(), *FEATURE_VERSION.names),
        to_sorted_rows(history.distinct()),
    )


def test_backfill_takes_precedence_preserves_history_and_is_idempotent(
    spark, history, offline, tmp_path
):
    offline.append(history)
    archive = frame(
        spark,
        TRANSACTION,
        [make_transaction(at("10:05"), 77), make_transaction(at("10:06"), -1)],
    )
    assert [
        stores.backfill(archive, offline, f"{tmp_path}/quarantine") for _ in range(2)
    ] == [1, 0]
    assert offline.read().count() == len(HISTORY) + 1
    assert set(
        to_sorted_rows(latest_per_hour(offline.read()), "txn_amount_sum_1h")
    ) == {(4.0,), (77.0,), (5.0,)}
    assert to_sorted_rows(read_table(spark, f"{tmp_path}/quarantine"), "reasons") == [
        ("amount_not_positive",)
    ]


def test_compaction_writes_one_file_per_small_date_partition(history, tmp_path):
    partition_dirs = [
        path.split("/")[-2]
        for path in stores.compact(history, str(tmp_path)).inputFiles()
    ]
    assert sorted(partition_dirs) == ["event_date=2025-04-01", "event_date=2025-04-02"]


def test_refresh_recomputes_only_affected_days_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    day_1, day_3 = date(2025, 4, 1), date(2025, 4, 3)
    events = [
        make_event(at("01:00")),
        make_event(at("01:00"), card_id="b"),
        make_event(at("05:00"), arrived=at("09:00", day=3)),
    ]
    messages = frame(spark, MESSAGE, events)
    failing_refresh = stores.FeatureRefresh(messages, str(tmp_path))
    assert failing_refresh.run_pending(through=day_1) == [day_1]
    monkeypatch.setattr(failing_refresh.table, "upsert", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_refresh.run_pending(through=day_3)

    resumed_refresh = stores.FeatureRefresh(messages, str(tmp_path))
    assert [
        resumed_refresh.run_pending(through=day_3),
        resumed_refresh.run_pending(through=day_3),
    ] == [[day_3], []]
    assert_rows_equal(
        to_sorted_rows(
            read_table(spark, str(tmp_path)),
            "card_id",
            "window_start",
            "txn_count_24h",
            "refreshed_on",
        ),
        [
            ("a", at("01:00"), 2, day_3),
            ("a", at("05:00"), 2, day_3),
            ("b", at("01:00"), 1, day_1),
        ],
    )


def test_upsert_keeps_only_latest_window_per_card(history, online):
    assert [
        online.upsert(history.where(F.col("batch_id") == batch_id))
        for batch_id in (2, 3, 4)
    ] == [1, 1, 1]
    ((key, payload, expires_at),) = to_sorted_rows(online.read())
    assert (key, expires_at) == ("features:a", at("10:20") + DAY)
    expected_features = dict.fromkeys(FEATURES, 3) | {"txn_amount_avg_24h": None}
    assert json.loads(payload) == {
        **expected_features,
        "_updated_at": "2025-04-01T10:20:00+00:00",
    }


def test_rebuild_excludes_expired_documents(spark, history, tmp_path):
    store = OnlineStore(spark, str(tmp_path), time_to_live=HOUR)
    expiry = at("11:20")
    assert [
        store.rebuild(history, expiry - MICROSECOND),
        store.rebuild(history, expiry),
    ] == [1, 0]


def test_snapshot_payloads_match_feature_columns(spark, odd_tables):
    snapshot = online_snapshot(spark, odd_tables)
    assert_matches_sql(
        snapshot.drop("payload"), stores_sql.ONLINE_SNAPSHOT_VALUES, odd_tables
    )
    for row in to_sorted_dicts(snapshot):
        *features, (last_key, updated_at) = json.loads(row["payload"]).items()
        assert features == [
            (name, row[name] if math.isfinite(row[name] or 0) else None)
            for name in FEATURES
        ]
        assert (last_key, datetime.fromisoformat(updated_at)) == (
            "_updated_at",
            row["expires_at"] - DAY,
        )


def test_dual_write_check_reports_mismatched_card_and_feature(
    spark, history, offline, tmp_path
):
    class DriftingOnlineStore(OnlineStore):
        def upsert(self, versions, step=None):
            drifted_amount = F.expr(
                "txn_amount_max_1h * if(card_id = 'b', 1.00001, 1.0000001)"
            )
            return super().upsert(
                versions.withColumn("txn_amount_max_1h", drifted_amount), step
            )

    with pytest.raises(InconsistentStoresError, match="at: b/txn_amount_max_1h$"):
        check_dual_write(
            history,
            DualWrite(offline, DriftingOnlineStore(spark, f"{tmp_path}/online")),
            f"{tmp_path}/report",
        )


def test_point_in_time_join_excludes_features_emitted_after_event_time(spark, history):
    expected = {
        at("09:30") - MICROSECOND: (None, None, None),
        at("09:30"): (1, 1.0, 0.0),
        at("10:20") - MICROSECOND: (2, 2.0, 599.999999),
        at("10:31"): (3, None, 660.0),
    }
    labels = frame(spark, FRAUD_LABEL, [make_transaction(ts) for ts in expected] * 2)
    joined_df = training_set(labels, history)
    assert_rows_equal(
        to_sorted_rows(
            joined_df,
            "event_time",
            "batch_id",
            "txn_amount_avg_24h",
            "feature_age_seconds",
        ),
        [(ts, *row) for ts, row in expected.items()],
    )


def test_only_historical_backfill_is_usable_for_training(spark, offline, tmp_path):
    archive = frame(
        spark,
        TRANSACTION,
        [make_transaction(ts) for ts in (at("10:00"), at("00:04", 2), at("00:05", 2))],
    )
    stores.backfill(archive, offline, f"{tmp_path}/quarantine", name="now")
    with pytest.raises(ValueError, match="No label has features"):
        training.train(
            offline.read(), archive.select(*FRAUD_LABEL.names), f"{tmp_path}/model"
        )
    training_df = training.training_set_from_archive(
        archive, offline, f"{tmp_path}/quarantine", f"{tmp_path}/frame"
    )
    assert to_sorted_rows(training_df.dropna(), "event_time", "window_start") == [
        (at("00:05", 2), at("10:00"))
    ]


def test_reading_compacted_history_ignores_superseded_writes(spark, history, tmp_path):
    counts = [stores.compact(history, str(tmp_path)).count() for _ in range(2)]
    assert counts == [read_history(spark, str(tmp_path)).count()] * 2


def test_repair_overwrites_future_dated_document(spark, history, online):
    online.upsert(history)
    online.upsert(
        frame(
            spark, FEATURE_VERSION, [version("a", at("10:00", day=30), 99, at("10:00"))]
        )
    )
    assert [stores.repair_online(history, online) for _ in range(2)] == [1, 0]


def test_sweep_evicts_expired_keys_and_allows_reinsertion(history, online):
    online.upsert(history)
    pre_sweep_df = online.read()
    expiry = at("10:20") + DAY
    assert [
        online.sweep(as_of) for as_of in (expiry - MICROSECOND, expiry, expiry)
    ] == [(0, 2), (1, 1), (0, 1)]
    assert pre_sweep_df.count() == 2 and to_sorted_rows(online.read(), "store_key") == [
        ("features:b",)
    ]
    online.upsert(history.where("batch_id = 1"))
    assert online.read().count() == 2


def test_upsert_evicts_expired_keys_only_when_enabled(history, online):
    online.table.compact_after = 1
    online.upsert(history)
    next_day_versions = history.where("card_id = 'b'").withColumn(
        "emitted_at", F.lit(at("12:00", day=2))
    )
    for online.evict, expected_count in ((False, 2), (True, 1)):
        online.upsert(next_day_versions)
        assert online.read().count() == expected_count


def test_lookup_filters_keys_before_merging_versions(history, online, capsys):
    for batch_id in (2, 3):
        online.upsert(history.where(F.col("batch_id") == batch_id))
    online.lookup(distinct_store_keys(history)).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("max_by") < plan.index("LeftSemi")


def test_key_value_store_keeps_latest_window(history, tmp_path):
    store = file_backed_store(str(tmp_path))
    assert [
        store.upsert(history.where(F.col("batch_id") == batch_id))
        for batch_id in (3, 4)
    ] == [1, 0]
    assert to_sorted_rows(
        store.lookup(distinct_store_keys(history)), "store_key", "expires_at"
    ) == [("features:a", at("10:20") + DAY)]


def test_file_backed_store_creates_one_file_per_write_and_prunes_by_key_range(tmp_path):
    store = file_backed_store(str(tmp_path))
    store.write([(f"z{i}", "{}", at("10:00")) for i in range(100)])
    (out_of_range_file,) = tmp_path.iterdir()
    # Corrupt the file on purpose: reads outside its key range must never open it.
    out_of_range_file.write_bytes(b"not Parquet")
    keys = ["", "a/é", "k" * 300 + "1", "k" * 300 + "2"]
    for payload in range(12):
        store.write([(key, str(payload), at("10:00")) for key in keys])
    store.write([(keys[-1], "stale", at("11:00")), (keys[-1], "last", at("09:00"))])
    expected = [
        *[(key, "11", at("10:00")) for key in keys[:-1]],
        (keys[-1], "last", at("09:00")),
    ]
    assert list(store.read([*keys, "absent"])) == expected
