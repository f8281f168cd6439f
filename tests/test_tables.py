"""Tests for atomic, idempotent table writes and the shared scratch folder."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardpulse.functions.time import ZERO_DURATION
from cardpulse.operators.frames import MissingColumnsError
from cardpulse.session import create_scratch_folder, run_concurrently
from cardpulse.sources.schemas import FRAUD_LABEL
from cardpulse.sources.tables import read_table, write_table
from cardpulse.sources.versioned import KeyedTable, VersionedTable
from tests.compare import to_sorted_rows


def pairs(spark, **values):
    return spark.sql("VALUES " + ", ".join(map(repr, values.items()))).toDF(
        "key", "value"
    )


def inject_failure(rows):
    return rows.withColumn("value", F.raise_error("stopped").cast("int"))


def write_plain(rows, location):
    rows.write.mode("append").parquet(location)


@pytest.mark.parametrize("write_first", [write_table, write_plain])
def test_failed_write_preserves_existing_table(spark, tmp_path, write_first):
    write_first(pairs(spark, a=1), str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        write_table(inject_failure(pairs(spark, b=2)), str(tmp_path))
    assert to_sorted_rows(read_table(spark, str(tmp_path))) == [("a", 1)]


def test_failed_first_write_does_not_create_table(spark, tmp_path):
    with pytest.raises(PySparkException, match="stopped"):
        write_table(inject_failure(pairs(spark, a=1)), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_reader_keeps_snapshot_after_overwrite(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(pairs(spark, a=1))
    snapshot_df = table.read()
    table.replace(pairs(spark, b=2))
    assert (to_sorted_rows(snapshot_df), to_sorted_rows(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )


def test_append_skips_repeated_and_older_steps(spark, tmp_path):
    rows_written = [
        VersionedTable(spark, str(tmp_path)).append(pairs(spark, a=step), step)
        for step in (5, 5, 4, 6)
    ]
    assert rows_written == [1, 0, 0, 1]
    assert to_sorted_rows(read_table(spark, str(tmp_path))) == [("a", 5), ("a", 6)]


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], compact_after=2, retain=ZERO_DURATION
    )
    table.upsert(pairs(spark, kept=0, forgotten=-1))
    for step in range(1, 7):
        assert (
            table.upsert(pairs(spark, changed=step), step, keep=F.col("value") >= 0)
            == 1
        )
    assert to_sorted_rows(read_table(spark, str(tmp_path))) == [
        ("changed", 6),
        ("kept", 0),
    ]
    assert to_sorted_rows(table.read(before=6)) == [("changed", 5), ("kept", 0)]
    assert len(list(tmp_path.glob("table_write=*"))) == 3


def test_compacts_appends_without_rewriting_base_files_or_breaking_readers(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.replace(pairs(spark, old=0))
    base_files = set(table.read().inputFiles())
    table.upsert(pairs(spark, changed=0))
    snapshot_df = table.read()
    for step in range(1, 5):
        table.upsert(pairs(spark, changed=step))
    assert to_sorted_rows(snapshot_df) == [("changed", 0), ("old", 0)]
    assert to_sorted_rows(table.read()) == [("changed", 4), ("old", 0)]
    current_files = set(table.read().inputFiles())
    assert (
        base_files < current_files
        and len({path.rpartition("/")[0] for path in current_files}) == 3
    )


def test_compaction_preserves_appended_rows_and_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), compact_after=2)
    for step in range(3):
        table.append(pairs(spark, a=step % 2), partition_by=["value"])
    assert (
        to_sorted_rows(table.read()) == [("a", 0), ("a", 0), ("a", 1)]
        and len(table.superseded()) == 2
    )


def test_empty_table_can_be_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=1)
    assert [table.upsert(pairs(spark, a=1).limit(0)) for _ in range(2)] == [0, 0]


def test_overwrite_does_not_delete_files_from_other_runs(spark, tmp_path):
    write_table(pairs(spark, a=0), str(tmp_path))
    existing_paths = list(tmp_path.rglob("*"))
    table = VersionedTable(spark, str(tmp_path))
    for value in range(3):
        table.replace(pairs(spark, a=value))
    assert all(path.exists() for path in existing_paths)


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = write_table(
        pairs(spark, a=1).limit(0), str(tmp_path), partition_by=["value"]
    )
    assert (empty_df.dtypes, empty_df.count()) == (
        [("key", "string"), ("value", "int")],
        0,
    )


def test_read_table_reports_missing_path_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_table(spark, f"{tmp_path}/nowhere")
    pairs(spark, a=1).toDF("txn_id", "is_fraud_label").write.parquet(
        f"{tmp_path}/labels"
    )
    with pytest.raises(MissingColumnsError, match="card_id, event_time"):
        read_table(spark, f"{tmp_path}/labels", FRAUD_LABEL)


def test_scratch_folders_are_unique_and_under_shared_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "trial")
    second = create_scratch_folder(spark, "trial")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
