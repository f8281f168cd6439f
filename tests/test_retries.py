"""Tests that task retries do not change a job's output or reported row count."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cardpulse.operators.classes import stratified_split
from cardpulse.operators.events import to_messages
from cardpulse.sources.tables import read_input_table
from cardpulse.sources.versioned import VersionedTable
from tests.compare import assert_rows_equal, to_sorted_rows


def inject_transient_failure(df):
    def fail_first_attempt(values: pa.Array) -> pa.Array:
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of an executor")
        return values

    return df.withColumn(
        "is_fraud_label",
        F.arrow_udf(fail_first_attempt, "int").asNondeterministic()("is_fraud_label"),
    )


@pytest.mark.parametrize(
    ("table", "numbering"),
    [
        ("card_txns", lambda archive: to_messages(archive, partitions=2)),
        ("training_frame", lambda training_df: stratified_split(training_df, "row_id")),
    ],
)
def test_task_retries_preserve_row_numbering_and_output(
    spark, odd_tables, tmp_path, table, numbering
):
    numbered_df = numbering(read_input_table(spark, odd_tables, table))
    output_table = VersionedTable(spark, str(tmp_path))
    expected = to_sorted_rows(numbered_df)
    assert output_table.append(inject_transient_failure(numbered_df)) == len(expected)
    assert_rows_equal(to_sorted_rows(output_table.read()), expected)
