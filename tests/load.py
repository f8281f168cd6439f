"""Helpers for measuring the rows read and shuffled by Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class LoadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0


def _run_marker_stage(spark: SparkSession) -> int:
    """Run a trivial stage and return its id once the metrics of all earlier stages are recorded."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        spark.range(1, numPartitions=1).collect()
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (job_id,) = sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    return max(sc.statusTracker().getJobInfo(job_id).stageIds)


@contextmanager
def load_of(spark: SparkSession) -> Iterator[LoadMetrics]:
    """Yield metrics summed over all stages run in the block. They are populated when the block exits."""
    metrics = LoadMetrics()
    first_stage_id = _run_marker_stage(spark) + 1
    yield metrics
    for stage_id in range(first_stage_id, _run_marker_stage(spark)):
        stage = spark.sparkContext._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
