"""Run streaming jobs with exactly-once output across restarts."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardpulse.functions.time import MINUTE
from cardpulse.session import allow_concurrent_writers, session_settings
from cardpulse.sources.files import Folder

log = logging.getLogger(__name__)

# Gap between a stream's consecutive step numbers, which leaves room for batch jobs to write in between.
STEP_STRIDE = 100

_QUERY_DIR = "query"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_BOUNDED_MEMORY_KEY = f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage"


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    With ``drain`` the job stops after processing all available data; otherwise it runs every ``trigger``
    until stopped. ``arrival_skew`` is how far out of arrival order the source usually delivers:
    state is retained that much longer, and an event that lags further takes a slower path. ``state_partitions``
    only applies when the checkpoint is first created, and defaults to the session's shuffle partitions.
    """

    checkpoint: str
    trigger: timedelta = timedelta(seconds=5)
    drain: bool = False
    arrival_skew: timedelta = 10 * MINUTE
    state_partitions: int | None = None


class SteppedOutput(Protocol):
    def last_step(self) -> int: ...


def format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def get_or_create_checkpoint_value(
    spark: SparkSession,
    settings: StreamSettings,
    name: str,
    default_factory: Callable[[], Any],
) -> Any:
    """Return a JSON value that is created on first use and stays fixed for the lifetime of the checkpoint."""
    folder = Folder(spark, settings.checkpoint)
    filename = f"{name}.json"
    if not folder.exists(filename):
        folder.write_text(filename, json.dumps(default_factory()))
    return json.loads(folder.read_text(filename))


def has_started(spark: SparkSession, settings: StreamSettings) -> bool:
    """Return whether a query has already run with this checkpoint, in which case the next may retry a batch."""
    return Folder(spark, settings.checkpoint).exists(_QUERY_DIR)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: StreamSettings,
    *,
    emits_on_close: bool = False,
    spark_settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query. ``emits_on_close`` enables no-data micro-batches, needed to emit when the watermark advances."""
    conf = {
        # Default to RocksDB to keep the state of millions of cards off the executor heap.
        f"{_STATE_STORE_PREFIX}.providerClass": spark.conf.get(
            f"{_STATE_STORE_PREFIX}.providerClass", _ROCKSDB_PROVIDER
        ),
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        # Without this, each partition of each aggregation allocates its own native memory, with no overall limit.
        _BOUNDED_MEMORY_KEY: spark.conf.get(_BOUNDED_MEMORY_KEY, "true"),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.noDataMicroBatches.enabled": str(emits_on_close),
        **(spark_settings or {}),
    }
    if settings.state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    trigger = (
        {"availableNow": True}
        if settings.drain
        else {"processingTime": format_interval(settings.trigger)}
    )
    with session_settings(spark, conf):
        return (
            writer.option("checkpointLocation", f"{settings.checkpoint}/{_QUERY_DIR}")
            .trigger(**trigger)
            .start()
        )


def finish(query: StreamingQuery, poll_interval: timedelta = MINUTE) -> None:
    """Wait for a query to terminate, logging a warning for each batch with rows dropped by the watermark."""
    warned_batch_ids, terminated = set(), False
    while not terminated:
        terminated = query.awaitTermination(poll_interval.total_seconds())
        for progress in query.recentProgress:
            if progress.batchId not in warned_batch_ids and any(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                warned_batch_ids.add(progress.batchId)
                log.warning(
                    "Batch %d had events of windows that the watermark had closed",
                    progress.batchId,
                )


@contextmanager
def in_files(
    batch: DataFrame, settings: StreamSettings, apart: str | None = None
) -> Iterator[DataFrame]:
    """Materialize the batch to temporary Parquet files and yield it, deleting the files on exit.

    ``apart`` names a boolean column to partition by, so matching rows can be read without scanning the rest.
    """
    folder = Folder(batch.sparkSession, settings.checkpoint)
    staging_dir = f"batch-{uuid.uuid4().hex}"
    folder.create(staging_dir)
    try:
        with allow_concurrent_writers(batch.sparkSession, folders=2):
            batch.write.parquet(f"{folder.path}/{staging_dir}/rows", partitionBy=apart)
        yield batch.sparkSession.read.schema(batch.schema).parquet(
            f"{folder.path}/{staging_dir}/rows"
        )
    finally:
        folder.remove(staging_dir)


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    outputs: Sequence[SteppedOutput],
    settings: StreamSettings,
    output_mode: str = "update",
    spark_settings: Mapping[str, str] | None = None,
    staged: bool = False,
    computes: bool = False,
) -> StreamingQuery:
    """Call ``write_batch(batch, step)`` for each micro-batch. A retried batch keeps its step number.

    Steps start after the last step in any of the ``outputs``, so a new checkpoint can reuse existing tables.

    A stateful batch that is read more than once must be ``staged`` in files. If it is only cached, concurrent reads
    or lost blocks update the state again, and every read runs one task per state partition. Set ``computes`` if
    ``write_batch`` materializes every batch with :func:`in_files` itself, for example to time it.
    """
    spark = stream.sparkSession
    may_be_retry = has_started(spark, settings)
    base_step = get_or_create_checkpoint_value(
        spark,
        settings,
        "steps_taken",
        lambda: max(output.last_step() for output in outputs),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal may_be_retry
        step = (base_step // STEP_STRIDE + 1 + batch_id) * STEP_STRIDE
        with ExitStack() as stack:
            # Spark disables AQE for stateful streams, but the writes need it to split skewed date partitions.
            stack.enter_context(
                session_settings(
                    batch.sparkSession,
                    {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)},
                )
            )
            # Outputs skip steps they have already written, but Spark's state only advances if the batch is computed.
            if staged or (may_be_retry and not computes):
                batch = stack.enter_context(in_files(batch, settings))
            write_batch(batch, step)
        may_be_retry = False

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(spark, writer, settings, spark_settings=spark_settings)
