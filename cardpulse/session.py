"""Spark session helpers and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cardpulse.sources.files import Folder

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this type has min/max statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One micro-batch generates more classes than the default cache holds (100), so each batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "cardpulse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults; all other configuration comes from the cluster."""
    conf = (
        SparkConf()
        .setAppName(name)
        .setAll([*DEFAULT_SETTINGS.items(), *(settings or {}).items()])
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a wide stage: the larger of the shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder accessible to all executors and return its path. It is deleted when the application exits."""
    folder = Folder(spark, f"{_get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.create()
    folder.remove_at_exit()
    return folder.path


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared folder so that iterative jobs can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_shared_root(spark))


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardpulse-"))
    return sc.getCheckpointDir()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results.

    This keeps the cluster busy during one action's straggler tasks. All actions finish before any error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame | None) -> Iterator[DataFrame | None]:
    """Persist ``rows`` within the block, unless None or already cached. Lost partitions are recomputed as usual."""
    if rows is None or rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def allow_concurrent_writers(
    spark: SparkSession, folders: int
) -> AbstractContextManager[None]:
    """Temporarily let each task write up to ``folders`` output partitions concurrently, which avoids a sort."""
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    return session_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(folders + 1)}
    )
