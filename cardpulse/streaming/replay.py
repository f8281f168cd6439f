"""Replay stored tables as streams in arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardpulse.functions.time import ZERO_DURATION, period_start
from cardpulse.session import get_parallelism, create_scratch_folder
from cardpulse.sources.files import Folder
from cardpulse.sources.topic import read_folder_stream
from cardpulse.streaming.runner import StreamSettings, finish

_ROWS_PER_STATE_PARTITION = 10_000


class Replay:
    """Replay a table through ``stream``, one micro-batch per epoch-aligned window of the ``time`` column.

    Batch boundaries depend only on the data, not on the cluster or the file system. Rows with a null timestamp
    go in the first batch.
    """

    def __init__(self, rows: DataFrame, time: str, window_duration: timedelta) -> None:
        spark = rows.sparkSession
        window_start = F.unix_micros(period_start(time, window_duration))
        self.count, min_start = rows.agg(
            F.count("*"), F.zeroifnull(F.min(window_start))
        ).first()
        self._folder = Folder(spark, create_scratch_folder(spark, "replay"))
        windowed_df = rows.withColumn(
            "span", F.coalesce(window_start, F.lit(min_start))
        ).hint("rebalance", "span")
        windowed_df.write.partitionBy("span").parquet(f"{self._folder.path}/waiting")
        if not self.count:
            # Stage one empty batch so the job still creates its tables.
            rows.write.parquet(f"{self._folder.path}/waiting/span={min_start}")
        self.starts = set(map(int, self._folder.partitions("span", "waiting")))
        self._folder.create("delivered")
        self.stream = read_folder_stream(
            spark, f"{self._folder.path}/delivered", rows.schema
        )

    def deliver(self, start: int) -> None:
        if start in self.starts:
            self._folder.rename(f"waiting/span={start}", f"delivered/from{start}")


def _choose_state_partition_count(spark: SparkSession, rows: int) -> int:
    """Choose the number of state partitions for the given row count.

    Beyond one partition per core, the count grows with the square root of the row count. Each task reports a
    metric for every state partition to the driver, so that traffic is quadratic in the partition count.
    """
    size_based_count = rows // _ROWS_PER_STATE_PARTITION + 1
    return min(
        size_based_count,
        max(spark.sparkContext.defaultParallelism, 2 * math.isqrt(size_based_count)),
        get_parallelism(spark),
    )


def replay(
    start_job: Callable[[StreamSettings], StreamingQuery], *sources: Replay
) -> None:
    """Replay the sources one window at a time under a new checkpoint, running the job to completion for each."""
    spark = sources[0].stream.sparkSession
    row_count = sum(source.count for source in sources)
    num_partitions = _choose_state_partition_count(spark, row_count)
    checkpoint = create_scratch_folder(spark, "checkpoint")
    settings = StreamSettings(
        checkpoint,
        drain=True,
        arrival_skew=ZERO_DURATION,
        state_partitions=num_partitions,
    )
    for window_start in sorted(set().union(*(source.starts for source in sources))):
        for source in sources:
            source.deliver(window_start)
        finish(start_job(settings))
