"""An append-only, date-partitioned table with partition pruning on read."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.functions.time import ZERO_DURATION, shift_timestamp, utc_date
from cardpulse.sources.versioned import VersionedTable

_DAY = "utc_day"


class DatePartitionedTable:
    """A table partitioned by the UTC date of the timestamp column named by ``time``."""

    def __init__(self, spark: SparkSession, path: str, time: str) -> None:
        self._table = VersionedTable(spark, path)
        self._time = time

    def append(self, df: DataFrame, step: int) -> int:
        return self._table.append(
            df.withColumn(_DAY, F.unix_date(utc_date(self._time))), step, [_DAY]
        )

    def around(
        self,
        reference_df: DataFrame,
        time: str,
        tolerance: timedelta = ZERO_DURATION,
        before: int | None = None,
    ) -> DataFrame | None:
        """Read the date partitions within ``tolerance`` of any ``time`` value in ``reference_df``.

        If ``before`` is given, only earlier steps are read. Return None if no matching step has been written.
        """
        if not self._table.exists(before):
            return None
        first_day, last_day = (
            F.unix_date(utc_date(shift_timestamp(time, sign * tolerance)))
            for sign in (-1, 1)
        )
        days = [
            day
            for (day,) in reference_df.select(
                F.explode(F.sequence(first_day, last_day))
            )
            .distinct()
            .collect()
        ]
        return self._table.read(before).where(F.col(_DAY).isin(days)).drop(_DAY)
