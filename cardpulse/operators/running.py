"""Skew-resistant running aggregates that split hot keys across tasks.

A plain window partitioned by card sorts all of a card's rows in one task. That is fine for most cards,
so they use one. A hot card is range-partitioned into slices by its sort order. The slices are first
pre-aggregated with map-side combining; a window over those few summaries computes the aggregate of the
preceding slices; and the result is prepended to each slice as a carryover row. Each slice can then be
processed independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.summaries import Summary, SumSummary, merge
from cardpulse.operators.frames import union_by_name, deduplicate_by_id
from cardpulse.operators.skew import SLICE, Slicer, slice_hot_keys

_CARRYOVER = "_carried"
_GROUP = "_group"
_VALUE = "_value"


class ScanFrame(Enum):
    """The window frame of a running aggregate within a key."""

    THROUGH = auto()  # earlier rows, the current row and its ties
    EARLIER = auto()  # strictly earlier rows; requires a single integer order column
    PRECEDING = auto()  # strictly earlier rows; requires an ordering without ties
    ONWARD = auto()  # the current row, its ties and later rows
    ALL = auto()


@dataclass(frozen=True)
class Scan:
    """Summaries to accumulate, additionally partitioned by the ``within`` columns.

    ``distinct_counts`` maps input columns to the output names of their non-null distinct counts; use it
    with ``ScanFrame.THROUGH``. Both kinds of column should have low cardinality (time windows or
    categorical codes), since a hot key has one summary row per slice and value.
    """

    summaries: Sequence[Summary]
    reach: ScanFrame = ScanFrame.THROUGH
    within: Sequence[str] = ()
    distinct_counts: Mapping[str, str] = field(default_factory=dict)

    @property
    def results(self) -> list[Summary]:
        """The summaries, plus the distinct counts expressed as sums of first-occurrence flags."""
        return [
            *self.summaries,
            *[SumSummary(name, F.col(name)) for name in self.distinct_counts.values()],
        ]


def backdate_summaries(df: DataFrame | None, time: str) -> DataFrame | None:
    """Backdate stored summaries so that they sort before every data row when ordered by ``time`` first."""
    return (
        None
        if df is None
        else df.withColumn(time, F.expr("TIMESTAMP_LTZ '0001-01-01 00:00:00Z'"))
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    slicer: Slicer | None,
    *scans: Scan,
    once_per: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Replace each summary column with its running aggregate over the scan's window frame.

    Each row must hold its own summary in a column named after the summary, and the first of ``order_cols``
    must be non-null. If given, ``once_per`` is the ID column to deduplicate on. All scans share one
    shuffle, as does the deduplication of unsliced keys. ``tasks`` sets the number of shuffle partitions;
    by default Spark chooses it from the compressed shuffle size.
    """
    value_cols = {
        name + _VALUE: F.col(column)
        for scan in scans
        for column, name in scan.distinct_counts.items()
    }
    count_cols = {
        name: F.expr("bigint(NULL)")
        for scan in scans
        for name in scan.distinct_counts.values()
    }
    data_rows = df.withColumns({_CARRYOVER: F.lit(False), **value_cols, **count_cols})
    # This hash is the leading sort key, because it compares faster than IDs with a common prefix.
    group_hash = F.xxhash64(*keys, SLICE)
    if slicer is None:
        all_rows = data_rows.withColumn(SLICE, F.expr("double(NULL)"))
    else:
        sliced = slicer(data_rows)
        hot_rows = sliced.where(F.isnotnull(SLICE))
        if once_per:
            # Duplicates may themselves be the cause of the skew, so deduplicate hot keys before the shuffle.
            hot_rows = hot_rows.distinct()
            sliced = union_by_name(sliced.where(F.isnull(SLICE)), hot_rows)
        all_rows = union_by_name(
            sliced, _build_carryover_rows(hot_rows, keys, list(value_cols), scans)
        )
    hashed = all_rows.withColumn(_GROUP, group_hash)
    result = hashed.repartition(tasks, _GROUP) if tasks else hashed.repartition(_GROUP)

    slice_keys = [_GROUP, *keys, SLICE]
    if once_per:
        result = deduplicate_by_id(result, once_per, slice_keys, order_cols)
    for scan in scans:
        partition_cols = [*slice_keys, *scan.within]
        for name in scan.distinct_counts.values():
            first_occurrence = _first_occurrence_flag(
                name + _VALUE, partition_cols, order_cols
            )
            result = result.withColumn(
                name, F.when(F.col(_CARRYOVER), F.col(name)).otherwise(first_occurrence)
            )
        result = result.withColumns(
            _within_slice_aggregates(partition_cols, order_cols, scan)
        )
    return result.where(f"NOT {_CARRYOVER}").drop(
        _GROUP, SLICE, _CARRYOVER, *value_cols
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    once_per: str | None = None,
) -> DataFrame:
    """Add a 1-based row number per key as ``output_col``. The ordering must have no ties."""
    count = SumSummary(output_col, F.lit(1).cast("long"))
    slicer = slice_hot_keys(df, keys, order_cols[0])
    return with_running_aggregates(
        df.withColumn(output_col, count.of_row()),
        keys,
        order_cols,
        slicer,
        Scan([count]),
        once_per=once_per,
    )


def _first_occurrence_flag(
    value_col: str, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    occurrence = F.row_number().over(
        Window.partitionBy(*partition_cols, value_col).orderBy(*order_cols)
    )
    return ((occurrence == 1) & F.isnotnull(value_col)).cast("long")


def _build_carryover_rows(
    sliced: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    scans: Sequence[Scan],
) -> DataFrame:
    """Build each slice's carryover rows: aggregates from the other slices and the distinct values already seen."""
    within_cols = dict.fromkeys(name for scan in scans for name in scan.within)
    summaries = [summary for scan in scans for summary in scan.summaries]
    carryover = sliced.groupBy(*keys, *within_cols, *value_cols, SLICE).agg(
        *merge(summaries)
    )
    if keys:
        carryover = carryover.repartition(*keys)
    for scan in scans:
        partition_cols = [*keys, *scan.within]
        for name in scan.distinct_counts.values():
            value_col = name + _VALUE
            first_slice = F.first(SLICE).over(
                Window.partitionBy(*partition_cols, value_col).orderBy(SLICE)
            )
            seen_value = F.when(F.col(SLICE) > first_slice, F.col(value_col))
            carryover = carryover.withColumns(
                {
                    name: _first_occurrence_flag(value_col, partition_cols, [SLICE]),
                    value_col: seen_value,
                }
            )
        carryover = carryover.withColumns(_cross_slice_aggregates(partition_cols, scan))
    return carryover.withColumn(_CARRYOVER, F.lit(True))


def _cross_slice_aggregates(
    partition_cols: Sequence[str], scan: Scan
) -> dict[str, Column]:
    direction = F.desc if scan.reach is ScanFrame.ONWARD else F.asc
    window = Window.partitionBy(*partition_cols).orderBy(direction(SLICE))
    frame_end = Window.unboundedFollowing if scan.reach is ScanFrame.ALL else -1
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    # Other scans' partition columns and distinct-count values can give a slice several summary rows;
    # only the first gets the carryover.
    is_first_in_slice = ~F.lag(SLICE).over(window).eqNullSafe(F.col(SLICE))
    return {
        summary.name: F.when(is_first_in_slice, summary.merged(frame))
        for summary in scan.results
    }


def _within_slice_aggregates(
    partition_cols: Sequence[str], order_cols: Sequence[str], scan: Scan
) -> dict[str, Column]:
    # Carryover rows have null order columns, so they sort first in either direction. All frames begin
    # at the start of the slice, which lets Spark evaluate them in one pass.
    direction = (
        F.desc_nulls_first if scan.reach is ScanFrame.ONWARD else F.asc_nulls_first
    )
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    if scan.reach is ScanFrame.ALL:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carryover = {
            summary.name: F.max(F.when(F.col(_CARRYOVER), F.col(summary.name)))
            for summary in scan.results
        }
        return {
            s.name: F.coalesce(carryover[s.name].over(full_frame), s.merged(full_frame))
            for s in scan.results
        }
    if scan.reach is ScanFrame.PRECEDING:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
    else:
        frame = window.rangeBetween(
            Window.unboundedPreceding, -1 if scan.reach is ScanFrame.EARLIER else 0
        )
    return {summary.name: summary.merged(frame) for summary in scan.results}
