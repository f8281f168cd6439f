"""Per-row trailing window aggregates, computed in linear time.

Spark recomputes a sliding frame for every row. That is cheapest when frames are small, so it is
used for non-skewed keys, but the cost is quadratic for a skewed key.

For skewed keys, time is split into blocks of the window length, so a trailing window is a prefix of
the current block plus a suffix of the previous one (van Herk, 1992). Each row gets a copy shifted
forward by one window length; the suffix is then the shifted copies from the current row onward. Both
parts are running aggregates, and since nothing is subtracted, maxima work and sums lose no precision.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.summaries import Summary, SumSummary, row_summaries
from cardpulse.functions.time import MICROSECOND, micros, period_start, shift_timestamp
from cardpulse.functions.values import explode_structs, record
from cardpulse.operators.frames import union_by_name, deduplicate_by_id
from cardpulse.operators.running import ScanFrame, Scan, with_running_aggregates
from cardpulse.operators.skew import Slicer, key_hash, rows_per_key, slice_hot_keys
from cardpulse.session import create_scratch_folder
from cardpulse.sources.tables import write_table

# A key is skewed if it has more rows than this in any one block of the longest window.
ROWS_PER_FRAME = 500

# Caps the broadcast list of skewed keys at 8 MB. Above this limit, all keys are treated as skewed.
MAX_CROWDED_KEYS = 1_000_000

# Shifted copies are mostly nulls, so they are tiny in a shuffle, but wide in each of a task's concurrent sorts.
# Their tasks are therefore sized by row count.
ROWS_PER_TASK = 100_000

_KEY = "_key"
_DELAY = "_delay"
_ECHO = "_echo"


@dataclass(frozen=True)
class TrailingWindow:
    """Summaries and distinct counts (input column to output name) to compute over ``[time - length, time]``."""

    length: timedelta
    summaries: Sequence[Summary]
    distinct_counts: Mapping[str, str] = field(default_factory=dict)


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    *windows: TrailingWindow,
    once_per: str | None = None,
) -> DataFrame:
    """Add each window's aggregates to every row. Both bounds are inclusive, so all ties are included.

    If ``once_per`` is given, rows are deduplicated on that id column.
    """
    skewed_keys = _find_skewed_keys(
        rows, keys, time, max(window.length for window in windows)
    )
    hashes = skewed_keys.limit(MAX_CROWDED_KEYS + 1).toArrow()
    if not hashes.num_rows:
        return _with_sliding_frames(rows, keys, time, windows, once_per)

    non_skewed = None
    if hashes.num_rows <= MAX_CROWDED_KEYS:
        broadcast_keys = F.broadcast(rows.sparkSession.createDataFrame(hashes))
        join_condition = key_hash(keys) == F.col(_KEY)
        non_skewed = _with_sliding_frames(
            rows.join(broadcast_keys, join_condition, "left_anti"),
            keys,
            time,
            windows,
            once_per,
        )
        rows = rows.join(broadcast_keys, join_condition, "left_semi")
    # Block aggregation reads these rows several times, so materialize them to avoid rescanning the full input.
    rows = write_table(
        rows.distinct() if once_per else rows,
        create_scratch_folder(rows.sparkSession, "crowded"),
    )
    return union_by_name(
        non_skewed,
        _with_block_aggregates(
            rows, keys, time, windows, slice_hot_keys(rows, keys, time)
        ),
    )


def _find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], time: str, length: timedelta
) -> DataFrame:
    """Return the hashes of keys with too many rows in one block, or too many in total for one task."""
    block_counts = rows.groupBy(
        key_hash(keys).alias(_KEY), period_start(time, length)
    ).count()
    key_counts = block_counts.groupBy(_KEY).agg(
        F.max("count").alias("most"), F.sum("count").alias("total")
    )
    is_skewed = (F.col("most") > ROWS_PER_FRAME) | (
        F.col("total") > rows_per_key(rows.sparkSession)
    )
    return key_counts.where(is_skewed).select(_KEY)


def _with_sliding_frames(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    windows: Sequence[TrailingWindow],
    once_per: str | None,
) -> DataFrame:
    partition_cols = [_KEY, *keys]
    order_cols = ["_micros"]
    keyed = rows.withColumns({_KEY: key_hash(keys), "_micros": F.unix_micros(time)})
    if once_per:
        keyed = deduplicate_by_id(keyed, once_per, partition_cols, order_cols)
    results = {}
    for window in windows:
        frame = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rangeBetween(-micros(window.length), 0)
        )
        results |= {
            summary.name: summary.of_rows(frame) for summary in window.summaries
        }
        for column, name in window.distinct_counts.items():
            results[name] = F.size(F.collect_set(column).over(frame)).cast("long")
    return keyed.withColumns(results).drop(_KEY, *order_cols)


def _with_block_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    windows: Sequence[TrailingWindow],
    slicer: Slicer | None,
) -> DataFrame:
    # Each row appears once with zero delay, plus one shifted copy per distinct window length.
    delay = F.col(_DELAY)
    delays = sorted({0, *[micros(window.length) for window in windows]})
    columns = {time: F.timestamp_micros(F.unix_micros(time) + delay)}
    markers, scans, blocks, results = [], [], {}, {}
    for window_index, window in enumerate(windows):
        is_original, is_shifted = delay == 0, delay == micros(window.length)
        summaries = list(window.summaries)
        columns |= row_summaries(summary.only(is_original) for summary in summaries)
        columns |= row_summaries(
            summary.only(is_shifted).renamed(_ECHO) for summary in summaries
        )
        for column, name in window.distinct_counts.items():
            markers.append(
                _build_distinct_markers(rows, keys, time, window.length, column, name)
            )
            summaries.append(SumSummary(name, F.col(name)))
        shifted_summaries = [summary.renamed(_ECHO) for summary in summaries]
        block = f"_block_{window_index}"
        blocks[block] = period_start(time, window.length)
        scans += [
            Scan(summaries, ScanFrame.THROUGH, [block]),
            Scan(shifted_summaries, ScanFrame.ONWARD, [block]),
        ]
        results |= {
            summary.name: summary.plus(shifted)
            for summary, shifted in zip(summaries, shifted_summaries)
        }

    exploded = rows.withColumn(_DELAY, F.explode(F.lit(delays))).withColumns(columns)
    num_tasks = max(
        rows.count() * len(delays) // ROWS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    aggregated = with_running_aggregates(
        union_by_name(exploded, *markers).withColumns(blocks),
        keys,
        [time],
        slicer,
        *scans,
        tasks=num_tasks,
    )
    return (
        aggregated.where(delay == 0)
        .withColumns(results)
        .select(*rows.columns, *results)
    )


def _build_distinct_markers(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    length: timedelta,
    column: str,
    name: str,
) -> DataFrame:
    """Build marker rows that count each value exactly once in every window containing it.

    Within a block, a value is counted from its first occurrence onward. Before that, it is counted
    up to the shifted timestamp of its last occurrence in the previous block.
    """
    shifted_time = shift_timestamp(time, length)
    null_time = F.lit(None).cast("timestamp_ltz")
    occurrences = rows.where(F.isnotnull(column)).select(
        *keys,
        column,
        explode_structs(
            [
                record(_used=time, _echoed=null_time),
                record(_used=null_time, _echoed=shifted_time),
            ]
        ),
    )
    block = period_start(F.coalesce("_used", "_echoed"), length)
    bounds = occurrences.groupBy(*keys, column, block.alias("_block")).agg(
        F.min("_used").alias("_used"), F.max("_echoed").alias("_echoed")
    )
    carryover_end = F.when(
        F.isnotnull("_echoed"),
        F.least("_echoed", shift_timestamp("_used", -MICROSECOND)),
    )
    one = F.lit(1).cast("long")
    null_long = F.lit(None).cast("long")
    markers = [
        record(**{time: "_used", name: one, name + _ECHO: null_long}),
        record(**{time: carryover_end, name: null_long, name + _ECHO: one}),
    ]
    return (
        bounds.select(*keys, "_block", explode_structs(markers))
        .where(F.col(time) >= F.col("_block"))
        .drop("_block")
    )
