"""Compute declared features over tumbling, running and trailing windows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from cardpulse.declarations import FeatureSet, FeatureWindow
from cardpulse.functions.summaries import (
    Summary,
    SumSummary,
    merge,
    row_summaries,
    summarize,
)
from cardpulse.functions.time import shift_timestamp, from_utc_ntz
from cardpulse.operators.frames import require_columns, union_by_name
from cardpulse.operators.running import (
    Scan,
    backdate_summaries,
    with_running_aggregates,
)
from cardpulse.operators.skew import slice_hot_keys
from cardpulse.operators.trailing import TrailingWindow, with_trailing_aggregates

# Returns the condition for including a row in the given window.
WindowPredicate = Callable[[FeatureWindow], Column]

PERIOD = "period_start"


def filter_windowable_rows(rows: DataFrame, features: FeatureSet) -> DataFrame:
    """Keep rows with a non-null entity and timestamp. Timezone-naive timestamps are treated as UTC."""
    require_columns(rows, features.inputs, "The input of the feature set")
    valid_rows = rows.where(F.isnotnull(features.entity) & F.isnotnull(features.time))
    if isinstance(rows.schema[features.time].dataType, TimestampNTZType):
        return valid_rows.withColumn(features.time, from_utc_ntz(features.time))
    return valid_rows


def _assign_windows(rows: DataFrame, features: FeatureSet) -> DataFrame:
    return filter_windowable_rows(rows, features).withColumns(
        {
            PERIOD: features.widest.start(features.time),
            "window_start": features.inner.start(features.time),
        }
    )


def tumbling_features(rows: DataFrame, features: FeatureSet) -> DataFrame:
    """Compute one feature row per entity and inner window in a single scan of ``rows``."""
    return roll_up_cells(summarize_cells(rows, features), features)


def cell_keys(features: FeatureSet) -> list[str]:
    return [features.entity, PERIOD, "window_start", *features.distinct_inputs]


def cell_summaries(
    features: FeatureSet, counts: WindowPredicate | None = None
) -> list[Summary]:
    summaries = []
    for window in features.windows:
        condition = counts(window) if counts else None
        summaries += [
            summary if condition is None else summary.only(condition)
            for summary in window.summaries
        ]
    return summaries


def summarize_cells(
    rows: DataFrame, features: FeatureSet, counts: WindowPredicate | None = None
) -> DataFrame:
    """Pre-aggregate rows into cells: one partial aggregate per entity, inner window and distinct-count value.

    Cells are sufficient to compute every feature, and their number depends on an entity's hours and
    categories rather than its row count. ``period_start`` is the start of the widest window.
    """
    grouped = _assign_windows(rows, features).groupBy(*cell_keys(features))
    return grouped.agg(*summarize(cell_summaries(features, counts)))


def merge_cells(cells: DataFrame, features: FeatureSet) -> DataFrame:
    """Merge cells (partial aggregates) that were computed at different times."""
    return cells.groupBy(*cell_keys(features)).agg(*merge(cell_summaries(features)))


def roll_up_cells(cells: DataFrame, features: FeatureSet) -> DataFrame:
    """Roll cells up into inner windows, then into outer windows, with a single shuffle."""
    period_keys = [features.entity, PERIOD]
    outer_summaries = []
    if features.outer:
        cells = cells.repartition(*period_keys)
        outer_summaries += features.outer.summaries
        for column, name in features.outer.distinct_counts.items():
            row_number = F.row_number().over(
                Window.partitionBy(*period_keys, column).orderBy("window_start")
            )
            first_occurrence = SumSummary(
                name, ((row_number == 1) & F.isnotnull(column)).cast("long")
            )
            cells = cells.withColumn(name, first_occurrence.of_row())
            outer_summaries.append(first_occurrence)

    # With a single distinct-count column, values are already unique per window, so a plain count suffices.
    count_values = F.count if len(features.distinct_inputs) == 1 else F.count_distinct
    windows = cells.groupBy(*period_keys, "window_start").agg(
        *merge([*features.inner.summaries, *outer_summaries]),
        *[
            count_values(c).alias(name)
            for c, name in features.inner.distinct_counts.items()
        ],
    )
    period_window = Window.partitionBy(*period_keys)
    windows = windows.withColumns(
        {s.name: s.merged(period_window) for s in outer_summaries}
    )
    # Drop inner windows whose rows contribute only to the outer window.
    return select_window_features(
        windows.where(F.isnotnull(features.inner.row_count)), features
    )


def select_window_features(
    summarized: DataFrame, features: FeatureSet, *extra_cols: str
) -> DataFrame:
    """Select the entity, window bounds and final features from rows with ``window_start`` and the summaries."""
    window_end = shift_timestamp("window_start", features.inner.length).alias(
        "window_end"
    )
    return features.finish(summarized).select(
        features.entity, "window_start", window_end, *features.columns, *extra_cols
    )


def running_features(
    rows: DataFrame,
    features: FeatureSet,
    order: Sequence[str] | None = None,
    counts: WindowPredicate | None = None,
    earlier: DataFrame | None = None,
    once_per: str | None = None,
) -> DataFrame:
    """Add cumulative features within each row's windows, up to and including the row and its ties.

    Rows are sorted by ``order``, which starts with a timestamp and defaults to the event time.
    ``earlier`` holds the partial aggregates (cells) of rows that precede all of ``rows`` in that
    order. If ``once_per`` is given, rows are deduplicated on that id column.
    """
    order = list(order or [features.time])
    current_rows = _assign_windows(rows, features).withColumns(
        {"_own": F.lit(True), **row_summaries(cell_summaries(features, counts))}
    )
    combined = union_by_name(current_rows, backdate_summaries(earlier, order[0]))

    scans = []
    for window, start_col in zip(features.windows, ["window_start", PERIOD]):
        # A row excluded from a window must not contribute to its distinct counts either.
        distinct_counts = {
            f"{name}_of": name for name in window.distinct_counts.values()
        }
        values = [
            F.when(F.isnotnull(window.row_count), F.col(column))
            for column in window.distinct_counts
        ]
        combined = combined.withColumns(dict(zip(distinct_counts, values)))
        scans.append(
            Scan(window.summaries, within=[start_col], distinct_counts=distinct_counts)
        )

    slicer = slice_hot_keys(current_rows, [features.entity], order[0])
    aggregated = with_running_aggregates(
        combined, [features.entity], order, slicer, *scans, once_per=once_per
    )
    return features.finish(aggregated.where("_own")).select(
        *rows.columns, *features.columns
    )


def trailing_features(
    rows: DataFrame, features: FeatureSet, once_per: str | None = None
) -> DataFrame:
    """Add features over the trailing windows that end at each row's timestamp."""
    windows = [
        TrailingWindow(w.length, w.summaries, w.distinct_counts)
        for w in features.windows
    ]
    summarized = with_trailing_aggregates(
        filter_windowable_rows(rows, features),
        [features.entity],
        features.time,
        *windows,
        once_per=once_per,
    )
    return features.finish(summarized).select(*rows.columns, *features.columns)
