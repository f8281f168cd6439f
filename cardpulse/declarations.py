"""Declarative API for windowed features.

Each feature is defined once. The batch, running, trailing, incremental and streaming operators differ
only in which rows they aggregate; all use this module to compute features from partial aggregates.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions.summaries import (
    NUMERIC_STATISTICS,
    Moments,
    Summary,
    SumSummary,
)
from cardpulse.functions.time import ZERO_DURATION, period_start, shift_timestamp
from cardpulse.functions.values import ColumnOrName, finite_or_null

STATISTICS = ("count", "distinct", *NUMERIC_STATISTICS)


@dataclass(frozen=True)
class Feature:
    """A statistic computed over the rows in a window.

    ``count`` counts rows and takes no column. ``distinct`` is the exact count of distinct non-null
    values. The other statistics ignore null and non-finite values and are null if no values remain.
    """

    name: str
    statistic: str
    column: str | None = None

    def __post_init__(self) -> None:
        if self.statistic not in STATISTICS:
            raise ValueError(
                f"{self.name}: the statistic must be one of {', '.join(STATISTICS)}"
            )
        if (self.statistic == "count") != (self.column is None):
            raise ValueError(f"{self.name}: every statistic but count takes a column")


@dataclass(frozen=True)
class FeatureWindow:
    """A tumbling window ``[start, end)`` aligned to the Unix epoch plus ``offset``.

    Streaming jobs accept an event until ``lateness`` after the end of its window.
    """

    name: str
    length: timedelta
    features: tuple[Feature, ...]
    lateness: timedelta = ZERO_DURATION
    offset: timedelta = ZERO_DURATION

    def __post_init__(self) -> None:
        if self.length <= ZERO_DURATION or self.lateness < ZERO_DURATION:
            raise ValueError(
                f"Window {self.name} needs a positive length and no negative lateness"
            )

    def start(self, time: ColumnOrName) -> Column:
        return period_start(time, self.length, self.offset)

    def end(self, time: ColumnOrName) -> Column:
        return shift_timestamp(self.start(time), self.length)

    def deadline(self, time: ColumnOrName) -> Column:
        """Return the latest allowed arrival time for the given event time."""
        return shift_timestamp(self.start(time), self.length + self.lateness)

    @property
    def row_count(self) -> str:
        """Name of the window's row count summary column."""
        return f"rows_{self.name}"

    @property
    def distinct_counts(self) -> dict[str, str]:
        """Mapping from input column to the column in which operators store its distinct count."""
        distinct_columns = [
            feature.column
            for feature in self.features
            if feature.statistic == "distinct"
        ]
        return {column: f"{column}_{self.name}_distinct" for column in distinct_columns}

    @cached_property
    def summaries(self) -> tuple[Summary, ...]:
        """Required partial aggregates, excluding distinct counts. Cached because every micro-batch uses them."""
        required_summaries: list[Summary] = [
            SumSummary(self.row_count, F.lit(1).cast("long"))
        ]
        for column, moments in self._moments.items():
            required_summaries += moments.summaries(finite_or_null(column))
        return tuple(required_summaries)

    @cached_property
    def values(self) -> Mapping[str, Column]:
        """Feature expressions by name, built from the summary and distinct count columns."""
        return {feature.name: self._value(feature) for feature in self.features}

    def _value(self, feature: Feature) -> Column:
        if feature.statistic in NUMERIC_STATISTICS:
            return getattr(self._moments[feature.column], feature.statistic)()
        return F.zeroifnull(self.distinct_counts.get(feature.column, self.row_count))

    @property
    def _moments(self) -> dict[str, Moments]:
        stats_by_column = defaultdict(set)
        for feature in self.features:
            if feature.statistic in NUMERIC_STATISTICS:
                stats_by_column[feature.column].add(feature.statistic)
        return {
            column: Moments(f"{column}_{self.name}", statistics)
            for column, statistics in stats_by_column.items()
        }


@dataclass(frozen=True)
class FeatureSet:
    """Features per ``entity`` and ``inner`` window, combined with those of the enclosing ``outer`` window.

    ``derived`` features are expressions over the other features. ``order`` sets the order of the
    output feature columns and defaults to declaration order.
    """

    entity: str
    time: str
    inner: FeatureWindow
    outer: FeatureWindow | None = None
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    order: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        inner, outer = self.inner, self.outer
        if outer and (
            outer.length % inner.length or (outer.offset - inner.offset) % inner.length
        ):
            raise ValueError(
                f"Windows {inner.name} must fit exactly into windows {outer.name}"
            )
        if outer and outer.name == inner.name:
            raise ValueError(f"Both windows are named {inner.name}")

    @property
    def windows(self) -> tuple[FeatureWindow, ...]:
        return (self.inner, self.outer) if self.outer else (self.inner,)

    @property
    def widest(self) -> FeatureWindow:
        return self.windows[-1]

    @property
    def columns(self) -> tuple[str, ...]:
        feature_names = (
            feature.name for window in self.windows for feature in window.features
        )
        return self.order or (*feature_names, *self.derived)

    @property
    def inputs(self) -> list[str]:
        input_columns = (
            f.column for window in self.windows for f in window.features if f.column
        )
        return list(dict.fromkeys([self.entity, self.time, *input_columns]))

    @property
    def distinct_inputs(self) -> list[str]:
        return list(
            dict.fromkeys(c for window in self.windows for c in window.distinct_counts)
        )

    def finish(self, summaries_df: DataFrame) -> DataFrame:
        """Add all feature columns to a DataFrame containing the summaries for each window."""
        window_exprs = {
            name: value for w in self.windows for name, value in w.values.items()
        }
        derived_exprs = {
            name: build_expr() for name, build_expr in self.derived.items()
        }
        return summaries_df.withColumns(window_exprs).withColumns(derived_exprs)
