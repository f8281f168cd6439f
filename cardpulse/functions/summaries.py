"""Mergeable partial aggregates.

A summary is a column holding a partial aggregate over a set of rows. Summaries of disjoint sets merge
into the summary of their union, so hot keys can be aggregated across tasks, hours roll up into days,
and streaming or daily jobs can resume from stored state. Null represents an empty set of rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _over(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


@dataclass(frozen=True, eq=False)
class Summary(ABC):
    """A partial aggregate of the expression ``value``, stored in the column ``name``."""

    name: str
    value: Column

    def of_row(self) -> Column:
        """Return the summary of a single row."""
        return self.value

    @abstractmethod
    def of_rows(self, window: WindowSpec | None = None) -> Column:
        """Aggregate the raw rows in a group or window frame."""

    def merged(self, window: WindowSpec | None = None) -> Column:
        """Merge the summaries in a group or window frame."""
        return replace(self, value=F.col(self.name)).of_rows(window)

    @cached_property
    def aggregate(self) -> Column:
        return self.of_rows().alias(self.name)

    @cached_property
    def merging_aggregate(self) -> Column:
        return self.merged().alias(self.name)

    @abstractmethod
    def plus(self, other: Summary) -> Column:
        """Merge with another summary of the same type in the same row."""

    def only(self, condition: Column) -> Summary:
        """Return a copy that aggregates only the rows matching ``condition``."""
        return replace(self, value=F.when(condition, self.value))

    def renamed(self, suffix: str) -> Summary:
        return replace(self, name=self.name + suffix)


class SumSummary(Summary):
    def of_rows(self, window: WindowSpec | None = None) -> Column:
        return _over(F.sum(self.value), window)

    def plus(self, other: Summary) -> Column:
        return F.coalesce(F.col(self.name) + F.col(other.name), self.name, other.name)


class MinSummary(Summary):
    def of_rows(self, window: WindowSpec | None = None) -> Column:
        return _over(F.min(self.value), window)

    def plus(self, other: Summary) -> Column:
        return F.least(self.name, other.name)


class MaxSummary(Summary):
    def of_rows(self, window: WindowSpec | None = None) -> Column:
        return _over(F.max(self.value), window)

    def plus(self, other: Summary) -> Column:
        return F.greatest(self.name, other.name)


@dataclass(frozen=True, eq=False)
class SquaredDeviationsSummary(Summary):
    """The sum of squared deviations from the mean.

    ``count`` and ``total`` name the count and sum summaries of the same values. Avoiding a raw sum of
    squares prevents catastrophic cancellation when amounts are large and their variance is small.
    """

    count: str
    total: str

    def of_row(self) -> Column:
        return self.value * 0.0

    def of_rows(self, window: WindowSpec | None = None) -> Column:
        return _over(F.var_pop(self.value), window) * _over(F.count(self.value), window)

    def merged(self, window: WindowSpec | None = None) -> Column:
        # The between-group sum of squares for k groups, sum(count * (mean - overall_mean) ** 2), equals
        # k * (cov(total, mean) - overall_mean * cov(count, mean)), which can be computed in a single pass.
        mean = F.try_divide(self.total, self.count)
        overall_mean = F.try_divide(
            _over(F.sum(self.total), window), _over(F.sum(self.count), window)
        )
        between_group_ss = _over(F.count(mean), window) * (
            _over(F.covar_pop(self.total, mean), window)
            - overall_mean * _over(F.covar_pop(self.count, mean), window)
        )
        return _over(F.sum(self.name), window) + F.greatest(
            between_group_ss, F.lit(0.0)
        )

    def plus(self, other: SquaredDeviationsSummary) -> Column:
        left_count = F.col(self.count).cast("double")
        right_count = F.col(other.count).cast("double")
        mean_delta = F.try_divide(self.total, left_count) - F.try_divide(
            other.total, right_count
        )
        between_group_ss = (
            mean_delta
            * mean_delta
            * F.try_divide(left_count * right_count, left_count + right_count)
        )
        return F.coalesce(
            F.col(self.name) + F.col(other.name) + between_group_ss,
            self.name,
            other.name,
        )

    def renamed(self, suffix: str) -> SquaredDeviationsSummary:
        return SquaredDeviationsSummary(
            self.name + suffix, self.value, self.count + suffix, self.total + suffix
        )


# The summaries required to compute each numeric statistic.
NUMERIC_STATISTICS = {
    "sum": {"total"},
    "mean": {"count", "total"},
    "min": {"low"},
    "max": {"high"},
    "stddev": {"count", "total", "low", "high", "spread"},
}
_MIN_RELATIVE_SPREAD = 1e-3


@dataclass(frozen=True)
class Moments:
    """Summaries of a numeric column, named with ``prefix``, and the ``statistics`` derived from them."""

    prefix: str
    statistics: Collection[str] = tuple(NUMERIC_STATISTICS)

    def summaries(self, value: Column) -> list[Summary]:
        count_name = f"{self.prefix}_count"
        total_name = f"{self.prefix}_total"
        summaries_by_kind = {
            "count": SumSummary(count_name, value.isNotNull().cast("long")),
            "total": SumSummary(total_name, value),
            "low": MinSummary(f"{self.prefix}_low", value),
            "high": MaxSummary(f"{self.prefix}_high", value),
            "spread": SquaredDeviationsSummary(
                f"{self.prefix}_spread", value, count_name, total_name
            ),
        }
        required_kinds = set().union(
            *[NUMERIC_STATISTICS[statistic] for statistic in self.statistics]
        )
        return [
            summary
            for kind, summary in summaries_by_kind.items()
            if kind in required_kinds
        ]

    def of_repeated(self, value: Column, weight: Column) -> dict[str, Column]:
        """Return the summaries of ``value`` repeated ``weight`` times. A negative weight retracts it on merge."""
        return {
            summary.name: (
                summary.of_row() * weight
                if isinstance(summary, SumSummary)
                else summary.of_row()
            )
            for summary in self.summaries(value)
        }

    def count(self) -> Column:
        return F.col(f"{self.prefix}_count")

    def sum(self) -> Column:
        return F.col(f"{self.prefix}_total")

    def min(self) -> Column:
        return F.col(f"{self.prefix}_low")

    def max(self) -> Column:
        return F.col(f"{self.prefix}_high")

    def mean(self) -> Column:
        """Return the mean. If stddev is tracked and all values are equal, use that value to avoid rounding error."""
        raw_mean = F.try_divide(self.sum(), self.count())
        if "stddev" not in self.statistics:
            return raw_mean
        return F.when(self._all_equal(), self.min()).otherwise(raw_mean)

    def stddev(self) -> Column:
        """Return the sample standard deviation: null for a single value, exactly 0 for multiple equal values."""
        sample_stddev = F.sqrt(F.try_divide(f"{self.prefix}_spread", self.count() - 1))
        return F.when(
            self.count() > 1, F.when(self._all_equal(), 0.0).otherwise(sample_stddev)
        )

    def is_precise(self) -> Column:
        """Return false if retracting outliers may have left significant floating-point error.

        The min and max summaries do not support retraction. As long as neither value has been retracted, the
        sum of squared deviations is at least half the squared range.
        """
        return (
            F.col(f"{self.prefix}_spread")
            >= _MIN_RELATIVE_SPREAD * (self.max() - self.min()) ** 2
        )

    def _all_equal(self) -> Column:
        return self.min() == self.max()


def row_summaries(summaries: Iterable[Summary]) -> dict[str, Column]:
    return {summary.name: summary.of_row() for summary in summaries}


def summarize(summaries: Iterable[Summary]) -> list[Column]:
    """Return aggregate expressions that compute each group's summaries from raw rows."""
    return [summary.aggregate for summary in summaries]


def merge(summaries: Iterable[Summary]) -> list[Column]:
    """Return aggregate expressions that merge each group's summaries."""
    return [summary.merging_aggregate for summary in summaries]
