"""Streaming aggregations that lose no events, however far a source partition lags.

Spark only keeps state for open windows and drops events for closed ones. Each batch therefore also appends its
events to a date-partitioned journal. A window that received an event but no update from Spark is recomputed from
the journal. Batches without such late events never read it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cardpulse.operators.frames import union_by_name
from cardpulse.session import run_concurrently
from cardpulse.sources.dated import DatePartitionedTable
from cardpulse.streaming.runner import StreamSettings
from cardpulse.streaming.updates import (
    select_inputs,
    union_updates_and_inputs,
    select_updates,
)
from cardpulse.streaming.windows import WINDOW_END

Transform = Callable[[DataFrame], DataFrame]


class LosslessAggregate:
    """A windowed streaming aggregation that recomputes closed windows from a journal.

    ``place`` assigns the events in ``rows`` to open windows. ``aggregate`` groups them by ``keys`` and window, and must
    return a row for every group. ``stream`` contains both the updates and the input rows; stage each of its batches
    and pass it to :meth:`changes` or :meth:`record`. The ``journaled`` filter can exclude rows that do not contribute
    to their window.
    """

    def __init__(
        self,
        rows: DataFrame,
        place: Transform,
        keys: Sequence[str],
        aggregate: Transform,
        settings: StreamSettings,
        journaled: Column | str = "true",
    ) -> None:
        self._place = place
        self._keys = [*keys, WINDOW_END]
        self._aggregate = aggregate
        self._journaled = journaled
        self._journal = DatePartitionedTable(
            rows.sparkSession, f"{settings.checkpoint}/journal", WINDOW_END
        )
        self.stream = union_updates_and_inputs(aggregate(place(rows)), rows)

    def changes(
        self, batch: DataFrame, step: int, trusted: Column | str = "true"
    ) -> DataFrame:
        """Return the current row of every window with events in the batch, recomputing updates not ``trusted``."""
        updates, missing_keys = self.record(batch, step, trusted)
        return (
            updates
            if missing_keys is None
            else union_by_name(updates, self.recomputed(missing_keys))
        )

    def record(
        self, batch: DataFrame, step: int, trusted: Column | str = "true"
    ) -> tuple[DataFrame, DataFrame | None]:
        """Append a batch to the journal. Return Spark's trusted updates and the keys missing one, or None if none are."""
        updates = select_updates(batch)
        events = self._place(select_inputs(batch))
        observation = Observation()
        trusted = F.expr(trusted) if isinstance(trusted, str) else trusted
        min_window_end = F.min(F.unix_micros(WINDOW_END)).alias("earliest")
        was_appended, update_stats = run_concurrently(
            batch.sparkSession,
            lambda: self._journal.append(
                events.observe(observation, min_window_end).where(self._journaled), step
            ),
            updates.agg(
                min_window_end, F.every(trusted.eqNullSafe(True)).alias("all_trusted")
            ).first,
        )
        # Windows close in end-time order, for all keys at once. If the earliest was open, no window was missed.
        # A step already in the journal is not rewritten, so its observation is never populated.
        if (
            was_appended
            and update_stats.all_trusted
            and update_stats.earliest == observation.get["earliest"]
        ):
            return updates, None
        updates = updates.where(trusted)
        # Force a sort-merge join: the planner underestimates a narrow projection of wide rows and would broadcast it.
        missing_keys = (
            events.select(*self._keys)
            .distinct()
            .join(updates.hint("merge"), self._keys, "left_anti")
        )
        return updates, None if missing_keys.isEmpty() else missing_keys

    def recomputed(
        self, target_keys: DataFrame, before: int | None = None
    ) -> DataFrame | None:
        """Recompute ``target_keys`` from the journal, optionally only ``before`` a step. Return None if no steps exist."""
        events = self._journal.around(target_keys, WINDOW_END, before=before)
        return (
            None
            if events is None
            else self._aggregate(
                events.join(target_keys.hint("merge"), self._keys, "left_semi")
            )
        )
