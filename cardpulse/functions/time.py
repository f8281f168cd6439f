"""UTC timestamp arithmetic with microsecond precision, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardpulse.functions.values import ColumnOrName, as_column

ZERO_DURATION = timedelta(0)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Patterns for an ISO-8601 date-time with optional fractional seconds, and for its zone offset.
_ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)"

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def shift_timestamp(time: ColumnOrName, duration: timedelta) -> Column:
    """Return ``time + duration``. Avoids interval arithmetic, which follows DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(time) + micros(duration))


def period_start(
    time: ColumnOrName, length: timedelta, offset: timedelta = ZERO_DURATION
) -> Column:
    """Return the start of the tumbling window containing ``time``, aligned to the Unix epoch plus ``offset``."""
    epoch_micros = F.unix_micros(time)
    elapsed_micros = F.pmod(
        epoch_micros - micros(offset) if offset else epoch_micros, micros(length)
    )
    return F.timestamp_micros(epoch_micros - elapsed_micros)


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def to_utc_ntz(time: ColumnOrName) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(time), F.expr(_NTZ_EPOCH))


def from_utc_ntz(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    return F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), timestamp_ntz)
    )


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    text = as_column(text)
    text_with_zone = F.when(text.rlike(_ISO_LOCAL + _ISO_ZONE + r"\z"), text).when(
        text.rlike(_ISO_LOCAL + r"\z"), F.concat(text, F.lit("Z"))
    )
    return text_with_zone.try_cast("timestamp_ltz")


def format_iso(time: ColumnOrName) -> Column:
    """Format a timestamp as ISO-8601, e.g. ``2025-03-04T05:06:07.000120+00:00``, omitting a zero fraction."""
    text = F.to_csv(
        F.struct(to_utc_ntz(time)),
        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"},
    )
    return F.when(as_column(time).isNotNull(), F.replace(text, F.lit(".000000")))
