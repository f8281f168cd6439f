"""Helpers for handling column values safely. None of them raises, regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and infinite values with null."""
    number = F.call_function("double", value)
    # Spark orders NaN above infinity, so one comparison covers both.
    return F.when(F.abs(number) < math.inf, number)


def is_empty(text: ColumnOrName) -> Column:
    """Return true for null or the empty string. Whitespace does not count as empty."""
    return F.coalesce(as_column(text) == "", F.lit(True))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.named_struct(
        *[arg for name, value in fields.items() for arg in (F.lit(name), value)]
    )


def explode_structs(structs: list[Column]) -> Column:
    """Explode a fixed list of structs into one row per struct."""
    return F.inline(F.array(*structs))
