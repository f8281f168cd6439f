"""A many-to-one join that handles data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.skew import (
    find_hot_keys,
    key_hash,
    get_max_slices,
    rows_per_key,
)

SALT = "_salt"

# One (key hash, number of salt buckets) pair per hot key.
Salts = Sequence[tuple[int, int]]


def choose_salts(df: DataFrame, keys: Sequence[str]) -> Salts:
    rows_per_salt = rows_per_key(df.sparkSession)
    max_salts = get_max_slices(df.sparkSession)
    return [
        (key, min(math.ceil(count / rows_per_salt), max_salts))
        for key, count in find_hot_keys(df, keys).items()
    ]


def salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_source_col: str,
    salts: Salts,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a join and return them with the join keys.

    Hot-key rows in ``df`` are salted by a hash of ``salt_source_col``. Only the lookup rows for hot
    keys are replicated.
    """
    if not salts:
        return df, lookup_df, list(keys)
    # Safe to broadcast: one row per hot key, and the number of hot keys is capped by ``get_max_slices``.
    hot_keys_df = F.broadcast(
        df.sparkSession.createDataFrame(pa.table(list(zip(*salts)), ["_key", "_salts"]))
    )
    # Equal values of different types hash differently, so cast both sides' keys to their types in ``df``.
    is_hot_key = key_hash(
        [F.col(key).cast(df.schema[key].dataType) for key in keys]
    ) == F.col("_key")

    def with_salt_counts(side_df: DataFrame) -> DataFrame:
        return side_df.join(hot_keys_df, is_hot_key, "left")

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = with_salt_counts(df).select(
        *df.columns, F.pmod(F.xxhash64(salt_source_col), n_salts).alias(SALT)
    )
    replicated_df = with_salt_counts(lookup_df).select(
        *lookup_df.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias(SALT)
    )
    return salted_df, replicated_df, [*keys, SALT]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_source_col: str,
    like: DataFrame | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Left-join ``lookup_df``, which must have at most one row per key, salting only the hot keys.

    Adaptive query execution is not enough here: it does not split a skewed join when one side is an
    aggregate, as most lookup tables are. ``like`` is a cheaper DataFrame with a similar key distribution,
    used to detect hot keys. ``shuffled`` forces a sort-merge join, so the lookup table is never broadcast.
    """
    salts = choose_salts(df if like is None else like, keys)
    salted_df, replicated_df, join_keys = salt_join_inputs(
        df, lookup_df, keys, salt_source_col, salts
    )
    lookup_cols = [name for name in lookup_df.columns if name not in keys]
    return salted_df.join(
        replicated_df.hint("merge") if shuffled else replicated_df, join_keys, "left"
    ).select(*df.columns, *lookup_cols)
