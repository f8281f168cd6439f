"""Pack document pieces into training sequences with best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing plan is computed from a histogram of lengths.
Memory use scales with the capacity rather than the corpus size, and packing is global across partitions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cardpulse.llm.columns import hash_partition_id
from cardpulse.llm.scratch import written
from cardpulse.operators.frames import create_local_df
from cardpulse.operators.skew import rows_per_key
from cardpulse.session import get_parallelism
from cardpulse.sources.schemas import layout

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length) and the number of sequences that use it.

    A sequence is filled greedily with the longest piece that fits. Its shortest piece is then swapped for the
    best-fitting pair of unpacked pieces, if that leaves less unused space. Single-piece sequences skip the
    swap, because the removed piece would need its own sequence later anyway.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    while remaining.any():
        unpacked = remaining.copy()
        pattern = []
        free_space = capacity
        while len(candidates := np.flatnonzero(unpacked[: free_space + 1])):
            length = int(candidates[-1])
            num_pieces = min(int(unpacked[length]), free_space // length)
            pattern += [length] * num_pieces
            unpacked[length] -= num_pieces
            free_space -= length * num_pieces
        if (
            free_space
            and len(pattern) > 1
            and sum(pair := _best_pair(unpacked, free_space + pattern[-1]))
            > pattern[-1]
        ):
            pattern[-1:] = pair
        pattern_counts = Counter(pattern)
        num_sequences = min(
            int(remaining[length]) // count for length, count in pattern_counts.items()
        )
        remaining[list(pattern_counts)] -= num_sequences * np.array(
            list(pattern_counts.values())
        )
        yield pattern_counts, num_sequences


def _best_pair(unpacked: np.ndarray, max_total: int) -> list[int]:
    """Return the two piece lengths with the largest sum up to ``max_total``, or an empty list if no pair fits."""
    lengths = np.flatnonzero(unpacked[:max_total])
    pair_indices = np.searchsorted(lengths, max_total - lengths, side="right") - 1
    pair_indices -= (pair_indices == np.arange(len(lengths))) & (unpacked[lengths] == 1)
    totals = np.where(pair_indices >= 0, lengths + lengths[pair_indices], 0)
    if not totals.any():
        return []
    # Break ties in favour of the most balanced pair, which saves short pieces for later gaps.
    best = np.argmax(totals * max_total + np.minimum(lengths, totals - lengths))
    return sorted([int(lengths[best]), int(totals[best] - lengths[best])], reverse=True)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns pass through. Duplicate rows and
    rows with a null id each get their own slot. Pieces of equal length are distinguished by id and piece, so the
    result is independent of input order. Empty input returns no rows. Raises ``ValueError`` if a length is
    null or not between 1 and ``capacity``.
    """
    spark = pieces.sparkSession
    wrapped_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "doc_id", "piece", "length"
    )
    pieces = written(wrapped_df, "pieces")
    counts = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"Every piece needs a length between 1 and {capacity}")

    # Salt each length with ``lane`` so that ranking a common length is spread across multiple tasks.
    rows_per_salt = min(
        math.ceil(sum(counts.values()) / get_parallelism(spark)), rows_per_key(spark)
    )
    salts_per_length = [
        (length, math.ceil(count / rows_per_salt)) for length, count in counts.items()
    ]
    pieces = pieces.join(
        _create_broadcast_df(spark, ("length", "lanes"), salts_per_length), "length"
    )
    pieces = pieces.withColumn(
        "lane", hash_partition_id(F.col("lanes"), "doc_id", "piece")
    )
    salted_counts_df = written(pieces.groupBy("length", "lane").count(), "piece-counts")
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length", "lane").orderBy("doc_id", "piece", "row")
        )
        - 1
    )
    ranked_df = pieces.join(
        salted_counts_df.select("length", "lane", rank_offset.alias("earlier")),
        ["length", "lane"],
    )
    ranked_df = ranked_df.select(
        "row", "length", (F.col("earlier") + local_rank).alias("rank")
    )

    slots_df = _create_broadcast_df(spark, _SLOT_FIELDS, _slots(counts, capacity))
    assigned_df = ranked_df.join(slots_df, "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def _create_broadcast_df(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[tuple[int, ...]]
) -> DataFrame:
    """Create a broadcast DataFrame. The row count must be bounded by the capacity, regardless of corpus size."""
    schema = layout(**dict.fromkeys(column_names, LongType()))
    return F.broadcast(
        create_local_df(spark, schema, (dict(zip(column_names, row)) for row in rows))
    )


def _slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and position for each length in each pattern. Every pattern nearly exhausts one length."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in best_two_fit(counts, capacity):
        offset = 0
        for length, count in pattern.items():
            first_rank = next_rank[length]
            next_rank[length] += count * num_sequences
            yield length, first_rank, next_rank[length], count, sequence_id, offset
            offset += count * length
        sequence_id += num_sequences


def training_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated ``ids`` and the pieces' ``doc_ids`` and ``lengths`` for masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
