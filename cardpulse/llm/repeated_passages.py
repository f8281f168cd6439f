"""Deduplicate passages across documents using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams. Identical windows share a minimiser, and
adjacent windows usually do. Consecutive windows with the same minimiser are therefore shuffled to its bucket as a
single string, so each word is shuffled about three times instead of once per window. Each bucket sorts its
windows and compares their actual words, so hash collisions cannot cause false removals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import parcels
from cardpulse.llm.arrays import (
    Batches,
    TokenizedTexts,
    changes,
    to_numpy,
    split_batches,
    hash64,
    window_hashes,
)
from cardpulse.llm.columns import select_texts
from cardpulse.llm.scratch import Scratch, written
from cardpulse.session import get_parallelism

_PORTION_BYTES = 4 << 20
# Approximate amount of text that a hot minimiser contributes to the skew detection sample.
_SAMPLED_BYTES = 8192
# Size limit for the broadcast list. Any minimiser it excludes accounts for under a millionth of all windows.
_MAX_BUSY_MINIMISERS = 1 << 20


@dataclass(frozen=True)
class _BucketLayout:
    window: int
    minimiser: int
    buckets: int


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    minimiser: int = 4,
    bucket_bytes: int = 12 << 20,
) -> DataFrame:
    """Remove each word in a run of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words`` and ``n_removed`` for
    each row. Words are split on ASCII whitespace and compared exactly. Windows are matched on the original input,
    ignoring repeats within a document. ``minimiser`` (in words) and ``bucket_bytes`` only affect performance.

    Null text is treated as empty. Nothing is removed from texts shorter than a window or from rows with a null id,
    which are excluded from matching. Rows that share an id are copies of one document. Other columns are ignored.
    """
    if not 1 <= minimiser <= window:
        raise ValueError("A minimiser needs between one word and a window's worth")
    texts_df = select_texts(documents)
    ranges_df = _repeated_ranges(texts_df.dropna(), window, minimiser, bucket_bytes)
    joined_df = texts_df.join(ranges_df, "doc_id", "left")
    return joined_df.mapInArrow(
        _remove_ranges, "doc_id long, text string, n_words long, n_removed long"
    )


def _repeated_ranges(
    texts_df: DataFrame, window: int, minimiser: int, bucket_bytes: int
) -> DataFrame:
    """Return the word ``ranges`` to remove from each document. Ranges may overlap."""
    spark = texts_df.sparkSession
    copies_per_word = 1 + 2 * (window - 1) / (window - minimiser + 2)
    shuffle_bytes = copies_per_word * (
        texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    )
    layout = _BucketLayout(
        window,
        minimiser,
        max(math.ceil(shuffle_bytes / bucket_bytes), get_parallelism(spark)),
    )
    hot_minimisers = spark.sparkContext.broadcast(
        _find_hot_minimisers(texts_df, layout, shuffle_bytes / layout.buckets / 2)
    )
    packed_df = texts_df.mapInArrow(
        partial(_send, layout, hot_minimisers), parcels.PARCELS
    )
    with Scratch(spark, "repeated-passages") as scratch:
        candidates_df = scratch.keep(
            parcels.delivered(packed_df, layout.buckets).mapInArrow(
                partial(_find_bucket_repeats, window),
                "doc_id long, start int, end int, undecided string",
            )
        )
        unresolved_df = candidates_df.where("undecided IS NOT NULL")
        earliest_df = scratch.keep(
            unresolved_df.groupBy("undecided").agg(F.min("doc_id").alias("earliest"))
        )
        cross_bucket_repeats_df = (
            unresolved_df.join(earliest_df, "undecided")
            .where("doc_id > earliest")
            .drop("earliest")
        )
        repeats_df = candidates_df.where("undecided IS NULL").unionByName(
            cross_bucket_repeats_df
        )
        ranges_df = repeats_df.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("ranges")
        )
        return written(ranges_df, "repeated-ranges")


def _find_hot_minimisers(
    texts_df: DataFrame, layout: _BucketLayout, fair_bytes: float
) -> pa.Table:
    """Return the minimisers with more than ``fair_bytes`` of text, and the number of salts for each.

    Sizes are estimated from a sample, which affects only load balancing, not correctness.
    """

    def compute_run_sizes(batches: Batches) -> Batches:
        for batch in split_batches(batches, _PORTION_BYTES):
            runs = _super_windows(batch, layout)
            yield pa.record_batch(
                {"minimiser": runs["minimiser"], "size": pc.binary_length(runs["text"])}
            )

    sample_fraction = min(_SAMPLED_BYTES / fair_bytes, 1.0)
    sizes_df = texts_df.sample(sample_fraction, seed=0).mapInArrow(
        compute_run_sizes, "minimiser long, size int"
    )
    salts_df = sizes_df.groupBy("minimiser").agg(
        F.ceil(F.sum("size") / (sample_fraction * fair_bytes)).alias("salts")
    )
    return (
        salts_df.where("salts > 1")
        .orderBy(F.desc("salts"))
        .limit(_MAX_BUSY_MINIMISERS)
        .toArrow()
    )


def _super_windows(batch: pa.RecordBatch, layout: _BucketLayout) -> pa.RecordBatch:
    """Return one row per run of consecutive windows that share a minimiser."""
    words = TokenizedTexts.of(batch["text"])
    row_indices, window_starts = words.windows(layout.window)
    min_hashes = window_hashes(words.hashes(), layout.minimiser)
    for _ in range(layout.window - layout.minimiser):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    run_starts = np.flatnonzero(
        changes(min_hashes[window_starts]) | changes(row_indices)
    )
    lengths = np.diff(run_starts, append=len(window_starts)) + layout.window - 1
    row_indices = row_indices[run_starts]
    window_starts = window_starts[run_starts]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": (window_starts - words.bounds[row_indices]).astype(np.int32),
            "text": words.phrases(window_starts, lengths),
            "minimiser": min_hashes[window_starts].view(np.int64),
        }
    )


def _send(layout: _BucketLayout, busy: Broadcast, batches: Batches) -> Batches:
    for batch in split_batches(batches, _PORTION_BYTES):
        runs = _super_windows(batch, layout)
        num_salts = to_numpy(
            busy.value["salts"]
            .take(pc.index_in(runs["minimiser"], busy.value["minimiser"]))
            .fill_null(1)
        )
        salt = hash64(to_numpy(runs["doc_id"])).view(np.int64) % num_salts
        bucket_ids = parcels.hash_destination(
            to_numpy(runs["minimiser"]) + salt, layout.buckets
        )
        records = {name: runs[name] for name in ("doc_id", "start", "text")} | {
            "is_spread": num_salts > 1,
            "to": bucket_ids,
        }
        yield parcels.pack_records(pa.table(records), layout.buckets)


def _find_bucket_repeats(window: int, batches: Batches) -> Batches:
    """Yield a bucket's confirmed duplicate ranges, then the earliest occurrences of its hot-minimiser windows.

    Only the latter need to be compared across buckets, so they include their text as the join key.
    """
    if (runs := parcels.unpack_records(batches)) is None:
        return
    words = TokenizedTexts.of(runs["text"].chunk(0))
    row_indices, window_starts = words.windows(window)
    ids = to_numpy(runs["doc_id"])[row_indices]
    doc_offsets = (
        window_starts + (to_numpy(runs["start"]) - words.bounds[:-1])[row_indices]
    ).astype(np.int32)
    is_repeat = _has_earlier_duplicate(
        to_numpy(words.values.dictionary_encode().indices), window_starts, ids, window
    )

    is_boundary = changes(is_repeat) | changes(row_indices)
    is_range_start = is_repeat & is_boundary
    is_range_end = is_repeat & np.roll(is_boundary, -1)
    column_names = ["doc_id", "start", "end", "undecided"]
    null_phrases = pa.nulls(is_range_start.sum(), pa.string())
    yield pa.record_batch(
        [
            ids[is_range_start],
            doc_offsets[is_range_start],
            doc_offsets[is_range_end] + window,
            null_phrases,
        ],
        column_names,
    )

    unresolved = np.flatnonzero(to_numpy(runs["is_spread"])[row_indices] & ~is_repeat)
    phrases = words.phrases(window_starts[unresolved], np.full(len(unresolved), window))
    yield pa.record_batch(
        [
            ids[unresolved],
            doc_offsets[unresolved],
            doc_offsets[unresolved] + window,
            phrases,
        ],
        column_names,
    )


def _has_earlier_duplicate(
    word_codes: np.ndarray, window_starts: np.ndarray, ids: np.ndarray, window: int
) -> np.ndarray:
    """Flag windows that also occur in an earlier document. Candidates are found by hash and verified by content."""
    hashes = window_hashes(word_codes.astype(np.uint64), window)[window_starts]
    order = np.argsort(hashes)
    is_new_hash = changes(hashes[order])
    candidates = order[~(is_new_hash & np.roll(is_new_hash, -1))]
    contents = np.lib.stride_tricks.sliding_window_view(word_codes, window)[
        window_starts[candidates]
    ]
    unique_windows, group_ids = np.unique(
        contents.view(f"V{window * word_codes.itemsize}").ravel(), return_inverse=True
    )
    min_doc_ids = np.full(len(unique_windows), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, ids[candidates])
    is_repeat = np.zeros(len(window_starts), bool)
    is_repeat[candidates] = ids[candidates] > min_doc_ids[group_ids]
    return is_repeat


def _remove_ranges(batches: Batches) -> Batches:
    for batch in split_batches(batches, _PORTION_BYTES):
        words = TokenizedTexts.of(batch["text"])
        ranges = batch["ranges"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)),
            to_numpy(pc.list_value_length(batch["ranges"]).fill_null(0)),
        )
        coverage_deltas = np.zeros(len(words.values) + 1, np.int64)
        for endpoint, delta in (("start", 1), ("end", -1)):
            np.add.at(
                coverage_deltas,
                np.minimum(
                    words.bounds[row_indices] + to_numpy(ranges.field(endpoint)),
                    words.bounds[row_indices + 1],
                ),
                delta,
            )
        remaining_words = words.where(np.cumsum(coverage_deltas[:-1]) == 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": remaining_words.texts(),
                "n_words": words.lengths,
                "n_removed": words.lengths - remaining_words.lengths,
            }
        )
