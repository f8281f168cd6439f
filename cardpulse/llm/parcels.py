"""Shuffle word-level records in compressed batches.

Shuffling one row per record would cost several times the payload size, so each task packs all its
records for a destination into one compressed binary value, stored in the ``parcel`` column.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.arrays import lengths_to_offsets, to_numpy, hash64

PARCELS = "to long, parcel binary"

# Above this many destinations, payloads would be too small to compress, so the shuffle runs in two stages.
FAN_OUT = 8192


def serialize_table(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def deserialize_tables(values: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more Arrow tables and concatenate them in order."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.concat_tables(
        pa.ipc.open_stream(value.as_py(), options=options).read_all()
        for value in values
    )


def hash_destination(keys: np.ndarray, num_destinations: int) -> np.ndarray:
    return (hash64(keys) % np.uint64(num_destinations)).astype(np.int64)


def pack_records(records: pa.Table, num_destinations: int) -> pa.RecordBatch:
    """Pack records by their ``to`` column, preserving order. Pass the result through :func:`split_by_destination`."""
    destination_ids = to_numpy(records["to"])
    return _split_by_route(
        records,
        destination_ids if num_destinations <= FAN_OUT else destination_ids % FAN_OUT,
    )


def split_by_destination(packed_df: DataFrame, num_destinations: int) -> DataFrame:
    """Repack records so that each payload has a single destination."""
    if num_destinations <= FAN_OUT:
        return packed_df

    def repack(group: pa.Table) -> pa.Table:
        records = deserialize_tables(group["parcel"]).combine_chunks()
        return pa.table(_split_by_route(records, to_numpy(records["to"])))

    # Each salted group holds about as much data as one destination, and a retried task gets the same salt.
    salt = F.spark_partition_id() % math.ceil(num_destinations / FAN_OUT)
    return (
        packed_df.withColumn("lane", salt)
        .groupBy("to", "lane")
        .applyInArrow(repack, PARCELS)
    )


def delivered(packed_df: DataFrame, num_destinations: int) -> DataFrame:
    """Shuffle payloads into one partition per destination, numbered 0 to ``num_destinations`` - 1."""
    return split_by_destination(packed_df, num_destinations).repartitionById(
        num_destinations, F.col("to").cast("int")
    )


def unpack_records(batches: Iterable[pa.RecordBatch]) -> pa.Table | None:
    """Deserialize all of a task's payloads into one table, or return ``None`` if there are none."""
    payloads = [payload for batch in batches for payload in batch["parcel"]]
    return deserialize_tables(payloads).combine_chunks() if payloads else None


def _split_by_route(records: pa.Table, routes: np.ndarray) -> pa.RecordBatch:
    encoded = pa.array(routes).dictionary_encode()
    # NumPy sorts narrow integers in linear time.
    route_indices = to_numpy(encoded.indices).astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    sorted_records = records.take(np.argsort(route_indices, kind="stable"))
    payloads = [
        serialize_table(sorted_records.slice(start, end - start))
        for start, end in pairwise(lengths_to_offsets(np.bincount(route_indices)))
    ]
    return pa.record_batch(
        {"to": encoded.dictionary, "parcel": pa.array(payloads, pa.binary())}
    )
