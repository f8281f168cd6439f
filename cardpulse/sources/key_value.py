"""A pluggable online store, defined by write and read functions that run on the executors."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cardpulse.operators.documents import TIME_TO_LIVE, to_documents
from cardpulse.sources.schemas import ONLINE_DOCUMENT

VERSION_PREFIX = "version:"

# Two hex-encoded keys of this length still fit within the filename length limit.
_FILENAME_KEY_BYTES = 48

# (key, JSON document, expiry time)
Entry = tuple[str, str, datetime]


@dataclass(frozen=True)
class KeyValueStore:
    """An online store where ``write`` saves a list of entries and ``read`` returns those found for a list of keys.

    A second key, prefixed with ``version:``, holds each document's window start and batch ID, so an older version
    never overwrites a newer one. Task retries are idempotent. Each call receives a contiguous range of sorted keys,
    which improves locality in a key-ordered store.
    """

    write: Callable[[list[Entry]], object]
    read: Callable[[list[str]], Iterable[Entry]]
    time_to_live: timedelta = TIME_TO_LIVE

    def last_step(self) -> int:
        return -1

    def upsert(self, versions: DataFrame, step: int | None = None) -> int:
        """Write each card's document unless the store has a newer one, and return the number of keys written."""
        write, read = self.write, self.read

        def upsert_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = {
                    VERSION_PREFIX + row["store_key"]: row for row in batch.to_pylist()
                }
                stale_keys = {
                    key
                    for key, version, _ in read(list(rows))
                    if json.loads(version) > rows[key]["version"]
                }
                updates = {
                    key: row for key, row in rows.items() if key not in stale_keys
                }
                write(
                    [
                        (key, json.dumps(row["version"]), row["expires_at"])
                        for key, row in updates.items()
                    ]
                )
                write(
                    [
                        (row["store_key"], row["payload"], row["expires_at"])
                        for row in updates.values()
                    ]
                )
                yield pa.record_batch({"written": [len(updates)]})

        documents = to_documents(versions, time_to_live=self.time_to_live).select(
            *ONLINE_DOCUMENT.names,
            F.array(F.unix_micros("window_start"), "batch_id").alias("version"),
        )
        return (
            _sort_by_key(documents)
            .mapInArrow(upsert_batches, "written long")
            .agg(F.zeroifnull(F.sum("written")))
            .first()[0]
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        read = self.read
        schema = to_arrow_schema(ONLINE_DOCUMENT)

        def lookup_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = read(batch["store_key"].drop_null().to_pylist())
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, entry)) for entry in entries], schema
                )

        return _sort_by_key(keys).mapInArrow(lookup_batches, ONLINE_DOCUMENT)


def _sort_by_key(df: DataFrame) -> DataFrame:
    return df.repartitionByRange("store_key").sortWithinPartitions("store_key")


def file_backed_store(
    uri: str, time_to_live: timedelta = TIME_TO_LIVE
) -> KeyValueStore:
    """Create a Parquet-backed store, as an example and a stand-in for a real key-value store.

    Each write adds one file under ``uri``, which PyArrow must be able to access from every executor. Filenames
    contain a sequence number (the existing file count) for last-write-wins ordering, and the file's key range
    so that reads can skip files that cannot match. Overwritten entries remain on disk.
    """
    schema = to_arrow_schema(ONLINE_DOCUMENT)

    def encode_sorted_prefixes(keys: Iterable[str]) -> list[str]:
        return sorted(key.encode()[:_FILENAME_KEY_BYTES].hex() for key in keys)

    def list_parquet_files(filesystem: fs.FileSystem, root: str) -> list[str]:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(root, allow_not_found=True)
        )
        return sorted(
            info.base_name for info in file_infos if info.extension == "parquet"
        )

    def write(entries: list[Entry]) -> None:
        if not entries:
            return
        filesystem, root = fs.FileSystem.from_uri(uri)
        latest_by_key = {entry[0]: entry for entry in entries}
        prefixes = encode_sorted_prefixes(latest_by_key)
        file_id = uuid.uuid4().hex
        pq.write_table(
            pa.table(list(zip(*latest_by_key.values())), schema=schema),
            f"{root}/{file_id}",
            filesystem=filesystem,
        )
        filename = f"{len(list_parquet_files(filesystem, root)):012d}-{prefixes[0]}-{prefixes[-1]}-{file_id}.parquet"
        filesystem.move(f"{root}/{file_id}", f"{root}/{filename}")

    def read(keys: list[str]) -> Iterable[Entry]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        prefixes = encode_sorted_prefixes(keys)
        requested_keys = pa.array(keys, pa.string())
        entries_by_key = {}
        for filename in list_parquet_files(filesystem, root):
            _, min_prefix, max_prefix, _ = filename.split("-")
            index = bisect_left(prefixes, min_prefix)
            if index < len(prefixes) and prefixes[index] <= max_prefix:
                with pq.ParquetFile(
                    f"{root}/{filename}", filesystem=filesystem
                ) as file:
                    table = file.read(use_threads=False)
                columns = table.filter(
                    pc.is_in(table["store_key"], requested_keys)
                ).to_pydict()
                entries_by_key.update(zip(columns["store_key"], zip(*columns.values())))
        return [entries_by_key[key] for key in keys if key in entries_by_key]

    return KeyValueStore(write, read, time_to_live)
