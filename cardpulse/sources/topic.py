"""The transaction topic, backed by Kafka or by a folder of Parquet files with the same message schema."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardpulse.functions.time import HOUR, period_start
from cardpulse.operators.skew import find_hot_keys, key_hash
from cardpulse.session import create_scratch_folder
from cardpulse.sources.files import Folder
from cardpulse.sources.schemas import MESSAGE

log = logging.getLogger(__name__)


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""

    def next_offset(self, spark: SparkSession) -> int:
        """Return the starting offset for newly published messages."""

    def publish(self, messages: DataFrame) -> None:
        """Publish messages, preserving per-key order. The input must be sorted by arrival time."""


def _require_folder(spark: SparkSession, path: str) -> None:
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"Nothing to read at {path}")


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read the Parquet files under ``path`` as a batch DataFrame."""
    _require_folder(spark, path)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recursively read the Parquet files under ``path`` as a streaming DataFrame."""
    _require_folder(spark, path)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.options(**(options or {})).parquet(path)


@dataclass(frozen=True)
class FolderTopic:
    """Parquet-backed topic. ``options`` are passed to the file source; ``maxBytesPerTrigger`` caps micro-batch size."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_folder_stream(spark, self.path, MESSAGE, self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the folder."""
        return read_folder(spark, self.path, MESSAGE)

    def next_offset(self, spark: SparkSession) -> int:
        if not Folder(spark, self.path).exists():
            return 0
        return self.read(spark).agg(F.zeroifnull(F.max("msg_offset") + 1)).first()[0]

    def publish(self, messages: DataFrame) -> None:
        """Publish files atomically, setting modification times so a stream reads them in order at any batch size."""
        spark = messages.sparkSession
        name = f"messages-{uuid.uuid4().hex}"
        staging_folder = Folder(spark, f"{self.path}/_{name}")
        messages.write.parquet(staging_folder.path)
        if not staging_folder.date_in_name_order():
            log.warning(
                "Files under %s cannot be dated, so read them in a single batch",
                self.path,
            )
        Folder(spark, self.path).rename(f"_{name}", name)


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka-backed topic. Requires Spark's Kafka connector; ``options`` override the connector defaults below."""

    servers: str
    name: str = "txn.events"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    wave: timedelta = HOUR
    format: str = "kafka"
    in_step: bool = False

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": "50000000",
            **self.options,
        }
        return (
            spark.readStream.format(self.format)
            .options(**options)
            .load()
            .select(
                F.col("partition").cast("long").alias("msg_partition"),
                F.col("offset").alias("msg_offset"),
                F.col("key").alias("msg_key"),
                F.col("value").alias("msg_value"),
                F.col("timestamp").alias("broker_ts"),
            )
        )

    def next_offset(self, spark: SparkSession) -> int:
        """Return 0, since the broker assigns the actual offsets."""
        return 0

    def publish(self, messages: DataFrame) -> None:
        """Publish regular keys first, then hot keys in time buckets of length ``wave``.

        Per-key ordering requires a single producer, so bucketing limits each task to one bucket of a hot key.
        There is no ordering across keys unless ``in_step`` is set, which buckets all messages, as
        required by consumers with an event-time watermark.
        """
        if self.in_step:
            self._send_in_waves(messages)
            return
        spark = messages.sparkSession
        staging_path = f"{create_scratch_folder(spark, 'outbox')}/messages"
        messages.write.parquet(staging_path)
        staged_df = spark.read.schema(MESSAGE).parquet(staging_path)
        hot_keys = find_hot_keys(staged_df, ["msg_key"])
        is_hot_key = key_hash(["msg_key"]).isin(list(hot_keys))
        self._send(staged_df.where(~is_hot_key))
        if hot_keys:
            self._send_in_waves(staged_df.where(is_hot_key))

    def _send_in_waves(self, messages: DataFrame) -> None:
        spark = messages.sparkSession
        staging_folder = Folder(
            spark, f"{create_scratch_folder(spark, 'outbox')}/waves"
        )
        bucketed_df = messages.withColumn(
            "wave", F.unix_seconds(period_start("broker_ts", self.wave))
        )
        bucketed_df.hint("rebalance", "wave").write.partitionBy("wave").parquet(
            staging_folder.path
        )
        for bucket_start in sorted(staging_folder.partitions("wave"), key=int):
            self._send(
                spark.read.schema(MESSAGE).parquet(
                    f"{staging_folder.path}/wave={bucket_start}"
                )
            )

    def _send(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self.options,
        }
        sorted_df = messages.repartition("msg_key").sortWithinPartitions(
            "broker_ts", "msg_offset"
        )
        records = sorted_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.format(self.format).options(**options).mode("append").save()


def open_topic(location: str) -> Topic:
    """Open ``kafka://host:port/name`` or a folder. Pass source options and ``in_step`` as ``?name=value&...``."""
    address, _, query = location.partition("?")
    options = dict(parse_qsl(query))
    url = urlsplit(address)
    if url.scheme == "kafka":
        in_step = options.pop("in_step", "false").lower() == "true"
        return KafkaTopic(
            url.netloc,
            url.path.lstrip("/") or KafkaTopic.name,
            options,
            in_step=in_step,
        )
    return FolderTopic(address, options)
