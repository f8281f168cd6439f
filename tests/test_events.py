"""Tests for decoding, validating and publishing messages. The malformed messages are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from cardpulse.functions.time import format_iso, parse_iso
from cardpulse.jobs import ingest
from cardpulse.operators import events, validation
from cardpulse.plans.ingest import published_messages
from cardpulse.sources.schemas import (
    EVENT,
    FRAUD_LABEL,
    MESSAGE,
    SCORE_REQUEST,
    TRANSACTION,
)
from cardpulse.sources.tables import read_table
from cardpulse.sources.topic import FolderTopic, KafkaTopic, open_topic
from tests.compare import to_sorted_dicts, to_sorted_rows, run_sql
from tests.samples import at, make_event, frame, message, make_request, make_transaction


def collect_validated_messages(spark, payloads):
    messages = frame(spark, MESSAGE, map(message, payloads))
    return events.check_messages(messages).orderBy("msg_offset").collect()


def test_only_single_well_formed_json_object_is_readable(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"amount": 1}]',
        '{"amount": 1',
        '{"amount": 1,}',
        "{} {}",
    ]
    malformed += [
        "{},{}",
        "{}]",
        '{"amount": 1} junk',
        "{'amount': 1}",
        '{"amount": NaN}',
        b'{"merchant": "\xff"}',
    ]
    well_formed = ["{}", ' \n{"other": [1, {"amount": 2}]}\t', '{"_seal": "x"}']
    rows = collect_validated_messages(spark, malformed + well_formed)
    assert [row.readable for row in rows] == [False] * len(malformed) + [True] * len(
        well_formed
    )
    assert {row[name] for row in rows for name in TRANSACTION.names} == {None}
    assert {row.reasons for row in rows[: len(malformed)]} == {"unreadable"}


def test_parsing_corrupted_messages_matches_strict_json_parser(spark):
    rng = random.Random(1)
    valid_json = json.dumps(
        {
            **make_transaction(None, 12.5, merchant='é "b" \\'),
            "timestamp": "",
            "extra": {"y": [1, "z"]},
        }
    )

    def corrupt(text):
        position = rng.randrange(len(text))
        return (
            text[:position]
            + rng.choice(["", *'{}[]",:\\ \n01e.-\x00'])
            + text[position + rng.randrange(3) :]
        )

    def parse_strict(text):
        try:
            amount = json.loads(text).get("amount")
        except ValueError:
            return False, None
        return True, amount if isinstance(amount, int | float) else None

    payloads = [corrupt(corrupt(valid_json)) for _ in range(5_000)]
    assert [
        (row.readable, row.amount)
        for row in collect_validated_messages(spark, payloads)
    ] == list(map(parse_strict, payloads))


def test_large_message_is_not_truncated(spark):
    merchant = 'é"' * 200_000
    (row,) = collect_validated_messages(spark, [json.dumps({"merchant": merchant})])
    assert row.merchant == merchant


def test_invalid_field_does_not_affect_other_fields(spark):
    invalid_values = [
        '"12.5"',
        '""',
        '"NaN"',
        "true",
        '{"amount": 3}',
        "[1, [2]]",
        "null",
    ]
    rows = collect_validated_messages(
        spark,
        [
            f'{{"txn_id": "t", "amount": {v}, "is_fraud_label": {v}, "card_id": "c"}}'
            for v in invalid_values
        ],
    )
    assert {
        (row.txn_id, row.amount, row.is_fraud_label, row.card_id) for row in rows
    } == {("t", None, None, "c")}


def test_parsing_preserves_exact_field_values(spark):
    json_prefix = '{"txn_id": 17, "card_id": " Ab ", "merchant": "Caf\\u00e9 \\"1\\"", "merchant_category": true, '
    (row,) = collect_validated_messages(
        spark, [json_prefix + '"amount": 1e2, "is_fraud_label": 1.0, "AMOUNT": 5}']
    )
    assert [row[name] for name in TRANSACTION.names] == [
        "17",
        " Ab ",
        100.0,
        'Café "1"',
        "true",
        None,
        None,
    ]


def test_parse_iso_accepts_only_valid_timestamps(spark):
    expected = {
        "2025-04-01T10:00:00": at("10:00"),
        "2025-04-01T10:00:00.5Z": at("10:00:00.500"),
        "2025-04-01T15:30:00.000120+05:30": at("10:00:00.000120"),
        "2025-04-01T10:00:00.1234569-00:00": at("10:00:00.123456"),
        **dict.fromkeys(
            [
                "2025-02-30T10:00:00",
                "2025-04-01T25:00:00",
                "2025-04-01",
                "now",
                "",
                None,
            ]
        ),
        **dict.fromkeys(["2025-04-01T10:00:00\n", "2025-04-01T10:00:00 Europe/Paris"]),
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(to_sorted_rows(df.select("text", parse_iso("text")))) == expected


def test_format_iso_uses_utc_across_session_dst_transition(spark):
    timestamps = [
        at("13:30", day=5),
        at("14:30:00.000120", day=5),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    formatted = (
        spark.range(1).select([format_iso(F.lit(ts)) for ts in timestamps]).first()
    )
    assert list(formatted) == [ts.isoformat() for ts in timestamps]


def test_all_rejection_reasons_are_listed_in_order(spark):
    (row,) = collect_validated_messages(spark, ['{"card_id": "", "amount": -5}'])
    assert (
        row.reasons
        == "no_txn_id,no_card_id,no_merchant,amount_not_positive,bad_timestamp"
    )


def test_request_validation_rules(spark):
    cases = [
        ({"amount": 1_000_000, "merchant": " ", "merchant_category": ""}, "", ""),
        ({"amount": 1_000_000.01}, "amount_too_large", "unknown"),
        ({"amount": 0}, "amount_not_positive", "unknown"),
        ({"amount": math.nan, "merchant": ""}, "no_merchant,no_amount", "unknown"),
    ]
    requests = frame(
        spark,
        SCORE_REQUEST,
        [make_request(i, "a", **overrides) for i, (overrides, *_) in enumerate(cases)],
    )
    actual = to_sorted_rows(
        validation.check_requests(requests),
        "request_id",
        "reasons",
        "merchant_category",
    )
    assert actual == [(i, *expected) for i, (_, *expected) in enumerate(cases)]


def test_quarantine_preserves_original_bytes(spark, tmp_path):
    messages = frame(
        spark,
        MESSAGE,
        [make_event(at("10:00"), txn_id="fine"), message(b"\x00\xff", key=b"k")],
    )
    valid_df, quarantine_df = ingest.validate_messages(
        messages, f"{tmp_path}/valid", f"{tmp_path}/quarantine"
    )
    assert to_sorted_rows(valid_df, "txn_id", "event_time") == [("fine", at("10:00"))]
    assert to_sorted_rows(quarantine_df, "msg_key", "msg_value", "reasons") == [
        (b"k", b"\x00\xff", "unreadable")
    ]


def test_in_place_label_merge_is_idempotent(spark, tmp_path):
    existing_labels = [
        make_transaction(at("01:00"), txn_id=txn_id)
        for txn_id in ("disputed", "settled", "settled")
    ]
    incoming_events = [
        make_event(at("02:00"), txn_id="disputed", card_id="other", is_fraud_label=1),
        make_event(at("03:00"), txn_id="new", is_fraud_label=1),
        make_event(at("04:00"), txn_id="new", is_fraud_label=0),
        make_event(at("05:00"), txn_id="new", is_fraud_label=None),
    ]
    messages = frame(spark, MESSAGE, incoming_events)
    location = f"{tmp_path}/labels"
    expected = [
        ("disputed", "a", at("01:00"), 1),
        ("new", "a", at("04:00"), 0),
        ("settled", "a", at("01:00"), 0),
    ]
    first_merge = ingest.merge_topic_labels(
        messages, frame(spark, FRAUD_LABEL, existing_labels), location
    )
    assert to_sorted_rows(first_merge) == [
        (*row, action) for row, action in zip(expected, ["updated", "inserted", "kept"])
    ]
    second_merge = ingest.merge_topic_labels(
        messages, read_table(spark, location), location
    )
    assert to_sorted_rows(second_merge) == [(*row, "kept") for row in expected]


def test_published_messages_round_trip_in_per_card_order(spark, odd_tables, split_keys):
    publishable_sql = "SELECT DISTINCT * FROM card_txns WHERE card_id IS NOT NULL AND event_time IS NOT NULL"
    archive = sorted(
        to_sorted_dicts(run_sql(publishable_sql, odd_tables)),
        key=lambda row: (row["event_time"], row["txn_id"]),
    )
    published = to_sorted_dicts(published_messages(spark, odd_tables))
    published_by_txn_id = {row["txn_id"]: row for row in published}
    seq_by_card = Counter()
    assert len(published) == len(archive)
    for row in archive:
        seq_by_card[row["card_id"]] += 1
        row["timestamp"] = row["event_time"].isoformat()
        row["amount"] = row["amount"] if math.isfinite(row["amount"] or 0) else None
        actual = published_by_txn_id[row["txn_id"]]
        assert list(json.loads(actual["msg_value"]).items()) == [
            (name, row[name]) for name in EVENT.names
        ]
        assert (actual["msg_key"], actual["key_seq"]) == (
            row["card_id"],
            seq_by_card[row["card_id"]],
        )
        assert actual["timestamp_text"] == row["timestamp"]


def test_publish_reports_counts_quarantines_invalid_rows_and_continues_offsets(
    spark, tmp_path
):
    fraud_txn = make_transaction(at("02:00"), is_fraud_label=1)
    legit_txn = make_transaction(at("01:00"), merchant='"Ü\\ \n')
    archive = frame(
        spark,
        TRANSACTION,
        [fraud_txn, fraud_txn, legit_txn, make_transaction(None, txn_id="timeless")],
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    for _ in range(2):
        assert ingest.publish_archive(archive, topic, f"{tmp_path}/aside") == (2, 1, 1)
    assert to_sorted_rows(read_table(spark, f"{tmp_path}/aside"), "txn_id") == [
        ("timeless",)
    ]
    assert to_sorted_rows(
        events.parse_valid_events(topic.read(spark)), "msg_offset", *TRANSACTION.names
    ) == [
        (offset, *[row[name] for name in TRANSACTION.names])
        for offset, row in enumerate([legit_txn, fraud_txn] * 2)
    ]


def test_open_topic_parses_folder_and_kafka_uris():
    assert open_topic("/data/topic?maxFilesPerTrigger=2") == FolderTopic(
        "/data/topic", {"maxFilesPerTrigger": "2"}
    )
    assert open_topic("kafka://one:9092,two:9092") == KafkaTopic(
        "one:9092,two:9092", "txn.events"
    )


@pytest.fixture(scope="module")
def broker_format(spark):
    """Register a fake Kafka connector that logs written records and streams its own options as one message."""

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.record = (
                b"k",
                json.dumps(dict(options)).encode(),
                3,
                7,
                datetime(2025, 4, 1, tzinfo=UTC),
            )

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter([self.record][start["next"] :]), {"next": 1}

        def readBetweenOffsets(self, start, end):
            return iter([self.record])

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.log = f"{options['kafka.bootstrap.servers']}/{options['topic']}"

        def write(self, records):
            with open(self.log, "ab", buffering=0) as log:
                for record in records:
                    log.write(bytes(record.key) + b" " + bytes(record.value) + b"\n")
            return WriterCommitMessage()

    class Broker(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset long, timestamp timestamp"

        def simpleStreamReader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(Broker)
    return Broker.name()


def test_kafka_publish_orders_messages_by_event_time_per_card(
    spark, tmp_path, broker_format
):
    event_times = [at("02:10"), at("01:30"), at("02:00"), at("01:00")]
    archive = frame(
        spark,
        TRANSACTION,
        [
            make_transaction(ts, card_id=card_id)
            for ts in event_times
            for card_id in "ab"
        ],
    )
    ingest.publish_archive(
        archive, KafkaTopic(str(tmp_path), format=broker_format), f"{tmp_path}/aside"
    )
    published = [
        line.split(" ", 1)
        for line in Path(tmp_path, "txn.events").read_text().splitlines()
    ]
    for card_id in "ab":
        timestamps = [
            json.loads(value)["timestamp"] for key, value in published if key == card_id
        ]
        assert timestamps == [ts.isoformat() for ts in sorted(event_times)]


@pytest.mark.parametrize(
    ("in_step", "sizes"), [("false", [3, 20, 20]), ("true", [1, 21, 21])]
)
def test_only_hot_keys_are_split_into_batches_unless_in_step_is_enabled(
    spark, tmp_path, broker_format, split_keys, monkeypatch, in_step, sizes
):
    original_send, batch_sizes = KafkaTopic._send, []

    def spy_send(topic, messages):
        batch_sizes.append(messages.count())
        original_send(topic, messages)

    monkeypatch.setattr(KafkaTopic, "_send", spy_send)
    times_by_card = {
        "busy": [
            at(f"0{hour}:{minute}") for hour in (1, 2) for minute in range(10, 30)
        ],
        "quiet": [at("01:00"), at("02:00"), at("03:00")],
    }
    reversed_txns = [
        make_transaction(ts, card_id=card_id)
        for card_id in times_by_card
        for ts in reversed(times_by_card[card_id])
    ]
    archive = frame(spark, TRANSACTION, reversed_txns)
    topic = replace(
        open_topic(f"kafka://broker?in_step={in_step}"),
        servers=str(tmp_path),
        format=broker_format,
    )
    assert ingest.publish_archive(archive, topic, f"{tmp_path}/aside").sent == 43
    assert sorted(batch_sizes) == sizes
    published = [
        line.split(" ", 1)
        for line in Path(tmp_path, "txn.events").read_text().splitlines()
    ]
    for card_id in times_by_card:
        timestamps = [
            json.loads(value)["timestamp"] for key, value in published if key == card_id
        ]
        assert timestamps == [ts.isoformat() for ts in times_by_card[card_id]]


def test_kafka_publish_sends_nothing_without_publishable_rows(
    spark, tmp_path, broker_format
):
    archive = frame(spark, TRANSACTION, [make_transaction(None)])
    topic = KafkaTopic(str(tmp_path), format=broker_format)
    assert ingest.publish_archive(archive, topic, f"{tmp_path}/aside") == (0, 0, 1)


def test_kafka_stream_starts_from_latest_offsets(spark, tmp_path, broker_format):
    stream = KafkaTopic("broker:9092", format=broker_format).stream(spark)
    received = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: received.extend(to_sorted_dicts(batch_df))
    )
    writer.option("checkpointLocation", str(tmp_path)).trigger(
        availableNow=True
    ).start().awaitTermination()
    (record,) = received
    options = {
        name.lower(): value
        for name, value in json.loads(record.pop("msg_value")).items()
    }
    assert record == {
        "msg_partition": 3,
        "msg_offset": 7,
        "msg_key": b"k",
        "broker_ts": at("00:00"),
    }
    assert (options["subscribe"], options["startingoffsets"]) == (
        "txn.events",
        "latest",
    )
