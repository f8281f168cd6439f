"""End-to-end CLI tests that chain jobs, using each job's output as the next job's input."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest

from cardpulse.cli import build_parser, main
from cardpulse.commands import COMMANDS
from cardpulse.features import STORED_FEATURES
from cardpulse.operators.versions import HOUR_KEY
from cardpulse.session import session_settings
from cardpulse.sources.schemas import TABLE_SCHEMAS
from cardpulse.sources.tables import input_location, read_input_table, read_table
from tests.compare import assert_rows_equal, to_sorted_rows


def run_cli(command, *flags, **options):
    main(
        [
            command,
            *flags,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert COMMANDS[command].__doc__.split()[0] in capsys.readouterr().out


def test_config_groups_are_exposed_as_cli_options():
    argv = "stream-card-testing --topic t --output o --checkpoint c --within 90 --drain".split()
    options = build_parser().parse_args(argv)
    assert (options.trigger, options.within, options.drain) == (
        timedelta(seconds=5),
        timedelta(seconds=90),
        True,
    )


def test_parses_spark_conf_before_subcommand():
    options = build_parser().parse_args(
        "--conf a=1 --conf b=x=y explore --frame f --report r".split()
    )
    assert dict(options.conf) == {"a": "1", "b": "x=y"}


def test_streamed_features_match_backfill(spark, odd_tables, tmp_path):
    archive, topic, offline, online = (
        tmp_path / name for name in ("archive", "topic", "offline", "online")
    )
    read_input_table(spark, odd_tables, "card_txns").distinct().write.parquet(
        str(archive)
    )
    run_cli(
        "backfill",
        archive=archive,
        offline=tmp_path / "backfilled",
        quarantine=tmp_path / "rejected_rows",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run_cli("publish", archive=archive, topic=topic, set_aside=tmp_path / "aside")
    store_paths = {"offline": offline, "online": online}
    auxiliary_paths = {
        name: tmp_path / name for name in ("quarantine", "metrics", "checkpoint")
    }
    run_cli(
        "stream-features",
        "--drain",
        topic=f"{topic}?maxFilesPerTrigger=1",
        **store_paths,
        **auxiliary_paths,
    )
    run_cli("compact", offline=offline, output=tmp_path / "streamed")
    run_cli("compare-stores", **store_paths, output=tmp_path / "violations")

    streamed, backfilled = (
        to_sorted_rows(
            read_table(spark, f"{tmp_path}/{name}"), *HOUR_KEY, *STORED_FEATURES
        )
        for name in ("streamed", "backfilled")
    )
    assert (
        len(streamed) > 100
        and read_table(spark, str(auxiliary_paths["metrics"])).count() == 3
    )
    assert_rows_equal(streamed, backfilled)
    assert read_table(spark, f"{tmp_path}/violations").isEmpty()


def test_scoring_fails_without_model_and_succeeds_after_training(
    spark, tables, tmp_path
):
    offline, labels, requests = (
        input_location(tables, name)
        for name in ("offline_features", "fraud_labels", "score_requests")
    )
    serving_paths = {"online": tmp_path / "online", "model": tmp_path / "model"}
    output_paths = {
        "output": tmp_path / "responses",
        "quarantine": tmp_path / "quarantine",
    }
    run_cli(
        "rebuild-online",
        offline=offline,
        online=serving_paths["online"],
        as_of="2025-04-08",
    )
    with pytest.raises(SystemExit, match="train one first"):
        run_cli("score", requests=requests, **serving_paths, **output_paths)
    with pytest.raises(SystemExit, match="degraded"):
        run_cli("health", as_of="2025-04-08", **serving_paths)

    run_cli(
        "train", offline=offline, labels=labels, model=serving_paths["model"], rounds=2
    )
    run_cli("health", as_of="2025-04-08", **serving_paths)
    run_cli(
        "score", requests=requests, flag=0, block=1, **serving_paths, **output_paths
    )
    responses_df, quarantine_df = (
        read_table(spark, str(path)) for path in output_paths.values()
    )
    assert (
        responses_df.count() + quarantine_df.count()
        == read_table(spark, requests).count()
    )
    assert set(to_sorted_rows(responses_df, "decision")) == {("FLAG",)}


@pytest.mark.parametrize(
    "line",
    [
        "validate-messages --messages {txn_messages} --output {out} --quarantine {other}",
        "validate-archive --archive {card_txns} --output {out} --quarantine {other}",
        "validate-requests --requests {score_requests} --output {out} --quarantine {other}",
        "merge-labels --messages {txn_messages} --labels {fraud_labels} --output {out}",
        "refresh --messages {txn_messages} --output {out} --through 2025-04-09",
        "copy-history --offline {offline_features} --destination {out}",
        "catch-up-online --offline {offline_features} --online {out} --dump {online_vectors} --since 2025-04-08",
        "repair-online --offline {offline_features} --online {out}",
        "check-dual-write --versions {offline_features} --offline {other}/a --online {other}/b --report {out}",
        "stream-hourly --topic {txn_messages} --output {out} {stream}",
        "stream-anomalies --topic {txn_messages} --factor 2 --output {out} {stream}",
        "stream-card-testing --topic {txn_messages} --least-charges 1 --output {out} {stream}",
        "stream-decisions --topic {txn_messages} {scoring} {stream}",
        "stream-scores --requests {score_requests} --online {online_vectors} {scoring} {stream}",
        "stream-outcomes --score-log {score_log} --labels {fraud_labels} --output {out} {stream}",
    ],
    ids=lambda line: line.split()[0],
)
def test_commands_write_their_output(spark, odd_tables, tmp_path, line):
    input_paths = {name: tmp_path / name for name in TABLE_SCHEMAS}
    for name, table_dir in input_paths.items():
        table_dir.mkdir()
        shutil.copy(input_location(odd_tables, name), table_dir)
    output_path = tmp_path / "out"
    auxiliary_path = tmp_path / "other"
    stream_args = f"--checkpoint {tmp_path}/checkpoint --drain --state-partitions 1"
    scoring_args = f"--model {input_paths['model_artifacts']} --output {output_path} --quarantine {auxiliary_path}"
    main(
        line.format(
            **input_paths,
            out=output_path,
            other=auxiliary_path,
            stream=stream_args,
            scoring=scoring_args,
        ).split()
    )
    assert not read_table(spark, str(output_path)).isEmpty()


def test_explore_writes_preview_and_distributions(spark, tables, tmp_path):
    run_cli("explore", frame=input_location(tables, "training_frame"), report=tmp_path)
    first_ids = sorted(
        to_sorted_rows(read_input_table(spark, tables, "training_frame"), "row_id")
    )[:5]
    assert (
        sorted(to_sorted_rows(read_table(spark, f"{tmp_path}/preview"), "row_id"))
        == first_ids
    )
    assert (
        read_table(spark, f"{tmp_path}/class_distributions")
        .select("feature")
        .distinct()
        .count()
        == 8
    )
    with pytest.raises(SystemExit, match="lacks the columns: row_id, txn_count_1h"):
        run_cli(
            "explore", frame=input_location(tables, "fraud_labels"), report=tmp_path
        )
