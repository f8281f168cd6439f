from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cardpulse.operators import trailing
from cardpulse.operators.skew import ROWS_PER_KEY_SETTING
from cardpulse.session import build_session, session_settings
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone far from UTC, with an April DST change, to expose time zone dependencies."""
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "cardpulse tests",
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster with only the JVM's C1 JIT compiler enabled.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(get_test_data_dir("sf0.001"), data_dir)
    return data_dir


@pytest.fixture
def split_keys(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Lower the hot-key thresholds so that small inputs exercise the skew-handling plans."""
    monkeypatch.setattr(trailing, "ROWS_PER_FRAME", 10)
    with session_settings(spark, {ROWS_PER_KEY_SETTING: "30"}):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_plan(request: pytest.FixtureRequest) -> None:
    if request.param == "split keys":
        request.getfixturevalue("split_keys")
