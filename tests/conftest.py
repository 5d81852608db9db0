"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from mizzle.session import build_session
from mizzle.sources.folders import Folder
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_tables

# Tests run many tiny jobs, where the optimising JIT compiler only adds overhead.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
# Executors often run without a locale, so text handling must not depend on the default charset.
ASCII_ENCODING_OPTION = "-Dfile.encoding=US-ASCII"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "mizzle tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("workspace")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} {ASCII_ENCODING_OPTION}",
            # Keep several partitions even for tiny inputs, so that groups are split into blocks.
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Results must not depend on the session time zone, so use one with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def output(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))
