"""Shared fixtures: a small Spark session and common input directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from shelftally.session import build_session, temporary_setting
from tests.awkward import write_edge_case_inputs
from tests.scenario import CATEGORY_MAP, STOCK_LINES
from tests.support import write_inputs

# On small test data, the JVM's optimising JIT compiler costs more time than it saves.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shelftally tests",
        local_cores=4,
        settings={
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            "spark.driver.extraJavaOptions": _FAST_JIT_OPTIONS,
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def lower_limit(spark):
    """Override a limit for one test, so that small inputs exercise the large-data code path."""
    with ExitStack() as stack:
        yield lambda limit, value: stack.enter_context(
            temporary_setting(spark, limit.setting, value)
        )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory at scale factor 0.01 (about a hundred stores)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def scenario_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("scenario")
    return write_inputs(data_dir, stock_history=STOCK_LINES, category_map=CATEGORY_MAP)
