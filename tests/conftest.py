"""Shared fixtures for the Spark session and the sample datasets under TEST_DATA_DIR."""

from __future__ import annotations

import os

import pytest

from hoopline.operators.skew import SLICE_ROWS_SETTING
from hoopline.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Disable the optimising JIT compiler, which does not help thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to a sample dataset of about 250 games."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    """Return the path to a sample dataset of about 25 games."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew threshold so that groups of more than a few rows are split across tasks."""
    spark.conf.set(SLICE_ROWS_SETTING, "4")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_slicing(request):
    """Run a test twice: with whole groups and with groups split into small slices."""
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_slices")
