from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playlake.session import configured
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with default planner settings and a time zone far from UTC to expose time zone bugs."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # The next three settings only speed up runs with many tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse").as_uri(),
        "spark.hadoop.fs.viewfs.mounttable.store.link./data": tmp_path_factory.getbasetemp().as_uri(),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(configured(spark, settings))


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture
def remote(tmp_path: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a ViewFS URI for ``tmp_path`` that only Hadoop clients can open."""
    return f"viewfs://store/data/{tmp_path.relative_to(tmp_path_factory.getbasetemp())}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Provide a dataset with enough listeners for meaningful accuracy checks on estimates and models."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_data_dir(
        tmp_path_factory.mktemp("messy"), **datasets.make_messy_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against both the realistic dataset and the edge-case dataset."""
    return request.getfixturevalue(request.param)
