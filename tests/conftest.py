import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chopcast.session import build_session
from chopcast.sources.upserts import BUCKET_ROWS_KEY
from tests.support import SMALL_PARTITIONS_CONF, settings


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--full-search",
        action="store_true",
        help="give the queries of many fits their full numbers of trees; takes about an hour",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "chopcast-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.broadcast.blockSize": "128k",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[None]:
    with settings(spark, SMALL_PARTITIONS_CONF):
        yield


@pytest.fixture
def small_buckets(spark: SparkSession) -> Iterator[None]:
    spark.conf.set(BUCKET_ROWS_KEY, "10")
    yield
    spark.conf.unset(BUCKET_ROWS_KEY)
