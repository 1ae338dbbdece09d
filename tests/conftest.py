import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from matchlens.operators import joins
from matchlens.session import build_session
from tests.leagues import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Sample tables with about 220,000 matches."""
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables with about 25,000 matches."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Sample tables with a few seasons."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small synthetic tables that cover edge cases."""
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Empty input tables."""
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcast(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
