import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.made_up import generate_edge_case_tables, write_tables
from tillsight.settings import settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, as if every table exceeded the broadcast threshold."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=[False, True], ids=["layered", "compacted"])
def either_merge(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run the test twice: with stored table layers left uncompacted, and with immediate compaction."""
    if request.param:
        monkeypatch.setattr("tillsight.sources.store.COMPACTION_LAYERS", (2, 2))


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
