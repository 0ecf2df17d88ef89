import os
from pathlib import Path

import pytest

from skilltide.lake import DataFolder, Lake
from skilltide.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # Generated code for hundreds of query plans exceeds the JVM's default code cache size.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def rules(spark, small_dir):
    return DataFolder(spark, small_dir).rules


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Return a list that records every DataFrame checkpointed after this fixture is set up."""
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(df):
        checkpointed_dfs.append(result := original_checkpoint(df))
        return result

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_checkpoint)
    return checkpointed_dfs
