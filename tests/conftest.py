import os
from pathlib import Path

import pytest

from shelfline.operators.skew import MAX_GROUP_ROWS_SETTING
from shelfline.schema import TABLE_SCHEMAS
from shelfline.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def sample_dirs() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_dirs) -> str:
    return str(sample_dirs / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    table_names = TABLE_SCHEMAS.keys() & generate_edge_case_tables(seed=1).keys()
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(table_names, [])
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def override_settings(overrides: dict) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Force large-table code paths on small data: many partitions, hot keys and shuffle joins."""
    settings(
        {
            MAX_GROUP_ROWS_SETTING: "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
