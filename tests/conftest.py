"""Shared fixtures: the Spark session, sample data folders and a lowered skew threshold."""

import os

import pytest
from pyspark.sql.classic.column import Column

from pricetrail.plans.skew import SLICE_ROWS_SETTING
from pricetrail.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark():
    """Create a session with a time zone far from UTC, to catch results that depend on it."""
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Tests run thousands of tiny jobs, dominated by compilation and memory management.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder():
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark):
    """Treat keys with a few dozen rows as hot, so that small tables exercise skew handling."""
    spark.conf.set(SLICE_ROWS_SETTING, "12")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def strict_casts(monkeypatch):
    """Surface the exceptions ``try_cast`` suppresses, as each costs more than many valid rows."""
    monkeypatch.setattr(Column, "try_cast", Column.cast)
