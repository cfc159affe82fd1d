"""Shared pytest fixtures."""

import os

import pytest
from pyspark.sql import functions as F

from postbag.operators.slices import MIN_SLICE_ROWS_KEY, Slices
from postbag.session import MAX_BROADCAST_BYTES_KEY, overridden, start_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    """Yield a local SparkSession in a non-UTC time zone, to catch time-zone-dependent results."""
    session = start_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": 4,
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small inputs: slice keys and disable broadcast lookups."""
    settings = {
        MIN_SLICE_ROWS_KEY: "2",
        MAX_BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture
def evenly_sliced(as_if_large, monkeypatch):
    """Fail on skew: a sliced window or join that puts at least 25% of its rows in one slice."""
    original_tag = Slices._tag

    def tag_with_skew_check(slices, df):
        tagged = original_tag(slices, df)
        if slices.row_count >= 100:
            slice_counts = tagged.groupBy(*slices._keys, "_slice").count()
            assert (
                slice_counts.agg(F.max("count")).first()[0] or 0
            ) < slices.row_count / 4
        return tagged

    monkeypatch.setattr(Slices, "_tag", tag_with_skew_check)


@pytest.fixture(scope="session")
def sample_folder():
    """Return the directory of the standard sample tables (about 10,000 events)."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Write small standard tables with ties, nulls, duplicates and edge-case text, three files each."""
    return odd_tables.write(
        odd_tables.generate_tables(seed=1), tmp_path_factory.mktemp("odd"), files=3
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Write the standard tables with no rows."""
    return odd_tables.write({}, tmp_path_factory.mktemp("empty"), files=1)
