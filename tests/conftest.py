"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from stayscore import execution
from stayscore.session import build_session, session_defaults
from tests.support import exact_fits
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import SCHEMAS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(8, **settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable size-based broadcast joins and AQE partition coalescing."""
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_defaults(spark, settings):
        yield


@pytest.fixture(scope="session")
def small_dir():
    """Directory of generated tables with 1,500 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Directory of generated tables with 15,000 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of edge-case tables.

    Each has a few hundred rows with many nulls, ties, duplicates and unusual strings.
    """
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which all tables are empty except the scorecard tables."""
    scorecards = {
        name: make_edge_case_tables()[name]
        for name in ("scorecards", "scorecard_terms")
    }
    return write_tables(
        tmp_path_factory.mktemp("empty"), **(dict.fromkeys(SCHEMAS, ()) | scorecards)
    )


@pytest.fixture(scope="session")
def medium_split(medium_dir):
    """Train/test split of the medium dataset's valid customers, as pandas DataFrames."""
    return exact_fits.split(exact_fits.read(medium_dir, "subscribers"))


@pytest.fixture(scope="session")
def exact_model(medium_split):
    """Maximum-likelihood reference model fitted on the medium training set."""
    return exact_fits.ExactModel(medium_split[0])
