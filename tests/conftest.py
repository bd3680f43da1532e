"""Shared fixtures: one Spark session for all tests, and the input data directories for jobs."""

import os
from pathlib import Path

import pytest

from firnline.session import build_session, session_settings
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import CLUSTER_LIKE_CONF, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Four cores, and two attempts per task so that tests can exercise task retries.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_on_a_cluster(spark):
    """Force the large-scale code paths on small tables: broadcasts are disabled and long series are split."""
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_tables(request):
    """Return each data directory. The edge-case data uses cluster-like settings to cover both code paths of a job."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_tables")
