import os
from pathlib import Path

import pytest

from curbsight.session import build_session
from tests import awkward
from tests.support import CLUSTER_LIKE_CONF, DataFolder, settings


@pytest.fixture(scope="session")
def spark():
    """A local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """The standard sample dataset."""
    return DataFolder(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """A small dataset of edge-case rows."""
    return DataFolder(spark, tmp_path_factory.mktemp("odd")).land(**awkward.tables())


@pytest.fixture(params=["sample", "odd"])
def data(spark, request):
    """Run the test on the sample dataset, then on the edge cases with cluster-like settings."""
    with settings(spark, CLUSTER_LIKE_CONF if request.param == "odd" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    """An empty data folder for the test's input tables."""
    return DataFolder(spark, tmp_path / "data")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def nothing_fits_broadcast(spark):
    """Treat every table as too large to broadcast, as it would be on a cluster."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield
