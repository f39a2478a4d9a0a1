from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.made_up import write_tables
from tests.support import CLUSTER_LIKE_CONF, create_local_session, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return create_local_session()


@pytest.fixture
def split(spark: SparkSession) -> Iterator[None]:
    """Force small test inputs through the code paths used for large datasets."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["whole", "split"])
def both_ways(request: pytest.FixtureRequest) -> None:
    """Run a test with and without group splitting."""
    if request.param == "split":
        request.getfixturevalue("split")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), empty=True)
