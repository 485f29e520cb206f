import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from acctlens.session import get_or_create_session
from tests.awkward import write_edge_case_tables
from tests.helpers import plans_of_huge_data


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_or_create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return a sample directory with enough alerted accounts for holdout evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward and as if huge"])
def tables_dir(request) -> str:
    """Run a test on the sample tables, then on edge-case tables with large-scale query plans."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_dir")


@pytest.fixture
def file(tmp_path) -> Callable[[str, str], str]:
    """Provide a function that writes a text file verbatim and returns its path."""

    def write(name: str, body: str) -> str:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body.encode())
        return str(path)

    return write


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with plans_of_huge_data(spark):
        yield
