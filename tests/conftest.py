import os

import pytest

from starmill.session import get_spark_session
from starmill.sources.scratch import temporary_scratch
from tests.awkward import generate_edge_case_tables
from tests.support import write_staging


@pytest.fixture(scope="session")
def spark():
    session = get_spark_session(local_cores=4, memory="4g")
    session.sparkContext.setLogLevel("OFF")
    # Use a time zone with daylight saving to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(autouse=True)
def tidy_scratch():
    with temporary_scratch():
        yield


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to the smallest set of sample staging tables."""
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample() -> str:
    """Path to sample staging tables with enough rows to evaluate models and estimates."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small staging tables that consist mostly of edge cases."""
    return write_staging(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
