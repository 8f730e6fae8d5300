import os
from functools import cache

import pytest

from sortroom.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.brute_force.archive import Archive

EDGE_CASE_DATASET = "awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{EDGE_CASE_DATASET},sf0.01",
        help=f"input for the comparisons: folders under TEST_DATA_DIR, or {EDGE_CASE_DATASET}[:seed] for made-up tables",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("--tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    session = build_session(
        "sortroom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a cached factory that writes the synthetic edge-case tables for a seed and returns their directory."""
    return cache(
        lambda seed=7: write_edge_case_tables(
            tmp_path_factory.mktemp(EDGE_CASE_DATASET), seed
        )
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir(request, awkward_dir, sample_dir):
    name, *seed = request.param.split(":")
    return (
        awkward_dir(*map(int, seed)) if name == EDGE_CASE_DATASET else sample_dir(name)
    )


@pytest.fixture(scope="session")
def archive(data_dir):
    return Archive(data_dir)
