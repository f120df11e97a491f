"""Shared fixtures for the Spark session, test datasets and job results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from laurelbeat.cli import discover_jobs
from laurelbeat.session import build_session
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    get_sample_folder,
    settings,
    write_data_folder,
)


def pytest_addoption(parser):
    parser.addoption(
        "--folder",
        action="append",
        help="run the jobs on this folder of TEST_DATA_DIR, such as sf0.1",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        folder_names = metafunc.config.getoption("folder", None) or [
            "sample",
            "odd",
            "empty",
        ]
        metafunc.parametrize("folder", folder_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    test_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", test_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return the sample, edge-case and empty data folders, keyed by name."""
    root = tmp_path_factory.mktemp("data")
    return {
        "sample": get_sample_folder("sf0.01"),
        "odd": write_data_folder(root / "odd", **generate_edge_case_tables(seed=1)),
        "empty": write_data_folder(root / "empty"),
    }


@pytest.fixture(scope="session")
def folder(request, folders):
    """Return a data folder, parametrized over the defaults or those passed with ``--folder``."""
    return folders.get(request.param) or get_sample_folder(request.param)


@pytest.fixture(scope="session")
def results(request, spark, folders, folder):
    """Run the selected tests' jobs on a folder and return futures by name. Jobs mostly wait, so run them concurrently."""
    job_names = dict.fromkeys(
        marker.args[0]
        for test in request.session.items
        for marker in test.iter_markers("job")
    )

    def run_job(job):
        return job(spark, folder).toArrow()

    with settings(
        spark, LARGE_DATA_CONF if folder == folders["odd"] else {}
    ), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, discover_jobs()[name])
            for name in reversed(job_names)
        }


@pytest.fixture
def result(request, results):
    """Return the output of the job in the test's ``job`` marker as an Arrow table."""
    return results[request.node.get_closest_marker("job").args[0]].result()
