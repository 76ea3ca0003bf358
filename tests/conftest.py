"""Shared fixtures for Spark sessions, input tables and job results."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from plotscout import settings
from plotscout.session import build_session
from tests import tables
from tests.checks import collect_rows
from tests.plain_model import ReferenceDataset

LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseTransparentHugePages",
}
# Force small test tables through the code paths used for large datasets.
LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES.name: "0",
    settings.HOT_KEY_ROWS.name: "20",
    settings.KEY_RANGE.name: "100",
    settings.REGION_BYTES.name: "2000",
    settings.DISSOLVE_BYTES.name: "600",
    settings.SHAPEFILE_RANGE_BYTES.name: "400",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="check the jobs on this folder of TEST_DATA_DIR, e.g. sf0.01"
    )
    parser.addoption(
        "--as-if-small", action="store_true", help="check the jobs with broadcasts"
    )


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("job") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session("local[*]", LOCAL_SPARK_CONF | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session", params=["broadcast", "shuffled"])
def either_spark(request, spark, large_spark):
    return spark if request.param == "broadcast" else large_spark


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source(request, tmp_path_factory) -> str:
    if name := request.config.getoption("--tables"):
        return str(request.getfixturevalue("data_dir") / name)
    return tables.write_tables(
        tmp_path_factory.mktemp("country"), **tables.generate_edge_case_dataset()
    )


@pytest.fixture(scope="session")
def world(source) -> ReferenceDataset:
    return ReferenceDataset(source)


@pytest.fixture(scope="session")
def town(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("town"), **tables.make_sample_town()
    )


@pytest.fixture(scope="session", autouse=True)
def job_runs(request):
    """Run the jobs named in `job` markers in a thread pool while other tests execute."""
    markers = [
        marker for item in request.session.items for marker in item.iter_markers("job")
    ]
    if not markers:
        yield {}
        return
    use_broadcast = request.config.getoption("--as-if-small")
    session = request.getfixturevalue("spark" if use_broadcast else "large_spark")
    source = request.getfixturevalue("source")
    with ThreadPoolExecutor(3) as pool:
        jobs = dict.fromkeys(marker.kwargs["run"] for marker in markers)
        yield {
            job: pool.submit(lambda run: collect_rows(run(session, source)), job)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, job_runs):
    """Return the output rows of the job named in the test's `job` marker."""
    return job_runs[request.node.get_closest_marker("job").kwargs["run"]].result()
