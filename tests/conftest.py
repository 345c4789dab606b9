"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from lotledger.catalog import discover_jobs
from lotledger.reports import Run
from lotledger.session import build_session
from tests.helpers import write_input_files, paths_for_large_tables, collect_sorted_rows
from tests.odd_tables import write_edge_case_tables

# Property tests compete with Spark for the machine, so their timings are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
    }
    return build_session("local[*]", options)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, data_root):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), data_root / "sf0.001")


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the standard and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with paths_for_large_tables(spark):
        yield


@pytest.fixture
def run(spark, tmp_path):
    return Run(spark, "job", str(tmp_path / "root"))


@pytest.fixture
def worked(spark, tmp_path):
    """Return a function that runs a named job on the given input tables and collects its sorted rows."""

    def run_job(name, **tables):
        return collect_sorted_rows(
            discover_jobs()[name](
                spark,
                write_input_files(
                    tmp_path / "data", **{"address_patches": [], **tables}
                ),
            )
        )

    return run_job
