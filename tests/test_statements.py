"""Test that every job with a reference SQL statement returns the same rows as that statement."""

import pytest

from lotledger.catalog import discover_jobs
from lotledger.statements import build_statement, list_statement_names
from tests.helpers import (
    assert_matches_sql,
    paths_for_large_tables,
    run_concurrently,
    settings,
)

pytestmark = pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name in list_statement_names()]
)


def compare_all(request, spark, input_dir):
    def compare_job(name):
        return assert_matches_sql(
            discover_jobs()[name](spark, input_dir), input_dir, build_statement(name)
        )

    return run_concurrently(request, compare_job)


@pytest.fixture(scope="module")
def on_test_tables(request, spark, data_dir):
    return compare_all(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    return compare_all(request, spark, odd_dir)


@pytest.fixture(scope="module")
def in_another_session(request, spark, odd_dir):
    conf_overrides = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ansi.enabled": "false",
    }
    with paths_for_large_tables(spark), settings(spark, conf_overrides):
        return compare_all(request, spark, odd_dir)


def test_job_matches_reference_sql(on_test_tables, name):
    assert on_test_tables[name].result() > 0


def test_job_matches_reference_sql_on_edge_cases(on_odd_rows, name):
    on_odd_rows[name].result()


def test_job_matches_reference_sql_with_salted_joins_in_another_time_zone(
    in_another_session, name
):
    in_another_session[name].result()
