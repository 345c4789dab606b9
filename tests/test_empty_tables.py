"""Test that no job fails or hangs on empty input tables."""

import pytest

from lotledger.catalog import discover_jobs
from lotledger.sources.tables import SCHEMAS
from tests.helpers import write_input_files, run_concurrently

# Expected row counts for reports that emit rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "audit_address_patches": 3,
    "cardinality_report": 3,
    "cleaning_step_counts": 7,
    "compare_cleaning_profiles": 20,
    "export_sales_by_year": 20,
    "find_coverage_gaps": 1200,
    "profile_columns": 42,
    "refresh_changed_years": 20,
}


@pytest.fixture(scope="module")
def row_counts(request, spark, tmp_path_factory):
    input_dir = write_input_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
    )
    return run_concurrently(
        request, lambda name: discover_jobs()[name](spark, input_dir).count()
    )


@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_tables(row_counts, name):
    assert row_counts[name].result() == FIXED_ROW_COUNTS.get(name, 0)
