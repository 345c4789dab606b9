"""Helpers for building test data and comparing results."""

import csv
import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.operators import joins, sizing
from lotledger.schema import FIELDS
from lotledger.sources.tables import SCHEMAS

# A synthetic sale record.
SAMPLE_SALE = {
    "borough": "1",
    "neighborhood": "ELMVALE",
    "building_class_category": "01 ONE FAMILY HOMES",
    "tax_class_as_of_final_roll": "1",
    "block": "10",
    "lot": "5",
    "easement": None,
    "building_class_as_of_final_roll": "A1",
    "address": "5 OAK WAY",
    "apartment_number": None,
    "zip_code": "31001",
    "residential_units": "1",
    "commercial_units": "0",
    "total_units": "1",
    "land_square_feet": "2000",
    "gross_square_feet": "1600",
    "year_built": "1950",
    "tax_class_at_time_of_sale": "1",
    "building_class_at_time_of_sale": "A1",
    "sale_price": "500000",
    "sale_date": "2022-06-15",
}
BLANK_SALE = dict.fromkeys(FIELDS)
HEADER = [name.replace("_", " ").upper() for name in FIELDS]


def sales(*overrides, first_id=1):
    """Build one raw row per dict in ``overrides``, using ``SAMPLE_SALE`` for the defaults."""
    return [
        {"row_id": first_id + i, "source_file": "a.csv", **SAMPLE_SALE, **override}
        for i, override in enumerate(overrides)
    ]


def cells(**overrides):
    """Return a sale as a list of spreadsheet cell values."""
    return list({**SAMPLE_SALE, **overrides}.values())


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_input_files(folder, **tables):
    """Append one Parquet file to each named input table in ``folder``, and return the folder."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, name),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def read_input_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted_rows(table, *columns):
    """Collect a DataFrame or an Arrow table as tuples in a deterministic order."""
    if not isinstance(table, pa.Table):
        table = table.select(*(columns or ["*"])).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows):
    """Sort rows as tuples, nulls first. Floats only break ties, so rounding errors don't change the order."""

    def sort_key(row):
        non_float_key = [
            (0, "") if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [
            value if isinstance(value, float) else -math.inf for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that two sorted lists of tuples are equal within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), (actual_row, expected_row)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` matches the query's column names, types and rows, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
    return len(actual)


def figures(root, job_name):
    """Load the metrics that a job reported."""
    return json.loads(Path(root, "reports", job_name, "figures.json").read_text())


def get_file_mtimes(folder):
    """Map every file under ``folder`` to its modification time."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def read_csv_records(folder):
    """Read the records of all CSV files under ``folder`` with Python's ``csv`` module."""
    records = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def get_physical_plan(df):
    """Return the physical plan as text."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_last_executed_plan(spark):
    """Return the physical plan of the most recent query or write as text."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with the metrics of each stage that ran inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    attempts = map(sc._jsc.sc().statusStore().lastStageAttempt, sorted(stage_ids))
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())


def max_aggregate_output_rows(df):
    """Return the largest output row count of any aggregate in the plan. ``df`` must already have been collected."""

    def iter_row_counts(node):
        if node.nodeName().endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        if node.nodeName().endswith("Aggregate"):
            yield node.metrics().apply("numOutputRows").value()
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    return max(iter_row_counts(df._jdf.queryExecution().executedPlan().executedPlan()))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def paths_for_large_tables(spark):
    """Force the large-table code paths by disabling broadcast joins and lowering the hot-key threshold."""
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(sizing, "TINY_BYTES", -1)
        patch.setattr(joins, "HOT_ROWS", 20)
        yield


def run_concurrently(request, action):
    """Run ``action`` on the ``name`` parameter of each selected test that uses the requesting fixture.

    Small jobs leave most cores idle, so several run at once. Returns a dict mapping each name to its completed future.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(action, name)
            for name in (test.callspec.params["name"] for test in tests)
        }
