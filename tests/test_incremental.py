"""Tests that streaming jobs and snapshot loads produce the same tables regardless of batching and restarts."""

import os
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotledger.catalog import discover_jobs
from lotledger.plans.rolling import merge_rolling_snapshots
from lotledger.reports import Run
from lotledger.sources import stores
from lotledger.sources.stores import AppendTable, UpsertTable
from lotledger.sources.tables import stream_table
from lotledger.statements import build_statement
from lotledger.streaming.ingest import (
    stream_rolling_workbooks,
    workbook_quarantine_table,
)
from lotledger.streaming.market import (
    latest_sales_table,
    start_latest_sales,
    stream_monthly_sales,
)
from tests.helpers import (
    HEADER,
    write_input_files,
    assert_matches_sql,
    cells,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
    sales,
    read_input_rows,
)
from tests.workbooks import zipped_workbook

STREAMED_TABLES = {
    "stream_export_by_year": "sales_raw",
    "stream_latest_sale_per_lot": "sales_raw",
    "stream_low_price_alerts": "rolling_sales",
    "stream_monthly_sales": "rolling_sales",
    "stream_new_rolling_sales": "rolling_sales",
}


@pytest.fixture
def tables(data_root):
    names = ("sales_raw", "rolling_sales", "address_patches")
    return {name: read_input_rows(data_root / "sf0.001", name) for name in names}


def delete_checkpoint_commit(root, job, batch_id):
    """Simulate a crash between writing a micro-batch and committing it, so the stream replays it on restart."""
    for file in Path(root, "checkpoints", job, "commits").glob(f"*{batch_id}*"):
        file.unlink()


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_stream_output_is_unaffected_by_input_order_restarts_and_replays(
    spark, tmp_path, tables, name, streamed
):
    rows = tables.pop(streamed)
    random.Random(3).shuffle(rows)
    input_dir = write_input_files(tmp_path / "data", **tables)
    for batch_id in range(3):
        write_input_files(input_dir, **{streamed: rows[batch_id::3]})
        result_df = discover_jobs()[name](spark, input_dir, tmp_path)
        if batch_id == 1:
            delete_checkpoint_commit(tmp_path, name, batch_id)
    assert assert_matches_sql(result_df, input_dir, build_statement(name)) > 0


def test_older_snapshot_does_not_restore_month_emptied_by_correction(spark, tmp_path):
    counts = []
    for row_id, (month, price) in enumerate([(2, "1e300"), (3, "0"), (1, "500000")]):
        row = {"snapshot_date": date(2023, month, 1), "sale_price": price}
        input_dir = write_input_files(
            tmp_path / "data", rolling_sales=sales(row, first_id=row_id)
        )
        counts.append(stream_monthly_sales(spark, input_dir, tmp_path).count())
    assert counts == [1, 0, 0]


def test_running_stream_ingests_new_files(spark, run, tmp_path):
    input_dir = write_input_files(tmp_path / "data", sales_raw=sales({}))
    query = start_latest_sales(
        run, stream_table(spark, input_dir, "sales_raw"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        older_sale_df = make_df(
            spark, sales({"sale_date": "2010-01-01"}, first_id=2), "sales_raw"
        )
        older_sale_df.write.parquet(f"{input_dir}/sales_raw.parquet", mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        latest_sales_table(run).read(), "row_id", "sale_count"
    ) == [(1, 2)]


def test_stream_loads_each_workbook_exactly_once(spark, tmp_path):
    job = "stream_rolling_workbooks"
    content = zipped_workbook([HEADER, cells()])
    first_batch = [
        ("raw/rolling_sales/a.xlsx", None, content),
        ("raw/rolling_sales/empty.xlsx", None, b""),
    ]
    input_dir = write_input_files(
        tmp_path / "data", workbook_files=first_batch, address_patches=[]
    )
    stream_rolling_workbooks(spark, input_dir, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path / "prod")
    delete_checkpoint_commit(tmp_path, job, 0)

    write_input_files(
        input_dir,
        workbook_files=[
            ("raw/rolling_sales/b.xlsx", None, content),
            ("raw/c.xlsx", None, content),
        ],
    )
    assert collect_sorted_rows(
        stream_rolling_workbooks(spark, input_dir, tmp_path), "file_name"
    ) == [("a.xlsx",), ("b.xlsx",)]
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "prod").items()
    quarantined_df = workbook_quarantine_table(Run(spark, job, tmp_path)).read()
    assert collect_sorted_rows(quarantined_df, "file_name", "outcome") == [
        ("empty.xlsx", "unreadable")
    ]


def test_directory_stream_ingests_files_regardless_of_mtime(spark, tmp_path):
    input_dir = write_input_files(tmp_path / "data", address_patches=[])
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    for name, mtime in [("a.xlsx", 1_700_000_000), ("b.xlsx", 1_000_000_000)]:
        (inbox_dir / name).write_bytes(zipped_workbook([HEADER, cells()]))
        os.utime(inbox_dir / name, (mtime, mtime))
        loaded_df = stream_rolling_workbooks(spark, input_dir, tmp_path, str(inbox_dir))
    assert collect_sorted_rows(loaded_df, "file_name") == [("a.xlsx",), ("b.xlsx",)]


@pytest.mark.parametrize("name", ["merge_rolling_snapshots", "rolling_price_history"])
def test_snapshot_loads_are_resumable_and_idempotent(
    spark, tmp_path, data_root, tables, name
):
    early_rows = [
        row
        for row in tables["rolling_sales"]
        if row["snapshot_date"] < date(2023, 4, 1)
    ]
    discover_jobs()[name](
        spark, write_input_files(tmp_path / "early", rolling_sales=early_rows), tmp_path
    )
    max(tmp_path.glob("prod/*/_log/*.json")).unlink()

    input_dir = str(data_root / "sf0.001")
    discover_jobs()[name](spark, input_dir, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        assert_matches_sql(
            discover_jobs()[name](spark, input_dir, tmp_path),
            input_dir,
            build_statement(name),
        )
        > 0
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("name", ["merge_rolling_snapshots", "rolling_price_history"])
def test_snapshot_loads_merge_late_arriving_files(spark, tmp_path, tables, name):
    def get_arrival_batch(row):
        return {1: 3, 3: row["row_id"] % 2, 5: 2}.get(row["snapshot_date"].month, 0)

    for batch_id in range(4):
        rows = [
            row for row in tables["rolling_sales"] if get_arrival_batch(row) == batch_id
        ]
        input_dir = write_input_files(
            tmp_path / "data", sales_raw=[], rolling_sales=rows
        )
        assert (
            assert_matches_sql(
                discover_jobs()[name](spark, input_dir, tmp_path),
                input_dir,
                build_statement(name),
            )
            > 0
        )


def test_merge_quarantines_invalid_keys_and_refuses_to_drop_loaded_snapshots(
    spark, tmp_path
):
    snapshot = {"snapshot_date": date(2023, 2, 1)}
    input_dir = write_input_files(
        tmp_path / "data", rolling_sales=sales(snapshot, {**snapshot, "lot": "5/6"})
    )
    assert merge_rolling_snapshots(spark, input_dir, tmp_path).count() == 1
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/rolling_sales"), "row_id", "lot"
    ) == [(2, "5/6")]

    backfill_dir = write_input_files(
        tmp_path / "older",
        rolling_sales=sales({"snapshot_date": date(2023, 1, 1)}, first_id=3),
    )
    with pytest.raises(ValueError, match="2023-02-01 must be loaded again"):
        merge_rolling_snapshots(spark, backfill_dir, tmp_path)


def test_compaction_preserves_upserts(spark, tmp_path):
    schema, expected = "key int, value string", {}
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_every=2)
    for step, changes in enumerate(
        [{1: "a", 2: "b"}, {1: None}, {3: "c"}, {}, {2: "d"}, {1: "e"}]
    ):
        table.append(f"step_{step}", make_df(spark, changes.items(), schema))
        table.append(f"step_{step}", make_df(spark, [(9, "again")], schema))
        expected |= changes
        assert dict(collect_sorted_rows(table.read())) == expected


def test_append_avoids_full_commit_log_scan(spark, tmp_path, monkeypatch):
    (tmp_path / "_log").mkdir()
    for version in range(1000):
        (tmp_path / "_log" / f"{version:09d}.json").write_text(
            f'{{"step": "batch-{version}"}}'
        )
    checked_paths = set()
    monkeypatch.setattr(
        stores, "exists", lambda _, file: checked_paths.add(file) or Path(file).exists()
    )
    table = AppendTable(spark, str(tmp_path), "id long")
    table.append("batch-1000", spark.range(1))
    assert table.step_count() == 1001 and len(checked_paths) < 25


@pytest.mark.parametrize("name", ["merge_rolling_snapshots", "rolling_price_history"])
def test_reloads_revised_snapshot_with_same_row_count(spark, tmp_path, name):
    for revision, (price, lot) in enumerate([("500000", "5/6"), ("700000", "6")]):
        overrides = [{"snapshot_date": date(2023, month, 1)} for month in (1, 2, 2)]
        rows = sales(
            overrides[0],
            {**overrides[1], "sale_price": price},
            {**overrides[2], "lot": lot},
        )
        input_dir = write_input_files(
            tmp_path / f"edition-{revision}", rolling_sales=rows
        )
        actual = collect_sorted_rows(discover_jobs()[name](spark, input_dir, tmp_path))
    assert actual == collect_sorted_rows(
        discover_jobs()[name](spark, input_dir)
    ) and any(700_000 in row for row in actual)
    assert not any(
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("quarantine/**/*.parquet")
    )


@pytest.mark.parametrize(
    "name", ["merge_rolling_snapshots", "rolling_price_history", "stream_monthly_sales"]
)
def test_snapshot_load_does_not_read_or_write_unaffected_month_partitions(
    spark, tmp_path, name
):
    def load_snapshot(month, sale_date):
        rows = sales(
            {"snapshot_date": date(2023, month, 1), "sale_date": sale_date},
            first_id=month,
        )
        input_dir = write_input_files(
            tmp_path / "data", sales_raw=[], rolling_sales=rows
        )
        return discover_jobs()[name](spark, input_dir, tmp_path), input_dir

    load_snapshot(1, "2022-01-15")
    load_snapshot(2, "2022-06-15")
    old_partition_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("*/*/*/month=2022-01-01/*.parquet")
    }
    # Deliberately corrupt the old partition so that any attempt to read it fails.
    for file, content in old_partition_files.items():
        file.write_bytes(bytes(len(content)))
    result_df, input_dir = load_snapshot(3, "2022-07-15")
    assert (
        old_partition_files
        and set(tmp_path.glob("*/*/*/month=2022-01-01/*.parquet"))
        == old_partition_files.keys()
    )
    for file, content in old_partition_files.items():
        file.write_bytes(content)
    assert assert_matches_sql(result_df, input_dir, build_statement(name)) == 3
