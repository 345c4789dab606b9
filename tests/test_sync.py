"""Test harvest zone fault tolerance and reuse, and the incremental sales sync, against a fake website."""

from datetime import datetime

import pyarrow.dataset as ds
import pytest

from lotledger.plans import loads, staging
from lotledger.plans.harvest import harvest_annual_workbooks, harvest_rolling_workbooks
from lotledger.plans.sync import load_harvested, sync_sales, sync_sales_with_site
from lotledger.reports import Run
from lotledger.sources import stores
from lotledger.sources.transport import live_transport
from lotledger.sources.workbooks import get_harvest_zone
from lotledger.streaming.ingest import stream_rolling_workbooks
from tests.helpers import (
    HEADER,
    write_input_files,
    cells,
    figures,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
)
from tests.workbooks import binary_workbook, zipped_workbook

HOST = "https://deeds.example"
PAGE = f"{HOST}/sales.page"


def workbook(*addresses, write=binary_workbook):
    return write([HEADER, *(cells(address=address) for address in addresses)])


def build_response_bodies(files):
    links = "".join(f'<a href="/{name}">' for name in files)
    page = f"<table>{links}</table><table>{links}</table>".encode()
    return {
        PAGE: page,
        **{f"{HOST}/{name}": content for name, content in files.items()},
    }


def make_fake_transport(files):
    """Return a fake transport whose listing page links to ``files``. Files without content return HTTP 404."""
    bodies = build_response_bodies(files)
    return live_transport(
        2, lambda url: (200 if bodies[url] else 404, None, bodies[url])
    )


def read_stored_bodies(root):
    files = list(root.glob("raw/annual/*/rows/*.parquet"))
    return sorted(ds.dataset(files).to_table()["content"].drop_null().to_pylist())


def test_sync_stores_and_loads_only_new_or_changed_workbooks(
    spark, tmp_path, as_if_large
):
    names = [
        "same.xls",
        "moved.xls",
        "shrunk.xls",
        "broken.xls",
        "dead.xls",
        "unlinked.xls",
    ]
    first_files = {name: workbook(f"{name} 1", f"{name} 2") for name in names} | {
        "odd.xls?v=1": b"skipped"
    }
    changed_files = {
        "shrunk.xls": workbook("revised"),
        "broken.xls": b"<html>Busy",
        "new/moved.xls": first_files["moved.xls"],
    }
    second_files = {
        "same.xls": first_files["same.xls"],
        "dead.xls": None,
        **changed_files,
    }
    sync_sales(spark, [PAGE], tmp_path, transport=make_fake_transport(first_files))
    synced_rows = collect_sorted_rows(
        sync_sales(
            spark, [PAGE], tmp_path, transport=make_fake_transport(second_files)
        ),
        "address",
        "row_idx",
        "run_number",
    )

    unchanged_rows = [
        (f"{name}.xls {row_idx}", row_idx, 1)
        for name in ("same", "moved", "dead", "unlinked")
        for row_idx in (1, 2)
    ]
    assert synced_rows == sorted([*unchanged_rows, ("revised", 1, 2)])
    assert read_stored_bodies(tmp_path) == sorted(
        [*first_files.values(), *changed_files.values()]
    )
    metrics = figures(tmp_path, "sync_sales_with_site")
    assert (metrics["reloaded_files"], metrics["failed_annual_urls"]) == (2, 1)
    assert metrics["files_by_outcome"] == {"loaded": 5, "unreadable": 1, "skipped": 1}

    mtimes_before = get_file_mtimes(tmp_path / "prod")
    bodies_before = read_stored_bodies(tmp_path)
    sync_sales(spark, [PAGE], tmp_path, transport=make_fake_transport(second_files))
    assert (get_file_mtimes(tmp_path / "prod"), read_stored_bodies(tmp_path)) == (
        mtimes_before,
        bodies_before,
    )


@pytest.mark.parametrize(
    "failing",
    ["annual/000000001/rows", "annual/000000001/index", "synced_sales/000000001/index"],
)
def test_interrupted_sync_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, failing
):
    def store_then_fail(df, path, write=stores.store):
        stored_df = write(df, path)
        if path.endswith(failing):
            raise InterruptedError
        return stored_df

    run = Run(spark, "check", tmp_path)
    updated_transport = make_fake_transport({"a.xls": workbook("new")})
    sync_sales(
        spark,
        [PAGE],
        tmp_path,
        transport=make_fake_transport(
            {"a.xls": workbook("old"), "b.xls": workbook("kept")}
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stores, "store", store_then_fail)
        sync_sales(spark, [PAGE], tmp_path, transport=updated_transport)
    harvested_files = dict(
        collect_sorted_rows(get_harvest_zone(run, "annual").read(), "path", "content")
    )
    assert harvested_files == {
        "raw/a.xls": workbook("old" if "annual" in failing else "new"),
        "raw/b.xls": workbook("kept"),
    }
    assert collect_sorted_rows(
        sync_sales(spark, [PAGE], tmp_path, transport=updated_transport), "address"
    ) == [("kept",), ("new",)]


def test_downstream_jobs_reuse_workbooks_loaded_from_url(spark, tmp_path):
    transport = make_fake_transport(
        {"a.xls": workbook("A"), "b.xlsx": workbook("B", "C", write=zipped_workbook)}
    )
    loaded_rows = collect_sorted_rows(
        loads.run_annual_load(spark, None, tmp_path, pages=[PAGE], transport=transport)
    )
    assert len(loaded_rows) == 3
    assert (
        collect_sorted_rows(
            loads.run_raw_zone_load(spark, None, tmp_path, harvest="annual")
        )
        == loaded_rows
    )
    assert staging.stage_workbooks(spark, None, tmp_path, harvest="annual").count() == 3
    resumed_df = loads.resume_raw_zone_load(spark, None, tmp_path, harvest="annual")
    assert collect_sorted_rows(resumed_df, "file_name", "sale_count") == [
        ("a.xls", 1),
        ("b.xlsx", 2),
    ]
    with pytest.raises(FileNotFoundError, match="raw/market"):
        loads.run_raw_zone_load(spark, None, tmp_path, harvest="market")


def test_changed_patches_apply_to_previously_loaded_workbooks(spark, run):
    harvest_annual_workbooks(
        spark,
        None,
        run.root,
        pages=PAGE,
        transport=make_fake_transport({"a.xls": workbook("A")}),
    )
    assert collect_sorted_rows(load_harvested(run), "year_built") == [(1950,)]
    assert collect_sorted_rows(
        load_harvested(run, make_df(spark, [("A", 2001, None)], "address_patches")),
        "year_built",
    ) == [(2001,)]


def test_stream_ingests_each_workbook_version_exactly_once(spark, tmp_path):
    for month in ("MAY", "MAY", "JUNE"):
        harvest_rolling_workbooks(
            spark,
            None,
            tmp_path,
            pages=[PAGE],
            transport=make_fake_transport({"r.xlsx": workbook(month)}),
        )
        streamed_df = stream_rolling_workbooks(
            spark, None, tmp_path, harvest="rolling_sales"
        )
    assert collect_sorted_rows(streamed_df, "file_name", "address") == [
        ("r.xlsx", "JUNE"),
        ("r.xlsx", "MAY"),
    ]


def test_recorded_responses_are_replayed_as_two_sync_runs(spark, tmp_path):
    snapshots = {
        datetime(2023, 3, 31, 23, 59): {"a.xls": workbook("A"), "b.xls": workbook("B")},
        datetime(2023, 4, 1): {"a.xls": workbook("A"), "b.xls": workbook("C")},
    }
    responses = [
        (url, fetched_at, 200, None, body)
        for fetched_at in snapshots
        for url, body in build_response_bodies(snapshots[fetched_at]).items()
    ]
    response_rows = [(i, *response) for i, response in enumerate(responses)]
    pages = [(1, PAGE, "annual", None)]
    input_dir = write_input_files(
        tmp_path / "data",
        listing_pages=pages,
        site_responses=response_rows,
        address_patches=[],
    )
    for _ in range(2):
        assert collect_sorted_rows(
            sync_sales_with_site(spark, input_dir, tmp_path), "address", "run_number"
        ) == [("A", 1), ("C", 2)]
