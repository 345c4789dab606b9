"""End-to-end tests that loads match a naive parser plus the reference SQL and recover from interruptions."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from lotledger.operators.profiles import clean_market
from lotledger.plans import staging
from lotledger.plans.loads import (
    ResumableLoad,
    resume_raw_zone_load,
    run_annual_load,
    run_market_load,
    run_raw_zone_load,
)
from lotledger.plans.publishing import (
    YEARLY_SALES_PATH,
    Totals,
    read_by_year,
    refresh_changed_years,
    refresh_years,
    write_by_year,
)
from lotledger.reports import Run
from lotledger.schema import MARKET_COLUMNS
from lotledger.sources.stores import AppendTable
from lotledger.statements import build_statement
from lotledger.streaming.ingest import (
    stream_rolling_workbooks,
    workbook_quarantine_table,
)
from lotledger.workspace import METRICS_FILE
from tests.helpers import (
    BLANK_SALE,
    HEADER,
    write_input_files,
    assert_same_rows,
    cells,
    read_csv_records,
    figures,
    get_file_mtimes,
    finished_stages,
    make_df,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    sales,
    read_input_rows,
)
from tests.workbooks import (
    binary_workbook,
    naive_parse_xlsx_rows,
    naive_parse_sales,
    named,
    zipped_workbook,
)


@pytest.fixture
def cleaned_by_sql(spark, data_dir, tmp_path_factory):
    """Return a function that cleans row dicts with a SQL statement. Each output row starts with its input index."""

    def clean(statement_name, rows):
        raw_rows = [{**row, "row_id": idx} for idx, row in enumerate(rows)]
        patches = read_input_rows(data_dir, "address_patches")
        input_dir = write_input_files(
            tmp_path_factory.mktemp("rows"),
            sales_raw=raw_rows,
            rolling_sales=[],
            address_patches=patches,
        )
        return collect_sorted_rows(run_sql(input_dir, build_statement(statement_name)))

    return clean


def to_expected_csv_rows(cleaned_rows):
    return sort_rows(
        [None if value == "" else value for value in row[1:]] for row in cleaned_rows
    )


def get_expected_downloads(data_dir, link_filter):
    """Return the expected content by file name for links that match ``link_filter``."""
    bodies = {
        row["url"]: row["content"]
        for row in run_sql(data_dir, build_statement("url_answers")).to_pylist()
    }
    links = run_sql(
        data_dir,
        build_statement("good_links")
        + " ORDER BY page_kind, page_id, table_idx, link_idx",
    )
    return {
        link["file_name"]: bodies[link["url"]]
        for link in links.to_pylist()
        if link_filter(link)
    }


def get_files_by_name(data_dir, folder, suffixes):
    files = read_input_rows(data_dir, "workbook_files")
    matches = [
        file
        for file in files
        if file["path"].rpartition("/")[0] == folder and file["path"].endswith(suffixes)
    ]
    return {file["path"].rpartition("/")[2]: file for file in matches}


def get_expected_staging_rows(files):
    return [
        (name, idx, row)
        for name in files
        for idx, row in (naive_parse_sales(files[name]["content"]) or {}).items()
    ]


def test_annual_load_matches_reference(spark, data_dir, tmp_path, cleaned_by_sql):
    files = get_expected_downloads(
        data_dir, lambda link: link["page_kind"] == "annual" and link["table_idx"] > 0
    )
    workbooks = {
        name: {"content": body}
        for name, body in files.items()
        if name.endswith((".xls", ".xlsx"))
    }
    expected = to_expected_csv_rows(
        cleaned_by_sql(
            "clean_sales_full",
            [row for *_, row in get_expected_staging_rows(workbooks)],
        )
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(run_annual_load(spark, data_dir, tmp_path)) == expected
        )
    metrics = figures(tmp_path, "run_annual_load")
    assert (metrics["rows"], metrics["files"]) == (len(expected), len(files))


def test_market_load_matches_reference(spark, data_dir, tmp_path, cleaned_by_sql):
    files = get_expected_downloads(
        data_dir, lambda link: link["page_kind"] == "rolling" or link["table_idx"] > 0
    )
    rows = [
        named(row)
        for manifest_entry in read_input_rows(data_dir, "layout_manifest")
        for row_idx, row in (
            naive_parse_xlsx_rows(files.get(manifest_entry["file_name"], b"")) or {}
        ).items()
        if row_idx > manifest_entry["skip_rows"]
    ]
    expected = to_expected_csv_rows(cleaned_by_sql("stream_export_by_year", rows))
    for _ in range(2):
        assert (
            collect_sorted_rows(run_market_load(spark, data_dir, tmp_path)) == expected
        )
    metrics = figures(tmp_path, "run_market_load")
    assert (metrics["combined_rows"], metrics["exported_rows"]) == (
        len(rows),
        len(expected),
    )


def test_annual_and_market_loads_handle_special_characters_and_irregular_files(
    spark, tmp_path
):
    # The site and its content are synthetic test data.
    address = '5 "É" \\ WAY\r\nREAR '
    bodies = {
        "/old/a.xls": binary_workbook(
            [["Title"], HEADER, cells(address=f"{address},"), [*[None] * 6, "E"]]
        ),
        "/old/b.xlsx": zipped_workbook([HEADER, cells(address="ANNUAL")]),
        "/old/c.xls?v=2": zipped_workbook([HEADER, cells(address="QUERY")]),
        "/old/d.xls": b"<html>Busy</html>",
        "/new/b.xlsx": zipped_workbook([HEADER, cells(address="ROLLING")]),
        "/new/unlisted.xlsx": zipped_workbook([HEADER, cells()]),
    }
    old_links, new_links = (
        "".join(f'<a href="{href}">' for href in bodies if folder in href)
        for folder in ("old", "new")
    )
    responses = [
        (f"https://deeds.example{href}", datetime(2023, 1, 1), 200, None, bodies[href])
        for href in bodies
    ]
    input_dir = write_input_files(
        tmp_path,
        listing_pages=[
            (1, "r", "rolling", f"<table>{new_links}"),
            (2, "a", "annual", f"<table></table><table>{old_links}{old_links}"),
        ],
        http_responses=[(idx, *response) for idx, response in enumerate(responses)],
        layout_manifest=[
            ("a.xls", 1),
            ("a.xls", 0),
            ("b.xlsx", 0),
            ("c.xls?v=2", 0),
            ("d.xls", 0),
        ],
        address_patches=[],
    )
    annual_rows = collect_sorted_rows(
        run_annual_load(spark, input_dir), "address", "apartment_number"
    )
    assert annual_rows == [(None, None), (address, None), ("ANNUAL", None)]
    assert collect_sorted_rows(run_market_load(spark, input_dir), "address") == [
        (address,),
        (address,),
        ("QUERY",),
        ("ROLLING",),
    ]


def test_raw_zone_load_reads_workbook_directory(
    spark, data_dir, tmp_path, cleaned_by_sql
):
    for name, file in get_files_by_name(data_dir, "raw", "").items():
        (tmp_path / name).write_bytes(file["content"])
    rows = [
        row
        for *_, row in get_expected_staging_rows(
            get_files_by_name(data_dir, "raw", (".xls", ".xlsx"))
        )
    ]
    expected = to_expected_csv_rows(cleaned_by_sql("clean_sales_full", rows))
    assert (
        collect_sorted_rows(run_raw_zone_load(spark, data_dir, folder=str(tmp_path)))
        == expected
    )


def test_staging_matches_reference(spark, data_dir, tmp_path):
    rows = get_expected_staging_rows(
        get_files_by_name(data_dir, "raw", (".xls", ".xlsx"))
    )
    expected = sort_rows((name, idx, *row.values()) for name, idx, row in rows)
    assert (
        collect_sorted_rows(staging.stage_workbooks(spark, data_dir, tmp_path))
        == expected
    )
    partition_dirs = list(tmp_path.glob("stage/workbooks/kind=row/workbook=*"))
    assert len(partition_dirs) == len({name for name, *_ in rows})


def test_staging_writes_one_partition_per_workbook_for_many_files(spark, run):
    content = zipped_workbook([HEADER, cells()])
    files_df = make_df(
        spark,
        [(f"raw/{idx}.xlsx", None, content) for idx in range(1001)],
        "workbook_files",
    )
    staging.stage_with_headers(run, files_df)
    assert (
        len(
            {
                file.parent
                for file in Path(run.root).glob("stage/workbooks/kind=row/*/*.parquet")
            }
        )
        == 1001
    )


@pytest.mark.parametrize("loose", [False, True])
@pytest.mark.parametrize("lots, read_back", [(3, False), (3000, True)])
def test_staged_output_is_read_back_only_for_large_workbooks(
    spark, tmp_path, loose, lots, read_back
):
    rows = [*[cells(lot=str(lot)) for lot in (0, *range(lots))], [None] * 21]
    contents = {
        f"{name}.xlsx": zipped_workbook([[name], HEADER, *rows[:-1], ["N/A"]])
        for name in "ab"
    }
    input_dir = write_input_files(
        tmp_path / "data",
        workbook_files=[(f"raw/{name}", None, body) for name, body in contents.items()],
    )
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    result_df = staging.stage_workbooks(
        spark, input_dir, tmp_path / "root", str(tmp_path) if loose else None
    )
    assert (
        any("stage/workbooks" in file for file in result_df.inputFiles()) == read_back
    )
    expected = [
        [(name, idx, *row) for idx, row in enumerate(rows, 2)] for name in contents
    ]
    assert collect_sorted_rows(result_df) == expected[0] + expected[1]
    partition_dirs = sorted(tmp_path.glob("root/stage/workbooks/kind=row/workbook=*"))
    assert [
        collect_sorted_rows(spark.read.parquet(str(path)), *result_df.columns)
        for path in partition_dirs
    ] == expected


def test_each_file_in_directory_is_loaded_or_reported_once(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    names = [".d.xlsx", "_b.xlsx", "_c=1.xlsx", "a b%.xlsx"]
    (inbox_dir / "nested.xlsx").mkdir(parents=True)
    for name in [*names, "nested.xlsx/x.xlsx", "notes.txt"]:
        (inbox_dir / name).write_bytes(zipped_workbook([HEADER, cells()]))
    (inbox_dir / "empty.xlsx").touch()

    expected = [(name,) for name in names]
    assert (
        collect_sorted_rows(
            staging.stage_workbooks(spark, None, tmp_path, str(inbox_dir)), "file_name"
        )
        == expected
    )
    assert figures(tmp_path, "stage_workbooks")["files_by_outcome"] == {
        "loaded": 4,
        "unreadable": 1,
        "skipped": 1,
    }
    for _ in range(2):
        assert (
            collect_sorted_rows(
                stream_rolling_workbooks(spark, None, tmp_path, str(inbox_dir)),
                "file_name",
            )
            == expected
        )
    assert collect_sorted_rows(
        workbook_quarantine_table(Run(spark, "check", tmp_path)).read(), "file_name"
    ) == [("empty.xlsx",)]
    with pytest.raises(Exception, match="FileNotFoundException"):
        staging.stage_workbooks(spark, None, tmp_path, str(tmp_path / "absent"))


def test_staging_overwrites_previous_output_and_reports_each_file_outcome(spark, run):
    sheet = [["Title"], [], HEADER, cells()]
    contents = {
        "raw/_a é=%:.xls": binary_workbook(sheet),
        "raw/123.xlsx": zipped_workbook(sheet),
        "raw/bare.xls": zipped_workbook(sheet[-1:]),
        "raw/empty.xls": b"",
        "raw/UPPER.XLS": zipped_workbook(sheet),
        "raw/rolling_sales/r.xlsx": zipped_workbook(sheet),
    }
    staging.stage_with_headers(
        run,
        make_df(
            spark, [("raw/old.xls", None, zipped_workbook(sheet))], "workbook_files"
        ),
    )
    files_df = make_df(
        spark,
        [(path, None, content) for path, content in contents.items()],
        "workbook_files",
    )
    assert collect_sorted_rows(staging.stage_with_headers(run, files_df)) == [
        ("123.xlsx", 3, *cells()),
        ("_a é=%:.xls", 3, *cells()),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(run.path("reports/job/files")),
        "file_name",
        "outcome",
        "header_idx",
    ) == [
        ("123.xlsx", "loaded", 2),
        ("UPPER.XLS", "skipped", None),
        ("_a é=%:.xls", "loaded", 2),
        ("bare.xls", "no_header", None),
        ("empty.xls", "unreadable", None),
    ]


def test_streamed_workbooks_match_reference(spark, data_dir, cleaned_by_sql):
    rows = get_expected_staging_rows(
        get_files_by_name(data_dir, "raw/rolling_sales", ".xlsx")
    )
    cleaned_rows = cleaned_by_sql("clean_sales_market", [row for *_, row in rows])
    expected = sort_rows((*rows[idx][:2], *sale) for idx, *sale in cleaned_rows)
    assert expected
    assert collect_sorted_rows(stream_rolling_workbooks(spark, data_dir)) == expected


def test_resumed_load_matches_reference_and_is_idempotent(
    spark, data_dir, tmp_path, cleaned_by_sql
):
    files = get_files_by_name(data_dir, "raw", (".xls", ".xlsx"))
    rows = get_expected_staging_rows(files)
    cleaned_rows = [
        (*rows[idx][:2], *sale)
        for idx, *sale in cleaned_by_sql("clean_sales_full", [row for *_, row in rows])
    ]
    expected = []
    for name, file in files.items():
        prices = [sale[-2] for sale in cleaned_rows if sale[0] == name]
        non_null_prices = [price for price in prices if price is not None]
        failure_reason = (
            "unreadable"
            if naive_parse_xlsx_rows(file["content"]) is None
            else "no_header"
        )
        outcome = (
            failure_reason if naive_parse_sales(file["content"]) is None else "loaded"
        )
        run_number = 1 if file["modified_at"] < datetime(2023, 4, 1) else 2
        expected.append(
            (
                name,
                run_number,
                outcome,
                len(prices),
                sum(non_null_prices) if non_null_prices else None,
            )
        )

    assert_same_rows(
        collect_sorted_rows(resume_raw_zone_load(spark, data_dir, tmp_path)),
        sort_rows(expected),
    )
    assert collect_sorted_rows(
        ResumableLoad(Run(spark, "check", tmp_path)).sales()
    ) == sort_rows(cleaned_rows)
    mtimes_before = get_file_mtimes(tmp_path)
    resume_raw_zone_load(spark, data_dir, tmp_path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_retry_after_failed_ledger_write_creates_no_duplicates(spark, run, monkeypatch):
    content = zipped_workbook([HEADER, cells()])
    patches_df = make_df(spark, [], "address_patches")
    files_df = make_df(
        spark, [(f"raw/{name}.xls", None, content) for name in "abc"], "workbook_files"
    )
    ResumableLoad(run).load(files_df.filter("path < 'raw/b'"), patches_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AppendTable, "append", lambda *_: 1 / 0)
        ResumableLoad(run).load(files_df.filter("path < 'raw/c'"), patches_df)
    assert collect_sorted_rows(ResumableLoad(run).sales(), "file_name") == [("a.xls",)]
    ResumableLoad(run).load(files_df, patches_df)
    assert collect_sorted_rows(ResumableLoad(run).sales(), "file_name") == [
        ("a.xls",),
        ("b.xls",),
        ("c.xls",),
    ]


def test_refreshed_years_match_reference(spark, data_dir, tmp_path, cleaned_by_sql):
    raw_rows = read_input_rows(data_dir, "sales_raw")
    corrections = {
        row["row_id"]: row
        for row in run_sql(data_dir, build_statement("apply_sale_updates")).to_pylist()
    }
    before = to_expected_csv_rows(cleaned_by_sql("stream_export_by_year", raw_rows))
    after = to_expected_csv_rows(
        cleaned_by_sql(
            "stream_export_by_year",
            [row | corrections[row["row_id"]] for row in raw_rows],
        )
    )
    expected = []
    for year in map(str, range(2003, 2023)):
        old, new = (
            [sale for sale in export if sale[-1] == year] for export in (before, after)
        )
        expected.append(
            (
                year,
                len(old),
                len(new),
                sum(sale[-3] for sale in new),
                Counter(old) != Counter(new),
            )
        )
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(
        collect_sorted_rows(refresh_changed_years(spark, data_dir, tmp_path)), expected
    )
    assert collect_sorted_rows(read_by_year(Run(spark, "check", tmp_path))) == after


def market(spark, *overrides):
    return clean_market(make_df(spark, sales(*overrides), "sales_raw"))


def test_write_by_year_writes_csv_with_header_for_every_year(spark, run):
    write_by_year(
        run,
        market(
            spark,
            *[
                {"sale_date": day}
                for day in ("2002-12-31", "2003-01-01", "2023-01-01", None)
            ],
        ),
    )
    assert run.figures == {"exported_rows": 1, "rows_left_out_for_date": 3}
    files = list(Path(run.path(YEARLY_SALES_PATH)).glob("*/*.csv"))
    assert [file.read_text().splitlines()[0] for file in files] == [
        ",".join(MARKET_COLUMNS)
    ] * 20
    assert [
        record["year"] for record in read_csv_records(run.path(YEARLY_SALES_PATH))
    ] == ["2003"]


def test_refresh_rewrites_only_changed_or_incomplete_partitions(spark, run):
    unchanged_sale = {"sale_date": "2010-01-01"}
    redated_sale = {"sale_date": "2011-01-01"}
    write_by_year(
        run, market(spark, unchanged_sale, redated_sale, {"block": None, "lot": "10"})
    )
    mtimes_before = get_file_mtimes(run.path(f"{YEARLY_SALES_PATH}/sale_year=2010"))

    csv_equivalent_sale = {**unchanged_sale, "address": "5 OAK WAY,"}
    corrected_df = make_df(
        spark,
        sales(
            csv_equivalent_sale,
            {"sale_date": "2012-01-01"},
            {"block": "10", "lot": None},
        ),
        "sales_raw",
    )

    def refresh_and_get_rewritten_years():
        return collect_sorted_rows(
            refresh_years(
                run, corrected_df, make_df(spark, [], "address_patches")
            ).filter("rewritten"),
            "year",
        )

    assert refresh_and_get_rewritten_years() == [("2011",), ("2012",), ("2022",)]
    assert collect_sorted_rows(read_by_year(run), "year", "block") == [
        ("2010", 10),
        ("2012", 10),
        ("2022", 10),
    ]

    next(Path(run.path(f"{YEARLY_SALES_PATH}/sale_year=2012")).glob("*.csv")).unlink()
    assert refresh_and_get_rewritten_years() == [("2012",)]
    assert (
        get_file_mtimes(run.path(f"{YEARLY_SALES_PATH}/sale_year=2010"))
        == mtimes_before
    )


def test_refresh_does_not_read_or_write_unaffected_year_partitions(spark, tmp_path):
    raw_rows = sales({"sale_date": "2010-01-01"}, {"sale_date": "2011-01-01"})
    input_dir = write_input_files(
        tmp_path / "data", sales_raw=raw_rows, sale_updates=[], address_patches=[]
    )

    def run_refresh(**options):
        non_empty_years = collect_sorted_rows(
            refresh_changed_years(spark, input_dir, tmp_path, **options).filter(
                "count_after > 0"
            ),
            "year",
        )
        return figures(tmp_path, "refresh_changed_years")["examined_years"], [
            year for (year,) in non_empty_years
        ]

    assert run_refresh() == ([], ["2010", "2011"])
    [unaffected_file] = tmp_path.glob(f"{YEARLY_SALES_PATH}/sale_year=2010/*.csv")
    original_content = unaffected_file.read_bytes()
    # Deliberately corrupt the file so that any Spark read fails checksum verification.
    unaffected_file.write_bytes(original_content.lower())
    for update_id, (year, examined_years) in enumerate(
        [(2012, [2011, 2012]), (2013, [2012, 2013])]
    ):
        write_input_files(
            input_dir,
            sale_updates=[
                (update_id, 2, datetime(2023, 1, 1), None, None, None, f"{year}-01-01")
            ],
        )
        assert run_refresh() == (examined_years, ["2010", str(year)])
    assert (
        run_refresh()[0] == []
        and unaffected_file.read_bytes() == original_content.lower()
    )

    next(tmp_path.glob(f"{YEARLY_SALES_PATH}/sale_year=2013/*.csv")).unlink()
    assert run_refresh() == ([2013], ["2010", "2013"])
    unaffected_file.write_bytes(original_content)
    write_input_files(input_dir, sales_raw=sales({}, first_id=3))
    assert run_refresh(verify=True)[1] == ["2010", "2013", "2022"]
    assert collect_sorted_rows(read_by_year(Run(spark, "check", tmp_path)), "year") == [
        ("2010",),
        ("2013",),
        ("2022",),
    ]


def test_refresh_reads_back_only_rewritten_records(spark, tmp_path):
    edge_cases = [
        BLANK_SALE,
        {"sale_date": None},
        {"address": "5 OAK WAY,"},
        {"address": 'A "B"\nC', "block": None},
    ]
    raw_rows = sales(*[{}] * 1000, *[{"sale_date": "2010-01-01"}] * 1000, *edge_cases)
    updates = [
        (idx, row_id, datetime(2023, 1, 1), None, None, "600000", None)
        for idx, row_id in enumerate([1, 1, None])
    ]
    input_dir = write_input_files(
        tmp_path / "data",
        sales_raw=[raw_rows[0], *raw_rows],
        sale_updates=updates,
        address_patches=[],
    )
    with finished_stages(spark) as stages:
        yearly_stats = collect_sorted_rows(
            refresh_changed_years(spark, input_dir, tmp_path).filter("count_after > 0")
        )
    assert yearly_stats == [
        ("2010", 1000, 1000, 500e6, False),
        ("2022", 1003, 1003, 501.7e6, True),
    ]
    # The raw rows are scanned three times: to publish, to find corrected rows, and to clean the rewritten year.
    assert (
        sum(stage.inputRecords() for stage in stages) < 3 * len(raw_rows) + 1003 + 100
    )

    def read_stored_metrics():
        return {
            file: file.read_text()
            for file in tmp_path.glob(f"{YEARLY_SALES_PATH}/*/{METRICS_FILE}")
        }

    metrics_before = read_stored_metrics()
    assert not collect_sorted_rows(
        refresh_changed_years(spark, input_dir, tmp_path, verify=True).filter(
            "rewritten"
        )
    )
    assert read_stored_metrics() == metrics_before and len(metrics_before) == 20


def test_refresh_compares_records_when_year_totals_match(spark, tmp_path):
    tables = {
        "sale_updates": [(1, 1, datetime(2023, 1, 1), "6 OAK WAY", None, None, None)],
        "address_patches": [],
    }
    input_dir = write_input_files(tmp_path / "old", sales_raw=sales({}), **tables)
    assert collect_sorted_rows(refresh_changed_years(spark, input_dir, tmp_path))[
        -1
    ] == ("2022", 1, 1, 500_000, True)

    merged_dir = write_input_files(
        tmp_path / "new", sales_raw=sales({"address": "6 OAK WAY"}), **tables
    )
    assert collect_sorted_rows(refresh_changed_years(spark, merged_dir, tmp_path))[
        -1
    ] == ("2022", 1, 1, 500_000, False)
    assert figures(tmp_path, "refresh_changed_years") == {
        "examined_years": [2022],
        "rewritten_years": [],
    }


def test_refresh_does_not_rejoin_uncorrected_sales_from_other_years(
    spark, tmp_path, as_if_large
):
    raw_rows = sales(
        *[{"sale_date": "2010-01-01"}] * 2000,
        {"sale_date": None},
        {"sale_date": "1999-01-01"},
    )
    dates = {**dict.fromkeys(range(1, 2000, 2)), 2001: "2022-01-01", 2002: "2022-01-01"}
    updates = [
        (row_id, row_id, datetime(2023, 1, 1), None, None, None, date)
        for row_id, date in dates.items()
    ]
    input_dir = write_input_files(
        tmp_path / "data", sales_raw=raw_rows, sale_updates=updates, address_patches=[]
    )
    with finished_stages(spark) as stages:
        yearly_stats = collect_sorted_rows(
            refresh_changed_years(spark, input_dir, tmp_path).filter("count_after > 0")
        )
    assert yearly_stats == [("2010", 2000, 2000, 1e9, False), ("2022", 0, 2, 1e6, True)]
    # Allow two full shuffles of the raw rows: one to join the patches when publishing, one to find corrected rows.
    assert sum(stage.shuffleWriteRecords() == len(raw_rows) for stage in stages) <= 2


def test_totals_comparison_ignores_floating_point_error():
    assert not Totals(3, 0.1 + 0.2 + 0.3).differ_from(Totals(3, 0.3 + 0.2 + 0.1))
    assert not Totals(0, None).differ_from(Totals(0, None))
    assert Totals(3, 0.6).differ_from(Totals(3, 0.61)) and Totals(0, None).differ_from(
        Totals(1, 0.6)
    )
