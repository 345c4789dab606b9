"""Test that XLS and XLSX workbooks decode to the same string rows and that corrupt files never fail a job."""

import cProfile
import random
from datetime import datetime
from struct import pack

import pytest

from lotledger.plans.staging import read_legacy_workbooks, read_sheet_rows
from lotledger.sources import binary_sheet, zipped_sheet
from lotledger.sources.cells import format_serial_date
from lotledger.sources.workbooks import XLS_SIGNATURE, decode_workbooks, scan_workbooks
from tests.helpers import (
    write_input_files,
    make_df,
    collect_sorted_rows,
    read_input_rows,
)
from tests.workbooks import (
    ERROR,
    binary_workbook,
    naive_parse_xlsx_rows,
    record,
    build_xlsx_from_xml,
    zipped_workbook,
)

SHEET = [
    [" Title & <more>  ", None, "N/A"],
    [],
    ["", ERROR, None],
    [None, 5, -5, 1999.0, 0.1, 1e21, 1.5e-7, 12_345_678_901],
    [
        datetime(2021, 3, 4),
        datetime(2021, 3, 4, 23, 59, 59, 700_000),
        "café \U0001d538 " * 20,
        "a\r\nb",
        ERROR,
    ],
    [*[None] * 27, datetime(1999, 12, 31, 8, 30)],
]
ROWS = [
    (0, [" Title & <more>  ", None, "N/A"]),
    (
        3,
        [
            None,
            "5",
            "-5",
            "1999",
            "0.1",
            "1000000000000000000000",
            "0.00000015",
            "12345678901",
        ],
    ),
    (
        4,
        [
            "2021-03-04 00:00:00",
            "2021-03-05 00:00:00",
            "café \U0001d538 " * 20,
            "a\r\nb",
        ],
    ),
    (5, [*[None] * 27, "1999-12-31 08:30:00"]),
]


@pytest.mark.parametrize("from_1904", [False, True])
@pytest.mark.parametrize("inline", [False, True])
def test_xlsx_round_trip(from_1904, inline):
    assert zipped_sheet.first_sheet(zipped_workbook(SHEET, from_1904, inline)) == ROWS


@pytest.mark.parametrize("from_1904", [False, True])
@pytest.mark.parametrize("record_size", [16, 17, 50, 8224])
def test_xls_round_trip(from_1904, record_size):
    assert (
        binary_sheet.read_first_sheet(binary_workbook(SHEET, from_1904, record_size))
        == ROWS
    )


def test_xls_reads_large_workbook_spanning_many_sectors():
    sheet = [[f"row {i}", i] for i in range(5000)]
    assert binary_sheet.read_first_sheet(binary_workbook(sheet)) == [
        (i, [f"row {i}", str(i)]) for i in range(5000)
    ]


def test_xlsx_parses_formulas_rich_text_and_cells_without_references():
    shared_strings = "<si><r><t>BORO</t></r><r><rPr><b/></rPr><t>UGH_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    row_xml = '<c t="s"><v>0</v></c><c><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>x</v></c><c t="b"><v>1</v></c>'
    content = build_xlsx_from_xml(
        f'<row/><row>{row_xml}<c t="d"><v>2021-03-04T05:06:07Z</v></c></row>',
        shared_strings,
    )
    assert zipped_sheet.first_sheet(content) == [
        (1, ["BOROUGH\r", "2", "x", "TRUE", "2021-03-04 05:06:07"])
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 100])
@pytest.mark.parametrize("inline", [False, True])
def test_xlsx_parses_rows_across_chunk_boundaries(monkeypatch, chunk_bytes, inline):
    monkeypatch.setattr(zipped_sheet, "_CHUNK_BYTES", chunk_bytes)
    assert zipped_sheet.first_sheet(zipped_workbook(SHEET, inline=inline)) == ROWS


def test_xlsx_normalizes_numeric_values():
    expected_by_raw = {
        "0": "0",
        "00": "0",
        "007": "7",
        "-0": "0",
        " 5": "5",
        "1E3": "1000",
        "٣": "3",
        "": None,
    }
    expected_by_raw |= {
        "999999999999999": "999999999999999",
        "9007199254740993": "9007199254740992",
    }
    row_xml = "".join(f"<c><v>{value}</v></c>" for value in expected_by_raw)
    assert zipped_sheet.first_sheet(build_xlsx_from_xml(f"<row>{row_xml}</row>")) == [
        (0, list(expected_by_raw.values()))
    ]


def test_xlsx_parsing_makes_fewer_than_three_python_calls_per_cell():
    content = zipped_workbook([list(range(i, i + 20)) for i in range(1000)])
    with cProfile.Profile(builtins=False) as profile:
        rows = zipped_sheet.first_sheet(content)
    assert rows == [(i, list(map(str, range(i, i + 20)))) for i in range(1000)]
    assert sum(entry.callcount for entry in profile.getstats()) < 3 * 20 * 1000


def test_xls_parses_formulas_and_rk_numbers():
    records = [
        record(0xBD, pack("<2HHiHiH", 0, 1, 0, 1234 << 2 | 3, 0, 0x3FF80000, 2)),
        record(0x06, pack("<3Hd8x", 1, 0, 0, 2.5)),
        record(0x06, pack("<3H6xH8x", 1, 1, 0, 0xFFFF))
        + record(0x207, pack("<HB", 2, 0) + b"ok"),
        record(0x204, pack("<4HB", 1, 2, 0, 1, 0) + b"\xe9"),
        record(0x809, pack("<2H", 0x600, 0x20))
        + record(0x203, pack("<3Hd", 9, 0, 0, 1))
        + record(0x0A),
    ]
    content = binary_workbook([], more_records=b"".join(records))
    assert binary_sheet.read_first_sheet(content) == [
        (0, [None, "12.34", "1.5"]),
        (1, ["2.5", "ok", "é"]),
    ]


def test_serial_dates_handle_excel_1900_leap_year_bug():
    dates = [
        format_serial_date(serial, from_1904=False)[:10]
        for serial in (1.0, 59.0, 61.0, 1e9)
    ]
    assert dates == ["1900-01-01", "1900-02-28", "1900-03-01", "1000000000"]


def test_corrupt_files_are_skipped_and_reported(spark, tmp_path):
    # Two valid workbooks with misleading extensions, followed by deliberately corrupted files.
    contents = {
        "zipped.txt": zipped_workbook([["a"]]),
        "binary.xlsx": binary_workbook([["b"]]),
        "cut.xlsx": zipped_workbook(SHEET)[:-30],
        "late.xlsx": build_xlsx_from_xml("<row><c><v>1</v></c></row><row>"),
        "cut.xls": binary_workbook(SHEET)[:1000],
        "empty.xls": b"",
        "page.xls": b"<html>Busy</html>",
    }
    input_dir = write_input_files(
        tmp_path / "data",
        workbook_files=[(path, None, content) for path, content in contents.items()],
    )
    assert collect_sorted_rows(read_sheet_rows(spark, input_dir, tmp_path)) == [
        ("zipped.txt", 0, ["a"])
    ]
    assert collect_sorted_rows(read_legacy_workbooks(spark, input_dir, tmp_path)) == [
        ("binary.xlsx", 0, ["b"])
    ]
    unreadable_files = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/reports/*/unreadable_files"), "path"
    )
    assert [path for (path,) in unreadable_files] == [
        "cut.xls",
        "cut.xlsx",
        "empty.xls",
        "late.xlsx",
        "page.xls",
    ]


def test_fuzzed_workbooks_emit_one_status_row_per_file(spark):
    # Overwrite random bytes to simulate file corruption.
    rng, files = random.Random(1), []
    for i in range(600):
        content = bytearray((binary_workbook, zipped_workbook)[i % 2](SHEET))
        for _ in range(8):
            content[rng.randrange(len(content))] = rng.randrange(256)
        files.append((str(i), None, bytes(content)))
    assert decode_workbooks(make_df(spark, files, "workbook_files")).filter(
        "row_idx is null"
    ).count() == len(files)


def test_scan_workbooks_reads_directory_as_raw_zone(spark, tmp_path):
    (tmp_path / "rolling_sales").mkdir()
    contents = {
        "a b é%20.xlsx": b"1",
        "_draft.xls": b"2",
        "notes.txt": b"3",
        "empty.xls": b"",
    }
    for name, content in {**contents, "rolling_sales/c.xlsx": b"4"}.items():
        (tmp_path / name).write_bytes(content)
    scanned_files = collect_sorted_rows(
        scan_workbooks(spark, str(tmp_path)), "path", "content"
    )
    assert scanned_files == sorted(
        (f"raw/{name}", content) for name, content in contents.items()
    )


def test_xlsx_rows_match_naive_parser(spark, data_dir):
    expected = [
        (file["path"], row_idx, row)
        for file in read_input_rows(data_dir, "workbook_files")
        for row_idx, row in (naive_parse_xlsx_rows(file["content"]) or {}).items()
    ]
    assert collect_sorted_rows(read_sheet_rows(spark, data_dir)) == sorted(expected)


def test_xls_workbooks_decode_to_well_formed_sales(spark, data_dir):
    rows = collect_sorted_rows(read_legacy_workbooks(spark, data_dir))
    xls_paths = {
        file["path"]
        for file in read_input_rows(data_dir, "workbook_files")
        if file["content"].startswith(XLS_SIGNATURE)
    }
    assert {path for path, *_ in rows} == xls_paths
    dates = [row[20] for *_, row in rows if len(row) == 21 and row[0] in tuple("12345")]
    assert sum(date.startswith("20") for date in dates) > 0.9 * len(dates) > 0
