"""Test that CSV round trips preserve edge-case strings and staged file parsing matches Python's ``csv`` module."""

import csv
import io
import re
from datetime import datetime

import pytest

from lotledger.plans.staging import infer_staged_types, read_staged_csv
from lotledger.rules import MISSING_TOKENS
from lotledger.schema import FIELDS
from lotledger.sources.csv_files import (
    read_folder_records,
    read_csv,
    record_chunks,
    records_to_sales,
    write_csv,
)
from tests.helpers import (
    write_input_files,
    read_csv_records,
    make_df,
    sort_rows,
    collect_sorted_rows,
    read_input_rows,
)
from tests.workbooks import named

# Synthetic strings that CSV writers and readers often corrupt.
EDGE_CASE_STRINGS = [
    " a ",
    " ",
    '"',
    '""',
    'a"b',
    '"a"',
    "a,b",
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\r",
    "\n",
    "\n\n",
]
EDGE_CASE_STRINGS += [
    "#a",
    "\ufeffa",
    "a\x00b",
    "\x00",
    "é\U0001d538",
    "\u2028",
    "\uffff",
    "null",
    "\t",
    "x" * 50_000,
]

EDGE_CASE_FILES = {
    "mixed ends é.csv": 'H,"I\nJ"\r\n1,"a,b"\n\n\r\n2,"c""d",e\\\r\n,,,\n3,"x\r\ny", z ,"",N/A,"N/A"',
    "_leading.csv": "\n\r\nH\n   \n#4\n" + ",".join(map(str, range(30))) + "\n",
    "numbers.csv": "H\n 1 ,1,9223372036854775808,inf,  ,1,inf \n+2,1.0,1,1, NA,2020-01-01\n",
    ".hidden%41.csv": "H\n1",
    "_key=1.csv": "H\n2",
    "header.csv": "H,I",
    "empty.csv": "",
    "long.csv": 'H\n"' + 'a""\n' * 30_000 + '",b',
    "texts.csv": "H\n"
    + "".join(
        '"{0}",x,"{0}"\n'.format(text.replace('"', '""')) for text in EDGE_CASE_STRINGS
    ),
}


def parse_csv_records(content):
    return [
        record for record in csv.reader(io.StringIO(content, newline="")) if record
    ][1:]


@pytest.fixture(params=["given", "odd"])
def staged(request, spark, data_dir, tmp_path):
    input_dir = (
        data_dir
        if request.param == "given"
        else write_input_files(tmp_path, staged_files=EDGE_CASE_FILES.items())
    )
    return input_dir, {
        file["file_name"]: parse_csv_records(file["content"])
        for file in read_input_rows(input_dir, "staged_files")
    }


def test_round_trip_preserves_strings(spark, tmp_path):
    df = make_df(
        spark,
        [(text, i, text) for i, text in enumerate(EDGE_CASE_STRINGS)],
        "first string, at int, last string",
    )
    write_csv(df.coalesce(1), str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)
    assert [
        record["last"] for record in read_csv_records(tmp_path)
    ] == EDGE_CASE_STRINGS


def test_round_trip_preserves_typed_values_and_all_null_rows(spark, tmp_path):
    prices = [0.1, 1e7, 12345678.9, 12345678.123, 1e-7, 1e22, 1.7e308, -5e7]
    rows = [
        (None, None),
        *[(price, datetime(999, 12, 31, 0, 0, i)) for i, price in enumerate(prices)],
    ]
    df = make_df(spark, rows, "price double, moment timestamp_ntz")
    write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)


def test_staged_file_parsing_matches_csv_module(spark, staged):
    input_dir, records_by_file = staged
    expected = [
        (name, *named(record).values())
        for name in records_by_file
        for record in records_by_file[name]
    ]
    assert collect_sorted_rows(read_staged_csv(spark, input_dir)) == sort_rows(expected)


@pytest.fixture
def odd_folder(tmp_path):
    csv_dir = tmp_path / "a+b é%20 #?"
    csv_dir.mkdir()
    for name, content in EDGE_CASE_FILES.items():
        (csv_dir / name).write_bytes(content.encode())
    return str(csv_dir)


@pytest.mark.parametrize("job", [read_staged_csv, infer_staged_types])
def test_directory_input_matches_table_input(spark, tmp_path, odd_folder, job):
    input_dir = write_input_files(tmp_path, staged_files=EDGE_CASE_FILES.items())
    assert collect_sorted_rows(
        job(spark, None, folder=odd_folder)
    ) == collect_sorted_rows(job(spark, input_dir))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 700])
def test_parsing_is_independent_of_chunk_size(spark, odd_folder, chunk_bytes):
    expected = [
        (name, *named(record).values())
        for name in EDGE_CASE_FILES
        for record in parse_csv_records(EDGE_CASE_FILES[name])
    ]
    assert collect_sorted_rows(
        records_to_sales(read_folder_records(spark, odd_folder, chunk_bytes))
    ) == sort_rows(expected)


def test_reads_large_file_with_mixed_line_endings_in_bounded_chunks(spark, tmp_path):
    lines = [
        f'{i},"a\r\nb",5" pipe,{"x" * 4000},z' + ("\n", "\r\n")[i % 2]
        for i in range(9000)
    ]
    content = "H\r\n" + "".join(lines)
    assert len(content) > 32 << 20
    assert max(map(len, record_chunks(io.BytesIO(content.encode()), 10_000))) < 15_000
    (tmp_path / "large.csv").write_bytes(content.encode())
    expected = [
        ("large.csv", *named(record).values()) for record in parse_csv_records(content)
    ]
    assert collect_sorted_rows(
        read_staged_csv(spark, None, folder=str(tmp_path))
    ) == sort_rows(expected)
    assert ("large.csv", "borough", 9000, "bigint") in collect_sorted_rows(
        infer_staged_types(spark, None, folder=str(tmp_path))
    )


def test_inferred_types_match_reference_implementation(spark, staged):
    def infer_type(values):
        if not values:
            return "empty"
        if all(
            re.fullmatch("[+-]?[0-9]+ *", value) and -(2**63) <= int(value) < 2**63
            for value in values
        ):
            return "bigint"
        number_pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *|-?inf"
        return (
            "double"
            if all(re.fullmatch(number_pattern, value) for value in values)
            else "string"
        )

    input_dir, records_by_file = staged
    expected = []
    for name, rows in records_by_file.items():
        for i, field in enumerate(FIELDS):
            texts = [row[i].lstrip(" ") for row in rows if i < len(row)]
            values = [text for text in texts if text not in MISSING_TOKENS]
            expected.append((name, field, len(values), infer_type(values)))
    assert collect_sorted_rows(infer_staged_types(spark, input_dir)) == sort_rows(
        expected
    )
