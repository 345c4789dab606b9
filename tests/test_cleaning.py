"""Test the cleaning profiles and the outputs and metrics of the cleaning jobs."""

import pytest
from pyspark.errors import PySparkException

from lotledger.operators.cleaning import cast_columns, union_all
from lotledger.operators.profiles import clean_full, clean_market
from lotledger.operators.updates import apply_updates
from lotledger.plans.cleaning import (
    apply_sale_updates,
    clean_sales_full,
    clean_sales_market,
    drop_duplicate_rows,
)
from lotledger.plans.quality import quarantine_invalid_rows
from lotledger.schema import FIELDS, FULL_COLUMNS
from tests.helpers import (
    BLANK_SALE,
    HEADER,
    write_input_files,
    cells,
    read_csv_records,
    figures,
    make_df,
    collect_sorted_rows,
    sales,
)

# Each case: (overrides for the sample row, column, expected full-profile value, expected market-profile value).
PROFILE_DIFFERENCES = [
    ({"neighborhood": "3004"}, "neighborhood", "GRAVESEND", "BATH BEACH"),
    ({"neighborhood": "3004  "}, "neighborhood", "3004  ", "BATH BEACH"),
    ({"neighborhood": "3019"}, "neighborhood", "PROSPECT HEIGHTS", "3019"),
    ({"neighborhood": "1026"}, "neighborhood", "MIDTOWN EAST", "1026"),
    ({"neighborhood": "1021"}, "neighborhood", "SOHO", "1021"),
    ({"building_class_category": "N/A"}, "building_class_category", None, "0"),
    ({"apartment_number": "   "}, "apartment_number", "   ", None),
    ({"zip_code": "31001.0"}, "zip_code", "31001.0", 31001),
    ({"total_units": None}, "total_units", None, 0),
    ({"total_units": "1,200"}, "total_units", None, None),
    ({"address": "762 MARCY AVENUE, 1B"}, "zip_code", "11216", 11216),
    ({"address": "762 MARCY AVENUE, 1B"}, "apartment_number", " 1B", " 1B"),
    ({"address": "762 MARCY AVENUE, 4 "}, "year_built", 1950, 1950),
    ({"address": " 9 BARTLETT AVENUE, 0"}, "year_built", 1950, 2019),
    (
        {"address": "7 ELM STREET,", "apartment_number": "12F"},
        "apartment_number",
        "",
        "",
    ),
    ({"address": None, "apartment_number": "3,C"}, "apartment_number", "3C", "3C"),
]


def test_profiles_differ_as_documented(spark):
    raw_df = make_df(
        spark, sales(*[overrides for overrides, *_ in PROFILE_DIFFERENCES]), "sales_raw"
    )
    full, market = (
        clean(raw_df).orderBy("row_id").collect()
        for clean in (clean_full, clean_market)
    )
    actual = [
        (overrides, column, full[i][column], market[i][column])
        for i, (overrides, column, *_) in enumerate(PROFILE_DIFFERENCES)
    ]
    assert actual == PROFILE_DIFFERENCES


def test_each_profile_retains_expected_rows(spark):
    overrides = [
        BLANK_SALE,
        {**BLANK_SALE, "lot": "NA"},
        {**BLANK_SALE, "easement": "E"},
        {**BLANK_SALE, "lot": " "},
    ]
    overrides += [
        {"sale_price": price} for price in ("124999", "125000", "125000", "nan", "inf")
    ]
    raw_df = make_df(spark, sales(*overrides), "sales_raw")
    assert collect_sorted_rows(clean_full(raw_df), "row_id") == [
        (row_id,) for row_id in range(3, 10)
    ]
    assert collect_sorted_rows(clean_market(raw_df), "row_id") == [(6,), (7,)]
    assert collect_sorted_rows(clean_market(raw_df, price_floor=1), "row_id") == [
        (5,),
        (6,),
        (7,),
    ]


@pytest.mark.parametrize("clean", [clean_full, clean_market])
def test_accepts_published_headers_and_reports_missing_columns(spark, clean):
    raw_df = make_df(spark, sales({}), "sales_raw").select(*FIELDS)
    assert collect_sorted_rows(clean(raw_df.toDF(*HEADER))) == collect_sorted_rows(
        clean(raw_df)
    )
    with pytest.raises(ValueError, match="easement, zip_code"):
        clean(raw_df.drop("zip_code", "easement"))


def test_strict_cast_error_identifies_invalid_value(spark):
    raw_df = make_df(spark, sales({"lot": "N/A"}, {"lot": "40000"}), "sales_raw")
    assert collect_sorted_rows(
        cast_columns(raw_df.filter("row_id = 1"), strict=True), "lot"
    ) == [(None,)]
    with pytest.raises(
        PySparkException, match="lot is no smallint: '40000' in row .*\"row_id\":2"
    ):
        cast_columns(raw_df, strict=True).collect()


def test_updates_ignore_nulls_but_apply_empty_strings(spark):
    schema = "row_id int, address string"
    target_df = make_df(spark, [(row_id, "a") for row_id in range(4)], schema)
    updates_df = make_df(spark, [(0, "b"), (1, None), (2, ""), (9, "c")], schema)
    assert collect_sorted_rows(apply_updates(target_df, updates_df)) == [
        (0, "b"),
        (1, "a"),
        (2, ""),
        (3, "a"),
    ]


def test_deduplication_handles_nulls_and_repeated_ids(spark, tmp_path):
    # Spark's hash skips nulls, so these two rows produce a hash collision.
    null_block = {"block": None, "lot": "7"}
    null_lot = {"block": "7", "lot": None}
    raw_rows = sales(
        {},
        {"row_id": 1, "source_file": "0.csv"},
        BLANK_SALE,
        {**BLANK_SALE, "lot": "N/A"},
        null_block,
        null_lot,
    )
    raw_rows += sales(
        {"lot": "5.0", "source_file": None},
        {"lot": "9"},
        {"lot": "9", "row_id": None},
        first_id=7,
    )
    assert collect_sorted_rows(
        drop_duplicate_rows(spark, write_input_files(tmp_path, sales_raw=raw_rows))
    ) == [
        (None, "a.csv", *cells(lot="9"), 2),
        (1, "0.csv", *cells(), 2),
        (3, "a.csv", *cells(**BLANK_SALE), 2),
        (5, "a.csv", *cells(**null_block), 1),
        (6, "a.csv", *cells(**null_lot), 1),
        (7, None, *cells(lot="5.0"), 1),
    ]


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    first_df = make_df(spark, [(1, 2)], "a int, b int")
    second_df = make_df(spark, [(3, 4)], "b int, c int")
    assert collect_sorted_rows(union_all([first_df, second_df, first_df])) == [
        (None, 3, 4),
        (1, 2, None),
        (1, 2, None),
    ]


@pytest.fixture
def small_dir(tmp_path):
    overrides = [
        {
            "address": '5 "OAK" WAY, 1B',
            "sale_price": "12500000",
            "lot": "x",
            "year_built": "inf",
        },
        {"building_class_category": "01 ONE FAMILY DWELLINGS", "sale_price": "$5"},
        BLANK_SALE,
    ]
    return write_input_files(
        tmp_path / "data", sales_raw=sales(*overrides), address_patches=[]
    )


def test_full_cleaning_overwrites_csv_and_reports_metrics(spark, small_dir, tmp_path):
    for _ in range(2):
        clean_sales_full(spark, small_dir, tmp_path)
    first, second = read_csv_records(tmp_path / "prod/sales")
    assert list(first) == list(FULL_COLUMNS)
    assert [first[column] for column in ("address", "apartment_number", "lot")] == [
        '5 "OAK" WAY',
        " 1B",
        "",
    ]
    assert (first["sale_price"], second["sale_price"]) == ("12500000.0", "")
    assert first["sale_date"] == "2022-06-15"
    expected = {
        "rows": 2,
        "columns": 20,
        "malformed_cells": 3,
        "categories_before": 2,
        "categories_after": 1,
    }
    assert figures(tmp_path, "clean_sales_full") == expected


def test_market_cleaning_reports_price_floor_metrics(spark, small_dir, tmp_path):
    clean_sales_market(spark, small_dir, tmp_path)
    expected = {
        "rows_before_floor": 3,
        "rows_after_floor": 1,
        "rows_with_malformed_price": 1,
    }
    assert expected.items() <= figures(tmp_path, "clean_sales_market").items()


def test_invalid_rows_are_quarantined_unchanged(spark, run):
    raw_df = make_df(spark, sales({}, {"sale_date": "soon"}, BLANK_SALE), "sales_raw")
    valid_df, quarantined_df = quarantine_invalid_rows(run, raw_df)
    assert collect_sorted_rows(valid_df) == collect_sorted_rows(
        raw_df.filter("row_id <> 2")
    )
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        raw_df.filter("row_id = 2")
    )


def test_writes_full_updated_table_and_reports_unmatched_updates(spark, tmp_path):
    updates = [
        {"update_id": 1, "row_id": 1, "sale_price": "7"},
        {"update_id": 2, "row_id": 9, "sale_price": "8"},
    ]
    apply_sale_updates(
        spark,
        write_input_files(
            tmp_path / "data", sales_raw=sales({}, {}), sale_updates=updates
        ),
        tmp_path,
    )
    corrected_df = spark.read.parquet(str(tmp_path / "stage/corrected_sales")).drop(
        "update_count"
    )
    assert collect_sorted_rows(corrected_df) == collect_sorted_rows(
        make_df(spark, sales({"sale_price": "7"}, {}), "sales_raw")
    )
    unmatched_df = spark.read.parquet(
        str(tmp_path / "reports/apply_sale_updates/unmatched_updates")
    )
    assert collect_sorted_rows(unmatched_df, "update_id") == [(2,)]
