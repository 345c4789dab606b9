"""Test each audit on small inputs against hand-computed results, focusing on boundary cases."""

from datetime import date

from tests.helpers import BLANK_SALE, HEADER, cells, sales

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


def make_snapshot_row(snapshot_date, lot, price="500000", day="2022-06-15"):
    return {
        "snapshot_date": snapshot_date,
        "lot": str(lot),
        "sale_price": price,
        "sale_date": day,
    }


def test_snapshot_diff_marks_removed_sale_on_window_start_as_withdrawn(worked):
    before = [
        make_snapshot_row(JANUARY, 1, day="2022-01-31"),
        make_snapshot_row(JANUARY, 2, day="2022-02-01"),
    ]
    before += [
        make_snapshot_row(JANUARY, 3),
        make_snapshot_row(JANUARY, 4, None),
        make_snapshot_row(JANUARY, 5),
    ]
    after = [
        make_snapshot_row(FEBRUARY, 3),
        make_snapshot_row(FEBRUARY, 3, None),
        make_snapshot_row(FEBRUARY, 4, "N/A"),
        make_snapshot_row(FEBRUARY, 5, "5e5"),
    ]
    rows = worked(
        "diff_rolling_snapshots",
        rolling_sales=sales(*before, *after, make_snapshot_row(FEBRUARY, 6, "7")),
    )
    assert [(row[0], row[3], *row[6:]) for row in rows] == [
        (FEBRUARY, 1, "aged_out", 500_000, None),
        (FEBRUARY, 2, "withdrawn", 500_000, None),
        (FEBRUARY, 3, "repriced", 500_000, None),
        (FEBRUARY, 6, "added", None, 7),
    ]


def test_reconciliation_normalizes_join_keys_and_prefers_annual_price(worked):
    annual = [
        {"lot": "1", "address": "5 OAK WAY, 2b"},
        {"lot": "2"},
        {"lot": "3", "sale_price": None},
        {"lot": "4"},
    ]
    reformatted = {
        **make_snapshot_row(JANUARY, "1.0", "5e5", "6/15/2022"),
        "apartment_number": "2B ",
    }
    rolling = [
        reformatted,
        make_snapshot_row(FEBRUARY, 2, "8"),
        make_snapshot_row(JANUARY, 2),
        make_snapshot_row(JANUARY, 3, "9"),
        make_snapshot_row(JANUARY, 5, None),
    ]
    rows = worked(
        "reconcile_rolling_with_annual",
        sales_raw=sales(*annual),
        rolling_sales=sales(*rolling),
    )
    assert [(*row[2:4], *row[5:]) for row in rows] == [
        (1, "2B", 500_000, 500_000, 500_000, "agree"),
        (2, "", 500_000, 8, 500_000, "differ"),
        (3, "", None, 9, 9, "differ"),
        (4, "", 500_000, None, 500_000, "annual_only"),
        (5, "", None, None, None, "rolling_only"),
    ]


def test_reporting_delay_over_60_days_is_late(worked):
    new_sales = [
        make_snapshot_row(FEBRUARY, 2, day="2022-12-03"),
        make_snapshot_row(FEBRUARY, 3, day="2022-12-02"),
    ]
    other_sales = [
        make_snapshot_row(MARCH, 2, day="2022-12-03"),
        make_snapshot_row(MARCH, 4, day="2023-03-03"),
    ]
    other_sales += [make_snapshot_row(MARCH, 1), make_snapshot_row(JANUARY, 1)]
    rows = worked("reporting_delay", rolling_sales=sales(*other_sales, *new_sales))
    assert rows == [(1, FEBRUARY, 2, 60.5, 61, 1), (1, MARCH, 1, -2, -2, 0)]


def test_file_quality_counts_row_under_each_failed_check(worked):
    invalid = {
        "sale_date": "2021-01-01",
        "total_units": "2",
        "year_built": "2022",
        "sale_price": "$5",
    }
    null_units = {
        "sale_date": "2021-01-01",
        "total_units": "2",
        "commercial_units": None,
        "year_built": "2021",
    }
    overrides = [
        {},
        {"easement": "N/A"},
        invalid,
        null_units,
        BLANK_SALE,
        {**BLANK_SALE, "lot": ""},
        {**BLANK_SALE, "source_file": "b.csv"},
    ]
    rows = worked("file_quality_report", sales_raw=sales(*overrides))
    assert rows == [
        ("a.csv", 6, 2, 1, 1, 1, 1, 2021, 2),
        ("b.csv", 1, 1, 0, 0, 0, 0, None, 0),
    ]


def test_duplicate_rows_must_match_on_every_column_within_a_file(worked):
    # Spark's hash skips nulls, so these two rows produce a hash collision.
    address_only = {"address": "5A"}
    apartment_only = {"address": None, "apartment_number": "5A"}
    rows = worked(
        "file_quality_report",
        sales_raw=sales(
            address_only,
            apartment_only,
            apartment_only,
            {**apartment_only, "source_file": "b.csv"},
        ),
    )
    assert [row[:4] for row in rows] == [("a.csv", 3, 0, 1), ("b.csv", 1, 0, 0)]


def test_detects_each_type_of_header_drift(worked):
    drifted_header = [
        " BOROUGH\n",
        "DISTRICT",
        None,
        HEADER[3],
        "LOT",
        "BLOCK",
        *HEADER[6:],
        "Sale Note",
    ]
    sheet_rows = [
        ("drifted", 2, drifted_header),
        ("standard", 0, HEADER),
        ("short", 0, HEADER[:-1]),
        ("bare", 0, cells()),
    ]
    assert worked("detect_header_drift", sheet_rows=sheet_rows) == [
        ("drifted", 1, "neighborhood", "district", "renamed"),
        ("drifted", 2, "building_class_category", None, "lost"),
        ("drifted", 4, "block", "lot", "moved"),
        ("drifted", 5, "lot", "block", "moved"),
        ("drifted", 21, None, "sale_note", "added"),
        ("short", 20, "sale_date", None, "lost"),
    ]


def test_union_by_name_falls_back_to_position_unless_used_by_another_field(worked):
    header = ["BOROUGH", "DISTRICT", *HEADER[2:4], "LOT", "LOT"]
    sheet_rows = [
        ("a", 0, ["Title"]),
        ("a", 1, header),
        ("a", 2, ["1", " X ", "N/A", "2", "first", "second", "E"]),
    ]
    assert worked(
        "union_sheets_by_name",
        sheet_rows=[*sheet_rows, ("a", 5, []), ("bare", 0, cells())],
    ) == [
        ("a", 2, "1", " X ", None, "2", None, "first", "E", *[None] * 14),
        ("a", 5, *[None] * 21),
    ]


def test_manifest_audit_reports_each_status(worked):
    sheet_rows = [*((name, 3, HEADER) for name in "abcde"), ("f", 3, ["borough"])]
    manifest = [("a", 3), ("b", 2), ("c", 4), ("d", 3), ("d", 3), ("E", 3), ("f", 3)]
    assert worked(
        "audit_layout_manifest", sheet_rows=sheet_rows, layout_manifest=manifest
    ) == [
        ("a", 1, 3, 3, "ok"),
        ("b", 1, 2, 3, "skips_too_few"),
        ("c", 1, 4, 3, "skips_too_many"),
        ("d", 2, 3, 3, "repeated"),
        ("e", 0, None, 3, "unlisted"),
        ("f", 1, 3, None, "no_header"),
    ]


def test_only_market_profile_recodes_padded_neighborhood_code(worked):
    locations = [
        ("3004", 20),
        ("3004 ", 21),
        (" 3004", 25),
        ("3004", 29),
        ("WEST", 18),
        ("EAST", 32),
        ("77", 18),
    ]
    overrides = [
        {"neighborhood": name, "block": str(block)} for name, block in locations
    ]
    overrides += [
        {"neighborhood": "3004", "block": "19", "sale_price": "1"},
        {"neighborhood": "1021", "borough": "2"},
    ]
    assert worked("resolve_neighborhood_codes", sales_raw=sales(*overrides)) == [
        (1, "3004", 5, 2, "GRAVESEND", 3, "BATH BEACH", 4, "WEST", 3, 3),
        (1, "77", 1, 0, None, 0, None, 0, "WEST", 1, 0),
        (2, "1021", 1, 0, "SOHO", 1, None, 0, None, 0, None),
    ]


def test_address_patch_audit_counts_no_op_matches_and_near_misses(worked):
    overrides = [
        {},
        {"year_built": "1999.0"},
        {"year_built": None},
        {"address": "5 OAK WAY "},
        {"address": "5  oak way"},
    ]
    patches = [("5 OAK WAY", 1999, None), ("6 OAK WAY", 1, 1)]
    rows = worked(
        "audit_address_patches", sales_raw=sales(*overrides), address_patches=patches
    )
    assert rows[:2] == [("5 OAK WAY", 3, 2, 2), ("6 OAK WAY", 0, 0, 0)]


def test_merge_suggestions_exclude_labels_already_merged_by_cleaning(worked):
    labels = [
        "01 ONE FAMILY HOMES",
        "01  ONE FAMILY DWELLINGS ",
        "01   ONE FAMILY HOMES",
        "22 B",
        "22 A",
        "XY",
        "XYZ",
    ]
    rows = worked(
        "suggest_category_merges",
        sales_raw=sales(*({"building_class_category": label} for label in labels)),
    )
    assert rows == [
        ("01  ONE FAMILY HOMES", "01 ONE FAMILY HOMES", 1),
        ("22 B", "22 A", 1),
    ]


def test_recovers_bad_cells_when_value_is_valid_for_field(worked):
    with_separators = dict.fromkeys(
        ["borough", "block", "residential_units", "total_units", "gross_square_feet"],
        "1,200",
    )
    formatted = {
        "sale_price": " $450,000.50",
        "zip_code": "31001-0410",
        "year_built": "c.1920",
    }
    unrecoverable = {
        "total_units": "40,000",
        "lot": "1,20",
        "zip_code": "99999-0410",
        "sale_date": "2,022",
    }
    rows = worked(
        "recover_bad_cells", sales_raw=sales(with_separators, formatted, unrecoverable)
    )
    assert [(row_id, field, proposed) for row_id, field, _, proposed in rows] == [
        *[
            (1, field, "1200")
            for field in (
                "block",
                "gross_square_feet",
                "residential_units",
                "total_units",
            )
        ],
        (2, "sale_price", "450000.50"),
        (2, "year_built", "1920"),
        (2, "zip_code", "31001"),
    ]


def test_refiled_sales_match_on_key_and_price(worked):
    reformatted = {
        "lot": "5.0",
        "sale_date": "6/15/2022",
        "sale_price": "5e5",
        "source_file": "b.csv",
    }
    rows = worked(
        "find_refiled_sales",
        sales_raw=sales(
            {"sale_price": "1"}, {}, reformatted, {"lot": "6"}, {"lot": "6"}
        ),
    )
    assert [(row[2], *row[5:]) for row in rows] == [
        (5, 500_000, 2, 2, True),
        (6, 500_000, 2, 4, False),
    ]


def test_coverage_gap_baseline_uses_up_to_six_other_years_including_empty_years(worked):
    june_counts = {2003: 3, 2004: 5, 2005: 5, 2006: 2, 2007: 6}
    overrides = [
        {"sale_date": f"6/30/{year}", "sale_price": None}
        for year, count in june_counts.items()
        for _ in range(count)
    ]
    rows = worked(
        "find_coverage_gaps",
        received_sales=sales(*overrides, {"borough": "6"}, {"sale_date": "2002-06-01"}),
    )
    assert len(rows) == 1200 and sum(row[2] for row in rows) == 21
    assert [row[2:] for row in rows if row[1].month == 6][:8] == [
        (3, 5, 0.6, False),
        (5, 4, 1.25, False),
        (5, 3, 5 / 3, False),
        (2, 4, 0.5, True),
        (6, 1, 6, False),
        (0, 1, 0, True),
        (0, 0, None, False),
        (0, 0, None, False),
    ]
