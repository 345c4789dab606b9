"""Generate input tables with low-cardinality keys, many ties and about 5% dirty values."""

import random
from datetime import date, datetime, timedelta

from lotledger.schema import FIELDS
from tests.helpers import BLANK_SALE, SAMPLE_SALE, write_input_files, read_input_rows

# Synthetic cell values, including deliberately corrupted ones.
COLUMN_VALUE_CHOICES = {
    "borough": ["1", "1", "2", " 2.9 "],
    "neighborhood": [
        "ELMVALE",
        "ELMVALE \t",
        " ELMVALE",
        "3004",
        "3004 ",
        "1021",
        "élan",
        "\U0001d538",
        "Ａ",
    ],
    "building_class_category": [
        "01  ONE FAMILY DWELLINGS ",
        "01   X",
        "17 CONDOPS\xa0",
        "10 COOP FLATS",
        "22 SHOPS",
    ],
    "block": ["10", "1e1", "11", "-3"],
    "lot": ["5", "5.0", "6", "007"],
    "address": [
        *[
            "5 OAK WAY",
            "5 oak way, 2b",
            "5 OAK WAY,",
            "5\t OAK WY ",
            "5 ÖAK WAY",
            ", 2B",
        ],
        *["762 MARCY AVENUE, 4", " 9 BARTLETT AVENUE, 0"],
    ],
    "apartment_number": [None, "2B ", "2,b", "é"],
    "zip_code": ["31001", "31002.0", "0", "-5"],
    "gross_square_feet": ["1500", "1499", "0", "9007199254740993"],
    "sale_price": [
        "124999.99",
        "125000",
        "1.25e5",
        "500000",
        "510000.5",
        "900000",
        "12500000",
        "0",
        "-1",
    ],
    "sale_date": [
        "2022-02-28",
        "2/28/2022",
        "2022-03-01 23:59:59",
        "2021-02-28",
        "2020-02-29",
        "2017-01-01",
    ],
}
DIRTY_VALUES = [
    *[
        None,
        "",
        " ",
        "\t",
        "N/A",
        " N/A",
        "N/A ",
        "nan",
        "inf",
        "-Infinity",
        "1e999",
        "40000",
        "1,200",
        "5\t",
        "5\n",
    ],
    *[
        "1d",
        "0x10",
        ".5",
        "5.",
        "+7",
        "٣",
        'a "b" \\',
        "a\r\nb",
        "2015-02-30",
        "2002-12-31",
        "0999-01-01",
        "2022-1-5",
    ],
    *["$1,450,000.50", "1,20", "31001-0410", "99999-0410", "Circa 1920"],
]


def write_edge_case_tables(output_dir, data_dir):
    """Write the edge-case tables to ``output_dir``, copying the page and file tables unchanged from ``data_dir``."""
    rng = random.Random(7)

    def generate_value(column):
        return rng.choice(
            DIRTY_VALUES
            if rng.random() < 0.05
            else COLUMN_VALUE_CHOICES.get(column, [SAMPLE_SALE[column]])
        )

    def generate_rows(count):
        base_rows = [
            {column: generate_value(column) for column in FIELDS} for _ in range(count)
        ]
        return enumerate(
            [
                BLANK_SALE,
                *base_rows,
                {**BLANK_SALE, "easement": "E"},
                BLANK_SALE,
                *rng.choices(base_rows, k=count // 5),
            ]
        )

    snapshot_dates = [
        date(2023, 1, 31),
        date(2023, 2, 28),
        date(2023, 3, 1),
        date(2023, 6, 1),
    ]
    lots = [
        (borough, block, lot)
        for borough in (1, 2, 300)
        for block in (10, 11)
        for lot in (5, 6, 7, 7)
    ]
    coordinates = [None, -1, 0, 0, 300, 400, 500]
    passthrough_tables = [
        "listing_pages",
        "http_responses",
        "workbook_files",
        "sheet_rows",
        "layout_manifest",
        "staged_files",
    ]
    return write_input_files(
        output_dir,
        sales_raw=[
            {**row, "row_id": i, "source_file": rng.choice("ab")}
            for i, row in generate_rows(1500)
        ],
        rolling_sales=[
            {**row, "row_id": i, "snapshot_date": rng.choice(snapshot_dates)}
            for i, row in generate_rows(600)
        ],
        sale_updates=[
            (
                i,
                rng.randrange(-2, 20),
                datetime(2023, 1, 1) + timedelta(days=i % 3),
                *rng.choices(DIRTY_VALUES[:5], k=4),
            )
            for i in range(60)
        ],
        tax_lots=[
            (
                i,
                *lot,
                rng.choice([None, "R1"]),
                rng.choice([None, 0, 2000]),
                2,
                *rng.choices(coordinates, k=2),
            )
            for i, lot in enumerate(lots)
        ],
        address_patches=[
            ("762 MARCY AVENUE, 4", None, 31002),
            ("5 OAK WAY,", 40000, 99999),
            ("N/A", 1, 1),
        ],
        zip_demographics=[
            (31001, 2018, 5, 0, 900),
            (31001, 2021, None, None, None),
            (31002, 1990, 7, 50000, 0),
        ],
        **{name: read_input_rows(data_dir, name) for name in passthrough_tables},
    )
