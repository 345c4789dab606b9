"""Constants and lookup tables used by the cleaning rules."""

# Strings treated as null when they match the entire cell.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The keyword in the first cell that identifies a sheet's header row.
HEADER_MARKER = "BOROUGH"

# Transfers below this price are gifts or nominal sales, not market sales.
PRICE_FLOOR = 125_000

BOROUGHS = range(1, 6)

# Calendar years with published data.
PUBLISHED_YEARS = range(2003, 2023)

# Map codes in the neighborhood column to names. The two cleaning profiles map 3004 differently.
FULL_NEIGHBORHOOD_NAMES = {
    "1021": "SOHO",
    "1026": "MIDTOWN EAST",
    "3004": "GRAVESEND",
    "3019": "PROSPECT HEIGHTS",
}
MARKET_NEIGHBORHOOD_NAMES = {"3004": "BATH BEACH"}

# Map building category aliases to their canonical labels.
CATEGORY_LABELS = {
    "01 ONE FAMILY DWELLINGS": "01 ONE FAMILY HOMES",
    "02 TWO FAMILY DWELLINGS": "02 TWO FAMILY HOMES",
    "03 THREE FAMILY DWELLINGS": "03 THREE FAMILY HOMES",
    "17 CONDOPS": "17 CONDO COOPS",
    "18 TAX CLASS 3 - UNTILITY PROPERTIES": "18 TAX CLASS 3 - UTILITY PROPERTIES",
}

# Default patches, applied unless the patch table has a row for the same address.
STANDING_PATCHES = (
    {"address": "762 MARCY AVENUE, 1B", "year_built": 2017, "zip_code": 11216},
    {"address": "762 MARCY AVENUE, 4", "year_built": 2017, "zip_code": 11216},
    {"address": "9 BARTLETT AVENUE, 0", "year_built": 2019, "zip_code": None},
)

# Defaults that the market profile uses to fill missing values.
MARKET_DEFAULTS = {
    "building_class_category": "0",
    "zip_code": "0",
    "residential_units": "0",
    "commercial_units": "0",
    "total_units": "0",
    "land_square_feet": "0",
    "gross_square_feet": "0",
    "year_built": "0",
}

# Two-digit category prefixes for one- to three-family houses, and for co-op and condo apartments.
HOUSE_CODES = ("01", "02", "03")
FLAT_CODES = ("10", "13", "17")
