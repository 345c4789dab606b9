"""Helpers for converting cell values to strings, shared by all workbook formats."""

import re
from collections.abc import Mapping
from datetime import datetime, timedelta
from decimal import Decimal

SheetRow = tuple[int, list[str | None]]

MAX_COLUMNS = 16_384

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)

# Matches literal text and color or locale specifiers in a format code.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')


def is_date_format(format_id: int, custom_codes: Mapping[int, str]) -> bool:
    """Return whether a number format displays its value as a date or time."""
    if format_id not in custom_codes:
        return format_id in _DATE_FORMAT_IDS
    return any(
        char in "dmyhs"
        for char in _FORMAT_LITERALS.sub("", custom_codes[format_id]).lower()
    )


def format_number(number: float) -> str:
    """Format a number as its shortest decimal string, without scientific notation or a trailing ``.0``."""
    if number.is_integer() and abs(number) < 1e16:
        return str(int(number))
    return format(Decimal(repr(number)), "f")


def format_serial_date(days: float, from_1904: bool) -> str:
    """Format an Excel serial date as ``yyyy-MM-dd HH:mm:ss``, or as a number if it is not a valid date."""
    if from_1904:
        epoch = datetime(1904, 1, 1)
    else:
        # The 1900 date system incorrectly treats 1900 as a leap year, so dates before its leap day are off by one.
        epoch = datetime(1899, 12, 31) if 0 < days < 60 else datetime(1899, 12, 30)
    try:
        return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
    except (OverflowError, ValueError):
        return format_number(days)


def to_dense_row(cells: Mapping[int, str]) -> list[str | None]:
    """Convert sparse cells to a list ending at the last populated column, filling gaps with ``None``."""
    width = max(cells) + 1
    if width > MAX_COLUMNS:
        raise ValueError(f"a row is {width} columns wide")
    return [cells.get(column) for column in range(width)]
