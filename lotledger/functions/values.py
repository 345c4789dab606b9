"""Column expressions that parse raw cell text into numbers and dates.

Spark's casts accept values that are invalid in a spreadsheet cell (``1d``, ``Infinity``, a bare year as a date) and
reject ``1999.0`` as an integer, so every cast here is guarded by a regex. Results are independent of ANSI mode and
the session time zone.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import is_missing
from lotledger.schema import TYPED_FIELDS

NUMBER_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
INFINITY_PATTERN = r"^ *+[+-]?(?i:inf|infinity) *+\z"

# The common number format: no exponent, and too few digits to overflow a double.
_PLAIN_NUMBER_PATTERN = r"^ *+[+-]?[0-9]{1,300}+(?:\.[0-9]*+)? *+\z"
_FRACTION_PATTERN = r"^ *+[+-]?\.[0-9]++ *+\z"
_ISO_DATE_PATTERN = (
    r"^ *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})? *+\z"
)
_US_DATE_PATTERN = r"^ *+([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) *+\z"


def infinite_to_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a number and truncate it toward zero. Return null if it is not numeric or overflows ``data_type``."""
    scientific_value = text.try_cast("double")
    if data_type == "bigint":
        # A double lacks the precision for bigint, but a decimal cast throws on an exponent such as e-999999999.
        scientific_value = F.when(F.abs(scientific_value) < 1, 0).otherwise(
            text.try_cast("decimal(38,19)")
        )
    return (
        F.when(
            text.rlike(_PLAIN_NUMBER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(data_type),
        )
        .when(text.rlike(_FRACTION_PATTERN), F.lit(0).cast(data_type))
        .when(text.rlike(NUMBER_PATTERN), scientific_value.try_cast(data_type))
    )


def parse_double(text: Column) -> Column:
    """Parse text as a finite double, or return null."""
    number = text.try_cast("double")
    return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), number).when(
        text.rlike(NUMBER_PATTERN), infinite_to_null(number)
    )


def parse_sale_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy`` as ``timestamp_ntz``. Return null if invalid."""
    year_first = F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(text.rlike(_US_DATE_PATTERN), year_first)
        .try_cast("timestamp_ntz")
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``data_type``. Return null if it is missing, malformed, infinite or out of range."""
    if data_type == "timestamp_ntz":
        return parse_sale_date(text)
    if data_type == "double":
        return parse_double(text)
    return parse_integer(text, data_type)


def parse_sale_field(field: str) -> Column:
    """Parse the raw sales column ``field`` as the type declared in ``TYPED_FIELDS``."""
    return parse_as(F.col(field), TYPED_FIELDS[field])


def is_parse_failure(text: Column, parsed: Column) -> Column:
    """Check whether ``parsed`` is null even though the raw text is not missing."""
    return F.isnull(parsed) & ~is_missing(text)


def year_text(moment: Column | str) -> Column:
    """Return the calendar year as a zero-padded four-digit string."""
    return F.lpad(F.year(moment).cast("string"), 4, "0")
