"""Column expressions for street addresses, which may include an apartment number after the first comma."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import remove_commas, upper_ascii


def split_address(address: Column, apartment: Column) -> tuple[Column, Column]:
    """Split an address into the street address and the apartment number.

    Any text after the first comma overrides ``apartment``, even if it is empty. Neither result is trimmed, and
    neither contains a comma.
    """
    comma_pos = F.instr(address, ",")
    unit = F.when(comma_pos > 0, F.substr(address, comma_pos + 1)).otherwise(apartment)
    return F.substring_index(address, ",", 1), remove_commas(unit)


def normalize_unit(apartment: Column) -> Column:
    """Normalize an apartment number for use in a property key: trim, uppercase, and replace null with an empty string."""
    return upper_ascii(F.coalesce(F.trim(apartment), F.lit("")))
