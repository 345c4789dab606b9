"""Column expressions for checking, trimming and recoding strings."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.rules import CATEGORY_LABELS, MISSING_TOKENS

# Unicode whitespace plus U+001C to U+001F. There are no whitespace characters above U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def is_missing(text: Column) -> Column:
    """Check whether the value is null, empty or exactly matches a missing-value token. Never returns null."""
    return F.coalesce(text.isin(*MISSING_TOKENS), F.lit(True))


def missing_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def strip_trailing_whitespace(text: Column) -> Column:
    """Remove all trailing whitespace. The inner trim is a fast path for ordinary space padding."""
    return F.rtrim(F.rtrim(text), F.lit(WHITE_SPACE))


def strip_whitespace(text: Column) -> Column:
    """Remove all leading and trailing whitespace."""
    return F.trim(F.trim(text), F.lit(WHITE_SPACE))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(F.trim(text), f"[{WHITE_SPACE}]+", " "))


def replace_double_spaces(text: Column) -> Column:
    """Replace each pair of spaces with one space in a single pass, so three or four spaces become two."""
    return F.replace(text, F.lit("  "), F.lit(" "))


def remove_commas(text: Column) -> Column:
    """Remove all commas."""
    return F.replace(text, F.lit(","))


def upper_ascii(text: Column) -> Column:
    """Uppercase ASCII letters only, so that keys don't depend on the locale or Unicode version."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def recode_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving all others unchanged."""
    if not replacements:
        return text
    replacement_map = F.map_from_arrays(
        F.lit(list(replacements)), F.lit(list(replacements.values()))
    )
    return F.when(
        text.isin(*replacements), F.element_at(replacement_map, text)
    ).otherwise(text)


def canonicalize_category(category: Column) -> Column:
    """Return a building category's canonical label: right-trim, replace double spaces and resolve aliases."""
    return recode_values(
        replace_double_spaces(strip_trailing_whitespace(category)), CATEGORY_LABELS
    )


def category_code(category: Column | str = "building_class_category") -> Column:
    """Return the first two characters of a building category, which identify the building type."""
    return F.substring(category, 1, 2)
