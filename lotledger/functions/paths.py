"""Column expressions for URLs and file paths. A query string is treated as part of the file name."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_absolute_url(href: Column, host: Column | str) -> Column:
    """Prefix a relative link with ``host``. Absolute URLs are returned unchanged."""
    return F.when(href.rlike("^https?://"), href).otherwise(F.concat(F.lit(host), href))


def url_host(url: Column) -> Column:
    """The scheme and host of a URL, such as ``https://deeds.example``."""
    return F.regexp_extract(url, "^https?://[^/?#]*", 0)


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def path_parts(path: Column) -> dict[str, Column]:
    """Return a path's ``file_name``, ``stem`` (before the last dot) and ``suffix`` (from the last dot onward)."""
    name = base_name(path)
    suffix_pattern = r"\.[^.]*+\z"
    return {
        "file_name": name,
        "stem": F.regexp_replace(name, suffix_pattern, ""),
        "suffix": F.regexp_extract(name, suffix_pattern, 0),
    }


def is_direct_child(path: Column, folder: str) -> Column:
    """Check whether the file is directly in ``folder`` rather than in a subfolder."""
    return path == F.concat(F.lit(f"{folder}/"), base_name(path))
