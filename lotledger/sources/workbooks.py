"""Read workbooks into a DataFrame of ``(path, content)`` and decode their sheets into rows.

Workbooks aren't splittable, so each is decoded once by a single task. Both formats cap a sheet at about a million rows.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.paths import is_direct_child, path_parts
from lotledger.operators.sizing import ensure_min_parallelism
from lotledger.reports import Run
from lotledger.rules import HEADER_MARKER
from lotledger.sources import binary_sheet, cells, zipped_sheet
from lotledger.sources.folders import list_folder, with_content
from lotledger.sources.stores import IndexedTable
from lotledger.sources.tables import read_table

RAW_FOLDER = "raw"
ROLLING_FOLDER = "raw/rolling_sales"
WORKBOOK_SUFFIXES = (".xls", ".xlsx")

# Magic bytes of a ZIP archive and an OLE2 compound file.
XLSX_SIGNATURE = b"PK\x03\x04"
XLS_SIGNATURE = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1"

_MAX_ROWS = 1_048_576
_ROWS_PER_BATCH = 4096
_DECODED_SCHEMA = (
    "path string, row_idx int, cells array<string>, header_idx int, problem string"
)
_DECODED_TYPES = {
    "path": pa.string(),
    "row_idx": pa.int32(),
    "cells": pa.list_(pa.string()),
    "header_idx": pa.int32(),
    "problem": pa.string(),
}

# Pickle the decoder modules by value so executors don't need the package installed.
for _module in (sys.modules[__name__], binary_sheet, cells, zipped_sheet):
    cloudpickle.register_pickle_by_value(_module)


def scan_workbooks(spark: SparkSession, location: str) -> DataFrame:
    """Read the files at ``location`` and assign each a ``path`` as if it were in the raw zone."""
    return with_zone_path(with_content(list_folder(spark, location)), RAW_FOLDER)


def with_zone_path(files_df: DataFrame, folder: str) -> DataFrame:
    """Add a ``path`` column by prefixing ``file_name`` with the zone's ``folder``."""
    return files_df.withColumn("path", F.concat(F.lit(f"{folder}/"), "file_name"))


def get_harvest_zone(run: Run, harvest: str) -> IndexedTable:
    """Return the landing table under the run's root for the ``annual``, ``rolling_sales`` or ``market`` harvest."""
    index_schema = "path string, url string, size_bytes bigint, sha256 string, modified_at timestamp_ntz"
    return IndexedTable(
        run.spark,
        run.path(f"raw/{harvest}"),
        f"{index_schema}, content binary",
        index_schema,
        ["path", "url"],
    )


def require_finished_harvest(run: Run, harvest: str) -> IndexedTable:
    """Like ``get_harvest_zone``, but raise if no harvest has finished, since an empty load would clear the output."""
    zone = get_harvest_zone(run, harvest)
    if not zone.step_count():
        raise FileNotFoundError(f"no harvest has finished in {zone.path}")
    return zone


def read_raw_files(
    run: Run,
    data_dir: str | None,
    location: str | None = None,
    harvest: str | None = None,
) -> DataFrame:
    """Read raw files from ``harvest``, ``location`` or the ``workbook_files`` table, in that order of precedence."""
    if harvest:
        return require_finished_harvest(run, harvest).read()
    return (
        scan_workbooks(run.spark, location)
        if location
        else read_table(run.spark, data_dir, "workbook_files")
    )


def classify_file_for_load(
    folder: str = RAW_FOLDER, suffixes: Sequence[str] = WORKBOOK_SUFFIXES
) -> Column:
    """Classify each ``path`` for a load of ``folder`` as ``accepted``, ``unsupported`` or ``elsewhere``."""
    path = F.col("path")
    return (
        F.when(~is_direct_child(path, folder), "elsewhere")
        .when(path_parts(path)["suffix"].isin(*suffixes), "accepted")
        .otherwise("unsupported")
    )


def has_format(signature: bytes) -> Column:
    """Check whether ``content`` starts with ``signature`` (``XLSX_SIGNATURE`` or ``XLS_SIGNATURE``).

    File extensions often don't match the actual format.
    """
    return F.substring("content", 1, len(signature)) == F.lit(signature)


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode the first sheet of each file into ``(path, row_idx, cells)`` rows, plus one status row per file.

    A status row has a null ``row_idx``. An unreadable file produces only its status row, with the error in ``problem``.
    Every row includes its sheet's ``header_idx``. The task already has the sheet in memory, so computing it there
    avoids shuffling all rows just to find where each preamble ends.
    """
    return (
        ensure_min_parallelism(files_df, for_python=True)
        .select("path", "content")
        .mapInArrow(_decode_batches, _DECODED_SCHEMA)
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in batches
        for path, content in zip(batch["path"].to_pylist(), batch["content"])
        for record in _iter_workbook_records(path, content.as_py() or b"")
    )
    while chunk := list(islice(records, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], pa.schema(_DECODED_TYPES)
        )


def _iter_workbook_records(path: str, content: bytes) -> Iterator[tuple]:
    try:
        rows = _read_first_sheet(content)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files raise many different errors from the zip, XML and struct modules. None should fail the job.
        yield path, None, None, None, f"{type(error).__name__}: {error}"
        return
    header_idx = min(
        (row_idx for row_idx, values in rows if HEADER_MARKER in (values[0] or "")),
        default=None,
    )
    yield path, None, None, header_idx, None
    for row_idx, values in rows:
        yield path, row_idx, values, header_idx, None


def _read_first_sheet(content: bytes) -> list[cells.SheetRow]:
    if not content.startswith((XLSX_SIGNATURE, XLS_SIGNATURE)):
        raise ValueError("not a workbook")
    rows = (
        zipped_sheet.first_sheet(content)
        if content.startswith(XLSX_SIGNATURE)
        else binary_sheet.read_first_sheet(content)
    )
    if any(not 0 <= row_idx < _MAX_ROWS or not values for row_idx, values in rows):
        raise ValueError("a cell lies outside the sheet")
    return rows
