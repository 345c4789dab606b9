"""CSV I/O that preserves whitespace, quotes, commas, backslashes and line breaks, unlike Spark's default options."""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.operators.cleaning import drop_incomplete_rows
from lotledger.operators.sheets import apply_positional_schema
from lotledger.operators.sizing import ensure_min_parallelism
from lotledger.sources.folders import list_folder, read_file_chunks
from lotledger.workspace import require_replaceable

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files aren't splittable, so cap the number of records per file.
_RECORDS_PER_FILE = 500_000

# A field may start with a quoted section containing commas and line breaks. A record can't start at a line ending.
_QUOTED = r'(?:"[^"]*+")*+'
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = _QUOTED + _PLAIN
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# A record is complete if it ends with a line terminator and has no unclosed quotes.
_CLOSED_FIELD_PATTERN = f'{_QUOTED}(?!"){_PLAIN}'
_COMPLETE_RECORDS = re.compile(
    rf'(?:[^"\n]*+\n|{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\r?\n)*+'.encode()
)
_EMPTY_LINES = re.compile(rb"(?:\r?\n)*+")

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic_overwrite: bool = False,
) -> None:
    """Overwrite the dataset at ``path`` with CSV files, including headers and writing nulls as empty fields.

    With ``dynamic_overwrite``, only the partitions present in ``df`` are overwritten.
    """
    string_df = df.select(
        *[
            _format_csv_value(F.col(name), data_type).alias(name)
            for name, data_type in df.dtypes
        ]
    )
    options = {
        "header": True,
        "emptyValue": "",
        "lineSep": "\n",
        "maxRecordsPerFile": _RECORDS_PER_FILE,
    }
    writer = string_df.write.options(
        **_CSV_OPTIONS,
        **options,
        partitionOverwriteMode="dynamic" if dynamic_overwrite else "static",
    )
    require_replaceable(df.sparkSession, path, partition_by)
    writer.save(
        path, format="csv", mode="overwrite", partitionBy=list(partition_by) or None
    )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read files written by ``write_csv``. All values round-trip except empty strings, which become null."""
    string_schema = ", ".join(f"`{field.name}` string" for field in schema)
    string_df = (
        spark.read.schema(string_schema)
        .options(header=True, multiLine=True, lineSep="\n", **_CSV_OPTIONS)
        .csv(path)
    )
    return string_df.select(
        *[F.col(field.name).cast(field.dataType.simpleString()) for field in schema]
    )


def read_folder_records(
    spark: SparkSession, folder: str, chunk_bytes: int = 4 << 20
) -> DataFrame:
    """Parse a folder's ``.csv`` files like ``parse_csv_records``, reading in chunks to support any file size."""
    listing = list_folder(spark, folder).filter(F.col("file_name").endswith(".csv"))
    chunks = read_file_chunks(listing, partial(record_chunks, size=chunk_bytes))
    return _split_records(chunks.withColumn("content", F.col("content").cast("string")))


def record_chunks(file: BinaryIO, size: int) -> Iterator[bytes]:
    """Split a CSV file at record boundaries into chunks of about ``size`` bytes.

    Chunks after the one containing the header are prefixed with a placeholder header.
    """
    header, buffer = b"", file.read(size)
    while next_block := file.read(max(size, len(buffer) // 2)):
        end = _COMPLETE_RECORDS.match(buffer).end()
        if not _EMPTY_LINES.fullmatch(buffer, 0, end):
            yield header + buffer[:end]
            header = b"header\n"
        buffer = buffer[end:] + next_block
    yield header + buffer


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into ``(file_name, cells)`` rows, entirely in the JVM.

    A header or an empty file produces a row with null ``cells``. LF and CRLF line endings may be mixed within a file,
    and empty lines are skipped.
    """
    return _split_records(ensure_min_parallelism(files))


def records_to_sales(records: DataFrame) -> DataFrame:
    """Map ``parse_csv_records`` output to the 21 string fields by position, ignoring each file's header."""
    return apply_positional_schema(
        drop_incomplete_rows(records, ["cells"]), keep=["file_name"]
    )


def _split_records(files: DataFrame) -> DataFrame:
    records = F.posexplode_outer(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
    ).alias("record_idx", "record")
    fields = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    cells = F.when(
        F.col("record").contains('"'), F.transform(fields, _unquote_field)
    ).otherwise(F.split("record", ","))
    data_cells = F.when(F.col("record_idx") > 0, cells).alias("cells")
    return files.select("file_name", records).select("file_name", data_cells)


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'^"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _format_csv_value(value: Column, data_type: str) -> Column:
    """Cast a value to string, formatting midnight timestamps as dates and large amounts without scientific notation."""
    if data_type == "timestamp_ntz":
        date = value.cast("date")
        return F.when(
            date.cast("timestamp_ntz") == value, date.cast("string")
        ).otherwise(value.cast("string"))
    if data_type != "double":
        return value.cast("string")
    amount = value.try_cast("decimal(20,2)")
    is_large_amount = (F.abs(value) >= 1e7) & (amount.cast("double") == value)
    return F.when(
        is_large_amount, F.regexp_replace(amount.cast("string"), "0$", "")
    ).otherwise(value.cast("string"))
