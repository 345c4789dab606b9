"""Read the files in a folder as a DataFrame.

Spark's built-in readers skip empty files and most names starting with ``_`` or ``.``, but a publisher may use such
names. To include them, the folder is listed once with Hadoop's filesystem API, and executors read every listed file
with Arrow's. The job fails if either API can't access the storage.
"""

import sys
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lotledger.workspace import empty_table, iter_files, materialize

_LISTING_SCHEMA = "folder string, file_name string, size_bytes bigint"
_FILES_PER_BATCH = 50_000
_BYTES_PER_TASK = 128 << 20

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a materialized, non-recursive listing of ``folder`` with each file's ``file_name`` and ``size_bytes``."""
    batches = batched(iter_files(spark, folder), _FILES_PER_BATCH)
    batch_dfs = [
        materialize(spark.createDataFrame(list(files), _LISTING_SCHEMA).coalesce(1))
        for files in batches
    ]
    return reduce(DataFrame.union, batch_dfs, empty_table(spark, _LISTING_SCHEMA))


def with_content(listing: DataFrame) -> DataFrame:
    """Add a ``content`` column to a file listing. Files are read lazily, only when their content is used downstream."""

    @F.arrow_udf("binary")
    def read_content(folders: pa.Array, file_names: pa.Array) -> pa.Array:
        return pa.array(
            [file.read() for _, file in _open_files(folders, file_names)], pa.binary()
        )

    return _repartition_by_file_size(listing).withColumn(
        "content", read_content("folder", "file_name")
    )


def read_file_chunks(
    listing: DataFrame, chunker: Callable[[BinaryIO], Iterator[bytes]]
) -> DataFrame:
    """Split each listed file with ``chunker`` and return one ``(file_name, content)`` row per chunk."""

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, file in _open_files(batch["folder"], batch["file_name"]):
                yield from (
                    pa.record_batch({"file_name": [name], "content": [chunk]})
                    for chunk in chunker(file)
                )

    return _repartition_by_file_size(listing).mapInArrow(
        read_chunks, "file_name string, content binary"
    )


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int = 10_000
) -> DataStreamReader:
    """Build a stream reader for all new files. By default, Spark ignores files over a week older than the newest."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _repartition_by_file_size(listing: DataFrame) -> DataFrame:
    """Repartition a listing based on total file size. The listing itself is so small that Spark would use one task."""
    file_count, total_bytes = listing.agg(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).first()
    num_partitions = min(
        file_count,
        max(
            listing.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _BYTES_PER_TASK,
        ),
    )
    return listing.repartition(max(num_partitions, 1), "file_name")


def _open_files(
    folders: pa.Array, file_names: pa.Array
) -> Iterator[tuple[str, BinaryIO]]:
    fs_cache = {}
    for folder, name in zip(folders.to_pylist(), file_names.to_pylist()):
        if folder not in fs_cache:
            fs_cache[folder] = FileSystem.from_uri(
                quote(folder.replace("s3a://", "s3://"), safe=":/@")
            )
        fs, path = fs_cache[folder]
        with fs.open_input_file(f"{path}/{name}") as file:
            yield name, file
