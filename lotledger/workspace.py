"""Shared storage helpers, and materialization of intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Optional metrics file that a job writes to a table's directory. Overwriting the table deletes it.
METRICS_FILE = "_figures.json"

# Entries expected in the directory of a table, an interrupted write, or a saved model.
_SPARK_OUTPUT_PATTERNS = (
    "part-*",
    "_SUCCESS",
    ".*.crc",
    "_temporary",
    ".spark-staging-*",
    "__magic*",
    "metadata",
    "stages",
)

# Always overwrite the whole table and write a _SUCCESS marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Enough writers for one partition per published year. A task that exceeds the limit sorts its remaining rows.
_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_WRITERS = 24

# Per-file overhead, in bytes, that Spark adds when packing files into input partitions.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"

_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder for intermediate results, which a cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def require_replaceable(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if ``path`` contains anything other than previous job output, to avoid overwriting unrelated files."""
    hadoop_path, fs = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        patterns = ",".join(
            [
                *_SPARK_OUTPUT_PATTERNS,
                METRICS_FILE,
                *[f"{column}=*" for column in partition_by],
            ]
        )
        output_glob, _ = _resolve_hadoop_path(spark, f"{path}/{{{patterns}}}")
        if len(fs.globStatus(output_glob)) < len(fs.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{path} holds files that no job wrote; choose another root"
            )


def store(
    table: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it."""
    require_replaceable(table.sparkSession, path, partition_by)
    if partition_by:
        enable_concurrent_writers(table.sparkSession)
    table.write.options(**_WRITE_OPTIONS).parquet(
        path, "overwrite", list(partition_by) or None, compression
    )
    stored_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return stored_df.select(*table.columns) if partition_by else stored_df


def write_partitioned_copy(source_df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite ``path`` with a partitioned Parquet copy of ``source_df``, without listing or reading the output.

    A task that writes many partitions sorts its rows. Each task therefore reads a single source file, so it handles no
    more rows than the task that wrote that file, unless the session sets its own file open cost.
    """
    spark = source_df.sparkSession
    require_replaceable(spark, path, partition_by)
    enable_concurrent_writers(spark)
    if is_default := spark.conf.get(_OPEN_COST_SETTING, None) is None:
        spark.conf.set(
            _OPEN_COST_SETTING, spark.conf.get("spark.sql.files.maxPartitionBytes")
        )
    try:
        source_df.write.options(**_WRITE_OPTIONS).parquet(
            path, "overwrite", list(partition_by)
        )
    finally:
        if is_default:
            spark.conf.unset(_OPEN_COST_SETTING)


def materialize(
    table: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write ``table`` to scratch storage and read it back, to truncate its lineage and survive executor loss."""
    scratch_path = new_scratch_path(table.sparkSession, "scratch")
    if (tracked_paths := _scratch_folders.get()) is not None:
        tracked_paths.append(scratch_path)
    return store(table, scratch_path, *partition_by, compression=compression)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created inside the block.

    A job's result may read from these directories, so consume it inside the block.
    """
    tracked_paths: list[str] = []
    token = _scratch_folders.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for scratch_path in tracked_paths:
            path, fs = _resolve_hadoop_path(spark, scratch_path)
            fs.delete(path, True)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).filter(F.lit(False))


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``, on any file system that Spark can read."""
    path, fs = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def iter_files(spark: SparkSession, directory: str) -> Iterator[tuple[str, str, int]]:
    """Yield (qualified directory, name, size) for each file, hidden or not, from a paginated, non-recursive listing."""
    path, fs = _resolve_hadoop_path(spark, directory)
    qualified_dir = fs.makeQualified(path).toString()
    statuses = fs.listStatusIterator(path)
    while statuses.hasNext():
        if (status := statuses.next()).isFile():
            yield qualified_dir, status.getPath().getName(), status.getLen()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    path, fs = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small text file without running a Spark job."""
    path, fs = _resolve_hadoop_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a small text file by renaming a temporary file, so readers never see a partial write."""
    write_text(spark, f"{file_path}.draft", text)
    (temp_path, fs), (path, _) = _resolve_hadoop_path(
        spark, f"{file_path}.draft"
    ), _resolve_hadoop_path(spark, file_path)
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{file_path} was written by another job")


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a small text file without running a Spark job."""
    path, fs = _resolve_hadoop_path(spark, file_path)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures them.

    By default, each task sorts its rows by partition before writing. The setting is never restored, because another
    thread may have planned a write without that sort and would still depend on it.
    """
    if spark.conf.get(_WRITERS_SETTING, None) is None:
        spark.conf.set(_WRITERS_SETTING, _OPEN_WRITERS)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
