"""Corpus table definitions and shared input helpers for the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.sizing import estimate_scan_bytes
from lotledger.schema import require_columns

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# By default Spark sends Arrow batches of up to 64 MB, and both the JVM and Python keep several copies of each.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_BYTES_PER_TASK = 1 << 20
_BYTES_PER_ROW_GROUP = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read only the declared columns of ``<name>.parquet``.

    Corpus rows are large, so this also lowers the session's Arrow batch size unless it is already configured.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), TABLE_COLUMNS[name]
    ).select(*TABLE_COLUMNS[name])


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files to use idle cores. Return other inputs unchanged, without a shuffle."""
    scan_bytes = estimate_scan_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, scan_bytes // _BYTES_PER_TASK
    )
    return (
        df.repartition(num_tasks)
        if scan_bytes < _BYTES_PER_ROW_GROUP and num_tasks > 2 * len(df.inputFiles())
        else df
    )


def sanitize_text(column: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Return 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def is_finite_vector(vector: Column | str) -> Column:
    """Check that the array is non-null and contains no null, NaN or infinite values."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )
