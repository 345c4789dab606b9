"""Jobs that inventory the raw zone and refresh it incrementally."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.paths import path_parts
from lotledger.operators.joins import skew_aware_join
from lotledger.operators.sizing import broadcast_if_small
from lotledger.reports import Run
from lotledger.sources.stores import AppendTable, UpsertTable
from lotledger.sources.tables import read_table
from lotledger.sources.workbooks import classify_file_for_load
from lotledger.workspace import materialize

# A span aggregates consecutive downloads of one URL. Its first download always counts as a version.
_DOWNLOAD_STRUCT = (
    "struct<fetched_at: timestamp_ntz, response_id: bigint, sha256: string>"
)
_SPAN_SCHEMA = f"url string, first {_DOWNLOAD_STRUCT}, last {_DOWNLOAD_STRUCT}, changed {_DOWNLOAD_STRUCT}, downloads bigint, versions bigint"

_RESPONSE_SCHEMA = (
    "url string, response_id bigint, fetched_at timestamp_ntz, sha256 string"
)


class VersionedZone:
    """Workbook content keyed by URL, with a new version only when the published content changes.

    A narrow index tracks each URL's current content hash. Response bodies are stored in a separate table, so unchanged
    ones are never copied. A ledger records the hash of every ingested response. Any URL with a new response, however
    late it arrives, is replayed from the ledger, so the result is independent of arrival order.
    """

    def __init__(self, run: Run):
        self._index = UpsertTable(
            run.spark, run.path("raw/by_url/index"), _SPAN_SCHEMA, ["url"]
        )
        self._ledger = AppendTable(
            run.spark, run.path("raw/by_url/ledger"), _RESPONSE_SCHEMA
        )
        self._changes = AppendTable(
            run.spark,
            run.path("raw/by_url/bodies"),
            "month date, url string, sha256 string, content binary",
        )

    def refresh(self, responses: DataFrame) -> None:
        """Ingest new successful responses in one batch per calendar month."""
        successful = responses.filter(F.col("status") == 200)
        pending = materialize(
            self._unseen(successful).withColumn(
                "month", F.trunc("fetched_at", "month")
            ),
            "month",
        )
        # Collects only one row per month to the driver.
        for (month,) in sorted(pending.select("month").distinct().collect()):
            batch = pending.filter(F.col("month") == month).drop("month")
            spans = materialize(
                _build_download_spans(
                    self._ledger.read()
                    .join(batch, "url", "left_semi")
                    .unionByName(batch)
                )
            )
            start, end = (
                F.add_months(F.lit(month), offset).cast("timestamp_ntz")
                for offset in (0, 1)
            )
            month_responses = successful.filter(F.col("fetched_at").between(start, end))
            changes = self._changed(spans, batch, month_responses).withColumn(
                "month", F.lit(month)
            )
            # Write the ledger last, so an interrupted batch is retried. The other two writes are safe to repeat.
            for table, df in (
                (self._changes, changes),
                (self._index, spans),
                (self._ledger, batch),
            ):
                table.append(str(table.step_count()), df)

    def changed_urls(self) -> DataFrame:
        """Return the URLs that have a new version in each monthly batch and therefore need restaging."""
        return self._changes.read().select("month", "url").distinct()

    def read(self) -> DataFrame:
        """Return one row per URL with its download and version counts, last change time and current content."""
        index = self._index.read().select("url", "downloads", "versions", "changed.*")
        bodies = self._changes.read().filter(F.isnotnull("content"))
        current = bodies.join(broadcast_if_small(index), ["url", "sha256"])
        return current.select(
            "url",
            "downloads",
            "versions",
            F.col("fetched_at").alias("changed_at"),
            "content",
        )

    def _unseen(self, responses: DataFrame) -> DataFrame:
        """Return the hashes of responses not yet in the ledger. Bodies older than the earliest of them are not read."""
        ingested = self._ledger.read().select("response_id")
        [since] = (
            responses.join(ingested, "response_id", "left_anti")
            .agg(F.min("fetched_at").cast("string"))
            .first()
        )
        recent = responses.filter(
            F.col("fetched_at") >= F.lit(since).cast("timestamp_ntz")
        )
        hashes = recent.select(
            "url", "response_id", "fetched_at", F.sha2("content", 256).alias("sha256")
        )
        return materialize(hashes).join(ingested, "response_id", "left_anti")

    def _changed(
        self, spans: DataFrame, batch: DataFrame, responses: DataFrame
    ) -> DataFrame:
        """Return the URLs with more versions in ``spans`` than in the index. Content is null if already stored."""
        updated = spans.join(
            self._index.read(), ["url", "versions"], "left_anti"
        ).select("url", "changed.sha256")
        unstored = batch.join(self._changes.read(), ["url", "sha256"], "left_anti")
        source_ids = unstored.groupBy("url", "sha256").agg(
            F.min("response_id").alias("response_id")
        )
        changes = materialize(updated.join(source_ids, ["url", "sha256"], "left"))
        bodies = responses.select("response_id", "content").join(
            broadcast_if_small(changes), "response_id"
        )
        return bodies.unionByName(
            changes.filter(F.isnull("response_id")), allowMissingColumns=True
        ).drop("response_id")


def describe_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its ``size_bytes`` and ``sha256``."""
    metadata_columns = {
        "size_bytes": F.length("content").cast("bigint"),
        "sha256": F.sha2("content", 256),
    }
    return files.withColumns(metadata_columns).drop("content")


def list_files(files: DataFrame) -> DataFrame:
    """List each file's path components, size and load ``verdict``.

    For duplicates, ``copy_of`` is the lexicographically first path with the same content. It is null for that path.
    """
    listing = materialize(describe_files(files.select("path", "content")))
    originals = listing.groupBy("sha256").agg(
        F.min("path").alias("original"), F.count("*").alias("copies")
    )
    parts = path_parts(F.col("path"))
    return (
        skew_aware_join(
            listing,
            materialize(originals.filter(F.col("copies") > 1)),
            ["sha256"],
            "left",
            spread_by=["path"],
        )
        .withColumns(
            {
                **parts,
                "verdict": classify_file_for_load(),
                "copy_of": F.nullif("original", "path"),
            }
        )
        .select("path", *parts, "size_bytes", "verdict", "copy_of")
    )


def scan_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory the raw zone before a load.

    Returns one row per file, indicating whether a load would accept it and whether it duplicates another file.
    """
    return list_files(read_table(spark, data_dir, "workbook_files"))


def refresh_raw_zone(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest each URL's recorded downloads, storing a response body only when it differs from the previous one.

    Each month is one batch, whose changed URLs are reported for restaging. Returns one row per URL with its download
    and version counts and the size and SHA-256 of its current content.
    """
    run = Run(spark, "refresh_raw_zone", root)
    zone = VersionedZone(run)
    zone.refresh(read_table(spark, data_dir, "http_responses"))
    run.report_rows("changed_urls", zone.changed_urls())
    return describe_files(zone.read())


def _build_download_spans(responses: DataFrame) -> DataFrame:
    """Aggregate the downloads in ``responses`` into one span per URL.

    Downloads are range-partitioned first to avoid skew, so a frequently fetched URL is distributed across many
    tasks.
    """
    download = F.struct("fetched_at", "response_id", "sha256").alias("last")
    downloads = responses.filter(F.isnotnull("sha256")).select("url", download)
    initial_span = {
        "first": F.col("last"),
        "changed": F.col("last"),
        "downloads": F.lit(1),
        "versions": F.lit(1),
    }
    spans = downloads.repartitionByRange("url", "last").withColumns(
        {**initial_span, "range": F.spark_partition_id()}
    )
    return _merge_spans(_merge_spans(spans, "range"))


def _merge_spans(spans: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge spans per URL and ``extra_keys``, counting a version once if it continues across adjacent spans."""
    previous_hash = F.lag("last.sha256").over(
        Window.partitionBy("url", *extra_keys).orderBy("last")
    )
    versions = F.col("versions") - previous_hash.eqNullSafe(F.col("first.sha256")).cast(
        "int"
    )
    return (
        spans.withColumn("versions", versions)
        .groupBy("url", *extra_keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max(F.when(F.col("versions") > 0, F.col("changed"))).alias("changed"),
            F.sum("downloads").alias("downloads"),
            F.sum("versions").alias("versions"),
        )
    )
