"""Transports for downloading the URLs in a DataFrame.

A transport takes a DataFrame with a ``url`` column and returns the same rows with ``status``, ``error``, ``content``,
``size_bytes`` and ``answered`` added. Failed downloads are returned as rows, so they never affect other downloads.
"""

import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.operators.sizing import broadcast_if_small
from lotledger.workspace import materialize

Transport = Callable[[DataFrame], DataFrame]
FetchResult = tuple[int | None, str | None, bytes | None]

_FETCH_RESULT_TYPES = {
    "status": pa.int32(),
    "error": pa.string(),
    "content": pa.binary(),
}

# HTTP status codes that indicate a transient failure.
_RETRYABLE_STATUS_CODES = (429, 500, 502, 503, 504)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch_urls(urls_df: DataFrame, transport: Transport) -> DataFrame:
    """Download each row's ``url`` and add an ``outcome`` column. Materialize the result before reusing it."""
    outcome = (
        F.when(~F.col("answered"), "unanswered")
        .when(F.isnull("status"), "transport_error")
        .when((F.col("status") == 200) & F.isnotnull("size_bytes"), "ok")
        .otherwise("http_error")
    )
    return transport(urls_df).withColumn("outcome", outcome).drop("answered")


def recorded_transport(responses_df: DataFrame) -> Transport:
    """Return a transport that replays each URL's latest recorded response, by ``fetched_at`` then ``response_id``.

    Response IDs are selected before any bodies are read.
    """
    latest_df = responses_df.groupBy("url").agg(
        F.max(F.struct("fetched_at", "response_id")).alias("latest")
    )
    size_bytes = F.length("content").cast("bigint").alias("size_bytes")
    bodies_df = responses_df.select(
        "url", "response_id", *_FETCH_RESULT_TYPES, size_bytes
    )

    def replay(urls_df: DataFrame) -> DataFrame:
        requests_df = materialize(
            urls_df.join(latest_df.select("url", "latest.response_id"), "url", "left")
        )
        matched_df = bodies_df.join(
            broadcast_if_small(requests_df), ["url", "response_id"]
        )
        results_df = matched_df.unionByName(
            requests_df.filter(F.isnull("response_id")), allowMissingColumns=True
        )
        return results_df.withColumn("answered", F.isnotnull("response_id")).drop(
            "response_id"
        )

    return replay


def http_get(
    url: str, timeout: float = 60.0, attempts: int = 3, pause: float = 1.0
) -> FetchResult:
    """Return the status, error and body of a GET request, retrying transient failures with exponential backoff."""
    if not url.startswith(("http://", "https://")):
        return None, "not an HTTP URL", None
    result: FetchResult = (None, "not attempted", None)
    for attempt in range(attempts):
        time.sleep(pause * (2**attempt - 1))
        try:
            with urllib.request.urlopen(
                quote(url, safe="%/:=&?~#+!$,;'@()*[]"), timeout=timeout
            ) as response:
                return response.status, None, response.read()
        except HTTPError as http_error:
            result = (http_error.code, None, None)
            if http_error.code not in _RETRYABLE_STATUS_CODES:
                break
        except (OSError, HTTPException, ValueError) as error:
            result = (None, str(error) or type(error).__name__, None)
    return result


def live_transport(
    max_connections: int = 16, get: Callable[[str], FetchResult] = http_get
) -> Transport:
    """Return a transport that downloads on the executors with at most ``max_connections`` concurrent connections.

    Each task yields a response body as soon as it is downloaded, so memory use doesn't grow with its number of URLs.
    """

    def download(urls_df: DataFrame) -> DataFrame:
        schema = (
            StructType(list(urls_df.schema))
            .add("status", "integer")
            .add("error", "string")
            .add("content", "binary")
        )
        responses_df = urls_df.repartition(max_connections, "url").mapInArrow(
            partial(_download_batches, get), schema
        )
        return responses_df.withColumns(
            {"size_bytes": F.length("content").cast("bigint"), "answered": F.lit(True)}
        )

    return download


def _download_batches(
    get: Callable[[str], FetchResult], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, url in enumerate(batch["url"].to_pylist()):
            row = batch.take([row_idx])
            for (name, data_type), value in zip(_FETCH_RESULT_TYPES.items(), get(url)):
                row = row.append_column(name, pa.array([value], data_type))
            yield row
