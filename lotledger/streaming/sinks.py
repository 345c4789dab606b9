"""Streaming sinks that apply each micro-batch exactly once, even across restarts.

Without an ``interval``, a query processes all available data and stops, which suits scheduled jobs. With a trigger
interval such as ``"10 minutes"``, it keeps running.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotledger.reports import Run
from lotledger.sources.stores import AppendTable, UpsertTable
from lotledger.workspace import scratch_space


def start_parquet_sink(
    run: Run,
    stream_df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Append to the Parquet table ``name``. Spark's file sink log hides partial output from failed batches."""
    writer = stream_df.writeStream.format("parquet").option("path", run.path(name))
    return _start_query(
        run, writer.partitionBy(*partition_by) if partition_by else writer, interval
    )


def start_foreach_batch_sink(
    run: Run,
    stream_df: DataFrame,
    write_fn: Callable[[str, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_fn`` with each batch's new and updated rows, using a step name that is stable across replays."""

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_space(run.spark):
            write_fn(f"batch-{batch_id}", rows)

    return _start_query(
        run,
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        interval,
    )


def append_once(table: AppendTable | UpsertTable, step: str, rows: DataFrame) -> None:
    """Write a batch to ``table`` idempotently. A replayed batch is still evaluated so that Spark commits its state."""
    if table.ends_with(step):
        rows.write.format("noop").mode("overwrite").save()
    else:
        table.append(step, rows)


def _start_query(
    run: Run, writer: DataStreamWriter, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", run.path(f"checkpoints/{run.job}"))
        .trigger(**trigger)
        .start()
    )
