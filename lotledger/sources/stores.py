"""Parquet tables with atomic, incremental commits, for jobs that must be able to stop and resume.

Each step, such as a snapshot or a micro-batch, is an ordinary Spark write to its own numbered folder. It is committed
once a record with that number is in the table's commit log. An interrupted step is invisible to readers and is simply
rewritten, and a committed step is immutable. The latest record describes the table's state, so the cost of a commit
doesn't grow with the table's history. No folder is ever renamed, so these guarantees also hold on object stores.
Each table supports a single writer.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.sizing import broadcast_if_small, fits_broadcast
from lotledger.sources.folders import build_file_stream_reader
from lotledger.workspace import (
    exists,
    glob,
    materialize,
    write_text_atomically,
    read_folders,
    read_text,
    store,
)


class CommitLogTable:
    """Base class that manages a table's commit log and data folders."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def step_count(self) -> int:
        """Return the number of committed steps, using binary search to avoid listing the log."""

        def is_uncommitted(commit_id: int) -> bool:
            return not exists(self.spark, self._record_file(commit_id))

        upper_bound = 1
        while not is_uncommitted(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=is_uncommitted
        )

    def last_record(self) -> dict:
        """Return the latest commit record, including its ``step`` name, or an empty dict if there are no commits."""
        count = self.step_count()
        return self._record(count - 1) if count else {}

    def ends_with(self, step: str) -> bool:
        """Return whether ``step`` is the last committed step, which is the only one a resumed job can replay."""
        return self.last_record().get("step") == step

    def _record(self, commit_id: int) -> dict:
        return json.loads(read_text(self.spark, self._record_file(commit_id)))

    def _finish(self, commit_id: int, **record: object) -> None:
        write_text_atomically(
            self.spark, self._record_file(commit_id), json.dumps(record)
        )

    def _record_file(self, commit_id: int) -> str:
        return f"{self.path}/_log/{commit_id:09d}.json"

    def _folder(self, commit_id: int) -> str:
        return f"{self.path}/{commit_id:09d}"

    def _scan(self, commit_ids: Iterable[int]) -> DataFrame:
        return read_folders(
            self.spark,
            [self._folder(commit_id) for commit_id in commit_ids],
            self.schema,
        )


class AppendTable(CommitLogTable):
    """An append-only table containing the rows of all committed steps."""

    def append(self, step: str, rows: DataFrame) -> None:
        """Append ``rows`` as ``step``. Do nothing if ``step`` is already the last committed step."""
        if not self.ends_with(step):
            commit_id = self.step_count()
            store(rows, self._folder(commit_id))
            self._finish(commit_id, step=step)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(range(self.step_count()))

    def stream(self) -> DataFrame:
        """Read the table as a stream. This bypasses the commit log, so run it only when all steps are committed."""
        return build_file_stream_reader(self.spark, self.schema).parquet(
            f"{self.path}/[0-9]*"
        )


class UpsertTable(CommitLogTable):
    """A merge-on-read table with one row per key, where later steps replace rows from earlier ones.

    A step writes only the changed rows. Every ``compact_every`` steps the whole table is compacted instead, so a
    reader never has to merge more than that many folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 8,
    ):
        super().__init__(spark, path, f"{schema}, _serial int")
        self.keys = keys
        self.compact_every = compact_every

    def append(self, step: str, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have unique keys. Do nothing if ``step`` is already the last committed step."""
        if self.ends_with(step):
            return
        active_ids = self._live_steps()
        changes_df = rows.withColumn("_serial", F.lit(active_ids.stop))
        should_compact = len(active_ids) >= self.compact_every
        store(
            (
                self._latest(self._scan(active_ids).unionByName(changes_df))
                if should_compact
                else changes_df
            ),
            self._folder(active_ids.stop),
        )
        self._finish(
            active_ids.stop,
            step=step,
            first_live=active_ids.stop if should_compact else active_ids.start,
        )

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        active_ids = self._live_steps()
        rows = self._scan(active_ids)
        return (self._latest(rows) if len(active_ids) > 1 else rows).drop("_serial")

    def _live_steps(self) -> range:
        return range(self.last_record().get("first_live", 0), self.step_count())

    def _latest(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            F.max_by(name, "_serial").alias(name)
            for name in rows.columns
            if name not in self.keys
        ]
        return rows.groupBy(*self.keys).agg(*agg_exprs).select(*rows.columns)


class MonthlyTable(CommitLogTable):
    """Sales partitioned by the month of ``sale_day``. Each step replaces only the partitions it writes."""

    @staticmethod
    def month() -> Column:
        """Return the ``month`` partition column, derived from ``sale_day``."""
        return F.trunc("sale_day", "month").cast("string").alias("month")

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the given ``months`` (all by default). Other partitions are pruned without listing their files."""
        commit_ids = self.last_record().get("months", {})
        selected_months = sorted(
            commit_ids if months is None else commit_ids.keys() & set(months)
        )
        return read_folders(
            self.spark,
            [
                f"{self._folder(commit_ids[month])}/month={month}"
                for month in selected_months
            ],
            self.schema,
        )

    def replace(self, step: str, rows: DataFrame, **metadata: object) -> None:
        """Replace the month partitions present in ``rows`` and save ``metadata`` in the commit record."""
        commit_id = self.step_count()
        store(rows.select("*", self.month()), self._folder(commit_id), "month")
        written_months = {
            folder.rpartition("=")[2]: commit_id
            for folder in glob(self.spark, f"{self._folder(commit_id)}/month=*")
        }
        self._finish(
            commit_id,
            step=step,
            months=self.last_record().get("months", {}) | written_months,
            **metadata,
        )

    def rewind(self, num_steps: int) -> None:
        """Roll the table back to its state after the first ``num_steps`` steps, without writing or deleting data."""
        self._finish(
            self.step_count(), **(self._record(num_steps - 1) if num_steps else {})
        )


class IndexedTable(CommitLogTable):
    """A table of large, immutable rows with a narrow index that tracks which are current.

    A run writes its rows and then commits a new index, so an interrupted run has no visible effect. Rows join to
    index entries on ``keys`` and ``run_number``. A row with a null key is never current.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        index_schema: str,
        keys: Sequence[str],
    ):
        super().__init__(spark, path, f"{schema}, run_number int")
        self._index_schema = f"{index_schema}, run_number int"
        self._keys = [*keys, "run_number"]

    def add(self, rows: DataFrame) -> DataFrame:
        """Write the next run's rows and return them with its 1-based ``run_number``."""
        commit_id = self.step_count()
        return store(
            rows.withColumn("run_number", F.lit(commit_id + 1)),
            f"{self._folder(commit_id)}/rows",
        )

    def switch(self, index_df: DataFrame) -> None:
        """Commit the run by replacing the entire index with ``index_df``."""
        commit_id = self.step_count()
        store(index_df, f"{self._folder(commit_id)}/index")
        self._finish(commit_id, step=f"run-{commit_id + 1}")

    def index(self) -> DataFrame:
        """Read the current index entries."""
        index_paths = [
            f"{self._folder(commit_id)}/index"
            for commit_id in range(self.step_count())[-1:]
        ]
        return read_folders(self.spark, index_paths, self._index_schema)

    def read(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read the rows for the stored entries in ``index_df`` (all by default), scanning only the referenced runs."""
        index_df = (self.index() if index_df is None else index_df).select(*self._keys)
        run_numbers = sorted(
            number for (number,) in index_df.select("run_number").distinct().collect()
        )
        rows = read_folders(
            self.spark,
            [f"{self._folder(number - 1)}/rows" for number in run_numbers],
            self.schema,
        )
        if fits_broadcast(index_df):
            return rows.join(F.broadcast(index_df), self._keys, "left_semi").select(
                *rows.columns
            )
        # There are usually few superseded keys. Broadcasting them, when they fit, avoids shuffling the large rows.
        rows = rows.dropna(subset=self._keys)
        superseded_df = materialize(
            rows.select(*self._keys).distinct().join(index_df, self._keys, "left_anti")
        )
        return rows.join(
            broadcast_if_small(superseded_df), self._keys, "left_anti"
        ).select(*rows.columns)
