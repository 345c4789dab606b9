"""Metrics and diagnostic reports for job runs."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lotledger.workspace import new_scratch_path, store, write_text

log = logging.getLogger("lotledger")


class Run:
    """The output root and report for a single job run.

    The root contains the ``raw``, ``stage`` and ``prod`` zones, plus ``quarantine`` and ``reports``. Metrics are logged
    and written to ``reports/<job>/figures.json``. Diagnostics can be large, so they are stored as tables next to that
    file. If ``root`` is omitted, the run uses a new directory under the session's shared directory.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark, self.job = spark, job
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, job)
        self.figures: dict[str, object] = {}

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the root."""
        return f"{self.root}/{name}"

    def report(self, **metrics: object) -> None:
        """Log metrics and add them to the report."""
        self.figures.update(metrics)
        log.info("%s in %s: %s", self.job, self.root, metrics)
        write_text(
            self.spark,
            self.path(f"reports/{self.job}/figures.json"),
            json.dumps(self.figures, indent=2),
        )

    def report_rows(self, name: str, df: DataFrame) -> DataFrame:
        """Write a diagnostic table, report its row count under the same name and return the stored table."""
        observed_df, observation = observe_metrics(df)
        stored_df = store(observed_df, self.path(f"reports/{self.job}/{name}"))
        self.report(**{name: observation.get["rows"]})
        return stored_df


def observe_metrics(
    df: DataFrame, aggregates: Mapping[str, Column] | None = None
) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``df`` that collects its row count (``rows``) and ``aggregates`` on the next action."""
    observation = Observation()
    columns = [
        column.alias(name)
        for name, column in {"rows": F.count("*"), **(aggregates or {})}.items()
    ]
    return df.observe(observation, *columns), observation
