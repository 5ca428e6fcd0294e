"""A log of finished steps, so that a long job can be stopped anywhere and run again.

Every step of such a job replaces its own table whole. Running a step twice is
therefore harmless, and the log only saves the work of steps that were finished.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from examlake.sources import storage


class StepLog:
    """Finished steps of one run, kept in a small append-only table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, run: str):
        self.spark, self.path, self.run = spark, path, run

    def finished(self) -> set[str]:
        if storage.stored_schema(self.spark, self.path) is None:
            return set()
        log = storage.read_path(self.spark, self.path)
        return {r.step for r in log.where(F.col("run") == self.run).select("step").distinct().collect()}

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Do ``action`` unless this run has finished it, then note it down."""
        if step not in self.finished():
            action()
            storage.append(self.spark.createDataFrame([(self.run, step)], "run string, step string"), self.path)
