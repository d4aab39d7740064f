"""Write a job's tables, files, models and reports to a versioned output folder."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.cleaning import ValidationResult
from factorloom.plans.concurrency import CONCURRENT_JOBS
from factorloom.plans.lineage import get_checkpoint_dir
from factorloom.sources.folders import new_version, write_text
from factorloom.sources.model_store import StoredModel, save_model

log = logging.getLogger("factorloom")


class Delivery:
    """Writes to a single run's output folder. Independent writes run as concurrent Spark jobs."""

    def __init__(
        self, spark: SparkSession, job: str, folder: str, pool: ThreadPoolExecutor
    ):
        self._spark = spark
        self._job = job
        self.folder = folder
        self._pool = pool
        self._writes: list[Future] = []

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, sink: Callable[[str], None]) -> None:
        """Start `sink(path)` in the background."""
        self._writes.append(
            self._pool.submit(
                inheritable_thread_target(self._spark)(sink), self.path(name)
            )
        )

    def table(self, name: str, df: DataFrame) -> None:
        self.write(name, df.write.parquet)

    def stored_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table synchronously and read it back, so that it is computed only once."""
        df.write.parquet(self.path(name))
        return self._spark.read.schema(df.schema).parquet(self.path(name))

    def model(self, name: str, model: StoredModel) -> None:
        self.write(name, lambda folder: save_model(self._spark, model, folder))

    def quarantine(
        self, validation_result: ValidationResult, name: str = "quarantine"
    ) -> DataFrame:
        """Write the rejected rows and their rejection reasons to a quarantine table, and return the valid rows."""
        self.table(name, validation_result.rejected)
        return validation_result.kept

    def report(self, name: str, metrics: object) -> None:
        """Log summary metrics and save them as `name`.json."""
        text = json.dumps(metrics)
        log.info("%s %s: %s", self._job, name, text)
        write_text(self._spark, self.path(f"{name}.json"), text + "\n")

    def wait(self) -> None:
        """Block until all submitted writes finish, raising the first failure."""
        for future in self._writes:
            future.result()


def get_output_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return output_dir or f"{get_checkpoint_dir(spark)}/outputs/{job}"


@contextmanager
def deliver(
    spark: SparkSession, job: str, output_dir: str | None
) -> Iterator[Delivery]:
    """Yield a writer for a new version of `output_dir`, which becomes current once all writes succeed.

    `output_dir` defaults to `outputs/<job>` under the shared checkpoint directory.
    """
    with new_version(spark, get_output_folder(spark, job, output_dir)) as folder:
        with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
            writer = Delivery(spark, job, folder, pool)
            yield writer
            writer.wait()
    log.info("%s delivered to %s", job, folder)
