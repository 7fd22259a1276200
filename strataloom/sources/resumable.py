"""Persist the results of expensive per-row computations so that a job can resume after a restart."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, desc, lit

from strataloom.operators.relational import deduplicate
from strataloom.sources.filesystem import Folder

# The v2 committer publishes each task's output as soon as the task finishes, so it survives a job failure.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class ResultStore:
    """Parquet result store with one subfolder per run. Rows have a ``key`` and an ``error`` that is null on success."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._key = list(key)

    def fill(
        self, inputs_df: DataFrame, compute_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute and store results for inputs that have not yet succeeded, then return the results for ``inputs_df``.

        Inputs are processed in a single pass regardless of size. Each task commits its own output, so a crash loses
        only the work of running tasks.
        """
        is_first_run = not self._folder.children()
        pending_df = inputs_df
        if not is_first_run:
            status_schema = inputs_df.select(*self._key, lit("").alias("error")).schema
            succeeded_df = (
                self._reader()
                .schema(status_schema)
                .parquet(self._folder.path)
                .filter("error IS NULL")
            )
            pending_df = inputs_df.join(succeeded_df, self._key, "left_anti")
        results_df = compute_fn(pending_df)
        run_path = f"{self._folder.path}/run-{uuid.uuid4().hex}"
        results_df.write.options(**_COMMITTER_V2_OPTIONS).parquet(run_path)
        if is_first_run:
            return self._spark.read.schema(results_df.schema).parquet(run_path)
        return self.read().join(inputs_df, self._key, "left_semi")

    def read(self) -> DataFrame:
        """Return one result per key: the successful one if it exists, otherwise the latest failure."""
        df = (
            self._reader()
            .parquet(self._folder.path)
            .withColumn("_at", col("_metadata.file_modification_time"))
        )
        return deduplicate(df, self._key, [col("error").isNotNull(), desc("_at")]).drop(
            "_at"
        )

    def _reader(self) -> DataFrameReader:
        return self._spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
