"""Base class and shared utilities for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strataloom.session import apply_default_settings, temporary_settings
from strataloom.sources.tables import MERGE_AFTER, StoredTable

# By default, Spark skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"

# A stateful operator hashes and sorts an entire split before the shuffle, using about 20x the split's on-disk size.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}

# For state that grows with key cardinality: keep it on disk and checkpoint only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_LABEL_PREFIX = "batch-"
_start_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read files under ``folder`` recursively as a stream with an explicit schema.

    Sets the session's split size to 8 MiB unless the user has configured one, so larger batches get more tasks rather
    than larger tasks. The setting stays in effect because Spark reads it from the session, not the running query.
    """
    reader = (
        apply_default_settings(spark, _SMALL_SPLIT_SETTINGS)
        .readStream.format(file_format)
        .schema(schema)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, timeZone="UTC"
    ).load(folder)


def parse_batch_id(label: str) -> int:
    """Extract the zero-based micro-batch ID from a commit label."""
    return int(label.removeprefix(_LABEL_PREFIX))


class StreamJob(ABC):
    """Base class for streaming jobs that write to stored tables.

    Writes are idempotent: each carries its micro-batch's label, which a table accepts only once, so replays are no-ops.
    """

    query_settings: ClassVar[Mapping[str, str]] = {}
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, output_folder: str):
        self.spark = spark
        self.checkpoint_folder = f"{output_folder}/checkpoint"
        self._output_folder = output_folder

    def growing_table(self, name: str, *partition_by: str) -> StoredTable:
        """Return an output table that automatically compacts its small per-batch appends."""
        return StoredTable(
            self.spark,
            f"{self._output_folder}/{name}",
            partition_by,
            compact_after=MERGE_AFTER,
        )

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job on ``stream``.

        ``partitions`` overrides the session's shuffle partition count for this job. The state store's partition count
        is fixed on the first run, and each state partition adds overhead to every batch.
        """
        settings = dict(self.query_settings)
        if partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.foreachBatch(
            lambda batch, batch_id: self.store(batch, f"{_LABEL_PREFIX}{batch_id}")
        )
        # A query copies the session's settings when it starts.
        with _start_lock, temporary_settings(stream.sparkSession, settings):
            return writer.option("checkpointLocation", self.checkpoint_folder).start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query and can use Spark's state store."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, label: str) -> None:
        """Write one prepared micro-batch."""
