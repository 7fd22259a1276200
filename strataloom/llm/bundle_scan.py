"""Scan all records in a folder of seekable WARC bundles without using an index.

The first pass reads only the seek tables and splits each bundle into frame ranges. The second pass decompresses the
ranges, so large bundles are distributed across tasks and a corrupt frame does not affect the rest of the file.
"""

import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strataloom.llm.seekable import CorruptBundleError, SeekableReader
from strataloom.llm.warc_records import parse_record, record_spans
from strataloom.runtime import store_with_count
from strataloom.sources.filesystem import Folder, resolve_arrow_filesystem
from strataloom.sources.listing import list_folder

FRAMES_PER_TASK = 256

_FRAME_RANGES_SCHEMA = "path string, first_frame int, damage string"
_SCAN_SCHEMA = """record_id string, page_id bigint, url string, payload_digest string, refers_to_record string,
    path string, frame int, offset bigint, length bigint, damage string"""
_ROWS_PER_BATCH = 512
_MAX_TASKS = 200_000


def scan_bundles(
    spark: SparkSession, folder: str, frames_per_task: int = FRAMES_PER_TASK
) -> DataFrame:
    """Return one row per record: its ids, ``url``, ``payload_digest``, ``bundle``, ``frame``, ``offset`` and ``length``.

    An unreadable frame instead produces a single row with the error message in ``damage``. A file with no seek table
    is reported the same way, with a null ``frame``.
    """

    def list_frame_ranges(file: dict) -> Iterator[dict]:
        with _open_file(file["path"]) as stream:
            try:
                starts = range(0, len(SeekableReader(stream)), frames_per_task)
                yield from ({**file, "first_frame": start} for start in starts)
            except CorruptBundleError as error:
                yield {**file, "damage": str(error)}

    def scan_frame_range(frame_range: dict) -> Iterator[dict]:
        if frame_range["damage"]:
            yield frame_range
            return
        with _open_file(frame_range["path"]) as stream:
            reader = SeekableReader(stream)
            for frame in range(frame_range["first_frame"], len(reader))[
                :frames_per_task
            ]:
                yield from (
                    {**frame_range, "frame": frame, **record}
                    for record in _scan_frame(reader, frame)
                )

    files_df = list_folder(spark, folder).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    ranges_df, range_count = store_with_count(
        _expand_rows(files_df, list_frame_ranges, _FRAME_RANGES_SCHEMA)
    )
    repartitioned_df = ranges_df.repartition(
        min(max(1, range_count), _MAX_TASKS), "path", "first_frame"
    )
    relative_path = substr("path", lit(len(Folder(spark, folder).uri()) + 2))
    return (
        _expand_rows(repartitioned_df, scan_frame_range, _SCAN_SCHEMA)
        .withColumn("bundle", relative_path)
        .drop("path")
    )


def _scan_frame(reader: SeekableReader, frame: int) -> list[dict]:
    try:
        content = reader.frame(frame)
        return [
            {
                **parse_record(content[offset : offset + length]),
                "payload": None,
                "offset": offset,
                "length": length,
            }
            for offset, length in record_spans(content)
        ]
    except CorruptBundleError as error:
        return [{"damage": str(error)}]


def _expand_rows(
    df: DataFrame, expand_row: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in expand_row(row)
        )
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(expand_partition, schema)


def _open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_arrow_filesystem(path)
    return filesystem.open_input_file(fs_path)
