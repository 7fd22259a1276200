"""Distributed file listing, so that no single process has to hold every path in memory."""

import itertools
import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from strataloom.operators.relational import with_global_row_number, union_all
from strataloom.runtime import materialize_with_metric, store, workspace
from strataloom.sources.filesystem import (
    Folder,
    require_folder,
    resolve_arrow_filesystem,
)

_LISTING_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})
_LISTING_BATCH_SIZE = 4_096


def create_paths_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a ``path`` column for distributing files across executors."""
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the data files under ``folder`` as a snapshot of ``(path, size)`` rows.

    Folders at each depth are listed in parallel. Entries that Spark treats as hidden or incomplete are skipped. On
    mounted storage entries are streamed; on other storage PyArrow loads a folder's full listing into the task.
    """
    require_folder(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for parent in batch["path"].to_pylist()
            for entry in _entries(parent)
        )
        while chunk := list(itertools.islice(entries, _LISTING_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), _LISTING_SCHEMA)

    folders_df = spark.range(1, numPartitions=1).select(
        lit(Folder(spark, folder).uri()).alias("path")
    )
    num_folders, level_dfs = 1, []
    while num_folders:
        entries_df = folders_df.mapInArrow(list_entries, "path string, size bigint")
        entries_df, num_folders = materialize_with_metric(
            entries_df, count_if(col("size").isNull())
        )
        level_dfs.append(entries_df.dropna())
        folders_df = entries_df.filter("size IS NULL").repartition(
            max(1, min(num_folders, spark.sparkContext.defaultParallelism))
        )
    return union_all(level_dfs)


def iter_path_chunks(
    files_df: DataFrame, chunk_size: int
) -> Iterator[tuple[list[str], bool]]:
    """Yield ``(paths, is_last)`` in path order, with at most ``chunk_size`` paths per chunk."""
    first_paths = sorted(
        path for (path,) in files_df.select("path").take(chunk_size + 1)
    )
    if len(first_paths) <= chunk_size:
        yield from [(first_paths, True)] if first_paths else []
        return
    with workspace(files_df.sparkSession, "listing") as folder:
        numbered_df = store(
            with_global_row_number(files_df.select("path"), ["path"], "place", start=0),
            f"{folder}/files",
        )
        num_files = numbered_df.count()
        for start in range(0, num_files, chunk_size):
            chunk_df = numbered_df.filter(
                col("place").between(start, start + chunk_size - 1)
            )
            yield sorted(
                row.path for row in chunk_df.collect()
            ), start + chunk_size >= num_files


def _entries(parent: str) -> Iterator[tuple[str, int | None]]:
    """Yield ``(path, size)`` for each non-hidden direct child of ``parent``. The size is ``None`` for folders."""
    filesystem, fs_path = resolve_arrow_filesystem(parent)
    if isinstance(filesystem, pyarrow.fs.LocalFileSystem):
        entries = (
            filesystem.get_file_info(entry.path) for entry in os.scandir(fs_path)
        )
    else:
        entries = filesystem.get_file_info(pyarrow.fs.FileSelector(fs_path))
    for entry in entries:
        name = entry.base_name
        is_hidden = (
            name.startswith(".")
            or (name.startswith("_") and "=" not in name)
            or name.endswith("._COPYING_")
        )
        if not is_hidden and entry.type in (
            pyarrow.fs.FileType.File,
            pyarrow.fs.FileType.Directory,
        ):
            yield f"{parent}/{name}", entry.size if entry.is_file else None
