"""Readers for landing files with a declared schema.

Each record reader adds ``source_file`` and the corrupt record column ``unreadable``, which holds the raw text of
records that do not match the schema and is null otherwise.
"""

import gzip
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    lit,
    pandas_udf,
    try_validate_utf8,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from strataloom.operators.relational import union_all
from strataloom.sources.filesystem import resolve_arrow_filesystem
from strataloom.sources.listing import list_folder, create_paths_df

Reader = Callable[[SparkSession, Sequence[str], str], DataFrame]

SOURCE_FILE = "source_file"
UNREADABLE = "unreadable"

_MAX_REPORTED_MISMATCHES = 10
_CHUNK_BYTES = 1 << 20
# Estimated cost of opening a text file, in bytes read. Used to choose the number of partitions.
_HEAD_BYTES = 1 << 16
_FILE_CONTENT_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})

# RFC 4180 with a header that must match the schema. Spark reads a quoted empty field as null unless nullValue is
# overridden, so it is set to a sentinel with Unicode non-characters and only unquoted empty fields are null.
_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": "\ufdd0null\ufdd0",
}
# Match a line of quoted or unquoted fields, excluding characters that Spark parses differently in single-line mode.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"\r\n\x00]++|"")*+"|[^",\r\n\x00]*+)'
_CSV_RECORD_PATTERN = (
    rf"\A(?!\ufeff|[\x00-\x20]++\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
)
_SPLITTABLE_OPTIONS = {"dateFormat", "timestampFormat", "timeZone", "nullValue"}


class SchemaMismatchError(ValueError):
    """Raised when files do not match the declared schema."""


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: str, **options: str
) -> DataFrame:
    """Read UTF-8 CSV files, preserving whitespace, line breaks and the distinction between null and empty strings.

    Spark normalizes line breaks inside values unless ``lineSep`` is set, so it is detected from each header. A file
    larger than one split is read in parallel if it has one record per line; any other file is read by a single task.
    """
    max_partition_bytes = _get_max_partition_bytes(spark)

    def is_split_candidate(path: str) -> bool:
        filesystem, fs_path = resolve_arrow_filesystem(path)
        is_large = filesystem.get_file_info(fs_path).size > max_partition_bytes
        return (
            is_large
            and not path.endswith(".gz")
            and options.keys() <= _SPLITTABLE_OPTIONS
        )

    files_df = create_paths_df(spark, paths).select(
        "path",
        _apply_file_udf(is_split_candidate, "boolean").alias("may_split"),
        _apply_file_udf(_detect_line_ending).alias("ending"),
    )
    path_groups, dfs = defaultdict(list), []
    for file in files_df.collect():
        path_groups[file.may_split, file.ending].append(file.path)
    for (may_split, line_sep), group_paths in path_groups.items():
        for is_splittable, read_paths in (
            _group_by_splittability(spark, group_paths, line_sep)
            if may_split
            else [(False, group_paths)]
        ):
            read_options = {
                **_CSV_OPTIONS,
                "multiLine": str(not is_splittable),
                "lineSep": line_sep,
                **options,
            }
            dfs.append(_read_records(spark, read_paths, schema, "csv", read_options))
    return union_all(dfs)


def _group_by_splittability(
    spark: SparkSession, paths: Sequence[str], line_sep: str
) -> list[tuple[bool, list[str]]]:
    """Group files by whether every line is unambiguously one complete record, using a distributed scan."""
    lines_df = spark.read.text(_escape_globs(paths), lineSep=line_sep).select(
        "value", _file_path().alias("uri")
    )
    files_df = lines_df.groupBy("uri").agg(
        bool_and(col("value").rlike(_CSV_RECORD_PATTERN)).alias("is_splittable")
    )
    groups = files_df.groupBy("is_splittable").agg(collect_list("uri")).collect()
    return [(is_splittable, [*map(unquote, uris)]) for is_splittable, uris in groups]


def read_json_lines(
    spark: SparkSession, paths: Sequence[str], schema: str, **options: str
) -> DataFrame:
    """Read plain or gzipped JSON Lines files. A gzipped file is not splittable and is read by a single task."""
    return _read_records(spark, paths, schema, "json", options)


def read_json_documents(
    spark: SparkSession, paths: Sequence[str], schema: str, **options: str
) -> DataFrame:
    """Read multiline JSON files, each containing one record or an array of records."""
    return _read_records(spark, paths, schema, "json", {"multiLine": "true", **options})


def read_parquet(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read Parquet files, raising :class:`SchemaMismatchError` if any has a missing, extra or wrongly typed column."""
    expected_schema = StructType.fromDDL(schema)
    _validate_parquet_schemas(spark, paths, _column_types(expected_schema))
    df = spark.read.schema(expected_schema).parquet(*_escape_globs(paths))
    return df.withColumns(
        {UNREADABLE: lit(None).cast("string"), SOURCE_FILE: _file_path()}
    )


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``folder`` as ``(source_file, text)``. The text is unmodified, or null if not valid UTF-8.

    Spark's built-in file sources hold all paths on the driver and skip empty files. Here the listing stays distributed,
    and each task reads about one split's worth of data.
    """

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            filesystem, fs_path = resolve_arrow_filesystem(path)
            with filesystem.open_input_stream(fs_path, compression=None) as stream:
                records.append({"path": path, "content": stream.read()})
            if (
                buffered_bytes := buffered_bytes
                + len(path)
                + len(records[-1]["content"])
            ) >= _CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(records, _FILE_CONTENT_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _FILE_CONTENT_SCHEMA)

    files_df = list_folder(spark, folder)
    (total_cost_bytes,) = files_df.agg(F.sum(col("size") + _HEAD_BYTES)).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (total_cost_bytes or 0) // _get_max_partition_bytes(spark),
    )
    contents_df = (
        files_df.select("path")
        .repartition(num_partitions, "path")
        .mapInArrow(read_contents, "path string, content binary")
    )
    return contents_df.select(
        "path", try_validate_utf8(col("content").cast("string"))
    ).toDF(SOURCE_FILE, "text")


def _get_max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _read_records(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    file_format: str,
    options: dict[str, str],
) -> DataFrame:
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": UNREADABLE,
        "timeZone": "UTC",
        **options,
    }
    reader = spark.read.format(file_format).schema(f"{schema}, {UNREADABLE} string")
    reader = reader.options(**options).option("ignoreCorruptFiles", False)
    return reader.load(_escape_globs(paths)).withColumn(SOURCE_FILE, _file_path())


def _escape_globs(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def _file_path() -> Column:
    return col("_metadata.file_path")


def _column_types(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}


def _validate_parquet_schemas(
    spark: SparkSession, paths: Sequence[str], expected: set[str]
) -> None:
    """Validate each footer's schema on the executors, because a scan would silently fill missing columns with nulls."""

    def describe_mismatch(path: str) -> str | None:
        filesystem, fs_path = resolve_arrow_filesystem(path)
        try:
            actual = _column_types(
                from_arrow_schema(pq.read_schema(fs_path, filesystem=filesystem))
            )
        except (pa.ArrowInvalid, TypeError) as error:
            return f"{path} cannot be read: {error}"
        return (
            None
            if actual == expected
            else f"{path} lacks {sorted(expected - actual)}, has {sorted(actual - expected)}"
        )

    mismatches_df = _inspect_files(spark, paths, describe_mismatch).dropna()
    messages = [
        row.finding
        for row in mismatches_df.orderBy("path").take(_MAX_REPORTED_MISMATCHES)
    ]
    if messages:
        raise SchemaMismatchError(
            "Files do not fit the declared schema:\n" + "\n".join(messages)
        )


def _detect_line_ending(path: str) -> str:
    filesystem, fs_path = resolve_arrow_filesystem(path)
    with filesystem.open_input_stream(fs_path) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            if match := re.search(
                rb"\r\n?|\n", chunk + stream.read(1) if chunk.endswith(b"\r") else chunk
            ):
                return match[0].decode()
    return "\n"


def _inspect_files(
    spark: SparkSession, paths: Sequence[str], inspect_fn: Callable[[str], str | None]
) -> DataFrame:
    """Apply ``inspect_fn`` to each file on the executors and return ``(path, finding)`` rows."""
    return create_paths_df(spark, paths).withColumn(
        "finding", _apply_file_udf(inspect_fn)
    )


def _apply_file_udf(
    inspect_fn: Callable[[str], object], return_type: str = "string"
) -> Column:
    @pandas_udf(return_type)
    def inspect_udf(batch: pd.Series) -> pd.Series:
        return batch.map(inspect_fn)

    return inspect_udf.asNondeterministic()("path")


def damaged_archives(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Return ``{path: error}`` for gzip files that cannot be fully decompressed, such as truncated uploads."""

    def get_gzip_error(path: str) -> str | None:
        filesystem, fs_path = resolve_arrow_filesystem(path)
        try:
            with filesystem.open_input_stream(
                fs_path, compression=None
            ) as raw, gzip.open(raw) as stream:
                while stream.read(_CHUNK_BYTES):
                    continue
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            return str(error)
        return None

    gzip_paths = [path for path in paths if path.endswith(".gz")]
    return (
        dict(_inspect_files(spark, gzip_paths, get_gzip_error).dropna().collect())
        if gzip_paths
        else {}
    )
