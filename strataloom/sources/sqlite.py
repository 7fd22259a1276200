"""Discover and read tables across many SQLite files. Files are opened read-only and only on executors."""

import json
import math
import sqlite3
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from strataloom.runtime import store
from strataloom.session import temporary_settings
from strataloom.sources.listing import create_paths_df
from strataloom.sources.sqlite_files import (
    fetch_batches,
    identifier,
    build_range_predicates,
    open_database,
)
from strataloom.sources.sqlite_source import SqliteDataSource

ROWS_PER_SPLIT = 1_000_000

_SPLITS_PER_TASK = 16
_SPLITS_SCHEMA = """path string, table_name string,
    columns array<struct<column_name: string, declared_type: string, is_primary_key: boolean>>,
    predicate string, classes array<int>, problem string"""
_USER_TABLES_SQL = r"SELECT name FROM sqlite_master WHERE type = 'table' AND name NOT LIKE 'sqlite\_%' ESCAPE '\'"
_PUSHDOWN_SETTINGS = {"spark.sql.python.filterPushdown.enabled": "true"}

# Bit flags for SQLite storage classes. A wide integer is outside the range that a double represents exactly.
_INTEGER = 1
_WIDE_INTEGER = 2
_REAL = 4
_TEXT = 8
_BLOB = 16


class SqliteSourceError(ValueError):
    """Raised when a file is missing, is not a database, cannot be opened, or lacks the table or a declared column."""


def read_sqlite(
    spark: SparkSession,
    paths: Sequence[str],
    table: str,
    schema: str,
    rows_per_split: int = ROWS_PER_SPLIT,
    where: Column | str | None = None,
) -> DataFrame:
    """Read the declared columns of ``table`` from all files, optionally filtered by ``where``.

    Executors first validate each file and split it into key ranges of ``rows_per_split`` rows, so a large file is read
    in parallel. This requires a mounted file system; a file on other storage is loaded into memory as a single split,
    or rejected if it is larger than 256 MiB.

    Comparisons, IN lists, null checks and substring matches in ``where`` are pushed down to SQLite, which can use its
    indexes. Filtered reads are materialized immediately, because Spark would otherwise reuse the pushed filters for
    other queries on the same DataFrame.
    """
    select_sql = f"SELECT {', '.join(map(identifier, StructType.fromDDL(schema).names))} FROM {identifier(table)}"

    def plan_splits(connection: sqlite3.Connection, file: dict) -> list[dict]:
        connection.execute(f"{select_sql} WHERE 0")
        return [
            {"predicate": predicate}
            for predicate in build_range_predicates(
                connection, file["path"], table, rows_per_split
            )
        ]

    splits = (
        _inspect_databases(create_paths_df(spark, paths), plan_splits)
        .select("path", "predicate", "problem")
        .collect()
    )
    if errors := [
        f"{split.path}: {split.problem}" for split in splits if split.problem
    ]:
        raise SqliteSourceError(f"Cannot read table {table!r} from {min(errors)}")
    spark.dataSource.register(SqliteDataSource)
    reader = spark.read.format(SqliteDataSource.name()).schema(schema)
    reader = reader.options(
        table=table,
        splits=json.dumps([split[:2] for split in splits]),
        pushdown=where is not None,
    )
    if where is None:
        return reader.load()
    with temporary_settings(spark, _PUSHDOWN_SETTINGS):
        return store(reader.load().filter(where))


def find_splits(files_df: DataFrame, rows_per_split: int = ROWS_PER_SPLIT) -> DataFrame:
    """Return ``(path, table_name, columns, predicate, problem)`` for every key range of every table in the files.

    ``columns`` holds ``(column_name, declared_type, is_primary_key)`` structs. An unreadable file produces one row with
    the error in ``problem``. Views and SQLite's internal tables are skipped.
    """

    def iter_table_splits(connection: sqlite3.Connection, file: dict) -> Iterator[dict]:
        for (table,) in connection.execute(_USER_TABLES_SQL).fetchall():
            column_info = connection.execute(
                "SELECT name, type, pk FROM pragma_table_xinfo(?) WHERE hidden != 1",
                (table,),
            )
            columns = [
                (name, declared_type, pk_position > 0)
                for name, declared_type, pk_position in column_info
            ]
            for predicate in build_range_predicates(
                connection, file["path"], table, rows_per_split
            ):
                yield {"table_name": table, "columns": columns, "predicate": predicate}

    return _inspect_databases(files_df.select("path"), iter_table_splits)


def with_storage_classes(splits_df: DataFrame, num_splits: int) -> DataFrame:
    """Populate each split's ``classes`` with a bitmask of the storage classes found in each column.

    SQLite is dynamically typed, so any column can hold values of any type.
    """

    def scan_storage_classes(connection: sqlite3.Connection, split: dict) -> list[dict]:
        mask_exprs = (
            f"ifnull(sum(DISTINCT {_storage_class_sql(identifier(column['column_name']))}), 0)"
            for column in split["columns"]
        )
        query = f"SELECT {', '.join(mask_exprs)} FROM {identifier(split['table_name'])} WHERE {split['predicate']}"
        return [{"classes": connection.execute(query).fetchone()}]

    return _inspect_databases(
        _repartition_splits(splits_df, num_splits), scan_storage_classes
    )


def read_splits(
    splits_df: DataFrame, num_splits: int, storage_classes: Mapping[str, int]
) -> DataFrame:
    """Read one table from its splits, given each column's storage class bitmask across all splits.

    Each column gets the narrowest Spark type that holds all its values losslessly: bigint, double, string or binary.
    """
    fields, select_exprs = [], []
    for name, class_mask in storage_classes.items():
        column = identifier(name)
        is_numeric = 0 < class_mask < _REAL | _WIDE_INTEGER
        # A plain cast would keep only 15 significant digits of a REAL.
        quote_reals = class_mask & _REAL and not is_numeric
        value_expr = (
            f"iif(typeof({column}) = 'real', quote({column}), {column})"
            if quote_reals
            else column
        )
        if is_numeric:
            sqlite_type, spark_type = (
                ("real", DoubleType())
                if class_mask & _REAL
                else ("integer", LongType())
            )
        else:
            sqlite_type, spark_type = (
                ("blob", BinaryType()) if class_mask & _BLOB else ("text", StringType())
            )
        fields.append(StructField(name, spark_type))
        select_exprs.append(f"CAST({value_expr} AS {sqlite_type})")
    arrow_schema = to_arrow_schema(StructType(fields))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            query = f"SELECT {', '.join(select_exprs)} FROM {identifier(split['table_name'])} WHERE {split['predicate']}"
            with open_database(split["path"]) as connection:
                yield from fetch_batches(connection, query, arrow_schema)

    return _repartition_splits(splits_df, num_splits).mapInArrow(
        read_partition, StructType(fields)
    )


def _repartition_splits(splits_df: DataFrame, num_splits: int) -> DataFrame:
    """Distribute splits across partitions, packing several into each once all cores are in use.

    This avoids creating a task and an output file for every small input file.
    """
    parallelism = splits_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * math.ceil(
        num_splits / parallelism / _SPLITS_PER_TASK
    )
    return splits_df.repartition(max(min(num_splits, num_partitions), 1))


def _storage_class_sql(column: str) -> str:
    integer_expr = (
        f"iif({column} BETWEEN {-(2**53)} AND {2**53}, {_INTEGER}, {_WIDE_INTEGER})"
    )
    other_cases = (
        f"WHEN 'real' THEN {_REAL} WHEN 'text' THEN {_TEXT} WHEN 'blob' THEN {_BLOB}"
    )
    return f"CASE typeof({column}) WHEN 'integer' THEN {integer_expr} {other_cases} END"


def _inspect_databases(
    df: DataFrame,
    inspect_fn: Callable[[sqlite3.Connection, dict], Iterator[dict] | list[dict]],
) -> DataFrame:
    """Merge each row with each result of ``inspect_fn`` on the database at ``path``, recording errors in ``problem``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SPLITS_SCHEMA))

    def inspect_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            try:
                with open_database(row["path"]) as connection:
                    results = list(inspect_fn(connection, row))
            except (sqlite3.DatabaseError, FileNotFoundError) as error:
                results = [{"problem": str(error)}]
            yield pa.RecordBatch.from_pylist(
                [row | result for result in results], arrow_schema
            )

    return df.mapInArrow(inspect_partition, _SPLITS_SCHEMA)
