"""Ingestion of files and databases into stored tables."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from strataloom.functions.text import is_blank
from strataloom.operators.lineage import lineage_steps, manifests_without_steps
from strataloom.operators.relational import lookup
from strataloom.runtime import materialize, materialize_with_count
from strataloom.sources import schemas
from strataloom.sources.files import (
    SOURCE_FILE,
    UNREADABLE,
    Reader,
    damaged_archives,
    read_json_documents,
    read_text_files,
)
from strataloom.sources.filesystem import Folder
from strataloom.sources.jdbc import Connection, read_jdbc
from strataloom.sources.listing import iter_path_chunks, list_folder, create_paths_df
from strataloom.sources.sqlite import read_sqlite
from strataloom.sources.tables import (
    APPEND,
    MERGE_AFTER,
    StoredTable,
    write_table,
    write_tables,
)


class FileSource(NamedTuple):
    """Reader and schema for the files in a landing folder."""

    reader: Reader
    schema: str


class InsertResult(NamedTuple):
    """Result of attempting to insert a batch into a table with a primary key."""

    offered_rows: int
    clashing_keys: int
    accepted: bool


def load_new_files(
    folder: str,
    source: FileSource,
    table: StoredTable,
    quarantine: StoredTable,
    label: str | None = None,
    files_per_write: int = 10_000,
) -> DataFrame:
    """Append the files under ``folder`` that have not yet been loaded into ``table``, and return the table.

    The file listing and the loaded paths are both tables, and only ``files_per_write`` new paths reach the driver at a
    time. A file counts as loaded once its rows are published, so a crash cannot duplicate or lose it, and a restart
    resumes with the remaining files. Unreadable records go to ``quarantine`` with their source file name; only batches
    that contain such records are parsed twice. A corrupt archive is recorded there and skipped entirely until it is
    redelivered intact. Archives are checked only after a write fails.
    """
    if table.has(label):
        return table.read()
    spark = table.spark
    load_log = StoredTable(
        spark, f"{table.path}/_loaded_files", compact_after=MERGE_AFTER
    )

    def load_batch(paths: list[str], write_label: str | None) -> None:
        records = source.reader(spark, paths, source.schema)
        metrics = Observation()
        readable = records.observe(metrics, count(UNREADABLE).alias("rejects")).filter(
            col(UNREADABLE).isNull()
        )
        staged = table.stage(readable.drop(UNREADABLE), APPEND, write_label)
        if metrics.get["rejects"]:
            _quarantine_once(records.filter(col(UNREADABLE).isNotNull()), quarantine)
        load_log.append(
            create_paths_df(spark, paths)
            .coalesce(1)
            .withColumn("load", lit(staged.number)),
            str(staged.number),
        )
        table.publish(staged)

    for chunk, is_last in iter_path_chunks(
        _filter_new_files(list_folder(spark, folder), load_log, table), files_per_write
    ):
        try:
            load_batch(chunk, label if is_last else None)
        except (PySparkException, Py4JJavaError):
            if not (corrupt := damaged_archives(spark, chunk)):
                raise
            errors = spark.createDataFrame(
                pa.table(
                    {UNREADABLE: list(corrupt.values()), SOURCE_FILE: list(corrupt)}
                )
            )
            _quarantine_once(
                spark.createDataFrame([], source.schema)
                .limit(0)
                .unionByName(errors, True),
                quarantine,
            )
            if valid_paths := [path for path in chunk if path not in corrupt]:
                load_batch(valid_paths, label if is_last else None)
    return create_if_absent(table, f"{source.schema}, {SOURCE_FILE} string")


def _filter_new_files(
    files: DataFrame, load_log: StoredTable, table: StoredTable
) -> DataFrame:
    if not load_log.exists():
        return files
    started_loads = {
        int(commit.label) for commit in load_log.commits() if commit.mode == APPEND
    }
    uncommitted_loads = started_loads - {commit.number for commit in table.commits()}
    loaded = load_log.read().filter(~col("load").isin(uncommitted_loads))
    # Normalize URIs without a host, which may be written with one slash or three.
    return files.join(
        loaded.select(regexp_replace("path", r"\A(\w+):///", "$1:/").alias("path")),
        "path",
        "left_anti",
    )


def _quarantine_once(rejects: DataFrame, quarantine: StoredTable) -> None:
    if quarantine.exists():
        quarantined = quarantine.read().select(SOURCE_FILE, UNREADABLE).distinct()
        rejects = lookup(rejects, quarantined, quarantined.columns, "left_anti").select(
            rejects.columns
        )
    quarantine.append(rejects)


def ingest_text_folder(
    spark: SparkSession, folder: str, output_folder: str
) -> DataFrame:
    """Store each file as a row of ``documents``, and list blank and non-UTF-8 files in ``rejected_files``.

    A top-level file such as ``17.txt`` uses its number as ``doc_id``; other files use a hash of their relative path.
    """
    relative_path = substr(SOURCE_FILE, lit(len(Folder(spark, folder).uri()) + 2))
    numeric_id = regexp_extract(
        relative_path, r"\A(0|-?[1-9][0-9]*)\.txt\z", 1
    ).try_cast("bigint")
    reason = when(col("text").isNull(), "not_utf8").when(is_blank(col("text")), "blank")
    files = materialize(
        read_text_files(spark, folder).withColumn("reason", reason).hint("rebalance")
    )
    documents = files.filter("reason IS NULL").select(
        coalesce(numeric_id, xxhash64(relative_path)).alias("doc_id"),
        "text",
        length("text").cast("bigint").alias("char_count"),
        SOURCE_FILE,
    )
    rejected = files.filter("reason IS NOT NULL").select(SOURCE_FILE, "reason")
    return write_tables(
        output_folder, {"documents": documents, "rejected_files": rejected}
    )["documents"]


def ingest_manifests(spark: SparkSession, folder: str, output_folder: str) -> DataFrame:
    """Load new lineage manifests from JSON files, report those without steps, and return the stored step table."""
    manifests = load_new_files(
        folder,
        FileSource(read_json_documents, schemas.MANIFESTS),
        StoredTable(spark, f"{output_folder}/manifests"),
        StoredTable(spark, f"{output_folder}/quarantine"),
    )
    tables = {
        "steps": lineage_steps(manifests),
        "manifests_without_steps": manifests_without_steps(manifests),
    }
    return write_tables(output_folder, tables)["steps"]


def gather_sqlite_table(
    spark: SparkSession,
    paths: Sequence[str],
    table: str,
    schema: str,
    output_folder: str,
    where: str | None = None,
) -> DataFrame:
    """Store the union of ``table`` across all the SQLite files, optionally filtered by ``where``."""
    return write_table(
        read_sqlite(spark, paths, table, schema, where=where), output_folder
    )


def copy_database_table(
    spark: SparkSession,
    connection: Connection,
    table: str,
    output_folder: str,
    split_by: str | None = None,
) -> DataFrame:
    """Copy a database table using parallel JDBC reads, range-partitioned on the integer column ``split_by``."""
    return write_table(read_jdbc(spark, connection, table, split_by), output_folder)


def create_if_absent(table: StoredTable, schema: str) -> DataFrame:
    """Create an empty table with ``schema`` if it does not exist, and return the table."""
    if not table.exists():
        table.append(
            table.spark.createDataFrame([], StructType.fromDDL(schema)).limit(0)
        )
    return table.read()


def insert_unique(
    table: StoredTable, schema: str, key: Sequence[str], batch: DataFrame
) -> InsertResult:
    """Create the table if absent and append ``batch``, or reject it if any key is null, repeated or already exists."""
    existing = create_if_absent(table, schema)
    batch, row_count = materialize_with_count(
        batch.select(existing.columns).to(existing.schema)
    )
    keys = batch.groupBy(*key).agg(count("*").alias("_offers"))
    is_invalid = greatest(col("_offers") > 1, *map(isnull, key))
    violations = (
        keys.filter(is_invalid)
        .union(keys.filter(~is_invalid).join(existing, list(key), "left_semi"))
        .count()
    )
    if not violations:
        table.append(batch)
    return InsertResult(row_count, violations, accepted=not violations)
