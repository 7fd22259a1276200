"""Schema discovery and ingestion for a folder of SQLite files."""

import functools
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from strataloom.operators.catalog import profile_columns, run_readonly_sql
from strataloom.operators.relational import deduplicate, union_all
from strataloom.plans.questions import describe_database_for_prompt
from strataloom.runtime import materialize, materialize_with_metric, run_concurrently
from strataloom.sources.listing import list_folder
from strataloom.sources.sqlite import (
    ROWS_PER_SPLIT,
    SqliteSourceError,
    find_splits,
    read_splits,
    with_storage_classes,
)
from strataloom.sources.sqlite_files import TOO_LARGE_MESSAGE
from strataloom.sources.tables import write_table


@dataclass(frozen=True)
class DiscoveredDatabase:
    """Stored copies of the ``tables`` by name, their declared ``columns``, and the files with ``problems``.

    ``tables`` can be passed as the database to the catalog operators and ``answer_question``. ``description`` provides
    context for a model prompt: every table's columns, types and sample rows.
    """

    tables: dict[str, DataFrame]
    columns: DataFrame
    problems: DataFrame
    description: str

    def sql(self, statement: str) -> DataFrame:
        """Run a single read-only query that may reference only these tables."""
        return run_readonly_sql(statement, self.tables)

    def profile(self) -> DataFrame:
        """Return ``columns`` with exact row, null and distinct counts across all files."""
        counts = (
            profile_columns(table).withColumn("table_name", lit(name))
            for name, table in self.tables.items()
        )
        profiled = self.columns.join(union_all(counts), ["table_name", "column_pos"])
        return profiled.select(
            *self.columns.columns, "row_count", "null_count", "distinct_count"
        )


def open_sqlite_folder(
    spark: SparkSession,
    folder: str,
    output_folder: str,
    rows_per_split: int = ROWS_PER_SPLIT,
) -> DiscoveredDatabase:
    """Open all files under ``folder`` read-only, discover their tables, and copy the tables to ``output_folder``.

    Tables are merged by case-insensitive name. If their schemas differ, the one found in the most files is used;
    mismatched tables are skipped and listed in ``problems``, as are unreadable files. Raises ``SqliteSourceError`` if
    no table is found, or if a file is too large to open from its storage, even though it may be valid.
    """
    files = list_folder(spark, folder).repartition(
        spark.sparkContext.defaultParallelism
    )
    metrics = struct(
        count("predicate"),
        F.min(when(col("problem") == TOO_LARGE_MESSAGE, col("path"))),
    )
    splits, (split_count, oversized_path) = materialize_with_metric(
        find_splits(files, rows_per_split), metrics
    )
    if oversized_path is not None:
        raise SqliteSourceError(f"{oversized_path}: {TOO_LARGE_MESSAGE}")
    scanned = materialize(
        with_storage_classes(splits.filter("problem IS NULL"), split_count)
    )
    failed = splits.union(scanned).dropna(subset="problem")
    readable = scanned.join(failed, ["path", "table_name"], "left_anti").withColumn(
        "folded", lower("table_name")
    )

    schema_key = ["folded", "columns"]
    schema_counts = readable.groupBy(schema_key).agg(
        count_distinct("path").alias("files"),
        count("*").alias("splits"),
        F.min("table_name").alias("table_name"),
    )
    top_schemas = materialize(
        deduplicate(schema_counts, ["folded"], [desc("files"), "columns"])
    )
    mismatched = readable.join(top_schemas, schema_key, "left_anti").withColumn(
        "problem", lit("its columns differ")
    )
    rejected = (
        union_all([failed, mismatched])
        .select("path", "table_name", "problem")
        .distinct()
    )
    problems = write_table(rejected, f"{output_folder}/problems")

    valid_splits = readable.join(top_schemas, schema_key, "left_semi")
    storage_classes = defaultdict(dict)
    per_split = valid_splits.select("folded", posexplode("classes"), "columns")
    per_column = per_split.groupBy(
        "folded", "pos", expr("columns[pos].column_name")
    ).agg(bit_or("col"))
    for table_key, _, column_name, class_mask in sorted(per_column.collect()):
        storage_classes[table_key][column_name] = class_mask
    if not storage_classes:
        raise SqliteSourceError(
            f"No table was found in {folder}; see {output_folder}/problems."
        )

    def copy_table(index: int, table: Row) -> tuple[str, DataFrame]:
        df = read_splits(
            valid_splits.filter(col("folded") == table.folded),
            table.splits,
            storage_classes[table.folded],
        )
        return table.table_name, write_table(df, f"{output_folder}/tables/{index}")

    indexed_tables = enumerate(
        sorted(top_schemas.select("table_name", "folded", "splits").collect())
    )
    tables = dict(
        run_concurrently(
            spark, *(functools.partial(copy_table, *table) for table in indexed_tables)
        )
    )
    columns = top_schemas.select("table_name", posexplode("columns")).selectExpr(
        "table_name",
        "col.column_name",
        "pos + 1 AS column_pos",
        "col.declared_type",
        "col.is_primary_key",
    )
    return DiscoveredDatabase(
        tables, columns, problems, describe_database_for_prompt(tables)
    )
