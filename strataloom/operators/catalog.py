"""Read-only inspection of a database, represented as a mapping from table names to DataFrames."""

import functools
import threading
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from strataloom.operators.relational import union_all
from strataloom.runtime import run_concurrently, store
from strataloom.session import temporary_settings

Database = Mapping[str, DataFrame]

SAMPLE_ROWS = 3

_TYPES_BY_KIND = {
    "integer": IntegralType,
    "decimal": DecimalType,
    "float": FractionalType,
    "text": StringType | VarcharType | CharType,
    "timestamp": TimestampType | TimestampNTZType,
}

# Plan nodes that would let a query run an external script or invoke JVM methods.
_SIDE_EFFECT_CLASSES = (
    "org.apache.spark.sql.catalyst.plans.logical.ScriptTransformation",
    "org.apache.spark.sql.catalyst.expressions.CallMethodViaReflection",
    "org.apache.spark.sql.catalyst.expressions.TryReflect",
)
# Leaf plan nodes that read no data from outside the statement.
_SELF_CONTAINED_NODES = (
    "CTERelationRef",
    "UnionLoopRef",
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
)
_DISABLE_SQL_ON_FILES_CONF = {"spark.sql.runSQLOnFiles": "false"}
_analysis_lock = threading.Lock()


class RefusedStatementError(ValueError):
    """Raised when a statement is not a single read-only query."""


def quoted(name: str) -> str:
    """Quote a table or column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def catalog_database(spark: SparkSession, name: str) -> dict[str, DataFrame]:
    """Load a database's tables and permanent views from the Spark catalog."""
    table_names = [
        table.name for table in spark.catalog.listTables(name) if not table.isTemporary
    ]
    return {
        table_name: spark.table(f"{name}.{quoted(table_name)}")
        for table_name in table_names
    }


def for_each_table(
    database: Database, action: Callable[[str, DataFrame], Any]
) -> list[Any]:
    """Call ``action(name, table)`` concurrently for every table and return the results."""
    tasks = [functools.partial(action, name, table) for name, table in database.items()]
    return run_concurrently(get_database_session(database), *tasks)


def get_database_session(database: Database) -> SparkSession:
    """Return the SparkSession that the database's tables belong to."""
    if not database:
        raise ValueError("The database has no tables.")
    return next(iter(database.values())).sparkSession


def list_tables(database: Database) -> DataFrame:
    """Return ``(table_name, column_count, row_count)`` for every table."""
    return union_all(
        table.agg(
            lit(name.lower()).alias("table_name"),
            lit(len(table.columns)).alias("column_count"),
            count("*").alias("row_count"),
        )
        for name, table in database.items()
    )


def describe_tables(database: Database, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return each column's position, kind, null count and a JSON array of sample values."""
    return union_all(
        for_each_table(
            database, functools.partial(_describe_table, sample_rows=sample_rows)
        )
    )


def _describe_table(name: str, table: DataFrame, sample_rows: int) -> DataFrame:
    columns = [quoted(column) for column in table.columns]
    sample = table.selectExpr(
        *(f"to_json(array({column}))" for column in columns)
    ).take(sample_rows)
    sample_values = lit(
        [
            f"[{','.join(row[position][1:-1] for row in sample)}]"
            for position in range(len(columns))
        ]
    )
    null_counts = table.selectExpr(
        f"array({', '.join(f'count(*) - count({column})' for column in columns)}) AS nulls"
    )
    index = col("index")
    return null_counts.select(posexplode("nulls").alias("index", "null_count")).select(
        lit(name.lower()).alias("table_name"),
        lit([column.lower() for column in table.columns])[index].alias("column_name"),
        (index + 1).alias("column_pos"),
        lit([column_kind(field.dataType) for field in table.schema])[index].alias(
            "kind"
        ),
        "null_count",
        sample_values[index].alias("sample_values"),
    )


def column_kind(data_type: DataType) -> str:
    """Classify a type as ``integer``, ``decimal``, ``float``, ``text`` or ``timestamp``, falling back to its name."""
    return next(
        (
            kind
            for kind, types in _TYPES_BY_KIND.items()
            if isinstance(data_type, types)
        ),
        data_type.typeName(),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute exact ``(column_pos, row_count, null_count, distinct_count)`` statistics, scanning each column once.

    Columns of the same type are unpivoted into (position, value) pairs. Using multiple distinct counts in a single
    aggregation would instead hash a key as wide as the whole row for every value.
    """
    stack_args_by_type = defaultdict(list)
    for position, field in enumerate(table.schema, start=1):
        stack_args_by_type[field.dataType].append(f"{position}, {quoted(field.name)}")

    def count_values(stack_args: list[str]) -> DataFrame:
        unpivoted = table.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_pos, value)"
        )
        counts = unpivoted.groupBy("column_pos", "value").agg(count("*").alias("cells"))
        return counts.selectExpr("column_pos", "cells", "value IS NULL AS is_null")

    positions = table.sparkSession.range(1, len(table.columns) + 1, numPartitions=1)
    zero_counts = positions.selectExpr(
        "int(id) AS column_pos", "0L AS cells", "true AS is_null"
    )
    value_counts = union_all(
        [zero_counts, *map(count_values, stack_args_by_type.values())]
    )
    return value_counts.groupBy("column_pos").agg(
        F.sum("cells").alias("row_count"),
        F.sum(when(col("is_null"), col("cells"))).alias("null_count"),
        count_if(~col("is_null")).alias("distinct_count"),
    )


def find_join_keys(database: Database) -> DataFrame:
    """Find integer and text columns that share values with another table's candidate key, with overlap statistics.

    A candidate key is a column with no nulls or duplicates. The distinct values of all columns are combined into one
    DataFrame and self-joined once, so the cost does not grow with the number of column pairs.
    """
    columns, unpivoted_dfs = [], []
    for name, table in database.items():
        stack_args = []
        for field in table.schema:
            cast_templates = {
                "integer": "bigint({}), string(NULL)",
                "text": "bigint(NULL), string({})",
            }
            if (kind := column_kind(field.dataType)) in cast_templates:
                stack_args.append(
                    f"{len(columns)}, {cast_templates[kind].format(quoted(field.name))}"
                )
                columns.append([name.lower(), field.name.lower()])
        if stack_args:
            unpivoted_dfs.append(
                table.selectExpr(
                    f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (id, number, text)"
                )
            )
    if not unpivoted_dfs:
        raise ValueError("The database has no integer or text column.")

    value_counts = store(
        union_all(unpivoted_dfs)
        .groupBy("id", "number", "text")
        .agg(count("*").alias("rows"))
    )
    is_not_null = expr("number IS NOT NULL OR text IS NOT NULL")
    is_key = bool_and(is_not_null & (col("rows") == 1))
    stats_df = value_counts.groupBy("id").agg(
        count_if(is_not_null), F.sum(col("rows") * is_not_null.cast("int")), is_key
    )
    stats_by_id = {index: stats for index, *stats in stats_df.collect()}
    distinct_counts, row_counts, key_flags = zip(
        *(stats_by_id.get(i, (0, 0, False)) for i in range(len(columns))), strict=True
    )

    values = value_counts.filter(is_not_null).select(
        "id", "rows", struct("number", "text").alias("value")
    )
    key_values = values.filter(lit(list(key_flags))[col("id")]).selectExpr(
        "id AS key_id", "value"
    )
    matches = (
        values.join(key_values, "value").filter("id != key_id").groupBy("id", "key_id")
    )
    matches = matches.agg(
        count("*").alias("shared_values"), F.sum("rows").alias("matched_rows")
    )
    names = lit(columns)
    cardinalities = lit(list(distinct_counts)).cast("array<bigint>")
    column_id, key_id = col("id"), col("key_id")
    return matches.filter(names[column_id][0] != names[key_id][0]).select(
        names[column_id][0].alias("table_name"),
        names[column_id][1].alias("column_name"),
        names[key_id][0].alias("key_table"),
        names[key_id][1].alias("key_column"),
        cardinalities[column_id].alias("column_values"),
        cardinalities[key_id].alias("key_values"),
        "shared_values",
        (lit(list(row_counts))[column_id] - col("matched_rows")).alias("orphan_rows"),
        (
            col("shared_values")
            / (cardinalities[column_id] + cardinalities[key_id] - col("shared_values"))
        ).alias("overlap"),
    )


def preview(
    table: DataFrame, num_rows: int = 5, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the top ``num_rows`` rows by ``order_by`` without a full sort, or arbitrary rows if no order is given."""
    return (table.orderBy(*order_by) if order_by else table).limit(num_rows)


def run_readonly_sql(
    statement: str, database: Database, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a single read-only Spark SQL query against the database, binding ``:name`` markers to ``parameters``.

    The statement is parenthesized after CTEs that define the tables. Spark's grammar only allows a query in that
    position, so commands are rejected before they can execute. Queries that reference a file, or a table or view
    outside the database, are also rejected.
    """
    tables = {f"table_{index}": table for index, table in enumerate(database.values())}
    ctes = ", ".join(
        f"{_escape_braces(quoted(name))} AS (SELECT * FROM {{table_{index}}})"
        for index, name in enumerate(database)
    )
    query = f"WITH {ctes} (\n{_escape_braces(statement.strip().rstrip(';'))}\n)"
    try:
        with _analysis_lock, temporary_settings(
            get_database_session(database), _DISABLE_SQL_ON_FILES_CONF
        ):
            result = get_database_session(database).sql(
                query, dict(parameters or {}), **tables
            )
    except ParseException as error:
        raise RefusedStatementError(
            f"Not a single read-only query: {str(error).strip().splitlines()[0]}"
        ) from error
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        raise RefusedStatementError(
            f"A query may read only these tables: {', '.join(database)}"
        ) from error
    analyzed_plan = result._jdf.queryExecution().analyzed()
    if not _reads_only_database_views(analyzed_plan):
        raise RefusedStatementError(
            f"A query may read only these tables: {', '.join(database)}"
        )
    plan_json = analyzed_plan.toJSON()
    if any(
        f'"class":"{class_name}"' in plan_json for class_name in _SIDE_EFFECT_CLASSES
    ):
        raise RefusedStatementError(
            "A read-only query may not run scripts or call JVM methods."
        )
    return result


def _reads_only_database_views(node: JavaObject) -> bool:
    """Return whether a plan reads only the temporary views that ``SparkSession.sql`` creates for DataFrame arguments."""
    if node.nodeName() == "View":
        return node.desc().identifier().table().startswith("_pyspark_")
    if node.children().isEmpty() and node.nodeName() not in _SELF_CONTAINED_NODES:
        return False
    subplans = (
        plans.apply(index)
        for plans in (node.children(), node.subqueries())
        for index in range(plans.size())
    )
    return all(map(_reads_only_database_views, subplans))


def _escape_braces(text: str) -> str:
    """Escape braces so that ``SparkSession.sql`` does not treat them as format placeholders."""
    return text.replace("{", "{{").replace("}", "}}")
