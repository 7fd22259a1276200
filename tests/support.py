"""Shared test helpers."""

import contextlib
import json
import math
import os
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_sample_data_dir() -> str:
    """Return the path to a small dataset, preferring the variant with extra nulls and duplicates if present."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return str(root / "odd" if (root / "odd").is_dir() else root / "sf0.01")


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-10 00:00 UTC."""
    return datetime(2024, 1, 10, tzinfo=UTC) + timedelta(
        minutes=minutes, **timedelta_kwargs
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = table(spark, f"place int, value {data_type}", list(enumerate(values)))
    results = df.select("place", function(col("value")).alias("result")).toArrow()
    return results.sort_by("place")["result"].to_pylist()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextlib.contextmanager
def measured(spark: SparkSession, folder: str) -> Iterator[SimpleNamespace]:
    """Capture ``jobs``, ``rows_read`` and ``rows_shuffled`` metrics for a block, using an event log in ``folder``."""
    sc = spark._jsc.sc()
    log_dir = Path(tempfile.mkdtemp(dir=folder, prefix="_events"))
    metrics = SimpleNamespace()
    conf = sc.conf().clone().set("spark.eventLog.compress", "false")
    listener = getattr(spark._jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        "test",
        sc.applicationAttemptId(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
        conf,
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = [
        json.loads(line)
        for path in log_dir.glob("*/events_*")
        for line in path.read_bytes().splitlines()
    ]
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    metrics.jobs = sum(event["Event"] == "SparkListenerJobStart" for event in events)
    metrics.rows_read = sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics
    )
    metrics.rows_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def run_duckdb(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_duckdb` as a list of tuples."""
    return _to_tuples(run_duckdb(statement, data_dir))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result, ignoring row order and floating-point rounding."""
    actual = _normalize_for_comparison(df.toArrow())
    expected = _normalize_for_comparison(run_duckdb(statement, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- expected ---\n{expected.schema}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    if not actual.drop_columns(float_cols).equals(expected.drop_columns(float_cols)):
        left, right = (
            Counter(_to_tuples(result.drop_columns(float_cols)))
            for result in (actual, expected)
        )
        raise AssertionError(
            f"unexpected: {list(left - right)[:3]}\nmissing: {list(right - left)[:3]}"
        )
    for name in float_cols:
        for left, right in zip(
            actual[name].to_pylist(), expected[name].to_pylist(), strict=True
        ):
            assert repr(left) == repr(right) or math.isclose(
                left, right, rel_tol=1e-9
            ), (name, left, right)


def _normalize_for_comparison(result: pa.Table) -> pa.Table:
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in result.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return result.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def _to_tuples(result: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in result.columns), strict=True))
