"""Tests for SQLite range partitioning, predicate pushdown and edge cases. All rows and invalid bytes are synthetic."""

import contextlib
import sqlite3
from collections import Counter

import pytest

from strataloom.plans.discovery import open_sqlite_folder
from strataloom.sources import sqlite_files
from strataloom.sources.sqlite import SqliteSourceError, read_sqlite
from tests.support import to_multiset, get_final_plan, measured, table

SCHEMA = "shop string, n bigint, day string, amount double"
SHOPS = ["", "a", "B", "it's", "zero\0byte", "zeros\0\0", "é", "🔧"]
ROWS = [
    (shop, n, f"{2020 + n % 7}-01-01", n / 4 if n % 5 else None)
    for shop in SHOPS
    for n in range(50)
]


def create_database(path, script, rows=()):
    with contextlib.closing(sqlite3.connect(path)) as connection, connection:
        connection.executescript(script)
        for row in rows:
            connection.execute("INSERT INTO sales VALUES (?, ?, ?, ?)", row)
    return str(path)


@pytest.fixture
def sales(tmp_path):
    columns = (
        "shop TEXT COLLATE NOCASE, n INT, day DATE, amount REAL, PRIMARY KEY (shop, n)"
    )
    return [
        create_database(
            tmp_path / "sales.db", f"CREATE TABLE sales ({columns}) WITHOUT ROWID", ROWS
        )
    ]


def test_without_rowid_table_is_evenly_range_partitioned_by_primary_key(spark, sales):
    df = read_sqlite(spark, sales, "sales", SCHEMA, rows_per_split=80).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = to_multiset(df)
    assert Counter(row[:-1] for row in actual.elements()) == Counter(ROWS)
    assert Counter(row[-1] for row in actual) == dict.fromkeys(range(5), 80)


@pytest.mark.parametrize(
    ("where", "rows_from_sqlite"),
    [
        (
            "n IN (1, 2, 5) AND amount IS NOT NULL AND NOT amount = 0.5 AND shop >= 'a' AND NOT shop LIKE 'zero%'",
            4,
        ),
        (
            "day < '2023' AND n % 2 = 0 AND shop IN ('b', 'é') AND amount < double('NaN')",
            40,
        ),
    ],
    ids=["all pushed", "some left to Spark"],
)
def test_predicate_pushdown_preserves_spark_semantics(
    spark, folder, sales, where, rows_from_sqlite
):
    with measured(spark, folder) as metrics:
        df = read_sqlite(spark, sales, "sales", SCHEMA, where=where)
    assert (
        to_multiset(df) == to_multiset(table(spark, SCHEMA, ROWS).filter(where))
        and metrics.rows_read == rows_from_sqlite
    )


def test_empty_file_list_returns_no_rows(spark):
    assert read_sqlite(spark, [], "sales", SCHEMA).count() == 0


def test_discovery_handles_large_integers_invalid_utf8_and_mixed_case_table_names(
    spark, tmp_path
):
    (landing_dir := tmp_path / "landing").mkdir()
    values = "(9007199254740993, 1, CAST(x'ff41' AS TEXT)), (9007199254740992, 2.5, CAST(x'fe41' AS TEXT))"
    create_database(
        landing_dir / "a.db",
        f"CREATE TABLE Sales (id NUMERIC, size, note TEXT); INSERT INTO Sales VALUES {values}",
    )
    script = "CREATE TABLE sales (id NUMERIC, size, note TEXT); INSERT INTO sales VALUES (0.1 + 0.2, NULL, 'é')"
    create_database(landing_dir / "b.db", script)
    database = open_sqlite_folder(
        spark, str(landing_dir), str(tmp_path / "copy"), rows_per_split=1
    )
    (float_id, *rest), *large_int_rows = sorted(
        to_multiset(database.sql("SELECT * FROM sales"))
    )
    assert large_int_rows == [
        ("9007199254740992", 2.5, r"\xfeA"),
        ("9007199254740993", 1.0, r"\xffA"),
    ]
    assert (float(float_id), *rest) == (0.1 + 0.2, None, "é") and not to_multiset(
        database.problems
    )


def test_discovery_raises_on_oversized_file(spark, tmp_path, sales, monkeypatch):
    monkeypatch.setattr(sqlite_files, "_is_mounted", lambda path: False)
    monkeypatch.setattr(sqlite_files, "_MOST_BYTES_IN_MEMORY", 100)
    with pytest.raises(SqliteSourceError, match="sales.db: too large"):
        open_sqlite_folder(spark, str(tmp_path), str(tmp_path / "copy"))


def test_small_files_are_coalesced_and_profiled_without_expand(spark, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    script = "CREATE TABLE sales (shop TEXT, n INTEGER, day TEXT, amount); CREATE TABLE notes (note TEXT)"
    for i in range(20):
        rows = [("a", i, None, 0.0), ("A", i, None, -0.0), ("", None, None, 1.5)]
        create_database(landing_dir / f"{i}.db", script, rows)
    database = open_sqlite_folder(spark, str(landing_dir), str(tmp_path / "copy"))
    expected = [
        ("shop", 60, 0, 3),
        ("n", 60, 20, 20),
        ("day", 60, 60, 0),
        ("amount", 60, 0, 2),
        ("note", 0, 0, 0),
    ]
    assert to_multiset(
        database.profile(), "column_name", "row_count", "null_count", "distinct_count"
    ) == Counter(expected)
    assert (
        len(database.tables["sales"].inputFiles())
        <= spark.sparkContext.defaultParallelism
    )
    assert "Expand" not in get_final_plan(database.profile())
