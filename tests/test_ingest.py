"""Tests for file and database ingestion. The corrupt records and credentials are synthetic."""

import contextlib
import csv
import gzip
import json
import random
import sqlite3
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strataloom.operators.catalog import RefusedStatementError
from strataloom.plans import ingest
from strataloom.plans.discovery import open_sqlite_folder
from strataloom.sources import files
from strataloom.sources.sqlite import SqliteSourceError, read_sqlite
from strataloom.sources.tables import StoredTable
from tests.support import at, to_multiset, table


@pytest.fixture
def landing(tmp_path):
    path = tmp_path / "landing zone"
    path.mkdir()
    return path


@pytest.fixture
def load(spark, folder, landing):
    def run_load(reader, schema, files_per_write=100, **options):
        bronze = StoredTable(spark, f"{folder}/bronze", **options)
        quarantine = StoredTable(spark, f"{folder}/rejects")
        source = ingest.FileSource(reader, schema)
        return ingest.load_new_files(
            str(landing), source, bronze, quarantine, files_per_write=files_per_write
        )

    return run_load


def get_source_file_names(df):
    return sorted(
        Path(path).name for (path,) in to_multiset(df, "source_file").elements()
    )


def test_csv_values_round_trip_exactly(landing, load):
    rng = random.Random(3)
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "\t",
        "é",
        "#",
        "🔧",
        "null",
        "'",
    ]
    values = [
        None,
        "",
        "007",
        *("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(3_000)),
    ]
    rows = [(value, rng.choice(values[:5] + values[-5:])) for value in values]
    for name, line_end in (("unix.csv", "\n"), ("windows [1].csv", "\r\n")):
        with open(landing / name, "w", newline="", encoding="utf-8") as stream:
            csv.writer(
                stream, quoting=csv.QUOTE_NOTNULL, lineterminator=line_end
            ).writerows([("a", "b"), *rows])
    assert to_multiset(load(files.read_csv, "a string, b string"), "a", "b") == Counter(
        rows * 2
    )


def test_malformed_csv_records_are_quarantined_once_even_after_a_crash(
    spark, folder, landing, load
):
    def simulate_crash(df):
        raise InterruptedError

    (landing / "dump.csv").write_text(
        "id,seen\n1,2024-01-10T00:00:00.000001Z\n2,yesterday\n3\n4,2024-01-10 00:01:00\n"
    )
    with pytest.raises(InterruptedError):
        load(files.read_csv, "id string, seen timestamp", audit=simulate_crash)
    loaded_df = load(files.read_csv, "id string, seen timestamp")
    assert to_multiset(loaded_df, "id", "seen") == Counter(
        [("1", at(microseconds=1)), ("4", at(1))]
    )
    rejected_df = StoredTable(spark, f"{folder}/rejects").read()
    assert to_multiset(rejected_df, "unreadable") == Counter([("2,yesterday",), ("3",)])
    assert get_source_file_names(rejected_df) == ["dump.csv", "dump.csv"]


def test_csv_header_schema_mismatch_fails_the_load(landing, load):
    (landing / "dump.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="dump.csv"):
        load(files.read_csv, "a string, b string")


def test_json_lines_are_loaded_once_per_file_with_nested_values_as_strings(
    spark, folder, landing, load
):
    schema = "id bigint, specs string"
    assert load(files.read_json_lines, schema).isEmpty()
    (landing / "a.json.gz").write_bytes(
        gzip.compress(b'{"id":1,"specs":{"price":1.10}}\n{"id":2,"spe\n{"id":"x"}\n')
    )
    load(files.read_json_lines, schema)
    (landing / "day=2").mkdir()
    (landing / "day=2" / "b%41.json").write_text('{"id":3,"specs":""}\n{"id":4}\n')
    for _ in range(2):
        loaded_df = load(files.read_json_lines, schema)
        assert to_multiset(loaded_df, "id", "specs") == Counter(
            [(1, '{"price":1.10}'), (3, ""), (4, None)]
        )
    assert get_source_file_names(StoredTable(spark, f"{folder}/rejects").read()) == [
        "a.json.gz",
        "a.json.gz",
    ]


@pytest.mark.parametrize(
    "columns",
    [{"a": [1]}, {"a": [1], "b": [2]}, {"a": [1], "b": ["x"], "c": [3]}, None],
)
def test_corrupt_or_schema_mismatched_parquet_files_are_rejected(
    spark, folder, landing, load, columns
):
    pq.write_table(pa.table({"b": ["x"], "a": [1]}), landing / "good.parquet")
    assert to_multiset(
        load(files.read_parquet, "a bigint, b string"), "a", "b"
    ) == Counter([(1, "x")])
    if columns is None:
        (landing / "bad.parquet").write_text("not Parquet at all")
    else:
        pq.write_table(pa.table(columns), landing / "bad.parquet")
    with pytest.raises(files.SchemaMismatchError, match="bad.parquet"):
        load(files.read_parquet, "a bigint, b string")
    assert StoredTable(spark, f"{folder}/bronze").read().count() == 1


def test_text_ingestion_preserves_content_and_rejects_blank_or_non_utf8_files(
    spark, folder, landing
):
    text = "\ufeff e\u0301\r\n\rend \n"
    (landing / "deep").mkdir()
    contents = {
        "-7.txt": text.encode(),
        "deep/2.txt": b"",
        "3.txt": "\xa0\n".encode(),
        "4.txt": b"\xff",
    }
    contents |= dict.fromkeys(["deep/-7.txt", "-07.txt", "-7.md"], b"a namesake")
    for name, content in contents.items():
        (landing / name).write_bytes(content)
    documents_df = ingest.ingest_text_folder(spark, str(landing), folder)
    assert len(to_multiset(documents_df, "doc_id")) == 4
    assert (
        to_multiset(documents_df, "doc_id", "text", "char_count")[-7, text, len(text)]
        == 1
    )
    rejected_df = StoredTable(spark, f"{folder}/rejected_files").read()
    reasons = sorted(
        (Path(path).name, reason) for path, reason in rejected_df.collect()
    )
    assert reasons == [("2.txt", "blank"), ("3.txt", "blank"), ("4.txt", "not_utf8")]


def test_text_files_are_partitioned_by_size_without_listing_paths_in_the_plan(
    spark, landing, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    assert not to_multiset(files.read_text_files(spark, str(landing)))
    texts = {f"{n} [é]%20#?.txt": "word " * 1_000 * n for n in range(40)} | {
        "plain.gz": "x" * 2_000_000
    }
    for name, text in texts.items():
        (landing / name).write_text(text)
    df = files.read_text_files(spark, str(landing))
    assert not df.inputFiles() and df.rdd.getNumPartitions() == 8
    assert to_multiset(df) == Counter(
        (f"file:{landing}/{name}", text) for name, text in texts.items()
    )


def test_missing_folder_error_includes_folder_name(spark, folder):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingest.ingest_text_folder(spark, f"{folder}/nowhere", folder)


def test_manifests_without_steps_and_malformed_files_are_reported(
    spark, folder, landing
):
    manifests = [
        {"manifest_id": 1, "lineage": [None, {"step_id": 9, "attributes": [None, {}]}]},
        {"manifest_id": 2},
    ]
    (landing / "several.json").write_text(json.dumps(manifests, indent=2))
    (landing / "single.json").write_text(
        json.dumps({"manifest_id": 3, "lineage": [None]}, indent=2)
    )
    (landing / "broken.json").write_text(
        '[{"manifest_id": 4, "lineage": [{"step_id": 1}]},\n{"manifest_id": 5, "lin'
    )
    steps_df = ingest.ingest_manifests(spark, str(landing), folder)
    assert to_multiset(
        steps_df, "manifest_id", "step_pos", "step_id", "mapping_count"
    ) == Counter([(1, 2, 9, 2)])
    assert set(
        to_multiset(
            StoredTable(spark, f"{folder}/manifests_without_steps").read(),
            "manifest_id",
        )
    ) == {(2,), (3,)}
    assert set(
        get_source_file_names(StoredTable(spark, f"{folder}/quarantine").read())
    ) == {"broken.json"}


def create_sqlite_file(path, rows, table_options=""):
    with contextlib.closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            f'CREATE TABLE "my sales" (id INTEGER PRIMARY KEY, name TEXT, amount REAL) {table_options}'
        )
        connection.executemany('INSERT INTO "my sales" VALUES (?, ?, ?)', rows)
    return str(path)


def test_sqlite_files_are_partitioned_read_once_and_left_unchanged(spark, landing):
    sparse_id_rows = [
        (-(2**63), "", None),
        (2**63 - 1, None, 0.1),
        *((n**3, f"é{n}", float(n)) for n in range(20)),
    ]
    paths = [
        create_sqlite_file(landing / "a?.db", sparse_id_rows),
        create_sqlite_file(landing / "b.db", [(5, "x", 1.0)], "WITHOUT ROWID"),
        create_sqlite_file(landing / "c.db", []),
    ]
    original_contents = {path: path.read_bytes() for path in landing.iterdir()}
    df = read_sqlite(
        spark,
        paths,
        "my sales",
        "id bigint, name string, amount double",
        rows_per_split=5,
    )
    assert (
        to_multiset(df) == Counter([*sparse_id_rows, (5, "x", 1.0)])
        and df.rdd.getNumPartitions() == 7
    )
    assert {path: path.read_bytes() for path in landing.iterdir()} == original_contents


@pytest.mark.parametrize(
    ("name", "source", "schema", "complaint"),
    [
        ("gone.db", "my sales", "id bigint", "no such file"),
        ("a.db", "other", "id bigint", "no such table"),
        ("a.db", "my sales", "colour string", "no such column"),
    ],
)
def test_sqlite_errors_report_missing_file_table_or_column(
    spark, landing, name, source, schema, complaint
):
    create_sqlite_file(landing / "a.db", [])
    with pytest.raises(SqliteSourceError, match=complaint):
        read_sqlite(spark, [str(landing / name)], source, schema)
    assert [path.name for path in landing.iterdir()] == ["a.db"]


def test_insert_unique_rejects_entire_batch_on_duplicate_or_null_key(spark, folder):
    target_table = StoredTable(spark, folder)
    schema = "id int, name string"
    batches = [
        [(1, "a"), (1, "a"), (2, "b")],
        [(1, "a"), (2, "b")],
        [],
        [(2, "c"), (2, "d"), (3, "e")],
        [(None, "f")],
    ]
    results = [
        ingest.insert_unique(target_table, schema, ["id"], table(spark, schema, batch))
        for batch in batches
    ]
    assert results == [
        (3, 1, False),
        (2, 0, True),
        (0, 0, True),
        (3, 1, False),
        (1, 1, False),
    ]
    assert to_multiset(target_table.read()) == Counter(batches[1])


def test_truncated_archive_is_quarantined_once_and_loaded_after_redelivery(
    spark, folder, landing, load
):
    archive = gzip.compress("".join(f'{{"id": {i}}}\n' for i in range(5_000)).encode())
    (landing / "whole.json.gz").write_bytes(archive)
    (landing / "cut.json.gz").write_bytes(archive[: len(archive) // 2])
    for _ in range(2):
        assert Counter(
            get_source_file_names(load(files.read_json_lines, "id int"))
        ) == {"whole.json.gz": 5_000}
    assert get_source_file_names(StoredTable(spark, f"{folder}/rejects").read()) == [
        "cut.json.gz"
    ]
    (landing / "cut.json.gz").write_bytes(archive)
    assert load(files.read_json_lines, "id int").count() == 10_000


def test_sqlite_discovery_builds_database_and_reports_incompatible_files(
    spark, folder, landing
):
    items_ddl = (
        "CREATE TABLE items (id INTEGER PRIMARY KEY AUTOINCREMENT, price REAL, any);"
    )
    scripts = {
        "a.db": f"{items_ddl} INSERT INTO items VALUES (1, 0.0, 5), (2, -0.0, NULL); CREATE VIEW v AS SELECT 1",
        "b.db": f"""{items_ddl} INSERT INTO items VALUES (1, 2, 'x'); CREATE TABLE "a b.c" ("order" INT, "d`e" TEXT)""",
        "c.db": "CREATE TABLE items (id TEXT); INSERT INTO items VALUES ('other')",
    }
    for name, script in scripts.items():
        with contextlib.closing(sqlite3.connect(landing / name)) as connection:
            connection.executescript(script)
    (landing / "notes.txt").write_text("not a database at all")
    original_contents = {path: path.read_bytes() for path in landing.iterdir()}

    database = open_sqlite_folder(spark, str(landing), f"{folder}/copy")
    assert sorted(to_multiset(database.profile()).elements()) == [
        ("a b.c", "d`e", 2, "TEXT", False, 0, 0, 0),
        ("a b.c", "order", 1, "INT", False, 0, 0, 0),
        ("items", "any", 3, "", False, 3, 1, 2),
        ("items", "id", 1, "INTEGER", True, 3, 0, 2),
        ("items", "price", 2, "REAL", False, 3, 0, 2),
    ]
    assert {
        Path(path).name: name for path, name, _ in to_multiset(database.problems)
    } == {"c.db": "items", "notes.txt": None}
    assert "Table items (id bigint, price double, any string)" in database.description
    assert database.sql("SELECT sum(price) FROM items").first()[0] == 2
    with pytest.raises(RefusedStatementError):
        database.sql("SELECT * FROM v")
    assert {path: path.read_bytes() for path in landing.iterdir()} == original_contents


def test_files_load_in_bounded_batches_and_resume_after_failure(landing, load):
    def flaky_reader(spark, paths, schema):
        batch_sizes.append(len(paths))
        if len(batch_sizes) == 2:
            raise InterruptedError
        return files.read_json_lines(spark, paths, schema)

    for i in range(25):
        (folder := landing / f"_day={i % 2}" / str(i % 3)).mkdir(
            parents=True, exist_ok=True
        )
        (folder / f"{i}.json").write_text(f'{{"id": {i}}}')
    for ignored_name in ("_temporary", ".hidden.json", "26.json._COPYING_"):
        (landing / ignored_name).write_text('{"id": -1}')
    batch_sizes = []
    with pytest.raises(InterruptedError):
        load(flaky_reader, "id int", files_per_write=10)
    for _ in range(2):
        assert to_multiset(load(flaky_reader, "id int", files_per_write=10), "id") == {
            (i,): 1 for i in range(25)
        }
    assert batch_sizes == [10, 10, 10, 5]


def test_large_csv_file_is_split_unless_it_has_a_quoted_line_break(
    spark, landing, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "8000"})
    rng, fragments = random.Random(6), [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\t",
        "é",
        "#",
        "🔧",
        "null",
    ]
    values = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(2_000)),
    ]
    single_line_rows = [(value, rng.choice(values[:4])) for value in values]
    for name, rows, line_end in (
        ("a [1]%20.csv", single_line_rows, "\r\n"),
        ("b.csv", [*single_line_rows, ("x\ny", "z")], "\n"),
    ):
        with open(landing / name, "w", newline="", encoding="utf-8") as stream:
            csv.writer(
                stream, quoting=csv.QUOTE_NOTNULL, lineterminator=line_end
            ).writerows([("a", "b"), *rows])
        df = files.read_csv(spark, [str(landing / name)], "a string, b string")
        assert to_multiset(df, "a", "b") == Counter(rows) and (
            df.rdd.getNumPartitions() > 1
        ) == (rows is single_line_rows)


def test_valid_archive_loads_without_a_separate_integrity_check(
    landing, load, monkeypatch
):
    monkeypatch.setattr(ingest, "damaged_archives", None)
    (landing / "a.json.gz").write_bytes(gzip.compress(b'{"id": 1}'))
    assert to_multiset(load(files.read_json_lines, "id int"), "id") == {(1,): 1}
