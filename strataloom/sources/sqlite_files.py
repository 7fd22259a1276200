"""What a task does with one SQLite file, which it opens read-only."""

import contextlib
import os
import sqlite3
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs

from strataloom.sources.filesystem import resolve_arrow_filesystem

TOO_LARGE_MESSAGE = (
    "too large to open in memory; put it on storage that the executors mount"
)

_MOST_BYTES_IN_MEMORY = 256 << 20
_FETCH_SIZE = 10_000
# A value as SQL. A text goes by its bytes, because quote() would end it at a zero byte.
_SQL_LITERAL_TEMPLATE = (
    "iif(typeof({0}) = 'text', 'x''' || hex({0}) || ''' || ''''', quote({0}))"
)


def identifier(name: str) -> str:
    """Backticks, because SQLite takes an unknown name in double quotes for a string."""
    return "`" + name.replace("`", "``") + "`"


def open_database(path: str) -> contextlib.closing[sqlite3.Connection]:
    r"""A file on mounted storage is opened in place, and any other in memory if it has at most 256 MiB.

    Bytes of a text that are not UTF-8 are read as escapes such as ``\xff``, so different values stay different.
    """
    filesystem, location = resolve_arrow_filesystem(path)
    found = filesystem.get_file_info(location)
    if not found.is_file:
        raise FileNotFoundError("no such file")
    if _is_mounted(path):
        connection = sqlite3.connect(
            f"file:{quote(os.path.abspath(location))}?mode=ro", uri=True
        )
    elif found.size > _MOST_BYTES_IN_MEMORY:
        raise sqlite3.NotSupportedError(TOO_LARGE_MESSAGE)
    else:
        connection = sqlite3.connect(":memory:")
        with filesystem.open_input_file(location) as stream:
            connection.deserialize(stream.read())
    connection.text_factory = lambda data: data.decode(errors="backslashreplace")
    return contextlib.closing(connection)


def build_range_predicates(
    connection: sqlite3.Connection, path: str, table: str, rows: int
) -> list[str]:
    """Conditions that cut a table into runs of equally many rows, however its keys are spaced.

    The key is the row id, or the primary key of a ``WITHOUT ROWID`` table. A file in memory is one run.
    """
    columns = (
        [*map(identifier, _get_ordering_key(connection, table))]
        if _is_mounted(path)
        else []
    )
    if not columns:
        return ["1"]
    key = ", ".join(columns)
    select = f"SELECT {', '.join(map(_SQL_LITERAL_TEMPLATE.format, columns))} FROM {identifier(table)}"
    start = "1"
    ranges = []
    while bound := connection.execute(
        f"{select} WHERE {start} ORDER BY {key} LIMIT 1 OFFSET {rows}"
    ).fetchone():
        ranges.append(f"{start} AND ({key}) < ({', '.join(bound)})")
        start = f"({key}) >= ({', '.join(bound)})"
    return [*ranges, start]


def fetch_batches(
    connection: sqlite3.Connection, query: str, schema: pa.Schema, values: Sequence = ()
) -> Iterator[pa.RecordBatch]:
    """The rows of a query, a batch at a time."""
    cursor = connection.execute(query, values)
    while rows := cursor.fetchmany(_FETCH_SIZE):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _get_ordering_key(connection: sqlite3.Connection, table: str) -> list[str]:
    """Only a ``WITHOUT ROWID`` table is an index itself. A column may have taken one of the row id's names."""
    primary_key = [
        name
        for (name,) in connection.execute(
            "SELECT name FROM pragma_index_info(?)", (table,)
        )
    ]
    taken = {
        name
        for (name,) in connection.execute(
            "SELECT lower(name) FROM pragma_table_xinfo(?)", (table,)
        )
    }
    is_table = connection.execute(
        "SELECT 1 FROM pragma_table_list(?) WHERE type = 'table'", (table,)
    ).fetchone()
    return (
        primary_key
        or [
            name
            for name in ("_rowid_", "rowid", "oid")
            if is_table and name not in taken
        ][:1]
    )


def _is_mounted(path: str) -> bool:
    return isinstance(resolve_arrow_filesystem(path)[0], pyarrow.fs.LocalFileSystem)
