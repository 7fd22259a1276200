"""Spark data source that reads a table from SQLite files, with one partition per key range and predicate pushdown."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strataloom.sources.sqlite_files import fetch_batches, identifier, open_database

_COMPARISON_OPERATORS = {
    ds.EqualTo: "=",
    ds.EqualNullSafe: "IS",
    ds.GreaterThan: ">",
    ds.GreaterThanOrEqual: ">=",
    ds.LessThan: "<",
    ds.LessThanOrEqual: "<=",
    ds.In: "IN",
}
_NULL_PREDICATES = {ds.IsNull: "{} IS NULL", ds.IsNotNull: "{} IS NOT NULL"}
_STRING_PREDICATES = {
    ds.StringStartsWith: "instr({}, ?) = 1",
    ds.StringContains: "instr({}, ?) > 0",
}
_MAX_IN_LIST_VALUES = 500


class SqliteDataSource(ds.DataSource):
    """Data source for a table stored in one or more SQLite files.

    Options are ``table``, ``splits`` (a JSON list of path and predicate pairs) and ``pushdown`` (whether to push
    filters down to SQLite).
    """

    @classmethod
    def name(cls) -> str:
        return "strataloom_sqlite"

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return (_PushdownReader if self.options.get("pushdown") == "true" else _Reader)(
            self.options, schema
        )


class _Reader(ds.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._table = options["table"]
        self._splits = json.loads(options["splits"])
        self._schema = schema
        self._filters: list[ds.Filter] = []

    def partitions(self) -> list[ds.InputPartition]:
        return [*map(ds.InputPartition, self._splits)]

    def read(self, partition: ds.InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        path, key_range = partition.value
        with open_database(path) as connection:
            columns = connection.execute(
                "SELECT lower(name), upper(type) FROM pragma_table_xinfo(?)",
                (self._table,),
            )
            is_utf8 = connection.execute("PRAGMA encoding").fetchone() == ("UTF-8",)
            text_cols = {
                name
                for name, dtype in columns
                if is_utf8 and dtype.startswith(("TEXT", "CHAR", "VARCHAR"))
            }
            predicates = [
                predicate
                for filter_ in self._filters
                if (predicate := _filter_to_sql(filter_, text_cols))
            ]
            where = " AND ".join([key_range, *(sql for sql, _ in predicates)])
            query = f"SELECT {', '.join(map(identifier, self._schema.names))} FROM {identifier(self._table)}"
            params = [value for _, values in predicates for value in values]
            yield from fetch_batches(
                connection,
                f"{query} WHERE {where}",
                to_arrow_schema(self._schema),
                params,
            )


class _PushdownReader(_Reader):
    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Record the filters for pushdown and return those that Spark must still evaluate.

        Spark reapplies string filters, because whether SQLite compares text the same way depends on the file.
        """
        self._filters = filters
        return [
            filter_ for filter_ in filters if _filter_to_sql(filter_, set()) is None
        ]


def _filter_to_sql(filter_: ds.Filter, text_cols: set[str]) -> tuple[str, list] | None:
    """Translate a filter to SQL and bind parameters, or return None if SQLite's result could differ from Spark's."""
    if isinstance(filter_, ds.Not):
        inner = _filter_to_sql(filter_.child, text_cols)
        return inner and (f"NOT ({inner[0]})", inner[1])
    filter_type = type(filter_)
    column = identifier(filter_.attribute[0])
    if filter_type in _NULL_PREDICATES:
        return _NULL_PREDICATES[filter_type].format(column), []
    values = list(filter_.value) if filter_type is ds.In else [filter_.value]
    # SQLite may coerce '2024' to a number unless the column is text, and a backslash may be an escaped invalid byte.
    is_text_col = filter_.attribute[0].lower() in text_cols
    is_safe_text = is_text_col and all(
        isinstance(value, str) and "\\" not in value for value in values
    )
    is_numeric = all(
        type(value) in (int, float) and math.isfinite(value) for value in values
    )
    if (
        filter_type in _COMPARISON_OPERATORS
        and (is_safe_text or is_numeric)
        and len(values) <= _MAX_IN_LIST_VALUES
    ):
        return (
            f"{column} COLLATE BINARY {_COMPARISON_OPERATORS[filter_type]} ({', '.join('?' * len(values))})",
            values,
        )
    return (
        (_STRING_PREDICATES[filter_type].format(column), values)
        if filter_type in _STRING_PREDICATES and is_safe_text
        else None
    )
