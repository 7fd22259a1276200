"""Discover composite keys, and the foreign keys that reference them, from the data alone.

Both searches are level-wise, adding one column at a time, and both have far too many candidates to validate each
against full tables. A single counterexample eliminates a candidate, however, and a small sample contains one for most
(Papenbrock and Naumann, 2017). Samples are used only for pruning: every reported result is verified over all rows.

A candidate key that is unique in the sample is validated against the full table by shuffling one 64-bit fingerprint
per row. A failed candidate usually has few duplicate rows. Only those rows can be duplicates on a superset of its
columns (Huhtala et al., 1999), so they are enough to validate every superset without another scan.

Integer, text and timestamp columns are supported. Values are encoded as short, comma-free strings, so any column
combination can be concatenated into one string and a single scan can validate many candidates.
"""

import itertools
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, TimestampNTZType

from strataloom.operators.catalog import (
    Database,
    column_kind,
    for_each_table,
    quoted,
    get_database_session,
)
from strataloom.operators.relational import top_n_per_key, lookup, union_all
from strataloom.sources.datasets import repartition_small_scan

_WITNESS_ROWS = 20_000
_PROBES_PER_COLUMN = 20
_CANDIDATES_PER_PASS = 16
# For large tables, each candidate is first checked against one of this many hash buckets.
_HASH_BUCKETS = 64
_LARGE_TABLE_ROWS = 5_000_000
_FINGERPRINT_BITS = 64
# Limits on the duplicate fingerprints collected per failed candidate, and on the rows collected per fingerprint.
_MOST_CLASHES = 1_000
_ROWS_PER_COLLISION = 4


class Key(NamedTuple):
    """A minimal set of non-null columns that uniquely identifies each row."""

    table: str
    columns: tuple[str, ...]


class Reference(NamedTuple):
    """A foreign key to ``key``. ``overlap`` is a match score of at most 1."""

    table: str
    columns: tuple[str, ...]
    key: Key
    overlap: float


class _EncodedTable:
    """A table's supported columns in encoded form, with their types (``kinds``) and a row sample (``witnesses``)."""

    def __init__(self, name: str, df: DataFrame):
        encoded_columns = {
            field.name: encoded
            for field in df.schema
            if (encoded := _encode_field(field)) is not None
        }
        self.name = name
        self._rows = df
        self._codes = encoded_columns
        self.row_count, *counts = df.agg(
            F.count("*"), *(F.count(quoted(name)) for name in encoded_columns)
        ).first()
        non_null_counts = dict(zip(encoded_columns, counts, strict=True))
        self.kinds = {
            name: column_kind(df.schema[name].dataType)
            for name in encoded_columns
            if non_null_counts[name]
        }
        self.complete = [
            name for name in self.kinds if non_null_counts[name] == self.row_count
        ]
        encoded_df = df.select(
            lit(0), *(encoded_columns[name].alias(name) for name in self.kinds)
        )
        self.witnesses = encoded_df.limit(_WITNESS_ROWS).toArrow()
        if self.complete and self.row_count > _WITNESS_ROWS:
            self._rows = repartition_small_scan(
                df,
                quoted(
                    max(
                        self.complete,
                        key=lambda name: len(self.witnesses[name].unique()),
                    )
                ),
            )

    def combinations(
        self, indexed_columns: Collection[tuple[int, Sequence[str]]]
    ) -> DataFrame:
        """Return ``(number, value)`` for each row and indexed column list, skipping combinations with nulls."""
        values = (
            struct(
                lit(index).alias("number"),
                concat(*(self._codes[name] for name in names)).alias("value"),
            )
            for index, names in indexed_columns
        )
        return self._rows.select(inline(array(*values))).dropna()

    def fingerprints(self, candidates: Sequence[frozenset[str]]) -> DataFrame:
        """Return ``(codes, number, fingerprint)``: each row's encoded non-null columns and its hash per candidate."""

        def build_fingerprint(index: int, names: frozenset[str]) -> Column:
            fingerprint = shiftright(
                xxhash64(*map(quoted, sorted(names))), 64 - _FINGERPRINT_BITS
            )
            return struct(lit(index).alias("number"), fingerprint.alias("fingerprint"))

        codes = array(*(self._codes[name] for name in self.complete)).alias("codes")
        return self._rows.select(
            codes,
            inline(array(*itertools.starmap(build_fingerprint, enumerate(candidates)))),
        )


class _Collisions(NamedTuple):
    """Rows with duplicate fingerprints, as :func:`_factorize_columns` codes, and whether all of them were collected."""

    codes: np.ndarray
    is_exhaustive: bool


class _ReferenceCandidate(NamedTuple):
    """Columns that may reference a prefix of a key."""

    table: str
    columns: tuple[str, ...]
    key: Key


def find_composite_keys(database: Database) -> tuple[list[Key], list[Reference]]:
    """Return all keys of two or more columns, with columns in schema order, and all references to them.

    A reference is a list of distinct columns in another table whose kinds match the key's. It must have at least one
    combination without nulls, and all such combinations must exist in the key. Its ``overlap`` is the fraction of the
    key's rows that it references. Empty tables and tables with duplicate rows have no keys.
    """

    def find_table_keys(name: str, df: DataFrame) -> tuple[_EncodedTable, list[Key]]:
        table = _EncodedTable(name, df)
        key_columns = (
            tuple(column for column in table.complete if column in key)
            for key in _find_minimal_keys(table)
        )
        return table, sorted(
            Key(name, columns) for columns in key_columns if len(columns) > 1
        )

    results = for_each_table(database, find_table_keys)
    tables = {table.name: table for table, _ in results}
    keys = [key for _, table_keys in results for key in table_keys]
    candidates = _find_reference_candidates(tables, keys)
    return keys, sorted(
        reference
        for batch in _batch_candidates(candidates)
        for reference in _verify_references(tables, batch)
    )


def composite_keys(database: Database) -> DataFrame:
    """Return :func:`find_composite_keys` results as ``(key_table, key_columns, table_name, column_names, overlap)``.

    Names are lowercased. An unreferenced key produces one row with nulls in the last three columns.
    """

    def format_names(columns: Key | Reference) -> tuple[str, str]:
        return columns.table.lower(), ",".join(columns.columns).lower()

    keys, references = find_composite_keys(database)
    rows = [
        (*format_names(reference.key), *format_names(reference), reference.overlap)
        for reference in references
    ]
    rows += [
        (*format_names(key), None, None, None)
        for key in set(keys) - {reference.key for reference in references}
    ]
    schema = "key_table string, key_columns string, table_name string, column_names string, overlap double"
    return get_database_session(database).createDataFrame(rows, schema)


def _find_minimal_keys(table: _EncodedTable) -> set[frozenset[str]]:
    """Find the table's minimal unique column combinations with a level-wise search.

    ``frontier`` holds the minimal column sets with no known duplicates. For a set in ``fully_collected``, all duplicate
    rows are already in ``samples``, so any superset that is unique in the samples is a key.
    """
    columns, keys, fully_collected, checked_all_columns = (
        frozenset(table.complete),
        set(),
        set(),
        False,
    )
    frontier = {frozenset([name]) for name in columns}
    samples = [_factorize_columns(table.witnesses[name] for name in table.complete)]
    while frontier:
        size = min(map(len, frontier))
        level = {candidate for candidate in frontier if len(candidate) == size}
        agree_sets = {
            _find_agree_set(codes, table.complete, candidate)
            for candidate in level
            for codes in samples
        }
        if not (agree_sets := agree_sets - {frozenset()}):
            to_validate = {
                candidate
                for candidate in level
                if not any(known <= candidate for known in fully_collected)
            }
            if size > 1 and not checked_all_columns:
                # Check all remaining columns together: if they are not unique, the higher levels can be skipped.
                to_validate = to_validate | {columns.difference(*keys)}
                checked_all_columns = True
            failures = _find_non_unique_candidates(table, to_validate)
            samples += [collisions.codes for collisions in failures.values()]
            fully_collected |= {
                candidate
                for candidate, collisions in failures.items()
                if collisions.is_exhaustive
            }
            agree_sets = set(failures)
            keys |= level - agree_sets
            frontier -= keys
        for agree_set in agree_sets:
            non_unique = {candidate for candidate in frontier if candidate <= agree_set}
            frontier -= non_unique
            supersets = {
                candidate | {name}
                for candidate in non_unique
                for name in columns - agree_set
            }
            frontier |= {
                superset
                for superset in supersets
                if not any(known <= superset for known in (*frontier, *keys))
            }
    return keys


def _find_agree_set(
    codes: np.ndarray, names: list[str], candidate: frozenset[str]
) -> frozenset[str]:
    """Return all equal columns of two sampled rows that match on ``candidate``, or an empty set if no rows match."""
    candidate_mask = np.array([name in candidate for name in names])
    adjacent_equal = (
        np.diff(codes[:, np.lexsort([*codes[~candidate_mask], *codes[candidate_mask]])])
        == 0
    )
    duplicate_pairs = adjacent_equal[:, adjacent_equal[candidate_mask].all(axis=0)]
    column_indices = (
        np.flatnonzero(duplicate_pairs[:, duplicate_pairs.sum(axis=0).argmax()])
        if duplicate_pairs.size
        else []
    )
    return frozenset(names[index] for index in column_indices)


def _factorize_columns(columns: Iterable[pa.ChunkedArray]) -> np.ndarray:
    """Dictionary-encode the columns into an integer matrix with one row per column."""
    return np.array(
        [column.combine_chunks().dictionary_encode().indices for column in columns]
    )


def _find_non_unique_candidates(
    table: _EncodedTable, candidates: set[frozenset[str]]
) -> dict[frozenset[str], _Collisions]:
    """Return the candidates that have duplicate values, with their collisions.

    Duplicates hash to the same bucket, so checking one bucket eliminates most candidates cheaply.

    Equal fingerprints do not imply equal values. If all collected fingerprints are hash collisions and more remain, as
    in a table with hundreds of billions of rows, fall back to counting the actual values.
    """
    failures = {}
    for num_buckets in (
        (_HASH_BUCKETS, 1) if table.row_count > _LARGE_TABLE_ROWS else (1,)
    ):
        for batch in _batch_candidates(
            sorted(candidates - failures.keys(), key=sorted)
        ):
            for candidate, collisions in _find_collisions(table, batch, num_buckets):
                found_duplicate = bool(
                    _find_agree_set(collisions.codes, table.complete, candidate)
                )
                if found_duplicate or (
                    num_buckets == 1
                    and not collisions.is_exhaustive
                    and _has_duplicates(table, candidate)
                ):
                    failures[candidate] = collisions
    return failures


def _find_collisions(
    table: _EncodedTable, candidates: list[frozenset[str]], num_buckets: int
) -> Iterator[tuple[frozenset[str], _Collisions]]:
    """Yield each candidate with duplicate fingerprints in the first hash bucket, and a bounded sample of those rows."""
    join_keys = ["number", "fingerprint"]
    fingerprints = table.fingerprints(candidates).filter(
        col("fingerprint") % num_buckets == 0
    )
    duplicates = fingerprints.groupBy(join_keys).count().filter("count > 1")
    collision_keys = (
        top_n_per_key(duplicates, ["number"], ["fingerprint"], _MOST_CLASHES, "place")
        .select(join_keys)
        .toArrow()
    )
    if not len(collision_keys):
        return
    colliding_rows = fingerprints.join(
        broadcast(fingerprints.sparkSession.createDataFrame(collision_keys)),
        join_keys,
        "left_semi",
    )
    sampled_rows = top_n_per_key(
        colliding_rows, join_keys, ["codes"], _ROWS_PER_COLLISION, "place"
    ).toArrow()
    for candidate_index, count in Counter(collision_keys["number"].to_pylist()).items():
        candidate_rows = sampled_rows.filter(pc.field("number") == candidate_index)
        codes = _factorize_columns(
            pc.list_element(candidate_rows["codes"], i)
            for i in range(len(table.complete))
        )
        is_within_bounds = (
            count < _MOST_CLASHES
            and pc.max(candidate_rows["place"]).as_py() < _ROWS_PER_COLLISION
        )
        yield candidates[candidate_index], _Collisions(
            codes, num_buckets == 1 and is_within_bounds
        )


def _has_duplicates(table: _EncodedTable, candidate: frozenset[str]) -> bool:
    return (
        not table.combinations([(0, sorted(candidate))])
        .groupBy("value")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def _find_reference_candidates(
    tables: dict[str, _EncodedTable], keys: list[Key]
) -> list[_ReferenceCandidate]:
    """Build foreign key candidates one column at a time, pruning those with sampled values missing from the key.

    A row containing a null cannot eliminate a partial candidate, since adding the null column would exclude that row.
    """
    probe_rows = {name: _sample_probe_rows(table) for name, table in tables.items()}
    candidates = [
        _ReferenceCandidate(name, (), key)
        for key in keys
        for name in tables
        if name != key.table
    ]
    completed = []
    while candidates := [
        extended
        for candidate in candidates
        for extended in _extend_candidate(candidate, tables)
    ]:
        probe_values = {
            candidate: _probe_values(candidate, probe_rows[candidate.table])
            for candidate in candidates
        }
        existing = _find_existing_combinations(
            tables,
            {value for values in probe_values.values() for value in values.values()},
        )
        candidates = []
        for candidate, values in probe_values.items():
            unmatched_rows = [
                probe_rows[candidate.table][i]
                for i, value in values.items()
                if value not in existing
            ]
            if len(candidate.columns) == len(candidate.key.columns):
                completed += [] if unmatched_rows else [candidate]
            elif all(None in row.values() for row in unmatched_rows):
                candidates.append(candidate)
    return completed


def _sample_probe_rows(table: _EncodedTable) -> list[dict[str, str | None]]:
    non_null_indices = (
        np.flatnonzero(table.witnesses[name].is_valid())[:_PROBES_PER_COLUMN]
        for name in table.kinds
    )
    row_indices = pa.array(sorted(set().union(*non_null_indices)), pa.int64())
    return table.witnesses.take(row_indices).select(list(table.kinds)).to_pylist()


def _extend_candidate(
    candidate: _ReferenceCandidate, tables: dict[str, _EncodedTable]
) -> list[_ReferenceCandidate]:
    required_kind = tables[candidate.key.table].kinds[
        candidate.key.columns[len(candidate.columns)]
    ]
    compatible_columns = (
        name
        for name, kind in tables[candidate.table].kinds.items()
        if kind == required_kind and name not in candidate.columns
    )
    return [
        candidate._replace(columns=(*candidate.columns, name))
        for name in compatible_columns
    ]


def _probe_values(
    candidate: _ReferenceCandidate, rows: list[dict[str, str | None]]
) -> dict[int, tuple[Key, str]]:
    prefix = Key(candidate.key.table, candidate.key.columns[: len(candidate.columns)])
    encoded_rows = ([row[name] for name in candidate.columns] for row in rows)
    return {
        index: (prefix, "".join(codes))
        for index, codes in enumerate(encoded_rows)
        if None not in codes
    }


def _find_existing_combinations(
    tables: dict[str, _EncodedTable], probes: set[tuple[Key, str]]
) -> set[tuple[Key, str]]:
    """Return the ``(key prefix, value)`` pairs whose value exists in the prefix's columns."""
    if not probes:
        return set()
    prefixes = sorted({prefix for prefix, _ in probes})
    prefix_indices = {prefix: index for index, prefix in enumerate(prefixes)}
    key_values = _stack_combinations(tables, prefixes)
    probe_table = pa.table(
        [
            *zip(
                *((prefix_indices[prefix], value) for prefix, value in probes),
                strict=True,
            )
        ],
        key_values.columns,
    )
    matched = key_values.join(
        key_values.sparkSession.createDataFrame(probe_table),
        key_values.columns,
        "left_semi",
    ).distinct()
    return {(prefixes[index], value) for index, value in matched.collect()}


def _verify_references(
    tables: dict[str, _EncodedTable], candidates: list[_ReferenceCandidate]
) -> list[Reference]:
    keys = sorted({candidate.key for candidate in candidates})
    key_index = lit([keys.index(candidate.key) for candidate in candidates])[
        col("number")
    ]
    candidate_values = (
        _stack_combinations(tables, candidates).distinct().withColumn("key", key_index)
    )
    key_values = _stack_combinations(tables, keys).selectExpr(
        "number AS key", "value", "true AS is_known"
    )
    counts = (
        lookup(candidate_values, key_values, ["key", "value"])
        .groupBy("number")
        .agg(F.count("*"), F.count("is_known"))
    )
    verified = (
        (candidates[index], matched)
        for index, total, matched in counts.collect()
        if matched == total
    )
    return [
        Reference(*candidate, matched / tables[candidate.key.table].row_count)
        for candidate, matched in verified
    ]


def _stack_combinations(
    tables: dict[str, _EncodedTable], column_groups: Sequence[Key | _ReferenceCandidate]
) -> DataFrame:
    """Union the value combinations of all column groups, tagged by group index, scanning each table once."""
    by_table = {group.table: [] for group in column_groups}
    for index, group in enumerate(column_groups):
        by_table[group.table].append((index, group.columns))
    return union_all(
        tables[name].combinations(indexed_columns)
        for name, indexed_columns in by_table.items()
    )


def _batch_candidates(candidates: list) -> Iterator[list]:
    return (
        candidates[i : i + _CANDIDATES_PER_PASS]
        for i in range(0, len(candidates), _CANDIDATES_PER_PASS)
    )


def _encode_field(field: StructField) -> Column | None:
    """Encode a column as a comma-terminated string, or return ``None`` if its type is unsupported.

    Long text is encoded as its SHA-256 digest, which is longer than any hex-encoded short text and cannot match one.
    """
    name = quoted(field.name)
    epoch_micros = (
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {name})"
    )
    expressions = {
        "integer": name,
        "text": f"if(octet_length({name}) < 32, hex({name}), sha2({name}, 256))",
        "timestamp": (
            epoch_micros
            if isinstance(field.dataType, TimestampNTZType)
            else f"unix_micros({name})"
        ),
    }
    expression = expressions.get(column_kind(field.dataType))
    return None if expression is None else expr(f"concat(string({expression}), ',')")
