"""Output tables with atomic, idempotent overwrites and appends on plain file storage.

Each write goes to its own ``commit=<number>-<mode>-<label>`` subfolder and becomes visible only once an empty marker
file of that name exists in ``_published``. Readers therefore never see a partial write, and a job can read the table
it is overwriting. The label is a per-table idempotency key, so a retried step or replayed micro-batch is a no-op.
Concurrent writers are not supported. This module never deletes data; see :meth:`StoredTable.expired_folders`.
"""

import functools
import itertools
import json
import operator
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    from_json,
    lit,
    substring_index,
    try_element_at,
)
from pyspark.sql.types import StructType

from strataloom.operators.relational import deduplicate
from strataloom.runtime import run_concurrently
from strataloom.sources.filesystem import Folder
from strataloom.sources.key_lookup import BatchKeys, get_lookup_write_options

APPEND = "append"
REPLACE = "replace"
PATCH = "patch"
MERGE_AFTER = 15

_MERGE_PATTERN = re.compile("merge([0-9]+)of([0-9]+)")
_REPLACED_PARTITIONS = "replaced_partitions"
_COMMIT = "commit"
_MARKERS_FOLDER = "_published"
_DETAILS_FILE = "_details.json"
# After multiple writes the root folder may contain stale rows. Direct reads of it hit this file first and fail.
_NOTICE_FILE = "DO-NOT-READ-THIS-FOLDER-DIRECTLY.txt"


class Commit(NamedTuple):
    """A single write to a table."""

    number: int
    mode: str
    label: str

    @property
    def folder(self) -> str:
        return f"{_COMMIT}={self.number:010d}-{self.mode}-{self.label}"

    @property
    def merged(self) -> tuple[int, int]:
        """The number of preceding commits compacted into this one, and the number of original writes it contains."""
        match = _MERGE_PATTERN.fullmatch(self.mode)
        return (int(match[1]), int(match[2])) if match else (0, 1)

    @classmethod
    def of_folder(cls, name: str) -> "Commit":
        number, mode, label = name.removeprefix(f"{_COMMIT}=").split("-", 2)
        return cls(int(number), mode, label)


class StoredTable:
    """A table stored at ``path``. ``audit`` validates each write before it is published and can raise to abort it.

    ``compact_after`` enables tiered compaction: an append first merges the recent commits of the same tier if there
    are more than that many. Folder count and write amplification then grow logarithmically with the number of appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        audit: Callable[[DataFrame], None] | None = None,
        compact_after: int | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._compact_after = compact_after
        self._folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._file_format = file_format
        self._audit = audit
        self._write_options: dict[str, str] = {}

    def commits(self) -> list[Commit]:
        """Return the published commits, oldest first."""
        return [
            Commit.of_folder(name) for name in self._folder.children(_MARKERS_FOLDER)
        ]

    def exists(self) -> bool:
        """Return whether any commit, even an empty one, has been published."""
        return bool(self.commits())

    def has(self, label: str | None) -> bool:
        """Return whether a commit with this label has been published."""
        return label is not None and any(
            commit.label == label for commit in self.commits()
        )

    def notes(self, name: str) -> list[Any]:
        """Return all published commit metadata entries under ``name``. An overwrite inherits earlier entries."""
        return self._notes_of(self._live()).get(name, [])

    def latest_notes(self, name: str) -> list[Any]:
        """Return the latest published commit's metadata entries under ``name``."""
        return [
            item
            for commit in self.commits()[-1:]
            for item in self._details(commit)["notes"].get(name, ())
        ]

    def read(self) -> DataFrame:
        """Return the current snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._combine(self._live())

    def read_labelled(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        return self._scan(
            [commit for commit in self.commits() if commit.label == label]
        ).drop(_COMMIT)

    def data_folders(self) -> list[str]:
        """Return the data folders of the current snapshot, for external readers."""
        return [f"{self.path}/{commit.folder}" for commit in self._live()]

    def expired_folders(self) -> list[str]:
        """Return folders that were overwritten, compacted or never published, which a retention policy may delete."""
        live = self._live()
        older = [
            commit
            for commit in self._attempts()
            if live and commit.number < live[-1].number
        ]
        return [
            f"{self.path}/{commit.folder}" for commit in older if commit not in live
        ]

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        notes: Mapping[str, list] | None = None,
    ) -> None:
        """Append ``rows`` unless ``label`` is already published."""
        if not self.has(label):
            self._merge_recent_writes()
            self.publish(self.stage(rows, APPEND, label, notes))

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        notes: Mapping[str, list] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` unless ``label`` is already published, and return the current snapshot."""
        if not self.has(label):
            self.publish(self.stage(rows, REPLACE, label, notes))
        return self.read()

    def replace_partitions(
        self, rows: DataFrame, values: Collection[int | None], label: str | None = None
    ) -> DataFrame:
        """Overwrite the partitions listed in ``values`` with ``rows`` and return the current snapshot."""
        if not self.has(label):
            self._merge_recent_writes()
            replaced = {
                "up_to": max((commit.number for commit in self._live()), default=0),
                "values": list(values),
            }
            self.publish(
                self.stage(rows, PATCH, label, {_REPLACED_PARTITIONS: [replaced]})
            )
        return self.read()

    def compact(self) -> None:
        """Compact all commits into one, so that readers list fewer folders and the older ones expire."""
        self.replace(self.read())

    def stage(
        self,
        rows: DataFrame,
        mode: str,
        label: str | None = None,
        notes: Mapping[str, list] | None = None,
    ) -> Commit:
        """Write ``rows`` and ``notes`` to a new commit folder that is not yet visible to readers."""
        if label is not None and not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        number = 1 + max((attempt.number for attempt in self._attempts()), default=0)
        commit = Commit(number, mode, label or uuid.uuid4().hex)
        if number > 1 and not self._folder.exists(_NOTICE_FILE):
            self._folder.write_text(
                _NOTICE_FILE, "Use StoredTable.read() or KeyedTable.read().\n"
            )
        writer = (
            self._arrange(rows, mode)
            .write.format(self._file_format)
            .partitionBy(self._partition_by)
        )
        writer.options(**self._write_options).save(f"{self.path}/{commit.folder}")
        merged_notes = self._notes_of(self._live() if mode == REPLACE else [], notes)
        details = {"schema": rows.schema.jsonValue(), "notes": merged_notes}
        self._folder.write_text(f"{commit.folder}/{_DETAILS_FILE}", json.dumps(details))
        return commit

    def publish(self, commit: Commit) -> None:
        """Atomically make a staged commit visible to readers."""
        if self._audit is not None:
            self._audit(self._scan([commit]).drop(_COMMIT))
        self._folder.write_text(f"{_MARKERS_FOLDER}/{commit.folder}")

    def _attempts(self) -> list[Commit]:
        return [
            Commit.of_folder(name)
            for name in self._folder.children()
            if name.startswith(f"{_COMMIT}=")
        ]

    def _live(self, before_label: str | None = None) -> list[Commit]:
        live = []
        for commit in itertools.takewhile(
            lambda commit: commit.label != before_label, self.commits()
        ):
            live[0 if commit.mode == REPLACE else len(live) - commit.merged[0] :] = [
                commit
            ]
        return live

    def _merge_recent_writes(self) -> None:
        while self._compact_after and (live := self._live()):
            num_writes = live[-1].merged[1]
            tier = [
                *itertools.takewhile(
                    lambda commit, n=num_writes: commit.merged[1] == n, reversed(live)
                )
            ][::-1]
            if len(tier) <= self._compact_after:
                return
            mode = f"merge{len(tier)}of{len(tier) * num_writes}"
            self.publish(
                self.stage(self._combine(tier), mode, notes=self._notes_of(tier))
            )

    def _arrange(self, rows: DataFrame, mode: str) -> DataFrame:
        return (
            rows.hint("rebalance", *self._partition_by) if self._partition_by else rows
        )

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        df = self._scan(commits)
        non_append_commits = [commit for commit in commits[1:] if commit.mode != APPEND]
        patches = self._notes_of(non_append_commits).get(_REPLACED_PARTITIONS, ())
        if cutoffs := {
            str(value): patch["up_to"] for patch in patches for value in patch["values"]
        }:
            partition = coalesce(col(self._partition_by[0]).cast("string"), lit("None"))
            cutoff = try_element_at(
                from_json(lit(json.dumps(cutoffs)), "map<string, bigint>"), partition
            )
            df = df.filter(
                substring_index(_COMMIT, "-", 1).cast("bigint")
                > coalesce(cutoff, lit(0))
            )
        return df.drop(_COMMIT)

    def _details(self, commit: Commit) -> dict[str, Any]:
        return json.loads(self._folder.read_text(f"{commit.folder}/{_DETAILS_FILE}"))

    def _notes_of(
        self, commits: Sequence[Commit], extra_notes: Mapping[str, list] | None = None
    ) -> dict[str, list]:
        merged = {}
        for notes in [
            *(self._details(commit)["notes"] for commit in commits),
            extra_notes or {},
        ]:
            for name, items in notes.items():
                merged.setdefault(name, []).extend(items)
        return merged

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        root = self.path
        if not commits:
            raise FileNotFoundError(
                f"Nothing of that kind has been published in {root}"
            )
        schema = StructType.fromJson(self._details(commits[-1])["schema"]).add(
            _COMMIT, "string"
        )
        reader = (
            self.spark.read.format(self._file_format)
            .schema(schema)
            .option("basePath", root)
        )
        df = reader.load([f"{root}/{commit.folder}" for commit in commits])
        return df.select(schema.names) if self._partition_by else df


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per ``key``, using null-safe key comparison.

    An upsert writes only the incoming rows, so its cost does not grow with the table. They are merged with the
    existing rows at read time.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], **options: Any
    ):
        super().__init__(spark, path, **{"compact_after": MERGE_AFTER, **options})
        self.key = list(key)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Upsert ``rows`` unless ``label`` is already published. Keys must be unique within ``rows``."""
        self.append(rows, label)

    def _combine(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the latest row for each key."""
        base = self._scan(commits[:1])
        if len(commits) == 1:
            return base.drop(_COMMIT)
        changes = self._scan(commits[1:])
        join_condition = functools.reduce(
            operator.and_, (base[name].eqNullSafe(changes[name]) for name in self.key)
        )
        latest = (
            changes
            if len(commits) == 2
            else deduplicate(changes, self.key, [desc(_COMMIT)])
        )
        return (
            base.join(changes, join_condition, "left_anti")
            .unionByName(latest)
            .drop(_COMMIT)
        )


class AppendOnlyTable(StoredTable):
    """An append-only table sorted by an integer ``key`` for efficient per-batch key lookups.

    ``then_by`` sets the secondary sort order, which clusters equal values for better compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        then_by: Sequence[str] = (),
        **options: Any,
    ):
        super().__init__(spark, path, compact_after=MERGE_AFTER, **options)
        self.key = key
        self._order = [key, *then_by]
        self._write_options = get_lookup_write_options(key)

    def earlier(self, label: str, keys: BatchKeys | None = None) -> DataFrame:
        """Return rows committed before ``label`` that match ``keys``, which defaults to that commit's keys."""
        if not (commits := self._live(before_label=label)):
            return self.read_labelled(label).limit(0)
        return (keys or BatchKeys(self.read_labelled(label), self.key)).select(
            self._combine(commits)
        )

    def history_of(self, label: str) -> DataFrame:
        """Return the labelled commit's rows and the :meth:`earlier` rows with the same keys."""
        return self.read_labelled(label).unionByName(self.earlier(label))

    def _arrange(self, rows: DataFrame, mode: str) -> DataFrame:
        return (
            rows if mode == APPEND else rows.repartitionByRange(self.key)
        ).sortWithinPartitions(self._order)


def write_table(rows: DataFrame, path: str, **options: Any) -> DataFrame:
    """Overwrite the :class:`StoredTable` at ``path`` with ``rows`` and return the new snapshot."""
    return StoredTable(rows.sparkSession, path, **options).replace(rows)


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write tables concurrently with :func:`write_table`, each to ``<folder>/<name>``."""
    writes = [
        functools.partial(write_table, df, f"{folder}/{name}")
        for name, df in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))
