"""Store web pages in deduplicated WARC archives with random access to individual records.

An archive folder contains::

    bundles/*.warc.zst   records in independent Zstandard frames, and a seek table of the frames
    index/               Parquet: each record's id, bundle, frame, offset in the frame and length

Records share frames, which compresses better than one frame per record, and a lookup still decompresses only one frame.
Each task attempt writes uniquely named bundles, and only the committed index determines which ones belong to the
archive. A failed or duplicate attempt therefore leaves at most orphan files that are never read.
"""

import itertools
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    format_string,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strataloom.llm.batches import sanitize_text
from strataloom.llm.bundle_scan import FRAMES_PER_TASK, scan_bundles
from strataloom.llm.seekable import SeekableReader, SeekableWriter
from strataloom.llm.warc_records import format_record, parse_record, payload_digest
from strataloom.operators.relational import deduplicate, salted_join
from strataloom.runtime import store
from strataloom.sources.filesystem import Folder, resolve_arrow_filesystem

_LOCATION_COLUMNS = ("bundle", "frame", "offset", "length")
_INDEX_SCHEMA = """record_id string, page_id bigint, url string, payload_key binary, payload_digest string,
    refers_to_record string, bundle string, frame int, offset bigint, length bigint"""
_RECORD_SCHEMA = """record_id string, page_id bigint, url string, record_type string, payload_bytes bigint,
    payload_digest string, refers_to_record string, refers_to bigint"""
_ROWS_PER_BATCH = 512


class BundleLayout(NamedTuple):
    """Uncompressed bytes per frame, compressed bytes at which to roll over to a new bundle, and compression level."""

    frame_bytes: int = 1 << 19
    bundle_bytes: int = 1 << 30
    level: int = 3


class WebArchive:
    """The WARC bundles of a crawl. Tasks open them with PyArrow, so the folder must be accessible to it."""

    def __init__(
        self, spark: SparkSession, path: str, layout: BundleLayout | None = None
    ):
        self._spark = spark
        self._layout = layout or BundleLayout()
        self.path = Folder(spark, path).uri()

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
    ) -> "WebArchive":
        """Write one record per ``(page_id, url, html)`` row, with the UTF-8 encoded HTML as its payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes a
        response and the others become revisits of it; smaller payloads are always responses. Payloads are compared by
        SHA-256 because the SHA-1 digest stored in the records is vulnerable to collision attacks.

        Null HTML becomes an empty payload. Null ids sort last, and ties are broken by URL. Each duplicate row gets its
        own record and record id. Null and malformed URLs round-trip unchanged. Empty input produces an archive without
        bundles, and writing to an existing archive fails. An oversized page gets its own frame, and other columns are
        ignored.
        """
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        payload = sanitize_text("html").cast("binary").alias("payload")
        payloads = pages.select(
            col("page_id").cast("bigint"), make_valid_utf8("url").alias("url"), payload
        )
        payloads = payloads.withColumns(
            {
                "payload_key": unhex(sha2("payload", 256)),
                "payload_bytes": length("payload"),
            }
        )

        originals = deduplicate(
            payloads,
            ["payload_key"],
            [asc_nulls_last("page_id"), asc_nulls_last("url")],
        )
        originals = store(
            self._bundle(originals.withColumn("copy", lit(0)), date),
            f"{self.path}/index/firsts",
        )
        store(
            self._bundle(
                _find_duplicate_payloads(payloads, originals, min_revisit_bytes), date
            ),
            f"{self.path}/index/repeats",
        )
        return self

    def index(self) -> DataFrame:
        """Return ``(record_id, page_id, url, payload_digest, refers_to_record, bundle, frame, offset, length)``."""
        paths = (f"{self.path}/index/{part}" for part in ("firsts", "repeats"))
        return (
            self._spark.read.schema(_INDEX_SCHEMA).parquet(*paths).drop("payload_key")
        )

    def rebuild_index(self, frames_per_task: int = FRAMES_PER_TASK) -> DataFrame:
        """Rebuild a missing index from the bundles and return ``(bundle, frame, damage)`` for each problem found.

        Every valid frame is indexed, and records written by multiple task attempts are deduplicated. The result lists
        corrupt frames, files without a seek table (which failed attempts also leave behind) and revisits whose response
        is missing. Fails if the archive already has an index or has no bundles folder.
        """
        if Folder(self._spark, self.path).exists("index"):
            raise FileExistsError(f"The archive has an index: {self.path}")
        scan_results = store(
            scan_bundles(self._spark, f"{self.path}/bundles", frames_per_task)
        )
        valid_records = scan_results.filter("damage IS NULL").drop("damage")
        is_response = col("refers_to_record").isNull()
        responses = store(
            deduplicate(
                valid_records.filter(is_response), ["record_id"], _LOCATION_COLUMNS
            ),
            f"{self.path}/index/firsts",
        )
        revisits = store(
            deduplicate(
                valid_records.filter(~is_response), ["record_id"], _LOCATION_COLUMNS
            ),
            f"{self.path}/index/repeats",
        )

        response_ids = responses.selectExpr("record_id AS refers_to_record")
        orphan_revisits = salted_join(
            revisits, response_ids, "refers_to_record", ["record_id"], "left_anti"
        )
        orphan_errors = orphan_revisits.select(
            "bundle", "frame", format_string("The response to %s is gone.", "record_id")
        )
        return (
            scan_results.filter("damage IS NOT NULL")
            .select("bundle", "frame", "damage")
            .union(orphan_errors)
        )

    def records(
        self, where: Column | str = "true", with_payloads: bool = False
    ) -> DataFrame:
        """Read the records whose :meth:`index` rows match ``where`` from the bundles.

        The columns are ``record_id``, ``page_id``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest``
        of the full payload, a revisit's ``refers_to_record`` and that record's page id in ``refers_to``, and optionally
        a response's ``payload``. A checksum mismatch in a frame or payload fails the job.
        """
        return self._fetch(
            self.index().filter(where).select(*_LOCATION_COLUMNS),
            _RECORD_SCHEMA + ", payload binary" * with_payloads,
        )

    def pages(self, where: Column | str = "true") -> DataFrame:
        """Return ``(page_id, url, html)`` as written, resolving each revisit's HTML from its response record."""
        response_id = coalesce("refers_to_record", "record_id").alias("record_id")
        selected_pages = (
            self.index().filter(where).select("page_id", "url", response_id)
        )
        locations = salted_join(
            selected_pages,
            self.index().select("record_id", *_LOCATION_COLUMNS),
            "record_id",
            ["page_id", "url"],
        )
        partitioned = store(locations).repartitionByRange(*_LOCATION_COLUMNS, "page_id")
        fetched = self._fetch(partitioned, "page_id bigint, url string, payload binary")
        return fetched.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )

    def _bundle(self, df: DataFrame, date: str) -> DataFrame:
        folder = f"{self.path}/bundles"
        layout = self._layout
        index_schema = _arrow_schema(_INDEX_SCHEMA)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pages = (page for batch in batches for page in batch.to_pylist())
            for first_page in pages:
                entries = _write_bundle(
                    itertools.chain([first_page], pages), folder, layout, date
                )
                while entry_batch := list(itertools.islice(entries, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(entry_batch, index_schema)

        return df.withColumn("record_id", _record_id()).mapInArrow(
            write_partition, _INDEX_SCHEMA
        )

    def _fetch(self, locations: DataFrame, schema_ddl: str) -> DataFrame:
        """Read the record at each location. Extra columns in ``locations`` override record fields of the same name."""
        folder = f"{self.path}/bundles"
        schema = _arrow_schema(schema_ddl)
        batch_bytes = self._layout.frame_bytes

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            records, buffered_bytes = [], 0
            for record in _read_records(
                (location for batch in batches for location in batch.to_pylist()),
                folder,
            ):
                records.append(record)
                if (buffered_bytes := buffered_bytes + record["length"]) >= batch_bytes:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

        return locations.sortWithinPartitions(*_LOCATION_COLUMNS).mapInArrow(
            read_partition, schema_ddl
        )


def _find_duplicate_payloads(
    df: DataFrame, originals_index: DataFrame, min_revisit_bytes: int
) -> DataFrame:
    """Return all rows except the first for each payload. Only payloads too small for a revisit are retained."""
    is_small = col("payload_bytes") < min_revisit_bytes
    row_counts = store(
        df.withColumn("payload", when(is_small, col("payload")))
        .groupBy(df.columns)
        .count()
    )
    original = struct("record_id", "page_id", "url").alias("original")
    originals = originals_index.select("payload_key", "payload_digest", original)
    joined = salted_join(row_counts, originals, "payload_key", ["page_id", "url"])
    matches_original = col("page_id").eqNullSafe(col("original.page_id")) & col(
        "url"
    ).eqNullSafe(col("original.url"))
    exploded = joined.withColumn("copy", explode(sequence(lit(0), col("count") - 1)))
    duplicates = exploded.filter(~matches_original | (col("copy") > 0))
    return duplicates.withColumn("original", when(~is_small, col("original")))


def _record_id() -> Column:
    """Derive a version 8 UUID from the row's hash, so record ids are stable across task retries."""
    digest = sha2(to_json(struct("page_id", "url", "payload_key", "copy")), 256)
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _write_bundle(
    pages: Iterator[dict], folder: str, layout: BundleLayout, date: str
) -> Iterator[dict]:
    """Write pages until the iterator is exhausted or the bundle is full, and yield their index entries."""
    bundle = f"{uuid.uuid4().hex}.warc.zst"
    filesystem, path = resolve_arrow_filesystem(f"{folder}/{bundle}")
    filesystem.create_dir(posixpath.dirname(path))
    with filesystem.open_output_stream(path, compression=None) as file:
        writer = SeekableWriter(file, layout.frame_bytes, layout.level)
        for page in pages:
            original = page.setdefault("original", None)
            page["payload_digest"] = page.get("payload_digest") or payload_digest(
                page["payload"]
            )
            record = format_record(page, date)
            location = dict(
                zip(
                    _LOCATION_COLUMNS,
                    (bundle, *writer.add(record), len(record)),
                    strict=True,
                )
            )
            yield {
                **page,
                **location,
                "payload": None,
                "refers_to_record": original and original["record_id"],
            }
            if file.tell() >= layout.bundle_bytes:
                break
        writer.finish()


def _read_records(locations: Iterator[dict], folder: str) -> Iterator[dict]:
    for bundle, bundle_locations in itertools.groupby(locations, itemgetter("bundle")):
        filesystem, path = resolve_arrow_filesystem(f"{folder}/{bundle}")
        with filesystem.open_input_file(path) as file:
            reader = SeekableReader(file)
            for frame, frame_locations in itertools.groupby(
                bundle_locations, itemgetter("frame")
            ):
                content = reader.frame(frame)
                for location in frame_locations:
                    yield parse_record(
                        content[
                            location["offset"] : location["offset"] + location["length"]
                        ]
                    ) | location


def _arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))
