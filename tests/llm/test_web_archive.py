"""The pages, URL header injection and file corruption in this module are synthetic."""

import base64
import hashlib
import io
import re
import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from strataloom.llm import queries
from strataloom.llm.seekable import CorruptBundleError, SeekableReader, SeekableWriter
from strataloom.llm.web_archive import BundleLayout, WebArchive
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    records,
    read_records,
)
from tests.support import at, to_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"
SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
URLS = [
    None,
    "",
    "about:blank",
    "https://example.com/é b?%20",
    "x\r\nWARC-Type: revisit\r\n\r\n",
]
ROWS = [
    *(
        (page_id, "https://example.com/odd", html)
        for page_id, html in make_edge_case_rows()
    ),
    *((100 + i, url, "WARC/1.1\r\n\r\n\0🔧") for i, url in enumerate(URLS)),
    *(
        (
            1_000 + n,
            f"https://example.com/{n}",
            generate_prose(n if n % 4 == 0 else -1, 40),
        )
        for n in range(1_200)
    ),
]
SMALL_BUNDLE_LAYOUT = BundleLayout(frame_bytes=4_000, bundle_bytes=30_000)


def reference_summary(rows: list[tuple], min_revisit_bytes: int) -> Counter:
    first_ids, summary = {}, Counter()
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        is_revisit = payload in first_ids and len(payload) >= min_revisit_bytes
        type_and_ref = (
            ("revisit", first_ids[payload]) if is_revisit else ("response", None)
        )
        summary[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
        first_ids.setdefault(payload, page_id)
    return summary


def decompress_zstd(data: bytes) -> bytes:
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(data), read_across_frames=True)
        .read()
    )


@settings(max_examples=100)
@given(st.lists(st.binary(min_size=1, max_size=40)))
def test_seekable_file_has_correct_offsets_and_is_valid_zstd(payloads):
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink, frame_bytes=32, level=3)
    locations = [writer.add(payload) for payload in payloads]
    writer.finish()
    data = sink.getvalue().to_pybytes()
    reader = SeekableReader(pa.BufferReader(data))
    for (frame, offset), payload in zip(locations, payloads, strict=True):
        assert reader.frame(frame).startswith(payload, offset)
    assert (
        decompress_zstd(data)
        == b"".join(map(reader.frame, range(len(reader))))
        == b"".join(payloads)
    )
    with pytest.raises(CorruptBundleError):
        SeekableReader(pa.BufferReader(data[:-1]))


@pytest.mark.parametrize("min_revisit_bytes", [0, 11])
def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, folder, min_revisit_bytes
):
    archive = WebArchive(spark, folder, SMALL_BUNDLE_LAYOUT).write(
        documents(spark, ROWS, PAGES_SCHEMA), min_revisit_bytes, at()
    )
    assert to_multiset(archive.records(), *SUMMARY_COLUMNS) == reference_summary(
        ROWS, min_revisit_bytes
    )
    assert to_multiset(archive.pages()) == Counter(
        (page_id, url, html or "") for page_id, url, html in ROWS
    )

    bundles = list(Path(folder, "bundles").iterdir())
    headers_by_id = {}
    stream = io.BytesIO(
        b"".join(decompress_zstd(path.read_bytes()) for path in bundles)
    )
    while version := stream.readline():
        header = dict(
            line.decode().rstrip().split(": ", 1)
            for line in iter(stream.readline, b"\r\n")
        )
        assert version == b"WARC/1.1\r\n" and stream.read(
            int(header["Content-Length"]) + 4
        ).endswith(b"\r\n\r\n")
        headers_by_id[header["WARC-Record-ID"]] = header
    assert len(bundles) > 3 and len(headers_by_id) == len(ROWS)
    assert all(
        re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", record_id)
        for record_id in headers_by_id
    )
    for header in (
        header for header in headers_by_id.values() if header["WARC-Type"] == "revisit"
    ):
        response = headers_by_id[header["WARC-Refers-To"]]
        assert (response["WARC-Type"], response["WARC-Date"]) == (
            "response",
            "2024-01-10T00:00:00Z",
        )
        assert response["WARC-Payload-Digest"] == header["WARC-Payload-Digest"]


def test_lookup_decompresses_only_its_frame_and_corruption_is_detected(spark, folder):
    archive = WebArchive(spark, folder, SMALL_BUNDLE_LAYOUT).write(
        documents(spark, ROWS[-200:], PAGES_SCHEMA)
    )
    entry = records(archive.index().filter("frame = 1 AND refers_to_record IS NULL"))[0]
    with Path(folder, "bundles", entry["bundle"]).open("r+b") as file:
        file.seek(100)
        file.write(bytes(50))
    (record,) = records(
        archive.records(f"record_id = '{entry['record_id']}'", with_payloads=True)
    )
    assert (
        record["page_id"],
        record["url"],
        record["payload"].decode(),
    ) in ROWS and record["page_id"] == entry["page_id"]
    with pytest.raises(PythonException, match="Frame 0"):
        archive.records().count()


def test_rebuild_index_deduplicates_retries_and_skips_only_corrupt_frames(
    spark, folder
):
    original = WebArchive(spark, f"{folder}/written", SMALL_BUNDLE_LAYOUT).write(
        documents(spark, ROWS, PAGES_SCHEMA)
    )
    with pytest.raises(FileExistsError):
        original.rebuild_index()
    entries = records(original.index())
    (target,) = (entry for entry in entries if entry["page_id"] == 1_001)
    content = Path(folder, "written", "bundles", target["bundle"]).read_bytes()

    def copy_and_rebuild(
        name: str, overrides: dict[str, bytes]
    ) -> tuple[WebArchive, Counter]:
        bundles_dir = shutil.copytree(
            Path(folder, "written", "bundles"), Path(folder, name, "bundles")
        )
        for bundle, data in overrides.items():
            (bundles_dir / bundle).write_bytes(data)
        archive = WebArchive(spark, f"{folder}/{name}")
        return archive, to_multiset(
            archive.rebuild_index(frames_per_task=16), "bundle", "frame"
        )

    archive, errors = copy_and_rebuild(
        "retried", {"repeated.warc.zst": content, "lost.warc.zst": content[:-20]}
    )
    assert to_multiset(archive.index()) == to_multiset(original.index()) and errors == {
        ("lost.warc.zst", None): 1
    }
    assert to_multiset(archive.records(), *SUMMARY_COLUMNS) == reference_summary(
        ROWS, 0
    )

    # The 9-byte footer follows one 12-byte seek table entry per frame, each ending with the checksum.
    corrupted = bytearray(content)
    corrupted[
        -10 - 12 * (len(SeekableReader(pa.BufferReader(content))) - 1 - target["frame"])
    ] ^= 1
    archive, errors = copy_and_rebuild("damaged", {target["bundle"]: corrupted})
    corrupt_frame = target["bundle"], target["frame"]
    intact = {
        entry["record_id"]: entry
        for entry in entries
        if (entry["bundle"], entry["frame"]) != corrupt_frame
    }
    orphaned = [
        entry
        for entry in intact.values()
        if entry["refers_to_record"] and entry["refers_to_record"] not in intact
    ]
    assert (
        to_multiset(archive.index(), "record_id")
        == Counter((record_id,) for record_id in intact)
        and len(orphaned) >= 899
    )
    assert errors == Counter(
        [corrupt_frame, *((entry["bundle"], entry["frame"]) for entry in orphaned)]
    )


def test_empty_input_writes_no_bundles_and_existing_path_is_rejected(spark, folder):
    archive = WebArchive(spark, folder).write(documents(spark, [], PAGES_SCHEMA))
    assert (
        not to_multiset(archive.records())
        and not to_multiset(archive.pages())
        and not Path(folder, "bundles").exists()
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        archive.write(documents(spark, ROWS[:1], PAGES_SCHEMA))


def test_archived_pages_query_matches_reference(spark, data_dir):
    rows = [
        (page["page_id"], page["url"], page["html"])
        for page in read_records(data_dir, "pages")
    ]
    assert to_multiset(queries.archived_pages(spark, data_dir)) == reference_summary(
        rows, 0
    )
