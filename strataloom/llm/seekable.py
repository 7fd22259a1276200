"""Read and write the Zstandard seekable format: independent frames, followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file. A reader that uses the seek table can decompress individual frames.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from strataloom.llm.batches import lengths_to_offsets

# Magic numbers, the checksum flag, and the struct formats of the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptBundleError(ValueError):
    """Raised when a file is truncated or its contents do not match its seek table or record metadata."""


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records are never split across frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._open_frame, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the uncompressed frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._open_frame += record
        return len(self._entries), len(self._open_frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        table = b"".join(
            [
                *self._entries,
                struct.pack(
                    _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
                ),
            ]
        )
        self._file.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        if content := self._open_frame:
            compressed_size = self._file.write(self._compressor.compress(content))
            self._entries.append(
                struct.pack(_ENTRY, compressed_size, len(content), _checksum(content))
            )
            self._open_frame = bytearray()


class SeekableReader:
    """Provides random access to the frames of an open file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        table_end = file.size() - footer_size
        footer = (
            file.read_at(footer_size, table_end)
            if table_end > 0
            else bytes(footer_size)
        )
        frame_count, flags, magic = struct.unpack(_FOOTER, footer)
        field_count = 3 if flags & _HAS_CHECKSUMS else 2
        if magic != _SEEKABLE_MAGIC or 4 * field_count * frame_count > table_end:
            raise CorruptBundleError("The file does not end in a seek table.")
        entries = file.read_at(
            4 * field_count * frame_count, table_end - 4 * field_count * frame_count
        )
        self._entries = np.frombuffer(entries, "<u4").reshape(frame_count, field_count)
        self._starts = lengths_to_offsets(self._entries[:, 0])

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Decompress, validate and return a single frame without reading any others."""
        compressed_size, size, *checksum = self._entries[index].tolist()
        try:
            content = self._decompressor.decompress(
                self._file.read_at(compressed_size, int(self._starts[index])), size
            )
        except zstandard.ZstdError as error:
            raise CorruptBundleError(
                f"Frame {index} cannot be unpacked: {error}"
            ) from error
        if len(content) != size or checksum not in ([], [_checksum(content)]):
            raise CorruptBundleError(f"Frame {index} does not match the seek table.")
        return content


def _checksum(content: bytes | bytearray) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
