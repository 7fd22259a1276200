"""Bit-packed token id storage, using the minimum bit width for the vocabulary.

Folder layout::

    tokens/*.bin   one shard per doc_id range
    documents/     Parquet: each document's shard, file, offset within the shard and length
    shards/        Parquet: each shard's global token offset; written last, so it marks the folder as complete

Shard format (all little-endian)::

    blocks         fixed-width ids, least significant bit first; every block is byte-aligned
    block table    (token offset, byte offset) per block as two int64, followed by an end sentinel
    trailer        table entry count (uint64), bits per id (uint32), magic bytes "TOK1"

Each task attempt writes a uniquely named file, and only files listed in the committed index are read. A failed or
duplicate attempt therefore leaves at most an orphan file.
"""

import itertools
import posixpath
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from strataloom.llm.batches import (
    id_column,
    id_type,
    lengths_to_offsets,
    row_spans,
    sanitize_text,
)
from strataloom.llm.tokenizing import DocumentEncoder, broadcast_tokenizer
from strataloom.sources.filesystem import Folder, resolve_arrow_filesystem

_TRAILER = "<QI4s"
_MAGIC = b"TOK1"
_INDEX_SCHEMA = "doc_id bigint, shard int, file string, place bigint, n_tokens bigint"
_SHARDS_SCHEMA = "shard int, shard_start bigint"
_IDS_PER_READ = 1 << 18


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into ``width`` bits each, zero-padding the result to a byte boundary."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << width:
        raise ValueError(f"An id does not fit in {width} bits.")
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(
        -1, 32
    )
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack_bits(data: bytes, width: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ``count`` ids of ``width`` bits by shifting and masking an eight-byte window for each."""
    windows = np.ndarray(len(data), "<i8", data + bytes(8), strides=1)
    bit_positions = np.arange(bit_offset, bit_offset + count * width, width)
    return (
        windows[bit_positions >> 3] >> (bit_positions & 7) & (1 << width) - 1
    ).astype(np.uint32)


class ShardReader:
    """Random-access reader for an open shard file. It does not require Spark, so data loaders can use it too."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        table_end = file.size() - struct.calcsize(_TRAILER)
        num_entries, self.width, magic = struct.unpack(
            _TRAILER, file.read_at(struct.calcsize(_TRAILER), table_end)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a complete token shard.")
        block_table = np.frombuffer(
            file.read_at(16 * num_entries, table_end - 16 * num_entries), "<i8"
        )
        self._block_starts = block_table[::2]
        self._block_offsets = block_table[1::2]

    def __len__(self) -> int:
        return int(self._block_starts[-1])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, reading only the required bytes."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"The shard has {len(self)} ids, not {start} to {stop}.")
        chunks = [np.empty(0, np.uint32)]
        while start < stop:
            block = np.searchsorted(self._block_starts, start, "right") - 1
            count = int(min(stop, self._block_starts[block + 1]) - start)
            byte_offset, bit_offset = divmod(
                int(start - self._block_starts[block]) * self.width, 8
            )
            num_bytes = (bit_offset + count * self.width + 7) // 8
            data = self._file.read_at(
                num_bytes, int(self._block_offsets[block]) + byte_offset
            )
            chunks.append(unpack_bits(data, self.width, count, bit_offset))
            start += count
        return np.concatenate(chunks)


class TokenFolder:
    """Bit-packed token storage for a corpus. The folder must be accessible to executors through PyArrow."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = Folder(spark, path).uri()

    def write(self, docs: DataFrame, tokenizer_file: str, end_id: int) -> "TokenFolder":
        """Encode each text, append ``end_id`` and write all ids in ascending ``doc_id`` order.

        Null or empty text is stored as just ``end_id``. No rows are dropped: null document ids sort first, and rows
        with the same id are ordered by text hash. Empty input produces a folder with no shards. Writing to a
        previously written folder fails. Long texts are not truncated, and other columns are ignored.
        """
        tokenizer_bc = broadcast_tokenizer(self._spark, tokenizer_file)
        width = max(
            1, end_id, *Tokenizer.from_buffer(tokenizer_bc.value).get_vocab().values()
        ).bit_length()
        folder = f"{self.path}/tokens"

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                blocks = DocumentEncoder(tokenizer_bc.value, end_id).encode(
                    itertools.chain([first_batch], batches)
                )
                yield from _write_shard(
                    blocks, folder, TaskContext.get().partitionId(), width
                )

        # Sort before encoding so that the range partitioner's sampling pass does not run the tokenizer.
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        partitioned = texts.withColumn("tie", xxhash64("text")).repartitionByRange(
            "doc_id", "tie"
        )
        index = partitioned.sortWithinPartitions("doc_id", "tie").mapInArrow(
            write_shard, _INDEX_SCHEMA
        )
        index.write.parquet(f"{self.path}/documents")

        sizes = (
            self._read("documents", _INDEX_SCHEMA)
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("size"))
            .toArrow()
        )
        sizes = sizes.sort_by("shard")
        starts = pa.table(
            {
                "shard": sizes["shard"],
                "shard_start": lengths_to_offsets(sizes["size"].to_numpy())[:-1],
            }
        )
        self._spark.createDataFrame(starts).coalesce(1).write.parquet(
            f"{self.path}/shards"
        )
        return self

    def index(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, file, place)``, with each document's corpus and file token offsets."""
        joined = self._read("documents", _INDEX_SCHEMA).join(
            self._read("shards", _SHARDS_SCHEMA), "shard"
        )
        return joined.selectExpr(
            "doc_id", "shard_start + place AS start", "n_tokens", "file", "place"
        )

    def read(
        self, condition: Column | str = "true", as_bytes: bool = False
    ) -> DataFrame:
        """Read ``(doc_id, start, n_tokens, ids)`` from the shards for rows of :meth:`index` matching ``condition``.

        ``ids`` is an array, or a buffer of little-endian unsigned 32-bit integers if ``as_bytes`` is set.
        """
        folder = f"{self.path}/tokens"

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                file_indices = batch["file"].dictionary_encode().indices.to_numpy()
                for rows in _split_batch(batch, np.diff(file_indices) != 0):
                    yield from _read_shard(
                        rows, f"{folder}/{rows['file'][0].as_py()}", as_bytes
                    )

        filtered_index = self.index().filter(condition).sortWithinPartitions("start")
        schema = (
            f"doc_id bigint, start bigint, n_tokens bigint, ids {id_type(as_bytes)}"
        )
        return filtered_index.mapInArrow(read_documents, schema)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self.path}/{table}")


def _write_shard(
    blocks: Iterator[tuple], folder: str, shard: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Write one shard block by block and yield its index rows."""
    filename = f"shard-{shard:06d}-{uuid.uuid4().hex}.bin"
    filesystem, path = resolve_arrow_filesystem(f"{folder}/{filename}")
    filesystem.create_dir(posixpath.dirname(path))
    block_table = [(0, 0)]
    with filesystem.open_output_stream(path, compression=None) as file:
        for doc_ids, ids, offsets in blocks:
            token_offset, byte_offset = block_table[-1]
            block_table.append(
                (
                    token_offset + len(ids),
                    byte_offset + file.write(pack_bits(ids, width)),
                )
            )
            shard_cols = {
                "shard": np.full(len(doc_ids), shard, np.int32),
                "file": pa.repeat(filename, len(doc_ids)),
            }
            span_cols = {
                "place": token_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch({"doc_id": doc_ids, **shard_cols, **span_cols})
        file.write(
            np.array(block_table, "<i8").tobytes()
            + struct.pack(_TRAILER, len(block_table), width, _MAGIC)
        )


def _read_shard(
    index: pa.RecordBatch, path: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Read the indexed documents from one shard, coalescing reads of contiguous documents."""
    filesystem, resolved_path = resolve_arrow_filesystem(path)
    with filesystem.open_input_file(resolved_path) as file:
        reader = ShardReader(file)
        for run in _split_batch(
            index,
            np.diff(index["place"].to_numpy()) != index["n_tokens"].to_numpy()[:-1],
        ):
            for start, end in row_spans(run["n_tokens"].to_numpy(), _IDS_PER_READ):
                rows = run[start:end]
                token_offset, offsets = rows["place"][0].as_py(), lengths_to_offsets(
                    rows["n_tokens"].to_numpy()
                )
                ids = id_column(
                    reader.read(token_offset, token_offset + int(offsets[-1])),
                    offsets,
                    as_bytes,
                )
                yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", ids
                )


def _split_batch(
    batch: pa.RecordBatch, split_after: np.ndarray
) -> list[pa.RecordBatch]:
    bounds = [0, *(np.flatnonzero(split_after) + 1).tolist(), len(batch)]
    return [batch[start:end] for start, end in itertools.pairwise(bounds)]
