"""Arrow and NumPy helpers for vectorized text processing in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 1 << 21
TABLE_BYTES = 10 << 20

_WORDS_PER_BATCH = 1 << 15
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batches sent to Python to ``SLICE_BYTES``, unless the session already sets a limit.

    The 64 MiB default is buffered off-heap several times in both the JVM and Python, and is rarely released.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))
    return spark


def sanitize_text(column: str | Column = "text") -> Column:
    """Coerce a column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_spans(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges with a total size of at most ``budget``. An oversized row gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield start, end
        start = end


def text_spans(
    texts: pa.Array | pa.ChunkedArray, budget: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Apply :func:`row_spans` to the byte lengths of the texts."""
    return row_spans(pc.binary_length(texts).to_numpy(), budget)


def rebatch(
    batches: Iterable[pa.RecordBatch], budget: int = TABLE_BYTES
) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of about ``budget`` bytes, preserving row order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for start, end in text_spans(batch["text"], min(budget, SLICE_BYTES)):
            buffer.append(batch[start:end])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= budget:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
                pa.default_memory_pool().release_unused()
    if buffer:
        yield pa.Table.from_batches(buffer)
    pa.default_memory_pool().release_unused()


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str | Column = "text",
    budget: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` to size-bounded slices of a text column in an Arrow UDF. Slices never contain nulls."""

    @arrow_udf(return_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[start:end]) for start, end in text_spans(texts, budget)]
        )

    return map_slices(sanitize_text(column))


def texts_to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    binary = texts.cast(pa.large_binary())
    binary = binary.combine_chunks() if isinstance(binary, pa.ChunkedArray) else binary
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Invert :func:`texts_to_bytes`. ``data_type`` must be large string or large binary."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def encode_by_word(
    texts: pa.ChunkedArray,
    find_boundaries: Callable[[np.ndarray], np.ndarray],
    encode_words: Callable[[pa.Array], pa.ListArray],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Tokenize texts, encoding each distinct word only once, and yield ``(rows, ids, offsets)`` per slice.

    ``find_boundaries`` flags the bytes before which a text can be split without changing its token ids. It may look one
    byte ahead and two bytes back; boundaries that would depend on an adjacent text are ignored.
    """
    data, offsets = texts_to_bytes(texts)
    is_boundary = np.append(find_boundaries(data), [False, False])
    is_boundary[offsets - 1] = is_boundary[offsets + 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_offsets = np.searchsorted(boundaries, offsets)
    words = bytes_to_array(data, boundaries, pa.large_string()).cast(pa.string())
    del data, is_boundary, boundaries
    words = words.dictionary_encode()
    # Workers are reused, so Arrow would otherwise retain the hash table's memory for the lifetime of the worker.
    pa.default_memory_pool().release_unused()
    batch_starts = range(0, max(1, len(words.dictionary)), _WORDS_PER_BATCH)
    encoded = pa.concat_arrays(
        [
            encode_words(words.dictionary.slice(i, _WORDS_PER_BATCH))
            for i in batch_starts
        ]
    )
    for start, end in row_spans(np.diff(offsets), SLICE_BYTES):
        word_ids = encoded.take(words.indices[word_offsets[start] : word_offsets[end]])
        id_offsets = word_ids.offsets.to_numpy()[
            word_offsets[start : end + 1] - word_offsets[start]
        ]
        yield slice(start, end), word_ids.values.to_numpy(), id_offsets.astype(np.int64)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def id_type(as_bytes: bool) -> str:
    """Return the Spark SQL type of the output of :func:`id_column`."""
    return "binary" if as_bytes else "array<int>"


def id_column(ids: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    """Return token id sequences as arrays, or as little-endian uint32 bytes that a data loader can map directly."""
    if as_bytes:
        return bytes_to_array(ids.astype("<u4"), 4 * offsets, pa.large_binary()).cast(
            pa.binary()
        )
    return to_list_array(ids.astype(np.int32, copy=False), offsets)
