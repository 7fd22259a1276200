"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import BinaryType

from strataloom.llm.batches import (
    id_column,
    id_type,
    lengths_to_offsets,
    ranges,
    sanitize_text,
)
from strataloom.llm.packing_plan import Configuration, plan_sequences
from strataloom.llm.tokenizing import DocumentEncoder, broadcast_tokenizer
from strataloom.operators.relational import with_global_row_number
from strataloom.runtime import store

MAX_CAPACITY = 1 << 14


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    as_bytes: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. Only documents longer than ``capacity`` are split, and every chunk
    after the first is full. ``start`` is the chunk's token offset in the document. A null or empty text produces one
    chunk containing only ``end_id``. Rows with null or duplicate ids are processed like any other. ``ids`` is an array,
    or packed little-endian unsigned 32-bit integers if ``as_bytes`` is set. Long texts are not truncated, and other
    columns are ignored.
    """
    _check_capacity(capacity)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in DocumentEncoder(
            tokenizer_broadcast.value, end_id
        ).encode(batches):
            lengths = np.diff(offsets)
            counts = -(-lengths // capacity)
            rows = np.repeat(np.arange(len(lengths)), counts)
            chunk_index = ranges(np.zeros_like(counts), counts)
            end = lengths[rows] - capacity * (counts[rows] - 1 - chunk_index)
            start = np.maximum(end - capacity, 0)
            chunk_cols = {
                "piece": chunk_index.astype(np.int32),
                "start": start,
                "length": end - start,
            }
            tokens = id_column(token_ids, lengths_to_offsets(end - start), as_bytes)
            yield pa.record_batch(
                {"doc_id": doc_ids.take(rows), **chunk_cols, "ids": tokens}
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        chunk_batches,
        f"doc_id bigint, piece int, start bigint, length bigint, ids {id_type(as_bytes)}",
    )


def pack_pieces(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each ``(doc_id, piece, length, ...)`` row a ``sequence_id`` and an ``offset``, with no gaps between rows.

    Only the length histogram is collected to the driver. The resulting plan lists the slots for each length, and the
    n-th chunk in length order is assigned the n-th slot, so a very common length does not cause skew. Ties are broken
    by ``doc_id`` and ``piece``; null ids and duplicate rows get their own slots. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all others are preserved. Empty input returns no rows. Raises ``ValueError`` if
    a length is null or outside 1 to ``capacity``; :func:`chunk_documents` never produces such lengths.
    """
    _check_capacity(capacity)
    record = struct("*").alias("whole")
    stored = store(
        chunks.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("row"), record
        )
    )
    keys = stored.select("whole.length", "whole.doc_id", "whole.piece", "row")
    slot_ranges = chunks.sparkSession.sparkContext.broadcast(
        _build_slot_ranges(plan_sequences(_histogram(keys, capacity)))
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_slot(ranks: pa.Array) -> pa.Array:
        first_ranks, first_sequence_ids, offsets = slot_ranges.value
        range_index = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        sequence_ids = (
            first_sequence_ids[range_index]
            + ranks.to_numpy()
            - first_ranks[range_index]
        )
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[range_index]], ["sequence_id", "offset"]
        )

    slots = with_global_row_number(keys, keys.columns, "rank", start=0).select(
        "row", assign_slot("rank").alias("place")
    )
    return stored.join(slots, "row").select("whole.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, doc_ids, offsets, ids)`` rows.

    ``doc_ids`` and ``offsets`` record the document boundaries for attention masks.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    if isinstance(packed.schema["ids"].dataType, BinaryType):
        ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    else:
        ids = flatten("pieces.ids")
    boundaries = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select("sequence_id", *boundaries, ids.alias("ids"))
    )


def _check_capacity(capacity: int) -> None:
    """Validate the capacity, which bounds the histogram size, the planning time and the size of the broadcast plan."""
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"The capacity must be from 1 to {MAX_CAPACITY}.")


def _histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    return histogram


def _build_slot_ranges(
    plan: dict[Configuration, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first rank, first sequence id and offset for each slot of each configuration, sorted by length."""
    counts = np.array(list(plan.values()), np.int64)
    slot_counts = np.array([len(configuration) for configuration in plan], np.int64)
    lengths = np.array(
        [length for configuration in plan for length in configuration], np.int64
    )
    config_ids = np.repeat(np.arange(len(plan)), slot_counts)
    prefix_sums = lengths_to_offsets(lengths)
    offsets = (
        prefix_sums[:-1] - prefix_sums[lengths_to_offsets(slot_counts)[config_ids]]
    )
    order = np.argsort(lengths, kind="stable")
    return (
        lengths_to_offsets(counts[config_ids[order]])[:-1],
        lengths_to_offsets(counts)[config_ids[order]],
        offsets[order],
    )
