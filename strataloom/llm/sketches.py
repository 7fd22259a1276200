"""Parity sketches that prune the blocks the Jaccard join must search within a large cell.

Each shingle flips one bit of its set's sketch. The Hamming distance between two sketches is therefore a lower bound on
the size of the sets' symmetric difference, so pruning has no false negatives (Sandes, Teodoro and Melo, 2020).
Sketches are small enough for one task to compare a group of many blocks, called a *band*, with another band.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, greatest, least, size

from strataloom.llm.batches import (
    bytes_to_array,
    lengths_to_offsets,
    row_spans,
    texts_to_bytes,
)

_BLOCKS_PER_BAND = 8
_BITS_PER_BATCH = 1 << 20
_PAIRS_PER_BATCH = 1 << 16
_SETS_PER_PARTITION = 2_000
_MAX_PARTITIONS = 200_000


def find_candidate_blocks(
    sets: DataFrame, threshold: Fraction, count: int
) -> DataFrame:
    """Return ``(anchor, set_id, other)`` for each block in a set's cell that may contain a match at ``threshold``.

    Each of the ``count`` input sets has a ``size``, the ``shared`` shingles that also occur in another set, its ``own``
    block and the ``last`` block to search. ``sketch_words`` is constant within a cell. Pairs in which both sets are
    ``settled`` are skipped.
    """
    sketched = sets.withColumns(
        {"sketch": _sketch("shared", "sketch_words"), "n_shared": size("shared")}
    )
    replicated = sketched.selectExpr(
        *("anchor", "set_id", "settled", "own", "size", "n_shared", "sketch"),
        f"own DIV {_BLOCKS_PER_BAND} AS band",
        f"explode(sequence(0, last DIV {_BLOCKS_PER_BAND})) AS met",
    )
    tiles = replicated.withColumns(
        {"low": least("band", "met"), "high": greatest("band", "met")}
    )
    # Tiles are small but CPU-intensive, so set the partition count explicitly to stop AQE from coalescing by size.
    tile_keys = ["anchor", "low", "high"]
    num_partitions = min(count // _SETS_PER_PARTITION + 1, _MAX_PARTITIONS)
    grouped = tiles.repartition(num_partitions, *tile_keys).groupBy(tile_keys)
    return grouped.applyInArrow(
        lambda tile: _prefilter_tile(tile, threshold),
        "anchor bigint, set_id bigint, other bigint",
    )


def parity_sketches(shingles: pa.ListArray, word_counts: np.ndarray) -> pa.Array:
    """Compute a parity sketch per shingle list. ``word_counts`` gives each sketch's size in 64-bit words."""
    lengths = shingles.value_lengths().to_numpy()
    bit_counts = 64 * word_counts
    offsets = lengths_to_offsets(bit_counts)
    bit_indices = np.repeat(
        offsets[:-1], lengths
    ) + shingles.flatten().to_numpy() % np.repeat(bit_counts, lengths)
    parity = np.bincount(bit_indices, minlength=offsets[-1]).astype(np.uint8) & 1
    return bytes_to_array(np.packbits(parity), offsets // 8, pa.large_binary()).cast(
        pa.binary()
    )


def _sketch(shingles_col: str, word_count_col: str) -> Column:
    @arrow_udf("binary")
    def compute_sketches(shingles: pa.Array, word_counts: pa.Array) -> pa.Array:
        counts = word_counts.to_numpy()
        spans = row_spans(64 * counts, _BITS_PER_BATCH)
        return pa.concat_arrays(
            [
                parity_sketches(shingles[start:end], counts[start:end])
                for start, end in spans
            ]
        )

    return compute_sketches(shingles_col, word_count_col)


def _prefilter_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare sketches across two bands, or within one, and return the candidate blocks for each set.

    At similarity ``t``, the symmetric difference of two sets is at most ``(1 - t) / (1 + t)`` times their summed
    sizes. A set's distance budget is its share of that bound, minus the number of shingles unique to it.
    """
    sizes = tile["size"].to_numpy().astype(np.int64)
    unshared = tile["size"].to_numpy() - tile["n_shared"].to_numpy()
    scale = threshold.denominator + threshold.numerator
    budgets = (
        sizes * (threshold.denominator - threshold.numerator)
        - unshared.astype(np.int64) * scale
    )
    sketches = texts_to_bytes(tile["sketch"])[0].reshape(len(tile), -1).view(np.uint64)
    blocks, block_indices = np.unique(tile["own"].to_numpy(), return_inverse=True)
    bands = tile["band"].to_numpy()
    is_active = ~tile["settled"].to_numpy()
    is_low = bands == tile["low"].to_numpy()
    is_high = bands == tile["high"].to_numpy()

    candidate_mask = np.zeros((len(tile), len(blocks)), bool)
    for left_mask, right_mask in [
        (is_low & is_active, is_high),
        (~is_low & is_active, is_low & ~is_active),
    ]:
        for left, right, distances in _find_candidate_pairs(
            sketches, -(-budgets // scale), left_mask, right_mask
        ):
            smaller = np.minimum(sizes[left], sizes[right])
            larger = np.maximum(sizes[left], sizes[right])
            is_candidate = (left != right) & (
                smaller * threshold.denominator >= larger * threshold.numerator
            )
            is_candidate &= distances * scale <= budgets[left] + budgets[right]
            left = left[is_candidate]
            right = right[is_candidate]
            candidate_mask[left, block_indices[right]] = candidate_mask[
                right, block_indices[left]
            ] = True
    rows, columns = np.nonzero(candidate_mask)
    return (
        tile.select(["anchor", "set_id"])
        .take(rows)
        .append_column("other", pa.array(blocks[columns], pa.int64()))
    )


def _find_candidate_pairs(
    sketches: np.ndarray,
    budgets: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(left_rows, right_rows, distances)`` for pairs whose Hamming distance is within their combined budget."""
    left_rows = np.flatnonzero(left_mask)
    right_rows = np.flatnonzero(right_mask)
    right_words = np.ascontiguousarray(sketches[right_rows].T)
    step = _PAIRS_PER_BATCH // (len(right_rows) + 1) + 1
    base_excess = -budgets[right_rows].astype(np.int32)
    for start in range(0, len(left_rows), step):
        left_batch = left_rows[start : start + step]
        excess = np.tile(base_excess, (len(left_batch), 1))
        for left, right in zip(sketches[left_batch].T, right_words, strict=True):
            excess += np.bitwise_count(left[:, None] ^ right)
        rows, columns = np.nonzero(excess <= budgets[left_batch, None].astype(np.int32))
        yield left_batch[rows], right_rows[columns], excess[rows, columns].astype(
            np.int64
        ) - base_excess[columns]
