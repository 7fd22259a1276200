"""Tests for worker memory usage when clustering one block of terms. The terms are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from strataloom.operators import clustering

SHAPE = (10, 5)


def test_block_assignment_does_not_copy_all_centroids():
    terms = [f"a{i} b{i}" for i in range(5_000)]
    entries = [
        (0, term, token, 0.5 if token else 1.0)
        for term in terms
        for token in ["", *term.split()]
    ]
    packed = clustering._pack_block(
        pa.table(list(zip(*entries, strict=True)), ["block", "term", "token", "weight"])
    )
    block = clustering._Block(packed, SHAPE)
    assignments = np.random.default_rng(1).integers(5, size=(len(terms), 10))
    totals = block.sums(assignments)
    tracemalloc.start()
    try:
        nearest = block.nearest(totals, np.full(SHAPE, 1_000.0), np.zeros(SHAPE))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (nearest == assignments).all() and peak_bytes < totals["sums"].nbytes / 2


def test_unpack_matrix_handles_sliced_chunked_and_large_binary_arrays():
    matrix = np.arange(12.0).reshape(4, 3)
    for binary_type in (pa.binary(), pa.large_binary()):
        packed = clustering._pack_matrix(matrix).cast(binary_type)
        for chunks in ([packed[1:]], [packed[1:2], packed[2:]]):
            assert (
                clustering._unpack_matrix(pa.chunked_array(chunks), 3) == matrix[1:]
            ).all()
