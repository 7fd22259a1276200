"""Incidence matrices in compressed sparse row (CSR) format, with row-wise multiplication (Gustavson, 1978)."""

from typing import NamedTuple

import numpy as np

from strataloom.llm.batches import lengths_to_offsets, ranges


class Incidence(NamedTuple):
    """A binary CSR matrix. The nonzero columns of row ``i`` are ``columns[starts[i]:starts[i + 1]]``.

    Duplicate entries within a row are summed.
    """

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> "Incidence":
        """Build a matrix whose rows span consecutive column ranges, e.g. to map tokens to bytes."""
        starts = lengths_to_offsets(lengths)
        return cls(starts, np.arange(starts[-1]), int(starts[-1]))

    @classmethod
    def of_labels(cls, labels: np.ndarray, width: int) -> "Incidence":
        """Build a one-hot matrix from ``labels``, e.g. to map tokens to groups."""
        return cls(np.arange(len(labels) + 1), labels, width)

    @property
    def height(self) -> int:
        return len(self.starts) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each stored entry."""
        return np.repeat(np.arange(self.height), np.diff(self.starts))

    def transposed(self) -> "Incidence":
        """Return the transpose in CSR format."""
        starts = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return Incidence(
            starts, self.rows()[np.argsort(self.columns, kind="stable")], self.height
        )

    def times(self, other: "Incidence") -> tuple["Incidence", np.ndarray]:
        """Return the matrix product's sparsity pattern, with sorted columns in each row, and its nonzero values.

        Each output row is the sum of the rows of ``other`` selected by the corresponding row of this matrix. All rows
        are gathered at once, and a sort replaces the accumulator that a row-by-row loop would use.
        """
        sizes = np.diff(other.starts)[self.columns]
        col_bits = other.width.bit_length()
        coords = (
            np.repeat(self.rows() << col_bits, sizes)
            | other.columns[ranges(other.starts[self.columns], sizes)]
        )
        if np.any(coords[1:] < coords[:-1]):
            coords.sort()
        run_starts = np.flatnonzero(np.diff(coords, prepend=-1))
        distinct = coords[run_starts]
        starts = np.searchsorted(distinct, np.arange(self.height + 1) << col_bits)
        return Incidence(starts, distinct & (1 << col_bits) - 1, other.width), np.diff(
            run_starts, append=len(coords)
        )

    def times_vector(self, values: np.ndarray) -> np.ndarray:
        """Multiply the matrix by the integer vector ``values``."""
        return np.diff(lengths_to_offsets(values[self.columns])[self.starts])
