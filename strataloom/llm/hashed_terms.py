"""Extract terms from texts as 63-bit hashes, and store sets of terms in bounded memory.

A term is a lowercase word, a stem (``idiot*``), or a marker that either one is repeated within a text (``idiot+``).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, posexplode, shiftright

from strataloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    ranges,
    texts_to_bytes,
)

_STEM_LETTERS = (5, 7)
_PARTS = 3
_PART_BITS = 21
_PART_MASK = (1 << _PART_BITS) - 1
# The SplitMix64 finalizer multipliers, and an arbitrary XOR mask that derives the hash of a term's repeated form.
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_REPETITION = 0x2545F4914F6CDD1D


class TermSet(NamedTuple):
    """A partitioned Bloom filter that stores the sorted distinct values of each 21-bit part of its members' hashes.

    It has no false negatives and stores at most 3 * 2**21 values, regardless of the number of members. A member's
    feature index is the position of its first hash part.
    """

    parts: list[np.ndarray]

    @classmethod
    def of_hashes(cls, hashes: np.ndarray) -> "TermSet":
        """Build a set from a small array of term hashes."""
        return cls(
            [
                np.unique(_extract_hash_part(hashes, part_index))
                for part_index in range(_PARTS)
            ]
        )

    @classmethod
    def of_table(cls, terms_df: DataFrame) -> "TermSet":
        """Build a set from the hashes in the ``term`` column. Only the filter is collected to the driver."""
        parts = (
            shiftright("term", _PART_BITS * i).bitwiseAND(_PART_MASK).cast("int")
            for i in range(_PARTS)
        )
        part_indices, values = (
            c.to_numpy()
            for c in terms_df.select(posexplode(array(*parts))).distinct().toArrow()
        )
        return cls(
            [
                np.sort(values[part_indices == part_index])
                for part_index in range(_PARTS)
            ]
        )

    @property
    def feature_count(self) -> int:
        return len(self.parts[0])

    def features(self, hashes: np.ndarray) -> np.ndarray:
        """Return the feature index of each term, or -1 if it is not in the set."""
        candidates = np.arange(len(hashes))
        features = np.full(len(hashes), -1, np.int32)
        for part_index, values in enumerate(self.parts):
            candidates = candidates[
                np.isin(
                    _extract_hash_part(hashes[candidates], part_index),
                    values,
                    kind="table",
                )
            ]
        features[candidates] = np.searchsorted(
            self.parts[0], _extract_hash_part(hashes[candidates], 0)
        )
        return features


def hash_terms(terms: Iterable[str]) -> np.ndarray:
    """Return the hash of each term string."""
    term_array = pa.array(terms, pa.string())
    return _compute_hashes(pc.utf8_rtrim(term_array, "+")) ^ _REPETITION * pc.ends_with(
        term_array, "+"
    ).to_numpy(zero_copy_only=False)


def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and document frequency of every term."""
    term_indices, _, hashes = _terms_by_text(texts)
    counts = np.bincount(term_indices[term_indices >= 0], minlength=len(hashes))
    return hashes[counts > 0], counts[counts > 0]


def features_by_text(texts: pa.Array, term_set: TermSet) -> pa.ListArray:
    """Return the feature indices of each text's distinct terms that are in ``term_set``."""
    term_indices, offsets, hashes = _terms_by_text(texts, term_set)
    return _drop_unknown_terms(
        np.append(term_set.features(hashes), np.int32(-1))[term_indices], offsets
    )


def _terms_by_text(
    texts: pa.Array, term_set: TermSet | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct term indices (padded with -1), the per-text offsets, and the hashes they index."""
    chunks = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded_chunks = chunks.flatten().dictionary_encode()
    words = pc.split_pattern_regex(
        pc.utf8_lower(encoded_chunks.dictionary), r"[^\pL\pM\pN]+"
    )
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.values, 0, n), "*", ""
        )
        for n in _STEM_LETTERS
    ]
    is_long_enough = (
        pc.utf8_length(words.values).to_numpy()
        >= np.array([1, *_STEM_LETTERS])[:, None]
    )
    terms = pc.if_else(
        is_long_enough.ravel(), pa.concat_arrays([words.values, *stems]), None
    ).dictionary_encode()
    base_hashes = _compute_hashes(terms.dictionary)
    hash_indices = terms.indices.fill_null(-1).to_numpy()
    if term_set is not None:
        in_set = (term_set.features(base_hashes) >= 0) | (
            term_set.features(base_hashes ^ _REPETITION) >= 0
        )
        base_hashes = base_hashes[in_set]
        hash_indices = np.append(np.where(in_set, np.cumsum(in_set) - 1, -1), -1)[
            hash_indices
        ]

    terms_by_word = hash_indices.reshape(is_long_enough.shape).T
    occurrences = _drop_unknown_terms(
        terms_by_word.ravel(), terms_by_word.shape[1] * words.offsets.to_numpy()
    ).take(encoded_chunks.indices)
    offsets = occurrences.offsets.to_numpy()[chunks.offsets.to_numpy()]
    text_term_keys = np.sort(
        np.repeat(np.arange(len(texts)) << 32, np.diff(offsets))
        + occurrences.values.to_numpy()
    )
    is_first = np.diff(text_term_keys, prepend=-1) != 0
    term_indices = text_term_keys.astype(np.int32)
    term_indices[~is_first] = np.where(
        np.roll(is_first, 1), term_indices + len(base_hashes), -1
    )[~is_first]
    return (
        term_indices,
        offsets,
        np.concatenate([base_hashes, base_hashes ^ _REPETITION]),
    )


def _compute_hashes(terms: pa.Array) -> np.ndarray:
    """Hash each term by summing the hashes of its (position, byte) pairs."""
    data, offsets = texts_to_bytes(terms)
    mixed = (
        ranges(np.ones(len(terms), np.int64), np.diff(offsets)) << 8 | data
    ).astype(np.uint64)
    for multiplier in _MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(31)
    return (np.add.reduceat(mixed, offsets[:-1]) >> np.uint64(1)).astype(np.int64)


def _extract_hash_part(hashes: np.ndarray, part_index: int) -> np.ndarray:
    return (hashes >> _PART_BITS * part_index & _PART_MASK).astype(np.int32)


def _drop_unknown_terms(term_indices: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return to_list_array(
        term_indices[term_indices >= 0], lengths_to_offsets(term_indices >= 0)[offsets]
    )
