"""Character and whitespace normalization, the first stage of the SentencePiece transducer.

A model's character map, such as NFKC, is a deterministic byte-level automaton whose final states point to replacements.
It is run from every character position in a batch of texts at once, and the leftmost-longest matches are replaced.
"""

import itertools
import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strataloom.llm.batches import bytes_to_array, texts_to_bytes, text_spans

SPACE_MARK = "▁"

_SLICE_BYTES = 1 << 18
# Bit fields of a cell in the double-array trie that stores a character map.
_LABEL_BITS = 0x800000FF
_FINAL_BIT = 0x100
_WIDE_BIT = 0x200
_VALUE_BITS = 0x7FFFFFFF
_BASE_SHIFT = 10
_UNCHANGED = -1


class Normalizer:
    """Applies ``character_map`` to everything except ``protected`` strings, then normalizes whitespace."""

    def __init__(
        self,
        character_map: bytes,
        protected: Collection[str],
        adds_prefix: bool,
        collapses_spaces: bool,
    ):
        self._character_map = (
            _CharacterMap(character_map, protected) if character_map else None
        )
        self._adds_prefix = adds_prefix
        self._collapses_spaces = collapses_spaces

    def normalize(self, texts: pa.ChunkedArray) -> pa.ChunkedArray:
        """Normalize the texts, treating any ``SPACE_MARK`` in the input as a space."""
        is_empty = pc.equal(texts, "")
        if self._character_map:
            slices = (
                texts[start:end] for start, end in text_spans(texts, _SLICE_BYTES)
            )
            texts = pa.chunked_array(
                [*map(self._character_map.rewrite, slices)], pa.string()
            )
        if self._collapses_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._adds_prefix:
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.utf8_rtrim(texts, " ") if self._collapses_spaces else texts


def leftmost_longest(lengths: np.ndarray) -> np.ndarray:
    """Return the start positions of the non-overlapping leftmost-longest matches.

    ``lengths`` holds the length of the longest match at each position, or 0 if there is none.
    """
    starts = np.flatnonzero(lengths)
    ends = starts + lengths[starts]
    next_match = np.searchsorted(starts, ends)
    # Select every match that no earlier match overlaps, then repeatedly select the first match after a selected one.
    is_selected = np.append(starts, len(lengths)) >= np.append(
        0, np.maximum.accumulate(ends)
    )
    frontier = next_match[is_selected[:-1]]
    while len(frontier := frontier[~is_selected[frontier]]):
        is_selected[frontier] = True
        frontier = next_match[frontier]
    return starts[is_selected[:-1]]


class _CharacterMap:
    def __init__(self, compiled_map: bytes, protected: Collection[str]):
        trie_size = int.from_bytes(compiled_map[:4], "little")
        self._cells = np.frombuffer(compiled_map, "<u4", trie_size // 4, 4).astype(
            np.int64
        )
        self._bases = np.arange(len(self._cells)) ^ self._cells >> _BASE_SHIFT << 8 * (
            self._cells & _WIDE_BIT > 0
        )
        replacements = compiled_map[4 + trie_size :]
        self._replacements = pa.array(replacements.split(b"\0"), pa.large_binary())
        self._replacement_ends = np.flatnonzero(
            np.frombuffer(replacements, np.uint8) == 0
        )
        longest_first = sorted(
            (text.encode() for text in protected), key=len, reverse=True
        )
        self._protected = (
            re.compile(b"(?=(%s))" % b"|".join(map(re.escape, longest_first)))
            if protected
            else None
        )

    def rewrite(self, texts: pa.ChunkedArray) -> pa.Array:
        data, offsets = texts_to_bytes(texts)
        lengths, outputs = self._longest_matches(data, offsets)
        for start, end in itertools.pairwise(offsets) if self._protected else ():
            for match in self._protected.finditer(data.data, start, end):
                lengths[match.start()], outputs[match.start()] = (
                    match.end(1) - match.start(),
                    _UNCHANGED,
                )
        starts = leftmost_longest(lengths)
        starts = starts[outputs[starts] != _UNCHANGED]

        splits = np.unique(np.concatenate([offsets, starts, starts + lengths[starts]]))
        parts = pa.concat_arrays(
            [bytes_to_array(data, splits, pa.large_binary()), self._replacements]
        )
        indices = np.arange(len(splits) - 1)
        indices[np.searchsorted(splits, starts)] = len(indices) + np.searchsorted(
            self._replacement_ends, outputs[starts]
        )
        data, part_offsets = texts_to_bytes(parts.take(indices))
        return bytes_to_array(
            data, part_offsets[np.searchsorted(splits, offsets)], pa.large_string()
        ).cast(pa.string())

    def _longest_matches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and replacement offset of the longest match starting at each byte."""
        lengths, outputs = np.zeros((2, len(data)), np.int32)
        is_within_text = np.ones(len(data) + 1, bool)
        is_within_text[offsets] = False
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        length = 0
        states = np.zeros_like(starts)
        while len(starts):
            labels, length = data[starts + length], length + 1
            states = self._bases[states] ^ labels
            has_transition = self._cells[states] & _LABEL_BITS == labels
            is_final = has_transition & (self._cells[states] & _FINAL_BIT > 0)
            lengths[starts[is_final]] = length
            outputs[starts[is_final]] = (
                self._cells[self._bases[states[is_final]]] & _VALUE_BITS
            )
            is_active = has_transition & is_within_text[starts + length]
            starts = starts[is_active]
            states = states[is_active]
        return lengths, outputs
