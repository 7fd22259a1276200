"""Align the tokens that two tokenizers produce for the same texts, one batch at a time.

Neither tokenizer emits tokens spanning a word and the following space, so texts are split there and each distinct word
in a batch is tokenized and aligned once. A text-by-word matrix then maps the results back to the texts.
"""

import functools
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strataloom.llm.batches import (
    bytes_to_array,
    to_list_array,
    lengths_to_offsets,
    row_spans,
    texts_to_bytes,
)
from strataloom.llm.byte_tokenizers import ByteLevelTokenizer, SentencePieceTokenizer
from strataloom.llm.sparse import Incidence

OVERLAP = "overlap"
SHARED_GROUP = "shared_group"

_BYTES_PER_BATCH = 1 << 18


class Alignment(NamedTuple):
    """Token ids from tokenizers A and B and the links between them. Tokens are indexed across all texts.

    ``links`` has a row per A token and a column per B token. ``a_groups`` and ``b_groups`` map tokens to groups.
    """

    a: pa.ListArray
    b: pa.ListArray
    links: Incidence
    a_groups: Incidence
    b_groups: Incidence

    def link_offsets(self) -> np.ndarray:
        """Return the start offset of each text's links, followed by the total link count."""
        return self.links.starts[self.a.offsets.to_numpy()]

    def group_offsets(self) -> np.ndarray:
        """Return the start offset of each text's groups, followed by the total group count."""
        return np.append(self.a_groups.columns, self.a_groups.width)[
            self.a.offsets.to_numpy()
        ]

    def linked_pairs(self) -> np.ndarray:
        """Return each link packed into an int64 as ``a_id * 2**32 + b_id``."""
        a_ids, b_ids = (
            ids.values.to_numpy().astype(np.int64) for ids in (self.a, self.b)
        )
        return a_ids[self.links.rows()] << 32 | b_ids[self.links.columns]

    def spelt_groups(self) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        joined_ids = (
            pc.binary_join(
                to_list_array(ids.values.cast(pa.string()), groups.transposed().starts),
                ",",
            )
            for ids, groups in ((self.a, self.a_groups), (self.b, self.b_groups))
        )
        return pc.binary_join(
            to_list_array(
                pc.binary_join_element_wise(*joined_ids, "|"), self.group_offsets()
            ),
            ";",
        )


class TokenizerPair:
    """A byte-level ``tokenizers`` vocabulary A and a SentencePiece model B. Both treat special tokens as plain text.

    The tokenizers are loaded lazily, so a broadcast pair is loaded once per worker rather than once per task.
    """

    def __init__(self, a_definition: bytes, b_model: bytes):
        if (json.loads(a_definition).get("decoder") or {}).get("type") != "ByteLevel":
            raise ValueError("The first tokenizer must be a byte-level one.")
        self._a_definition = a_definition
        self._b_model = b_model

    @functools.cached_property
    def works_by_word(self) -> bool:
        """Whether texts can safely be split into words. If not, each text is treated as a single word."""
        return all(tokenizer.ends_tokens_with_words() for tokenizer in self._sides)

    @functools.cached_property
    def _sides(self) -> tuple[ByteLevelTokenizer, SentencePieceTokenizer]:
        return ByteLevelTokenizer(self._a_definition), SentencePieceTokenizer(
            self._b_model
        )

    def split(
        self, texts: pa.ChunkedArray
    ) -> tuple[list[pa.ListArray], Iterator[tuple[slice, Incidence]]]:
        """Return the A and B ids of each distinct word, and a text-by-word matrix for each slice of ``texts``.

        Non-empty texts are prefixed with a space. A word that fails to round-trip through either tokenizer gets no
        ids, and any text containing it is treated as empty.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = texts_to_bytes(prefixed)
        is_boundary = np.append(_word_start_offsets(data) & self.works_by_word, False)
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = bytes_to_array(data, bounds, pa.large_binary()).dictionary_encode()
        word_offsets = np.searchsorted(bounds, offsets)
        word_indices = words.indices.to_numpy()
        encodings = [tokenizer.encode(words.dictionary) for tokenizer in self._sides]
        mismatches = (
            pc.not_equal(tokenizer.spell(ids), words.dictionary)
            for tokenizer, ids in zip(self._sides, encodings, strict=True)
        )
        is_lossy = pc.or_(*mismatches).to_numpy(zero_copy_only=False)

        def iter_slices() -> Iterator[tuple[slice, Incidence]]:
            for start, end in row_spans(np.diff(offsets), _BYTES_PER_BATCH):
                starts = word_offsets[start : end + 1]
                text_words = Incidence(
                    starts - starts[0],
                    word_indices[starts[0] : starts[-1]],
                    len(is_lossy),
                )
                is_valid = text_words.times_vector(is_lossy) == 0
                sizes = np.diff(starts)
                valid_words = text_words.columns[np.repeat(is_valid, sizes)]
                yield slice(start, end), Incidence(
                    lengths_to_offsets(sizes * is_valid), valid_words, text_words.width
                )

        return [
            pc.if_else(is_lossy, pa.scalar([], ids.type), ids) for ids in encodings
        ], iter_slices()

    def align(self, a: pa.ListArray, b: pa.ListArray, link_mode: str) -> Alignment:
        """Align two token sequences that decode to the same bytes.

        Multiplying the token-by-byte and byte-by-token matrices gives the byte overlap of each token pair. A group ends
        where two overlapping tokens share an end offset. Multiplying the token-by-group and group-by-token matrices
        links tokens in the same group.
        """
        encodings = zip(self._sides, (a, b), strict=True)
        a_bytes, b_bytes = (
            Incidence.of_runs(tokenizer.lengths[ids.values.to_numpy()])
            for tokenizer, ids in encodings
        )
        overlaps, _ = a_bytes.times(b_bytes.transposed())
        a_tokens = overlaps.rows()
        b_tokens = overlaps.columns
        is_group_end = a_bytes.starts[a_tokens + 1] == b_bytes.starts[b_tokens + 1]
        a_groups, b_groups = (
            _groups_ending_at(tokens[is_group_end]) for tokens in (a_tokens, b_tokens)
        )
        links = (
            overlaps
            if link_mode == OVERLAP
            else a_groups.times(b_groups.transposed())[0]
        )
        return Alignment(a, b, links, a_groups, b_groups)


def _groups_ending_at(last_tokens: np.ndarray) -> Incidence:
    labels = np.repeat(np.arange(len(last_tokens)), np.diff(last_tokens, prepend=-1))
    return Incidence.of_labels(labels, len(last_tokens))


def _word_start_offsets(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces known to follow non-whitespace. Non-ASCII whitespace has lead byte C2 or E1 to E3."""
    is_word_start = data == 0x20
    is_word_start[1:] &= data[:-1] > 0x20
    is_word_start[2:] &= data[:-2] != 0xC2
    is_word_start[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_word_start
