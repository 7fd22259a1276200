"""A SentencePiece vocabulary as a weighted finite-state transducer over the tropical semiring.

The transducer is the composition of three parts:

- The normalizer applies the model's character map, normalizes whitespace and prepends a space to the text.
- The lexicon is a trie that consumes a piece's characters and emits its id. An out-of-vocabulary character has a
  fallback arc, which emits the ids of its UTF-8 bytes.
- The grammar weights each piece given the previous one. For a unigram vocabulary, the weight is the negated score. BPE
  scores are merge priorities and cannot be summed, but a segmentation matches BPE's if and only if every adjacent pair
  in it does (Berglund et al., 2024). The weight is therefore zero for such pairs and infinite for all others.
  BPE matches user-defined pieces verbatim, leftmost-longest, so no other arc may overlap them.

Composing the transducer with a text gives an acyclic lattice whose shortest path yields the same ids as SentencePiece.
"""

import itertools
import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from strataloom.llm.batches import (
    bytes_to_array,
    to_list_array,
    lengths_to_offsets,
    ranges,
    texts_to_bytes,
    text_spans,
)
from strataloom.llm.normalizer import SPACE_MARK, Normalizer, leftmost_longest

# SentencePiece's score penalty for an unknown character, relative to the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
# SentencePiece's score for a user-defined piece in a unigram model, per byte after the first.
_USER_DEFINED_BONUS = np.float32(0.1)
_LATTICE_BYTES = 1 << 18
_CODE_BITS = 21
_NO_ARC = -1


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` maps a piece's text, with plain spaces, to its id and score. ``surfaces`` holds each id's bytes."""

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: list[int] | None
    unknown_id: int
    is_bpe: bool
    adds_prefix: bool
    collapses_spaces: bool
    character_map: bytes = b""
    user_defined: frozenset[str] = frozenset()


class Transducer:
    """The compiled transducer. It is vectorized over words, advancing all their lattices one character per step."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._fallback = len(vocabulary.surfaces)
        # Output labels above the id range all mean fallback. A character that BPE can merge needs its own label.
        outputs = {
            piece: piece_id for piece, (piece_id, _) in vocabulary.pieces.items()
        }
        outputs |= zip(
            sorted(set("".join(outputs)) - outputs.keys()),
            itertools.count(self._fallback + 1),
        )
        self._grammar = (
            _MergeGrammar(vocabulary, outputs)
            if vocabulary.is_bpe
            else _UnigramGrammar(vocabulary)
        )
        self._fixed_ids = [
            outputs[piece] for piece in vocabulary.user_defined if vocabulary.is_bpe
        ]
        protected_pieces = [
            piece.replace(" ", SPACE_MARK) for piece in vocabulary.user_defined
        ]
        whitespace_options = vocabulary.adds_prefix, vocabulary.collapses_spaces
        self._normalizer = Normalizer(
            vocabulary.character_map, protected_pieces, *whitespace_options
        )
        transitions, final_outputs = {}, {}
        for piece, output in outputs.items():
            state = 0
            for character in piece:
                state = transitions.setdefault(
                    state << _CODE_BITS | ord(character), len(transitions) + 1
                )
            final_outputs[state] = output
        # A transition's target state is its position in this index plus one.
        self._transitions = pd.Index(np.array([*transitions], np.int64))
        self._outputs = np.array(
            [
                final_outputs.get(state, _NO_ARC)
                for state in range(len(transitions) + 1)
            ],
            np.int32,
        )

    def normalize(self, texts: pa.ChunkedArray) -> pa.ChunkedArray:
        """Apply the vocabulary's normalization rules to each text."""
        return self._normalizer.normalize(texts)

    def shortest_paths(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids along the shortest path for each normalized, non-empty word."""
        spans = list(text_spans(words, _LATTICE_BYTES)) or [(0, 0)]
        return pa.concat_arrays([self._solve(words[start:end]) for start, end in spans])

    def _solve(self, words: pa.Array) -> pa.ListArray:
        data, byte_offsets = texts_to_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        char_starts = np.flatnonzero(np.append(data, 0) & 0xC0 != 0x80)
        path_outputs = self._best_outputs(
            code_points, np.searchsorted(char_starts, byte_offsets)
        )

        # Store each output at the first byte of its arc's last character. Fallback uses all of the character's bytes.
        outputs = np.full(len(data), _NO_ARC, np.int32)
        outputs[char_starts[:-1]] = path_outputs
        is_unknown = np.repeat(path_outputs >= self._fallback, np.diff(char_starts))
        if self._vocabulary.byte_ids:
            outputs[is_unknown] = np.take(self._vocabulary.byte_ids, data[is_unknown])
        else:
            follows_unknown = np.roll(is_unknown, 1)
            follows_unknown[byte_offsets[:-1]] = False
            outputs[is_unknown] = np.where(
                follows_unknown[is_unknown], _NO_ARC, self._vocabulary.unknown_id
            )
        return to_list_array(
            outputs[outputs >= 0], lengths_to_offsets(outputs >= 0)[byte_offsets]
        )

    def _best_outputs(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run :meth:`_trace` on the words' lattice, forcing the path through matched user-defined BPE pieces."""
        arcs = self._compose(code_points, offsets)
        if not self._fixed_ids:
            return self._trace(arcs)
        ends, columns = np.nonzero(np.isin(arcs, self._fixed_ids))
        max_lengths = np.zeros(len(code_points), np.intp)
        np.maximum.at(max_lengths, ends - columns - 1, columns + 1)
        starts = leftmost_longest(max_lengths)
        ends = starts + max_lengths[starts]
        path_outputs = self._trace(
            self._compose(code_points, np.concatenate([offsets, starts, ends]))
        )
        path_outputs[ranges(starts, ends - starts)] = _NO_ARC
        path_outputs[ends - 1] = arcs[ends, ends - starts - 1]
        return path_outputs

    def _compose(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the lattice. ``arcs[end, length - 1]`` is the lexicon output for ``length`` characters up to ``end``."""
        is_inside_word = np.ones(len(code_points) + 1, bool)
        is_inside_word[offsets] = False
        positions = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        arcs_by_length = []
        while len(positions) or not arcs_by_length:
            states = (
                self._transitions.get_indexer(
                    states << _CODE_BITS | code_points[positions]
                )
                + 1
            )
            positions = positions + 1
            arcs_by_length.append(np.full(len(code_points) + 1, _NO_ARC, np.int32))
            arcs_by_length[-1][positions] = self._outputs[states]
            is_active = (states > 0) & is_inside_word[positions]
            positions = positions[is_active]
            states = states[is_active]
        arcs_by_length[0][arcs_by_length[0] == _NO_ARC] = self._fallback
        return np.stack(arcs_by_length, axis=1)

    def _trace(self, arcs: np.ndarray) -> np.ndarray:
        """Run a Viterbi search and return, for each character, the output of the shortest-path arc that ends there.

        Every path passes through the cut points (positions that no arc spans), so the segments between them are solved
        in parallel. The grammar leaves one best piece before each position, so no other state is needed.
        """
        positions = np.arange(len(arcs))
        earliest_starts = (
            positions - arcs.shape[1] + (arcs[:, ::-1] >= 0).argmax(axis=1)
        )
        is_cut_point = np.append(
            np.minimum.accumulate(earliest_starts[:0:-1])[::-1] == positions[:-1], True
        )
        distance = np.zeros(len(arcs))
        last_piece = np.full(len(arcs), self._fallback)
        best_length = np.zeros(len(arcs), np.intp)

        ends = np.flatnonzero(is_cut_point)[:-1] + 1
        while len(ends):
            rows, columns = np.nonzero(arcs[ends] >= 0)
            starts = ends[rows] - columns - 1
            row_offsets = np.flatnonzero(columns == 0)
            pieces = arcs[ends[rows], columns]
            path_costs = distance[starts] + self._grammar.weights(
                last_piece[starts], pieces
            )
            is_min_cost = (
                path_costs == np.minimum.reduceat(path_costs, row_offsets)[rows]
            )
            best_arcs = np.maximum.reduceat(
                np.where(is_min_cost, np.arange(len(rows)), 0), row_offsets
            )
            best_length[ends] = columns[best_arcs] + 1
            ends, best_arcs = ends[~is_cut_point[ends]], best_arcs[~is_cut_point[ends]]
            distance[ends], last_piece[ends] = path_costs[best_arcs], pieces[best_arcs]
            ends = ends + 1

        path_outputs = np.full(len(arcs), _NO_ARC, np.int32)
        ends = np.flatnonzero(is_cut_point)[1:]
        while len(ends):
            path_outputs[ends] = arcs[ends, best_length[ends] - 1]
            ends = ends - best_length[ends]
            ends = ends[~is_cut_point[ends]]
        return path_outputs[1:]


class _UnigramGrammar:
    def __init__(self, vocabulary: Vocabulary):
        scores = dict(
            entry
            for piece, entry in vocabulary.pieces.items()
            if piece not in vocabulary.user_defined
        )
        self._costs = np.full(
            len(vocabulary.surfaces) + 1,
            _UNKNOWN_PENALTY - min(scores.values(), default=0),
        )
        self._costs[list(scores)] = np.negative(list(scores.values()))
        for piece in vocabulary.user_defined:
            byte_count = len(piece.replace(" ", SPACE_MARK).encode())
            self._costs[vocabulary.pieces[piece][0]] = -_USER_DEFINED_BONUS * (
                byte_count - 1
            )

    def weights(self, _previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self._costs.take(pieces, mode="clip")


class _MergeGrammar:
    """A grammar that accepts only adjacent pieces that BPE leaves unmerged. Weights are computed lazily and cached."""

    _MOST_KNOWN_PAIRS = 1 << 20

    def __init__(self, vocabulary: Vocabulary, outputs: dict[str, int]):
        self._scores = {piece: score for piece, (_, score) in vocabulary.pieces.items()}
        self._texts = {output: piece for piece, output in outputs.items()}
        self._known, self._histories = {}, {}

    def weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if len(self._known) > self._MOST_KNOWN_PAIRS:
            self._known.clear()
        pair_indices, pairs = pd.factorize(previous << 32 | pieces)
        pairs = pairs.tolist()
        for pair in itertools.filterfalse(self._known.__contains__, pairs):
            left = self._texts.get(pair >> 32, "")
            right = self._texts.get(pair & 0xFFFFFFFF, "")
            self._known[pair] = 0.0 if self._stay_apart(left, right) else math.inf
        return np.fromiter(map(self._known.__getitem__, pairs), float, len(pairs))[
            pair_indices
        ]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in score order and check that no merge across their boundary takes priority."""
        left_history = self._history(left)
        right_history = self._history(right)
        if left_history[-1][0] != left or right_history[-1][0] != right:
            return False
        left_step = right_step = 0
        while left and right:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[left_step],
                right_history[right_step],
            )
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                break
            left_step, right_step = (
                (left_step + 1, right_step)
                if left_score >= right_score
                else (left_step, right_step + 1)
            )
        return True

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return ``(first symbol, last symbol, next merge score)`` for each stage of BPE on the piece in isolation."""
        if piece not in self._histories:
            symbols, stages = list(piece) or [""], []
            while not stages or stages[-1][2] > -math.inf:
                scores = [
                    self._scores.get(a + b, -math.inf)
                    for a, b in itertools.pairwise(symbols)
                ] or [-math.inf]
                stages.append((symbols[0], symbols[-1], max(scores)))
                merge_index = scores.index(max(scores))
                symbols[merge_index : merge_index + 2] = [
                    "".join(symbols[merge_index : merge_index + 2])
                ]
            self._histories[piece] = stages
        return self._histories[piece]


class InverseTransducer:
    """The inverse transducer, which decodes token ids to text. This direction is deterministic."""

    def __init__(self, vocabulary: Vocabulary):
        leading_surfaces = list(vocabulary.surfaces)
        strips_leading_space = vocabulary.adds_prefix or vocabulary.collapses_spaces
        for piece, (piece_id, _) in (
            vocabulary.pieces.items() if strips_leading_space else ()
        ):
            leading_surfaces[piece_id] = piece.removeprefix(" ").encode()
        self._is_visible = np.array([*map(bool, vocabulary.surfaces)])
        self._ends_opening = (
            np.array([*map(bool, leading_surfaces)])
            if vocabulary.collapses_spaces
            else self._is_visible
        )
        self._surfaces = pa.array(
            vocabulary.surfaces + leading_surfaces, pa.large_binary()
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to text. Control ids emit nothing, and each invalid UTF-8 byte becomes U+FFFD."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._is_visible):
            raise ValueError("An id is outside the vocabulary.")
        stops = np.append(np.flatnonzero(self._ends_opening[ids]), len(ids))
        prefix_ends = np.minimum(
            stops[np.searchsorted(stops, offsets[:-1])] + 1, offsets[1:]
        )
        surface_indices = ids.astype(np.int64)
        surface_indices[ranges(offsets[:-1], prefix_ends - offsets[:-1])] += len(
            self._is_visible
        )
        data, byte_offsets = texts_to_bytes(self._surfaces.take(surface_indices))
        # A multi-byte character cannot span a control id or a text boundary.
        boundaries = np.union1d(offsets, np.flatnonzero(~self._is_visible[ids]))
        data, byte_offsets = texts_to_bytes(
            _decode_utf8_lossy(
                bytes_to_array(data, byte_offsets[boundaries], pa.large_binary())
            )
        )
        return bytes_to_array(
            data, byte_offsets[np.searchsorted(boundaries, offsets)], pa.large_string()
        ).cast(pa.string())


def _decode_utf8_lossy(raw: pa.Array) -> pa.Array:
    try:
        return raw.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = (value.decode(errors="surrogateescape") for value in raw.to_pylist())
        return pa.array(
            [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in texts],
            pa.large_string(),
        )
