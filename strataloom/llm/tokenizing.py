"""Tokenize text with a ``tokenizers`` vocabulary file, at a cost that scales with the number of distinct words."""

import os
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from strataloom.llm.batches import encode_by_word, to_list_array, rebatch

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_VOCABULARY_BYTES = 1 << 27
# Latin, Greek and Cyrillic letters that lowercase to a single letter. No two of them compose when normalized.
_PLAIN_LETTERS = "".join(
    c
    for c in map(chr, [*range(0x41, 0x180), *range(0x391, 0x460)])
    if c.lower().isalpha()
)
# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_WORD_TERMINATORS = '.,;:!?")#$%&*\n'
_EDGE_CASE_TEXT = "It's  a camelCase test.\nNext\n\nline\t 12345 , \u00a0 x\u0301 ΟΔΟΣ 世界 🔧!\nWe'll stop \n  "


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return str(Path(folder, name))


def read_vocabulary(path: str) -> bytes:
    """Read a local vocabulary file. Raise ValueError if it is too large to broadcast."""
    if Path(path).stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"A vocabulary file may hold at most {_MAX_VOCABULARY_BYTES} bytes: {path}"
        )
    return Path(path).read_bytes()


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition so that executors do not need a local copy of the file."""
    return spark.sparkContext.broadcast(read_vocabulary(path))


class DocumentEncoder:
    """Encodes each text as the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    Texts are split into words, and each distinct word in a batch is encoded once. Words made of ``_PLAIN_LETTERS`` also
    bypass the normalizer and pre-tokenizer through a per-character translation table. Both fast paths are validated on
    edge-case text first; if either changes the output, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: bytes, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._spelling = {
            ord(letter): "".join(self._pretokens(f"{letter}a"))[:-1]
            for letter in f" {_PLAIN_LETTERS}"
        }
        self.works_by_word = self._short_cuts_are_exact()

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``(doc_ids, ids, offsets)`` for consecutive slices of ``(doc_id, text)`` rows."""
        find_boundaries = (
            _word_boundary_mask
            if self.works_by_word
            else lambda data: np.zeros(len(data), bool)
        )
        for batch in rebatch(batches):
            doc_ids = batch["doc_id"].combine_chunks()
            for rows, ids, offsets in encode_by_word(
                batch["text"], find_boundaries, self._encode_words
            ):
                yield doc_ids[rows], np.insert(
                    ids, offsets[1:], self._end_id
                ), offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        plain_mask = pc.and_(
            pc.match_substring_regex(words, f"^ ?[{_PLAIN_LETTERS}]+$"),
            self.works_by_word,
        )
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        translation_table = self._spelling
        ids, offsets = [], [0]
        for word, is_plain in zip(
            words.to_numpy(zero_copy_only=False),
            plain_mask.to_numpy(False),
            strict=True,
        ):
            if is_plain:
                ids += [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            else:
                ids += encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def _pretokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalized]
            if splitter is None
            else [piece for piece, _ in splitter.pre_tokenize_str(normalized)]
        )

    def _short_cuts_are_exact(self) -> bool:
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_delimited = (
                token.content[0] in "<[" and len(_split_words(token.content)) == 1
            )
            if not is_delimited or token.lstrip or token.rstrip or token.single_word:
                return False
        sample = (
            "".join(
                f"ab{terminator} cd{terminator}\nEf "
                for terminator in _WORD_TERMINATORS
            )
            + _EDGE_CASE_TEXT
        )
        splits_match = self._pretokens(sample) == [
            piece for word in _split_words(sample) for piece in self._pretokens(word)
        ]
        sample_words = _PLAIN_LETTERS, f" {_PLAIN_LETTERS[::-1]}", " ΟΔΟΣ"
        return splits_match and all(
            self._pretokens(word) == [word.translate(self._spelling)]
            for word in sample_words
        )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Mark boundaries before a word's leading space, before its trailing punctuation, and after a single newline."""
    byte_values = np.arange(256)
    is_letter = np.isin(byte_values, list(string.ascii_letters.encode()))[data]
    is_visible = ((byte_values > 0x20) & ~np.isin(byte_values, _WHITESPACE_LEAD_BYTES))[
        data
    ]
    is_boundary = np.zeros(len(data), bool)
    is_boundary[:-1] = (data[:-1] == 0x20) & is_visible[1:]
    is_boundary[1:] |= (
        is_letter[:-1]
        & np.isin(byte_values, list(_WORD_TERMINATORS.encode()))[data[1:]]
    )
    is_boundary[2:] |= (
        (data[1:-1] == 0x0A) & is_visible[:-2] & (data[:-2] < 0x80) & is_visible[2:]
    )
    return is_boundary


def _split_words(text: str) -> list[str]:
    data = np.frombuffer(text.encode(), np.uint8)
    return [
        word.tobytes().decode()
        for word in np.split(data, np.flatnonzero(_word_boundary_mask(data)))
    ]
