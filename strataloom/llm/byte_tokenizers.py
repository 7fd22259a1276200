"""Tokenizer wrappers that expose each token's bytes and encode space-prefixed words."""

import json
import os
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strataloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    texts_to_bytes,
    text_spans,
)

_IDS = pa.list_(pa.int32())
_BYTES_PER_BATCH = 1 << 18
# Bytes that byte-level vocabularies map to the same code point. The rest are mapped in order, starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The split regex used by the byte-level pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches a short word with no trailing whitespace, in scripts that are stable across Unicode versions.
_PLAIN_WORD = r"^[\x00-\x{4ff}]{0,63}[!-~\x{a1}-\x{4ff}]$"


class ByteTokenizer(ABC):
    """Base tokenizer. ``tokens`` and ``lengths`` hold the bytes and byte length of each token, indexed by id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = pc.binary_length(self.tokens).to_numpy()

    def ends_tokens_with_words(self) -> bool:
        """Return True if no token spans the boundary between a word and the following space."""
        return not pc.any(
            pc.match_substring_regex(self.tokens, r"(?:[^\x00-\x20\xa0]|[^\xc2]\xa0) ")
        ).as_py()

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token ids."""
        parts = (
            self._encode(words[start:end].cast(pa.string()))
            for start, end in text_spans(words, _BYTES_PER_BATCH)
        )
        return pa.concat_arrays([pa.array([], _IDS), *parts])

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        return pc.binary_join(
            to_list_array(self.tokens.take(ids.values), ids.offsets),
            pa.scalar(b"", self.tokens.type),
        )

    @abstractmethod
    def _encode(self, words: pa.Array) -> pa.ListArray: ...


class ByteLevelTokenizer(ByteTokenizer):
    """Wraps a byte-level ``tokenizers`` vocabulary, treating special token strings as plain text.

    When the ids are guaranteed to be identical, plain words are concatenated and encoded with ``tiktoken``, which is
    five times as fast.
    """

    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        vocabulary = self._tokenizer.get_vocab()
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
        )
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, token_id in vocabulary.items()
        }
        super().__init__(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        ranks = {
            id_to_bytes[token_id]: token_id
            for token_id in self._ids_as_ranks(json.loads(content), vocabulary)
        }
        self._merger = ranks and tiktoken.Encoding(
            "", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _ids_as_ranks(self, config: dict, vocabulary: dict[str, int]) -> list[int]:
        """Return the byte and merge ids to use as BPE ranks, or an empty list if the tokenizer is incompatible.

        The ids must follow the merge order, and every token must encode to itself.
        """
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_unsupported = config["normalizer"] or any(
            not token["special"] for token in config["added_tokens"]
        )
        is_unsupported = is_unsupported or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        if is_unsupported or (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        ) != ("ByteLevel", True):
            return []
        merged_tokens = [
            "".join(merge).replace(" ", "") for merge in model.get("merges", ())
        ]
        merge_ids = [vocabulary[token] for token in merged_tokens]
        byte_ids = [i for token, i in vocabulary.items() if len(token) == 1]
        round_trips = all(
            len(self._tokenizer.model.tokenize(token)) == 1 for token in merged_tokens
        )
        return (
            byte_ids + merge_ids
            if merged_tokens
            and round_trips
            and len(byte_ids) == 256
            and merge_ids == sorted(set(merge_ids))
            else []
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        ) & bool(self._merger)
        fallback_encodings = self._tokenizer.encode_batch_fast(
            words.filter(~is_plain).to_pylist(), add_special_tokens=False
        )
        parts = [pa.array([encoding.ids for encoding in fallback_encodings], _IDS)]
        if is_plain.any():
            data, offsets = texts_to_bytes(words.filter(is_plain))
            ids = self._merger.encode_to_numpy(
                data.tobytes().decode(), disallowed_special=()
            ).astype(np.int32)
            parts.append(
                to_list_array(
                    ids, np.searchsorted(lengths_to_offsets(self.lengths[ids]), offsets)
                )
            )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )


class SentencePieceTokenizer(ByteTokenizer):
    """Wraps a SentencePiece model that prepends a space to its input. U+2581 denotes a space and ``<0x41>`` a byte."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        super().__init__(
            [self._bytes_of(token_id, piece) for token_id, piece in enumerate(pieces)]
        )

    def _bytes_of(self, token_id: int, piece: str) -> bytes:
        is_byte = piece.startswith("<0x") and self._model.is_byte(token_id)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        stripped_words = (
            pc.utf8_replace_slice(words, 0, 1, "")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        return pa.array(self._model.encode(stripped_words, num_threads=1), _IDS)
