"""Encode and decode text DataFrames with a SentencePiece model, using :mod:`strataloom.llm.transducer`."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from strataloom.llm.batches import (
    SLICE_BYTES,
    encode_by_word,
    to_list_array,
    lengths_to_offsets,
    row_spans,
    rebatch,
    sanitize_text,
)
from strataloom.llm.normalizer import SPACE_MARK
from strataloom.llm.tokenizing import read_vocabulary
from strataloom.llm.transducer import InverseTransducer, Transducer, Vocabulary

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TYPE = 3
_NORMAL = 1
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_COLLAPSES_SPACES = 4
_ESCAPES_SPACES = 5


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a unigram or BPE model. Raise ValueError listing any features the transducer does not support."""
    content = read_vocabulary(model_file)
    model = _parse_protobuf_fields(content)
    processor = SentencePieceProcessor(model_proto=content)
    trainer, normalizer, denormalizer = (
        _parse_nested_message(model, number)
        for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    types = [
        dict(_parse_protobuf_fields(piece)).get(_PIECE_TYPE, _NORMAL)
        for number, piece in model
        if number == _PIECES
    ]
    unsupported = {
        "a model type other than unigram or BPE": trainer.get(_MODEL_TYPE, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "a character map for decoding": denormalizer.get(_CHARACTER_MAP),
        "spaces at the end of pieces": trainer.get(_SPACE_AS_SUFFIX),
        "unescaped spaces": not normalizer.get(_ESCAPES_SPACES, 1),
        "unused pieces": _UNUSED in types,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"{model_file} has {' and '.join(reasons)}, which cannot be compiled."
        )

    pieces, surfaces = {}, []
    for piece_id, piece_type in enumerate(types):
        text = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
        if piece_type in (_NORMAL, _USER_DEFINED):
            pieces[text] = piece_id, processor.get_score(piece_id)
            surfaces.append(text.encode())
        else:
            surfaces.append(
                bytes.fromhex(text[3:5])
                if piece_type == _BYTE
                else processor.decode([piece_id]).encode()
            )
    return Vocabulary(
        pieces,
        surfaces,
        byte_ids=(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
            if _BYTE in types
            else None
        ),
        unknown_id=processor.unk_id(),
        is_bpe=trainer.get(_MODEL_TYPE) == _BPE,
        adds_prefix=bool(normalizer.get(_ADDS_PREFIX, 1)),
        collapses_spaces=bool(normalizer.get(_COLLAPSES_SPACES, 1)),
        character_map=normalizer.get(_CHARACTER_MAP, b""),
        user_defined=frozenset(
            piece
            for piece, (piece_id, _) in pieces.items()
            if types[piece_id] == _USER_DEFINED
        ),
    )


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row as ``(doc_id, ids, round_trip)``, flagging whether the ids decode to the original text.

    ``round_trip`` is false if normalization changes the text. Null or empty text produces no ids. There is no shuffle,
    so null document ids, duplicate rows and empty input pass through. Ties are broken as in SentencePiece: by leftmost
    merge or longest final piece. However, SentencePiece sums unigram scores in single precision, so rounding can make
    it choose a different path of equal score. Long texts are not truncated, and other columns are ignored.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    can_split_words = not any(" " in piece.lstrip(" ") for piece in vocabulary.pieces)

    def find_word_starts(data: np.ndarray) -> np.ndarray:
        return (data == 0x20) & (np.roll(data, 1) != 0x20) & can_split_words

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Transducer(Vocabulary(**vocab_bc.value))
        decoder = InverseTransducer(Vocabulary(**vocab_bc.value))
        for batch in rebatch(batches):
            normalized = encoder.normalize(batch["text"])
            for rows, ids, offsets in encode_by_word(
                normalized, find_word_starts, encoder.shortest_paths
            ):
                round_trip = pc.equal(decoder.decode(ids, offsets), batch["text"][rows])
                encoded = {
                    "doc_id": batch["doc_id"][rows],
                    "ids": to_list_array(ids, offsets),
                    "round_trip": round_trip,
                }
                yield from pa.table(encoded).combine_chunks().to_batches()

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, ids array<int>, round_trip boolean")


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, text)``.

    Null token ids are skipped, and a null array decodes to an empty string. An out-of-vocabulary id fails the job.
    There is no shuffle, so null document ids, duplicate rows and empty input pass through. Long arrays are not
    truncated, and other columns are ignored.
    """
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = InverseTransducer(Vocabulary(**vocab_bc.value))
        for batch in batches:
            lengths = batch["ids"].value_lengths().to_numpy()
            for start, end in row_spans(lengths, SLICE_BYTES):
                texts = decoder.decode(
                    batch["ids"][start:end].flatten().to_numpy(),
                    lengths_to_offsets(lengths[start:end]),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "text": texts}
                )

    ids = coalesce(array_compact("ids"), array()).cast("array<int>").alias("ids")
    return encoded.select(col("doc_id").cast("bigint"), ids).mapInArrow(
        decode, "doc_id bigint, text string"
    )


def _parse_nested_message(
    fields: list[tuple[int, bytes]], field_number: int
) -> dict[int, int | bytes]:
    """Parse a nested message. Multiple occurrences are merged, with later values overriding earlier ones."""
    return dict(
        _parse_protobuf_fields(
            b"".join(payload for number, payload in fields if number == field_number)
        )
    )


def _parse_protobuf_fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse protobuf field numbers and raw values, to read settings the SentencePiece API does not expose."""
    stream, fields = io.BytesIO(message), []

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        fields.append(
            (
                number,
                (
                    read_varint()
                    if wire_type == 0
                    else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
                ),
            )
        )
    return fields
