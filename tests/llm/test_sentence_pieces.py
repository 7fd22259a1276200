import random
import struct
from collections import Counter

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from strataloom.llm import queries
from strataloom.llm.sentence_pieces import decode_pieces, encode_pieces, load_vocabulary
from strataloom.llm.tokenizing import vocabulary_file
from tests.llm.support import (
    generate_edge_case_texts,
    documents,
    make_edge_case_rows,
    records,
    read_records,
)
from tests.support import to_multiset, table

MODEL_FILE = vocabulary_file("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(MODEL_FILE)


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def encode_piece_fields(scores: dict[str, float], piece_type: int) -> bytes:
    pieces = [
        encode_proto_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score in scores.items()
    ]
    return b"".join(encode_proto_field(1, piece) for piece in pieces)


def build_model_proto(
    scores: dict[str, float], model_type: int, piece_type: int = 1
) -> bytes:
    """Build a serialized SentencePiece model with default normalizer settings and no byte fallback."""
    pieces = encode_piece_fields({"<unk>": 0}, 2) + encode_piece_fields(
        scores, piece_type
    )
    return (
        pieces
        + encode_proto_field(2, bytes([0x18, model_type]))
        + encode_proto_field(3, b"")
    )


def assert_matches_sentencepiece(spark, rows, vocabulary, reference_tokenizer):
    actual = records(encode_pieces(documents(spark, rows), vocabulary))
    encoded = [
        (doc_id, text or "", reference_tokenizer.encode(text or ""))
        for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, reference_tokenizer.decode(ids) == text, *ids)
        for doc_id, text, ids in encoded
    )
    assert (
        list(
            Counter((row["doc_id"], row["round_trip"], *row["ids"]) for row in actual)
            - expected
        )[:3]
        == []
    )
    assert len(actual) == len(rows)


def test_shortest_path_encoding_matches_sentencepiece(spark, vocabulary):
    rng = random.Random(1)
    pieces = list(vocabulary.pieces)
    concatenated_pieces = [
        "".join(rng.choices(pieces[: 100 << size % 9], k=12)).replace(" ", "")
        for size in range(4_000)
    ]
    runs = [f"{char * size}x" for char in " =-*.a" for size in range(70)]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [
                *generate_edge_case_texts(3_000),
                *concatenated_pieces,
                *runs,
                *pieces,
                "<s> <0x41>",
            ],
            10,
        ),
    ]
    assert_matches_sentencepiece(spark, rows, vocabulary, REFERENCE_TOKENIZER)


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_custom_vocabularies_with_tied_scores_match_sentencepiece(
    spark, tmp_path, model_type
):
    rng = random.Random(model_type)
    random_pieces = [
        "".join(rng.choices("aabc▁", k=rng.randint(2, 4))) for _ in range(90)
    ]
    scores = {piece: -rng.randint(1, 6) for piece in [*"ab▁", *random_pieces]}
    (tmp_path / "model").write_bytes(build_model_proto(scores, model_type))
    texts = ["".join(rng.choices("aaabbc é", k=size % 40)) for size in range(3_000)]
    model_path = str(tmp_path / "model")
    assert_matches_sentencepiece(
        spark,
        [*enumerate(texts)],
        load_vocabulary(model_path),
        SentencePieceProcessor(model_file=model_path),
    )


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize(
    "rule, adds_prefix, collapses",
    [
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", True, False),
        ("nfkc", False, True),
        ("nfkc_cf", False, False),
    ],
)
def test_character_maps_and_user_defined_pieces_match_sentencepiece(
    spark, tmp_path, model_type, rule, adds_prefix, collapses
):
    rng = random.Random(model_type)
    random_pieces = [
        "".join(rng.choices("aaeéfi<▁", k=rng.randint(2, 3))) for _ in range(90)
    ]
    scores = {
        piece: -rng.randint(1, 6) for piece in [*"aAeéfi1각ガ<>▁", *random_pieces]
    }
    # BPE only: in a unigram model, overlapping pieces of equal length tie, and SentencePiece's rounding errors break the tie.
    overlapping = ["A><", "\n\n"] if model_type == 2 else []
    user_defined = encode_piece_fields(
        dict.fromkeys(["<A>", "<A>>", "①a", "▁x", *overlapping], 0), 4
    )
    character_map = SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    whitespace_spec = encode_proto_field(
        3, bytes([0x18, adds_prefix, 0x20, collapses, 0x28, True])
    )
    (tmp_path / "model").write_bytes(
        build_model_proto(scores, model_type)
        + user_defined
        + character_map
        + whitespace_spec
    )
    parts = [
        *"aAe x<>ﬁ①Ａ\u0301\u0323\u1100\u1161\u11a8ｶﾞ¨\u200b\x01\n▁",
        "<A>",
        "\n\n",
    ]
    texts = ["".join(rng.choices(parts, k=size % 20)) for size in range(3_000)]
    rows = [
        (None, None),
        *enumerate([*texts, *generate_edge_case_texts(1_000), "".join(texts) * 5]),
    ]
    model_path = str(tmp_path / "model")
    assert_matches_sentencepiece(
        spark,
        rows,
        load_vocabulary(model_path),
        SentencePieceProcessor(model_file=model_path),
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, vocabulary):
    rng = random.Random(2)
    common_ids = [0, 1, 2, 35, 230, 131, 229, 153, 132, 259, 264, 300, 28705]
    id_lists = [
        rng.choices(common_ids if size % 2 else range(32_000), k=size % 9)
        for size in range(2_000)
    ]
    rows = [*enumerate(id_lists), (None, None), (-1, [None, 264])]
    expected = Counter(
        [*enumerate(map(REFERENCE_TOKENIZER.decode, id_lists)), (None, ""), (-1, "a")]
    )
    assert (
        to_multiset(
            decode_pieces(
                table(spark, "doc_id bigint, ids array<int>", rows), vocabulary
            )
        )
        == expected
    )


def test_rejects_model_with_unused_pieces(tmp_path):
    (tmp_path / "model").write_bytes(build_model_proto({"a": -1}, 2, piece_type=5))
    with pytest.raises(ValueError, match="unused"):
        load_vocabulary(str(tmp_path / "model"))


def test_handles_empty_input_and_empty_texts(spark, vocabulary):
    assert (
        records(
            decode_pieces(encode_pieces(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )
    assert_matches_sentencepiece(
        spark, [(1, ""), (2, None)], vocabulary, REFERENCE_TOKENIZER
    )


def test_sentence_piece_ids_query_encodes_and_round_trips_every_document(
    spark, data_dir
):
    expected = {
        doc["doc_id"]: REFERENCE_TOKENIZER.encode(doc["text"] or "")
        for doc in read_records(data_dir, "documents")
    }
    actual = records(queries.sentence_piece_ids(spark, data_dir))
    assert {row["doc_id"]: row["ids"] for row in actual} == expected and all(
        row["round_trip"] for row in actual
    )
