import json

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strataloom.llm.batches import rebatch
from strataloom.llm.tokenizing import DocumentEncoder, read_vocabulary, vocabulary_file
from tests.llm.support import generate_edge_case_texts, generate_prose

TEXTS = [
    *generate_edge_case_texts(6_000),
    "",
    "",
    "a<|endoftext|>b <|endoftext|>.",
    "x" * 20_000,
    generate_prose(1, 3_000),
]
TEXTS += [
    f"a{chr(code)} {chr(code)}b\n{chr(code)}{chr(code)}."
    for code in [*range(0x600), *range(0x2000, 0x2070)]
]


def encode_texts(tokenizer_json: bytes, texts: list[str]) -> list[list[int]]:
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    encoded_batches = DocumentEncoder(tokenizer_json, 2).encode([batch[:7], batch[7:]])
    return [
        token_ids.tolist()
        for _, ids, offsets in encoded_batches
        for token_ids in np.split(ids, offsets[1:-1])
    ]


def whole(tokenizer_json: bytes, texts: list[str]) -> list[list[int]]:
    return [
        [*encoding.ids, 2]
        for encoding in Tokenizer.from_buffer(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer_json = read_vocabulary(vocabulary_file(name))
    assert DocumentEncoder(tokenizer_json, 2).works_by_word
    assert encode_texts(tokenizer_json, TEXTS) == whole(tokenizer_json, TEXTS)


@pytest.mark.parametrize("change", [{"add_prefix_space": True}, {"use_regex": False}])
def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsafe(change):
    config = json.loads(read_vocabulary(vocabulary_file("byte_bpe_50k.json")))
    config["pre_tokenizer"] |= change
    tokenizer_json = json.dumps(config).encode()
    assert not DocumentEncoder(tokenizer_json, 2).works_by_word
    assert encode_texts(tokenizer_json, TEXTS[:300]) == whole(
        tokenizer_json, TEXTS[:300]
    )


def test_empty_texts_encode_to_end_id_only():
    assert (
        encode_texts(read_vocabulary(vocabulary_file("byte_bpe_50k.json")), [""] * 9)
        == [[2]] * 9
    )


def test_rebatch_preserves_row_order_and_stays_near_byte_budget():
    batch = pa.record_batch({"text": [str(number) * 10 for number in range(500)]})
    tables = list(rebatch([batch[:3], batch[3:]], budget=1_000))
    assert pa.concat_tables(tables)["text"].to_pylist() == batch["text"].to_pylist()
    assert max(table.nbytes for table in tables) < 2_500


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_file("byte_bpe_50k.json")
