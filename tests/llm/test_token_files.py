import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models, pre_tokenizers

from strataloom.llm import queries
from strataloom.llm.token_files import ShardReader, TokenFolder, pack_bits, unpack_bits
from strataloom.llm.tokenizing import vocabulary_file
from tests.llm.support import (
    checksum,
    documents,
    make_edge_case_rows,
    generate_prose,
    records,
    read_records,
)

VOCABULARY_FILE = vocabulary_file("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY_FILE)


def expected_token_ids(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_round_trips_from_offset_for_every_width(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 1 << width, 100), (1 << width) - 1
    )
    data = pack_bits(ids, width)
    assert data == sum(
        int(token_id) << width * index for index, token_id in enumerate(ids)
    ).to_bytes(len(data), "little")
    assert len(data) == -(-101 * width // 8)
    byte_offset, bit_offset = divmod(37 * width, 8)
    assert (
        unpack_bits(data[byte_offset:], width, 64, bit_offset).tolist()
        == ids[37:].tolist()
    )


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="3 bits"):
        pack_bits(np.array([8]), 3)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, folder, many_partitions):
    tokens = TokenFolder(spark, folder).write(
        documents(spark, make_edge_case_rows()), VOCABULARY_FILE, end_id=2
    )
    actual = sorted(records(tokens.read()), key=lambda row: row["start"])
    assert [row["doc_id"] for row in actual] == [None, None, 1, 2, 3, 4, 5, 6, 6, 7, 7]
    assert [row["start"] for row in actual] == [
        0,
        *itertools.accumulate(row["n_tokens"] for row in actual[:-1]),
    ]
    expected = Counter(
        (doc_id, *expected_token_ids(text)) for doc_id, text in make_edge_case_rows()
    )
    assert Counter((row["doc_id"], *row["ids"]) for row in actual) == expected
    assert sorted(row["ids"] for row in records(tokens.read("doc_id IN (2, 5)"))) == [
        [2],
        expected_token_ids("x" * 20_000),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        tokens.write(documents(spark, make_edge_case_rows()), VOCABULARY_FILE, end_id=2)


def test_small_vocabulary_uses_three_bits_and_supports_range_reads_across_blocks(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    vocabulary = {"?": 0, "the": 1, "ab": 2, "cd": 3, "ef": 4}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "five.json"))
    texts = [f"ab {generate_prose(seed, 200_001)} cd ef" for seed in range(3)]
    expected = [
        token_id
        for text in texts
        for token_id in [*(vocabulary.get(word, 0) for word in text.split()), 5]
    ]
    tokens = TokenFolder(spark, f"{tmp_path}/out")
    tokens.write(
        documents(spark, [*enumerate(texts)]), str(tmp_path / "five.json"), end_id=5
    )

    (shard,) = (tmp_path / "out/tokens").iterdir()
    assert shard.stat().st_size < len(expected) * 3 / 8 + 100
    reader = ShardReader(pa.OSFile(str(shard)))
    assert (reader.width, len(reader)) == (3, len(expected))
    for start, stop in [(0, 0), (1, 9), (200_000, 200_011), (5, len(expected))]:
        assert reader.read(start, stop).tolist() == expected[start:stop]

    # Simulate a partial shard left behind by a failed task attempt.
    orphan_shard = shard.with_name("shard-000000-lost.bin")
    orphan_shard.write_bytes(shard.read_bytes()[:1_000])
    assert sum(row["n_tokens"] for row in records(tokens.read(as_bytes=True))) == len(
        expected
    )
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.OSFile(str(orphan_shard)))


def test_empty_input_writes_empty_token_folder(spark, folder):
    assert (
        records(
            TokenFolder(spark, folder)
            .write(documents(spark, []), VOCABULARY_FILE, end_id=2)
            .read()
        )
        == []
    )


def test_stored_token_ids_query_matches_tokenizer(spark, data_dir):
    expected, start = [], 0
    for doc in sorted(
        read_records(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = expected_token_ids(doc["text"])
        expected.append(
            {
                "doc_id": doc["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum(ids),
            }
        )
        start += len(ids)
    assert (
        sorted(
            records(queries.stored_token_ids(spark, data_dir)),
            key=lambda row: row["doc_id"],
        )
        == expected
    )
