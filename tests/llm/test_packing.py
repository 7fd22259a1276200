import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strataloom.llm import queries
from strataloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from strataloom.llm.packing_plan import (
    highest_price_configurations,
    fractional_cover,
    plan_sequences,
)
from strataloom.llm.tokenizing import vocabulary_file
from tests.llm.support import (
    checksum,
    documents,
    make_edge_case_rows,
    records,
    read_records,
)

VOCABULARY_FILE = vocabulary_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(VOCABULARY_FILE)
PIECES_SCHEMA = "doc_id bigint, piece int, size bigint"


def expected_pieces(doc_id: int | None, text: str | None, capacity: int) -> list[tuple]:
    ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
    bounds = itertools.pairwise([0, *reversed(range(len(ids), 0, -capacity))])
    return [
        (doc_id, piece, start, end - start, checksum(ids[start:end]))
        for piece, (start, end) in enumerate(bounds)
    ]


def validate_and_count_sequences(placements: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(placements, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_length_histogram(counts: dict[int, int], capacity: int) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


def make_pieces_df(spark, rows):
    return documents(spark, rows, "doc_id bigint, part int, size bigint").selectExpr(
        "* EXCEPT (piece, length)", "part AS piece", "size AS length"
    )


@settings(max_examples=60)
@given(st.dictionaries(st.integers(1, 30), st.sampled_from([1, 2, 7, 1_000, 10**12])))
def test_plan_has_exactly_one_slot_per_piece(counts):
    slot_counts = Counter()
    for configuration, count in plan_sequences(
        make_length_histogram(counts, 30)
    ).items():
        assert 0 < sum(configuration) <= 30 and count > 0
        for length in configuration:
            slot_counts[length] += count
    assert slot_counts == counts


def test_knapsack_matches_brute_force():
    lengths = np.array([3, 4, 7, 11])
    prices = np.array([2.0, 3.1, 5.9, 7.0])
    price_by_length = dict(zip(lengths.tolist(), prices, strict=True))
    combinations = [
        rest
        for size in range(7)
        for rest in itertools.combinations_with_replacement(price_by_length, size)
    ]
    configurations, values = highest_price_configurations(lengths, prices, 20)
    for length, configuration, value in zip(
        price_by_length, configurations, values, strict=True
    ):
        max_price = max(
            price_by_length[length] + sum(map(price_by_length.get, rest))
            for rest in combinations
            if length + sum(rest) <= 20
        )
        assert (
            value
            == pytest.approx(max_price)
            == sum(price_by_length.get(piece, 0) for piece in configuration)
        )


@pytest.mark.parametrize(
    ("counts", "capacity", "optimum"),
    [
        ({51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}, 100, 9_000),
        ({40: 9_000, 30: 18_000}, 100, 9_000),
    ],
)
def test_linear_program_is_near_optimal_where_best_fit_is_not(
    counts, capacity, optimum
):
    histogram = make_length_histogram(counts, capacity)
    assert sum(plan_sequences(histogram, steps=0).values()) > 1.15 * optimum
    assert sum(
        amounts.sum() for _, amounts in fractional_cover(histogram, 400)
    ) == pytest.approx(optimum, rel=0.02)
    assert sum(plan_sequences(histogram).values()) <= 1.02 * optimum


@pytest.mark.parametrize("as_bytes", [False, True])
def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, many_partitions, as_bytes
):
    packed = pack_pieces(
        chunk_documents(
            documents(spark, make_edge_case_rows()), VOCABULARY_FILE, 0, 64, as_bytes
        ),
        64,
    )
    placements = records(packed)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed))
    }
    assert validate_and_count_sequences(placements, 64) == len(sequences)

    def read_piece(row: dict) -> tuple:
        ids = (
            np.frombuffer(sequences[row["sequence_id"]], "<u4")
            if as_bytes
            else sequences[row["sequence_id"]]
        )
        return (
            row["doc_id"],
            row["piece"],
            row["start"],
            row["length"],
            checksum(ids[row["offset"] :][: row["length"]]),
        )

    assert Counter(map(read_piece, placements)) == Counter(
        piece for row in make_edge_case_rows() for piece in expected_pieces(*row, 64)
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, many_partitions):
    pieces = make_pieces_df(
        spark, [(doc_id, 0, 3 if doc_id % 4 else 7) for doc_id in range(2_000)]
    )
    placements, repartitioned = (
        sorted(records(pack_pieces(df, 16)), key=repr)
        for df in (pieces, pieces.repartition(5))
    )
    assert (
        placements == repartitioned
        and validate_and_count_sequences(placements, 16) == 500
        and placements[0]["rank"] == "extra"
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        records(pack_pieces(chunk_documents(documents(spark, []), VOCABULARY_FILE, 0)))
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        pack_pieces(make_pieces_df(spark, [(1, 0, length)]), 16)


def test_packed_sequences_query_packs_all_tokens_with_at_most_one_extra_sequence(
    spark, data_dir
):
    placements = records(queries.packed_sequences(spark, data_dir))
    docs = read_records(data_dir, "documents")
    expected = sorted(
        piece
        for doc in docs
        for piece in expected_pieces(doc["doc_id"], doc["text"], 2048)
    )
    assert list(placements[0]) == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert sorted(tuple(row.values())[:5] for row in placements) == expected
    assert (
        validate_and_count_sequences(placements, 2048)
        <= math.ceil(sum(row["length"] for row in placements) / 2048) + 1
    )
