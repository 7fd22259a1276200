import functools
import hashlib
import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strataloom.llm import queries
from strataloom.llm.alignment import TokenAligner
from strataloom.llm.batches import lengths_to_offsets
from strataloom.llm.sparse import Incidence
from strataloom.llm.token_links import OVERLAP, SHARED_GROUP, TokenizerPair
from strataloom.llm.tokenizing import read_vocabulary, vocabulary_file
from tests.llm.support import (
    generate_edge_case_texts,
    documents,
    make_edge_case_rows,
    records,
    read_records,
)
from tests.support import to_multiset

VOCABULARY_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"
EDGE_CASE_TEXTS = [
    "<|endoftext|> <s></s> <unk> <0x41>",
    "end ",
    " ",
    "a   b    c\x85  d",
    "bar ▁ here",
]
ROWS = [
    *make_edge_case_rows(),
    *enumerate([*EDGE_CASE_TEXTS, *generate_edge_case_texts(1_500)], start=100),
]
SCORE_COLUMNS = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"


@functools.cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(vocabulary_file(VOCABULARY_FILES[0]))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=vocabulary_file(VOCABULARY_FILES[1])
    )


@functools.cache
def plain_alignment(text: str | None, linking: str = OVERLAP) -> dict:
    """Compute a reference alignment by tokenizing the full text with both libraries and matching byte by byte."""
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    pieces = [
        (b_tokenizer.is_byte(token_id), b_tokenizer.id_to_piece(token_id))
        for token_id in b_ids
    ]
    b_tokens = [
        bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    if not text or b"".join(b_tokens) != f" {text}".encode():
        return {"a_ids": [], "b_ids": [], "a_groups": [], "b_groups": [], "links": []}
    byte_to_token = (
        [pos for pos, token in enumerate(side) for _ in token]
        for side in (a_encoding.tokens, b_tokens)
    )
    links, a_groups, b_groups = sorted(set(zip(*byte_to_token, strict=True))), {}, {}
    group_id = -1
    for a_pos, b_pos in links:
        group_id += a_pos not in a_groups and b_pos not in b_groups
        a_groups[a_pos] = b_groups[b_pos] = group_id
    if linking == SHARED_GROUP:
        members = (
            [list(run) for _, run in itertools.groupby(side, side.get)]
            for side in (a_groups, b_groups)
        )
        links = [
            link
            for sides in zip(*members, strict=True)
            for link in itertools.product(*sides)
        ]
    groups = {"a_groups": list(a_groups.values()), "b_groups": list(b_groups.values())}
    return {
        "a_ids": a_encoding.ids,
        "b_ids": b_ids,
        **groups,
        "links": [{"a": a_pos, "b": b_pos} for a_pos, b_pos in links],
    }


def get_aligned_id_pairs(alignment: dict) -> list[tuple[int, int]]:
    return [
        (alignment["a_ids"][link["a"]], alignment["b_ids"][link["b"]])
        for link in alignment["links"]
    ]


def compute_reference_scores(
    rows: list[tuple], corpus_rows: list[tuple], linking: str = OVERLAP
) -> Counter:
    counts = Counter(
        pair
        for _, text in corpus_rows
        for pair in set(get_aligned_id_pairs(plain_alignment(text, linking)))
    )
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    scores = Counter()
    for doc_id, text in rows:
        alignment = plain_alignment(text, linking)
        runs = (
            itertools.groupby(
                zip(alignment[f"{s}_groups"], alignment[f"{s}_ids"]), lambda t: t[0]
            )
            for s in "ab"
        )
        groups = [
            *map(
                "|".join,
                zip(
                    *(
                        [",".join(str(n) for _, n in run) for _, run in side]
                        for side in runs
                    )
                ),
            )
        ]
        pairs = get_aligned_id_pairs(alignment)
        sizes = (
            len(alignment["a_ids"]),
            len(alignment["b_ids"]),
            len(groups),
            len(pairs),
        )
        n_best = sum(counts[pair] == max_counts.get(pair[0]) for pair in pairs)
        scores[
            doc_id,
            *sizes,
            n_best,
            sum(counts[pair] for pair in pairs),
            ";".join(groups),
        ] += 1
    return scores


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 3))),
    st.lists(st.lists(st.integers(0, 7)), min_size=4, max_size=4),
)
def test_sparse_product_matches_dense_product(left_rows, right_rows):
    def to_sparse(rows: list[list[int]], width: int) -> Incidence:
        return Incidence(
            lengths_to_offsets(np.array([*map(len, rows)], int)),
            np.array(sum(rows, []), int),
            width,
        )

    def to_dense(matrix: Incidence, values: np.ndarray | int = 1) -> np.ndarray:
        dense = np.zeros((matrix.height, matrix.width), int)
        np.add.at(dense, (matrix.rows(), matrix.columns), values)
        return dense

    left = to_sparse(left_rows, 4)
    right = to_sparse(right_rows, 8)
    assert np.array_equal(
        to_dense(*left.times(right)), to_dense(left) @ to_dense(right)
    )
    assert np.array_equal(to_dense(right.transposed()), to_dense(right).T)
    assert np.array_equal(
        left.times_vector(np.arange(4)), to_dense(left) @ np.arange(4)
    )


@pytest.mark.parametrize("linking", [OVERLAP, SHARED_GROUP])
def test_alignment_matches_byte_level_reference(spark, linking):
    actual = records(
        TokenAligner(spark, *map(vocabulary_file, VOCABULARY_FILES), linking).align(
            documents(spark, ROWS)
        )
    )
    expected = Counter(
        repr({"doc_id": doc_id, **plain_alignment(text, linking)})
        for doc_id, text in ROWS
    )
    assert (
        len(actual) == len(ROWS)
        and [row[:400] for row in Counter(map(repr, actual)) - expected] == []
    )


@pytest.mark.parametrize(
    ("linking", "most_broadcast"), [(OVERLAP, 0), (SHARED_GROUP, 100)]
)
def test_scores_are_independent_of_broadcast_limit(spark, linking, most_broadcast):
    aligner = TokenAligner(spark, *map(vocabulary_file, VOCABULARY_FILES), linking)
    corpus_rows = ROWS[4:300]
    counts = aligner.count_pairs(documents(spark, corpus_rows))
    actual = to_multiset(
        aligner.score(documents(spark, ROWS), counts, most_broadcast=most_broadcast),
        *SCORE_COLUMNS,
        "groups",
    )
    assert (
        actual.total() == len(ROWS)
        and [
            row[:-1]
            for row in actual - compute_reference_scores(ROWS, corpus_rows, linking)
        ]
        == []
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_pair_counts_are_empty_without_tokens(spark, rows):
    aligner = TokenAligner(spark, *map(vocabulary_file, VOCABULARY_FILES))
    docs = documents(spark, rows)
    counts = aligner.count_pairs(docs)
    assert not to_multiset(counts) and to_multiset(
        aligner.score(docs, counts)
    ) == compute_reference_scores(rows, rows)


def test_full_text_tokenization_matches_reference_ids():
    tokenizers = TokenizerPair(
        *(read_vocabulary(vocabulary_file(name)) for name in VOCABULARY_FILES)
    )
    assert tokenizers.works_by_word
    tokenizers.works_by_word = False
    ids, _ = tokenizers.split(pa.chunked_array([EDGE_CASE_TEXTS[:4]]))
    expected = [
        [plain_alignment(text)[side] for text in EDGE_CASE_TEXTS[:4]]
        for side in ("a_ids", "b_ids")
    ]
    assert [side.to_pylist() for side in ids] == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            *(
                read_vocabulary(vocabulary_file(name))
                for name in ("word_bpe_49k.json", VOCABULARY_FILES[1])
            )
        )


def test_token_alignments_query_matches_reference(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")]
    scores = compute_reference_scores(rows, rows)
    expected = Counter(
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in scores
    )
    assert (
        to_multiset(
            queries.token_alignments(spark, data_dir), *SCORE_COLUMNS, "groups_sha256"
        )
        == expected
    )
