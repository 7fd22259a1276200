import math
from collections import defaultdict

import numpy as np
import pytest

from strataloom.llm import queries
from strataloom.llm.neighbours import SearchSettings, ShardIndex, nearest_neighbours
from tests.llm.support import documents, get_training_data_dir, records, read_records
from tests.support import to_multiset, measured

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
RNG = np.random.default_rng(1)
DISTRIBUTIONS = {
    "isotropic": RNG.normal(size=(4_000, 64)),
    "uneven lengths": RNG.normal(size=(4_000, 32)) * RNG.lognormal(0, 1, (4_000, 1)),
    "clustered": np.repeat(RNG.normal(size=(40, 48)), 100, axis=0)
    + RNG.normal(0, 0.2, (4_000, 48)),
    "flat": RNG.normal(size=(4_000, 2)),
    "wide": RNG.normal(size=(1_000, 700)),
}


def find_exact_neighbours(matrix: np.ndarray, query_row: int, k: int) -> set[int]:
    return set(
        [
            row
            for row in np.argsort(-matrix @ matrix[query_row], kind="stable")
            if row != query_row
        ][:k]
    )


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_recall_is_high_across_distributions(shape):
    matrix = DISTRIBUTIONS[shape]
    query_ids = np.arange(0, len(DISTRIBUTIONS[shape]), 50)
    results = ShardIndex(np.arange(len(matrix)), matrix, SearchSettings()).search(
        query_ids, matrix[query_ids], 10
    )
    hits = sum(
        len(find_exact_neighbours(matrix, row, 10) & set(ids))
        for row, (ids, _) in zip(query_ids, results, strict=True)
    )
    assert hits >= 0.92 * 10 * len(query_ids)


def test_search_prunes_most_vectors_before_verification():
    matrix = DISTRIBUTIONS["clustered"] / np.linalg.norm(
        DISTRIBUTIONS["clustered"], axis=1, keepdims=True
    )
    index = ShardIndex(np.arange(4_000), matrix, SearchSettings())
    index.search(np.arange(0, 4_000, 100), matrix[::100], 10)
    assert index.verified_count < 0.05 * 40 * 4_000


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(1, [1.0, 0.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (2, [9.0, 9.0])]
    rows += [(3, [-1e150, 0.0]), (4, [1.0, 2.0, 3.0])]
    vectors = documents(
        spark,
        [*rows, (None, [5.0, 5.0]), *enumerate(invalid_embeddings, 10)],
        VECTORS_SCHEMA,
    )
    actual = nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (2, 3)"), 20)
    assert sorted(to_multiset(actual).elements()) == [(1, 1, 2, 3.0), (1, 2, 3, -1e150)]


def test_breaks_ties_by_smallest_id_across_shards_and_blocks(spark):
    repeated_vector = RNG.normal(size=16) * 3
    rows = [
        (vec_id, (repeated_vector if vec_id % 3 == 0 else RNG.normal(size=16)).tolist())
        for vec_id in range(900)
    ]
    vectors = documents(spark, rows, VECTORS_SCHEMA)
    small_shard_settings = SearchSettings(shard_rows=200, block_rows=4)
    actual = nearest_neighbours(
        vectors, vectors.filter("vec_id % 90 = 3"), 3, small_shard_settings
    )
    expected = [
        (query, [0, 6, 9] if query == 3 else [0, 3, 6]) for query in range(3, 900, 90)
    ]
    ranked = [
        (query, rank, vec_id)
        for query, top_ids in expected
        for rank, vec_id in enumerate(top_ids, 1)
    ]
    assert (
        sorted(to_multiset(actual, "query_id", "rank", "vec_id").elements()) == ranked
    )


def test_sharded_search_on_clustered_vectors_has_linear_shuffle_and_high_recall(
    spark, folder
):
    shuffle_row_counts = []
    for num_clusters in (10, 40):
        matrix = DISTRIBUTIONS["clustered"][: 100 * num_clusters]
        vectors = documents(spark, [*enumerate(matrix.tolist())], VECTORS_SCHEMA)
        with measured(spark, folder) as metrics:
            actual = nearest_neighbours(
                vectors, vectors, 10, SearchSettings(region_rows=50, shard_rows=80)
            )
            pairs = to_multiset(actual, "query_id", "vec_id")
        hits = sum(
            (query, neighbour) in pairs
            for query in range(200)
            for neighbour in find_exact_neighbours(matrix, query, 10)
        )
        assert pairs.total() == 10 * len(matrix) and hits >= 0.92 * 10 * 200
        shuffle_row_counts.append(metrics.rows_shuffled)
    assert shuffle_row_counts[1] < 6 * shuffle_row_counts[0], shuffle_row_counts


def test_sharded_search_has_high_recall_when_no_region_can_be_pruned(spark):
    matrix = DISTRIBUTIONS["isotropic"]
    vectors = documents(
        spark, [*enumerate(matrix.tolist()), (-1, [1.0]), (-20, [2.0])], VECTORS_SCHEMA
    )
    actual = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 10, SearchSettings(region_rows=200)
    )
    pairs = to_multiset(actual, "query_id", "vec_id")
    query_ids = range(0, 4_000, 20)
    hits = sum(
        (query, neighbour) in pairs
        for query in query_ids
        for neighbour in find_exact_neighbours(matrix, query, 10)
    )
    assert pairs.total() == 10 * len(query_ids) + 1 and hits >= 0.92 * 10 * len(
        query_ids
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert all(
        records(nearest_neighbours(*pair, 5)) == []
        for pair in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )


def test_nearest_embeddings_query_has_exact_scores_and_high_recall(spark):
    embeddings = sorted(
        read_records(get_training_data_dir(), "embeddings"),
        key=lambda row: row["vec_id"],
    )
    matrix = np.array([row["embedding"] for row in embeddings])
    index_by_id = {row["vec_id"]: n for n, row in enumerate(embeddings)}
    neighbours = defaultdict(list)
    for row in sorted(
        records(queries.nearest_embeddings(spark, get_training_data_dir())),
        key=lambda row: row["rank"],
    ):
        assert row["score"] == pytest.approx(
            matrix[index_by_id[row["query_id"]]] @ matrix[index_by_id[row["vec_id"]]],
            rel=1e-12,
        )
        neighbours[index_by_id[row["query_id"]]].append(index_by_id[row["vec_id"]])
    assert {query: len(ids) for query, ids in neighbours.items()} == {
        index_by_id[vec_id]: 20 for vec_id in index_by_id if vec_id % 20 == 0
    }
    hits = sum(
        len(find_exact_neighbours(matrix, query, 20) & set(ids))
        for query, ids in neighbours.items()
    )
    assert hits >= 0.95 * 20 * len(neighbours)
