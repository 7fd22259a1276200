"""Tests for clustering, classification and sketches that check invariants rather than exact output rows."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
import regex

from strataloom.operators.classification import predict_labels
from strataloom.operators.clustering import ClusteringError, KMeans, cluster_terms
from strataloom.queries import taxonomy, taxonomy_sql, warehouse, warehouse_sql
from tests.support import assert_matches_sql, to_multiset, table


def make_terms_df(spark, terms):
    return table(spark, "term string", [(term,) for term in terms])


def nearest_centroid_agreement(rows):
    token_counts = [Counter(regex.findall(r"[\pL\pN_]{2,}", row.term)) for row in rows]
    doc_freq = Counter(token for counts in token_counts for token in counts)
    sizes = Counter(row.cluster_id for row in rows)
    vectors, centroids = [], defaultdict(Counter)
    for row, counts in zip(rows, token_counts, strict=True):
        tfidf = {
            token: tf * (math.log((1 + len(rows)) / (1 + doc_freq[token])) + 1)
            for token, tf in counts.items()
        }
        vectors.append(
            {
                token: weight / math.hypot(*tfidf.values())
                for token, weight in tfidf.items()
            }
        )
        centroids[row.cluster_id].update(
            {
                token: weight / sizes[row.cluster_id]
                for token, weight in vectors[-1].items()
            }
        )
    squared_norms = {
        cluster: math.hypot(*centroid.values()) ** 2
        for cluster, centroid in centroids.items()
    }

    def distance(vector, cluster):
        return squared_norms[cluster] - 2 * sum(
            weight * centroids[cluster][token] for token, weight in vector.items()
        )

    return statistics.mean(
        distance(vector, row.cluster_id)
        <= min(distance(vector, cluster) for cluster in centroids) + 1e-5
        for row, vector in zip(rows, vectors, strict=True)
    )


def test_vocabulary_converges_to_five_clusters(spark, data_dir):
    rows = taxonomy.cluster_terms(spark, data_dir).collect()
    sizes = Counter(row.cluster_id for row in sorted(rows))
    assert list(sizes) == [0, 1, 2, 3, 4] and all(
        row.cluster_size == sizes[row.cluster_id] for row in rows
    )
    assert nearest_centroid_agreement(rows) >= 0.99


def test_top_terms_are_clustered_and_ordered_by_rank(spark, data_dir):
    clustered_df = taxonomy.cluster_top_terms(spark, data_dir)
    ranking_sql = f"SELECT term_rank, term FROM ({taxonomy_sql.TOP_TERMS})"
    assert_matches_sql(clustered_df.select("term_rank", "term"), ranking_sql, data_dir)
    rows = sorted(clustered_df.collect())
    positions_by_cluster = defaultdict(list)
    for row in rows:
        positions_by_cluster[row.cluster_id].append(row.pos)
    assert list(positions_by_cluster) == [0, 1, 2, 3, 4]
    assert all(
        positions == list(range(1, len(positions) + 1))
        for positions in positions_by_cluster.values()
    )
    assert nearest_centroid_agreement(rows) == 1


def test_best_initialization_separates_distinct_groups_regardless_of_partitioning(
    spark, configure
):
    prefixes = ["pump", "tube", "valve"]
    terms_df = make_terms_df(
        spark,
        [f"{prefix} {prefix} {prefix}{i}" for prefix in prefixes for i in range(8)],
    )
    expected = Counter(
        (term, prefixes.index(term.split()[0]), 8) for (term,) in to_multiset(terms_df)
    )
    assert to_multiset(cluster_terms(terms_df, KMeans(clusters=3))) == expected
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        to_multiset(cluster_terms(terms_df.repartition(5), KMeans(clusters=3)))
        == expected
    )


@pytest.mark.parametrize(
    "expected",
    [
        [],
        [
            ("a b", 0, 2),
            ("x y", 0, 2),
            ("old pump", 1, 2),
            ("pump old", 1, 2),
            ("red pump", 2, 1),
        ],
    ],
)
def test_fewer_than_k_distinct_vectors_each_form_their_own_cluster(spark, expected):
    assert to_multiset(
        cluster_terms(make_terms_df(spark, [row[0] for row in expected]))
    ) == Counter(expected)


def test_predictions_do_not_leak_the_examples_own_label(spark):
    def predict(rows):
        labelled_df = table(spark, "id int, name string, known string", rows)
        return {
            row.id: row.guess
            for row in predict_labels(
                labelled_df, "id", "name", "known", "guess"
            ).collect()
        }

    rng = random.Random(8)
    names = [
        None,
        "unique",
        *(" ".join(rng.sample(["aa", "bb", "cc", "dd", "ee"], 2)) for _ in range(10)),
    ]
    examples = [(i, name, "xyz"[i % 3]) for i, name in enumerate(names)]
    baseline_predictions = predict(examples)
    for i, name, _ in examples[:5]:
        masked_examples = [*examples[:i], (i, name, None), *examples[i + 1 :]]
        assert predict(masked_examples)[i] == baseline_predictions[i]
    assert predict([(0, "aa", None)]) == {0: None}
    assert predict([(0, "aa", "x"), (1, None, None)]) == {0: "x", 1: "x"}


@pytest.mark.parametrize(
    ("query", "known"),
    [
        (taxonomy.place_terms_in_taxonomy, taxonomy_sql.KNOWN_TOP_CATEGORIES),
        (warehouse.predict_product_categories, warehouse_sql.KNOWN_PRODUCT_CATEGORIES),
    ],
    ids=["terms", "products"],
)
def test_held_out_predictions_halve_the_majority_class_baseline_error(
    spark, data_dir, query, known
):
    predictions_df = query(spark, data_dir)
    assert_matches_sql(predictions_df.drop("predicted_category"), known, data_dir)
    rows = predictions_df.collect()
    label_counts = Counter(
        row.known_category for row in rows if row.known_category is not None
    )
    assert all(row.predicted_category in label_counts for row in rows)
    num_errors = sum(
        row.known_category not in (None, row.predicted_category) for row in rows
    )
    assert num_errors <= (label_counts.total() - max(label_counts.values())) / 2


def test_non_convergence_raises_clustering_error(spark):
    with pytest.raises(ClusteringError, match="not settled"):
        cluster_terms(
            table(spark, "term string", [("red pump",), ("old valve",)]),
            KMeans(max_iterations=1),
        )


def test_single_initialization_finds_small_cluster_in_imbalanced_data(spark):
    def make_variants(base_term, count):
        return [f"{base_term} {' '.join(str(i))}" for i in range(count)]

    terms = [
        *make_variants("red pump", 1_500),
        *make_variants("old valve", 1_500),
        *make_variants("rare gem", 4),
    ]
    terms += [
        f"{base_term} {base_term} {base_term} odd{i}"
        for base_term in ("red pump", "old valve")
        for i in range(2)
    ]
    clustered_df = cluster_terms(
        make_terms_df(spark, terms), KMeans(clusters=3, starts=1)
    )
    assert to_multiset(clustered_df, "cluster_id", "cluster_size") == {
        (0, 1_502): 1_502,
        (1, 4): 4,
        (2, 1_502): 1_502,
    }
