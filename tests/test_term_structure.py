"""Tests for nested term extraction (C-value) and subsumption taxonomies, using synthetic phrases."""

import json
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from strataloom.operators.subsumption import find_broader_terms
from strataloom.operators.termhood import nested_terms
from strataloom.plans.taxonomies import texts_to_subsumption_taxonomy
from strataloom.sources.tables import StoredTable
from tests.support import to_multiset, measured, table
from tests.test_graph_jobs import TEXTS_SCHEMA


def make_texts_df(spark, phrase_lists: list[list[str]]):
    return table(
        spark, TEXTS_SCHEMA, [*enumerate(map(". ".join, phrase_lists)), (-1, None)]
    )


def reference_hierarchy(phrase_lists: list[list[str]]) -> Counter:
    docs_by_term = defaultdict(set)
    parents = {}
    paths = {None: []}
    for doc_id, phrases in enumerate(phrase_lists):
        for term in phrases:
            docs_by_term[term].add(doc_id)
    for term, term_docs in sorted(
        docs_by_term.items(), key=lambda entry: -len(entry[1])
    ):
        candidates = (
            (len(docs), -len(docs & term_docs), other)
            for other, docs in docs_by_term.items()
            if len(docs) > len(term_docs)
        )
        _, neg_overlap, parent = min(
            (
                candidate
                for candidate in candidates
                if -5 * candidate[1] >= 4 * len(term_docs)
            ),
            default=(0, 0, None),
        )
        parents[term], paths[term] = (parent, -neg_overlap or None), [
            *paths[parent],
            term,
        ]
    descendant_counts = Counter(term for path in paths.values() for term in path[:-1])
    return Counter(
        (
            term,
            len(term_docs),
            *parents[term],
            "/".join(["/taxonomy", *paths[term]]),
            len(paths[term]),
            descendant_counts[term],
        )
        for term, term_docs in docs_by_term.items()
    )


def get_tree_paths(tree: dict | list, prefix: str = "") -> set[str]:
    return {
        path
        for name in tree
        for path in (
            f"{prefix}/{name}",
            *get_tree_paths(tree[name], f"{prefix}/{name}"),
        )
    }


def test_taxonomy_matches_brute_force_and_json_contains_all_paths(spark, folder):
    rng = random.Random(8)
    branches = [format(rng.randrange(2, 2**8), "b") for _ in range(400)]
    phrase_lists = [
        [f"topic {branch[:end]}" for end in range(1, 9) if rng.random() < 0.85]
        for branch in branches
    ]
    phrase_lists += [phrase_lists[0]] * 150 + [
        [f"step {step}" for step in range(depth)] for depth in range(12)
    ]
    phrase_lists += [["exact child", "exact parent"]] * 4 + [
        ["exact child"],
        ["exact parent"],
        ["exact parent"],
    ]
    expected = reference_hierarchy(phrase_lists)
    assert (
        to_multiset(
            texts_to_subsumption_taxonomy(
                make_texts_df(spark, phrase_lists), folder, leaves_per_record=20
            )
        )
        == expected
    )
    assert ("exact child", 5, "exact parent", 4) in {row[:4] for row in expected}
    records = to_multiset(
        StoredTable(spark, f"{folder}/taxonomy", file_format="text").read()
    )
    written_paths = set().union(
        *(get_tree_paths(json.loads(record)["tree"]) for (record,) in records)
    )
    assert len(records) > 3 and written_paths == {
        "/taxonomy",
        *(row[4] for row in expected),
    }


def test_long_documents_do_not_shuffle_all_term_pairs(spark, folder):
    terms = [f"term {i}" for i in range(3_000)]
    short_docs = (
        [terms[i], f"aside {j} {i}"] for i in range(900) for j in range(i % 3)
    )
    phrase_lists = [terms, terms[:2_000], *short_docs]
    with measured(spark, folder) as metrics:
        parents_df = find_broader_terms(make_texts_df(spark, phrase_lists))
    assert to_multiset(parents_df.filter("term = 'term 2999'")) == {
        ("term 2999", 1, "term 0", 1): 1
    }
    assert metrics.rows_shuffled < 10 * sum(map(len, phrase_lists))


def test_texts_without_phrases_produce_no_terms(spark, folder):
    texts_df = make_texts_df(spark, [[], ["single"]])
    assert not to_multiset(
        texts_to_subsumption_taxonomy(texts_df, folder)
    ) and not to_multiset(nested_terms(texts_df))


@pytest.mark.parametrize("longest", [2, 4])
def test_c_values_match_reference_implementation(spark, longest):
    rng = random.Random(longest)
    phrases = [
        rng.choices(["x", "yy", "xy", "é"], k=size)
        for size in [20_000, *range(2, 8)] + [2, 3, 4] * 30
    ]
    ngrams = (
        words[i : i + n]
        for words in phrases
        for n in range(2, longest + 1)
        for i in range(len(words) - n + 1)
    )
    ngram_counts = Counter(map(" ".join, ngrams))
    phrase_counts = Counter(map(" ".join, phrases))
    expected = {}
    for term, count in ngram_counts.items():
        containing_term_counts = [
            other_count
            for other, other_count in ngram_counts.items()
            if other != term and f" {term} " in f" {other} "
        ]
        c_value = math.log2(len(term.split())) * (
            count - statistics.mean(containing_term_counts or [0])
        )
        expected[
            term,
            len(term.split()),
            count,
            phrase_counts[term],
            len(containing_term_counts),
        ] = c_value
    actual = to_multiset(
        nested_terms(
            make_texts_df(spark, [[" ".join(words).upper()] for words in phrases]),
            longest,
        )
    )
    assert {row[:-1]: row[-1] for row in actual} == pytest.approx(
        expected
    ) and actual.total() == len(expected)
