"""Tests for term extraction and taxonomy building. All model responses, including malformed ones, are synthetic."""

import json
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit
from strataloom.operators import taxonomy, terms
from strataloom.plans import taxonomies
from strataloom.sources.tables import StoredTable
from tests.support import to_multiset, get_final_plan, table

REPLIES_SCHEMA = "taxonomy_id bigint, reply string"
TEXTS_SCHEMA = "doc_id bigint, text string"


def make_hierarchy_df(spark, *trees):
    responses_df = table(
        spark, REPLIES_SCHEMA, [(i, json.dumps(tree)) for i, tree in enumerate(trees)]
    )
    return taxonomy.flatten_trees(taxonomy.parse_replies(responses_df))


def test_invalid_responses_are_quarantined_with_reason(spark, folder):
    reasons = {
        None: "no_reply",
        'Here: {"a": []}': "not_json",
        '{"a": []} ok': "not_json",
        '{"a": [NaN]}': "not_json",
        "{}": "not_one_root",
        '[{"a": []}]': "not_one_root",
        '{"a": [], "b": []}': "not_one_root",
        '{"a": {"b": "c"}}': "bad_value",
        '{"a": ["b", null]}': "bad_value",
    }
    valid = '{"r": 1, "r": {"a/~": ["x", "x", ""], "": {}}}'
    hierarchy_df = taxonomies.store_hierarchy(
        table(spark, REPLIES_SCHEMA, list(enumerate([valid, *reasons]))), folder
    )
    leaf_rows = [
        ("/r/a~1~0", 2, pos, term) for pos, term in enumerate([None, "x", "x", ""])
    ]
    assert to_multiset(hierarchy_df.drop("taxonomy_id")) == Counter(
        [("/r", 1, 0, None), ("/r/", 2, 0, None), *leaf_rows]
    )
    assert to_multiset(
        StoredTable(spark, f"{folder}/quarantine").read(), "reply", "reason"
    ) == Counter(reasons.items())


def test_arbitrary_trees_round_trip_through_flatten_and_write(spark, folder):
    rng = random.Random(6)
    names = [
        "",
        "a",
        "a b",
        "a/b",
        "~",
        "~1",
        "0",
        '"',
        "\\",
        "\n",
        "é",
        "\uffee",
        "\U0001f527",
        "[x]",
        "\u2028",
    ]

    def generate_tree(max_depth):
        if not max_depth or rng.random() < 0.3:
            return rng.choices(names, k=rng.randint(0, 12))
        return {
            name: generate_tree(max_depth - 1)
            for name in rng.sample(names, rng.randint(1, 4))
        }

    deep_tree = ["leaf"]
    for _ in range(300):
        deep_tree = {"level": deep_tree}
    trees = [deep_tree, *({rng.choice(names): generate_tree(4)} for _ in range(100))]
    written_df = taxonomies.write_json_records(
        taxonomy.nest_hierarchy(make_hierarchy_df(spark, *trees)), folder
    )
    expected_json = [
        json.dumps(tree, sort_keys=True, ensure_ascii=False, separators=(",", ":"))
        for tree in trees
    ]
    assert to_multiset(written_df) == Counter(enumerate(expected_json))
    records = [
        json.loads(line)
        for path in Path(folder).rglob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert {record["taxonomy_id"]: record["tree"] for record in records} == dict(
        enumerate(trees)
    )


def test_audit_ignores_case_duplicates_and_category_names(spark):
    rows = [
        (1, ["A", "b", "b", "root", "", None], '{"root": ["a", "b ", ""]}'),
        (2, None, '{"r": ["X"]}'),
    ]
    rows.append((3, ["a"], "not a tree"))
    trees_df = taxonomy.parse_replies(
        table(spark, "taxonomy_id bigint, terms array<string>, reply string", rows)
    )
    assert to_multiset(taxonomy.audit_terms(trees_df)) == Counter(
        [
            (1, "b", "omitted"),
            (1, "root", "omitted"),
            (1, "b ", "invented"),
            (2, "x", "invented"),
        ]
    )


def test_each_taxonomy_votes_once_per_path_and_terms_count_once_per_ancestor(spark):
    hierarchy_df = make_hierarchy_df(
        spark,
        {"r": {"b": ["T", "t"], "a": ["t"], "empty": []}},
        {"r": {"c": {"d": ["t", "u"]}}},
    )
    assert to_multiset(taxonomy.merge_hierarchies(hierarchy_df)) == Counter(
        [("/r", "t", "/r/a", 1, 2, 3), ("/r", "u", "/r/c/d", 1, 1, 1)]
    )
    assert to_multiset(taxonomy.top_categories(hierarchy_df)) == Counter(
        [("t", "a"), ("u", "c")]
    )
    rollup = to_multiset(
        taxonomy.roll_up_mentions(
            hierarchy_df, table(spark, "term string, freq bigint", [("t", 5)])
        )
    )
    assert {("/r", 1, 2, 1, 5), ("/r/empty", 2, 0, 0, 0), ("/r/c", 2, 2, 1, 5)} < set(
        rollup
    )


def test_documents_with_no_terms_or_invalid_tree_are_rejected(spark, folder):
    def add_mock_responses(requests_df):
        responses = [
            '{"r": ["red pump"]}',
            '{"r": []}',
            '{"r": ["red pump", "new"]}',
            '{"r": ["red pump"], "s": []}',
        ]
        return requests_df.withColumn(
            "reply", lit(responses)[col("doc_id").cast("int")]
        )

    texts_df = table(
        spark, TEXTS_SCHEMA, list(enumerate(["Red pump"] * 4 + ["pump", None]))
    )
    accepted_df = taxonomies.texts_to_taxonomies(
        texts_df, folder, organizer=add_mock_responses
    )
    assert to_multiset(accepted_df) == Counter([(0, 1, 0, '{"r":["red pump"]}')])
    assert to_multiset(
        StoredTable(spark, f"{folder}/rejected_documents").read(), "doc_id", "reason"
    ) == Counter(
        enumerate(
            ["terms_omitted", "terms_invented", "not_one_root", "no_terms", "no_terms"],
            start=1,
        )
    )


def test_top_terms_breaks_frequency_ties_by_first_occurrence(spark):
    texts_df = table(
        spark, TEXTS_SCHEMA, [(2, "a a. b b. b b"), (1, "z z. y y. a a"), (3, None)]
    )
    overall_df = terms.top_terms(terms.term_frequencies(texts_df), 3)
    assert to_multiset(overall_df) == Counter(
        [(1, "a a", 2), (2, "b b", 2), (3, "z z", 1)]
    )
    per_document_df = terms.top_terms_per_document(texts_df, 1)
    assert to_multiset(per_document_df) == Counter([(1, 1, "z z", 1), (2, 1, "b b", 2)])
    assert "Exchange" not in get_final_plan(per_document_df)


def test_term_without_tokens_counts_toward_idf_but_has_no_weights(spark):
    terms_df = table(
        spark,
        "term string",
        [("a b",), ("red red pump",), ("old pump",), ("old pump",)],
    )
    weights = {
        (row.term, row.token): row.weight
        for row in terms.tfidf_terms(terms_df).collect()
    }
    assert len(weights) == 4 and weights["red red pump", "red"] == pytest.approx(
        0.9347019636
    )


def test_tree_exceeding_recursion_limit_is_parsed_and_validated(spark):
    deep_json = '{"": ' * 12_000 + '["a}"]' + "}" * 12_000
    responses = [
        deep_json,
        deep_json[:-1],
        deep_json.replace('["a}"]', "NaN"),
        deep_json.replace('["a}"]', "1"),
    ]
    trees_df = taxonomy.parse_replies(
        table(spark, REPLIES_SCHEMA, list(enumerate(responses)))
    )
    result_df = trees_df.selectExpr(
        "taxonomy_id", "problem", "get(categories, 11999).terms[0]"
    )
    assert set(to_multiset(result_df)) == {
        (0, None, "a}"),
        (1, "not_json", None),
        (2, "not_json", None),
        (3, "bad_value", None),
    }


def test_all_clustered_terms_are_returned_and_written(spark, folder):
    rows = [(f"term {rank}", rank, rank % 2) for rank in range(200)]
    result_df = taxonomies.store_term_groups(
        table(spark, "term string, term_rank int, cluster_id int", rows), folder
    )
    assert to_multiset(result_df, "term_rank", "pos") == Counter(
        (rank, rank // 2 + 1) for rank in range(200)
    )
    (record,) = StoredTable(spark, folder, file_format="text").read().first()
    clusters = {
        f"cluster_{cluster_id}": [term for term, _, _ in rows[cluster_id::2]]
        for cluster_id in range(2)
    }
    assert json.loads(record)["tree"] == {"taxonomy": clusters}


def test_head_word_hierarchy_breaks_frequency_ties_by_first_occurrence(spark):
    texts_df = table(
        spark,
        TEXTS_SCHEMA,
        [(2, "aqua pump. old valve. red pump."), (1, "zinc pump. red pump.")],
    )
    assert sorted(
        to_multiset(
            taxonomy.build_head_word_hierarchy(terms.term_frequencies(texts_df)).drop(
                "root"
            )
        ).elements()
    ) == [
        ("pump", 1, "red pump", 2, 3, 4),
        ("pump", 2, "zinc pump", 1, 3, 4),
        ("pump", 3, "aqua pump", 1, 3, 4),
        ("valve", 1, "old valve", 1, 1, 1),
    ]
