"""Tests for RDF triples and graph operations. All names and facts are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path
from urllib.parse import unquote

from strataloom.functions.rdf import NAMESPACE as EX
from strataloom.functions.rdf import RDF_TYPE, RDFS_LABEL
from strataloom.operators import triples
from strataloom.operators.paths import count_along_path
from strataloom.plans import knowledge_graph
from strataloom.queries import graph as queries
from strataloom.queries import graph_sql
from strataloom.sources import schemas
from strataloom.sources.tables import StoredTable
from tests.support import at, to_multiset, fetch_sql_rows, table

TRIPLES_SCHEMA = "subject string, predicate string, object string, is_literal boolean"
TEXTS_SCHEMA = "doc_id bigint, text string"

_TOKEN_PATTERN = re.compile(
    r'\s*(<[^\x00-\x20<>"{}|^`\\]*>|"(?:[^"\\\n\r]|\\[\\"nr])*"|[,;.])'
)


def parse_turtle(text):
    """Parse a Turtle document without prefixes into triples, failing on invalid syntax."""
    assert not _TOKEN_PATTERN.sub("", text).strip()
    parsed_triples, terms = [], []
    for token in _TOKEN_PATTERN.findall(text):
        if token in ",;.":
            subject, predicate, value = terms
            is_literal = value.startswith('"')
            unescaped = re.sub(
                r"\\(.)",
                lambda match: {"n": "\n", "r": "\r"}.get(match[1], match[1]),
                value[1:-1],
            )
            decoded = unescaped if is_literal else unquote(unescaped)
            parsed_triples.append(
                (unquote(subject[1:-1]), unquote(predicate[1:-1]), decoded, is_literal)
            )
            terms = terms[: ".;,".index(token)]
        else:
            terms.append(token)
    assert not terms
    return parsed_triples


def read_turtle_triples(folder):
    texts = [path.read_bytes().decode() for path in Path(folder).rglob("part-*")]
    return Counter(triple for text in texts for triple in parse_turtle(text))


def test_malformed_documents_yield_exactly_the_complete_triples(spark, folder):
    nodes = [
        {
            "id": "A B",
            "type": "Big Firm",
            "properties": [("a key", ""), ("", "x"), ("none", None)],
        },
        {"id": "A_B", "type": "", "properties": None},
        {"id": None, "type": "T", "properties": [("k", "v")]},
        None,
    ]
    relationships = [
        {
            "source": "A B",
            "target": "<C>%",
            "type": "works with",
            "properties": [("since", 'a\n"b"\\')],
        },
        {"source": "D", "target": None, "type": "R", "properties": [("k", "v")]},
        None,
    ]
    documents_df = table(
        spark,
        schemas.GRAPH_DOCUMENTS,
        [(1, nodes, relationships, at(0))] * 2 + [(2, None, None, at(0))],
    )
    expected = Counter(
        [
            (EX + "A_B", RDF_TYPE, EX + "Big_Firm", False),
            (EX + "A_B", RDFS_LABEL, "A B", True),
            (EX + "A_B", RDFS_LABEL, "A_B", True),
            (EX + "A_B", EX + "a_key", "", True),
            (EX + "A_B", EX + "works_with", EX + "<C>%", False),
            (EX + "A_B", EX + "works_with_since", 'a\n"b"\\', True),
            (EX + "D", EX + "R_k", "v", True),
        ]
    )
    assert to_multiset(knowledge_graph.store_graph(documents_df, folder)) == expected
    assert read_turtle_triples(f"{folder}/turtle") == expected
    reasons = to_multiset(
        StoredTable(spark, f"{folder}/unnamed_elements").read(), "reason"
    )
    assert set(reasons) == {
        ("nodes: no type",),
        ("nodes: no id",),
        ("relationships: no target",),
    }


def test_high_degree_subject_is_split_across_turtle_statements(spark):
    rows = [("hub", f"p{i % 3}", str(i), i % 2 == 0) for i in range(1_000)]
    rows.append(("s", "p", "o", True))
    statements = triples.turtle_statements(
        table(spark, TRIPLES_SCHEMA, rows), split_above=100
    ).collect()
    assert max(row.triple_count for row in statements) < 150
    assert Counter(
        triple for row in statements for triple in parse_turtle(row.turtle)
    ) == Counter(rows)


def test_turtle_export_round_trips_with_one_statement_per_subject(spark, data_dir):
    parsed_triples = []
    statements = queries.export_turtle(spark, data_dir).collect()
    for row in statements:
        subject_triples = parse_turtle(row.turtle)
        assert {triple[0] for triple in subject_triples} == {row.subject}
        assert (
            len(subject_triples),
            len({triple[1] for triple in subject_triples}),
        ) == (row.triple_count, row.predicate_count)
        parsed_triples += subject_triples
    assert len({row.subject for row in statements}) == len(statements)
    assert Counter(parsed_triples) == Counter(
        fetch_sql_rows(graph_sql.TRIPLES, data_dir)
    )


def test_merge_into_store_is_idempotent(spark, folder):
    store = StoredTable(spark, folder)
    old = ("s", "p", "1", True)
    shared = ("s", "p", "2", True)
    new = ("s", "p", "2", False)
    knowledge_graph.merge_into_store(store, table(spark, TRIPLES_SCHEMA, [old, shared]))
    merged_df = knowledge_graph.merge_into_store(
        store, table(spark, TRIPLES_SCHEMA, [shared, new, new])
    )
    assert to_multiset(merged_df) == Counter(
        [(*old, "stored"), (*shared, "both"), (*new, "added")]
    )
    knowledge_graph.merge_into_store(store, table(spark, TRIPLES_SCHEMA, [shared, new]))
    assert len(store.commits()) == 2


def test_path_counts_match_brute_force_enumeration(spark):
    rng = random.Random(4)
    nodes = ["hub"] * 15 + [str(i) for i in range(60)]
    edges = [
        (rng.choice(nodes), rng.choice("ABCD"), rng.choice(nodes)) for _ in range(250)
    ]
    hop1, hop2, hop3 = (
        [(src, dst) for src, edge_type, dst in edges if edge_type == hop_type]
        for hop_type in "ABC"
    )
    paths = [
        (a, b, c, d)
        for a, b in hop1
        for b2, c in hop2
        if b == b2
        for c2, d in hop3
        if c == c2
    ]
    expected = [
        (
            goal,
            *(
                len({path[position] for path in paths if path[3] == goal})
                for position in range(3)
            ),
        )
        for goal in {path[3] for path in paths}
    ]
    edges_df = table(spark, "src string, type string, dst string", edges)
    assert to_multiset(
        count_along_path(edges_df, [("x", "A"), ("y", "B"), ("z", "C")])
    ) == Counter(expected)


def test_path_counts_through_high_degree_node_avoid_enumerating_paths(spark):
    degree = 50_000
    stack_args = (
        "'p' || id, 'A', 'e' || id, 'e' || id, 'B', 'hub', 'hub', 'C', 'g' || id"
    )
    edges_df = spark.range(degree).selectExpr(
        f"stack(3, {stack_args}) AS (src, type, dst)"
    )
    counts_df = count_along_path(edges_df, [("x", "A"), ("y", "B"), ("z", "C")])
    assert to_multiset(counts_df.drop("goal")) == Counter({(degree, degree, 1): degree})
