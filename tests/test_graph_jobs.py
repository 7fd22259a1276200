"""End-to-end graph job tests with hand-computed results. All names, facts and model responses are synthetic."""

import json
from collections import Counter

import pytest
from pyspark.sql.functions import col

from strataloom.functions.rdf import NAMESPACE as EX
from strataloom.functions.rdf import RDF_TYPE, RDFS_LABEL, XSD
from strataloom.models.adapters import model_extractor
from strataloom.plans import knowledge_graph
from strataloom.queries import graph as queries
from strataloom.sources import schemas
from strataloom.sources.tables import StoredTable
from tests.support import at, to_multiset, table

TEXTS_SCHEMA = "doc_id bigint, text string"


def node(name, kind=None, **properties):
    return {"id": name, "type": kind, "properties": properties}


def documents(spark, *rows):
    return table(spark, schemas.GRAPH_DOCUMENTS, [(*row, at(0)) for row in rows])


def stored(spark, folder, *columns, **options):
    return set(to_multiset(StoredTable(spark, folder, **options).read(), *columns))


@pytest.fixture
def noisy(spark, folder):
    """Return a data folder in which Acme Co has three spellings and conflicting type and size values."""
    relationship = {"source": "acme co", "target": "Acme_Co", "type": "OWNS"}
    doc1 = (1, [node("Acme Co", "Firm", size="9")], None)
    doc2 = (2, [node("Acme Co", "Shop", size="10")], [relationship])
    doc3 = (3, [node("Acme Co ", "Shop"), node("Bo"), node("bo")], [])
    documents(spark, doc1, doc1, doc2, doc3).write.parquet(
        f"{folder}/graph_documents.parquet"
    )
    return folder


def test_value_conflicts_count_distinct_documents_and_break_ties_by_smallest_value(
    spark, noisy
):
    expected = [
        (f"{EX}Acme_Co", RDF_TYPE, 2, f"{EX}Firm", 1, 2),
        (f"{EX}Acme_Co", f"{EX}size", 2, "10", 1, 2),
    ]
    assert to_multiset(queries.graph_value_conflicts(spark, noisy)) == Counter(expected)


def test_canonical_spelling_is_chosen_by_frequency_then_sort_order(spark, noisy):
    expected = [("acme_co", 1, "Acme_Co"), ("Acme_Co_", 1, "Acme_Co"), ("bo", 1, "Bo")]
    assert to_multiset(queries.entity_spelling_variants(spark, noisy)) == Counter(
        expected
    )


def test_consolidation_combines_counts_across_spelling_variants_and_preserves_labels(
    spark, noisy
):
    triples = knowledge_graph.consolidate_graph(
        spark.read.parquet(f"{noisy}/graph_documents.parquet"), noisy
    )
    assert to_multiset(
        triples.filter(col("subject") == f"{EX}Acme_Co"),
        "predicate",
        "object",
        "doc_count",
    ) == Counter(
        [
            (RDF_TYPE, f"{EX}Shop", 2),
            (f"{EX}size", "10", 1),
            (f"{EX}OWNS", f"{EX}Acme_Co", 1),
            (RDFS_LABEL, "Acme Co", 2),
            (RDFS_LABEL, "Acme Co ", 1),
        ]
    )
    assert stored(spark, f"{noisy}/overruled_values", "object", "doc_count") == {
        (f"{EX}Firm", 1),
        ("9", 1),
    }
    assert len(stored(spark, f"{noisy}/merged_spellings")) == 3


def test_ntriples_export_escapes_iris_and_literals(spark, folder):
    documents(spark, (1, [node('a <"b">\n')], None)).write.parquet(
        f"{folder}/graph_documents.parquet"
    )
    expected_line = f'<{EX}a_%3C%22b%22%3E%0A> <{RDFS_LABEL}> "a <\\"b\\">\\n" .'
    assert to_multiset(queries.export_ntriples(spark, folder)) == Counter(
        [(expected_line,)]
    )


def test_literals_are_typed_by_lexical_form_or_explicit_mapping(spark, folder):
    datatypes = {
        "-0": "integer",
        "1e5": "double",
        "true": "boolean",
        "007": None,
        "7\n": None,
        "True": None,
        "": None,
    }
    nodes = [
        *(node("12", size=value) for value in datatypes),
        node("12", year="1999"),
        node("12", year="99"),
    ]
    typed_df = knowledge_graph.store_typed_graph(
        documents(spark, (1, nodes, None)), {f"{EX}year": "gYear"}, folder
    )
    expected = {**datatypes, "12": None, "1999": "gYear", "99": None}
    assert to_multiset(typed_df, "object", "datatype") == Counter(
        (value, name and XSD + name) for value, name in expected.items()
    )
    assert stored(spark, f"{folder}/misfits", "object") == {("99",)}
    ((turtle,),) = stored(spark, f"{folder}/turtle", file_format="text")
    assert f'<{EX}year> "1999"^^<{XSD}gYear> , "99" ;' in turtle


def test_updated_blanked_and_deleted_texts_leave_no_stale_triples(spark, folder):
    initial_texts = [
        (1, "Al was born in Oslo."),
        (2, "Bo was born in Rome."),
        (3, "Cy was born in Bern."),
    ]
    for texts in (initial_texts, [(1, "Al was born in Lima."), (2, " ")]):
        triples = knowledge_graph.texts_to_graph(
            table(spark, TEXTS_SCHEMA, texts), folder
        )
    assert to_multiset(triples.filter("is_literal"), "object") == Counter(
        [("Al",), ("Lima",)]
    )


def make_birthplace_docs(spark, num_docs, num_partitions):
    return spark.range(0, num_docs, 1, num_partitions).selectExpr(
        "id AS doc_id", "'P' || id || ' was born in Oslo.' AS text"
    )


def test_response_exceeding_parser_limit_is_rejected_not_truncated(spark, folder):
    def model(instruction, text):
        return (
            '{"nodes": [{"id": "Al", "type": "Person", "properties": {"size": %s}}]}'
            % ("7" * int(text))
        )

    extracted_df = model_extractor(model, folder)(
        table(spark, TEXTS_SCHEMA, [(1, "400"), (2, "1200")])
    )
    sizes_df = extracted_df.selectExpr("doc_id", "nodes[0].properties.size", "error")
    assert to_multiset(sizes_df) == {
        (1, "7" * 400, None): 1,
        (2, None, "unreadable_reply"): 1,
    }
