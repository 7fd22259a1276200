"""Tests for model-based pipeline steps. The prompts, models and responses are synthetic."""

import json
import os
import uuid
from collections import Counter

import pytest
from strataloom.plans.conversations import generate_briefings
from strataloom.plans.taxonomies import texts_to_taxonomies
from strataloom.queries import graph, graph_sql, taxonomy, taxonomy_sql
from tests.support import assert_matches_sql, fetch_sql_rows, table

TEXTS_SCHEMA = "doc_id bigint, text string"


class LoggingModel:
    """Stub model that uppercases its input, raises TimeoutError on "boom", and logs each call to its own file."""

    def __init__(self, log_dir):
        self.log = log_dir
        log_dir.mkdir()

    def __call__(self, instruction, text):
        (self.log / uuid.uuid4().hex).write_text(text)
        if text == "boom":
            raise TimeoutError
        return text.upper()

    def calls(self):
        return Counter(path.read_text() for path in self.log.iterdir())


def test_model_graph_extraction_includes_every_relation_found_by_the_stub(
    spark, data_dir
):
    actual = {
        (
            row.doc_id,
            relationship["source"],
            relationship["type"],
            relationship["target"],
        )
        for row in graph.model_graph_extraction(spark, data_dir).collect()
        for relationship in json.loads(row.relationships)
    }
    expected = fetch_sql_rows(
        f"SELECT doc_id, source_name, relation, target_name FROM ({graph_sql.RELATIONS})",
        data_dir,
    )
    assert expected and actual >= set(expected)


def test_model_taxonomy_contains_each_documents_top_terms(spark, data_dir):
    taxonomies_df = taxonomy.model_taxonomy(spark, data_dir)
    terms_df = taxonomies_df.selectExpr(
        "doc_id",
        "explode(flatten(flatten(transform(map_values("
        "from_json(taxonomy_json, 'taxonomy map<string, map<string, array<string>>>').taxonomy), "
        "category -> map_values(category))))) AS term",
    )
    assert_matches_sql(
        terms_df,
        f"SELECT doc_id, term FROM ({taxonomy_sql.TOP_TERMS_PER_DOCUMENT})",
        data_dir,
    )
