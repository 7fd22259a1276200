"""Adapters that wrap a language model as a graph extractor or taxonomy organizer."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, to_json, when

from strataloom.functions.arrays import bind
from strataloom.functions.json_text import salvage_json
from strataloom.functions.trees import parse_tree
from strataloom.models.calls import ModelStep
from strataloom.models.services import Model
from strataloom.operators.extraction import Extractor
from strataloom.operators.taxonomy import Organizer, tree_validation_error
from strataloom.sources import schemas

EXTRACTION_INSTRUCTION = (
    "List the entities that the text names and the relationships that it states between them. Spell each entity's "
    "name the same way throughout. Answer with JSON alone, in this form: "
    '{"nodes": [{"id": "name", "type": "Kind", "properties": {"key": "value"}}], '
    '"relationships": [{"source": "name", "target": "name", "type": "RELATION", "properties": {}}]}'
)

ORGANIZING_INSTRUCTION = (
    "The text is a JSON list of terms about {domain}. Group them into categories, nested as deeply as makes sense, "
    "under one root. Use every term as it is written and add none. Answer with a JSON object alone, in which each "
    "category's value is an object of subcategories or a list of terms."
)

UNREADABLE_REPLY = "unreadable_reply"


def model_extractor(model: Model, reply_folder: str, **options: Any) -> Extractor:
    """Build an extractor that prompts ``model`` for nodes and relationships. ``options`` go to :class:`ModelStep`."""
    step = ModelStep(
        EXTRACTION_INSTRUCTION, model, reply_folder, fault=_graph_reply_error, **options
    )

    def extract(documents: DataFrame) -> DataFrame:
        graph = when(col("error").isNull(), _parse_graph_reply(col("reply")))
        replies = step.apply(documents, "text").withColumn("graph", graph)
        return replies.select("*", "graph.nodes", "graph.relationships").drop(
            "text", "reply", "graph"
        )

    return extract


def model_organizer(
    model: Model, reply_folder: str, domain: str = "one subject", **options: Any
) -> Organizer:
    """Build an organizer that prompts ``model`` to arrange terms about ``domain`` into a tree.

    The tree may be in a code fence or embedded in prose. A failed call, or a tree that does not have a single root and
    exactly the input terms, sets ``error`` and is retried on the next run.
    """
    step = ModelStep(
        ORGANIZING_INSTRUCTION.format(domain=domain),
        model,
        reply_folder,
        fault=_tree_reply_error,
        **options,
    )

    def organize(requests: DataFrame) -> DataFrame:
        replies = step.apply(
            requests.withColumn("term_list", to_json("terms")), "term_list"
        )
        return replies.withColumn("reply", _extract_json(col("reply"))).drop(
            "term_list"
        )

    return organize


def _parse_graph_reply(reply: Column) -> Column:
    """Parse a graph reply. Schema mismatches and JSON over Spark's nesting or number length limits set ``misfit``."""
    schema = (
        f"nodes {schemas.NODES}, relationships {schemas.RELATIONSHIPS}, misfit string"
    )
    return from_json(
        salvage_json(reply), schema, {"columnNameOfCorruptRecord": "misfit"}
    )


def _graph_reply_error(_text: Column, reply: Column) -> Column:
    def is_malformed(graph: Column) -> Column:
        return graph["misfit"].isNotNull() | (
            graph["nodes"].isNull() & graph["relationships"].isNull()
        )

    return when(bind(_parse_graph_reply(reply), is_malformed), UNREADABLE_REPLY)


def _extract_json(reply: Column) -> Column:
    return coalesce(salvage_json(reply), reply)


def _tree_reply_error(term_list: Column, reply: Column) -> Column:
    terms = from_json(term_list, "array<string>")
    return bind(
        parse_tree(_extract_json(reply)),
        lambda tree: tree_validation_error(terms, tree["categories"], tree["problem"]),
    )
