"""Build and store RDF graphs from graph documents, texts and agent chats."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, xxhash64

from strataloom.functions.text import is_blank
from strataloom.models.calls import ModelStep
from strataloom.models.services import Model
from strataloom.operators import chats
from strataloom.operators.extraction import (
    Extractor,
    drop_blank_documents,
    extract_by_patterns,
)
from strataloom.operators.graph import (
    graph_edges,
    graph_vertices,
    settle_votes,
    spelling_variants,
    tally_merged_triples,
)
from strataloom.operators.mentions import build_entity_dictionary, find_mentions
from strataloom.operators.relational import union_all
from strataloom.operators.triples import (
    TRIPLE,
    build_triples,
    ntriples_lines,
    turtle_statements,
    unnamed_elements,
    with_datatypes,
)
from strataloom.runtime import materialize, materialize_with_metric, run_concurrently
from strataloom.sources.resumable import ResultStore
from strataloom.sources.tables import StoredTable, write_table, write_tables


class GraphTool(NamedTuple):
    """An agent-callable tool: its signature and the extractor that implements it."""

    signature: chats.ToolSignature
    extractor: Extractor


GRAPH_TOOLS = {
    chats.GRAPH_TOOL: GraphTool(
        chats.TOOL_SIGNATURES[chats.GRAPH_TOOL], extract_by_patterns
    )
}

CLEANING_INSTRUCTION = "Rewrite the text so that only its entities, relations and facts remain. Reply with that alone."
CALLING_INSTRUCTION = (
    "Have a graph built from the text. Reply with this JSON alone, choosing the model from {models}: "
    '{{"tool": "{tool}", "args": {{"text": "the text", "model": "name"}}}}'
)
DEFAULT_EXTRACTOR = "default"


def write_turtle(statements: DataFrame, output_folder: str) -> DataFrame:
    """Write the result of ``turtle_statements`` as independently parseable UTF-8 files, and read them back."""
    return write_table(statements.select("turtle"), output_folder, file_format="text")


def write_ntriples(triples: DataFrame, output_folder: str) -> DataFrame:
    """Write UTF-8 N-Triples files with one triple per line, and read them back."""
    return write_table(ntriples_lines(triples), output_folder, file_format="text")


def store_graph(documents: DataFrame, output_folder: str) -> DataFrame:
    """Write the ``triples``, ``turtle`` files and ``unnamed_elements`` of graph documents, and return the triples."""

    def write_graph() -> DataFrame:
        triples = write_table(build_triples(documents), f"{output_folder}/triples")
        write_turtle(turtle_statements(triples), f"{output_folder}/turtle")
        return triples

    def write_unnamed_elements() -> None:
        write_table(unnamed_elements(documents), f"{output_folder}/unnamed_elements")

    return run_concurrently(
        documents.sparkSession, write_graph, write_unnamed_elements
    )[0]


def extract_documents(
    texts: DataFrame, extractor: Extractor, output_folder: str
) -> DataFrame:
    """Store and return a graph document per text, listing blank texts and failed extractions in ``rejected_texts``.

    The corpus is processed in a single pass in which each task persists its own documents; model-based extractors also
    persist each reply. A rerun on the same folder extracts only new, modified, unfinished or failed texts, and omits
    texts that are no longer in the input.
    """
    result_store = ResultStore(
        texts.sparkSession, f"{output_folder}/graph_documents", ["doc_id", "text_hash"]
    )
    inputs = drop_blank_documents(
        texts.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    )
    results = result_store.fill(inputs, extractor)
    blank = texts.filter(is_blank(col("text"))).select(
        "doc_id", lit("blank_text").alias("reason")
    )
    failed = results.filter("error IS NOT NULL").select("doc_id", "error")
    write_table(
        blank.union(failed).hint("rebalance"), f"{output_folder}/rejected_texts"
    )
    return results.filter("error IS NULL").select("doc_id", "nodes", "relationships")


def texts_to_graph(
    texts: DataFrame, output_folder: str, extractor: Extractor = extract_by_patterns
) -> DataFrame:
    """Build and store a single RDF graph from ``(doc_id, text)`` rows, and return its triples."""
    return store_graph(
        extract_documents(texts, extractor, output_folder), output_folder
    )


def link_mentions(
    texts: DataFrame, documents: DataFrame, output_folder: str
) -> DataFrame:
    """Store the graph documents' entity ``dictionary``, then store and return the entity ``mentions`` in ``texts``."""
    dictionary = write_table(
        build_entity_dictionary(documents), f"{output_folder}/dictionary"
    )
    return write_table(find_mentions(texts, dictionary), f"{output_folder}/mentions")


def clean_texts_to_graph(
    texts: DataFrame,
    cleaner: Model,
    tool_caller: Model,
    extractors: Mapping[str, Extractor],
    output_folder: str,
) -> DataFrame:
    """Clean each text with one model, generate a graph tool call with another, and store the combined graph.

    If a model fails or returns a blank reply, its input is passed through. The call's ``model`` argument selects one of
    the ``extractors``, falling back to ``default`` if the call or argument is missing. Each step's output is stored in
    ``documents``, and failed texts go to ``quarantine``. Returns each text's route, status and triple count.
    """

    def apply_with_fallback(
        df: DataFrame, step: ModelStep, input_col: str, output_col: str
    ) -> DataFrame:
        non_blank = [
            when(~is_blank(col(name)), col(name)) for name in (output_col, input_col)
        ]
        return (
            step.apply(df, input_col, output_col)
            .withColumn(output_col, coalesce(*non_blank))
            .drop("error")
        )

    prompt = CALLING_INSTRUCTION.format(
        models=", ".join(extractors), tool=chats.GRAPH_TOOL
    )
    cleaning_step = ModelStep(
        CLEANING_INSTRUCTION, cleaner, f"{output_folder}/cleaning_replies"
    )
    cleaned = apply_with_fallback(
        texts.select("doc_id", "text"), cleaning_step, "text", "cleaned_text"
    ).drop("text")
    calls = apply_with_fallback(
        cleaned,
        ModelStep(prompt, tool_caller, f"{output_folder}/calling_replies"),
        "cleaned_text",
        "payload",
    )
    is_usable = col("route").isin(*chats.USABLE_ROUTES)
    model_name = when(is_usable, coalesce("model", lit(DEFAULT_EXTRACTOR)))
    routed = chats.route_payloads(calls, "payload", options=["model"])
    routed = materialize(routed.withColumn("model_name", model_name))

    extracted = [
        extractor(routed.filter(col("model_name") == name))
        for name, extractor in extractors.items()
    ]
    rejected = routed.filter(~is_usable | ~col("model_name").isin(list(extractors)))
    rejected = rejected.withColumn(
        "error", when(is_usable, "unknown_model").otherwise(col("route"))
    )
    documents = write_table(
        union_all([*extracted, rejected]).drop("text", "model"),
        f"{output_folder}/documents",
    )
    valid = documents.filter("error IS NULL")
    failed = documents.filter("error IS NOT NULL")
    run_concurrently(
        texts.sparkSession,
        lambda: store_graph(valid, output_folder),
        lambda: write_table(
            failed.selectExpr("doc_id", "payload", "error AS reason"),
            f"{output_folder}/quarantine",
        ),
    )
    triple_counts = (
        build_triples(valid, ["doc_id"])
        .groupBy("doc_id")
        .agg(count("*").alias("triple_count"))
    )
    status = (
        when(col("error").isNotNull(), "failed")
        .when(col("triple_count") > 0, "built")
        .otherwise("no_nodes")
    )
    summary = documents.join(triple_counts, "doc_id", "left").fillna(
        0, ["triple_count"]
    )
    return summary.select(
        "doc_id",
        "cleaned_text",
        "route",
        "model_name",
        status.alias("status"),
        "triple_count",
    )


def consolidate_graph(documents: DataFrame, output_folder: str) -> DataFrame:
    """Merge entity spelling variants, resolve type and value conflicts by document vote, and return ``triples``.

    The ``merged_spellings`` mapping and the ``overruled_values`` are stored alongside the triples for review.
    """
    variants = write_table(
        spelling_variants(documents), f"{output_folder}/merged_spellings"
    )
    accepted, overruled = settle_votes(
        materialize(tally_merged_triples(documents, variants))
    )
    return write_tables(
        output_folder, {"triples": accepted, "overruled_values": overruled}
    )["triples"]


def store_typed_graph(
    documents: DataFrame, datatypes: Mapping[str, str], output_folder: str
) -> DataFrame:
    """Write ``turtle`` files with typed literals, list datatype mismatches in ``misfits``, and return typed triples."""
    typed = materialize(with_datatypes(build_triples(documents), datatypes))
    run_concurrently(
        documents.sparkSession,
        lambda: write_turtle(turtle_statements(typed), f"{output_folder}/turtle"),
        lambda: write_table(
            typed.filter("is_misfit").select(*TRIPLE[:3]), f"{output_folder}/misfits"
        ),
    )
    return typed.drop("is_misfit")


def merge_into_store(store: StoredTable, triples: DataFrame) -> DataFrame:
    """Append the new triples, and return the whole store with each triple's ``origin``: stored, added or both."""
    incoming = triples.select(*TRIPLE).distinct()
    existing = store.read() if store.exists() else incoming.limit(0)
    joined = incoming.join(
        existing.withColumn("origin", lit("both")), list(TRIPLE), "left"
    )
    tagged, new_count = materialize_with_metric(
        joined.fillna("added", ["origin"]), count_if(col("origin") == "added")
    )
    if new_count or not store.exists():
        store.append(tagged.filter("origin = 'added'").drop("origin"))
    return store.read().join(tagged, list(TRIPLE), "left").fillna("stored", ["origin"])


def route_replies(
    messages: DataFrame,
    output_folder: str,
    tools: Mapping[str, chats.ToolSignature] = chats.TOOL_SIGNATURES,
) -> DataFrame:
    """Route the final ``payload`` of each chat, writing unusable payloads to ``quarantine`` with the reason."""
    routed = _route_final_payloads(messages, tools)
    unusable = routed.filter(~col("route").isin(*chats.USABLE_ROUTES))
    write_table(
        unusable.selectExpr("conv_id", "payload", "route AS reason"),
        f"{output_folder}/quarantine",
    )
    return routed


def chats_to_graphs(
    messages: DataFrame,
    output_folder: str,
    tools: Mapping[str, GraphTool] = GRAPH_TOOLS,
) -> DataFrame:
    """Build a separate graph from each chat's tool call, and return every chat's route, status and graph size.

    A reply without a tool call is passed to the first tool as plain text. ``triples``, ``vertices`` and ``edges`` are
    stored with their ``conv_id``. Chats with no usable call, or whose tool fails, are written to ``quarantine``.
    """
    routed = _route_final_payloads(
        messages, {name: tool.signature for name, tool in tools.items()}
    )
    calls = routed.filter(col("route").isin(*chats.USABLE_ROUTES)).fillna(
        next(iter(tools)), ["tool"]
    )
    texts_by_tool = {
        name: calls.filter(col("tool") == name).select("conv_id", "text")
        for name in tools
    }
    documents = materialize(
        union_all(tool.extractor(texts_by_tool[name]) for name, tool in tools.items())
    )
    triples = materialize(build_triples(documents.filter("error IS NULL"), ["conv_id"]))

    reason = when(col("route").isin(*chats.USABLE_ROUTES), col("error")).otherwise(
        col("route")
    )
    outcomes = routed.join(
        documents.select("conv_id", "error"), "conv_id", "left"
    ).withColumn("reason", reason)
    tables = write_tables(
        output_folder,
        {
            "triples": triples,
            "vertices": graph_vertices(triples, ["conv_id"]),
            "edges": graph_edges(triples, ["conv_id"]),
            "quarantine": outcomes.dropna(subset="reason").select(
                "conv_id", "payload", "reason"
            ),
        },
    )
    return _summarize_graphs(outcomes, tables)


def _summarize_graphs(
    outcomes: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    metrics = {
        "triple_count": "triples",
        "vertex_count": "vertices",
        "edge_count": "edges",
    }
    indicators = union_all(
        tables[table].select("conv_id", lit(1).alias(metric))
        for metric, table in metrics.items()
    )
    counts = indicators.groupBy("conv_id").agg(
        *(count(metric).alias(metric) for metric in metrics)
    )
    status = when(col("reason").isNotNull(), "failed").when(
        col("triple_count") > 0, "built"
    )
    summary = outcomes.join(counts, "conv_id", "left").fillna(0, list(metrics))
    return summary.select(
        "conv_id", "route", status.otherwise("no_nodes").alias("status"), *metrics
    )


def _route_final_payloads(
    messages: DataFrame, tools: Mapping[str, chats.ToolSignature]
) -> DataFrame:
    payloads = chats.collect_replies(messages).selectExpr(
        "conv_id", "graph_output AS payload"
    )
    return materialize(chats.route_payloads(payloads, "payload", tools))
