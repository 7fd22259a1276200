"""Queries that build and explore the knowledge graph of ``graph_documents`` and ``source_texts``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from strataloom.functions.rdf import NAMESPACE, RDF_TYPE, RDFS_LABEL, object_term
from strataloom.models import offline
from strataloom.models.adapters import model_extractor
from strataloom.models.calls import ModelStep
from strataloom.models.services import ModelService
from strataloom.operators import (
    components,
    estimates,
    extraction,
    graph,
    paths,
    ranking,
    traversal,
    triples,
)
from strataloom.plans import knowledge_graph
from strataloom.runtime import materialize, new_scratch_path, run_concurrently
from strataloom.sources.datasets import read_table, repartition_small_scan
from strataloom.sources.tables import StoredTable, write_table

# Datatype overrides for properties whose type would be inferred incorrectly from their values.
DATATYPES = {f"{NAMESPACE}birth_year": "gYear"}

CALLS_PER_SECOND = 20_000

# Filter and traversal parameters for the graph exploration queries.
NODE_TYPES = ("Organization", "City")
EDGE_LABELS = ("FOUNDED_BY", "SUPPLIES")
SEED_ENTITY = "Orzuleth_Holdings"
SEED_TYPE = "Country"
EMPLOYMENT_PATH = (
    ("people", "EMPLOYED_BY"),
    ("employers", "LOCATED_IN"),
    ("places", "PART_OF"),
)


def _read_graph_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_documents")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_texts").select("doc_id", "text")


def _read_entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.entity_links(_read_graph_documents(spark, data_dir))


def _filter_vertices_by_type(documents: DataFrame, *type_names: str) -> DataFrame:
    """Return the vertices that match any of the given types."""
    vertex_types = graph.vertex_types(triples.node_triples(documents, properties=False))
    return graph.filter_nodes(
        vertex_types, "type", [NAMESPACE + name for name in type_names]
    )


def model_text_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each text with the offline stub model, returning the cleaned text or an error reason."""
    step = ModelStep(
        knowledge_graph.CLEANING_INSTRUCTION,
        offline.tidy_white_space,
        new_scratch_path(spark, "replies"),
    )
    return step.apply(_texts(spark, data_dir), "text").drop("text")


def rate_limited_text_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each text through a throttling stub service, with one client per task and a shared rate limit."""
    service = ModelService(
        lambda: offline.BusyClient(offline.tidy_white_space),
        CALLS_PER_SECOND,
        first_pause=0.01,
    )
    step = ModelStep(
        knowledge_graph.CLEANING_INSTRUCTION,
        service,
        new_scratch_path(spark, "replies"),
        concurrency=4,
    )
    return step.apply(_texts(spark, data_dir), "text").drop("text")


def link_entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each entity mention in the source texts to its graph entity and type."""
    texts = repartition_small_scan(_texts(spark, data_dir), "doc_id")
    output_dir = new_scratch_path(spark, "mentions")
    return knowledge_graph.link_mentions(
        texts, _read_graph_documents(spark, data_dir), output_dir
    )


def extract_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed relations from each text using predefined sentence patterns."""
    return extraction.extract_relations(
        repartition_small_scan(_texts(spark, data_dir), "doc_id")
    )


def model_graph_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a graph document per text with the offline stub model, serializing nodes and relationships as JSON."""
    output_dir = new_scratch_path(spark, "extraction")
    extractor = model_extractor(offline.graph_from_cues, f"{output_dir}/replies")
    return knowledge_graph.extract_documents(
        _texts(spark, data_dir), extractor, output_dir
    ).selectExpr(
        "doc_id",
        "size(nodes) AS node_count",
        "size(relationships) AS relationship_count",
        "to_json(nodes) AS nodes",
        "to_json(relationships) AS relationships",
    )


def texts_to_rdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract triples from the text corpus, write them as a table and as Turtle, and return them."""
    return knowledge_graph.texts_to_graph(
        _texts(spark, data_dir), new_scratch_path(spark, "graph")
    )


def graph_documents_to_rdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the graph documents to triples, write them as a table and as Turtle, and return them."""
    return knowledge_graph.store_graph(
        _read_graph_documents(spark, data_dir), new_scratch_path(spark, "graph")
    )


def clean_texts_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning, tool calling and extraction with offline stubs, and report the outcome for each text."""
    extractors = dict.fromkeys(
        [knowledge_graph.DEFAULT_EXTRACTOR, "small"], extraction.extract_by_patterns
    )
    models = (offline.tidy_white_space, offline.erratic_tool_caller)
    output_dir = new_scratch_path(spark, "graph")
    return knowledge_graph.clean_texts_to_graph(
        _texts(spark, data_dir), *models, extractors, output_dir
    )


def consolidate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge entity spelling variants, resolve value conflicts by document count, and return the stored graph."""
    return knowledge_graph.consolidate_graph(
        _read_graph_documents(spark, data_dir), new_scratch_path(spark, "graph")
    )


def type_rdf_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate literals with XSD datatypes, write the graph as Turtle, and return all triples."""
    typed_triples = knowledge_graph.store_typed_graph(
        _read_graph_documents(spark, data_dir),
        DATATYPES,
        new_scratch_path(spark, "graph"),
    )
    return typed_triples.withColumn(
        "object_term", object_term(col("object"), col("is_literal"), col("datatype"))
    )


def merge_triple_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge triples extracted from the texts into the stored document triples, and report each triple's origin."""
    store = StoredTable(spark, new_scratch_path(spark, "triples"))
    _, extracted_documents = run_concurrently(
        spark,
        lambda: store.append(
            triples.build_triples(_read_graph_documents(spark, data_dir))
        ),
        lambda: materialize(extraction.extract_by_patterns(_texts(spark, data_dir))),
    )
    return knowledge_graph.merge_into_store(
        store, triples.stated_triples(extracted_documents)
    )


def export_turtle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph as Turtle with one statement per subject, and return the statements."""
    graph_triples = triples.build_triples(_read_graph_documents(spark, data_dir))
    statements = materialize(triples.turtle_statements(graph_triples, split_above=None))
    knowledge_graph.write_turtle(statements, new_scratch_path(spark, "turtle"))
    return statements


def export_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph as N-Triples and return the output lines."""
    graph_triples = triples.build_triples(_read_graph_documents(spark, data_dir))
    return knowledge_graph.write_ntriples(
        graph_triples, new_scratch_path(spark, "ntriples")
    )


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the vertex table: every subject and object with a readable label."""
    vertices = graph.graph_vertices(
        triples.stated_triples(_read_graph_documents(spark, data_dir))
    )
    return write_table(vertices, new_scratch_path(spark, "vertices"))


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the edge table: one labelled edge per subject-object pair."""
    edges = graph.graph_edges(
        triples.stated_triples(_read_graph_documents(spark, data_dir))
    )
    return write_table(edges, new_scratch_path(spark, "edges"))


def subgraph_by_node_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph induced by organizations and cities as an edge list, including isolated vertices."""
    documents = _read_graph_documents(spark, data_dir)
    raw_triples = triples.stated_triples(documents)
    edges = graph.graph_edges(raw_triples).drop("predicate_count")
    return graph.edge_list(
        *graph.induced_subgraph(
            graph.graph_vertices(raw_triples),
            edges,
            _filter_vertices_by_type(documents, *NODE_TYPES),
        )
    )


def subgraph_by_edge_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph induced by the endpoints of founder and supplier edges, flagging the matching edges."""
    raw_triples = triples.stated_triples(_read_graph_documents(spark, data_dir))
    edges = materialize(graph.graph_edges(raw_triples).drop("predicate_count"))
    endpoints = graph.filter_edge_endpoints(edges, "label", EDGE_LABELS)
    _, subgraph_edges = graph.induced_subgraph(
        graph.graph_vertices(raw_triples), edges, endpoints
    )
    return subgraph_edges.withColumn(
        "matched", graph.has_property(subgraph_edges, "label", EDGE_LABELS)
    )


def graph_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices within two undirected hops of the seed entity and of each country."""
    raw_triples = triples.stated_triples(_read_graph_documents(spark, data_dir))
    entity_seed = when(
        lit(NAMESPACE + SEED_ENTITY).isin(col("subject"), col("object")),
        NAMESPACE + SEED_ENTITY,
    )
    country_seed = when(
        (col("predicate") == RDF_TYPE) & (col("object") == NAMESPACE + SEED_TYPE),
        col("subject"),
    )
    edges = materialize(
        raw_triples.select(
            "subject", "object", coalesce(entity_seed, country_seed)
        ).toDF("src", "dst", "seed")
    )
    seeds = edges.select("seed")
    return traversal.neighbourhood(edges, seeds).withColumnRenamed("node", "vertex_id")


def graph_schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triples by subject type, predicate and object type."""
    return graph.schema_summary(
        materialize(triples.build_triples(_read_graph_documents(spark, data_dir)))
    )


def graph_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity types and properties that conflict across documents, with the value found in the most documents."""
    node_triples = triples.node_triples(
        _read_graph_documents(spark, data_dir), ["doc_id"]
    )
    return graph.value_conflicts(node_triples.filter(col("predicate") != RDFS_LABEL))


def entity_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate entities that differ from their canonical spelling only by case or extra spaces."""
    return graph.spelling_variants(_read_graph_documents(spark, data_dir))


def graph_path_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people, employers and places per region along the EMPLOYED_BY -> LOCATED_IN -> PART_OF path."""
    return paths.count_along_path(
        _read_entity_links(spark, data_dir), EMPLOYMENT_PATH
    ).withColumnRenamed("goal", "region_name")


def entity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entity to a connected component, to identify subgraphs disconnected from the main graph."""
    return components.connected_components(
        _read_entity_links(spark, data_dir)
    ).withColumnRenamed("node", "entity")


def part_of_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's ancestors in the transitive closure of PART_OF."""
    part_of_edges = _read_entity_links(spark, data_dir).filter("type = 'PART_OF'")
    return traversal.transitive_closure(part_of_edges).toDF(
        "entity", "ancestor", "hops"
    )


def entity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank and degrees, to help select which part of a large graph to display."""
    return ranking.page_rank(_read_entity_links(spark, data_dir)).withColumnRenamed(
        "node", "entity"
    )


def approx_neighbourhood_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's degree and approximate two-hop neighbourhood size."""
    return estimates.two_hop_sizes(
        _read_entity_links(spark, data_dir)
    ).withColumnRenamed("node", "entity")
