"""Conversion of graph documents to RDF triples, with N-Triples and Turtle serialization.

A graph document has an array of ``nodes`` (id, type, properties) and an array of ``relationships`` (source, target,
type, properties). A triple is dropped if any of its identifiers is null or empty, or if its value is null. ``keep``
lists the document columns to pass through to the triples.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    map_entries,
    pmod,
    posexplode,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from strataloom.functions.arrays import select_fields
from strataloom.functions.rdf import (
    NAMESPACE,
    RDF_TYPE,
    RDFS_LABEL,
    iri_term,
    mint_iri,
    object_term,
    xsd_type,
)
from strataloom.functions.text import is_non_empty
from strataloom.operators.relational import lookup, union_all

TRIPLE = ("subject", "predicate", "object", "is_literal")

_REQUIRED_FIELDS = {
    "nodes": ("id", "type"),
    "relationships": ("source", "type", "target"),
}


def node_triples(
    documents: DataFrame,
    keep: Sequence[str] = (),
    namespace: str = NAMESPACE,
    properties: bool = True,
) -> DataFrame:
    """Return each node's type triple, a label triple with its original id, and one literal triple per property key."""
    entries = _entries(
        documents,
        "nodes",
        keep,
        {RDF_TYPE: "nullif(type, '')", RDFS_LABEL: "id"},
        properties,
    )
    key = col("key")
    value = col("value")
    is_type = col("place") == 0
    predicate = when(col("place") < 2, key).otherwise(mint_iri(key, namespace))
    obj = when(is_type, mint_iri(value, namespace)).otherwise(value)
    subject = mint_iri(col("id"), namespace)
    return entries.filter("id != ''").select(
        *keep, *_triple_columns(subject, predicate, obj, ~is_type)
    )


def complete_relationships(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``(source, type, target)`` for relationships where all three fields are non-empty."""
    relationships = documents.select(
        *keep,
        inline(select_fields("relationships", *_REQUIRED_FIELDS["relationships"])),
    )
    return relationships.filter("source != '' AND type != '' AND target != ''")


def relation_triples(
    documents: DataFrame, keep: Sequence[str] = (), namespace: str = NAMESPACE
) -> DataFrame:
    """Return one triple per relationship, plus a literal on its source per property, with predicate ``<type>_<key>``.

    The source and target do not have to be listed in ``nodes``.
    """
    entries = _entries(
        documents, "relationships", keep, {"target": "nullif(target, '')"}
    )
    value = col("value")
    is_property = col("place") > 0
    predicate = mint_iri(
        concat_ws("_", "type", when(is_property, col("key"))), namespace
    )
    obj = when(is_property, value).otherwise(mint_iri(value, namespace))
    valid = entries.filter("source != '' AND type != ''")
    return valid.select(
        *keep,
        *_triple_columns(
            mint_iri(col("source"), namespace), predicate, obj, is_property
        ),
    )


def stated_triples(
    documents: DataFrame, keep: Sequence[str] = (), namespace: str = NAMESPACE
) -> DataFrame:
    """Return all triples, including duplicates. Each array is read once and no shuffle is needed."""
    return node_triples(documents, keep, namespace).union(
        relation_triples(documents, keep, namespace)
    )


def merge_triples(*triple_sets: DataFrame) -> DataFrame:
    """Union and deduplicate triple sets, merging identical entities and facts."""
    return union_all(triple_sets).distinct()


def build_triples(
    documents: DataFrame, keep: Sequence[str] = (), namespace: str = NAMESPACE
) -> DataFrame:
    """Return the documents' distinct triples. With ``keep``, build one graph per value of those columns."""
    return merge_triples(stated_triples(documents, keep, namespace))


def unnamed_elements(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, element, reason)`` for nodes and relationships missing required fields; ``element`` is JSON."""
    rejects = []
    for column, fields in _REQUIRED_FIELDS.items():
        missing = concat_ws(
            ", ",
            *(when(~is_non_empty(col("element")[field]), field) for field in fields),
        )
        elements = documents.select("doc_id", explode(column).alias("element")).dropna(
            subset="element"
        )
        reason = concat(lit(f"{column}: no "), missing).alias("reason")
        rejects.append(
            elements.filter(missing != "").select(
                "doc_id", to_json("element").alias("element"), reason
            )
        )
    return union_all(rejects)


def with_datatypes(triples: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    """Add each literal's XSD ``datatype``, which the serializers write out, and an ``is_misfit`` flag.

    ``declared_types`` maps predicates to type names. A value that does not match its declared type is flagged and stays
    a plain string. Other property values are inferred as integer, double or boolean using JSON syntax rules.
    """
    value = col("object")
    predicate = col("predicate")
    is_property = col("is_literal") & (predicate != RDFS_LABEL)
    is_declared = predicate.isin(list(declared_types))
    inferred = when(
        ~is_declared,
        coalesce(*(xsd_type(value, name) for name in ("integer", "double", "boolean"))),
    )
    declared = (
        when(predicate == iri, xsd_type(value, name))
        for iri, name in declared_types.items()
    )
    typed = triples.withColumn(
        "datatype", when(is_property, coalesce(*declared, inferred))
    )
    return typed.withColumn(
        "is_misfit", is_property & is_declared & col("datatype").isNull()
    )


def ntriples_lines(triples: DataFrame) -> DataFrame:
    """Serialize each triple as an N-Triples ``line``."""
    subject = iri_term(col("subject"))
    predicate = iri_term(col("predicate"))
    return triples.select(
        concat_ws(" ", subject, predicate, _format_object(triples), lit(".")).alias(
            "line"
        )
    )


def turtle_statements(
    triples: DataFrame, split_above: int | None = 10_000
) -> DataFrame:
    """Return ``(subject, triple_count, predicate_count, turtle)``, with one single-line Turtle statement per row.

    IRIs are written in full, so any set of lines is a valid file without a prefix header. A subject with more than
    ``split_above`` triples is split into several statements of about that size. ``None`` forces one statement per
    subject, for consumers that need it; the largest subject must then fit into a single value.
    """
    salt = lit(0)
    if split_above is not None:
        part_counts = triples.groupBy("subject").agg(
            ceil(count("*") / split_above).alias("parts")
        )
        triples = lookup(triples, part_counts.filter("parts > 1"), "subject")
        salt = pmod(xxhash64("predicate", "object"), coalesce("parts", lit(1)))
    clauses = triples.groupBy("subject", salt.alias("part"), "predicate").agg(
        count("*").alias("triple_count"),
        _concat_sorted(_format_object(triples), " , ").alias("objects"),
    )
    body = _concat_sorted(concat_ws(" ", iri_term(col("predicate")), "objects"), " ; ")
    statements = clauses.groupBy("subject", "part").agg(
        F.sum("triple_count").alias("triple_count"),
        count("*").alias("predicate_count"),
        concat_ws(" ", iri_term(col("subject")), body, lit(".")).alias("turtle"),
    )
    return statements.drop("part")


def _triple_columns(*columns: Column) -> list[Column]:
    return [column.alias(name) for column, name in zip(columns, TRIPLE, strict=True)]


def _entries(
    documents: DataFrame,
    column: str,
    keep: Sequence[str],
    base_exprs: Mapping[str, str],
    properties: bool = True,
) -> DataFrame:
    """Explode each element into ``(place, key, value)`` rows: ``base_exprs`` first, then its properties."""
    elements = documents.select(
        *keep,
        inline(
            column if properties else select_fields(column, *_REQUIRED_FIELDS[column])
        ),
    )
    entries = array(
        *(
            expr(f"struct('{key}' AS key, {value} AS value)")
            for key, value in base_exprs.items()
        )
    )
    if properties:
        entries = concat(entries, coalesce(map_entries("properties"), array()))
    exploded = elements.select(
        *keep, *_REQUIRED_FIELDS[column], posexplode(entries).alias("place", "entry")
    )
    return exploded.select("*", "entry.*").filter("key != '' AND value IS NOT NULL")


def _format_object(triples: DataFrame) -> Column:
    datatype = col("datatype") if "datatype" in triples.columns else None
    return object_term(col("object"), col("is_literal"), datatype)


def _concat_sorted(column: Column, separator: str) -> Column:
    return array_join(sort_array(collect_list(column)), separator)
