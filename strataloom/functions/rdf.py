"""Expressions for IRIs and the RDF term syntax shared by Turtle and N-Triples."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# The default namespace for minted IRIs and the standard predicates for a node's type and label.
NAMESPACE = "http://example.org/ontology/"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
RDFS_LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
XSD = "http://www.w3.org/2001/XMLSchema#"

# Accepted lexical forms for each XSD datatype.
_INTEGER = "-?(?:0|[1-9][0-9]*+)"
XSD_FORMS = {
    "integer": _INTEGER,
    "decimal": rf"{_INTEGER}(?:\.[0-9]++)?",
    "double": rf"{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
    "boolean": "true|false",
    "gYear": "[0-9]{4}",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Characters not allowed inside an IRI term, plus the percent sign to keep the encoding reversible.
_RESERVED = r'\x00-\x20<>"{}|^`\\%'
_LITERAL_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}


def entity_name(name: Column) -> Column:
    """Convert a name to an entity identifier by replacing each space with an underscore."""
    return replace(name, lit(" "), lit("_"))


def mint_iri(name: Column, namespace: str = NAMESPACE) -> Column:
    """Build the IRI for a name, without trimming, case folding or escaping."""
    return concat(lit(namespace), entity_name(name))


def local_name(iri: Column) -> Column:
    """Return the part of an IRI after the last ``#``, falling back to the last ``/`` and then the last ``:``."""
    separator = when(iri.contains("#"), "#").when(iri.contains("/"), "/").otherwise(":")
    return call_function("substring_index", iri, separator, lit(-1))


def iri_term(iri: Column) -> Column:
    """Wrap an IRI in angle brackets, percent-encoding reserved characters."""
    reserved_pattern = f"[{_RESERVED}]"
    encoded_parts = transform(
        regexp_extract_all(iri, lit(f"{reserved_pattern}|[^{_RESERVED}]++"), 0),
        lambda part: when(
            part.rlike(reserved_pattern), format_string("%%%02X", F.ascii(part))
        ).otherwise(part),
    )
    return concat(
        lit("<"),
        when(iri.rlike(reserved_pattern), array_join(encoded_parts, "")).otherwise(iri),
        lit(">"),
    )


def literal_term(text: Column) -> Column:
    """Format text as an escaped, double-quoted plain literal."""
    for character, escape in _LITERAL_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return concat(lit('"'), text, lit('"'))


def xsd_type(text: Column, type_name: str) -> Column:
    """Return the XSD datatype IRI if the entire text is a valid value of that type, otherwise null."""
    if type_name not in XSD_FORMS:
        raise ValueError(
            f"The datatype must be one of {', '.join(XSD_FORMS)}, not {type_name!r}."
        )
    is_match = text.rlike(rf"\A(?:{XSD_FORMS[type_name]})\z")
    return when(
        (
            is_match & text.try_cast("date").isNotNull()
            if type_name == "date"
            else is_match
        ),
        XSD + type_name,
    )


def object_term(
    value: Column, is_literal: Column, datatype: Column | None = None
) -> Column:
    """Format the object of a triple as an IRI or as a literal with an optional datatype."""
    literal = literal_term(value)
    if datatype is not None:
        literal = concat_ws("^^", literal, concat(lit("<"), datatype, lit(">")))
    return when(is_literal, literal).otherwise(iri_term(value))
