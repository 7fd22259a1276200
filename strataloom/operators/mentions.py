"""Dictionary-based matching of knowledge graph entities in free text.

A *token* is a sequence of letters, marks and numbers, or any other single character except ``_`` and whitespace. An
entity matches where its tokens appear consecutively, regardless of separators. Matching is case-sensitive.

The dictionary grows with the graph, so it is kept as a DataFrame and joined twice. The first join finds the tokens
that can start an entity name, along with the lengths of those names. Only those spans are extracted for the second
join, and only if their last token could end such a name. The implementation uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from strataloom.functions.arrays import bind, select_fields, stretch
from strataloom.operators.relational import deduplicate, lookup

_SEPARATORS = r"_\p{IsWhite_Space}"
_TOKEN = rf"[\p{{L}}\p{{M}}\p{{N}}]++|[^{_SEPARATORS}]"
_SPACED_TOKEN = rf"\G[{_SEPARATORS}]*+(?:{_TOKEN})"
_MATCHES_PER_CHUNK = 256


def build_entity_dictionary(documents: DataFrame) -> DataFrame:
    """Return ``(name, entity, entity_type)`` for each distinct ``name`` (an entity's tokens joined by spaces).

    An entity is a node ID with spaces replaced by ``_``. Entities with the same tokens are deduplicated to the one in
    the most graph documents, with the type that most of those documents assign. Ties resolve to the smallest value.
    """
    nodes = documents.select(
        "doc_id", inline(select_fields("nodes", "id", "type"))
    ).filter("id != ''")
    entity_docs = nodes.groupBy(translate("id", " ", "_").alias("entity"), "doc_id")
    entity_docs = entity_docs.agg(collect_set(nullif("type", lit(""))).alias("types"))
    # Add a null type to every (entity, document) pair so that its count equals the entity's document count.
    entity_types = entity_docs.select(
        "entity",
        explode(array_prepend("types", lit(None).cast("string"))).alias("type"),
    )
    type_counts = entity_types.groupBy("entity", "type").agg(count("*").alias("votes"))
    most_common_type = F.min(
        when(col("type").isNotNull(), struct(-col("votes"), "type"))
    )["type"]
    entities = type_counts.groupBy("entity").agg(
        F.max("votes").alias("documents"), most_common_type.alias("entity_type")
    )
    entries = entities.withColumn(
        "name", array_join(_extract_matches("entity", _TOKEN), " ")
    ).filter("name != ''")
    return deduplicate(entries, ["name"], [desc("documents"), "entity"]).select(
        "name", "entity", "entity_type"
    )


def find_mentions(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(doc_id, start_pos, mention, entity, entity_type)`` for each entity mention.

    Expects unique document IDs in ``texts`` and a materialized ``dictionary``. Matches are leftmost-longest and
    non-overlapping. ``mention`` is the original text and ``start_pos`` is its 1-based position in code points.
    """
    candidates = _find_candidate_spans(texts.select("doc_id", "text"), dictionary)
    matches = _select_leftmost_longest(candidates.join(dictionary, "name"))
    return matches.select(
        "doc_id", col("start_pos").cast("int"), "mention", "entity", "entity_type"
    )


def _find_candidate_spans(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(doc_id, first, stop, start_pos, name, mention)`` for token spans that may match an entity name."""
    name_tokens = split("name", " ")
    signatures = dictionary.groupBy(
        xxhash64(name_tokens[0]).alias("opening"), size(name_tokens).alias("length")
    )
    signatures = signatures.agg(
        bit_or(_token_bitmask(element_at(name_tokens, -1))).alias("endings")
    )
    prefix_index = signatures.groupBy("opening").agg(
        collect_list(struct("length", "endings")).alias("shapes")
    )

    tokens = texts.select(
        "doc_id", posexplode(_extract_matches("text", _TOKEN)).alias("first", "token")
    )
    start_tokens = lookup(
        tokens.withColumn("opening", xxhash64("token")),
        prefix_index,
        "opening",
        "inner",
    )
    hits = start_tokens.groupBy("doc_id").agg(
        sort_array(collect_list(struct("first", "shapes"))).alias("hits")
    )

    token_arrays = struct(
        _extract_matches("text", _TOKEN).alias("bare"),
        _extract_matches("text", _SPACED_TOKEN).alias("spaced"),
    )
    spans = texts.join(hits, "doc_id").select(
        "doc_id", inline(bind(token_arrays, _extract_hit_spans))
    )
    start_pos = (
        F.sum("advance").over(Window.partitionBy("doc_id").orderBy("first"))
        + col("indent")
        + 1
    )
    return spans.withColumn("start_pos", start_pos).select(
        "doc_id", "first", "start_pos", inline("runs")
    )


def _extract_hit_spans(tokens: Column) -> Column:
    """For each of ``hits``, return its character offset from the previous hit, leading separator length and spans."""
    bare_tokens = tokens["bare"]
    spaced_tokens = tokens["spaced"]

    def expand_hit(hit: Column, index: Column) -> Column:
        start = hit["first"]
        previous_start = coalesce(get("hits", index - 1)["first"], lit(0))
        separator_length = length(spaced_tokens[start]) - length(bare_tokens[start])

        def last_token_may_match(signature: Column) -> Column:
            last_token = get(bare_tokens, start + signature["length"] - 1)
            return last_token.isNotNull() & (
                signature["endings"].bitwiseAND(_token_bitmask(last_token)) != 0
            )

        def build_span(signature: Column) -> Column:
            name = array_join(stretch(bare_tokens, start, signature["length"]), " ")
            mention = substr(
                array_join(stretch(spaced_tokens, start, signature["length"]), ""),
                separator_length + 1,
            )
            return struct(
                (start + signature["length"]).alias("stop"),
                name.alias("name"),
                mention.alias("mention"),
            )

        return struct(
            start.alias("first"),
            length(
                array_join(
                    stretch(spaced_tokens, previous_start, start - previous_start), ""
                )
            ).alias("advance"),
            separator_length.alias("indent"),
            transform(F.filter(hit["shapes"], last_token_may_match), build_span).alias(
                "runs"
            ),
        )

    return transform("hits", expand_hit)


def _select_leftmost_longest(matches: DataFrame) -> DataFrame:
    """Select the leftmost-longest non-overlapping matches in each document.

    Only overlapping matches conflict, so each overlap group is resolved independently. Nearly all groups are small.
    Appending to an array copies it, so large groups are processed in chunks, each seeded with the last selected match.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("first", desc("stop"))
    max_previous_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn(
        "is_free", col("first") >= coalesce(max_previous_stop, lit(0))
    )
    with_group_id = flagged.withColumn("chain", count_if("is_free").over(doc_window))
    match = struct(
        "first", -col("stop"), "stop", "start_pos", "mention", "entity", "entity_type"
    )
    overlap_groups = with_group_id.groupBy("doc_id", "chain").agg(
        sort_array(collect_list(match)).alias("matches")
    )

    def append_if_disjoint(acc: Column, candidate: Column) -> Column:
        return when(
            candidate["first"] >= element_at(acc, -1)["stop"],
            array_append(acc, candidate),
        ).otherwise(acc)

    def process_chunk(acc: Column, start: Column) -> Column:
        chunk = stretch(
            col("matches"), start, least(chunk_size, size("matches") - start)
        )
        last_selected = element_at(element_at(acc, -1), -1)
        return array_append(
            acc, aggregate(chunk, array(last_selected), append_if_disjoint)
        )

    first_match = get("matches", 0)
    chunk_size = lit(_MATCHES_PER_CHUNK)
    chunk_starts = sequence(lit(0), size("matches") - 1, chunk_size)
    chunks = aggregate(
        chunk_starts, array(array(first_match, first_match)), process_chunk
    )
    selected = flatten(
        transform(chunks, lambda chunk: F.filter(chunk, lambda _, index: index > 0))
    )
    return overlap_groups.select("doc_id", inline(selected))


def _extract_matches(column: str, pattern: str) -> Column:
    return regexp_extract_all(column, lit(pattern), 0)


def _token_bitmask(token: Column) -> Column:
    """Hash a token to one bit of a 64-bit mask. Spark takes the shift amount modulo the bit width."""
    return call_function("shiftleft", lit(1).cast("bigint"), F.hash(token))
