"""DuckDB reference SQL for the queries in :mod:`strataloom.queries.graph`."""

# Unicode whitespace characters, for use inside a regex character class.
WHITE_SPACE = r"\t-\r \x{85}\p{Z}"

_EX = "'http://example.org/ontology/'"
_TYPE = "'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'"
_LABEL = "'http://www.w3.org/2000/01/rdf-schema#label'"
_NAME = r"\p{Lu}[\p{L}\p{M}\p{N}-]*(?: \p{Lu}[\p{L}\p{M}\p{N}-]*)*"


def _build_iri(name: str) -> str:
    return f"{_EX} || replace(nullif({name}, ''), ' ', '_')"


def _extract_local_name(iri: str) -> str:
    return f"string_split({iri}, if(contains({iri}, '#'), '#', '/'))[-1]"


def _format_iri_ref(iri: str) -> str:
    encode_expr = r"""if(unicode(c) <= 32 OR contains('<>"{}|^`\%', c), printf('%%%02X', unicode(c)), c)"""
    return f"'<' || array_to_string([{encode_expr} FOR c IN regexp_extract_all({iri}, '(?s).')], '') || '>'"


CLEANED_TEXTS = f"""
SELECT doc_id, if(error IS NULL, trim(regexp_replace(text, '[{WHITE_SPACE}]+', ' ', 'g'), ' '), NULL) AS reply, error
FROM (SELECT *, CASE WHEN regexp_matches(text, '[^{WHITE_SPACE}]') IS NOT TRUE THEN 'empty_input'
                     WHEN length(text) > 20000 THEN 'model_error' END AS error FROM source_texts)
"""

RELATIONS = rf"""
SELECT doc_id, part.source_name, source_type, relation, part.target_name, target_type, count(*) AS mentions
FROM (SELECT doc_id, regexp_extract(
                 unnest(regexp_split_to_array(text, '[.!?\r\n]')), '^ *({_NAME}) ([a-z ]+) ({_NAME}) *$',
                 ['source_name', 'cue', 'target_name']) AS part
      FROM source_texts)
JOIN (VALUES ('is employed by', 'EMPLOYED_BY', 'Person', 'Organization'),
             ('was founded by', 'FOUNDED_BY', 'Organization', 'Person'),
             ('is located in', 'LOCATED_IN', 'Organization', 'City'),
             ('was born in', 'BORN_IN', 'Person', 'City'),
             ('is made by', 'MADE_BY', 'Product', 'Organization')) cues(cue, relation, source_type, target_type)
    ON part.cue = cues.cue
GROUP BY ALL
"""

TRIPLES_PER_TEXT = f"""
WITH relations AS ({RELATIONS}),
nodes AS (SELECT doc_id, unnest([source_name, target_name]) AS name, unnest([source_type, target_type]) AS type
          FROM relations)
SELECT doc_id, {_build_iri("name")} AS subject, {_TYPE} AS predicate, {_build_iri("type")} AS object, false AS is_literal FROM nodes
UNION SELECT doc_id, {_build_iri("name")}, {_LABEL}, name, true FROM nodes
UNION SELECT doc_id, {_build_iri("source_name")}, {_build_iri("relation")}, {_build_iri("target_name")}, false FROM relations
"""

TEXT_TRIPLES = f"SELECT DISTINCT * EXCLUDE (doc_id) FROM ({TRIPLES_PER_TEXT})"

# Assumes the source texts do not themselves contain a tool call.
CLEANED_TEXT_GRAPH_SIZES = f"""
WITH routed AS (
    SELECT doc_id, if(error = 'empty_input', NULL, coalesce(reply, text)) AS cleaned_text,
           CASE coalesce(length(cleaned_text) % 10, -1) WHEN -1 THEN 'empty' WHEN 0 THEN 'plain'
                WHEN 1 THEN 'unknown_tool' ELSE 'tool' END AS route,
           CASE route WHEN 'tool' THEN 'small' WHEN 'plain' THEN 'default' END AS model_name
    FROM source_texts JOIN ({CLEANED_TEXTS}) USING (doc_id)),
triples AS (
    WITH source_texts AS (SELECT doc_id, cleaned_text AS text FROM routed WHERE model_name IS NOT NULL)
    FROM ({TRIPLES_PER_TEXT}))
SELECT routed.*,
       CASE WHEN model_name IS NULL THEN 'failed' WHEN count(subject) > 0 THEN 'built' ELSE 'no_nodes' END AS status,
       count(subject) AS triple_count
FROM routed LEFT JOIN triples USING (doc_id) GROUP BY routed.doc_id, cleaned_text, route, model_name
"""

DOCUMENT_TRIPLES = f"""
WITH nodes AS (SELECT unnest(nodes) AS n, doc_id, extracted_at FROM graph_documents),
links AS (SELECT unnest(relationships) AS r, doc_id, extracted_at FROM graph_documents),
stated(subject, predicate, object, is_literal, kind, doc_id, extracted_at) AS (
    SELECT {_build_iri("n.id")}, {_TYPE}, {_build_iri("n.type")}, false, 'claim', doc_id, extracted_at FROM nodes
    UNION ALL SELECT {_build_iri("n.id")}, {_LABEL}, n.id, true, 'label', doc_id, extracted_at FROM nodes
    UNION ALL SELECT {_build_iri("n.id")}, {_build_iri("p.key")}, p.value, true, 'claim', doc_id, extracted_at
              FROM (SELECT *, unnest(map_entries(n.properties)) AS p FROM nodes)
    UNION ALL SELECT {_build_iri("r.source")}, {_build_iri("r.type")}, {_build_iri("r.target")}, false, 'link', doc_id, extracted_at
              FROM links
    UNION ALL SELECT {_build_iri("r.source")}, {_build_iri("nullif(r.type, '') || '_' || nullif(p.key, '')")}, p.value, true,
                     'detail', doc_id, extracted_at
              FROM (SELECT *, unnest(map_entries(r.properties)) AS p FROM links))
FROM stated WHERE subject || predicate || object IS NOT NULL
"""

TRIPLES_WITH_FIRST_SEEN = f"""
SELECT subject, predicate, object, is_literal, make_timestamp(epoch_us(min(extracted_at))) AS first_seen
FROM ({DOCUMENT_TRIPLES}) GROUP BY ALL
"""

TRIPLES = f"SELECT * EXCLUDE (first_seen) FROM ({TRIPLES_WITH_FIRST_SEEN})"

MERGED_TRIPLES = f"""
SELECT subject, predicate, object, is_literal, if(count(*) = 2, 'both', min(side)) AS origin
FROM (SELECT *, 'stored' AS side FROM ({TRIPLES}) UNION ALL SELECT *, 'added' FROM ({TEXT_TRIPLES})) GROUP BY ALL
"""

_OBJECT_TERM = rf"""
CASE WHEN is_literal THEN
    '"' || replace(replace(replace(replace(object, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r') || '"'
    ELSE {_format_iri_ref("object")} END
"""

NTRIPLES_LINES = f"""
SELECT concat_ws(' ', {_format_iri_ref("subject")}, {_format_iri_ref("predicate")}, {_OBJECT_TERM}, '.') AS line FROM ({TRIPLES})
"""

TYPED_TRIPLES = rf"""
SELECT *, 'http://www.w3.org/2001/XMLSchema#' || CASE
           WHEN NOT is_literal OR predicate = {_LABEL} THEN NULL
           WHEN predicate = {_EX} || 'birth_year' THEN if(regexp_full_match(object, '[0-9]{{4}}'), 'gYear', NULL)
           WHEN regexp_full_match(object, '-?(0|[1-9][0-9]*)') THEN 'integer'
           WHEN regexp_full_match(object, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'double'
           WHEN object IN ('true', 'false') THEN 'boolean' END AS datatype,
       concat({_OBJECT_TERM}, '^^<' || datatype || '>') AS object_term
FROM ({TRIPLES})
"""

VERTICES = f"""
SELECT vertex_id, min(if(literal, vertex_id, {_extract_local_name("vertex_id")})) AS label
FROM (SELECT unnest([subject, object]) AS vertex_id, unnest([false, is_literal]) AS literal FROM ({TRIPLES}))
GROUP BY vertex_id
"""

EDGES = f"""
SELECT subject AS src, object AS dst, max({_extract_local_name("predicate")}) AS label,
       count(DISTINCT predicate) AS predicate_count
FROM ({TRIPLES}) GROUP BY ALL
"""

SUBGRAPH_BY_NODE_TYPE = f"""
WITH typed AS (SELECT subject AS id FROM ({TRIPLES})
               WHERE predicate = {_TYPE} AND object IN ({_EX} || 'Organization', {_EX} || 'City')),
chosen AS (FROM typed UNION SELECT vertex_id FROM ({VERTICES}) WHERE NOT EXISTS (FROM typed)),
among AS (SELECT src, dst, label FROM ({EDGES}) WHERE src IN (FROM chosen) AND dst IN (FROM chosen))
FROM among UNION ALL SELECT id, NULL, NULL FROM chosen WHERE id NOT IN (SELECT unnest([src, dst]) FROM among)
"""

SUBGRAPH_BY_EDGE_LABEL = f"""
WITH edges AS (SELECT src, dst, label, label IN ('FOUNDED_BY', 'SUPPLIES') AS matched FROM ({EDGES})),
chosen AS (SELECT unnest([src, dst]) FROM edges WHERE matched)
FROM edges WHERE src IN (FROM chosen) AND dst IN (FROM chosen) OR NOT EXISTS (FROM chosen)
"""

NEIGHBOURHOODS = f"""
WITH triples AS ({TRIPLES}),
links AS (SELECT subject AS a, object AS b FROM triples UNION SELECT object, subject FROM triples),
seeds AS (SELECT a AS seed FROM links WHERE a = {_EX} || 'Orzuleth_Holdings'
          UNION SELECT subject FROM triples WHERE predicate = {_TYPE} AND object = {_EX} || 'Country'),
near AS (SELECT seed, b AS vertex_id FROM seeds JOIN links ON seed = a)
SELECT seed, vertex_id, min(hops) AS hops FROM (
    SELECT seed, seed AS vertex_id, 0 AS hops FROM seeds
    UNION ALL SELECT *, 1 FROM near
    UNION ALL SELECT seed, b, 2 FROM near JOIN links ON vertex_id = a)
GROUP BY ALL
"""

SCHEMA_SUMMARY = f"""
WITH triples AS ({TRIPLES}), types AS (SELECT subject AS id, object AS type FROM triples WHERE predicate = {_TYPE})
SELECT coalesce(s.type, 'untyped') AS subject_type, predicate,
       if(is_literal, 'literal', coalesce(o.type, 'untyped')) AS object_type,
       count(*) AS triple_count, count(DISTINCT subject) AS subject_count
FROM triples LEFT JOIN types s ON subject = s.id LEFT JOIN types o ON if(is_literal, NULL, object) = o.id
WHERE predicate NOT IN ({_TYPE}, {_LABEL}) GROUP BY ALL
"""

VALUE_CONFLICTS = f"""
WITH nodes AS (SELECT doc_id, unnest(nodes) AS n FROM graph_documents),
claims(doc_id, subject, predicate, value) AS (
    SELECT doc_id, {_build_iri("n.id")}, {_TYPE}, {_build_iri("n.type")} FROM nodes
    UNION SELECT doc_id, {_build_iri("n.id")}, {_build_iri("p.key")}, p.value
          FROM (SELECT *, unnest(map_entries(n.properties)) AS p FROM nodes))
SELECT subject, predicate, count(*) AS value_count, first(value ORDER BY support DESC, value) AS best_value,
       max(support) AS best_support, CAST(sum(support) AS BIGINT) AS total_support
FROM (SELECT subject, predicate, value, count(*) AS support FROM claims
      WHERE subject || predicate || value IS NOT NULL GROUP BY ALL)
GROUP BY subject, predicate HAVING value_count > 1
"""

SPELLING_VARIANTS = """
SELECT entity, mentions, first(entity) OVER (
           PARTITION BY regexp_extract_all(lower(entity), '[^_]+') ORDER BY mentions DESC, entity) AS usual_spelling
FROM (SELECT replace(name, ' ', '_') AS entity, count(*) AS mentions
      FROM (SELECT unnest(list_concat([n.id FOR n IN nodes], flatten([[r.source, r.target] FOR r IN relationships])))
                AS name
            FROM graph_documents)
      WHERE name != '' GROUP BY ALL)
QUALIFY entity != usual_spelling
"""

CONSOLIDATED_TRIPLES = f"""
WITH usual AS (SELECT {_EX} || entity AS spelt, {_EX} || usual_spelling AS iri FROM ({SPELLING_VARIANTS})),
merged AS (
    SELECT coalesce(s.iri, subject) AS subject, predicate, coalesce(o.iri, object) AS object, is_literal, kind, doc_id
    FROM ({DOCUMENT_TRIPLES}) LEFT JOIN usual s ON s.spelt = subject
    LEFT JOIN usual o ON o.spelt = if(kind = 'link', object, NULL)),
winners AS (
    SELECT subject, predicate, first(object ORDER BY votes DESC, object) AS winner
    FROM (SELECT subject, predicate, object, count(DISTINCT doc_id) AS votes
          FROM merged WHERE kind = 'claim' GROUP BY ALL)
    GROUP BY ALL)
SELECT subject, predicate, object, is_literal, count(DISTINCT doc_id) AS doc_count
FROM merged LEFT JOIN winners USING (subject, predicate) WHERE kind != 'claim' OR object = winner GROUP BY ALL
"""

ENTITY_LINKS = """
SELECT DISTINCT replace(r.source, ' ', '_') AS src, r.type AS type, replace(r.target, ' ', '_') AS dst
FROM (SELECT unnest(relationships) AS r FROM graph_documents) WHERE r.source != '' AND r.type != '' AND r.target != ''
"""

EMPLOYMENT_BY_REGION = f"""
WITH links AS ({ENTITY_LINKS})
SELECT c.dst AS region_name, count(DISTINCT a.src) AS people, count(DISTINCT b.src) AS employers,
       count(DISTINCT c.src) AS places
FROM links a JOIN links b ON a.dst = b.src JOIN links c ON b.dst = c.src
WHERE a.type = 'EMPLOYED_BY' AND b.type = 'LOCATED_IN' AND c.type = 'PART_OF' GROUP BY ALL
"""

ENTITY_COMPONENTS = f"""
WITH RECURSIVE links AS (SELECT unnest([src, dst]) AS a, unnest([dst, src]) AS b FROM ({ENTITY_LINKS})),
labels(entity, component) USING KEY (entity) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(changed.component) FROM labels changed JOIN links ON changed.entity = a
    JOIN recurring.labels held ON held.entity = b WHERE changed.component < held.component GROUP BY b)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labels
"""

# Recursive CTE computing the minimum hop count from each row of ``seeds`` along ``edges``.
SHORTEST_PATHS = """
paths(seed, node, hops) USING KEY (seed, node) AS (
    SELECT DISTINCT seed, seed, 0 FROM seeds
    UNION ALL
    SELECT DISTINCT p.seed, dst, p.hops + 1 FROM paths p JOIN edges ON p.node = src
    ANTI JOIN recurring.paths seen ON seen.seed = p.seed AND seen.node = dst)
"""

PART_OF_CLOSURE = f"""
WITH RECURSIVE edges AS (FROM ({ENTITY_LINKS}) WHERE type = 'PART_OF'), seeds AS (SELECT src AS seed FROM edges),
{SHORTEST_PATHS}
SELECT seed AS entity, node AS ancestor, hops FROM paths WHERE hops > 0
"""

_PAGERANK_ITERATION = """
rank_{next} AS MATERIALIZED (
    SELECT entity, (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM rank_{last} WHERE out_degree = 0))
                   / count(*) OVER () + 0.85 * coalesce(received, 0) AS score, in_degree, out_degree
    FROM rank_{last} LEFT JOIN (
        SELECT dst, sum(score / out_degree) AS received FROM links JOIN rank_{last} ON src = entity GROUP BY dst)
    ON entity = dst)
"""

ENTITY_RANKS = f"""
WITH links AS (SELECT DISTINCT src, dst FROM ({ENTITY_LINKS})),
rank_0 AS (
    SELECT entity, 1 / count(*) OVER () AS score, count(*) FILTER (incoming) AS in_degree,
           count(*) FILTER (NOT incoming) AS out_degree
    FROM (SELECT unnest([src, dst]) AS entity, unnest([false, true]) AS incoming FROM links) GROUP BY entity),
{",".join(_PAGERANK_ITERATION.format(last=step, next=step + 1) for step in range(10))}
FROM rank_10
"""

_TOKEN = rf"[\pL\pM\pN]+|[^_{WHITE_SPACE}]"

ENTITY_MENTIONS = f"""
WITH RECURSIVE listed AS (
    SELECT doc_id, replace(node.id, ' ', '_') AS entity, nullif(node.type, '') AS entity_type
    FROM (SELECT doc_id, unnest(nodes) AS node FROM graph_documents) WHERE node.id != ''),
types AS (
    SELECT entity, entity_type FROM listed WHERE entity_type IS NOT NULL GROUP BY entity, entity_type
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY count(DISTINCT doc_id) DESC, entity_type) = 1),
names AS (
    SELECT entity, regexp_extract_all(entity, '{_TOKEN}') AS name FROM listed GROUP BY entity
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(DISTINCT doc_id) DESC, entity) = 1),
tokens AS (
    SELECT doc_id, place, piece, regexp_extract(piece, '{_TOKEN}') AS token,
           sum(length(piece)) OVER (PARTITION BY doc_id ORDER BY place) - length(token) + 1 AS start_pos
    FROM (SELECT doc_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
          FROM (SELECT doc_id, regexp_extract_all(text, '[_{WHITE_SPACE}]*(?:{_TOKEN})') AS pieces FROM source_texts))),
matches AS MATERIALIZED (
    SELECT doc_id, place - step AS opens, opens + size AS stop, entity, min(start_pos) AS start_pos,
           string_agg(if(step = 1, token, piece), '' ORDER BY place) AS mention
    FROM tokens JOIN (SELECT entity, len(name) AS size, unnest(name) AS token, generate_subscripts(name, 1) AS step
                      FROM names) USING (token)
    GROUP BY doc_id, opens, entity, size HAVING count(*) = size),
taken AS (
    SELECT doc_id, CAST(-1 AS BIGINT) AS opens, CAST(0 AS BIGINT) AS stop FROM source_texts
    UNION ALL
    SELECT m.doc_id, m.opens, m.stop FROM taken t JOIN matches m ON m.doc_id = t.doc_id AND m.opens >= t.stop
    QUALIFY row_number() OVER (PARTITION BY m.doc_id ORDER BY m.opens, m.stop DESC) = 1)
SELECT doc_id, CAST(start_pos AS INTEGER) AS start_pos, mention, entity, entity_type
FROM matches JOIN taken USING (doc_id, opens, stop) LEFT JOIN types USING (entity)
"""
