"""DuckDB reference SQL for the queries in :mod:`strataloom.queries.taxonomy`."""

PHRASES = r"""
WITH tokens AS (
    SELECT doc_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+(?:-[\pL\pM\pN]+)*|[^ \t]') AS found
          FROM source_texts)),
marked AS (
    SELECT *, NOT regexp_matches(token, '^[\pL\pM\pN]') OR token IN (
        'and', 'are', 'as', 'at', 'by', 'for', 'from', 'has', 'in', 'is', 'of', 'on', 'or', 'that', 'to', 'was', 'with')
        AS ends_phrase
    FROM tokens),
runs AS (SELECT *, count(*) FILTER (ends_phrase) OVER (PARTITION BY doc_id ORDER BY place) AS run FROM marked)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY run) AS INTEGER) AS pos,
       string_agg(token, ' ' ORDER BY place) AS term
FROM runs WHERE NOT ends_phrase GROUP BY doc_id, run HAVING count(*) > 1
"""

VOCABULARY = f"""
SELECT term, count(*) AS freq, count(DISTINCT doc_id) AS doc_count, min(doc_id) AS first_doc_id,
       first(pos ORDER BY doc_id, pos) AS first_pos
FROM ({PHRASES}) GROUP BY term
"""

TOP_TERMS = f"""
SELECT CAST(row_number() OVER (ORDER BY freq DESC, first_doc_id, first_pos) AS INTEGER) AS term_rank, term, freq
FROM ({VOCABULARY}) QUALIFY term_rank <= 50
"""

TOP_TERMS_PER_DOCUMENT = f"""
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY count(*) DESC, min(pos)) AS INTEGER) AS term_rank,
       term, count(*) AS freq
FROM ({PHRASES}) GROUP BY doc_id, term QUALIFY term_rank <= 50
"""

TFIDF_WEIGHTS = rf"""
WITH terms AS (SELECT DISTINCT term FROM ({PHRASES})),
counts AS (
    SELECT term, token, CAST(count(*) AS INTEGER) AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM (SELECT term, unnest(regexp_extract_all(term, '[\pL\pN_][\pL\pN_]+')) AS token FROM terms)
    GROUP BY term, token),
scaled AS (SELECT *, tf * (ln((1 + (SELECT count(*) FROM terms)) / (1 + df)) + 1) AS raw FROM counts)
SELECT term, token, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY term)) AS weight FROM scaled
"""

HEAD_WORD_HIERARCHY = f"""
SELECT 'taxonomy' AS root, category,
       row_number() OVER (PARTITION BY category ORDER BY freq DESC, first_doc_id, first_pos) AS pos, term, freq,
       count(*) OVER (PARTITION BY category) AS category_terms,
       CAST(sum(freq) OVER (PARTITION BY category) AS BIGINT) AS category_freq
FROM (SELECT *, string_split(term, ' ')[-1] AS category FROM ({VOCABULARY}))
"""

DOCUMENT_TAXONOMIES = f"""
SELECT doc_id, CAST(sum(terms) AS INTEGER) AS term_count, CAST(count(*) AS INTEGER) AS category_count,
       '{{"taxonomy":{{' || string_agg('"' || category || '":[' || listed || ']', ',' ORDER BY category) || '}}}}'
           AS taxonomy_json
FROM (SELECT doc_id, string_split(term, ' ')[-1] AS category, count(*) AS terms,
             string_agg('"' || term || '"', ',' ORDER BY term_rank) AS listed
      FROM ({TOP_TERMS_PER_DOCUMENT}) GROUP BY ALL)
GROUP BY doc_id
"""

# One row per category in the valid replies, with its path from the root (``names``) and its ``terms``.
_CATEGORIES = """
WITH RECURSIVE members(taxonomy_id, names, value) AS (
    SELECT taxonomy_id, CAST([] AS VARCHAR[]), tree
    FROM (SELECT taxonomy_id, TRY_CAST(reply AS JSON) AS tree FROM taxonomy_replies)
    WHERE len(list_distinct(json_keys(tree))) = 1
    UNION ALL
    SELECT taxonomy_id, list_append(names, keys[place]), children[place]
    FROM (SELECT *, generate_subscripts(keys, 1) AS place
          FROM (SELECT taxonomy_id, names, json_keys(value) AS keys, json_extract(value, '$.*') AS children
                FROM members))
    WHERE NOT list_contains(keys[place + 1:], keys[place]))
SELECT taxonomy_id, names, CAST(len(names) AS INTEGER) AS depth, json_extract_string(value, '$[*]') AS terms,
       array_to_string(['/' || replace(replace(name, '~', '~0'), '/', '~1') FOR name IN names], '') AS path
FROM members WHERE len(names) > 0
QUALIFY bool_and(json_type(value) = 'OBJECT' OR json_type(value) = 'ARRAY'
                 AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))) OVER (PARTITION BY taxonomy_id)
"""

HIERARCHY_ROWS = f"""
SELECT taxonomy_id, path, depth, CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS pos, unnest(entries) AS term
FROM (SELECT *, list_prepend(NULL, terms) AS entries FROM ({_CATEGORIES}))
"""

NESTED_TAXONOMIES = f"""
WITH RECURSIVE categories AS ({_CATEGORIES}),
folded(taxonomy_id, names, text, level) AS (
    SELECT taxonomy_id, names, CAST(to_json(terms) AS VARCHAR), max(depth) OVER (PARTITION BY taxonomy_id)
    FROM categories c ANTI JOIN categories child ON child.taxonomy_id = c.taxonomy_id AND child.names[:-2] = c.names
    UNION ALL
    SELECT taxonomy_id, names[:level - 1],
           CASE WHEN max(len(names)) < level THEN min(text)
                ELSE '{{' || string_agg(concat(to_json(names[level]), ':', text), ',' ORDER BY names[level]) || '}}'
           END,
           level - 1
    FROM folded WHERE level > 0 GROUP BY taxonomy_id, names[:level - 1], level)
SELECT taxonomy_id, text AS taxonomy_json FROM folded WHERE level = 0
"""

TERM_FINDINGS = f"""
WITH hierarchy AS ({HIERARCHY_ROWS})
SELECT taxonomy_id, lower(entry) AS term, min(side) AS finding
FROM (SELECT taxonomy_id, unnest(terms) AS entry, 'omitted' AS side
      FROM taxonomy_replies SEMI JOIN hierarchy USING (taxonomy_id)
      UNION ALL SELECT taxonomy_id, term, 'invented' FROM hierarchy)
WHERE entry != '' GROUP BY ALL HAVING count(DISTINCT side) = 1
"""

MERGED_HIERARCHY = f"""
WITH ballots AS (
    SELECT DISTINCT taxonomy_id, '/' || split_part(path, '/', 2) AS root_path, lower(term) AS term, path
    FROM ({HIERARCHY_ROWS}) WHERE term != '')
SELECT * FROM (
    SELECT root_path, term, path, count(*) AS votes FROM ballots GROUP BY root_path, term, path
    QUALIFY row_number() OVER (PARTITION BY root_path, term ORDER BY votes DESC, path) = 1)
JOIN (SELECT root_path, term, count(DISTINCT taxonomy_id) AS taxonomy_count, count(DISTINCT path) AS path_count
      FROM ballots GROUP BY ALL) USING (root_path, term)
"""

CATEGORY_MENTIONS = f"""
WITH hierarchy AS ({HIERARCHY_ROWS}),
below AS (
    SELECT DISTINCT array_to_string(string_split(path, '/')[:level + 1], '/') AS path, lower(term) AS term
    FROM (SELECT path, term, unnest(generate_series(1, depth)) AS level FROM hierarchy WHERE term != ''))
SELECT path, depth, count(term) AS term_count, count(freq) AS matched_terms,
       CAST(coalesce(sum(freq), 0) AS BIGINT) AS mentions
FROM (SELECT DISTINCT path, depth FROM hierarchy) LEFT JOIN below USING (path) LEFT JOIN ({VOCABULARY}) USING (term)
GROUP BY ALL
"""

KNOWN_TOP_CATEGORIES = f"""
SELECT term, known_category FROM (SELECT DISTINCT term FROM ({PHRASES})) FULL JOIN (
    SELECT term, name AS known_category
    FROM (SELECT taxonomy_id, names[2] AS name, lower(unnest(terms)) AS term FROM ({_CATEGORIES}) WHERE depth > 1)
    WHERE term != '' GROUP BY term, name
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY count(DISTINCT taxonomy_id) DESC, name) = 1) USING (term)
"""

NESTED_TERM_SCORES = f"""
WITH starts AS (
    SELECT words, generate_subscripts(words, 1) AS start
    FROM (SELECT string_split(term, ' ') AS words FROM ({PHRASES}))),
candidates AS (
    SELECT array_to_string(words[start : start + word_count - 1], ' ') AS term, word_count, count(*) AS freq,
           count(*) FILTER (word_count = len(words)) AS standalone_freq
    FROM starts, (VALUES (2), (3), (4), (5)) lengths(word_count) WHERE start + word_count - 1 <= len(words)
    GROUP BY ALL),
containers AS (SELECT DISTINCT term, freq, unnest(string_split(term, ' ')) AS word FROM candidates)
SELECT c.*, count(o.term) AS container_count, log2(c.word_count) * (c.freq - coalesce(avg(o.freq), 0)) AS c_value
FROM candidates c LEFT JOIN containers o ON o.word = split_part(c.term, ' ', 2) AND o.term != c.term
    AND contains(' ' || o.term || ' ', ' ' || c.term || ' ')
GROUP BY 1, 2, 3, 4
"""

SUBSUMPTION_HIERARCHY = f"""
WITH RECURSIVE held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY term) AS doc_count FROM (SELECT DISTINCT doc_id, term FROM ({PHRASES}))),
parents AS (
    SELECT t.term, p.term AS parent, count(*) AS shared_docs
    FROM held t JOIN held p ON t.doc_id = p.doc_id AND p.doc_count > t.doc_count
    GROUP BY t.term, t.doc_count, p.term, p.doc_count HAVING 5 * count(*) >= 4 * t.doc_count
    QUALIFY row_number() OVER (PARTITION BY t.term ORDER BY p.doc_count, count(*) DESC, p.term) = 1),
terms AS MATERIALIZED (FROM (SELECT DISTINCT term, doc_count FROM held) LEFT JOIN parents USING (term)),
lines AS (
    SELECT term, [term] AS line FROM terms WHERE parent IS NULL
    UNION ALL SELECT t.term, list_append(line, t.term) FROM terms t JOIN lines l ON t.parent = l.term)
SELECT terms.*, '/taxonomy/' || array_to_string(line, '/') AS path, CAST(len(line) AS INTEGER) AS depth, descendants
FROM terms JOIN lines USING (term)
JOIN (SELECT term, count(*) - 1 AS descendants FROM (SELECT unnest(line) AS term FROM lines) GROUP BY ALL) USING (term)
"""
