"""DuckDB reference SQL for the queries in :mod:`strataloom.queries.lineage`."""

from strataloom.queries.graph_sql import SHORTEST_PATHS

# Shared CTEs: ``steps`` with a target and their distinct ``sources``. Temp tables are qualified by script name.
_STEPS = """
listed AS (
    SELECT manifest_id, script_name, generate_subscripts(lineage, 1) AS place, unnest(lineage) AS step
    FROM lineage_manifests),
private AS (
    SELECT DISTINCT manifest_id, trim(step.target_name, ' ') AS name, script_name || '::' || name AS private_name
    FROM listed WHERE step.target_type = 'TEMP_TABLE'),
steps AS (
    SELECT manifest_id, script_name, place, step, coalesce(private_name, name) AS target_table
    FROM (SELECT *, trim(step.target_name, ' ') AS name FROM listed) LEFT JOIN private USING (manifest_id, name)
    WHERE name != ''),
sources AS (
    SELECT DISTINCT manifest_id, place, name, coalesce(private_name, name) AS source_table
    FROM (SELECT manifest_id, place, trim(unnest(string_split(step.source_name, ',')), ' ') AS name FROM steps)
    LEFT JOIN private USING (manifest_id, name) WHERE name != '')
"""

TABLE_EDGES = f"""
WITH {_STEPS}
SELECT source_table, target_table, count(*) AS step_count, count(DISTINCT script_name) AS script_count
FROM steps JOIN sources USING (manifest_id, place) GROUP BY ALL
"""

COLUMN_EDGES = f"""
WITH {_STEPS},
mappings AS (
    SELECT *, [trim(p, ' ') FOR p IN string_split(mapping.source_attribute, ',') IF trim(p, ' ') != ''] AS found
    FROM (SELECT manifest_id, place, target_table, unnest(step.attributes) AS mapping FROM steps)
    WHERE mapping IS NOT NULL),
pieces AS (
    SELECT DISTINCT manifest_id, place, target_table, mapping.target_attribute AS target_column, mapping.transformation,
           string_split(nullif(unnest(if(len(found) > 0, found, ['N/A'])), 'N/A'), '.') AS parts
    FROM mappings)
SELECT DISTINCT if(count(name) = 1, min(source_table), NULL) AS source_table,
       if(parts[-1] LIKE '*%', '*', parts[-1]) AS source_column, target_table, target_column,
       CASE WHEN parts IS NULL THEN 'sourceless' WHEN parts[-1] LIKE '*%' THEN 'wildcard'
            WHEN transformation LIKE 'Direct%' THEN 'direct' ELSE 'derived' END AS kind,
       count(name) > 1 AS ambiguous
FROM pieces p LEFT JOIN sources s ON p.manifest_id = s.manifest_id AND p.place = s.place AND parts IS NOT NULL
    AND (len(parts) = 1 OR array_to_string(parts[:-2], '.') = string_split(name, '.')[-1])
GROUP BY p.manifest_id, p.place, target_table, target_column, transformation, parts
"""

MAPPING_CHANGES = """
WITH pairs AS (
    SELECT script_name, manifest_id,
           lag(manifest_id) OVER (PARTITION BY script_name ORDER BY captured_at, manifest_id) AS previous_manifest_id
    FROM lineage_manifests QUALIFY previous_manifest_id IS NOT NULL),
mappings AS (
    SELECT id, target_name, m.target_attribute, m.source_attribute, m.transformation
    FROM (SELECT id, step.target_name, unnest(step.attributes) AS m
          FROM (SELECT manifest_id AS id, unnest(lineage) AS step FROM lineage_manifests))
    WHERE m IS NOT NULL),
later AS (SELECT * EXCLUDE (id) FROM pairs JOIN mappings ON id = manifest_id),
earlier AS (SELECT * EXCLUDE (id) FROM pairs JOIN mappings ON id = previous_manifest_id)
SELECT *, 'added' AS change_type FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""

_EDGES = f"edges AS MATERIALIZED (SELECT source_table AS src, target_table AS dst FROM ({TABLE_EDGES}))"

DOWNSTREAM_TABLES = f"""
WITH RECURSIVE {_EDGES},
seeds AS (FROM (SELECT unnest([src, dst]) AS seed FROM edges) WHERE starts_with(seed, 'gold_core.')), {SHORTEST_PATHS}
SELECT seed, node AS table_name, hops FROM paths
"""

UPSTREAM_TABLES = f"""
WITH RECURSIVE edges AS MATERIALIZED (SELECT target_table AS src, source_table AS dst FROM ({TABLE_EDGES})),
seeds AS (SELECT src AS seed FROM edges WHERE starts_with(src, 'gold_')), {SHORTEST_PATHS}
SELECT seed AS gold_table, node AS upstream, hops, node NOT IN (SELECT src FROM edges) AS is_root
FROM paths WHERE hops > 0
"""

TABLE_CYCLES = f"""
WITH RECURSIVE {_EDGES}, seeds AS (SELECT src AS seed FROM edges), {SHORTEST_PATHS}
SELECT there.seed AS table_name, min(there.node) AS cycle_group, count(*) AS group_size,
       there.seed IN (SELECT src FROM edges WHERE src = dst) AS has_self_loop
FROM paths there JOIN paths back ON there.seed = back.node AND there.node = back.seed
GROUP BY there.seed HAVING group_size > 1 OR has_self_loop
"""

IMPACTED_COLUMNS = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    FROM ({COLUMN_EDGES}) WHERE source_table IS NOT NULL AND target_column IS NOT NULL),
reached(origin_table, table_name, column_name, hops) USING KEY (origin_table, table_name, column_name) AS (
    SELECT DISTINCT source_table, source_table, source_column, 0 FROM edges
    WHERE starts_with(source_table, 'bronze_') AND source_column = 'contact_email'
    UNION ALL
    SELECT found.* FROM (
        SELECT DISTINCT origin_table, target_table AS table_name,
               if(kind = 'wildcard', r.column_name, target_column) AS column_name, hops + 1
        FROM reached r JOIN edges ON r.table_name = source_table
        WHERE kind = 'wildcard' OR source_column = r.column_name) found
    ANTI JOIN recurring.reached USING (origin_table, table_name, column_name))
FROM reached
"""

RUN_WAVES = f"""
WITH RECURSIVE {_STEPS},
scripts AS (
    SELECT script_name, first(manifest_id ORDER BY captured_at DESC, manifest_id DESC) AS manifest_id
    FROM lineage_manifests GROUP BY ALL),
edges AS (FROM steps JOIN sources USING (manifest_id, place) SEMI JOIN scripts USING (manifest_id)),
needs AS (
    SELECT DISTINCT r.script_name AS script, w.script_name AS needed
    FROM edges r JOIN edges w ON r.source_table = w.target_table AND r.script_name != w.script_name),
reached(script, needed) AS (
    SELECT script_name, script_name FROM scripts
    UNION SELECT reached.script, needs.needed FROM reached JOIN needs ON reached.needed = needs.script),
members AS (
    SELECT a.script, min(a.needed) AS run_group, count(*) AS group_size
    FROM reached a JOIN reached b ON a.script = b.needed AND a.needed = b.script GROUP BY ALL),
waves(run_group, wave) AS (
    SELECT run_group, 1 FROM members
    UNION SELECT later.run_group, wave + 1
          FROM waves JOIN members earlier USING (run_group) JOIN needs ON needed = earlier.script
          JOIN members later ON later.script = needs.script AND later.run_group != earlier.run_group)
SELECT script_name, manifest_id, (SELECT count(*) FROM needs WHERE script = script_name) AS depends_on, run_group,
       group_size, (SELECT max(wave) FROM waves WHERE waves.run_group = members.run_group) AS wave
FROM scripts JOIN members ON script = script_name
"""
