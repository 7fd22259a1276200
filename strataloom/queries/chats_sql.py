"""DuckDB reference SQL for the queries in :mod:`strataloom.queries.chats`."""

from strataloom.queries.graph_sql import TRIPLES_PER_TEXT, WHITE_SPACE

STOP_RULES = """
(VALUES ('database', 'TERMINATE', 15), ('code', 'STOP', 16), ('news', 'TERMINATE', 4)) rules(app, token, most)
"""


def _strip_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def _agent_reply_sql(agent: str) -> str:
    concat_expr = f"string_agg(content, chr(10) ORDER BY turn) FILTER (speaker = '{agent}' AND content != '')"
    return f"nullif({_strip_whitespace_sql(concat_expr)}, '')"


KEPT_MESSAGES = f"""
WITH numbered AS (
    SELECT conv_id, turn, first(app) OVER chat AS app, CAST(row_number() OVER chat AS INTEGER) AS message_no, speaker,
           content
    FROM (SELECT DISTINCT * FROM agent_messages) WINDOW chat AS (PARTITION BY conv_id ORDER BY turn)),
judged AS (
    SELECT numbered.*, CASE WHEN contains(content, token) THEN 'token' WHEN message_no >= most THEN 'limit' END AS stop
    FROM numbered JOIN {STOP_RULES} USING (app)),
kept AS (
    FROM judged
    QUALIFY count(stop) OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0)
SELECT * EXCLUDE (stop), coalesce(max(stop) OVER (PARTITION BY conv_id), 'open') AS stop_reason FROM kept
"""

TRANSCRIPTS = f"""
SELECT conv_id, app, stop_reason, count(*) AS kept_messages,
       (SELECT count(DISTINCT turn) FROM agent_messages m WHERE m.conv_id = k.conv_id) - count(*) AS dropped_messages,
       concat_ws(chr(10), string_agg(concat(speaker, if(app = 'news', ': ', ' : '), content), chr(10) ORDER BY turn),
                 if(app = 'news', 'News Session completed with ', 'Stop Reason : ') || nullif(stop_reason, 'open'))
           AS transcript
FROM ({KEPT_MESSAGES}) k GROUP BY conv_id, app, stop_reason
"""

CODE_RUNS = rf"""
WITH kept AS (FROM ({KEPT_MESSAGES}) WHERE app = 'code'),
blocks AS (
    SELECT conv_id, turn, CAST(generate_subscripts(found, 1) AS INTEGER) AS block_no, unnest(found) AS block
    FROM (SELECT *, regexp_extract_all(content, '(?s)```[A-Za-z0-9]*\r?\n.*?```') AS found
          FROM kept WHERE speaker = 'DSA_Problem_Solver_Agent')),
runs AS (
    SELECT conv_id, turn, block_no, regexp_extract(block, '^```(\w*)', 1) AS language,
           regexp_extract(block, '(?s)\n(.*)```$', 1) AS code, run_output,
           CASE regexp_matches(run_output, '^exit code [1-9]') WHEN true THEN 'failed' WHEN false THEN 'passed'
                ELSE 'unknown' END AS outcome
    FROM blocks LEFT JOIN (SELECT conv_id, turn - 1 AS turn, content AS run_output FROM kept
                           WHERE speaker IN ('CodeExecutorAgent', 'Code_Executor_Agent')) USING (conv_id, turn))
SELECT *, outcome = 'passed'
          AND row_number() OVER (PARTITION BY conv_id, outcome ORDER BY turn DESC, block_no DESC) = 1 AS is_solution
FROM runs
"""

LABELLED_MESSAGES = """
SELECT DISTINCT conv_id, turn, chat_role, concat(speaker, ' : ', content) AS line
FROM agent_messages JOIN (
    VALUES ('database', 'User_Agent', 'User'), ('database', 'Db_Planner_Agent', 'Planner'),
           ('database', 'MySql_Agent', 'MySql Agent'), ('database', 'Sqlite3_Agent', 'Sqlite3 Agent'),
           ('code', 'user', 'user'), ('code', 'DSA_Problem_Solver_Agent', 'assistant'),
           ('code', 'Code_Executor_Agent', 'assistant')) roles(app, prefix, chat_role) USING (app)
WHERE starts_with(speaker, prefix)
"""

AGENT_REPLIES = f"""
SELECT conv_id, first(content ORDER BY turn) FILTER (speaker = 'User') AS input_text,
       coalesce({_agent_reply_sql("PlannerAgent")}, input_text) AS planner_output,
       coalesce({_agent_reply_sql("GraphAgent")}, planner_output) AS graph_output
FROM (SELECT DISTINCT * FROM agent_messages WHERE app = 'graph') GROUP BY conv_id
"""

ROUTED_PAYLOADS = rf"""
WITH parsed AS (
    SELECT conv_id, graph_output AS payload,
           coalesce(TRY_CAST({_strip_whitespace_sql("payload")} AS JSON), TRY_CAST(regexp_extract(payload, '(?s)\{{.*\}}') AS JSON))
               AS call
    FROM ({AGENT_REPLIES}))
SELECT conv_id,
       CASE WHEN coalesce({_strip_whitespace_sql("payload")}, '') = '' THEN 'empty'
            WHEN list_contains(json_keys(call), 'tool') IS NOT TRUE THEN 'plain'
            WHEN (call ->> 'tool') IS DISTINCT FROM 'build_from_text' THEN 'unknown_tool'
            WHEN json_type(call, '$.args.text') = 'VARCHAR' AND {_strip_whitespace_sql("call ->> '$.args.text'")} != ''
                 AND list_has_all(['text', 'model'], json_keys(call, '$.args')) THEN 'tool'
            ELSE 'bad_args' END AS route,
       CASE route WHEN 'plain' THEN payload WHEN 'tool' THEN call ->> '$.args.text' END AS text
FROM parsed
"""

CHAT_GRAPH_SIZES = f"""
WITH source_texts AS (SELECT conv_id AS doc_id, route, text FROM ({ROUTED_PAYLOADS}))
SELECT doc_id AS conv_id, route,
       CASE WHEN route NOT IN ('tool', 'plain') THEN 'failed' WHEN count(subject) > 0 THEN 'built' ELSE 'no_nodes' END
           AS status,
       count(subject) AS triple_count, len(list_distinct(list(subject) || list(object))) AS vertex_count,
       count(DISTINCT [subject, object]) FILTER (subject IS NOT NULL) AS edge_count
FROM source_texts LEFT JOIN ({TRIPLES_PER_TEXT}) USING (doc_id) GROUP BY doc_id, route
"""

BRIEFINGS = f"""
WITH answers AS (
    SELECT DISTINCT conv_id, turn, if(regexp_matches(content, '[^{WHITE_SPACE}]'), 'News: ' || content, NULL) AS answer,
           regexp_extract_all('Analysis: ' || answer, '[^{WHITE_SPACE}]+') AS words
    FROM agent_messages WHERE app = 'news' AND speaker = 'user_agent')
SELECT conv_id, turn, answer, array_to_string(words[:400], ' ') AS analysis,
       coalesce(len(words) > 400, false) AS truncated, if(answer IS NULL, 'empty_question', NULL) AS error
FROM answers
"""
