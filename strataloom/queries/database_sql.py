"""DuckDB reference SQL for the queries in :mod:`strataloom.queries.database`."""

from strataloom.queries.database import (
    PREPARED_STATEMENTS,
    REGIONAL_ORDERS_QUESTION,
    TABLES,
)

TABLE_SIZES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE {name})) AS column_count, "
    f"count(*) AS row_count FROM {name}"
    for name in TABLES
)

NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {name}) "
    "ON COLUMNS(*) INTO NAME column_name VALUE null_count)"
    for name in TABLES
)

SAMPLE_CUSTOMERS = "SELECT * FROM customer ORDER BY c_custkey LIMIT 5"

CATEGORY_SALES_BY_MONTH = """
SELECT p_type AS category, CAST(date_trunc('month', l_shipdate) AS DATE) AS sale_month, count(*) AS line_count,
       sum(l_extendedprice) AS amount
FROM lineitem JOIN part ON l_partkey = p_partkey WHERE l_quantity >= 10 GROUP BY ALL
"""

LARGEST_ORDERS = """
SELECT c_custkey, c_name, count(o_orderkey) AS order_count,
       max(o_totalprice) FILTER (NOT isnan(o_totalprice)) AS max_value
FROM customer LEFT JOIN orders ON o_custkey = c_custkey GROUP BY ALL
"""

ORDERS_BY_REGION_AND_SEGMENT = f"""
SELECT r_name, c_mktsegment, count(*) AS order_count, sum(o_totalprice) AS order_value,
       $${PREPARED_STATEMENTS[REGIONAL_ORDERS_QUESTION].strip()}$$ AS sql_text
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey GROUP BY r_name, c_mktsegment
"""

_COLUMN_VALUE_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, name, type = 'VARCHAR' AS is_text, value, count(*) AS row_count
        FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {name}) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
        JOIN pragma_table_info('{name}') USING (name) WHERE type = 'VARCHAR' OR type LIKE '%INT%' GROUP BY ALL"""
    for name in TABLES
)

KEY_OVERLAPS = f"""
WITH cells AS (
    SELECT *, count(value) OVER own AS value_count, sum(row_count) FILTER (value IS NOT NULL) OVER own AS filled_rows,
           bool_and(value IS NOT NULL AND row_count = 1) OVER own AS is_key
    FROM ({_COLUMN_VALUE_COUNTS}) WINDOW own AS (PARTITION BY table_name, name))
SELECT c.table_name, c.name AS column_name, k.table_name AS key_table, k.name AS key_column,
       c.value_count AS column_values, k.value_count AS key_values, count(*) AS shared_values,
       CAST(min(c.filled_rows) - sum(c.row_count) AS BIGINT) AS orphan_rows,
       count(*) / (c.value_count + k.value_count - count(*)) AS overlap
FROM cells c JOIN cells k USING (is_text, value) WHERE k.is_key AND c.table_name != k.table_name
GROUP BY 1, 2, 3, 4, 5, 6
"""
