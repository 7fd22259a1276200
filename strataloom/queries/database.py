"""Queries that explore a wholesale database of seven tables and answer questions about it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from strataloom.models import offline
from strataloom.operators import catalog
from strataloom.operators.relational import max_per_entity
from strataloom.plans import questions
from strataloom.sources.datasets import read_table, read_tables

TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")

MONTHLY_CATEGORY_SALES = """
SELECT p_type AS category, trunc(l_shipdate, 'month') AS sale_month,
       count(*) AS line_count, sum(l_extendedprice) AS amount
FROM lineitem JOIN part ON l_partkey = p_partkey
WHERE l_quantity >= :min_quantity
GROUP BY ALL
"""

REGIONAL_ORDERS_QUESTION = (
    "How many orders, of what value, come from each region and market segment?"
)

# Canned SQL responses for the offline stub model, keyed by question.
PREPARED_STATEMENTS = {
    REGIONAL_ORDERS_QUESTION: """
        SELECT r_name, c_mktsegment, sum(orders) AS order_count, sum(value) AS order_value
        FROM (SELECT o_custkey, count(*) AS orders, sum(o_totalprice) AS value FROM orders GROUP BY o_custkey)
        JOIN customer ON o_custkey = c_custkey
        JOIN nation ON c_nationkey = n_nationkey
        JOIN region ON n_regionkey = r_regionkey
        GROUP BY r_name, c_mktsegment
    """,
    "How many units have the suppliers of each nation shipped?": """
        SELECT n_name, CAST(sum(units) AS bigint) AS units
        FROM (SELECT l_suppkey, sum(l_quantity) AS units FROM lineitem GROUP BY l_suppkey)
        JOIN supplier ON l_suppkey = s_suppkey
        JOIN nation ON s_nationkey = n_nationkey
        GROUP BY n_name
    """,
    "How many order lines of each brand were returned?": """
        SELECT p_brand, sum(returned) AS returned_lines
        FROM (SELECT l_partkey, count_if(l_returnflag = 'R') AS returned FROM lineitem GROUP BY l_partkey)
        JOIN part ON l_partkey = p_partkey
        GROUP BY p_brand
    """,
}


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the database tables with their column and row counts."""
    return catalog.list_tables(read_tables(spark, data_dir, TABLES))


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type, null count and sample values, as context for writing SQL."""
    return catalog.describe_tables(read_tables(spark, data_dir, TABLES))


def discover_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate join keys: columns whose values overlap with another table's key."""
    return catalog.find_join_keys(read_tables(spark, data_dir, TABLES))


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five customers, ordered by customer key."""
    return catalog.preview(
        read_table(spark, data_dir, "customer"), order_by=["c_custkey"]
    )


def run_readonly_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query monthly sales by product category for line items of at least ten units, enforcing read-only SQL."""
    tables = read_tables(spark, data_dir, ["lineitem", "part"])
    return catalog.run_readonly_sql(
        MONTHLY_CATEGORY_SALES, tables, {"min_quantity": 10}
    )


def max_value_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and maximum order value for each customer."""
    customers, orders = read_tables(spark, data_dir, ["customer", "orders"]).values()
    order_stats = max_per_entity(
        customers.select("c_custkey", "c_name"),
        orders,
        "c_custkey",
        "o_custkey",
        "o_totalprice",
    )
    return order_stats.withColumnRenamed("fact_count", "order_count")


def answer_database_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by region and market segment using the SQL returned by the offline stub model."""
    tables = read_tables(spark, data_dir, ["orders", "customer", "nation", "region"])
    model = offline.prepared_replies(PREPARED_STATEMENTS)
    answer = questions.answer_question(REGIONAL_ORDERS_QUESTION, tables, model)
    if answer.rows is None:
        raise RuntimeError(
            f"This statement failed:\n{answer.statement}\n{answer.error}"
        )
    return answer.rows.withColumn("sql_text", lit(answer.statement))


def model_sql_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL statement and result rows for each question the offline stub model supports."""
    model = offline.prepared_replies(PREPARED_STATEMENTS)
    answers = questions.answer_questions(
        list(PREPARED_STATEMENTS), read_tables(spark, data_dir, TABLES), model
    )
    return questions.answers_as_table(spark, answers)
