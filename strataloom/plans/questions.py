"""Text-to-SQL: answer questions about a database with model-generated queries."""

import functools
import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from strataloom.models.services import Client, Model, open_model
from strataloom.operators import catalog
from strataloom.operators.catalog import SAMPLE_ROWS, Database, RefusedStatementError
from strataloom.operators.composite_keys import Key, Reference, find_composite_keys
from strataloom.operators.relational import union_all
from strataloom.runtime import materialize, run_concurrently

SQL_INSTRUCTION = (
    "Write one Spark SQL query that answers the question from the tables below, joining related tables as needed. "
    "It may only read. Reply with the query alone."
)

JOINS_INSTRUCTION = (
    "These joins were found in the data. Each leads to a unique key. An overlap near 1 marks a real relation, and one "
    "near 0 is probably chance."
)

_SQL_FENCE_PATTERN = re.compile(r"```(?:sql)?\s*(.*?)```", re.DOTALL | re.IGNORECASE)


class Answer(NamedTuple):
    """The last SQL statement generated for a question, with either its result ``rows`` or its ``error``."""

    question: str
    statement: str | None
    rows: DataFrame | None = None
    error: str | None = None


def describe_database_for_prompt(database: Database) -> str:
    """Format each table's name, schema and a few sample rows as prompt text."""

    def describe_table(name: str, table: DataFrame) -> str:
        header = f"Table {name} ({', '.join(f'{column} {dtype}' for column, dtype in table.dtypes)})"
        return "\n  ".join(
            [
                header,
                *(
                    row[0]
                    for row in table.selectExpr("to_json(struct(*))").take(SAMPLE_ROWS)
                ),
            ]
        )

    return "\n".join(catalog.for_each_table(database, describe_table))


def answer_question(
    question: str, database: Database, model: Model, attempts: int = 2
) -> Answer:
    """Generate a query with the model and run it read-only. If it fails, retry with the error added to the prompt."""
    return answer_questions([question], database, model, attempts)[0]


def find_joins(
    database: Database, composite_only: Collection[str] = ()
) -> list[Reference]:
    """Infer candidate joins from the data alone, sorted by descending overlap.

    Candidates are references to composite keys and columns that share a value with a single-column key. Tables in
    ``composite_only`` are excluded from the single-column search.
    """

    def find_single_column_joins() -> list[Reference]:
        tables = {
            name: table
            for name, table in database.items()
            if name not in composite_only
        }
        rows = catalog.find_join_keys(tables).collect()
        return [
            Reference(
                r.table_name,
                (r.column_name,),
                Key(r.key_table, (r.key_column,)),
                r.overlap,
            )
            for r in rows
        ]

    searches = find_single_column_joins, lambda: find_composite_keys(database)[1]
    single_column_joins, composite_joins = run_concurrently(
        catalog.get_database_session(database), *searches
    )
    return sorted(
        [*single_column_joins, *composite_joins], key=lambda join: (-join.overlap, join)
    )


def describe_joins(joins: Sequence[Reference]) -> str:
    """Format the joins as prompt text, one per line, preceded by instructions for interpreting their overlap."""

    def format_join_side(side: Key | Reference) -> str:
        return f"{side.table} ({', '.join(side.columns)})".lower()

    lines = [
        f"Join {format_join_side(join)} to {format_join_side(join.key)}, overlap {join.overlap!r}"
        for join in joins
    ]
    return "\n".join([JOINS_INSTRUCTION, *lines]) if lines else ""


def answer_across_tables(
    questions: Sequence[str],
    database: Database,
    model: Model,
    attempts: int = 2,
    composite_only: Collection[str] = (),
) -> list[Answer]:
    """Run :func:`answer_questions` on a database without declared keys, using joins inferred by :func:`find_joins`."""
    return answer_questions(
        questions, database, model, attempts, find_joins(database, composite_only)
    )


def answer_questions(
    questions: Sequence[str],
    database: Database,
    model: Model,
    attempts: int = 2,
    joins: Sequence[Reference] = (),
) -> list[Answer]:
    """Answer questions concurrently as in :func:`answer_question`, describing the database and ``joins`` only once."""
    instruction = "\n\n".join(
        filter(
            None,
            [
                SQL_INSTRUCTION,
                describe_database_for_prompt(database),
                describe_joins(joins),
            ],
        )
    )

    def answer_with_retries(client: Client, question: str) -> Answer:
        result, prompt = Answer(question, None), question
        for _ in range(attempts):
            try:
                reply = client(instruction, prompt)
            except Exception as exc:
                return result._replace(
                    error=result.error or f"The model failed: {exc!r}"
                )
            statement = (
                fence_match[1]
                if (fence_match := _SQL_FENCE_PATTERN.search(reply))
                else reply
            ).strip()
            try:
                return Answer(
                    question,
                    statement,
                    materialize(catalog.run_readonly_sql(statement, database)),
                )
            except (RefusedStatementError, PySparkException, Py4JJavaError) as exc:
                result = Answer(question, statement, error=str(exc).strip())
                prompt = (
                    f"{question}\n\nThis query failed:\n{statement}\n\n{result.error}"
                )
        return result

    with open_model(model) as client:
        tasks = (
            functools.partial(answer_with_retries, client, question)
            for question in questions
        )
        return run_concurrently(catalog.get_database_session(database), *tasks)


def answers_as_table(spark: SparkSession, answers: Sequence[Answer]) -> DataFrame:
    """Return ``(question, sql_text, result_row, error)`` with each result row as JSON, or one row per failed answer."""

    def answer_to_df(answer: Answer) -> DataFrame:
        result_row = (
            lit(None)
            if answer.rows is None
            else to_json(struct("*"), {"ignoreNullFields": "false"})
        )
        columns = {
            "question": answer.question,
            "sql_text": answer.statement,
            "result_row": result_row,
        }
        df = spark.range(1) if answer.rows is None else answer.rows
        values = {**columns, "error": answer.error}
        return df.select(
            [lit(value).cast("string").alias(name) for name, value in values.items()]
        )

    return union_all(map(answer_to_df, answers))
