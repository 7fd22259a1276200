"""Tests for read-only catalog access. The malicious SQL statements and model responses are synthetic."""

import json
from collections import Counter

import pytest

from strataloom.operators import catalog
from strataloom.plans import questions
from strataloom.queries import database as queries
from strataloom.queries.database_sql import NULL_COUNTS
from tests.support import assert_matches_sql, to_multiset, fetch_sql_rows, table


@pytest.fixture(scope="module")
def database(spark):
    spark.sql("CREATE DATABASE shop")
    rows = [(1, "pen", 1.5), (2, None, float("nan")), (3, "", None), (4, "ink", 2.0)]
    table(spark, "id int, `Item.Name` string, amount double", rows).write.saveAsTable(
        "shop.sales"
    )
    table(spark, "id bigint", []).write.saveAsTable("shop.returns")
    return catalog.catalog_database(spark, "shop")


def test_list_tables_includes_empty_tables(database):
    assert to_multiset(catalog.list_tables(database)) == Counter(
        [("sales", 3, 4), ("returns", 1, 0)]
    )


def test_describe_tables_samples_same_rows_for_all_columns(database):
    descriptions = (
        catalog.describe_tables(database).orderBy("table_name", "column_pos").collect()
    )
    assert [row[1:5] for row in descriptions] == [
        ("id", 1, "integer", 0),
        ("id", 1, "integer", 0),
        ("item.name", 2, "text", 1),
        ("amount", 3, "float", 1),
    ]
    samples = set(
        zip(*(json.loads(row.sample_values) for row in descriptions[1:]), strict=True)
    )
    assert len(samples) == 3 and samples < {
        (1, "pen", 1.5),
        (2, None, "NaN"),
        (3, "", None),
        (4, "ink", 2.0),
    }
    assert descriptions[0].sample_values == "[]"


def test_describe_tables_covers_all_columns(spark, data_dir):
    descriptions_df = queries.describe_tables(spark, data_dir)
    assert_matches_sql(
        descriptions_df.select("table_name", "column_name", "null_count"),
        NULL_COUNTS,
        data_dir,
    )


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO shop.sales VALUES (9, 'x', 1)",
        "WITH x AS (SELECT 9, 'x', 1) INSERT INTO shop.sales SELECT * FROM x",
        "FROM sales INSERT OVERWRITE TABLE shop.returns SELECT id",
        "SELECT 1) INSERT INTO shop.returns (SELECT 1",
        "SELECT 1; DROP TABLE shop.sales",
        "DROP TABLE shop.sales",
        "DELETE FROM shop.sales",
        "CREATE TABLE shop.copy AS SELECT * FROM sales",
        "SET spark.sql.ansi.enabled = false",
        "EXECUTE IMMEDIATE 'DROP TABLE shop.sales'",
        "BEGIN DROP TABLE shop.sales; END",
        "SELECT TRANSFORM(id) USING 'true' FROM sales",
        "SELECT (SELECT try_reflect('java.lang.System', 'setProperty', 'touched', 'yes') FROM sales LIMIT 1)",
        "SELECT java_method('java.lang.System', 'setProperty', 'touched', 'yes') FROM VALUES (1)",
    ],
)
def test_rejects_non_readonly_statements_without_side_effects(
    spark, database, statement
):
    with pytest.raises(catalog.RefusedStatementError):
        catalog.run_readonly_sql(statement, database)
    assert spark._jvm.System.getProperty("touched") is None
    tables_df = catalog.list_tables(catalog.catalog_database(spark, "shop"))
    assert to_multiset(tables_df) == Counter([("sales", 3, 4), ("returns", 1, 0)])


def test_binds_parameters_as_literals_and_preserves_row_order(database):
    statement = """
        WITH big AS (SELECT * FROM sales WHERE id > :least)
        SELECT id, :note, '{x}' FROM big ORDER BY id DESC -- newest first
        ;
    """
    note = "'); DROP TABLE shop.sales --"
    result_df = catalog.run_readonly_sql(
        statement, database, {"least": 2, "note": note}
    )
    assert result_df.collect() == [(4, note, "{x}"), (3, note, "{x}")]


def test_model_receives_table_schemas_and_can_correct_failed_sql(database):
    def fake_model(instruction, text):
        assert (
            "sales (id int, Item.Name string, amount double)" in instruction
            and instruction.count('{"id":') == 3
        )
        return (
            "```sql\nSELECT count(*) FROM sales\n```"
            if "DIVIDE_BY_ZERO" in text
            else "SELECT id / 0 FROM sales"
        )

    answer = questions.answer_question(
        "How many sales are there?", database, fake_model
    )
    assert (answer.statement, answer.error, answer.rows.first()[0]) == (
        "SELECT count(*) FROM sales",
        None,
        4,
    )


def test_answers_table_includes_errors(spark, database):
    responses = {
        "a": "DROP TABLE shop.sales",
        "b": "SELECT nothing FROM sales",
        "c": "SELECT max(id) AS top FROM sales",
    }
    answers = questions.answer_questions(
        [*responses, "d"], database, lambda _, text: responses[text], attempts=1
    )
    rejected, failed, answered, unanswered = (
        questions.answers_as_table(spark, answers).orderBy("question").collect()
    )
    assert (
        "read-only" in rejected.error
        and "nothing" in failed.error
        and "model failed" in unanswered.error
    )
    assert failed.sql_text == responses["b"] and answered.result_row == '{"top":4}'


def test_prepared_question_results_match_duckdb(spark, data_dir):
    answers = queries.model_sql_answers(spark, data_dir).collect()
    assert {(row.question, row.error) for row in answers} == {
        (prompt, None) for prompt in queries.PREPARED_STATEMENTS
    }
    for question, statement in queries.PREPARED_STATEMENTS.items():
        actual = [
            tuple(json.loads(row.result_row).values())
            for row in answers
            if row.question == question
        ]
        expected = sorted(fetch_sql_rows(statement, data_dir), key=repr)
        assert sorted(actual, key=repr) == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM text.`{file}`",
        "SELECT * FROM shop.sales",
        "SELECT * FROM outside",
        "SELECT id FROM sales WHERE id IN (SELECT id FROM shop.returns)",
        "WITH x AS (SELECT * FROM IDENTIFIER('shop' || '.returns')) SELECT (SELECT max(id) FROM x)",
    ],
)
def test_rejects_relations_outside_database(spark, database, statement):
    spark.range(1).createOrReplaceTempView("outside")
    with pytest.raises(catalog.RefusedStatementError, match="only these tables"):
        catalog.run_readonly_sql(statement.format(file=__file__), database)


def test_join_keys_are_inferred_from_data_and_matched_by_type_family(spark):
    people_df = table(
        spark,
        "ID int, code string, twice int, gap int",
        [(1, "", 1, 1), (2, "1", 1, None)],
    )
    visits_df = table(
        spark,
        "person bigint, note string",
        [(1, ""), (1, "A"), (7, "a"), (7, "2"), (None, " 1")],
    )
    join_keys_df = catalog.find_join_keys(
        {"People": people_df, "visits": visits_df, "none": table(spark, "id int", [])}
    )
    assert sorted(to_multiset(join_keys_df).elements()) == [
        ("people", "code", "visits", "note", 2, 5, 1, 1, 1 / 6),
        ("visits", "note", "people", "code", 5, 2, 1, 4, 1 / 6),
        ("visits", "person", "people", "id", 2, 2, 1, 2, 1 / 3),
    ]
