"""Tests for the CLI. The input text and manifest are synthetic."""

import json

import pytest

from strataloom import cli
from tests.test_graph_jobs import documents, node


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def invoke_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return invoke_cli


def test_lists_all_queries_with_one_line_descriptions(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(cli.QUERIES) and all(
        line.endswith(".") for line in lines
    )


def test_saves_or_prints_query_results(spark, run, data_dir, tmp_path):
    run("query", "preview_table", data_dir, "--save", tmp_path / "first")
    assert spark.read.parquet(str(tmp_path / "first")).count() == 5
    assert "25|" in run("sql", "SELECT count(*) FROM nation", data_dir, "nation")


def test_missing_input_path_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        run("build-graph", tmp_path / "missing", tmp_path / "out")


@pytest.mark.parametrize(
    ("command", "content", "expected"),
    [
        ("build-graph", "Bo was born in Oslo.", "ontology/BORN_IN"),
        (
            "build-taxonomies",
            "Red pump and old pump.",
            '{"taxonomy":{"pump":["red pump","old pump"]}}',
        ),
        ("build-term-tree", "Red pump and old pump.", "/taxonomy/old pump"),
        (
            "build-lineage",
            json.dumps({"lineage": [{"source_name": "raw", "target_name": "mart"}]}),
            "mart",
        ),
    ],
)
def test_build_commands_process_input_directory_end_to_end(
    run, tmp_path, command, content, expected
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "file").write_text(content)
    assert expected in run(command, tmp_path / "in", tmp_path / "out")


def test_find_joins_link_mentions_and_refresh_graph_commands(
    spark, run, data_dir, tmp_path
):
    assert "[s_nationkey]" in run("find-joins", data_dir, "supplier", "customer")
    documents(spark, (1, [node("Bo Ek", "Person")], None)).write.parquet(
        str(graph_path := tmp_path / "extracted")
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "7.txt").write_text("We met Bo Ek.")
    assert "Bo_Ek|" in run(
        "link-mentions", tmp_path / "in", graph_path, tmp_path / "mentions"
    )
    assert "ontology/Person" in run("refresh-graph", graph_path, tmp_path / "graph")
