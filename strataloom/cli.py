"""Command-line interface. See ``python -m strataloom --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from strataloom.operators.catalog import RefusedStatementError, run_readonly_sql
from strataloom.operators.lineage import column_lineage, table_lineage
from strataloom.plans.discovery import open_sqlite_folder
from strataloom.plans.ingest import ingest_manifests, ingest_text_folder
from strataloom.plans.knowledge_graph import link_mentions, texts_to_graph
from strataloom.plans.questions import find_joins
from strataloom.plans.revisions import refresh_graph
from strataloom.plans.taxonomies import (
    texts_to_subsumption_taxonomy,
    texts_to_taxonomies,
)
from strataloom.plans.warehouse import SOURCES, load_warehouse
from strataloom.queries import chats, database, graph, lineage, taxonomy, warehouse
from strataloom.session import build_session
from strataloom.sources.datasets import read_tables
from strataloom.sources.files import SchemaMismatchError
from strataloom.sources.sqlite import SqliteSourceError
from strataloom.sources.tables import StoredTable, write_tables

_USER_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    RefusedStatementError,
    SchemaMismatchError,
    SqliteSourceError,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (warehouse, graph, taxonomy, lineage, chats, database)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return QUERIES[options.name](spark, options.data_dir)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one read-only SQL query over tables of a folder."""
    return run_readonly_sql(
        options.statement, read_tables(spark, options.data_dir, options.tables)
    )


def _find_joins(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find from the data how tables of a folder join, on one column or several."""
    joins = find_joins(read_tables(spark, options.data_dir, options.tables))
    schema = "table_name string, columns array<string>, key_table string, key_columns array<string>, overlap double"
    return spark.createDataFrame(
        [(join.table, join.columns, *join.key, join.overlap) for join in joins], schema
    )


def _load_warehouse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run or resume the warehouse load; the input folder has one subfolder per raw source."""
    source_paths = {name: f"{options.input_folder}/{name}" for name in SOURCES}
    return load_warehouse(
        spark, source_paths, options.output_folder, options.run_time
    ).summary()


def _build_graph(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn a folder of text files into an RDF graph."""
    return texts_to_graph(
        ingest_text_folder(spark, options.input_folder, options.output_folder),
        options.output_folder,
    )


def _refresh_graph(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a Parquet delivery of graph documents, withdrawing the facts that their new editions no longer give."""
    return refresh_graph(
        spark.read.parquet(options.input_folder), options.output_folder
    )


def _link_mentions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find the entities of a Parquet table of graph documents in a folder of text files."""
    texts_df = ingest_text_folder(spark, options.input_folder, options.output_folder)
    return link_mentions(
        texts_df, spark.read.parquet(options.graph_documents), options.output_folder
    )


def _build_term_tree(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn a folder of text files into one nested taxonomy, by which terms occur together."""
    texts_df = ingest_text_folder(spark, options.input_folder, options.output_folder)
    return texts_to_subsumption_taxonomy(texts_df, options.output_folder)


def _build_taxonomies(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn each text file of a folder into a taxonomy."""
    texts_df = ingest_text_folder(spark, options.input_folder, options.output_folder)
    return texts_to_taxonomies(texts_df, options.output_folder)


def _build_lineage(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn a folder of JSON lineage manifests into table and column edges."""
    ingest_manifests(spark, options.input_folder, options.output_folder)
    manifests_df = StoredTable(spark, f"{options.output_folder}/manifests").read()
    edge_tables = {
        "table_edges": table_lineage(manifests_df),
        "column_edges": column_lineage(manifests_df),
    }
    return write_tables(options.output_folder, edge_tables)["table_edges"]


def _open_sqlite(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Copy the tables of a folder of SQLite files, and profile them or run a read-only query."""
    db = open_sqlite_folder(spark, options.input_folder, options.output_folder)
    return db.sql(options.statement) if options.statement else db.profile()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strataloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        job=None
    )

    def add_command(
        name: str,
        job: Callable[[SparkSession, argparse.Namespace], DataFrame],
        *arg_names: str,
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            help="a Spark setting, KEY=VALUE",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        return subparser

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command 'list'"
    )
    query_parser.add_argument("data_dir")
    add_command("sql", _sql, "statement", "data_dir").add_argument("tables", nargs="+")
    add_command("find-joins", _find_joins, "data_dir").add_argument("tables", nargs="+")
    folder_args = ("input_folder", "output_folder")
    load_parser = add_command("load-warehouse", _load_warehouse, *folder_args)
    load_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="in ISO 8601, by default now; UTC unless stated",
    )
    add_command("build-graph", _build_graph, *folder_args)
    add_command("refresh-graph", _refresh_graph, *folder_args)
    add_command(
        "link-mentions",
        _link_mentions,
        "input_folder",
        "graph_documents",
        "output_folder",
    )
    add_command("build-term-tree", _build_term_tree, *folder_args)
    add_command("build-taxonomies", _build_taxonomies, *folder_args)
    add_command("build-lineage", _build_lineage, *folder_args)
    add_command("open-sqlite", _open_sqlite, *folder_args).add_argument(
        "statement", nargs="?"
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.job is None:
        for name, query in QUERIES.items():
            print(f"{name:28}{query.__doc__}")
        return
    try:
        result_df = options.job(build_session(settings=dict(options.conf)), options)
        if options.save:
            result_df.write.parquet(options.save)
        else:
            result_df.show(options.show, truncate=80)
    except _USER_ERRORS as error:
        raise SystemExit(f"strataloom: {error}") from error
