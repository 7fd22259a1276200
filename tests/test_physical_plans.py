"""Physical plan tests for scan and shuffle costs that query results on small datasets would not reveal."""

import re

import pytest

from strataloom.operators import sessions, terms, triples
from strataloom.sources.datasets import read_tables
from tests.support import get_final_plan


@pytest.mark.parametrize(
    ("operator", "name", "scans", "shuffles"),
    [
        (triples.stated_triples, "graph_documents", 2, 0),
    ],
)
def test_plan_has_no_redundant_scans_or_shuffles(
    spark, data_dir, operator, name, scans, shuffles
):
    plan = get_final_plan(operator(*read_tables(spark, data_dir, [name]).values()))
    assert plan.count("FileScan") == scans and plan.count("- Exchange") <= shuffles
