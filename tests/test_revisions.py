"""Tests for VersionedGraph using synthetic documents and a simulated failure."""

import pytest

from strataloom.functions.rdf import NAMESPACE
from strataloom.plans.revisions import VersionedGraph
from strataloom.sources import schemas
from tests.support import at, to_multiset, table
from tests.test_graph_jobs import node


def test_facts_track_latest_revisions_across_replays_and_failed_publish(
    spark, folder, monkeypatch
):
    def load(*revisions, number=None):
        rows = [
            (doc_id, [*map(node, names)], None, at(minute))
            for doc_id, minute, names in revisions
        ]
        facts_df = graph.load(table(spark, schemas.GRAPH_DOCUMENTS, rows), number)
        return {
            name: rest
            for name, *rest in to_multiset(
                facts_df, "object", "doc_count", "added_in", "withdrawn_in"
            )
        }

    def fail_publish(*_):
        raise InterruptedError

    graph = VersionedGraph(spark, folder)
    first_batch = [(1, 5, "ab"), (1, 5, "ab"), (1, 4, "z"), (2, 5, "bc")]
    assert load(*first_batch) == {
        "a": [1, 1, None],
        "b": [2, 1, None],
        "c": [1, 1, None],
    }
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(graph.facts, "publish", fail_publish)
        load((1, 6, "b"), (2, 6, ""))
    expected = {"a": [1, 3, None], "b": [1, 1, None], "c": [0, 1, 2]}
    assert load((1, 6, "a"), (2, 1, "y")) == expected
    assert load(*first_batch, number=1) == load(*first_batch) == expected
    assert to_multiset(graph.triples(), "object") == {("a",): 1, ("b",): 1}
    assert to_multiset(graph.support(), "subject", "doc_id") == {
        (f"{NAMESPACE}a", 1): 1,
        (f"{NAMESPACE}b", 1): 1,
    }
