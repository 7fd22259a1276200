"""Connected components of a ``(src, dst)`` edge list, computed by minimum-label propagation."""

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from strataloom.operators.relational import lookup, union_all
from strataloom.operators.traversal import endpoints, undirected
from strataloom.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    store_with_count,
)

_EDGES_PER_TASK = 100_000
_EDGES_PER_SLAB = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, component_size)`` ignoring edge direction; ``component`` is its smallest vertex."""
    vertices, indexed_edges = _with_integer_ids(edges)
    labels = label_connected_components(
        materialize(indexed_edges.hint("rebalance", "src"))
    )
    labelled = vertices.join(labels, "id", "left").select(
        "node", coalesce("label", "id").alias("label")
    )
    return _name_components(labelled)


def label_connected_components(edges: DataFrame, passes: int = 2) -> DataFrame:
    """Return ``(id, label)``, labelling each integer vertex id with the minimum id in its undirected component.

    Each task first labels its own partition in bounded chunks, without a shuffle. If chunks assign conflicting labels
    to a vertex, up to ``passes`` rounds of propagation follow, after which most edges have the same label at both
    endpoints. The remaining edges are contracted into a graph of labels and processed recursively with twice as many
    passes. ``edges`` may be read multiple times, so it should be cheap to recompute.
    """
    local_labels = edges.select("src", "dst").mapInArrow(
        _label_edge_batches, "id bigint, label bigint"
    )
    label_ranges = local_labels.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    label_ranges, num_conflicts = materialize_with_metric(
        label_ranges, count_if(col("label") != col("highest"))
    )
    labels = label_ranges.drop("highest")
    if not num_conflicts:
        return labels
    labels, converged = _propagate_min_labels(
        undirected(edges), labels, symmetric=True, passes=passes
    )
    if converged:
        return labels
    labelled_edges = edges.join(labels.toDF("src", "one"), "src").join(
        labels.toDF("dst", "other"), "dst"
    )
    cross_edges = labelled_edges.filter("one != other").selectExpr(
        "least(one, other) AS src", "greatest(one, other) AS dst"
    )
    contracted_edges, num_edges = store_with_count(cross_edges.distinct())
    if not num_edges:
        return labels
    label_mapping = label_connected_components(contracted_edges, 2 * passes).toDF(
        "label", "lowest"
    )
    return labels.join(label_mapping, "label", "left").select(
        "id", coalesce("lowest", "label").alias("label")
    )


def strong_components(edges: DataFrame, piece_limit: int = 100_000) -> DataFrame:
    """Return ``(node, component, component_size)`` for the strongly connected components.

    Each vertex is labelled with its minimum ancestor id and minimum descendant id. If the two are equal, the vertex
    belongs to that id's component. An edge whose endpoints differ on either label cannot be on a cycle and is dropped,
    splitting the remaining graph into subgraphs. Those with at most ``piece_limit`` edges are solved locally within a
    task, and larger ones go through another iteration (based on Slota et al., 2014). No transitive closure is built,
    so the cost of a very large cycle scales with its edge count.
    """
    vertices, active_edges = _with_integer_ids(edges)
    label_dfs = [vertices.select("id", col("id").alias("label"))]
    active_edges, num_active = materialize_with_count(active_edges)
    for iteration in itertools.count(1):
        if not num_active:
            break
        min_ids = _min_ancestor_and_descendant_ids(active_edges)
        unresolved = min_ids.filter("above != below")
        subgraph_keys = ["above", "below"]
        unresolved_edges = active_edges.join(
            unresolved.withColumnRenamed("id", "src"), "src"
        )
        subgraph_edges = unresolved_edges.join(
            unresolved.withColumnRenamed("id", "dst"),
            ["dst", *subgraph_keys],
            "left_semi",
        )
        size_flags = subgraph_edges.groupBy(subgraph_keys).agg(
            (count("*") > piece_limit).alias("is_large")
        )
        num_buckets = max(
            num_active // _EDGES_PER_TASK,
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        subgraph_edges, num_active = materialize_with_metric(
            lookup(subgraph_edges, size_flags, subgraph_keys),
            count_if("is_large"),
            iteration,
        )

        small_subgraphs = subgraph_edges.filter("NOT is_large").groupBy(
            pmod(xxhash64(*subgraph_keys), lit(num_buckets))
        )
        label_dfs.append(
            small_subgraphs.applyInArrow(
                _label_local_strong_components, "id bigint, label bigint"
            )
        )
        label_dfs.append(
            min_ids.filter("above = below").selectExpr("id", "above AS label")
        )
        active_edges = subgraph_edges.filter("is_large").select("src", "dst")
    labels = union_all(label_dfs).groupBy("id").agg(F.min("label").alias("label"))
    return _name_components(vertices.join(labels, "id"))


def _min_ancestor_and_descendant_ids(links: DataFrame) -> DataFrame:
    """Propagate minimum ids in both directions at once, using even ids for the graph and odd ids for its reverse."""
    combined_edges = links.selectExpr(
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
    )
    combined_edges = materialize(combined_edges)
    candidates = combined_edges.selectExpr(
        "stack(2, src, src, dst, least(src, dst)) AS (id, label)"
    )
    labels, _ = _propagate_min_labels(
        combined_edges,
        materialize(candidates.groupBy("id").agg(F.min("label").alias("label"))),
    )
    labels = labels.selectExpr(
        "id DIV 2 AS id", "label DIV 2 AS label", "id % 2 AS side"
    )
    direction_aggs = min_by("label", "side").alias("above"), max_by(
        "label", "side"
    ).alias("below")
    return materialize(labels.groupBy("id").agg(*direction_aggs))


def _label_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= _EDGES_PER_SLAB:
            yield _label_local_components(pa.Table.from_batches(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _label_local_components(pa.Table.from_batches(buffer))


def _label_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Label each vertex with the minimum id in its local component, using root hooking and pointer jumping."""
    ids, edge_roots = np.unique(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    edge_roots = edge_roots.reshape(2, -1)
    parents = np.arange(len(ids))
    while edge_roots.size:
        np.minimum.at(parents, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edge_roots = parents[edge_roots]
        edge_roots = edge_roots[:, edge_roots[0] != edge_roots[1]]
    return pa.record_batch(
        {"id": pa.array(ids, pa.int64()), "label": pa.array(ids[parents], pa.int64())}
    )


def _label_local_strong_components(edges: pa.Table) -> pa.Table:
    """Label each vertex with the minimum id in its strongly connected component, using Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(
        edges["src"].to_pylist(), edges["dst"].to_pylist(), strict=True
    ):
        successors[src].append(dst)
        predecessors[dst].append(src)

    def dfs_postorder(
        root: int, adjacency: dict[int, list[int]], visited: set[int]
    ) -> list[int]:
        postorder, stack = [], [(root, False)]
        while stack:
            vertex, is_explored = stack.pop()
            if is_explored:
                postorder.append(vertex)
            elif vertex not in visited:
                visited.add(vertex)
                stack += [
                    (vertex, True),
                    *((neighbour, False) for neighbour in adjacency.get(vertex, ())),
                ]
        return postorder

    forward_visited = set()
    reverse_visited = set()
    labels = {}
    for root in reversed(
        [
            vertex
            for start in successors
            for vertex in dfs_postorder(start, successors, forward_visited)
        ]
    ):
        component = dfs_postorder(root, predecessors, reverse_visited)
        labels.update(dict.fromkeys(component, min(component, default=None)))
    return pa.table({"id": list(labels), "label": list(labels.values())})


def _with_integer_ids(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(node, id)`` vertices numbered in hash order and the deduplicated edges by id, without self-loops."""
    edges = materialize(edges.select("src", "dst").distinct())
    hash_sorted_nodes = endpoints(edges).sortWithinPartitions(xxhash64("node"))
    vertices = materialize(
        hash_sorted_nodes.withColumn("id", monotonically_increasing_id())
    )
    indexed_edges = edges.join(vertices.toDF("src", "src_id"), "src").join(
        vertices.toDF("dst", "dst_id"), "dst"
    )
    return vertices, indexed_edges.filter("src != dst").selectExpr(
        "src_id AS src", "dst_id AS dst"
    )


def _propagate_min_labels(
    edges: DataFrame,
    labels: DataFrame,
    symmetric: bool = False,
    passes: int | None = None,
) -> tuple[DataFrame, bool]:
    """Update ``labels(id, label)`` to the minimum id that can reach each vertex, including its own.

    Each vertex receives labels from its predecessors and its parent (the vertex its label points to). If the edges are
    ``symmetric``, it also sends its updated label to that parent (Zhang et al., 2020). With randomly ordered ids, this
    pointer jumping takes a number of iterations logarithmic in the path length. The second return value indicates
    whether the labels converged within ``passes``; if not, each label can reach its vertex but may not be the minimum.
    """
    min_aggs = [F.min("label").alias("label"), F.min("before").alias("before")]
    change_metric = count_if(col("label") < col("before"))
    for iteration in itertools.count(1):
        augmented_edges = edges.union(
            labels.filter("label != id").select("label", "id")
        )
        messages = augmented_edges.join(labels.toDF("src", "label"), "src").selectExpr(
            "dst", "label", "NULL"
        )
        merged = (
            labels.selectExpr("id", "label", "label AS before")
            .union(messages)
            .groupBy("id")
            .agg(*min_aggs)
        )
        if symmetric:
            with_parent_updates = merged.selectExpr(
                "stack(2, id, label, before, before, label, NULL) AS (id, label, before)"
            )
            merged = with_parent_updates.groupBy("id").agg(*min_aggs)
        merged, num_changed = materialize_with_metric(merged, change_metric, iteration)
        labels = merged.drop("before")
        if not num_changed or iteration == passes:
            return labels, not num_changed


def _name_components(labelled: DataFrame) -> DataFrame:
    labelled = materialize(labelled)
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup(labelled, components, "label", "inner").select(
        "node", "component", "component_size"
    )
