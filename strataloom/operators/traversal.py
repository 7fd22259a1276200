"""Traversal of a directed graph stored as an edge table ``(src, dst)``.

Every step is an equi-join followed by an aggregation. Spark applies map-side aggregation and splits join partitions
skewed by high-degree vertices, so no vertex's neighbours are ever collected in one place. Loops persist their state in
reliable checkpoints and test for convergence with a single metric observed during the write.
"""

import itertools
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from strataloom.operators.relational import union_all
from strataloom.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    store,
    store_with_metric,
)

_MOVES_PER_CHECKPOINT = 4
_MAX_UNION_TABLES = 16
_SHALLOW_DEPTH = 16
_SHORTCUTS_PER_EDGE = 256


class Moves(Protocol):
    """Strategy for expanding a search frontier of ``(seed, node, hops)`` rows."""

    stride: int

    def follow(self, frontier: DataFrame) -> DataFrame:
        """Return rows for all nodes at most ``stride`` hops beyond the frontier."""

    def lengthened(self) -> "Moves":
        """Return a strategy with a longer stride, or the same stride if increasing it is not worth the cost."""


@dataclass(frozen=True)
class _Shortcuts:
    """Precomputed shortest paths ``(node, next, length)`` of up to ``stride`` edges."""

    paths: DataFrame
    row_budget: int
    stride: int = 1

    def follow(self, frontier: DataFrame) -> DataFrame:
        return frontier.join(self.paths, "node").selectExpr(
            "seed", "next AS node", "hops + length AS hops"
        )

    def lengthened(self) -> "_Shortcuts":
        """Double the stride if the self-join's row count, computed from node degrees, is within ``row_budget``."""
        if not self.row_budget:
            return self
        longest_paths = self.paths.filter(col("length") == self.stride).toDF(
            "seed", "node", "hops"
        )
        in_degrees = longest_paths.groupBy("node").agg(
            count("*").cast("double").alias("arriving")
        )
        degrees = in_degrees.join(self.paths.groupBy("node").count(), "node")
        if (
            degrees.agg(F.sum(col("arriving") * col("count"))).first()[0] or 0
        ) > self.row_budget:
            return replace(self, row_budget=0)
        candidates = self.paths.union(self.follow(longest_paths)).filter("node != next")
        paths = materialize(
            candidates.groupBy("node", "next").agg(F.min("length").alias("length"))
        )
        return replace(self, paths=paths, stride=2 * self.stride)


def reverse(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return edges.selectExpr("dst AS src", "src AS dst")


def undirected(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def endpoints(edges: DataFrame) -> DataFrame:
    """Return the distinct vertices of the edges in a ``node`` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def breadth_first_search(
    start: DataFrame, strategy: Moves, max_hops: int | None = None
) -> DataFrame:
    """Return ``(seed, node, hops)`` with the minimum hops to each node reachable from the ``(seed, node)`` start pairs.

    Several frontier expansions share a checkpoint, which holds only newly discovered pairs, so visited pairs are not
    rewritten. Once the search is deep, each iteration asks ``strategy`` for a longer stride.
    """
    keys = ["seed", "node"]
    min_hops = F.min("hops").alias("hops")
    checkpoints = [
        materialize(start.select(keys).dropna().distinct().withColumn("hops", lit(0)))
    ]
    depth = 0
    for iteration in itertools.count(1):
        visited = union_all(checkpoints)
        layers = [checkpoints[-1]]
        while len(layers) <= _MOVES_PER_CHECKPOINT and (
            max_hops is None or depth < max_hops
        ):
            # Making node depend on hops blocks predicate pushdown from the next join into the layer, which would
            # prevent the layer's two consumers from reusing one shuffle.
            frontier = layers[-1].selectExpr(
                "seed", f"if(hops = {depth}, node, NULL) AS node", "hops"
            )
            layers.append(
                strategy.follow(frontier.filter("node IS NOT NULL"))
                .groupBy(keys)
                .agg(min_hops)
            )
            depth += strategy.stride
        discovered = (
            union_all(layers[1:] or layers)
            .groupBy(keys)
            .agg(min_hops)
            .join(visited, keys, "left_anti")
        )
        if max_hops is not None and depth >= max_hops:
            return visited.union(discovered).filter(col("hops") <= max_hops)
        discovered, frontier_size = materialize_with_metric(
            discovered, count_if(col("hops") == depth), iteration
        )
        checkpoints = _compact_tables([*checkpoints, discovered])
        if not frontier_size:
            return union_all(checkpoints)
        if depth >= _SHALLOW_DEPTH:
            strategy = strategy.lengthened()


def _compact_tables(tables: list[DataFrame]) -> list[DataFrame]:
    """Compact all but the latest table into one when their union would make the query plan too large."""
    return (
        tables
        if len(tables) <= _MAX_UNION_TABLES
        else [store(union_all(tables[:-1])), tables[-1]]
    )


def max_path_weights(edges: DataFrame) -> DataFrame:
    """Return ``(node, weight)`` with the maximum total weight of any path ending at each destination node of a DAG."""
    edges, edge_count = materialize_with_count(edges)
    max_weight = F.max("weight").alias("weight")
    frontier = edges.groupBy(col("dst").alias("node")).agg(max_weight)
    checkpoints = []
    for _ in range(edge_count // _MOVES_PER_CHECKPOINT + 1):
        layers = [frontier]
        for _ in range(_MOVES_PER_CHECKPOINT):
            paths = edges.join(layers[-1].toDF("src", "before"), "src")
            layers.append(
                paths.selectExpr("dst AS node", "before + weight AS weight")
                .groupBy("node")
                .agg(max_weight)
            )
        weights = union_all(
            [*layers[:-1], layers[-1].withColumn("onward", col("weight"))]
        )
        weights = weights.groupBy("node").agg(
            max_weight, F.max("onward").alias("onward")
        )
        weights, frontier_size = store_with_metric(weights, count("onward"))
        checkpoints = _compact_tables([*checkpoints, weights.select("node", "weight")])
        if not frontier_size:
            return union_all(checkpoints).groupBy("node").agg(max_weight)
        frontier = weights.selectExpr("node", "onward AS weight").dropna()
    raise ValueError("The graph has a cycle.")


def find_reachable(
    edges: DataFrame, seeds: DataFrame, max_hops: int | None = None
) -> DataFrame:
    """Return ``(seed, node, hops)`` for all nodes reachable from each ``seed``, including the seed itself at 0 hops."""
    one_hop_paths = (
        edges.filter("src != dst")
        .selectExpr("src AS node", "dst AS next", "1 AS length")
        .distinct()
    )
    paths, edge_count = materialize_with_count(one_hop_paths)
    strategy = _Shortcuts(paths, row_budget=_SHORTCUTS_PER_EDGE * edge_count)
    return breadth_first_search(
        seeds.selectExpr("seed", "seed AS node"), strategy, max_hops
    )


def neighbourhood(edges: DataFrame, seeds: DataFrame, max_hops: int = 2) -> DataFrame:
    """Run :func:`find_reachable` up to ``max_hops``, ignoring edge direction."""
    return find_reachable(undirected(edges), seeds, max_hops)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, hops)`` for every pair of distinct vertices connected by a directed path."""
    return (
        find_reachable(edges, edges.selectExpr("src AS seed"))
        .filter("hops > 0")
        .toDF("src", "dst", "hops")
    )
