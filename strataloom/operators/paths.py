"""Count distinct entities along a path pattern without enumerating the paths.

Joining the edges would pair every entity upstream of a hub with each of the hub's goals (path endpoints). Instead, an
entity's goals are stored as a short ``chain`` of disjoint, shared sets: it inherits the chain of the successor with the
most goals and appends one set for any additional goals reached through its other edges. A hub's goals are therefore
stored once, regardless of how many entities reach them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
)

from strataloom.operators.relational import lookup, union_all
from strataloom.runtime import materialize


def count_along_path(edges: DataFrame, steps: Sequence[tuple[str, str]]) -> DataFrame:
    """Count the distinct entities in each role for every ``goal`` that ends a complete path.

    ``edges`` has columns ``(src, type, dst)``. ``steps`` lists the ``(role, outgoing edge type)`` pairs in path order.
    """
    roles = [role for role, _ in steps]
    *earlier_hops, last_hop = _reachable_links_per_step(
        edges, [edge_type for _, edge_type in steps]
    )
    members = last_hop.select(
        _goal_set_id(0).alias("goal_set"), col("via").alias("goal")
    )
    chains = [
        last_hop.groupBy("entity").agg(
            count("*").alias("width"), array(_goal_set_id(0)).alias("chain")
        )
    ]
    for level, hop in enumerate(reversed(earlier_hops), start=1):
        hop_chains, hop_members = _propagate_goals_backward(
            hop, chains[0], members, level
        )
        chains.insert(0, hop_chains)
        members = members.union(hop_members)

    set_references = union_all(
        role_chains.select(explode("chain").alias("goal_set"), lit(1).alias(role))
        for role, role_chains in zip(roles, chains, strict=True)
    )
    counts = set_references.groupBy("goal_set").agg(
        *(count(role).alias(role) for role in roles)
    )
    return (
        lookup(members, counts, "goal_set", "inner")
        .groupBy("goal")
        .agg(*(F.sum(role).alias(role) for role in roles))
    )


def _reachable_links_per_step(
    edges: DataFrame, edge_types: Sequence[str]
) -> list[DataFrame]:
    """Return, for each step, the distinct ``(entity, via)`` edges of its type reachable from the first step."""
    edges = materialize(edges.filter(col("type").isin(list(edge_types))).distinct())
    hops = []
    for edge_type in edge_types:
        hop = edges.filter(col("type") == edge_type).selectExpr(
            "src AS entity", "dst AS via"
        )
        if hops:
            hop = materialize(
                lookup(
                    hop,
                    hops[-1].selectExpr("via AS entity").distinct(),
                    "entity",
                    "left_semi",
                )
            )
        hops.append(hop)
    return hops


def _goal_set_id(level: int) -> Column:
    return concat(lit(f"{level}:"), "entity")


def _propagate_goals_backward(
    hop: DataFrame, next_chains: DataFrame, members: DataFrame, level: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(entity, width, chain)`` rows for a hop's entities and ``(goal_set, goal)`` rows for their new sets."""
    successors = lookup(
        hop, next_chains.withColumnRenamed("entity", "via"), "via", "inner"
    )
    widest = materialize(
        successors.groupBy("entity").agg(
            F.max(struct("width", "chain")).alias("widest")
        )
    )
    reachable = (
        successors.select("entity", explode("chain").alias("goal_set"))
        .distinct()
        .join(widest, "entity")
    )
    candidates = (
        reachable.filter("NOT array_contains(widest.chain, goal_set)")
        .join(members, "goal_set")
        .drop("goal_set")
    )
    new_goals = candidates.distinct()
    for index in range(level):
        with_inherited_set = new_goals.withColumn(
            "goal_set", col("widest.chain")[index]
        )
        new_goals = with_inherited_set.join(members, ["goal_set", "goal"], "left_anti")
    new_goals = materialize(new_goals.select("entity", "goal"))

    chains = widest.join(new_goals.groupBy("entity").count(), "entity", "left").select(
        "entity",
        (col("widest.width") + coalesce("count", lit(0))).alias("width"),
        array_append("widest.chain", _goal_set_id(level)).alias("chain"),
    )
    return chains, new_goals.select(_goal_set_id(level), "goal")
