"""PageRank over a table of edges ``(src, dst)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from strataloom.runtime import materialize_with_count, materialize_with_metric

_LINKS_PER_PARTITION = 1_000_000


def page_rank(
    edges: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    links_per_salt: int = 10_000,
) -> DataFrame:
    """Compute PageRank over the distinct edges and return ``(node, score, in_degree, out_degree)``.

    Dangling nodes (no outgoing links) distribute their score evenly across all nodes. The links are partitioned once
    and cached, so each iteration shuffles only scores. A hub's links are salted into buckets of about
    ``links_per_salt``, and its score is replicated to each bucket.
    """
    links, link_count = materialize_with_count(edges.select("src", "dst").distinct())
    endpoints = links.selectExpr(
        "stack(2, src, 0L, 1L, dst, 1L, 0L) AS (node, in_degree, out_degree)"
    )
    degrees = [
        F.sum("in_degree").alias("in_degree"),
        F.sum("out_degree").alias("out_degree"),
    ]
    is_dangling = col("out_degree") == 0
    vertices, (vertex_count, dangling_count) = materialize_with_metric(
        endpoints.groupBy("node").agg(*degrees),
        struct(count("*"), count_if(is_dangling)),
    )

    num_salts_sql = f"ceil(out_degree / {links_per_salt})"
    hubs = vertices.selectExpr("node AS src", f"{num_salts_sql} AS salts").filter(
        "salts > 1"
    )
    salted = links.join(hubs, "src", "left").selectExpr(
        "src", "pmod(xxhash64(dst), coalesce(salts, 1)) AS salt", "dst"
    )
    num_partitions = max(
        link_count // _LINKS_PER_PARTITION,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    cached_links = (
        salted.repartition(num_partitions, "src", "salt")
        .sortWithinPartitions("src", "salt")
        .persist()
    )

    uniform_score = 1 / max(vertex_count, 1)
    ranks = vertices.select(
        "node", lit(uniform_score).alias("score"), "in_degree", "out_degree"
    )
    dangling_mass = dangling_count * uniform_score
    zero_scores = ranks.withColumn("score", lit(0.0))
    dangling_mass_metric = coalesce(F.sum(when(is_dangling, col("score"))), lit(0.0))
    try:
        for iteration in range(1, iterations + 1):
            outgoing_scores = ranks.filter(~is_dangling).selectExpr(
                "node AS src",
                f"explode(sequence(0, {num_salts_sql} - 1)) AS salt",
                "score / out_degree AS score",
            )
            contributions = cached_links.join(
                outgoing_scores, ["src", "salt"]
            ).selectExpr("dst", "score", "0L", "0L")
            score = (
                1 - damping + damping * dangling_mass
            ) * uniform_score + damping * F.sum("score")
            new_ranks = (
                zero_scores.union(contributions)
                .groupBy("node")
                .agg(score.alias("score"), *degrees)
            )
            ranks, dangling_mass = materialize_with_metric(
                new_ranks, dangling_mass_metric, iteration
            )
    finally:
        cached_links.unpersist()
    return ranks
