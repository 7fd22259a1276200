"""Approximate aggregations using fixed-size sketches, built map-side and merged to avoid shuffling raw values."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from strataloom.functions.dates import utc_date
from strataloom.operators.catalog import Database, quoted
from strataloom.operators.relational import lookup, union_all
from strataloom.operators.sessions import is_attributable
from strataloom.runtime import materialize

# Log2 of the HyperLogLog sketch size. Standard error is about 0.8%, or 1.6% for the per-vertex sketches.
_HIGH_PRECISION_LG_K = 14
_VERTEX_LG_K = 12

_QUANTILE_ACCURACY = 10_000
_SKETCH_MERGE_PARTITIONS = 64


def _distinct_sketch(column: str, lg_k: int = _HIGH_PRECISION_LG_K) -> Column:
    """Build a HyperLogLog sketch of a column's non-null values.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), lg_k)


def rolling_visitors(clicks: DataFrame, days: int = 7) -> DataFrame:
    """Compute page views, visitors, distinct pages and rolling visitors over the last ``days`` days, per UTC date.

    Page views are exact; the distinct counts are approximate.
    """
    daily = (
        clicks.filter(is_attributable())
        .groupBy(utc_date(col("timestamp_utc")).alias("day"))
        .agg(
            count("*").alias("page_views"),
            _distinct_sketch("cookie_id").alias("cookies"),
            hll_sketch_estimate(_distinct_sketch("page_url")).alias("distinct_pages"),
        )
    )
    exploded = daily.withColumn(
        "view_date", explode(array([date_add("day", offset) for offset in range(days)]))
    )
    daily_metrics = struct(
        "page_views", hll_sketch_estimate("cookies").alias("visitors"), "distinct_pages"
    )
    windows = exploded.groupBy("view_date").agg(
        F.max(when(col("day") == col("view_date"), daily_metrics)).alias("own"),
        hll_sketch_estimate(hll_union_agg("cookies")).alias(f"visitors_{days}d"),
    )
    return windows.dropna(subset="own").select(
        "view_date", "own.*", f"visitors_{days}d"
    )


def duration_quantiles(
    sessions: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the session count and named duration quantiles per UTC start date, with at most 0.01% rank error."""
    estimates = percentile_approx(
        "session_duration_sec", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return sessions.groupBy(utc_date(col("session_start_utc")).alias("start_date")).agg(
        count("*").alias("sessions"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def frequent_terms(phrases: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return ``(term, approx_freq, total_phrases)`` for frequent terms (heavy hitters).

    Every term accounting for at least ``min_support`` of all phrases is included, and none with half that or less.

    A Misra-Gries sketch has an error of at most ``3.5 / capacity`` of all phrases. The capacity keeps this below a
    quarter of ``min_support``, and the filter threshold is midway between the two bounds. Sketches are merged in two
    stages so that no single task receives one from every partition.
    """
    capacity = math.ceil(16 / min_support)
    max_terms = math.ceil(2 / min_support)
    partial_sketches = phrases.groupBy(
        spark_partition_id() % _SKETCH_MERGE_PARTITIONS
    ).agg(
        count("*").alias("phrases"),
        expr(f"approx_top_k_accumulate(term, {capacity})").alias("sketch"),
    )
    # Group by a constant so that an empty corpus produces no rows; Spark cannot combine zero sketches.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("phrases").alias("total_phrases"),
        expr(f"approx_top_k_combine(sketch, {capacity})").alias("sketch"),
    )
    estimates = merged_sketch.selectExpr(
        "total_phrases", f"inline(approx_top_k_estimate(sketch, {max_terms}))"
    )
    frequent = estimates.filter(
        col("count") >= 0.75 * min_support * col("total_phrases")
    )
    return frequent.selectExpr("item AS term", "count AS approx_freq", "total_phrases")


def column_profile(database: Database) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column, scanning each table once."""

    def profile_column(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(quoted(column))).alias("null_count"),
            hll_sketch_estimate(_distinct_sketch(quoted(column))).alias(
                "approx_distinct"
            ),
        )

    profiles = {
        name: table.agg(array(*map(profile_column, table.columns)).alias("all"))
        for name, table in database.items()
    }
    return union_all(
        df.select(lit(name).alias("table_name"), inline("all"))
        for name, df in profiles.items()
    )


def two_hop_sizes(edges: DataFrame) -> DataFrame:
    """Estimate two-hop neighbourhood sizes, ignoring edge direction, and return ``(node, degree, two_hop_size)``.

    Each node merges its neighbours' sketches (Boldi et al., 2011). Exact enumeration would generate every pair of a
    high-degree node's neighbours, whereas this needs only one sketch per neighbour.
    """
    adjacency = edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, neighbour)"
    )
    adjacency = materialize(adjacency.distinct())
    neighbour_sketches = adjacency.groupBy("neighbour").agg(
        _distinct_sketch("node", _VERTEX_LG_K).alias("circle")
    )
    return (
        lookup(adjacency, neighbour_sketches, "neighbour", "inner")
        .groupBy("node")
        .agg(
            (count("*") - 1).alias("degree"),
            hll_sketch_estimate(hll_union_agg("circle")).alias("two_hop_size"),
        )
    )
