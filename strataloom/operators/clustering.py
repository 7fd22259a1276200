"""K-means clustering of terms by their TF-IDF vectors.

MLlib holds dense centroids in a single process, broadcasts them and fits one start (initialization) at a time. That
does not scale to an unbounded vocabulary, so this module hash-partitions terms into blocks of bounded size and updates
all starts in each pass. An iteration takes two shuffles: each block assigns its terms to clusters and sums their weights
per token, then the partial sums are aggregated by token and sent back only to the blocks containing that token. The
blocks are not reshuffled; they are cached on top of a checkpoint from which lost partitions can be recovered.
Per-centroid statistics are arrays with one element per (start, cluster) pair.
"""

import functools
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    lit,
    pmod,
    rint,
    sort_array,
    struct,
    xxhash64,
)

from strataloom.operators.seeding import Seeds, Vector, oversample
from strataloom.operators.terms import tfidf_terms
from strataloom.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Limits worker memory: a worker allocates one value per block token and centroid, and rarely releases that memory.
_ENTRIES_PER_BLOCK = 60_000
_PACKED_BLOCK_SCHEMA = "block bigint, entries binary"
_SUMS_SCHEMA = "block bigint, token string, sums binary"

# Weights and centroids are quantized to multiples of 1 / scale. Their sums and products are then exact in double
# precision, so the clusters do not depend on partitioning or on the order in which partial sums arrive.
_QUANTIZATION_SCALE = float(2**22)

# Sentinel token added to every term with weight 1, so its sums give the cluster sizes.
_COUNT_TOKEN = ""


@dataclass(frozen=True)
class KMeans:
    """Settings for Lloyd's algorithm, keeping the lowest-cost of ``starts`` runs, each seeded in ``seeding_passes`` passes.

    Fitting converges when another iteration would reduce no start's mean squared distance by more than ``tolerance``.
    It raises an error if ``max_iterations`` is exceeded, or if every start has an empty cluster in all ``attempts``.
    """

    clusters: int = 5
    starts: int = 10
    seed: int = 42
    tolerance: float = 5e-6
    max_iterations: int = 300
    attempts: int = 10
    seeding_passes: int = 3


class ClusteringError(RuntimeError):
    """Raised when k-means does not converge to non-empty clusters within the configured limits."""


@dataclass(frozen=True)
class _Centroids:
    """Cluster weight totals keyed by block and token, plus each centroid's cluster size and squared norm."""

    totals: DataFrame
    sizes: np.ndarray
    lengths: np.ndarray

    def gains(self) -> np.ndarray:
        """Return, per start, the vectors' mean squared norm minus their mean squared distance to their centroids."""
        return (self.sizes * self.lengths).sum(axis=1) / self.sizes.sum(axis=1)


def _pack_block(entries: pa.Table) -> pa.Table:
    """Serialize a block's ``(term, token, weight)`` rows into one value that Spark can move without sorting or decoding."""
    terms, tokens, weights = (
        entries[name].combine_chunks() for name in ("term", "token", "weight")
    )
    batch = pa.record_batch(
        {
            "term": terms.dictionary_encode(),
            "token": tokens.dictionary_encode(),
            "weight": weights,
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return pa.table(
        {"block": entries["block"][:1], "entries": [sink.getvalue().to_pybytes()]}
    )


class _Block:
    """A sparse term-by-token matrix deserialized from a packed block. ``shape`` is ``(starts, clusters)``."""

    def __init__(self, packed: pa.Table, shape: tuple[int, int] = (1, 1)):
        terms, tokens, weights = (
            pa.ipc.open_stream(packed["entries"][0].as_py()).read_next_batch().columns
        )
        self.terms = terms.dictionary
        self._rows = terms.indices.to_numpy()
        self._tokens = tokens.dictionary
        self._columns = tokens.indices.to_numpy()
        self._weights = weights.to_numpy()
        self._number = packed["block"][0]
        self._starts, self._clusters = shape

    def vector(self, row: int) -> Vector:
        """Return the sparse vector of the term at index ``row``."""
        indices = np.flatnonzero(self._rows == row)
        entries = zip(
            self._tokens.take(self._columns[indices]).to_pylist(),
            self._weights[indices].tolist(),
            strict=True,
        )
        return tuple(sorted(entry for entry in entries if entry[0] != _COUNT_TOKEN))

    def distances(self, vector: Vector) -> np.ndarray:
        """Return each term's squared distance to ``vector``, which is exactly zero for identical vectors."""
        distances = self._squared_lengths + sum(weight**2 for _, weight in vector)
        for token, weight in vector:
            indices = self._entries_by_token.get(token, [])
            distances[self._rows[indices]] -= 2 * weight * self._weights[indices]
        return distances

    @functools.cached_property
    def _squared_lengths(self) -> np.ndarray:
        return np.bincount(self._rows, self._weights**2) - 1

    @functools.cached_property
    def _entries_by_token(self) -> dict[str, np.ndarray]:
        entry_indices = np.split(
            np.argsort(self._columns), np.cumsum(np.bincount(self._columns))[:-1]
        )
        return dict(zip(self._tokens.to_pylist(), entry_indices, strict=True))

    def nearest(
        self, totals: pa.Table, sizes: np.ndarray, squared_norms: np.ndarray
    ) -> np.ndarray:
        """Return each term's nearest cluster per start, building only one dense centroid at a time."""
        sums = _unpack_matrix(totals["sums"], sizes.size).reshape(-1, *sizes.shape)
        token_indices = pc.index_in(totals["token"], self._tokens).to_numpy()
        is_word = pc.not_equal(totals["token"], _COUNT_TOKEN).to_numpy()

        def compute_distances(start: int, cluster: int) -> np.ndarray:
            mean = sums[:, start, cluster] / max(sizes[start, cluster], 1)
            centroid = np.zeros(len(self._tokens))
            centroid[token_indices] = (
                is_word * np.rint(mean * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
            )
            return squared_norms[start, cluster] - 2 * np.bincount(
                self._rows, self._weights * centroid[self._columns]
            )

        distances_by_start = (
            [compute_distances(start, k) for k in range(self._clusters)]
            for start in range(self._starts)
        )
        return np.column_stack(
            [np.argmin(distances, axis=0) for distances in distances_by_start]
        )

    def sums(self, assignments: np.ndarray) -> pa.Table:
        """Sum the weights of the terms assigned to each centroid, per token."""
        membership = (assignments[:, :, None] == np.arange(self._clusters)).reshape(
            len(assignments), -1
        )
        weights = (self._weights * is_member[self._rows] for is_member in membership.T)
        sums = _sum_by_group(self._columns, weights, membership.shape[1])
        return pa.table(
            {
                "block": pa.repeat(self._number, len(sums)),
                "token": self._tokens,
                "sums": _pack_matrix(sums),
            }
        )


def cluster_terms(
    terms: DataFrame, settings: KMeans | None = None, number_by: str = "term"
) -> DataFrame:
    """Cluster the terms and add ``cluster_id`` and ``cluster_size`` columns. ``term`` must be unique.

    Clusters are numbered from 0 in order of their minimum ``number_by`` value. Clusters are never empty, so fewer than
    requested are returned if there are not enough distinct vectors.
    """
    terms = materialize(terms)
    weights = tfidf_terms(terms).select(
        "term",
        "token",
        (rint(col("weight") * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE).alias(
            "weight"
        ),
    )
    entries, num_entries = materialize_with_count(
        weights.union(terms.select("term", lit(_COUNT_TOKEN), lit(1.0)))
    )
    num_blocks = max(
        math.ceil(num_entries / _ENTRIES_PER_BLOCK),
        terms.sparkSession.sparkContext.defaultParallelism,
    )
    assignments = (
        _assign_clusters(entries, num_blocks, settings or KMeans())
        if num_entries
        else terms.selectExpr("term", "0L AS cluster")
    )

    clustered = terms.join(assignments, "term")
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min(number_by).alias("first"), count("*").alias("size")
    )
    sorted_clusters = cluster_stats.agg(
        sort_array(collect_list(struct("first", "cluster", "size")))
    ).scalar()
    cluster_index = (
        array_position(col("groups.cluster"), col("cluster")).cast("int") - 1
    )
    return clustered.withColumn("groups", sorted_clusters).select(
        *terms.columns,
        cluster_index.alias("cluster_id"),
        col("groups.size")[cluster_index].alias("cluster_size"),
    )


def _assign_clusters(
    entries: DataFrame, num_blocks: int, settings: KMeans
) -> DataFrame:
    """Return the ``(term, cluster)`` assignments of the lowest-cost start with no empty clusters."""
    bucketed = entries.withColumn("block", pmod(xxhash64("term"), lit(num_blocks)))
    packed = materialize(
        bucketed.groupBy("block").applyInArrow(_pack_block, _PACKED_BLOCK_SCHEMA)
    )
    cached_blocks = packed.repartition(
        int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block"
    ).cache()
    try:
        cached_blocks.count()
        by_block = cached_blocks.groupBy("block")
        for seed in range(settings.seed, settings.seed + settings.attempts):
            seeds = oversample(
                by_block,
                _Block,
                settings.clusters,
                settings.starts,
                settings.seeding_passes,
                seed,
            )
            if (
                assignments := _run_lloyd_iterations(
                    by_block, num_blocks, seeds, settings
                )
            ) is not None:
                return assignments
    finally:
        cached_blocks.unpersist()
    raise ClusteringError(
        f"A cluster ran empty in every start of {settings.attempts} attempts."
    )


def _run_lloyd_iterations(
    by_block: GroupedData, num_blocks: int, seeds: Seeds, settings: KMeans
) -> DataFrame | None:
    shape = seeds.shape

    def compute_initial_sums(packed: pa.Table) -> pa.Table:
        block = _Block(packed, shape)
        return block.sums(seeds.assign(block))

    def map_assignments(
        centroids: _Centroids,
        output_fn: Callable[[_Block, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        sizes = centroids.sizes
        squared_norms = centroids.lengths

        def assign_block(packed: pa.Table, totals: pa.Table) -> pa.Table:
            block = _Block(packed, shape)
            return output_fn(block, block.nearest(totals, sizes, squared_norms))

        return by_block.cogroup(centroids.totals.groupBy("block")).applyInArrow(
            assign_block, schema
        )

    # The returned assignments use the ``previous`` centroids. ``current`` holds their means; ``updated`` confirms convergence.
    previous = _aggregate_centroids(
        by_block.applyInArrow(compute_initial_sums, _SUMS_SCHEMA), num_blocks, shape
    )
    current = _aggregate_centroids(
        map_assignments(previous, _Block.sums, _SUMS_SCHEMA), num_blocks, shape
    )
    for iteration in range(1, settings.max_iterations):
        updated = _aggregate_centroids(
            map_assignments(current, _Block.sums, _SUMS_SCHEMA),
            num_blocks,
            shape,
            iteration,
        )
        if (updated.gains() - current.gains()).max() <= settings.tolerance:
            break
        previous, current = current, updated
    else:
        raise ClusteringError(
            f"The clusters have not settled after {settings.max_iterations} iterations."
        )

    has_all_clusters = current.sizes.all(axis=1)
    if not has_all_clusters.any():
        return None
    best_start = np.where(has_all_clusters, current.gains(), -1).argmax()

    def select_best_assignments(block: _Block, assignments: np.ndarray) -> pa.Table:
        return pa.table({"term": block.terms, "cluster": assignments[:, best_start]})

    return materialize(
        map_assignments(
            previous, select_best_assignments, "term string, cluster bigint"
        )
    )


def _aggregate_centroids(
    partial_sums: DataFrame,
    num_buckets: int,
    shape: tuple[int, int],
    iteration: int = 1,
) -> _Centroids:
    """Replace each block's partial sums with global per-token totals, computing centroid statistics in the same pass.

    Only two values per centroid and bucket are collected to the driver.
    """
    num_centroids = math.prod(shape)

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        tokens = bucket["token"].combine_chunks().dictionary_encode()
        totals = _sum_by_group(
            tokens.indices.to_numpy(),
            _unpack_matrix(bucket["sums"], num_centroids).T,
            num_centroids,
        )
        is_count_token = pc.equal(tokens.dictionary, _COUNT_TOKEN).to_numpy(
            zero_copy_only=False
        )
        stats = [
            *totals[is_count_token].sum(axis=0),
            *(totals[~is_count_token] ** 2).sum(axis=0),
        ]
        padded_stats = pa.concat_arrays(
            [pa.array([stats]), pa.nulls(len(bucket) - 1, pa.list_(pa.float64()))]
        )
        output_columns = {
            "sums": _pack_matrix(totals).take(tokens.indices),
            "figures": padded_stats,
        }
        return pa.table(
            {"block": bucket["block"], "token": bucket["token"], **output_columns}
        )

    by_token = partial_sums.groupBy(pmod(xxhash64("token"), lit(num_buckets)))
    aggregated = by_token.applyInArrow(
        aggregate_bucket, f"{_SUMS_SCHEMA}, figures array<double>"
    )
    totals, bucket_stats = materialize_with_metric(
        aggregated, collect_list("figures"), iteration
    )
    sizes, sum_squares = np.sum(bucket_stats, axis=0).reshape(2, *shape)
    # Sums of squares are too large to be exact, so round off the digits that depend on summation order.
    return _Centroids(
        totals.drop("figures"),
        sizes,
        np.around(sum_squares / np.maximum(sizes, 1) ** 2, 10),
    )


def _sum_by_group(
    group_ids: np.ndarray, columns: Iterable[np.ndarray], width: int
) -> np.ndarray:
    """Sum each of the ``width`` columns by group, returning a matrix with one row per zero-based group id."""
    sums = np.empty((group_ids.max() + 1, width))
    for index, column in enumerate(columns):
        sums[:, index] = np.bincount(group_ids, column)
    return sums


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of doubles into one binary value, avoiding per-element processing in Spark."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix)]
    ).cast(pa.binary())


def _unpack_matrix(packed: pa.ChunkedArray, width: int) -> np.ndarray:
    """Deserialize :func:`_pack_matrix` output directly from the Arrow buffer, without creating an object per row."""
    rows = packed.chunk(0) if packed.num_chunks == 1 else packed.combine_chunks()
    _, offsets, data = rows.buffers()
    start_offset = np.frombuffer(
        offsets,
        np.int64 if pa.types.is_large_binary(rows.type) else np.int32,
        rows.offset + 1,
    )[-1]
    return np.frombuffer(data, count=len(rows) * width, offset=start_offset).reshape(
        -1, width
    )
