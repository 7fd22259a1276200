"""Cluster vectors into a limited number of bounding balls, used to prune nearest-neighbour search."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, pmod, xxhash64

from strataloom.llm.batches import to_list_array, lengths_to_offsets
from strataloom.runtime import store

_SAMPLED_PER_REGION = 16
_MAX_SAMPLED_COMPONENTS = 1 << 23
_LLOYD_ITERATIONS = 4
_ROWS_PER_BATCH = 1_024


@dataclass(frozen=True)
class Regions:
    """Materialized ``vectors`` with their ``region``, plus region centroids, radii and sizes keyed by dimension.

    Vectors of a dimension with no centroids all go to region 0, which every query of that dimension searches.
    """

    vectors: DataFrame
    centres: dict[int, np.ndarray]
    radii: dict[int, np.ndarray]
    sizes: dict[int, np.ndarray]

    @classmethod
    def around(cls, vectors: DataFrame, max_regions: int) -> "Regions":
        """Assign each row ``(vec_id, embedding, width)`` to the nearest of at most ``max_regions`` regions.

        Centroids are fitted on 16 sampled vectors per region, with the sample capped at 64 MiB. Radii cover all vectors.
        """
        row_count, max_dim = vectors.agg(count("*"), F.max("width")).first()
        sample_size = min(
            _SAMPLED_PER_REGION * max_regions, _MAX_SAMPLED_COMPONENTS // (max_dim or 1)
        ) * (max_regions > 1)
        sample_key = pmod(xxhash64("vec_id", "width"), lit(max(row_count, 1)))
        sample = (
            vectors.filter(sample_key < sample_size)
            .orderBy(sample_key, "vec_id")
            .limit(sample_size)
            .toArrow()["embedding"]
        )
        batches = _batch_by_dimension(sample.combine_chunks(), rows_at_once=sample_size)
        centroids = {
            batch.shape[1]: _fit_centroids(
                batch, math.ceil(len(batch) / _SAMPLED_PER_REGION)
            )
            for _, batch in batches
        }

        def assign_regions(matrix: np.ndarray) -> pa.Array:
            dim_centroids = centroids.get(
                matrix.shape[1], np.zeros((1, matrix.shape[1]))
            )
            nearest = _nearest_centroids(matrix, dim_centroids)
            distances = np.linalg.norm(matrix - dim_centroids[nearest], axis=1)
            return pa.StructArray.from_arrays([nearest, distances], ["region", "gap"])

        with_region = vectors.withColumn(
            "place", _map_vectors(assign_regions, "region bigint, gap double")
        )
        assignments = store(with_region.select(*vectors.columns, "place.*"))
        radii = {
            dim: np.full(len(dim_centroids), -np.inf)
            for dim, dim_centroids in centroids.items()
        }
        sizes = {
            dim: np.zeros(len(dim_centroids), int)
            for dim, dim_centroids in centroids.items()
        }
        by_region = assignments.filter(col("width").isin(list(centroids))).groupBy(
            "width", "region"
        )
        for dim, region, radius, size in by_region.agg(
            F.max("gap"), count("*")
        ).collect():
            radii[dim][region], sizes[dim][region] = radius, size
        return cls(assignments.drop("gap"), centroids, radii, sizes)

    def most_promising(self, least_size: int) -> Column:
        """Return the region of at least ``least_size`` vectors whose centroid scores highest against ``embedding``."""
        centroids, sizes = self.centres, self.sizes

        def select_best_region(queries: np.ndarray) -> pa.Array:
            if (dim := queries.shape[1]) not in centroids:
                return pa.array([0] * len(queries))
            eligible = np.flatnonzero(sizes[dim] >= min(least_size, sizes[dim].max()))
            return pa.array(
                eligible[(queries @ centroids[dim][eligible].T).argmax(axis=1)]
            )

        return _map_vectors(select_best_region, "bigint")

    def reaching(self, min_score: Column) -> Column:
        """Return the regions whose upper bound on the inner product with ``embedding`` is at least ``min_score``."""
        centroids, radii = self.centres, self.radii

        def select_candidate_regions(
            queries: np.ndarray, min_scores: np.ndarray
        ) -> pa.Array:
            if (dim := queries.shape[1]) not in centroids:
                return pa.array([[0]] * len(queries))
            # Pad the radii to allow for floating-point rounding error.
            padded_radii = radii[dim] + 1e-9 * (
                np.linalg.norm(centroids[dim], axis=1) + radii[dim].clip(0)
            )
            upper_bounds = (
                queries @ centroids[dim].T
                + np.linalg.norm(queries, axis=1, keepdims=True) * padded_radii
            )
            is_candidate = ~(upper_bounds < min_scores[:, None])
            return to_list_array(
                np.nonzero(is_candidate)[1],
                lengths_to_offsets(is_candidate.sum(axis=1)),
            )

        return _map_vectors(select_candidate_regions, "array<bigint>", min_score)


def _map_vectors(
    function: Callable[..., pa.Array], result_type: str, *extra_columns: Column
) -> Column:
    """Apply ``function`` to batches of same-dimension embeddings and the matching values of ``extra_columns``."""

    @arrow_udf(result_type)
    def apply_by_dimension(*columns: pa.Array) -> pa.Array:
        batches = list(_batch_by_dimension(columns[0], _ROWS_PER_BATCH))
        results = [
            function(matrix, *(column.to_numpy()[rows] for column in columns[1:]))
            for rows, matrix in batches
        ]
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate([rows for rows, _ in batches]))
        )

    # Marked non-deterministic only so that a filter on the result does not evaluate the UDF a second time.
    return apply_by_dimension.asNondeterministic()("embedding", *extra_columns)


def _batch_by_dimension(
    vectors: pa.ListArray, rows_at_once: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        for rows in np.array_split(indices, math.ceil(len(indices) / rows_at_once)):
            yield rows, vectors.take(rows).flatten().to_numpy().reshape(len(rows), dim)


def _fit_centroids(sample: np.ndarray, centroid_count: int) -> np.ndarray:
    """Fit k-means centroids using farthest-first initialization, which keeps the largest radius small."""
    seed_indices = [0]
    sq_norms = (sample**2).sum(axis=1)
    sq_distances = np.inf
    while len(seed_indices) < centroid_count:
        sq_distances = np.minimum(
            sq_distances,
            sq_norms
            - 2 * (sample @ sample[seed_indices[-1]])
            + sq_norms[seed_indices[-1]],
        )
        seed_indices.append(sq_distances.argmax())
    centroids = sample[seed_indices]
    for _ in range(_LLOYD_ITERATIONS):
        nearest = _nearest_centroids(sample, centroids)
        sums = centroids.copy()
        np.add.at(sums, nearest, sample)
        centroids = sums / (1 + np.bincount(nearest, minlength=centroid_count))[:, None]
    return centroids


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(vectors, math.ceil(len(vectors) / _ROWS_PER_BATCH))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )
