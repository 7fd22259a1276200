"""K-means initialization by parallel k-means++ oversampling (k-means||, Bahmani et al., 2012).

Uniform sampling favors large clusters. Instead, each of a few passes samples several candidate vectors with probability
proportional to their squared distance from the existing candidates, so small, distant clusters are found quickly. The
candidates are weighted by the number of terms nearest to them and are few enough to cluster on the driver. All restarts
share each pass. Randomness comes from hashing the terms, so sampling is independent of partitioning and task retries.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from strataloom.operators.relational import top_n_per_key

Vector = tuple[tuple[str, float], ...]
"""A term's sparse vector as ``(token, weight)`` pairs, sorted by token."""

_SAMPLE_SCHEMA = "start bigint, lot double, term string, vector array<struct<token: string, weight: double>>"
_VECTOR_ARROW_TYPE = pa.list_(pa.struct({"token": pa.string(), "weight": pa.float64()}))


class Block(Protocol):
    """A block of terms and their vectors."""

    terms: pa.Array

    def vector(self, row: int) -> Vector:
        """Return the vector of the term at index ``row``."""

    def distances(self, vector: Vector) -> np.ndarray:
        """Return the squared distance from every term to ``vector``."""


@dataclass(frozen=True)
class Seeds:
    """The distinct candidate ``vectors`` and their assigned ``clusters`` for each restart."""

    vectors: list[list[Vector]]
    clusters: list[np.ndarray]

    @property
    def shape(self) -> tuple[int, int]:
        """The number of restarts and the number of clusters."""
        return len(self.clusters), int(self.clusters[0].max()) + 1

    def assign(self, block: Block) -> np.ndarray:
        """Assign each term to the cluster of its nearest candidate, for every restart."""
        restarts = zip(self.vectors, self.clusters, strict=True)
        return np.column_stack(
            [
                clusters[_find_nearest(block, vectors)[0]]
                for vectors, clusters in restarts
            ]
        )


def oversample(
    by_block: GroupedData,
    unpack: Callable[[pa.Table], Block],
    k: int,
    num_restarts: int,
    num_passes: int,
    seed: int,
) -> Seeds:
    """Build seeds by sampling one initial vector, then ``2 * k`` more in each of ``num_passes`` passes.

    Extra passes run if any restart has fewer than ``k`` distinct candidates.
    """
    candidates, pass_index = [[] for _ in range(num_restarts)], 0
    while pass_index <= num_passes or min(map(len, candidates)) < k:
        sampled = _sample_candidates(
            by_block,
            unpack,
            candidates,
            2 * k if pass_index else 1,
            f"{seed} {pass_index}",
        )
        if not any(sampled):
            break
        candidates, pass_index = [
            list(dict.fromkeys(old + new))
            for old, new in zip(candidates, sampled, strict=True)
        ], pass_index + 1
    weights = _compute_candidate_weights(by_block, unpack, candidates)
    rng = np.random.default_rng(seed)
    return Seeds(
        candidates,
        [
            _weighted_kmeans(*restart, k, rng)
            for restart in zip(candidates, weights, strict=True)
        ],
    )


def _sample_candidates(
    by_block: GroupedData,
    unpack: Callable,
    candidates: list[list[Vector]],
    count: int,
    salt: str,
) -> list[list]:
    """Sample up to ``count`` vectors per restart, weighted by squared distance to the nearest candidate.

    Each term gets an exponentially distributed key with its squared distance as the rate; the smallest keys are kept.
    """

    def sample_block(table: pa.Table) -> pa.Table:
        block, samples = unpack(table), []
        hashes = pd.util.hash_array(block.terms.to_numpy(zero_copy_only=False))
        for restart, vectors in enumerate(candidates):
            salted_hashes = pd.util.hash_array(
                hashes ^ pd.util.hash_array(np.array([f"{salt} {restart}"], object))
            )
            rates = (
                _find_nearest(block, vectors)[1]
                if vectors
                else np.ones(len(salted_hashes))
            )
            eligible = np.flatnonzero(rates > 0)
            sample_keys = (
                -np.log((salted_hashes[eligible] + 0.5) / 2**64) / rates[eligible]
            )
            selected = np.argsort(sample_keys)[:count]
            sampled = [block.vector(row) for row in eligible[selected]]
            columns = (
                np.full(len(sampled), restart),
                sample_keys[selected],
                block.terms.take(eligible[selected]),
            )
            samples.append(
                pa.table(
                    [*columns, pa.array(sampled, _VECTOR_ARROW_TYPE)],
                    ["start", "lot", "term", "vector"],
                )
            )
        return pa.concat_tables(samples)

    top_samples = top_n_per_key(
        by_block.applyInArrow(sample_block, _SAMPLE_SCHEMA),
        ["start"],
        ["lot", "term"],
        count,
        "place",
    )
    rows = sorted(top_samples.select("start", "place", "vector").collect())
    return [
        [tuple(map(tuple, row.vector)) for row in rows if row.start == restart]
        for restart in range(len(candidates))
    ]


def _compute_candidate_weights(
    by_block: GroupedData, unpack: Callable, candidates: list[list[Vector]]
) -> list[np.ndarray]:
    """Count the terms nearest to each candidate vector."""

    def count_nearest(table: pa.Table) -> pa.Table:
        block = unpack(table)
        counts = np.concatenate(
            [
                np.bincount(_find_nearest(block, vectors)[0], minlength=len(vectors))
                for vectors in candidates
            ]
        )
        return pa.table({"place": np.arange(len(counts)), "terms": counts})

    totals = (
        by_block.applyInArrow(count_nearest, "place bigint, terms bigint")
        .groupBy("place")
        .agg(F.sum("terms"))
        .collect()
    )
    return np.split(
        np.array([total for _, total in sorted(totals)], float),
        np.cumsum([*map(len, candidates)])[:-1],
    )


def _find_nearest(block: Block, vectors: list[Vector]) -> tuple[np.ndarray, np.ndarray]:
    nearest_indices = np.zeros(len(block.terms), int)
    min_distances = np.full(len(block.terms), np.inf)
    for index, distances in enumerate(map(block.distances, vectors)):
        nearest_indices[distances < min_distances] = index
        min_distances = np.minimum(min_distances, distances)
    return nearest_indices, min_distances


def _weighted_kmeans(
    vectors: list[Vector], weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted greedy k-means++, then Lloyd's algorithm until it converges or would leave a cluster empty."""
    points = pd.DataFrame(map(dict, vectors)).fillna(0).to_numpy(float)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    pairwise_dists = squared_distances(points)
    centroid_ids = [rng.choice(len(points), p=weights / weights.sum())]
    while len(centroid_ids) < min(k, len(points)):
        min_dists = pairwise_dists[centroid_ids].min(axis=0)
        trials = rng.choice(
            len(points),
            2 + int(np.log(k)),
            p=weights * min_dists / (weights @ min_dists),
        )
        centroid_ids.append(
            trials[(np.minimum(pairwise_dists[trials], min_dists) @ weights).argmin()]
        )
    labels = pairwise_dists[centroid_ids].argmin(axis=0)
    cost = np.inf
    while True:
        member_weights = (labels == np.arange(len(centroid_ids))[:, None]) * weights
        centroid_dists = squared_distances(
            member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        )
        if centroid_dists.min(axis=0) @ weights >= cost or len(
            set(centroid_dists.argmin(axis=0))
        ) < len(centroid_ids):
            return labels
        labels = centroid_dists.argmin(axis=0)
        cost = centroid_dists.min(axis=0) @ weights
