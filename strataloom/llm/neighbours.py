"""Approximate maximum inner product search using collision counting (Gan et al., 2012; Huang et al., 2015).

Vectors are partitioned into regions, and large regions are hash-sharded by id so that duplicate vectors are evenly
distributed. Each task indexes one shard and processes one block of the queries routed to it. A query first probes one
shard of its most promising region. The k-th best score found there becomes its minimum score (``floor``): it then
probes only regions that could reach that score, at the single radius the score implies. Results are merged into a
top-k list per query.

Within a shard, vectors are augmented with an extra coordinate to equalize their norms, which reduces maximum inner
product search to nearest neighbour search (Neyshabur and Srebro, 2015). Vectors are sorted along each of many random
projections. For a given radius, a vector collides with a query on a projection if it falls in a window centred on the
query, and it is scored exactly once it reaches the collision threshold. Virtual rehashing widens the windows without
rebuilding the index until the radius reaches the distance to the k-th result.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    nvl,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from strataloom.llm.regions import Regions
from strataloom.operators.relational import deduplicate, top_n_per_key, lookup
from strataloom.runtime import run_concurrently, store, store_with_metric

# Window half-width as a multiple of the radius. Collisions best separate near and far vectors around this value.
_HALF_WIDTH = 1.2
_GROWTH_FACTOR = 1.25
_PAGES = 128
_QUERIES_PER_BATCH = 64
_PARTITIONS_PER_TILE = 7
_MAX_PARTITIONS = 200_000
_SHARD_KEYS = ["width", "region", "shard"]


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Each true neighbour is found with probability about ``recall`` or higher on any dataset.

    More ``projections`` increase the cost of collision counting but leave fewer candidates to verify. ``shard_rows``
    vectors and ``block_rows`` queries bound the memory per task. There is one region per ``region_rows`` vectors, up to
    ``most_regions``.
    """

    recall: float = 0.92
    projections: int = 128
    shard_rows: int = 16_384
    block_rows: int = 16_384
    seed: int = 7
    region_rows: int = 4_096
    most_regions: int = 4_096

    @property
    def collision_threshold(self) -> int:
        """The collision count that a vector exactly at the search radius reaches with probability ``recall``."""
        probability = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
        stddev = math.sqrt(self.projections * probability * (1 - probability))
        return max(
            1,
            math.floor(
                self.projections * probability
                - NormalDist().inv_cdf(self.recall) * stddev
            ),
        )


DEFAULT_SETTINGS = SearchSettings()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``count`` matches, or all if there are fewer.

    Both inputs have columns ``(vec_id, embedding)``, and a query never matches its own id. Scores are double-precision
    inner products, with ties broken by the smaller ``vec_id``. Rows are dropped if the id or vector is null, the vector
    is empty or zero, or any component is null or non-finite. Rows are deduplicated by id, keeping the vector that sorts
    first. Only vectors of the same dimension are compared. The result is empty if either input is empty. Other columns
    are ignored.
    """
    if count < 1:
        raise ValueError("At least one neighbour must be asked for.")
    vector_df, query_df = run_concurrently(
        vectors.sparkSession,
        lambda: _prepare_vectors(vectors),
        lambda: _prepare_vectors(queries),
    )
    regions = Regions.around(
        vector_df, min(vector_df.count() // settings.region_rows, settings.most_regions)
    )
    sizes = regions.vectors.groupBy("width", "region").agg(
        ceil(F.count("*") / settings.shard_rows).alias("shards")
    )
    sizes = store(sizes)
    shard_id = pmod(xxhash64("vec_id"), "shards")
    sharded = regions.vectors.join(sizes, ["width", "region"]).withColumn(
        "shard", shard_id
    )

    initial_region = regions.most_promising(least_size=count + 1)
    initial_probes = store(
        query_df.withColumn("region", initial_region).join(sizes, ["width", "region"])
    )
    initial_probes = initial_probes.withColumns(
        {"shard": shard_id, "floor": lit(-math.inf)}
    )
    initial_hits = store(_search_shards(sharded, initial_probes, count, settings))

    kth_score = when(F.count("*") == count, F.min("score")).alias("last")
    min_scores = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
    bounded_queries = initial_probes.join(min_scores, "vec_id", "left").select(
        "vec_id",
        "embedding",
        "width",
        struct("region", "shard").alias("home"),
        nvl("last", "floor").alias("floor"),
    )
    routed_queries = bounded_queries.withColumn(
        "regions", regions.reaching(col("floor"))
    )
    probes = (
        store(routed_queries)
        .withColumn("region", explode("regions"))
        .join(sizes, ["width", "region"])
    )
    probes = probes.withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
    hits = initial_hits.union(
        _search_shards(
            sharded, probes.filter("struct(region, shard) != home"), count, settings
        )
    )
    ranked = top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], count, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_shards(
    sharded: DataFrame, probes: DataFrame, count: int, settings: SearchSettings
) -> DataFrame:
    """Return ``(query_id, vec_id, score)`` for the top matches scoring at least ``floor``, per query and shard."""
    grid = probes.groupBy(_SHARD_KEYS).agg(
        ceil(F.count("*") / settings.block_rows).alias("blocks")
    )
    grid, tile_count = store_with_metric(grid, F.sum("blocks"))
    columns = [*_SHARD_KEYS, "vec_id", "embedding"]
    vectors = lookup(sharded, grid, _SHARD_KEYS, "inner")
    vectors = vectors.selectExpr(
        *columns, "double(NULL) AS floor", "explode(sequence(0, blocks - 1)) AS block"
    )
    queries = lookup(probes, grid, _SHARD_KEYS, "inner").selectExpr(
        *columns, "floor", "pmod(hash(vec_id), blocks) AS block"
    )
    # Tiles are small but compute-heavy, so set the partition count explicitly to stop Spark coalescing them by size.
    tile_keys = [*_SHARD_KEYS, "block"]
    num_partitions = min(_PARTITIONS_PER_TILE * (tile_count or 1), _MAX_PARTITIONS)
    return (
        vectors.union(queries)
        .repartition(num_partitions, *tile_keys)
        .groupBy(tile_keys)
        .applyInArrow(
            lambda tile: _search_tile(tile, count, settings),
            "query_id bigint, vec_id bigint, score double",
        )
    )


def _search_tile(tile: pa.Table, count: int, settings: SearchSettings) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    min_scores = tile["floor"].to_numpy()
    is_query = tile["floor"].is_valid().to_numpy()
    matrix = (
        tile["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    results = [(ids[:0], ids[:0], np.zeros(0))]
    if is_query.any() and not is_query.all():
        index = ShardIndex(ids[~is_query], matrix[~is_query], settings)
        for rows in np.array_split(
            np.flatnonzero(is_query), math.ceil(is_query.sum() / _QUERIES_PER_BATCH)
        ):
            hits = zip(
                ids[rows],
                index.search(ids[rows], matrix[rows], count, min_scores[rows]),
                strict=True,
            )
            results += [
                (np.full(len(vec_ids), query_id), vec_ids, scores)
                for query_id, (vec_ids, scores) in hits
            ]
    return pa.table(
        [*map(np.concatenate, zip(*results, strict=True))],
        ["query_id", "vec_id", "score"],
    )


class ShardIndex:
    """An index of sorted random projections for one shard. Input vectors must be in ascending id order.

    Each sorted projection is split into pages, with a prefix bitmap of all vectors before each page. A page-aligned
    window is then the difference of two bitmaps, and collisions are counted for 64 vectors per machine word.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: SearchSettings):
        self._ids = ids
        self._vectors = vectors
        self._threshold = settings.collision_threshold
        self.verified_count = 0
        self._longest = _l2_norms(vectors).max()
        scaled = vectors / self._longest
        self._lifted = np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        )
        self._centre = self._lifted.mean(axis=0)
        self._directions = _random_directions(
            settings.projections, self._lifted.shape[1], settings.seed
        )

        projected = self._directions @ self._lifted.T
        order = np.argsort(projected, axis=1)
        page_by_rank = np.arange(len(ids)) // math.ceil(len(ids) / _PAGES)
        page_starts = np.flatnonzero(np.diff(page_by_rank, prepend=-1))
        self._page_lows = np.take_along_axis(projected, order[:, page_starts], axis=1)
        self._page_highs = np.take_along_axis(
            projected, order[:, np.roll(page_starts, -1) - 1], axis=1
        )
        pages = np.zeros(
            (len(order), len(page_starts) + 1, math.ceil(len(ids) / 64)), "<u8"
        )
        for bitmaps, rows in zip(pages, order, strict=True):
            np.add.at(
                bitmaps,
                (page_by_rank + 1, rows >> 6),
                np.uint64(1) << (rows & 63).astype(np.uint64),
            )
        self._before_page = np.bitwise_or.accumulate(pages, axis=1, out=pages)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        count: int,
        min_scores: np.ndarray | float = -np.inf,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top ids and scores, highest score first, excluding any below its minimum score."""
        norms, min_scores = _l2_norms(queries), np.broadcast_to(
            min_scores, len(queries)
        )
        unit_queries = np.pad(queries / norms[:, None], [(0, 0), (0, 1)])
        has_min_score = np.isfinite(min_scores)
        max_radii = np.where(
            has_min_score,
            _cosine_to_distance(min_scores / norms / self._longest),
            np.inf,
        )
        radii = np.maximum(
            np.where(
                has_min_score,
                max_radii,
                _cosine_to_distance(unit_queries @ self._centre) / 2,
            ),
            1e-3,
        )
        is_verified = query_ids[:, None] == self._ids
        top_k = [(np.zeros(0, np.intp), np.zeros(0))] * len(queries)
        active = np.arange(len(queries))
        while len(active):
            for i, is_candidate in zip(
                active, self._frequent(unit_queries[active], radii[active]), strict=True
            ):
                new_rows = np.flatnonzero(is_candidate & ~is_verified[i])
                is_verified[i, new_rows] = True
                top_k[i] = self._verify(queries[i], new_rows, top_k[i], count)
                if is_verified[i].all():
                    max_radii[i] = 0
                elif len(top_k[i][0]) == count:
                    max_radii[i] = _cosine_to_distance(
                        self._lifted[top_k[i][0][-1]] @ unit_queries[i]
                    )
            active = active[max_radii[active] > radii[active]]
            radii = np.minimum(radii * _GROWTH_FACTOR, max_radii)
        masks = (
            ~(scores < min_score)
            for (_, scores), min_score in zip(top_k, min_scores, strict=True)
        )
        return [
            (self._ids[rows[mask]], scores[mask])
            for (rows, scores), mask in zip(top_k, masks, strict=True)
        ]

    def _frequent(self, unit_queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a mask per query of the vectors that reach the collision threshold.

        The counters are bit-sliced (one bitmap per bit) and initialized to overflow exactly at the threshold.
        """
        zeros = np.zeros((len(unit_queries), self._before_page.shape[2]), "<u8")
        carries = self._windows(unit_queries, _HALF_WIDTH * radii)
        for bit in range(self._threshold.bit_length()):
            carries = _carry_save_add(
                ~zeros if -self._threshold >> bit & 1 else zeros.copy(), carries
            )
        overflow = functools.reduce(np.bitwise_or, carries)
        return np.unpackbits(
            overflow.view(np.uint8), axis=1, count=len(self._ids), bitorder="little"
        ).view(bool)

    def _windows(
        self, unit_queries: np.ndarray, half_widths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each projection, yield one bitmap per query marking the vectors in that query's window."""
        for direction, centres in enumerate(self._directions @ unit_queries.T):
            start = np.searchsorted(
                self._page_highs[direction], centres - half_widths, "left"
            )
            end = np.searchsorted(
                self._page_lows[direction], centres + half_widths, "right"
            )
            yield self._before_page[direction, start] ^ self._before_page[
                direction, end
            ]

    def _verify(
        self, query: np.ndarray, new_rows: np.ndarray, top_k: tuple, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score new candidates and merge them into the current top k.

        Each row is summed separately so that identical vectors get identical scores.
        """
        self.verified_count += len(new_rows)
        rows = np.append(top_k[0], new_rows)
        scores = np.append(
            top_k[1], np.einsum("ij,j->i", self._vectors[new_rows], query)
        )
        if len(rows) > count:
            meets_cutoff = ~(scores < np.partition(scores, -count)[-count])
            rows = rows[meets_cutoff]
            scores = scores[meets_cutoff]
        order = np.lexsort((rows, -scores))[:count]
        return rows[order], scores[order]


def _carry_save_add(
    bit_slice: np.ndarray, bitmaps: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Add bitmaps in pairs to one bit slice of the counters, in place, and yield the carries."""
    for left, right in itertools.zip_longest(bitmaps, bitmaps, fillvalue=np.uint64(0)):
        partial_sum = left ^ right
        yield left & right | bit_slice & partial_sum
        bit_slice ^= partial_sum


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = typed.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return store(
        deduplicate(valid, ["vec_id"], ["embedding"]).withColumn(
            "width", size("embedding")
        )
    )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute each row's L2 norm, scaling the components first to avoid overflow and underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def _random_directions(count: int, width: int, seed: int) -> np.ndarray:
    """Sample Gaussian projection directions, orthogonalized in blocks.

    Orthogonalization preserves each direction's distribution and reduces the variance of the total collision count.
    """
    rng = np.random.default_rng(seed)
    blocks = [
        np.linalg.qr(rng.normal(size=(width, min(width, count))))[0].T
        for _ in range(0, count, width)
    ]
    return np.concatenate(blocks)[:count] * np.sqrt(rng.chisquare(width, (count, 1)))
