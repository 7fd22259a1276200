"""Exact Jaccard self-join of documents on word shingles, using the size-aware method of Deng, Tao and Li, 2018.

1. Documents with identical shingle sets are deduplicated into one set, identified by the lowest ``doc_id``.
2. A prefilter on the lowest hashes of each set eliminates most sets, which provably have no match.
3. The remaining sets are sorted rarest shingle first, so the prefixes of two matching sets must overlap. A *light*
   set, below a size boundary, enumerates the shingle pairs in its prefix; a *heavy* set is added to the inverted list
   of each prefix shingle. The boundary is chosen to minimize the estimated cost.
4. Each list is assigned to the cell of its most typical set, the anchor, so a set is shuffled once per cell rather than
   once per shingle. Cells are split into blocks of bounded size, in which lists are scanned and candidates verified.
5. For grouping, cross-block comparisons are made only for sets that were not connected to the anchor ("settled") within
   their own block. The cost of a large group of near duplicates is therefore linear in its size, not quadratic.
6. Those blocks are first compared using sketches of about one bit per shingle. A set's shingles are then shuffled only
   to the blocks that contain a candidate passing both the length filter and the sketch filter.

Shingles are compared by 64-bit hashes and sets by 128-bit fingerprints; nothing else is approximate.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from strataloom.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    ranges,
    sanitize_text,
)
from strataloom.llm.shingles import shingle_sets
from strataloom.llm.sketches import find_candidate_blocks
from strataloom.operators.components import label_connected_components
from strataloom.operators.relational import broadcast_if_small, deduplicate, lookup
from strataloom.runtime import store, store_with_count, store_with_metric, workspace

# The prefilter extends the shortest safe prefix by 1/N of the set size and requires correspondingly more matches.
_PREFILTER_MARGIN = 8
# Beyond this size a set would have several times more pairs than shingles.
_MAX_BOUNDARY = 256
# Shuffling one signature costs about as much as scanning this many entries of an inverted list inside a task.
_ENTRIES_PER_SIGNATURE = 64
# Target block size in shingles, and the fixed overhead that each set counts towards it.
_BLOCK_SHINGLES = 1 << 19
_SET_OVERHEAD = 4096
# An unsettled set may be replicated to every block of its cell, so a lower overhead packs many more sets per block.
_SHUFFLED_SET_OVERHEAD = 128
_SKETCH_BITS = 512
_VERIFIED_PAIRS_SCHEMA = "anchor bigint, src bigint, dst bigint, similarity double"


class Links(NamedTuple):
    """Join result: ``members(doc_id, n_shingles, set_id)`` and matching set ``pairs(left_id, right_id, similarity)``."""

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return the members with ``n_links``, the number of other documents each matches, including duplicates."""
        member_counts = self.members.groupBy("set_id").agg(
            F.count("*").alias("n_links")
        )
        symmetric_edges = self.pairs.selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (owner, set_id)"
        )
        match_counts = lookup(symmetric_edges, member_counts, "set_id").select(
            "owner", "n_links"
        )
        all_counts = member_counts.selectExpr("set_id", "n_links - 1 AS n_links").union(
            match_counts
        )
        totals = all_counts.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
        return lookup(self.members, totals, "set_id").select(
            *self.members.columns, "n_links"
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The comparison uses integer arithmetic, so a similarity exactly at the threshold matches. A text that is null or has
    no words has an empty set and matches nothing. Rows with a null id are excluded. Rows that share an id count as one
    document, using the text with the most shingles and breaking ties by highest hash. Empty input gives empty output.
    Long texts are not truncated, and other columns are ignored.
    """

    width: int = 5
    threshold: float = 0.8
    block_shingles: int = _BLOCK_SHINGLES
    boundary: int | None = None

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies above 0 and at most at 1."
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)``, labelling each connected component by its lowest ``doc_id``."""
        return self._groups(docs).select("doc_id", "n_shingles", "component_id")

    def links(self, docs: DataFrame) -> Links:
        """Return all matches between distinct sets. Unlike :meth:`groups`, this is quadratic in a dense group's size."""
        members, verified = self._join(docs, every_link=True)
        id_cols = least("src", "dst").alias("left_id"), greatest("src", "dst").alias(
            "right_id"
        )
        return Links(
            members.select("doc_id", "n_shingles", "set_id"),
            verified.select(*id_cols, "similarity").distinct(),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per group, the one with the lowest id, with all columns. Rows with a null id are all kept."""
        duplicates, count = store_with_count(
            self._groups(docs).filter("component_id != doc_id OR n_rows > 1")
        )
        rows = docs.select(
            "doc_id",
            xxhash64(sanitize_text()).alias("digest"),
            struct("*").alias("whole"),
        )
        unique_rows = rows.join(
            broadcast_if_small(duplicates.select("doc_id"), count),
            "doc_id",
            "left_anti",
        )
        canonical_docs = duplicates.filter("component_id = doc_id")
        if canonical_docs.isEmpty():
            return unique_rows.select("whole.*")
        deduped_rows = deduplicate(
            rows.join(canonical_docs, ["doc_id", "digest"], "left_semi"),
            ["doc_id"],
            ["digest"],
        )
        return unique_rows.union(deduped_rows).select("whole.*")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _groups(self, docs: DataFrame) -> DataFrame:
        members, edges = self._join(docs, every_link=False)
        labels = label_connected_components(edges.select("src", "dst")).toDF(
            "set_id", "label"
        )
        return members.join(labels, "set_id", "left").withColumn(
            "component_id", coalesce("label", "set_id")
        )

    def _join(self, docs: DataFrame, every_link: bool) -> tuple[DataFrame, DataFrame]:
        """Return each document's set, and either all matching pairs or enough edges to form the same components."""
        texts = docs.select(
            col("doc_id").cast("bigint"), sanitize_text().alias("text")
        ).filter("doc_id IS NOT NULL")
        texts = texts.withColumn("digest", xxhash64("text"))
        with workspace(docs.sparkSession, "jaccard") as work_dir:
            summarized = texts.select(
                "doc_id",
                "digest",
                _summarize_set(self.width, self._ratio).alias("outline"),
            )
            summaries = store(
                summarized.select("doc_id", "digest", "outline.*"),
                f"{work_dir}/outlines",
            )
            members = store(_build_set_members(summaries))
            candidates, count = store_with_count(
                _prefilter_sets(summaries, members), f"{work_dir}/suspects"
            )

            candidate_docs = texts.join(
                broadcast_if_small(candidates, 2 * count),
                ["doc_id", "digest"],
                "left_semi",
            )
            candidate_docs = deduplicate(candidate_docs, ["doc_id"], ["digest"])
            sets = store(
                candidate_docs.select(
                    col("doc_id").alias("set_id"), _shingles(self.width)
                ),
                f"{work_dir}/sets",
            )
            ranked = store(self._rarest_first(sets), f"{work_dir}/ranked")

            boundary = (
                self.cheapest_boundary(ranked)
                if self.boundary is None
                else self.boundary
            )
            cells, max_blocks = store_with_metric(
                self._cells(ranked, boundary), F.max("blocks"), f"{work_dir}/cells"
            )
            verified = store(
                self._verify(_within_block_tiles(cells), ranked, every_link)
            )
            if (max_blocks or 0) > 1:
                settled = verified.filter(
                    lit(not every_link) & (col("dst") == col("anchor"))
                )
                reassigned = self._deal_again(
                    cells, settled.select("anchor", col("src").alias("set_id"))
                )
                reassigned, count = store_with_count(reassigned, f"{work_dir}/dealt")
                if count:
                    tiles = _cross_block_tiles(
                        reassigned,
                        find_candidate_blocks(
                            reassigned.join(ranked, "set_id"), self._ratio, count
                        ),
                    )
                    verified = verified.union(
                        store(self._verify(tiles, ranked, every_link))
                    )
        return members, verified

    def _rarest_first(self, sets: DataFrame) -> DataFrame:
        """Reduce each set to its shared shingles, rarest first, and drop sets left with too few to match."""
        postings = sets.select(
            "set_id",
            F.size("shingles").alias("size"),
            explode("shingles").alias("shingle"),
        )
        frequencies = (
            postings.groupBy("shingle")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        sorted_shingles = sort_array(collect_list(struct("holders", "shingle"))).alias(
            "ordered"
        )
        ordered = (
            lookup(postings, frequencies, "shingle", "inner")
            .groupBy("set_id", "size")
            .agg(sorted_shingles)
        )
        min_overlap = expr(_ceil_fraction_sql("size", self._ratio))
        candidates = ordered.withColumns(
            {"least": min_overlap, "prefix": F.size("ordered") - min_overlap + 1}
        ).filter("prefix > 0")
        return candidates.selectExpr(
            "* EXCEPT (ordered)",
            "ordered.shingle AS shared",
            "aggregate(slice(ordered.holders, 1, prefix), 0D, (total, holders) -> total + holders) AS list_entries",
            "aggregate(ordered.holders, 0D, (total, holders) -> total + ln(holders)) / size AS typicality",
        )

    def cheapest_boundary(self, ranked: DataFrame) -> int:
        """Return the cheapest minimum size for heavy sets, given each set's ``size``, ``prefix`` and ``list_entries``.

        The cost covers the shingle pairs of light sets plus the list scans of all sets that could match a heavy set.
        """
        prefix = col("prefix").cast("double")
        costs_by_size = ranked.groupBy(least("size", lit(_MAX_BOUNDARY))).agg(
            F.sum(prefix * (prefix + 1) / 2),
            F.sum(prefix + col("list_entries") / _ENTRIES_PER_SIGNATURE),
        )
        light_costs, heavy_costs = np.zeros((2, _MAX_BOUNDARY + 1))
        for size, light_cost, heavy_cost in costs_by_size.collect():
            light_costs[size], heavy_costs[size] = light_cost, heavy_cost
        light_totals = np.cumsum(light_costs) - light_costs
        heavy_totals = np.cumsum(heavy_costs[::-1])[::-1]
        return int(
            np.argmin(
                light_totals
                + heavy_totals[_min_overlap(np.arange(_MAX_BOUNDARY + 1), self._ratio)]
            )
        )

    def _cells(self, ranked: DataFrame, boundary: int) -> DataFrame:
        """Assign sets to cells by signature, returning ``(anchor, set_id, weight, signatures, blocks)``.

        To match a set of equal or greater size, a set must share ``2t / (1 + t)`` of its shingles. One side of every
        match therefore has a shared signature in a shorter prefix, and inverted lists with no such posting are pruned.
        This eliminates the many documents that share a long passage but otherwise differ.
        """
        pairs_sql = """flatten(transform(slice(shared, 2, prefix), (second, i) ->
            transform(slice(shared, 1, i + 1), first -> (xxhash64(first, second) AS signature, i AS place))))"""
        singles_sql = "transform(slice(shared, 1, prefix), (shingle, i) -> (shingle AS signature, i AS place))"
        # Very small sets can match on a single shingle, which yields no pair signature.
        needs_list_scan = f"size >= {_min_overlap(boundary, self._ratio)} OR least < 2"
        overlap_ratio = 2 * self._ratio / (1 + self._ratio)
        postings = ranked.selectExpr(
            "set_id",
            "typicality",
            f"least + prefix + {_SET_OVERHEAD} AS weight",
            f"least + prefix - {_ceil_fraction_sql('size', overlap_ratio)} AS short_prefix",
            f"inline(concat(if(size < {boundary}, {pairs_sql}, array()), if({needs_list_scan}, {singles_sql}, array())))",
        )
        anchor = F.min(struct(-col("typicality"), "set_id"))["set_id"].alias("anchor")
        may_link = expr("count(*) > 1 AND bool_or(place < short_prefix) AS may_link")
        signature_anchors = (
            postings.groupBy("signature").agg(anchor, may_link).filter("may_link")
        )
        grouped = lookup(postings, signature_anchors, "signature", "inner").groupBy(
            "anchor", "set_id", "weight"
        )
        cells = grouped.agg(collect_list("signature").alias("signatures"))
        num_blocks = ceil(F.sum("weight") / self.block_shingles).alias("blocks")
        return lookup(cells, cells.groupBy("anchor").agg(num_blocks), "anchor")

    def _deal_again(self, cells: DataFrame, settled: DataFrame) -> DataFrame:
        """Reassign sets in large cells with unsettled sets, giving each its ``own`` block and the ``last`` to compare.

        Blocks of unsettled sets are numbered first, and two settled sets are never compared.
        """
        large_cells = cells.filter("blocks > 1 AND set_id != anchor")
        large_cells = large_cells.withColumn(
            "weight", col("weight") - _SET_OVERHEAD + _SHUFFLED_SET_OVERHEAD
        )
        flagged = large_cells.join(
            settled.withColumn("settled", lit(True)), ["anchor", "set_id"], "left"
        ).fillna(False)
        block_counts = flagged.groupBy("anchor").agg(
            expr(
                f"ceil(sum(if(settled, 0, weight)) / {self.block_shingles}) AS open_blocks"
            ),
            expr(
                f"ceil(sum(if(settled, weight, 0)) / {self.block_shingles}) AS settled_blocks"
            ),
            expr("ceil(sum(weight) / count(*) / 64) AS sketch_words"),
        )
        return lookup(
            flagged, block_counts.filter("open_blocks > 0"), "anchor", "inner"
        ).selectExpr(
            "anchor",
            "set_id",
            "signatures",
            "settled",
            "sketch_words",
            "if(settled, open_blocks, 0) + pmod(hash(set_id), if(settled, settled_blocks, open_blocks)) AS own",
            "open_blocks + if(settled, 0, settled_blocks) - 1 AS last",
        )

    def _verify(
        self, tiles: DataFrame, ranked: DataFrame, every_link: bool
    ) -> DataFrame:
        ratio = self._ratio
        with_sets = tiles.join(ranked.select("set_id", "size", "shared"), "set_id")
        grouped = with_sets.groupBy("anchor", "probing_block", "listed_block")
        return grouped.applyInArrow(
            lambda tile: _scan_tile(tile, ratio, every_link), _VERIFIED_PAIRS_SCHEMA
        )


def _min_overlap(size: np.ndarray | int, ratio: Fraction) -> np.ndarray | int:
    """Return the minimum overlap a set of this size needs to match, which is also the minimum size of a match."""
    return -(-size * ratio.numerator // ratio.denominator)


def _ceil_fraction_sql(column: str, fraction: Fraction) -> str:
    return f"int(({column} * {fraction.numerator}L + {fraction.denominator - 1}) DIV {fraction.denominator})"


def _summarize_set(width: int, ratio: Fraction) -> Column:
    """Return a struct of a set's size, fingerprint, lowest hashes and how many of those a matching set may lack.

    The j-th lowest shingle shared by two matching sets is among the lowest ``size - min_overlap + j`` of each.
    """

    def summarize(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, width)
        sizes = np.diff(offsets)
        min_overlaps = _min_overlap(sizes, ratio)
        prefix_lengths = np.minimum(
            sizes, sizes - min_overlaps + 1 + sizes // _PREFILTER_MARGIN
        )
        fingerprints = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(hashes, offsets[1:-1])
        ]
        fields = {
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "lowest": to_list_array(
                hashes[ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
            "most_unmatched": prefix_lengths - 1 - min_overlaps // _PREFILTER_MARGIN,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_texts(
        summarize,
        "n_shingles bigint, fingerprint binary, lowest array<bigint>, most_unmatched bigint",
    )


def _shingles(width: int) -> Column:
    return map_texts(
        lambda texts: to_list_array(*shingle_sets(texts, width)), "array<bigint>"
    ).alias("shingles")


def _build_set_members(summaries: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest, n_rows, n_shingles, set_id)`` with one row per ``doc_id``."""
    longest_version = F.max(struct("n_shingles", "digest", "fingerprint")).alias(
        "counted"
    )
    documents = summaries.groupBy("doc_id").agg(
        longest_version, F.count("*").alias("n_rows")
    )
    documents = documents.select("doc_id", "n_rows", "counted.*")
    sets = (
        documents.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("set_id"))
    )
    set_id = coalesce("set_id", "doc_id").alias("set_id")
    return lookup(documents, sets, "fingerprint").select(
        "doc_id", "digest", "n_rows", "n_shingles", set_id
    )


def _prefilter_sets(summaries: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest)`` for sets with enough of their lowest hashes among those of other sets to match."""
    sets = summaries.join(
        members.filter("doc_id = set_id AND n_shingles > 0"),
        ["doc_id", "digest"],
        "left_semi",
    )
    postings = sets.select("doc_id", explode("lowest").alias("shingle"))
    id_bounds = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    unmatched_counts = (
        id_bounds.filter("doc_id = last")
        .groupBy("doc_id")
        .agg(F.count("*").alias("unmatched"))
    )
    with_counts = sets.join(unmatched_counts, "doc_id", "left")
    return (
        with_counts.filter("coalesce(unmatched, 0) <= most_unmatched")
        .select("doc_id", "digest")
        .distinct()
    )


def _within_block_tiles(cells: DataFrame) -> DataFrame:
    """Build one tile per block of a cell, replicating the anchor to each."""
    block_sql = "explode(if(set_id = anchor, sequence(0, blocks - 1), array(pmod(xxhash64(set_id), blocks))))"
    assignments = cells.selectExpr(
        "*", "set_id = anchor AS settled", f"{block_sql} AS listed_block"
    )
    return assignments.selectExpr(
        "*", "listed_block AS probing_block", "true AS probes", "true AS is_listed"
    )


def _cross_block_tiles(
    assignments: DataFrame, candidate_blocks: DataFrame
) -> DataFrame:
    """Build one tile per pair of blocks in a cell, containing the sets of each that have a candidate in the other."""
    return assignments.join(candidate_blocks, ["anchor", "set_id"]).selectExpr(
        "anchor",
        "set_id",
        "signatures",
        "settled",
        "least(own, other) AS probing_block",
        "greatest(own, other) AS listed_block",
        "own <= other AS probes",
        "own >= other AS is_listed",
    )


def _scan_tile(tile: pa.Table, ratio: Fraction, every_link: bool) -> pa.Table:
    """Scan the inverted lists of each probing set's signatures and verify the candidates.

    Return either all matching pairs or an edge from each set to its component's root; the latter skips comparing sets
    that are already connected. The anchor is the root of the settled sets. The Hamming distance between two sketches is
    a lower bound on the sets' symmetric difference, which prunes most candidates before their shingles are read.
    """
    anchor = tile["anchor"][0].as_py()
    ids = tile["set_id"].to_numpy()
    sizes = tile["size"].to_numpy().astype(np.int64)
    shingles = _Rows.of_codes(tile["shared"])
    signatures = _Rows.of_codes(tile["signatures"])
    inverted_index = signatures.inverted()
    sketches = shingles.parities()
    unshared = sizes - np.diff(shingles.offsets)
    is_listed = tile["is_listed"].to_numpy().copy()
    roots = np.where(tile["settled"].to_numpy(), anchor, ids)
    in_probe = np.zeros(len(shingles.values), bool)
    links = [(ids[:0], ids[:0], np.zeros(0))]

    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        is_listed[probe] = False
        is_eligible = is_listed if every_link else is_listed & (roots != roots[probe])
        if not is_eligible.any():
            continue
        shares_signature = (
            np.bincount(
                inverted_index.gather(signatures.row(probe))[0], minlength=len(ids)
            )
            > 0
        )
        candidates = np.flatnonzero(is_eligible & shares_signature)
        min_diff = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        min_diff = min_diff + unshared[candidates] + unshared[probe]
        total_size = sizes[candidates] + sizes[probe]
        candidates = candidates[
            (total_size - min_diff) * ratio.denominator
            >= (total_size + min_diff) * ratio.numerator
        ]
        candidate_shingles, offsets = shingles.gather(candidates)
        in_probe[shingles.row(probe)] = True
        overlaps = np.add.reduceat(
            in_probe[candidate_shingles], offsets[:-1], dtype=np.int64
        )
        in_probe[shingles.row(probe)] = False
        unions = sizes[probe] + sizes[candidates] - overlaps
        is_match = overlaps * ratio.denominator >= unions * ratio.numerator
        matches = candidates[is_match]
        if every_link:
            links.append(
                (
                    np.full(len(matches), ids[probe]),
                    ids[matches],
                    (overlaps / unions)[is_match],
                )
            )
        elif len(matches):
            roots_to_merge = roots[[probe, *matches]]
            roots[np.isin(roots, roots_to_merge)] = (
                anchor if anchor in roots_to_merge else roots_to_merge.min()
            )

    if not every_link:
        links.append(
            (
                ids[roots != ids],
                roots[roots != ids],
                np.full(np.count_nonzero(roots != ids), np.nan),
            )
        )
    src, dst, similarity = map(np.concatenate, zip(*links, strict=True))
    return pa.table(
        {
            "anchor": np.full(len(src), anchor),
            "src": src,
            "dst": dst,
            "similarity": similarity,
        }
    )


class _Rows(NamedTuple):
    """A ragged array of small integers, stored as flat values and row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_codes(cls, lists: pa.ChunkedArray) -> "_Rows":
        combined = lists.combine_chunks()
        codes = combined.flatten().dictionary_encode().indices.to_numpy()
        return cls(
            codes.astype(np.intp),
            lengths_to_offsets(combined.value_lengths().to_numpy()),
        )

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def gather(self, indexes: np.ndarray) -> "_Rows":
        lengths = self.offsets[indexes + 1] - self.offsets[indexes]
        return _Rows(
            self.values[ranges(self.offsets[indexes], lengths)],
            lengths_to_offsets(lengths),
        )

    def inverted(self) -> "_Rows":
        row_ids = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        return _Rows(
            row_ids[np.argsort(self.values)],
            lengths_to_offsets(np.bincount(self.values)),
        )

    def parities(self) -> np.ndarray:
        """Return a parity sketch per row: bit i is set if an odd number of its values are i modulo ``_SKETCH_BITS``."""
        num_rows = len(self.offsets) - 1
        bit_indexes = (
            np.repeat(np.arange(num_rows) * _SKETCH_BITS, np.diff(self.offsets))
            + self.values % _SKETCH_BITS
        )
        is_odd = (
            np.bincount(bit_indexes, minlength=num_rows * _SKETCH_BITS).astype(np.uint8)
            & 1
        )
        return np.packbits(is_odd).view(np.uint64).reshape(num_rows, -1)
