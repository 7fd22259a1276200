"""Token alignment between two tokenizers, for transferring labels or embeddings between models.

Both tokenizers encode the same bytes: the text with a leading space. A *group* ends at every token boundary that they
share. Two tokens are *linked* if their byte spans overlap or, optionally, if they are in the same group. The document
frequency of each linked id pair gives a translation table between the vocabularies.

Texts and tokens are never shuffled or persisted: counting and scoring each take a single pass over the texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    size,
    struct,
    xxhash64,
)

from strataloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    rebatch,
    sanitize_text,
)
from strataloom.llm.sparse import Incidence
from strataloom.llm.token_links import OVERLAP, SHARED_GROUP, Alignment, TokenizerPair
from strataloom.llm.tokenizing import read_vocabulary
from strataloom.runtime import store

MAX_BROADCAST_PAIRS = 1_000_000

_LINKS_SCHEMA = """doc_id bigint, a_ids array<int>, b_ids array<int>, a_groups array<int>, b_groups array<int>,
    links array<struct<a: int, b: int>>"""
_SCORES_SCHEMA = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint,
    groups string, rare array<struct<pair: bigint, links: bigint>>"""

BatchTransform = Callable[[TokenizerPair, pa.Table], Iterator[dict]]


class TokenAligner:
    """Aligns the byte-level ``tokenizers`` vocabulary in ``a_file`` with the SentencePiece model in ``b_file``.

    Null and empty texts produce no tokens, nor do texts that fail to round-trip exactly through both tokenizers, such
    as those containing U+2581. Special token strings are treated as plain text. Each row gets its own result and counts
    as a document, even if its id is null or it is a duplicate. Empty input gives empty output. Long texts are not
    truncated, and extra columns are ignored.
    """

    def __init__(
        self, spark: SparkSession, a_file: str, b_file: str, link_mode: str = OVERLAP
    ):
        if link_mode not in (OVERLAP, SHARED_GROUP):
            raise ValueError(f"Tokens are linked by {OVERLAP!r} or {SHARED_GROUP!r}.")
        self._tokenizers = spark.sparkContext.broadcast(
            TokenizerPair(read_vocabulary(a_file), read_vocabulary(b_file))
        )
        self._linking = link_mode

    def align(self, docs_df: DataFrame) -> DataFrame:
        """Return token ids, groups and linked positions as ``(doc_id, a_ids, b_ids, a_groups, b_groups, links)``.

        Group indices and token positions are zero-based within each document.
        """
        link_mode = self._linking

        def align_batch(tokenizers: TokenizerPair, batch: pa.Table) -> Iterator[dict]:
            word_ids, slices = tokenizers.split(batch["text"])
            for rows, doc_words in slices:
                selected_ids = (side.take(doc_words.columns) for side in word_ids)
                ids = (
                    to_list_array(
                        side.values, side.offsets.to_numpy()[doc_words.starts]
                    )
                    for side in selected_ids
                )
                yield {
                    "doc_id": batch["doc_id"][rows].combine_chunks(),
                    **_to_list_arrays(tokenizers.align(*ids, link_mode)),
                }

        return self._map_slabs(docs_df, align_batch, _LINKS_SCHEMA)

    def count_pairs(self, docs_df: DataFrame, folder: str | None = None) -> DataFrame:
        """Persist and return the translation table ``(a_id, b_id, documents, is_best)`` of all linked id pairs.

        ``is_best`` flags the pair with the highest document frequency for each A id, including ties.
        """
        link_mode = self._linking

        def count_batch(tokenizers: TokenizerPair, batch: pa.Table) -> Iterator[dict]:
            word_ids, slices = tokenizers.split(batch["text"])
            pairs, pairs_by_word = _pairs_by_text(
                tokenizers.align(*word_ids, link_mode)
            )
            doc_counts = np.zeros(len(pairs), np.int64)
            for _, doc_words in slices:
                doc_counts += np.bincount(
                    doc_words.times(pairs_by_word)[0].columns, minlength=len(pairs)
                )
            yield {
                "pair": pairs[doc_counts > 0],
                "documents": doc_counts[doc_counts > 0],
            }

        partial_counts_df = self._map_slabs(
            docs_df, count_batch, "pair bigint, documents bigint"
        )
        counts_df = partial_counts_df.groupBy("pair").agg(
            F.sum("documents").alias("documents")
        )
        counts_df = counts_df.selectExpr(
            "int(shiftright(pair, 32)) AS a_id",
            "int(pair & 4294967295) AS b_id",
            "documents",
        )
        # Each A id has at most one row per B id, so window partitions are bounded by the vocabulary size.
        is_best = col("documents") == F.max("documents").over(
            Window.partitionBy("a_id")
        )
        return store(counts_df.withColumn("is_best", is_best), folder)

    def score(
        self,
        docs_df: DataFrame,
        counts_df: DataFrame,
        transform_groups: Callable[[Column], Column] = lambda groups: groups,
        most_broadcast: int = MAX_BROADCAST_PAIRS,
    ) -> DataFrame:
        """Score documents by link frequency: ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``.

        ``n_best`` counts the links flagged as best in ``counts_df``, the output of :meth:`count_pairs`. ``count_sum``
        sums the document frequencies of all links; unmatched pairs contribute zero. ``groups`` is ``transform_groups``
        applied to a string of the form ``a1,a2|b1;a3|b2,b3``, which is empty for a document with no tokens.

        Up to ``most_broadcast`` of the most frequent pairs are broadcast for a map-side lookup. The rest go through a
        shuffle join, where they are too rare to cause skew.
        """
        link_mode = self._linking
        counts_df = counts_df.selectExpr(
            "shiftleft(bigint(a_id), 32) + b_id AS pair",
            "documents",
            "int(is_best) AS best",
        )
        frequent_pairs = docs_df.sparkSession.sparkContext.broadcast(
            _most_frequent_pairs(counts_df, most_broadcast)
        )

        def score_batch(tokenizers: TokenizerPair, batch: pa.Table) -> Iterator[dict]:
            word_ids, slices = tokenizers.split(batch["text"])
            alignment = tokenizers.align(*word_ids, link_mode)
            pairs, pairs_by_word = _pairs_by_text(alignment)
            pair_stats = frequent_pairs.value.take(
                pc.index_in(pairs, frequent_pairs.value["pair"])
            )
            is_rare = pair_stats["pair"].is_null().to_numpy()[pairs_by_word.columns]
            rare_by_word = Incidence(
                lengths_to_offsets(is_rare)[pairs_by_word.starts],
                pairs_by_word.columns[is_rare],
                len(pairs),
            )
            word_metrics = {
                "n_a": alignment.a.value_lengths().to_numpy(),
                "n_b": alignment.b.value_lengths().to_numpy(),
                "n_groups": np.diff(alignment.group_offsets()),
                "n_links": np.diff(pairs_by_word.starts),
                "n_best": pairs_by_word.times_vector(
                    pair_stats["best"].fill_null(0).to_numpy()
                ),
                "count_sum": pairs_by_word.times_vector(
                    pair_stats["documents"].fill_null(0).to_numpy()
                ),
            }
            groups = alignment.spelt_groups()
            for rows, doc_words in slices:
                rare_by_doc, link_counts = doc_words.times(rare_by_word)
                yield {
                    "doc_id": batch["doc_id"][rows].combine_chunks(),
                    **{
                        name: doc_words.times_vector(values)
                        for name, values in word_metrics.items()
                    },
                    "groups": pc.binary_join(
                        to_list_array(groups.take(doc_words.columns), doc_words.starts),
                        ";",
                    ),
                    "rare": to_list_array(
                        _to_struct_array(
                            pair=pairs[rare_by_doc.columns], links=link_counts
                        ),
                        rare_by_doc.starts,
                    ),
                }

        scores_df = self._map_slabs(docs_df, score_batch, _SCORES_SCHEMA).withColumn(
            "groups", transform_groups(col("groups"))
        )
        return _add_rare_pairs(store(scores_df), counts_df)

    def _map_slabs(
        self, docs_df: DataFrame, transform: BatchTransform, schema: str
    ) -> DataFrame:
        tokenizers = self._tokenizers

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches):
                yield from map(pa.record_batch, transform(tokenizers.value, batch))

        return docs_df.select(
            col("doc_id").cast("bigint"), sanitize_text().alias("text")
        ).mapInArrow(process_partition, schema)


def _most_frequent_pairs(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect frequent pairs, using the lowest power-of-two document count cutoff that yields at most ``limit``."""
    bit_length = length(F.bin("documents"))
    histogram = dict(counts_df.groupBy(bit_length).count().collect())
    min_bits = next(
        cutoff
        for cutoff in range(2, 65)
        if sum(count for bits, count in histogram.items() if bits >= cutoff) <= limit
    )
    return counts_df.filter(bit_length >= min_bits).toArrow().combine_chunks()


def _add_rare_pairs(scores_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add rare pair contributions to the scores, deduplicating on id and rare pairs to avoid double counting."""
    keyed_df = scores_df.withColumn(
        "key", struct("doc_id", xxhash64("rare").alias("digest"))
    )
    rare_df = (
        keyed_df.filter(size("rare") > 0)
        .select("key", "rare")
        .distinct()
        .select("key", inline("rare"))
    )
    rare_scores = rare_df.join(counts_df, "pair").groupBy("key")
    rare_scores = rare_scores.agg(
        expr("sum(links * best) AS rare_n_best"),
        expr("sum(links * documents) AS rare_count_sum"),
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0))
        for name in ("n_best", "count_sum")
    }
    return (
        keyed_df.join(rare_scores, "key", "left")
        .withColumns(totals)
        .select(scores_df.drop("rare").columns)
    )


def _pairs_by_text(alignment: Alignment) -> tuple[np.ndarray, Incidence]:
    """Return the distinct id pairs and a sparse text-by-pair matrix with one entry per link."""
    pairs = pa.array(alignment.linked_pairs()).dictionary_encode()
    distinct_pairs = pairs.dictionary.to_numpy()
    return distinct_pairs, Incidence(
        alignment.link_offsets(), pairs.indices.to_numpy(), len(distinct_pairs)
    )


def _to_list_arrays(alignment: Alignment) -> dict[str, pa.Array]:
    def to_local_indices(
        indices: np.ndarray, offsets: np.ndarray, base_offsets: np.ndarray
    ) -> np.ndarray:
        return (indices - np.repeat(base_offsets[:-1], np.diff(offsets))).astype(
            np.int32
        )

    a_offsets = alignment.a.offsets.to_numpy()
    b_offsets = alignment.b.offsets.to_numpy()
    group_offsets = alignment.group_offsets()
    link_offsets = alignment.link_offsets()
    positions = _to_struct_array(
        a=to_local_indices(alignment.links.rows(), link_offsets, a_offsets),
        b=to_local_indices(alignment.links.columns, link_offsets, b_offsets),
    )
    return {
        "a_ids": alignment.a,
        "b_ids": alignment.b,
        "a_groups": to_list_array(
            to_local_indices(alignment.a_groups.columns, a_offsets, group_offsets),
            a_offsets,
        ),
        "b_groups": to_list_array(
            to_local_indices(alignment.b_groups.columns, b_offsets, group_offsets),
            b_offsets,
        ),
        "links": to_list_array(positions, link_offsets),
    }


def _to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
