"""Detect personal data (PII) by bootstrapping, following Riloff and Jones, 1999, and Pantel and Pennacchiotti, 2006.

Rules find the seeds: email and IP addresses, card and phone numbers, and assigned secrets. The words around each
identifier-like token are its context patterns, giving a bipartite graph of patterns and distinct values. Confidence is
then propagated through the graph until no new value is labelled:

- A pattern's confidence for a kind is the smoothed, weighted mean confidence of its values for that kind. An unknown
  value whose format matches the kind is unlabelled and has a low weight. A *negative example* has full weight: a date,
  a value in another format, or one of a group that shares a pattern with no seeds, such as order numbers.
- An unknown value takes the kind and confidence of its best pattern, if that meets the threshold and its format
  matches. It then contributes to its other patterns, and all of its occurrences are marked.

For example, a local phone number that matches no rule is detected after "call us on". Patterns and values stay in
distributed DataFrames, and values are stored only as hashes.
"""

import itertools
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    getbit,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from strataloom.llm.batches import map_texts, sanitize_text
from strataloom.llm.mentions import (
    ALL_KINDS,
    context_patterns,
    candidate_kind_mask,
    candidate_spans,
    rule_kind,
    rule_spans,
    secret_spans,
)
from strataloom.operators.relational import broadcast_if_small, lookup
from strataloom.runtime import store, store_with_count, store_with_metric

_MIN_GROUP_SIZE = 3
_MENTION = pa.struct(
    {
        "start": pa.int32(),
        "kind": pa.int32(),
        "end": pa.int32(),
        "is_seed": pa.bool_(),
        "value": pa.binary(),
        "fits": pa.int32(),
        "patterns": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class PersonalDataFinder:
    """Detects and redacts personal data. Confidence propagates until convergence, or for at most ``iterations`` steps.

    Null or empty text has no spans. Every row gets a result, even if its id is null or duplicated. Duplicate texts add
    no weight, as a pattern counts each value once. Ties between kinds are broken by ``ALL_KINDS`` order. Empty input
    gives empty output. Long texts are not truncated, and other columns are ignored.
    """

    min_confidence: float = 0.7
    smoothing: float = 2.0
    unlabelled_weight: float = 0.1
    iterations: int | None = None

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, spans)``. Each span is ``(kind, start, end, is_seed)``, in code points, end exclusive.

        ``is_seed`` marks matches of the four base rules. Spans are sorted by start, then kind. Rule-based spans of
        different kinds may overlap; learned spans never overlap another span.
        """
        return self._spans(docs).select("key.doc_id", "spans")

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with a tag such as ``[EMAIL]``, preserving all rows, columns and nulls."""
        doc_spans = self._spans(docs).filter(size("spans") > 0).distinct()
        doc_spans, value_count = store_with_metric(
            doc_spans, F.sum(2 + 4 * size("spans"))
        )
        keyed_docs = docs.select(_row_key(), struct("*").alias("whole"))
        joined = keyed_docs.join(
            broadcast_if_small(doc_spans, value_count or 0), "key", "left"
        )
        masked_text = arrow_udf(_mask, "string")(
            when(col("spans").isNotNull(), sanitize_text("whole.text")), "spans"
        )
        redacted_row = col("whole").withField(
            "text", coalesce(masked_text, "whole.text")
        )
        return joined.select(redacted_row.alias("whole")).select("whole.*")

    def learn(self, edges: DataFrame) -> DataFrame:
        """Return ``(value, kind, confidence)`` for the values learned from the graph ``(pattern, value, kind, fits)``.

        Edges must be distinct. ``kind`` is null for non-seed values, and ``fits`` is a bitmask of the kinds that match
        the value's format.
        """
        seeds = edges.filter("kind IS NOT NULL").withColumns(
            {"confidence": lit(1.0), "weighs_fully": lit(True)}
        )
        pattern_flags = edges.groupBy("pattern").agg(
            expr(f"count(kind) = 0 AND count(*) >= {_MIN_GROUP_SIZE} AS is_barren")
        )
        unlabelled = edges.filter("kind IS NULL").drop("kind")
        negative_flags = (
            lookup(unlabelled, pattern_flags, "pattern")
            .groupBy("value")
            .agg(bool_or("is_barren").alias("weighs_fully"))
        )
        unlabelled = store(lookup(unlabelled, negative_flags, "value"))

        learned = seeds.select("value", "kind", "confidence").limit(0)
        count = 0
        for _ in itertools.islice(itertools.count(), self.iterations):
            edge_labels = unlabelled.join(learned, "value", "left")
            patterns = self._trusted_patterns(seeds.unionByName(edge_labels))
            candidates = lookup(
                edge_labels.filter("kind IS NULL"), patterns, "pattern", "inner"
            )
            best = (
                candidates.filter("getbit(fits, offer.kind) = 1")
                .groupBy("value")
                .agg(F.max("offer").alias("best"))
            )
            previous_count = count
            learned, count = store_with_count(
                learned.union(best.select("value", "best.kind", "best.confidence"))
            )
            if count == previous_count:
                break
        return learned

    def _trusted_patterns(self, edge_labels: DataFrame) -> DataFrame:
        """Return ``(pattern, offer)`` for each kind where the pattern's confidence is at least ``min_confidence``."""

        def score_kind(kind: int) -> Column:
            is_unlabelled = ~col("weighs_fully") & (getbit("fits", lit(kind)) == 1)
            weight = when(is_unlabelled, self.unlabelled_weight).otherwise(1.0)
            support = _exact_sum(when(col("kind") == kind, weight * col("confidence")))
            confidence = support / (_exact_sum(weight) + self.smoothing)
            return struct(
                confidence.alias("confidence"),
                lit(-kind).alias("tie"),
                lit(kind).alias("kind"),
            )

        scored = edge_labels.groupBy("pattern").agg(
            array(*map(score_kind, range(len(ALL_KINDS)))).alias("offers")
        )
        candidates = scored.select("pattern", explode("offers").alias("offer"))
        return candidates.filter(col("offer.confidence") >= self.min_confidence)

    def _spans(self, docs: DataFrame) -> DataFrame:
        mentions_type = from_arrow_type(pa.list_(_MENTION)).simpleString()
        scanned = store(
            docs.select(_row_key(), map_texts(_scan, mentions_type).alias("mentions"))
        )
        mentions = scanned.select("key", inline("mentions"))
        edges = mentions.select(
            explode("patterns").alias("pattern"), "value", "kind", "fits"
        )
        learned = self.learn(store(edges.distinct()))

        learned_mentions = (
            mentions.filter("kind IS NULL").drop("kind").join(learned, "value")
        )
        learned_spans = learned_mentions.groupBy("key").agg(
            collect_set(struct("start", "kind", "end", "is_seed")).alias("added")
        )
        rule_mentions = F.filter(
            "mentions", lambda mention: mention["kind"].isNotNull()
        )
        all_spans = concat(
            transform(
                rule_mentions,
                lambda mention: mention.dropFields("value", "fits", "patterns"),
            ),
            coalesce("added", array()),
        )
        return lookup(scanned, learned_spans, "key").select(
            "key", transform(sort_array(all_spans), _with_kind_name).alias("spans")
        )


def _row_key() -> Column:
    """Build the join key. Rows with equal keys have equal spans, and the struct makes the comparison null-safe."""
    return struct("doc_id", xxhash64(sanitize_text()).alias("digest")).alias("key")


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that threshold comparisons do not depend on row order."""
    return F.sum(values.cast("decimal(18,9)")).cast("double")


def _with_kind_name(span: Column) -> Column:
    kind = lit(list(ALL_KINDS))[span["kind"]].alias("kind")
    return struct(
        kind, *(span[name].alias(name) for name in ("start", "end", "is_seed"))
    )


def _scan(texts: pa.Array) -> pa.Array:
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    mentions = [
        _find_mentions(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask, strict=True)
    ]
    return pa.array(mentions, pa.list_(_MENTION))


def _find_mentions(text: str) -> list[tuple]:
    """Return seeds and candidate identifiers. A candidate a rule missed only due to adjacent digits gets its kind."""
    seeds = rule_spans(text)
    secrets = secret_spans(text)
    candidates = [
        (start, rule_kind(text[start:end]), end)
        for start, end in candidate_spans(text, sorted(seeds + secrets))
    ]

    def build_mention(start: int, kind: int | None, end: int, is_seed: bool) -> tuple:
        value = text[start:end]
        patterns = context_patterns(text, start, end)
        kind_mask = candidate_kind_mask(value) if kind is None else 0
        return (
            start,
            kind,
            end,
            is_seed,
            xxhash.xxh3_128_digest(value.encode()),
            kind_mask,
            patterns,
        )

    return [
        *(build_mention(*span, True) for span in seeds),
        *(build_mention(*span, False) for span in secrets + candidates),
    ]


def _mask(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def mask_text(text: str, text_spans: list[dict]) -> str:
        parts, position = [], 0
        for span in text_spans:
            if span["start"] >= position:
                parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
            position = max(position, span["end"])
        return "".join([*parts, text[position:]])

    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            mask_text(text, text_spans) if text_spans else None
            for text, text_spans in pairs
        ],
        pa.string(),
    )
