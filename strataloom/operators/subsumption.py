"""Derive a taxonomy from term co-occurrence alone (Sanderson and Croft, 1999).

One term *subsumes* another if it has a higher document frequency and appears in most of the other term's documents.
Counting all term pairs in every document would be quadratic in document length. These optimizations avoid that cost
without missing any subsumer:

- Documents with identical term sets are deduplicated into one weighted document, and terms with identical document
  sets form one equivalence class. The many terms unique to one long document thus become a single class.
- A subsumer can be absent from only a few of a class's documents, so it must appear in most of any subset more than
  twice that size. Candidates are generated only from such a prefix, made up of the class's shortest documents.
- A bit signature of each class's documents prunes most candidates for rare classes before the shuffle.
- The remaining candidates are verified against the remaining documents, with frequent terms salted across tasks.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    bit_or,
    bit_xor,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    least,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from strataloom.functions.phrases import PhraseFinder, stop_word_phrases
from strataloom.functions.trees import build_path
from strataloom.operators.relational import deduplicate, lookup, salted_join
from strataloom.operators.taxonomy import ROOT
from strataloom.runtime import materialize_with_metric, store, workspace

SUBSUMPTION_THRESHOLD = Fraction(4, 5)

_TIERS_PER_DOUBLING = 16


def find_broader_terms(
    documents: DataFrame,
    find_phrases: PhraseFinder = stop_word_phrases,
    threshold: Fraction = SUBSUMPTION_THRESHOLD,
) -> DataFrame:
    """Return ``(term, doc_count, parent, shared_docs)`` for every term. Document IDs must be unique.

    A subsumer must appear in at least a ``threshold`` fraction of the term's documents. The parent is the subsumer with
    the fewest documents, with ties broken by most shared documents and then lexicographically. ``parent`` and
    ``shared_docs`` are null if the term has no subsumer.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The share must be above 0 and at most 1.")
    term_sets = documents.groupBy(
        sort_array(array_distinct(find_phrases(col("text")))).alias("terms")
    )
    unique_docs = term_sets.agg(
        F.min("doc_id").alias("doc"), count("*").alias("weight")
    )
    tier = length(F.bin(size("terms"))) * _TIERS_PER_DOUBLING + pmod(
        F.hash("doc"), lit(_TIERS_PER_DOUBLING)
    )
    postings = unique_docs.withColumn("tier", tier).select(
        "doc", "weight", "tier", explode("terms").alias("term")
    )

    with workspace(documents.sparkSession, "subsumption") as work_dir:
        postings = store(postings, f"{work_dir}/postings")
        terms = store(_profile_terms(postings, threshold), f"{work_dir}/terms")
        classes = store(deduplicate(terms, ["class"], ["term"]), f"{work_dir}/classes")
        class_postings = store(
            salted_join(postings, classes.drop("class"), "term", ["doc"]),
            f"{work_dir}/held",
        )
        candidates = store(
            _find_candidate_subsumers(class_postings), f"{work_dir}/candidates"
        )
        parents = (
            _select_best_parents(candidates, class_postings)
            .join(classes, "term")
            .select("class", "parent", "shared_docs")
        )
        return store(
            lookup(terms, parents, "class").select(
                "term", "doc_count", "parent", "shared_docs"
            )
        )


def build_term_tree(parents: DataFrame, root: str = ROOT) -> DataFrame:
    """Add ``path`` from ``root``, ``depth`` and ``descendants`` to materialized, acyclic ``(term, parent)`` rows.

    Each join doubles the length of the resolved ancestor paths (pointer jumping), so even deep trees need few joins.
    """
    paths = parents.select(
        "term", array("term").alias("line"), col("parent").alias("above")
    )
    iteration = 1
    paths, num_pending = materialize_with_metric(paths, count("above"))
    while num_pending:
        ancestors = paths.select(
            col("term").alias("above"), struct("line", "above").alias("upper")
        )
        extended = paths.join(ancestors, "above").select(
            "term", concat("upper.line", "line"), "upper.above"
        )
        iteration += 1
        paths, num_pending = materialize_with_metric(
            paths.filter("above IS NULL").union(extended), count("above"), iteration
        )
    descendants = (
        paths.select(explode("line").alias("term"))
        .groupBy("term")
        .agg((count("*") - 1).alias("descendants"))
    )
    path = build_path(array_prepend("line", root)).alias("path")
    return parents.join(
        paths.select("term", path, size("line").alias("depth")), "term"
    ).join(descendants, "term")


def _profile_terms(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each term's class, signature, minimum overlap (``needs``) and the tiers to search for subsumers."""
    hashes = {"low": xxhash64("doc"), "high": xxhash64("doc", lit(1))}
    tiers = postings.groupBy("term", "tier").agg(
        F.sum("weight").alias("weight"),
        expr("bit_or(shiftleft(1L, hash(doc, 1))) AS signature"),
        *(bit_xor(value).alias(name) for name, value in hashes.items()),
    )
    window = Window.partitionBy("term")
    sums = {
        "doc_count": F.sum("weight").over(window),
        "searched": F.sum("weight").over(window.orderBy("tier")),
    }
    min_overlap = expr(
        f"(doc_count * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )
    covers_prefix = col("searched") >= least(
        "doc_count", 2 * (col("doc_count") - col("needs")) + 1
    )
    return (
        tiers.withColumns(sums)
        .withColumn("needs", min_overlap)
        .groupBy("term", "doc_count", "needs")
        .agg(
            struct(*(bit_xor(name).alias(name) for name in hashes)).alias("class"),
            bit_or("signature").alias("signature"),
            F.min(when(covers_prefix, col("tier"))).alias("last_tier"),
            F.min(when(covers_prefix, col("searched"))).alias("searched"),
        )
    )


def _find_candidate_subsumers(class_postings: DataFrame) -> DataFrame:
    """Find the more frequent classes that appear in enough of a class's prefix documents to possibly subsume it."""
    parents = class_postings.selectExpr(
        "doc", "term AS parent", "doc_count AS parent_count", "signature AS covered"
    )
    pairs = class_postings.filter("tier <= last_tier").join(parents, "doc")
    candidates = pairs.filter(
        "parent_count > doc_count AND bit_count(signature & ~covered) <= doc_count - needs"
    )
    grouped = candidates.groupBy(
        "term",
        "parent",
        "parent_count",
        "needs",
        expr("doc_count - searched AS unsearched"),
    )
    return grouped.agg(F.sum("weight").alias("shared_docs")).filter(
        "shared_docs + unsearched >= needs"
    )


def _select_best_parents(candidates: DataFrame, class_postings: DataFrame) -> DataFrame:
    suffix_postings = class_postings.filter("tier > last_tier").select(
        "term", "doc", "weight"
    )
    probes = salted_join(
        suffix_postings, candidates.select("term", "parent"), "term", ["doc"]
    )
    matches = probes.join(
        class_postings.selectExpr("term AS parent", "doc"),
        ["parent", "doc"],
        "left_semi",
    )
    suffix_overlap = matches.groupBy("term", "parent").agg(
        F.sum("weight").alias("more")
    )
    totals = candidates.join(suffix_overlap, ["term", "parent"], "left")
    subsumers = totals.withColumn(
        "shared_docs", expr("shared_docs + nvl(more, 0)")
    ).filter("shared_docs >= needs")
    best_parents = deduplicate(
        subsumers, ["term"], ["parent_count", desc("shared_docs"), "parent"]
    )
    return best_parents.select("term", "parent", "shared_docs")
