"""Build, validate and merge taxonomies.

Two representations are used. A *tree* is one row with an array of ``categories`` (see
:mod:`strataloom.functions.trees`). A *hierarchy* has rows ``(taxonomy_id, path, depth, pos, term)``: one per category,
with ``pos`` 0 and a null term, and one per listed term, with ``pos`` starting at 1.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    lit,
    lower,
    map_from_entries,
    nullif,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from strataloom.functions.arrays import bind
from strataloom.functions.phrases import head_word
from strataloom.functions.trees import ancestor_path, path_names, parse_tree, tree_json
from strataloom.operators.relational import (
    lookup,
    argmax_by_support,
    with_global_row_number,
    union_all,
)
from strataloom.operators.terms import frequency_order
from strataloom.session import limit_python_batches

Organizer = Callable[[DataFrame], DataFrame]
"""A transform that adds a ``reply`` column, expected to hold the taxonomy of each row's ``terms`` as nested JSON.

It may also add an ``error`` column, which is null on success.
"""

ROOT = "taxonomy"


def organize_by_head_word(requests: DataFrame, root: str = ROOT) -> DataFrame:
    """Group terms by their head (last) word under ``root``. This is the default :data:`Organizer`."""
    heads = array_distinct(transform("terms", head_word))
    groups = transform(
        heads,
        lambda head: struct(
            head, F.filter("terms", lambda term: head_word(term) == head)
        ),
    )
    return requests.withColumn(
        "reply", to_json(create_map(lit(root), map_from_entries(groups)))
    )


def build_head_word_hierarchy(vocabulary: DataFrame, root: str = ROOT) -> DataFrame:
    """Categorize a vocabulary by head word, adding each term's frequency rank (``pos``) and its category's totals.

    Ranks are derived from a global row number, so a very common head word does not cause skew.
    """
    terms = vocabulary.select(
        "term",
        "freq",
        "first_doc_id",
        "first_pos",
        head_word(col("term")).alias("category"),
    )
    numbered = with_global_row_number(terms, ["category", *frequency_order()], "place")
    categories = numbered.groupBy("category").agg(
        F.min("place").alias("first_place"),
        count("*").alias("category_terms"),
        F.sum("freq").alias("category_freq"),
    )
    position = (col("place") - col("first_place") + 1).alias("pos")
    return lookup(numbered, categories, "category", "inner").select(
        lit(root).alias("root"),
        "category",
        position,
        "term",
        "freq",
        "category_terms",
        "category_freq",
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each ``reply`` into ``categories``, or set ``problem`` if it is invalid."""
    limit_python_batches(replies.sparkSession)
    return replies.withColumn("tree", parse_tree(col("reply"))).select(
        *replies.columns, "tree.*"
    )


def flatten_trees(trees: DataFrame) -> DataFrame:
    """Flatten trees keyed by ``taxonomy_id`` into hierarchy rows without a shuffle."""
    categories = trees.select("taxonomy_id", inline("categories"))
    entries = posexplode(array_prepend("terms", lit(None).cast("string"))).alias(
        "pos", "term"
    )
    return categories.select("taxonomy_id", "path", "depth", entries)


def nest_hierarchy(hierarchy: DataFrame) -> DataFrame:
    """Nest hierarchy rows of any depth into ``(taxonomy_id, taxonomy_json)``. Each taxonomy must fit in one record."""
    entry = when(col("pos") > 0, struct("pos", "term"))
    categories = hierarchy.groupBy("taxonomy_id", "path").agg(
        sort_array(collect_list(entry))["term"].alias("terms")
    )
    trees = categories.groupBy("taxonomy_id").agg(
        collect_list(struct("path", "terms")).alias("categories")
    )
    return trees.select(
        "taxonomy_id", tree_json(col("categories")).alias("taxonomy_json")
    )


def compare_terms(trees: DataFrame) -> DataFrame:
    """Compare each tree with its input ``terms``, adding the missing (``omitted``) and extra (``invented``) terms.

    Terms are lowercased. Both columns are null for rows without a tree.
    """

    def normalize(terms: Column) -> Column:
        return F.filter(
            transform(terms, lambda term: lower(term)), lambda term: term != ""
        )

    expected = normalize(coalesce("terms", array()))
    actual = normalize(flatten("categories.terms"))
    return trees.withColumns(
        {
            "omitted": array_except(expected, actual),
            "invented": array_except(actual, expected),
        }
    )


def tree_validation_error(
    terms: Column, categories: Column, parse_error: Column
) -> Column:
    """Return a parsed reply's validation error, or null if it is valid.

    A valid reply is a tree that lists each of the distinct ``terms`` exactly once, verbatim, and no other terms.
    """

    def validate_terms(term_arrays: Column) -> Column:
        expected, actual = term_arrays[0], term_arrays[1]
        return (
            when(size(array_except(expected, actual)) > 0, "terms_omitted")
            .when(size(array_except(actual, expected)) > 0, "terms_invented")
            .when(size(actual) > size(expected), "terms_repeated")
        )

    return coalesce(
        parse_error, bind(array(terms, flatten(categories["terms"])), validate_terms)
    )


def audit_terms(trees: DataFrame) -> DataFrame:
    """Return ``(taxonomy_id, term, finding)`` for each missing or extra term in a valid tree, without a shuffle."""
    findings = compare_terms(trees).unpivot(
        "taxonomy_id", ["omitted", "invented"], "finding", "found"
    )
    return findings.select(
        "taxonomy_id", explode_outer("found").alias("term"), "finding"
    ).dropna(subset="term")


def _normalize_terms(hierarchy: DataFrame) -> DataFrame:
    return hierarchy.filter("term != ''").withColumn("term", lower("term"))


def merge_hierarchies(hierarchy: DataFrame) -> DataFrame:
    """Merge taxonomies by choosing, for each root and lowercased term, the path used by the most taxonomies."""
    terms = _normalize_terms(hierarchy).withColumn(
        "root_path", ancestor_path(col("path"), 1)
    )
    per_taxonomy = terms.groupBy("taxonomy_id", "root_path", "term").agg(
        collect_set("path").alias("paths")
    )
    votes = per_taxonomy.select(
        "root_path", "term", posexplode(sort_array("paths")).alias("index", "path")
    )
    # Each taxonomy has exactly one row with index 0 per term, so counting those avoids a distinct count of taxonomies.
    vote_counts = votes.groupBy("root_path", "term", "path").agg(
        count("*").alias("votes"), count_if(col("index") == 0).alias("first_ballots")
    )
    return vote_counts.groupBy("root_path", "term").agg(
        argmax_by_support("path", "votes").alias("path"),
        F.max("votes").alias("votes"),
        F.sum("first_ballots").alias("taxonomy_count"),
        count("*").alias("path_count"),
    )


def top_categories(hierarchy: DataFrame) -> DataFrame:
    """Return ``(term, category)`` with each lowercased term's most common top-level category across taxonomies."""
    below_root = _normalize_terms(hierarchy).filter("depth >= 2")
    category = get(path_names(ancestor_path(col("path"), 2)), 1).alias("category")
    votes = below_root.select("taxonomy_id", "term", category).distinct()
    vote_counts = votes.groupBy("term", "category").agg(count("*").alias("votes"))
    return vote_counts.groupBy("term").agg(
        argmax_by_support("category", "votes").alias("category")
    )


def roll_up_mentions(hierarchy: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the distinct terms, terms found in the corpus, and corpus mentions in each path's subtree."""
    entries = hierarchy.select(
        "path", "depth", lower(nullif("term", lit(""))).alias("term")
    ).distinct()
    with_freq = lookup(
        entries.dropna(subset="term"), vocabulary.select("term", "freq"), "term"
    )
    per_ancestor = with_freq.withColumn("depth", explode(sequence(lit(1), "depth")))
    subtree_terms = per_ancestor.withColumn(
        "path", ancestor_path(col("path"), col("depth"))
    ).distinct()
    return (
        union_all([subtree_terms, entries.filter("term IS NULL")])
        .groupBy("path", "depth")
        .agg(
            count("term").alias("term_count"),
            count("freq").alias("matched_terms"),
            coalesce(F.sum("freq"), lit(0)).alias("mentions"),
        )
    )
