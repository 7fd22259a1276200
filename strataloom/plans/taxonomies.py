"""Build, validate and store taxonomies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from strataloom.functions.phrases import PhraseFinder, stop_word_phrases
from strataloom.functions.trees import ancestor_path, path_names, tree_json
from strataloom.operators import taxonomy
from strataloom.operators.clustering import KMeans, cluster_terms
from strataloom.operators.relational import (
    with_global_row_number,
    with_group_row_number,
)
from strataloom.operators.subsumption import find_broader_terms, build_term_tree
from strataloom.operators.terms import (
    TOP_TERM_COUNT,
    frequency_order,
    most_frequent,
    term_frequencies,
)
from strataloom.runtime import materialize, run_concurrently
from strataloom.sources.tables import write_table, write_tables

UNPLACED = "(unplaced)"

_RECORD_PATTERN = r'(?s)\A\{"taxonomy_id":(-?[0-9]+),"tree":(.*)\}\z'


def write_json_records(trees: DataFrame, output_folder: str) -> DataFrame:
    """Write ``(taxonomy_id, taxonomy_json)`` as lines ``{"taxonomy_id": ..., "tree": {...}}`` and read them back."""
    record = format_string(
        '{"taxonomy_id":%d,"tree":%s}', "taxonomy_id", "taxonomy_json"
    )
    lines = write_table(
        trees.select(record.alias("record")), output_folder, file_format="text"
    )
    return lines.select(
        regexp_extract("record", _RECORD_PATTERN, 1)
        .cast("bigint")
        .alias("taxonomy_id"),
        regexp_extract("record", _RECORD_PATTERN, 2).alias("taxonomy_json"),
    )


def texts_to_taxonomies(
    texts: DataFrame,
    output_folder: str,
    find_phrases: PhraseFinder = stop_word_phrases,
    organizer: taxonomy.Organizer = taxonomy.organize_by_head_word,
    term_limit: int = TOP_TERM_COUNT,
) -> DataFrame:
    """Build a tree of each document's most frequent phrases and write it to ``taxonomies``, keyed by document ID.

    A document goes to ``rejected_documents`` instead if it has no phrases, or if its tree does not have a single root
    and exactly its terms. Returns ``(doc_id, term_count, category_count, taxonomy_json)``; the root is not counted.
    """
    terms = coalesce(
        most_frequent(find_phrases(col("text")), term_limit)["term"], array()
    )
    requests = materialize(texts.select("doc_id", terms.alias("terms")))
    validated = taxonomy.compare_terms(
        _apply_organizer(requests.filter(size("terms") > 0), organizer)
    )
    reason = col("reason")
    summary_cols = {
        "term_count": size("terms"),
        "reply": when(reason.isNotNull(), col("reply")),
    }
    trees = materialize(validated.withColumns(summary_cols).drop("terms"))

    valid = trees.filter("reason IS NULL").withColumnRenamed("doc_id", "taxonomy_id")
    records = valid.select(
        "taxonomy_id", tree_json(col("categories")).alias("taxonomy_json")
    )
    without_terms = requests.filter(size("terms") == 0).select(
        "doc_id", lit("no_terms").alias("reason")
    )
    invalid = trees.dropna(subset="reason").select(
        "doc_id", "reason", "reply", "omitted", "invented"
    )
    rejected = without_terms.unionByName(invalid, allowMissingColumns=True).hint(
        "rebalance"
    )
    written, _ = run_concurrently(
        texts.sparkSession,
        lambda: write_json_records(records, f"{output_folder}/taxonomies"),
        lambda: write_table(rejected, f"{output_folder}/rejected_documents"),
    )
    counts = valid.selectExpr(
        "taxonomy_id", "term_count", "size(categories) - 1 AS category_count"
    )
    return counts.join(written, "taxonomy_id").withColumnRenamed(
        "taxonomy_id", "doc_id"
    )


def texts_to_corpus_taxonomy(
    texts: DataFrame,
    organizer: taxonomy.Organizer,
    output_folder: str,
    group_size: int = TOP_TERM_COUNT,
    clustering: KMeans | None = None,
) -> DataFrame:
    """Build a corpus-wide taxonomy: cluster all phrases, organize each cluster in groups, and merge the trees.

    Each cluster is split into groups of ``group_size`` terms in frequency order. A reply's root becomes ``cluster_<n>``
    under the common root, and identical paths are merged. A group whose reply is unusable is listed in
    ``unusable_replies``, and its terms are assigned to ``(unplaced)``. Stores the ``hierarchy``, and the ``taxonomy``
    as nested JSON with one record per group. Returns ``(term, freq, cluster_id, group_no, category, path, pos)``.
    """
    clustered = materialize(cluster_terms(term_frequencies(texts), clustering))
    terms = with_group_row_number(clustered, "cluster_id", frequency_order(), "place")
    terms = materialize(
        terms.withColumn("group_no", expr(f"(place - 1) DIV {group_size} + 1"))
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"].alias(
        "terms"
    )
    replies = _apply_organizer(
        terms.groupBy("cluster_id", "group_no").agg(sorted_terms), organizer
    )
    record_id = shiftleft(col("cluster_id").cast("bigint"), 40) + col("group_no")
    trees = materialize(
        replies.withColumns(
            {"taxonomy_id": record_id, "categories": _reroot_categories()}
        )
    )

    nodes = taxonomy.flatten_trees(trees).drop("taxonomy_id")
    assigned_terms = with_group_row_number(
        terms.join(nodes.filter("pos > 0"), "term"), "path", frequency_order(), "pos"
    )
    hierarchy = (
        nodes.filter("pos = 0").distinct().union(assigned_terms.select(nodes.columns))
    )
    unusable = trees.dropna(subset="reason").select(
        "cluster_id", "group_no", "reason", "reply"
    )
    records = trees.select(
        "taxonomy_id", tree_json(col("categories")).alias("taxonomy_json")
    )
    run_concurrently(
        texts.sparkSession,
        lambda: write_tables(
            output_folder, {"hierarchy": hierarchy, "unusable_replies": unusable}
        ),
        lambda: write_json_records(records, f"{output_folder}/taxonomy"),
    )
    category = element_at(path_names(col("path")), -1).alias("category")
    return assigned_terms.select(
        "term", "freq", "cluster_id", "group_no", category, "path", "pos"
    )


def texts_to_subsumption_taxonomy(
    texts: DataFrame,
    output_folder: str,
    find_phrases: PhraseFinder = stop_word_phrases,
    leaves_per_record: int = 1_000,
) -> DataFrame:
    """Build a taxonomy of arbitrary depth without a model by nesting each term under a broader co-occurring term.

    Stores and returns the ``hierarchy``: ``(term, doc_count, parent, shared_docs, path, depth, descendants)``. The
    ``taxonomy`` is written as nested JSON in which every term is a key and a leaf's value is ``[]``. Each record holds
    the paths to a chunk of consecutive leaves, and merging the records' objects reconstructs the full tree.
    """
    hierarchy = write_table(
        build_term_tree(find_broader_terms(texts, find_phrases)),
        f"{output_folder}/hierarchy",
    )
    leaves = with_global_row_number(
        hierarchy.filter("descendants = 0").select("path", "depth"),
        ["path"],
        "place",
        start=0,
    )
    levels = leaves.withColumn("level", explode(sequence(lit(1), col("depth") + 1)))
    empty_terms = array().cast("array<string>").alias("terms")
    category = struct(
        ancestor_path(col("path"), col("level")).alias("path"), empty_terms
    )
    grouped = levels.groupBy(expr(f"place DIV {leaves_per_record} AS taxonomy_id"))
    trees = grouped.agg(tree_json(collect_set(category)).alias("taxonomy_json"))
    write_json_records(trees, f"{output_folder}/taxonomy")
    return hierarchy


def _apply_organizer(requests: DataFrame, organizer: taxonomy.Organizer) -> DataFrame:
    """Add the organizer's ``reply``, its parsed ``categories``, and a rejection ``reason`` if it is unusable."""
    trees = taxonomy.parse_replies(organizer(requests))
    tree_error = taxonomy.tree_validation_error(
        col("terms"), col("categories"), col("problem")
    )
    return trees.withColumn(
        "reason",
        coalesce("error", tree_error) if "error" in trees.columns else tree_error,
    )


def _reroot_categories() -> Column:
    def make_node(
        path: Column, depth: Column | int, terms: Column | None = None
    ) -> Column:
        terms_col = array().cast("array<string>") if terms is None else terms
        return struct(
            path.alias("path"), lit(depth).alias("depth"), terms_col.alias("terms")
        )

    root = lit(f"/{taxonomy.ROOT}")
    cluster = concat(root, lit("/cluster_"), "cluster_id")
    rerooted = transform(
        "categories",
        lambda c: make_node(
            regexp_replace(c["path"], r"\A/[^/]*", cluster), c["depth"] + 1, c["terms"]
        ),
    )
    fallback = array(
        make_node(cluster, 2),
        make_node(concat(cluster, lit(f"/{UNPLACED}")), 3, col("terms")),
    )
    return concat(
        array(make_node(root, 1)),
        when(col("reason").isNull(), rerooted).otherwise(fallback),
    )


def store_hierarchy(replies: DataFrame, output_folder: str) -> DataFrame:
    """Store and return the ``hierarchy`` of the valid replies, and write invalid replies to ``quarantine``."""
    parsed = taxonomy.parse_replies(replies.select("taxonomy_id", "reply"))
    trees = materialize(
        parsed.withColumn("reply", when(col("problem").isNotNull(), col("reply")))
    )
    invalid = trees.dropna(subset="problem").selectExpr(
        "taxonomy_id", "reply", "problem AS reason"
    )
    return write_tables(
        output_folder,
        {"hierarchy": taxonomy.flatten_trees(trees), "quarantine": invalid},
    )["hierarchy"]


def store_term_groups(clustered: DataFrame, output_folder: str) -> DataFrame:
    """Write clustered top terms as one taxonomy with a category per cluster; return them with a per-cluster ``pos``."""
    numbered = with_group_row_number(
        materialize(clustered), "cluster_id", ["term_rank"], "pos"
    )
    ranked_terms = materialize(numbered.withColumn("pos", col("pos").cast("int")))
    root = f"/{taxonomy.ROOT}"
    stack_expr = f"stack(2, '{root}', 0, NULL, '{root}/cluster_' || cluster_id, pos, term) AS (path, pos, term)"
    write_json_records(
        taxonomy.nest_hierarchy(
            ranked_terms.selectExpr("0L AS taxonomy_id", stack_expr)
        ),
        output_folder,
    )
    return ranked_terms
