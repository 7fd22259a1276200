"""Term extraction queries over ``source_texts`` and taxonomy queries over ``taxonomy_replies``."""

from pyspark.sql import DataFrame, SparkSession

from strataloom.functions.phrases import noun_phrases
from strataloom.models import offline
from strataloom.models.adapters import model_organizer
from strataloom.operators import clustering, estimates, taxonomy, termhood, terms
from strataloom.operators.classification import predict_labels
from strataloom.plans import taxonomies
from strataloom.runtime import materialize, new_scratch_path
from strataloom.sources.datasets import read_table, repartition_small_scan
from strataloom.sources.tables import write_table


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "source_texts").select("doc_id", "text"), "doc_id"
    )


def _vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.term_frequencies(_texts(spark, data_dir))


def _extract_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_phrases(spark, data_dir).select("term").distinct()


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxonomy_replies")


def _build_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxonomy.flatten_trees(
        taxonomy.parse_replies(
            _read_replies(spark, data_dir).select("taxonomy_id", "reply")
        )
    )


def extract_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all multi-word phrases and their positions from each document."""
    return terms.extract_phrases(_texts(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the vocabulary, with each phrase's frequency and first occurrence."""
    return write_table(
        _vocabulary(spark, data_dir), new_scratch_path(spark, "vocabulary")
    )


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent phrases in the corpus."""
    return terms.top_terms(_vocabulary(spark, data_dir))


def top_terms_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent phrases in each document."""
    return terms.top_terms_per_document(_texts(spark, data_dir))


def score_nested_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all two- to five-word n-grams within phrases, scored by C-value."""
    return write_table(
        termhood.nested_terms(_texts(spark, data_dir)),
        new_scratch_path(spark, "vocabulary"),
    )


def parsed_noun_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent noun phrases per document. Requires spaCy and its English model on executors."""
    return terms.top_terms_per_document(
        _texts(spark, data_dir), find_phrases=noun_phrases()
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases that account for at least 0.1% of all occurrences, without building the full vocabulary."""
    return estimates.frequent_terms(extract_phrases(spark, data_dir))


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an L2-normalized TF-IDF vector over the words of each distinct phrase."""
    return terms.tfidf_terms(extract_phrases(spark, data_dir))


def cluster_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the full vocabulary into five clusters based on shared words."""
    return clustering.cluster_terms(_extract_distinct_terms(spark, data_dir))


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the 50 most frequent phrases into five clusters, each ordered by frequency, and write them as JSON."""
    clustered = clustering.cluster_terms(
        top_terms(spark, data_dir).drop("freq"), number_by="term_rank"
    )
    return taxonomies.store_term_groups(
        clustered.drop("cluster_size"), new_scratch_path(spark, "term-groups")
    )


def corpus_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a three-level hierarchy of the full vocabulary: root, head word and term."""
    return write_table(
        taxonomy.build_head_word_hierarchy(_vocabulary(spark, data_dir)),
        new_scratch_path(spark, "hierarchy"),
    )


def subsumption_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a subsumption hierarchy and also write it as JSON.

    Each phrase's parent is the most specific broader phrase that occurs in at least 80% of its documents.
    """
    return taxonomies.texts_to_subsumption_taxonomy(
        _texts(spark, data_dir), new_scratch_path(spark, "taxonomy")
    )


def texts_to_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each document's top phrases by head word, then write and return the nested JSON."""
    return taxonomies.texts_to_taxonomies(
        _texts(spark, data_dir), new_scratch_path(spark, "taxonomies")
    )


def model_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organize each document's top phrases with the offline stub model, then validate and write the nested JSON."""
    output_dir = new_scratch_path(spark, "taxonomies")
    organizer = model_organizer(offline.tree_from_endings, f"{output_dir}/replies")
    return taxonomies.texts_to_taxonomies(
        _texts(spark, data_dir), output_dir, organizer=organizer
    )


def organize_term_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every phrase in a single corpus taxonomy, organizing each cluster with the offline stub model."""
    output_dir = new_scratch_path(spark, "taxonomy")
    organizer = model_organizer(offline.tree_from_head_words, f"{output_dir}/replies")
    return taxonomies.texts_to_corpus_taxonomy(
        _texts(spark, data_dir), organizer, output_dir
    )


def flatten_taxonomies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid model-generated taxonomies into category and term rows, and quarantine invalid replies."""
    return taxonomies.store_hierarchy(
        _read_replies(spark, data_dir), new_scratch_path(spark, "hierarchy")
    )


def write_taxonomy_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each taxonomy from its flattened rows, then write and return the nested JSON."""
    trees = taxonomy.nest_hierarchy(_build_hierarchy(spark, data_dir))
    return taxonomies.write_json_records(trees, new_scratch_path(spark, "taxonomies"))


def audit_taxonomy_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the terms that the model omitted or hallucinated in each taxonomy."""
    return taxonomy.audit_terms(taxonomy.parse_replies(_read_replies(spark, data_dir)))


def merge_taxonomies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge taxonomies that share a root, assigning each term its most common path, and write the result."""
    return write_table(
        taxonomy.merge_hierarchies(_build_hierarchy(spark, data_dir)),
        new_scratch_path(spark, "hierarchy"),
    )


def taxonomy_corpus_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute corpus coverage per category by rolling term mentions up the hierarchy."""
    return taxonomy.roll_up_mentions(
        materialize(_build_hierarchy(spark, data_dir)), _vocabulary(spark, data_dir)
    )


def place_terms_in_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a top-level category for each corpus and taxonomy term, training on the other labelled terms."""
    labelled_terms = taxonomy.top_categories(
        _build_hierarchy(spark, data_dir)
    ).withColumnRenamed("category", "known_category")
    vocabulary = _extract_distinct_terms(spark, data_dir).join(
        labelled_terms, "term", "full"
    )
    return predict_labels(
        vocabulary, "term", "term", "known_category", "predicted_category"
    )
