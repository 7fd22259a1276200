"""Term mining over documents ``(doc_id, text)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    ln,
    min_by,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
)

from strataloom.functions.arrays import tally
from strataloom.functions.phrases import PhraseFinder, stop_word_phrases, word_tokens
from strataloom.operators.relational import lookup
from strataloom.runtime import materialize_with_count

TOP_TERM_COUNT = 50


def extract_phrases(
    documents: DataFrame, find_phrases: PhraseFinder = stop_word_phrases
) -> DataFrame:
    """Return ``(doc_id, pos, term)`` for every phrase occurrence, with a 1-based ``pos`` in reading order."""
    occurrences = documents.select(
        "doc_id", posexplode(find_phrases(col("text"))).alias("index", "term")
    )
    return occurrences.selectExpr("doc_id", "index + 1 AS pos", "term")


def term_frequencies(
    documents: DataFrame, find_phrases: PhraseFinder = stop_word_phrases
) -> DataFrame:
    """Return each term's frequency, document count and first occurrence. Document ids must be unique."""
    per_document = documents.select("doc_id", inline(tally(find_phrases(col("text")))))
    return per_document.groupBy(col("value").alias("term")).agg(
        F.sum("freq").alias("freq"),
        count("*").alias("doc_count"),
        F.min("doc_id").alias("first_doc_id"),
        min_by("first_pos", "doc_id").alias("first_pos"),
    )


def frequency_order() -> list[Column]:
    """Return the vocabulary sort order: descending frequency, with ties broken by first occurrence."""
    return [desc("freq"), asc("first_doc_id"), asc("first_pos")]


def top_terms(vocabulary: DataFrame, top_n: int = TOP_TERM_COUNT) -> DataFrame:
    """Return ``(term_rank, term, freq)`` for the ``top_n`` most frequent terms."""
    entry = struct(
        (-col("freq")).alias("rarity"), "first_doc_id", "first_pos", "term", "freq"
    )
    ranking = (
        vocabulary.orderBy(frequency_order())
        .limit(top_n)
        .agg(sort_array(collect_list(entry)).alias("top"))
    )
    ranked = ranking.select(posexplode("top").alias("index", "entry"))
    return ranked.selectExpr("index + 1 AS term_rank", "entry.term", "entry.freq")


def most_frequent(phrases: Column, top_n: int = TOP_TERM_COUNT) -> Column:
    """Return an array's ``top_n`` most frequent phrases as ``(term, freq)``, with ties broken by first occurrence."""
    entries = transform(
        tally(phrases),
        lambda t: struct(
            (-t["freq"]).alias("rarity"), t["first_pos"], t["value"].alias("term")
        ),
    )
    top = F.slice(sort_array(entries), 1, top_n)
    return transform(
        top,
        lambda t: struct(
            t["term"].alias("term"), (-t["rarity"]).cast("bigint").alias("freq")
        ),
    )


def top_terms_per_document(
    documents: DataFrame,
    top_n: int = TOP_TERM_COUNT,
    find_phrases: PhraseFinder = stop_word_phrases,
) -> DataFrame:
    """Return ``(doc_id, term_rank, term, freq)`` for each document's most frequent terms, without a shuffle."""
    top = most_frequent(find_phrases(col("text")), top_n)
    ranked = documents.select("doc_id", posexplode(top).alias("index", "entry"))
    return ranked.selectExpr(
        "doc_id", "index + 1 AS term_rank", "entry.term", "entry.freq"
    )


def tfidf_terms(terms: DataFrame) -> DataFrame:
    """Return TF-IDF weights as ``(term, token, tf, df, weight)``, treating each distinct ``term`` as a document.

    The weight is ``tf * (ln((1 + n) / (1 + df)) + 1)``, L2-normalized per term.
    """
    terms, term_count = materialize_with_count(terms.select("term").distinct())
    tokenized = terms.withColumn("words", word_tokens(col("term")))
    exploded = tokenized.withColumn("token", explode(array_distinct("words")))
    tokens = exploded.selectExpr(
        "term", "token", "size(words) - size(array_remove(words, token)) AS tf"
    )
    document_counts = tokens.groupBy("token").agg(count("*").alias("df"))
    raw_weight = col("tf") * (ln((1 + term_count) / (1 + col("df"))) + 1)
    weight = raw_weight / sqrt(
        F.sum(raw_weight * raw_weight).over(Window.partitionBy("term"))
    )
    return lookup(tokens, document_counts, "token", "inner").select(
        "term", "token", "tf", "df", weight.alias("weight")
    )
