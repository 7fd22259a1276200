"""Nested term extraction with C-value scoring (Frantzi, Ananiadou and Mima, 2000).

A phrase finder returns "portable insulin pump" as one phrase and never emits "insulin pump", so every word n-gram of a
phrase is treated as a candidate. Candidates are scored by length and frequency, discounted by the frequency of the
longer candidates that contain them: "portable insulin" occurs only inside one longer candidate and scores zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    log2,
    size,
    split,
    transform,
    when,
)

from strataloom.functions.arrays import bind, stretch
from strataloom.functions.phrases import PhraseFinder, stop_word_phrases

MAX_TERM_WORDS = 5


def nested_terms(
    documents: DataFrame,
    max_words: int = MAX_TERM_WORDS,
    find_phrases: PhraseFinder = stop_word_phrases,
) -> DataFrame:
    """Return ``(term, word_count, freq, standalone_freq, container_count, c_value)`` for each candidate term.

    Candidates are n-grams of 2 to ``max_words`` words. ``freq`` counts all occurrences, including overlapping ones, and
    ``standalone_freq`` counts those that are a whole phrase. ``container_count`` is the number of distinct longer
    candidates containing the term. ``c_value`` is ``log2(word_count) * (freq - mean frequency of those candidates)``.

    No join is needed: each candidate is exploded into its few n-grams, which are pre-aggregated before the shuffle.
    """
    if max_words < 2:
        raise ValueError("A term has at least two words.")
    phrases = (
        documents.select(explode(find_phrases(col("text"))).alias("phrase"))
        .groupBy("phrase")
        .count()
    )
    with_length = phrases.withColumn("whole", F.length("phrase"))
    ngrams = with_length.select(
        "count", "whole", explode(_word_ngrams("phrase", max_words)).alias("candidate")
    )
    candidates = ngrams.groupBy("candidate")
    standalone_count = when(
        F.length("candidate") == col("whole"), col("count")
    ).otherwise(0)
    candidates = candidates.agg(
        F.sum("count").alias("freq"), F.sum(standalone_count).alias("standalone_freq")
    )

    subterms = candidates.withColumn(
        "term", explode(array_distinct(_word_ngrams("candidate", max_words)))
    )
    is_self_match = col("term") == col("candidate")
    totals = subterms.groupBy("term").agg(
        *(
            F.sum(when(is_self_match, col(name))).alias(name)
            for name in ("freq", "standalone_freq")
        ),
        count_if(~is_self_match).alias("container_count"),
        avg(when(~is_self_match, col("freq"))).alias("explained"),
    )
    word_count = size(split("term", " ")).alias("word_count")
    c_value = log2(word_count) * (col("freq") - coalesce("explained", lit(0)))
    return totals.select(
        "term",
        word_count,
        "freq",
        "standalone_freq",
        "container_count",
        c_value.alias("c_value"),
    )


def _word_ngrams(phrase_col: str, max_words: int) -> Column:
    def ngrams(words: Column, length: int) -> Column:
        starts = array_repeat(lit(0), size(words) - length + 1)
        return transform(
            starts, lambda _, start: array_join(stretch(words, start, lit(length)), " ")
        )

    return bind(
        split(phrase_col, " "),
        lambda words: concat(*(ngrams(words, n) for n in range(2, max_words + 1))),
    )
