"""Quality rules: a table of thresholds, compiled into a single projection of built-in functions.

A word is a maximal run of characters other than ASCII whitespace, and a line is a newline-delimited segment with at
least one word. The metrics are counts of:

==================  ==========================================================================================
n_words             words
word_chars          code points in words
n_symbols           characters among ``# * $ % & | < >``
n_capitals          uppercase letters
n_non_letters       characters in words that are neither letters nor combining marks
n_stop_words        stop words, either as listed or capitalized
n_repeat_words      words covered by a repeated word trigram, including its first occurrence
n_lines             lines
n_dup_lines         lines that duplicate an earlier line
n_bullet_lines      lines that begin with a bullet
n_ellipsis_lines    lines that end in an ellipsis
==================  ==========================================================================================
"""

from collections.abc import Callable, Collection, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strataloom.functions.arrays import bind
from strataloom.llm.batches import sanitize_text
from strataloom.operators.relational import top_n_per_key


class Rule(NamedTuple):
    """Requires ``measure``, divided by the metric ``per`` if given, to be between ``low`` and ``high`` inclusive."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


# Thresholds for prose, mostly based on Rae et al., 2021.
RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repetitive", "n_repeat_words", per="n_words", high=0.5),
    Rule("word_length", "word_chars", per="n_words", low=3, high=10),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("capitals", "n_capitals", per="word_chars", high=0.4),
    Rule("non_letters", "n_non_letters", per="word_chars", high=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", low=0.03),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)

STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
# Frequent function words of English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les pas pour que qui sur un une
    al con de del el en es la las los no para por que se su un una y
    """.split())

_WHITESPACE = r"\x20\x09-\x0D"
_POSITION_BITS = 31


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, metrics, ``failed_rules`` (names, in rule order) and ``kept`` flag.

    There is no shuffle, so null ids, duplicate rows and empty input pass through. All metrics are zero for null or
    empty text. Thresholds are inclusive, and a 0/0 ratio passes. Long texts are not truncated, and other columns are
    ignored.
    """
    doc_metrics = docs.select(
        "doc_id", text_metrics(sanitize_text(), stop_words).alias("measures")
    )
    failed = failed_rules(col("measures"), rules)
    return doc_metrics.select(
        "doc_id",
        "measures.*",
        failed.alias("failed_rules"),
        (size(failed) == 0).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns."""
    metrics = text_metrics(sanitize_text(), stop_words)
    return docs.filter(
        bind(metrics, lambda row_metrics: size(failed_rules(row_metrics, rules)) == 0)
    )


def learn_stop_words(docs: DataFrame, per_language: int = 25) -> frozenset[str]:
    """Return ``STOP_WORDS`` plus the words with the highest document frequency in each ``lang`` it does not cover.

    Rows without a language or text are ignored, duplicate rows count separately, and ties are broken lexicographically.
    """
    other_lang_docs = docs.filter(~col("lang").isin(*STOP_WORD_LANGUAGES))
    words = other_lang_docs.select(
        "lang",
        explode(array_distinct(split(sanitize_text(), f"[{_WHITESPACE}]+"))).alias(
            "word"
        ),
    )
    counts = (
        words.filter(col("word").rlike(r"\A[\p{L}\p{M}]{1,12}\z"))
        .groupBy("lang", "word")
        .count()
    )
    top_words = top_n_per_key(
        counts, ["lang"], [desc("count"), "word"], per_language, "place"
    )
    return STOP_WORDS.union(word for (word,) in top_words.select("word").collect())


def failed_rules(metrics: Column, rules: Sequence[Rule]) -> Column:
    """Return the names of the rules that a metrics struct violates. Ratios are compared in exact decimal arithmetic."""

    def is_violated(rule: Rule) -> Column:
        value = metrics[rule.measure]
        denominator = metrics[rule.per] if rule.per else lit(1)
        too_low = (
            lit(False)
            if rule.low is None
            else value < denominator * Decimal(str(rule.low))
        )
        too_high = (
            lit(False)
            if rule.high is None
            else value > denominator * Decimal(str(rule.high))
        )
        return too_low | too_high

    return array_compact(
        array(*(when(is_violated(rule), rule.name) for rule in rules)).cast(
            "array<string>"
        )
    )


def text_metrics(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Compute a struct of all metrics, splitting the text into words and lines only once."""
    stop_word_variants = sorted(
        {*stop_words, *(word.capitalize() for word in stop_words)}
    )

    def compute_metrics(parts: Column) -> Column:
        full_text = parts["text"]
        words = parts["words"]
        lines = parts["lines"]
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(full_text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(full_text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(
                full_text, lit(rf"[^a-z{_WHITESPACE}\p{{L}}\p{{M}}]")
            ),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*+(?:[•‣◦▪●]|[-*]\s)"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    def split_text(full_text: Column) -> Column:
        words = array_remove(
            split(regexp_replace(full_text, r"[\x09-\x0D]", " "), " "), ""
        )
        lines = F.filter(
            split(full_text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]")
        )
        return struct(
            full_text.alias("text"), words.alias("words"), lines.alias("lines")
        )

    return bind(bind(text, split_text), compute_metrics)


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(replace(line, lit("\r")))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams. Duplicates are found by sorting, in O(n log n).

    Trigrams are first sorted as packed integers, with a hash in the high bits and the position in the low bits. Only
    those with matching hashes are then compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(3)]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), _POSITION_BITS) + start

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = transform(
        _find_duplicates(
            packed_trigrams, lambda packed: shiftright(packed, _POSITION_BITS)
        ),
        unpack_trigram,
    )
    starts = _find_duplicates(candidates, lambda candidate: candidate["words"])["start"]
    positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return when(size(words) < 4, 0).otherwise(size(array_distinct(positions)))


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. Sorting the elements must also sort them by key."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: key(x).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            ),
        )

    return bind(sort_array(values), filter_adjacent_duplicates)
