"""Multi-word phrase extraction."""

import functools
import importlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    when,
)

PhraseFinder = Callable[[Column], Column]
"""Maps a text to an array of its lowercase phrases of two or more words, in order of appearance."""

Chunker = Callable[[str], Iterable[str]]

# English stop words that delimit phrases. Articles are treated as content words.
STOP_WORDS = tuple(
    "and are as at by for from has in is of on or that to was with".split()
)

_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_WORD = f"{_WORD_CHARACTER}++(?:-{_WORD_CHARACTER}++)*+"


def stop_word_phrases(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Extract maximal word sequences delimited by stop words and punctuation (Rose et al., 2010).

    This is the default phrase finder. Only spaces and tabs may separate the words of a phrase. A single regex scans
    left to right; its second alternative consumes stop words and isolated words so that no match starts mid-word.
    """
    stop_word_pattern = "|".join(rf"\Q{word}\E" for word in stop_words)
    content_word = f"(?!(?:{stop_word_pattern})(?!-?{_WORD_CHARACTER})){_WORD}"
    normalized_text = regexp_replace(lower(text), r"[ \t]{2,}+|\t", " ")
    matches = regexp_extract_all(
        normalized_text, lit(f"({content_word}(?: {content_word})++)|{_WORD}"), 1
    )
    return array_remove(matches, "")


def normalize_phrase(chunk: Column) -> Column:
    """Lowercase the chunk, or return null if it has fewer than two words."""
    return when(chunk.rlike(r"(?U)\S\s+\S"), lower(chunk))


def parsed_phrases(load_chunker: Callable[[], Chunker]) -> PhraseFinder:
    """Build a phrase finder backed by a syntactic parser, which ``load_chunker`` loads once per task."""

    @pandas_udf("array<string>")
    def extract_chunks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        chunker = load_chunker()
        for texts in batches:
            yield pd.Series(
                [list(chunker(text)) if text else [] for text in texts], dtype=object
            )

    return lambda text: array_compact(transform(extract_chunks(text), normalize_phrase))


def noun_phrases(model_name: str = "en_core_web_sm") -> PhraseFinder:
    """Build a noun phrase finder. Requires spaCy and the given model on the executors."""
    return parsed_phrases(functools.partial(_load_noun_chunker, model_name))


def _load_noun_chunker(model_name: str) -> Chunker:
    nlp = importlib.import_module("spacy").load(model_name)

    def extract_noun_chunks(text: str) -> list[str]:
        nlp.max_length = max(nlp.max_length, len(text))
        return [span.text for span in nlp(text).noun_chunks]

    return extract_noun_chunks


def head_word(term: Column) -> Column:
    """Return the last word of a phrase, which in English is its head noun."""
    return substring_index(term, " ", -1)


def word_tokens(text: Column) -> Column:
    """Tokenize text into maximal sequences of two or more letters, numbers and underscores."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}_]{2,}+"), 0)
