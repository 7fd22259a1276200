"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from strataloom.functions.arrays import bind
from strataloom.llm.batches import (
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    text_spans,
)

UNDETERMINED = "und"
# Maximum cells (languages times buckets, eight bytes each) in the matrix that is collected and broadcast.
MAX_MODEL_CELLS = 1 << 24

_SLICE_BYTES = 1 << 18
# The golden-ratio multiplier of Fibonacci hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))
_IS_BASIC_LETTER = np.char.isalpha(np.arange(1 << 16, dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and ``log_likelihoods[language, bucket]`` for n-grams of up to ``order`` characters."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    order: int


def train_language_model(
    docs: DataFrame, order: int = 3, hash_bits: int = 16, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows whose ``lang`` is null or ``und``.

    Each task pre-aggregates its n-gram counts in one matrix, so a dominant language does not skew the shuffle.
    Duplicate rows are counted each time. With no labelled rows, the model has no languages. Raises ``ValueError`` if
    there are more languages than ``MAX_MODEL_CELLS`` allows.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(col("lang") != UNDETERMINED)
    num_buckets = 1 << hash_bits
    max_languages = MAX_MODEL_CELLS // num_buckets
    doc_counts = dict(
        sorted(labelled.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{hash_bits} hash bits allow at most {max_languages} languages; use fewer bits."
        )
    language_ids = {language: index for index, language in enumerate(doc_counts)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(language_ids), num_buckets + 1), np.int64)
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            for code, language in enumerate(labels.dictionary.to_pylist()):
                texts = batch["text"].filter(labels.indices.to_numpy() == code)
                for start, end in text_spans(texts, _SLICE_BYTES):
                    for ngrams in _hashed_ngrams(
                        *_normalize_letters(texts[start:end]), order, hash_bits
                    ):
                        counts[language_ids[language]] += np.bincount(
                            ngrams, minlength=num_buckets + 1
                        )
        flat_counts = counts[:, :num_buckets].ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(flat_counts), "count": flat_counts[flat_counts > 0]}
        )

    partial_counts = labelled.mapInArrow(count_ngrams, "cell bigint, count bigint")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.full((len(doc_counts), num_buckets), float(smoothing))
    counts.ravel()[totals["cell"].to_numpy()] += totals["count"].to_numpy()
    priors = np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    # Zero out n-grams never seen in training; with smoothing they would favour the language with the least text.
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)) * (
        counts > smoothing
    ).any(axis=0)
    return LanguageModel(tuple(doc_counts), np.log(priors), log_likelihoods, order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, familiarity)`` per row, using only its text; see :func:`predict_language`.

    There is no shuffle, so null ids, duplicate rows and empty input pass through. Long texts are not truncated, and
    other columns are ignored.
    """
    return docs.select(
        "doc_id", predict_language(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    min_familiarity: float = 0.4,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` (by default, any in the model) that meet both thresholds.

    If the model has no languages and ``languages`` is not given, every text that contains a letter is kept.
    """
    if not model.languages and languages is None:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    allowed = list(model.languages if languages is None else languages)

    def is_accepted(pred: Column) -> Column:
        return (
            pred["lang_pred"].isin(allowed)
            & (pred["score"] >= min_score)
            & (pred["familiarity"] >= min_familiarity)
        )

    return docs.filter(bind(predict_language(docs.sparkSession, model), is_accepted))


def predict_language(
    spark: SparkSession, model: LanguageModel, text: str | Column = "text"
) -> Column:
    """Return a struct ``(lang_pred, score, familiarity)``: the most likely language, its posterior and its fit.

    The posterior probability is normalized over the model's languages only, so it can be high for a script that none of
    them uses. ``familiarity`` is low in that case: it is the fraction of the text's n-grams that are more likely than
    the average bucket in the predicted language.

    Ties go to the language that sorts first. A text that is null or has no letters gets ``und`` with both metrics 0, as
    does every text if the model has no languages.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors
    order = model.order
    if not model.languages:
        return expr(
            f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, 0D AS familiarity)"
        )
    hash_bits = model.log_likelihoods.shape[1].bit_length() - 1
    broadcast_weights = spark.sparkContext.broadcast(
        np.pad(model.log_likelihoods, [(0, 0), (0, 1)])
    )

    def predict(texts: pa.Array) -> pa.Array:
        # The n-grams and offsets form a sparse CSR matrix, so multiplying it by the weights is a gather and a sum.
        letters, offsets = _normalize_letters(texts)
        log_scores = np.tile(log_priors[:, None], len(texts))
        ngrams_by_length = list(_hashed_ngrams(letters, offsets, order, hash_bits))
        for ngrams in ngrams_by_length:
            for language_id, weights in enumerate(broadcast_weights.value):
                log_scores[language_id] += np.add.reduceat(
                    weights.take(ngrams), offsets[:-1]
                )
        posterior = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
        has_letter = np.diff(offsets) > 1
        predicted_ids = log_scores.argmax(axis=0)
        fields = {
            "lang_pred": pa.array(
                labels[np.where(has_letter, predicted_ids, -1)], pa.string()
            ),
            "score": posterior * has_letter,
            "familiarity": _familiarity(
                broadcast_weights.value, predicted_ids, ngrams_by_length, offsets
            )
            * has_letter,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return map_texts(
        predict,
        "lang_pred string, score double, familiarity double",
        text,
        _SLICE_BYTES,
    )


def _familiarity(
    matrix: np.ndarray,
    predicted_ids: np.ndarray,
    ngrams_by_length: list[np.ndarray],
    offsets: np.ndarray,
) -> np.ndarray:
    """Return each text's fraction of n-grams with above-average likelihood in its language. Weight 0 means unseen."""
    lengths = np.diff(offsets)
    uniform_log_prob = -np.log(matrix.shape[1] - 1)
    row_starts = np.repeat(predicted_ids * matrix.shape[1], lengths)
    familiar_count = total_count = 0
    for shift, ngrams in enumerate(ngrams_by_length):
        weights = matrix.take(row_starts + ngrams)
        familiar_count += np.add.reduceat(
            (weights > uniform_log_prob) & (weights < 0), offsets[:-1], dtype=np.int64
        )
        total_count += np.maximum(lengths - shift, 0)
    return familiar_count / total_count


def _normalize_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of the lowercased texts, with one space around and between runs of letters."""
    padded = [f" {text.lower()} " for text in texts.to_numpy(zero_copy_only=False)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = _IS_BASIC_LETTER.take(code_points, mode="clip")
    non_bmp_indexes = np.flatnonzero(code_points >= len(_IS_BASIC_LETTER))
    is_letter[non_bmp_indexes] = np.char.isalpha(
        code_points[non_bmp_indexes].view("<U1")
    )
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = True
    return np.where(is_letter, code_points, _SPACE)[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, starts)
    )


def _hashed_ngrams(
    letters: np.ndarray, offsets: np.ndarray, order: int, hash_bits: int
) -> Iterator[np.ndarray]:
    """For each n, yield the n-gram bucket at every position; n-grams that overrun their text get ``1 << hash_bits``."""
    hashes = np.zeros(len(letters), np.uint32)
    for shift in range(order):
        hashes = (hashes + np.roll(letters, -shift)) * _MULTIPLIER
        buckets = (hashes >> np.uint32(32 - hash_bits)).astype(np.intp)
        for distance_from_end in range(1, shift + 1):
            buckets[np.maximum(offsets[1:] - distance_from_end, offsets[:-1])] = (
                1 << hash_bits
            )
        yield buckets
