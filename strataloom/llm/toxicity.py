"""Toxicity classification from positive and unlabelled text, using non-negative PU learning (Kiryo et al., 2017).

Unlabelled text is a mixture in which a fraction ``prior`` is toxic. There are no negative labels, so the risk on clean
text is estimated as the risk on unlabelled text minus ``prior`` times that on the toxic examples. A flexible model can
drive this estimate below zero by overfitting the examples; the non-negative estimator corrects it when that happens.

The classifier is linear in binary term features. A term is a word, a word stem (``idiot*``) or a repeat of either
(``idiot+``). Features are not normalized by length, so one insult counts as much in a long text as in a short one.
"""

import functools
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    log,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from strataloom.llm.batches import map_texts, rebatch, sanitize_text
from strataloom.llm.hashed_terms import (
    TermSet,
    count_terms,
    features_by_text,
    hash_terms,
)
from strataloom.runtime import store_with_count, store_with_metric, workspace

_TERM_COUNT_BATCH_BYTES = 1 << 23
_MIN_EXAMPLES = 3
# Minimum log-likelihood ratio and estimated precision for a term to be selected as a feature.
_MIN_LOG_LIKELIHOOD_RATIO = 5.0
_MIN_PRECISION = 0.5
_LEARNING_RATE = 0.1
# L1 penalty per unit of weight, measured in misclassified examples.
_L1_PENALTY = 0.002
# Scores and gradients are rounded to multiples of 1 / scale so that their sums do not depend on row order.
_QUANTIZATION_SCALE = float(2**30)
_MOST_ENTRIES_IN_ONE_TASK = 2_000_000

SumsFunction = Callable[[np.ndarray], np.ndarray]
"""Maps model parameters to aggregates over a set of rows: ``[*score_gradient_sums, score_sum, row_count]``."""


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose log odds of toxicity are ``bias`` plus the ``weights`` of the ``terms`` present in a text."""

    terms: TermSet
    weights: np.ndarray
    bias: float

    @classmethod
    def of_terms(cls, weights: Mapping[str, float], bias: float) -> "ToxicityModel":
        """Build a model from explicit term weights."""
        hashes = hash_terms(list(weights))
        terms = TermSet.of_hashes(hashes)
        return cls(
            terms, np.bincount(terms.features(hashes), list(weights.values())), bias
        )

    def score(self, text: str | Column = "text") -> Column:
        """Return a toxicity score from 0 to 1. Null or empty text has no terms and gets the lowest score."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    SparseFeatureMatrix(features_by_text(texts, self.terms)).times(
                        self.weights
                    )
                    + self.bias
                )
            )

        return map_texts(score_batch, "double", text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row. ``predicted`` is 1 for scores at or above the threshold.

    There is no shuffle, so null ids, duplicate rows and empty input pass through. Long texts are not truncated, and
    other columns are ignored.
    """
    scored = docs.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = 50_000,
    steps: int = 300,
) -> ToxicityModel:
    """Train on the ``text`` of confirmed ``toxic`` rows and ``unlabelled`` rows, of which a fraction ``prior`` is toxic.

    Terms are counted over all rows, and every discriminative term becomes a feature. A single risk is then minimized
    over all unlabelled rows and a sample of at most ``max_examples`` toxic examples.

    Null text is treated as empty, and duplicate rows count once per occurrence. If either input is empty or no term is
    discriminative, the model scores every text with the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1.")
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    baseline_model = ToxicityModel.of_terms({}, math.log(prior / (1 - prior)))
    unlabelled = unlabelled.select("doc_id", sanitize_text().alias("text"))
    corpus_size = unlabelled.count()
    with workspace(toxic.sparkSession, "toxicity") as folder:
        toxic, example_count = store_with_count(
            toxic.select("doc_id", sanitize_text().alias("text")), f"{folder}/examples"
        )
        if not example_count or not corpus_size:
            return baseline_model
        terms = TermSet.of_table(
            _select_discriminative_terms(
                _term_counts(toxic, unlabelled), example_count / corpus_size, prior
            )
        )
        if not terms.feature_count:
            return baseline_model
        features = map_texts(
            lambda texts: features_by_text(texts, terms), "array<int>"
        ).alias("features")
        sample_hash = xxhash64("doc_id", "text").alias("draw")
        sampled = toxic.filter(
            pmod(sample_hash, lit(example_count)) < max_examples
        ).select(sample_hash, features)
        examples = SparseFeatureMatrix(
            sampled.orderBy("draw")
            .limit(max_examples)
            .toArrow()["features"]
            .combine_chunks()
        )

        feature_sets = (
            unlabelled.select(features)
            .groupBy(sort_array("features").alias("features"))
            .count()
        )
        feature_sets, entries = store_with_metric(
            feature_sets, F.sum(size("features") + 1), f"{folder}/unlabelled"
        )
        fit = functools.partial(
            fit_non_negative,
            examples.sums,
            width=terms.feature_count,
            prior=prior,
            steps=steps,
        )
        *weights, bias = _fit_distributed(feature_sets, entries, fit)
    return ToxicityModel(terms, np.array(weights), float(bias))


def fit_non_negative(
    toxic: SumsFunction, unlabelled: SumsFunction, width: int, prior: float, steps: int
) -> np.ndarray:
    """Minimize the non-negative PU risk under sigmoid loss with Adam. Return ``width`` weights followed by the bias.

    Weights are clipped at zero because every term was selected as an indicator of toxicity.
    """
    parameters = np.append(np.zeros(width), math.log(prior / (1 - prior)))
    momentum, variance = np.zeros((2, width + 1))
    for step in range(1, steps + 1):
        toxic_sums = toxic(parameters)
        unlabelled_sums = unlabelled(parameters)
        penalty = np.append(np.full(width, _L1_PENALTY * prior / toxic_sums[-1]), 0)
        toxic_component = prior * toxic_sums / toxic_sums[-1]
        clean_component = unlabelled_sums / unlabelled_sums[-1] - toxic_component
        clean_gradient = clean_component[:-2]
        clean_risk = clean_component[-2]
        gradient = (
            clean_gradient - toxic_component[:-2] + penalty
            if clean_risk >= 0
            else -clean_gradient
        )
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        parameters -= (
            _LEARNING_RATE
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-12)
        )
        parameters[:-1] = _quantize(np.maximum(parameters[:-1], 0))
    return parameters


class SparseFeatureMatrix:
    """A sparse binary matrix built from each row's feature indices and optional occurrence count."""

    def __init__(self, feature_lists: pa.ListArray, counts: np.ndarray | None = None):
        self._counts = np.ones(len(feature_lists)) if counts is None else counts
        self._owners = np.repeat(
            np.arange(len(feature_lists)), feature_lists.value_lengths().to_numpy()
        )
        self._columns = feature_lists.flatten().to_numpy().astype(np.intp)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self._owners, weights[self._columns], len(self._counts))

    def sums(self, parameters: np.ndarray) -> np.ndarray:
        """Return the gradient sums, score sum and row count described by :data:`SumsFunction`."""
        scores = _sigmoid(self.times(parameters) + parameters[-1])
        gradients = self._counts * _quantize(scores * (1 - scores))
        score_sum = (self._counts * _quantize(scores)).sum()
        feature_gradients = np.bincount(
            self._columns, gradients[self._owners], len(parameters) - 1
        )
        return np.append(
            feature_gradients, [gradients.sum(), score_sum, self._counts.sum()]
        )


def _fit_distributed(
    feature_sets: DataFrame, entries: int, fit: Callable[[SumsFunction], np.ndarray]
) -> np.ndarray:
    """Run ``fit`` on materialized ``(features, count)`` rows, aggregating the per-partition sums at each step.

    If the data fits in a single task, all steps run in that task instead, with identical sums and results.
    """

    def to_matrix(batch: pa.RecordBatch) -> SparseFeatureMatrix:
        return SparseFeatureMatrix(batch["features"], batch["count"].to_numpy())

    def sum_over_partitions(
        df: DataFrame, compute: Callable[[Iterator[SparseFeatureMatrix]], np.ndarray]
    ) -> np.ndarray:
        def compute_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = np.atleast_1d(compute(map(to_matrix, batches))).astype(float)
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

        totals = (
            df.mapInArrow(compute_partition, "place bigint, value double")
            .groupBy("place")
            .agg(F.sum("value").alias("value"))
        )
        return totals.toArrow().sort_by("place")["value"].to_numpy()

    def fit_in_single_task(matrices: Iterator[SparseFeatureMatrix]) -> np.ndarray:
        cached_matrices = list(matrices)
        return fit(
            lambda parameters: sum(
                matrix.sums(parameters) for matrix in cached_matrices
            )
        )

    if entries <= _MOST_ENTRIES_IN_ONE_TASK:
        return sum_over_partitions(feature_sets.coalesce(1), fit_in_single_task)
    return fit(
        lambda parameters: sum_over_partitions(
            feature_sets,
            lambda matrices: sum(matrix.sums(parameters) for matrix in matrices),
        )
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _term_counts(toxic: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Return each input's document frequencies as ``(term, toxic, mixed)``, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _TERM_COUNT_BATCH_BYTES):
            yield pa.record_batch(
                list(count_terms(batch["text"].combine_chunks())), ["term", "rows"]
            )

    toxic_counts, unlabelled_counts = (
        df.mapInArrow(count_partition, "term bigint, rows bigint")
        for df in (toxic, unlabelled)
    )
    combined = toxic_counts.selectExpr("term", "rows AS toxic", "0 AS mixed").union(
        unlabelled_counts.selectExpr("term", "0", "rows")
    )
    return combined.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("mixed").alias("mixed")
    )


def _select_discriminative_terms(
    counts: DataFrame, size_ratio: float, prior: float
) -> DataFrame:
    """Select terms that are overrepresented in the toxic examples, using a Poisson likelihood-ratio test."""
    observed = col("toxic")
    expected = greatest("mixed", lit(1)) * size_ratio
    log_likelihood_ratio = observed * log(observed / expected) - (observed - expected)
    is_frequent = (
        (observed >= _MIN_EXAMPLES)
        & (observed > expected)
        & (observed * prior >= expected * _MIN_PRECISION)
    )
    return counts.filter(
        is_frequent & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
