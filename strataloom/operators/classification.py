"""Short-text classification, such as predicting a category from a product name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lower,
    struct,
)

from strataloom.functions.phrases import word_tokens
from strataloom.operators.relational import top_n_per_key, lookup, argmax_by_support
from strataloom.runtime import materialize

# Smoothing term added to each word's total count to down-weight rare words.
_VOTE_SMOOTHING = 2
# Votes are scaled to integers up to this value so that their sum is independent of row order.
_VOTE_SCALE = 1_000_000


def predict_labels(
    examples: DataFrame,
    key_col: str,
    text_col: str,
    label_col: str,
    prediction_col: str,
) -> DataFrame:
    """Return the key, label and prediction for every example, labelled or not. ``key_col`` must be unique.

    Each word votes for its most frequent label, weighted by confidence. Texts with no known words fall back to the most
    frequent label overall. Predictions are exact leave-one-out: an example's own label is first subtracted from all
    counts, as if the model had been trained without it. That can only promote the second-ranked label, so the top two
    labels per word are sufficient and the cost does not grow with the number of labels.
    """
    words = array_distinct(word_tokens(lower(text_col))).alias("words")
    tokenized = materialize(
        examples.select(col(key_col).alias("key"), col(label_col).alias("own"), words)
    )
    occurrences = tokenized.select("key", "own", explode("words").alias("word"))

    top_candidate = expr(
        "array_min(transform(leaders, l -> named_struct('deficit', int(l.label <=> own) - l.count, 'label', l.label)))"
    )
    confidence = -col("favourite.deficit") / (
        col("total") - col("own").isNotNull().cast("int") + _VOTE_SMOOTHING
    )
    scores = (
        lookup(occurrences, _top_labels_per_word(occurrences), "word", "inner")
        .withColumn("favourite", top_candidate)
        .filter("favourite.deficit < 0")
        .groupBy("key", "favourite.label")
        .agg(F.sum(ceil(_VOTE_SCALE * confidence**2)).alias("score"))
    )
    predictions = scores.groupBy("key").agg(
        argmax_by_support("label", "score").alias("elected")
    )

    fallback_labels = (
        _label_counts(tokenized)
        .orderBy(desc("count"), "label")
        .limit(2)
        .agg(_collect_label_counts())
        .scalar()
    )
    joined = tokenized.join(predictions, "key", "left").withColumn(
        "leaders", fallback_labels
    )
    return joined.select(
        "key", "own", coalesce("elected", top_candidate["label"])
    ).toDF(key_col, label_col, prediction_col)


def _label_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    return (
        df.dropna(subset="own").groupBy(*group_cols, col("own").alias("label")).count()
    )


def _collect_label_counts() -> Column:
    return collect_list(struct("label", "count")).alias("leaders")


def _top_labels_per_word(occurrences: DataFrame) -> DataFrame:
    """Return each word's labelled example count (``total``) and its two most frequent labels (``leaders``)."""
    counts = _label_counts(occurrences, "word")
    top_labels = (
        top_n_per_key(counts, ["word"], [desc("count"), "label"], 2, "place")
        .groupBy("word")
        .agg(_collect_label_counts())
    )
    return top_labels.join(
        counts.groupBy("word").agg(F.sum("count").alias("total")), "word"
    )
