import math
import re
import zlib
from collections import Counter

import pytest

from strataloom.llm import queries
from strataloom.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import documents, make_edge_case_rows, records, read_records
from tests.support import to_multiset

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (1, "The weather is nice, and the house is near the river.", "en"),
    (2, "With the north wind there is nothing to do.", "en"),
    (3, "Das Wetter ist schön und das Haus steht am Fluss.", "de"),
    (4, "Погода хорошая, и дом стоит у реки.", "ru"),
]


def count_ngrams(text: str) -> Counter:
    letters = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
    return Counter(
        letters[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(letters) - size + 1)
    )


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    unlabelled_rows = [(5, "no label here", None), (6, "nor here", "und")]
    model = train_language_model(
        documents(spark, TRAINING_ROWS + unlabelled_rows, LABELLED_SCHEMA),
        hash_bits=20,
        smoothing=0.5,
    )
    texts = ["is", "das 12 Haus!", "ДОМ", "a", "zq"]
    vocabulary = {ngram for _, text, _ in TRAINING_ROWS for ngram in count_ngrams(text)}
    for row in records(
        identify_languages(documents(spark, [*enumerate(texts)]), model)
    ):
        known_ngrams = [
            ngram
            for ngram in count_ngrams(texts[row["doc_id"]]).elements()
            if ngram in vocabulary
        ]
        scores = {}
        for language in model.languages:
            per_doc_counts = [
                count_ngrams(text)
                for _, text, label in TRAINING_ROWS
                if label == language
            ]
            counts = sum(per_doc_counts, Counter())
            likelihoods = (
                (counts[ngram] + 0.5) / (counts.total() + 2**19)
                for ngram in known_ngrams
            )
            scores[language] = len(per_doc_counts) * math.prod(likelihoods)
        assert row["lang_pred"] == max(scores, key=scores.get)
        assert row["score"] == pytest.approx(
            max(scores.values()) / sum(scores.values())
        )


def test_scores_all_edge_case_rows_and_rejects_texts_without_letters(spark):
    model = train_language_model(
        documents(spark, [*TRAINING_ROWS, (None, None, "en")], LABELLED_SCHEMA)
    )
    rows = [
        *make_edge_case_rows(),
        (8, "12 + 3 🔧"),
        (9, "𠀀"),
        (10, "the river " * 200 + "дом у реки " * 5_000),
    ]
    docs = documents(spark, rows)
    predictions = records(identify_languages(docs, model))
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert {
        (row["doc_id"], row["score"])
        for row in predictions
        if row["lang_pred"] == "und"
    } == {(doc_id, 0) for doc_id in (None, 1, 2, 3, 8)}
    assert to_multiset(filter_by_language(docs, model, 0.9, ["ru"])) == to_multiset(
        docs.filter("doc_id = 10")
    )


def test_rejects_unseen_scripts_despite_class_imbalance(spark):
    model = train_language_model(
        documents(spark, TRAINING_ROWS[:2] * 20 + TRAINING_ROWS[2:], LABELLED_SCHEMA),
        hash_bits=20,
    )
    texts = [
        "the house is near the north river",
        "Ο καιρός είναι καλός σήμερα",
        "今天天气很好",
        "the river 河",
        "12",
    ]
    docs = documents(spark, [*enumerate(texts)])
    english_ngrams = count_ngrams(TRAINING_ROWS[0][1]) + count_ngrams(
        TRAINING_ROWS[1][1]
    )
    for row in records(identify_languages(docs, model).filter("lang_pred != 'und'")):
        counts = count_ngrams(texts[row["doc_id"]])
        assert row["lang_pred"] == "en" and row["score"] > 0.9
        assert row["familiarity"] == pytest.approx(
            sum(counts[ngram] for ngram in english_ngrams) / counts.total()
        )
    assert to_multiset(filter_by_language(docs, model), "doc_id") == {(0,): 1, (3,): 1}


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = documents(
        spark,
        [
            (1, "some words", None),
            (2, "12 + 3", None),
            (3, None, None),
            (4, "𠀀", None),
        ],
        LABELLED_SCHEMA,
    )
    model = train_language_model(docs)
    assert to_multiset(filter_by_language(docs, model)) == to_multiset(
        docs.filter("doc_id IN (1, 4)")
    )
    assert records(filter_by_language(docs, model, languages=["en"])) == []


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same", "nb"), (2, "same", "da")], LABELLED_SCHEMA)
    assert to_multiset(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    ) == {("da", 0.5): 2}


def test_training_and_prediction_handle_empty_input(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    training_df = documents(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    assert to_multiset(
        identify_languages(training_df, train_language_model(empty_df)),
        "lang_pred",
        "score",
    ) == {("und", 0): 4}
    assert (
        records(identify_languages(empty_df, train_language_model(training_df))) == []
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most 2 languages"):
        train_language_model(
            documents(spark, TRAINING_ROWS, LABELLED_SCHEMA), hash_bits=23
        )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    docs_by_id = {doc["doc_id"]: doc for doc in read_records(data_dir, "documents")}
    predictions = records(queries.document_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(docs_by_id)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    held_out = [
        (row, docs_by_id[row["doc_id"]]) for row in predictions if row["held_out"]
    ]
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in held_out
        if doc["text"] and doc["lang"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_predictions(spark, folder):
    def predict(held_out_label: str) -> Counter:
        examples = enumerate(TRAINING_ROWS * 8)
        rows = [
            (n, text, held_out_label if zlib.crc32(b"%d" % n) % 4 == 2 else lang)
            for n, (_, text, lang) in examples
        ]
        documents(spark, rows, LABELLED_SCHEMA).write.parquet(
            f"{folder}/{held_out_label}/documents.parquet"
        )
        return to_multiset(
            queries.document_languages(spark, f"{folder}/{held_out_label}")
        )

    predictions = predict("xx")
    assert predictions == predict("en") and any(
        held_out for _, held_out, _, _ in predictions
    )
