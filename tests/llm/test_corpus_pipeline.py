"""Corpus pipeline tests. The email address and secret tokens in this module are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from strataloom.llm.tokenizing import vocabulary_file
from strataloom.runtime import store
from tests.llm.support import documents, generate_prose, records

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_applies_each_stage_and_packed_ids_decode_to_cleaned_text(spark):
    texts = [
        (1, generate_prose(1, 300)),
        (2, f"{generate_prose(1, 300)} with a tail"),
        (3, f"{generate_prose(3, 80)} ann@example.com"),
        (4, generate_prose(4, 30_000)),
        (5, "12345 " * 100),
        (6, None),
        (7, ""),
        (8, "buy the thing " * 40),
        (9, generate_prose(9, 90)),
        (9, generate_prose(9, 90)),
        (None, generate_prose(10, 70)),
    ]
    rows = [
        (doc_id, text, None if doc_id == 3 else "en", None, None)
        for doc_id, text in texts
    ]
    docs = documents(spark, rows, DOCUMENTS_SCHEMA)
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row["doc_id"] or 0 for row in records(docs)))
    assert doc_ids_by_stage == [
        [0, 1, 2, 3, 4, 8, 9, 9],
        [0, 1, 2, 3, 4, 9, 9],
        [0, 1, 3, 4, 9],
        [0, 1, 3, 4, 9],
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in records(docs))

    packed_rows = sorted(
        records(corpus_pipeline.STAGES[-1][1](spark, docs, "")),
        key=lambda row: row["piece"],
    )
    tokenizer = Tokenizer.from_file(vocabulary_file(corpus_pipeline.TOKENIZER))
    for doc_id in (None, 1, 3, 4, 9):
        *ids, eos_id = np.frombuffer(
            b"".join(row["ids"] for row in packed_rows if row["doc_id"] == doc_id),
            "<u4",
        ).tolist()
        assert (tokenizer.decode(ids), eos_id) == (
            dict(texts)[doc_id].replace("ann@example.com", "[EMAIL]"),
            0,
        )


def test_pipeline_handles_empty_input(spark, folder):
    documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert records(corpus_pipeline.run(spark, folder)) == []


def test_trained_language_passes_quality_rules_and_secrets_are_masked(spark):
    to_cyrillic = str.maketrans("abcdefghilmnoprstu", "абцдефгхилмнопрсту")
    rows = [
        (
            n,
            f'{generate_prose(n, 80).translate(to_cyrillic)} token = "{n}0123456789abcdef"',
            "ru",
        )
        for n in range(3)
    ]
    docs = documents(
        spark,
        [*rows, (9, generate_prose(9, 80), "en")],
        "doc_id bigint, text string, lang string",
    )
    cleaned_df = docs
    for stage_name in ("language_id", "quality_rules", "personal_data"):
        cleaned_df = store(
            dict(corpus_pipeline.STAGES)[stage_name](spark, cleaned_df, "")
        )
    assert cleaned_df.dtypes == docs.dtypes
    assert sorted(
        row["text"].endswith('token = "[SECRET]"') for row in records(cleaned_df)
    ) == [False, True, True, True]
