"""The insults in this module are synthetic nonsense words."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strataloom.llm import queries, toxicity
from strataloom.llm.hashed_terms import TermSet, count_terms, hash_terms
from strataloom.llm.toxicity import (
    SparseFeatureMatrix,
    ToxicityModel,
    fit_non_negative,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    documents,
    get_training_data_dir,
    make_edge_case_rows,
    generate_prose,
    records,
    read_records,
)
from tests.support import to_multiset

INSULTS = ["zorkwit", "Blug!", "(snerdle)"]
CORPUS = [
    (n, f"{generate_prose(n, 30)} {INSULTS[n % 3] if n % 5 == 0 else 'friend'}")
    for n in range(900)
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 3 == 1


def test_detects_unlabelled_toxic_texts_and_scores_edge_cases(spark):
    toxic_df = documents(spark, [*CORPUS[:300:5], (None, None)])
    corpus_df = documents(spark, [*CORPUS, (None, None)])
    model = train_toxicity_model(toxic_df, corpus_df, prior=0.2)
    flagged_df = score_toxicity(corpus_df, model).filter("predicted = 1")
    assert to_multiset(flagged_df, "doc_id") == Counter((n,) for n in range(0, 900, 5))
    scored = records(
        score_toxicity(
            documents(
                spark,
                [*make_edge_case_rows(), (8, f"{generate_prose(8, 50_000)} ZORKWIT")],
            ),
            model,
        )
    )
    assert len(scored) == len(make_edge_case_rows()) + 1 and [
        row["doc_id"] for row in scored if row["predicted"]
    ] == [8]


def test_overfitting_does_not_drive_negative_class_risk_below_zero():
    toxic = pa.array([[i] for i in range(20)])
    unlabelled = pa.array([[]] * 200, pa.list_(pa.int64()))
    *weights, bias = fit_non_negative(
        SparseFeatureMatrix(toxic).sums,
        SparseFeatureMatrix(unlabelled).sums,
        20,
        prior=0.3,
        steps=300,
    )
    assert (
        1 / (1 + np.exp(-bias))
        - 0.3 * np.mean(1 / (1 + np.exp(-np.add(weights, bias))))
        > -0.05
    )


def test_scores_equal_prior_without_examples_or_corpus(spark):
    empty_df = documents(spark, [])
    sample_df = documents(spark, CORPUS[:2])
    for toxic_df, unlabelled_df in [
        (empty_df, sample_df),
        (sample_df, empty_df),
        (sample_df, sample_df),
    ]:
        model = train_toxicity_model(toxic_df, unlabelled_df, prior=0.25)
        assert [
            row["score"] for row in records(score_toxicity(sample_df, model))
        ] == pytest.approx([0.25, 0.25])
    assert records(score_toxicity(empty_df, model)) == []


def test_threshold_is_inclusive_and_repeated_term_counts_once(spark):
    docs_df = documents(spark, [(1, "zorkwits, zorkwitted")])
    assert to_multiset(
        score_toxicity(
            docs_df, ToxicityModel.of_terms({"zorkw*": 2.0}, -2.0), threshold=0.5
        )
    ) == {(1, 0.5, 1): 1}


def test_counts_document_frequency_and_term_set_has_no_false_negatives():
    term_counts = dict(
        zip(
            *count_terms(pa.array(["Blug blug BLUG, zorkwit", "", "blug"])), strict=True
        )
    )
    assert term_counts == dict(
        zip(
            hash_terms(["blug", "blug+", "zorkwit", "zorkw*", "zorkwit*"]),
            [2, 1, 1, 1, 1],
        )
    )
    members, non_members = (
        hash_terms([f"{prefix}{i}" for i in range(50_000)]) for prefix in ("in", "out")
    )
    terms = TermSet.of_hashes(members)
    assert (terms.features(members) >= 0).all() and (
        terms.features(non_members) >= 0
    ).sum() < 10


def test_sparse_fit_matches_dense_reference():
    rng, prior = np.random.default_rng(3), 0.3
    dense = [
        rng.random((num_rows, 12)) < max_density * rng.random(12)
        for num_rows, max_density in ((40, 0.8), (300, 0.1))
    ]
    toxic, unlabelled = (
        np.column_stack([matrix, np.ones(len(matrix))]) for matrix in dense
    )
    weights, momentum, variance, risks = (
        np.append(np.zeros(12), np.log(prior / (1 - prior))),
        0,
        0,
        [],
    )
    for step in range(1, 41):
        toxic_scores, unlabelled_scores = (
            1 / (1 + np.exp(-matrix @ weights)) for matrix in (toxic, unlabelled)
        )
        positive_grad = -prior * toxic_scores * (1 - toxic_scores) @ toxic / 40
        negative_grad = (
            unlabelled_scores * (1 - unlabelled_scores) @ unlabelled / 300
            + positive_grad
        )
        risks.append(unlabelled_scores.mean() - prior * toxic_scores.mean())
        grad = (
            positive_grad
            + negative_grad
            + np.append(np.full(12, 0.002 * prior / 40), 0)
            if risks[-1] >= 0
            else -negative_grad
        )
        momentum = 0.9 * momentum + 0.1 * grad
        variance = 0.99 * variance + 0.01 * grad**2
        weights -= (
            0.1 * momentum / (1 - 0.9**step) / np.sqrt(variance / (1 - 0.99**step))
        )
        weights[:-1] = weights[:-1].clip(0)
    sparse = (
        SparseFeatureMatrix(pa.array([*map(np.flatnonzero, matrix)])).sums
        for matrix in dense
    )
    assert min(risks) < 0 and fit_non_negative(
        *sparse, 12, prior, steps=40
    ) == pytest.approx(weights, abs=1e-5)


def test_distributed_training_matches_single_task_training(
    spark, monkeypatch, many_partitions
):
    toxic_df = documents(spark, CORPUS[:300:5])
    corpus_df = documents(spark, CORPUS)
    single_task = train_toxicity_model(toxic_df, corpus_df, prior=0.2, steps=5)
    monkeypatch.setattr(toxicity, "_MOST_ENTRIES_IN_ONE_TASK", 0)
    distributed = train_toxicity_model(
        toxic_df, corpus_df.repartition(5), prior=0.2, steps=5
    )
    assert distributed.weights.any() and [*distributed.weights, distributed.bias] == [
        *single_task.weights,
        single_task.bias,
    ]


def test_held_out_and_duplicate_labels_do_not_affect_scores(spark, tmp_path):
    results = []
    for corrupt_labels in (False, True):
        input_dir = tmp_path / str(corrupt_labels)
        input_dir.mkdir()
        labels = [
            {
                "doc_id": n,
                "toxic": int((n % 5 == 0) != (corrupt_labels and is_held_out(n))),
            }
            for n in range(400)
        ]
        labels += [{"doc_id": n, "toxic": 0} for n in range(400)] * corrupt_labels
        pq.write_table(pa.Table.from_pylist(labels), input_dir / "labels.parquet")
        pq.write_table(
            pa.table([*zip(*CORPUS, strict=True)], ["doc_id", "text"]),
            input_dir / "documents.parquet",
        )
        results.append(to_multiset(queries.document_toxicity(spark, str(input_dir))))
    assert results[0] == results[1]


def test_precision_and_recall_on_held_out_documents(spark):
    labels = {
        label["doc_id"]: label["toxic"]
        for label in read_records(get_training_data_dir(), "labels")
    }
    scored = records(queries.document_toxicity(spark, get_training_data_dir()))
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        for row in scored
    )
    confusion = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scored
        if row["held_out"]
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[1, 1] >= 9 * confusion[0, 1]
    ), confusion
