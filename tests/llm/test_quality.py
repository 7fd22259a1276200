import random
import re
from collections import Counter

import pytest

from strataloom.llm import queries
from strataloom.llm.quality import Rule, assess_quality, filter_by_quality
from tests.llm.support import (
    generate_edge_case_texts,
    documents,
    make_edge_case_rows,
    generate_prose,
    records,
    read_records,
)
from tests.support import to_multiset, get_final_plan

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
VALID_TEXT = generate_prose(1, 80)
INVALID_TEXTS = {
    "too_short": generate_prose(1, 49),
    "repetitive": f"{generate_prose(1, 40)} {generate_prose(1, 40)}",
    "word_length": VALID_TEXT.replace("a", "a" * 30),
    "symbols": VALID_TEXT.replace("a", "#"),
    "capitals": VALID_TEXT.upper().replace("THE", "the"),
    "non_letters": re.sub("[aioubcdfglm]", "1", VALID_TEXT),
    "stop_words": VALID_TEXT.replace("the", "thy"),
    "duplicate_lines": VALID_TEXT + "\nmenu" * 5,
    "bullet_lines": "• " + VALID_TEXT.replace(" the ", " the\n• "),
    "ellipsis_lines": VALID_TEXT.replace(" the ", "...\r\nthe "),
}


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    rng = random.Random(3)
    short_texts = [
        " ".join(rng.choices(["a", "b", "ab", "c\n"], k=size % 14))
        for size in range(300)
    ]
    rows = [
        *make_edge_case_rows(),
        (8, "a b c d " * 30_000),
        *enumerate([*generate_edge_case_texts(500), *short_texts], 10),
    ]
    expected = Counter((doc_id, *reference_metrics(text)) for doc_id, text in rows)
    assert (
        to_multiset(assess_quality(documents(spark, rows)), "doc_id", *METRIC_COLUMNS)
        == expected
    )


def test_rules_fail_independently_and_valid_rows_keep_their_columns(spark):
    docs = documents(
        spark,
        [*enumerate(INVALID_TEXTS.values()), (None, VALID_TEXT), (None, VALID_TEXT)],
    )
    failed_rules = {
        row["doc_id"]: row["failed_rules"] for row in records(assess_quality(docs))
    }
    assert failed_rules == {
        None: [],
        **{doc_id: [name] for doc_id, name in enumerate(INVALID_TEXTS)},
    }
    assert to_multiset(filter_by_quality(docs)) == to_multiset(
        docs.filter("doc_id IS NULL")
    )


@pytest.mark.parametrize(("symbols", "kept"), [(7, True), (8, False), (6, False)])
def test_ratio_thresholds_are_inclusive(spark, symbols, kept):
    docs = documents(spark, [(1, "# " * symbols + "w " * (100 - symbols))])
    assert (
        records(
            assess_quality(docs, [Rule("exact", "n_symbols", "n_words", 0.07, 0.07)])
        )[0]["kept"]
        is kept
    )


def test_handles_empty_input_and_empty_rule_list(spark):
    assert records(assess_quality(documents(spark, []))) == []
    assert filter_by_quality(documents(spark, [(1, None)]), rules=[]).count() == 1


def test_document_quality_query_is_single_projection_and_matches_labels(
    spark, data_dir
):
    assessed = queries.document_quality(spark, data_dir)
    plan = get_final_plan(
        assess_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange|Generate", plan)
    texts = {doc["doc_id"]: doc["text"] for doc in read_records(data_dir, "documents")}
    labels = {
        label["doc_id"]: label["quality"] for label in read_records(data_dir, "labels")
    }
    actual = records(assessed)
    assert len(actual) == len(texts)
    for row in actual:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            texts[row["doc_id"]]
        )
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    labelled_rows = [
        row
        for row in actual
        if labels.get(row["doc_id"]) is not None and not row["base_failed"]
    ]
    assert sum(
        row["kept"] == labels[row["doc_id"]] for row in labelled_rows
    ) >= 0.98 * len(labelled_rows)
