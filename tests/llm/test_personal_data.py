"""All addresses, phone numbers, card numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import pytest

from strataloom.llm import queries
from strataloom.llm.mentions import KINDS, context_patterns, candidate_spans, rule_spans
from strataloom.llm.personal_data import PersonalDataFinder
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    records,
    read_records,
)
from tests.support import to_multiset, table

REFERENCE_PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def reference_spans(text: str) -> list[tuple[int, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
    )
    return sorted(
        (match.start(), kind, match.end())
        for kind, match in matches
        if is_valid(KINDS[kind], match[0])
    )


def added(spark, texts: list[str], **settings) -> set[tuple[str, str]]:
    rows = records(
        PersonalDataFinder(**settings).find(documents(spark, [*enumerate(texts)]))
    )
    spans = [
        (texts[row["doc_id"]], span)
        for row in rows
        for span in row["spans"]
        if not span["is_seed"]
    ]
    return {(span["kind"], text[span["start"] : span["end"]]) for text, span in spans}


def test_rule_spans_match_reference_regexes_and_candidate_spans_do_not_overlap():
    rng = random.Random(5)
    parts = [
        *"a_@@...-  +()0159🔧٣\n",
        "255",
        "256",
        "0007",
        "+1 ",
        "b.c",
        "1.2.",
        "4111 1111 ",
        "11111111",
        "555-0100",
    ]
    kind_counts = Counter()
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 16)))
        seeds = rule_spans(text)
        assert seeds == reference_spans(text), text
        kind_counts.update(seed.kind for seed in seeds)
        covered = [
            offset
            for start, end in candidate_spans(text, seeds)
            for offset in range(start, end)
        ]
        assert len(set(covered)) == len(covered), text
        assert not any(
            seed.start <= offset < seed.end for seed in seeds for offset in covered
        ), text
    assert min(kind_counts[kind] for kind in range(4)) > 20


def test_long_runs_take_linear_time():
    start_time = time.perf_counter()
    for text in (
        "a" * 300_000 + " @",
        "1" * 300_000 + ".1.1.1",
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "a@" * 150_000,
    ):
        assert rule_spans(text) == []
        list(candidate_spans(text, []))
    assert time.perf_counter() - start_time < 20


def test_context_patterns_do_not_cross_line_breaks():
    assert context_patterns("no\nCall US: 1, any day now", 12, 13) == [
        "_ any day",
        "call us _",
        "us _",
        "us _ any",
    ]
    assert context_patterns("a\n1\nb", 2, 3) == []


def test_confidence_propagates_from_seeds_through_patterns_to_unseen_identifiers(spark):
    local_numbers = [f"555-01{number:02d}" for number in range(20)]
    texts = [
        f"Please call us on +1 202 555 {number:04d} today" for number in range(200)
    ]
    texts += [f"Please call us on {number}." for number in local_numbers] + [
        f"Our fax {number}" for number in local_numbers
    ]
    texts += [
        "Our fax (030) 123 4567.",
        "Paid on 2024-01-10",
        *(f"Paid on 2023-{day:05d}" for day in range(300)),
    ]
    first_iteration = {("phone", number) for number in local_numbers}
    assert added(spark, texts, iterations=1) == first_iteration
    assert added(spark, texts) == first_iteration | {("phone", "(030) 123 4567")}


def test_finds_as_many_unseen_phones_as_seeds_and_ignores_dates_in_same_context(spark):
    local_numbers = [f"555-0{number:03d}" for number in range(200)]
    dates = [f"2024-01-{day}" for day in range(10, 30)]
    values = [
        *(f"+1 202 555 {number:04d}" for number in range(200)),
        *local_numbers,
        *dates,
        "31.12.2023",
        "1234567.50",
    ]
    assert added(spark, [f"Please call us on {value}" for value in values]) == {
        ("phone", number) for number in local_numbers
    }


def reference_learning(
    edges: set[tuple], min_confidence: float
) -> dict[int, tuple[int, float]]:
    matches_by_pattern, learned = defaultdict(list), {}
    for pattern, *match in edges:
        matches_by_pattern[pattern].append(match)
    unseeded_groups = (
        matches
        for matches in matches_by_pattern.values()
        if len(matches) >= 3 and all(kind is None for _, kind, _ in matches)
    )
    negatives = {value for matches in unseeded_groups for value, _, _ in matches}
    while True:
        candidates = []
        for matches, target_kind in (
            (matches, target_kind)
            for matches in matches_by_pattern.values()
            for target_kind in range(5)
        ):
            weights = [
                (
                    0.1
                    if kind is None
                    and kind_mask >> target_kind & 1
                    and v not in negatives
                    else 1
                )
                for v, kind, kind_mask in matches
            ]
            labels = [learned.get(value, (kind, 1)) for value, kind, _ in matches]
            support = sum(
                w * score
                for w, (kind, score) in zip(weights, labels, strict=True)
                if kind == target_kind
            )
            if (confidence := round(support / (sum(weights) + 2), 9)) >= min_confidence:
                unlabelled_values = (
                    v
                    for v, kind, kind_mask in matches
                    if kind is None
                    and v not in learned
                    and kind_mask >> target_kind & 1
                )
                candidates += [
                    (confidence, -target_kind, value) for value in unlabelled_values
                ]
        if not candidates:
            return learned
        learned |= {
            value: (-negated_kind, confidence)
            for confidence, negated_kind, value in sorted(candidates)
        }


def test_learning_converges_to_reference_and_breaks_ties_by_first_kind(spark):
    rng = random.Random(1)
    values = [(number, rng.choice([2, 3, 3, 3, 3]), 0) for number in range(40)]
    values += [(number, None, rng.choice([8, 8, 12])) for number in range(40, 200)]
    edges = {
        (f"step {start}", *value)
        for start in range(0, 200, 10)
        for value in values[start : start + 50]
    }
    for kind in (2, 3):
        edges |= {
            (f"tie {kind}", 999, None, 12),
            *((f"tie {kind}", 300 * kind + n, kind, 0) for n in range(9)),
        }
    graph = table(spark, "pattern string, value int, kind int, fits int", list(edges))
    expected = reference_learning(edges, 0.45)
    actual = to_multiset(PersonalDataFinder(min_confidence=0.45).learn(graph))
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        {(v, label[0]): label[1] for v, label in expected.items()}
    )
    assert expected[999][0] == 2 and len(set(expected.values())) > 4


def test_detects_assigned_secrets_and_learns_their_context_patterns(spark):
    keys = [hashlib.sha1(b"%d" % number).hexdigest() for number in range(12)]
    texts = [
        *(f'use token = "{key}" here' for key in keys[:10]),
        f"use token {keys[10]}",
        f"commit {keys[11]}",
    ]
    texts += ["API_KEY: ab/cd+0123456.ef==.", "The key: understanding it", "token = 1"]
    assert added(spark, texts) == {
        ("secret", key) for key in [*keys[:11], "ab/cd+0123456.ef=="]
    }


def test_duplicate_seeds_do_not_inflate_pattern_confidence(spark):
    assert added(spark, ["see ann@example.com"] * 500 + ["see 1234567"]) == set()


def test_detects_adjacent_numbers_missed_by_rules(spark):
    expected = {("phone", "+1 (202) 555-0100"), ("card", "4111111111111111")}
    assert added(spark, ["x +1 (202) 555-0100 4111111111111111 y"]) == expected


def test_redact_preserves_all_rows_and_columns(spark):
    long_text = generate_prose(2, 50_000)
    cases = [
        (None, "🔧 ann@example.com, 10.0.0.1", "🔧 [EMAIL], [IP]"),
        (20, "+12025550100@example.com!", "[EMAIL]!"),
        (20, "+12025550100@example.com!", "[EMAIL]!"),
        (20, f"{long_text} 4111-1111-1111-1111", f"{long_text} [CARD]"),
        *(
            (doc_id, text, text)
            for doc_id, text in [
                *make_edge_case_rows(),
                (21, "version 2.0 of 300.1.1.1"),
            ]
        ),
    ]
    redacted = PersonalDataFinder().redact(
        documents(spark, [(doc_id, before) for doc_id, before, _ in cases])
    )
    assert to_multiset(redacted) == to_multiset(
        documents(spark, [(doc_id, after) for doc_id, _, after in cases])
    )


def test_empty_input_returns_no_spans(spark):
    assert records(PersonalDataFinder().find(documents(spark, []))) == []


def test_personal_data_query_reports_reference_spans(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] or "" for doc in read_records(data_dir, "documents")
    }
    actual = records(queries.personal_data_spans(spark, data_dir))
    assert sorted(row["doc_id"] for row in actual) == sorted(texts)
    for row in actual:
        base_spans = [
            f"{KINDS[kind]}:{start}:{end}"
            for start, kind, end in reference_spans(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in KINDS
        )
        assert [
            span for span in row["spans"].split(",") if span in base_spans
        ] == base_spans
