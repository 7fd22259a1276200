"""Edge-case tests for column functions. All malformed text is synthetic."""

import json
import random
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
import regex
from pyspark.sql.functions import length

from strataloom.functions import (
    arrays,
    dates,
    json_text,
    phrases,
    rdf,
    retail,
    text,
    trees,
)
from tests.support import evaluate_column_function

CASES = {
    "parse_id": (
        retail.parse_id,
        {"007": 7, " -12 ": -12, "+3": 3, "9" * 18: int("9" * 18)}
        | dict.fromkeys(
            ["9" * 19, "0" * 19, "", " ", "1.0", "\t1", "1\n", "1 2", "C-1", "٣", None]
        ),
    ),
    "default_if_empty": (
        text.default_if_empty,
        {None: "N/A", "": "N/A", " ": " ", "x": "x"},
    ),
    "comma_field": (
        lambda col: text.comma_field(col, 2),
        {None: None, "": "", "a": "", "a,  b ,c,d": "b", "a,\tb\xa0": "\tb\xa0"},
    ),
    "comma_list": (text.comma_list, {None: [], " , ,": [], "a, b ,,a": ["a", "b"]}),
    "is_blank": (
        text.is_blank,
        {
            None: True,
            "": True,
            " \xa0\u2003\r\n\x85": True,
            "\u200b": False,
            "\x1c": False,
        },
    ),
    "strip": (text.strip, {None: None, "\xa0 a \n b\n\n": "a \n b", "  ": ""}),
    "standardize_category": (
        retail.standardize_category,
        {
            None: "Uncategorized",
            "": "",
            "Mobile Devs": "Electronics - Mobile",
            "cell phones": "cell phones",
        },
    ),
    "local_name": (
        rdf.local_name,
        {"x:a#b/c": "b/c", "x:a/b/c": "c", "urn:a:b": "b", "plain": "plain", "a/": ""},
    ),
    "iri_term": (
        rdf.iri_term,
        {"a é": "<a%20é>", '%<>"{}|^`\\\t': "<%25%3C%3E%22%7B%7D%7C%5E%60%5C%09>"},
    ),
    "literal_term": (
        rdf.literal_term,
        {"": '""', 'a"\\\n\r\té': '"a\\"\\\\\\n\\r\té"'},
    ),
    "json_string": (
        json_text.json_string,
        {"[é]\x1f\n/🔧": '"[é]\\u001F\\n/🔧"', "": '""', None: "null"},
    ),
    "normalize_phrase": (
        phrases.normalize_phrase,
        {"The Pump": "the pump", "pump ": None, None: None},
    ),
    "word_tokens": (
        phrases.word_tokens,
        {"a red-hot x_1 e\u0301te": ["red", "hot", "x_1", "te"], "\U0001d400 b": []},
    ),
    "path_names": (trees.path_names, {"/": [""], "/a~1b//~01": ["a/b", "", "~1"]}),
    "salvage_json": (
        json_text.salvage_json,
        {
            'see ```{"a": {}}``` here': '{"a": {}}',
            "42": "42",
            '[{"a":1}]': '[{"a":1}]',
            '{"a":1}]': '{"a":1}',
        }
        | dict.fromkeys(['{"a":1} {"b":2}', "{'a':1}", "}{", "", None]),
    ),
    "json_decimal": (
        lambda col: json_text.json_decimal(col, "price"),
        {
            '{"price": 1.005}': Decimal("1.01"),
            '{"price": -1.005}': Decimal("-1.01"),
            '{"price": 0.00499999999999999999}': Decimal("0.00"),
            '{"price": " 12.5 "}': Decimal("12.50"),
            '{"price": 1e2, "price": 2}': Decimal("100.00"),
            '{"a": {"price": 1, "price": 2}, "b": "x\\" 7", "pric\\u0065": 3}': Decimal(
                "3.00"
            ),
            '{"price": 99999999.994}': Decimal("99999999.99"),
        }
        | dict.fromkeys(
            [
                '{"price": 99999999.995}',
                '{"price": null, "price": 2}',
                '{"price": "\\t1"}',
                '{"price": "NaN"}',
                '{"price": true}',
                '{"price": [1]}',
                '{"price": 1} x',
                '{"price": 01}',
                '{"price": 1',
                '{"Price": 1}',
                "{'price': 1}",
                '[{"price": 1}]',
                None,
            ]
        ),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_handles_edge_cases(spark, name):
    function, expected = CASES[name]
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, list(expected)),
                strict=True,
            )
        )
        == expected
    )


def test_date_functions_use_utc_including_before_epoch(spark):
    timestamps = [
        datetime(2024, 1, 31, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        None,
    ]
    assert evaluate_column_function(spark, dates.utc_date, timestamps, "timestamp") == [
        date(2024, 1, 31),
        date(1969, 12, 31),
        None,
    ]
    assert evaluate_column_function(spark, dates.utc_hour, timestamps, "timestamp")[
        1
    ] == datetime(1969, 12, 31, 23, tzinfo=UTC)
    assert evaluate_column_function(
        spark, dates.date_key, [date(2024, 12, 30), None], "date"
    ) == [20241230, None]


def random_texts(fragments, count, max_fragments):
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_is_json_matches_strict_parser(spark):
    def is_valid_json(candidate):
        try:
            json.loads(candidate, parse_constant=int)
        except ValueError:
            return False
        return True

    fragments = [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"a"',
        '"',
        "'b'",
        "1",
        "0",
        "-",
        ".",
        "e",
        " ",
        "\n",
        "null",
        "NaN",
        "\\",
    ]
    candidates = random_texts([*fragments, '{"a":', '{"a":1}', "/**/"], 20_000, 6)
    assert evaluate_column_function(spark, json_text.is_json, candidates) == [
        is_valid_json(candidate) for candidate in candidates
    ]


def test_stop_word_phrases_match_token_by_token_reference(spark):
    def extract_reference_phrases(sample):
        extracted, phrase_tokens = [], []
        for token in [
            *regex.findall(r"[\pL\pM\pN]+(?:-[\pL\pM\pN]+)*|[^ \t]", sample.lower()),
            ".",
        ]:
            if regex.match(r"[\pL\pM\pN]", token) and token not in phrases.STOP_WORDS:
                phrase_tokens.append(token)
            else:
                extracted = extracted + [" ".join(phrase_tokens)] * (
                    len(phrase_tokens) > 1
                )
                phrase_tokens = []
        return extracted

    fragments = [
        "a",
        "In",
        "of",
        "Pump",
        "İ",
        "e\u0301",
        "\U0001d400",
        "7",
        "-",
        " ",
        " ",
        " ",
        "\t",
        "\xa0",
        "\n",
        "_",
    ]
    samples = [*random_texts(fragments, 5_000, 14), "word " * 100_000]
    assert evaluate_column_function(spark, phrases.stop_word_phrases, samples) == [
        extract_reference_phrases(sample) for sample in samples
    ]


def test_extracts_phrases_with_custom_parser(spark):
    extract_phrases = phrases.parsed_phrases(
        lambda: lambda sentence: sentence.split(", ")
    )
    assert evaluate_column_function(
        spark, extract_phrases, ["The Red Pump, it, a valve", None]
    ) == [["the red pump", "a valve"], []]


def test_tally_counts_array_elements_per_row(spark):
    input_arrays = [list(sample) for sample in random_texts("abc", 200, 8)]
    expected = [
        [
            {"value": item, "freq": n, "first_pos": items.index(item) + 1}
            for item, n in sorted(Counter(items).items())
        ]
        for items in input_arrays
    ]
    assert evaluate_column_function(
        spark, arrays.tally, [*input_arrays, None], "array<string>"
    ) == [*expected, None]


def test_strip_handles_long_inner_whitespace_in_linear_time(spark):
    assert evaluate_column_function(
        spark, lambda col: length(text.strip(col)), ["a" + " " * 2_000_000 + "b "]
    ) == [2_000_002]


def test_json_exceeding_parser_limits_is_parsed_strictly(spark):
    nested = '[{"a": "]\\"[", "b":' * 600 + "1" + "}]" * 600
    valid = [nested, "1" * 1_100, f'{{"{"n" * 60_000}": 0.{"1" * 1_100}e-5}}']
    malformed = [
        nested[:-1],
        nested.replace("1", "1 2"),
        nested.replace("1", "{[]: 1}"),
        nested.replace("1", "01"),
        f"{nested}]",
    ]
    documents = [
        f'{{"other": {value}, "price": 1.5}}' for value in [*valid, *malformed]
    ]
    assert (
        evaluate_column_function(spark, json_text.is_json, documents)
        == [True] * 3 + [False] * 5
    )
    prices = evaluate_column_function(
        spark, lambda col: json_text.json_decimal(col, "price"), documents
    )
    assert prices == [Decimal("1.50")] * 3 + [None] * 5


def test_json_decimal_handles_arbitrary_exponents_and_precision(spark):
    expected = {
        "1e-99999": 0,
        "0e99999999999999999999": 0,
        "1e99999": None,
        f"0.{'0' * 10_000}25e10001": Decimal("2.5"),
    }
    expected[f"-1.004{'9' * 2_000}"] = -1
    documents = [f'{{"price": {number}}}' for number in expected]
    assert evaluate_column_function(
        spark, lambda col: json_text.json_decimal(col, "price"), documents
    ) == [*expected.values()]


def test_json_parsers_agree_on_short_and_padded_input(spark):
    fragments = [
        "{",
        "}",
        '{"a":',
        '"a"',
        '"\\ud800"',
        ',"b":',
        "1",
        "[]",
        "null",
        " x ",
        '{"a":"s","a":{"c":"d","e":2}}',
    ]
    texts = random_texts(fragments, 300, 7)
    for function in (json_text.salvage_members, json_text.is_json):
        assert evaluate_column_function(
            spark, function, [text + " " * 50_000 for text in texts]
        ) == evaluate_column_function(spark, function, texts)


def test_parses_deeply_nested_json_in_linear_time(spark):
    nested = f'{{"other": {"[" * 200_000}{"]" * 200_000}, "price": 2}}'
    assert evaluate_column_function(
        spark, lambda col: json_text.json_decimal(col, "price"), [nested, nested[1:]]
    ) == [2, None]
