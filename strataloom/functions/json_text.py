"""Strict JSON parsing for string columns.

Spark's JSON functions are too lenient for dirty input: they ignore trailing text after the first value, round-trip
numbers through a double and cannot distinguish ``42`` from ``"42"``, while the variant type rejects duplicate keys.
They also return null when a parser limit is exceeded, just as they do for malformed input. Only the rare values that
approach a limit fall back to Python's parser, which parses them in full.
"""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    from_json,
    greatest,
    least,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    map_entries,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from strataloom.functions.arrays import bind
from strataloom.functions.deep_json import sanitize_surrogates, load_json

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_TOKEN = r"(-?[0-9][0-9.eE+-]*+)"
_DECIMAL_TEXT = (
    r"\A *+([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)
_STRING_MARKER = "s"

# Spark's parser rejects 1,000 nesting levels, 1,000-digit numbers, 50,000-character keys and 20M-character strings.
_ALWAYS_SAFE_BYTES = 990
_NEVER_SAFE_BYTES = 49_000
_MANY_BRACKETS_OR_DIGITS = r"\A(?:[^\[{]*+[\[{]){990}+|(?<![0-9])[0-9]{300}"

_MEMBER = {"name": pa.string(), "text": pa.string()}
_MEMBERS = pa.list_(pa.struct({**_MEMBER, "members": pa.list_(pa.struct(_MEMBER))}))
_MALFORMED = ...


def is_json(text: Column) -> Column:
    """Check whether the entire text is exactly one well-formed JSON value, of any depth or length."""
    return _parse_with_fallback(
        text,
        _is_parseable,
        lambda raw_json: _load(raw_json) is not _MALFORMED,
        pa.bool_(),
    )


def is_json_object(text: Column) -> Column:
    """Check whether the entire text is exactly one well-formed JSON object."""
    return is_json(text) & text.rlike(r"\A\s*\{")


def salvage_json(text: Column) -> Column:
    """Extract valid JSON, trying the full text, then the span from the first ``{`` to the last ``}``; else null."""
    return _parse_with_fallback(
        text,
        _extract_valid_json,
        lambda raw_json: _recover_json(raw_json)[0],
        pa.string(),
    )


def salvage_members(text: Column) -> Column:
    """Return the members of the object extracted by :func:`salvage_json`, or null if there is no object.

    Duplicate keys are preserved. Each member is a ``(name, text, members)`` struct: ``text`` holds a string value, and
    ``members`` holds the ``(name, text)`` entries of a nested object.
    """

    def parse_in_spark(raw_json: Column) -> Column:
        return _parse_marked_members(
            regexp_replace(
                _extract_valid_json(raw_json), _STRING_TOKEN, f'"{_STRING_MARKER}$1"'
            ),
            levels=2,
        )

    return _parse_with_fallback(
        text,
        parse_in_spark,
        lambda raw_json: _to_member_records(_recover_json(raw_json)[1], levels=2),
        _MEMBERS,
    )


def last_member(members: Column, name: str) -> Column:
    """Return the last member with the given name, or null if there is none."""
    return try_element_at(
        F.filter(members, lambda member: member["name"] == name), lit(-1)
    )


def json_decimal(text: Column, key: str, data_type: str = "decimal(10,2)") -> Column:
    """Extract the first top-level value for ``key``, a number or numeric string, as an exact decimal.

    Rounds half away from zero. Returns null for malformed JSON and for missing, non-numeric or out-of-range values.
    """

    def parse_in_spark(raw_json: Column) -> Column:
        quoted_json = regexp_replace(
            raw_json, f"{_STRING_TOKEN}|{_NUMBER_TOKEN}", '"$1$2"'
        )
        return from_json(
            when(_is_parseable(raw_json), quoted_json), "map<string,string>"
        )[key]

    def parse_in_python(raw_json: str) -> str | None:
        pairs = parsed if isinstance(parsed := _load(raw_json), tuple) else ()
        value = next((value for name, value in pairs if name == key), None)
        return (
            value.decode()
            if isinstance(value, bytes)
            else sanitize_surrogates(value) if isinstance(value, str) else None
        )

    return bind(
        _parse_with_fallback(text, parse_in_spark, parse_in_python, pa.string()),
        _normalize_decimal,
    ).try_cast(data_type)


def json_string(text: Column) -> Column:
    """Encode the text as a quoted and escaped JSON string."""
    return btrim(to_json(array(text)), lit("[]"))


def _parse_with_fallback(
    text: Column,
    spark_parser: Callable[[Column], Column],
    python_parser: Callable[[str], Any],
    return_type: pa.DataType,
) -> Column:
    def needs_fallback(raw_json: Column) -> Column:
        num_bytes = octet_length(raw_json)
        return (num_bytes > _ALWAYS_SAFE_BYTES) & (
            (num_bytes > _NEVER_SAFE_BYTES) | raw_json.rlike(_MANY_BRACKETS_OR_DIGITS)
        )

    @arrow_udf(from_arrow_type(return_type))
    def fallback_udf(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), return_type)
        return pa.array(
            [raw_json and python_parser(raw_json) for raw_json in texts.to_pylist()],
            return_type,
        )

    fallback_result = fallback_udf(
        bind(
            text,
            lambda raw_json: when(needs_fallback(raw_json), make_valid_utf8(raw_json)),
        )
    )
    return coalesce(
        fallback_result,
        bind(
            text,
            lambda raw_json: when(needs_fallback(raw_json), None).otherwise(
                spark_parser(raw_json)
            ),
        ),
    )


def _is_parseable(text: Column) -> Column:
    """Check whether Spark parses the text as exactly one JSON value.

    Wraps the text in an array followed by its hash as a sentinel, which is only reached if there is no trailing text.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def _extract_valid_json(text: Column) -> Column:
    candidate = regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1)
    return when(_is_parseable(text), text).when(_is_parseable(candidate), candidate)


def _parse_marked_members(marked_json: Column, levels: int) -> Column:
    """Parse object members from JSON whose strings are all prefixed with ``_STRING_MARKER``.

    The marker distinguishes strings from other types after every value has been parsed as text.
    """

    def strip_marker(value: Column) -> Column:
        return when(
            value.startswith(_STRING_MARKER),
            substr(value, lit(len(_STRING_MARKER) + 1)),
        )

    def parse_member(entry: Column) -> Column:
        nested_json = when(entry["value"].startswith("{"), entry["value"])
        nested_fields = (
            [_parse_marked_members(nested_json, levels - 1).alias("members")]
            if levels > 1
            else []
        )
        return struct(
            strip_marker(entry["key"]).alias("name"),
            strip_marker(entry["value"]).alias("text"),
            *nested_fields,
        )

    return transform(
        map_entries(from_json(marked_json, "map<string,string>")), parse_member
    )


def _normalize_decimal(number: Column) -> Column:
    """Normalize a number of any length or exponent to ``0.<digits>e<power>``.

    The result rounds to the same value as the input in every decimal type.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, _DECIMAL_TEXT, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    power = (
        coalesce(exponent.try_cast("double"), lit(0))
        + length(digits)
        - length(fraction)
    )
    clamped_power = when(digits == "", 0).otherwise(
        greatest(lit(-50), least(lit(50), power)).cast("int")
    )
    return when(
        number.rlike(_DECIMAL_TEXT),
        concat(sign, lit("0."), digits.substr(1, 40), lit("0e"), clamped_power),
    )


def _load(text: str) -> Any:
    """Parse JSON with objects as tuples of key-value pairs and numbers as raw bytes, or return ``_MALFORMED``."""
    try:
        return load_json(
            text, object_pairs_hook=tuple, parse_int=str.encode, parse_float=str.encode
        )
    except ValueError:
        return _MALFORMED


def _recover_json(text: str) -> tuple[str | None, Any]:
    for candidate in (text, text[text.find("{") : text.rfind("}") + 1]):
        if (parsed := _load(candidate)) is not _MALFORMED:
            return candidate, parsed
    return None, None


def _to_member_records(parsed: Any, levels: int) -> list[dict] | None:
    if not levels or not isinstance(parsed, tuple):
        return None
    return [
        {
            "name": sanitize_surrogates(name),
            "text": sanitize_surrogates(value) if isinstance(value, str) else None,
            "members": _to_member_records(value, levels - 1),
        }
        for name, value in parsed
    ]
