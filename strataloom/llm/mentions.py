"""Detect PII in a single text: definite matches by rule, and candidate matches with their surrounding context."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")
SECRET = len(KINDS)
ALL_KINDS = (*KINDS, "secret")

# A match that fails at the start of a run fails everywhere in it, so (*SKIP) only keeps the search linear.
_RULES = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# Matches the value assigned to a name that ends in a common credential keyword.
_ASSIGNED_SECRET = regex.compile(
    r"""[:=](?<=(?i:key|passwd|password|secret|token)["']?[ \t]{0,4}.)[ \t]{0,4}["']?\K[\w/+=-]++(?:\.[\w/+=-]++)*+""",
    regex.ASCII,
)
_MIN_SECRET_LENGTH = 12
# Loose patterns for identifiers that the rules miss, followed by an exclusion pattern for dates, times and amounts.
_SHAPES = {
    "email": regex.compile(r"[^@]++@.+"),
    "ip": regex.compile(
        r"[0-9]++(?:\[?\.\]?[0-9]++){3}(?::[0-9]++)?|(?:[0-9a-fA-F]{0,4}:){3,7}[0-9a-fA-F]{1,4}"
    ),
    "card": regex.compile(r"[0-9](?:[\x20.-]?[0-9]){11,18}"),
    "phone": regex.compile(r"(?:[\x20().+-]{0,3}[0-9]){6,15}"),
    "secret": regex.compile(r"(?=.*?[A-Za-z])[\w.+-]{16,}+", regex.ASCII),
}
_HARMLESS_SHAPE = regex.compile(
    r"""(?: (?:19|20)[0-9]{2} ([.-]) [01]?[0-9] \1 [0-3]?[0-9] | [0-3]?[0-9] ([.-]) [0-3]?[0-9] \2 (?:19|20)[0-9]{2} )
        (?: [T\x20][0-9:.+Z-]++ )?
      | (?:19|20)[0-9]{2} [\x20-] (?:19|20)[0-9]{2} | [0-9]++ \. [0-9]{1,2}""",
    regex.VERBOSE,
)
_TOKEN_CHARACTER = r"[\w@.:%+()\[\]-]"
_TRIGGER_TO_END = regex.compile(rf"[0-9@]{_TOKEN_CHARACTER}*+")
_BACK_TO_START = regex.compile(rf"(?r){_TOKEN_CHARACTER}*+")
_CORE = regex.compile(r"(?:\+|\((?=[0-9]++\).))?\w(?:.*\w)?")
_DIGIT_GROUP = regex.compile(r"\+?[0-9().-]{1,9}")
_NON_DIGITS = regex.compile(r"[^0-9]+")
_CONTEXT_WORD = regex.compile(r"\p{L}+")
_CONTEXT_CHARACTERS = 48
_MIN_DIGITS = 6


class Span(NamedTuple):
    """A code point range from ``start`` to ``end`` (exclusive), where ``kind`` is an index into ``ALL_KINDS``."""

    start: int
    kind: int
    end: int


def rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that pass validation. Rejected matches are not retried."""
    required_chars = {"email": "@", "phone": "+"}
    rules = [
        (kind_id, kind)
        for kind_id, kind in enumerate(KINDS)
        if required_chars.get(kind, "") in text
    ]
    matches = (
        (kind_id, kind, match)
        for kind_id, kind in rules
        for match in _RULES[kind].finditer(text)
    )
    return sorted(
        Span(match.start(), kind_id, match.end())
        for kind_id, kind, match in matches
        if _passes_validation(kind, match[0])
    )


def rule_kind(value: str) -> int | None:
    """Return the index of the kind whose rule matches the entire value, or ``None``."""
    return next(
        (
            span.kind
            for span in rule_spans(value)
            if span.end - span.start == len(value)
        ),
        None,
    )


def secret_spans(text: str) -> list[Span]:
    """Find keys, tokens and passwords in assignments. Values must contain a digit and have at least 12 characters."""
    matches = _ASSIGNED_SECRET.finditer(text) if "=" in text or ":" in text else ()
    long_matches = (match for match in matches if len(match[0]) >= _MIN_SECRET_LENGTH)
    return [
        Span(match.start(), SECRET, match.end())
        for match in long_matches
        if _NON_DIGITS.sub("", match[0])
    ]


def candidate_kind_mask(value: str) -> int:
    """Return a bitmask, in ``ALL_KINDS`` order, of the kinds that the value's format could indicate."""
    if _HARMLESS_SHAPE.fullmatch(value):
        return 0
    return sum(
        1 << kind_id
        for kind_id, kind in enumerate(ALL_KINDS)
        if _SHAPES[kind].fullmatch(value)
    )


def candidate_spans(text: str, excluded_spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Yield the spans of candidate identifiers outside ``excluded_spans``: tokens with ``@`` or at least six digits.

    Short digit groups separated by single spaces count as one token.
    """
    position = 0
    for start, _, end in [*excluded_spans, (len(text), None, len(text))]:
        for token_start, token_end in (
            _tokens(text, position, start) if position < start else ()
        ):
            core = _CORE.search(text, token_start, token_end)
            if core and (
                "@" in core[0] or len(_NON_DIGITS.sub("", core[0])) >= _MIN_DIGITS
            ):
                yield core.span()
        position = max(position, end)


def context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's context patterns, such as ``call us _``, using up to two adjacent words on the same line."""
    before = _CONTEXT_WORD.findall(
        text[max(0, start - _CONTEXT_CHARACTERS) : start].rpartition("\n")[2].lower()
    )
    after = _CONTEXT_WORD.findall(
        text[end : end + _CONTEXT_CHARACTERS].partition("\n")[0].lower()
    )
    windows = (
        (before[-1:], []),
        (before[-2:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    )
    return sorted({" ".join([*left, "_", *right]) for left, right in windows} - {"_"})


def _tokens(text: str, search_start: int, search_end: int) -> list[tuple[int, int]]:
    tokens, follows_digit_group = [], False
    for suffix in _TRIGGER_TO_END.finditer(text, search_start, search_end):
        start = _BACK_TO_START.match(text, search_start, suffix.start()).start()
        end = suffix.end()
        is_digit_group = _DIGIT_GROUP.fullmatch(text, start, end) is not None
        if (
            follows_digit_group
            and is_digit_group
            and text[tokens[-1][1] : start] == " "
            and text[start] != "+"
        ):
            start = tokens.pop()[0]
        tokens.append((start, end))
        follows_digit_group = is_digit_group and text[end - 1] != "."
    return tokens


def _passes_validation(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = _NON_DIGITS.sub("", value)
    return (
        10 <= len(digits) <= 15
        if kind == "phone"
        else 14 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
