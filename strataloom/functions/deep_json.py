"""Strict, linear-time parsing of arbitrarily nested JSON documents using Python's parser."""

import json
import re
from typing import Any

_TOKEN = re.compile(r'[\[\]{}]|"(?:[^"\\]++|\\.)*+"?|[^\[\]{}"]++', re.DOTALL)


def load_json(text: str, **hooks: Any) -> Any:
    """Parse like ``json.loads`` with the given hooks, but reject ``NaN`` and infinities and allow any nesting depth."""
    try:
        return json.loads(text, parse_constant=_reject_constant, **hooks)
    except RecursionError:
        return _load_iteratively(text, hooks)


def sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _load_iteratively(text: str, hooks: dict[str, Any]) -> Any:
    """Parse each array and object separately, innermost first, using ``NaN`` as a placeholder for nested ones."""

    def parse_level(tokens: list[str], children: list[Any]) -> Any:
        def resolve_placeholder(name: str) -> Any:
            return children.pop() if children else _reject_constant(name)

        children.reverse()
        return json.loads("".join(tokens), parse_constant=resolve_placeholder, **hooks)

    stack = [([], [])]
    for token in _TOKEN.findall(text):
        if token in "[{":
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in "]}" and len(stack) > 1:
            value = parse_level(*stack.pop())
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(value)
    return parse_level(*stack[-1])


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
