"""String expressions. "Whitespace" means the Unicode White_Space property; "space" means only U+0020."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    split_part,
    trim,
)

_WHITESPACE = r"\p{IsWhite_Space}"
_NON_WHITESPACE = r"\P{IsWhite_Space}"


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(_NON_WHITESPACE)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(
        text, rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z", ""
    )


def words(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(f"{_NON_WHITESPACE}++"), 0)


def default_if_empty(text: Column, default: str | Column = "N/A") -> Column:
    """Replace null or empty text with ``default``. Text containing only spaces is left unchanged."""
    return coalesce(nullif(text, lit("")), lit(default))


def comma_field(text: Column, position: int) -> Column:
    """Return the space-trimmed comma-separated field at 1-based ``position``, or an empty string if missing."""
    return trim(split_part(text, lit(","), lit(position)))


def comma_list(text: Column) -> Column:
    """Split text on commas into distinct, non-empty, space-trimmed fields. Null returns an empty array."""
    fields = split(trim(coalesce(text, lit(""))), " *+, *+")
    return array_distinct(array_remove(fields, ""))


def format_message(
    speaker: Column, content: Column, separator: str | Column = " : "
) -> Column:
    """Format a chat message for display, treating null content as empty."""
    return concat(speaker, lit(separator), coalesce(content, lit("")))
