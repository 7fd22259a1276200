"""Array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of once per element in an array lambda."""
    return transform(F.array(value), lambda x: func(x))[0]


def stretch(array: Column, start: Column, length: Column) -> Column:
    """Return a slice of ``length`` elements from the 0-based index ``start``.

    Avoids Spark's ``slice``, which copies the entire array on every call inside a lambda.
    """
    return transform(
        array_repeat(lit(0), length), lambda _, offset: array[start + offset]
    )


def select_fields(array_col: str, *fields: str) -> Column:
    """Project an array of structs to ``fields`` so the scan can prune the rest. Null elements get null fields."""
    return arrays_zip(*(col(array_col)[name].alias(name) for name in fields))


def tally(values: Column) -> Column:
    """Count each distinct array element, returning ``(value, freq, first_pos)`` structs with 1-based positions.

    Sorts the array and computes run lengths within the row to avoid shuffling every occurrence.
    """
    sorted_items = sort_array(
        transform(
            values, lambda value, index: struct(value.alias("value"), index.alias("at"))
        )
    )

    def run_length_encode(items: Column) -> Column:
        run_starts = array_compact(
            transform(
                items,
                lambda item, i: when(
                    ~item["value"].eqNullSafe(get(items, i - 1)["value"]), i
                ),
            )
        )
        return bind(
            run_starts,
            lambda starts: transform(
                starts, lambda start, i: encode_run(items, start, get(starts, i + 1))
            ),
        )

    def encode_run(items: Column, start: Column, end: Column) -> Column:
        return struct(
            items[start]["value"].alias("value"),
            (coalesce(end, size(items)) - start).alias("freq"),
            (items[start]["at"] + 1).alias("first_pos"),
        )

    return bind(sorted_items, run_length_encode)
