"""Convert taxonomy trees between nested JSON and flat arrays of categories.

A category is a ``(path, depth, terms)`` struct. Its path is a JSON Pointer (RFC 6901): each name from the root down is
prefixed with ``/``, with ``~`` escaped as ``~0`` and ``/`` as ``~1``.
"""

from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    call_function,
    coalesce,
    concat,
    element_at,
    get,
    lit,
    regexp_replace,
    repeat,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from strataloom.functions.arrays import bind
from strataloom.functions.deep_json import sanitize_surrogates, load_json
from strataloom.functions.json_text import json_string

_TREE_TYPE = "struct<categories: array<struct<path: string, depth: int, terms: array<string>>>, problem: string>"
_CATEGORY = pa.struct(
    [("path", pa.string()), ("depth", pa.int32()), ("terms", pa.list_(pa.string()))]
)
_TREE = pa.struct([("categories", pa.list_(_CATEGORY)), ("problem", pa.string())])
_TREES_PER_BATCH = 100


def parse_tree(reply: Column) -> Column:
    """Parse nested JSON into ``(categories, problem)``, exactly one of which is null.

    A valid tree is an object with a single root key, where every nested value is an object or a list of strings. Spark
    has no recursive types, so the traversal is the only step that runs in Python. It takes one pass at any depth.
    """
    # Marked non-deterministic only to stop a downstream filter from evaluating the UDF a second time.
    return arrow_udf(_parse_batch, _TREE_TYPE).asNondeterministic()(reply)


def _parse_batch(replies: pa.Array) -> pa.Array:
    """Parse replies in small batches to limit memory use, as a tree of Python objects is much larger than its JSON."""
    batches = (
        replies.slice(start, _TREES_PER_BATCH)
        for start in range(0, max(len(replies), 1), _TREES_PER_BATCH)
    )
    return pa.concat_arrays(
        [
            pa.array([_read(text) for text in batch.to_pylist()], _TREE)
            for batch in batches
        ]
    )


def _read(reply: str | None) -> dict[str, Any]:
    if reply is None:
        return {"problem": "no_reply"}
    try:
        tree = load_json(reply, parse_int=float)
    except ValueError:
        return {"problem": "not_json"}
    if not isinstance(tree, dict) or len(tree) != 1:
        return {"problem": "not_one_root"}

    categories, stack = [], [("", 1, tree)]
    while stack:
        parent_path, depth, children = stack.pop()
        for name, value in children.items():
            path = f"{parent_path}/{sanitize_surrogates(name).replace('~', '~0').replace('/', '~1')}"
            if isinstance(value, dict):
                categories.append((path, depth, []))
                stack.append((path, depth + 1, value))
            elif isinstance(value, list) and all(
                isinstance(term, str) for term in value
            ):
                categories.append(
                    (path, depth, [sanitize_surrogates(term) for term in value])
                )
            else:
                return {"problem": "bad_value"}
    return {"categories": categories}


def build_path(names: Column) -> Column:
    """Build a path from an array of category names, root first."""
    escaped_names = transform(
        names, lambda name: regexp_replace(regexp_replace(name, "~", "~0"), "/", "~1")
    )
    return concat(lit("/"), array_join(escaped_names, "/"))


def path_names(path: Column) -> Column:
    """Split a path into unescaped category names, root first."""
    return transform(
        split(substr(path, lit(2)), "/"),
        lambda name: replace(replace(name, lit("~1"), lit("/")), lit("~0"), lit("~")),
    )


def ancestor_path(path: Column, depth: int | Column) -> Column:
    """Truncate a path at ``depth``, where the root has depth 1."""
    return call_function("substring_index", path, lit("/"), lit(depth) + 1)


def tree_json(categories: Column) -> Column:
    """Serialize an array of categories as compact nested JSON, with keys in code point order.

    Sorting by path names puts the categories in document order. The next category's depth then determines whether the
    current one is an object or a list, and how many closing braces follow it.
    """
    sorted_categories = sort_array(
        transform(
            categories,
            lambda c: struct(
                path_names(c["path"]).alias("names"), c["terms"].alias("terms")
            ),
        )
    )

    def serialize_category(category: Column, next_category: Column) -> Column:
        levels_to_close = size(category["names"]) - coalesce(
            array_size(next_category["names"]), lit(1)
        )
        separator = when(next_category.isNotNull(), ",").otherwise("")
        leaf_json = concat(
            to_json(category["terms"]), repeat(lit("}"), levels_to_close), separator
        )
        key = json_string(element_at(category["names"], -1))
        return concat(
            key, lit(":"), when(levels_to_close < 0, "{").otherwise(leaf_json)
        )

    fragments = bind(
        sorted_categories,
        lambda items: transform(
            items, lambda item, i: serialize_category(item, get(items, i + 1))
        ),
    )
    return concat(lit("{"), array_join(fragments, ""), lit("}"))
