"""Build a Merkle manifest for a corpus: a single root hash and a short inclusion proof for each document.

Each source has a tree over its documents, and the roots of those trees are the leaves of a top-level tree. Trees are
built bottom-up, with each level a fraction of the size of the previous one. This gives every node one proof step: its
siblings and a pointer to its parent. Full proofs are then assembled by pointer jumping (Wyllie, 1979). In each
self-join, a node appends its ancestor's steps and adopts that ancestor's pointer. The distance doubles each time, so
five joins cover 32 levels.

Hashes are lowercase hex SHA-256, and an internal node is the hash of its children's concatenated hex digests. A proof
is an array of ``(before, after)`` structs holding the concatenated left and right sibling digests as bytes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    expr,
    least,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from strataloom.operators.relational import (
    broadcast_if_small,
    lookup,
    with_global_row_number,
    union_all,
)
from strataloom.runtime import store, store_with_metric, workspace

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Node id = position of the node's first leaf * _LEVELS + level. Levels of the top-level tree start at _TOP.
_LEVELS = 128
_TOP = 64
_LEAVES_PER_COPY = 256
_DIGEST_BYTES = 32


def hash_leaf(fields: Sequence[str | Column] = FIELDS) -> Column:
    """Hash a row. To avoid ambiguity, each field is encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    parts = (
        (coalesce(concat(octet_length(text), lit(":")), lit("-")), text)
        for text in texts
    )
    return sha2(concat_ws("", *(part for pair in parts for part in pair)), 256)


def root_from_proof(leaf: str | Column, proof: str | Column) -> Column:
    """Compute the root hash from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(_hex(step.before), node, _hex(step.after)), 256),
    )


def format_proof(proof: str | Column) -> Column:
    """Concatenate a proof's sibling digests into a hex string, ordered by level and then left to right."""
    return array_join(
        transform(proof, lambda step: _hex(concat(step.before, step.after))), ""
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle ``root`` of a corpus and its ``proofs``, one ``(doc_id, source, leaf, subroot, proof)`` per row."""

    root: str | None
    proofs: DataFrame
    fields: Sequence[str] = FIELDS

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, verified)`` for each row, indicating whether it has a valid inclusion proof.

        Only the root needs to be trusted. Modified rows, added rows and rows with tampered proofs fail verification.
        """
        verified = self._sound_proofs().groupBy("leaf").agg(lit(True).alias("ok"))
        doc_hashes = docs.select("doc_id", hash_leaf(self.fields).alias("leaf"))
        return lookup(doc_hashes, verified, "leaf").select(
            "doc_id", col("ok").isNotNull().alias("verified")
        )

    def differences(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, change, missing_rows, added_rows)`` for each id where ``docs`` differs from the manifest.

        Unlike :meth:`verify`, this detects dropped and duplicated rows, provided no proofs were dropped or duplicated;
        use :meth:`gaps` to detect missing proofs. Only valid proofs count. ``change`` is ``missing``, ``added``, or
        ``changed`` if both apply. Null ids are compared like any other id, and an exact copy returns no rows. Only
        hashes are shuffled, and duplicate rows are pre-aggregated.
        """
        doc_hashes = docs.select(
            "doc_id", hash_leaf(self.fields).alias("leaf"), lit(1).alias("copies")
        )
        combined = doc_hashes.union(
            self._sound_proofs().select("doc_id", "leaf", lit(-1))
        )
        deltas = (
            combined.groupBy("doc_id", "leaf")
            .agg(F.sum("copies").alias("surplus"))
            .filter("surplus != 0")
        )
        diff_counts = deltas.groupBy("doc_id").agg(
            expr("sum(greatest(-surplus, 0)) AS missing_rows"),
            expr("sum(greatest(surplus, 0)) AS added_rows"),
        )
        change = when(col("added_rows") == 0, "missing").when(
            col("missing_rows") == 0, "added"
        )
        return diff_counts.select(
            "doc_id",
            change.otherwise("changed").alias("change"),
            "missing_rows",
            "added_rows",
        )

    def gaps(self) -> DataFrame:
        """Return ``(doc_id, source, leaf)`` for the last verified row before each run of leaves without valid proofs.

        This detects rows that were deleted along with their proofs, and only the root needs to be trusted. A proof's
        sibling counts encode its leaf's position in the tree, and therefore the expected position of the next leaf.
        A gap before the first verified row is reported as a row of nulls. The result is empty if the proofs are
        complete or the corpus is empty.
        """
        offsets = transform("proof", lambda step: length(step.before))

        def build_position_key(side: str, shift: int) -> Column:
            level = array_position(
                transform("proof", lambda step: length(step[side]) > 0), True
            ).cast("int")
            path = array_prepend(
                F.slice(offsets, level + 1, size("proof")),
                element_at(offsets, level) + shift,
            )
            return when(level > 0, array_join(path.cast("array<string>"), "."))

        valid = self._sound_proofs()
        actual = valid.select(
            coalesce(build_position_key("before", 0), lit("")).alias("place")
        )
        expected = valid.select(
            "doc_id",
            "source",
            "leaf",
            build_position_key("after", _DIGEST_BYTES).alias("place"),
        )
        first_leaf = valid.sparkSession.range(int(self.root is not None)).select(
            lit("").alias("place")
        )
        return (
            union_all([expected.dropna(subset="place"), first_leaf])
            .join(actual, "place", "left_anti")
            .drop("place")
        )

    def _sound_proofs(self) -> DataFrame:
        return self.proofs.filter(root_from_proof("leaf", "proof") == lit(self.root))


def build_manifest(
    docs: DataFrame,
    arity: int = 2,
    fields: Sequence[str] = FIELDS,
    keep: Sequence[Column] = (),
    folder: str | None = None,
) -> Manifest:
    """Hash each row's ``fields`` and write the proofs as Parquet to ``folder`` (the shared folder by default).

    Each source's leaves are sorted by ``doc_id``. Groups of ``arity`` consecutive nodes are hashed until one node
    remains. A partial final group is also hashed, even if it has only one node. Sources are sorted in byte order and
    hashed the same way. The named expressions in ``keep`` are evaluated in the same scan and stored with the proofs.

    Null sources form the first tree, and null ids sort first within a tree. Rows with the same id are ordered by hash,
    and each duplicate row gets its own leaf. Null and empty texts hash differently, and long texts are not truncated.
    A single row is its own root and has an empty proof; empty input has no root and no proofs. Other columns are
    ignored.
    """
    if arity < 2:
        raise ValueError("A node needs room for at least two children.")
    rows = docs.select(
        struct("doc_id", "source", hash_leaf(fields).alias("leaf"), *keep).alias("row")
    )
    with workspace(docs.sparkSession, "manifest") as temp_dir:
        leaves, max_width = _build_leaves(store(rows, f"{temp_dir}/rows"), temp_dir)
        lower, subroots = _hash_levels(leaves, max_width, arity, 0, temp_dir)
        subroots, source_count = _subroots_to_leaves(subroots, temp_dir)
        upper, root_node = _hash_levels(subroots, source_count, arity, _TOP, temp_dir)

        root_segment = root_node.select(*_segment(col("node"), col("leaves"), array()))
        paths = _jump_to_root(
            union_all([*lower, *upper, root_segment]),
            len(lower) + len(upper),
            arity,
            temp_dir,
        )
        root = next(
            (digest for (digest,) in root_node.select("digest").collect()), None
        )
        subroot = coalesce("subroot", lit(root)).alias("subroot")
        proof = (
            col("steps")
            .cast("array<struct<before: binary, after: binary>>")
            .alias("proof")
        )
        return Manifest(
            root,
            store(
                paths.filter("row IS NOT NULL").select("row.*", subroot, proof), folder
            ),
            fields,
        )


def _build_leaves(rows: DataFrame, temp_dir: str) -> tuple[DataFrame, int]:
    """Return a leaf per row, with its ``index`` among the ``width`` leaves of its ``tree``, and the maximum width."""
    numbered = with_global_row_number(
        rows, ["row.source", "row.doc_id", "row.leaf"], "position", start=0
    )
    numbered = numbered.withColumn("source", struct("row.source"))
    trees = numbered.groupBy("source").agg(
        F.min("position").alias("tree"), F.count("*").alias("width")
    )
    trees, max_width = store_with_metric(trees, F.max("width"), f"{temp_dir}/trees")
    leaves = numbered.join(trees, "source").selectExpr(
        "tree",
        "position - tree AS index",
        "width",
        f"position * {_LEVELS} AS node",
        "row.leaf AS digest",
        "1L AS leaves",
        "string(NULL) AS subroot",
        "row",
    )
    return leaves, max_width or 0


def _subroots_to_leaves(subroots: DataFrame, temp_dir: str) -> tuple[DataFrame, int]:
    subroots, count = store_with_metric(
        subroots.hint("rebalance"), F.count("*"), f"{temp_dir}/subroots"
    )
    top_tree_cols = {"tree": lit(0), "width": lit(count), "subroot": col("digest")}
    return (
        with_global_row_number(subroots, ["tree"], "index", start=0).withColumns(
            top_tree_cols
        ),
        count,
    )


def _hash_levels(
    nodes: DataFrame, max_width: int, arity: int, first_level: int, temp_dir: str
) -> tuple[list[DataFrame], DataFrame]:
    """Hash all trees bottom-up and return the single-step proof segments for each level, along with the roots."""
    segments, roots = [], [nodes.filter("width = 1")]
    null_leaf_cols = {
        "subroot": lit(None).cast("string"),
        "row": lit(None).cast(nodes.schema["row"].dataType),
    }
    while max_width > 1:
        level = first_level + len(segments) + 1
        max_width = -(-max_width // arity)
        groups = nodes.filter("width > 1").groupBy(
            "tree", "width", expr(f"index DIV {arity}").alias("run")
        )
        child = struct("node", "digest", "leaves", "subroot", "row")
        groups = groups.agg(
            sort_array(collect_list(child)).alias("children"),
            F.sum("leaves").alias("leaves"),
        )
        parents = groups.selectExpr(
            "tree",
            "run AS index",
            f"(width + {arity - 1}) DIV {arity} AS width",
            f"children[0].node DIV {_LEVELS} * {_LEVELS} + {level} AS node",
            "sha2(array_join(children.digest, ''), 256) AS digest",
            "leaves",
            "children",
        )
        parents = store(parents, f"{temp_dir}/level-{level}")
        segments.append(_steps_to_parents(parents))
        nodes = parents.drop("children").withColumns(null_leaf_cols)
        roots.append(nodes.filter("width = 1"))
    return segments, union_all(roots)


def _steps_to_parents(parents: DataFrame) -> DataFrame:
    children = parents.selectExpr(
        "node AS parent",
        "leaves AS below",
        "unhex(array_join(children.digest, '')) AS run",
        "posexplode(children)",
    )
    step = expr(
        "named_struct('before', substr(run, 1, 32 * pos), 'after', substr(run, 32 * pos + 33))"
    )
    return children.select("*", "col.*").select(
        *_segment(col("parent"), col("below"), array(step))
    )


def _segment(
    ancestor: Column, ancestor_leaves: Column, steps: Column
) -> list[Column | str]:
    """Return the columns of a proof segment: a node and its ``steps`` up to ``ancestor``.

    ``subroot`` is set if one of the steps starts at the root of a source's tree.
    """
    pointer_cols = [
        ancestor.alias("ancestor"),
        ancestor_leaves.alias("ancestor_leaves"),
    ]
    return ["node", "leaves", "row", "subroot", *pointer_cols, steps.alias("steps")]


def _jump_to_root(paths: DataFrame, depth: int, arity: int, temp_dir: str) -> DataFrame:
    """Apply pointer jumping, doubling the distance until it reaches ``depth``. The root points to itself.

    An internal node is dropped once the leaves have jumped past its level. The join is salted: each ancestor's segment
    is replicated according to its leaf count, which avoids hot join keys even at the root.
    """
    level, distance = col("node") % _LEVELS, 1
    while distance < depth:
        is_ancestor = (level % (2 * distance) == distance) | (level >= _TOP)
        should_jump = (level % (2 * distance) == 0) | (level >= _TOP)
        num_copies = F.sum(when(is_ancestor, _replication_factor("leaves")))
        paths, num_copies = store_with_metric(
            paths, num_copies, f"{temp_dir}/distance-{distance}"
        )

        ancestors = paths.filter(is_ancestor).select(
            col("node").alias("ancestor"),
            explode(sequence(lit(0), _replication_factor("leaves") - 1)).alias("copy"),
            struct("ancestor", "ancestor_leaves", "steps", "subroot").alias("onward"),
        )
        values_per_copy = 16 + 4 * arity * distance
        salted = paths.filter(should_jump).withColumn(
            "copy", pmod(xxhash64("node"), _replication_factor("ancestor_leaves"))
        )
        joined = salted.join(
            broadcast_if_small(ancestors, num_copies * values_per_copy),
            ["ancestor", "copy"],
            "left",
        )
        pointer = (
            coalesce(f"onward.{name}", name) for name in ("ancestor", "ancestor_leaves")
        )
        steps = concat("steps", coalesce("onward.steps", array()))
        paths = joined.withColumn(
            "subroot", coalesce("subroot", "onward.subroot")
        ).select(*_segment(*pointer, steps))
        distance *= 2
    return paths


def _replication_factor(leaf_count_col: str) -> Column:
    return least(
        ceil(col(leaf_count_col) / _LEAVES_PER_COPY), ceil(sqrt(leaf_count_col))
    )


def _hex(data: Column) -> Column:
    return F.lower(F.hex(data))
