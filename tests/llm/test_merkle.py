import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from strataloom.llm import queries
from strataloom.llm.merkle import (
    FIELDS,
    Manifest,
    build_manifest,
    root_from_proof,
    format_proof,
)
from strataloom.operators import relational
from tests.llm.support import documents, make_edge_case_rows, read_records
from tests.support import to_multiset

DOCUMENTS_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof, as its left and right sibling hashes per level."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for position, proof in zip(positions, proofs, strict=True):
            start = position - position % arity
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + arity]),
                )
            )
        positions = [position // arity for position in positions]
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
    return nodes[0], proofs


def build_reference_manifest(rows: list[tuple], arity: int) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a (row, source subroot, proof) tuple for each row."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], hash_leaf(row))
    )
    source_groups = [
        [row for row in sorted_rows if row[1] == source] for source in sources
    ]
    subtrees = [
        build_reference_tree([hash_leaf(row) for row in group], arity)
        for group in source_groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    per_source = zip(source_groups, subtrees, subroot_proofs, strict=True)
    return root, [
        (row, subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in per_source
        for row, proof in zip(group, proofs, strict=True)
    ]


def serialize_proof(proof: list[tuple[str, str]]) -> str:
    return "".join(left + right for left, right in proof)


def corpus(sizes: dict) -> list[tuple]:
    return [
        (7 * n - 20, source, "en", 3, f"é {n}")
        for source, size in sizes.items()
        for n in range(size)
    ]


def assert_matches_reference_manifest(spark, rows: list[tuple], arity: int) -> None:
    root, expected = build_reference_manifest(rows, arity)
    manifest = build_manifest(documents(spark, rows, DOCUMENTS_SCHEMA), arity)
    actual = manifest.proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        format_proof("proof"),
        root_from_proof("leaf", "proof"),
    )
    assert manifest.root == root
    assert to_multiset(actual) == Counter(
        (row[0], hash_leaf(row), subroot, serialize_proof(proof), root)
        for row, subroot, proof in expected
    )


@pytest.mark.parametrize(
    ("sizes", "arity"),
    [
        ({"a": 1}, 3),
        ({"a": 1, "b": 1}, 3),
        ({"a": 10}, 3),
        ({None: 2, "": 1, "～": 9, "🔧": 4, "Z": 1}, 2),
    ],
    ids=["one row", "lone leaves", "one source", "uneven trees"],
)
def test_proofs_match_reference_tree(spark, sizes, arity):
    assert_matches_reference_manifest(spark, corpus(sizes), arity)


def test_builds_proofs_for_skewed_source_and_edge_cases_without_broadcast(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(relational, "_MOST_BROADCAST_VALUES", 0)
    edge_case_rows = [
        (doc_id, None, None, None, text) for doc_id, text in make_edge_case_rows()
    ]
    assert_matches_reference_manifest(
        spark, [*corpus({"hot": 1_300, "cold": 2}), *edge_case_rows], 6
    )


def test_empty_input_has_no_root(spark):
    empty_df = documents(spark, [], DOCUMENTS_SCHEMA)
    manifest = build_manifest(empty_df)
    assert manifest.root is None and not to_multiset(manifest.proofs)
    assert to_multiset(
        manifest.verify(documents(spark, corpus({"a": 1}), DOCUMENTS_SCHEMA))
    ) == {(-20, False): 1}


def test_verify_rejects_changed_rows_added_rows_and_forged_proofs(spark, folder):
    rows = [
        (1, "a", None, 2, "ab"),
        (1, "a", None, 2, "ab"),
        (2, "a", "en", 0, ""),
        (3, "b", "en", 1, "c"),
    ]
    manifest = build_manifest(
        documents(spark, rows, DOCUMENTS_SCHEMA), folder=f"{folder}/proofs"
    )
    delivered = documents(
        spark,
        [*rows[:2], (2, "a", "en", 0, None), rows[3], (4, "b", "en", 1, "c")],
        DOCUMENTS_SCHEMA,
    )
    assert to_multiset(manifest.verify(delivered)) == {
        (1, True): 2,
        (2, False): 1,
        (3, True): 1,
        (4, False): 1,
    }
    forged = Manifest(
        manifest.root,
        spark.read.parquet(f"{folder}/proofs").withColumn(
            "proof", F.slice("proof", 2, 9)
        ),
    )
    assert to_multiset(forged.verify(delivered), "verified") == {(False,): 5}


def test_differences_classifies_missing_duplicated_and_changed_rows(spark):
    rows = [
        (doc_id, "a", None, None, text)
        for doc_id, text in [(1, "x"), (1, "x"), (2, ""), (3, "y"), (None, None)]
    ]
    manifest = build_manifest(documents(spark, rows, DOCUMENTS_SCHEMA), arity=5)
    delivered = [
        rows[0],
        (2, "a", None, None, None),
        *[rows[3]] * 3,
        (4, "a", None, None, "z"),
    ]
    expected = [
        (1, "missing", 1, 0),
        (2, "changed", 1, 1),
        (3, "added", 0, 2),
        (4, "added", 0, 1),
    ]
    actual = manifest.differences(documents(spark, delivered, DOCUMENTS_SCHEMA))
    assert to_multiset(actual) == Counter([*expected, (None, "missing", 1, 0)])
    assert not to_multiset(
        manifest.differences(documents(spark, rows[::-1], DOCUMENTS_SCHEMA))
    )
    assert to_multiset(
        manifest.differences(documents(spark, [], DOCUMENTS_SCHEMA)), "change"
    ) == {("missing",): 4}


def test_gaps_detects_rows_removed_with_their_proofs(spark):
    rows = [
        (
            doc_id,
            "abcd"[(doc_id > 0) + (doc_id > 19) + (doc_id > 29)],
            None,
            None,
            "same",
        )
        for doc_id in range(32)
    ]
    manifest = build_manifest(documents(spark, rows, DOCUMENTS_SCHEMA), arity=3)

    def find_gaps_after_removing(*removed_ids: int) -> set:
        remaining_proofs = manifest.proofs.filter(~col("doc_id").isin(*removed_ids))
        return {
            doc_id
            for (doc_id,) in to_multiset(
                Manifest(manifest.root, remaining_proofs).gaps(), "doc_id"
            )
        }

    assert find_gaps_after_removing(-1) == set() and find_gaps_after_removing(
        *range(32)
    ) == {None}
    assert find_gaps_after_removing(0, 2, 4, 5, 6, 19, 31) == {None, 1, 3, 18, 30}
    assert find_gaps_after_removing(1, 10, *range(20, 30)) == {0, 9, 19}
    assert not to_multiset(Manifest(None, manifest.proofs.limit(0)).gaps())


def test_manifest_proofs_query_detects_removed_line_breaks(spark, data_dir):
    rows = [
        tuple(row[name] for name in FIELDS)
        for row in read_records(data_dir, "documents")
    ]
    (root, proofs), expected = build_reference_manifest(rows, 3), Counter()
    for row, subroot, proof in proofs:
        is_tampered = zlib.crc32(b"%d" % row[0]) % 2 == 0 and row[-1] is not None
        node_hash = hash_leaf(
            (*row[:-1], row[-1].replace("\n", "")) if is_tampered else row
        )
        for left, right in proof:
            node_hash = digest(left, node_hash, right)
        expected[
            row[0],
            hash_leaf(row),
            subroot,
            root,
            digest(serialize_proof(proof)),
            node_hash,
            node_hash == root,
        ] += 1
    assert to_multiset(queries.manifest_proofs(spark, data_dir)) == expected
    assert {row[-1] for row in expected} == {False, True}
