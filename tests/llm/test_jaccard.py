import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strataloom.llm import queries, sketches
from strataloom.llm.jaccard import JaccardJoin
from tests.llm.support import (
    generate_edge_case_texts,
    documents,
    make_edge_case_rows,
    generate_prose,
    records,
    read_records,
)
from tests.support import to_multiset, table


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_jaccard(
    rows: list[tuple], width: int, threshold_pct: int
) -> tuple[Counter, list[tuple[int, int]]]:
    """Return each document's ``(doc_id, n_shingles, component_id)`` and all pairs meeting the similarity threshold."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in sorted(rows)}
    components, pairs = {doc_id: {doc_id} for doc_id in shingle_sets}, []
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        is_candidate = left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        )
        if is_candidate and (100 + threshold_pct) * len(
            left & right
        ) >= threshold_pct * (len(left) + len(right)):
            pairs.append((left_id, right_id))
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return (
        Counter(
            (doc_id, len(shingle_sets[doc_id]), min(members))
            for doc_id, members in components.items()
        ),
        pairs,
    )


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate texts of varying length by slightly editing earlier ones, creating duplicate chains and near misses."""
    rng = random.Random(seed)
    word_lists = [
        generate_prose(size, size).split()
        for size in (1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144)
    ]
    while len(word_lists) < 350:
        words = list(rng.choice(word_lists))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            inserted = rng.choices(["Up", "up", "É", "é", "x"], k=rng.randint(0, 1))
            words[pos : pos + rng.randint(0, 1)] = inserted
        word_lists.append(words)
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists
    ] + generate_edge_case_texts(50, 5)
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "percent", "boundary", "block_shingles"),
    [
        (4, 85, None, 1 << 19),
        (4, 85, 0, 15_000),
        (5, 80, 999, 22_000),
        (1, 50, 20, 36_000),
        (2, 100, None, 1 << 19),
    ],
    ids=["by cost", "all heavy", "all light", "mixed", "equal sets"],
)
def test_groups_match_brute_force(spark, width, percent, boundary, block_shingles):
    rows = generate_near_duplicates(width + (boundary or 0))
    actual = JaccardJoin(width, percent / 100, block_shingles, boundary).groups(
        documents(spark, rows)
    )
    assert to_multiset(actual) == brute_force_jaccard(rows, width, percent)[0]


def test_finds_all_links_across_blocks(spark):
    rows = generate_near_duplicates(1)
    links = JaccardJoin(3, 0.7, block_shingles=30_000, boundary=30).links(
        documents(spark, rows)
    )
    pairs = brute_force_jaccard(rows, 3, 70)[1]
    doc_to_set = {row["doc_id"]: row["set_id"] for row in records(links.members)}
    expected_pairs = {
        (left, right)
        for left, right in pairs
        if (doc_to_set[left], doc_to_set[right]) == (left, right)
    }
    assert to_multiset(links.pairs, "left_id", "right_id") == Counter(expected_pairs)
    degrees = Counter(itertools.chain.from_iterable(pairs))
    assert to_multiset(links.link_counts(), "doc_id", "n_links") == Counter(
        (doc_id, degrees[doc_id]) for doc_id, _ in rows
    )


def test_similarity_threshold_is_inclusive(spark):
    words = generate_prose(1, 23).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    assert to_multiset(JaccardJoin(4, 0.85).groups(documents(spark, rows))) == Counter(
        [(1, 20, 1), (2, 17, 1), (3, 16, 3)]
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows passed to each ``JaccardJoin._verify`` call."""
    row_counts = []
    original_verify = JaccardJoin._verify

    def verify_spy(self, tiles, *args):
        row_counts.append(tiles.count())
        return original_verify(self, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    return row_counts


def test_verified_row_count_is_linear_in_near_duplicate_group_size(spark, tile_rows):
    words = generate_prose(1, 200).split()
    rows = [
        (n, " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]]))
        for n in range(2_000)
    ]
    actual = JaccardJoin(block_shingles=60_000).groups(documents(spark, rows))
    assert to_multiset(actual, "component_id") == {(0,): 2_000} and sum(
        tile_rows
    ) < 8 * len(rows)


def test_prunes_below_threshold_documents_sharing_a_long_passage(spark, tile_rows):
    rows = [
        (doc_id, f"{generate_prose(-1, 174)} {generate_prose(doc_id, 30)}")
        for doc_id in range(2, 1_000)
    ]
    assert JaccardJoin().groups(documents(spark, rows)).filter(
        "doc_id != component_id"
    ).isEmpty() and tile_rows == [0]


def test_boundary_depends_on_posting_list_length(spark):
    def compute_boundary(list_entries: float) -> int:
        rows = [(10, 3, list_entries), (500, 101, 300.0)]
        return JaccardJoin().cheapest_boundary(
            table(spark, "size int, prefix int, list_entries double", rows)
        )

    assert compute_boundary(6.0) <= 10 < compute_boundary(1e6) <= 500


def test_deduplicate_keeps_one_row_per_group_for_edge_cases(spark):
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (8, generate_prose(4, 59_000)),
            (9, "SAID\ntwice"),
            (10, ""),
        ],
    )
    deduped_df = JaccardJoin().deduplicate(docs)
    assert deduped_df.columns == docs.columns and not to_multiset(
        deduped_df
    ) - to_multiset(docs)
    assert to_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (None, None, 1, 2, 3, 4, 5, 6, 7, 10)
    )


def test_empty_input_has_no_groups(spark):
    assert records(JaccardJoin().groups(documents(spark, []))) == []


def test_similar_document_groups_query_matches_brute_force(spark, data_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_records(data_dir, "documents")]
    assert (
        to_multiset(queries.similar_document_groups(spark, data_dir))
        == brute_force_jaccard(rows, 4, 85)[0]
    )


def test_large_near_miss_cell_keeps_all_links_with_bounded_replication(
    spark, monkeypatch
):
    rng = random.Random(9)
    template = generate_prose(9, 300).split()
    rows = []
    for doc_id in range(1_000):
        replacements = {
            pos: rng.choice("xyz")
            for pos in rng.sample(range(300), 6 if doc_id % 10 else 3)
        }
        rows.append(
            (
                doc_id,
                " ".join(
                    replacements.get(pos, word) for pos, word in enumerate(template)
                ),
            )
        )
    original_verify = JaccardJoin._verify
    row_counts = []

    def verify_spy(join, tiles, *args):
        row_counts.append(tiles.count())
        return original_verify(join, tiles, *args)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    assert (
        to_multiset(JaccardJoin(4, 0.85).groups(documents(spark, rows)))
        == brute_force_jaccard(rows, 4, 85)[0]
    )
    assert row_counts[1] < 4 * len(rows), row_counts


def generate_templated_documents(count: int) -> list[tuple[int, str]]:
    """Generate copies of a 300-word template with six words replaced, so nearly all pairs just miss the threshold."""
    rng = random.Random(5)
    template = generate_prose(9, 300).split()
    rows = []
    for doc_id in range(count):
        replacements = {pos: rng.choice("xyz") for pos in rng.sample(range(300), 6)}
        rows.append(
            (
                doc_id,
                " ".join(
                    replacements.get(pos, word) for pos, word in enumerate(template)
                ),
            )
        )
    return rows


@pytest.mark.parametrize("blocks_per_band", [3, 64])
def test_shingles_are_shuffled_only_to_candidate_blocks(
    spark, tile_rows, monkeypatch, blocks_per_band
):
    monkeypatch.setattr(sketches, "_BLOCKS_PER_BAND", blocks_per_band)
    rows = generate_templated_documents(700)
    rows += [(1_000 + doc_id, f"{text} again") for doc_id, text in rows[:40]]
    expected_groups, pairs = brute_force_jaccard(rows, 4, 85)
    assert (
        to_multiset(
            JaccardJoin(4, 0.85, block_shingles=20_000).groups(documents(spark, rows))
        )
        == expected_groups
    )
    assert 40 <= tile_rows[1] < len(rows) and len(pairs) >= 40, (tile_rows, len(pairs))


def test_sketch_hamming_distance_is_bounded_by_symmetric_difference():
    rng = random.Random(3)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(400)]
    sets = [set(), *(set(rng.sample(hashes, rng.randint(1, 400))) for _ in range(20))]
    hash_lists = pa.array([[*hash_set] for hash_set in sets for _ in range(2)])
    widths = np.tile([1, 9], len(sets))
    bits = [
        int.from_bytes(sketch)
        for sketch in sketches.parity_sketches(hash_lists, widths).to_pylist()
    ]
    for same_width in (bits[::2], bits[1::2]):
        for (left, left_bits), (right, right_bits) in itertools.combinations(
            zip(sets, same_width, strict=True), 2
        ):
            slack = len(left ^ right) - (left_bits ^ right_bits).bit_count()
            assert slack >= 0 and slack % 2 == 0
