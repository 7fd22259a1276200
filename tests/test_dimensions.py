import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from strataloom.functions.dates import OPEN_END_DATE
from strataloom.operators import dimensions
from strataloom.operators.dimensions import PRODUCT, Dimension
from strataloom.sources.schemas import PRODUCT_DIMENSION
from tests.support import to_multiset, table

CITY_DIMENSION = Dimension("sk", "id", ("city",))
VERSIONS_SCHEMA = "sk bigint, id bigint, city string, start_date date, end_date date, is_current boolean"
SNAPSHOTS_SCHEMA = "id bigint, effective_date date, city string"
CATALOG_SCHEMA = "product_id bigint, product_name string, category string, current_price decimal(10,2)"


def day(offset):
    return date(2024, 1, 1) + timedelta(days=offset)


def merge(spark, versions, snapshots):
    target_df = table(spark, VERSIONS_SCHEMA, versions)
    changes_df = dimensions.detect_changes(
        table(spark, SNAPSHOTS_SCHEMA, snapshots), target_df, CITY_DIMENSION
    )
    return to_multiset(dimensions.apply_changes(target_df, changes_df, CITY_DIMENSION))


def reference_scd2_merge(versions, snapshots):
    rows = [list(version) for version in versions]
    for key, effective_date, city in sorted(
        snapshots, key=lambda snapshot: (snapshot[1], snapshot[0])
    ):
        key_versions = [row for row in rows if row[1] == key]
        current_versions = [row for row in key_versions if row[5]]
        if key_versions and (not current_versions or max(current_versions)[2] == city):
            continue
        for row in current_versions:
            row[4:] = effective_date - timedelta(days=1), False
        rows.append(
            [
                max((row[0] for row in rows), default=0) + 1,
                key,
                city,
                effective_date,
                OPEN_END_DATE,
                True,
            ]
        )
    return Counter(map(tuple, rows))


city_strategy = st.sampled_from([None, "", "Oslo", "oslo"])


@given(
    history=st.lists(
        st.tuples(st.integers(0, 12), city_strategy, st.booleans()),
        min_size=10,
        max_size=25,
    ),
    exports=st.dictionaries(
        st.tuples(st.integers(0, 18), st.integers(0, 4)), city_strategy, min_size=30
    ),
)
def test_scd2_multi_day_merge_matches_sequential_merges(spark, history, exports):
    versions = [
        (3 * sk, key, city, day(2), OPEN_END_DATE, is_current)
        for sk, (key, city, is_current) in enumerate(history)
    ]
    snapshots = [(key, day(offset), city) for (key, offset), city in exports.items()]
    assert merge(spark, versions, snapshots) == reference_scd2_merge(
        versions, snapshots
    )


def test_surrogate_keys_start_at_one_and_merge_is_idempotent(spark):
    snapshots = [(9, day(0), None), (4, day(0), "Oslo")]
    initial_load = merge(spark, [], snapshots)
    assert initial_load == Counter(
        [
            (1, 4, "Oslo", day(0), OPEN_END_DATE, True),
            (2, 9, None, day(0), OPEN_END_DATE, True),
        ]
    )
    assert merge(spark, list(initial_load), snapshots) == initial_load


def test_scd1_upsert_overwrites_all_matching_rows_even_with_nulls(spark):
    price = Decimal("1.00")
    existing_rows = [
        (2, 1, "old", "c", price),
        (7, 1, None, None, None),
        (4, 2, "gone", "c", price),
    ]
    catalog_df = table(
        spark,
        CATALOG_SCHEMA,
        [(1, None, None, None), (9, "b", "c", None), (3, "a", "c", price)],
    )
    assert to_multiset(
        dimensions.upsert_scd1(
            catalog_df, table(spark, PRODUCT_DIMENSION, existing_rows), PRODUCT
        )
    ) == Counter(
        [
            (2, 1, None, None, None, "updated"),
            (7, 1, None, None, None, "unchanged"),
            (4, 2, "gone", "c", price, "unchanged"),
            (8, 3, "a", "c", price, "inserted"),
            (9, 9, "b", "c", None, "inserted"),
        ]
    )


def test_audit_detects_each_scd2_violation_type(spark):
    periods_by_case = {
        "sound": [(0, 4, False), (5, 9, True)],
        "no_current": [(0, 4, False)],
        "several_current": [(0, 4, True), (5, 9, True)],
        "ends_before_start": [(5, 4, True)],
        "overlap": [(0, 5, False), (5, 9, True)],
        "gap": [(0, 3, False), (5, 9, True)],
    }
    versions = [
        (10 * key + index, key, None, day(start), day(end), is_current)
        for key, periods in enumerate(periods_by_case.values())
        for index, (start, end, is_current) in enumerate(periods)
    ]
    expected = [
        (key, issue, len(periods))
        for key, (issue, periods) in enumerate(periods_by_case.items())
        if issue != "sound"
    ]
    assert to_multiset(
        dimensions.audit_versions(
            table(spark, VERSIONS_SCHEMA, versions), CITY_DIMENSION
        )
    ) == Counter(expected)


def test_as_of_key_lookup_matches_brute_force(spark, many_partitions):
    rng = random.Random(11)
    days = [date(1970, 1, 1) + timedelta(days=offset) for offset in range(-150, 150)]
    versions = []
    for sk in range(1, 900):
        start = rng.choice(days)
        end = (
            OPEN_END_DATE
            if sk < 12
            else start + timedelta(days=rng.choice([-3, 0, 0, 1, 2, 5, 9, 40]))
        )
        versions.append(
            (sk, rng.choice([0, 0, 0, *range(30)]), None, start, end, False)
        )
    events_df = table(
        spark,
        "id bigint, day date",
        [(key, as_of) for key in [None, *range(32)] for as_of in [None, *days]],
    )
    actual_df = dimensions.get_keys_as_of(
        events_df, "day", table(spark, VERSIONS_SCHEMA, versions), CITY_DIMENSION
    )
    expected = {
        (key, as_of): sk
        for sk, key, _, start, end, _ in versions
        for as_of in days
        if start <= as_of <= end
    }
    assert to_multiset(actual_df.dropna()) == Counter(
        (*event, sk) for event, sk in expected.items()
    )
