"""Tests for composite key and foreign key discovery. All tables, questions and model responses are synthetic."""

import itertools
import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from strataloom.operators import composite_keys
from tests.support import at, to_multiset, measured, table


def find_keys_brute_force(database: dict[str, pa.Table]) -> Counter:
    """Find minimal composite keys and their foreign keys by checking every column combination and permutation."""
    type_checks = (pa.types.is_integer, pa.types.is_string, pa.types.is_timestamp)
    tables = {}
    results = Counter()
    for name, rows in database.items():
        columns = (
            (field.name, check, rows[field.name])
            for field in rows.schema
            for check in type_checks
            if check(field.type)
        )
        tables[name] = {
            n: (check, (c.cast("int64") if check is type_checks[2] else c).to_pylist())
            for n, check, c in columns
        }

    def get_distinct_rows(name: str, columns: tuple[str, ...]) -> set[tuple]:
        return {
            row
            for row in zip(
                *(tables[name][column][1] for column in columns), strict=True
            )
            if None not in row
        }

    for name, columns in tables.items():
        keys = []
        for candidate in (
            cols
            for size in range(len(columns))
            for cols in itertools.combinations(columns, size + 1)
        ):
            if not any(set(key) < set(candidate) for key in keys) and 0 < len(
                get_distinct_rows(name, candidate)
            ) == len(database[name]):
                keys.append(candidate)
        for key in (key for key in keys if len(key) > 1):
            key_values, references = get_distinct_rows(name, key), []
            for other in tables.keys() - {name}:
                for fk_columns in itertools.permutations(tables[other], len(key)):
                    types_match = [
                        tables[other][column][0] for column in fk_columns
                    ] == [columns[column][0] for column in key]
                    if (
                        types_match
                        and (fk_values := get_distinct_rows(other, fk_columns))
                        and fk_values <= key_values
                    ):
                        references.append(
                            (
                                other.lower(),
                                ",".join(fk_columns).lower(),
                                len(fk_values) / len(key_values),
                            )
                        )
            results.update(
                (name.lower(), ",".join(key).lower(), *ref)
                for ref in references or [(None, None, None)]
            )
    return results


@pytest.fixture
def shops(spark):
    rng = random.Random(2)
    names = ["", "a,", "a", "A", "x" * 40, "x" * 39 + "y"]
    stock = [
        (shop, name, at(days=shop), rng.randrange(30), 0.5)
        for shop in range(8)
        for name in names
    ]
    sales = [
        (n, name, shop, datetime(2024, 1, 10 + shop))
        for n, (shop, name, *_) in enumerate(stock[:20] * 2)
    ]
    noise = [tuple(rng.randrange(6) for _ in range(5)) for _ in range(20)]
    return {
        "Stock": table(
            spark,
            "Shop int, item string, opened timestamp, units bigint, price double",
            stock,
        ),
        "sales": table(
            spark,
            "id int, what string, place bigint, since timestamp_ntz",
            [*sales, (99, None, 77, None)],
        ),
        "returns": table(
            spark,
            "place smallint, what string",
            [*(row[:2] for row in stock * 2), (7, "unknown")],
        ),
        "noise": table(spark, "a int, b int, c int, d int, e int", noise),
        "empty": table(spark, "a int, b string", []),
        "prices": table(spark, "price double", [(0.5,)]),
    }


@pytest.mark.parametrize("witness_rows", [1, 1_000])
def test_keys_and_references_match_brute_force_regardless_of_sample_size(
    shops, monkeypatch, witness_rows
):
    monkeypatch.setattr(composite_keys, "_WITNESS_ROWS", witness_rows)
    monkeypatch.setattr(composite_keys, "_LARGE_TABLE_ROWS", 40)
    expected = find_keys_brute_force({name: df.toArrow() for name, df in shops.items()})
    assert to_multiset(composite_keys.composite_keys(shops)) == expected
    assert {row[1:4] for row in expected if row[0] == "stock"} >= {
        ("shop,item", "sales", "place,what")
    }


@pytest.mark.parametrize("most_clashes", [1, 1_000])
def test_hash_collisions_do_not_affect_key_discovery(spark, monkeypatch, most_clashes):
    for name, value in {
        "_WITNESS_ROWS": 1,
        "_FINGERPRINT_BITS": 5,
        "_MOST_CLASHES": most_clashes,
    }.items():
        monkeypatch.setattr(composite_keys, name, value)
    rows = [(n % 5, n // 5, str(min(n, 28))) for n in range(30)]
    database = {"grid": table(spark, "number int, fingerprint int, codes string", rows)}
    expected = find_keys_brute_force({"grid": database["grid"].toArrow()})
    assert (
        len(expected) == 2
        and to_multiset(composite_keys.composite_keys(database)) == expected
    )


def test_duplicates_from_failed_candidate_prune_its_supersets(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(composite_keys, "_WITNESS_ROWS", 200)
    flag_exprs = [
        f"if(id = 4999 AND {n} < 6, 7, id DIV 2 % 2) AS flag{n}" for n in range(8)
    ]
    tickets_df = spark.range(5_000).selectExpr("least(id, 4998) AS ticket", *flag_exprs)
    with measured(spark, folder) as metrics:
        keys, _ = composite_keys.find_composite_keys({"tickets": tickets_df})
    assert [key.columns for key in keys] == [("ticket", f"flag{n}") for n in range(6)]
    assert metrics.rows_shuffled < 3 * 5_000
