"""End-to-end warehouse load tests on small datasets. All customers and addresses are synthetic."""

import gzip
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from strataloom.operators import conform
from strataloom.operators.facts import FACT_COLUMNS
from strataloom.plans.deliveries import load_delivery
from strataloom.plans.warehouse import (
    SOURCES,
    TABLES,
    Run,
    Warehouse,
    backfill_customers,
    load_warehouse,
    repair_facts,
    validate_sources,
)
from strataloom.sources import schemas
from tests.support import at, to_multiset, table

ORDERS = [
    (1, 7, at(0), "retail", at(0)),
    (2, 8, None, None, at(0)),
    (3, 7, at(0), "test", at(0)),
]
ITEMS = [
    (order_id, product_id, 2, Decimal("1.50"), at(0))
    for order_id, product_id in [(1, 5), (1, 5), (2, None), (3, 5), (4, 5)]
]
CUSTOMERS_CSV = """customer_id,email,phone,full_address_messy,exported_at
007,a@mail.example,,"1 Way, Oslo, Norway",2024-01-09T00:00:00Z
x1,b@mail.example,,,2024-01-09T00:00:00Z
too,few
"""
PRODUCTS_JSONL = '{"product_id": 5, "category": "Cell Phones", "specs": {"price": 9}, "exported_at": "2024-01-09"}\n'
CLICKS_JSONL = '{"cookie_id": "c", "timestamp_utc": "2024-01-09T00:00:00Z", "received_at": "2024-01-09T00:00:01Z"}\n'


class SimulatedCrash(Exception):
    pass


def make_crashing_audit(failing_table):
    def audit(name, df):
        if name == failing_table:
            raise SimulatedCrash(name)

    return audit


def read_all_tables(warehouse):
    return {name: to_multiset(warehouse.table(name).read()) for name in TABLES}


def list_files(folder):
    return sorted(Path(folder).rglob("*"))


def customers(spark, *records):
    return table(
        spark,
        schemas.CUSTOMERS,
        [
            (customer_id, email, None, None, exported_at)
            for customer_id, email, exported_at in records
        ],
    )


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    table(spark, schemas.ORDERS, ORDERS).write.parquet(str(root / "stg_orders"))
    table(spark, schemas.ORDER_ITEMS, ITEMS).write.parquet(
        str(root / "stg_order_items")
    )
    raw_files = {
        "stg_customers_raw/dump.csv": CUSTOMERS_CSV.encode(),
        "stg_products_nested/products.json": PRODUCTS_JSONL.encode(),
        "stg_web_clickstream/log.json.gz": gzip.compress(CLICKS_JSONL.encode()),
    }
    for name, content in raw_files.items():
        (root / name).parent.mkdir()
        (root / name).write_bytes(content)
    return {name: str(root / name) for name in SOURCES}


@pytest.fixture(scope="module")
def loaded(spark, sources, tmp_path_factory):
    return load_warehouse(
        spark, sources, str(tmp_path_factory.mktemp("warehouse")), at(0)
    )


def test_initial_load_builds_all_layers(loaded):
    amount = Decimal("3.00")
    assert to_multiset(
        loaded.table("fact_sales_transactions").read(), *FACT_COLUMNS
    ) == Counter(
        [
            (1, 20240110, 1, 1, 2, amount),
            (1, 20240110, 1, 1, 2, amount),
            (2, None, -1, -1, 2, amount),
        ]
    )
    assert to_multiset(loaded.products()) == Counter(
        [(1, 5, None, "Electronics - Mobile", Decimal("9.00"))]
    )
    assert (
        to_multiset(loaded.summary())["gold", "agg_regional_daily", 2, 3 * amount] == 1
    )
    assert to_multiset(
        loaded.quarantine("invalid_customers").read(), "customer_id"
    ) == Counter([("x1",)])
    assert to_multiset(
        loaded.quarantine("unreadable_stg_customers_raw").read(), "unreadable"
    ) == Counter([("too,few",)])


def test_rerunning_load_writes_no_files(spark, sources, loaded):
    files_before = list_files(loaded.folder)
    load_warehouse(spark, sources, loaded.folder, at(0))
    assert list_files(loaded.folder) == files_before


def test_failed_load_resumes_with_original_run_time_and_matches_uninterrupted_load(
    spark, sources, loaded, folder
):
    for attempt, failing_table in enumerate(
        ["stg_order_items", "fact_sales_transactions", "agg_regional_daily"]
    ):
        with pytest.raises(SimulatedCrash):
            load_warehouse(
                spark,
                sources,
                folder,
                at(days=attempt),
                audit=make_crashing_audit(failing_table),
            )
        assert not Warehouse(spark, folder).table(failing_table).exists()
    written_tables = []
    resumed = load_warehouse(
        spark, sources, folder, audit=lambda name, df: written_tables.append(name)
    )
    assert written_tables == ["agg_regional_daily"]
    assert read_all_tables(resumed) == read_all_tables(loaded)

    next_day_tables = read_all_tables(
        load_warehouse(spark, sources, folder, at(days=1))
    )
    assert all(
        next_day_tables[name] == rows
        for name, rows in read_all_tables(loaded).items()
        if TABLES[name][0] != "silver"
    )


def test_failed_customer_merge_keeps_previous_version_current(spark, folder):
    def merge_customer(email, days, audit=None):
        master_df = conform.conform_customers(customers(spark, ("7", email, at(0))))
        return Run(Warehouse(spark, folder, audit), at(days=days)).merge_customers(
            master_df
        )

    rows_before = to_multiset(merge_customer("old", 0))
    with pytest.raises(SimulatedCrash):
        merge_customer("new", 5, make_crashing_audit("dim_customer_scd2"))
    assert to_multiset(Warehouse(spark, folder).customers()) == rows_before
    assert to_multiset(
        merge_customer("new", 5), "customer_sk", "email", "end_date", "is_current"
    ) == Counter(
        [(1, "old", date(2024, 1, 14), False), (2, "new", date(9999, 12, 31), True)]
    )


def test_invalid_rows_are_quarantined_with_all_violated_rules(loaded, spark, folder):
    warehouse = Warehouse(spark, folder)
    report_df = validate_sources(
        warehouse, {name: loaded.table(name).read() for name in SOURCES}
    )
    assert (
        report_df.count() == 10
        and to_multiset(report_df)["stg_order_items", "no_order", 1, 5] == 1
    )
    invalid_rows = warehouse.quarantine("invalid_stg_order_items").read().collect()
    assert {row.order_id: row.broken_rules for row in invalid_rows} == {
        2: ["no_product"],
        4: ["no_order"],
    }


def test_customer_deduplication_keeps_latest_export_and_breaks_ties_by_smallest_value(
    spark,
):
    raw_df = customers(
        spark,
        ("7", "a", at(0)),
        ("007", None, at(1)),
        (" 7", "é", at(1)),
        ("+7", "z", at(1)),
    )
    assert to_multiset(conform.conform_customers(raw_df, at(9))) == Counter(
        [(7, "z", "N/A", None, None, at(9))]
    )


def test_exclude_test_accounts_accepts_predicate_or_dataframe(spark):
    orders_df = table(spark, schemas.ORDERS, ORDERS)
    accounts_df = table(spark, "customer_id bigint", [(7,), (None,)])
    for accounts, expected_ids in [
        (None, {1, 2}),
        (col("account_type") == "retail", {2, 3}),
        (accounts_df, {2}),
    ]:
        assert {
            row.order_id
            for row in conform.exclude_test_accounts(orders_df, accounts).collect()
        } == expected_ids


def test_daily_sales_preserves_decimal_precision_for_max_amounts(spark, folder):
    items_df = table(
        spark,
        schemas.ORDER_ITEMS,
        [(1, 5, 2**31 - 1, Decimal("99999999.99"), at(0))] * 3,
    )
    order_lines_df = conform.enrich_orders(
        table(spark, schemas.ORDERS, ORDERS), items_df
    )
    daily_sales_df = Run(Warehouse(spark, folder)).daily_sales(order_lines_df)
    assert daily_sales_df.first().total_sales == 3 * (2**31 - 1) * Decimal(
        "99999999.99"
    )


def test_product_upsert_is_idempotent(spark, folder):
    warehouse = Warehouse(spark, folder)
    catalog_df = conform.standardize_products(
        table(spark, schemas.PRODUCTS, [(5, "pump", None, None, at(0))])
    )
    assert to_multiset(
        Run(warehouse, at(0)).upsert_products(catalog_df), "outcome"
    ) == Counter([("inserted",)])
    rows_before = to_multiset(warehouse.products())
    assert to_multiset(
        Run(warehouse, at(1)).upsert_products(catalog_df), "outcome"
    ) == Counter([("unchanged",)])
    assert to_multiset(warehouse.products()) == rows_before


def test_backfill_resumes_after_last_processed_date(spark, folder):
    exports = [("7", "a", at(days=0)), ("7", "b", at(days=1)), ("7", "a", at(days=2))]
    warehouse = Warehouse(spark, folder)
    backfill_customers(warehouse, customers(spark, *exports[:2]))
    versions_df = backfill_customers(warehouse, customers(spark, *exports))
    assert to_multiset(versions_df, "customer_sk", "email", "is_current") == Counter(
        [(1, "a", False), (2, "b", False), (3, "a", True)]
    )
    files_before = list_files(folder)
    backfill_customers(warehouse, customers(spark, *exports))
    assert list_files(folder) == files_before


def test_repair_facts_updates_only_unknown_keys_and_is_idempotent(spark, folder):
    warehouse = Warehouse(spark, folder)
    first_run = Run(warehouse, at(0))
    second_run = Run(warehouse, at(days=1))
    order_lines_df = conform.enrich_orders(
        table(spark, schemas.ORDERS, ORDERS), table(spark, schemas.ORDER_ITEMS, ITEMS)
    )
    dim_customer_df = first_run.merge_customers(
        conform.conform_customers(customers(spark, ("7", "a", at(0))))
    )
    first_run.sales_fact(order_lines_df, dim_customer_df, warehouse.products())
    second_run.merge_customers(
        conform.conform_customers(
            customers(spark, ("7", "b", at(1)), ("8", "c", at(1)))
        )
    )
    expected = Counter([(1, 1, -1, False), (1, 1, -1, False), (2, 3, -1, True)])
    assert (
        to_multiset(
            repair_facts(warehouse), "order_id", "customer_sk", "product_sk", "repaired"
        )
        == expected
    )
    files_before = list_files(folder)
    repair_facts(warehouse)
    assert list_files(folder) == files_before


def test_deliveries_join_late_arriving_rows_and_tolerate_replays_and_crashes(
    spark, folder
):
    def run_delivery(delivery_number, orders, items, audit=None):
        source_dfs = table(spark, schemas.ORDERS, orders), table(
            spark, schemas.ORDER_ITEMS, items
        )
        daily_sales_df = load_delivery(
            Warehouse(spark, folder, audit), delivery_number, *source_dfs
        )
        return to_multiset(
            daily_sales_df,
            "order_date",
            "total_orders",
            "total_sales",
            "fact_rows",
            "last_delivery",
        )

    assert run_delivery(1, ORDERS[:1], ITEMS[2:]) == Counter()
    assert run_delivery(2, ORDERS[1:], ITEMS[:1]) == Counter(
        [(date(2024, 1, 10), 1, 3, 1, 2), (None, 1, 3, 1, 2)]
    )
    with pytest.raises(SimulatedCrash):
        run_delivery(
            3, ORDERS[:1], ITEMS[:1], make_crashing_audit("agg_regional_daily")
        )
    with pytest.raises(RuntimeError, match="delivery-3"):
        run_delivery(4, [], [])
    expected = Counter([(date(2024, 1, 10), 1, 12, 4, 3), (None, 1, 3, 1, 2)])
    assert run_delivery(3, ORDERS[:1], ITEMS[:1]) == expected
    assert run_delivery(2, ORDERS[1:], ITEMS[:1]) == expected


def test_products_with_missing_or_unparseable_prices_are_reported(spark, folder):
    specs = ['{"price": "2.5"}', '{"price": "free"}', '{"price": 1', None]
    raw_df = table(
        spark,
        schemas.PRODUCTS,
        [
            (product_id, None, None, spec_json, at(0))
            for product_id, spec_json in enumerate(specs)
        ],
    )
    warehouse = Warehouse(spark, folder)
    assert to_multiset(Run(warehouse).product_catalog(raw_df), "unit_price") == {
        (Decimal("2.5"),): 1,
        (None,): 3,
    }
    assert to_multiset(warehouse.quarantine("unpriced_products").read()) == to_multiset(
        raw_df.filter("product_id > 0")
    )
