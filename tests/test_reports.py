"""Tests for warehouse reports, using synthetic rows and hand-computed expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from strataloom.queries import warehouse as queries
from strataloom.sources import schemas
from tests.support import at, to_multiset, table

DAY = date(2024, 1, 10)
NEXT_DAY = date(2024, 1, 11)
OPEN_END = date(9999, 12, 31)
ORDERS = [
    (1, 7, at(0), "retail"),
    (1, 7, at(0), "retail"),
    (2, 8, None, None),
    (3, 7, at(0), "test"),
]
ORDER_LINES = [
    (1, 5, 2, Decimal(3)),
    (2, 6, 1, None),
    (3, 5, 1, Decimal(10)),
    (4, 5, 1, Decimal(20)),
]
PAGE_VIEWS = [
    ("a", at(0), "/"),
    ("a", at(30), "/cart"),
    ("a", at(61), "/"),
    ("b", at(days=1), None),
    (None, at(0), "/"),
]
CUSTOMER_VERSIONS = [
    (1, 7, None, None, "Peru", DAY, DAY, False),
    (2, 7, None, None, "Norway", NEXT_DAY, OPEN_END, True),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    tables = {
        "stg_orders": (schemas.ORDERS, [(*order, at(0)) for order in ORDERS]),
        "stg_order_items": (
            schemas.ORDER_ITEMS,
            [(*line, at(0)) for line in ORDER_LINES],
        ),
        "stg_web_clickstream": (
            schemas.CLICKSTREAM,
            [(*view, view[1]) for view in PAGE_VIEWS],
        ),
        "dim_customer_scd2": (schemas.CUSTOMER_DIMENSION, CUSTOMER_VERSIONS),
        "dim_product": (
            schemas.PRODUCT_DIMENSION,
            [(1, 5, None, "Old", None), (2, 5, None, "Pens", None)],
        ),
    }
    for name, (schema, rows) in tables.items():
        table(spark, schema, rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_reconciliation_assigns_one_status_per_raw_order_line(spark, shop):
    assert sorted(to_multiset(queries.reconcile_sales(spark, shop)).elements()) == [
        (DAY, "loaded", 1, 0, 1, 0),
        (DAY, "multiplied", 1, 6, 2, 12),
        (DAY, "orphan", 1, 20, 0, 0),
        (DAY, "test_account", 1, 10, 0, 0),
    ]


def test_sales_use_current_country_and_latest_category_or_null_if_unmatched(
    spark, shop
):
    expected = [
        (202401, "Norway", "Pens", 2, 1, 4, 12),
        (None, None, None, 1, 1, 1, None),
    ]
    assert to_multiset(queries.sales_by_country_category(spark, shop)) == Counter(
        expected
    )


def test_daily_traffic_and_sales_includes_days_without_sales(spark, shop):
    expected = [(DAY, 2, 1, 1, 900, 1, 12, 0.5), (NEXT_DAY, 1, 1, 0, 0, 0, None, 0)]
    assert to_multiset(queries.daily_traffic_and_sales(spark, shop)) == Counter(
        expected
    )
