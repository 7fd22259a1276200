"""Bronze-to-silver transformations: clean customers, standardize products and enrich order lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, unix_micros

from strataloom.functions.dates import ingestion_time, utc_date
from strataloom.functions.json_text import json_decimal
from strataloom.functions.retail import line_total, parse_id, standardize_category
from strataloom.functions.text import comma_field, default_if_empty
from strataloom.operators.relational import deduplicate, lookup, map_columns


def has_invalid_id() -> Column:
    """Return a predicate matching raw customer rows with a missing or invalid ID."""
    return parse_id(col("customer_id")).isNull()


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Drop records with invalid IDs, default empty phone numbers and parse city and country from the address."""
    address = col("full_address_messy")
    return raw_customers.filter(~has_invalid_id()).select(
        col("customer_id").try_cast("bigint").alias("customer_id"),
        "email",
        default_if_empty(col("phone")).alias("cleaned_phone"),
        comma_field(address, 2).alias("city"),
        comma_field(address, 3).alias("country"),
        "exported_at",
    )


def customer_precedence() -> list[Column]:
    """Return sort keys for deduplicating customers: latest export first, then ascending values with nulls last."""
    values = [
        -unix_micros("exported_at"),
        *map(col, ("email", "cleaned_phone", "city", "country")),
    ]
    return [sort_key for value in values for sort_key in (value.isNull(), value)]


def conform_customers(
    raw_customers: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Build the customer master, with one cleaned record per customer."""
    deduplicated = deduplicate(
        clean_customers(raw_customers), ["customer_id"], customer_precedence()
    )
    return deduplicated.drop("exported_at").withColumn(
        "ingestion_dt", ingestion_time(run_time)
    )


def daily_customer_snapshots(raw_customers: DataFrame) -> DataFrame:
    """Return one cleaned record per customer and ``effective_date`` (the UTC export date)."""
    snapshots = clean_customers(raw_customers).withColumn(
        "effective_date", utc_date(col("exported_at"))
    )
    return deduplicate(
        snapshots, ["customer_id", "effective_date"], customer_precedence()
    )


def parse_list_price() -> Column:
    """Extract the price from a raw product's ``specs`` JSON, or null if it cannot be parsed."""
    return json_decimal(col("specs"), "price")


def standardize_products(
    raw_products: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Build the product catalog by standardizing each raw record's category and parsing its unit price."""
    return raw_products.select(
        "product_id",
        "product_name",
        standardize_category(col("category")).alias("standardize_cat"),
        parse_list_price().alias("unit_price"),
        ingestion_time(run_time).alias("ingestion_dt"),
        "exported_at",
    )


def get_latest_products(catalog: DataFrame) -> DataFrame:
    """Return the latest record per product, mapped to the dimension schema. Ties are broken by ascending values."""
    precedence = [
        desc("exported_at"),
        *map(asc_nulls_last, ("product_name", "standardize_cat", "unit_price")),
    ]
    return map_columns(
        deduplicate(catalog, ["product_id"], precedence),
        {
            "product_id": "product_id",
            "product_name": "product_name",
            "category": "standardize_cat",
            "current_price": "unit_price",
        },
    )


def is_test_account() -> Column:
    """Return a predicate matching orders from test accounts. A null account type is treated as a real account."""
    return col("account_type").eqNullSafe("test")


def exclude_test_accounts(
    orders: DataFrame, test_accounts: Column | DataFrame | None = None
) -> DataFrame:
    """Filter out orders from test accounts.

    ``test_accounts`` is a predicate or a DataFrame of ``customer_id`` values, and defaults to :func:`is_test_account`.
    """
    if isinstance(test_accounts, DataFrame):
        test_customer_ids = test_accounts.select("customer_id").distinct()
        return lookup(orders, test_customer_ids, "customer_id", "left_anti").select(
            orders.columns
        )
    return orders.filter(
        ~(
            is_test_account()
            if test_accounts is None
            else test_accounts.eqNullSafe(True)
        )
    )


def enrich_orders(
    orders: DataFrame,
    items: DataFrame,
    run_time: datetime | None = None,
    test_accounts: Column | DataFrame | None = None,
) -> DataFrame:
    """Join each non-test order row to its line items, adding the UTC order date and the line total."""
    headers = exclude_test_accounts(orders, test_accounts).select(
        "order_id", "customer_id", utc_date(col("order_date")).alias("order_date")
    )
    return items.join(headers, "order_id").select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
        line_total(col("quantity"), col("unit_price")).alias("gross_sales_line_total"),
        ingestion_time(run_time).alias("ingestion_dt"),
    )
