"""Build the sales fact table from enriched order lines and their customer and product surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from strataloom.functions.dates import date_key, month_key
from strataloom.functions.retail import UNKNOWN_MEMBER, coalesce_unknown_member
from strataloom.operators.dimensions import (
    CUSTOMER,
    PRODUCT,
    get_keys_as_of,
    get_latest_keys,
)
from strataloom.operators.relational import lookup

# Columns exposed to analysts. Stored rows also include the business keys (needed for repairs) and the month key.
FACT_COLUMNS = (
    "order_id",
    "date_key",
    "customer_sk",
    "product_sk",
    "quantity",
    "sales_amount",
)

_SURROGATE_KEYS = (CUSTOMER.surrogate_key, PRODUCT.surrogate_key)


def sales_fact(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one fact row per order line using the current customer version. Unmatched keys get the unknown member."""
    return _select_fact_columns(_with_current_keys(lines, customers, products))


def sales_fact_as_of(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one fact row per order line using the customer version that was valid on the order date."""
    with_customer = lookup(
        lines,
        get_keys_as_of(lines, "order_date", customers, CUSTOMER),
        ["customer_id", "order_date"],
    )
    return _select_fact_columns(
        lookup(with_customer, get_latest_keys(products, PRODUCT), "product_id")
    )


def has_unknown_member() -> Column:
    """Return a predicate matching fact rows whose customer or product is the unknown member."""
    return (col("customer_sk") == UNKNOWN_MEMBER) | (
        col("product_sk") == UNKNOWN_MEMBER
    )


def resolve_unknown_members(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Retry lookups for unknown members, preserving known keys. ``resolved`` flags rows whose keys changed."""
    with_stored_keys = facts.withColumn("stored", struct(*_SURROGATE_KEYS)).drop(
        *_SURROGATE_KEYS
    )
    resolved_keys = {
        name: coalesce_unknown_member(
            coalesce(nullif(col("stored")[name], lit(UNKNOWN_MEMBER)), col(name))
        )
        for name in _SURROGATE_KEYS
    }
    updated_facts = _with_current_keys(
        with_stored_keys, customers, products
    ).withColumns(resolved_keys)
    return updated_facts.select(
        *facts.columns, (struct(*_SURROGATE_KEYS) != col("stored")).alias("resolved")
    )


def _with_current_keys(
    df: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    with_customer = lookup(
        df, get_latest_keys(customers.filter("is_current"), CUSTOMER), "customer_id"
    )
    return lookup(with_customer, get_latest_keys(products, PRODUCT), "product_id")


def _select_fact_columns(keyed_lines: DataFrame) -> DataFrame:
    return keyed_lines.select(
        "order_id",
        date_key(col("order_date")).alias("date_key"),
        *(coalesce_unknown_member(col(name)).alias(name) for name in _SURROGATE_KEYS),
        "quantity",
        col("gross_sales_line_total").alias("sales_amount"),
        lit(False).alias("repaired"),
        "customer_id",
        "product_id",
        "order_date",
        month_key(col("order_date")).alias("month_key"),
    )
