"""Data quality rules for validating raw rows before a load."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    size,
    when,
)

from strataloom.operators.conform import has_invalid_id, parse_list_price
from strataloom.operators.relational import lookup
from strataloom.operators.sessions import is_attributable


@dataclass(frozen=True)
class CheckedRows:
    """Validated rows, each with a ``broken_rules`` column listing which of ``rules`` it violates."""

    rows: DataFrame
    rules: tuple[str, ...]

    def offenders(self) -> DataFrame:
        """Return the rows that violate at least one rule."""
        return self.rows.filter(size("broken_rules") > 0)


def check_rows(
    df: DataFrame, rules: Mapping[str, Column], columns: list[str] | None = None
) -> CheckedRows:
    """Evaluate ``rules``, predicates that are true for invalid rows, and keep ``columns`` (all by default)."""
    violations = array_compact(
        array([when(is_invalid, name) for name, is_invalid in rules.items()])
    )
    return CheckedRows(
        df.select(*(columns or df.columns), violations.alias("broken_rules")),
        tuple(rules),
    )


def check_raw_sources(sources: Mapping[str, DataFrame]) -> dict[str, CheckedRows]:
    """Validate the five raw warehouse sources and return the results keyed by table name."""
    orders = sources["stg_orders"]
    items = sources["stg_order_items"]
    header_counts = orders.groupBy("order_id").agg(count("*").alias("header_count"))
    line_counts = items.groupBy("order_id").agg(count("*").alias("line_count"))
    order_rules = {
        "no_customer": col("customer_id").isNull(),
        "no_date": col("order_date").isNull(),
        "repeated_order": col("header_count") > 1,
        "no_lines": col("line_count").isNull(),
    }
    item_rules = {
        "no_order": col("header_count").isNull(),
        "no_product": col("product_id").isNull(),
        "no_amount": col("quantity").isNull() | col("unit_price").isNull(),
    }
    orders_with_counts = lookup(
        orders, header_counts.join(line_counts, "order_id", "left"), "order_id"
    )
    return {
        "stg_orders": check_rows(orders_with_counts, order_rules, orders.columns),
        "stg_order_items": check_rows(
            lookup(items, header_counts, "order_id"), item_rules, items.columns
        ),
        "stg_customers_raw": check_rows(
            sources["stg_customers_raw"], {"invalid_id": has_invalid_id()}
        ),
        "stg_products_nested": check_rows(
            sources["stg_products_nested"], {"no_price": parse_list_price().isNull()}
        ),
        "stg_web_clickstream": check_rows(
            sources["stg_web_clickstream"], {"no_cookie_or_time": ~is_attributable()}
        ),
    }


def count_broken_rules(
    invalid_rows: DataFrame, rules: tuple[str, ...], source: DataFrame
) -> DataFrame:
    """Return ``(rule, bad_rows, total_rows)`` for every rule, including rules with no violations."""
    counts = invalid_rows.agg(
        *(count_if(array_contains("broken_rules", rule)).alias(rule) for rule in rules)
    )
    total_rows = source.agg(count("*")).scalar()
    return counts.unpivot([], list(rules), "rule", "bad_rows").withColumn(
        "total_rows", total_rows
    )
