"""Cleaning rules for customer, product and order fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

# Maps source product categories to their standard names.
CATEGORY_NAMES = {
    "Cell Phones": "Electronics - Mobile",
    "Mobile Devs": "Electronics - Mobile",
}
UNCATEGORIZED = "Uncategorized"

# Surrogate key for facts whose customer or product is missing from the dimension.
UNKNOWN_MEMBER = -1


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits, optionally signed and space-padded, as a bigint; return null for anything else."""
    return when(text.rlike(r"\A *[+-]?[0-9]{1,18} *\z"), text.try_cast("bigint"))


def standardize_category(
    category: Column,
    names: Mapping[str, str] = CATEGORY_NAMES,
    default: str = UNCATEGORIZED,
) -> Column:
    """Map a category to its standard name, using ``default`` for null and leaving unmapped values unchanged."""
    standardized = when(category.isNull(), default)
    for source_name, standard_name in names.items():
        standardized = standardized.when(category == source_name, standard_name)
    return standardized.otherwise(category)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Compute the exact gross amount of an order line, excluding discount and tax."""
    return quantity * unit_price


def coalesce_unknown_member(surrogate_key: Column) -> Column:
    """Return the surrogate key, or the unknown member key if the dimension lookup found no match."""
    return coalesce(surrogate_key, lit(UNKNOWN_MEMBER))


def session_id(cookie: Column, session_number: Column) -> Column:
    """Build the public session ID, ``<cookie>-<session_number>``, where sessions are numbered per cookie."""
    return concat(cookie, lit("-"), session_number.cast("string"))
