"""Queries over the retail source tables and the existing customer and product dimensions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from strataloom.functions.retail import UNCATEGORIZED
from strataloom.operators import (
    conform,
    dimensions,
    estimates,
    facts,
    reports,
    sessions,
)
from strataloom.operators.classification import predict_labels
from strataloom.operators.facts import FACT_COLUMNS
from strataloom.plans.warehouse import (
    SOURCES,
    Run,
    Warehouse,
    backfill_customers,
    repair_facts,
    validate_sources,
)
from strataloom.runtime import new_scratch_path, run_concurrently
from strataloom.sources.datasets import read_table, read_tables

# Run timestamp of the pending load.
RUN_TIME = datetime(2024, 2, 1, tzinfo=UTC)

ORDER_TABLES = ("stg_orders", "stg_order_items")
DIMENSIONS = ("dim_customer_scd2", "dim_product")


def _create_run(spark: SparkSession, data_dir: str, *adopted: str) -> Run:
    """Create a run for the pending load in a new warehouse seeded with copies of the ``adopted`` tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.adopt(**read_tables(spark, data_dir, adopted))
    return Run(warehouse, RUN_TIME)


def _build_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.enrich_orders(
        *read_tables(spark, data_dir, ORDER_TABLES).values(), RUN_TIME
    )


def _build_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_totals(*read_tables(spark, data_dir, ORDER_TABLES).values())


def _build_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.conform_customers(
        read_table(spark, data_dir, "stg_customers_raw"), RUN_TIME
    )


def _build_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform.standardize_products(
        read_table(spark, data_dir, "stg_products_nested"), RUN_TIME
    )


def _read_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stg_web_clickstream")


def validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per raw source and rule, and quarantine the failing rows."""
    return validate_sources(
        _create_run(spark, data_dir).warehouse, read_tables(spark, data_dir, SOURCES)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for every raw source column."""
    return estimates.column_profile(read_tables(spark, data_dir, SOURCES))


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer master, with one cleaned row per valid customer ID."""
    return _create_run(spark, data_dir).customer_master(
        read_table(spark, data_dir, "stg_customers_raw")
    )


def standardize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product catalog, standardizing each record's category and extracting the price from its specs."""
    raw_products = read_table(spark, data_dir, "stg_products_nested")
    return (
        _create_run(spark, data_dir).product_catalog(raw_products).drop("exported_at")
    )


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order lines with the customer, order date and line total, excluding test accounts."""
    return _create_run(spark, data_dir).enriched_orders(
        *read_tables(spark, data_dir, ORDER_TABLES).values()
    )


def sessionize_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a per-cookie session sequence number to each page view."""
    return sessions.sessionize(_read_clickstream(spark, data_dir).drop("received_at"))


def summarize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session table, with each session's start, end, distinct page count and duration."""
    return _create_run(spark, data_dir).user_sessions(
        _read_clickstream(spark, data_dir)
    )


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors and pages per day, and distinct visitors over a rolling seven-day window."""
    return estimates.rolling_visitors(_read_clickstream(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration per day."""
    session_spans = sessions.session_spans(_read_clickstream(spark, data_dir))
    return estimates.duration_quantiles(
        session_spans, {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}
    )


def daily_regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct order count and total sales per order date."""
    return _create_run(spark, data_dir).daily_sales(
        _build_order_totals(spark, data_dir)
    )


def sales_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by customer country and product category from the star schema."""
    customers, products = read_tables(spark, data_dir, DIMENSIONS).values()
    fact = facts.sales_fact(_build_order_lines(spark, data_dir), customers, products)
    return reports.sales_by_country_category(fact, customers, products)


def reconcile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw order lines with the sales fact rows they produce."""
    return reports.reconcile_sales(*read_tables(spark, data_dir, ORDER_TABLES).values())


def daily_traffic_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily web session metrics with daily orders and sales."""
    session_spans = sessions.session_spans(_read_clickstream(spark, data_dir))
    return reports.traffic_and_sales(
        session_spans, reports.daily_sales(_build_order_totals(spark, data_dir))
    )


def load_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new catalog products with consecutive surrogate keys and return the product dimension."""
    return _create_run(spark, data_dir, "dim_product").append_products(
        _build_product_catalog(spark, data_dir)
    )


def upsert_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an SCD Type 1 upsert and return the product dimension with each row's outcome."""
    return _create_run(spark, data_dir, "dim_product").upsert_products(
        _build_product_catalog(spark, data_dir)
    )


def predict_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product, training on the names of the other categorized products."""
    known_category = when(~col("category").isin(UNCATEGORIZED, ""), col("category"))
    products = conform.get_latest_products(
        _build_product_catalog(spark, data_dir)
    ).withColumn("known_category", known_category)
    return predict_labels(
        products, "product_id", "product_name", "known_category", "predicted_category"
    )


def detect_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return customers that are new or differ from their current dimension version."""
    customer_versions = read_table(spark, data_dir, "dim_customer_scd2")
    changes = _create_run(spark, data_dir).stage_customer_changes(
        _build_customer_master(spark, data_dir), customer_versions
    )
    return changes.drop("effective_date")


def merge_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire changed SCD Type 2 versions, insert the new current versions and return the customer dimension."""
    return _create_run(spark, data_dir, "dim_customer_scd2").merge_customers(
        _build_customer_master(spark, data_dir)
    )


def backfill_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the customer dimension as if each daily export had been merged on its export date."""
    warehouse = _create_run(spark, data_dir, "dim_customer_scd2").warehouse
    return backfill_customers(
        warehouse, read_table(spark, data_dir, "stg_customers_raw")
    )


def audit_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose version history has gaps, overlaps, reversed dates, or zero or multiple current rows."""
    return dimensions.audit_versions(
        read_table(spark, data_dir, "dim_customer_scd2"), dimensions.CUSTOMER
    )


def load_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact table using the surrogate key of each customer's current version."""
    customers, products = read_tables(spark, data_dir, DIMENSIONS).values()
    fact = _create_run(spark, data_dir).sales_fact(
        _build_order_lines(spark, data_dir), customers, products
    )
    return fact.select(*FACT_COLUMNS)


def load_sales_fact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact table with a point-in-time lookup of the customer version valid on each order date."""
    customers, products = read_tables(spark, data_dir, DIMENSIONS).values()
    fact = _create_run(spark, data_dir).sales_fact(
        _build_order_lines(spark, data_dir), customers, products, as_of=True
    )
    return fact.select(*FACT_COLUMNS)


def repair_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales fact against stale dimensions, then repair unknown-member keys from the updated dimensions."""
    run = _create_run(spark, data_dir, *DIMENSIONS)
    old_customers = run.warehouse.customers()
    old_products = run.warehouse.products()
    run_concurrently(
        spark,
        lambda: run.sales_fact(
            _build_order_lines(spark, data_dir), old_customers, old_products
        ),
        lambda: run.merge_customers(_build_customer_master(spark, data_dir)),
        lambda: run.append_products(_build_product_catalog(spark, data_dir)),
    )
    return repair_facts(run.warehouse).select(*FACT_COLUMNS, "repaired")
