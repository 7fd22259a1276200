"""Sales and traffic reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from strataloom.functions.dates import utc_date
from strataloom.functions.retail import line_total
from strataloom.operators.conform import exclude_test_accounts, is_test_account
from strataloom.operators.relational import lookup

# Orders have no region, so the daily aggregate reports them all under one country code.
REPORTING_COUNTRY = "USA"


def money_sum(amount: str | Column) -> Column:
    """Sum monetary amounts exactly, using maximum decimal precision to avoid overflow."""
    return F.sum(
        (col(amount) if isinstance(amount, str) else amount).cast("decimal(38,2)")
    )


def daily_sales(
    order_lines: DataFrame, *measures: Column, country: str = REPORTING_COUNTRY
) -> DataFrame:
    """Aggregate enriched order lines by order date into distinct orders, total sales and any extra ``measures``."""
    return order_lines.groupBy("order_date").agg(
        lit(country).alias("country_code_simulated"),
        count_distinct("order_id").alias("total_orders"),
        money_sum("gross_sales_line_total").alias("total_sales"),
        *measures,
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sum line totals per order and date, producing the minimal input for :func:`daily_sales`.

    Both sides are pre-aggregated per order before the shuffle, so duplicate headers cause no join fan-out.
    """
    order_date = utc_date(col("order_date")).alias("order_date")
    amount = line_total(col("quantity"), col("unit_price"))
    headers = (
        exclude_test_accounts(orders)
        .groupBy("order_id", order_date)
        .agg(count("*").alias("copies"))
    )
    amounts = items.groupBy("order_id").agg(money_sum(amount).alias("amount"))
    return headers.join(amounts, "order_id").selectExpr(
        "order_id", "order_date", "copies * amount AS gross_sales_line_total"
    )


def sales_by_country_category(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate lines, orders, units and sales by month, customer country and product category."""
    with_country = facts.join(
        customers.select("customer_sk", "country"), "customer_sk", "left"
    )
    enriched = with_country.join(
        products.select("product_sk", "category"), "product_sk", "left"
    )
    return enriched.groupBy("month_key", "country", "category").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        money_sum("sales_amount").alias("sales_amount"),
    )


def reconcile_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile raw order lines with the fact rows and sales they produce, by landing date and load outcome.

    The outcome column ``fate`` is orphan, test_account, loaded, or multiplied (the order header is duplicated).
    """
    header_count = col("copies")
    headers = orders.groupBy("order_id").agg(
        count_if(~is_test_account()).alias("copies")
    )
    amount = coalesce(line_total(col("quantity"), col("unit_price")), lit(0))
    outcome = (
        when(header_count.isNull(), "orphan")
        .when(header_count == 0, "test_account")
        .when(header_count == 1, "loaded")
    )
    times_loaded = coalesce(header_count, lit(0))
    return (
        lookup(items, headers, "order_id")
        .groupBy(
            utc_date(col("landed_at")).alias("landed_on"),
            outcome.otherwise("multiplied").alias("fate"),
        )
        .agg(
            count("*").alias("raw_rows"),
            money_sum(amount).alias("raw_amount"),
            F.sum(times_loaded).alias("fact_rows"),
            money_sum(amount * times_loaded).alias("fact_amount"),
        )
    )


def traffic_and_sales(spans: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate session spans by start date and full outer join them to the output of :func:`daily_sales`."""
    traffic = spans.groupBy(
        utc_date(col("session_start_utc")).alias("report_date")
    ).agg(
        count("*").alias("sessions"),
        count_distinct("cookie_id").alias("visitors"),
        count_if("is_single_page").alias("single_page_sessions"),
        avg("session_duration_sec").alias("mean_duration_sec"),
    )
    dated_sales = sales.filter(col("order_date").isNotNull()).select(
        col("order_date").alias("report_date"), "total_orders", "total_sales"
    )
    joined = traffic.join(dated_sales, "report_date", "full")
    daily_metrics = joined.fillna(
        0, ["sessions", "visitors", "single_page_sessions", "total_orders"]
    )
    return daily_metrics.withColumn(
        "orders_per_session", try_divide("total_orders", "sessions")
    )
