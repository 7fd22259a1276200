"""Incremental loading of order deliveries, without a full rebuild of the sales tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from strataloom.operators.conform import enrich_orders
from strataloom.operators.facts import sales_fact
from strataloom.operators.relational import union_all
from strataloom.operators.reports import REPORTING_COUNTRY, money_sum
from strataloom.plans.warehouse import Warehouse
from strataloom.runtime import materialize, run_concurrently
from strataloom.sources.files import SOURCE_FILE
from strataloom.sources.key_lookup import BatchKeys
from strataloom.sources.tables import KeyedTable, StoredTable

_LABEL_PREFIX = "delivery-"


def load_delivery(
    warehouse: Warehouse,
    delivery_id: int,
    orders: DataFrame,
    items: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append one delivery to the bronze, silver and fact tables, then upsert and return the daily aggregate.

    Bronze retains every order header and line, so the two are joined when the later one arrives, however late it is.
    Only this delivery's order ids are looked up in bronze, and the affected dates are updated with deltas, so the cost
    of late-arriving rows does not grow with the warehouse's history. Rerunning a delivery only completes its missing
    steps. A partially loaded delivery must be completed before the next one is loaded.
    """
    label = f"{_LABEL_PREFIX}{delivery_id}"
    aggregate = warehouse.table("agg_regional_daily")
    if aggregate.has(label):
        return aggregate.read()
    _require_previous_delivery_complete(warehouse, label)
    silver = warehouse.table("orders_enriched")
    fact = warehouse.table("fact_sales_transactions")
    _backfill_fact_row_counts(aggregate, fact)

    headers = warehouse.table("stg_orders")
    lines = warehouse.table("stg_order_items")
    run_concurrently(
        warehouse.spark,
        lambda: headers.append(orders.withColumn(SOURCE_FILE, lit(label)), label),
        lambda: lines.append(items.withColumn(SOURCE_FILE, lit(label)), label),
    )
    new_orders = headers.read_labelled(label)
    new_items = lines.read_labelled(label)
    keys = BatchKeys(
        new_orders.select("order_id").union(new_items.select("order_id")), "order_id"
    )
    existing_orders, existing_items = run_concurrently(
        warehouse.spark,
        lambda: materialize(headers.earlier(label, keys)),
        lambda: materialize(lines.earlier(label, keys)),
    )
    enriched_new_orders = enrich_orders(
        new_orders, new_items.unionByName(existing_items), run_time
    )
    silver.append(
        enriched_new_orders.union(enrich_orders(existing_orders, new_items, run_time)),
        label,
    )
    fact.append(
        sales_fact(
            silver.read_labelled(label), warehouse.customers(), warehouse.products()
        ),
        label,
    )

    deltas = _compute_daily_deltas(
        fact.read_labelled(label), enrich_orders(existing_orders, existing_items)
    )
    aggregate.upsert(
        _apply_daily_deltas(aggregate, deltas).withColumn(
            "last_delivery", lit(delivery_id)
        ),
        label,
    )
    return aggregate.read()


def _compute_daily_deltas(new_facts: DataFrame, existing_lines: DataFrame) -> DataFrame:
    """Compute per-date deltas from new facts. An order is counted only if it has no existing line on that date."""
    combined = union_all(
        [
            new_facts.withColumn("is_new", lit(True)),
            existing_lines.select("order_id", "order_date"),
        ]
    )
    per_order = combined.groupBy("order_id", "order_date").agg(
        count("is_new").alias("new_rows"),
        count("*").alias("rows"),
        money_sum("sales_amount").alias("sales"),
    )
    return (
        per_order.filter("new_rows > 0")
        .groupBy("order_date")
        .agg(
            expr("count_if(new_rows = rows) AS total_orders"),
            money_sum("sales").alias("total_sales"),
            F.sum("new_rows").alias("fact_rows"),
        )
    )


def _apply_daily_deltas(aggregate: KeyedTable, deltas: DataFrame) -> DataFrame:
    existing = [aggregate.read()] if aggregate.exists() else []
    by_date = union_all(
        [deltas.withColumn("is_touched", lit(True)), *existing]
    ).groupBy("order_date")
    totals = by_date.agg(
        lit(REPORTING_COUNTRY).alias("country_code_simulated"),
        F.sum("total_orders").alias("total_orders"),
        money_sum("total_sales").alias("total_sales"),
        F.sum("fact_rows").alias("fact_rows"),
        bool_or("is_touched").alias("is_touched"),
    )
    return totals.filter("is_touched").drop("is_touched")


def _backfill_fact_row_counts(aggregate: KeyedTable, fact: StoredTable) -> None:
    """Backfill ``fact_rows`` on the first delivery after a full load, which does not record that column."""
    if aggregate.exists() and "fact_rows" not in (daily := aggregate.read()).columns:
        counts = (
            fact.read()
            .groupBy(col("order_date").alias("day"))
            .agg(count("*").alias("fact_rows"))
        )
        backfilled = daily.join(counts, expr("order_date <=> day"), "left").drop("day")
        aggregate.replace(backfilled.withColumn("last_delivery", lit(None).cast("int")))


def _require_previous_delivery_complete(warehouse: Warehouse, label: str) -> None:
    for table_name in ("stg_orders", "stg_order_items"):
        for last_commit in warehouse.table(table_name).commits()[-1:]:
            is_other_delivery = (
                last_commit.label.startswith(_LABEL_PREFIX)
                and last_commit.label != label
            )
            if is_other_delivery and not warehouse.table("agg_regional_daily").has(
                last_commit.label
            ):
                raise RuntimeError(
                    f"Load {last_commit.label} again before {label}: it stopped half-way."
                )
