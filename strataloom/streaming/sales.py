"""Streaming daily sales aggregation over separate order and line item streams."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, struct, when

from strataloom.functions.dates import utc_date
from strataloom.functions.retail import line_total
from strataloom.operators.conform import exclude_test_accounts
from strataloom.operators.relational import union_all
from strataloom.operators.reports import REPORTING_COUNTRY, money_sum
from strataloom.sources.tables import KeyedTable, AppendOnlyTable
from strataloom.streaming.base import StreamJob


def order_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union the order and line item streams into the input stream for :class:`DailySalesStream`."""
    order_date = utc_date(col("order_date"))
    amount = line_total(col("quantity"), col("unit_price"))
    headers = exclude_test_accounts(orders).select(
        "order_id", lit(True).alias("is_header"), order_date.alias("order_date")
    )
    return union_all(
        [
            headers,
            items.select(
                "order_id", lit(False).alias("is_header"), amount.alias("amount")
            ),
        ]
    )


class DailySalesStream(StreamJob):
    """Incrementally maintains ``daily_sales`` to match the batch aggregate over all data received so far.

    The delay between an order and its line items is unbounded, so a stream-stream join would keep every row in state
    indefinitely. Instead, each micro-batch is aggregated per order and appended to the ``ledger`` table. The job then
    reads the history of the affected orders and applies the batch's deltas to the totals for their dates.
    """

    def __init__(self, spark: SparkSession, output_folder: str):
        super().__init__(spark, output_folder)
        self.ledger = AppendOnlyTable(spark, f"{output_folder}/ledger", "order_id")
        self.daily_sales = KeyedTable(
            spark, f"{output_folder}/daily_sales", ["order_date"]
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        ledger_entries = batch_df.groupBy("order_id", "is_header", "order_date").agg(
            count("*").alias("copies"),
            money_sum("amount").alias("amount"),
            lit(batch_label).alias("batch"),
        )
        self.ledger.append(ledger_entries, batch_label)
        partial_totals = [
            self._differences(batch_label).withColumn("is_touched", lit(True))
        ]
        if self.daily_sales.exists():
            partial_totals.append(self.daily_sales.read())
        daily_totals = (
            union_all(partial_totals)
            .groupBy("order_date")
            .agg(
                lit(REPORTING_COUNTRY).alias("country_code_simulated"),
                F.sum("total_orders").alias("total_orders"),
                money_sum("total_sales").alias("total_sales"),
                bool_or("is_touched").alias("is_touched"),
            )
        )
        self.daily_sales.upsert(
            daily_totals.filter("is_touched").drop("is_touched"), batch_label
        )

    def _differences(self, batch_label: str) -> DataFrame:
        """Return the per-date order count and sales deltas for the given micro-batch."""
        is_prior_batch = col("batch") != batch_label
        order_totals = (
            self.ledger.history_of(batch_label)
            .groupBy("order_id", "is_header", "order_date")
            .agg(
                F.sum("copies").alias("copies"),
                F.sum(when(is_prior_batch, col("copies"))).alias("old_copies"),
                F.sum("amount").alias("amount"),
                F.sum(when(is_prior_batch, col("amount"))).alias("old_amount"),
            )
        )
        # Each order now has one row for all its line items and one per order date, so window partitions stay small.
        line_totals = F.max(
            when(~col("is_header"), struct("amount", "old_amount", "old_copies"))
        )
        with_line_totals = order_totals.withColumn(
            "lines", line_totals.over(Window.partitionBy("order_id"))
        )
        orders_delta = expr("count_if(old_copies IS NULL OR lines.old_copies IS NULL)")
        sales_delta = money_sum(
            expr("copies * lines.amount - coalesce(old_copies * lines.old_amount, 0)")
        )
        by_date = with_line_totals.filter("is_header AND lines IS NOT NULL").groupBy(
            "order_date"
        )
        return by_date.agg(
            orders_delta.alias("total_orders"), sales_delta.alias("total_sales")
        )
