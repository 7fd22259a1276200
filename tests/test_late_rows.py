"""Tests that the cost of a batch with a few late-arriving keys does not grow with table history."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, xxhash64

from strataloom.operators import reports
from strataloom.plans.deliveries import load_delivery
from strataloom.plans.warehouse import Warehouse
from strataloom.sources import key_lookup
from strataloom.sources.key_lookup import BatchKeys
from strataloom.sources.tables import AppendOnlyTable
from strataloom.streaming.conversations import ConversationStream
from strataloom.streaming.sales import DailySalesStream, order_events
from tests.support import at, to_multiset, measured, table

BATCH, LATE = 2_000, 20


def make_batch_keys(spark, first_batch: int, last_batch: int):
    """Return new keys for a range of batches, plus late keys (1% of one batch) sampled from earlier batches."""
    start = (first_batch - 1) * BATCH
    late_df = table(
        spark,
        "id bigint",
        [(key,) for key in random.Random(start).sample(range(start), min(start, LATE))],
    )
    return spark.range(
        start, last_batch * BATCH, numPartitions=last_batch - first_batch + 1
    ).union(late_df)


def make_orders_and_items(keys):
    order_date = timestamp_seconds(col("id") * 86_400 / BATCH)
    orders_df = keys.select("id", "id", order_date, lit("retail"), lit(at()))
    items_df = keys.select(
        "id", "id", lit(2), lit(Decimal("1.50")).cast("decimal(10,2)"), lit(at())
    )
    return (
        orders_df.toDF(
            "order_id", "customer_id", "order_date", "account_type", "landed_at"
        ),
        items_df.toDF("order_id", "product_id", "quantity", "unit_price", "landed_at"),
    )


def stream_sales(spark, folder, number, keys):
    DailySalesStream(spark, folder).store(
        order_events(*make_orders_and_items(keys)), f"batch-{number}"
    )


def stream_chats(spark, folder, number, keys):
    turn = (col("id") < (number - 1) * BATCH).cast("bigint")
    messages_df = keys.select(
        "id", turn, lit("code"), lit("user"), lit("hello"), lit(at())
    )
    columns = "conv_id", "turn", "app", "speaker", "content", "sent_at"
    ConversationStream(spark, folder).store(
        messages_df.toDF(*columns), f"batch-{number}"
    )


def deliver_orders(spark, folder, number, keys):
    load_delivery(Warehouse(spark, folder), number, *make_orders_and_items(keys))


@pytest.mark.parametrize("job", [stream_sales, stream_chats, deliver_orders])
def test_rows_read_stay_roughly_constant_with_ten_times_the_history(spark, folder, job):
    rows_read = {}
    for first_batch, last_batch in [(1, 2), (3, 3), (4, 29), (30, 30)]:
        with measured(spark, folder) as metrics:
            job(
                spark,
                f"{folder}/job",
                first_batch,
                make_batch_keys(spark, first_batch, last_batch),
            )
        rows_read[last_batch] = metrics.rows_read
    assert BATCH < rows_read[30] < 1.2 * rows_read[3], rows_read


def test_key_lookup_reads_stay_bounded_as_append_only_table_grows(spark, folder):
    history_table = AppendOnlyTable(spark, f"{folder}/ledger", "id")
    for batch_id in range(1, 31):
        history_table.append(
            make_batch_keys(spark, batch_id, batch_id).coalesce(1), f"batch-{batch_id}"
        )
    for batch_id in (3, 30):
        keys = BatchKeys(history_table.read_labelled(f"batch-{batch_id}"), "id")
        with measured(spark, folder) as metrics:
            matched_rows = to_multiset(history_table.earlier(f"batch-{batch_id}", keys))
        # Each late key reads its own Parquet page and at most one more: the page holding that file's late rows,
        # whose key range spans the whole history.
        batch_key_rows = BATCH + LATE
        max_page_rows = 2 * 100 * LATE
        assert (
            len(matched_rows) == LATE
            and metrics.rows_read <= batch_key_rows + max_page_rows
        )
    assert (
        history_table.read().count() == 30 * BATCH + 29 * LATE
        and len(history_table.data_folders()) == 15
    )


def test_bloom_filters_skip_files_with_overlapping_range_but_no_matching_keys(
    spark, folder
):
    history_table = AppendOnlyTable(spark, f"{folder}/ledger", "id")
    history_table.append(
        spark.range(40_000, numPartitions=4).select(xxhash64("id").alias("id")), "old"
    )
    history_table.append(
        spark.range(39_999, 40_300).select(xxhash64("id").alias("id")), "new"
    )
    keys = BatchKeys(history_table.read_labelled("new"), "id")
    with measured(spark, folder) as metrics:
        assert history_table.earlier("new", keys).count() == 1
    assert metrics.rows_read <= 10_000


def test_late_keys_exceeding_single_scan_limit_still_read_one_page_each(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(key_lookup, "_MOST_LISTS", 1)
    monkeypatch.setattr(key_lookup, "_ROWS_PER_SCAN", 100_000)
    history_size = 1_000_000
    history_table = AppendOnlyTable(spark, f"{folder}/ledger", "id")
    late_keys = [(key,) for key in random.Random(1).sample(range(history_size), 900)]
    history_table.append(spark.range(history_size, numPartitions=4), "old")
    history_table.append(
        spark.range(history_size, history_size + 9_000).union(
            table(spark, "id bigint", late_keys)
        ),
        "new",
    )
    keys = BatchKeys(history_table.read_labelled("new"), "id")
    with measured(spark, folder) as metrics:
        assert to_multiset(history_table.earlier("new", keys)) == Counter(late_keys)
    # Counting the table reads only Parquet footers, but Spark reports all its rows as read.
    max_page_rows = 100 * len(late_keys)
    batch_key_rows = 3 * (9_000 + len(late_keys))
    assert (
        len(keys.scattered) < 300
        and metrics.rows_read - history_size <= max_page_rows + batch_key_rows
    )


@pytest.mark.parametrize(
    ("most_lists", "scan_cost"), [(0, 10**6), (1, 10**6), (1, 0), (64, 10**6)]
)
def test_key_lookup_matches_boundary_dense_and_sparse_keys_regardless_of_list_limit(
    spark, monkeypatch, most_lists, scan_cost
):
    monkeypatch.setattr(key_lookup, "_MOST_LISTS", most_lists)
    monkeypatch.setattr(key_lookup, "_ROWS_PER_SCAN", scan_cost)
    lookup_keys = [
        -(2**63),
        -7,
        2**53 + 1,
        2**63 - 1,
        *range(500),
        *(10**6 * n for n in range(1, 700)),
    ]
    keys_df = table(spark, "id bigint", [(key,) for key in [*lookup_keys, None, 5]])
    stored_df = table(
        spark,
        "id bigint",
        [(key,) for key in [*lookup_keys, 3, None, -8, 2**53, 10**6 + 1]],
    )
    assert to_multiset(BatchKeys(keys_df, "id").select(stored_df)) == Counter(
        (key,) for key in [*lookup_keys, 3]
    )
    assert BatchKeys(keys_df.limit(0), "id").select(stored_df).isEmpty()


def test_incremental_delivery_updates_totals_from_a_full_load(spark, folder):
    warehouse, (orders_df, items_df) = Warehouse(spark, folder), make_orders_and_items(
        spark.range(3)
    )
    load_delivery(warehouse, 1, orders_df, items_df)
    warehouse.table("agg_regional_daily").replace(
        reports.daily_sales(warehouse.table("orders_enriched").read())
    )
    daily_df = load_delivery(warehouse, 2, orders_df.limit(0), items_df.limit(1))
    assert to_multiset(
        daily_df, "order_date", "total_orders", "total_sales", "fact_rows"
    ) == {(date(1970, 1, 1), 3, 12, 4): 1}
