"""Tests for the shuffle volume of session corrections. All page views are synthetic."""

from pyspark.sql.functions import expr, timestamp_seconds

from strataloom.operators.sessions import summarize_sessions
from strataloom.streaming import corrections
from strataloom.streaming.corrections import SESSION_COLUMNS, CorrectedSessionStream
from tests.support import to_multiset, measured


def make_clicks_df(spark, num_rows, cookie_expr, seconds_expr, page_expr):
    timestamp = timestamp_seconds(expr(seconds_expr))
    df = spark.range(num_rows).select(
        expr(f"string({cookie_expr})"),
        timestamp,
        expr(f"string({page_expr})"),
        timestamp,
    )
    return df.toDF("cookie_id", "timestamp_utc", "page_url", "received_at")


def test_new_views_are_shuffled_twice_and_existing_views_once(spark, folder, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_rows = 30_000
    job = CorrectedSessionStream(spark, f"{folder}/job")
    job.store(make_clicks_df(spark, num_rows, "id % 100", "id % 600", "id"), "batch-0")
    with measured(spark, folder) as metrics:
        job.store(
            make_clicks_df(
                spark, num_rows, "id % 100", "1800 + id % 600", "id + 15000"
            ),
            "batch-1",
        )
    assert to_multiset(job.sessions.read(), "total_pages_viewed") == {(450,): 100}
    assert metrics.rows_shuffled < 3.3 * num_rows


def test_counts_distinct_pages_in_crawler_and_multi_day_sessions(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(corrections, "_MOST_BROADCAST_COOKIES", 0)
    cookie_expr = "if(id % 10 > 0, 'crawler', string(id % 70))"
    page_expr = "nullif(id % 997, 0)"
    first_df = make_clicks_df(
        spark, 15_000, cookie_expr, "id * 20 - 150000", page_expr
    ).union(make_clicks_df(spark, 3, "'idle'", "id", "NULL"))
    second_df = make_clicks_df(spark, 15_000, cookie_expr, "id * 30", "id % 1499")
    job = CorrectedSessionStream(spark, folder)
    for batch_id, (batch_df, cumulative_df) in enumerate(
        [(first_df, first_df), (second_df, first_df.union(second_df))]
    ):
        job.store(batch_df, f"batch-{batch_id}")
        assert to_multiset(job.sessions.read(), *SESSION_COLUMNS) == to_multiset(
            summarize_sessions(cumulative_df), *SESSION_COLUMNS
        )
    assert job.changes.read().filter("cookie_id = 'idle'").count() == 1
