"""Tests that large micro-batches do not produce oversized tasks. The page views are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, spark_partition_id, timestamp_seconds

from strataloom.sources import schemas
from strataloom.streaming.base import read_file_stream
from strataloom.streaming.clickstream import SessionStream
from tests.support import to_multiset, get_final_plan


def test_sessions_closed_by_a_large_batch_are_not_broadcast(spark, folder):
    num_clicks = 120_000
    event_time = timestamp_seconds(col("id") * 60)
    clicks_df = spark.range(num_clicks).select(
        col("id").cast("string"), event_time, lit("/"), event_time
    )
    clicks_df.toDF(
        "cookie_id", "timestamp_utc", "page_url", "received_at"
    ).write.parquet(f"{folder}/inbox")
    job, plans = SessionStream(spark, folder), []
    original_append = job.sessions.append

    def capture_plan_and_append(rows, label):
        plans.append(get_final_plan(rows.agg(F.sum("total_pages_viewed"))))
        original_append(rows, label)

    job.sessions.append = capture_plan_and_append
    job.start(
        read_file_stream(spark, f"{folder}/inbox", schemas.CLICKSTREAM)
    ).awaitTermination()
    assert to_multiset(
        job.all_sessions(), "total_pages_viewed", "session_duration_sec"
    ) == {(1, 0): num_clicks}
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_large_batch_is_read_with_more_partitions_than_cores(spark, folder):
    session, partition_counts = spark.newSession(), []
    texts_df = session.range(400_000, numPartitions=8).select(
        sha2(col("id").cast("string"), 512).alias("text")
    )
    texts_df.write.parquet(f"{folder}/inbox")
    writer = read_file_stream(
        session, f"{folder}/inbox", "text string"
    ).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda df, _: partition_counts.append(
            df.select(spark_partition_id()).distinct().count()
        )
    )
    writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start().awaitTermination()
    assert partition_counts == [8]
