"""Sessionize page views by cookie, starting a new session when inactivity exceeds the session gap.

A window over all of a cookie's views would send a hot key, such as a crawler, to a single task. Time is therefore
bucketed into slots as wide as the gap. Views in the same slot always share a session, so each slot is pre-aggregated to
its first and last timestamp before the shuffle. The window then processes one row per cookie and slot: at most 48 a
day with the default gap, regardless of traffic.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lag,
    sequence,
    unix_micros,
)

from strataloom.functions.dates import (
    duration_seconds,
    ingestion_time,
    microseconds,
    time_bucket,
)
from strataloom.functions.retail import session_id
from strataloom.operators.relational import lookup

SESSION_GAP = timedelta(minutes=30)


def is_attributable() -> Column:
    """Return whether a clickstream row has both a cookie ID and a timestamp."""
    return col("cookie_id").isNotNull() & col("timestamp_utc").isNotNull()


def sessionize(clicks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return the attributable page views with ``session_seq_id``, a per-cookie session sequence number."""
    views = _assign_time_slots(clicks, gap)
    slot_sessions = _sessionize_slots(views, gap).select(
        "cookie_id", "slot", "session_seq_id"
    )
    return lookup(views, slot_sessions, ["cookie_id", "slot"], "inner").select(
        *clicks.columns, "session_seq_id"
    )


def session_spans(clicks: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each session's start, end, duration and ``is_single_page`` flag. Only slot aggregates are shuffled."""
    slots = _sessionize_slots(_assign_time_slots(clicks, gap), gap)
    spans = slots.groupBy("cookie_id", "session_seq_id").agg(
        F.min("first_view").alias("session_start_utc"),
        F.max("last_view").alias("session_end_utc"),
        (F.min("lowest_page") == F.max("highest_page"))
        .eqNullSafe(True)
        .alias("is_single_page"),
    )
    return _with_duration(spans)


def summarize_sessions(
    clicks: DataFrame, run_time: datetime | None = None, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Build the session table with each session's ID, cookie, start, end, distinct page count and duration."""
    views = sessionize(clicks.select("cookie_id", "timestamp_utc", "page_url"), gap)
    sessions = views.groupBy("cookie_id", "session_seq_id").agg(
        F.min("timestamp_utc").alias("session_start_utc"),
        F.max("timestamp_utc").alias("session_end_utc"),
        count_distinct("page_url").alias("total_pages_viewed"),
    )
    unique_session_id = session_id(col("cookie_id"), col("session_seq_id")).alias(
        "unique_session_id"
    )
    enriched = _with_duration(sessions).withColumn(
        "ingestion_dt", ingestion_time(run_time)
    )
    return enriched.select(unique_session_id, "*").drop("session_seq_id")


def with_session_metrics(
    spans: DataFrame, clicks: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the distinct page count and duration of sessions keyed by ``cookie_id``, start and end."""
    session_keys = ["cookie_id", "session_start_utc", "session_end_utc"]
    slots = sequence(
        time_bucket(col("session_start_utc"), gap),
        time_bucket(col("session_end_utc"), gap),
    )
    session_slots = spans.select(*session_keys, explode(slots).alias("slot"))
    views = _assign_time_slots(clicks, gap).join(session_slots, ["cookie_id", "slot"])
    return _with_duration(
        views.groupBy(session_keys).agg(
            count_distinct("page_url").alias("total_pages_viewed")
        )
    )


def _assign_time_slots(clicks: DataFrame, gap: timedelta) -> DataFrame:
    if gap <= timedelta(0):
        raise ValueError("The session gap must be positive.")
    return clicks.filter(is_attributable()).withColumn(
        "slot", time_bucket(col("timestamp_utc"), gap)
    )


def _sessionize_slots(views: DataFrame, gap: timedelta) -> DataFrame:
    slots = views.groupBy("cookie_id", "slot").agg(
        F.min("timestamp_utc").alias("first_view"),
        F.max("timestamp_utc").alias("last_view"),
        F.min("page_url").alias("lowest_page"),
        F.max("page_url").alias("highest_page"),
    )
    window = Window.partitionBy("cookie_id").orderBy("slot")
    idle_micros = unix_micros("first_view") - unix_micros(lag("last_view").over(window))
    gap_count = count_if("after_break").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return slots.withColumn("after_break", idle_micros > microseconds(gap)).withColumn(
        "session_seq_id", gap_count + 1
    )


def _with_duration(sessions: DataFrame) -> DataFrame:
    duration = duration_seconds(col("session_start_utc"), col("session_end_utc"))
    return sessions.withColumn("session_duration_sec", duration)
