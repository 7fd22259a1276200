"""Streaming page view deduplication and sessionization for web logs."""

from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    session_window,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from strataloom.functions.dates import microseconds, time_bucket, utc_date, utc_hour
from strataloom.operators.relational import union_all
from strataloom.operators.sessions import (
    SESSION_GAP,
    is_attributable,
    with_session_metrics,
    summarize_sessions,
)
from strataloom.runtime import materialize_with_metric, run_concurrently
from strataloom.streaming.base import StreamJob

_PAGE_VIEW_COLUMNS = ["cookie_id", "timestamp_utc", "page_url"]
_SESSION_SPAN_COLUMNS = ["cookie_id", "session_start_utc", "session_end_utc"]
_COMPLETE_UNTIL = "complete_until"
# Spark's watermark starts at the Unix epoch and would drop earlier events, so event time is shifted forward.
_CLOCK_SHIFT = microseconds(timedelta(days=2000 * 365))
_MAX_BROADCAST_SLOTS = 100_000


class PageViewStream(StreamJob):
    """Writes deduplicated page views to ``views``, and rows missing a cookie or timestamp to ``quarantine``.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound them. Each batch is instead anti-joined against
    the table, reading only the date partitions present in the batch.
    """

    def __init__(self, spark: SparkSession, output_folder: str):
        super().__init__(spark, output_folder)
        self.views = self.growing_table("views", "view_date")
        self.quarantine = self.growing_table("quarantine")

    def store(self, batch: DataFrame, label: str) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: self.views.append(self._unseen_views(batch), label),
            lambda: self.quarantine.append(batch.filter(~is_attributable()), label),
        )

    def _unseen_views(self, batch: DataFrame) -> DataFrame:
        valid_views = batch.filter(is_attributable()).withColumn(
            "view_date", utc_date(col("timestamp_utc"))
        )
        views = valid_views.groupBy(*_PAGE_VIEW_COLUMNS, "view_date").agg(
            F.min("received_at").alias("received_at")
        )
        if not self.views.exists():
            return views
        epoch_day = unix_date("view_date")
        batch_days = [
            day for (day,) in valid_views.select(epoch_day).distinct().collect()
        ]
        stored = self.views.read().filter(epoch_day.isin(batch_days))
        return views.join(
            stored,
            [views[name].eqNullSafe(stored[name]) for name in _PAGE_VIEW_COLUMNS],
            "left_anti",
        )

    def hourly_traffic(self) -> DataFrame:
        """Count stored page views and distinct cookies per UTC hour."""
        by_hour = self.views.read().groupBy(
            utc_hour(col("timestamp_utc")).alias("hour_start")
        )
        return by_hour.agg(
            count("*").alias("page_views"), count_distinct("cookie_id").alias("cookies")
        )


class SessionStream(StreamJob):
    """Writes each session to ``sessions`` once the watermark closes it.

    A view is valid if received within ``lateness`` of its event time; other rows go to ``quarantine``. Spark's session
    window stores only a start and end per open session and merges them before the shuffle, so hot keys such as crawlers
    need no extra state. Distinct pages are counted from the stored ``views`` when a session closes.

    Logs should arrive in ``received_at`` order. Views that arrive after their session may have closed are recorded in
    ``out_of_order``, and :meth:`all_sessions` rebuilds those cookies' sessions from ``views``.
    """

    query_settings: ClassVar = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        gap: timedelta = SESSION_GAP,
        lateness: timedelta = timedelta(hours=2),
    ):
        super().__init__(spark, output_folder)
        self.views = self.growing_table("views", "view_date")
        self.sessions = self.growing_table("sessions")
        self.quarantine = self.growing_table("quarantine")
        self.out_of_order = self.growing_table("out_of_order")
        self._gap = gap
        self._lateness = lateness

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = unix_micros("received_at") - unix_micros("timestamp_utc")
        is_valid = is_attributable() & delay.between(0, microseconds(self._lateness))
        events = stream.withColumn("kind", when(is_valid, "view").otherwise("reject"))
        # The extra second keeps a session open for a view that occurs exactly one gap later with maximum lateness.
        watermark = (
            f"{microseconds(self._lateness + timedelta(seconds=1))} microseconds"
        )
        closed_sessions = (
            stream.filter(is_valid)
            .withColumn(
                "clock", timestamp_micros(unix_micros("timestamp_utc") + _CLOCK_SHIFT)
            )
            .withWatermark("clock", watermark)
            .groupBy(
                "cookie_id",
                session_window("clock", f"{microseconds(self._gap)} microseconds"),
            )
            .agg(
                F.min("timestamp_utc").alias("session_start_utc"),
                F.max("timestamp_utc").alias("session_end_utc"),
            )
        )
        return union_all(
            [
                events,
                closed_sessions.select(
                    *_SESSION_SPAN_COLUMNS, lit("session").alias("kind")
                ),
            ]
        )

    def store(self, batch: DataFrame, label: str) -> None:
        view_time = when(col("kind") == "view", unix_micros("timestamp_utc"))
        stats = struct(*self._extent(), F.min(view_time), F.max(view_time))
        batch, (min_start, num_slots, min_micros, max_micros) = materialize_with_metric(
            batch.hint("rebalance"), stats
        )

        def write_views_and_sessions() -> None:
            if not self.views.has(label):
                self._store_views(
                    batch.filter("kind = 'view'").select(_PAGE_VIEW_COLUMNS),
                    min_micros,
                    max_micros,
                    label,
                )
            if min_start is not None:
                closed_sessions = batch.filter("kind = 'session'").select(
                    _SESSION_SPAN_COLUMNS
                )
                self.sessions.append(
                    self._measure(closed_sessions, min_start, num_slots), label
                )

        rejects = batch.filter("kind = 'reject'").select(
            *_PAGE_VIEW_COLUMNS, "received_at"
        )
        run_concurrently(
            batch.sparkSession,
            write_views_and_sessions,
            lambda: self.quarantine.append(rejects, label),
        )

    def _store_views(
        self,
        views: DataFrame,
        min_micros: int | None,
        max_micros: int | None,
        label: str,
    ) -> None:
        """Append views and record a completeness watermark, which the next batch uses to detect late arrivals."""
        complete_until = max(
            self.views.latest_notes(_COMPLETE_UNTIL), default=-_CLOCK_SHIFT
        )
        if min_micros is not None and min_micros < complete_until:
            self.out_of_order.append(
                views.filter(unix_micros("timestamp_utc") < complete_until), label
            )
        if max_micros is not None:
            complete_until = max(
                complete_until, max_micros - microseconds(self._lateness)
            )
        views_with_date = views.withColumn("view_date", utc_date(col("timestamp_utc")))
        self.views.append(views_with_date, label, {_COMPLETE_UNTIL: [complete_until]})

    def all_sessions(self) -> DataFrame:
        """Return the sessions for all valid views, both closed and still open in the state store."""
        state = (
            self.spark.read.format("statestore")
            .load(self.checkpoint_folder)
            .select("value.*")
        )
        start, end = (
            unix_micros(f"session_window.{bound}") - _CLOCK_SHIFT
            for bound in ("start", "end")
        )
        spans = state.select(
            "cookie_id",
            timestamp_micros(start),
            timestamp_micros(end - microseconds(self._gap)),
        )
        spans, stats = materialize_with_metric(
            spans.toDF(*_SESSION_SPAN_COLUMNS), struct(*self._extent())
        )
        open_sessions = self._measure(spans, *stats)
        sessions = (
            self.sessions.read().unionByName(open_sessions)
            if self.sessions.exists()
            else open_sessions
        )
        if not self.out_of_order.exists():
            return sessions
        late_cookies = self.out_of_order.read().select("cookie_id").distinct()
        rebuilt = summarize_sessions(
            self.views.read().join(late_cookies, "cookie_id", "left_semi"),
            gap=self._gap,
        )
        return sessions.join(late_cookies, "cookie_id", "left_anti").unionByName(
            rebuilt.select(sessions.columns)
        )

    def _extent(self) -> tuple[Column, Column]:
        """Return aggregate expressions for the earliest session start and the total number of time slots covered."""
        first_slot, last_slot = (
            time_bucket(col(bound), self._gap) for bound in _SESSION_SPAN_COLUMNS[1:]
        )
        return F.min(unix_micros("session_start_utc")), F.sum(
            last_slot - first_slot + 1
        )

    def _measure(
        self, spans: DataFrame, min_start_micros: int | None, num_slots: int | None
    ) -> DataFrame:
        """Compute session metrics from the stored views.

        ``num_slots`` selects the join strategy, since Spark underestimates batch sizes and would broadcast large ones.
        """
        spans = spans.hint(
            "broadcast" if (num_slots or 0) <= _MAX_BROADCAST_SLOTS else "merge"
        )
        min_start = timestamp_micros(lit(min_start_micros or 0))
        is_recent = (col("view_date") >= utc_date(min_start)) & (
            col("timestamp_utc") >= min_start
        )
        return with_session_metrics(
            spans, self.views.read().filter(is_recent), self._gap
        )
