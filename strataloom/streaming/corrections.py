"""Incremental sessionization that stays correct after every batch, even with late or out-of-order logs."""

import functools
import itertools
import math
import operator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    array_prepend,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from strataloom.functions.dates import duration_seconds, microseconds, time_bucket
from strataloom.operators.relational import union_all
from strataloom.operators.sessions import SESSION_GAP, is_attributable
from strataloom.runtime import run_concurrently, store, workspace
from strataloom.sources.key_lookup import BatchKeys
from strataloom.sources.tables import AppendOnlyTable
from strataloom.streaming.base import StreamJob, parse_batch_id

SESSION_COLUMNS = [
    "cookie_id",
    "session_start_utc",
    "session_end_utc",
    "total_pages_viewed",
    "session_duration_sec",
]

_START = "session_start_utc"
_END = "session_end_utc"
_CELLS_PER_SLOT = 64
_MAX_DAY_RANGES = 32
_MOST_BROADCAST_COOKIES = 100_000
_VIEWS_PER_TASK = 500_000
_COOKIE_BUCKETS = 4_096
# A cookie bucket is hot (possibly a crawler) if its view count exceeds both this multiple of the mean and this minimum.
_BUSY_FACTOR, _FEWEST_BUSY_VIEWS = 8, 10_000
_HOT_COOKIE_SALT_BUCKETS = 64
# A time bucket (the "stretch" column) is 64 slots. Most sessions fit in one, and it has at most 64 sessions per cookie.
_TIME_BUCKET_BITS = 6
_DAY = timedelta(days=1)


class CorrectedSessionStream(StreamJob):
    """Incrementally maintains ``sessions`` over all views received so far, with a changelog for each batch.

    Lateness is unbounded, so there is no watermark or streaming state. Each batch merges its views with the affected
    stored sessions. ``changes`` gets a ``retract`` row for each superseded session and an ``insert`` row for each new
    one, with the one-based batch number as ``delivery``. The affected ``end_day`` partitions of ``sessions`` are then
    overwritten. Rows missing a cookie or timestamp go to ``quarantine``.

    To avoid skew from crawlers, views are pre-aggregated by cookie, time slot and page, and window functions process
    one row per cookie and slot. Page counts are recomputed only for changed sessions, from their slots of ``views``,
    in the same task that joins views to sessions.
    """

    def __init__(
        self, spark: SparkSession, output_folder: str, gap: timedelta = SESSION_GAP
    ):
        super().__init__(spark, output_folder)
        self.views = AppendOnlyTable(
            spark, f"{output_folder}/views", "cell", then_by=["cookie_id"]
        )
        self.changes = self.growing_table("changes")
        self.sessions = self.growing_table("sessions", "end_day")
        self.quarantine = self.growing_table("quarantine")
        self._gap = gap

    def store(self, batch: DataFrame, label: str) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: self._store_views(batch.filter(is_attributable()), label),
            lambda: self.quarantine.append(batch.filter(~is_attributable()), label),
        )
        if not self.changes.has(label):
            with workspace(self.spark, "sessions") as folder:
                spans = store(
                    self._touched_spans(self.views.read_labelled(label)),
                    f"{folder}/spans",
                )
                changes = _differences(self._with_pages(spans, label))
                self.changes.append(
                    changes.select(
                        lit(parse_batch_id(label) + 1).alias("delivery"), "*"
                    ),
                    label,
                )
        if not self.sessions.has(label):
            self._apply(self.changes.read_labelled(label), label)

    def _store_views(self, clicks: DataFrame, label: str) -> None:
        """Aggregate clicks by cookie, slot and page, and append them to ``views``.

        Co-locating rows by cookie and slot reduces file and shuffle sizes. Hot cookies are also partitioned by page.
        """
        if self.views.has(label):
            return
        num_tasks, is_hot = _plan_partitioning(clicks)
        bucketed = clicks.withColumn(
            "slot", time_bucket(col("timestamp_utc"), self._gap)
        )
        subsets = bucketed.filter(is_hot), bucketed.filter(~is_hot).repartition(
            num_tasks, "cookie_id", "slot"
        )
        bounds = F.min("timestamp_utc").alias(_START), F.max("timestamp_utc").alias(
            _END
        )
        views = union_all(
            df.groupBy("cookie_id", "slot", "page_url").agg(*bounds) for df in subsets
        )
        self.views.append(views.withColumn("cell", _cell_id()), label)

    def _touched_spans(self, views: DataFrame) -> DataFrame:
        """Return session spans containing new views, with the stored sessions they supersede in ``replaced``."""
        slots = views.groupBy("cookie_id", "slot").agg(
            F.min(_START).alias(_START), F.max(_END).alias(_END)
        )
        stored = self._sessions_near(views).select(
            "cookie_id", _START, _END, struct(*SESSION_COLUMNS).alias("stored")
        )
        window = Window.partitionBy("cookie_id").orderBy(_START)
        prev_max_end = F.max(unix_micros(_END)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = unix_micros(_START) - prev_max_end > microseconds(self._gap)
        intervals = union_all([slots, stored]).withColumn("follows_break", exceeds_gap)
        by_session = intervals.withColumn(
            "run", count_if("follows_break").over(window)
        ).groupBy("cookie_id", "run")
        spans = by_session.agg(
            F.min(_START).alias(_START),
            F.max(_END).alias(_END),
            collect_list("stored").alias("replaced"),
            count("slot").alias("new_slots"),
        )
        return spans.filter("new_slots > 0").drop("run", "new_slots")

    def _sessions_near(self, views: DataFrame) -> DataFrame:
        """Return stored sessions near the views' dates, pruning partitions and row groups for other dates.

        Sessions are filtered by cookie only if the cookies can be broadcast, as a shuffle costs more than it saves.
        """
        if not self.sessions.exists():
            return views.limit(0).withColumns(
                dict.fromkeys(SESSION_COLUMNS[3:], lit(0).cast("bigint"))
            )
        aggregates = collect_set(time_bucket(col(_START), _DAY)), approx_count_distinct(
            "cookie_id"
        )
        days, num_cookies = views.agg(*aggregates).first()
        margin = 2 * self._gap // _DAY + 1
        ranges = _compute_covering_ranges(sorted(days), _MAX_DAY_RANGES)
        overlaps = (
            (col("end_day") >= low - margin) & (col("start_day") <= high + margin)
            for low, high in ranges
        )
        candidates = self.sessions.read().filter(
            functools.reduce(operator.or_, overlaps, lit(False))
        )
        if num_cookies > _MOST_BROADCAST_COOKIES:
            return candidates
        return candidates.join(
            broadcast(views.select("cookie_id").distinct()), "cookie_id", "left_semi"
        )

    def _with_pages(self, spans: DataFrame, label: str) -> DataFrame:
        first, last = (time_bucket(col(bound), self._gap) for bound in (_START, _END))
        replaced_slots = spans.select(inline("replaced")).withColumn(
            "slot", explode(sequence(first, last))
        )
        lookup_keys = BatchKeys(replaced_slots.withColumn("cell", _cell_id()), "cell")
        views = self.views.read_labelled(label).unionByName(
            self.views.earlier(label, lookup_keys)
        )
        bucketed = spans.withColumns({"first_slot": first, "last_slot": last})
        sessions = bucketed.drop("last_slot").join(
            _count_pages(bucketed, views), ["cookie_id", "first_slot"]
        )
        return sessions.withColumn(
            "session_duration_sec", duration_seconds(col(_START), col(_END))
        )

    def _apply(self, changes: DataFrame, label: str) -> None:
        day_cols = {
            "start_day": time_bucket(col(_START), _DAY),
            "end_day": time_bucket(col(_END), _DAY),
        }
        affected_days = [
            day for (day,) in changes.select(day_cols["end_day"]).distinct().collect()
        ]
        dfs = [
            changes.filter("change_type = 'insert'")
            .select(SESSION_COLUMNS)
            .withColumns(day_cols)
        ]
        if self.sessions.exists():
            stored = self.sessions.read().filter(col("end_day").isin(affected_days))
            dfs.append(
                stored.join(
                    changes.filter("change_type = 'retract'"),
                    ["cookie_id", _START],
                    "left_anti",
                )
            )
        self.sessions.replace_partitions(union_all(dfs), affected_days, label)


def _plan_partitioning(views: DataFrame) -> tuple[int, Column]:
    """Return the task count needed to avoid spilling, and a predicate for cookies too hot for a single task."""
    bucket = pmod(xxhash64("cookie_id"), lit(_COOKIE_BUCKETS))
    bucket_sizes = dict(views.groupBy(bucket).count().collect())
    total_views = sum(bucket_sizes.values())
    skew_threshold = max(
        _BUSY_FACTOR * total_views / _COOKIE_BUCKETS, _FEWEST_BUSY_VIEWS
    )
    num_tasks = max(
        views.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_views / _VIEWS_PER_TASK),
    )
    return num_tasks, bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


def _count_pages(spans: DataFrame, views: DataFrame) -> DataFrame:
    """Count distinct pages per session, keyed by cookie and ``first_slot``.

    Views are shuffled once by cookie and time bucket, with hot cookies salted by page hash. Page URLs are shuffled
    again only for sessions that span multiple time buckets.
    """
    first_bucket, last_bucket, view_bucket = (
        shiftright(slot, _TIME_BUCKET_BITS)
        for slot in ("first_slot", "last_slot", "slot")
    )
    session_keys = ["cookie_id", "first_slot"]
    join_keys = ["cookie_id", "stretch", "part"]
    num_tasks, is_hot = _plan_partitioning(views)
    num_salts = when(is_hot, _HOT_COOKIE_SALT_BUCKETS).otherwise(1)
    exploded = spans.select(
        *session_keys,
        "last_slot",
        explode(sequence(first_bucket, last_bucket)).alias("stretch"),
    )
    exploded = exploded.withColumn(
        "part", explode(sequence(lit(0), num_salts - 1))
    ).repartition(num_tasks, *join_keys)
    salted = views.withColumns(
        {"stretch": view_bucket, "part": pmod(F.hash("page_url"), num_salts)}
    ).repartition(num_tasks, *join_keys)
    session_views = salted.join(exploded.hint("merge"), join_keys).filter(
        "slot BETWEEN first_slot AND last_slot"
    )
    groups = session_views.groupBy(
        *join_keys,
        "first_slot",
        when(first_bucket < last_bucket, col("page_url")).alias("page"),
    )
    counts = (
        groups.agg(count_distinct("page_url").alias("pages")).drop("stretch").distinct()
    )
    return counts.groupBy(session_keys).agg(F.sum("pages").alias("total_pages_viewed"))


def _differences(sessions: DataFrame) -> DataFrame:
    """Return ``insert`` and ``retract`` changelog rows, skipping sessions that the new views left unchanged."""
    current = struct(*SESSION_COLUMNS)
    changes = sessions.filter(~array_contains("replaced", current)).select(
        posexplode(array_prepend("replaced", current))
    )
    return changes.select(
        when(col("pos") == 0, "insert").otherwise("retract").alias("change_type"),
        "col.*",
    )


def _cell_id() -> Column:
    return col("slot") * _CELLS_PER_SLOT + pmod(
        xxhash64("cookie_id"), lit(_CELLS_PER_SLOT)
    )


def _compute_covering_ranges(
    values: list[int], max_ranges: int
) -> list[tuple[int, int]]:
    """Cover the ascending ``values`` with at most ``max_ranges`` ranges, splitting at the widest gaps."""
    gaps = sorted(
        (gap for gap in itertools.pairwise(values) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = [
        *values[:1],
        *itertools.chain.from_iterable(sorted(gaps[: max_ranges - 1])),
        *values[-1:],
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))
