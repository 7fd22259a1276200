"""Tests for streaming jobs, stopping after each input batch and forcing one batch to replay. All rows are synthetic."""

import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from strataloom.operators import conform, reports, sessions
from strataloom.sources import schemas
from strataloom.streaming.base import read_file_stream
from strataloom.streaming.clickstream import PageViewStream, SessionStream
from strataloom.streaming.conversations import ConversationStream
from strataloom.streaming.corrections import SESSION_COLUMNS, CorrectedSessionStream
from strataloom.streaming.sales import DailySalesStream, order_events
from strataloom.streaming.upserts import CustomerMasterStream, TripleStream
from tests.support import at, to_multiset, get_final_plan, table
from tests.test_sessions import random_clicks, reference_sessions


def inject_crash_before_commit(job):
    """Make the job fail after writing its next batch but before the checkpoint commit, so Spark replays the batch."""
    original_store = job.store

    def store_then_crash(batch_df, label):
        original_store(batch_df, label)
        job.store = original_store
        raise InterruptedError("made-up crash")

    job.store = store_then_crash


@pytest.fixture
def feed(spark, folder):
    def run(job, batches, combine=lambda stream: stream):
        """Run the job on ``batches``, which maps each schema to its row batches. The second batch is processed twice."""
        input_dirs = {
            schema: f"{folder}/inbox{index}" for index, schema in enumerate(batches)
        }
        for batch_index in range(len(next(iter(batches.values())))):
            for schema, path in input_dirs.items():
                table(spark, schema, batches[schema][batch_index]).coalesce(
                    2
                ).write.parquet(f"{path}/{batch_index}")
            stream = combine(
                *(
                    read_file_stream(spark, path, schema)
                    for schema, path in input_dirs.items()
                )
            )
            if batch_index == 1:
                inject_crash_before_commit(job)
                with pytest.raises(Exception, match="made-up crash"):
                    job.start(stream).awaitTermination()
            job.start(stream).awaitTermination()
        return job

    return run


def test_page_views_are_deduplicated_regardless_of_lateness(spark, folder, feed):
    view = ("c", at(0), None)
    other_view = ("", at(59), "")
    batches = [
        [(*view, at(1)), (*view, at(2)), (None, at(0), "/", at(2))],
        [("c", at(days=40), None, at(days=40)), ("c", None, "/", at(days=40))],
        [(*view, at(days=90)), (*other_view, at(days=90))],
    ]
    job = feed(PageViewStream(spark, folder), {schemas.CLICKSTREAM: batches})
    assert to_multiset(job.hourly_traffic()) == Counter(
        [(at(0), 2, 2), (at(days=40), 1, 1)]
    )
    assert job.quarantine.read().count() == 2


def test_streaming_sessions_match_batch_sessions_for_on_time_views(spark, folder, feed):
    rng = random.Random(9)
    delays = [timedelta(minutes=minutes) for minutes in (0, 0, 5, 120, 121, -1)]
    events = [
        (*click, click[1] + rng.choice(delays)) for click in random_clicks(900, at(0))
    ]
    events.sort(key=lambda row: row[3])
    on_time = [
        row
        for row in events
        if row[0] is not None and timedelta(0) <= row[3] - row[1] <= timedelta(hours=2)
    ]
    job = feed(
        SessionStream(spark, folder),
        {schemas.CLICKSTREAM: [events[:300], events[300:600], events[600:]]},
    )
    assert to_multiset(job.all_sessions()) == Counter(
        (session[0], *session[2:]) for session in reference_sessions(on_time)
    )
    assert 0 < job.sessions.read().count() < job.all_sessions().count()
    assert (
        job.quarantine.read().count() == len(events) - len(on_time)
        and not job.out_of_order.exists()
    )


def test_out_of_order_views_are_recorded(spark, folder, feed):
    batches = [
        [("c", at(600), "/", at(600))],
        [("c", at(0), "/old", at(0)), ("c", at(900), "/", at(900))],
    ]
    job = feed(SessionStream(spark, folder), {schemas.CLICKSTREAM: batches})
    assert (
        to_multiset(job.out_of_order.read()) == Counter([("c", at(0), "/old")])
        and job.views.read().count() == 3
    )
    assert to_multiset(job.all_sessions(), "session_start_utc") == Counter(
        [(at(0),), (at(600),), (at(900),)]
    )


def test_views_before_unix_epoch_are_sessionized(spark, folder, feed):
    timestamps = [at(days=-20_000), at(days=-19_999)]
    job = feed(
        SessionStream(spark, folder),
        {schemas.CLICKSTREAM: [[("c", ts, "/", ts)] for ts in timestamps]},
    )
    assert to_multiset(job.all_sessions()) == Counter(
        ("c", ts, ts, 1, 0) for ts in timestamps
    )
    assert job.sessions.read().count() == 1 and not job.out_of_order.exists()


def test_view_at_gap_and_lateness_thresholds_merges_two_sessions(spark, folder, feed):
    first_batch = [
        ("c", at(0), "/a", at(0)),
        ("c", at(60), "/a", at(60)),
        ("clock", at(150), None, at(150)),
    ]
    job = feed(
        SessionStream(spark, folder),
        {schemas.CLICKSTREAM: [first_batch, [("c", at(30), "/b", at(150))]]},
    )
    assert to_multiset(job.all_sessions()) == Counter(
        [("c", at(0), at(60), 2, 3600), ("clock", at(150), at(150), 0, 0)]
    )


def test_streaming_sales_match_batch_aggregate(spark, folder, feed):
    rng = random.Random(10)
    days = [None, *(at(days=offset) for offset in range(12))]
    account_types = ["retail", "retail", None, "test"]
    prices = [None, None, Decimal("-1.25"), Decimal("99999999.99")]
    orders = [
        (rng.randrange(30), 1, rng.choice(days), rng.choice(account_types), at(0))
        for _ in range(42)
    ]
    items = [
        (rng.randrange(30), 1, 2**31 - 1, rng.choice(prices), at(0)) for _ in range(42)
    ]
    tables = {schemas.ORDERS: orders, schemas.ORDER_ITEMS: items}
    batches = {
        schema: [rows[:14], rows[14:28], rows[28:]] for schema, rows in tables.items()
    }
    job = feed(DailySalesStream(spark, folder), batches, order_events)
    source_dfs = [table(spark, schema, rows) for schema, rows in tables.items()]
    assert to_multiset(job.daily_sales.read()) == to_multiset(
        reports.daily_sales(conform.enrich_orders(*source_dfs))
    )


def test_older_customer_record_does_not_overwrite_newer_record(spark, folder, feed):
    exports = [
        [("1", "new", 5), ("2", None, 5)],
        [("01", "old", 0), ("x", "bad", 9), ("2", "z", 5)],
        [("2", "a", 5)],
    ]
    batches = [
        [(key, email, None, None, at(minute)) for key, email, minute in export]
        for export in exports
    ]
    job = feed(CustomerMasterStream(spark, folder), {schemas.CUSTOMERS: batches})
    assert to_multiset(job.master.read(), "customer_id", "email") == Counter(
        [(1, "new"), (2, "a")]
    )
    assert to_multiset(job.quarantine.read(), "customer_id") == Counter([("x",)])


def test_triple_keeps_earliest_timestamp_regardless_of_arrival_order(
    spark, folder, feed
):
    arrivals = [[("A", 5), ("B", 5)], [("A", 9), ("C", 9)], [("B", 1)]]
    batches = [
        [(1, [{"id": name}], None, at(minute)) for name, minute in arrival]
        for arrival in arrivals
    ]
    job = feed(TripleStream(spark, folder), {schemas.GRAPH_DOCUMENTS: batches})
    assert to_multiset(job.triples.read(), "object", "first_seen") == Counter(
        [("A", at(5)), ("B", at(1)), ("C", at(9))]
    )


def test_out_of_order_messages_are_buffered_and_emitted_exactly_once(
    spark, folder, feed
):
    large_id = 2**62 + 1
    arrivals = [
        [
            (large_id, 2, "code", "TERMINATE"),
            (large_id, 3, "news", "late"),
            (2, 0, "news", "a"),
            (2, 3, "news", "d"),
        ],
        [
            (large_id, 0, "news", None),
            (2, 0, "news", "a"),
            (2, 1, "news", "b"),
            (4, 0, "graph", "g"),
            (4, 1, "news", "n"),
        ],
        [
            (large_id, 1, "news", ""),
            (2, 2, "news", "c"),
            (3, -1, "code", "x"),
            (3, 1, "code", "x"),
            (5, 0, "code", "open"),
        ],
        [(large_id, 0, "news", None), (2, 4, "news", "e")],
    ]
    batches = [
        [(key, turn, app, "bot", text, at(0)) for key, turn, app, text in arrival * 2]
        for arrival in arrivals
    ]
    job = feed(ConversationStream(spark, folder), {schemas.MESSAGES: batches})
    texts_by_id = {large_id: [None, "", "TERMINATE"], 2: "abcd", 5: ["open"]}
    messages = [
        (key, turn, "message", "bot", text)
        for key, texts in texts_by_id.items()
        for turn, text in enumerate(texts)
    ]
    stop_events = [(large_id, 3, "stop", None, "token"), (2, 4, "stop", None, "limit")]
    assert to_multiset(job.relayed.read()) == Counter(messages + stop_events)


def test_job_with_trigger_interval_stays_active(spark, folder):
    input_dir = Path(folder) / "inbox"
    input_dir.mkdir()
    job = PageViewStream(spark, folder)
    query = job.start(
        read_file_stream(spark, str(input_dir), schemas.CLICKSTREAM, "json"),
        interval="100 milliseconds",
    )
    try:
        (input_dir / ".upload").write_text(
            '{"cookie_id": "c", "timestamp_utc": "2024-01-10 00:30:00"}\n'
        )
        (input_dir / ".upload").rename(input_dir / "log.json")
        query.processAllAvailable()
        assert query.isActive and to_multiset(job.hourly_traffic()) == Counter(
            [(at(0), 1, 1)]
        )
    finally:
        query.stop()


def test_sessions_are_corrected_in_place_and_changelog_records_every_change(
    spark, folder, feed
):
    midnight_clicks = [
        ("night", at(minutes), page, at(0))
        for minutes, page in [(-20, "/a"), (40, "/a"), (10, None)]
    ]
    rng = random.Random(4)
    timestamps = [
        at(10 * rng.randrange(-200, 200), microseconds=rng.randrange(2))
        for _ in range(600)
    ]
    clicks = [
        (rng.choice("aab"), ts, rng.choice(["/a", "/b", "", None]), at(0))
        for ts in timestamps
    ]
    edge_cases = [
        ("a", at(days=-30_000), "/", at(0)),
        (None, at(0), "/", at(0)),
        ("a", None, "/", at(0)),
    ]
    batches = [
        midnight_clicks[:2] + clicks[:300],
        [*clicks[200:], *edge_cases],
        midnight_clicks[1:] + clicks[:50],
        [],
    ]
    job = feed(CorrectedSessionStream(spark, folder), {schemas.CLICKSTREAM: batches})

    before, expected = Counter(), Counter()
    for batch_number in (1, 2, 3):
        cumulative_df = table(
            spark,
            schemas.CLICKSTREAM,
            [row for rows in batches[:batch_number] for row in rows],
        )
        after = to_multiset(
            sessions.summarize_sessions(cumulative_df), *SESSION_COLUMNS
        )
        expected.update(
            (batch_number, "insert", *session) for session in after - before
        )
        expected.update(
            (batch_number, "retract", *session) for session in before - after
        )
        before = after
    assert (
        to_multiset(job.changes.read()) == expected
        and to_multiset(job.sessions.read(), *SESSION_COLUMNS) == after
    )
    assert sorted(row[1] for row in expected if row[0] == 3) == [
        "insert",
        "retract",
        "retract",
    ]
    assert job.quarantine.read().count() == 2 and "Exchange" not in get_final_plan(
        job.sessions.read()
    )
