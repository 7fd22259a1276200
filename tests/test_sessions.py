import itertools
import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from strataloom.operators import sessions
from tests.support import at, to_multiset, table

CLICKS_SCHEMA = "cookie_id string, timestamp_utc timestamp, page_url string"


def reference_sessions(clicks, gap=sessions.SESSION_GAP):
    """Sessionize each cookie's views in time order, returning ``(cookie, seq_id, start, end, pages, seconds)`` rows."""
    results = []
    views = sorted(
        (click for click in clicks if None not in click[:2]),
        key=lambda click: click[:2],
    )
    for cookie, cookie_views in itertools.groupby(views, key=lambda click: click[0]):
        cookie_sessions = []
        for view in cookie_views:
            if not cookie_sessions or view[1] - cookie_sessions[-1][-1][1] > gap:
                cookie_sessions.append([])
            cookie_sessions[-1].append(view)
        for seq_id, session_views in enumerate(cookie_sessions, start=1):
            start = session_views[0][1]
            end = session_views[-1][1]
            seconds = (
                end.replace(microsecond=0) - start.replace(microsecond=0)
            ) // timedelta(seconds=1)
            results.append(
                (
                    cookie,
                    seq_id,
                    start,
                    end,
                    len({view[2] for view in session_views} - {None}),
                    seconds,
                )
            )
    return results


def random_clicks(count, base_time):
    """Generate clicks on a ten-minute grid with one microsecond of jitter to exercise the session gap boundary."""
    rng = random.Random(5)
    return [
        (
            rng.choice(["crawler", "crawler", "", None, "a", "A", "b"]),
            base_time
            + timedelta(
                minutes=10 * rng.randint(-300, 300), microseconds=rng.randint(-1, 1)
            ),
            rng.choice([None, "", "/", "/x", "/X"]),
        )
        for _ in range(count)
    ]


def test_inactivity_equal_to_gap_does_not_split_session(spark):
    timestamps = [at(0), at(30), at(30), at(60, microseconds=1), None]
    sessionized_df = sessions.sessionize(
        table(spark, CLICKS_SCHEMA, [("c", ts, "/") for ts in timestamps])
    )
    assert to_multiset(sessionized_df, "timestamp_utc", "session_seq_id") == Counter(
        zip(timestamps, [1, 1, 1, 2])
    )


@pytest.mark.parametrize(
    "gap", [timedelta(minutes=30), timedelta(minutes=17, microseconds=3)]
)
def test_sessions_match_reference_implementation_around_unix_epoch(
    spark, many_partitions, gap
):
    clicks = random_clicks(1_500, datetime(1970, 1, 1, tzinfo=UTC))
    expected = reference_sessions(clicks, gap)
    df = table(spark, CLICKS_SCHEMA, clicks)
    summary_df = sessions.summarize_sessions(df, gap=gap).drop("ingestion_dt")
    assert to_multiset(summary_df) == Counter(
        (f"{cookie}-{seq_id}", cookie, *rest) for cookie, seq_id, *rest in expected
    )
    spans_df = sessions.session_spans(df, gap)
    assert to_multiset(spans_df) == Counter(
        (*session[:4], session[4] == 1, session[5]) for session in expected
    )
    assert to_multiset(sessions.with_session_metrics(spans_df, df, gap)) == Counter(
        (session[0], *session[2:]) for session in expected
    )


def test_gap_must_be_positive(spark):
    with pytest.raises(ValueError, match="gap"):
        sessions.sessionize(table(spark, CLICKS_SCHEMA, []), timedelta(0))
