import bisect
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, floor, lit, pmod, sqrt, when, xxhash64

from strataloom.operators import estimates
from strataloom.queries import (
    graph,
    graph_sql,
    taxonomy,
    taxonomy_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import at, to_multiset, fetch_sql_rows, table
from tests.test_sessions import CLICKS_SCHEMA


def close_to(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_rolling_visitors_span_calendar_days_and_count_empty_strings(spark):
    page_views = [
        ("", 0, None),
        ("a", 0, None),
        ("a", 6, ""),
        ("a", 6, ""),
        ("b", 7, "/"),
        (None, 9, "/"),
    ]
    clicks = [(cookie, at(days=days), page) for cookie, days, page in page_views]
    rolling_df = estimates.rolling_visitors(table(spark, CLICKS_SCHEMA, clicks))
    assert set(to_multiset(rolling_df)) == {
        (date(2024, 1, 10), 2, 2, 0, 2),
        (date(2024, 1, 16), 2, 1, 1, 2),
        (date(2024, 1, 17), 1, 1, 1, 2),
    }


def test_visitor_estimates_are_within_tolerance(spark, data_dir):
    expected = fetch_sql_rows(warehouse_sql.EXACT_ROLLING_VISITORS, data_dir)
    actual = sorted(to_multiset(warehouse.approx_rolling_visitors(spark, data_dir)))
    assert actual == [(*row[:2], *map(close_to, row[2:])) for row in expected]


def test_session_quantiles_are_within_rank_error_bound(spark, data_dir):
    daily_durations = dict(
        fetch_sql_rows(warehouse_sql.DAILY_SESSION_DURATIONS, data_dir)
    )
    rows = warehouse.approx_session_quantiles(spark, data_dir).collect()
    assert {row.start_date: row.sessions for row in rows} == {
        day: len(durations) for day, durations in daily_durations.items()
    }
    for day, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect.bisect_left(daily_durations[day], value) + 1,
                bisect.bisect_right(daily_durations[day], value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_column_profile_has_exact_null_counts_and_approx_distinct_counts(
    spark, data_dir
):
    expected = sorted(fetch_sql_rows(warehouse_sql.EXACT_COLUMN_PROFILE, data_dir))
    actual = sorted(to_multiset(warehouse.approx_column_profile(spark, data_dir)))
    assert actual == [(*row[:4], close_to(row[4])) for row in expected]


def assert_frequent_terms(estimates_df, exact_counts):
    total = sum(exact_counts.values())
    rows_by_term = {row.term: row for row in estimates_df.collect()}
    assert {
        term for term, count in exact_counts.items() if count >= 0.001 * total
    } <= set(rows_by_term)
    for term, row in rows_by_term.items():
        assert row.total_phrases == total and exact_counts[term] >= 0.0005 * total
        assert abs(row.approx_freq - exact_counts[term]) <= 0.0005 * total


def test_finds_frequent_terms_in_corpus(spark, data_dir):
    exact_counts = dict(
        fetch_sql_rows(f"SELECT term, freq FROM ({taxonomy_sql.VOCABULARY})", data_dir)
    )
    assert_frequent_terms(taxonomy.approx_frequent_terms(spark, data_dir), exact_counts)


def test_finds_frequent_terms_when_vocabulary_exceeds_sketch_capacity(spark):
    hashed_id = pmod(xxhash64("id"), lit(200_000))
    term = when(col("id") % 3 == 0, -floor(sqrt(hashed_id))).otherwise(col("id"))
    phrases_df = spark.range(0, 450_000, numPartitions=6).select(
        term.cast("string").alias("term")
    )
    assert_frequent_terms(
        estimates.frequent_terms(phrases_df),
        dict(list(to_multiset(phrases_df.groupBy("term").count()))),
    )


def test_empty_input_returns_no_frequent_terms(spark):
    assert estimates.frequent_terms(table(spark, "term string", [])).collect() == []


def test_neighbourhood_size_estimates_are_within_tolerance(spark, data_dir):
    adjacency = defaultdict(set)
    for src, _, dst in fetch_sql_rows(graph_sql.ENTITY_LINKS, data_dir):
        adjacency[src] |= {src, dst}
        adjacency[dst] |= {src, dst}
    actual = sorted(
        to_multiset(graph.approx_neighbourhood_sizes(spark, data_dir)).elements()
    )
    assert [row[:2] for row in actual] == sorted(
        (entity, len(neighbours) - 1) for entity, neighbours in adjacency.items()
    )
    is_close = [
        size == close_to(len(set().union(*map(adjacency.get, adjacency[entity]))) - 1)
        for entity, _, size in actual
    ]
    assert sum(is_close) >= 0.95 * len(is_close)
