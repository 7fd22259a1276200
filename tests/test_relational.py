import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, lit, spark_partition_id, when

from strataloom import runtime
from strataloom.operators import relational
from tests.support import to_multiset, get_final_plan, table


def test_map_columns_copies_renames_and_adds_constants(spark):
    mapped_df = relational.map_columns(
        table(spark, "a int", [(1,)]), {"*": "*", "b": "a + 1", "c": lit("x")}
    )
    assert [row.asDict() for row in mapped_df.collect()] == [{"a": 1, "b": 2, "c": "x"}]


def test_deduplicate_defaults_to_smallest_values_with_nulls_last(spark):
    df = table(
        spark,
        "key int, value string",
        [(1, None), (1, "b"), (1, "a"), (1, "a"), (None, "z"), (None, None)],
    )
    assert to_multiset(relational.deduplicate(df, ["key"])) == Counter(
        [(1, "a"), (None, "z")]
    )


@pytest.mark.parametrize("count", [0, 1, 5_000])
def test_global_row_numbers_are_consecutive_and_ordered(spark, many_partitions, count):
    values = random.Random(1).sample(range(-(10**12), 10**12), count)
    df = table(spark, "value bigint", [(value,) for value in values])
    numbered_df = relational.with_global_row_number(
        df, ["value"], "number", start=2**40
    )
    assert to_multiset(numbered_df, "number", "value") == Counter(
        enumerate(sorted(values), start=2**40)
    )


def test_with_lag_matches_window_lag_when_group_spans_partitions(
    spark, many_partitions
):
    df = spark.range(3_000).select(
        when(col("id") % 3 > 0, 7).otherwise(col("id") % 50).alias("key"), "id"
    )
    expected_df = df.withColumn(
        "before", lag("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert to_multiset(
        relational.with_lag(df, "key", ["id"], {"before": "id"})
    ) == to_multiset(expected_df)


def test_max_per_entity_ignores_nan_and_keeps_entities_without_facts(spark):
    entities_df = table(spark, "id int", [(1,), (2,), (3,)])
    facts_df = table(
        spark,
        "owner int, pay double",
        [(1, 5.0), (1, float("nan")), (2, None), (None, 9.0), (4, 1.0)],
    )
    result_df = relational.max_per_entity(entities_df, facts_df, "id", "owner", "pay")
    assert to_multiset(result_df) == Counter([(1, 2, 5.0), (2, 1, None), (3, 0, None)])


def test_deduplicate_applies_group_limit_before_shuffle(spark):
    plan = get_final_plan(
        relational.deduplicate(
            spark.range(100).withColumn("key", col("id") % 2), ["key"]
        )
    )
    assert "Partial" in plan[plan.index("Exchange") :].split("WindowGroupLimit")[1]


def test_lookup_allows_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(50_000).select(
        "id", when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    )
    counts_df = spark.range(50_000).groupBy(col("id").alias("key")).count()
    assert "skew=true" in get_final_plan(relational.lookup(df, counts_df, "key"))


def test_staged_view_is_unaffected_by_source_changes(spark, tmp_path):
    source = tmp_path / "lines.txt"
    source.write_text("before")
    runtime.stage_view(spark.read.text(str(source)), "staged_lines")
    source.write_text("later!")
    assert to_multiset(spark.table("staged_lines")) == Counter([("before",)])


def test_scratch_path_is_under_configured_shared_folder(spark):
    assert runtime.new_scratch_path(spark, "x").startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_shared_folder_has_no_local_fallback_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SHARED_FOLDER_SETTING", "setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every machine"):
        runtime.get_shared_folder(spark)


def test_run_concurrently_finishes_other_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_salted_join_matches_plain_join_and_distributes_hot_key(
    spark, configure, many_partitions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = table(
        spark,
        "key bigint, value string",
        [(0, "hot"), (0, "again"), (4, "cold"), (None, "null")],
    )
    joined_df = relational.salted_join(df, lookup_df, "key", ["id"], "left").withColumn(
        "task", spark_partition_id()
    )
    actual = to_multiset(joined_df, "key", "id", "value", "task")
    assert Counter(row[:3] for row in actual.elements()) == to_multiset(
        df.join(lookup_df, "key", "left")
    )
    assert len({partition_id for key, _, _, partition_id in actual if key == 0}) >= 6
