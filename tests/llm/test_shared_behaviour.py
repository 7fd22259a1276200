"""Tests for behaviour shared across operators. The corrupt bytes and email address are synthetic test data."""

from pyspark.sql.functions import col

from strataloom.llm.batches import configure_arrow_batch_size
from strataloom.llm.jaccard import JaccardJoin
from strataloom.llm.personal_data import PersonalDataFinder
from strataloom.operators import relational
from tests.llm.support import documents, generate_prose
from tests.support import to_multiset, get_final_plan


def test_results_are_unchanged_with_broadcast_disabled(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(relational, "_MOST_BROADCAST_VALUES", 0)
    text = generate_prose(1, 100)
    docs = documents(
        spark, [(1, f"{text} ann@example.com"), (2, f"{text} more"), (3, "other")]
    )
    cleaned = PersonalDataFinder().redact(JaccardJoin().deduplicate(docs))
    assert "Broadcast" not in get_final_plan(cleaned)
    assert to_multiset(cleaned) == to_multiset(
        documents(spark, [(1, f"{text} [EMAIL]"), (3, "other")])
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    docs = documents(
        spark, [(1, b"\xff ann@example.com")], "doc_id bigint, text binary"
    )
    redacted = PersonalDataFinder().redact(
        docs.withColumn("text", col("text").cast("string"))
    )
    assert to_multiset(redacted, "text") == {("\ufffd [EMAIL]",): 1}


def test_preserves_user_configured_arrow_batch_size(spark, configure):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({config_key: "123456"})
    assert configure_arrow_batch_size(spark).conf.get(config_key) == "123456"
