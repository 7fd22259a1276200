"""Streaming jobs that upsert the highest-precedence row for each key, regardless of arrival order.

The current row for each key is held in Spark's aggregation state, which is looked up by key on disk. Each micro-batch
can therefore compute its changes without reading the target table, and writes only the affected keys.
"""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by, struct

from strataloom.operators.conform import (
    clean_customers,
    customer_precedence,
    has_invalid_id,
)
from strataloom.operators.relational import union_all
from strataloom.operators.triples import TRIPLE, stated_triples
from strataloom.runtime import run_concurrently, store, workspace
from strataloom.sources.tables import KeyedTable
from strataloom.streaming.base import ROCKSDB_STATE_SETTINGS, StreamJob


class CustomerMasterStream(StreamJob):
    """Keeps each customer's latest cleaned record in ``master``, and rows with invalid IDs in ``quarantine``."""

    query_settings: ClassVar = ROCKSDB_STATE_SETTINGS
    output_mode: ClassVar = "update"

    def __init__(self, spark: SparkSession, output_folder: str):
        super().__init__(spark, output_folder)
        self.master = KeyedTable(spark, f"{output_folder}/master", ["customer_id"])
        self.quarantine = self.growing_table("quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        cleaned_df = clean_customers(stream_df)
        latest_record = min_by(
            struct(*cleaned_df.columns), struct(*customer_precedence())
        ).alias("best")
        invalid_df = stream_df.filter(has_invalid_id()).select(
            struct(*stream_df.columns).alias("invalid")
        )
        return union_all(
            [cleaned_df.groupBy("customer_id").agg(latest_record), invalid_df]
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        with workspace(self.spark, "batch") as staging_dir:
            staged_df = store(batch_df, f"{staging_dir}/rows")
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.master.upsert(
                    staged_df.filter("best IS NOT NULL").select("best.*"), batch_label
                ),
                lambda: self.quarantine.append(
                    staged_df.filter("invalid IS NOT NULL").select("invalid.*"),
                    batch_label,
                ),
            )


class TripleStream(StreamJob):
    """Upserts ``triples`` from incoming graph documents, with each one's earliest extraction time as ``first_seen``."""

    query_settings: ClassVar = ROCKSDB_STATE_SETTINGS
    output_mode: ClassVar = "update"

    def __init__(self, spark: SparkSession, output_folder: str):
        super().__init__(spark, output_folder)
        self.triples = KeyedTable(spark, f"{output_folder}/triples", TRIPLE)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stated_triples(stream_df, ["extracted_at"])
            .groupBy(*TRIPLE)
            .agg(F.min("extracted_at").alias("first_seen"))
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        if self.triples.has(batch_label):
            # Spark commits the state of a replayed micro-batch only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.triples.upsert(batch_df, batch_label)
