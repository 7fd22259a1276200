"""Streaming job that relays live chat messages in turn order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from strataloom.operators.chats import (
    STOP_RULES,
    StopRule,
    distinct_messages,
    newly_released,
)
from strataloom.sources.tables import AppendOnlyTable
from strataloom.streaming.base import StreamJob


class ConversationStream(StreamJob):
    """Appends each message to ``relayed`` once all earlier turns have arrived, and a stop record when the chat ends.

    Missing turns and duplicates can arrive arbitrarily late, so streaming state could never be evicted. Messages are
    instead buffered in the ``received`` table, and each batch reads back only the affected conversations.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        rules: Mapping[str, StopRule] = STOP_RULES,
    ):
        super().__init__(spark, output_folder)
        self.received = AppendOnlyTable(spark, f"{output_folder}/received", "conv_id")
        self.relayed = self.growing_table("relayed")
        self._rules = dict(rules)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Drop turns outside every rule's limit. Together with deduplication before the shuffle, this prevents hot keys.
        return stream.filter(
            col("turn").between(0, max(rule.limit for rule in self._rules.values()) - 1)
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.received.append(
            distinct_messages(batch).withColumn("batch", lit(label)), label
        )
        released = newly_released(
            self.received.history_of(label), col("batch") == label, self._rules
        )
        self.relayed.append(released, label)
