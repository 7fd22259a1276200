"""Incrementally maintain a knowledge graph as its documents are re-extracted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from strataloom.operators.relational import lookup, union_all
from strataloom.operators.triples import TRIPLE, stated_triples
from strataloom.runtime import store, workspace
from strataloom.sources.tables import KeyedTable, AppendOnlyTable

_LABEL_PREFIX = "delivery-"


class VersionedGraph:
    """A graph of the triples in the current version of every loaded graph document.

    A document's current version is its row with the latest ``extracted_at``, or all tied rows combined, even if they
    yield no triples. The ``editions`` table stores the triples of each version. ``facts`` holds every triple that was
    ever in the graph, with its current supporting ``doc_count``, the batch that last added it (``added_in``) and, if it
    has been retracted, the batch that removed it (``withdrawn_in``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.editions = AppendOnlyTable(spark, f"{folder}/editions", "doc_id")
        self.facts = KeyedTable(spark, f"{folder}/facts", TRIPLE)

    def load(self, documents: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Load a batch of documents and return ``facts``. ``batch_id`` defaults to the next number in sequence.

        Only earlier versions of the batch's documents are read, and only triples whose support changes are written.
        Reloading documents is idempotent, regardless of the batch ID. If the previous load was interrupted, it is
        completed first.
        """
        labels = [
            commit.label
            for commit in self.editions.commits()
            if commit.label.startswith(_LABEL_PREFIX)
        ]
        batch_ids = [int(label.removeprefix(_LABEL_PREFIX)) for label in labels]
        if batch_ids:
            self._settle(batch_ids[-1])
        batch_id = max(batch_ids, default=0) + 1 if batch_id is None else batch_id
        version_key = ["doc_id", "extracted_at"]
        # A marker row with a null triple records each version, even one that yields no triples.
        version_rows = union_all(
            [stated_triples(documents, version_key), documents.select(version_key)]
        )
        self.editions.append(version_rows.distinct(), f"{_LABEL_PREFIX}{batch_id}")
        self._settle(batch_id)
        return self.facts.read()

    def triples(self) -> DataFrame:
        """Return the triples currently in the graph."""
        return self.facts.read().filter("doc_count > 0").select(*TRIPLE)

    def support(self) -> DataFrame:
        """Return every current triple paired with each ``doc_id`` whose current version contains it."""
        return _current(self.editions.read())

    def _settle(self, batch_id: int) -> None:
        label = f"{_LABEL_PREFIX}{batch_id}"
        if self.facts.has(label):
            return
        with workspace(self.facts.spark, "revision") as folder:
            before = store(self.editions.earlier(label), f"{folder}/before")
            after = before.unionByName(self.editions.read_labelled(label))
            deltas = (
                _current(after)
                .withColumn("vote", lit(1))
                .union(_current(before).withColumn("vote", lit(-1)))
            )
            changes = (
                deltas.groupBy(*TRIPLE)
                .agg(F.sum("vote").alias("change"))
                .filter("change != 0")
            )
            changed_facts = self._with_stored_facts(store(changes, f"{folder}/changes"))
            count_before = coalesce("doc_count", lit(0))
            updated = changed_facts.select(
                *TRIPLE,
                (count_before + col("change")).alias("doc_count"),
                when(count_before == 0, batch_id)
                .otherwise(col("added_in"))
                .alias("added_in"),
                when(count_before + col("change") == 0, batch_id).alias("withdrawn_in"),
            )
            self.facts.upsert(updated, label)

    def _with_stored_facts(self, changes: DataFrame) -> DataFrame:
        """Join changes to stored facts, semi-joining first to avoid shuffling ``facts`` when there are few changes."""
        if not self.facts.exists():
            return changes.withColumns(
                {
                    "doc_count": lit(None).cast("bigint"),
                    "added_in": lit(None).cast("int"),
                }
            )
        return changes.join(
            self.facts.read().join(changes, list(TRIPLE), "left_semi"),
            list(TRIPLE),
            "left",
        )


def refresh_graph(
    documents: DataFrame, folder: str, batch_id: int | None = None
) -> DataFrame:
    """Load a batch of graph documents into the :class:`VersionedGraph` in ``folder`` and return its ``facts``."""
    return VersionedGraph(documents.sparkSession, folder).load(documents, batch_id)


def _current(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("doc_id").agg(F.max("extracted_at").alias("latest"))
    triples = lookup(
        versions.dropna(subset="subject"), latest, "doc_id", "inner"
    ).filter("extracted_at <=> latest")
    return triples.select(*TRIPLE, "doc_id").distinct()
