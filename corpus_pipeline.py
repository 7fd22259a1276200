"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns, passing extra columns through unchanged regardless of name. Long texts are never
truncated. The first stage filters out null and empty texts, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from strataloom.llm import language, packing, quality
from strataloom.llm.batches import configure_arrow_batch_size
from strataloom.llm.jaccard import JaccardJoin
from strataloom.llm.personal_data import PersonalDataFinder
from strataloom.llm.tokenizing import vocabulary_file
from strataloom.runtime import new_scratch_path, store
from strataloom.session import build_session, enable_skew_handling
from strataloom.sources.datasets import read_table, repartition_small_scan

SEQUENCE_TOKENS = 2048
TOKENIZER = "byte_bpe_50k.json"
END_ID = 0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' labels and drop texts that match no language confidently.

    Rows with a null ``lang`` are still classified by their text. If no row is labeled, only texts with no letters are
    dropped. Duplicate rows get the same result, and a tie between two languages does not drop a text. Long texts are
    not truncated, and other columns pass through.
    """
    docs = _repartition_docs(spark, docs)
    return language.filter_by_language(docs, language.train_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail a quality rule, including null and empty texts. Values equal to a threshold pass.

    Languages in ``lang`` without built-in stop words use their most frequent words instead. Duplicate rows get the
    same result, long texts are not truncated, and other columns pass through.
    """
    return quality.filter_by_quality(docs, stop_words=quality.learn_stop_words(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping the lowest ID in each cluster.

    Exact duplicate rows are reduced to one. Rows with a null ID or no words are not clustered and are retained. Long
    texts are not truncated, and other columns pass through.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(
        _repartition_docs(spark, docs)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholder tags, and recompute ``n_chars`` if present.

    All rows are retained, including duplicates, and null texts stay null. Overlapping spans use the first span's tag.
    Long texts are not truncated, and other columns pass through.
    """
    redacted_df = PersonalDataFinder().redact(_repartition_docs(spark, docs))
    return (
        redacted_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks into training sequences.

    Returns one ``(doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset)`` row per chunk. ``ids`` holds
    little-endian unsigned 32-bit integers, which :func:`packing.assemble_sequences` concatenates. A null or empty text
    yields only the end token, long texts are split into chunks, and duplicate rows are each packed. Placement is not
    deterministic among chunks of equal length. Other columns are ignored.
    """
    docs = _repartition_docs(spark, docs)
    chunks_df = packing.chunk_documents(
        docs, vocabulary_file(TOKENIZER), END_ID, SEQUENCE_TOKENS, as_bytes=True
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet for the next to read."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _repartition_docs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(enable_skew_handling(spark))
    return repartition_small_scan(docs, "doc_id")


def main() -> None:
    """Run the pipeline from the command line and write the assembled sequences as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_folder", help="a new folder for the sequences")
    options = parser.parse_args()
    packing.assemble_sequences(run(build_session(), options.data_dir)).write.parquet(
        options.output_folder
    )


if __name__ == "__main__":
    main()
