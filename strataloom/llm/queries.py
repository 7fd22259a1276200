"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    length,
    lit,
    replace,
    sha2,
    size,
    transform,
    when,
)

from strataloom.llm import (
    language,
    main_text,
    merkle,
    packing,
    quality,
    sentence_pieces,
    toxicity,
)
from strataloom.llm.alignment import TokenAligner
from strataloom.llm.batches import configure_arrow_batch_size
from strataloom.llm.jaccard import JaccardJoin
from strataloom.llm.mentions import KINDS
from strataloom.llm.neighbours import nearest_neighbours
from strataloom.llm.personal_data import PersonalDataFinder
from strataloom.llm.token_files import TokenFolder
from strataloom.llm.tokenizing import vocabulary_file
from strataloom.llm.web_archive import WebArchive
from strataloom.operators.relational import broadcast_if_small
from strataloom.runtime import new_scratch_path
from strataloom.sources.datasets import read_table, repartition_small_scan


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(configure_arrow_batch_size(spark), sf_dir, "pages")
    extracted = main_text.extract_main_text(
        repartition_small_scan(pages, "page_id"),
        main_text.train_block_classifier(pages),
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = _read_documents(spark, sf_dir)
    held_out = _assign_fold(4) == 2
    predicted = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all personal data spans in each document, with counts and a digest of the rule-based seed spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_seeds(kind: str) -> Column:
        return (
            size(F.filter(seeds, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    seeds = F.filter("spans", lambda span: span.is_seed)
    digest = sha2(format_spans(seeds), 256).alias("base_sha256")
    doc_spans = PersonalDataFinder().find(_read_documents(spark, sf_dir))
    return doc_spans.select(
        "doc_id",
        *map(count_seeds, KINDS),
        digest,
        format_spans(col("spans")).alias("spans"),
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write bit-packed token files and read back each document's offset, token count and checksum."""
    folder = TokenFolder(
        configure_arrow_batch_size(spark), new_scratch_path(spark, "tokens")
    )
    folder.write(
        read_table(spark, sf_dir, "documents"),
        vocabulary_file("word_bpe_49k.json"),
        end_id=2,
    )
    return folder.read(as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    vocabulary = sentence_pieces.load_vocabulary(vocabulary_file("piece_bpe_32k.model"))
    encoded = sentence_pieces.encode_pieces(_read_documents(spark, sf_dir), vocabulary)
    return encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trip"
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2,048 tokens and return each chunk's position."""
    docs = _read_documents(spark, sf_dir)
    tokenizer_file = vocabulary_file("byte_bpe_50k.json")
    chunks = packing.chunk_documents(
        docs, tokenizer_file, end_id=0, capacity=2048, as_bytes=True
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 0.85 Jaccard similarity over four-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).groups(_read_documents(spark, sf_dir))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), count=20)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and result; ``base_failed`` flags too short or repetitive documents."""
    assessed = quality.assess_quality(_read_documents(spark, sf_dir))
    base_failed = arrays_overlap(
        "failed_rules", lit(["too_short", "repetitive"])
    ).alias("base_failed")
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reasons = array_join("failed_rules", ",").alias("failed_rules")
    return assessed.select("doc_id", *metric_columns, base_failed, "kept", reasons)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the documents.

    Labels of 0 are only used to estimate the prior. A document with several labels counts once, as toxic if any is 1.
    """
    docs = _read_documents(spark, sf_dir)
    held_out = _assign_fold(3) == 1
    labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~held_out)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    toxic_count, labelled_count = labels.agg(
        count_if(col("toxic") == 1), count("toxic")
    ).first()
    toxic_ids = broadcast_if_small(
        labels.filter("toxic = 1").select("doc_id"), toxic_count
    )
    model = toxicity.train_toxicity_model(
        docs.join(toxic_ids, "doc_id", "left_semi"),
        docs.filter(~held_out),
        prior=toxic_count / max(1, labelled_count),
    )
    scored = toxicity.score_toxicity(docs, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def manifest_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build ternary Merkle proofs and verify them against a copy with line breaks removed from half the documents."""
    tampered_text = when(
        _assign_fold(2) == 0, replace("text", lit("\n"), lit(""))
    ).otherwise(col("text"))
    candidate_leaf = merkle.hash_leaf([*merkle.FIELDS[:-1], tampered_text]).alias(
        "presented"
    )
    manifest = merkle.build_manifest(
        read_table(spark, sf_dir, "documents"), arity=3, keep=[candidate_leaf]
    )
    proofs = manifest.proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        sha2(merkle.format_proof("proof"), 256).alias("proof_sha256"),
        merkle.root_from_proof("presented", "proof").alias("folded_root"),
    )
    return proofs.withColumn("verified", col("folded_root") == col("root"))


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the aligned pairs by corpus frequency."""
    docs = _read_documents(spark, sf_dir)
    aligner = TokenAligner(
        spark,
        vocabulary_file("byte_bpe_50k.json"),
        vocabulary_file("piece_bpe_32k.model"),
    )

    def hash_groups(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    return aligner.score(
        docs, aligner.count_pairs(docs), hash_groups
    ).withColumnRenamed("groups", "groups_sha256")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to seekable WARC bundles and read back the records. Duplicate payloads become revisit records."""
    archive = WebArchive(
        configure_arrow_batch_size(spark), new_scratch_path(spark, "archive")
    )
    records = archive.write(
        read_table(spark, sf_dir, "pages"), min_revisit_bytes=0
    ).records()
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(configure_arrow_batch_size(spark), sf_dir, "documents"), "doc_id"
    )


def _assign_fold(fold_count: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % fold_count
