"""Predefined corpus queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Call the operator directly to choose it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.llm import (
    credentials,
    decontamination,
    exact_duplicates,
    language,
    lexical_search,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    spans,
    token_files,
)
from ontoloom.llm.batches import lower_ascii, sanitize_text
from ontoloom.llm.tokenization import resolve_tokenizer_path
from ontoloom.sources.tables import Tables
from ontoloom.storage.scratch import new_scratch_path

NUM_SHARDS = 40
WORD_TOKENIZER = "word_bpe_49k.json"


def _build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count for each of ``kinds``, a digest of those spans, and a list of all its spans."""
    all_spans = F.col("spans")
    return detections.select(
        "doc_id",
        *(
            F.size(spans.filter_spans_by_kind(all_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(
            spans.format_spans(spans.filter_spans_by_kind(all_spans, *kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts of email addresses, IP addresses, cards and phone numbers."""
    detections = personal_data.find_pii(Tables(spark, data_dir)["documents"])
    return _build_span_report(detections, personal_data.HIGH_CONFIDENCE_KINDS)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts of plaintext assignments, access keys and long hex strings."""
    return _build_span_report(
        credentials.find_secrets(Tables(spark, data_dir)["documents"]),
        list(credentials.SECRET_PATTERNS),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled shards and return a manifest of their contents.

    Shards are balanced by row count (``rows``), so adding a shard reassigns all rows and ``grown_shard`` is null.
    """
    sharded_documents = sharding.write_shards(
        Tables(spark, data_dir)["documents"],
        new_scratch_path(spark, "shards"),
        NUM_SHARDS,
    )
    return sharded_documents.select(
        "doc_id",
        sharding.record_size_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which item it overlaps most."""
    tables = Tables(spark, data_dir)
    return decontamination.detect_contamination(
        tables["documents"], tables["benchmark"]
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files, read them back, and return each document's offset, token count and checksum."""
    documents = Tables(spark, data_dir)["documents"]
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        documents, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    tokenized_documents = token_files.read_token_files(spark, output_dir)
    return tokenized_documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return the sequence and offset of each piece."""
    pieces = packing.tokenize_into_pieces(
        Tables(spark, data_dir)["documents"],
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=0,
    )
    return packing.assign_pieces_to_sequences(pieces.drop("ids"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and quality assessment, using a model trained on the labelled subset."""
    tables = Tables(spark, data_dir)
    return quality.assess_quality(
        tables["documents"],
        quality.fit_quality_model(tables["documents"], tables["labels"]),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    documents = Tables(spark, data_dir)["documents"]
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    predictions = language.identify_language(
        documents, language.fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.find_near_duplicate_clusters(
        Tables(spark, data_dir)["documents"]
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by lexical relevance for each benchmark item."""
    tables = Tables(spark, data_dir)
    return lexical_search.rank_documents(tables["documents"], tables["benchmark"])


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, with a digest of the normalized text."""
    digest = F.sha2(lower_ascii(sanitize_text()), 256).alias("text_sha256")
    documents = Tables(spark, data_dir)["documents"].select("doc_id", "text", digest)
    return exact_duplicates.find_exact_duplicate_groups(
        documents, carried=["text_sha256"]
    )
